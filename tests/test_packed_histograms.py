"""Tests that histogram packing is lossless and uses almost no space for empty bins."""

import pickle

import numpy as np
import pytest

from larder.learning.packed_histograms import pack_histograms, unpack


@pytest.mark.parametrize("bins", [(32, 13), (32, 5, 12), (32, 0, 12), (3, 1)])
@pytest.mark.parametrize("filled_share", [0, 0.1, 1])
def test_packing_round_trips_exactly_and_stores_only_non_empty_bins(bins, filled_share):
    rng = np.random.default_rng(0)
    sums = rng.normal(size=(9, *bins)) * 10.0 ** rng.integers(-30, 6, (9, *bins))
    sums[0], is_filled = rng.integers(1, 1_000, bins), rng.random(bins) < filled_share
    histograms = np.where(is_filled, sums, 0.0)
    payload = pickle.dumps(pack_histograms(histograms))
    unpacked = unpack(pickle.loads(payload))
    assert (
        unpacked.shape == histograms.shape
        and unpacked.tobytes() == histograms.tobytes()
    )
    assert len(payload) < histograms[:, is_filled].nbytes + 600
