"""Lossless histogram compression to reduce shuffle size."""

import numpy as np
import pyarrow as pa

# The shape, a bitmap of non-empty bins, and the compressed sums of those bins. This is a plain
# tuple because a class from this package would be pickled into every message.
PackedHistograms = tuple[tuple[int, ...], bytes, list[bytes]]


def pack_histograms(histograms: np.ndarray) -> PackedHistograms:
    """Compress float64 histograms. Axis 0 indexes the statistics, the first of which is the row count."""
    non_empty_mask = histograms[0] > 0
    # Signs and exponents only compress well when separated from mantissas, so each plane holds one byte of every sum.
    byte_planes = (
        histograms[:, non_empty_mask]
        .ravel()
        .view(np.uint8)
        .reshape(-1, histograms.itemsize)
        .T
    )
    compressed = [
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in byte_planes
    ]
    return histograms.shape, np.packbits(non_empty_mask).tobytes(), compressed


def unpack(packed: PackedHistograms) -> np.ndarray:
    """Restore histograms compressed by ``pack_histograms``."""
    shape, bitmap, compressed = packed
    num_stats = shape[0]
    bin_indices = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
    byte_planes = [
        np.frombuffer(
            pa.decompress(plane, num_stats * len(bin_indices), "zstd"), np.uint8
        )
        for plane in compressed
    ]
    histograms = np.zeros(shape)
    histograms.reshape(num_stats, -1)[:, bin_indices] = (
        np.column_stack(byte_planes).view(np.float64).reshape(num_stats, -1)
    )
    return histograms
