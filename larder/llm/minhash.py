"""Shingle sets, MinHash LSH bands and odd sketches for near-duplicate detection.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample.
Samples shared by two texts cancel in the XOR of their bitmaps, so its population count estimates how
many differ. The estimate is more precise for more similar texts, and 512 samples fit in 128 bytes.

Pairs that pass are checked against a second parity bitmap, which covers all shingles and grows with the text.
Its Hamming distance never exceeds the symmetric difference size, so it rejects near misses with no false negatives.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from larder.llm.words import (
    NON_SPACES,
    Words,
    to_list_array,
    to_struct_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    sum_segments,
    make_text_udf,
)

SAMPLES_PER_BAND = 4
SKETCH_SAMPLES = 512
SKETCH_BITS = 1024
PARITY_BITS_PER_SHINGLE = 8

_SIGNATURE_SCHEMA = "n_shingles bigint, set_digest struct<low: bigint, high: bigint>, bands array<bigint>"
_SKETCHES_SCHEMA = "n_shingles bigint, odd array<bigint>, parity array<bigint>"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    yields one shingle, and a text with no words yields none. Shingles are compared by 64-bit hash. Bands and
    odd sketches each have a false negative rate of about ``miss_chance`` at the threshold, and a much
    lower rate for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent < 100:
            raise ValueError(
                "a shingle needs a word, and odd sketches a similarity from 50 to 99 percent"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to keep the false negative rate within ``miss_chance``."""
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-((self.percent / 100) ** SAMPLES_PER_BAND))
        )

    @property
    def max_odd_bits(self) -> int:
        """The odd sketch Hamming distance cutoff that gives a false negative rate of about ``miss_chance``.

        At similarity J, the expected distance is ``bits / 2 * (1 - exp(-4 * samples * (1 - J) / bits))``.
        """
        threshold = self.percent / 100
        load = 4 * SKETCH_SAMPLES * (1 - threshold) / SKETCH_BITS
        sampling_variance = (
            4 * math.exp(-2 * load) * SKETCH_SAMPLES * threshold * (1 - threshold)
        )
        collision_variance = (
            SKETCH_BITS / 4 * (1 - (1 + 2 * load) * math.exp(-2 * load))
        )
        distribution = NormalDist(
            SKETCH_BITS / 2 * (1 - math.exp(-load)),
            math.sqrt(sampling_variance + collision_variance),
        )
        return math.ceil(distribution.inv_cdf(1 - self.miss_chance))

    def signature(self, text: str) -> Column:
        """Return a struct column with the size, 128-bit digest and LSH band buckets of a text's shingle set."""
        return make_text_udf(self._signatures, _SIGNATURE_SCHEMA)(text)

    def sketches(self, text: str) -> Column:
        """Return a struct column with the size, odd sketch and parity bitmap of a text's shingle set."""
        return make_text_udf(self._sketches, _SKETCHES_SCHEMA)(text)

    def shingles(self, text: str) -> Column:
        """Return an array column of a text's distinct shingle hashes."""
        return make_text_udf(self._shingle_lists, "array<bigint>")(text)

    def may_be_alike(self, left: str, right: str) -> str:
        """Build a SQL predicate that prefilters pairs by their ``sketches``, running the cheapest check first."""
        sizes = f"{left}.n_shingles, {right}.n_shingles"
        sketch_distance = " + ".join(
            f"bit_count({left}.odd[{i}] ^ {right}.odd[{i}])"
            for i in range(SKETCH_BITS // 64)
        )
        # After the size check, one bitmap is at most twice as long as the other. If longer, it is XOR-folded in half.
        min_length = f"least(size({left}.parity), size({right}.parity))"
        upper_half_word = f"coalesce(get({left}.parity, at + {min_length}), get({right}.parity, at + {min_length}), 0)"
        word_distance = (
            f"bit_count({left}.parity[at] ^ {right}.parity[at] ^ {upper_half_word})"
        )
        parity_distance = f"aggregate(sequence(0, {min_length} - 1), 0L, (bits, at) -> bits + {word_distance})"
        is_candidate = f"100 * least({sizes}) >= {self.percent} * greatest({sizes}) AND {sketch_distance} <= {self.max_odd_bits}"
        scaled_max_distance = (
            f"{100 - self.percent} * ({left}.n_shingles + {right}.n_shingles)"
        )
        return f"IF({is_candidate}, {100 + self.percent} * {parity_distance} <= {scaled_max_distance}, false)"

    def are_alike(self, left: str, right: str) -> Column:
        """Return a boolean column for whether two texts' full shingle sets meet the similarity threshold."""
        return make_text_udf(self._are_alike, "boolean")(left, right)

    def _sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, along with per-text offsets."""
        words = Words(texts, NON_SPACES)
        padding = self.shingle_words - 1
        word_counts = np.diff(words.offsets)
        starts = counts_to_offsets(word_counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.shingle_words):
            window_hashes = (window_hashes ^ (window_hashes >> 29)) * np.uint64(
                0x9E3779B97F4A7C15
            ) + padded[shift : shift + len(window_hashes)]
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        shingles = mix64(window_hashes[concat_ranges(starts[:-1], shingle_counts)])
        offsets = counts_to_offsets(shingle_counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
        return (
            shingles[is_first_occurrence],
            counts_to_offsets(is_first_occurrence)[offsets],
        )

    def _signatures(self, texts: Sequence[bytes]) -> pa.Array:
        shingles, offsets = self._sets(texts)
        samples = _compute_minhashes(shingles, offsets, self.bands * SAMPLES_PER_BAND)
        buckets = samples.reshape(len(texts), SAMPLES_PER_BAND, self.bands).sum(axis=1)
        low, high = (
            sum_segments(hashes, offsets).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            set_digest=to_struct_array(low=low, high=high),
            bands=to_list_array(
                buckets.ravel().view(np.int64), np.arange(len(texts) + 1) * self.bands
            ),
        )

    def _sketches(self, texts: Sequence[bytes]) -> pa.Array:
        shingles, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        ones = np.ones(len(texts), np.int64)
        samples = _compute_minhashes(shingles, offsets, SKETCH_SAMPLES).ravel()
        parity_bits = 1 << np.ceil(
            np.log2(np.maximum(PARITY_BITS_PER_SHINGLE * sizes, 64))
        ).astype(np.int64)
        return to_struct_array(
            n_shingles=sizes,
            odd=_compute_parity_bitmaps(
                samples, SKETCH_SAMPLES * ones, SKETCH_BITS * ones
            ),
            parity=_compute_parity_bitmaps(shingles, sizes, parity_bits),
        )

    def _shingle_lists(self, texts: Sequence[bytes]) -> pa.Array:
        shingles, offsets = self._sets(texts)
        return to_list_array(shingles.view(np.int64), offsets)

    def _are_alike(self, left: Sequence[bytes], right: Sequence[bytes]) -> pa.Array:
        texts = list({*left, *right})
        shingles, offsets = self._sets(texts)
        shingles_by_text = dict(zip(texts, np.split(shingles, offsets[1:-1])))
        pairs = [
            (shingles_by_text[left_text], shingles_by_text[right_text])
            for left_text, right_text in zip(left, right)
        ]
        intersection_sizes = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        union_sizes = (
            np.array([len(left_set) + len(right_set) for left_set, right_set in pairs])
            - intersection_sizes
        )
        return pa.array(
            (intersection_sizes > 0)
            & (100 * intersection_sizes >= self.percent * union_sizes)
        )


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute MinHash samples per text, hashing each sample's index with the minimum shingle under its permutation."""
    seeds = mix64(np.arange(1, num_samples + 1, dtype=np.uint64))
    # Multiplying by an odd number permutes the odd 32-bit integers.
    values = shingles.astype(np.uint32) | 1
    factors = seeds.astype(np.uint32) | 1
    (nonempty_indices,) = np.nonzero(np.diff(offsets))
    starts = offsets[nonempty_indices]
    permuted = np.empty_like(values)
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
        for factor in factors
    ]
    samples = np.zeros((len(offsets) - 1, num_samples), np.uint64)
    samples[nonempty_indices] = np.transpose(min_hashes)
    return mix64(samples + seeds)


def _compute_parity_bitmaps(
    hashes: np.ndarray, counts: np.ndarray, num_bits: np.ndarray
) -> pa.Array:
    """Build a bitmap of ``num_bits`` (a power of two) per text, flipping one bit for each of its ``counts`` hashes."""
    starts = counts_to_offsets(num_bits)
    bit_positions = starts[:-1].repeat(counts) + (
        hashes.view(np.int64) & (num_bits - 1).repeat(counts)
    )
    bitmaps = np.zeros(starts[-1] // 64, np.int64)
    np.bitwise_xor.at(bitmaps, bit_positions >> 6, 1 << (bit_positions & 63))
    return to_list_array(bitmaps, starts // 64)
