"""Feature hashing of word n-grams into sparse vectors, and follow-the-regularised-leader (FTRL) training on them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from larder.llm.words import NON_SPACES, PUNCTUATION, Words, mix64

BUCKET_BITS = 18
BUCKETS = 2**BUCKET_BITS

# The first buckets are reserved: one for the intercept, and one shared by all trigrams repeated within a text.
INTERCEPT, REPEATED, FIRST_HASHED = range(3)


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format; the entries of vector ``v`` are in the slice ``offsets[v]:offsets[v + 1]``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with the dense ``weights``."""
        return np.add.reduceat(weights[self.buckets] * self.values, self.offsets[:-1])


def vectorize(texts: Sequence[bytes]) -> SparseVectors:
    """Encode each text as the square root of each bucket's relative term frequency, with the intercept set to 1.

    Terms are word unigrams (with A-Z lowercased), bigrams, punctuation runs and repeated trigrams. Punctuation
    generalises to words unseen in training, and repeated trigrams generalise to any repetitive text.
    """
    words = Words(texts, NON_SPACES)
    punctuation = Words(texts, PUNCTUATION)
    unigrams = _text_indices(words), words.hashes()
    bigrams = _hash_ngrams(*unigrams, 2)
    trigrams = _hash_ngrams(*unigrams, 3)
    terms = [unigrams, bigrams, (_text_indices(punctuation), ~punctuation.hashes())]
    keys = [
        text_idx << BUCKET_BITS | FIRST_HASHED + hashes % (BUCKETS - FIRST_HASHED)
        for text_idx, hashes in terms
    ]
    keys += [
        _find_repeated_terms(*trigrams) << BUCKET_BITS | REPEATED,
        np.arange(len(texts), dtype=np.uint64) << BUCKET_BITS,
    ]
    keys, counts = np.unique(np.concatenate(keys).view(np.int64), return_counts=True)
    text_idx, buckets = np.divmod(keys, BUCKETS)
    values = np.sqrt(
        counts / np.maximum(np.bincount(text_idx, counts) - 1, 1)[text_idx]
    )
    values[buckets == INTERCEPT] = 1
    return SparseVectors(
        text_idx.searchsorted(np.arange(len(texts) + 1)), buckets, values
    )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al. 2013), with per-bucket learning rates and L1 and L2 penalties.

    The optimiser *state* has one column per bucket and two rows: ``z``, the gradient sum with a proximal adjustment
    towards earlier weights, and ``n``, the sum of squared gradients.
    """

    alpha: float = 4.0
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised objective over past gradients. Most are exactly zero."""
        z, n = state
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, vectors: SparseVectors, labels: Sequence[float]
    ) -> None:
        """Update ``state`` in place with the log loss gradient, one example at a time."""
        for (start, end), label in zip(pairwise(vectors.offsets), labels):
            buckets = vectors.buckets[start:end]
            values = vectors.values[start:end]
            z, n = active_state = state[:, buckets]
            weights = self.weights(active_state)
            gradient = (sigmoid((weights * values).sum()) - label) * values
            updated_n = n + np.square(gradient)
            state[:, buckets] = (
                z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights,
                updated_n,
            )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def _text_indices(words: Words) -> np.ndarray:
    return np.arange(len(words.offsets) - 1, dtype=np.uint64).repeat(
        np.diff(words.offsets)
    )


def _hash_ngrams(
    text_idx: np.ndarray, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word n-gram that does not cross a text boundary."""
    ngram_hashes = hashes
    for offset in range(1, n):
        ngram_hashes = mix64(3 * ngram_hashes[:-1] + hashes[offset:])
    in_same_text = text_idx[: len(ngram_hashes)] == text_idx[n - 1 :]
    return text_idx[: len(ngram_hashes)][in_same_text], ngram_hashes[in_same_text]


def _find_repeated_terms(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the text index of each repeat of a term within a text. Assumes a batch has far fewer than 2 ** 16 texts."""
    keys = np.sort(text_idx << 48 | hashes >> 16)
    return keys[1:][keys[1:] == keys[:-1]] >> 48
