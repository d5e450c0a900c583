"""Cutting batches of texts into words inside tasks, with array operations over their UTF-8 bytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SPACE = ord(" ")

# Small enough for the arrays made from a slice to stay in the processor's cache.
SLICE_BYTES = 2**19
_BYTES_PER_ROW = 256


def _build_translation_table(is_in_word: Callable[[bytes], bool]) -> bytes:
    """A translation table that lower-cases A-Z and blanks the ASCII characters that part words."""
    return bytes(
        code if code > 127 or is_in_word(bytes([code])) else SPACE
        for code in range(256)
    ).lower()


NON_SPACES = _build_translation_table(lambda character: not character.isspace())
LETTERS_AND_DIGITS = _build_translation_table(bytes.isalnum)
LETTERS = _build_translation_table(bytes.isalpha)
PUNCTUATION = bytes(code if chr(code) in punctuation else SPACE for code in range(256))


class Words:
    """The words of some texts in a row; those of text ``t`` are ``offsets[t]`` up to ``offsets[t + 1]``."""

    def __init__(self, texts: Sequence[bytes], alphabet: bytes) -> None:
        self._data, text_starts = concat_texts(texts, alphabet)
        inside = self._data != SPACE
        self._edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.offsets = self._edges.searchsorted(text_starts) // 2

    def strings(self) -> pa.Array:
        """The words as byte strings."""
        bounds = np.append(self._edges, len(self._data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, summed over its pieces of eight bytes."""
        starts, ends = self._edges[::2], self._edges[1::2]
        pieces = (ends - starts + 7) >> 3
        at = starts.repeat(pieces) + 8 * concat_ranges(0, pieces)
        left = (ends.repeat(pieces) - at).view(np.uint64)
        eight_bytes = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        own_bytes = eight_bytes[at] << (64 - 8 * np.minimum(left, 8))
        return sum_segments(mix64(mix64(own_bytes) + left), counts_to_offsets(pieces))


def concat_texts(
    texts: Sequence[bytes], alphabet: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """The translated bytes of all texts, each between spaces, and where each starts and the last one ends."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(alphabet)
    return np.frombuffer(data, np.uint8), np.cumsum(
        [1, *(len(text) + 1 for text in texts)]
    )


def iter_batches(
    *columns: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[list[list[bytes]]]:
    """Columns of texts in runs of whole rows, each at most ``max_bytes`` and one row long. Null is empty."""
    columns = [column.cast(pa.large_binary()).fill_null(b"") for column in columns]
    sizes = (
        sum(pc.binary_length(column).to_numpy() for column in columns) + _BYTES_PER_ROW
    )
    for run in chunk_by_size(sizes, max_bytes):
        yield [column[run].to_pylist() for column in columns]


def make_text_udf(
    of_slice: Callable[..., pa.Array], schema: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A function of lists of texts as a Spark function of text columns, applied a slice at a time."""

    def of_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [of_slice(*texts) for texts in iter_batches(*columns, max_bytes=max_bytes)]
        )

    of_batch.__name__ = of_slice.__name__
    return arrow_udf(of_batch, schema)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Runs of consecutive items whose sizes, without the last, add up to less than ``limit``."""
    starts = np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.cumulative_sum(counts, include_initial=True)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` integers from ``starts[i]`` on, for all ``i`` in a row."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(counts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of integers, which may be empty."""
    return np.diff(counts_to_offsets(values)[offsets])


def mix64(bits: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    """The Arrow type that a function must return for a Spark type."""
    return to_arrow_type(DataType.fromDDL(ddl))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Named columns as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Consecutive runs of values as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
