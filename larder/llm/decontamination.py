"""Detect verbatim test set passages in training documents, using suffix arrays over the training text.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per shard
and binary-searches it for every suffix of every test item. Words outside the items' vocabulary cannot match,
so they act as separators, which keeps sorting cheap. With a single block of items the corpus is scanned once
and never shuffled. Each additional block adds a scan that keeps only its matches, and all are joined back once.

Words are runs of ASCII letters, digits and non-ASCII characters, compared exactly after lowercasing A-Z.
Null texts have no words and match nothing; texts are searched in full regardless of length.
Every document row gets its own result, regardless of its id. Items are deduplicated, and a null item id
becomes the empty string. An empty documents table produces no rows, and an empty items table no matches.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat, explode

from larder.functions.sql import aliased_columns
from larder.llm.suffix_array import SuffixArray
from larder.llm.tables import MISSING_ID, join_staged_table
from larder.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    to_list_array,
    to_struct_array,
    chunk_by_size,
    concat_ranges,
    iter_batches,
    make_text_udf,
)
from larder.sources.scratch import staged

MIN_MATCH_WORDS = 10
SHARD_BYTES = 4 * 2**20

# Maximum size of a broadcast block of items, unless it holds a single item. Each block requires a corpus scan.
BLOCK_BYTES = 8 * 2**20

_OCCURRENCES_PER_STEP = 2**19
_OVERLAP_SCHEMA = "n_words bigint, spans array<struct<start bigint, end bigint>>, item_ids array<string>, longest bigint"
_LOCATIONS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, item_id string, item_start bigint"
)
_TEXT_DIGEST = "unhex(sha2(document.text, 256))"
_LONGEST_MATCH_SCHEMA = (
    "item_id string, item_start bigint, length bigint, doc_id bigint, start bigint"
)


def build_contamination_report(
    documents: DataFrame, items: DataFrame, min_words: int = MIN_MATCH_WORDS
) -> DataFrame:
    """Return each document's matched word count (``n_hit``), sorted ``item_ids`` and ``longest_match``.

    A match must span at least ``min_words`` of a test item's ``text``, or the whole item. A passage shared by many
    items is located once, so row size scales with occurrences plus items rather than with their product.
    """
    max_end_expr = "greatest(seen.reach, span.end)"
    covered_words_expr = (
        "aggregate(sort_array(flatten(overlaps.spans)), struct(0L AS words, 0L AS reach), (seen, span) -> "
        f"struct(seen.words + {max_end_expr} - greatest(seen.reach, span.start) AS words, {max_end_expr} AS reach)).words"
    )
    return _with_overlaps(
        documents.select("doc_id", "text"), items, min_words
    ).selectExpr(
        "document.doc_id",
        "overlaps[0].n_words AS n_words",
        f"{covered_words_expr} AS n_hit",
        "sort_array(array_distinct(flatten(overlaps.item_ids))) AS item_ids",
        "array_max(overlaps.longest) AS longest_match",
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, min_words: int = MIN_MATCH_WORDS
) -> DataFrame:
    """Return the documents that match no test item, preserving all columns."""
    return (
        _with_overlaps(documents, items, min_words)
        .where("array_max(overlaps.longest) = 0")
        .select("document.*")
    )


def find_match_locations(
    documents: DataFrame, items: DataFrame, min_words: int = MIN_MATCH_WORDS
) -> DataFrame:
    """Return one row per maximal match, with its ``start``, ``length`` and ``item_start``.

    All are measured in words, and offsets are zero-based. A passage produces one row per occurrence and matching item.
    """

    def locate_block_matches(block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch["doc_id"]
                for (shard_texts,) in iter_batches(
                    batch["text"], max_bytes=SHARD_BYTES
                ):
                    yield from block.value.maximal_matches(doc_ids, shard_texts)
                    doc_ids = doc_ids[len(shard_texts) :]

        return documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
            search_partition, _LOCATIONS_SCHEMA
        )

    staged_results, last_block = _search_all_but_last_block(
        locate_block_matches, items, min_words
    )
    return reduce(DataFrame.union, staged_results, locate_block_matches(last_block))


def find_longest_matches(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``length`` and one location of the longest match for each test suffix whose first word occurs.

    Unlike ``find_match_locations``, this has no minimum length, so it shows how close each item is to being leaked.
    """
    texts = documents.selectExpr(
        f"coalesce(bigint(doc_id), {MISSING_ID}) AS doc_id", "text"
    )
    staged_results, last_block = _search_all_but_last_block(
        lambda block: _find_longest_matches_per_partition(texts, block), items, 1
    )
    partition_matches = reduce(
        DataFrame.union,
        staged_results,
        _find_longest_matches_per_partition(texts, last_block),
    )
    return (
        partition_matches.groupBy("item_id", "item_start")
        .agg(*aliased_columns(best="min(struct(-length AS shortness, doc_id, start))"))
        .selectExpr(
            "item_id",
            "item_start",
            "-best.shortness AS length",
            f"nullif(best.doc_id, {MISSING_ID}) AS doc_id",
            "best.start",
        )
    )


class _TokenSequences:
    """Texts encoded as token ids, with 0 for out-of-vocabulary words and as a separator after each text."""

    def __init__(self, words: Words, vocabulary: pa.Array) -> None:
        self.counts = np.diff(words.offsets)
        self.starts = words.offsets + np.arange(len(words.offsets))
        self.ids = np.zeros(self.starts[-1], np.int32)
        vocab_idx = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
        self.ids[concat_ranges(self.starts[:-1], self.counts)] = vocab_idx + 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat token positions to text indices and word offsets within those texts."""
        text_idx = self.starts.searchsorted(positions, "right") - 1
        return text_idx, positions - self.starts[text_idx]


class _ItemBlock:
    """Suffixes of a block of test items, sorted so that lookups traverse a shard's suffix array in order.

    A suffix's *window* is the minimum number of words required for a match.
    """

    def __init__(
        self, item_ids: pa.Array, texts: Sequence[bytes], min_words: int
    ) -> None:
        words = Words(texts, LETTERS_AND_DIGITS)
        self.item_ids = item_ids
        self.vocabulary = words.strings().unique()
        self.items = items = _TokenSequences(words, self.vocabulary)
        self.suffixes = SuffixArray(items.ids, len(self.vocabulary))
        self.min_words = min_words
        self.starts, self.keys = self.suffixes.order, self.suffixes.keys
        item_idx, offsets = items.locate(self.starts)
        self.lengths = items.counts[item_idx] - offsets
        self.windows = np.minimum(items.counts[item_idx], min_words)
        unused_words = np.maximum(self.suffixes.key_words - self.windows, 0)
        self.past_window = (1 << len(self.vocabulary).bit_length() * unused_words) - 1

    def index(self, texts: Sequence[bytes]) -> tuple[_TokenSequences, SuffixArray]:
        """Encode a shard of training texts and build its suffix array."""
        shard = _TokenSequences(Words(texts, LETTERS_AND_DIGITS), self.vocabulary)
        return shard, SuffixArray(shard.ids, len(self.vocabulary))

    def overlaps(self, texts: Sequence[bytes]) -> pa.Array:
        """Return an ``_OVERLAP_SCHEMA`` struct per text: word count, matched spans, item ids and longest match."""
        shard, suffixes = self.index(texts)
        test_idx, first_ranks, counts = self._windows_in(suffixes)
        _, unique_idx, test_window_idx = np.unique(
            [first_ranks, self.windows[test_idx]],
            axis=1,
            return_index=True,
            return_inverse=True,
        )
        ranks = concat_ranges(first_ranks[unique_idx], counts[unique_idx])
        window_idx = np.arange(len(unique_idx)).repeat(counts[unique_idx])
        positions = suffixes.order[ranks]
        widths = self.windows[test_idx[unique_idx]][window_idx]
        text_idx = shard.locate(positions)[0]

        size = len(shard.ids)
        separators = np.flatnonzero(shard.ids == 0)
        coverage = (
            np.bincount(positions, minlength=size)
            - np.bincount(positions + widths, minlength=size)
        ).cumsum()
        starts, ends = (
            np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2).T
        )
        spans = to_struct_array(
            start=shard.locate(starts)[1], end=shard.locate(ends)[1]
        )

        max_lengths = separators[separators.searchsorted(positions)] - positions
        longest = np.zeros(len(texts), np.int64)
        lengths, _ = self.suffixes.longest(
            shard.ids, positions, max_lengths, suffixes.keys[ranks]
        )
        np.maximum.at(
            longest, text_idx, np.where(lengths >= self.min_words, lengths, widths)
        )

        matched_text_idx, matched_item_idx = _find_matching_pairs(
            window_idx,
            text_idx,
            test_window_idx,
            self.items.locate(self.starts[test_idx])[0],
        )
        return to_struct_array(
            n_words=shard.counts,
            spans=to_list_array(spans, starts.searchsorted(shard.starts)),
            item_ids=to_list_array(
                self.item_ids.take(matched_item_idx),
                matched_text_idx.searchsorted(np.arange(len(texts) + 1)),
            ),
            longest=longest,
        )

    def maximal_matches(
        self, doc_ids: pa.Array, texts: Sequence[bytes]
    ) -> Iterator[pa.RecordBatch]:
        """Yield all maximal matches as ``_LOCATIONS_SCHEMA`` batches of bounded size."""
        shard, suffixes = self.index(texts)
        for positions, lengths, item_positions in self._extended(
            suffixes, *self._windows_in(suffixes)
        ):
            (text_idx, start), (item_idx, item_start) = shard.locate(
                positions
            ), self.items.locate(item_positions)
            item_columns = {
                "item_id": self.item_ids.take(item_idx),
                "item_start": item_start,
            }
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(text_idx),
                    "start": start,
                    "length": lengths,
                    **item_columns,
                }
            )

    def longest_in(self, suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of the longest match for each test suffix."""
        return suffixes.longest(self.items.ids, self.starts, self.lengths, self.keys)

    def _windows_in(
        self, suffixes: SuffixArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate test suffix indices, with the first rank and count of shard suffixes matching each window."""
        low = suffixes.keys.searchsorted(self.keys & ~self.past_window)
        high = suffixes.keys.searchsorted(self.keys | self.past_window, "right")
        test_idx = np.flatnonzero((low < high) & (self.lengths >= self.windows))
        queries = (self.items.ids, self.starts[test_idx], self.windows[test_idx])
        first_ranks = suffixes.bisect(*queries, low[test_idx], high[test_idx], "left")
        return (
            test_idx,
            first_ranks,
            suffixes.bisect(*queries, first_ranks, high[test_idx], "right")
            - first_ranks,
        )

    def _extended(
        self,
        suffixes: SuffixArray,
        test_idx: np.ndarray,
        first_ranks: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the position, full length and item position of matches that cannot be extended to the left."""
        for chunk in chunk_by_size(counts, _OCCURRENCES_PER_STEP):
            match_test_idx = test_idx[chunk].repeat(counts[chunk])
            positions = suffixes.order[concat_ranges(first_ranks[chunk], counts[chunk])]
            previous_ids = self.items.ids[self.starts[match_test_idx] - 1]
            is_left_maximal = (previous_ids == 0) | (
                previous_ids != suffixes.ids[positions - 1]
            )
            match_test_idx = match_test_idx[is_left_maximal]
            positions = positions[is_left_maximal]
            lengths = suffixes.common_prefix(
                positions,
                self.items.ids,
                self.starts[match_test_idx],
                self.lengths[match_test_idx],
            )
            yield np.stack([positions, lengths, self.starts[match_test_idx]])


class _PickleByValue:
    """Wrapper that unpickles to its value, classes included. A plain broadcast needs them importable on executors."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _broadcast_blocks(items: DataFrame, min_words: int) -> Iterator[Broadcast]:
    """Yield broadcast item blocks, splitting oversized ones in two by row hash. No items yields one empty block."""
    distinct_items = (
        items.selectExpr("coalesce(string(item_id), '') AS item_id", "binary(text)")
        .dropna()
        .distinct()
    )
    pending = [(distinct_items, 0)]
    while pending:
        block_df, depth = pending.pop()
        count, size_bytes = block_df.selectExpr(
            "count(*)", "sum(octet_length(item_id) + octet_length(text) + 8)"
        ).first()
        if count > 1 and size_bytes > BLOCK_BYTES:
            split_condition = f"xxhash64({depth}, item_id, text) < 0"
            pending += [
                (block_df.where(split_condition), depth + 1),
                (block_df.where(f"NOT {split_condition}"), depth + 1),
            ]
        elif count or not depth:
            table = block_df.toArrow()
            item_ids = table["item_id"].combine_chunks().cast(pa.string())
            item_block = _ItemBlock(item_ids, table["text"].to_pylist(), min_words)
            yield items.sparkSession.sparkContext.broadcast(_PickleByValue(item_block))


def _search_all_but_last_block(
    search: Callable[[Broadcast], DataFrame], items: DataFrame, min_words: int
) -> tuple[list[DataFrame], Broadcast]:
    """Return staged results for all but the last item block, plus the last block for the caller to search lazily.

    Each broadcast is destroyed once its result is staged, so at most two exist at a time regardless of item count.
    """
    blocks = _broadcast_blocks(items, min_words)
    results = []
    block = next(blocks)
    for next_block in blocks:
        results.append(staged(search(block)))
        block.destroy()
        block = next_block
    return results, block


def _find_matching_pairs(
    text_window_idx: np.ndarray,
    text_idx: np.ndarray,
    item_window_idx: np.ndarray,
    item_idx: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Join texts to items on window index and return the distinct (text, item) index pairs, sorted."""
    text_window_idx, text_idx = np.divmod(
        np.unique(text_window_idx << 32 | text_idx), 2**32
    )
    item_window_idx, item_idx = np.divmod(
        np.unique(item_window_idx << 32 | item_idx), 2**32
    )
    starts = text_window_idx.searchsorted(item_window_idx)
    pairs = np.empty(0, np.int64)
    counts = text_window_idx.searchsorted(item_window_idx, "right") - starts
    for chunk in chunk_by_size(counts, _OCCURRENCES_PER_STEP):
        pairs = np.union1d(
            pairs,
            text_idx[concat_ranges(starts[chunk], counts[chunk])] << 32
            | item_idx[chunk].repeat(counts[chunk]),
        )
    return np.divmod(pairs, 2**32)


def _compute_block_overlap(block: Broadcast) -> Column:
    def overlaps(texts: Sequence[bytes]) -> pa.Array:
        return block.value.overlaps(texts)

    return make_text_udf(overlaps, _OVERLAP_SCHEMA, SHARD_BYTES)("document.text")


def _with_overlaps(documents: DataFrame, items: DataFrame, min_words: int) -> DataFrame:
    """Return each ``document`` with its ``overlaps`` across item blocks. No task loads more than one block."""
    keyed_df = documents.selectExpr("struct(*) AS document").selectExpr(
        "document", f"{_TEXT_DIGEST} AS digest"
    )

    def find_block_matches(block: Broadcast) -> DataFrame:
        # Wrap the UDF in explode so that the filter does not evaluate it a second time for every text.
        overlaps_df = keyed_df.select(
            "digest", explode(array(_compute_block_overlap(block))).alias("overlap")
        )
        return staged(
            overlaps_df.where("overlap.longest > 0").dropDuplicates(["digest"])
        )

    staged_results, last_block = _search_all_but_last_block(
        find_block_matches, items, min_words
    )
    overlaps = array(_compute_block_overlap(last_block))
    if staged_results:
        by_digest = reduce(DataFrame.union, staged_results).groupBy("digest")
        keyed_df = join_staged_table(
            keyed_df,
            staged(by_digest.agg(*aliased_columns(earlier="collect_list(overlap)"))),
            "digest",
            how="left",
        )
        overlaps = concat(overlaps, coalesce("earlier", array()))
    return keyed_df.select("document", overlaps.alias("overlaps"))


def _find_longest_matches_per_partition(
    texts: DataFrame, block: Broadcast
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_block = block.value
        best_matches = np.zeros((3, len(item_block.starts)), np.int64)
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for (shard_texts,) in iter_batches(batch["text"], max_bytes=SHARD_BYTES):
                shard, suffixes = item_block.index(shard_texts)
                lengths, positions = item_block.longest_in(suffixes)
                text_idx, starts = shard.locate(positions)
                best_matches = np.where(
                    lengths > best_matches[0],
                    [lengths, doc_ids[text_idx], starts],
                    best_matches,
                )
                doc_ids = doc_ids[len(shard_texts) :]
        item_idx, item_start = item_block.items.locate(item_block.starts)
        item_columns = {
            "item_id": item_block.item_ids.take(item_idx),
            "item_start": item_start,
        }
        yield pa.record_batch(
            item_columns | dict(zip(("length", "doc_id", "start"), best_matches))
        ).filter(best_matches[0] > 0)

    return texts.mapInArrow(search_partition, _LONGEST_MATCH_SCHEMA)
