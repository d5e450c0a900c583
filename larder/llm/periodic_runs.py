"""Detect periodically repeating word sequences and collapse each to its first period.

A *run* is a maximal sequence in which words ``period`` positions apart are equal, where ``period`` is the
smallest such distance. Words are split on ASCII whitespace and compared exactly.

Each text is processed online, one word at a time, using dyadic square catchers (based on Kosolobov 2014). When a block
of 1, 2, 4, ... words is complete, a catcher starts at its end and scans twice as many subsequent words for a *square*
(tandem repeat): the words after the block repeat those before its end. One catcher per block size is active, and every
run of three periods contains a square that one of them detects. A new square opens a run or merges into an open one.
No shuffle is needed, and running time is near-linear for any period length.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from larder.llm.words import ddl_to_arrow_type, make_text_udf

MIN_WORDS = 6
MIN_REPEATS = 4

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
_SPACED_WORD_PATTERN = re.compile(rb"\s*\S+")

# A polynomial hash rules out a square in constant time. Hash matches are verified word by word.
_BASE, _PRIME = 1_000_003, 1_000_000_007


class PeriodicRun(NamedTuple):
    """A run's zero-based start index, length and smallest period, all measured in words."""

    start: int
    length: int
    period: int


def with_periodic_runs(
    documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add each text's ``runs`` of at least ``min_words`` words and ``min_repeats`` periods, and ``collapsed_text``.

    Runs are sorted by start, then period, and may overlap or nest. Collapsing removes only the words after each
    run's first period, along with their leading whitespace. Texts are never truncated. Null, empty or blank
    texts have no runs and are left unchanged. Rows are processed independently, so null ids and duplicate rows
    need no special handling. Empty input produces empty output.
    """
    result = _detect_periodic_runs(min_words, min_repeats)
    return documents.withColumns(
        {"runs": result["runs"], "collapsed_text": _get_collapsed_text(result)}
    )


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Replace ``text`` with its collapsed form (see ``with_periodic_runs``), leaving other columns unchanged."""
    return documents.withColumn(
        "text", _get_collapsed_text(_detect_periodic_runs(min_words, min_repeats))
    )


def detect_runs(words: Iterable[bytes]) -> Iterator[PeriodicRun]:
    """Yield each run as soon as it ends. Finds all runs of three or more periods, and some with only two."""
    seen, catchers, open_runs = [], {}, []
    ends_in_square = _make_tandem_repeat_check(seen)
    for end, word in enumerate(words, 1):
        seen.append(word)
        if open_runs:
            for start, period in [
                run for run in open_runs if word != seen[-1 - run[1]]
            ]:
                open_runs.remove((start, period))
                yield PeriodicRun(start, end - 1 - start, period)
        if word in catchers.values():
            for period in [
                (end - 1 - size) % (2 * size) + 1
                for size, last_word in catchers.items()
                if last_word == word
            ]:
                start = end - 2 * period
                if (
                    start >= 0
                    and not _is_covered_by_open_run(open_runs, start, period)
                    and ends_in_square(period)
                ):
                    while start and seen[start - 1] == seen[start - 1 + period]:
                        start -= 1
                    open_runs.append((start, period))
        # The largest block ending here replaces the catcher of its size, which now waits for this word to recur.
        catchers[end & -end] = word
    for start, period in open_runs:
        yield PeriodicRun(start, len(seen) - start, period)


def _is_covered_by_open_run(
    open_runs: list[tuple[int, int]], start: int, period: int
) -> bool:
    """Return whether an open run with the same or a shorter period already covers the square at ``start``."""
    for run_start, run_period in open_runs:
        if run_start <= start and run_period <= period:
            return True
    return False


def _make_tandem_repeat_check(seen: list[bytes]) -> Callable[[int], bool]:
    """Return a predicate for whether a growing list ends in a square of a given period. Words are hashed lazily."""
    hashes, powers = [0], [1]

    def ends_in_square(period: int) -> bool:
        centre = len(seen) - period
        start = len(seen) - 2 * period
        if (
            seen[start] != seen[centre]
            or seen[start + period // 2] != seen[centre + period // 2]
        ):
            return False
        for word in seen[len(hashes) - 1 :]:
            hashes.append((hashes[-1] * _BASE + hash(word)) % _PRIME)
            powers.append(powers[-1] * _BASE % _PRIME)
        difference = (
            hashes[-1]
            - hashes[centre]
            - (hashes[centre] - hashes[start]) * powers[period]
        )
        return difference % _PRIME == 0 and seen[start:centre] == seen[centre:]

    return ends_in_square


def _detect_periodic_runs(min_words: int, min_repeats: int) -> Column:
    """Return a struct of the ``runs`` in ``text`` and its ``collapsed`` form, which is null if there are no runs."""
    if min_repeats < 3:
        raise ValueError("only runs of three periods or more are certain to be caught")
    arrow_type = ddl_to_arrow_type(_RESULT_SCHEMA)

    def process_text(text: bytes) -> tuple[list[PeriodicRun], bytes | None]:
        detected_runs = detect_runs(text.split())
        runs = sorted(
            run
            for run in detected_runs
            if run.length >= max(min_words, min_repeats * run.period)
        )
        return runs, _collapse_runs(text, runs) if runs else None

    def periodic_runs(texts: Sequence[bytes]) -> pa.Array:
        return pa.array(map(process_text, texts), arrow_type)

    return make_text_udf(periodic_runs, _RESULT_SCHEMA)("text")


def _collapse_runs(text: bytes, runs: Iterable[PeriodicRun]) -> bytes:
    body = text.rstrip()
    words = _SPACED_WORD_PATTERN.findall(body)
    keep_mask = bytearray([True]) * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return b"".join(compress(words, keep_mask)) + text[len(body) :]


def _get_collapsed_text(result: Column) -> Column:
    return coalesce(result["collapsed"].cast("string"), "text")
