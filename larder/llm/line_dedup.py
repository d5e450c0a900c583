"""Deduplicate runs of lines across a corpus using winnowing over line hashes.

A *window* is a run of up to ``min_lines`` lines that meets the line or word threshold. Its minimum line hash is its
fingerprint (Schleimer, Wilkerson and Aiken, 2003), so two copies of a window always select the same
line. Each fingerprint is joined only to its first occurrence, which keeps the join linear however
often a passage repeats, and the match is extended in both directions. Windows inside the match are
removed, and overlapping windows cover runs of any length. If a line first occurred in a different
context, the windows that its match does not cover are compared with each other.
Runs too short to be a window are counted exactly, to find duplicate short documents and, optionally, frequent lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from larder.functions.sql import literal, aliased_columns
from larder.llm.expressions import let, total, word_count
from larder.llm.tables import (
    join_staged_table,
    build_document_key,
    join_documents,
    find_duplicate_key_rows,
)
from larder.sources.scratch import staged

MIN_LINES = 3
MIN_WORDS = 50

_DOCUMENT_KEY = build_document_key("text")
_TRIM_CHARS = literal(" \t\r\v\f")


def drop_repeated_lines(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_occurrences: int | None = None,
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_words`` words from ``text``, keeping the first.

    A shorter duplicate run is removed only if it spans its entire document or occurs at least ``min_occurrences``
    times. The latter also removes lines such as a closing brace, so it is disabled by default.
    Occurrences are ordered by ``doc_id`` (nulls last) and then by line, so duplicates within a document count too.
    The zero-based numbers of removed lines are added as ``removed_lines``. Lines are trimmed and compared by 64-bit
    hash. Blank lines are ignored when matching and removed only inside a run. No rows are dropped: a fully duplicated
    text becomes empty and a null text stays null. Rows with the same id and text count as one document and get the
    same result. Texts are never truncated, and empty input produces an empty DataFrame.
    """
    if min_lines < 2:
        raise ValueError(
            "min_lines must be at least 2; use min_words=1 to delete every repeated line"
        )
    hashed = staged(
        documents.selectExpr(
            f"{_DOCUMENT_KEY} AS key", f"{_hash_nonblank_lines('text')} AS lines"
        )
    )
    fingerprints = staged(
        hashed.selectExpr(
            "key", f"inline({_select_fingerprints(min_lines, min_words)})"
        )
    )
    short_runs = staged(
        hashed.selectExpr(
            "key", f"inline({_enumerate_short_runs(min_lines, min_words)})"
        )
    )
    # Most documents lose only a line or two, and a short string takes less space in the join than an array.
    removals = staged(
        _find_duplicate_windows(fingerprints)
        .union(_find_duplicate_short_runs(short_runs, min_occurrences))
        .selectExpr("key", "explode(sequence(first_line, last_line)) AS line")
        .groupBy("key")
        .agg(
            *aliased_columns(
                numbers="array_join(CAST(sort_array(collect_set(line)) AS array<string>), ',')"
            )
        )
    )
    remaining_text = let(
        "array_join(transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line]), '\\n')",
        lines="split(document.text, '\\n')",
    )
    cleaned = (
        col("document")
        .withField(
            "text", expr(f"IF(removed IS NULL, document.text, {remaining_text})")
        )
        .withField("removed_lines", expr("coalesce(removed, array())"))
    )
    return (
        join_documents(documents, _DOCUMENT_KEY, removals, "left")
        .selectExpr("document", "CAST(split(numbers, ',') AS array<int>) AS removed")
        .select(cleaned.alias("document"))
        .select("document.*")
    )


def _hash_nonblank_lines(text: str) -> str:
    """Build SQL for an array of each non-blank line's ``number``, ``hash`` and word count (``words``)."""
    line_struct = f"struct(number, xxhash64(btrim(line, {_TRIM_CHARS})) AS hash, {word_count('line')} AS words)"
    return f"filter(transform(split({text}, '\\n'), (line, number) -> {line_struct}), line -> line.words > 0)"


def _meets_window_threshold(min_lines: int, min_words: int) -> str:
    """Build a SQL predicate for whether the first ``length`` lines of ``run`` form a window."""
    return f"(length = {min_lines} OR {total('slice(run.words, 1, length)')} >= {min_words})"


def _enumerate_runs(run_expr: str, max_length: int, condition: str) -> str:
    """Build SQL evaluating ``run_expr`` for each ``start`` in ``lines`` and ``length`` that meets ``condition``."""
    runs_at_start = let(
        f"transform(filter(sequence(1, size(run)), length -> {condition}), length -> {run_expr})",
        run=f"transform(sequence(start, least(start + {max_length}, size(lines)) - 1), at -> lines[at])",
    )
    return f"transform(lines, (line, start) -> {runs_at_start})"


def _enumerate_short_runs(min_lines: int, min_words: int) -> str:
    """Build SQL for the runs in ``lines`` below the window threshold; ``whole`` flags runs that span the text."""
    run_struct = (
        "struct(xxhash64(slice(run.hash, 1, length)) AS content, length = size(lines) AS whole, "
        "run[0].number AS first_line, run[length - 1].number AS last_line)"
    )
    return f"flatten({_enumerate_runs(run_struct, min_lines, 'NOT ' + _meets_window_threshold(min_lines, min_words))})"


def _select_fingerprints(min_lines: int, min_words: int) -> str:
    """Build SQL for the fingerprints of ``lines``, each with surrounding hashes and the windows that selected it."""
    window = let(
        "struct(start + lowest AS anchor, lowest AS back, length - 1 - lowest AS ahead, "
        "run[0].number AS first_line, run[length - 1].number AS last_line)",
        lowest="int(array_position(run.hash, array_min(slice(run.hash, 1, length)))) - 1",
    )
    context_offsets = f"sequence(1, {min_lines - 1})"
    nearby_windows = f"flatten(transform(sequence(greatest(at - {min_lines - 1}, 0), at), start -> windows[start]))"
    fingerprint_struct = (
        "struct(lines[at].hash AS fingerprint, lines[at].number AS line, "
        f"transform({context_offsets}, step -> get(lines, at - step).hash) AS before, "
        f"transform({context_offsets}, step -> get(lines, at + step).hash) AS after, "
        f"filter({nearby_windows}, near -> near.anchor = at) AS windows)"
    )
    return let(
        f"transform(array_distinct(flatten(windows).anchor), at -> {fingerprint_struct})",
        windows=_enumerate_runs(
            window, min_lines, _meets_window_threshold(min_lines, min_words)
        ),
    )


def _find_duplicate_windows(fingerprints: DataFrame) -> DataFrame:
    """Return the ``key``, ``first_line`` and ``last_line`` of every window that duplicates an earlier one."""
    windows = staged(
        _find_later_occurrences(fingerprints, "fingerprint", "key, line, before, after")
        .selectExpr(
            "*",
            f"{_match_extension_length('before')} AS matched_back",
            f"{_match_extension_length('after')} AS matched_ahead",
        )
        .selectExpr("*", "inline(windows)")
        .selectExpr(
            "key",
            "first_line",
            "last_line",
            "back <= matched_back AND ahead <= matched_ahead AS covered",
            "xxhash64(reverse(slice(before, 1, back)), fingerprint, slice(after, 1, ahead)) AS content",
        )
    )
    duplicates = _find_later_occurrences(
        windows.where("NOT covered"), "content", "key, first_line"
    )
    return (
        windows.where("covered")
        .union(duplicates.select(windows.columns))
        .select("key", "first_line", "last_line")
    )


def _find_duplicate_short_runs(
    runs: DataFrame, min_occurrences: int | None
) -> DataFrame:
    """Return the ``key`` and line range of every duplicate short run that is frequent or spans its document."""
    is_frequent = (
        "false"
        if min_occurrences is None
        else f"count(DISTINCT key, first_line) >= {min_occurrences}"
    )
    duplicates = _find_later_occurrences(
        runs, "content", "key, first_line", is_frequent=is_frequent
    )
    return duplicates.where("whole OR is_frequent").select(
        "key", "first_line", "last_line"
    )


def _find_later_occurrences(
    df: DataFrame, group_key: str, order_by: str, **aggregates: str
) -> DataFrame:
    """Return all but the first row per ``group_key``, adding the first row's ``order_by`` values as ``earliest``."""
    df = find_duplicate_key_rows(df, group_key)
    first_occurrences = staged(
        df.groupBy(group_key).agg(
            *aliased_columns(earliest=f"min(struct({order_by}))", **aggregates)
        )
    )
    return join_staged_table(df, first_occurrences, group_key).where(
        f"struct({order_by}) != earliest"
    )


def _match_extension_length(side: str) -> str:
    """Build SQL counting the consecutive lines on one side of a fingerprint that match its first occurrence."""
    line_matches = f"zip_with({side}, earliest.{side}, (own, other) -> coalesce(own = other, false))"
    return f"array_position(concat({line_matches}, array(false)), false) - 1"
