import math
import random
from collections import Counter

import pytest

from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.queries import deduplicate_lines
from tests.helpers import assert_same_rows, read_parquet_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    assert_columns_passed_through,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def iter_line_runs(text, max_lines):
    lines = enumerate((text or "").split("\n"))
    non_blank_lines = [
        (number, line.strip(" \t\r\v\f"))
        for number, line in lines
        if WORD_PATTERN.search(line)
    ]
    for start in range(len(non_blank_lines)):
        for stop in range(start + 1, min(start + max_lines, len(non_blank_lines)) + 1):
            line_numbers, run = zip(*non_blank_lines[start:stop])
            yield run, range(line_numbers[0], line_numbers[-1] + 1), len(run) == len(
                non_blank_lines
            )


def deduplicate_lines_brute_force(rows, min_lines, min_words, min_occurrences=None):
    counts = Counter(
        run for _, text in set(rows) for run, _, _ in iter_line_runs(text, min_lines)
    )
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = (text or "").split("\n"), set()
        for run, line_numbers, is_whole_document in iter_line_runs(text, min_lines):
            is_long = (
                len(run) == min_lines
                or len(WORD_PATTERN.findall(" ".join(run))) >= min_words
            )
            if run in seen and (
                is_long
                or is_whole_document
                or counts[run] >= (min_occurrences or math.inf)
            ):
                removed.update(line_numbers)
            seen.add(run)
        deduplicated_text = text and "\n".join(
            line for number, line in enumerate(lines) if number not in removed
        )
        results[doc_id, text] = (doc_id, deduplicated_text, sorted(removed))
    return [results[row] for row in rows]


# When no line is frequent enough to be removed by count, the sliding windows must find every duplicate run.
@pytest.mark.parametrize("thresholds", [(3, 50, None), (5, 12, 10**6), (3, 50, 3)])
def test_matches_brute_force_when_lines_repeat_in_many_contexts(
    spark, nothing_is_light, thresholds
):
    rng = random.Random(1)
    lines = [
        "",
        "  ",
        *(generate_text(n, rng.choice([1, 2, 5, 30, 60])) for n in range(9)),
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(150)]
    long_text = "\n".join(f"line {n % 15_000}" for n in range(20_000))
    rows += [
        *EDGE_CASE_DOCUMENTS,
        rows[3],
        (200, long_text),
        (201, "x\n" * 30),
        (202, " line 7\r\nline 8\t\n\nline 9\nend"),
    ]
    result_df = drop_repeated_lines(create_documents_df(spark, rows), *thresholds)
    assert_same_rows(result_df, deduplicate_lines_brute_force(rows, *thresholds))


def test_preserves_first_occurrence_short_repeats_and_extra_columns(spark):
    passage = generate_text("passage", 51)
    rows = [
        (2, f"Thanks.\n{passage}\nsecond"),
        (1, f"Thanks.\nfirst\n{passage}"),
        (None, passage),
    ]
    output_rows = drop_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert {row.doc_id: row.text for row in output_rows} == {
        1: rows[1][1],
        2: "Thanks.\nsecond",
        None: "",
    }
    assert_columns_passed_through(output_rows)


def test_removes_entire_duplicate_run(spark):
    layouts = [
        ((5, 360, 7), "\n"),
        ((60, 1), "\n"),
        ((30, 30, 2), "\n"),
        ((1, 60, 1, 1), "\n"),
        ((60, 60, 60), "\n\n"),
    ]
    texts = [
        separator.join(
            generate_text((word_counts, n), count)
            for n, count in enumerate(word_counts)
        )
        for word_counts, separator in layouts
    ]
    rows = enumerate([*texts, *texts, f"own start\n{texts[0]}\nown end"])
    result_df = drop_repeated_lines(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result_df, enumerate([*texts, *[""] * len(texts), "own start\nown end"])
    )


def test_removes_frequent_lines_and_duplicate_short_documents(spark):
    cases = [
        (1, "one\nread more", "one\nread more"),
        (2, "read more\ntwo", "two"),
        (3, "three\n read more\nrare", "three\nrare"),
        *[(4, "rare\nfour", "rare\nfour")] * 3,
        (5, "short\n\ntext", "short\n\ntext"),
        (6, "short\n\ntext", ""),
        (7, "two", ""),
    ]
    result_df = drop_repeated_lines(
        create_documents_df(spark, [(n, text) for n, text, _ in cases]),
        min_occurrences=3,
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), [(n, expected) for n, _, expected in cases]
    )


def test_different_functions_keep_their_closing_braces(spark):
    rows = [(n, f"int f{n}() {{\n    return {n};\n}}") for n in range(3)]
    assert_same_rows(
        drop_repeated_lines(create_documents_df(spark, rows)).select("doc_id", "text"),
        rows,
    )


def test_query_matches_brute_force(spark, data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(data, "documents")
    ]
    assert_same_rows(
        deduplicate_lines(spark, data).drop("n_removed_lines"),
        deduplicate_lines_brute_force(rows, 3, 50),
    )


def test_empty_table(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []
