"""Tests for periodic run detection. All repetitive texts here are synthetic."""

import random
import time
from itertools import product

import pytest

from larder.llm import queries_sql
from larder.llm.periodic_runs import (
    detect_runs,
    collapse_periodic_runs,
    with_periodic_runs,
)
from larder.llm.queries import compute_periodic_run_digests
from tests.helpers import assert_matches_sql, get_executed_plan, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    assert_columns_passed_through,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def find_runs_brute_force(words, min_repeats, min_words=0):
    """Return each maximal periodic run as (start, length, period), using its smallest period."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, min_repeats * period):
                    runs.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((*span, period) for span, period in runs.items())


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]


def assert_runs_detected(words):
    detected = sorted(detect_runs(words))
    assert [
        run for run in detected if run.length >= 3 * run.period
    ] == find_runs_brute_force(words, 3)
    assert set(detected) <= set(find_runs_brute_force(words, 2))


def test_detects_all_runs_of_three_periods_in_short_texts():
    for words in product("ab", repeat=13):
        assert_runs_detected(words)


def test_detects_nested_and_overlapping_runs():
    rng, fibonacci = random.Random(1), ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for words in [
        fibonacci[-1],
        *(generate_nested_repeats(rng, 3) for _ in range(120)),
    ]:
        assert_runs_detected(words)


def test_detects_run_at_any_block_offset():
    for period, start in product(range(1, 35), range(70)):
        words = [*range(-start, 0), *list(range(period)) * 3, "end"]
        assert list(detect_runs(words)) == [(start, 3 * period, period)]


def test_yields_run_as_soon_as_it_ends():
    words = iter("xabababayz")
    assert next(detect_runs(words)) == (1, 7, 2) and list(words) == ["z"]


@pytest.mark.parametrize(
    "words",
    ["a" * 150_000 + "b" + "a" * 150_000, "".join("a" * n + "b" for n in range(780))],
    ids=["halves", "stairs"],
)
def test_avoids_quadratic_time_on_nearly_periodic_texts(words):
    start_time = time.process_time()
    assert (
        sum(run.length for run in detect_runs(words) if run.period == 1)
        >= words.count("a") - 3
    )
    assert time.process_time() - start_time < 30


def test_collapse_preserves_first_period_and_whitespace(spark):
    expected_by_text = {
        " Go:\tla di\nla di\nla di\nla di la  END \n": " Go:\tla di  END \n",
        "no no no no no": "no no no no no",
        "No no no no no no": "No no no no no no",
        "😀 " * 6: "😀 ",
        "a b c " * 3 + "a b": "a b c " * 3 + "a b",
        ("ha " * 6 + "! ") * 4: "ha ! ",
    }
    collapsed_df = collapse_periodic_runs(
        create_documents_df(spark, enumerate(expected_by_text))
    )
    assert "Exchange" not in get_executed_plan(collapsed_df)
    assert to_tuples(collapsed_df) == list(enumerate(expected_by_text.values()))


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (0, 3)])
def test_edge_case_and_duplicate_rows_match_reference(spark, min_words, min_repeats):
    rng = random.Random(2)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, " ".join(generate_nested_repeats(rng, 3))) for n in range(30)),
    ] * 2
    df = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "1 AS runs", "2 AS collapsed"
    )
    actual = with_periodic_runs(df, min_words, min_repeats).collect()
    assert [row[:2] for row in actual] == rows and {
        row.collapsed for row in actual
    } == {2}
    assert_columns_passed_through(actual)
    for row in actual:
        words = WORD_PATTERN.findall(row.text or "")
        assert [tuple(run) for run in row.runs] == find_runs_brute_force(
            words, min_repeats, min_words
        )
        dropped_indices = {
            i
            for start, length, period in row.runs
            for i in range(start + period, start + length)
        }
        expected_text = " ".join(
            word for i, word in enumerate(words) if i not in dropped_indices
        )
        assert row.collapsed_text == (expected_text if dropped_indices else row.text)


def test_detects_long_period_at_end_of_long_text(spark):
    prefix = generate_text("opening", 200_000) + " begin "
    unit = generate_text("loop", 50_000)
    (row,) = with_periodic_runs(
        create_documents_df(spark, [(1, prefix + " ".join([unit] * 4))])
    ).collect()
    assert (
        row.runs == [(200_001, 200_000, 50_000)] and row.collapsed_text == prefix + unit
    )


def test_digests_match_sql(spark, data):
    digests_df = compute_periodic_run_digests(
        spark.read.parquet(f"{data}/documents.parquet")
    )
    assert get_executed_plan(digests_df).count("periodic_runs(") == 1
    assert_matches_sql(digests_df, queries_sql.PERIODIC_RUNS, data)


def test_handles_empty_input_and_rejects_low_min_repeats(spark):
    assert compute_periodic_run_digests(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        with_periodic_runs(create_documents_df(spark, []), min_repeats=2)
