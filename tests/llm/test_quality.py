import random
import re
from collections import Counter

from larder.llm.quality import (
    BOILERPLATE_PHRASES,
    QualityRules,
    clean_documents,
    with_quality,
)
from larder.llm.queries import assess_document_quality
from larder.llm.queries_sql import QUALITY_COUNTS
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    read_parquet_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    assert_columns_passed_through,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def fails_reference_line_check(line, is_at_edge):
    boilerplate_chars = sum(
        map(len, re.findall(rf"(?i)\b(?:{'|'.join(BOILERPLATE_PHRASES)})\b", line))
    )
    return bool(WORD_PATTERN.search(line)) and (
        len(re.findall(" [|>»›·•/] ", line)) >= max(2, len(line) / 30)
        or (
            len(line) <= 120
            and 10 * boilerplate_chars >= (3 if is_at_edge else 5) * len(line)
        )
        or not re.search(r"[.!?:;](?:\s|$)", line)
        or len(re.findall("[#*$%&~^=_!?]", line)) > max(3, 0.12 * len(line))
    )


def plain_verdict(text):
    lines = text.split("\n")
    clean_lines = [
        line
        for i, line in enumerate(lines)
        if not fails_reference_line_check(line, i < 2 or i >= len(lines) - 2)
    ]
    removed_fraction = (len("".join(lines)) - len("".join(clean_lines))) / max(
        1, len("".join(lines))
    )
    return not compute_reference_counts(text)[
        -1
    ] and removed_fraction <= 0.3, "\n".join(clean_lines)


def test_quality_matches_reference_and_keeps_sentences_with_incidental_boilerplate_phrases(
    spark,
):
    sentences = [
        "The mill was powered by water until 1920.",
        "Children who read more learn faster.",
    ]
    noise_lines = [
        "Example Pantry Ltd, 2020. All rights reserved.",
        "Read more.",
        "a | b | c.",
        "BUY!! NOW!!",
        "",
        "no end",
    ]
    rng, texts = random.Random(1), [*sentences]
    for n in range(150):
        candidates = [
            *sentences,
            *noise_lines,
            *(generate_text((n, i), 25) + "." for i in range(4)),
        ]
        texts.append("\n".join(rng.sample(candidates, rng.randint(1, 12))))
    actual = (
        with_quality(create_documents_df(spark, enumerate(texts)))
        .select("quality.kept", "quality.clean_text")
        .collect()
    )
    assert list(map(tuple, actual)) == list(map(plain_verdict, texts)) and {
        row.kept for row in actual
    } == {False, True}
    assert [row.clean_text for row in actual[:2]] == sentences


def test_counts_match_reference(spark):
    texts = [
        "a",
        "a a a",
        "a a a a",
        "a b c\na b c\n\n\na b c \n<#|>",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 300, 6),
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (0, "a"),
        (20, generate_text("long", 150_000, 120)),
    ]
    result_df = (
        with_quality(create_documents_df(spark, rows))
        .select("doc_id", "quality.*")
        .select("doc_id", *COUNT_COLUMNS)
    )
    assert_same_rows(
        result_df,
        [(doc_id, *compute_reference_counts(text or "")) for doc_id, text in rows],
    )


def test_reports_failed_rule_for_each_line(spark):
    expected_by_line = {
        "A plain sentence.": None,
        'He said "stop!"': None,
        "One sentence ends. And one is cut": None,
        "这是一个句子。": None,
        "   ": None,
        "Either a | b or c | d may stand in a long sentence that is about something else entirely.": None,
        "Home | News | About us.": "navigation",
        "Start > Shop > Shoes": "navigation",
        "This site uses COOKIES.": "boilerplate",
        "The design involves no such phrase.": None,
        "no sentence ends here": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "word### other$$$ end.": "punctuation",
    }
    result_df = create_documents_df(spark, enumerate(expected_by_line)).selectExpr(
        "text", QualityRules().failure("text")
    )
    assert dict(result_df.collect()) == expected_by_line


def test_removes_failed_lines_and_rejects_documents_over_removal_threshold(spark):
    body = generate_text("body", 60) + "."
    rows = [
        (1, f"Home | News | About\n{body}\n\nPrivacy policy."),
        (2, f"{body}\n{generate_text('list', 40)}"),
        (3, None),
    ]
    cleaned_df = clean_documents(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert [(row.doc_id, row.text) for row in cleaned_df.collect()] == [
        (1, f"{body}\n")
    ]
    assert_columns_passed_through(cleaned_df.collect())
    assert clean_documents(create_documents_df(spark, [])).collect() == []


def test_query_matches_sql_and_labels_without_python_udf_or_shuffle(spark, data):
    quality_df = assess_document_quality(spark, data)
    assert "Python" not in get_executed_plan(
        quality_df
    ) and "Exchange" not in get_executed_plan(quality_df)
    assert_matches_sql(
        quality_df.select("doc_id", *COUNT_COLUMNS), QUALITY_COUNTS, data
    )
    kept_by_doc_id = dict(
        quality_df.where("n_words >= 50").select("doc_id", "kept").collect()
    )
    label_matches = [
        kept_by_doc_id[row["doc_id"]] == row["quality"]
        for row in read_parquet_rows(data, "labels")
        if row["doc_id"] in kept_by_doc_id
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
