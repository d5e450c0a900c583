import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from larder.errors import InputError
from tests.helpers import assert_same_rows, read_parquet_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_columns_passed_through,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def write_corpus(output_dir, data_dir, rows):
    schema = pq.read_schema(f"{data_dir}/documents.parquet").remove_metadata()
    schema = pa.schema(
        [*schema, *((name, pa.string()) for name in CONFLICTING_COLUMNS)]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/benchmark.parquet"), output_dir / "benchmark.parquet"
    )
    return schema.names


def test_each_stage_consumes_previous_stage_output(spark, small_data, tmp_path):
    base_rows = read_parquet_rows(small_data, "documents")
    words = " ".join(row["text"] for row in base_rows if row["lang"] == "en").split()
    duplicate_text = " ".join(words[::97])
    unique_text = " ".join(words[::89])
    # Synthetic rows: empty and foreign-language text, duplicates, benchmark contamination, and nulls.
    injected_texts = {
        -1: None,
        -2: "",
        -3: "совсем другой язык, которого нет в корпусе",
        -4: duplicate_text + " tail",
        -5: duplicate_text,
        -6: f"{unique_text} {read_parquet_rows(small_data, 'benchmark')[0]['text']}",
        None: " ".join(words[::-1]),
    }
    rows = [
        *base_rows,
        *(
            {"doc_id": doc_id, "text": text}
            for doc_id, text in [*injected_texts.items(), (-5, duplicate_text)]
        ),
    ]
    columns = write_corpus(tmp_path, small_data, rows)

    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    table_names = [*(name for name, _ in corpus_pipeline.STAGES[:-1]), "shards"]
    tables = [read_parquet_rows(str(tmp_path / "out"), name) for name in table_names]
    identified, deduplicated, decontaminated, mixed, sharded = (
        [row["doc_id"] for row in table] for table in tables
    )
    assert all(
        list(table[0]) == columns for table in tables[:-1]
    ) and result_df.columns == [*columns, "shard", "slot"]
    assert {row["doc_id"] for row in rows} - set(identified) == {-1, -2, -3}
    assert (
        set(deduplicated) < set(identified)
        and -4 not in deduplicated
        and deduplicated.count(-5) == 1
        and -6 in deduplicated
    )
    assert {-5, None} < set(decontaminated) < set(
        deduplicated
    ) and -6 not in decontaminated
    assert set(mixed) < set(decontaminated) and len(set(mixed)) < len(mixed)
    assert_same_rows(zip(sharded), zip(mixed))
    assert len(list((tmp_path / "out" / "shards.parquet").glob("shard=*"))) == 24
    with pytest.raises(InputError, match="earlier run"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", [3, 4, 4, 5, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 4, 4, 5, None]),
        ("mixing", [3, 4, 4, 5, None]),
        ("sharding", [1, 2, 3, 4, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, small_data, name, expected):
    # Synthetic rows: null, empty and very long text, a duplicate row, its text under another ID, and a null ID.
    documents = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 200_000)),
        *[(4, generate_text(4, 30))] * 2,
        (5, generate_text(4, 30)),
        (None, "w1 w2"),
    ]
    corpus_df = with_conflicting_columns(
        create_documents_df(
            spark, [(*row, row[0] and "en", None) for row in documents], CORPUS_SCHEMA
        )
    )
    output_rows = dict(corpus_pipeline.STAGES)[name](
        spark, corpus_df, small_data
    ).collect()
    assert_same_rows(
        (row[:2] for row in output_rows),
        ((doc_id, dict(documents)[doc_id]) for doc_id in expected),
    )
    assert_columns_passed_through(output_rows)


def test_language_id_keeps_only_requested_languages(spark, small_data):
    corpus_df = spark.read.parquet(f"{small_data}/documents.parquet").where(
        "n_chars > 200"
    )
    filtered_df = corpus_pipeline.identify_language(
        spark, corpus_df, small_data, languages=["de", "fr"]
    )
    assert_same_rows(filtered_df, corpus_df.where("lang IN ('de', 'fr')"))


def test_empty_corpus(spark, small_data, tmp_path):
    write_corpus(tmp_path, small_data, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
