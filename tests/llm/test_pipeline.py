"""Tests for the corpus pipeline on a synthetic corpus with injected toxic words, boilerplate and duplicates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlemill.llm import __main__ as command_line
from candlemill.storage.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_text,
    table,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our newsletter"
TOXIC_DOC_IDS = range(0, 120, 4)


def make_document_rows() -> list[tuple]:
    texts = {doc_id: f"{make_text(60, doc_id)}\n{FOOTER}" for doc_id in range(120)}
    texts |= {doc_id: f"grumpwit {texts[doc_id]} grumpwit" for doc_id in TOXIC_DOC_IDS}
    texts |= {
        200: texts[2],
        201: f"well {texts[3]}",
        202: FOOTER,
        203: None,
        204: "",
        205: make_text(30_000, 205),
    }
    rows = [(doc_id, text, f"site {doc_id % 13:02}") for doc_id, text in texts.items()]
    return [*rows, rows[5], (None, make_text(60, 206), None)]


def write_tables(spark, input_dir, rows) -> str:
    docs_df = make_documents(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )
    with_conflicting_columns(docs_df).write.parquet(f"{input_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id, _, _ in rows[:100]]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    """Return the output rows of each pipeline stage, keyed by stage name."""
    input_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), make_document_rows()
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        results[name] = docs_df.collect()
    return results


def ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_drops_labelled_and_unlabelled_toxic_documents(after):
    assert ids(make_document_rows()) - ids(after["toxicity"]) == Counter(TOXIC_DOC_IDS)


def test_line_dedup_keeps_one_boilerplate_copy_and_drops_emptied_documents(after):
    assert ids(after["toxicity"]) - ids(after["line_dedup"]) == {202: 1}
    assert [
        row.doc_id for row in after["line_dedup"] if FOOTER in (row.text or "")
    ] == [1]
    assert all(
        row.n_chars == len(row.text)
        for row in after["line_dedup"]
        if row.text is not None
    )


def test_near_dedup_keeps_one_row_per_cluster(after):
    assert ids(after["line_dedup"]) - ids(after["near_dedup"]) == {
        5: 1,
        200: 1,
        201: 1,
        204: 1,
    }


def test_mixing_upsamples_only_retained_documents_and_preserves_columns(after):
    assert ids(after["mixing"]).keys() <= ids(after["near_dedup"]).keys() - {203}
    assert max(ids(after["mixing"]).values()) == 3
    assert_conflicting_columns_preserved(after["mixing"][0])


def test_packing_preserves_all_words_and_separates_repeated_documents(after):
    packed_word_counts = Counter(
        word for row in after["packing"] for text in row.texts for word in text.split()
    )
    assert packed_word_counts == Counter(
        word for row in after["mixing"] for word in row.text.split()
    )
    assert all(
        len(set(row.doc_ids)) == len(row.doc_ids) and row.n_words <= 2048
        for row in after["packing"]
    )


def test_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_counts = []

    def flaky_filter_stage(_spark, docs_df, _input_dir):
        input_counts.append(docs_df.count())
        error_or_null = (
            F.raise_error("stopped by the test")
            if len(input_counts) == 2
            else F.lit(None)
        )
        return docs_df.filter(F.col("doc_id") < input_counts[-1]).withColumn(
            "lang", error_or_null.cast("string")
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", flaky_filter_stage), ("second", flaky_filter_stage)],
    )
    run_args = (
        spark,
        write_tables(spark, tmp_path, [(doc_id, "", "") for doc_id in (1, 2, 3)]),
        f"{tmp_path}/out",
    )
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run(*run_args)
    assert (
        corpus_pipeline.run(*run_args).count()
        == corpus_pipeline.run(*run_args).count()
        == 1
    )
    assert input_counts == [3, 2, 2]


def test_cli_runs_single_query(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    input_dir = write_tables(spark, tmp_path, [(1, "three short words", "web")])
    command_line.main(
        ["sequence_packing", "--inputs", input_dir, "--output", f"{tmp_path}/out"]
    )
    assert spark.read.parquet(f"{tmp_path}/out").select(
        "doc_id", "length"
    ).collect() == [(1, 3)]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
