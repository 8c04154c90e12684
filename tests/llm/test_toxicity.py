"""Tests for toxicity scoring and toxic span detection. All insults are synthetic."""

import random
import zlib

import numpy as np
import pytest

from candlemill.llm.queries import toxicity_scores
from candlemill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    get_physical_plan,
    read_sample_rows,
    table,
    with_conflicting_columns,
    words,
)

VOCABULARY = words(60, 0)
INSULTS = ["grumpwit", "snarfface", "snarfhead", "snarfling", "snarfnose"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(seed: int, *insults: str) -> str:
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=40)
    for insult in insults:
        tokens.insert(rng.randrange(40), insult)
    return " ".join(tokens)


def make_labelled_rows(count: int = 300) -> list[tuple[int, str, int]]:
    insults_by_doc = [
        random.Random(doc_id).sample(INSULTS, 2) if doc_id % 4 == 0 else []
        for doc_id in range(count)
    ]
    return [
        (doc_id, make_synthetic_text(doc_id, *insults), int(bool(insults)))
        for doc_id, insults in enumerate(insults_by_doc)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(),
        (None, "no id", 1),
        (900, None, 1),
        (901, "", 0),
        (902, "no label", None),
    ] * 2
    return train_toxicity(
        make_documents(spark, [row[:2] for row in rows]),
        table(spark, LABEL_SCHEMA, [row[::2] for row in rows]),
    )


def test_infers_toxic_spans_from_document_labels(spark, model):
    text = f"😀 {make_synthetic_text(1000)} GRUMPWIT, {make_synthetic_text(1001)}.\nSnarfhead"
    toxic_row, clean_row = (
        score_toxicity(
            make_documents(spark, [(1, text), (2, make_synthetic_text(1002))]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [text[span.start : span.end] for span in toxic_row.spans] == [
        "GRUMPWIT",
        "Snarfhead",
    ]
    assert all(span.probability > 0.5 for span in toxic_row.spans)
    assert toxic_row.score > 0.5 > clean_row.score and clean_row.spans == []


def test_labelled_spans_override_inferred_spans(spark):
    texts = [
        (
            f"grumpwit {make_synthetic_text(doc_id)} alibi"
            if doc_id % 2
            else make_synthetic_text(doc_id)
        )
        for doc_id in range(100)
    ]
    labels = [
        (doc_id, doc_id % 2, [(0, 8), None] * (doc_id % 2)) for doc_id in range(100)
    ]
    labels = table(
        spark, f"{LABEL_SCHEMA}, marked array<struct<start int, end int>>", labels
    )
    [result] = (
        train_toxicity(make_documents(spark, enumerate(texts)), labels, spans="marked")
        .assess(texts[1:2])
        .to_pylist()
    )
    assert [(span["start"], span["end"]) for span in result["spans"]] == [(0, 8)]


def test_many_toxic_near_duplicates_do_not_bias_cooccurring_words(spark):
    topic = " ".join(words(80, 1))
    rows = [
        *make_labelled_rows(),
        *((1000 + i, f"grumpwit {topic} take{i}", 1) for i in range(150)),
    ]
    model = train_toxicity(
        make_documents(spark, [row[:2] for row in rows]),
        table(spark, LABEL_SCHEMA, [row[::2] for row in rows]),
    )
    topic_result, toxic_result = model.assess(
        [
            make_synthetic_text(2000, *topic.split()[:20]),
            make_synthetic_text(2001, *INSULTS[:2]),
        ]
    ).to_pylist()
    assert (
        topic_result["spans"] == []
        and topic_result["score"] < 0.5 < toxic_result["score"]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    toxic_text = make_synthetic_text(1, *INSULTS)
    long_text = f"{make_synthetic_text(2)}. " * 5000 + "grumpwit"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, toxic_text),
        (4, toxic_text),
        (None, toxic_text),
        (5, long_text),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    scored_df = score_toxicity(docs_df, model)
    assert "Exchange" not in get_physical_plan(scored_df)

    null_id_row, *no_word_rows, toxic_row, duplicate_row, long_row = scored_df.orderBy(
        "doc_id"
    ).collect()
    assert [(row.score, row.spans) for row in no_word_rows] == [(0, [])] * 3
    assert null_id_row.score == toxic_row.score == duplicate_row.score > 0.5
    assert [span.end for span in long_row.spans] == [len(long_text)]
    assert_conflicting_columns_preserved(long_row, "score", "spans")

    clean_rows = drop_toxic(
        docs_df.filter("doc_id IS DISTINCT FROM 5"), model
    ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [1, 2, 3]
    assert_conflicting_columns_preserved(clean_rows[0])


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    docs_df = make_documents(spark, [(1, make_synthetic_text(1, *INSULTS))])
    model = train_toxicity(docs_df, table(spark, LABEL_SCHEMA, labels))
    assert drop_toxic(docs_df, model).count() == 1
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(input_dir, flip_held_out: bool):
        rows = make_labelled_rows(100)
        labels = [
            (doc_id, toxic ^ (flip_held_out and zlib.crc32(b"%d" % doc_id) % 5 == 0))
            for doc_id, _, toxic in rows
        ]
        make_documents(spark, [row[:2] for row in rows]).write.parquet(
            f"{input_dir}/documents.parquet"
        )
        table(spark, LABEL_SCHEMA, labels).write.parquet(f"{input_dir}/labels.parquet")
        return sorted(toxicity_scores(spark, str(input_dir)).collect())

    assert compute_scores(tmp_path / "true", False) == compute_scores(
        tmp_path / "flipped", True
    )


def test_held_out_accuracy_on_sample(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(large_sample_dir, "labels")
    }
    rows = toxicity_scores(spark, large_sample_dir).drop("spans").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred = np.array(held_out, bool).T
    assert y_pred[y_true].mean() >= 0.9
    assert y_pred[~y_true].mean() <= 0.01
