"""Tests for token counting and the token count cache."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candlemill.llm.encoders import TokenCounter
from candlemill.llm.queries import TOKENIZER_FILE, token_counts
from candlemill.llm.token_counts import count_tokens
from tests.llm.corpus import (
    make_documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "\0",
    "'s",
    "'",
    "a",
    "the",
    "é",
    "中",
    "7",
    "!",
]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(tokenizer_path())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join)
    )
)
def test_per_word_counting_matches_full_text_encoding(counter, count, texts):
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(count, texts)
    )


def test_other_tokenizers_match_reference_library_counts():
    text = "Two  spaces, <s> and É."
    sentencepiece_tokens = SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    ).encode(text)
    word_bpe_tokens = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")).encode(
        text, add_special_tokens=False
    )
    for name, tokens in (
        ("piece_bpe_32k.model", sentencepiece_tokens),
        ("word_bpe_49k.json", word_bpe_tokens),
    ):
        assert TokenCounter(tokenizer_path(name)).count(
            pa.array([text, None])
        ).to_pylist() == [len(tokens), 0]
    with pytest.raises(ValueError, match="ends in"):
        TokenCounter(tokenizer_path("byte_bpe_50k.tiktoken"))


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, as_at_scale
):
    def collect_counts(rows, tokenizer_file=TOKENIZER_FILE):
        counts_df = count_tokens(
            make_documents(spark, rows),
            tokenizer_path(tokenizer_file),
            str(tmp_path),
            F.trim,
        )
        return {
            row.doc_id: (row.n_tokens, row.was_cached) for row in counts_df.collect()
        }

    assert collect_counts([(1, "a b"), (2, "a b "), (3, "c")]) == {
        1: (2, False),
        2: (2, False),
        3: (1, False),
    }
    assert pq.read_table(tmp_path).num_rows == 2
    # Simulate two concurrent jobs writing the same cache entries.
    for cache_file in list(tmp_path.glob("*/*.parquet")):
        shutil.copy(cache_file, cache_file.with_name(f"again-{cache_file.name}"))
    assert collect_counts([(4, "a b"), (5, "d e f")]) == {4: (2, True), 5: (3, False)}
    assert pq.read_table(tmp_path).num_rows == 5
    assert collect_counts([(6, "c")], "piece_bpe_32k.model") == {6: (1, False)}


def test_warm_cache_skips_encoding(spark, tmp_path, monkeypatch):
    docs_df = make_documents(spark, [(1, "once is enough")])
    count_tokens(docs_df, tokenizer_path(), str(tmp_path))
    monkeypatch.delattr("candlemill.llm.token_counts._encode")
    assert count_tokens(docs_df, tokenizer_path(), str(tmp_path)).collect() == [
        (1, 14, 3, True)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path, count):
    rows = [
        (1, None),
        (2, ""),
        (None, "é<|endoftext|>"),
        (4, "twice"),
        (4, "twice"),
        (5, make_text(500, 0) * 300),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, rows)),
        tokenizer_path(),
        str(tmp_path),
    )
    expected = [
        (doc_id, len((text or "").encode()), count(text), False)
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, counts_df.collect()), key=str) == sorted(expected, key=str)
    assert (
        count_tokens(
            make_documents(spark, []), tokenizer_path(), str(tmp_path)
        ).collect()
        == []
    )


def test_sample_matches_reference_library_counts(spark, sample_dir, count):
    counts = [
        (row["doc_id"], row["text"], count(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        for doc_id, text, n_tokens in counts
    ]
    assert sorted(token_counts(spark, sample_dir).collect()) == sorted(expected)
