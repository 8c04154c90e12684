"""Tests for PII detection and redaction. All names, numbers and credentials are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm.pii import detect_pii, redact, train_pii_tagger
from candlemill.llm.pii_examples import (
    EXAMPLE_SCHEMA,
    generate_synthetic_lines,
    build_synthetic_examples,
)
from candlemill.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from candlemill.llm.queries import personal_data
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    get_physical_plan,
    make_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def find_pii_with_regex(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(build_synthetic_examples(spark))


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (٣",
                "a@b.c",
                "1.",
                "255.",
                "0256",
                "007",
                "+49",
                "4111",
                " 1111" * 3,
            ]
        )
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert list(find_pattern_spans("".join(fragments))) == find_pii_with_regex(
        "".join(fragments)
    )


def test_long_non_matching_runs_are_scanned_in_linear_time():
    text = f"{'a' * 300_000} {'7' * 300_000} {'0' * 5000}1.2.3.4 x@y.z"
    assert [kind for kind, _, _ in find_pattern_spans(text)] == ["email", "ip"]


def test_exact_match_accuracy_on_held_out_lines(tagger):
    texts, spans = zip(*generate_synthetic_lines(500, seed=1))
    assert (
        sum(actual == expected for actual, expected in zip(tagger.tag(texts), spans))
        >= 490
    )


def test_redacts_tagger_and_pattern_matches_and_preserves_non_pii(spark, tagger):
    expected = {
        "😀 Dr. Alma Quill (alma@example.org) lives at 12 Maple Street.": "😀 Dr. [name] ([email]) lives at [address].",
        "call 555-010-4477 or +1 (555) 010-4477\nSSN 900-12-3456": "call [local_phone] or [phone]\nSSN [id_number]",
        "set password=9f8e7d6c5b4a3f2e1d for 10.0.0.1@example.org": "set password=[secret] for [email]",
    }
    clean_texts = [
        "Licensed under the Apache License, Version 2.0.",
        "New York had 8,400 cafés on 2021-03-15, up 12%.",
    ]
    detected_df = detect_pii(
        make_documents(spark, enumerate([*expected, *clean_texts])), tagger
    )
    redacted_df = detected_df.select("text", redact(F.col("text"), F.col("spans")))
    assert dict(redacted_df.collect()) == expected | {
        text: text for text in clean_texts
    }
    assert "Exchange" not in get_physical_plan(redacted_df)


def test_redact_handles_overlapping_unsorted_and_many_spans(spark):
    many_spans = [("n", 3 * i, 3 * i + 2) for i in range(100_000)]
    rows = [
        ("é😀 abcdef gh", [("c", 10, 12), ("a", 3, 7), ("b", 5, 9)]),
        ("12 " * 100_000, many_spans),
        ("", []),
        (None, []),
    ]
    redacted_df = table(spark, EXAMPLE_SCHEMA, rows).select(
        redact(F.col("text"), F.col("spans"))
    )
    assert [text for (text,) in redacted_df.collect()] == [
        "é😀 [a] [c]",
        "[n] " * 100_000,
        "",
        None,
    ]


def test_learns_new_entity_type_from_small_dataset_with_malformed_rows(spark):
    rows = [
        (f"badge B{1000 + i} {make_text(3, i)} {2000 + i}", [("badge", 6, 11)])
        for i in range(40)
    ]
    rows += [
        (None, None),
        ("", []),
        ("no spans", None),
        ("odd spans", [None, ("badge", None, 3), ("badge", 50, 60)]),
    ]
    tagger = train_pii_tagger(table(spark, EXAMPLE_SCHEMA, rows * 2))
    assert tagger.tag(["badge B7777 issued around 2024", "nothing here"]) == [
        [("badge", 6, 11)],
        [],
    ]


def test_empty_training_set_detects_only_pattern_matches(spark):
    tagger = train_pii_tagger(table(spark, EXAMPLE_SCHEMA, []))
    assert detect_pii(
        make_documents(spark, [(1, "Mr. Al Bo a@b.c")]), tagger
    ).first().spans == [("email", 10, 15)]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tagger):
    long_text = f"{make_text(100, 0)}\n" * 2000 + "SSN 900-12-3456"
    rows = [
        (None, "a@b.c"),
        (1, None),
        (2, ""),
        (3, "1.2.3.4"),
        (3, "1.2.3.4"),
        (4, long_text),
    ]
    actual = (
        detect_pii(with_conflicting_columns(make_documents(spark, rows)), tagger)
        .orderBy("doc_id")
        .collect()
    )
    trailing_span = ("id_number", len(long_text) - 11, len(long_text))
    assert [row.spans for row in actual] == [
        [("email", 0, 5)],
        [],
        [],
        [("ip", 0, 7)],
        [("ip", 0, 7)],
        [trailing_span],
    ]
    assert_conflicting_columns_preserved(actual[0], "spans")
    assert detect_pii(make_documents(spark, []), tagger).collect() == []


def test_sample_keeps_all_pattern_matches_and_adds_spans_only_to_texts_with_digits_or_keys(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        matches = find_pii_with_regex(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in matches
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            serialized_spans.count(kind) for kind in PATTERN_KINDS
        ]
        assert row.spans.startswith(serialized_spans)
        assert ("secret" in row.spans) == bool(
            re.search('password=|token = "', texts[row.doc_id])
        )
        assert row.spans == serialized_spans or re.search(
            "[0-9]|AKIA", texts[row.doc_id]
        )
