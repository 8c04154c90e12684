"""Tests for resampling sources to match target weights."""

import math
import re
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from candlemill.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    compute_source_targets,
    systematic_sample,
)
from candlemill.llm.queries import source_mix
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def make_weights_df(spark, *source_weights):
    return table(spark, "source string, weight double", source_weights)


def test_weights_cycle_over_sources_in_code_point_order_nulls_last(spark):
    docs = make_documents(
        spark,
        [(0, "", source) for source in (None, "a", "Z", "\U0001f600", "\uff21", "a")],
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "Z": 5,
        "a": 2,
        "\uff21": 1,
        "\U0001f600": 5,
        None: 2,
    }


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes_df = table(
        spark, "source string, size long", [("a", 10), ("b", 100), ("c", 890)]
    )
    weights_df = make_weights_df(spark, ("a", 5), ("b", 2), ("c", 1))
    # Source a is initially allocated 625 of 1,000 and is capped. Redistribution raises b to 647, so it is capped too.
    targets = {
        row.source: row.target
        for row in compute_source_targets(sizes_df, weights_df, 1.0, 3).collect()
    }
    assert targets == {"a": 30, "b": 300, "c": 670}
    assert (
        sum(
            row.target
            for row in compute_source_targets(sizes_df, weights_df, 10.0, 3).collect()
        )
        == 3000
    )


def test_copy_counts_follow_prefix_sum_across_partitions(spark, as_at_scale):
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, NULL, 'hot') AS source", "(id % 7) / 4 AS wanted"
    )
    sampled = (
        systematic_sample(df, "source", ["id"], F.col("wanted"), seed=1)
        .orderBy("source", "id")
        .collect()
    )
    assert all(
        math.floor(row.wanted) <= row.copies <= math.ceil(row.wanted) for row in sampled
    )
    for _, source_rows in groupby(sampled, lambda row: row.source):
        cumulative_error = [
            0,
            *accumulate(row.copies - row.wanted for row in source_rows),
        ]
        assert max(cumulative_error) - min(cumulative_error) < 1


def test_plan_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_documents(
        spark, [(i, make_text(10, i), "ab"[i % 2]) for i in range(60)]
    )
    weights_df = make_weights_df(spark, ("a", 5), ("b", 2))

    def get_copy_counts(df, seed):
        return dict(
            plan_mix(df, weights_df, seed=seed).select("doc_id", "copies").collect()
        )

    assert (
        get_copy_counts(docs.repartition(5), 0)
        == get_copy_counts(docs, 0)
        != get_copy_counts(docs, 1)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x y", "a"),
        (4, "z", "a"),
        (4, "z", "a"),
        (5, long_text, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (6, "unweighted", "b")])
    )
    plan_df = plan_mix(
        docs,
        make_weights_df(spark, ("a", 1), ("a", 0.5), (None, 1), ("b", None)),
        share=9,
    )
    actual = {(row.doc_id, row.size, row.copies) for row in plan_df.collect()}
    assert actual == {
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 3),
        (4, 1, 3),
        (5, 200_000, 3),
        (6, 1, 0),
    }

    mixed = apply_mix(docs, plan_df).collect()
    assert Counter((row.doc_id, row.text) for row in mixed) == {
        (None, "x y"): 3,
        (4, "z"): 3,
        (5, long_text): 3,
    }
    assert_conflicting_columns_preserved(mixed[0])


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert (
        apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, (1,)))).collect()
        == []
    )


def test_sample_data_sources_are_within_one_document_of_target(spark, sample_dir):
    rows = source_mix(spark, sample_dir).orderBy("source").collect()
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(re.findall(r"[^ \t-\r]+", text)) for doc_id, text in texts.items()
    }
    source_groups = [list(group) for _, group in groupby(rows, lambda row: row.source)]
    assert sum(group[0].target for group in source_groups) == pytest.approx(
        sum(row.size for row in rows)
    )
    for group in source_groups:
        assert abs(sum(row.taken for row in group) - group[0].target) < max(
            row.size for row in group
        )
        assert all(row.taken <= 3 * row.size for row in group)
