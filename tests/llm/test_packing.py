"""Tests for best-fit bin packing with conflict constraints."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm.packing import (
    PackingConstraints,
    pack_best_fit,
    pack_sequences,
    plan_packing,
)
from candlemill.llm.queries import sequence_packing
from tests.llm.corpus import (
    make_documents,
    make_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def brute_force_pack(chunks, constraints: PackingConstraints) -> list[tuple[int, int]]:
    bins, placements = [], []
    for length, source, cluster in chunks:
        feasible_bin_loads = {
            bin_id: sum(chunk[0] for chunk in bin_chunks)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if length + sum(chunk[0] for chunk in bin_chunks) <= constraints.capacity
            and len({source, *(chunk[1] for chunk in bin_chunks)})
            <= constraints.max_sources
            and not any(
                chunk[2] == cluster or {chunk[1], source} in map(set, constraints.apart)
                for chunk in bin_chunks
            )
        }
        bin_id = max(feasible_bin_loads, key=feasible_bin_loads.get)
        bins += [[]] if bin_id == len(bins) else []
        bins[bin_id].append((length, source, cluster))
        placements.append((bin_id, feasible_bin_loads[bin_id]))
    return placements


def validate_sequences(plan_df, constraints: PackingConstraints) -> list[list]:
    """Return the chunks of each sequence, asserting that they are contiguous and satisfy the constraints."""
    sequences = defaultdict(list)
    for row in plan_df.orderBy("offset").collect():
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, end = 0, *accumulate(chunk.length for chunk in chunks)
        assert [
            chunk.offset for chunk in chunks
        ] == offsets and end <= constraints.capacity
        assert len({chunk.cluster for chunk in chunks}) == len(chunks)
        assert len({chunk.source for chunk in chunks}) <= constraints.max_sources
    return list(sequences.values())


def test_best_fit_skips_tighter_bins_with_conflicts():
    chunks = [
        (8, "a", "x"),
        (7, "closed", "y"),
        (6, "a", "z"),
        (2, "a", "x"),
        (2, "a", "w"),
    ]
    placements = pack_best_fit(
        chunks, PackingConstraints(capacity=10, apart=(("closed", "a"),))
    )
    assert list(placements) == [(0, 0), (1, 0), (2, 0), (2, 6), (0, 8)]


@given(
    st.lists(
        st.tuples(
            st.integers(1, 10),
            st.sampled_from(["a", "b", "c", None]),
            st.integers(0, 5),
        )
    )
)
def test_best_fit_matches_brute_force(chunks):
    constraints = PackingConstraints(
        capacity=12, max_sources=2, apart=(("a", None), ("b", "b"))
    )
    assert list(pack_best_fit(chunks, constraints)) == brute_force_pack(
        chunks, constraints
    )


def test_sharding_is_balanced_and_deterministic_with_many_duplicate_rows(
    spark, as_at_scale
):
    rows = [(0, "the same row")] * 1100 + [
        (i, make_text(1 + i % 9, i)) for i in range(1, 2200)
    ]
    docs = make_documents(spark, rows)
    constraints = PackingConstraints(capacity=12)
    plan_df = plan_packing(docs, constraints, shard_size=400)
    chunks = [
        chunk
        for sequence in validate_sequences(plan_df, constraints)
        for chunk in sequence
    ]
    assert sorted(chunk["copy"] for chunk in chunks if chunk.doc_id == 0) == list(
        range(1100)
    )
    assert (
        len(chunks) == len(rows)
        and max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 450
    )
    assert sorted(
        plan_packing(docs.repartition(5), constraints, shard_size=400).collect()
    ) == sorted(chunks)


def test_uses_custom_size_and_cluster_columns(spark):
    rows = [
        (1, "a", 4, 7),
        (2, "b", 3, 7),
        (3, "c", 2, None),
        (4, "d", 1, None),
        (5, "e", None, 8),
        (6, "f", -1, 9),
    ]
    docs = table(
        spark, "doc_id long, text string, tokens int, family int", rows
    ).withColumn("source", F.lit("web"))
    plan_df = plan_packing(docs, size=F.col("tokens"), cluster=F.col("family"))
    sequences = validate_sequences(plan_df, PackingConstraints())
    assert sorted([chunk.doc_id for chunk in chunks] for chunks in sequences) == [
        [1, 3, 4],
        [2],
    ]


def test_preserves_text_of_edge_case_rows(spark):
    long_text = "".join(f"w{i:06}" + " \n\t"[i % 3] for i in range(100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "  no  id ", None),
        (4, "twice"),
        (4, "twice"),
        (5, long_text),
    ]
    sequences = pack_sequences(
        with_conflicting_columns(make_documents(spark, rows)),
        PackingConstraints(capacity=1000),
    ).collect()
    assert all(
        row.n_words == len(" ".join(row.texts).split()) <= 1000 for row in sequences
    )
    assert all(row.doc_ids.count(4) <= 1 for row in sequences)

    texts = defaultdict(list)
    for row in sequences:
        for doc_id, text in zip(row.doc_ids, row.texts, strict=True):
            texts[doc_id].append(text)
    assert "".join(sorted(texts.pop(5))) == long_text
    assert texts == {None: ["no  id "], 4: ["twice", "twice"]}


def test_handles_empty_input_and_rejects_invalid_capacity(spark):
    assert pack_sequences(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        PackingConstraints(capacity=0)


def test_near_duplicates_never_share_a_sequence_even_with_null_ids(spark, tmp_path):
    text = make_text(100, 0)
    other_text = make_text(80, 1)
    rows = [
        (1, text),
        (2, text.upper()),
        (3, text.replace(" ", "  ")),
        (4, f"{text} more"),
        (4, f"{text} more"),
    ]
    rows += [(None, other_text), (None, other_text.upper()), (5, make_text(60, 2))]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sequences = validate_sequences(
        sequence_packing(spark, str(tmp_path)), PackingConstraints()
    )
    ids_per_sequence = [[chunk.doc_id for chunk in chunks] for chunks in sequences]
    assert all(
        sum(map(ids.count, (1, 2, 3, 4))) == 1 and ids.count(None) <= 1
        for ids in ids_per_sequence
    )
    assert Counter(doc_id for ids in ids_per_sequence for doc_id in ids) == Counter(
        doc_id for doc_id, _ in rows
    )


def test_sample_data_is_fully_packed_with_high_utilization(spark, sample_dir):
    sequences = validate_sequences(
        sequence_packing(spark, sample_dir), PackingConstraints()
    )
    packed_lengths = Counter()
    for chunk in (chunk for chunks in sequences for chunk in chunks):
        packed_lengths[chunk.doc_id] += chunk.length
    assert packed_lengths == {
        row["doc_id"]: len(row["text"].split())
        for row in read_sample_rows(sample_dir, "documents")
    }
    assert (
        packed_lengths.total() / (len(sequences) * PackingConstraints().capacity) > 0.97
    )
