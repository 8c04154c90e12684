"""Tests for removing boilerplate lines that appear across many sites."""

from candlemill.llm.expected import LINE_DEDUP_SQL
from candlemill.llm.line_dedup import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from candlemill.llm.queries import line_dedup
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)


def run_boilerplate_removal(docs, **kwargs) -> list[tuple[str, int]]:
    return [
        (row.text, row.n_removed)
        for row in remove_boilerplate(docs, **kwargs).orderBy("doc_id").collect()
    ]


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "Menu\none\nours\nours", "a"),
        (2, "ours\n Menu\t\r\n\ntwo\nMenu", "a"),
        (3, "Menu", "b"),
    ]
    docs = make_documents(spark, [*rows, (4, "menu\nMenu\nours\n", None)])
    expected_after_first = [("ours\n\ntwo", 2), ("", 1), ("menu\nours\n", 1)]
    assert run_boilerplate_removal(docs, min_sites=3) == [
        ("Menu\none\nours\nours", 0),
        *expected_after_first,
    ]
    assert run_boilerplate_removal(docs, min_sites=3, keep_first=False) == [
        ("one\nours\nours", 1),
        *expected_after_first,
    ]


def test_counts_near_threshold_are_exact_despite_low_precision_sketches(
    spark, as_at_scale
):
    lines_df = spark.range(10, 400, 3).selectExpr(
        "id AS line_hash", "explode(sequence(1, id)) AS doc_id"
    )
    occurrences_df = lines_df.selectExpr("*", "xxhash64(line_hash, doc_id) AS site")
    actual = find_boilerplate_lines(
        occurrences_df, min_sites=100, precision=5
    ).collect()
    assert sorted(row.line_hash for row in actual) == list(range(100, 400, 3))
    assert all(row.sites == row.line_hash for row in actual if row.is_exact)
    assert any(row.sites != row.line_hash for row in actual if not row.is_exact)


def test_handles_skew_from_shared_line_and_duplicate_rows(spark, as_at_scale):
    rows = [(i, f"everywhere\nown {i}", f"site {i % 12}") for i in range(200)]
    docs = make_documents(spark, rows + rows[-1:] * 150)
    assert run_boilerplate_removal(docs) == [
        (rows[0][1], 0),
        *((f"own {min(i, 199)}", 1) for i in range(1, 350)),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    rows = [
        (None, "ad\nno id", "a"),
        (1, None, "a"),
        (2, "", "b"),
        (3, "ad\n", "b"),
        (3, "ad\n", "b"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (4, "\nad\n".join(unique_lines), None)])
    )
    actual = remove_boilerplate(docs, min_sites=3).orderBy("doc_id").collect()
    expected = [
        ("no id", 1),
        (None, 0),
        ("", 0),
        ("ad\n", 0),
        ("ad\n", 0),
        ("\n".join(unique_lines), len(unique_lines) - 1),
    ]
    assert [(row.text, row.n_removed) for row in actual] == expected
    assert_conflicting_columns_preserved(actual[0])
    assert run_boilerplate_removal(make_documents(spark, [])) == []


def test_sample_data_matches_reference_sql_without_python_udfs(spark, sample_dir):
    actual_df = line_dedup(spark, sample_dir)
    assert_same_rows(actual_df, run_sql(LINE_DEDUP_SQL, sample_dir))
    assert "Python" not in get_physical_plan(actual_df) + get_physical_plan(
        extract_line_occurrences(actual_df, "source")
    )
