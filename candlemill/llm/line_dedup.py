"""Removal of boilerplate lines that appear on many sites, using only built-in Spark functions.

HyperLogLog sketches estimate each line's distinct site count in a single aggregation with bounded state per line.
Exact counts are computed only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.rows import ROW_COLUMN, document_key, pack_rows, unpack_rows
from candlemill.operators.joins import join_lookup
from candlemill.storage.scratch import materialize

# An estimate this many standard errors from the threshold has a 1 in 10^15 chance of misclassifying the line.
_STANDARD_ERRORS = 8


def _line_hash(line: Column) -> Column:
    """Return the hash of a whitespace-trimmed line, or null if the line is blank."""
    trimmed = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def extract_line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one narrow row per non-blank line: its document's `key` and `doc_id`, `site`, `line_no` and `line_hash`."""
    line_hashes = F.transform(F.split("text", "\n"), _line_hash).alias("lines")
    hashed = docs.select(
        document_key("doc_id").alias("key"),
        "doc_id",
        F.xxhash64(site_col).alias("site"),
        line_hashes,
    )
    exploded = hashed.select(
        "key",
        "doc_id",
        "site",
        F.posexplode_outer("lines").alias("line_no", "line_hash"),
    )
    return exploded.filter("line_hash IS NOT NULL")


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Return `line_hash`, `first_doc_id`, the `sites` count and `is_exact` for lines on at least `min_sites` sites.

    Each sketch has 2^`precision` registers. Lower precision gives smaller sketches, but more lines need an exact count.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision))
    estimates = occurrences.groupBy("line_hash").agg(
        F.min("doc_id").alias("first_doc_id"), estimate.alias("sites")
    )
    error_margin = math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    )
    candidates = materialize(
        estimates.filter(F.col("sites") >= min_sites - error_margin), "suspect-lines"
    )

    is_borderline = F.col("sites") <= min_sites + error_margin
    borderline = join_lookup(
        occurrences.select("line_hash", "site"),
        candidates.filter(is_borderline).drop("sites"),
        ["line_hash"],
    )
    exact_counts = borderline.groupBy("line_hash", "first_doc_id").agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(F.col("sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return materialize(
        confirmed.unionByName(
            candidates.filter(~is_borderline).withColumn("is_exact", F.lit(False))
        ),
        "lines",
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    keep_first: bool = True,
    precision: int = 12,
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from each row's `text`, and add their count as `n_removed`.

    Lines are split on line feeds and compared after trimming whitespace. The remaining lines keep their content and
    order. With `keep_first`, a line is retained in the lowest-id document that contains it, so one copy of a text
    mirrored across many sites is preserved.

    Null texts, empty texts and blank lines are unchanged, and a text with all its lines removed becomes empty. Null
    counts as one site. A null id is never treated as first; documents tied for the lowest id all keep the line.
    Duplicate rows are all returned and do not increase the site count. Texts are never truncated. Empty input returns
    no rows.
    """
    occurrences = materialize(extract_line_occurrences(docs, site_col), "occurrences")
    boilerplate = find_boilerplate_lines(occurrences, min_sites, precision).select(
        "line_hash", "first_doc_id"
    )
    lines_to_remove = join_lookup(occurrences.drop("site"), boilerplate, ["line_hash"])
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            "doc_id IS NULL OR doc_id != first_doc_id"
        )
    removals_by_doc = materialize(
        lines_to_remove.groupBy("key").agg(F.collect_set("line_no").alias("cut")),
        "cuts",
    )

    joined = join_lookup(
        pack_rows(docs, key=document_key("doc_id")), removals_by_doc, ["key"], "left"
    )
    with_lines = joined.withColumn(
        "lines",
        F.when(F.col("cut").isNotNull(), F.split(F.col(ROW_COLUMN)["text"], "\n")),
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, array_size(lines) - 1), cut), line_no -> lines[line_no])"
    )
    output_cols = {
        "text": F.coalesce(
            F.array_join(retained_lines, "\n"), F.col(ROW_COLUMN)["text"]
        ),
        "n_removed": F.coalesce(F.array_size("cut"), F.lit(0)),
    }
    return unpack_rows(with_lines.withColumns(output_cols), *output_cols)
