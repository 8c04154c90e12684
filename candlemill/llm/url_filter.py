"""Classify URLs with a rule table, falling back to a tree of path templates learned from labelled URLs.

Numbers and hexadecimal ids in a path are replaced with placeholders. Each host's tree is then built top-down: a branch
keeps its segment only if its labels differ significantly from its siblings', and the other branches are merged, with
their subtrees, into the wildcard `*`. A template is blocked if its smoothed fraction of bad URLs is high. Only built-in
Spark functions are used.
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.llm.rows import pack_rows, unpack_rows
from candlemill.operators.joins import materialize_if_shuffled, join_lookup
from candlemill.session import create_literal_df
from candlemill.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])(?=[0-9-]*+[A-Fa-f])[0-9A-Fa-f-]{12,}+(?![0-9A-Za-z])"
_NODE_KEY = ["host", "template"]

# Each level adds a join, so materialize after this many levels to keep the query plans of a deep tree small.
_LEVELS_PER_PLAN = 8


class Rule(NamedTuple):
    """An allow or block rule for the URLs of a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTree:
    """The fitted path template trees of all hosts.

    `levels` has one table per depth, listing the non-wildcard `segment`s under each `host` and `template`.
    `leaves` has the `purity` of each `host` and `template`, and `prior` is the purity of a template without labels.
    """

    levels: Sequence[DataFrame]
    leaves: DataFrame
    prior: float


def build_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build the rule table for `classify_urls` from a small set of hand-written rules."""
    return create_literal_df(
        spark, rules, StructType.fromDDL("verdict string, host string, path string")
    )


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return F.coalesce(
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), F.lit("")
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def _normalize_path_segments(path: Column) -> Column:
    """Split a path into non-empty segments, replacing hexadecimal ids with `{id}` and other digit runs with `{n}`."""
    normalized = F.regexp_replace(
        F.regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.array_remove(
        F.split(F.replace(normalized, F.lit("*"), F.lit("%2A")), "/"), ""
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by `domain` and path `prefix`. `blocks` is true if any rule in the group blocks."""
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    keys = [
        _lower_ascii("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    ]
    return materialize(
        valid_rules.groupBy(*keys).agg(
            F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
        ),
        "rules",
    )


def _with_longest_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `fit`: the `name` of the longest rule matching `host` and `path`, and whether it `blocks`. Null if none.

    Rules are matched with equi-joins: first on each parent domain of the host, then on the path truncated to each
    prefix length among that domain's rules. A URL is never joined to a non-matching rule, however many a domain has.
    """
    prefix_lengths = materialize(
        rules.groupBy("domain").agg(F.collect_set(F.length("prefix")).alias("lengths")),
        "lengths",
    )
    [(max_domain_labels, max_prefix_length)] = prefix_lengths.agg(
        F.max(F.size(F.split("domain", "[.]"))), F.max(F.array_max("lengths"))
    ).collect()
    max_domain_labels = max_domain_labels or 1
    max_prefix_length = max_prefix_length or 0

    # URLs that are equal when truncated to the longest domain and prefix match the same rules, so look them up once.
    lookup_key = {
        "host_end": F.substring_index("host", ".", -max_domain_labels),
        "path_start": F.substring("path", 1, max_prefix_length),
    }
    df = df.withColumns(lookup_key)
    distinct_keys = materialize(df.select(*lookup_key).distinct(), "stems")

    domains = F.expr(
        f"transform(sequence(1, {max_domain_labels}), n -> substring_index(host_end, '.', -n))"
    )
    prefixes = F.expr("transform(lengths, n -> left(path_start, n))")
    domain_matches = join_lookup(
        distinct_keys.withColumn("domain", F.explode(F.array_distinct(domains))),
        prefix_lengths,
        ["domain"],
    )
    candidates = domain_matches.select(
        *lookup_key, "domain", F.explode(F.array_distinct(prefixes)).alias("prefix")
    )
    matches = join_lookup(
        materialize_if_shuffled(candidates, prefix_lengths), rules, ["domain", "prefix"]
    )

    rule_name = F.concat("domain", "prefix")
    longest_rule = F.max(
        F.struct(F.length(rule_name).alias("length"), "blocks", rule_name.alias("name"))
    )
    best_matches = materialize(
        matches.groupBy(*lookup_key).agg(longest_rule.alias("fit")), "fits"
    )
    return materialize_if_shuffled(
        join_lookup(df, best_matches, list(lookup_key), "left").drop(*lookup_key),
        best_matches,
    )


def _sum_label_counts(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("urls").alias("urls"), F.sum("bad").alias("bad"))


def _can_branch(paths: DataFrame, level: int, min_labels: int) -> bool:
    """Check whether any template has enough labels in its subtree to branch, at this level or below wildcards."""
    deeper_paths = paths.filter(F.size("segments") > level)
    return (
        not _sum_label_counts(deeper_paths, *_NODE_KEY)
        .filter(F.col("urls") >= min_labels)
        .isEmpty()
    )


def _find_significant_branches(
    paths: DataFrame, level: int, min_labels: int, min_z: float
) -> DataFrame:
    """Find the branches with enough labels that have no siblings, or differ from them in a two-proportion z-test."""
    deeper_paths = paths.filter(F.size("segments") > level)
    branches = materialize(
        _sum_label_counts(
            deeper_paths, *_NODE_KEY, F.get("segments", level).alias("segment")
        ),
        "branches",
    )
    parents = _sum_label_counts(branches, *_NODE_KEY).toDF(
        *_NODE_KEY, "all_urls", "all_bad"
    )
    candidates = join_lookup(
        branches.filter(F.col("urls") >= min_labels), parents, _NODE_KEY
    )

    rate_diff = F.expr("bad / urls - try_divide(all_bad - bad, all_urls - urls)")
    variance = F.expr(
        "all_bad / all_urls * (1 - all_bad / all_urls) * (1 / urls + try_divide(1, all_urls - urls))"
    )
    is_significant = F.expr("urls = all_urls") | (
        rate_diff * rate_diff > variance * min_z**2
    )
    return materialize(
        candidates.filter(is_significant).select(*_NODE_KEY, "segment"),
        "named-branches",
    )


def _extend_templates(df: DataFrame, level: int, branches: DataFrame) -> DataFrame:
    """Append each row's segment at `level` to its `template`, or a wildcard if the segment is not in `branches`."""
    df = df.withColumn("segment", F.get("segments", level))
    joined = join_lookup(
        df,
        branches.withColumn("name", F.col("segment")),
        [*_NODE_KEY, "segment"],
        "left",
    )
    extended = F.expr(
        "if(segment IS NULL, template, concat(template, '/', coalesce(name, '*')))"
    )
    df = joined.withColumn("template", extended).drop("segment", "name")
    return (
        materialize_if_shuffled(df, branches)
        if (level + 1) % _LEVELS_PER_PLAN
        else materialize(df, "descended")
    )


def _finalize_templates(df: DataFrame, depth: int) -> DataFrame:
    """Append `/**` to the `template` of paths deeper than the tree, and `/` to that of paths with no segments."""
    suffix = (
        F.when(F.size("segments") > depth, "/**")
        .when(F.size("segments") == 0, "/")
        .otherwise("")
    )
    return df.withColumn("template", F.concat("template", suffix)).drop("segments")


def fit_template_tree(
    labelled: DataFrame,
    max_depth: int | None = None,
    min_labels: int = 5,
    min_z: float = 3.0,
    prior: float = 0.2,
    prior_labels: float = 5.0,
) -> TemplateTree:
    """Fit the template trees to all rows of a table with a `url` and a binary `bad` label.

    A branch keeps its segment if it has at least `min_labels` labels and its fraction of bad URLs is more than `min_z`
    standard errors from that of its siblings. The trees grow until no template has `min_labels` labels in its subtree,
    or to `max_depth` if given. Each level runs a few Spark jobs. Deeper segments share one wildcard. A template's
    purity is its fraction of bad URLs, smoothed with `prior_labels` pseudo-counts at a bad rate of `prior`, so a few
    labels are not enough to block it.

    Rows with a null label or no host are ignored. Duplicate rows are each counted. Empty input gives an empty tree.
    """
    segments = _normalize_path_segments(url_path("url"))
    parsed = labelled.filter(F.col("bad").isNotNull()).select(
        url_host("url").alias("host"),
        (segments if max_depth is None else F.slice(segments, 1, max_depth + 1)).alias(
            "segments"
        ),
        F.lit(1).alias("urls"),
        F.col("bad").cast("boolean").cast("int").alias("bad"),
    )
    paths = materialize(
        _sum_label_counts(parsed.filter("host != ''"), "host", "segments"), "paths"
    )

    levels = []
    paths = paths.withColumn("template", F.lit(""))
    while (level := len(levels)) != max_depth and _can_branch(paths, level, min_labels):
        levels.append(_find_significant_branches(paths, level, min_labels, min_z))
        paths = _extend_templates(paths, level, levels[-1])
    purity = (F.col("bad") + prior * prior_labels) / (F.col("urls") + prior_labels)
    leaves = _sum_label_counts(
        _finalize_templates(paths, len(levels)), *_NODE_KEY
    ).withColumn("purity", purity)
    return TemplateTree(levels, materialize(leaves, "templates"), prior)


def classify_urls(
    pages: DataFrame, rules: DataFrame, tree: TemplateTree, max_purity: float = 0.7
) -> DataFrame:
    """Classify the `url` of every row of `pages`, adding `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    `rules` has the columns of a `Rule` and may be as large as `pages`. The longest matching rule applies, and block
    rules win ties. If no rule matches, `rule` is null and the URL is blocked if the purity of its template is above
    `max_purity`. Rules with no host or an unknown verdict are ignored; a null path matches every path.

    A URL that is null or has no `://` has an empty host and path. Like any URL whose host or template has no labels,
    it gets the tree's prior. URLs are never truncated, duplicate rows are preserved, and empty input gives no rows.
    """
    df = _with_longest_matching_rule(
        pack_rows(pages, host=url_host("url"), path=url_path("url")),
        _deduplicate_rules(rules),
    )
    df = df.withColumns(
        {"segments": _normalize_path_segments(F.col("path")), "template": F.lit("")}
    )
    for level, branches in enumerate(tree.levels):
        df = _extend_templates(df, level, branches)
    df = join_lookup(
        _finalize_templates(df, len(tree.levels)),
        tree.leaves.select(*_NODE_KEY, "purity"),
        _NODE_KEY,
        "left",
    )

    purity = F.coalesce("purity", F.lit(tree.prior))
    verdict = F.when(F.coalesce("fit.blocks", purity > max_purity), BLOCK).otherwise(
        ALLOW
    )
    classified = df.withColumns(
        {"rule": F.col("fit.name"), "verdict": verdict, "purity": purity}
    )
    return unpack_rows(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )
