"""Classify URLs by rules, falling back to the labels of other URLs with the same path template.

The paths of each host form a tree. Ids, numbers and rare segments become wildcards, sibling branches whose
labels don't differ significantly are merged, and a template is blocked if its smoothed block rate is high.
All levels of all trees are processed at once, so paths may have any depth. Pages are pre-aggregated to
counts per path, and nothing is grouped by host alone.

A short list of rules is evaluated as one expression. A rule table, such as a blocklist with millions of
entries, is joined instead.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from curbcast.llm.documents import unique_column_name
from curbcast.sources.scratch import (
    broadcast_if_small,
    materialize_lookup,
    short_lived_tables,
)

ALLOW, BLOCK = "allow", "block"

# Captures the host and path after the first `://`, up to any query or fragment.
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"(?<![0-9A-Za-z])[0-9A-Fa-f][0-9A-Fa-f-]{15,63}(?![0-9A-Za-z])"
_COUNT_COLUMNS = ("pages", "labelled", "blocked")


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths with the prefix `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates."""

    # A segment becomes a wildcard if fewer than this many pages of its host have it at that depth.
    min_segment_pages: int = 3
    # Labelled branches merge if their block rate is within this many standard errors of their parent's.
    max_standard_errors: float = 1.0
    # Smoothing prior for each template: the label pseudo-count and the fraction of it that is blocked.
    prior_labels: float = 1.0
    prior_blocked_share: float = 0.1
    # A template is blocked at or above this smoothed block rate. The defaults require at least three labels.
    min_purity: float = 0.75


def url_host(url: Column) -> Column:
    """Extract the host, only lowercasing ASCII letters. Empty if the URL is null or has no `://`."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path without the query or fragment. Empty if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's `name` and `verdict`, or null. Ties prefer block rules, then longer hosts."""
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != BLOCK,
                len(rule.path),
            ),
        )
    ]
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def _look_up_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Materialize a lookup from each matched `host` and `path` to its `rule`, with the precedence of `match_rule`.

    Each URL is exploded into its parent domains, and its path is truncated to the prefix lengths of each domain's
    rules. Rules are then matched with an equi-join, which avoids comparing a URL with every rule for its host.
    """
    domain = col("host").alias("domain")
    prefix = coalesce("path", lit("")).alias("prefix")
    valid_rules = rules.filter(
        col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    with short_lived_tables(urls.sparkSession, "url-rules") as store:
        verdicts = store(
            valid_rules.groupBy(domain, prefix).agg(
                bool_or(col("verdict") == BLOCK).alias("blocks")
            )
        )
        prefix_lengths = store(
            verdicts.groupBy("domain").agg(
                collect_set(length("prefix")).alias("lengths")
            )
        )
        max_domain_parts = (
            prefix_lengths.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
        )
        host_parts = split("host", r"\.")
        part_counts = sequence(lit(1), least(size(host_parts), lit(max_domain_parts)))
        domains = transform(
            part_counts,
            lambda count: array_join(F.slice(host_parts, -count, count), "."),
        )
        matches = (
            urls.select("host", "path", explode(domains).alias("domain"))
            .join(broadcast_if_small(prefix_lengths), "domain")
            .select("host", "path", "domain", explode("lengths").alias("length"))
            .filter(col("length") <= length("path"))
            .withColumn("prefix", left("path", "length"))
            .join(broadcast_if_small(verdicts), ["domain", "prefix"])
        )
        name = concat("domain", "prefix")
        verdict = when(col("blocks"), BLOCK).otherwise(ALLOW)
        precedence = struct(length(name), "blocks", length("domain"))
        best_rule = max_by(
            struct(name.alias("name"), verdict.alias("verdict")), precedence
        )
        return materialize_lookup(
            matches.groupBy("host", "path").agg(best_rule.alias("rule")),
            "fitting-rules",
        )


def _with_rule(
    urls: DataFrame, rules: Sequence[Rule] | DataFrame, output_col: str
) -> DataFrame:
    """Add the matching rule for each `host` and `path` as `output_col`. See `match_rule` for precedence."""
    host = col("host")
    path = col("path")
    matched = col(output_col)
    if not isinstance(rules, DataFrame):
        return urls.withColumn(output_col, match_rule(host, path, rules))
    rule_lookup = _look_up_rules(urls, rules).select(struct("*").alias(output_col))
    return urls.join(
        rule_lookup, (host == matched["host"]) & (path == matched["path"]), "left"
    ).withColumn(output_col, matched["rule"])


def _normalize_path(path: Column) -> Column:
    return regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


@dataclass(frozen=True)
class _TemplateTree:
    store: Callable[[DataFrame], DataFrame]
    settings: TreeSettings

    def _lookup(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(self.store(df))

    def steps(self, paths: DataFrame) -> DataFrame:
        """Explode paths into one row per segment, replacing rare segments with `*` and adding the `parent` node id."""
        segments = paths.select(
            "path_id",
            "host_id",
            *_COUNT_COLUMNS,
            posexplode(split("shape", "/")).alias("depth", "segment"),
        ).withColumn("segment_id", xxhash64("host_id", "depth", "segment"))
        support = segments.groupBy("segment_id").agg(F.sum("pages").alias("support"))
        frequent_segments = self._lookup(
            support.filter(col("support") >= self.settings.min_segment_pages)
        )
        segment = when(
            col("support").isNotNull() | (col("segment") == ""), col("segment")
        ).otherwise("*")
        ancestor_window = (
            Window.partitionBy("path_id")
            .orderBy("depth")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        parent = xxhash64(
            "host_id", bit_xor(xxhash64("depth", "segment")).over(ancestor_window)
        )
        segments = segments.join(frequent_segments, "segment_id", "left").withColumn(
            "segment", segment
        )
        return self.store(
            segments.select(
                "path_id",
                "host_id",
                *_COUNT_COLUMNS,
                "depth",
                "segment",
                parent.alias("parent"),
            )
        )

    def merged_names(self, segments: DataFrame) -> DataFrame:
        """Return the name, like `{de|...}`, of each branch merged with its siblings. Unlabelled ones never merge."""
        totals = [F.sum(name).alias(name) for name in ("labelled", "blocked")]
        branches = self.store(
            segments.filter("labelled > 0").groupBy("parent", "segment").agg(*totals)
        )
        parents = branches.groupBy("parent").agg(
            (F.sum("blocked") / F.sum("labelled")).alias("share")
        )
        parent_rate = col("share")
        labelled = col("labelled")
        tolerance = self.settings.max_standard_errors * sqrt(
            parent_rate * (1 - parent_rate) / labelled
        )
        is_mergeable = F.abs(col("blocked") / labelled - parent_rate) <= tolerance
        mergeable = branches.join(self._lookup(parents), "parent").filter(is_mergeable)
        name = concat(lit("{"), F.min("segment"), lit("|...}"))
        groups = (
            mergeable.groupBy("parent")
            .agg(name.alias("merged"), F.count("*").alias("branches"))
            .filter("branches > 1")
        )
        return self._lookup(
            mergeable.join(self._lookup(groups), "parent").select(
                "parent", "segment", "merged"
            )
        )

    def templates(self, paths: DataFrame) -> DataFrame:
        """Return each path's `template` and that template's `purity` (smoothed block rate)."""
        segments = self.steps(paths)
        named_segments = segments.join(
            self.merged_names(segments), ["parent", "segment"], "left"
        )
        sorted_segments = array_sort(
            collect_list(struct("depth", coalesce("merged", "segment").alias("name")))
        )
        template = array_join(sorted_segments["name"], "/").alias("template")
        paths = self.store(
            named_segments.groupBy("path_id", "host_id", *_COUNT_COLUMNS).agg(template)
        )
        prior_count = self.settings.prior_labels
        prior_rate = self.settings.prior_blocked_share
        purity = try_divide(
            F.sum("blocked") + prior_count * prior_rate, F.sum("labelled") + prior_count
        )
        purities = self._lookup(
            paths.groupBy("host_id", "template").agg(purity.alias("purity"))
        )
        return paths.join(purities, ["host_id", "template"]).select(
            "path_id", "template", "purity"
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    is_spam: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each `url` in `pages`, adding `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    The verdict comes from the matching rule (see `match_rule`), falling back to the template. A page's label is its
    rule's verdict, falling back to `is_spam`, which is null for unlabelled pages. A template without labels is allowed.

    `rules` may be a DataFrame of any size with the fields of `Rule` as columns. In that case a null path matches
    every path, and rows with a null host or an unknown verdict are ignored.

    A URL that is null or has no `://` gets an empty host and path and is classified like any other. Every row is
    returned, and duplicate rows each count. Input columns are preserved unless an output column has the same name.
    """
    spam_col, rule_col, template_col = (
        unique_column_name(pages, name) for name in ("known", "fitting", "learned")
    )
    url = col("url").cast("string")
    rule = col(rule_col)
    template_info = col(template_col)
    spam_label = lit(None).cast("boolean") if is_spam is None else is_spam
    parsed = pages.withColumns(
        {"host": url_host(url), "path": url_path(url), spam_col: spam_label}
    )
    with_rules = _with_rule(parsed, rules, rule_col)

    path_id = unhex(md5(concat("host", _normalize_path(col("path"))))).alias("path_id")
    label = coalesce(rule["verdict"] == BLOCK, col(spam_col)).alias("label")
    paths = (
        with_rules.select("host", "path", label)
        .groupBy(
            path_id,
            xxhash64("host").alias("host_id"),
            _normalize_path(col("path")).alias("shape"),
        )
        .agg(
            F.count("*").alias("pages"),
            F.count("label").alias("labelled"),
            count_if("label").alias("blocked"),
        )
    )
    with short_lived_tables(pages.sparkSession, "path-tree") as store:
        templates = materialize_lookup(
            _TemplateTree(store, settings).templates(store(paths)), "path-templates"
        )

    template_verdict = when(
        template_info["purity"] >= settings.min_purity, BLOCK
    ).otherwise(ALLOW)
    return (
        with_rules.join(
            templates.select(struct("*").alias(template_col)),
            path_id == template_info["path_id"],
            "left",
        )
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": coalesce(rule["verdict"], template_verdict),
            }
        )
        .withColumns(
            {"template": template_info["template"], "purity": template_info["purity"]}
        )
        .drop(spam_col, rule_col, template_col)
    )
