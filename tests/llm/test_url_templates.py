"""Test URL rule matching against a reference implementation, and test template learning. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from curbcast.llm import queries
from curbcast.llm.url_templates import ALLOW, BLOCK, Rule, classify_urls
from curbcast.sources import scratch
from tests.llm.corpora import collect_multiset

PAGE_SCHEMA = "url string, spam boolean"
RULE_SCHEMA = "verdict string, host string, path string"


def plain_reading(url: str | None, rules=queries.URL_RULES) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict, len(rule.host)),
        default=None,
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def collect_url_verdicts(spark, rows: list[tuple], rules=()) -> dict:
    return {
        row.url: row
        for row in classify_urls(
            spark.createDataFrame(rows, PAGE_SCHEMA), rules, col("spam")
        ).collect()
    }


def test_query_applies_longest_matching_rule_and_falls_back_to_learned_verdicts(
    spark, corpus, tmp_path
):
    urls = [row.url for row in queries.read_table(spark, corpus, "pages").collect()]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG/",
        "x://org",
        "x://a.org?q=/es/",
        "x://notexample.org/es/1",
    ]
    urls += [
        "a?b://É.Example.org/en/12#x",
        "x://u@example.org:80/es/",
        "x://a.com/de/\nb://c",
        "x://a.com/DE/",
        None,
    ]
    urls += ["x://deep.net" + "/step" * 20_000]
    spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    rows = sorted(queries.url_verdicts(spark, str(tmp_path)).collect())
    assert [
        (row.host, row.path, row.rule, row.rule and row.verdict) for row in rows
    ] == list(map(plain_reading, urls))
    assert {row.verdict for row in rows} == {ALLOW, BLOCK}
    template_blocked_hosts = [
        row.host for row in rows if row.verdict == BLOCK and not row.rule
    ]
    assert all(
        any(word in host for word in queries.SPAM_WORDS)
        for host in template_blocked_hosts
    )


def test_templates_generalize_merge_and_require_purity_to_block(spark):
    rows = [(f"http://a.test/ads/{n}.html", True) for n in range(20)]
    rows += [(f"http://a.test/news/{name}", False) for name in "abcdefgh"]
    rows += [(f"http://mixed.test/p/{n}", n % 2 == 0) for n in range(20)]
    rows += [(f"http://thin.test/p/{n}", n == 0 or None) for n in range(5)]
    rows += [
        (f"http://tags.test/{tag}/{n}", n == 0 or None)
        for tag in ("red", "blue", "green")
        for n in range(4)
    ]
    rows += [(f"http://tags.test/help/{n}", None) for n in range(4)]
    rows += [
        (f"http://ids.test/{n:x}bcdef0123456789abcdef", True) for n in range(8, 12)
    ]
    expected = {
        "http://a.test/ads/777.html": ("/ads/{n}.html", BLOCK),
        "http://a.test/ads/999.html": ("/ads/{n}.html", ALLOW),
        "http://a.test/news/unseen": ("/news/*", ALLOW),
        "http://b.test/ads/777.html": ("/*/*", ALLOW),
        "http://mixed.test/p/77": ("/p/{n}", ALLOW),
        "http://thin.test/p/77": ("/p/{n}", ALLOW),
        "http://tags.test/red/77": ("/{blue|...}/{n}", BLOCK),
        "http://tags.test/help/77": ("/help/{n}", ALLOW),
        "http://ids.test/00000000-ffff-4000-8000-123456789abc": ("/{id}", BLOCK),
    }
    actual = collect_url_verdicts(
        spark,
        rows + [(url, None) for url in expected],
        [Rule(ALLOW, "a.test", "/ads/99")],
    )
    assert {
        url: (actual[url].template, actual[url].verdict) for url in expected
    } == expected
    assert actual["http://tags.test/red/77"].purity == 3.1 / 4


def test_preserves_duplicate_rows_and_columns_with_internal_names(spark):
    pages_df = spark.createDataFrame([("http://a.test/x", True)] * 3, PAGE_SCHEMA)
    pages_df = pages_df.withColumns(
        {
            name: lit("own")
            for name in ("learned", "path_id", "is_spam", "host", "verdict")
        }
    )
    rows = (
        classify_urls(pages_df, [], col("spam"))
        .select("learned", "path_id", "is_spam", "host", "verdict")
        .collect()
    )
    assert list(map(tuple, rows)) == [("own", "own", "own", "a.test", BLOCK)] * 3


@pytest.mark.parametrize("form", ["list", "table", "table too large to broadcast"])
def test_resolves_overlapping_and_conflicting_rules(spark, monkeypatch, form):
    rng = random.Random(0)

    def generate_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, max_parts)))
        return host, "".join(
            rng.choices(["/", "/x", "/😀"], k=rng.randint(0, max_parts))
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path(2)) for _ in range(40)
    ]
    urls = [
        None,
        "",
        "x://" + "a." * 20_000 + "b/x",
        *("x://" + "".join(generate_host_and_path(4)) for _ in range(400)),
    ]
    if form == "table too large to broadcast":
        monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    pages_df = spark.createDataFrame(
        [(url, "own", "own") for url in urls],
        "url string, domain string, fitting string",
    )
    classified_df = classify_urls(
        pages_df,
        rules if form == "list" else spark.createDataFrame(rules * 2, RULE_SCHEMA),
    )
    expected = Counter((url, "own", "own", *plain_reading(url, rules)) for url in urls)
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    assert (
        collect_multiset(
            classified_df, *pages_df.columns, "host", "path", "rule", rule_verdict
        )
        == expected
    )


def test_handles_large_single_host_blocklist_with_edge_case_rules(spark):
    blocklist_df = spark.range(0, 200_000, 2).selectExpr(
        f"'{BLOCK}'", "'hot.test'", "concat('/user/', id, '/')"
    )
    edge_case_rules = [
        (BLOCK, "whole.test", None),
        (BLOCK, None, "/"),
        (None, "test", "/"),
        ("maybe", "test", "/"),
    ]
    pages_df = spark.range(20_000).selectExpr(
        "concat('http://www.hot.test/user/', id, '/post') AS url"
    )
    pages_df = pages_df.union(spark.sql("SELECT 'http://whole.test'"))
    classified_df = classify_urls(
        pages_df,
        spark.createDataFrame(edge_case_rules, RULE_SCHEMA).union(blocklist_df),
    )
    expected = {(f"hot.test/user/{user_id}/",): 1 for user_id in range(0, 20_000, 2)}
    assert collect_multiset(classified_df, "rule") == {
        **expected,
        ("whole.test",): 1,
        (None,): 10_000,
    }


def test_handles_empty_rules_table(spark):
    (row,) = collect_url_verdicts(
        spark, [("http://a.test/x", None)], spark.createDataFrame([], RULE_SCHEMA)
    ).values()
    assert (row.rule, row.verdict) == (None, ALLOW)


def test_handles_empty_input(spark):
    assert collect_url_verdicts(spark, []) == {}
