"""Test that results do not depend on broadcast joins, since a large corpus has no table small enough to broadcast."""

from __future__ import annotations

import pytest

import corpus_pipeline
from curbcast.llm import queries
from curbcast.sources import scratch
from tests.llm.corpora import generate_text


@pytest.fixture(scope="module")
def skewed_corpus(spark, tokenizer_folder, tmp_path_factory) -> str:
    """Write synthetic tables where a single text, near-duplicate group, URL and vector each cover a third of the rows."""
    folder = tmp_path_factory.mktemp("skewed")
    ids = range(300)
    texts = [
        (
            generate_text(0, 40),
            f"{generate_text(1, 300)} {n}",
            generate_text(n, 40) + " ###" * 40 * (n % 4 == 0),
        )[n % 3]
        for n in ids
    ]
    urls = [
        ("http://news.test/", f"http://news.test/p/{n}", f"http://casino.test/p/{n}")[
            n % 3
        ]
        for n in ids
    ]
    tables = {
        "documents": ("doc_id long, text string", texts),
        "labels": (
            "doc_id long, quality int",
            [int("#" not in text) for text in texts],
        ),
        "pages": ("page_id long, url string", urls),
        "embeddings": (
            "vec_id long, embedding array<float>",
            [[n % 3 * n / 600, 0.5 - n % 3] for n in ids],
        ),
    }
    for name, (schema, values) in tables.items():
        spark.createDataFrame(list(zip(ids, values)), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.simhash_components,
        queries.nearest_embeddings,
        corpus_pipeline.run,
    ],
)
def test_sort_merge_joins_match_broadcast_joins(
    spark, skewed_corpus, monkeypatch, with_setting, query
):
    def run_query() -> list:
        return sorted(
            query(spark, skewed_corpus).drop("sequence_id", "offset").collect()
        )

    broadcast_result = run_query()
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    with_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert broadcast_result and run_query() == broadcast_result
