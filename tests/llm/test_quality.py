"""Test the discriminant analysis quality classifier against the textbook formula and on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from curbcast.llm import queries
from curbcast.llm.quality import drop_low_quality, fit_quality_model, text_features
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_extra_columns,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"

# Even ids hold plain text; odd ids hold synthetic low-quality text.
TRAINING_ROWS = [
    (n, generate_text(n, 30 + n % 90).replace(" ", "$$$ " if n % 2 else " "))
    for n in range(100, 260)
]
TRAINING_LABELS = [(doc_id, 1 - doc_id % 2) for doc_id, _ in TRAINING_ROWS]


def test_held_out_accuracy_is_high_without_label_leakage(
    spark, corpus, texts, tmp_path
):
    labels_df = queries.read_table(spark, corpus, "labels")
    scored = {row.doc_id: row for row in queries.score_quality(spark, corpus).collect()}
    assert {doc_id: row.held_out for doc_id, row in scored.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    is_correct = [
        scored[row.doc_id].predicted == row.quality
        for row in labels_df.collect()
        if scored[row.doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.98

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_documents_df(spark, list(texts.items())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored = {
        row.doc_id: row.score
        for row in queries.score_quality(spark, str(tmp_path)).collect()
    }
    assert rescored == pytest.approx(
        {doc_id: row.score for doc_id, row in scored.items()}
    )


def test_log_densities_match_reference_with_covariance_shrinkage(spark):
    labels = TRAINING_LABELS + TRAINING_LABELS[:7] + [(100, 0)]
    invalid_labels = [(None, 1), (101, None), (102, 5), (999, 1)]
    model = fit_quality_model(
        make_documents_df(spark, TRAINING_ROWS),
        spark.createDataFrame(labels + invalid_labels, LABEL_SCHEMA),
        0.2,
        0.4,
    )
    features = text_features(
        pa.array([dict(TRAINING_ROWS)[doc_id] for doc_id, _ in labels])
    )
    features_by_class = [
        features[[quality == class_label for _, quality in labels]]
        for class_label in (0, 1)
    ]
    pooled_covariance = sum(
        len(rows) * np.cov(rows.T, bias=True) for rows in features_by_class
    ) / len(features)
    for rows, class_model in zip(features_by_class, (model.bad, model.good)):
        covariance = 0.6 * (
            0.8 * np.cov(rows.T, bias=True) + 0.2 * pooled_covariance
        ) + 0.4 * np.diag(features.var(axis=0) + 1e-3)
        centered = features - rows.mean(axis=0)
        mahalanobis_sq = (centered * np.linalg.solve(covariance, centered.T).T).sum(
            axis=1
        )
        expected = (
            np.log((len(rows) + 1) / (len(features) + 2))
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )
        assert class_model.log_density(features) == pytest.approx(expected)


def test_model_fit_on_sampled_labels_separates_classes_and_scores_edge_case_rows(spark):
    docs_df = make_documents_df(spark, TRAINING_ROWS + EDGE_CASE_ROWS)
    model = fit_quality_model(
        docs_df, spark.createDataFrame(TRAINING_LABELS, LABEL_SCHEMA), max_labelled=60
    )
    scores = dict(docs_df.select("text", model.score()).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    high_quality_rows = drop_low_quality(docs_df, model).collect()
    assert {row.doc_id for row in high_quality_rows} & set(dict(TRAINING_ROWS)) == set(
        range(100, 260, 2)
    )
    assert [row.doc_id for row in high_quality_rows].count(
        6
    ) == 3 and preserves_extra_columns(high_quality_rows)


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 1 / 2), ([(100, 1), (102, 1)], 3 / 4), ([(101, 0)], 1 / 3)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    model = fit_quality_model(
        make_documents_df(spark, TRAINING_ROWS),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert model.probability(
        text_features(pa.array(["", "Some text.", "###"]))
    ) == pytest.approx([share] * 3)


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        drop_low_quality(
            docs_df,
            fit_quality_model(docs_df, spark.createDataFrame([(1, 1)], LABEL_SCHEMA)),
        ).collect()
        == []
    )
