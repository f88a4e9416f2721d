"""Score document quality using regularized quadratic discriminant analysis on text statistics.

The good and bad classes are each modelled as a multivariate Gaussian. Following Friedman ("Regularized discriminant
analysis"), each class covariance is shrunk towards the pooled covariance and then towards the overall feature
variances. This keeps it invertible with few labels or constant features, and prevents good documents that are
outliers from being assigned to the higher-variance class.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count_if, lit, pmod, xxhash64

from curbcast.llm.batches import BLOCK_BYTES, iter_string_bytes, iter_word_blocks
from curbcast.llm.documents import WHITE_SPACE, document_id, sanitized_text
from curbcast.sources.scratch import broadcast_if_small, short_lived_tables

MIN_SCORE = 0.3

# Byte classes whose relative frequencies are used as features. Non-ASCII bytes are treated as lowercase letters.
_STOPS, _PAUSES, _SHOUTS = ".", ",;:'\"()-", "!?"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": WHITE_SPACE,
    "line_breaks": "\n",
    "stops": _STOPS,
    "pauses": _PAUSES,
    "shouts": _SHOUTS,
    "symbols": set(string.punctuation) - set(_STOPS + _PAUSES + _SHOUTS),
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)
_PUNCTUATION = string.punctuation.encode()

# Lexical diversity is measured in windows of this many words, so that it doesn't decrease with text length.
_WINDOW_WORDS = 100
# Word count at which the `shortness` ratio is 0.5.
_SHORT_TEXT_WORDS = 20

# Added to each feature's variance so that it stays positive even if the labelled documents are identical.
_MIN_VARIANCE = 1e-3

FEATURES = (
    *_BYTE_CLASSES,
    "repeated_words",
    "bare_punctuation",
    "shortness",
    "word_length",
)


def _compute_text_stats(text: bytes) -> list[float]:
    n_words = n_non_punctuation = n_distinct = 0
    for words in iter_word_blocks(text):
        n_words += len(words)
        n_non_punctuation += len(b" ".join(words).translate(None, _PUNCTUATION).split())
        n_distinct += sum(
            len(set(words[i : i + _WINDOW_WORDS]))
            for i in range(0, len(words), _WINDOW_WORDS)
        )
    blocks = (
        np.frombuffer(text, np.uint8)[i : i + BLOCK_BYTES]
        for i in range(0, len(text) + 1, BLOCK_BYTES)
    )
    byte_class_counts = (
        sum(np.bincount(block, minlength=256) for block in blocks) @ _BYTE_CLASS_MATRIX
    )
    return [
        *byte_class_counts / max(len(text), 1),
        (n_words - n_distinct) / max(n_words, 1),
        (n_words - n_non_punctuation) / max(n_words, 1),
        _SHORT_TEXT_WORDS / (_SHORT_TEXT_WORDS + n_words),
        len(text) / max(n_words, 1),
    ]


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute `FEATURES` over each full text. Ratios are arcsine-square-root transformed to stabilize variance."""
    stats = np.array(
        [_compute_text_stats(text) for text in iter_string_bytes(texts)]
    ).reshape(-1, len(FEATURES))
    return np.column_stack([np.arcsin(np.sqrt(stats[:, :-1])), np.log1p(stats[:, -1])])


@dataclass(frozen=True)
class Gaussian:
    """The distribution of one class, with its covariance factorized once and reused for every document."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        """Create a class distribution from its mean, covariance and prior probability."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) up to a constant: `log_weight` minus half the squared Mahalanobis distance."""
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.inverse_cholesky.T).sum(axis=1)
            / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted discriminant model that scores documents using only their text."""

    bad: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Fit from per-class sums of outer products of (1, features). An empty class uses the overall moments."""

        def mean_and_cov(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            means = sums / max(sums[0, 0], 1)
            return means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])

        counts = moments[:, 0, 0]
        total_moments = moments.sum(axis=0)
        class_stats = [
            mean_and_cov(sums if sums[0, 0] else total_moments) for sums in moments
        ]
        pooled_cov = sum(
            count * cov for count, (_, cov) in zip(counts, class_stats)
        ) / max(counts.sum(), 1)
        variances = np.diag(np.diag(mean_and_cov(total_moments)[1]) + _MIN_VARIANCE)
        priors = (counts + 1) / (counts.sum() + 2)

        def regularize(cov: np.ndarray) -> np.ndarray:
            return (1 - shrinkage) * (
                (1 - pooling) * cov + pooling * pooled_cov
            ) + shrinkage * variances

        return cls(
            *(
                Gaussian.of(mean, regularize(cov), prior)
                for (mean, cov), prior in zip(class_stats, priors)
            )
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of features."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self) -> Column:
        """Return the `probability` of each row's `text`, without a shuffle. Null text is scored as an empty string."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probability(text_features(texts)))

        return quality_score(sanitized_text())


def _class_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), text_features(batch["text"])]
        )
        moments += [
            design_matrix.T * batch[label].to_numpy() @ design_matrix
            for label in ("bad", "good")
        ]
    nonzero_indices = np.flatnonzero(moments)
    yield pa.record_batch(
        {"cell": nonzero_indices, "total": moments.flat[nonzero_indices]}
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
    max_labelled: int = 1_000_000,
) -> QualityModel:
    """Fit a model on the documents labelled 0 (bad) or 1 (good) in `labels` (`doc_id`, `quality`).

    If more than `max_labelled` ids have labels, about that many are sampled by hash, so that the labels can be
    broadcast and no text is shuffled. Tasks return only partial sums. Duplicate or conflicting labels and duplicate
    documents all contribute; null ids and other label values are skipped. With fewer than two classes, every text
    scores the smoothed fraction of good labels, or 0.5 if there are no labels. Other columns are ignored.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    quality = col("quality").cast("double")
    label_counts = (
        labels.filter(col("doc_id").isNotNull() & quality.isin(0, 1))
        .groupBy(document_id())
        .agg(count_if(quality == 0).alias("bad"), count_if(quality == 1).alias("good"))
    )
    moments = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    with short_lived_tables(docs.sparkSession, "labels") as store:
        label_counts = store(label_counts)
        sampled_labels = label_counts.filter(
            pmod(xxhash64("doc_id"), lit(max(label_counts.count(), 1))) < max_labelled
        )
        labelled_docs = docs.select(document_id(), sanitized_text()).join(
            broadcast_if_small(sampled_labels), "doc_id"
        )
        sums = (
            labelled_docs.mapInArrow(_class_moments, "cell long, total double")
            .groupBy("cell")
            .sum("total")
        )
        for flat_idx, total in sums.collect():
            moments.flat[flat_idx] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to rows scoring at least `min_score`. Each row is scored independently on its text."""
    return docs.filter(model.score() >= min_score)
