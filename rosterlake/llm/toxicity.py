"""A toxicity classifier: logistic regression on naive Bayes features (Wang and Manning, 2012).

Each feature indicates the presence of a character n-gram, scaled by the log ratio of its document
frequencies in toxic and non-toxic text. Frequencies are computed over all labelled documents. The
most discriminative n-grams are selected as features, and their weights are fitted on a bounded
sample with elastic-net regularization. The scaling penalizes informative n-grams less than the
others. Class weights are balanced, so the decision threshold is 0.5 regardless of class imbalance.
A score depends only on the document's text.

Edge cases: null or empty text is scored as having no features. Rows with labels other than 0 or 1
are excluded from training, and with no labels every score is 0.5. Text is never truncated. Rows are
scored independently of each other and of their ids, so duplicates are preserved. Ties in feature
selection are broken by n-gram hash. Other columns are ignored, and empty input produces empty
output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    lower,
    try_divide,
)

from rosterlake.llm.arrays import (
    TextBatch,
    as_bytes,
    limit_arrow_batch_size,
    partial_sum_by_key,
    iter_text_chunks,
    to_binary,
)
from rosterlake.llm.character_ngrams import ngram_presence
from rosterlake.llm.sampling import bounded_sample, approximate_sample
from rosterlake.llm.side_tables import semi_join_documents
from rosterlake.operators.joins import union_all

MAX_FEATURES = 4_096
MAX_FITTED_ROWS = 50_000
L1_PENALTY = 1.0
L2_PENALTY = 10.0

_FULL_SWEEPS, _SWEEPS_OVER_USED = 4, 8


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: log odds are `bias` plus the sum of `weights * ratios` for matched `ngrams`."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `toxic` for the documents labelled 0 or 1.

    Each class is selected with an id filter, which can avoid the text shuffle of a regular join.
    Duplicate labels count once, and a document with both labels appears in both classes.
    """
    texts = docs.select("doc_id", "text")
    label = col("toxic").cast("int")
    return union_all(
        semi_join_documents(texts, labels.where(label == value)).withColumn(
            "toxic", lit(value)
        )
        for value in (0, 1)
    )


def train_toxicity(
    labelled: DataFrame,
    max_features: int = MAX_FEATURES,
    max_fitted_rows: int = MAX_FITTED_ROWS,
    l1_penalty: float = L1_PENALTY,
    l2_penalty: float = L2_PENALTY,
) -> ToxicityModel:
    """Train a toxicity classifier on labelled documents.

    Args:
        labelled: Training examples with `doc_id`, `text` and a `toxic` label.
        max_features: Maximum number of n-gram features.
        max_fitted_rows: Maximum number of rows used to fit the weights, sampled by id hash. Each
            row is collected to the driver as one bit per feature.
        l1_penalty: L1 regularization strength, relative to the summed log loss.
        l2_penalty: L2 regularization strength, applied to half the squared weights. It spreads
            weight across correlated n-grams rather than the fewest that fit the training data.
    """
    examples = (
        limit_arrow_batch_size(labelled)
        .where(col("toxic").cast("int").isin(0, 1))
        .select(
            col("doc_id").cast("long"),
            _lowercase_text_bytes(),
            col("toxic").cast("boolean"),
        )
    )
    n_rows, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
    ngrams, ratios = _select_top_ngrams(
        examples, n_toxic, n_rows - n_toxic, max_features
    )
    row_bytes = len(ngrams) // 8 + 1

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(ngrams)
        for texts in iter_text_chunks(batches):
            row, feature, _ = ngram_presence(texts, vocabulary)
            bits = np.zeros(len(texts) * row_bytes, np.uint8)
            np.add.at(
                bits,
                row * row_bytes + feature // 8,
                (1 << feature % 8).astype(np.uint8),
            )
            column = to_binary(bits, np.arange(len(texts) + 1) * row_bytes)
            yield texts.rows.drop_columns("text").append_column("bits", column)

    featurized = approximate_sample(
        examples, "doc_id", max_fitted_rows, n_rows
    ).mapInArrow(pack_features, "doc_id long, toxic boolean, bits binary")
    sample = bounded_sample(featurized, "doc_id", max_fitted_rows).collect()
    bits = np.frombuffer(b"".join(row.bits for row in sample), np.uint8).reshape(
        -1, row_bytes
    )
    labels = np.array([row.toxic for row in sample], float)
    weights, bias = _fit(bits.T.copy(), ratios, labels, l1_penalty, l2_penalty)
    return ToxicityModel(ngrams, ratios, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `predicted` label (1 if `score` >= 0.5)."""
    active = np.flatnonzero(model.weights)
    ngrams = model.ngrams[active]
    coefs = (model.weights * model.ratios)[active]
    bias = model.bias

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(ngrams)
        for texts in iter_text_chunks(batches):
            row, feature, _ = ngram_presence(texts, vocabulary)
            log_odds = bias + np.bincount(row, coefs[feature], minlength=len(texts))
            yield pa.record_batch(
                {"doc_id": texts.rows["doc_id"], "score": _logistic(log_odds)}
            )

    return (
        limit_arrow_batch_size(docs)
        .select(col("doc_id").cast("long"), _lowercase_text_bytes())
        .mapInArrow(score_batches, "doc_id long, score double")
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def _lowercase_text_bytes() -> Column:
    return as_bytes(lower("text"))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _class_counts(texts: TextBatch) -> pa.Table:
    row, feature, vocabulary = ngram_presence(texts)
    toxic_freq = np.bincount(feature[texts["toxic"][row]], minlength=len(vocabulary))
    doc_freq = np.bincount(feature, minlength=len(vocabulary))
    return pa.table(
        {"ngram": vocabulary.to_numpy(), "in_toxic": toxic_freq, "in_all": doc_freq}
    )


def _select_top_ngrams(
    examples: DataFrame, n_toxic: int, n_nontoxic: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by chi-squared statistic and their smoothed log-count ratios."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_sum_by_key(map(_class_counts, iter_text_chunks(batches)))

    toxic_freq = F.sum("in_toxic").cast("double")
    doc_freq = F.sum("in_all").cast("double")
    nontoxic_freq = doc_freq - toxic_freq
    deviation = toxic_freq * n_nontoxic - nontoxic_freq * n_toxic
    top_rows = (
        examples.mapInArrow(count_ngrams, "ngram long, in_toxic long, in_all long")
        .groupBy("ngram")
        .agg(
            try_divide(
                deviation**2, doc_freq * (n_toxic + n_nontoxic - doc_freq)
            ).alias("evidence"),
            log(
                (toxic_freq + 1)
                / (n_toxic + 2)
                * (n_nontoxic + 2)
                / (nontoxic_freq + 1)
            ).alias("ratio"),
            doc_freq.alias("texts"),
        )
        .where("evidence > 0 AND texts > 1 AND ratio != 0")
        .orderBy(desc("evidence"), "ngram")
        .take(limit)
    )
    return np.array([row.ngram for row in top_rows], np.int64), np.array(
        [row.ratio for row in top_rows]
    )


def _fit(
    bits: np.ndarray,
    ratios: np.ndarray,
    labels: np.ndarray,
    l1_penalty: float,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by coordinate descent with clipped Newton steps.

    Each row of `bits` packs eight features. Weights are constrained to be non-negative, so an
    n-gram never counts against the class in which it is more frequent.
    """
    weights, bias, log_odds = np.zeros(len(ratios)), 0.0, np.zeros(len(labels))
    sample_weights = len(labels) / (
        2 * np.where(labels == 1, labels.sum(), (1 - labels).sum())
    )

    def compute_gradient_and_hessian(rows: np.ndarray | slice) -> tuple[float, float]:
        probs = _logistic(log_odds[rows])
        row_weights = sample_weights[rows]
        return (
            row_weights @ (probs - labels[rows]),
            row_weights @ (probs * (1 - probs)) + 1e-9,
        )

    for sweep in range(_FULL_SWEEPS * _SWEEPS_OVER_USED):
        is_full_sweep = sweep % _SWEEPS_OVER_USED == 0
        for feature in (
            range(len(ratios)) if is_full_sweep else np.flatnonzero(weights).tolist()
        ):
            rows = np.flatnonzero(bits[feature // 8] & (1 << feature % 8) != 0)
            gradient, hessian = compute_gradient_and_hessian(rows)
            scale = ratios[feature]
            numerator = scale**2 * hessian * weights[feature] - scale * gradient
            new_weight = max(numerator - l1_penalty, 0) / (
                scale**2 * hessian + l2_penalty
            )
            step = np.clip(
                new_weight - weights[feature], -1 / abs(scale), 1 / abs(scale)
            )
            weights[feature] += step
            log_odds[rows] += step * scale
        gradient, hessian = compute_gradient_and_hessian(slice(None))
        step = float(np.clip(-gradient / (hessian + 1), -1, 1))
        bias += step
        log_odds += step
    return weights, bias
