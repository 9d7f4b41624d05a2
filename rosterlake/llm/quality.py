"""Document quality filtering by perplexity under a language model trained on trusted text.

Perplexity varies by language, so each language gets its own threshold, computed from log perplexity
over distinct texts: the upper quartile plus a multiple of the interquartile range (a Tukey fence).
Unlike a fixed percentile, this rejects almost nothing in a clean corpus.

The quartiles come from held-out trusted texts, so low-quality documents cannot skew them. A
language with too few held-out texts falls back to all its distinct texts. This assumes that under a
quarter of them are low quality or near-duplicates of one text; for noisier corpora, supply more
trusted texts or pass lower quantiles.

Edge cases: null or empty text has no perplexity and is rejected. Null is treated as a separate
language. Texts are never truncated. A document exactly at the threshold is kept. Duplicate texts
are each evaluated, but count once towards the threshold. Rows with a null id are neither reported
nor removed. Without trusted text, all other documents are kept. Other columns are ignored, and
empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    lit,
    percentile,
    pmod,
    when,
    xxhash64,
)

from rosterlake.llm.kneser_ney import (
    ORDER,
    LanguageModel,
    score_documents,
    train_language_model,
)
from rosterlake.llm.side_tables import anti_join_documents
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.sources.scratch import materialize

# Spark's exact percentile stores a count per distinct value, so binning bounds memory per language.
_BINS_PER_NAT = 1_000
_HOLDOUT_MODULUS = 5
# Quartiles estimated from fewer texts than this are too noisy.
_MIN_HELD_OUT_TEXTS = 20


@dataclass(frozen=True)
class OutlierFence:
    """Parameters for the per-language perplexity outlier threshold.

    Attributes:
        lower_quantile: The lower end of the interquantile range of log perplexity.
        upper_quantile: The upper end of that range.
        spreads: The multiple of that range added to the upper quantile to get the threshold.
        allowance: Extra surprisal tolerated per document, in nats, roughly that of one phone
            number or address. Without it, short texts would be rejected by chance.
    """

    lower_quantile: float = 0.25
    upper_quantile: float = 0.75
    spreads: float = 2.0
    allowance: float = 100.0

    def __post_init__(self) -> None:
        if not 0 <= self.lower_quantile <= self.upper_quantile <= 1:
            raise ValueError("the quantiles must be in order, between 0 and 1")


def score_held_out(trusted_docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score a held-out fifth of the trusted texts with a model trained on the rest.

    Perplexity on training data is biased too low to derive a threshold from. The split is by text
    hash, so duplicates of a held-out text cannot leak into the training set.
    """
    is_held_out = pmod(xxhash64("text"), lit(_HOLDOUT_MODULUS)) == 0
    model = train_language_model(trusted_docs.where(~is_held_out), order)
    held_out = trusted_docs.where(is_held_out).select("doc_id", "text", "lang")
    return score_documents(model, materialize(held_out, "held-out"))


def evaluate_quality(
    docs: DataFrame,
    model: LanguageModel,
    fence: OutlierFence = OutlierFence(),
    held_out: DataFrame | None = None,
) -> DataFrame:
    """Return `lang`, `n_bytes`, `perplexity`, the allowed `max_perplexity` and `keep` per document.

    Args:
        docs: Documents with `doc_id`, `text` and `lang` columns.
        model: A language model trained on trusted text.
        fence: Parameters for deriving thresholds from each language's quantiles.
        held_out: Scores from `score_held_out`. If omitted, all thresholds are derived from `docs`.
    """
    scores = _with_entropy(materialize(score_documents(model, docs), "perplexities"))
    fences = materialize(_compute_fences(scores, held_out, fence), "fences")
    threshold = col("fence") + fence.allowance / _predicted_bytes()
    return lookup_join(scores, fences, "lang_key", "left", spread_by="doc_id").select(
        "doc_id",
        "lang",
        "n_bytes",
        exp("entropy").alias("perplexity"),
        exp(threshold).alias("max_perplexity"),
        coalesce(col("entropy") <= threshold, lit(False)).alias("keep"),
    )


def filter_by_quality(
    docs: DataFrame,
    model: LanguageModel,
    fence: OutlierFence = OutlierFence(),
    held_out: DataFrame | None = None,
) -> DataFrame:
    """Remove documents rejected by `evaluate_quality`, preserving all columns."""
    quality_results = evaluate_quality(docs, model, fence, held_out)
    return anti_join_documents(docs, quality_results.where(~col("keep")))


def _predicted_bytes() -> Column:
    return when(col("n_bytes") > 0, col("n_bytes") + 1)


def _with_entropy(scores: DataFrame) -> DataFrame:
    return scores.withColumns(
        {"entropy": col("surprisal") / _predicted_bytes(), "lang_key": xxhash64("lang")}
    )


def _compute_fences(
    scores: DataFrame, held_out: DataFrame | None, fence: OutlierFence
) -> DataFrame:
    def compute_upper_fence(values: Column) -> Column:
        quantiles = percentile(
            values, [float(fence.lower_quantile), float(fence.upper_quantile)]
        )
        lower, upper = quantiles[0], quantiles[1]
        return upper + fence.spreads * (upper - lower)

    score_tables = [scores.withColumn("is_held_out", lit(False))]
    if held_out is not None:
        score_tables.append(
            _with_entropy(held_out).withColumn("is_held_out", lit(True))
        )
    binned = ceil(col("entropy") * _BINS_PER_NAT) / _BINS_PER_NAT
    held_out_entropy = when(col("is_held_out"), binned)
    corpus_entropy = when(~col("is_held_out"), binned)
    threshold = when(
        count(held_out_entropy) >= _MIN_HELD_OUT_TEXTS,
        compute_upper_fence(held_out_entropy),
    ).otherwise(compute_upper_fence(corpus_entropy))
    return (
        union_all(score_tables)
        .groupBy("lang_key", "is_held_out", "text_key")
        .agg(F.min("entropy").alias("entropy"))
        .groupBy("lang_key")
        .agg(threshold.alias("fence"))
    )
