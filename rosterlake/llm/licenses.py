"""License notice detection using MinHash LSH candidates and exact containment verification.

A notice is a small part of its document, so signatures are computed over sliding windows of the
text and over chunks of the templates. Any chunk that occurs in a text fits within one window, which
gives a lower bound on their Jaccard similarity even if the notice was edited. The number of bands
is derived from that bound and the accepted false negative rate. For each band collision, the exact
fraction of the template's shingles that occur around the window is computed.

Shingles are word trigrams, ignoring ASCII case and punctuation. Templates are size-checked and
broadcast, so texts are read once and never shuffled.

Edge cases: null, empty and very short texts have no matches. Texts are never truncated. Rows with
the same `doc_id`, including null, count as one document. Ties between matches of a license are
broken by earliest position. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rosterlake.llm.expressions import gram_hashes, index_range, tokenize_words
from rosterlake.llm.license_notices import NOTICES
from rosterlake.operators.joins import union_all
from rosterlake.sources.literals import literal_table

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MAX_FALSE_NEGATIVE_RATE = 1e-3
ROWS_PER_BAND = 2
# Verifying a collision is linear in template length, so supply long licenses by paragraph.
MAX_TEMPLATE_CHARS = 2_000
# Limits the broadcast size. Additional templates are processed in separate scans.
TEMPLATES_PER_SCAN = 2_000

# Chunk sizes in shingles. Each template uses the largest size that fits.
_CHUNK_SIZES = (8, 4, 1)
_LOW_31_BITS = (1 << 31) - 1


@dataclass(frozen=True)
class BandingConfig:
    """LSH parameters for template chunks of size `piece`. Lengths are in shingles."""

    piece: int
    window: int
    stride: int
    least_similarity: float
    bands: int

    @classmethod
    def for_piece(
        cls, chunk_size: int, min_containment: float, max_false_negative_rate: float
    ) -> BandingConfig:
        """Return the config with the fewest bands needed to detect a chunk at `min_containment`."""
        stride = max(1, chunk_size // 2)
        window = chunk_size + stride - 1
        min_overlap = math.ceil(round(min_containment * chunk_size, 9))
        similarity = min_overlap / (window + chunk_size - min_overlap)
        band_miss_rate = 1 - similarity**ROWS_PER_BAND
        bands = (
            math.ceil(math.log(max_false_negative_rate, band_miss_rate))
            if band_miss_rate
            else 1
        )
        return cls(chunk_size, window, stride, similarity, bands)

    @property
    def collision_chance(self) -> float:
        """Minimum probability that a matching chunk and its window collide in at least one band."""
        return 1 - (1 - self.least_similarity**ROWS_PER_BAND) ** self.bands


def find_license_matches(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
    max_false_negative_rate: float = MAX_FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return one row per document and detected license.

    Args:
        docs: Documents with `doc_id` and `text` columns.
        notices: Templates by license name. Templates shorter than three words never match.
        min_containment: The fraction of a template's distinct shingles that must occur together.
        max_false_negative_rate: The accepted probability that LSH misses a chunk of a notice.

    Returns:
        `doc_id`, `license`, the highest `containment`, and `near_word`: the zero-based index of a
        word in or just before the notice.
    """
    templates = [(name, text) for name, texts in notices.items() for text in texts]
    if not templates or any(len(text) > MAX_TEMPLATE_CHARS for _, text in templates):
        raise ValueError(
            f"give at least one template, each of at most {MAX_TEMPLATE_CHARS} chars"
        )
    if not (0 < min_containment <= 1 and 0 < max_false_negative_rate < 1):
        raise ValueError("min_containment and max_miss_chance must lie between 0 and 1")
    bandings = [
        BandingConfig.for_piece(size, min_containment, max_false_negative_rate)
        for size in _CHUNK_SIZES
    ]
    scans = (
        _scan(docs, templates[offset : offset + TEMPLATES_PER_SCAN], bandings)
        for offset in range(0, len(templates), TEMPLATES_PER_SCAN)
    )
    return (
        union_all(scans)
        .groupBy("doc_id", "license")
        .agg(
            F.max(struct("containment", (-col("start")).alias("earliness"))).alias(
                "best"
            )
        )
        .where(col("best.containment") >= min_containment)
        .select(
            "doc_id",
            "license",
            "best.containment",
            (-col("best.earliness")).alias("near_word"),
        )
    )


def licenses_by_document(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every document's sorted `licenses` and highest `containment` (null if unmatched)."""
    return (
        union_all([docs.select("doc_id"), matches])
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )


def _shingles(text: Column) -> Column:
    return gram_hashes(tokenize_words(text), SHINGLE_WORDS)


def _template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = (
        {"template": template_id, "license": name, "text": text}
        for template_id, (name, text) in enumerate(templates)
    )
    templates_df = literal_table(
        spark, rows, "template: int, license: string, text: string"
    )
    return templates_df.select(
        "template", "license", _shingles(col("text")).alias("shingles")
    )


def _scan(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]],
    bandings: Sequence[BandingConfig],
) -> DataFrame:
    """Compute each template's exact `containment` around every window it shares a band key with."""
    templates_df = _template_table(docs.sparkSession, templates)
    lsh_index = (
        _band_keys(_chunk_templates(templates_df, bandings), bandings)
        .select("band_key", "template")
        .distinct()
    )
    template_shingles = templates_df.select(
        "template",
        "license",
        array_distinct("shingles").alias("wanted"),
        (2 * F.size("shingles")).alias("reach"),
    )
    doc_shingles = docs.select("doc_id", _shingles(col("text")).alias("shingles"))
    context_start = greatest(col("start") - col("reach"), lit(0))
    context = F.slice(
        "shingles", context_start + 1, col("end") + col("reach") - context_start
    )
    containment = F.size(array_intersect("wanted", context)) / F.size("wanted")
    return (
        _band_keys(_sliding_windows(doc_shingles, bandings), bandings)
        .join(broadcast(lsh_index), "band_key")
        .join(broadcast(template_shingles), "template")
        .select(
            "doc_id",
            "license",
            "start",
            explode(array(containment)).alias("containment"),
        )
    )


def _banding_struct(banding: BandingConfig) -> Column:
    """Convert a banding config to a struct, with an odd multiplier per MinHash permutation."""
    rng = Random(banding.piece)
    multipliers = [
        rng.getrandbits(31) | 1 for _ in range(banding.bands * ROWS_PER_BAND)
    ]
    lengths = [
        lit(getattr(banding, name)).alias(name)
        for name in ("piece", "window", "stride")
    ]
    return struct(
        *lengths,
        lit(list(range(banding.bands))).alias("bands"),
        lit(multipliers).alias("multipliers"),
    )


def _sliding_windows(
    doc_shingles: DataFrame, bandings: Sequence[BandingConfig]
) -> DataFrame:
    """Explode each text into sliding windows (`start`, `end`) for each banding config."""
    length = F.size("shingles")
    return (
        doc_shingles.select("*", inline(array(*map(_banding_struct, bandings))))
        .withColumn("start", explode(index_range(length, col("stride"))))
        .withColumn("end", least(col("start") + col("window"), length))
    )


def _chunk_templates(
    templates: DataFrame, bandings: Sequence[BandingConfig]
) -> DataFrame:
    """Split each template into overlapping chunks (`start`, `end`) that cover it."""
    length = F.size("shingles")
    chunk_size = col("piece")
    selected_banding = coalesce(
        *(
            when(length >= banding.piece, _banding_struct(banding))
            for banding in bandings
        )
    )
    return (
        templates.select("*", inline(array_compact(array(selected_banding))))
        .withColumn("start", explode(index_range(length, col("stride"))))
        .withColumn("start", least("start", length - chunk_size))
        .withColumn("end", col("start") + chunk_size)
    )


def _band_keys(spans: DataFrame, bandings: Sequence[BandingConfig]) -> DataFrame:
    """Return one row per shingle span and band, hashing the band's MinHash values to `band_key`.

    Shingles are projected into columns so that MinHash values are computed in generated code. A
    span with fewer shingles than columns is padded by repeating its last shingle.
    """
    shingle_cols = {
        f"member_{offset}": get(
            "shingles", least(col("start") + offset, col("end") - 1)
        ).bitwiseAND(_LOW_31_BITS)
        for offset in range(max(banding.window for banding in bandings))
    }
    multiplier_cols = {
        f"multiplier_{row}": get("multipliers", col("band") * ROWS_PER_BAND + row)
        for row in range(ROWS_PER_BAND)
    }
    minhashes = [
        least(
            *(
                (col(shingle) * col(multiplier)).bitwiseAND(_LOW_31_BITS)
                for shingle in shingle_cols
            )
        )
        for multiplier in multiplier_cols
    ]
    return (
        spans.withColumns(shingle_cols)
        .withColumn("band", explode_outer("bands"))
        .withColumns(multiplier_cols)
        .withColumn("band_key", xxhash64(*minhashes))
    )
