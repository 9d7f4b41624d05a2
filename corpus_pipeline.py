"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the `documents`, `labels` and `benchmark` tables. Every stage except the last returns the columns of
`documents`.

Edge cases are documented in each operator's module. In short: null and empty texts are dropped in
the first stage, rows with a null id pass every filter but are excluded from the mix, duplicate ids
are mixed once, extra columns pass through, and empty input produces an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from rosterlake.llm.boilerplate import remove_boilerplate
from rosterlake.llm.decontamination import decontaminate
from rosterlake.llm.jaccard_join import drop_near_duplicates
from rosterlake.llm.kneser_ney import train_language_model
from rosterlake.llm.mixing import build_mixed_texts
from rosterlake.llm.quality import score_held_out, filter_by_quality
from rosterlake.llm.queries import (
    read_table,
    build_standard_mix,
    read_trusted_documents,
)
from rosterlake.sources.scratch import materialize

# A source spans many sites, so a site's footer has a much lower document frequency in the source.
# Lines are therefore also counted corpus-wide, where even a low frequency indicates boilerplate.
CORPUS_LINE_RATIO = 0.001
CORPUS_LINE_MIN_DOCUMENTS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is unusually high for their language."""
    trusted_docs = read_trusted_documents(spark, sf_dir)
    return filter_by_quality(
        docs, train_language_model(trusted_docs), held_out=score_held_out(trusted_docs)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent in the corpus or within a source, and recompute `n_chars`.

    A document made up entirely of corpus-frequent lines is assumed to be a duplicate. The
    corpus-wide pass leaves it intact so that the deduplication stage can keep one copy.
    """
    corpus_docs = docs.select(struct("*").alias("doc"), "text", lit(0).alias("corpus"))
    stripped_docs = remove_boilerplate(
        corpus_docs, "corpus", CORPUS_LINE_RATIO, CORPUS_LINE_MIN_DOCUMENTS
    )
    text = when(col("text").rlike(r"\S"), col("text")).otherwise(col("doc.text"))
    docs = stripped_docs.select(
        *(
            (text if name == "text" else col("doc")[name]).alias(name)
            for name in docs.columns
        )
    )
    return remove_boilerplate(docs, site="source").withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (0.8 Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: document chunks with their `text`, by `slot` and `slot_offset`."""
    return build_mixed_texts(docs, build_standard_mix(docs))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
