"""Predefined corpus queries. Each takes a SparkSession and the directory of the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    crc32,
    inline,
    octet_length,
    sha2,
    size,
    sort_array,
)

from rosterlake.llm.boilerplate import remove_boilerplate
from rosterlake.llm.decontamination import measure_contamination
from rosterlake.llm.jaccard_join import similarity_components
from rosterlake.llm.kneser_ney import train_language_model
from rosterlake.llm.licenses import find_license_matches, licenses_by_document
from rosterlake.llm.mixing import MixPlan, Source, mix_sources, count_sampled_tokens
from rosterlake.llm.parity_sketch import Similarity
from rosterlake.llm.pseudonyms import replace_pii
from rosterlake.llm.quality import score_held_out, evaluate_quality
from rosterlake.llm.repeated_spans import extract_retained_bytes
from rosterlake.llm.side_tables import semi_join_documents
from rosterlake.llm.toxicity import labelled_documents, score_toxicity, train_toxicity
from rosterlake.llm.vector_index import nearest_neighbours
from rosterlake.llm.web_pages import extract_host, extract_visible_text

PSEUDONYM_KEY_SETTING = "spark.rosterlake.pseudonym.secret"
# Public placeholder that lets demos run without configuring a key. It provides no security.
_DEMO_KEY = "trial key"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents labelled as high quality."""
    trusted_labels = read_table(spark, data_dir, "labels").where("quality = 1")
    return semi_join_documents(read_table(spark, data_dir, "documents"), trusted_labels)


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, capped at two epochs. Source weights cycle 3, 1, 2."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle((3, 1, 2))))

    return mix_sources(docs, assign_weights, budget=1.5, max_epochs=2)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the items matched, per document."""
    contamination = measure_contamination(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "benchmark"),
        window=10,
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def perplexity_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on trusted text."""
    docs = read_table(spark, sf_dir, "documents")
    trusted = read_trusted_documents(spark, sf_dir)
    return evaluate_quality(
        docs, train_language_model(trusted), held_out=score_held_out(trusted)
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses whose notices appear in each document."""
    docs = read_table(spark, sf_dir, "documents")
    doc_licenses = licenses_by_document(docs, find_license_matches(docs))
    return doc_licenses.select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "containment",
    )


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove lines that are frequent on its host."""
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_visible_text(col("html")).alias("text"),
    )
    return remove_boilerplate(pages, site="host")


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize PII in each document and report the count and types of replaced values.

    The key is read from the session config `spark.rosterlake.pseudonym.secret`. If it is unset, a
    public demo key is used and anyone can recover the original values.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", inline(array(replace_pii(col("text"), key))))
        .select(
            "doc_id",
            "text",
            size("kinds").cast("long").alias("n_replaced"),
            array_join(sort_array(array_distinct("kinds")), ",").alias("kinds"),
        )
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a 0.85 Jaccard threshold."""
    similarity = Similarity(shingle_words=4, threshold=Fraction(85, 100))
    return similarity_components(read_table(spark, sf_dir, "documents"), similarity)


def repeated_span_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a retained-bytes hash."""
    return extract_retained_bytes(
        read_table(spark, sf_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each `vec_id` divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens the standard mix samples per document, with its source's size and target."""
    return count_sampled_tokens(
        build_standard_mix(read_table(spark, sf_dir, "documents"))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out about 20% of the labels from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    model = train_toxicity(labelled_documents(docs, labels))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
