"""Detect benchmark contamination in training documents using winnowing.

Each window of words is fingerprinted by its minimum k-gram hash (Schleimer, Wilkerson and Aiken,
2003). Adjacent windows usually share that hash, so each text has few fingerprints, while identical
windows always share one. Document fingerprints are joined to the benchmark's, and each match is
expanded into candidate windows that are compared word for word. There are no false negatives, and
hash collisions cannot cause false positives.

Words are runs of letters, digits and non-ASCII characters, compared ignoring ASCII case. An item
with at least one word but fewer than a full window is treated as a single window.

Edge cases: null and empty texts have no words and match nothing. Text is never truncated. Rows with
a duplicate `doc_id` or `item_id` count as one document or item. A document with a null ID is
neither reported nor removed. An item with a null ID still flags words but is omitted from
`item_ids`. Other columns are ignored, and an empty benchmark flags no documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
)

from rosterlake.llm.expressions import gram_hashes, index_range, tokenize_words
from rosterlake.llm.side_tables import is_broadcastable, anti_join_documents
from rosterlake.operators.joins import lookup_join
from rosterlake.sources.scratch import materialize

WINDOW_WORDS = 10


def find_shared_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find the maximal spans of each document that are covered by benchmark windows.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        benchmark: DataFrame with `item_id` and `text` columns.
        window: Number of consecutive matching words that counts as contamination.

    Returns:
        One row per span with `doc_id`, zero-based `first_word`, `n_words` and sorted `item_ids`.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = coalesce(col("start") > prev_max_end, lit(True))
    return (
        _find_window_occurrences(docs, benchmark, window)
        .withColumn("opening", when(is_span_start, col("start")))
        .withColumn("first_word", F.max("opening").over(window_spec))
        .groupBy("doc_id", "first_word")
        .agg(
            (F.max("end") - col("first_word")).alias("n_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return each document's `n_words`, contaminated word count `n_hit` and matched `item_ids`."""
    contamination = (
        find_shared_spans(docs, benchmark, window)
        .groupBy("doc_id")
        .agg(
            F.sum("n_words").alias("n_hit"),
            sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    word_counts = (
        _tokenize_documents(docs)
        .groupBy("doc_id")
        .agg(F.max(size("words")).alias("n_words"))
    )
    return word_counts.join(contamination, "doc_id", "left").select(
        "doc_id",
        col("n_words").cast("long"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that share a window with the benchmark, preserving all columns."""
    contaminated_ids = (
        find_shared_spans(docs, benchmark, window).select("doc_id").distinct()
    )
    return anti_join_documents(docs, contaminated_ids)


def winnow(texts: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Explode rows with a `words` column into one row per selected `fingerprint`.

    Two texts that share a word sequence as long as one of the guarantee `thresholds` share a
    fingerprint. It represents the window at word `start` and up to `width - 1` subsequent windows.
    """
    grams_by_threshold = [
        struct(
            gram_hashes(col("words"), _gram_length(threshold)).alias("grams"),
            lit(threshold - _gram_length(threshold) + 1).alias("width"),
        )
        for threshold in thresholds
    ]
    start = col("start")
    width = col("width")
    min_hash = col("fingerprint")
    min_entered = get("grams", start + width - 1) == min_hash
    prev_min_exited = get("grams", start - 1) < min_hash
    # Use outer generators so Spark does not infer filters that would recompute each array.
    return (
        texts.select("*", inline_outer(array(*grams_by_threshold)))
        .withColumn("start", explode_outer(index_range(size("grams") - width + 1)))
        .withColumn("fingerprint", array_min(F.slice("grams", start + 1, width)))
        .where((start == 0) | min_entered | prev_min_exited)
        .drop("grams")
    )


def _gram_length(threshold: int) -> int:
    """Return half the threshold, but at least four words if possible, to limit chance matches."""
    return max(threshold // 2, min(threshold, 4))


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    valid_docs = docs.where(col("doc_id").isNotNull())
    return valid_docs.select("doc_id", tokenize_words(col("text")).alias("words"))


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    length = least(size("words"), lit(window))
    starts = index_range(when(length > 0, size("words") - length + 1))
    return (
        benchmark.select("item_id", tokenize_words(col("text")).alias("words"))
        .withColumn("start", explode_outer(starts))
        .where(col("start").isNotNull())
        .select(
            "item_id",
            length.alias("length"),
            array_join(F.slice("words", col("start") + 1, length), " ").alias(
                "passage"
            ),
        )
    )


def _guarantee_thresholds(item_windows: DataFrame, window: int) -> list[int]:
    """Return the window size, then shorter item lengths rounded down to powers of two."""
    lengths = [row.length for row in item_windows.select("length").distinct().collect()]
    short_thresholds = {
        1 << length.bit_length() - 1 for length in lengths if length < window
    }
    return [window, *sorted(short_thresholds, reverse=True)]


def _item_fingerprints(item_windows: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    min_hashes = [
        when(
            col("length") >= threshold,
            array_min(
                gram_hashes(
                    F.slice(split("passage", " "), 1, threshold),
                    _gram_length(threshold),
                )
            ),
        )
        for threshold in thresholds
    ]
    return item_windows.select(
        coalesce(*min_hashes).alias("fingerprint"), "length"
    ).distinct()


def _match_fingerprints(
    tokenized_docs: DataFrame, item_fingerprints: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Join document and benchmark fingerprints, returning each match with its document's `words`."""
    doc_fingerprints = winnow(tokenized_docs, thresholds)
    if is_broadcastable(item_fingerprints):
        return doc_fingerprints.join(broadcast(item_fingerprints), "fingerprint")
    hits_by_doc = (
        lookup_join(
            doc_fingerprints.drop("words"),
            item_fingerprints,
            "fingerprint",
            "inner",
            spread_by="doc_id",
        )
        .groupBy("doc_id")
        .agg(collect_set(struct("start", "width", "length")).alias("hits"))
    )
    return tokenized_docs.join(hits_by_doc, "doc_id").select(
        "doc_id", "words", inline("hits")
    )


def _find_window_occurrences(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return `doc_id`, `start`, `end` and `item_id` for every occurrence of a benchmark window."""
    item_windows = materialize(_item_windows(benchmark, window), "item-windows")
    thresholds = _guarantee_thresholds(item_windows, window)
    item_fingerprints = materialize(
        _item_fingerprints(item_windows, thresholds), "item-fingerprints"
    )
    start = col("start") + col("shift")
    expanded_matches = (
        _match_fingerprints(_tokenize_documents(docs), item_fingerprints, thresholds)
        .withColumn("shift", explode(index_range(col("width"))))
        .where(start + col("length") <= size("words"))
        .select(
            "doc_id",
            start.alias("start"),
            (start + col("length")).alias("end"),
            array_join(F.slice("words", start + 1, col("length")), " ").alias(
                "passage"
            ),
        )
    )
    candidates = materialize(expanded_matches, "suspect-windows")
    item_passages = item_windows.select("passage", "item_id").distinct()
    return lookup_join(
        candidates, item_passages, "passage", "inner", spread_by="doc_id"
    ).drop("passage")
