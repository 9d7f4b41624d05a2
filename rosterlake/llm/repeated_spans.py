"""Exact substring deduplication using a distributed suffix array.

Two suffixes share a prefix if and only if they have the same rank when sorted to that depth. The
suffix array is partitioned into buckets by the anchor of each suffix's first window (see
`anchors`), so matches never cross buckets.

1. Prune suffixes whose anchor is unique in the corpus. They cannot match, so their text is never
   shuffled.
2. Shuffle the remaining suffixes to their buckets as text fragments, each covering many suffixes.
3. Deduplicate the fragments in skewed buckets and split those buckets using longer anchors.
4. Sort each bucket bytewise with deep-shallow sort (see `deep_shallow`). Hashes are only used for
   partitioning.

Text is compared as UTF-8 bytes, and a match never crosses a document boundary. Every occurrence is
removed, including the first, even if occurrences overlap or are in the same document.

Edge cases: null text is treated as empty and stays null. Text is never truncated. Duplicate rows
count as repeated text. Rows with the same `doc_id` share spans, so they should be exact duplicates.
Rows with a null id are excluded from matching and left unchanged. Other columns pass through
unchanged, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rosterlake.llm.anchors import MAX_WINDOW_BYTES
from rosterlake.llm.arrays import as_bytes, select_document_bytes
from rosterlake.llm.expressions import bind
from rosterlake.llm.shared_keys import summarize_shared_keys
from rosterlake.llm.side_tables import join_documents
from rosterlake.llm.suffix_tasks import FRAGMENT_SCHEMA, RANGE_SCHEMA, SuffixTasks
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.sources.scratch import materialize

MIN_BYTES = 200
# Buckets with more fragments than this are treated as skewed and split.
MAX_BUCKET_FRAGMENTS = 1_000


def find_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find the maximal byte spans covered by repeated substrings of `min_bytes` bytes.

    Returns:
        One row per document with repeats, containing `doc_id` and its sorted `spans`. Each span is
        a half-open byte range [`begin`, `end`).
    """
    if not 1 < min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be between 2 and {MAX_WINDOW_BYTES}")
    gram_sizes = sorted({-(-min_bytes // 6), min_bytes - min_bytes // 12, min_bytes})
    levels = [SuffixTasks(min_bytes, gram_size) for gram_size in gram_sizes]
    texts = select_document_bytes(docs)
    tasks = levels[0]
    candidates = materialize(
        summarize_shared_keys(texts, tasks.entries, tasks.suspect_ranges, RANGE_SCHEMA),
        "suspects",
    )
    unique = (
        union_all(
            _split_skewed_buckets(
                _extract_candidate_ranges(texts, candidates, min_bytes), levels
            )
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(tasks.unique_ranges, RANGE_SCHEMA)
    )
    return _covered(candidates, unique, min_bytes)


def extract_retained_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` and exact retained bytes (`kept`)."""
    rows = docs.select("doc_id", as_bytes(col("text")))
    doc_spans = materialize(find_repeated_spans(docs, min_bytes), "spans")
    spans = coalesce("spans", array())
    return join_documents(rows, doc_spans, "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        array_join(_slices_outside_spans(col("text"), spans), "")
        .cast("binary")
        .alias("kept"),
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated spans and any characters they split, preserving all rows and columns."""
    doc_spans = materialize(find_repeated_spans(docs, min_bytes), "spans")
    rows = join_documents(
        docs.select("doc_id", struct("*").alias("row")), doc_spans, "left"
    )
    segments = transform(
        _slices_outside_spans(as_bytes(col("row.text")), col("spans")),
        lambda segment: btrim(
            make_valid_utf8(segment), lit("\N{REPLACEMENT CHARACTER}")
        ),
    )
    text = when(
        col("row.text").isNotNull(), coalesce(array_join(segments, ""), "row.text")
    )
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _extract_candidate_ranges(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the text covered by each range of candidate window offsets."""
    begin, end = col("begins"), col("ends")
    return (
        join_documents(texts, candidates)
        .select("doc_id", "text", inline(arrays_zip("begins", "ends")))
        .select(
            "doc_id",
            begin.alias("start"),
            _slice_bytes(col("text"), begin, end + min_bytes - 1).alias("text"),
            lit(1).cast("long").alias("copies"),
        )
    )


def _split_skewed_buckets(
    segments: DataFrame, levels: list[SuffixTasks]
) -> Iterator[DataFrame]:
    """Yield fragment DataFrames that together cover every window, splitting skewed buckets.

    At the last level the anchor is the entire window, so deduplication reduces each bucket to very
    few rows.
    """
    fragments = segments.mapInArrow(levels[0].cut, FRAGMENT_SCHEMA)
    for level in levels[1:]:
        fragments = materialize(fragments, "fragments")
        bucket_sizes = fragments.groupBy("anchor").count()
        hot_keys = materialize(
            bucket_sizes.where(col("count") > MAX_BUCKET_FRAGMENTS), "crowded"
        )
        if hot_keys.isEmpty():
            break
        salted = fragments.withColumn("place", xxhash64("doc_id", "start"))
        unskewed, skewed = (
            lookup_join(
                salted, hot_keys, "anchor", how, spread_by="place", counted_in="count"
            )
            for how in ("left_anti", "left_semi")
        )
        yield unskewed.drop("place")
        fragments = _deduplicate_fragments(
            _deduplicate_fragments(skewed).mapInArrow(level.cut, FRAGMENT_SCHEMA)
        )
    yield fragments


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Deduplicate fragments and sum `copies`. `doc_id` and `start` only matter if `copies` is 1."""
    return fragments.groupBy("anchor", "text").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        F.sum("copies").alias("copies"),
    )


def _covered(candidates: DataFrame, unique: DataFrame, min_bytes: int) -> DataFrame:
    """Return the byte spans covered by candidate windows after excluding the unique windows.

    Each unique range lies within a candidate range and is subtracted by swapping its bounds: its
    start closes one repeated range, and its end opens the next.
    """
    gaps = unique.select(
        "doc_id", col("ends").alias("begins"), col("begins").alias("ends")
    )
    bounds = [
        sort_array(flatten(collect_list(f"{c}s"))).alias(c) for c in ("begin", "end")
    ]
    repeated = F.filter(
        arrays_zip("begin", "end"), lambda span: span["begin"] < span["end"]
    )

    def merge_ranges(ranges: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            previous_end = get(ranges, index - 1)["end"] + min_bytes - 1
            return coalesce(get(ranges, index)["begin"] > previous_end, lit(True))

        return zip_with(
            F.filter(ranges, lambda _, index: has_gap_before(index)),
            F.filter(ranges, lambda _, index: has_gap_before(index + 1)),
            lambda first, last: struct(
                first["begin"].alias("begin"),
                (last["end"] + min_bytes - 1).alias("end"),
            ),
        )

    return (
        candidates.unionByName(gaps)
        .groupBy("doc_id")
        .agg(*bounds)
        .select("doc_id", bind(repeated, merge_ranges).alias("spans"))
        .where(size("spans") > 0)
    )


def _slice_bytes(data: Column, begin: Column, end: Column) -> Column:
    return substring(data, (begin + 1).cast("int"), (end - begin).cast("int"))


def _slices_outside_spans(data: Column, spans: Column) -> Column:
    """Return the slices of `data` outside `spans`, cast to strings without altering their bytes."""

    def extract_slices(bound_data: Column) -> Column:
        return zip_with(
            concat(array(lit(0)), spans["end"]),
            concat(spans["begin"], array(octet_length(bound_data))),
            lambda begin, end: _slice_bytes(bound_data, begin, end).cast("string"),
        )

    return bind(data, extract_slices)
