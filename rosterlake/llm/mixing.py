"""Weighted source mixing, interleaved to maintain the target weights throughout the output.

Each source's documents are shuffled by a seeded hash, concatenated (in a new order for each epoch)
and packed into fixed-size token blocks. A schedule assigns a source to each slot of the mix by
mapping the points of the van der Corput sequence through the sources' cumulative shares. The n-th
slot of a source gets its n-th block. In any contiguous range of slots, a source deviates from its
share by a number of blocks that is only logarithmic in the range's length.

A token is a run of characters other than ASCII whitespace. A source contributes exactly its target,
rounded to whole tokens, so its last block may be partial.

Edge cases: null is treated as a regular source. Null and empty texts contribute no tokens. Long
texts can span multiple blocks. Rows are deduplicated by `doc_id`, and rows with a null id are
excluded. Hash ties are broken by id, so the result is deterministic. Other columns are ignored, and
empty input produces an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from rosterlake.llm.expressions import index_range
from rosterlake.llm.side_tables import join_documents
from rosterlake.sources.literals import literal_table
from rosterlake.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

BLOCK_TOKENS = 2048
# Sources are collected to the driver to apply the caller's weights, so their number is capped.
MAX_SOURCES = 100_000

_TOKEN = r"[^\x20\x09-\x0D]+"
_TOKEN_AND_SPACE = _TOKEN + r"[\x20\x09-\x0D]*"
_LOOKUP_CELLS = 4096


@dataclass(frozen=True)
class MixPlan:
    """The DataFrames that describe a mix.

    Attributes:
        documents: `doc_id`, `source`, `size` in tokens, and `n_rows` (input rows with that id).
        sources: `source`, `source_size` and `target`, both in tokens.
        pieces: One row per document chunk in a block: `slot` (zero-based, contiguous),
            `slot_offset`, `source`, `doc_id`, `epoch`, `first_token` and `n_tokens`.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


@dataclass(frozen=True)
class _SourceAllocation:
    """A source's token allocation, with one sequence point per block starting at `first_point`."""

    source: Source
    source_size: int
    target: float
    quota: int
    first_point: int
    blocks: int
    buckets: int


_ALLOCATION_SCHEMA = (
    "source: string, source_size: long, target: double, quota: long, "
    "first_point: long, blocks: long, buckets: long"
)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> MixPlan:
    """Build a plan for mixing documents according to their source weights.

    Args:
        docs: Documents with `doc_id`, `text` and `source` columns.
        weights: Weights by source, or a function that returns them given the sources found, sorted
            by code point with null last. Sources without a weight contribute nothing.
        budget: The size of the mix as a multiple of the total size of all documents.
        max_epochs: The maximum number of times a document may be used. Any resulting shortfall in
            a source is redistributed among the others by weight.
        block_tokens: The number of tokens per block.
        seed: The seed for shuffling documents within each source.
    """
    if budget < 0 or max_epochs < 1 or block_tokens < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs and block_tokens positive"
        )
    documents = materialize(_count_document_tokens(docs), "document-sizes")
    allocations = _allocate_budget(documents, weights, budget, max_epochs, block_tokens)
    plan = literal_table(
        docs.sparkSession, map(asdict, allocations), _ALLOCATION_SCHEMA
    )
    schedule = _schedule_slots(
        plan, sum(allocation.blocks for allocation in allocations)
    )
    chunks = _pack_blocks(documents, plan, block_tokens, seed).join(
        schedule, ["first_point", "rank"]
    )
    return MixPlan(
        documents,
        plan.select("source", "source_size", "target"),
        chunks.select(
            "slot",
            "slot_offset",
            "source",
            "doc_id",
            "epoch",
            "first_token",
            "n_tokens",
        ),
    )


def count_sampled_tokens(mix: MixPlan) -> DataFrame:
    """Count tokens `taken` per document, including repeats, alongside its size and source totals."""
    sampled_counts = mix.pieces.groupBy("doc_id").agg(F.sum("n_tokens").alias("taken"))
    return (
        _with_source(mix.documents, mix.sources)
        .join(sampled_counts, "doc_id", "left")
        .withColumn("taken", coalesce("taken", lit(0)))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def build_mixed_texts(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return a mix's chunks with their `text`. Sort by `slot` and `slot_offset` to read in order."""
    fields = [name for name in mix.pieces.columns if name != "doc_id"]
    chunks_by_doc = mix.pieces.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("pieces")
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        _size(col("text")).desc(), "text"
    )
    texts = docs.select("doc_id", "text")
    duplicate_ids = mix.documents.where("n_rows > 1").select("doc_id")
    if not duplicate_ids.isEmpty():
        texts = texts.withColumn("copy", row_number().over(dedup_window)).where(
            "copy = 1"
        )
    tokens = regexp_extract_all("text", lit(_TOKEN_AND_SPACE), 0)
    chunk_tokens = F.slice(
        "tokens", col("first_token").cast("int") + 1, col("n_tokens").cast("int")
    )
    return (
        join_documents(texts, materialize(chunks_by_doc, "pieces"))
        .select("doc_id", "pieces", tokens.alias("tokens"))
        .select("doc_id", "tokens", inline("pieces"))
        .select(*mix.pieces.columns, array_join(chunk_tokens, "").alias("text"))
    )


def allocate_capped_targets(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate a total by weight, capping each source and redistributing the excess."""
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    weighted_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    targets = dict.fromkeys(caps, 0.0)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        uncapped_target = (
            total * weights[source] / max(remaining_weight, weights[source])
        )
        targets[source] = float(min(uncapped_target, caps[source]))
        if uncapped_target > caps[source]:
            total -= caps[source]
            remaining_weight -= weights[source]
    return targets


def _size(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(_TOKEN)), lit(0)).cast("long")


def _count_document_tokens(docs: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id")
    return (
        docs.where(col("doc_id").isNotNull())
        .select(
            "doc_id", col("source").cast("string"), _size(col("text")).alias("size")
        )
        .withColumn(
            "copy", row_number().over(doc_window.orderBy(desc("size"), "source"))
        )
        .withColumn("n_rows", count("*").over(doc_window))
        .where("copy = 1")
        .drop("copy")
    )


def _allocate_budget(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    block_tokens: int,
) -> list[_SourceAllocation]:
    totals = documents.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    source_rows = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    targets = allocate_capped_targets(
        budget * sum(row.size for row in source_rows),
        weights([row.source for row in source_rows]) if callable(weights) else weights,
        {row.source: max_epochs * row.size for row in source_rows},
    )
    allocations, first_point = [], 0
    for source, size, n_docs in source_rows:
        quota = round(targets[source])
        n_blocks = -(-quota // block_tokens)
        allocations.append(
            _SourceAllocation(
                source,
                size,
                targets[source],
                quota,
                first_point,
                n_blocks,
                math.isqrt(n_docs),
            )
        )
        first_point += n_blocks
    return allocations


def _with_source(documents: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = broadcast(sources.withColumnRenamed("source", "its_source"))
    join_condition = col("source").eqNullSafe(col("its_source"))
    return documents.join(source_lookup, join_condition).drop("its_source")


def _schedule_slots(plan: DataFrame, n_slots: int) -> DataFrame:
    """Return each `slot` with its source's `first_point` and its `rank` within that source.

    The point at step i of the sequence is the bit reversal of i. Points not assigned to any source
    are skipped.
    """
    n_bits = max(1, (n_slots - 1).bit_length())
    cell_bits = (n_slots // _LOOKUP_CELLS).bit_length()
    step = col("id")
    point = col("point")
    start = col("first_point")
    end = start + col("blocks")
    reversed_bits = sum(
        shiftleft(getbit(step, lit(bit)).cast("long"), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    points = (
        plan.sparkSession.range(1 << n_bits)
        .withColumn("point", reversed_bits)
        .withColumn("cell", shiftright(point, cell_bits))
    )
    cells = sequence(shiftright(start, cell_bits), shiftright(end - 1, cell_bits))
    sources_by_cell = plan.where("blocks > 0").withColumn("cell", explode(cells))

    def count_prior_points_below(bound: Column) -> Column:
        """Count earlier points below `bound`, with one evenly spaced run per set bit of the step."""
        counts = []
        for bit in range(n_bits):
            spacing = 1 << n_bits - bit
            run_start = point.bitwiseAND(spacing // 2 - 1)
            run_count = shiftright(bound - run_start + (spacing - 1), n_bits - bit)
            counts.append(getbit(step, lit(bit)) * run_count)
        return sum(counts)

    return (
        points.join(broadcast(sources_by_cell), "cell")
        .where((point >= start) & (point < end))
        .select(
            "first_point",
            (count_prior_points_below(end) - count_prior_points_below(start)).alias(
                "rank"
            ),
            count_prior_points_below(lit(n_slots)).alias("slot"),
        )
    )


def _assign_token_offsets(
    documents: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """Compute `begin` and `end` token offsets within the source for each document and epoch.

    The running total is computed in two levels, within and across buckets, so that no task
    processes more than about the square root of a source's document count at once.
    """
    size = col("size")
    doc_epochs = (
        _with_source(documents.where(size > 0), plan)
        .withColumn(
            "epoch", explode(index_range(ceil(try_divide("quota", "source_size"))))
        )
        .withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
        .withColumn("bucket", pmod("draw", "buckets"))
    )
    bucket_keys = ["first_point", "epoch", "bucket"]
    epoch_window = Window.partitionBy("first_point", "epoch").orderBy("bucket")
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("draw", "doc_id")
    bucket_offsets = (
        doc_epochs.groupBy(*bucket_keys)
        .agg(F.sum(size).alias("size"))
        .select(
            *bucket_keys, (F.sum(size).over(epoch_window) - size).alias("bucket_begin")
        )
    )
    end = (
        col("epoch") * col("source_size")
        + col("bucket_begin")
        + F.sum(size).over(bucket_window)
    )
    return (
        doc_epochs.join(bucket_offsets, bucket_keys)
        .withColumn("begin", end - size)
        .withColumn("end", least(col("begin") + size, "quota"))
        .where(col("begin") < col("end"))
    )


def _pack_blocks(
    documents: DataFrame, plan: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Split documents at block boundaries. `rank` is the zero-based block index within a source."""
    ranks = expr(
        f"sequence(`begin` div {block_tokens}, (`end` - 1) div {block_tokens})"
    )
    block_begin = col("rank") * block_tokens
    chunk_begin = greatest("begin", block_begin)
    return (
        _assign_token_offsets(documents, plan, seed)
        .withColumn("rank", explode(ranks))
        .withColumn("slot_offset", chunk_begin - block_begin)
        .withColumn("first_token", chunk_begin - col("begin"))
        .withColumn("n_tokens", least("end", block_begin + block_tokens) - chunk_begin)
    )
