"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

The model predicts UTF-8 bytes, so it needs no tokenizer, has no out-of-vocabulary words in any
script, and encodes each n-gram as a single integer. Each text is padded with start markers and
terminated by an end marker, two byte values that never occur in UTF-8.

Counts cover all training text and stay in a DataFrame; they are never pruned, collected or
broadcast. For scoring, the table is sharded by the last two bytes of the context, so one shard
holds every order that an n-gram needs (Brants et al., 2007). Each block of documents deduplicates
its n-grams before sending them to their shards, which prevents skew from frequent n-grams.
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
    array,
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterlake.llm.arrays import (
    TextBatch,
    as_bytes,
    iter_chunk_groups,
    sliding_words64,
    from_binary,
    select_document_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    sorted_distinct,
    expand_spans,
    partial_sum_by_key,
    iter_text_chunks,
    to_binary,
)
from rosterlake.llm.parcels import group_by_shard, pack_by_shard, shard_count
from rosterlake.sources.scratch import materialize

ORDER = 5
TEXT_BYTES_PER_BLOCK = 32 << 20
CONTEXTS_PER_SHARD = 250_000
MIN_SHARDS = 32

_START, _END = 0xFF, 0xFE
_SYMBOLS = 256
_SHARD_MULTIPLIER = 40_503


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram language model.

    Attributes:
        order: The maximum n-gram length.
        contexts: One row per `level` (n-gram length) and `context`, with its `backoff` weight and
            `followers`, an array of each `gram` and its discounted probability (`share`). Save this
            DataFrame to reuse the model.
    """

    order: int
    contexts: DataFrame


def train_language_model(corpus: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train a model on the `text` column. An empty corpus gives a uniform byte distribution."""
    if not 3 <= order <= 7:
        raise ValueError("order must be between 3 and 7")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            np.unique(_extract_ngrams(chunk, order), return_counts=True)
            for chunk in iter_text_chunks(batches)
        )
        return partial_sum_by_key(
            pa.table({"gram": grams, "count": n}) for grams, n in partials
        )

    texts = corpus.select(as_bytes(col("text"))).where(octet_length("text") > 0)
    subtotals = limit_arrow_batch_size(texts).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    ngrams = materialize(
        subtotals.groupBy("gram").agg(F.sum("count").alias("count")), "n-grams"
    )
    counts = materialize(
        _continuation_counts(ngrams, order).unionByName(
            ngrams.withColumn("level", lit(order))
        ),
        "counts",
    )
    total = F.sum("count")
    discounted = collect_list(
        struct("gram", (col("count") - col("discount")).alias("share"))
    )
    contexts = (
        counts.withColumn("discount", _discount(counts, order))
        .groupBy("level", shiftright("gram", 8).alias("context"))
        .agg(
            (F.sum("discount") / total).alias("backoff"),
            transform(
                discounted, lambda x: x.withField("share", x["share"] / total)
            ).alias("followers"),
        )
    )
    return LanguageModel(order, materialize(contexts, "language-model"))


def modified_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the numbers of n-grams seen 1 to 4 times.

    Falls back to half the count when the data is too sparse for an estimate in (0, count).
    """
    freqs = (n1, n2, n3, n4)
    discounts = []
    for count in (1, 2, 3):
        estimate = 0.0
        if n1 and freqs[count - 1]:
            estimate = (
                count
                - (count + 1) * n1 / (n1 + 2 * n2) * freqs[count] / freqs[count - 1]
            )
        discounts.append(estimate if 0 < estimate < count else count / 2)
    return discounts


def score_documents(model: LanguageModel, docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `n_bytes` and `surprisal` (in nats) for rows with a non-null id.

    Also returns `text_key`, a 64-bit hash shared by duplicate texts.
    """
    order = model.order
    texts = select_document_bytes(
        docs, col("lang").cast("string"), xxhash64("text").alias("text_key")
    )
    n_blocks = shard_count(texts, TEXT_BYTES_PER_BLOCK)
    n_shards = max(MIN_SHARDS, -(-model.contexts.count() // CONTEXTS_PER_SHARD))

    def build_requests(block: pa.Table) -> pa.Table:
        grams = np.empty(0, np.int64)
        for chunk in _decompress_block(block):
            grams = sorted_distinct(
                np.concatenate([grams, _extract_ngrams(chunk, order)])
            )
        requests = pa.table(
            pack_by_shard(
                _context_shard_id(grams >> 8, n_shards).astype(np.int32), grams=grams
            )
        )
        return requests.append_column(
            "asker", pa.repeat(block["block"][0], len(requests))
        )

    def score_ngrams(contexts: pa.Table, requests: pa.Table) -> pa.Table:
        grams, offsets = from_binary(requests["grams"], np.int64)
        unique_grams, inverse_idx = np.unique(grams, return_inverse=True)
        surprisals = -np.log(_probabilities(contexts, unique_grams, order)).astype(
            np.float32
        )
        responses = requests.select(["asker", "grams"])
        return responses.append_column(
            "surprisals", to_binary(surprisals[inverse_idx], offsets)
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        gram_index = pd.Index(from_binary(responses["grams"], np.int64)[0])
        surprisals = from_binary(responses["surprisals"], np.float32)[0].astype(
            np.float64
        )
        scored = []
        for chunk in _decompress_block(block):
            n_bytes = np.diff(chunk.offsets)
            gram_surprisals = surprisals[
                gram_index.get_indexer(_extract_ngrams(chunk, order))
            ]
            doc_surprisals = np.add.reduceat(
                gram_surprisals, lengths_to_offsets(n_bytes + 1)[:-1]
            )
            rows = chunk.rows.drop_columns("text").append_column(
                "n_bytes", pa.array(n_bytes)
            )
            scored.append(rows.append_column("surprisal", pa.array(doc_surprisals)))
        return pa.Table.from_batches(scored)

    # Both consumers of this DataFrame reuse the same exchange, so the texts are shuffled once.
    compressed = (
        texts.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int"))
        .mapInArrow(_compress_batches, "block int, rows binary")
        .repartition(n_blocks, "block")
    )
    # Each shard replica serves at most `n_shards` blocks, which bounds the task size.
    requests = (
        compressed.groupBy("block")
        .applyInArrow(build_requests, "shard int, grams binary, asker int")
        .withColumn("copy", floor(col("asker") / n_shards).cast("int"))
    )
    responses = (
        _shard_contexts(model.contexts, n_shards, copies=-(-n_blocks // n_shards))
        .groupBy("shard", "copy")
        .cogroup(requests.groupBy("shard", "copy"))
        .applyInArrow(score_ngrams, "asker int, grams binary, surprisals binary")
    )
    return (
        compressed.groupBy("block")
        .cogroup(responses.repartition(n_blocks, "asker").groupBy("asker"))
        .applyInArrow(
            score_block,
            "doc_id long, lang string, text_key long, n_bytes long, surprisal double",
        )
    )


def _extract_ngrams(texts: TextBatch, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte and each end marker, concatenated in text order."""
    data = texts.data.tobytes()
    prefix = bytes([_START] * (order - 1))
    suffix = bytes([_END])
    offsets = texts.offsets.tolist()
    padded = b"".join(
        prefix + data[start:end] + suffix for start, end in zip(offsets, offsets[1:])
    )
    grams = sliding_words64(np.frombuffer(padded, np.uint8), ">u8") >> 8 * (8 - order)
    ends = lengths_to_offsets(np.diff(texts.offsets) + order)[1:]
    return np.delete(
        grams, expand_spans(ends - order + 1, np.full(len(ends), order - 1))
    ).view(np.int64)


def _continuation_counts(ngrams: DataFrame, order: int) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram."""

    def last_bytes(n_bytes: Column) -> Column:
        return col("gram") % call_function(
            "shiftleft", lit(1).cast("long"), 8 * n_bytes
        )

    level = col("level")
    return (
        ngrams.withColumn("level", explode(lit(list(range(1, order)))))
        .select("level", last_bytes(level + 1).alias("gram"))
        .distinct()
        .groupBy("level", last_bytes(level).alias("gram"))
        .count()
    )


def _discount(counts: DataFrame, order: int) -> Column:
    histogram = counts.groupBy("level").agg(
        *(count_if(col("count") == n) for n in (1, 2, 3, 4))
    )
    freqs = {level: level_freqs for level, *level_freqs in histogram.collect()}
    discounts = [
        modified_discounts(*freqs.get(level, [0] * 4)) for level in range(order + 1)
    ]
    return lit(discounts)[col("level")][least("count", lit(3)).cast("int") - 1]


def _context_shard_id(
    context: np.ndarray | Column, n_shards: int
) -> np.ndarray | Column:
    """Hash a context of two or more bytes to a shard id, identically in NumPy and Spark."""
    return context % 65_536 * _SHARD_MULTIPLIER % 65_537 % n_shards


def _shard_contexts(contexts: DataFrame, n_shards: int, copies: int) -> DataFrame:
    """Assign contexts to shards and replicate each shard `copies` times.

    The two lowest levels have at most 257 contexts, which are included in every shard.
    """
    shard = array(_context_shard_id(col("context"), n_shards).cast("int"))
    shards = when(col("level") > 2, shard).otherwise(
        sequence(lit(0), lit(n_shards - 1))
    )
    return contexts.withColumn("shard", explode(shards)).withColumn(
        "copy", explode(sequence(lit(0), lit(copies - 1)))
    )


def _probabilities(contexts: pa.Table, grams: np.ndarray, order: int) -> np.ndarray:
    """Interpolate n-gram probabilities from the uniform distribution up to the highest order.

    An unseen context leaves the lower-order probability unchanged.
    """

    def lookup(
        keys: pa.Array, values: pa.Array, queries: np.ndarray, default: float
    ) -> np.ndarray:
        return np.append(values.to_numpy(), default)[
            pd.Index(keys.to_numpy()).get_indexer(queries)
        ]

    probability = np.full(len(grams), 1 / _SYMBOLS)
    for level in range(1, order + 1):
        rows = contexts.filter(contexts["level"].to_numpy() == level)
        followers = rows["followers"].combine_chunks().flatten()
        gram = grams & (1 << 8 * level) - 1
        probability *= lookup(rows["context"], rows["backoff"], gram >> 8, 1.0)
        probability += lookup(
            followers.field("gram"), followers.field("share"), gram, 0.0
        )
    return probability


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each block's rows with zstd, to half the size the shuffle codec alone achieves."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for chunks in iter_chunk_groups(batches, TEXT_BYTES_PER_BLOCK):
        batch = pa.concat_batches([chunk.rows for chunk in chunks])
        row_order, block_ids, offsets = group_by_shard(batch["block"].to_numpy())
        rows, payloads = batch.drop_columns("block"), []
        for row_idx in np.split(row_order, offsets[1:-1]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows.take(row_idx))
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            {"block": block_ids, "rows": pa.array(payloads, pa.binary())}
        )


def _decompress_block(block: pa.Table) -> Iterator[TextBatch]:
    rows = pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in block["rows"]
    )
    return iter_text_chunks(rows.combine_chunks().to_batches())
