"""NumPy helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 2_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Odd multipliers with well-distributed bits: the golden ratio and the SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def as_bytes(text: Column) -> Column:
    """Cast to the binary `text` column that `TextBatch` expects. Nulls become empty bytes."""
    return coalesce(text.cast("binary"), lit(b"")).alias("text")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the DataFrame's session, unless one is already configured.

    The JVM and the Python worker each hold several off-heap copies of a batch. At Spark's default
    size that is hundreds of megabytes per core. The setting is not restored, as plans run lazily.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


def select_document_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, binary `text` and any extra columns for documents with a non-null ID."""
    valid_docs = limit_arrow_batch_size(docs).where(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("long"), as_bytes(col("text")), *extra_cols
    )


@dataclass(frozen=True)
class TextBatch:
    """An Arrow batch with its binary `text` column as a contiguous buffer and row `offsets`."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> TextBatch:
        return cls(batch, *from_binary(batch["text"]))

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy(zero_copy_only=False)

    def __len__(self) -> int:
        return self.rows.num_rows

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Map byte positions in `data` to row indices."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self, is_word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word start offsets and lengths, given a 256-entry lookup table of word bytes."""
        in_word = np.concatenate([[False], is_word_byte.take(self.data), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        return starts, np.flatnonzero(is_boundary & in_word[:-1]) - starts


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[TextBatch]:
    """Split batches into chunks of at most `max_bytes` of text, or a single oversized row."""
    for batch in batches:
        offsets, start = from_binary(batch["text"])[1], 0
        while start < batch.num_rows:
            end_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
            )
            end = max(start + 1, int(end_within_limit))
            yield TextBatch.of(batch.slice(start, end - start))
            start = end


def iter_chunk_groups(
    batches: Iterable[pa.RecordBatch], group_bytes: int
) -> Iterator[Iterator[TextBatch]]:
    """Group chunks into about `group_bytes` each, regardless of batch size. Consume in order."""
    bytes_read = 0

    def assign_group(chunk: TextBatch) -> int:
        nonlocal bytes_read
        bytes_read += chunk.rows.nbytes
        return bytes_read // group_bytes

    return (
        group
        for _, group in groupby(
            iter_text_chunks(batches, min(group_bytes, CHUNK_BYTES)), assign_group
        )
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column without nulls into a flat array of values and row offsets."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack values and row offsets into an Arrow binary array. Inverse of `from_binary`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(
        pa.array(offsets).cast(pa.int32()), pa.array(values)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand each span into its positions and concatenate the results."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs over which all the given equal-length arrays are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. For integers, sorting is much faster than hashing."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def sliding_words64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read the eight bytes starting at each position as an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, in which each output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (30, 27)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    words = sliding_words64(data)

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - bytes_left, 0)).astype(np.uint64)
        return mix64(
            (words[positions] << unused_bits)
            + bytes_left.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_blocks)
    offsets = 8 * expand_spans(1, extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


def partial_sum_by_key(
    tables: Iterable[pa.Table], max_rows: int = 2_000_000
) -> Iterator[pa.RecordBatch]:
    """Sum tables by their first column within a task, flushing partial sums as the buffer fills."""

    def sum_by_key(partials: list[pa.Table]) -> pa.Table:
        key, *value_cols = partials[0].column_names
        groups = pa.concat_tables(partials).group_by(key, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in value_cols])
        return pa.table(
            {key: sums[key], **{name: sums[f"{name}_sum"] for name in value_cols}}
        )

    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > max_rows:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > max_rows // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from sum_by_key(buffer).to_batches()
