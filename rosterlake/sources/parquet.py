"""Write Parquet directories with minimal disk I/O."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators.sieve import is_large

MAX_OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_lock = Lock()
_running_writes: Counter[SparkSession] = Counter()


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet directory, using zstd to compress large tables more than the default."""
    compression = "zstd" if is_large(df) else None
    if not partition_by:
        df.write.parquet(path, compression=compression)
        return
    with _concurrent_partition_writers(df.sparkSession):
        df.write.parquet(path, partitionBy=list(partition_by), compression=compression)


@contextmanager
def _concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per partition, avoiding a sort and spill to disk.

    An existing session setting is preserved. The override is unset when the last write finishes.
    """
    with _lock:
        owns_config = (
            spark in _running_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_config:
            spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if owns_config:
            with _lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)
