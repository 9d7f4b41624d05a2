"""Collect shuffle metrics from the Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager


@contextmanager
def shuffled(spark, folder):
    """Yield a Counter of metrics for the jobs run in the block, populated when the block exits.

    `rows` and `bytes` are the shuffle write totals. `largest_task` is the maximum number of shuffle
    records read by a single task. `rows_read` is the number of input records read from files.
    """
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    totals = Counter()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield totals
        sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events") as event_log:
        for line in event_log:
            if (
                line.startswith('{"Event":"SparkListenerTaskEnd"')
                and "Task Metrics" in line
            ):
                metrics = json.loads(line)["Task Metrics"]
                write_metrics = metrics["Shuffle Write Metrics"]
                totals["rows"] += write_metrics["Shuffle Records Written"]
                totals["bytes"] += write_metrics["Shuffle Bytes Written"]
                totals["rows_read"] += metrics["Input Metrics"]["Records Read"]
                shuffle_records_read = metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                totals["largest_task"] = max(
                    totals["largest_task"], shuffle_records_read
                )
