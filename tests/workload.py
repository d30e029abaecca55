"""Collect Spark input and shuffle metrics from an event log scoped to a ``with`` block."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(spark: SparkSession, log_dir: Path) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's task metrics after it exits.

    The keys are ``read`` (input records), ``shuffled`` (shuffle records written),
    ``shuffled_bytes`` (shuffle bytes written) and ``widest`` (maximum tasks in any stage).
    """
    log_dir.mkdir(parents=True)
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        spark_context.hadoopConfiguration(),
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    metrics = Counter()
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics["widest"] = max(
                metrics["widest"], json.loads(line)["Task Info"]["Index"] + 1
            )
