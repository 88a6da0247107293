"""Helpers for collecting a job's task metrics from a dedicated Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")


def measure_shuffled_rows(
    spark: SparkSession, log_dir: Path, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``job``, logging events to ``log_dir``, and return its result and the number of shuffle records written."""
    result, task_metrics = _collect_task_metrics(spark, log_dir, job)
    return result, sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def measure_rows_read(
    spark: SparkSession, log_dir: Path, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``job``, logging events to ``log_dir``, and return its result and the number of rows read from files."""
    result, task_metrics = _collect_task_metrics(spark, log_dir, job)
    return result, sum(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
    )


def _collect_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], Result]
) -> tuple[Result, list[dict]]:
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        result = job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as event_log:
        task_metrics = [
            event["Task Metrics"]
            for event in map(json.loads, event_log)
            if "Task Metrics" in event
        ]
    return result, task_metrics
