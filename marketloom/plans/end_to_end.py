"""End-to-end pipeline from landing files to published reports, in three resumable stages.

Every stage overwrites its outputs, so it is always safe to rerun. A checkpoint file records the
stages completed for this exact input, and a restart resumes after them.
"""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from marketloom.ingest.load import load_tables
from marketloom.operators.frames import literal_rows, row_counts
from marketloom.plans.publish import publish_reports
from marketloom.sources import files
from marketloom.sources.tables import RawTables
from marketloom.warehouse.build import Warehouse

logger = logging.getLogger(__name__)

PROGRESS_FILE = "progress.json"

RowCounts = dict[str, int]


def run(landing: DataFrame, output_dir: str) -> DataFrame:
    """Write ``raw``, ``warehouse`` and ``reports`` under ``output_dir`` and return the row count of each output.

    Rejected records, key violations and empty tables are logged and don't fail the run.
    """
    spark = landing.sparkSession
    raw = RawTables(spark, f"{output_dir}/raw")
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    stages = {
        "raw": lambda: _load_landing_files(landing, raw.folder),
        "warehouse": lambda: {
            name: check.row_count for name, check in warehouse.rebuild(raw).items()
        },
        "report": lambda: dict(
            row_counts(
                publish_reports(warehouse, raw, f"{output_dir}/reports")
            ).collect()
        ),
    }
    progress = _Progress(spark, f"{output_dir}/{PROGRESS_FILE}", _fingerprint(landing))
    outputs = [
        (layer, name, row_count)
        for layer, stage in stages.items()
        for name, row_count in progress.run_once(layer, stage).items()
    ]
    progress.clear()
    return literal_rows(spark, outputs, "layer string, name string, row_count bigint")


def _load_landing_files(landing: DataFrame, raw_dir: str) -> RowCounts:
    audit = load_tables(landing, raw_dir).audit().collect()
    for row in audit:
        if row.rejected_count or not row.row_count:
            logger.warning("%s: %d records accepted, %d rejected: %s", *row)
    return {row.table_name: row.row_count for row in audit}


def _fingerprint(landing: DataFrame) -> str:
    """Compute an order-independent fingerprint of the landing files' ids, table names and contents."""
    count, digest = landing.agg(
        F.count("*"), bit_xor(xxhash64("file_id", "table_name", "content"))
    ).first()
    return f"{count}:{digest}"


class _Progress:
    """Checkpoint of an in-progress run: its completed stages and their row counts."""

    def __init__(self, spark: SparkSession, path: str, fingerprint: str):
        self.spark = spark
        self.path = path
        self.fingerprint = fingerprint
        self.finished = self._read()
        # Invalidate any checkpoint for a different input before its outputs are overwritten.
        self._save()

    def run_once(self, name: str, stage: Callable[[], RowCounts]) -> RowCounts:
        if name in self.finished:
            logger.info("Stage %s finished before the stop and is not repeated.", name)
        else:
            self.finished[name] = stage()
            self._save()
        return self.finished[name]

    def clear(self) -> None:
        """Reset the checkpoint so that the next run starts from the first stage."""
        self.finished = {}
        self._save()

    def _read(self) -> dict[str, RowCounts]:
        if not files.exists(self.spark, self.path):
            return {}
        try:
            checkpoint = json.loads(files.read_text(self.spark, self.path))
        except json.JSONDecodeError:
            logger.warning("%s was cut off by a stop; all stages will run.", self.path)
            return {}
        return checkpoint["finished"] if checkpoint["input"] == self.fingerprint else {}

    def _save(self) -> None:
        files.write_text(
            self.spark,
            self.path,
            json.dumps({"input": self.fingerprint, "finished": self.finished}),
        )
