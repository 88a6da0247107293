"""Fault injection for interrupting a job between writing a batch and committing it."""

from contextlib import AbstractContextManager
from pathlib import PurePosixPath
from unittest.mock import patch

from marketloom.sources import files


def interrupt_before_commit(table_prefix: str, batch_id: int) -> AbstractContextManager:
    """Interrupt the job once the given batch of a table matching ``table_prefix`` is written but not committed."""
    original_write_text = files.write_text

    def fail_on_commit_marker(spark, path, text):
        file_path = PurePosixPath(path)
        if file_path.parent.name.startswith(table_prefix) and file_path.name.startswith(
            f"batch-{batch_id:010d}"
        ):
            raise InterruptedError("stopped by the test")
        original_write_text(spark, path, text)

    return patch.object(files, "write_text", fail_on_commit_marker)
