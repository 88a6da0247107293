from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from marketloom.sources import scratch
from marketloom.sources.csv_files import export_csv
from tests.support.compare import assert_rows, read_exported_records, create_df


def test_scratch_path_uses_session_checkpoint_dir():
    session = Mock(conf={"spark.checkpoint.dir": "hdfs://names/shared/"})
    assert scratch.new_scratch_path(session, "job").startswith(
        "hdfs://names/shared/marketloom-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(Mock(conf={}, sparkContext=context))


def test_working_folder_is_removed_on_failure(spark):
    with pytest.raises(InterruptedError), scratch.working_folder(
        spark, "job"
    ) as work_dir:
        assert Path(urlparse(work_dir).path).is_dir()
        raise InterruptedError
    assert not Path(urlparse(work_dir).path).exists()


def test_export_preserves_whitespace_and_special_characters(spark, tmp_path):
    rows = [(" a,b ", 'said "no"'), ("two\nlines", "back\\")]
    assert_rows(
        export_csv(create_df(spark, rows, "x string, y string"), str(tmp_path), "text"),
        rows,
    )
    assert read_exported_records(tmp_path, "text") == [("x", "y"), *rows]


def test_empty_export_includes_header(spark, tmp_path):
    export_csv(create_df(spark, [], "x string, y string"), str(tmp_path), "nothing")
    assert read_exported_records(tmp_path, "nothing") == [("x", "y")]


def test_export_preserves_single_column_null_row(spark, tmp_path):
    assert (
        export_csv(
            create_df(spark, [(None,)], "rate double"), str(tmp_path), "rate"
        ).count()
        == 1
    )
    assert read_exported_records(tmp_path, "rate") == [("rate",), ("",)]
