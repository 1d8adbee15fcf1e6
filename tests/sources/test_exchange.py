"""Tests for exports, scratch storage and JDBC options."""

import csv
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from stockloom.session import run_in_parallel
from stockloom.sources.exports import export_tables
from stockloom.sources.filesystem import SharedPath
from stockloom.sources.jdbc import Database
from stockloom.sources.scratch import (
    checkpoint_folder,
    create_local_df,
    materialize,
    release_scratch,
    step_scratch,
)
from stockloom.sources.text_files import read_exported_csv
from tests.awkward import EDGE_TEXTS
from tests.support import assert_rows


def test_csv_export_round_trips_through_spark_and_python_readers(spark, tmp_path):
    rows = list(enumerate([*EDGE_TEXTS, None]))
    schema = "id long, name string"
    folder = f"{tmp_path}/names"
    export_tables(
        spark,
        {"names": create_local_df(spark, rows, schema).repartition(3)},
        str(tmp_path),
        "csv",
    )
    assert_rows(read_exported_csv(spark, folder, schema), rows)

    parsed_rows = []
    for file in Path(folder).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file, strict=True)
        assert header == ["id", "name"]
        parsed_rows += [(int(row_id), name) for row_id, name in records]
    assert sorted(parsed_rows) == [(row_id, name or "") for row_id, name in rows]


def test_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    export_tables(spark, {"a": spark.range(5)}, str(tmp_path))
    export_tables(spark, {"a": spark.range(1)}, str(tmp_path))
    failing_df = spark.range(1).select(raise_error("stopped").cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        export_tables(spark, {"a": spark.range(9), "b": failing_df}, str(tmp_path))
    assert pq.read_table(list((tmp_path / "a").rglob("*.parquet"))).to_pylist() == [
        {"id": 0}
    ]
    assert not (tmp_path / "b").exists()


@pytest.mark.parametrize("failing_rename", range(4))
def test_failed_rename_rolls_back_to_previous_export(
    spark, tmp_path, monkeypatch, failing_rename
):
    export_tables(spark, dict.fromkeys("ab", spark.range(2)), str(tmp_path))
    rename_counter = iter(range(99))
    original_move_to = SharedPath.move_to

    def flaky_move_to(path: SharedPath, destination: str) -> None:
        if next(rename_counter) == failing_rename:
            raise OSError("rename failed")
        original_move_to(path, destination)

    monkeypatch.setattr(SharedPath, "move_to", flaky_move_to)
    with pytest.raises(OSError, match="rename failed"):
        export_tables(spark, dict.fromkeys("ab", spark.range(5)), str(tmp_path))
    assert [pq.read_table(tmp_path / name).num_rows for name in "ab"] == [2, 2]


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "a").mkdir()
    with pytest.raises(FileExistsError, match="no export has made"):
        export_tables(spark, {"a": spark.range(1)}, str(tmp_path))


def test_scratch_tables_persist_in_checkpoint_dir_until_released(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    scratch_file, checkpoint_dir = (
        Path(path.removeprefix("file:")) for path in (file, checkpoint_folder(spark))
    )
    assert scratch_file.is_relative_to(checkpoint_dir) and scratch_file.exists()
    release_scratch(spark)
    assert checkpoint_dir.exists() and not scratch_file.exists()
    assert materialize(spark.range(2)).count() == 2


def test_step_releases_only_its_own_scratch_tables(spark):
    def create_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    existing_file = create_scratch_file()
    with step_scratch(spark):
        step_files = run_in_parallel(
            spark, {1: create_scratch_file, 2: create_scratch_file}
        ).values()
        assert all(file.exists() for file in step_files)
    assert (
        existing_file.exists()
        and create_scratch_file().exists()
        and not any(file.exists() for file in step_files)
    )


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(mock_spark)


def test_jdbc_uses_partitioned_reads_and_batched_writes():
    # The URL and password are dummy values, and no connection is opened.
    database = Database(
        "jdbc:postgresql://db.example/shop", {"password": "made-up"}, connections=4
    )
    mock_spark, mock_df = MagicMock(), MagicMock()
    mock_spark.read.jdbc.return_value.first.return_value = (5, 900)

    database.read(mock_spark, "fact_sales", split_by="transaction_id")
    partition_options = {
        "column": "transaction_id",
        "lowerBound": 5,
        "upperBound": 900,
        "numPartitions": 4,
    }
    assert partition_options.items() <= mock_spark.read.jdbc.call_args.kwargs.items()

    database.write("dim_brand", mock_df, mode="replace")
    write_kwargs = mock_df.write.jdbc.call_args.kwargs
    assert (write_kwargs["mode"], write_kwargs["properties"]["batchsize"]) == (
        "overwrite",
        "1000",
    )
    assert "made-up" not in repr(database)
