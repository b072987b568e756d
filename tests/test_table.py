"""Test that table commits are atomic and modify only the affected partitions."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farelake.plans.maintenance import tidy
from farelake.schemas import CLEAN_TRIP
from farelake.sources import table as tables
from farelake.sources.catalog import CORE
from farelake.sources.table import ConcurrentWriteError, MissingTableError
from farelake.sources.warehouse import Warehouse
from tests.builders import LOAD_TIMESTAMPS, clean_trip, export, create_df, append_rows
from tests.comparison import values
from tests.stops import stopped_at


def build_trip_in_month(month: int, vendor_id: int = 1, **overrides) -> dict:
    return clean_trip(datetime(2016, month, 1), vendor_id=vendor_id, **overrides)


def test_missing_table_is_empty_as_target_but_raises_as_source(warehouse):
    core_table = warehouse.open(CORE)
    assert (core_table.exists(), core_table.mark(), core_table.read().collect()) == (
        False,
        None,
        [],
    )
    assert core_table.read().schema == CLEAN_TRIP
    with pytest.raises(MissingTableError):
        warehouse.read(CORE)


def test_reads_have_snapshot_isolation(warehouse):
    append_rows(warehouse, CORE, [build_trip_in_month(1)])
    snapshot_df = warehouse.read(CORE)
    warehouse.open(CORE).replace(snapshot_df.withColumn("vendor_id", F.lit(2)))
    assert values(snapshot_df, "vendor_id") == [1]
    assert values(warehouse.read(CORE), "vendor_id") == [2]


def test_failed_or_uncommitted_write_leaves_table_unchanged(warehouse):
    append_rows(warehouse, CORE, [build_trip_in_month(1), build_trip_in_month(2)])
    core_df = warehouse.read(CORE)
    with pytest.raises(PySparkException):
        warehouse.open(CORE).replace(
            core_df.withColumn("extra", F.raise_error("disk full"))
        )
    with stopped_at(CORE.name):
        warehouse.open(CORE).replace(core_df.limit(1), notes={"step": 1})
    assert warehouse.read(CORE).count() == 2
    assert warehouse.open(CORE).note("step") is None


def test_second_concurrent_writer_fails(spark, warehouse):
    first_writer = warehouse.open(CORE)
    second_writer = warehouse.open(CORE)
    first_writer.append(
        create_df(spark, CLEAN_TRIP, [build_trip_in_month(1, vendor_id=1)])
    )
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(
            create_df(spark, CLEAN_TRIP, [build_trip_in_month(1, vendor_id=2)])
        )
    assert values(warehouse.read(CORE), "vendor_id") == [1]


def test_open_loads_latest_version_with_accumulated_metadata(warehouse):
    core_table = warehouse.open(CORE)
    core_table.commit({}, notes={"first": True})
    for step in range(101):
        core_table.commit({}, notes={"step": step})
    reopened_table = warehouse.open(CORE)
    assert (reopened_table.note("first"), reopened_table.note("step")) == (True, 100)


def test_partition_overwrite_does_not_modify_adopted_external_files(spark, tmp_path):
    export_dir = export(
        tmp_path / "old [1]",
        CORE,
        [build_trip_in_month(1, 1), build_trip_in_month(2, 2)],
    )
    path = export_dir / "core_trips.parquet"
    original_bytes = path.read_bytes()
    core_table = Warehouse(
        spark, str(tmp_path), {CORE.name: str(tmp_path / "new {a,b}")}
    ).open(CORE)
    core_table.adopt(str(path))
    core_table.commit(
        core_table.write(create_df(spark, CLEAN_TRIP, [build_trip_in_month(2, 3)])),
        replacing={201602},
    )

    assert values(core_table.read(), "vendor_id") == [1, 3]
    assert values(core_table.read({201602}), "vendor_id") == [3]
    assert values(core_table.read({201601}), "vendor_id") == [1]
    assert path.read_bytes() == original_bytes
    with pytest.raises(FileExistsError):
        core_table.adopt(str(path))


def test_adopt_raises_for_missing_path(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.open(CORE).adopt(str(tmp_path / "typo"))


def test_read_newer_returns_rows_strictly_after_watermark(warehouse):
    append_rows(
        warehouse,
        CORE,
        [build_trip_in_month(1, i, load=LOAD_TIMESTAMPS[i]) for i in range(3)],
    )
    core_table = warehouse.open(CORE)
    assert core_table.mark() == LOAD_TIMESTAMPS[2]
    assert values(core_table.read_newer(LOAD_TIMESTAMPS[1]), "vendor_id") == [2]
    assert core_table.read_newer(LOAD_TIMESTAMPS[2]).inputFiles() == []


def test_watermark_decreases_when_latest_rows_are_removed(warehouse):
    append_rows(
        warehouse,
        CORE,
        [build_trip_in_month(1), build_trip_in_month(2, load=LOAD_TIMESTAMPS[1])],
    )
    warehouse.open(CORE).commit({}, replacing={201602})
    assert warehouse.open(CORE).mark() == LOAD_TIMESTAMPS[0]


def test_write_limits_files_per_partition_after_wide_shuffle(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "FILES_PER_PARTITION", 2)
    trips = [
        build_trip_in_month(month, vendor) for month in (1, 2) for vendor in range(40)
    ]
    warehouse.open(CORE).replace(create_df(spark, CLEAN_TRIP, trips).repartition(8))
    assert len(warehouse.read(CORE).inputFiles()) == 2


def test_empty_report_preserves_schema(spark, warehouse):
    warehouse.save("report", spark.range(0))
    assert warehouse.load("report").dtypes == [("id", "bigint")]


def test_tidy_compacts_fragmented_partitions_without_deleting_files(warehouse):
    append_rows(warehouse, CORE, [build_trip_in_month(1, 1), build_trip_in_month(2, 2)])
    append_rows(warehouse, CORE, [build_trip_in_month(1, 3)])
    unreferenced_folders = tidy(warehouse, folders_per_partition=1)

    assert sorted(warehouse.open(CORE).folders().values()) == [201601, 201602]
    assert values(warehouse.read(CORE), "vendor_id") == [1, 2, 3]
    assert [Path(folder).name for folder in unreferenced_folders] == ["part=201601"] * 2
    assert all(
        Path(folder.removeprefix("file:")).is_dir() for folder in unreferenced_folders
    )
