"""Tests that incremental reads, shuffles and writes scale with new rows, not table size."""

from datetime import datetime, timedelta

import pytest

from farelake.models.staging import latest_trips
from farelake.plans.core import merge_core_null_safe
from farelake.plans.mart import SELECTIONS, run_selected
from farelake.plans.upsert import fold, upsert
from farelake.schemas import CLEAN_TRIP
from farelake.sources.catalog import CORE, FACT, RAW, STAGING
from tests.builders import LOAD_TIMESTAMPS, clean_trip, create_df, raw_trip, append_rows
from tests.comparison import values
from tests.work import measured

HISTORY_ROW_COUNT = 2000
JANUARY_TIMESTAMPS = [
    datetime(2016, 1, 1) + timedelta(seconds=second)
    for second in range(HISTORY_ROW_COUNT)
]


def test_run_reads_only_new_load_and_is_noop_without_new_data(spark, warehouse):
    append_rows(warehouse, RAW, map(raw_trip, JANUARY_TIMESTAMPS))
    run_selected(warehouse, SELECTIONS)
    with measured(spark) as noop_metrics:
        run_selected(warehouse, SELECTIONS)
    assert noop_metrics.jobs == 0

    append_rows(warehouse, RAW, [raw_trip(load=LOAD_TIMESTAMPS[0] + timedelta(days=1))])
    with measured(spark) as staging_metrics:
        run_selected(warehouse, [STAGING.name])
    with measured(spark) as downstream_metrics:
        run_selected(warehouse, [CORE.name, "star"])

    # The imputed passenger count is a mean over all of staging, which requires one full scan.
    assert HISTORY_ROW_COUNT < staging_metrics.input_rows < HISTORY_ROW_COUNT + 50
    assert 0 < downstream_metrics.input_rows < 100
    assert warehouse.read(FACT).count() == HISTORY_ROW_COUNT + 1


@pytest.mark.parametrize(
    "merge", [upsert, lambda table, df: fold(table, df, latest_trips)]
)
def test_update_shuffles_only_matched_key_and_rewrites_only_its_directory(
    spark, warehouse, merge
):
    append_rows(warehouse, CORE, map(clean_trip, JANUARY_TIMESTAMPS[:500]))
    append_rows(warehouse, CORE, map(clean_trip, JANUARY_TIMESTAMPS[500:]))
    updates_df = create_df(
        spark,
        CLEAN_TRIP,
        [clean_trip(JANUARY_TIMESTAMPS[0], load=LOAD_TIMESTAMPS[1], tip_amount="9")],
    )

    with measured(spark) as metrics:
        merge(warehouse.open(CORE), updates_df)

    assert metrics.written_rows == 500
    assert metrics.shuffled_rows < 20
    assert values(warehouse.read(CORE), "tip_amount") == [2] * (
        HISTORY_ROW_COUNT - 1
    ) + [9]


def test_upsert_updates_duplicate_key_in_every_directory(spark, warehouse):
    for _ in range(3):
        append_rows(warehouse, CORE, [clean_trip()])
    upsert(
        warehouse.open(CORE), create_df(spark, CLEAN_TRIP, [clean_trip(tip_amount="9")])
    )
    assert values(warehouse.read(CORE), "tip_amount") == [9, 9, 9]


def test_incremental_read_skips_history_after_upserting_duplicate_key(spark, warehouse):
    append_rows(
        warehouse, CORE, map(clean_trip, [JANUARY_TIMESTAMPS[0], *JANUARY_TIMESTAMPS])
    )
    updated_trip = clean_trip(
        JANUARY_TIMESTAMPS[0], load=LOAD_TIMESTAMPS[1], tip_amount="9"
    )
    upsert(warehouse.open(CORE), create_df(spark, CLEAN_TRIP, [updated_trip]))

    with measured(spark) as metrics:
        assert values(
            warehouse.open(CORE).read_newer(LOAD_TIMESTAMPS[0]), "tip_amount"
        ) == [9, 9]

    assert metrics.input_rows == 2
    assert warehouse.read(CORE).count() == HISTORY_ROW_COUNT + 1


def test_null_safe_merge_does_not_rewrite_partitions_without_duplicate_keys(warehouse):
    append_rows(
        warehouse,
        CORE,
        [clean_trip(JANUARY_TIMESTAMPS[0]), *[clean_trip(pickup_latitude=None)] * 2],
    )
    append_rows(
        warehouse, STAGING, [clean_trip(JANUARY_TIMESTAMPS[1], load=LOAD_TIMESTAMPS[1])]
    )
    january_dirs = warehouse.open(CORE).folders({201601})
    merge_core_null_safe(warehouse)
    assert january_dirs.items() < warehouse.open(CORE).folders().items()
    assert warehouse.read(CORE).count() == 3
