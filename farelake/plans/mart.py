"""Pipelines that orchestrate the individual jobs. Each is safe to rerun after an interruption."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farelake.models.growth import GROWTH_VIEW, GROWTH_VIEW_SQL
from farelake.operators.frames import from_records, union_all
from farelake.plans.core import build_core, merge_core
from farelake.plans.ingest import IngestReport, ingest, stamp_load_time
from farelake.plans.staging import build_staging, merge_staging
from farelake.plans.star import (
    RefreshResult,
    build_star_table,
    refresh_star,
    read_star_schema,
)
from farelake.quality.checks import Check, run_checks
from farelake.quality.suite import QUALITY_REPORT, SUITE, build_suite_report
from farelake.schemas import INT, LONG, MONEY_SUM, TEXT, TIMESTAMP, schema
from farelake.session import run_concurrently
from farelake.sources.catalog import CORE, DIM_DATE, FACT, RAW, STAGING, STAR_TABLES
from farelake.sources.table import Table
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RUN_SUMMARY_SCHEMA = schema(
    run_no=INT,
    table_name=TEXT,
    rows_merged=LONG,
    row_count=LONG,
    mark=TIMESTAMP,
    revenue=MONEY_SUM,
)


class _Model(NamedTuple):
    name: str
    inputs: set[str]
    build: Callable[[Warehouse], object]


class RebuildError(RuntimeError):
    """Raised when models `failed` and their dependents were `skipped`. The rest were built."""

    def __init__(self, failed: Mapping[str, Exception], skipped: Collection[str]):
        super().__init__(f"failed: {sorted(failed)}; skipped: {sorted(skipped)}")
        self.failed, self.skipped = failed, skipped


def growth_view(warehouse: Warehouse) -> DataFrame:
    """Publish and return the weekly growth view over the stored fact table and date dimension.

    It only needs publishing once: the warehouse retains the view, which reflects every change to
    either table.
    """
    inputs = (warehouse.existing(spec).spec for spec in (FACT, DIM_DATE))
    return warehouse.publish_view(GROWTH_VIEW, GROWTH_VIEW_SQL, inputs)


# Models in each layer depend only on models in earlier layers.
_LAYERS = (
    [_Model(STAGING.name, {RAW.name}, build_staging)],
    [_Model(CORE.name, {STAGING.name}, build_core)],
    [
        _Model(spec.name, {CORE.name}, partial(build_star_table, spec=spec))
        for spec in STAR_TABLES
    ],
    [_Model(GROWTH_VIEW, {FACT.name, DIM_DATE.name}, growth_view)],
)
MODEL_NAMES = tuple(model.name for layer in _LAYERS for model in layer)

# Valid targets for an incremental run: any single table, or the star schema as a group.
SELECTIONS = {spec.name: (spec,) for spec in (STAGING, CORE, *STAR_TABLES)} | {
    "star": STAR_TABLES
}


def rebuild(
    warehouse: Warehouse, run_time: datetime, models: Collection[str] = MODEL_NAMES
) -> None:
    """Run a full refresh of the selected models (all by default) in dependency order.

    Models downstream of a failure are skipped and keep their existing data. The others are still
    built, and RebuildError is raised at the end.
    """
    if unknown := set(models) - set(MODEL_NAMES):
        raise ValueError(f"unknown models {sorted(unknown)}; choose from {MODEL_NAMES}")
    failed: dict[str, Exception] = {}
    skipped: set[str] = set()

    def try_build_model(model: _Model) -> None:
        if any(name in failed or name in skipped for name in model.inputs):
            skipped.add(model.name)
            return
        try:
            model.build(warehouse)
            log.info("built %s", model.name)
        except Exception as error:
            log.exception("could not build %s", model.name)
            failed[model.name] = error

    if STAGING.name in models:
        stamp_load_time(warehouse, run_time)
    for layer in _LAYERS:
        selected = (model for model in layer if model.name in models)
        run_concurrently(
            warehouse.spark, *(partial(try_build_model, model) for model in selected)
        )
    if failed:
        raise RebuildError(failed, skipped) from next(iter(failed.values()))


def run_selected(
    warehouse: Warehouse, selection: Collection[str], *, strict: bool = False
) -> list[RefreshResult]:
    """Incrementally merge the selected tables, each from its stored input and its own watermark.

    Names must be keys of SELECTIONS. Selected tables are created if missing; others are untouched.
    An unknown name raises ValueError and a missing input MissingTableError, before any write.
    Returns the before and after versions of the staging, core and star schema tables.
    """
    if unknown := set(selection) - set(SELECTIONS):
        raise ValueError(
            f"unknown models {sorted(unknown)}; choose from {list(SELECTIONS)}"
        )
    selected = {spec.name for name in selection for spec in SELECTIONS[name]}
    upstream = {
        name
        for model in chain(*_LAYERS)
        if model.name in selected
        for name in model.inputs
    }
    for spec in (RAW, STAGING, CORE):
        if spec.name in upstream - selected:
            warehouse.existing(spec)
    tables_before = [warehouse.open(spec) for spec in (STAGING, CORE, *STAR_TABLES)]
    if STAGING.name in selected:
        merge_staging(warehouse, strict=strict)
    if CORE.name in selected:
        merge_core(warehouse)
    if star_specs := [spec for spec in STAR_TABLES if spec.name in selected]:
        refresh_star(warehouse, CORE, star_specs)
    return [
        RefreshResult(before, warehouse.open(before.spec)) for before in tables_before
    ]


def summarize_runs(runs: Sequence[Sequence[RefreshResult]]) -> DataFrame:
    """Report the rows merged and the resulting totals for each table in each `run_selected` run.

    Each table version is read only once, even if several runs leave it unchanged.
    """

    def get_version_key(table: Table) -> tuple:
        return table.spec.name, table.version_number

    def compute_metrics(result: RefreshResult) -> Row:
        spec = result.after.spec
        amount = "total_amount" if "total_amount" in spec.schema.names else F.lit(None)
        totals = F.count("*"), F.max(spec.load_time), F.sum(amount).cast(MONEY_SUM)
        return (
            result.after.read().agg(F.count_if(result.was_written()), *totals).first()
        )

    spark = runs[0][0].after.spark
    first_results = {
        get_version_key(result.after): result
        for run in reversed(runs)
        for result in run
    }
    jobs = (partial(compute_metrics, result) for result in first_results.values())
    metrics = dict(zip(first_results, run_concurrently(spark, *jobs), strict=True))
    records = []
    for run_number, run in enumerate(runs, 1):
        for result in run:
            rows_written, *totals = metrics[get_version_key(result.after)]
            rows_merged = (
                rows_written
                if get_version_key(result.after) != get_version_key(result.before)
                else 0
            )
            records.append((run_number, result.after.spec.name, rows_merged, *totals))
    return from_records(spark, records, _RUN_SUMMARY_SCHEMA)


def load_and_clean(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    inventory: DataFrame | None = None,
    *,
    strict: bool = False,
) -> IngestReport:
    """Ingest new files from the landing folder into raw, then merge them into staging and core.

    A failed step aborts the run. With `strict`, so does any unparseable number.
    """
    report = ingest(warehouse, landing, run_time, inventory)
    merge_staging(warehouse, strict=strict)
    merge_core(warehouse)
    return report


def check_warehouse(warehouse: Warehouse, suite: Iterable[Check] = SUITE) -> DataFrame:
    """Run the data quality checks on the stored tables, then save and return the report."""
    return warehouse.save(QUALITY_REPORT, _run_quality_suite(warehouse, suite))


def run_cycle(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    inventory: DataFrame | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run one incremental cycle, starting from CSV ingestion, and return the weekly growth view.

    Failed checks are written to the quality report and do not stop the cycle.
    """
    load_and_clean(warehouse, landing, run_time, inventory, strict=strict)
    trip_tables = {spec.name: warehouse.read(spec) for spec in (STAGING, CORE)}

    def refresh_and_check_star() -> DataFrame:
        refresh_star(warehouse)
        return _run_quality_suite(
            warehouse, [check for check in SUITE if check.table not in trip_tables]
        )

    # Staging and core are final at this point, so their checks can run alongside the star refresh.
    check_trips = partial(
        run_checks,
        trip_tables,
        [check for check in SUITE if check.table in trip_tables],
    )
    reports = run_concurrently(warehouse.spark, refresh_and_check_star, check_trips)
    warehouse.save(QUALITY_REPORT, union_all(reports))
    return growth_view(warehouse)


def _run_quality_suite(warehouse: Warehouse, suite: Iterable[Check]) -> DataFrame:
    trip_tables = (warehouse.read(STAGING), warehouse.read(CORE))
    return build_suite_report(*trip_tables, read_star_schema(warehouse), suite)
