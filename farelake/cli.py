"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.geo import Area
from farelake.learning.forecast import forecast_daily_trips
from farelake.models.star import trip_details
from farelake.plans import (
    backfill,
    core,
    maintenance,
    mart,
    replay,
    star,
    training,
    withdrawal,
)
from farelake.quality.checks import checks_from_json
from farelake.quality.merge_audit import compute_layer_freshness
from farelake.quality.suite import SUITE
from farelake.registry import QUERIES
from farelake.reports import REPORTS
from farelake.session import session_builder, utc_now
from farelake.sources.catalog import CORE, RAW, TABLES
from farelake.sources.warehouse import Warehouse
from farelake.streaming import activity, tables, totals
from farelake.streaming.runner import parquet_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_TABLES = {spec.name: spec for spec in TABLES}

# By name, each stream that reads Parquet files, with the table whose schema those have.
_STREAMING_JOBS = {
    "staging": (tables.upsert_staging, RAW),
    "weekly-growth": (totals.track_weekly_growth, RAW),
    "load-metrics": (totals.monitor_loads, RAW),
    "star": (tables.upsert_star, CORE),
    "demand": (totals.track_demand, CORE),
    "spells": (activity.track_spells, CORE),
    "outages": (activity.track_outages, CORE),
}

_BACKFILLS = {
    "staging": backfill.backfill_staging,
    "core": backfill.backfill_core,
    "star": backfill.backfill_star,
}

_PREDICTIONS = {
    "anomalies": training.anomaly_scores,
    "cash": training.cash_probabilities,
    "repairs": training.repaired_trips,
    "zone-flows": training.flows_between_zones,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show or write its result. Returns 1 if it reports a failed check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    result = args.run(session_builder(f"farelake {args.command}").getOrCreate(), args)
    if result is None:
        return 0
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return int(args.run is _check and not result.where(~F.col("passed")).isEmpty())


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a table from existing Parquet data, without copying it."""
    _get_warehouse(spark, args).open(_TABLES[args.table]).adopt(args.path)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV files and bring them through staging into the core table."""
    mart.load_and_clean(_get_warehouse(spark, args), **_get_load_options(spark, args))


def _star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the star schema, or refresh it with what the core table has gained."""
    return star.summarize_refreshes(star.refresh_star(_get_warehouse(spark, args)))


def _run(spark: SparkSession, args: Namespace) -> None:
    """Merge only the chosen models from their stored inputs, leaving all other tables alone."""
    mart.run_selected(_get_warehouse(spark, args), args.model, strict=args.strict)


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the data checks and store their report. The exit status is 1 if any fails."""
    suite = (
        checks_from_json(args.suite.read_text(encoding="utf-8"))
        if args.suite
        else SUITE
    )
    report = mart.check_warehouse(_get_warehouse(spark, args), suite)
    return report.orderBy("passed", *report.columns)


def _cycle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run load, star and check in a row, and report weekly growth."""
    return mart.run_cycle(_get_warehouse(spark, args), **_get_load_options(spark, args))


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build all models, or the chosen ones, afresh."""
    mart.rebuild(
        _get_warehouse(spark, args), args.run_time, args.model or mart.MODEL_NAMES
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recover one pickup month's skipped trips into every layer, or into the chosen ones."""
    for layer, job in _BACKFILLS.items():
        if layer in (args.layer or _BACKFILLS):
            job(_get_warehouse(spark, args), args.month)


def _withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take one day's load back out of every layer, restoring the trips that it overwrote."""
    return withdrawal.withdraw_load(_get_warehouse(spark, args), args.day)


def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a backlog into staging as if load by load."""
    return replay.replay_loads(_get_warehouse(spark, args), args.loads_per_commit)


def _collapse(spark: SparkSession, args: Namespace) -> None:
    """Merge staging into core with null key parts matching, leaving one row per trip."""
    core.merge_core_null_safe(_get_warehouse(spark, args))


def _train(spark: SparkSession, args: Namespace) -> None:
    """Learn and store the duration, cash and anomaly models and the pickup zones."""
    training.train_models(_get_warehouse(spark, args), Area(*args.area))


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply one of the trained models to the stored trips."""
    return _PREDICTIONS[args.name](_get_warehouse(spark, args))


def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast two weeks of daily trips."""
    return forecast_daily_trips(_get_warehouse(spark, args).read(CORE), args.start)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep tables current from the files that arrive in a folder."""
    warehouse = _get_warehouse(spark, args)
    if args.name == "landing":
        inventory = partial(_inventory, spark, args)
        query = tables.watch_landing(
            warehouse, args.source, args.interval, inventory=inventory
        )
    else:
        start, spec = _STREAMING_JOBS[args.name]
        query = start(
            warehouse, parquet_stream(spark, args.source, spec.schema), args.interval
        )
    query.awaitTermination()


def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each layer's rows and mark, and how far it lags."""
    return compute_layer_freshness(
        maintenance.read_stored_tables(_get_warehouse(spark, args))
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report or an audit on the stored tables."""
    return REPORTS[args.name].run(_get_warehouse(spark, args))


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Join the fact to its four dimensions, as one wide table for reporting tools."""
    return trip_details(star.read_star_schema(_get_warehouse(spark, args)))


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables and the weekly growth view."""
    maintenance.publish_views(_get_warehouse(spark, args))
    return spark.sql(args.statement)


def _tidy(spark: SparkSession, args: Namespace) -> None:
    """Compact scattered partitions, and print the folders that no table needs any more."""
    for folder in maintenance.tidy(_get_warehouse(spark, args)):
        print(folder)


def _try(spark: SparkSession, args: Namespace) -> DataFrame:
    """Try any job or report on a folder of exported tables, which is left unchanged."""
    return QUERIES[args.name](spark, args.data_dir)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, dict(args.location))


def _get_load_options(spark: SparkSession, args: Namespace) -> dict:
    return {
        "landing": args.landing,
        "run_time": args.run_time,
        "inventory": _inventory(spark, args),
        "strict": args.strict,
    }


def _inventory(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.parquet(args.inventory) if args.inventory else None


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    options = partial(argparse.ArgumentParser, add_help=False)
    stored, timed, listed, strict, shown = (options() for _ in range(5))
    stored.add_argument("warehouse", help="the folder that holds the tables")
    stored.add_argument(
        "--location",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="keep one table somewhere else",
    )
    timed.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="the load time for new rows (default: now, in UTC)",
    )
    listed.add_argument(
        "--inventory", help="Parquet with each CSV file's filename and checksum"
    )
    strict.add_argument(
        "--strict", action="store_true", help="fail on any unreadable number"
    )
    loading = options(parents=[listed, strict])
    loading.add_argument("landing", help="the folder that CSV files arrive in")
    shown.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    shown.add_argument(
        "--rows", type=int, default=100, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(
        prog="farelake", description="A taxi trip warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Command, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("_")
        summary = run.__doc__
        command = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        command.set_defaults(run=run)
        return command

    adopt = add(_adopt, stored)
    adopt.add_argument("table", choices=_TABLES)
    adopt.add_argument("path")
    add(_load, stored, loading, timed)
    add(_star, stored, shown)
    add(_run, stored, strict).add_argument("model", nargs="+", choices=mart.SELECTIONS)
    add(_check, stored, shown).add_argument(
        "--suite", type=Path, help="a JSON list of checks"
    )
    add(_cycle, stored, loading, timed, shown)
    add(_rebuild, stored, timed).add_argument(
        "--model", action="append", choices=mart.MODEL_NAMES
    )
    recovery = add(_backfill, stored)
    recovery.add_argument("month", type=_month, help="as yyyy-mm")
    recovery.add_argument("--layer", action="append", choices=_BACKFILLS)
    add(_withdraw, stored, shown).add_argument(
        "day", type=date.fromisoformat, help="as yyyy-mm-dd"
    )
    add(_replay, stored, shown).add_argument(
        "--loads-per-commit", type=int, default=replay.LOADS_PER_COMMIT
    )
    add(_collapse, stored)
    add(_train, stored).add_argument(
        "--area",
        nargs=4,
        type=float,
        required=True,
        metavar=tuple(map(str.upper, Area._fields)),
    )
    add(_predict, stored, shown).add_argument("name", choices=_PREDICTIONS)
    add(_forecast, stored, shown).add_argument(
        "start", type=date.fromisoformat, help="first day"
    )
    stream = add(_stream, stored, listed)
    stream.add_argument("name", choices=["landing", *_STREAMING_JOBS])
    stream.add_argument(
        "source", help="the folder to watch: CSV for landing, else Parquet"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )
    add(_status, stored, shown)
    add(_report, stored, shown).add_argument("name", choices=sorted(REPORTS))
    add(_export, stored, shown)
    add(_sql, stored, shown).add_argument("statement")
    add(_tidy, stored)
    trial = add(_try, shown)
    trial.add_argument("data_dir", help="the folder with <table>.parquet")
    trial.add_argument("name", choices=sorted(QUERIES))
    return parser
