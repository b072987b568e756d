"""Registry of the reports and audits that run directly on warehouse tables, keyed by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from farelake.analytics import network, revenue, sketches, traffic, volume
from farelake.learning import tariff
from farelake.models import growth, staging
from farelake.quality import drift, merge_audit, near_duplicates, raw_audit, suite
from farelake.sources.catalog import CORE, DIM_DATE, FACT, RAW, STAGING, STAR_TABLES
from farelake.sources.table import TableSpec
from farelake.sources.warehouse import Warehouse


class Report(NamedTuple):
    """A DataFrame transformation and its input tables, in argument order."""

    compute: Callable[..., DataFrame]
    inputs: tuple[TableSpec, ...] = (CORE,)

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Compute the report from the current state of the warehouse."""
        return self.compute(*map(warehouse.read, self.inputs))


REPORTS = {
    "weekly_growth": Report(growth.weekly_growth, (FACT, DIM_DATE)),
    "whole_week_growth": Report(growth.whole_week_growth, (FACT, DIM_DATE)),
    "trip_version_history": Report(staging.version_history, (RAW,)),
    "raw_cast_failures": Report(raw_audit.cast_failures, (RAW,)),
    "raw_column_profile": Report(raw_audit.column_profile, (RAW,)),
    "load_reconciliation": Report(raw_audit.load_reconciliation, (RAW,)),
    "repair_rule_impact": Report(raw_audit.repair_impact, (RAW,)),
    "repair_rule_backtest": Report(raw_audit.repair_backtest, (RAW,)),
    "weekly_restatements": Report(raw_audit.weekly_restatements, (RAW,)),
    "rows_behind_mark": Report(merge_audit.rows_behind_mark, (STAGING, CORE)),
    "core_change_feed": Report(merge_audit.change_feed, (STAGING, CORE)),
    "dimension_merge_conflicts": Report(
        merge_audit.dimension_merge_conflicts, (STAGING, CORE)
    ),
    "dimension_rows_per_load": Report(merge_audit.dimension_rows_per_load),
    "star_rebuild_audit": Report(merge_audit.rebuild_differences, (CORE, *STAR_TABLES)),
    "check_failing_trips": Report(suite.failing_trips),
    "check_failures_by_load": Report(suite.failures_by_load),
    "check_repeated_trip_keys": Report(suite.repeated_trip_keys),
    "check_pickup_before_dropoff": Report(suite.trips_out_of_order),
    "load_distribution_drift": Report(drift.load_drift),
    "near_duplicate_trip_groups": Report(near_duplicates.near_duplicate_groups),
    "revenue_rollup": Report(revenue.revenue_rollup),
    "payment_mix_and_tips": Report(revenue.payment_mix),
    "fare_total_reconciliation": Report(revenue.total_reconciliation),
    "fare_outliers": Report(revenue.fare_outliers),
    "vendor_weekly_growth": Report(volume.vendor_weekly_growth),
    "daily_volume_trend": Report(volume.daily_trend),
    "top_routes_monthly": Report(volume.top_routes),
    "speed_by_hour_of_week": Report(traffic.speed_by_hour_of_week),
    "peak_concurrent_trips": Report(traffic.peak_concurrent_trips),
    "origin_destination_flows": Report(network.origin_destination_flows),
    "pickup_hotspot_regions": Report(network.hotspot_regions),
    "cell_flow_rank": Report(network.cell_flow_rank),
    "cell_travel_times": Report(network.cell_travel_times),
    "approx_trip_quantiles": Report(sketches.trip_quantiles),
    "approx_hot_pickup_points": Report(sketches.hot_pickup_points),
    "learn_fare_tariff": Report(tariff.fit_tariffs),
}
