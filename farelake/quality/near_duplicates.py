"""Detection of near-duplicate trips, resent with slightly different timestamps and thus new keys.

Two records from the same site (vendor and pickup point) match if both their pickup and drop-off
times are within the tolerance. A busy taxi stand or a stuck meter produces too many matches to
enumerate, so record pairs are never generated. Instead, the (pickup, drop-off) time plane is split
into grid cells as wide as the tolerance. All records in a cell match each other, any other match
must be in an adjacent cell, and one sweep per pair of adjacent cells finds whether a match exists.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, all_not_null, alias_columns
from farelake.functions.times import micros_since_year_one, time_bucket, is_known
from farelake.operators.graphs import connected_components
from farelake.operators.joins import Lookup, join_lookup
from farelake.operators.materialize import checkpoint
from farelake.schemas import DROPOFF, PICKUP, PICKUP_POINT, TRIP_KEY

_SITE_KEY = ("vendor_id", *PICKUP_POINT)
_RECORD_KEY = (*TRIP_KEY, DROPOFF)

# (pickup, drop-off) offsets to four of a cell's neighbours; symmetry covers the other four.
_NEIGHBOUR_OFFSETS = ((1, -1), (1, 0), (1, 1), (0, 1))

# Time slots per window partition, which keeps partitions small for skewed sites.
_SLOTS_PER_BLOCK = 8192


def near_duplicate_groups(trips: DataFrame, tolerance_seconds: int = 10) -> DataFrame:
    """Return each near-duplicate record with its group's size and earliest record's timestamps.

    A group is a connected component: all records that match directly or transitively.
    """
    valid_df = trips.where(
        all_not_null(*PICKUP_POINT) & is_known(PICKUP, DROPOFF)
    ).select(*_RECORD_KEY)
    cell_width_micros = tolerance_seconds * 1_000_000
    grid_cols = alias_columns(
        site=F.concat_ws("|", *_SITE_KEY),
        x=time_bucket(PICKUP, tolerance_seconds),
        y=time_bucket(DROPOFF, tolerance_seconds),
        x_offset=micros_since_year_one(PICKUP) % cell_width_micros,
        y_offset=micros_since_year_one(DROPOFF) % cell_width_micros,
    )
    candidates_df = checkpoint(
        _filter_duplicate_candidates(valid_df, tolerance_seconds)
        .distinct()
        .select("*", *grid_cols)
    )
    components = Lookup.of(connected_components(_build_cell_edges(candidates_df)))
    with_cell_df = candidates_df.withColumn("node", _cell_id("x", "y"))
    members_df = join_lookup(with_cell_df, components, ["node"], "left").select(
        *_RECORD_KEY, F.coalesce("component", "node").alias("group")
    )
    earliest = F.min(F.struct(PICKUP, DROPOFF))
    groups_df = members_df.groupBy("group").agg(
        *alias_columns(
            group_pickup=earliest[PICKUP],
            group_dropoff=earliest[DROPOFF],
            group_size=F.count("*"),
        )
    )
    duplicate_groups = Lookup.of(groups_df.where(F.col("group_size") > 1))
    return join_lookup(members_df, duplicate_groups, ["group"], "inner").drop("group")


def _filter_duplicate_candidates(trips: DataFrame, slot_seconds: int) -> DataFrame:
    """Keep trips that may have another pickup at their site in the same or an adjacent time slot.

    This prefilter drops the many isolated trips with no false negatives: hash collisions and
    block boundaries only add a few false positives.
    """
    slotted_df = trips.withColumns(
        {"site": F.xxhash64(*_SITE_KEY), "slot": time_bucket(PICKUP, slot_seconds)}
    )
    slot = F.col("slot")
    block_window = Window.partitionBy("site", F.floor(slot / _SLOTS_PER_BLOCK)).orderBy(
        slot
    )
    is_candidate = (
        (F.col("count") > 1)
        | (F.lag(slot).over(block_window) == slot - 1)
        | (F.lead(slot).over(block_window) == slot + 1)
        | (slot % _SLOTS_PER_BLOCK).isin(0, _SLOTS_PER_BLOCK - 1)
    )
    slots_df = (
        slotted_df.groupBy("site", "slot")
        .count()
        .withColumn("has_company", is_candidate)
    )
    candidate_slots = Lookup.of(slots_df.where("has_company").select("site", "slot"))
    return join_lookup(slotted_df, candidate_slots, ["site", "slot"], "semi").select(
        *_RECORD_KEY
    )


def _build_cell_edges(candidates_df: DataFrame) -> DataFrame:
    """Build edges between adjacent grid cells that have at least one matching pair of records.

    Consider one record in a source ("near") cell and one in a destination ("far") cell a step away.
    On an axis with step +1, they are within tolerance if the destination record's offset within its
    cell is at most the source record's. For -1 the inequality is reversed, and for 0 they always
    are. After multiplying offsets by the step, a match is therefore a destination record that is
    <= a source record on both axes, which a running minimum detects. Equal offsets are aggregated
    first, so the timestamp resolution bounds the size of each sweep.
    """
    neighbour_roles = [
        F.struct(*alias_columns(dx=F.lit(dx), dy=F.lit(dy), is_far=F.lit(is_dst)))
        for dx, dy in _NEIGHBOUR_OFFSETS
        for is_dst in (False, True)
    ]
    x, y, dx, dy, is_dst = map(F.col, ("x", "y", "dx", "dy", "is_far"))
    steps_from_src = is_dst.cast("int")
    signed_y_offset = dy * F.col("y_offset")
    cell_pair_key = ("site", "x", "y", "dx", "dy")
    sweep_window = Window.partitionBy(*cell_pair_key).orderBy("along")
    return (
        candidates_df.select("*", F.inline(F.array(*neighbour_roles)))
        .withColumns({"x": x - steps_from_src * dx, "y": y - steps_from_src * dy})
        .groupBy(*cell_pair_key, (dx * F.col("x_offset")).alias("along"))
        .agg(
            F.max(F.when(~is_dst, signed_y_offset)).alias("highest_near"),
            F.min(F.when(is_dst, signed_y_offset)).alias("lowest_far"),
        )
        .withColumn("lowest_far", F.min("lowest_far").over(sweep_window))
        .where(F.col("lowest_far") <= F.col("highest_near"))
        .select(*cell_pair_key)
        .distinct()
        .select(*alias_columns(src=_cell_id(x, y), dst=_cell_id(x + dx, y + dy)))
    )


def _cell_id(x: ColumnOrName, y: ColumnOrName) -> Column:
    return F.concat_ws("|", "site", x, y)
