"""Test the generic operators against brute-force results and on skewed data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farelake.operators import joins, percentiles
from farelake.operators.bloom import build_filter, might_contain
from farelake.operators.frames import repeat_rows
from farelake.operators.joins import Lookup, join_lookup, salted_join
from farelake.operators.spans import events_to_spans, unite_spans
from tests.comparison import assert_same_rows, get_physical_plan


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, configure, monkeypatch):
    """Return skewed rows (1/3 key 7, 1/3 null key), with auto-broadcast and AQE disabled."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(12_000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def odd_keys(spark):
    return spark.range(1, 12_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, odd_keys, how):
    joined_df = salted_join(skewed, odd_keys, ["key"], how)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(odd_keys, "key", how).collect()
    )


def test_salted_join_reduces_partition_skew(skewed, odd_keys):
    assert get_max_partition_fraction(skewed.join(odd_keys, "key")) > 0.66
    assert (
        get_max_partition_fraction(salted_join(skewed, odd_keys, ["key"], "inner"))
        < 0.33
    )


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (200, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    skewed, odd_keys, monkeypatch, text_length, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2**20)
    lookup = Lookup.of(odd_keys.withColumn("text", F.lit("x" * text_length)))
    plan = get_physical_plan(join_lookup(skewed, lookup, ["key"], "left"))
    assert ("BroadcastExchange" in plan) == is_broadcast


def test_repeat_rows_produces_exact_counts_without_skew(spark):
    repeat_counts = [0, 1, 100, 101, 10_000, 10_001, 400_000]
    df = spark.createDataFrame(
        [(n, n) for n in repeat_counts], "name long, copies long"
    )
    repeated_df = repeat_rows(df, "copies")
    assert dict(repeated_df.groupBy("name").count().collect()) == {
        n: n for n in repeat_counts if n
    }
    assert get_max_partition_fraction(repeated_df) < 0.33


@pytest.mark.parametrize(
    "narrowing",
    [percentiles.LOW_CARDINALITY, percentiles.FIXED_POINT, percentiles.CONTINUOUS],
)
def test_exact_percentiles_match_nearest_rank_values(spark, narrowing):
    rng = random.Random(1)
    percents = [1, 25, 50, 90, 100]
    groups = {
        "spread": [rng.gauss(0, 100) for _ in range(501)],
        "tight": [1 + rng.random() * 1e-9 for _ in range(200)],
        "extreme": [-1e300, -5e-324, 0.0, 0.0, 5e-324, 1e300],
        "single": [4.0],
        None: [rng.choice([0.0, 2.5, 2.5, 7.0]) for _ in range(100)],
    }
    rows = [
        (name, value, rng.randint(1, 3)) for name in groups for value in groups[name]
    ]
    expected = []
    for name in groups:
        sorted_values = sorted(
            value for group, value, n in rows if group == name for _ in range(n)
        )
        quantiles = (
            sorted_values[math.ceil(p * len(sorted_values) / 100) - 1] for p in percents
        )
        expected.append((name, len(sorted_values), *quantiles))

    weighted_df = spark.createDataFrame(rows, "name string, value double, n long")
    actual_df = percentiles.exact_percentiles(
        weighted_df, ["name"], "value", percents, narrowing, "n"
    )
    assert Counter(actual_df.collect()) == Counter(expected)


def test_incrementally_merged_spans_match_brute_force_sessionization(spark):
    rng, gap = random.Random(2), timedelta(minutes=30)
    events = [
        (rng.choice("ab"), datetime(2016, 3, 13) + rng.randrange(400) * gap / 3, 1)
        for _ in range(400)
    ]
    sessions = defaultdict(list)
    for key, event_time, _ in sorted(events):
        if not sessions[key] or event_time - sessions[key][-1][-1] >= gap:
            sessions[key].append([])
        sessions[key][-1].append(event_time)

    def build_spans(batch):
        events_df = spark.createDataFrame(
            batch, "key string, time timestamp_ntz, n long"
        )
        return events_to_spans(events_df, ["key"], "time", gap, ["n"])

    initial_df = unite_spans(build_spans(events[:200]), ["key"], gap, ["n"])
    actual_df = unite_spans(
        initial_df.unionByName(build_spans(events[200:])), ["key"], gap, ["n"]
    )
    expected = [
        (key, times[0], times[-1], len(times))
        for key in sessions
        for times in sessions[key]
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_filter(spark.range(30_000), ["id"], capacity=30_000)
    hits_df = might_contain(bloom_filter, spark.range(60_000), ["id"], "hit").where(
        "hit"
    )
    assert hits_df.where("id < 30000").count() == 30_000
    assert hits_df.where("id >= 30000").count() < 0.005 * 30_000
