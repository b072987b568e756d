"""Jobs that load the core table from staging."""

from functools import partial

from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null
from farelake.models.staging import latest_trips
from farelake.operators.joins import KeySet, Lookup
from farelake.operators.sieve import Sieve
from farelake.operators.versions import latest_per_complete_key
from farelake.plans.upsert import rewrite_by_key, upsert_latest
from farelake.schemas import LOAD_TIME, TRIP_KEY
from farelake.sources.catalog import CORE, STAGING
from farelake.sources.warehouse import Warehouse


def build_core(warehouse: Warehouse) -> None:
    """Overwrite core with a copy of staging. The tables share a layout, so no shuffle is needed."""
    staging = warehouse.existing(STAGING)
    warehouse.open(CORE).replace(staging.read(), grouped=staging.is_partitioned())


def merge_core(warehouse: Warehouse) -> None:
    """Upsert the staging rows that are newer than core's watermark.

    As in SQL, a trip key containing a null never matches, so such a trip is inserted every time
    it is delivered.
    """
    core = warehouse.open(CORE)
    staging = warehouse.existing(STAGING)
    if staging.may_have_newer(core.mark()) or not core.exists():
        new_rows = staging.read_newer(core.mark())
        duplicate_filter = Sieve.of_repeated(
            new_rows.where(all_not_null(*TRIP_KEY)), TRIP_KEY
        )
        deduplicate = partial(latest_per_complete_key, key=TRIP_KEY, version=LOAD_TIME)
        upsert_latest(
            core,
            new_rows,
            duplicate_filter,
            deduplicate,
            grouped=staging.is_partitioned(),
        )


def merge_core_null_safe(warehouse: Warehouse) -> None:
    """Upsert like `merge_core`, but with null-safe key matching, leaving one row per key.

    Existing duplicates are removed as well. Only key hashes are shuffled to find them, and
    folders without duplicate keys are not rewritten.
    """
    core = warehouse.open(CORE)
    new_rows = warehouse.existing(STAGING).read_newer(core.mark())
    by_key_hash = (
        core.read()
        .unionByName(new_rows)
        .groupBy(F.xxhash64(*TRIP_KEY).alias("key_hash"))
    )
    duplicate_keys = KeySet(
        TRIP_KEY, Lookup.of(by_key_hash.count().where("count > 1").drop("count"))
    )
    rewrite_by_key(
        core,
        duplicate_keys,
        lambda existing: latest_trips(existing.unionByName(new_rows)),
    )
