"""Helpers for Spark session setup, UTC time, shared scratch space and concurrent jobs."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from farelake.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

MAX_CONCURRENT_JOBS = 16

_PACKAGE_ARCHIVE = "farelake-modules.zip"

_TABLE_JOB_SETTINGS = {
    # About a million trips, which a task can sort by partition without spilling.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Late trips create many small files. A high open cost packs the large files into a few tasks.
    "spark.sql.files.openCostInBytes": "128k",
    # Same as in `session_builder`, for sessions created without it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Per session: the number of active `table_job` contexts and the stack that restores its config.
_table_jobs: dict[SparkSession, tuple[int, ExitStack]] = {}
_TABLE_JOBS_LOCK = Lock()


def session_builder(app_name: str = "farelake") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # The JVM does not JIT-compile longer methods, so Spark should split them instead.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            # A table has a few dozen folders; listing them on the driver is faster than starting a job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
            # A pipeline run uses several hundred generated classes, many of them more than once.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
        }
    )


def create_sibling_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same scratch space and shuffle partition count, but no temp views."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", get_shuffle_partitions(spark))
    get_checkpoint_root(spark)
    return session


def utc_now() -> datetime:
    """Return the current naive UTC time, which unlike local time never falls behind a watermark."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder configured for checkpoints and scratch tables.

    Only a local-mode session may leave it unset, in which case a temporary folder is created.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="farelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in shared scratch space that is deleted when the application exits."""
    folder = Folder(spark, get_checkpoint_root(spark))
    return folder.make_temporary(f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap, the first one restores it."""
    previous_value = spark.conf.get(name, None)
    if previous_value != value:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


@contextmanager
def table_job(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings tuned for table I/O, except those already set on the session.

    If contexts overlap, the last one to exit restores the settings. They do not affect results.
    """
    with _TABLE_JOBS_LOCK:
        ref_count, exit_stack = _table_jobs.get(spark, (0, ExitStack()))
        for name, value in _TABLE_JOB_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                exit_stack.enter_context(setting(spark, name, value))
        _table_jobs[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _TABLE_JOBS_LOCK:
            ref_count, exit_stack = _table_jobs.pop(spark)
            if ref_count > 1:
                _table_jobs[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if not package_dir.is_dir() or any(
        path.endswith(_PACKAGE_ARCHIVE) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "package"))
    folder.publish(_PACKAGE_ARCHIVE, buffer.getvalue())
    sc.addPyFile(folder.path_of(_PACKAGE_ARCHIVE))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order.

    Every job runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
