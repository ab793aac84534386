"""Session defaults, shared scratch space and concurrent job submission."""

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import ManagedFolder

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DEFAULTS = {
    # Without this, AQE leaves a skewed join partition in one task if splitting it would require an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed data expands roughly 10x in memory, so larger input splits cause sort tasks to spill.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Without this, Spark sorts all ingested rows just to partition the output by quarantine status or date.
    "spark.sql.maxConcurrentOutputFileWriters": "128",
}

_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Micro-batches and iterative jobs rerun the same plans. These settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression doubles the traffic between Python and the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# PySpark ships without the Hadoop native library, so Hadoop forks a process for each local file or directory it
# creates, and the FileContext API forks several more per rename. These settings make forks cheaper and less frequent.
_LOCAL_MODE_SETTINGS = {
    "spark.driver.defaultJavaOptions": (
        "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
    ),
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC SparkSession. Omit ``master`` to use the one passed to ``spark-submit``."""
    local_conf = _LOCAL_MODE_SETTINGS if master and _is_local_master(master) else {}
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_STARTUP_SETTINGS, **local_conf, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings that the jobs rely on, without overriding explicitly set values."""
    defaults = dict(_DEFAULTS)
    if _is_local_master(spark.sparkContext.master):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not _is_local_master(spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary directory in shared storage that is deleted when the application exits."""
    return ManagedFolder(spark, get_shared_folder(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, to truncate the lineage and survive executor loss.

    Unlike an RDD checkpoint, Parquet allows downstream column pruning and join planning based on actual size.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def short_lived_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit. Use for large tables that are read only within the block."""
    temp_dir = ManagedFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    try:
        yield _write_and_reload(rows, temp_dir.path)
    finally:
        temp_dir.remove()


def _write_and_reload(rows: DataFrame, output_dir: str) -> DataFrame:
    rows.write.parquet(f"{output_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output_dir}/rows")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently. All jobs finish before the first failure is raised."""
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"
