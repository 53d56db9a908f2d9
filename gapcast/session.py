"""Spark session helpers and shared storage for job data that must survive executor loss."""

import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from gapcast.errors import SettingsError
from gapcast.sources.files import Location

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(
    app_name: str = "gapcast",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. Jobs also accept any user-provided session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark SQL options, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gapcast-"))
    return Location(spark, configured_dir or sc.getCheckpointDir())


def new_work_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique work folder path on shared storage."""
    return get_checkpoint_folder(spark) / "gapcast" / f"{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that repeated reads do not recompute it."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int
) -> list:
    """Apply ``func`` to each item on up to ``max_workers`` threads whose Spark jobs share the cluster."""
    ship_package(spark)
    get_checkpoint_folder(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(func, items))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    # Spark serves files under the SparkFiles root to all executors, including new ones, for the application's lifetime.
    zip_path = Path(
        SparkFiles.getRootDirectory(),
        "to-ship",
        f"{__package__}-{uuid.uuid4().hex}.zip",
    )
    zip_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(zip_path, "w") as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    sc.addPyFile(str(zip_path))
    _contexts_with_package.add(sc)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
