"""Spark session setup, run parameters and the shared work folder."""

from __future__ import annotations

import datetime as dt
import tempfile
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from giftrank import config

AS_OF_KEY = "giftrank.asOf"
STORE_KEY = "giftrank.store"


def build_session(app: str = "giftrank", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session tuned for the offer jobs: AQE on, UTC clock, no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def as_of_value(spark: SparkSession, as_of: str | dt.datetime | None = None) -> dt.datetime:
    """Resolve the run time: the argument, else the session setting, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_KEY, None) or config.DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def ts_lit(value: dt.datetime) -> Column:
    """A zone-less timestamp literal matching the log's ``timestamp_ntz`` columns."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def version_key(as_of: dt.datetime) -> str:
    """Sortable text key of a run time, used to name stored versions."""
    return as_of.strftime("%Y%m%dT%H%M%S")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from the session.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. Only a
    local session without one gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running offer jobs")
    folder = tempfile.mkdtemp(prefix="giftrank-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def store_dir(spark: SparkSession, store: str | None = None) -> str:
    """Root folder of written tables: the argument, the ``giftrank.store``
    setting, or a fresh folder beside the checkpoints."""
    if store:
        return store.rstrip("/")
    configured = spark.conf.get(STORE_KEY, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/store-{uuid4().hex}"


SHIPPED_KEY = "giftrank.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for the jobs that run
    Python per partition), once per session, with ``addPyFile``."""
    if spark.conf.get(SHIPPED_KEY, None):
        return
    import importlib.util
    import pathlib
    import zipfile

    root = pathlib.Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="giftrank-pkg-")
    archive = pathlib.Path(folder) / "giftrank.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for path in root.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, pathlib.Path("giftrank") / path.relative_to(root))
    spark.sparkContext.addPyFile(str(archive))
    spark.conf.set(SHIPPED_KEY, str(archive))
    assert importlib.util.find_spec("giftrank") is not None


TUNING_KEY = "giftrank.tuningStore"


def tuning_dir(spark: SparkSession) -> str:
    """Folder of tuning results shared by the jobs of one session, so that
    picking and refitting the best setting reuse a finished grid instead of
    training it again. Results are keyed by their inputs."""
    configured = spark.conf.get(TUNING_KEY, None)
    if configured:
        return configured
    folder = store_dir(spark)
    spark.conf.set(TUNING_KEY, folder)
    return folder
