"""Landing raw event files into the stored event log.

The log is Parquet partitioned by ``event_date`` and ``event_name``, so the
daily jobs read only the days and event kinds they ask for. Each landed
batch is appended (late rows go under their own, possibly older,
``event_date``) into an innermost ``landing=<batch attempt>`` folder and then
recorded in a batch log. Readers keep only recorded attempts, so a landing
that stopped half way is invisible, landing the same batch again changes
nothing, and earlier partitions are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftrank.sources.tables import SCHEMAS
from giftrank.sources.versioned import VersionedTable

REQUIRED = ("account_id", "event_time", "event_date", "event_name")
FIELDS = [f.strip().split(" ", 1) for f in SCHEMAS["game_events"].split(",")]
BATCHES = "_batches"


def read_raw_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw event rows. Parquet carries its own types and is read with the
    declared schema; text formats are read as strings so that values that
    do not fit their type can be caught row by row."""
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS["game_events"]).parquet(path)
    as_text = ", ".join(f"{name} string" for name, _ in FIELDS)
    reader = spark.read.schema(as_text)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported raw event format {fmt}")


def _typed(raw: DataFrame) -> tuple[DataFrame, Column]:
    """Cast every column to its declared type; return the typed frame and a
    column naming the first problem of each row (NULL when it is valid)."""
    casts, problems = [], []
    for name, kind in FIELDS:
        src = F.col(name)
        value = src if dict(raw.dtypes)[name] == kind else src.try_cast(kind)
        casts.append(value.alias(name))
        problems.append(F.when(src.isNotNull() & value.isNull(), F.lit(f"bad {name}")))
    for name in REQUIRED:
        problems.append(F.when(F.col(name).isNull(), F.lit(f"missing {name}")))
    return raw.select(*casts, *[p.alias(f"_p{i}") for i, p in enumerate(problems)]), F.coalesce(
        *[F.col(f"_p{i}") for i in range(len(problems))]
    )


def validate_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with the declared types, quarantined rows with a reason)."""
    typed, problem = _typed(raw)
    checked = typed.withColumn("reason_rejected", problem)
    names = [n for n, _ in FIELDS]
    valid = checked.where(F.col("reason_rejected").isNull()).select(*names)
    rejected = checked.where(F.col("reason_rejected").isNotNull()).select(
        *[F.col(n).cast("string").alias(n) for n in names], "reason_rejected"
    )
    return valid, rejected


BATCH_SCHEMA = "batch string, landing string, landed_at timestamp"


def _first_landings(spark: SparkSession, log_path: str) -> dict[str, tuple[str, dt.datetime]]:
    """batch -> landing folder value and UTC time of its recorded attempt."""
    try:
        rows = spark.read.schema(BATCH_SCHEMA).parquet(f"{log_path}/{BATCHES}").collect()
    except AnalysisException:
        return {}
    first: dict[str, tuple] = {}
    for r in rows:
        if r.batch not in first or r.landed_at < first[r.batch][1]:
            first[r.batch] = (r.landing, r.landed_at)
    return first


def landed_batches(spark: SparkSession, log_path: str) -> dict[str, str]:
    """batch -> landing folder value of its recorded attempt (one row per batch)."""
    return {b: landing for b, (landing, _) in _first_landings(spark, log_path).items()}


def land_events(spark: SparkSession, raw: DataFrame, log_path: str, quarantine_path: str, batch: str) -> bool:
    """Append one batch of raw rows to the log; False if it was landed before."""
    if batch in landed_batches(spark, log_path):
        return False
    _land(spark, raw, log_path, quarantine_path, [batch], batch)
    return True


def land_files(spark: SparkSession, folder: str, log_path: str, quarantine_path: str) -> list[str]:
    """Land the files of a raw folder, laid out as ``landed_on=<date>``, that the
    log lacks; each file is a batch, so a day can be landed while its files still
    arrive. Returns their paths within the folder, oldest day first.

    A backlog of files is written in one go, so that it leaves no more files
    than a single batch would. Files must not change once they are in the
    folder. Where the log has a whole day as one batch, the day's files from
    before that landing count as landed.
    """
    raw = spark.read.schema(f"{SCHEMAS['game_events']}, landed_on string").parquet(folder)
    raw = raw.select("*", F.regexp_extract("_metadata.file_path", "^.*/(landed_on=.*)$", 1).alias("file"),
                     F.unix_micros("_metadata.file_modification_time").alias("modified"))
    landed = _first_landings(spark, log_path)
    files = []
    for r in raw.select("landed_on", "file", "modified").distinct().collect():
        day = landed.get(r.landed_on)
        if r.file not in landed and (day is None or r.modified > day[1].replace(tzinfo=dt.timezone.utc).timestamp() * 1e6):
            files.append(r.file)
    files.sort()
    if files:
        digest = hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]
        days = sorted({f.split("/")[0].removeprefix("landed_on=") for f in files})
        new = raw.where(F.col("landed_on").isin(days) & F.col("file").isin(files))  # the days alone let Spark skip folders
        _land(spark, new, log_path, quarantine_path, files, f"{days[-1]}-{digest}")
    return files


def _land(spark: SparkSession, raw: DataFrame, log_path: str, quarantine_path: str, batches: list[str], name: str) -> None:
    valid, rejected = validate_events(raw)
    VersionedTable(spark, quarantine_path).write(rejected, name)
    landing = f"{name}-{uuid.uuid4().hex[:8]}"
    (
        # Brings each partition's rows together; large ones are split again by size.
        valid.hint("rebalance", "event_date", "event_name")
        .withColumn("landing", F.lit(landing))
        .write.mode("append")
        .partitionBy("event_date", "event_name", "landing")
        .parquet(f"{log_path}/data")
    )
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = spark.createDataFrame([(batch, landing, now) for batch in batches], BATCH_SCHEMA)
    stamps.coalesce(1).write.mode("append").parquet(f"{log_path}/{BATCHES}")


def read_event_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The stored log, recorded landings only; filters on event_date and
    event_name prune folders."""
    landings = sorted(set(landed_batches(spark, log_path).values()))
    schema = SCHEMAS["game_events"] + ", landing string"
    data = spark.read.schema(schema).parquet(f"{log_path}/data")
    names = [n for n, _ in FIELDS]
    return data.where(F.col("landing").isin(landings)).select(*names)
