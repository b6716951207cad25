"""Reading and publishing the warehouse tables.

A warehouse location holds snapshot folders, the weekly facts of all snapshots
and a ``CURRENT`` pointer::

    <root>/snapshots/<snapshot_id>/<table>/...parquet   (+ _SUCCESS per table)
    <root>/snapshots/<snapshot_id>/weeks                 (for every week, the version that holds its facts)
    <root>/weeks_songs/version=<snapshot_id>/end_date=<week>/...parquet
    <root>/CURRENT                                       (id of the live snapshot)

A snapshot writes only the weeks that it changes and points to earlier versions
for the others.

Publishing writes every table of a new snapshot, then replaces ``CURRENT``.
Readers that resolve ``CURRENT`` never see a half-written snapshot, and a job
that stopped midway finds the tables it already wrote (each has ``_SUCCESS``)
and writes only the rest.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitparade.schemas import WAREHOUSE_SCHEMAS, WEEKS_SONGS, Tables

#: A week's end (null for facts without one) and the snapshot that wrote its facts.
Week = tuple[date | None, str]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The five warehouse tables stored as ``<data_dir>/<table>.parquet``."""
    return Tables(**{name: read_table(spark, data_dir, name) for name in WAREHOUSE_SCHEMAS})


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _jvm_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def files_digest(tables: list[DataFrame], *parameters: object) -> str:
    """A digest of the files behind ``tables`` (their paths, sizes and modification times) and of ``parameters``."""
    parts = [repr(p) for p in parameters]
    for df in tables:
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.append(tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()))
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster file system.

    It is written beside ``path`` and renamed over it, so readers see the old or
    the new text and never an empty file.
    """
    _, hpath, jvm = _jvm_fs(spark, path)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(hpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    fs, written, _ = _jvm_fs(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(written, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(written, hpath, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, hpath, jvm = _jvm_fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def clustered_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` range-partitioned on ``partition_by`` for a partitioned write.

    Every task then writes into few folders (few, large files instead of one
    small file per task and folder); the row hash breaks ties, so one very
    large partition value is still spread over several tasks.
    """
    return df.repartitionByRange(*[F.col(c) for c in partition_by], F.xxhash64(*df.columns))


def write_table_once(df: DataFrame, path: str, partition_by: list[str] | None = None, clustered: bool = False) -> None:
    """Write ``df`` to ``path`` unless a complete copy (with ``_SUCCESS``) is already there.

    ``clustered`` rows already lie in ranges of ``partition_by`` and are not shuffled for it.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        rows = df if clustered else clustered_for_write(df, partition_by)
        writer = rows.write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path)


def write_weeks(
    spark: SparkSession, root: str, name: str, version: str, rows: DataFrame, clustered: bool = False
) -> list[Week]:
    """Write ``rows`` by ``end_date`` as one version of the weekly table ``name``; returns the weeks it holds."""
    path = f"{root.rstrip('/')}/{name}/version={version}"
    write_table_once(rows, path, ["end_date"], clustered)
    written = spark.read.schema(rows.schema).parquet(path).select("end_date").distinct()
    return [(row.end_date, version) for row in written.collect()]  # one row a week


def read_weeks(spark: SparkSession, root: str, name: str, schema: T.StructType, weeks: Iterable[Week]) -> DataFrame:
    """The given weeks of the weekly table ``name``, each from its version; no other folder is listed."""
    folder = f"{root.rstrip('/')}/{name}"
    paths = [f"{folder}/version={version}/end_date={end or '__HIVE_DEFAULT_PARTITION__'}" for end, version in weeks]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.fieldNames())


def snapshot_weeks(spark: SparkSession, root: str, snapshot_id: str) -> list[Week]:
    """Every week of a snapshot with the version that holds its facts."""
    weeks = spark.read.schema("end_date date, version string").parquet(f"{root.rstrip('/')}/snapshots/{snapshot_id}/weeks")
    return [tuple(row) for row in weeks.collect()]


def write_snapshot(
    spark: SparkSession,
    root: str,
    snapshot_id: str,
    tables: dict[str, DataFrame],
    unchanged: Iterable[Week] = (),
    clustered: bool = False,
) -> Tables:
    """Write ``tables`` as snapshot ``snapshot_id`` under ``root`` without making it current.

    The facts in ``tables`` are those of new and changed weeks (``clustered``: they
    already lie in ranges of weeks); ``unchanged`` names the others. Tables already complete there are kept, so a stopped run
    writes only the rest.
    """
    base = f"{root.rstrip('/')}/snapshots/{snapshot_id}"
    for name, df in tables.items():
        if name != "weeks_songs":
            write_table_once(df, f"{base}/{name}")
    weeks = [*unchanged, *write_weeks(spark, root, "weeks_songs", snapshot_id, tables["weeks_songs"], clustered)]
    write_table_once(spark.createDataFrame(weeks, "end_date date, version string").coalesce(1), f"{base}/weeks")
    return read_snapshot(spark, root, snapshot_id)


def make_current(spark: SparkSession, root: str, snapshot_id: str) -> None:
    """Point ``CURRENT`` at a completely written snapshot."""
    write_text(spark, f"{root.rstrip('/')}/CURRENT", snapshot_id)


def publish_snapshot(spark: SparkSession, root: str, snapshot_id: str, tables: dict[str, DataFrame]) -> Tables:
    """Write ``tables`` as snapshot ``snapshot_id`` under ``root`` and make it current."""
    written = write_snapshot(spark, root, snapshot_id, tables)
    make_current(spark, root, snapshot_id)
    return written


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    text = read_text(spark, f"{root.rstrip('/')}/CURRENT")
    return text.strip() if text else None


def read_snapshot(spark: SparkSession, root: str, snapshot_id: str | None = None) -> Tables:
    """The tables of ``snapshot_id`` (default: the current one), with declared schemas."""
    snapshot_id = snapshot_id or current_snapshot(spark, root)
    if snapshot_id is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    base = f"{root.rstrip('/')}/snapshots/{snapshot_id}"
    tables = {
        name: spark.read.schema(schema).parquet(f"{base}/{name}").select(*schema.fieldNames())
        for name, schema in WAREHOUSE_SCHEMAS.items()
        if name != "weeks_songs"
    }
    weeks = snapshot_weeks(spark, root, snapshot_id)
    return Tables(**tables, weeks_songs=read_weeks(spark, root, "weeks_songs", WEEKS_SONGS, weeks))
