"""Published result tables in a shared folder.

Most tables are folders of versions.  Publishing writes a new version folder
with Spark's file committer, then creates an empty completion marker named
after the version.  Readers take the newest marked version, so a run that
stops part-way leaves the previous table in force, and a rerun simply
publishes again.  Nothing here deletes: earlier versions stay until an operator
removes them.

Large tables that are merged into (the canonical measurement table) consist of
parts, and a version holds only the parts its merge touched (``publish_parts``).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKERS = "_published"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _mark(spark: SparkSession, table_dir: str, version: str) -> None:
    fs, p, jvm = _hadoop(spark, f"{table_dir}/{_MARKERS}/{version}")
    fs.create(p, False).close()


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Marked versions of a table, oldest first."""
    fs, p, _ = _hadoop(spark, f"{table_dir}/{_MARKERS}")
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def publish(
    df: DataFrame,
    table_dir: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    version: str | None = None,
    **options: str,
) -> str:
    """Write ``df`` as a new version of ``table_dir``; return its folder."""
    spark = df.sparkSession
    version = version or new_version()
    target = f"{table_dir}/v={version}"
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    _mark(spark, table_dir, version)
    return target


def publish_and_read(df: DataFrame, table_dir: str, **options: str) -> DataFrame:
    """Publish ``df`` as Parquet and return the stored version, read with
    the known schema (no footer-reading job to infer it)."""
    path = publish(df, table_dir, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_path(spark: SparkSession, table_dir: str) -> str | None:
    marked = versions(spark, table_dir)
    return f"{table_dir}/v={marked[-1]}" if marked else None


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    path = latest_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _hadoop(spark, path)
    return bool(fs.exists(p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder another place in the same store."""
    fs, p, jvm = _hadoop(spark, source)
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"{source} could not be moved to {target}")


def hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Files with data below ``folder`` that Spark skips for their own or a folder's name; checksum files hold none."""
    fs, p, _ = _hadoop(spark, folder)
    root = fs.makeQualified(p).toString().rstrip("/")
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        file = files.next()
        names = file.getPath().toString()[len(root) + 1 :].split("/")
        checksum = names[-1].startswith(".") and names[-1].endswith(".crc")
        if file.getLen() and not checksum and any(n.startswith(".") or (n.startswith("_") and "=" not in n) for n in names):
            found.append("/".join(names))
    return sorted(found)


def begin_run(table_dir: str) -> tuple[str, str]:
    """A new version of a multi-table run: (version, folder to write into)."""
    version = new_version()
    return version, f"{table_dir}/v={version}"


def finish_run(spark: SparkSession, table_dir: str, version: str) -> None:
    """Mark a run complete; readers then see all of its tables together."""
    _mark(spark, table_dir, version)


def publish_parts(df: DataFrame, table_dir: str, part_column: str) -> None:
    """Replace the parts of a table that ``df`` has rows for, all at once.

    The parts are written as a new version; from its marker on, readers take
    them instead of the older ones.  ``df`` may read ``table_dir`` itself, and a
    stop before the marker leaves the table as it was.
    """
    publish(df.hint("rebalance", part_column), table_dir, partition_by=[part_column])


def newest_parts(spark: SparkSession, table_dir: str, part_column: str) -> dict[str, str]:
    """Part value -> folder of its newest marked version."""
    parts = {}
    for version in versions(spark, table_dir):
        fs, folder, _ = _hadoop(spark, f"{table_dir}/v={version}")
        for status in fs.listStatus(folder):
            column, _, value = status.getPath().getName().partition("=")
            if column == part_column:
                parts[value] = status.getPath().toString()
    return parts


def newest_of_parts(spark: SparkSession, table_dir: str, marked: list[str], parts: list[str] | None = None) -> list[str]:
    """Folders ``part=.../v=...`` with the newest marked version of each part.

    With ``parts`` only their folders are looked at, however many others there are.
    """
    fs, table, jvm = _hadoop(spark, table_dir)

    def names(folder, prefix: str) -> list[str]:
        found = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        return [name[len(prefix) :] for name in found if name.startswith(prefix)]

    complete, folders = set(marked), []
    for part in names(table, "part=") if parts is None else parts:
        folder = f"{table_dir}/part={part}"
        written = complete.intersection(names(jvm.org.apache.hadoop.fs.Path(folder), "v="))
        if written:
            folders.append(f"{folder}/v={max(written)}")
    return folders
