"""Locating and scanning the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class MissingInputError(FileNotFoundError):
    """An input table or a required column is absent."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` inside a data folder (``<dir>/<name>.parquet``)."""
    return data_dir.rstrip("/") + "/" + name + ".parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the filesystem Spark resolves it against.

    A path without a scheme means the cluster's default filesystem (HDFS, an
    object store, or the local disk in local mode), so the check goes
    through Hadoop's FileSystem API rather than the local disk.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def find_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Path and format of a table: ``<name>.csv`` where only that exists, else ``<name>.parquet``."""
    path = table_path(data_dir, name)
    as_csv = path.removesuffix("parquet") + "csv"
    return (as_csv, "csv") if not path_exists(spark, path) and path_exists(spark, as_csv) else (path, "parquet")


def read_input(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan a file-based table, failing with the path named when it is absent."""
    if not path_exists(spark, path):
        raise MissingInputError(f"input not found: {path}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Header binding by name, doubled quotes inside quoted fields; every
        # column is read as text and typed afterwards by name.
        reader = reader.option("header", True).option("escape", '"').option("inferSchema", False)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table `name` of a data folder."""
    return read_input(spark, *find_table(spark, data_dir, name))


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that a stream reads to see exactly one table, be it a file or a folder."""
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        raise MissingInputError(f"input not found: {path}")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, "*.parquet") if fs.getFileStatus(hpath).isDirectory() else (data_dir, f"{name}.parquet")


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail naming every required column that the table lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingInputError(f"{what} lacks required column(s): {', '.join(missing)}")
