"""Stream sources over the table folders, and runs that end with what is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stream_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A path the file stream source accepts: the table folder, or a one-file pattern."""
    path = table_path(tables_dir, name)
    p, fs = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    # A single-file table: a glob that matches exactly that file.
    return path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table read as a stream of the files that arrive in it."""
    schema = spark.read.parquet(table_path(tables_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, tables_dir, name))


def run_available(writer) -> None:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
