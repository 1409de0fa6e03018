"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder, then read from there.

    Every executor reaches that folder, so what is built on the table survives the loss of
    any of them, and branches that read it do not repeat the work behind it. Results are
    lazy and may read it at any time, so it is deleted when the application ends.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_order() -> list[Column]:
    """Sort keys, all long, for the order in which Spark wrote the rows of a Parquet table.

    Reading deals files to tasks by size, so the order of a table of several files is lost
    unless it is taken from the part number, the file's number in its part and the row.
    """
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long")
    return [number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"),
            F.col("_metadata.row_index").alias("row")]
