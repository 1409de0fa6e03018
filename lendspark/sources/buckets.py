"""Tables kept in buckets, of which a batch of changes writes only those that it touches.

A version of the tables is a list of folders, one or more for each table and bucket. A
commit writes the changed buckets and a new list that takes all others from the versions
before. Like everything in the store it counts once it is complete, so an interrupted commit
changes nothing, and readers of an older version are not disturbed.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.session import materialize
from lendspark.sources.store import build_once, latest_version

BUCKETS = 32
#: Appended folders that a bucket may have before a commit merges them.
MOST_PARTS = 16
_LIST_SCHEMA = "name string, bucket int, folder string"


class BucketedTables:
    """The tables under the folder ``home``, all dealt to buckets by one key.

    ``schemas`` gives the columns of each table; ``buckets`` is settled by the first commit.
    """

    def __init__(self, spark: SparkSession, home: str, schemas: dict[str, str], buckets: int = BUCKETS):
        self.spark, self.home, self.schemas = spark, home, schemas
        self.number, current = latest_version(spark, home)
        self.folders: dict[tuple[str, int], list[str]] = {}
        self.buckets = buckets
        for name, bucket, folder in (spark.read.schema(_LIST_SCHEMA).parquet(os.path.join(current, "folders")).collect()
                                     if current else ()):
            if name is None:
                self.buckets = bucket
            else:
                self.folders.setdefault((name, bucket), []).append(folder)

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: str) -> set[int]:
        """The buckets of ``rows``; at most as many numbers as there are buckets."""
        return {row[0] for row in rows.select(self.bucket(key)).distinct().collect()}

    def read(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """A table as of the last commit, or only the given buckets of it."""
        wanted = range(self.buckets) if buckets is None else sorted(buckets)
        paths = [os.path.join(self.home, folder) for b in wanted for folder in self.folders.get((name, b), [])]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def unseen(self, rows: DataFrame, id_column: str, key: str, names: Iterable[str]) -> DataFrame:
        """The ``rows`` whose id is in none of the named tables. Only buckets that the rows touch are read."""
        reached = self.touched(rows, key) if self.number else set()
        for name in names:
            rows = rows.join(self.read(name, reached).select(id_column), id_column, "left_anti")
        return materialize(rows)

    def commit(self, key: str, touched: set[int], replaced: dict[str, DataFrame],
               appended: dict[str, DataFrame] | None = None) -> None:
        """Write the ``touched`` buckets anew from ``replaced`` and add the rows of ``appended``.

        The frames hold rows of touched buckets only, dealt by the column ``key`` that all of
        them have. A bucket that has gathered many appended folders is merged on the way.
        """
        replaced, folders = dict(replaced), {at: list(paths) for at, paths in self.folders.items()}
        crowded = {}
        for name, rows in (appended or {}).items():
            crowded[name] = {b for b in touched if len(folders.get((name, b), [])) >= MOST_PARTS}
            replaced[name] = rows.unionByName(self.read(name, crowded[name])) if crowded[name] else rows

        def write(out: str, name: str) -> None:
            (replaced[name].withColumn("_bucket", self.bucket(key)).repartition("_bucket")
             .write.partitionBy("_bucket").parquet(os.path.join(out, name)))

        def build(out: str) -> None:
            # The tables don't depend on each other, so small commits need not wait for each in turn.
            with ThreadPoolExecutor(len(replaced)) as pool:
                list(pool.map(lambda name: write(out, name), replaced))
            for name in replaced:
                path = os.path.join(out, name)
                found = self._children(path)
                for bucket in touched:
                    kept = [] if bucket in crowded.get(name, touched) else folders.get((name, bucket), [])
                    here = f"_bucket={bucket}"
                    new = [os.path.join(path, here).removeprefix(self.home).lstrip("/")] if here in found else []
                    folders[name, bucket] = kept + new
            listed = [(None, self.buckets, None), *((name, b, path) for (name, b), paths in folders.items() for path in paths)]
            self.spark.createDataFrame(listed, _LIST_SCHEMA).coalesce(1).write.parquet(os.path.join(out, "folders"))

        build_once(self.spark, os.path.join(self.home, f"version-{self.number + 1:06d}"), build)
        self.number, self.folders = self.number + 1, folders

    def _children(self, path: str) -> set[str]:
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return {status.getPath().getName() for status in fs.listStatus(where)}
