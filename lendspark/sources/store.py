"""Where jobs keep what they hand to each other: models, logs and prepared tables.

Everything lives under the shared folder named by ``spark.checkpoint.dir``. A job
that must find another job's output (a saved model, a resumable grid, a decision
log built once) uses a stable folder derived from the tables it was built from.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from lendspark.session import checkpoint_root
from lendspark.sources.tables import table_path


def stable_home(spark: SparkSession, tables_dir: str, name: str, table: str = "loan_records") -> str:
    """A folder for ``name`` that is the same for every run of this library version over the
    same data: the key covers path, size and modification time of each file of ``table``, so
    changed tables get a new folder and nothing built from the old ones is used again."""
    from lendspark import __version__
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, table))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed, files = fs.listFiles(path, True), []
    while listed.hasNext():
        f = listed.next()
        files.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    digest = hashlib.sha1("\n".join([__version__, str(fs.makeQualified(path)), *sorted(files)]).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "lendspark", "store", digest, name)


def published(spark: SparkSession, home: str) -> str | None:
    """The folder of the first attempt at ``home`` that was finished, if any."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(home, "published"))
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(marks):
        return None
    found = min(((m.getModificationTime(), m.getPath().getName()) for m in fs.listStatus(marks)), default=None)
    return found and os.path.join(home, found[1])


def build_once(spark: SparkSession, home: str, build: Callable[[str], object]) -> str:
    """The finished folder of ``home``; without one, ``build`` fills a fresh folder.

    A folder counts only once all of it is written, when a marker with its name is created.
    What an interrupted run left behind is ignored, and the next run starts afresh.
    """
    done = published(spark, home)
    if done is None:
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        build(os.path.join(home, attempt))
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(home, "published", attempt))
        mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, False).close()
        done = published(spark, home)
    return done


def latest_version(spark: SparkSession, home: str) -> tuple[int, str | None]:
    """Number and folder of the last finished ``version-N`` under ``home``; 0 without one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(home)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    for name in sorted((n for n in names if n.startswith("version-")), reverse=True):
        if done := published(spark, os.path.join(home, name)):
            return int(name.removeprefix("version-")), done
    return 0, None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local or distributed)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A dataset written to completion (Spark writes ``_SUCCESS`` last)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))
