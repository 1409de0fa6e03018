"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lendspark", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with AQE on, UTC time and the UI off, as used by tests and local runs."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stored intermediates are removed once no DataFrame of this application uses them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and cut lineage there, so that a lost executor
    never loses work that only lived on its local disk.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # Spark checkpoints into a fresh sub-folder of the configured one; jobs share the parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "lendspark", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    For an intermediate table that several branches of a plan read (a histogram
    probed by ranks, joined back and summed): the branches read the stored copy
    instead of each re-running the scan and shuffles behind it, and a lost executor
    does not recompute its lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def joined_by_merge(df: DataFrame) -> DataFrame:
    """``df`` for a join that sorts and merges instead of sending one side to every task.

    For a join with feature arrays: their indicators take a hundred times the memory that
    they take on disk, and Spark would judge by the size on disk.
    """
    return df.hint("merge")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``'s application.

    Jobs that run Python on the executors (network training and scoring) need it
    there; this does what ``spark-submit --py-files`` would, once per application:
    the package is zipped on the driver and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil
    import tempfile

    import lendspark
    package_dir = os.path.dirname(os.path.abspath(lendspark.__file__))
    out = tempfile.mkdtemp(prefix="lendspark-pyfiles-")
    archive = shutil.make_archive(os.path.join(out, "lendspark"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="lendspark")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
