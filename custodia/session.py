"""Session settings and the shared work folder.

Jobs that write (loads, streams, lineage cuts) put their files under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir`` or the
SparkContext. Only the zip of this package, which Spark distributes itself,
is built in a temporary folder of the launching process.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.custodia.spreadPages": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("custodia")
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a writing job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/custodia/{label}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder, so later steps read only the columns they need."""
    folder = work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


PLANNED_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
MEASURED_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def joins_by_measured_size(job: Callable) -> Callable:
    """Lets ``job`` broadcast a table only once its rows are counted and few. Its first argument is a store or has one.

    Before it runs, Spark knows a table by the size of its files. Stored booking
    numbers and fetch_ids compress so well that tables of many millions of them
    would still be broadcast, several at a time, through the launching process.
    The settings of all sessions involved are put back afterwards.
    """

    @functools.wraps(job)
    def run(store, *args, **options):
        frames = [a for a in (*args, *options.values()) if isinstance(a, DataFrame)]
        before = []
        try:
            for session in (getattr(store, "store", store).spark, *(df.sparkSession for df in frames)):
                before += [(session, name, session.conf.get(name, None)) for name in (MEASURED_BROADCAST, PLANNED_BROADCAST)]
                session.conf.set(MEASURED_BROADCAST, before[-2][2] or session.conf.get(PLANNED_BROADCAST))
                session.conf.set(PLANNED_BROADCAST, "-1")
            return job(store, *args, **options)
        finally:
            for session, name, value in reversed(before):
                if value is None:
                    session.conf.unset(name)
                else:
                    session.conf.set(name, value)

    return run


def package_archive() -> str:
    """Zip this package into a new temporary folder of the launching process; returns the zip's path."""
    import custodia

    package_dir = os.path.dirname(os.path.abspath(custodia.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="custodia-py-"), "custodia.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    return archive


def ship_package(spark: SparkSession) -> str:
    """Add this package to every executor's path (the same as ``--py-files``).

    Python stages run in workers that must import this package. Spark itself
    uploads the zip to the executors, so its path never depends on where the
    cluster keeps checkpoints.
    """
    archive = package_archive()
    spark.sparkContext.addPyFile(archive)
    return archive


SHIPPED_FLAG = "spark.custodia.package.shipped"


def ensure_python_stage(spark: SparkSession) -> None:
    """Ship the package to executors once per session before the first Python stage."""
    if spark.conf.get(SHIPPED_FLAG, "false") == "true":
        return
    ship_package(spark)
    spark.conf.set(SHIPPED_FLAG, "true")
