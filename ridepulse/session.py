"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (stream checkpoints, model files, snapshots)
put them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared storage on a real cluster, so a lost executor never takes the
written state with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ridepulse", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC, AQE on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only when none is set.

    On a cluster the folder must come from ``spark.checkpoint.dir``; only a local
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="ridepulse-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def use_utc(spark: SparkSession) -> None:
    """Set the session's time zone to UTC, in which all jobs count hours, days and weeks."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one job run."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "ridepulse", *parts, uuid.uuid4().hex)


def saved_table(df: DataFrame, *name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh work folder and read it back, so that several steps can use it at the cost of one."""
    path = work_path(df.sparkSession, *name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for Arrow-batched Python steps).

    The package folder is zipped once per Spark context and added with
    ``addPyFile``, which Spark distributes to every executor.  Deployments that
    install the package on the executors get the same result.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import zipfile

    import ridepulse

    root = os.path.dirname(os.path.abspath(ridepulse.__file__))
    folder = tempfile.mkdtemp(prefix="ridepulse-pkg-")
    path = os.path.join(folder, "ridepulse.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("ridepulse", os.path.relpath(full, root)))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def registry_path(spark: SparkSession, name: str, key: str) -> str:
    """A stable folder for saved models of one kind and one dataset, under the checkpoint folder."""
    import hashlib

    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return os.path.join(base, "ridepulse", "models", name, digest)
