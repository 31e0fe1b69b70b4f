"""Spark session helpers.

`build_session` is meant for local runs and tests; on a cluster the session is
usually built by the platform and only `work_dir` is used.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, adaptive execution and
# Arrow for the few grouped Python steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "spendlens", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


WORK_DIR_KEY = "spendlens.work.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for snapshots, stream checkpoints and lineage cuts.

    It is the folder the cluster names in ``spark.checkpoint.dir``; jobs that
    write state refuse to run without it rather than fall back to a local path.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get(WORK_DIR_KEY, None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Keep the session's checkpoint folder, or adopt `fallback` when none is set."""
    current = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not spark.conf.get(WORK_DIR_KEY, None):
        spark.conf.set(WORK_DIR_KEY, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
    return work_dir(spark)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that lack it.

    Grouped Arrow steps run library functions on executors; when the package
    is not installed there, a zip of it is added to the session's Python files.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="spendlens-"), "spendlens.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
