"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from spendlens.session import work_dir

# Texts vary from one word to many megabytes, so a batch of the usual ten
# thousand rows may not fit a Python worker.
BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Send at most `BATCH_ROWS` texts to a Python worker at a time."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


_HELD: dict[str, dict] = {}


def held(step: str) -> dict:
    """What `step` keeps in this Python worker from task to task.

    Spark uses a worker again for other steps, so whatever those have left is
    dropped first.
    """
    for other in [s for s in _HELD if s != step]:
        del _HELD[other]
    return _HELD.setdefault(step, {})


_FOLDERS: dict[int, tuple[DataFrame, str]] = {}


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to a new folder in the session's shared work folder and read it back.

    Several readers then share one computation, and the loss of an executor
    costs nothing that was written. The folder goes with `discard`, or when the
    program ends.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[id(table)] = table, path
    return table


def discard(table: DataFrame) -> None:
    """Delete the folder of a `stored` table that nothing will read again."""
    _delete(table.sparkSession, _FOLDERS.pop(id(table))[1])


@atexit.register
def _discard_all() -> None:
    for table, _ in list(_FOLDERS.values()):
        # Without its context a session can no longer reach the folder.
        if table.sparkSession.sparkContext._jsc is not None:
            discard(table)
