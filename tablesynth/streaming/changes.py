"""Run streams over arriving files, and keep their results as what each batch changed.

A batch writes the rows it added or changed to a folder of its own, ``<root>/<name>/batch=<n>``.
A batch that runs again after a stop replaces its folder, so nothing is counted twice, and
nothing written by other batches is touched. What later batches need to know of earlier ones
is in the stream's state, which Spark keeps and restores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on the executors' disks, so that it may be larger than their memory.
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def keep(rows: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write a batch's part of a result; one without rows is an empty folder."""
    rows.write.mode("overwrite").parquet(f"{root}/{name}/batch={int(batch_id)}")


def kept(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All batches' parts of a result, with the number of their batch; none before the first."""
    schema = f"{schema}, batch BIGINT"
    if not path_exists(spark, f"{root}/{name}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}")


def latest(changes: DataFrame, key: str) -> DataFrame:
    """Each key's row as the last batch that changed it left it."""
    columns = [c for c in changes.columns if c != "batch"]
    return changes.groupBy(key).agg(F.max_by(F.struct(*columns), "batch").alias("row")).select("row.*")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append") -> None:
    """Run ``handler`` on every micro-batch of what is available now, then stop.

    Progress lives in ``checkpoint``: running again after a stop resumes at the first
    batch not committed, replaying at most the one batch in flight. In mode ``update`` a batch
    has the rows of an aggregate that it changed.
    """
    conf = stream.sparkSession.conf
    before = conf.get(_STORE)
    conf.set(_STORE, _ON_DISK)
    try:
        query = stream.writeStream.foreachBatch(handler).outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(_STORE, before)
    query.awaitTermination()


def line_stream(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                files_per_batch: int = 1) -> DataFrame:
    """A stream of rows from files arriving in ``path``, ``files_per_batch`` per batch."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).load(path))
