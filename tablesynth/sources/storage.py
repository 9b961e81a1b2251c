"""Where jobs find their input tables and put their outputs.

Outputs that other stages or a restarted job must see go to the cluster's shared
folder, the one named by ``spark.checkpoint.dir``. A local session without that
setting gets a fresh temporary folder instead; a cluster session without it is an
error, since a machine-local folder is invisible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder (``spark.checkpoint.dir``), set up when local."""
    sc = spark.sparkContext
    folder = sc.getConf().get(_CONF, None)
    if not folder:
        try:
            folder = spark.conf.get(_CONF, None)
        except Exception:
            folder = None
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="tablesynth-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A folder path of its own under the shared folder, for one run of one job."""
    return f"{shared_folder(spark)}/tablesynth/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read from a new Parquet folder: later steps start from it, also after losing an executor."""
    path = new_output_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet file or folder of a named table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named_table(spark: SparkSession, tables_dir: str, name: str,
                     schema: str | None = None) -> DataFrame:
    """A table of a folder of tables, read with a fixed schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept on the executors (memory, then local disk) while the block runs.

    For one costly computation feeding several writes: each write reads the kept
    blocks instead of scanning and parsing the input again. A block lost with its
    executor is recomputed from the plan, which gives the same rows, since every
    random value is keyed. The blocks are released when the block ends.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
