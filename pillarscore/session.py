"""Where jobs put durable output, and how they size broadcasts.

Jobs write their result tables and lineage cuts under the shared folder that
the cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; only a local session without one gets a fresh private folder, so the
same code runs unchanged in tests and on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 2_000_000

# Private folders of local sessions started without a shared folder.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, without a trailing slash.

    Taken from ``spark.checkpoint.dir``, else from a checkpoint folder already
    set on the context. Only a local session without either gets a private
    temporary folder (one per application); a cluster session is refused.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for their output"
            )
        if sc.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="pillarscore-")
        root = _LOCAL_ROOTS[sc.applicationId]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/pillarscore/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()).exists(found)


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows; counts no further."""
    return df.limit(limit + 1).count() <= limit


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if its row count is proven small.

    Past the limit the frame is returned unmarked, so the join falls back to a
    shuffle join (with adaptive skew handling) instead of failing the driver.
    """
    return F.broadcast(df) if is_small(df, limit) else df


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small intermediate results that several later steps read, so
    the big input behind them is scanned once and a lost executor does not
    force a recomputation from the start.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Like ``durable`` it cuts the lineage, but computes ``df`` only once and
    lets later steps read single columns. Suits large intermediate tables.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
