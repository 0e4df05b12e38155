"""Session settings and shared scratch storage.

The warehouse jobs lean on adaptive query execution: it turns joins against
small dimensions into broadcast joins once the dimension's real size is
known, splits skewed join partitions (one account holds a tenth of all sales)
and coalesces small shuffle partitions.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "orrery",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the warehouse jobs expect.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized so that one partition of the fact table fits an executor's memory
    (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    A cluster must name shared storage there. Only a local session without
    the setting gets a fresh folder of its own, so that tests run anywhere.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder the executors can reach")
        configured = tempfile.mkdtemp(prefix="orrery-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    For an intermediate result that several branches of one job read: each
    branch prunes different columns, which keeps Spark from reusing one
    shuffle, so without this every branch would recompute it. Writing a table
    computes it once (an RDD checkpoint would compute it twice) and cuts the
    lineage; the files live in shared storage, so a lost executor does not
    lose them.
    """
    path = scratch_dir(df.sparkSession, label) + "/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
