"""Session settings and the shared storage folder of a cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here assumes: UTC wall clock (event times carry no zone),
# adaptive execution for partition coalescing, skew splitting and runtime
# broadcast conversion, and a size-checked automatic broadcast of lookup tables.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must persist tables, progress markers or streaming checkpoints
    put them below this folder, which every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored below the shared folder, with its lineage cut.

    Uses the context's checkpoint folder, taking it from ``spark.checkpoint.dir``
    when that is set only as a session setting.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/giftlens/{job}/{uuid.uuid4().hex}"
