"""Tables kept current by key, without rewriting what they hold.

Parquet files cannot be updated in place. Each batch of changes is therefore written to a
folder of its own, named after the batch, and readers merge the batches by key. A batch
writes as much as it holds, however large the table is; one that stopped midway and runs
again replaces its own folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "change"


def write_change(rows: DataFrame, path: str, change: str) -> None:
    """Store ``rows`` as the batch ``change`` of the table at ``path``."""
    (
        rows.withColumn(CHANGE, F.lit(change))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(CHANGE)
        .parquet(path)
    )
