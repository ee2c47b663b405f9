"""Helpers for driver-controlled fixed-point loops.

Each round is one Spark job over partitioned state; the driver only receives
the scalar convergence measure. State is checkpointed to the reliable
checkpoint folder every round so that lineage (and the plan) stays short and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.session import ensure_checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
