"""Frames stored once for several uses, and joins with a checked broadcast size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The side is first materialised with a reliable checkpoint (in the
    session's checkpoint folder), so the size check and the join read the
    same stored rows instead of computing them twice.  Larger sides are
    returned as they are and the join falls back to a shuffle join, which
    adaptive execution can split when a key is skewed.
    """
    if df.isStreaming:
        return df
    stored = stored_once(df)
    n = stored.limit(max_rows + 1).count()
    return F.broadcast(stored) if n <= max_rows else stored


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the checkpoint folder, or as it is where the session names none."""
    return df.checkpoint(eager=True) if _has_checkpoint_dir(df) else df


def _has_checkpoint_dir(df: DataFrame) -> bool:
    """Whether the session names a checkpoint folder (else the side is counted as is)."""
    spark = df.sparkSession
    return bool(spark.conf.get("spark.checkpoint.dir", None)
                or spark.sparkContext.getCheckpointDir())
