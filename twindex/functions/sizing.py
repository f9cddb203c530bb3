"""Size-checked broadcasting.

A side is broadcast only after counting that it holds at most ``max_rows`` rows; each
task counts its own, and only the counts meet. Beyond the bound the side is joined by a shuffle, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twindex import params


def fits_broadcast(df: DataFrame, max_rows: int = params.BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast ``df`` when a size check made elsewhere proved it small."""
    return F.broadcast(df) if small else df
