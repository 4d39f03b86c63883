"""Help for joining large tables with small ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that may be sent to every executor; beyond it Spark shuffles.
BROADCAST_ROWS = 1_000_000


def if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """``df`` (already materialized), marked for broadcast if it is small.

    ``size`` counts its values if rows hold lists; by default, rows are narrow and counted.
    """
    return F.broadcast(df) if (df.count() if size is None else size) <= BROADCAST_ROWS else df
