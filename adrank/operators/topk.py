"""Top-k rows per group.

``row_number`` over a window with a literal ``k`` lets Catalyst insert a
``WindowGroupLimit`` before and after the shuffle, so every map task sends
at most ``k`` rows per group: a huge advertiser-day never reaches one task
whole.  Ties are broken by the explicit order columns, never by keeping
extra rows (``rank`` would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column],
                    k: int = 20, rank_col: str | None = None) -> DataFrame:
    """First ``k`` rows of each group in ``order_by`` order.

    With ``rank_col`` the 1-based position is kept in that column.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError("k must be a positive int")
    name = rank_col or "_rank"
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)
