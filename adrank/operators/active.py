"""Keep events of active advertisers: a semi-join to the allow-list.

The allow-list is tiny next to the logs, but it grows with the number of
advertisers, so it is broadcast only after its size has been checked; past
the bound the semi-join is left to the planner (shuffle join, or a
broadcast chosen at run time by adaptive execution).  A semi-join never
multiplies rows, so repeated allow-list entries are harmless, and a null id
matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds for broadcasting a side without question: 2 million rows and 64 MiB of
# column data, far below executor memory.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 << 20


def _size(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """(rows, approximate bytes) of at most ``max_rows + 1`` rows of ``df``.

    Text columns count their UTF-8 length, other columns 8 bytes.
    """
    widths = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if f.dataType.typeName() == "string"
              else F.lit(8) for f in df.schema.fields]
    row_bytes = widths[0]
    for w in widths[1:]:
        row_bytes = row_bytes + w
    n, b = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    return int(n), int(b or 0)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows and ``max_bytes``, else ``df``.

    The check reads at most ``max_rows + 1`` rows of a small table.
    """
    n, b = _size(df, max_rows)
    return F.broadcast(df) if n <= max_rows and b <= max_bytes else df


def broadcast_per_advertiser(df: DataFrame, advertiser_ids: DataFrame,
                             max_rows: int = MAX_BROADCAST_ROWS,
                             max_bytes: int = MAX_BROADCAST_BYTES,
                             extra_bytes_per_row: int = 32) -> DataFrame:
    """Broadcast ``df``, which holds at most one row per listed advertiser, when the
    allow-list is within the bounds (checked on the list, which is cheap, rather
    than on ``df``, which may be costly to compute); ``extra_bytes_per_row``
    accounts for ``df``'s other columns.
    """
    n, b = _size(advertiser_ids.select("advertiser_id"), max_rows)
    fits = n <= max_rows and b + n * extra_bytes_per_row <= max_bytes
    return F.broadcast(df) if fits else df


def active_ids(advertiser_ids: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The allow-list as a join side: one column, size-checked broadcast."""
    return bounded_broadcast(advertiser_ids.select("advertiser_id"), max_rows)


def keep_active(log: DataFrame, advertiser_ids: DataFrame,
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``log`` whose advertiser_id exactly equals an allow-list entry."""
    return log.join(active_ids(advertiser_ids, max_rows), "advertiser_id", "left_semi")
