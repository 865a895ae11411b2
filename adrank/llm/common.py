"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adrank.session import work_dir

WORD_GAP = r"[\x20\x09-\x0D]+"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: later stages survive lost executors without
    recomputing it, and every reader sees the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; plain ASCII texts take the fast path."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column, gap: str = WORD_GAP) -> Column:
    """The words of a text, which ``gap`` (a pattern) separates; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def text_hash(text: Column) -> Column:
    """Tells apart rows that share an id; rows with equal id and text share a result."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def join_by_key(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with nulls equal, keeping the left side's key columns."""
    renamed = right.select(*[F.col(k).alias(f"_right_{k}") if k in keys else F.col(k)
                             for k in right.columns])
    matches = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    condition = matches[0]
    for match in matches[1:]:
        condition = condition & match
    joined = left.join(renamed, condition, how)
    return joined.drop(*[f"_right_{k}" for k in keys]) if how != "left_semi" else joined


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger sides are shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def join_few(docs: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of whole documents with rows that few of them have, however wide these rows are.

    Only hashes of the keys are broadcast, up to 2 million.  They leave out most documents, so the
    join itself shuffles ``rows`` and the rest, and holds neither in memory.
    """
    wanted = rows.select(F.xxhash64(*keys).alias("_wanted")).distinct()
    few = docs.join(broadcast_if_small(wanted, 2_000_000), F.xxhash64(*keys) == F.col("_wanted"), "left_semi")
    return join_by_key(few, rows.hint("merge"), keys, "inner")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column used inside a lambda is otherwise computed again for each element.
    """
    return F.transform(F.array(value), body)[0]


def record(**fields: Column) -> Column:
    """A struct whose field names also hold inside lambdas, where aliases are lost."""
    return F.named_struct(*[part for name, value in fields.items() for part in (F.lit(name), value)])


def number_rows(df: DataFrame, group: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of each group from 0, in ``order``; rows equal in it in any order.

    Rows are dealt to tasks by ranges of (group, order), so a large group lies in several tasks.
    Each numbers its own rows and adds how many of the group lie in the ranges before.
    """
    part = "_part"
    dealt = materialize(df.repartitionByRange(*[F.asc_nulls_first(g) for g in group], *order)
                        .withColumn(part, F.spark_partition_id()), "ordered")
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(part, *group).agg(F.count("*").alias("_rows")).select(
        part, *group, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(part, *group).orderBy(*order)) - 1
    return (join_by_key(dealt.withColumn(name, place), broadcast_if_small(before), [part, *group])
            .withColumn(name, F.col(name) + F.col("_before")).drop(part, "_before"))
