"""First row per group under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def candidate(order: Sequence[Column | str], payload: Sequence[str]) -> Column:
    """A row as a struct whose ``max`` is the row that sorts first under ``order``; its payload is in the named fields."""
    return F.struct(*[o if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)], *[c for c in payload if c not in order_names(order)])


def order_names(order: Sequence[Column | str]) -> set[str]:
    return {o for o in order if isinstance(o, str)}


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    payload: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the payload of the row that sorts first under ``order``.

    ``order`` compares descending with NULL smallest (see
    :mod:`loanbook.functions.ordering`).  The pick is a ``max`` over a struct
    with a map-side partial step (planned as a sort aggregate): every task
    reduces its share of a hot group to one candidate before the shuffle, so
    group size never bounds task size.  ``count_as`` adds the group's row count.
    """
    keys = list(keys)
    order = [o for o in order if not (isinstance(o, str) and o in keys)]  # the same in the whole group
    aggs = [F.max(candidate(order, [c for c in payload if c not in keys])).alias("_top")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_top.{c}").alias(c) for c in payload if c not in keys]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def first_per_group_sorted(df: DataFrame, keys: Sequence[str], sort: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under an arbitrary sort (mixed directions, strings).

    Planned as a ranking window filtered to rank 1, which Spark turns into a
    partial ``WindowGroupLimit`` before the shuffle and a final one after.
    """
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
