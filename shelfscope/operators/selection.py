"""Exact quantiles of large groups, found by rank instead of in one sorted buffer per group.

Equal values are first reduced to one row with a count. Running totals over
coarse ranges of values tell which range holds a wanted rank, and only the
values of those ranges are then counted through one by one. So no task holds
all the values of a group, however many they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANGES_PER_DOUBLING = 256


def value_counts(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(*keys, value, rows)``: how often each group has each value; nulls are left out."""
    own = rows.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("value"))
    return own.agg(F.count("*").alias("rows"))


def quantiles(counts: DataFrame, keys: list[str], wanted: dict[str, float]) -> DataFrame:
    """``(*keys, *wanted)``: quantiles of each group of ``value_counts``, interpolated between neighbouring values.

    Groups without values have no row. Keys must not be null.
    """
    counts = counts.select(*keys, range_of(F.col("value")).alias("range"), "value", "rows")
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("rows").alias("held")).select(
        *keys, "range", "held", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy(*keys)).alias("n"))
    places = {name: F.lit(float(q)) * (F.col("n") - 1) for name, q in wanted.items()}
    ranks = [rank(place) for place in places.values() for rank in (F.floor, F.ceil)]
    holds = [(rank >= F.col("before")) & (rank < F.col("before") + F.col("held")) for rank in ranks]
    near = counts.join(ranges.filter(F.array_contains(F.array(*holds), True)), [*keys, "range"])
    upto = F.col("before") + F.sum("rows").over(Window.partitionBy(*keys, "range").orderBy("value"))
    near = near.withColumn("upto", upto)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("rows")), F.col("value")))

    found = near.groupBy(*keys).agg(F.max("n").alias("n"), *[
        rank(place).alias(f"{end}_{name}") for name, place in places.items()
        for end, rank in (("low", lambda p: at(F.floor(p))), ("high", lambda p: at(F.ceil(p))))])
    return found.select(*keys, *[_between(place, F.col(f"low_{name}"), F.col(f"high_{name}")).alias(name)
                                 for name, place in places.items()])


def _between(place: Column, low: Column, high: Column) -> Column:
    return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)


def range_of(value: Column) -> Column:
    """A whole number that never falls as the value grows; a doubling of the value spans 256 of them."""
    def size(v: Column) -> Column:
        return F.floor(F.log2(v) * RANGES_PER_DOUBLING) + (1 << 20)
    return F.when(value > 0, size(value)).when(value < 0, -size(-value)).otherwise(0)
