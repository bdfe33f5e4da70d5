"""Exact means and quantiles that come out the same, bit for bit, however the rows are spread.

Adding doubles one after another rounds at every step, so the last digits of an
ordinary mean depend on the order. Here each value is taken apart into a whole
number and a power of two. Whole numbers of one power add up exactly, in any
order and map-side; a group has few powers, which are put together at the end.

Quantiles come from value counts that are cut into ranges of (group, value). Totals
of the ranges tell which range holds a rank, and only those are read in order, so
no task or row holds a whole group, however many different values it has.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.session import materialize

LEAST_POWER = -1074  # every double is a multiple of two to this power


def power_of_two(value: Column) -> Column:
    """A power p for which ``value`` is a whole multiple, below 2 ** 55, of 2 ** p."""
    size = F.floor(F.log2(F.abs(value))).cast("int")
    return F.when(value == 0, 0).otherwise(F.greatest(size - 53, F.lit(LEAST_POWER)))


def whole_multiple(value: Column, power: Column) -> Column:
    """``value / 2 ** power`` as a whole number; scaled in two steps, which can't overflow."""
    half = F.floor(-power / 2)
    scaled = value * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), -power - half)
    return scaled.cast("long").cast("decimal(17,0)")


def exact_means(counts: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Per group: ``n_values`` and ``mean``, the exact sum divided by the count and rounded once.

    ``counts`` holds how often each non-null ``value`` occurs; a value may come in several rows.
    """

    def rounded_once(parts, n):
        total = sum(Fraction(int(part["total"])) * Fraction(2) ** part["power"] for part in parts)
        return float(total / n)

    powers = counts.withColumn("_power", power_of_two(F.col(value)))
    total = whole_multiple(F.col(value), F.col("_power")) * F.col(count).cast("decimal(20,0)")
    sums = powers.groupBy(*keys, "_power").agg(F.sum(total).alias("_total"), F.sum(count).alias("_n"))
    parts = F.collect_list(F.struct(F.col("_power").alias("power"), F.col("_total").alias("total")))
    groups = sums.groupBy(*keys).agg(parts.alias("_parts"), F.sum("_n").alias("n_values"))
    return groups.select(*keys, "n_values", F.udf(rounded_once, "double")("_parts", "n_values").alias("mean"))


def middle(low: Column, high: Column) -> Column:
    """The exact mean of two doubles, rounded once; huge ones are halved first, so that they can't overflow."""
    huge = F.greatest(F.abs(low), F.abs(high)) > 1e300
    return F.when(huge, low / 2 + high / 2).otherwise((low + high) / 2)


def exact_distribution(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group: n_values, mean, median, and a column for each of ``percents``.

    A percentile is the least value that at least so many percent of the values
    don't exceed. Null values are left out, and so are groups without others.
    ``keys`` must not be null.
    """
    spark = rows.sparkSession
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_count"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counted.repartitionByRange(ranges, *keys, value).withColumn("_range", F.spark_partition_id())
    counts = materialize(ranged, "value-counts")

    n = F.col("n_values")
    ranks = {"_lower": F.call_function("div", n + 1, F.lit(2)), "_upper": F.call_function("div", n, F.lit(2)) + 1}
    ranks |= {name: F.call_function("div", n * percent + 99, F.lit(100)) for name, percent in percents.items()}
    means = materialize(exact_means(counts, keys, value, "_count"), "exact-means")
    wanted = means.select(*keys, F.inline(F.array(*[F.struct(F.lit(name).alias("_name"), rank.alias("_rank")) for name, rank in ranks.items()])))

    by_range = Window.partitionBy(*keys).orderBy("_range")
    totals = counts.groupBy(*keys, "_range").agg(F.sum("_count").alias("_total"))
    totals = totals.withColumn("_before", F.sum("_total").over(by_range) - F.col("_total"))
    holds_rank = (F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_total"))
    targets = totals.join(wanted, keys).where(holds_rank).select(*keys, "_range", "_name", "_rank", "_before")

    read = counts.join(targets.select(*keys, "_range").distinct(), [*keys, "_range"], "left_semi")
    up_to = F.sum("_count").over(Window.partitionBy(*keys, "_range").orderBy(value))
    read = read.withColumn("_up_to", up_to).join(targets, [*keys, "_range"])
    place = F.col("_rank") - F.col("_before")
    found = read.where((F.col("_up_to") - F.col("_count") < place) & (place <= F.col("_up_to")))
    picked = found.groupBy(*keys).agg(*[F.max(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in ranks])
    return means.join(picked, keys).select(
        *keys, "n_values", "mean", middle(F.col("_lower"), F.col("_upper")).alias("median"), *percents
    )
