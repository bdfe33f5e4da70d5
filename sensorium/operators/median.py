"""Exact medians that stay exact, and bounded per task, on very large skewed groups.

A median needs every value of its group, so the work is arranged in two stages:

1. **Value counts.** Rows are counted per (group, value). The shuffle is
   hashed on the pair, so a hot group is spread over all tasks, and partial
   aggregation collapses repeated values before anything moves.
2. **Selection.** For a group with at most ``max_distinct`` distinct values the
   median comes from ``percentile(value, 0.5, count)``, whose buffer holds one
   entry per distinct value. Groups with more distinct values (unquantized
   measures on a hot key) take the *ranked* path: their value counts are range-
   partitioned on (group, value), each partition reports its per-group totals,
   running totals over partitions locate the chunk holding the middle rank(s),
   and only those chunks are scanned in value order. Every task then handles
   at most one range partition, however large the group.

The value counts are written once as a table under the checkpoint root, which
cuts lineage; counting them per group then tells exactly which groups are
large. That list is small by construction (a large group has over
``max_distinct`` rows in the table) and checked, and it is broadcast to split
the rows. The median of an even count is the mean of the two middle values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.session import cut_lineage, materialize

# Distinct values per group above which a group takes the ranked path.
MAX_DISTINCT_PER_GROUP = 1_000_000
# Most large groups whose keys are collected and broadcast for routing; beyond
# it every group takes the ranked path.
MAX_LARGE_GROUPS = 100_000


def _percentile_median(value: Column, count: Column) -> Column:
    return F.call_function("percentile", value, F.lit(0.5), count)


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", broadcast_right: bool = False
) -> DataFrame:
    """Equi-join on ``keys`` in which NULL keys match each other, as grouping treats them.

    Spark still plans a hash join (null-safe equality becomes a key plus a
    null flag). The key columns appear once, from ``left``.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_right_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_right_{k}" for k in keys])


def large_groups(
    counts: DataFrame,
    keys: list[str],
    max_distinct: int = MAX_DISTINCT_PER_GROUP,
    max_groups: int = MAX_LARGE_GROUPS,
) -> DataFrame | None:
    """Keys of groups with more than ``max_distinct`` rows in the value-count table.

    Returns a small DataFrame of keys, None when no group qualifies, or
    ``ALL_LARGE`` when more than ``max_groups`` groups qualify.
    """
    found = (
        counts.groupBy(*keys)
        .count()
        .where(F.col("count") > max_distinct)
        .select(*keys)
        .limit(max_groups + 1)
        .collect()
    )
    if not found:
        return None
    if len(found) > max_groups:
        return ALL_LARGE
    schema = counts.select(*keys).schema
    return counts.sparkSession.createDataFrame([tuple(r) for r in found], schema)


# Marker returned by :func:`large_groups` when too many groups are large to list.
ALL_LARGE = "all"


def ranked_medians(
    counts: DataFrame, keys: list[str], value: str, count: str, few_groups: bool = False
) -> DataFrame:
    """Exact medians from (keys, value, count) rows, one range partition per task.

    ``counts`` must hold each (keys, value) at most once with non-null values.
    ``few_groups`` says the groups are the checked, bounded list of large
    groups, so the table of target chunks (two per group at most) is broadcast.
    Returns keys and ``_median``.
    """
    spark = counts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, *[F.col(k) for k in keys], F.col(value)).withColumn(
        "_pid", F.spark_partition_id()
    )
    # Both uses below must see the same partition ids: materialise once.
    ranged = cut_lineage(ranged)
    chunks = ranged.groupBy("_pid", *keys).agg(F.sum(count).alias("_tot"))
    in_order = Window.partitionBy(*keys).orderBy("_pid")
    chunks = chunks.withColumn("_before", F.sum("_tot").over(in_order) - F.col("_tot")).withColumn(
        "_n", F.sum("_tot").over(Window.partitionBy(*keys))
    )
    # Middle ranks (1-based): one for an odd count, two for an even count.
    ranks = F.array_distinct(
        F.array(
            F.floor((F.col("_n") + 1) / 2).cast("long"),
            (F.floor(F.col("_n") / 2) + 1).cast("long"),
        )
    )
    targets = (
        chunks.select("*", F.explode(ranks).alias("_k"))
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_tot")))
        .select("_pid", *keys, "_k", "_before")
    )
    pid_keys = ["_pid", *keys]
    hit = join_on_keys(ranged, targets.select(*pid_keys).distinct(), pid_keys, "left_semi", few_groups)
    within = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hit = hit.withColumn("_cum", F.sum(count).over(within))
    picked = join_on_keys(hit, targets, pid_keys, "inner", few_groups).where(
        (F.col("_before") + F.col("_cum") - F.col(count) < F.col("_k"))
        & (F.col("_k") <= F.col("_before") + F.col("_cum"))
    )
    return picked.groupBy(*keys).agg(
        ((F.min(value) + F.max(value)) / 2).alias("_median")
    )


def _split(df: DataFrame, keys: list[str], large):
    """(rows of small groups, rows of large groups); None halves are empty."""
    if large is None:
        return df, None
    if large is ALL_LARGE:
        return None, df
    return (
        join_on_keys(df, large, keys, "left_anti", broadcast_right=True),
        join_on_keys(df, large, keys, "left_semi", broadcast_right=True),
    )


def exact_medians(
    df: DataFrame,
    keys: list[str],
    cols: list[str],
    strategy: str = "auto",
    max_distinct: int = MAX_DISTINCT_PER_GROUP,
) -> DataFrame:
    """Per group of ``keys``: n_readings and ``median_<col>`` for each of ``cols``.

    Every input row is one reading; NULL values are left out of a median, which
    is NULL when the group has none. ``strategy`` is ``auto`` (route large
    groups to the ranked path), ``grouped`` or ``ranked``.
    """
    measures = F.array(
        *[F.struct(F.lit(c).alias("_m"), F.col(c).cast("double").alias("_v")) for c in cols]
    )
    stacked = df.select(*keys, F.inline(measures))
    mkeys = [*keys, "_m"]
    counts = stacked.groupBy(*mkeys, "_v").agg(F.count("*").alias("_c"))

    def grouped(vc: DataFrame) -> DataFrame:
        return vc.groupBy(*mkeys).agg(
            F.sum("_c").alias("_rows"), _percentile_median(F.col("_v"), F.col("_c")).alias("_median")
        )

    def ranked(vc: DataFrame, few: bool = False) -> DataFrame:
        rows = vc.groupBy(*mkeys).agg(F.sum("_c").alias("_rows"))
        med = ranked_medians(vc.where(F.col("_v").isNotNull()), mkeys, "_v", "_c", few)
        return join_on_keys(rows, med, mkeys, "left")

    if strategy == "grouped":
        per_measure = grouped(counts)
    elif strategy == "ranked":
        per_measure = ranked(counts)
    else:
        counts = materialize(counts, "median-value-counts")
        large = large_groups(counts, mkeys, max_distinct)
        small_vc, large_vc = _split(counts, mkeys, large)
        parts = []
        if small_vc is not None:
            parts.append(grouped(small_vc))
        if large_vc is not None:
            parts.append(ranked(large_vc, large is not ALL_LARGE))
        per_measure = reduce(DataFrame.unionByName, parts)

    return per_measure.groupBy(*keys).agg(
        F.max(F.when(F.col("_m") == cols[0], F.col("_rows"))).alias("n_readings"),
        *[F.max(F.when(F.col("_m") == c, F.col("_median"))).alias(f"median_{c}") for c in cols],
    )


def middle(ascending: Column) -> Column:
    """The median of an ascending list without NULLs: its middle value or the mean of the middle two; NULL if empty."""
    n = F.size(ascending)
    lower, upper = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return (F.get(ascending, lower) + F.get(ascending, upper)) / 2


def medians_of_small_groups(stored: DataFrame, keys: list[str], cols: list[str], max_rows: int = MAX_DISTINCT_PER_GROUP) -> DataFrame:
    """As :func:`exact_medians`, but faster where most of very many groups are small.

    Counting values first saves nothing when a group holds few of them. Each group's
    rows are brought together instead; only groups of over ``max_rows`` rows take
    the way of :func:`exact_medians`. ``stored`` is a stored table, as it is read twice.
    """
    small, big = _split(stored, keys, large_groups(stored, keys, max_rows))
    parts = []
    if small is not None:
        lists = [F.sort_array(F.collect_list(F.col(c).cast("double"))).alias(f"_{c}") for c in cols]
        grouped = small.select(*keys, *cols).repartition(*keys).groupBy(*keys).agg(F.count("*").alias("n_readings"), *lists)
        parts.append(grouped.select(*keys, "n_readings", *[middle(F.col(f"_{c}")).alias(f"median_{c}") for c in cols]))
    if big is not None:
        parts.append(exact_medians(big, keys, cols))
    return reduce(DataFrame.unionByName, parts)


def mean_and_median(
    df: DataFrame,
    keys: list[str],
    mean_col: str = "temperature",
    median_col: str = "humidity",
    strategy: str = "auto",
    max_distinct: int = MAX_DISTINCT_PER_GROUP,
) -> DataFrame:
    """Per group: n_readings, n_<mean_col>, n_<median_col>, mean_<mean_col>, median_<median_col>.

    The mean weighs every reading the same; both measures skip NULLs and are
    NULL for a group without values. One pass counts rows per (group, median
    value) carrying partial sums of the mean column, so the mean needs no
    second scan.
    """
    v = median_col
    counts = df.groupBy(*keys, v).agg(
        F.count("*").alias("_rows"),
        F.sum(mean_col).alias("_sum"),
        F.count(mean_col).alias("_nmean"),
    )

    def finish(agg_median: DataFrame | None, vc: DataFrame) -> DataFrame:
        sums = vc.groupBy(*keys).agg(
            F.sum("_rows").alias("n_readings"),
            F.sum("_nmean").alias(f"n_{mean_col}"),
            F.sum(F.when(F.col(v).isNotNull(), F.col("_rows"))).alias(f"n_{v}"),
            F.try_divide(F.sum("_sum"), F.sum("_nmean")).alias(f"mean_{mean_col}"),
            *([] if agg_median is not None else [
                _percentile_median(F.col(v), F.col("_rows")).alias(f"median_{v}")
            ]),
        )
        if agg_median is None:
            return sums
        return join_on_keys(sums, agg_median.withColumnRenamed("_median", f"median_{v}"), keys, "left")

    def ranked(vc: DataFrame, few: bool = False) -> DataFrame:
        med = ranked_medians(
            vc.where(F.col(v).isNotNull()).select(*keys, v, "_rows"), keys, v, "_rows", few
        )
        return finish(med, vc)

    if strategy == "grouped":
        out = finish(None, counts)
    elif strategy == "ranked":
        out = ranked(counts)
    else:
        counts = materialize(counts, "median-value-counts")
        large = large_groups(counts, keys, max_distinct)
        small_vc, large_vc = _split(counts, keys, large)
        parts = []
        if small_vc is not None:
            parts.append(finish(None, small_vc))
        if large_vc is not None:
            parts.append(ranked(large_vc, large is not ALL_LARGE))
        out = reduce(DataFrame.unionByName, parts)
    n_v = f"n_{v}"
    return out.withColumn(n_v, F.coalesce(F.col(n_v), F.lit(0).cast("long")))
