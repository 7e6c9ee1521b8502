"""Exact and approximate summaries that scale past what one task can hold.

* ``exact_percentiles``: nearest-rank percentiles per group without sorting a
  whole group in one task. An approximate quantile summary brackets each
  target rank; only the few rows inside the bracket are ranked exactly.
* ``approx_percentiles``: Greenwald-Khanna summaries (``percentile_approx``)
  with a rank error of at most ``1 / accuracy`` of the group.
* ``approx_distinct``: HyperLogLog++ estimates, made exact for groups whose
  estimate is small when the caller knows the number of groups is bounded.
* ``heavy_hitters``: the keys with at least a share of all rows, counted exactly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelink.session import materialize

# -------------------------------------------------------------- percentiles


def _pct_name(p: float) -> str:
    return "p" + f"{p * 100:g}".replace(".", "_")


def _nearest_rank(p: float, n):
    """ceil(p * n) in exact integer arithmetic (0.9 * 10 must give 9, not 10)."""
    f = Fraction(str(p))
    return F.floor((n * F.lit(f.numerator) + F.lit(f.denominator - 1)) / F.lit(f.denominator)).cast("long")


def approx_percentiles(df: DataFrame, group: str, value: str, ps=(0.5, 0.9, 0.99),
                       accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count and maximum, approximate percentiles (values from the data)."""
    qs = F.percentile_approx(value, list(ps), accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("records"), qs.alias("_q"), F.max(value).alias("max_value"))
    return out.select(group, "records", *[F.col("_q")[i].cast("double").alias(_pct_name(p)) for i, p in enumerate(ps)],
                      F.col("max_value").cast("double").alias("max_value"))


def exact_percentiles(df: DataFrame, group: str, value: str, ps=(0.5, 0.9, 0.99),
                      accuracy: int = 10000) -> DataFrame:
    """Per group: row count, nearest-rank percentiles (smallest v with at least p of values <= v), maximum.

    Three passes, none of which puts a whole group in one task: (1) per group
    count, maximum and bracketing approximate quantiles; (2) rows below and
    inside each bracket are counted; (3) only rows inside a bracket are ranked.
    A bracket that misses its target rank (which the summary's error bound
    rules out) is widened to the whole group, so the answer is always exact.
    """
    df = materialize(df.select(group, value))
    eps = 3.0 / accuracy
    probes = []
    for p in ps:
        probes += [max(p - eps, 0.0), min(p + eps, 1.0)]
    stats = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.max(value).alias("_max"),
                                  F.percentile_approx(value, probes, accuracy).alias("_q"))
    targets = stats.select(
        group, "_n", "_max",
        F.explode(F.array(*[F.struct(F.lit(i).alias("_pi"),
                                     _nearest_rank(p, F.col("_n")).alias("_k"),
                                     F.col("_q")[2 * i].alias("_lo"), F.col("_q")[2 * i + 1].alias("_hi"))
                            for i, p in enumerate(ps)])).alias("_t"))
    targets = targets.select(group, "_n", "_max", "_t.*")
    rows = df.select(group, value).join(targets, group)
    counts = rows.groupBy(group, "_pi").agg(
        F.count_if(F.col(value) < F.col("_lo")).alias("_below"),
        F.count_if((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))).alias("_inside"))
    checked = targets.join(counts, [group, "_pi"]).withColumn(
        "_ok", (F.col("_below") < F.col("_k")) & (F.col("_below") + F.col("_inside") >= F.col("_k")))
    bracket = checked.select(group, "_pi", "_k",
                             F.when(F.col("_ok"), F.col("_lo")).alias("_lo"),
                             F.when(F.col("_ok"), F.col("_hi")).alias("_hi"),
                             F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)).alias("_below"))
    inside = (df.select(group, value).join(bracket, group)
              .where(F.col("_lo").isNull() | ((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))))
    ranked = inside.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_pi").orderBy(value)))
    picked = ranked.where(F.col("_below") + F.col("_r") == F.col("_k")).select(group, "_pi", F.col(value).alias("_v"))
    wide = picked.groupBy(group).pivot("_pi", list(range(len(ps)))).agg(F.first("_v"))
    return stats.select(group, F.col("_n").alias("records"), F.col("_max").cast("double").alias("max_value")).join(
        wide, group).select(group, "records", *[F.col(str(i)).cast("double").alias(_pct_name(p)) for i, p in enumerate(ps)],
                            "max_value")


# -------------------------------------------------------------- distinct counts


def approx_distinct(df: DataFrame, group: str, col: str, rsd: float = 0.01,
                    exact_below: int | None = None, bounded_groups: bool = False) -> DataFrame:
    """Per group: exact row count ``shares`` and estimated distinct non-null ``col`` as ``users``.

    With ``exact_below`` and ``bounded_groups`` (the caller knows there are few
    groups), groups estimated below ``exact_below`` are counted exactly; those
    groups hold few distinct values, so their exact count moves little data.
    """
    est = df.groupBy(group).agg(F.count(F.lit(1)).alias("shares"),
                                F.approx_count_distinct(col, rsd).alias("_est"))
    if not (exact_below and bounded_groups):
        return est.select(group, "shares", F.col("_est").alias("users"))
    small = est.where(F.col("_est") < exact_below).select(group)
    exact = (df.join(F.broadcast(small), group, "left_semi").where(F.col(col).isNotNull())
             .groupBy(group, col).agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(group).agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, group, "left")
            .select(group, "shares", F.coalesce(F.col("_exact"), F.col("_est")).alias("users")))


# -------------------------------------------------------------- heavy hitters


def heavy_hitters(df: DataFrame, key: str, threshold: float = 0.01) -> DataFrame:
    """Keys with at least ``threshold`` of all rows, with their exact number of rows as ``shares_estimate``.

    Counting combines on the map side, so a hot key sends one row per task.
    """
    counts = materialize(df.groupBy(F.col(key).cast("string").alias(key)).agg(F.count("*").alias("shares_estimate")))
    total = counts.agg(F.sum("shares_estimate")).first()[0] or 0
    return counts.where(F.col(key).isNotNull() & (F.col("shares_estimate") >= F.ceil(F.lit(threshold) * F.lit(total))))
