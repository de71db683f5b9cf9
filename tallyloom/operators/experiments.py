"""Metrics and significance tests for an A/B experiment with binary ``treatment`` and ``target`` columns.

``n``, ``s`` and ``p`` are an arm's sample size, conversions and conversion rate; suffix 1 is treated and 0 is control.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt

from tallyloom.functions.numeric import ratio
from tallyloom.functions.statistics import two_sided_p_value, wilson_interval

ARM_COUNT_COLUMNS = ("n1", "s1", "n0", "s0")
STRATA = ("treatment", "target")


def filter_valid_observations(df: DataFrame) -> DataFrame:
    """Keep rows where ``treatment`` and ``target`` are each 0 or 1."""
    return df.filter(col("treatment").isin(0, 1) & col("target").isin(0, 1))


def arm_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n1``, ``s1``, ``n0`` and ``s0`` per group after applying :func:`filter_valid_observations`."""
    treated = col("treatment") == 1
    converted = col("target") == 1
    conditions = (treated, treated & converted, ~treated, ~treated & converted)
    counts = [
        count_if(cond).alias(name)
        for name, cond in zip(ARM_COUNT_COLUMNS, conditions, strict=True)
    ]
    return filter_valid_observations(df).groupBy(*by).agg(*counts)


def rate(arm: int) -> Column:
    """Return an arm's conversion rate from :func:`arm_counts`, or null if the arm is empty."""
    return ratio(f"s{arm}", f"n{arm}")


def conversion_by_arm(df: DataFrame) -> DataFrame:
    """Return the customer count, conversion count and conversion rate for each arm."""
    return (
        filter_valid_observations(df)
        .groupBy("treatment")
        .agg(
            count("*").alias("customers"),
            F.sum("target").alias("conversions"),
            avg("target").alias("rate"),
        )
    )


def segment_uplift(df: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Compute both conversion rates and the uplift in percentage points per non-null value of each segment column."""
    unpivoted = df.unpivot(
        list(STRATA), list(segments), "segment", "segment_value"
    ).dropna(subset=["segment_value"])
    return arm_counts(unpivoted, ["segment", "segment_value"]).select(
        "segment",
        "segment_value",
        rate(0).alias("control_rate"),
        rate(1).alias("treated_rate"),
        (100 * (rate(1) - rate(0))).alias("uplift_pp"),
    )


def conversion_intervals(counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add each arm's rate with its Wilson interval, and their ``diff`` with an unpooled normal interval.

    The ``diff`` interval uses the customary two-decimal critical value, 1.96 at the default ``alpha``.
    """
    z = NormalDist().inv_cdf(1 - alpha / 2)
    columns = {}
    for arm in (1, 0):
        low, high = wilson_interval(col(f"s{arm}"), col(f"n{arm}"), z)
        columns |= {f"p{arm}": rate(arm), f"low{arm}": low, f"high{arm}": high}
    diff = rate(1) - rate(0)
    margin = round(z, 2) * sqrt(
        sum(ratio(rate(arm) * (1 - rate(arm)), f"n{arm}") for arm in (1, 0))
    )
    return counts.withColumns(
        columns | {"diff": diff, "diff_low": diff - margin, "diff_high": diff + margin}
    )


def proportion_ztest(counts: DataFrame) -> DataFrame:
    """Add the ``z`` statistic and two-sided ``p_value`` of a pooled two-proportion z-test."""
    return counts.withColumn("z", _pooled_z()).withColumn(
        "p_value", two_sided_p_value(col("z"))
    )


def chi_square_test(counts: DataFrame) -> DataFrame:
    """Add Pearson's uncorrected ``chi2`` with one degree of freedom, its ``p_value`` and ``cramers_v``."""
    with_chi2 = counts.withColumn("chi2", F.pow(_pooled_z(), 2))
    cramers_v = sqrt(ratio("chi2", col("n1") + col("n0")))
    return with_chi2.withColumns(
        {"p_value": two_sided_p_value(sqrt("chi2")), "cramers_v": cramers_v}
    )


def _pooled_z() -> Column:
    pooled_rate = ratio(col("s1") + col("s0"), col("n1") + col("n0"))
    variance = (
        pooled_rate * (1 - pooled_rate) * (ratio(lit(1), "n1") + ratio(lit(1), "n0"))
    )
    return ratio(rate(1) - rate(0), sqrt(variance))
