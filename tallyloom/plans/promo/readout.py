"""Promotion experiment analysis: overall treatment effect, segment uplift and covariate balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.operators import experiments, profiling
from tallyloom.operators.partitioning import union_all
from tallyloom.plans.promo.customers import FEATURES, SEGMENTS, read_campaign
from tallyloom.session import map_concurrently

_CONTINUOUS = ["recency", "history"]


def promo_experiment_readout(
    spark: SparkSession, data_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Return one row with per-arm conversion rates, confidence intervals and significance tests of the difference."""
    counts = experiments.arm_counts(read_campaign(spark, data_dir))
    test_results = experiments.proportion_ztest(
        experiments.chi_square_test(experiments.conversion_intervals(counts, alpha))
    )
    arm_columns = [
        f"{name}{arm}" for arm in (1, 0) for name in ("n", "s", "p", "low", "high")
    ]
    return test_results.select(
        *arm_columns,
        "diff",
        "diff_low",
        "diff_high",
        "z",
        "p_value",
        "chi2",
        "cramers_v",
    )


def promo_conversion_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, conversion count and conversion rate for each arm."""
    return experiments.conversion_by_arm(read_campaign(spark, data_dir))


def promo_segment_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion uplift for each customer segment."""
    return experiments.segment_uplift(read_campaign(spark, data_dir), SEGMENTS)


def promo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each experiment column: missing and distinct counts, mean, dispersion and exact quartiles."""
    return profiling.describe_numeric(
        read_campaign(spark, data_dir), [*FEATURES, *experiments.STRATA]
    )


def promo_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by attribute value and arm. With valid randomisation, only the target should differ."""
    group_columns = ["attribute", "attribute_value"]
    unpivoted = read_campaign(spark, data_dir).unpivot(
        "treatment", [*SEGMENTS, "target"], *group_columns
    )
    return profiling.crosstab(
        unpivoted, group_columns, "treatment", {"control": 0, "treated": 1}
    )


def promo_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer features by their correlation with conversion."""
    return profiling.target_correlations(
        read_campaign(spark, data_dir), FEATURES, "target"
    )


def promo_density_by_arm(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Build histograms of recency and past spend per arm, using the same bin edges for both arms."""
    assigned_customers = _read_assigned_customers(spark, data_dir)

    def compute_density(feature: str) -> DataFrame:
        histogram_df = profiling.histogram(
            assigned_customers, feature, bins, ["treatment"]
        ).withColumnRenamed("count", "customers")
        return histogram_df.select(lit(feature).alias("feature"), "*").drop("bin_high")

    return union_all(map_concurrently(spark, compute_density, _CONTINUOUS))


def promo_boxes_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for recency and past spend in each arm."""
    unpivoted = _read_assigned_customers(spark, data_dir).unpivot(
        "treatment", _CONTINUOUS, "feature", "value"
    )
    return profiling.box_stats(
        unpivoted, "value", ["feature", "treatment"]
    ).withColumnRenamed("count", "customers")


def _read_assigned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_campaign(spark, data_dir).filter(col("treatment").isin(0, 1))
