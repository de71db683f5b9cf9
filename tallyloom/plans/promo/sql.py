"""Reference DuckDB SQL over the raw tables, used by tests to verify the promotion jobs."""

from tallyloom.plans import sql_templates as templates
from tallyloom.plans.promo.customers import FEATURES, SEGMENTS

_OBSERVED = "SELECT * FROM campaign WHERE treatment IN (0, 1) AND target IN (0, 1)"
_ARM_COUNTS = """
count(*) FILTER (treatment = 1) AS n1, count(*) FILTER (treatment = 1 AND target = 1) AS s1,
count(*) FILTER (treatment = 0) AS n0, count(*) FILTER (treatment = 0 AND target = 1) AS s0
"""
_TREATED_RATE = "avg(target) FILTER (treatment = 1)"
_CONTROL_RATE = "avg(target) FILTER (treatment = 0)"


def _build_arm_stats_sql(arm: int) -> str:
    z = "1.959963984540054::DOUBLE"
    n = f"nullif(n{arm}, 0)"
    p = f"p{arm}"
    centre = f"{p} + {z} ** 2 / (2 * {n})"
    scale = f"(1 + {z} ** 2 / {n})"
    margin = f"{z} * sqrt({p} * (1 - {p}) / {n} + {z} ** 2 / (4 * {n} ** 2))"
    return f"""n{arm}, s{arm}, {p},
    ({centre} - {margin}) / {scale} AS low{arm}, ({centre} + {margin}) / {scale} AS high{arm}"""


def _build_curves_query(scored_query: str) -> str:
    """Build SQL for each ``model``'s uplift and Qini curves from scored customers, excluding the origin."""
    cumulative_sums = ", ".join(
        f"CAST(sum({name}) OVER so_far AS BIGINT) AS {name}"
        for name in ("n1", "s1", "n0", "s0")
    )
    return f"""
SELECT model, n1 + n0 AS targeted, score AS threshold, n1, s1, n0, s0,
    (coalesce(s1 / nullif(n1, 0), 0) - coalesce(s0 / nullif(n0, 0), 0)) * (n1 + n0) AS uplift,
    s1 - s0 * coalesce(n1 / nullif(n0, 0), 0) AS qini
FROM (
    SELECT model, score, {cumulative_sums} FROM (SELECT model, score, {_ARM_COUNTS} FROM ({scored_query}) GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY model ORDER BY score DESC)
)
"""


def _build_density_query(feature: str) -> str:
    values_query = f"SELECT treatment AS grp, {feature} AS value FROM campaign WHERE treatment IN (0, 1)"
    return f"""
SELECT '{feature}' AS feature, grp AS treatment, bin, bin_low, n AS customers, density
FROM ({templates.build_histogram_query(values_query, 50)})
"""


# Compute the p-value by integrating the normal tail with Simpson's rule over ten standard deviations from |z|.
EXPERIMENT_READOUT = f"""
WITH rates AS (
    SELECT *, s1 / nullif(n1, 0) AS p1, s0 / nullif(n0, 0) AS p0, (s1 + s0) / nullif(n1 + n0, 0) AS p,
        1.96 * sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0) AS margin,
        (p1 - p0) / nullif(sqrt(p * (1 - p) * (1 / nullif(n1, 0) + 1 / nullif(n0, 0))), 0) AS z
    FROM (SELECT {_ARM_COUNTS} FROM ({_OBSERVED}))
),
tail AS (
    SELECT sum(IF(i = 0, 1, 2 + 2 * (i % 2)) * exp(-((abs(z) + i / 10000) ** 2) / 2)) * sqrt(2 / pi()) / 30000 AS area
    FROM rates, range(100000) steps(i)
)
SELECT {_build_arm_stats_sql(1)}, {_build_arm_stats_sql(0)}, p1 - p0 AS diff, diff - margin AS diff_low, diff + margin AS diff_high,
    z, IF(area < 1e-300, 0, area) AS p_value, z * z AS chi2, sqrt(z * z / (n1 + n0)) AS cramers_v
FROM rates, tail
"""

CONVERSION_BY_ARM = f"""
SELECT treatment, count(*) AS customers, count(*) FILTER (target = 1) AS conversions, avg(target) AS rate
FROM ({_OBSERVED}) GROUP BY treatment
"""

SEGMENT_UPLIFT = f"""
SELECT segment, segment_value, {_CONTROL_RATE} AS control_rate, {_TREATED_RATE} AS treated_rate,
    100 * (treated_rate - control_rate) AS uplift_pp
FROM ({_OBSERVED}) UNPIVOT (segment_value FOR segment IN ({", ".join(SEGMENTS)})) GROUP BY segment, segment_value
"""

ARM_BALANCE = f"""
SELECT attribute, attribute_value, count(*) FILTER (treatment = 0) AS control,
    count(*) FILTER (treatment = 1) AS treated, count(*) AS total
FROM campaign UNPIVOT INCLUDE NULLS (attribute_value FOR attribute IN ({", ".join(SEGMENTS)}, target)) GROUP BY ALL
"""

COLUMN_PROFILE = templates.build_profile_query(
    "FROM campaign", [*FEATURES, "treatment", "target"]
)

CONVERSION_CORRELATIONS = templates.build_target_correlations_query(
    "FROM campaign", FEATURES, "target"
)

DENSITY_BY_ARM = (
    f"{_build_density_query('recency')} UNION ALL {_build_density_query('history')}"
)

BOXPLOT_STATS_BY_ARM = templates.build_boxplot_query(
    f"""SELECT attribute AS feature, treatment, value
    FROM ({templates.build_unpivot_query("campaign", ["recency", "history"], "treatment,")}) WHERE treatment IN (0, 1)""",
    "feature, treatment",
    "customers",
)

_SCORED_BY_SPEND = f"SELECT 'spend' AS model, history AS score, * FROM ({_OBSERVED}) WHERE isfinite(history)"

SPEND_CURVES = f"SELECT * EXCLUDE (model) FROM ({_build_curves_query(_SCORED_BY_SPEND)}) UNION ALL SELECT 0, NULL, 0, 0, 0, 0, 0, 0"

SPEND_DECILES = f"""
SELECT CAST(part AS INT) AS decile, count(*) FILTER (treatment = 1) AS treated,
    count(*) FILTER (treatment = 0) AS control, {_TREATED_RATE} AS treated_rate, {_CONTROL_RATE} AS control_rate,
    treated_rate - control_rate AS uplift
FROM (SELECT *, ntile(10) OVER (ORDER BY score DESC, user_id) AS part FROM ({_SCORED_BY_SPEND})) GROUP BY part
"""

TOP_SPENDERS = """
SELECT user_id, history AS score, row_number() OVER (ORDER BY history DESC, user_id) AS rank
FROM campaign WHERE isfinite(history) QUALIFY rank <= 3 * count(*) OVER () // 10
"""

RULE_COMPARISON = f"""
WITH customers AS (
    SELECT user_id, treatment, target, history AS spend, -CAST(recency AS DOUBLE) AS recent,
        CAST(target * (2 * treatment - 1) AS DOUBLE) AS best_qini,
        count(*) FILTER (target > treatment) OVER () > count(*) FILTER (target < treatment) OVER () AS by_target,
        CAST(IF(target = treatment, 2, 0) + IF(by_target, target, treatment) AS DOUBLE) AS best_uplift
    FROM ({_OBSERVED}) WHERE isfinite(history) AND recency IS NOT NULL
),
scored AS (FROM customers UNPIVOT (score FOR model IN (spend, recent, best_qini, best_uplift))),
steps AS (
    SELECT *, targeted - lag(targeted, 1, 0) OVER path AS width, (uplift + lag(uplift, 1, 0) OVER path) / 2 AS u,
        (qini + lag(qini, 1, 0) OVER path) / 2 AS q
    FROM ({_build_curves_query("FROM scored")}) WINDOW path AS (PARTITION BY model ORDER BY targeted)
),
gains AS (
    SELECT model, sum(width * u) - max(targeted) * arg_max(uplift, targeted) / 2 AS uplift_gain,
        sum(width * q) - max(targeted) * arg_max(qini, targeted) / 2 AS qini_gain
    FROM steps GROUP BY model
),
best AS (
    SELECT model, n, {_TREATED_RATE} - {_CONTROL_RATE} AS uplift_at_30
    FROM (
        SELECT *, count(*) OVER (PARTITION BY model) AS n FROM scored
        QUALIFY row_number() OVER (PARTITION BY model ORDER BY score DESC, user_id) <= 3 * n // 10
    )
    GROUP BY model, n
)
SELECT model, uplift_gain / (SELECT nullif(uplift_gain, 0) FROM gains WHERE model = 'best_uplift') AS uplift_auc,
    qini_gain / (SELECT nullif(qini_gain, 0) FROM gains WHERE model = 'best_qini') AS qini_auc, uplift_at_30,
    uplift_at_30 * n * 0.3 AS extra_conversions,
    CAST(row_number() OVER (ORDER BY uplift_at_30 DESC, model) AS INT) AS rank
FROM (VALUES ('spend'), ('recent')) models(model) LEFT JOIN gains USING (model) LEFT JOIN best USING (model)
"""
