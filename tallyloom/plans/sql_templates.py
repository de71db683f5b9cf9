"""DuckDB SQL templates for statistics shared across domains. Each template takes a source query as input."""

from __future__ import annotations

from collections.abc import Sequence


def number(column: str) -> str:
    """Return an expression that casts the column to double and replaces NaN with null."""
    return f"CASE WHEN NOT isnan(CAST({column} AS DOUBLE)) THEN CAST({column} AS DOUBLE) END"


def build_unpivot_query(
    table: str, columns: Sequence[str], select_prefix: str = ""
) -> str:
    """Unpivot ``columns`` to ``(attribute, value)`` rows with NaN as null, prepending the ``select_prefix`` columns."""
    return " UNION ALL ".join(
        f"SELECT {select_prefix} '{name}' AS attribute, {number(name)} AS value FROM {table}"
        for name in columns
    )


def names(columns: Sequence[str], alias: str) -> str:
    return f"(SELECT unnest({list(columns)}) AS {alias})"


def build_profile_query(source_query: str, columns: Sequence[str]) -> str:
    return f"""
WITH source AS ({source_query}), cells AS ({build_unpivot_query("source", columns, "true AS present,")})
SELECT attribute, count(present) AS row_count, count(present) - count(value) AS null_count,
    null_count / nullif(row_count, 0) AS null_share, count(DISTINCT value) AS distinct_count, avg(value) AS mean,
    stddev_samp(value) AS stddev, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM {names(columns, "attribute")} LEFT JOIN cells USING (attribute) GROUP BY attribute
"""


def build_histogram_query(
    source_query: str, bins: int, upper_bound: str = "max(value)"
) -> str:
    """Bin ``(grp, value)`` rows into ``(grp, bin, bin_low, bin_high, n, density)``, clipping at ``upper_bound``."""
    return f"""
WITH source AS (SELECT grp, CAST(value AS DOUBLE) AS value FROM ({source_query}) WHERE isfinite(value)),
span AS (SELECT min(value) AS bottom, {upper_bound} AS cap, IF(bottom = cap, 0.5, 0) AS pad FROM source),
edges AS (SELECT cap, bottom - pad AS lo, cap + pad AS hi FROM span),
counts AS (
    SELECT grp, least(floor({bins} * (least(value, cap) - lo) / (hi - lo)), {bins - 1}) AS place, count(*) AS found
    FROM source, edges GROUP BY ALL
)
SELECT g.grp, CAST(b AS INT) AS bin, lo + b * (hi - lo) / {bins} AS bin_low,
    lo + (b + 1) * (hi - lo) / {bins} AS bin_high, coalesce(found, 0) AS n,
    coalesce(found, 0) / g.total / ((hi - lo) / {bins}) AS density
FROM (SELECT grp, count(*) AS total FROM source GROUP BY grp) g CROSS JOIN edges CROSS JOIN range({bins}) r(b)
LEFT JOIN counts ON counts.grp = g.grp AND place = b
"""


def build_boxplot_query(source_query: str, group_by: str, count_alias: str) -> str:
    """Compute box plot statistics of ``value`` per group, with the row count aliased as ``count_alias``."""
    return f"""
WITH source AS (SELECT * FROM ({source_query}) WHERE isfinite(value)),
quartiles AS (
    SELECT {group_by}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM source GROUP BY ALL
),
marked AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM source JOIN quartiles USING ({group_by})
)
SELECT {group_by}, count(*) AS {count_alias}, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM marked GROUP BY ALL
"""


PAIRWISE_CORRELATION = """
count(x) AS pair_count, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
"""


def build_target_correlations_query(
    source_query: str, features: Sequence[str], target: str
) -> str:
    return f"""
WITH source AS ({source_query}),
pairs AS (
    SELECT attribute AS feature, value AS x, y FROM ({build_unpivot_query("source", features, f"{target} AS y,")})
    WHERE value IS NOT NULL AND y IS NOT NULL
),
measured AS (
    SELECT feature, {PAIRWISE_CORRELATION}
    FROM {names(features, "feature")} LEFT JOIN pairs USING (feature) GROUP BY feature
)
SELECT *, CAST(row_number() OVER (ORDER BY round(correlation, 9) DESC, feature) AS INT) AS signed_rank,
    CAST(row_number() OVER (ORDER BY abs(round(correlation, 9)) DESC, feature) AS INT) AS absolute_rank
FROM measured
"""
