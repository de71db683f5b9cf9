"""Reference DuckDB SQL over the raw tables, used by tests to verify the listings jobs."""

from tallyloom.plans import sql_templates as templates
from tallyloom.plans.listings.layout import ATTRIBUTES, CATEGORICAL, FEATURES, NUMERIC

_NUMBER_TEMPLATE = templates.number("{0}") + " AS {0}"


def _format_columns(template: str, columns: list[str], separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in columns)


def _build_listings_query(table: str, extra_columns: str = "") -> str:
    flag_template = "CASE lower(CAST({0} AS VARCHAR)) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS {0}"
    return f"""
SELECT CAST(b.id AS VARCHAR) AS building_id, f.id AS flat_id, build_year, building_type_int,
    {_format_columns(_NUMBER_TEMPLATE, ["latitude", "longitude", "ceiling_height"])}, flats_count, floors_total,
    {flag_template.format("has_elevator")}, floor, {_format_columns(_NUMBER_TEMPLATE, ["kitchen_area", "living_area"])}, rooms,
    {_format_columns(flag_template, ["is_apartment", "studio"])}, {_format_columns(_NUMBER_TEMPLATE, ["total_area", "price"])} {extra_columns}
FROM {table} f JOIN buildings b ON f.building_id = b.id
"""


LISTINGS = _build_listings_query("flats")

_EXTRACTS = _build_listings_query("flat_updates", ", extracted_at, update_id")

UPDATED_LISTINGS = f"""
SELECT * EXCLUDE (extracted_at, update_id) FROM ({LISTINGS} UNION ALL BY NAME {_EXTRACTS})
QUALIFY row_number() OVER (PARTITION BY building_id, flat_id ORDER BY extracted_at DESC, update_id DESC) = 1
"""

_OUTLIER_COLUMNS = ["flat_id", *ATTRIBUTES]
_WITHIN_IQR_BOUNDS = "{0} BETWEEN {0}_q[1] - 1.5 * ({0}_q[2] - {0}_q[1]) AND {0}_q[2] + 1.5 * ({0}_q[2] - {0}_q[1])"

CLEAN_LISTINGS = f"""
WITH single AS (SELECT * FROM ({LISTINGS}) QUALIFY count(*) OVER (PARTITION BY {_format_columns("{0}", ATTRIBUTES)}) = 1),
filled AS (SELECT building_id, flat_id, {_format_columns("coalesce({0}, avg({0}) OVER ()) AS {0}", ATTRIBUTES)} FROM single),
quartiles AS (SELECT {_format_columns("quantile_cont(CAST({0} AS DOUBLE), [0.25, 0.75]) AS {0}_q", _OUTLIER_COLUMNS)} FROM filled)
SELECT filled.* FROM filled, quartiles WHERE {_format_columns(_WITHIN_IQR_BOUNDS, _OUTLIER_COLUMNS, " AND ")}
"""

_FLAT_NUMERIC_COLUMNS = [
    "floor",
    "kitchen_area",
    "living_area",
    "rooms",
    "total_area",
    "price",
]

IMPUTED_FLATS = f"""
SELECT id AS flat_id, * EXCLUDE (id, building_id) REPLACE (
    {_format_columns("coalesce({0}, avg({0}) OVER ()) AS {0}", _FLAT_NUMERIC_COLUMNS)},
    {_format_columns("coalesce({0}, avg(CAST({0} AS INT)) OVER () > 0.5) AS {0}", ["is_apartment", "studio"])}
)
FROM (SELECT * REPLACE ({_format_columns(_NUMBER_TEMPLATE, _FLAT_NUMERIC_COLUMNS)}) FROM flats)
"""

ATTRIBUTE_PROFILE = templates.build_profile_query(LISTINGS, ATTRIBUTES)

PRICE_HISTOGRAM = f"""
SELECT bin, bin_low, bin_high, n AS flat_count
FROM ({templates.build_histogram_query("SELECT 0 AS grp, price AS value FROM flats", 50)})
"""

PRICE_BOXPLOT_STATS = templates.build_boxplot_query(
    f"""SELECT dimension, group_value, price AS value
    FROM ({LISTINGS}) UNPIVOT (group_value FOR dimension IN (rooms, building_type_int))""",
    "dimension, group_value",
    "flat_count",
)

ATTRIBUTE_CORRELATIONS = f"""
WITH listings AS ({LISTINGS}), cells AS ({templates.build_unpivot_query("listings", ATTRIBUTES, "flat_id,")}),
pairs AS (
    SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, a.value AS x, b.value AS y
    FROM cells a JOIN cells b USING (flat_id) WHERE a.value IS NOT NULL AND b.value IS NOT NULL
)
SELECT attribute_a, attribute_b, {templates.PAIRWISE_CORRELATION}
FROM {templates.names(ATTRIBUTES, "attribute_a")} CROSS JOIN {templates.names(ATTRIBUTES, "attribute_b")}
LEFT JOIN pairs USING (attribute_a, attribute_b) GROUP BY ALL
"""

PRICE_CORRELATIONS = templates.build_target_correlations_query(
    LISTINGS, FEATURES, "price"
)

DERIVED_FEATURES = f"""
SELECT flat_id, 2025 - CAST(build_year AS BIGINT) AS age, floor / nullif(floors_total, 0) AS floor_rel,
    CASE WHEN floor IN (1, floors_total) THEN 1 ELSE 0 END AS first_last, total_area / nullif(rooms, 0) AS area_per_rm
FROM ({LISTINGS})
"""

_LISTINGS_AND_UPDATES = f"""
SELECT 'flats' AS source, flat_id AS row_id, {_format_columns("{0}", FEATURES)} FROM ({LISTINGS})
UNION SELECT 'flat_updates', update_id, {_format_columns("{0}", FEATURES)} FROM ({_EXTRACTS})
"""

STANDARDIZED_FEATURES = f"""
WITH everything AS ({_LISTINGS_AND_UPDATES}),
medians AS (SELECT {_format_columns("median(CAST({0} AS DOUBLE)) AS {0}_fill", NUMERIC)} FROM everything WHERE source = 'flats'),
filled AS (SELECT source, row_id, {_format_columns("coalesce({0}, {0}_fill) AS {0}", NUMERIC)} FROM everything, medians),
moments AS (
    SELECT {_format_columns("avg({0}) AS {0}_mean, IF(min({0}) < max({0}), stddev_pop({0}), 1) AS {0}_scale", NUMERIC)}
    FROM filled WHERE source = 'flats'
)
SELECT source, row_id, {_format_columns("({0} - {0}_mean) / {0}_scale AS {0}", NUMERIC)} FROM filled, moments
"""

ENCODED_FEATURES = f"""
WITH everything AS ({_LISTINGS_AND_UPDATES}), cells AS ({templates.build_unpivot_query("everything", CATEGORICAL, "source, row_id,")}),
seen AS (
    SELECT attribute, value AS category, count(*) AS n FROM cells
    WHERE source = 'flats' AND value IS NOT NULL GROUP BY ALL
),
places AS (SELECT *, first(category) OVER (PARTITION BY attribute ORDER BY n DESC, category) AS fill FROM seen)
SELECT source, row_id, coalesce(
    list(CAST(coalesce(value, fill) = category AS INT) ORDER BY list_position({CATEGORICAL}, attribute), category)
        FILTER (category IS NOT NULL),
    []
) AS encoded
FROM cells LEFT JOIN places USING (attribute) GROUP BY source, row_id
"""
