"""Reference DuckDB SQL over the raw tables, used by tests to verify the request validation job."""

from tallyloom.plans.listings.layout import FEATURES

# DuckDB's JSON parser accepts trailing commas, NaN and infinities, so reject them outside string literals.
REQUEST_VALIDATION_RESULTS = rf"""
WITH requests AS (
    SELECT DISTINCT request_id, CASE
        WHEN json_valid(body) AND regexp_matches(body, '^\s*[{{]')
            AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}}\]]|nan|inf')
        THEN body ELSE '{{}}' END AS object
    FROM price_requests
),
members AS (
    SELECT request_id, key, type, value FROM requests, json_each(object)
    QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY id DESC) = 1
),
users AS (
    SELECT request_id, value ->> '$' AS user_id FROM members
    WHERE key = 'user_id' AND (type = 'VARCHAR' OR regexp_full_match(CAST(value AS VARCHAR), '-?[0-9]+'))
),
given AS (SELECT request_id, json_keys(value) AS names FROM members WHERE key = 'model_params' AND type = 'OBJECT'),
findings AS (
    SELECT request_id, user_id,
        [x FOR x IN {sorted(FEATURES)} IF NOT list_contains(coalesce(names, []), x)] AS missing_features,
        list_sort(list_distinct([x FOR x IN coalesce(names, []) IF x NOT IN {FEATURES}])) AS extra_features
    FROM requests LEFT JOIN users USING (request_id) LEFT JOIN given USING (request_id)
)
SELECT request_id, user_id, user_id IS NOT NULL AND len(missing_features) + len(extra_features) = 0 AS is_valid,
    missing_features, extra_features
FROM findings
"""
