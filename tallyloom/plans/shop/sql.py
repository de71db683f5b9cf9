"""DuckDB reference queries over the raw tables, used by tests to validate the shop jobs."""

from tallyloom.plans import sql_templates as templates

TIMESTAMPED_EVENTS = """
SELECT *, try(epoch_ms(timestamp_ms)) AS ts FROM shop_events
WHERE timestamp_ms BETWEEN -9223372036854 AND 9223372036854
"""
VALID_EVENTS = f"{TIMESTAMPED_EVENTS} AND visitorid IS NOT NULL AND itemid IS NOT NULL"
STRENGTH = """
CAST(sum(CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 3 WHEN 'transaction' THEN 5 ELSE 0 END) AS BIGINT)
"""
_FUNNEL_STEP_COUNTS = """
count(*) FILTER (event = 'view') AS views, count(*) FILTER (event = 'addtocart') AS adds,
count(*) FILTER (event = 'transaction') AS purchases
"""

EVENT_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS attribute, count(*) AS row_count, count(*) - count({name}) AS null_count,
    null_count / nullif(row_count, 0) AS null_share, count(DISTINCT {name}) AS distinct_count,
    CAST(min({name}) AS VARCHAR) AS min_value, CAST(max({name}) AS VARCHAR) AS max_value
FROM shop_events
""" for name in ("timestamp_ms", "visitorid", "event", "itemid", "transactionid"))

EVENT_KINDS = "SELECT event, count(*) AS row_count FROM shop_events GROUP BY event"

FUNNEL_TOTALS = f"""
SELECT count(*) AS row_count, count(DISTINCT visitorid) AS visitors, count(DISTINCT itemid) AS item_count, {_FUNNEL_STEP_COUNTS},
    adds / nullif(views, 0) AS add_rate, purchases / greatest(adds, 1) AS purchase_rate
FROM shop_events
"""

DAILY_FUNNEL = f"""
SELECT CAST(ts AS DATE) AS event_date, count(event) AS events, count(DISTINCT visitorid) AS visitors, {_FUNNEL_STEP_COUNTS},
    adds / nullif(views, 0) AS add_rate
FROM ({TIMESTAMPED_EVENTS}) GROUP BY event_date
"""

EXACT_DAILY_REACH = f"""
SELECT coalesce(day, 'all') AS period, count(*) AS row_count, count(DISTINCT visitorid) AS visitors,
    count(DISTINCT itemid) AS item_count
FROM (SELECT *, strftime(ts, '%Y-%m-%d') AS day FROM ({TIMESTAMPED_EVENTS})) GROUP BY ROLLUP (day) ORDER BY period
"""

ITEM_CATEGORIES = r"""
SELECT itemid, try_cast(regexp_extract(value, '^ *([+-]?[0-9]{1,18})(\.0*)? *$', 1) AS BIGINT) AS categoryid
FROM item_properties WHERE property = 'categoryid' AND itemid IS NOT NULL AND timestamp_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY timestamp_ms DESC, value DESC) = 1
"""

_CATEGORY_COUNTS = f"""
SELECT categoryid, {_FUNNEL_STEP_COUNTS}, count(*) AS total FROM shop_events JOIN ({ITEM_CATEGORIES}) USING (itemid)
WHERE event IS NOT NULL AND categoryid IS NOT NULL GROUP BY categoryid
"""

TOP_CATEGORIES = f"""
SELECT * EXCLUDE (total), total - views - adds - purchases AS others, total,
    CAST(row_number() OVER (ORDER BY total DESC, categoryid) AS INT) AS rank
FROM ({_CATEGORY_COUNTS}) QUALIFY rank <= 10
"""

CATEGORY_FUNNEL = f"""
WITH placed AS (
    SELECT * EXCLUDE (total), adds / nullif(views, 0) AS add_rate, purchases / nullif(adds, 0) AS purchase_rate,
        CAST(row_number() OVER (PARTITION BY views >= 5000 ORDER BY add_rate DESC, categoryid) AS INT) AS a,
        CAST(row_number() OVER (PARTITION BY adds >= 500 ORDER BY purchase_rate DESC, categoryid) AS INT) AS p
    FROM ({_CATEGORY_COUNTS})
)
SELECT * EXCLUDE (a, p), CASE WHEN views >= 5000 AND a <= 10 THEN a END AS add_rank,
    CASE WHEN adds >= 500 AND p <= 10 THEN p END AS purchase_rank
FROM placed
"""

MOST_VIEWED = """
SELECT itemid, count(*) AS views, CAST(row_number() OVER (ORDER BY count(*) DESC, itemid) AS INT) AS rank
FROM shop_events WHERE event = 'view' AND itemid IS NOT NULL GROUP BY itemid QUALIFY rank <= 10
"""


def _build_activity_query(table: str, key: str) -> str:
    return f"SELECT 0 AS grp, count(*) AS value FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}"


_SHOP_ACTIVITY = {
    "visitor": _build_activity_query("shop_events", "visitorid"),
    "item": _build_activity_query("shop_events", "itemid"),
}

ACTIVITY_HISTOGRAM = " UNION ALL ".join(f"""
SELECT '{entity}' AS entity, bin, bin_low, bin_high, n AS key_count
FROM ({templates.build_histogram_query(counts_query, 50, "quantile_cont(value, 0.99)")})
""" for entity, counts_query in _SHOP_ACTIVITY.items())

ACTIVITY_QUANTILES = " UNION ALL ".join(
    f"""
SELECT '{entity}' AS entity, count(*) AS key_count, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM ({counts_query})
"""
    for entity, counts_query in {
        "listener": _build_activity_query("interactions", "user_id"),
        **_SHOP_ACTIVITY,
    }.items()
)

_PREPARATION_CTES = f"""
usable AS ({VALID_EVENTS}),
all_pairs AS (SELECT visitorid, itemid, {STRENGTH} AS strength FROM usable WHERE ts < '2015-09-01' GROUP BY ALL),
pairs AS (
    FROM all_pairs QUALIFY count(*) OVER (PARTITION BY visitorid) >= 2 AND count(*) OVER (PARTITION BY itemid) >= 3
),
test AS (FROM usable SEMI JOIN pairs USING (visitorid) SEMI JOIN pairs USING (itemid) WHERE ts >= '2015-09-01'),
test_users AS (SELECT DISTINCT visitorid AS user_id FROM test),
cuts AS (SELECT quantile_cont(timestamp_ms, 0.8) AS cut, quantile_cont(timestamp_ms, 0.6) AS earlier_cut FROM test),
top_items AS (
    SELECT itemid AS item_id, CAST(sum(strength) AS BIGINT) AS strength,
        CAST(row_number() OVER (ORDER BY sum(strength) DESC, itemid) AS INT) AS rank
    FROM pairs GROUP BY itemid QUALIFY rank <= 100
),
popular AS (SELECT *, CAST(count(*) OVER () + 1 - rank AS INT) AS pop_score FROM top_items),
near AS (
    SELECT a.itemid AS item_id_1,
        CAST(row_number() OVER (PARTITION BY a.itemid ORDER BY count(*) DESC, b.itemid) AS INT) AS rank,
        b.itemid AS item_id_2, count(*) AS score
    FROM pairs a JOIN pairs b ON a.visitorid = b.visitorid AND a.itemid <> b.itemid
    GROUP BY a.itemid, b.itemid QUALIFY rank <= 50
),
offers AS (
    SELECT visitorid, item_id_2 AS itemid, CAST(sum(score) AS BIGINT) AS score
    FROM pairs JOIN near ON item_id_1 = pairs.itemid JOIN test_users ON user_id = visitorid
    GROUP BY visitorid, item_id_2
),
personal AS (
    SELECT visitorid AS user_id,
        CAST(row_number() OVER (PARTITION BY visitorid ORDER BY score DESC, itemid) AS INT) AS rank,
        itemid AS item_id, score
    FROM offers ANTI JOIN pairs USING (visitorid, itemid) QUALIFY rank <= 100
)
"""

TRAINING_PAIRS = f"WITH {_PREPARATION_CTES} FROM pairs"
TEST_EVENTS = f"WITH {_PREPARATION_CTES} SELECT visitorid, itemid, event, ts FROM test"
POPULAR_ITEMS = f"WITH {_PREPARATION_CTES} FROM popular"
COVISITED_ITEMS = f"WITH {_PREPARATION_CTES} FROM near"
COVISITATION_LISTS = f"WITH {_PREPARATION_CTES} FROM personal"

# Each iteration drops pairs below the minimum support. The recursion stops once an iteration drops none.
SUPPORT_CORE = f"""
WITH RECURSIVE {_PREPARATION_CTES},
passes AS (
    SELECT *, false AS settled FROM all_pairs
    UNION ALL
    SELECT visitorid, itemid, strength, bool_and(supported) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY visitorid) >= 2 AND count(*) OVER (PARTITION BY itemid) >= 3 AS supported
        FROM passes WHERE NOT settled
    )
    QUALIFY supported
)
SELECT visitorid, itemid, strength FROM passes WHERE settled
"""

LABEL_WINDOWS = f"""
WITH {_PREPARATION_CTES},
chosen AS (
    SELECT IF(bool_or(event = 'addtocart' AND timestamp_ms >= cut), max(cut), max(earlier_cut)) AS cut FROM test, cuts
)
SELECT visitorid, itemid, event, ts, IF(timestamp_ms < cut, 'label', 'late') AS period FROM test, chosen
"""

LABELLED_CANDIDATES = f"""
WITH {_PREPARATION_CTES},
added AS (
    SELECT DISTINCT visitorid AS user_id, itemid AS item_id, 1 AS hit FROM test, cuts
    WHERE event = 'addtocart' AND timestamp_ms < cut
)
SELECT user_id, item_id, CAST(coalesce(score, 0) AS DOUBLE) AS co_score,
    CAST(coalesce(everyone.pop_score, 0) AS DOUBLE) AS pop_score, coalesce(hit, 0) AS target
FROM personal FULL JOIN (FROM test_users, popular) everyone USING (user_id, item_id)
LEFT JOIN added USING (user_id, item_id) QUALIFY max(hit) OVER (PARTITION BY user_id) = 1
"""

RANKING_METRICS = f"""
WITH {_PREPARATION_CTES},
truth AS (SELECT DISTINCT visitorid AS user_id, itemid AS item_id, 1 AS hit FROM test WHERE event = 'addtocart'),
lists AS (
    SELECT 'covisitation' AS model, user_id, rank, item_id FROM personal
    UNION ALL SELECT 'popular', user_id, rank, item_id FROM test_users, popular
),
reported AS (FROM (VALUES ('covisitation'), ('popular')) models(model), (VALUES (5), (20)) lengths(k)),
per_user AS (
    SELECT model, k, user_id, relevant, count(*) AS shown, count(hit) AS hits,
        coalesce(sum(hit / log2(rank + 1)), 0) AS gain
    FROM reported JOIN lists USING (model)
    JOIN (SELECT user_id, count(*) AS relevant FROM truth GROUP BY ALL) USING (user_id)
    LEFT JOIN truth USING (user_id, item_id) WHERE rank <= k GROUP BY ALL
),
reach AS (SELECT model, count(DISTINCT item_id) AS items FROM lists GROUP BY model)
SELECT model, k, count(user_id) AS users, avg(hits / shown) AS precision_at_k, avg(hits / relevant) AS recall_at_k,
    avg(gain / list_sum([1 / log2(n + 2) FOR n IN range(least(k, relevant))])) AS ndcg_at_k,
    avg(sign(hits)) AS hit_rate,
    coalesce(max(items), 0) / (SELECT nullif(count(DISTINCT itemid), 0) FROM pairs) AS coverage_at_100
FROM reported LEFT JOIN per_user USING (model, k) LEFT JOIN reach USING (model) GROUP BY model, k
"""

RECENT_ITEMS = f"""
SELECT visitorid AS user_id,
    CAST(row_number() OVER (PARTITION BY visitorid ORDER BY timestamp_ms DESC, itemid DESC) AS INT) AS rank,
    itemid AS item_id, ts
FROM ({VALID_EVENTS}) QUALIFY rank <= 11
"""

_SERVING_CTES = f"""
{_PREPARATION_CTES},
strangers AS (
    SELECT DISTINCT visitorid AS user_id FROM shop_events WHERE visitorid IS NOT NULL
    EXCEPT SELECT user_id FROM personal
),
offline AS (
    SELECT user_id, rank, item_id, false AS is_fallback FROM personal
    UNION ALL SELECT user_id, rank, item_id, true FROM strangers, popular
),
pooled AS (
    SELECT user_id, item_id_2 AS item_id, score,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, recent.rank, near.rank) AS place
    FROM ({RECENT_ITEMS}) recent JOIN near ON item_id_1 = recent.item_id WHERE recent.rank <= 3
),
online AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY min(place)) AS INT) AS rank, item_id,
        max(score) AS score
    FROM pooled GROUP BY user_id, item_id QUALIFY rank <= 100
)
"""

OFFLINE_LISTS = f"WITH {_SERVING_CTES} FROM offline"
ONLINE_LISTS = f"WITH {_SERVING_CTES} FROM online"

BLENDED_LISTS = f"""
WITH {_SERVING_CTES},
entries AS (
    SELECT user_id, item_id, 2 * rank - 1 AS place FROM online UNION ALL SELECT user_id, item_id, 2 * rank FROM offline
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY min(place)) AS INT) AS rank, item_id
FROM entries GROUP BY user_id, item_id QUALIFY rank <= 100
"""
