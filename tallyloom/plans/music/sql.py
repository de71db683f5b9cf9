"""Reference DuckDB SQL over the raw tables, used by tests to verify the music jobs."""

from tallyloom.plans import sql_templates as templates


def _build_names_query(entity_type: str) -> str:
    return f"(SELECT id, min(name) AS name FROM catalog_names WHERE type = '{entity_type}' AND id IS NOT NULL GROUP BY id)"


def _build_array_checks_query(column: str, entity_type: str) -> str:
    return f"""
SELECT 'empty_{column}', count(*) FILTER (coalesce(len({column}), 0) = 0), count(*) FROM tracks
UNION ALL SELECT 'unknown_{column}', count(element) - count(id), count(element)
FROM (SELECT unnest({column}) AS element FROM tracks) LEFT JOIN {_build_names_query(entity_type)} ON id = element
"""


TRAINING_PLAYS = "SELECT * FROM interactions WHERE started_at < TIMESTAMP '2022-12-16'"
HOLDOUT_PLAYS = "SELECT * FROM interactions WHERE started_at >= TIMESTAMP '2022-12-24'"

PREPARED_ITEMS = f"""
SELECT track_id AS item_id, coalesce([x FOR x IN t.albums IF x IS NOT NULL], []) AS albums,
    coalesce([x FOR x IN t.artists IF x IS NOT NULL], []) AS artists,
    coalesce([x FOR x IN t.genres IF list_contains(known, x)], []) AS genres,
    CAST(coalesce(len([x FOR x IN t.genres IF NOT list_contains(known, x)]), 0) AS INT) AS removed_genres
FROM tracks t, (SELECT coalesce(list(id), []) AS known FROM {_build_names_query("genre")})
"""

QUALITY_CHECKS = f"""
WITH checks(check_name, found, total) AS (
    {_build_array_checks_query("albums", "album")}
    UNION ALL {_build_array_checks_query("artists", "artist")}
    UNION ALL {_build_array_checks_query("genres", "genre")}
    UNION ALL SELECT 'unnamed_tracks', count(*) - count(id), count(*)
    FROM tracks LEFT JOIN {_build_names_query("track")} ON id = track_id
    UNION ALL SELECT 'unknown_played_tracks', count(*) - count(t.track_id), count(*)
    FROM (SELECT DISTINCT track_id FROM interactions) p LEFT JOIN tracks t ON p.track_id = t.track_id
    UNION ALL SELECT 'repeated_tracks', count(*) - count(DISTINCT track_id), count(*) FROM tracks
    UNION ALL SELECT 'missing_times', count(*) - count(started_at), count(*) FROM interactions
    UNION ALL SELECT 'repeated_plays', count(*) - count(DISTINCT (user_id, track_id, track_seq)), count(*)
    FROM interactions
    UNION ALL SELECT 'repeated_pairs', count(*) - count(DISTINCT (user_id, track_id)), count(*) FROM interactions
)
SELECT *, found / nullif(total, 0) AS share FROM checks
"""

TOP_TRACKS = f"""
SELECT CAST(row_number() OVER (ORDER BY users DESC, plays DESC, track_id) AS INT) AS rank, track_id,
    name AS track_name, users, plays
FROM (SELECT track_id, count(DISTINCT user_id) AS users, count(*) AS plays FROM interactions GROUP BY ALL)
LEFT JOIN {_build_names_query("track")} ON id = track_id QUALIFY rank <= 20
"""

GENRE_RANKING = f"""
WITH genres AS (
    SELECT genre_id, name AS genre_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS plays,
        count(DISTINCT track_id) AS track_count
    FROM (SELECT track_id, unnest(genres) AS genre_id FROM tracks) JOIN {_build_names_query("genre")} ON id = genre_id
    LEFT JOIN (SELECT track_id, count(*) AS n FROM interactions GROUP BY ALL) USING (track_id) GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (ORDER BY plays DESC, genre_id) AS INT) AS rank FROM genres
"""

UNPLAYED_TRACKS = f"""
SELECT track_id, name AS track_name
FROM tracks ANTI JOIN interactions USING (track_id) LEFT JOIN {_build_names_query("track")} ON id = track_id
"""

_PLAYS_PER_LISTENER = (
    "SELECT 0 AS grp, count(*) AS value FROM interactions GROUP BY user_id"
)

LISTENER_HISTOGRAM = f"""
SELECT bin, bin_low, bin_high, n AS users
FROM ({templates.build_histogram_query(_PLAYS_PER_LISTENER, 100, "quantile_cont(value, 0.99)")})
"""

PLAYS_PER_PERIOD = """
SELECT user_id, count(*) FILTER (started_at < '2022-12-16') AS train_plays,
    count(*) FILTER (started_at >= '2022-12-16' AND started_at < '2022-12-24') AS label_plays,
    count(*) FILTER (started_at >= '2022-12-24') AS holdout_plays,
    train_plays > 0 AND train_plays < count(*) AS is_common
FROM interactions WHERE started_at IS NOT NULL GROUP BY user_id
"""

POPULARITY_RANKING = f"""
SELECT item_id, users AS score, row_number() OVER (ORDER BY users DESC, item_id) AS rank, users, events
FROM (
    SELECT track_id AS item_id, count(DISTINCT user_id) AS users, count(*) AS events
    FROM ({TRAINING_PLAYS}) GROUP BY ALL
)
"""

PLAY_MATRIX = f"""
SELECT user_id, track_id AS item_id, user_index, item_index, count(*) AS plays
FROM (SELECT *, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index FROM ({TRAINING_PLAYS}))
JOIN (SELECT track_id, row_number() OVER (ORDER BY track_id) - 1 AS item_index FROM tracks) USING (track_id)
GROUP BY ALL
"""

TRACK_FEATURES = f"""
SELECT track_id AS item_id, count(DISTINCT user_id) AS pop_users, count(user_id) AS pop_events,
    CAST(coalesce(date_sub('day', max(started_at), TIMESTAMP '2022-12-24'), 0) AS INT) AS recency_days,
    coalesce(pop_events >= 50 OR max(started_at) >= '2022-11-01', false) AS is_seed
FROM tracks FULL JOIN ({TRAINING_PLAYS}) USING (track_id) GROUP BY item_id
"""
