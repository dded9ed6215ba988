"""DuckDB queries for the expected output of each streaming job after it has consumed the full raw tables."""

from playtally.queries import sql_fragments as sql
from playtally.queries.sql_fragments import INPUT_FILES, LISTENS, VALID_PLAYS

DISTINCT_PLAYS = f"SELECT DISTINCT user_id, track_id, listen_ts FROM {VALID_PLAYS}"

SLIDING_GENRE_COUNTS = f"""
SELECT window_start, window_start + INTERVAL 3 HOUR AS window_end, track_genre, count(*) AS listen_count,
       CAST(sum(duration_ms) AS BIGINT) AS total_listening_time_ms
FROM (SELECT *, date_trunc('hour', listen_ts) - to_hours(unnest([0, 1, 2])) AS window_start FROM {LISTENS})
GROUP BY window_start, track_genre
"""

LISTENER_TOTALS = f"""
SELECT user_id, count(*) AS play_count, count(DISTINCT day) AS active_days, min(listen_ts) AS first_ts,
       max(listen_ts) AS last_ts, first(track_id ORDER BY listen_ts DESC, track_id DESC) AS last_track_id
FROM {VALID_PLAYS} GROUP BY user_id
"""

SESSIONS = f"""
SELECT user_id, min(listen_ts) AS session_start, max(listen_ts) AS session_end, count(*) AS play_count
FROM {sql.sessions(VALID_PLAYS)} GROUP BY user_id, session_number
"""

HEADER_ALERTS = f"""
SELECT DISTINCT object_key, modified_at, array_to_string(missing_columns, ',') AS missing_columns
FROM {INPUT_FILES} WHERE dataset = 'streams' AND NOT ok
"""
