"""DuckDB reference SQL for the exact (non-approximate) results in `listeners.py`."""

from playtally.queries import sql_fragments as sql
from playtally.queries.sql_fragments import LISTENS, PROFILES, TRACKS, VALID_PLAYS

GENRE_KPIS_BY_AUDIENCE = f"""
SELECT listen_date, track_genre, coalesce(user_country, 'unknown') AS user_country,
       CAST(CASE WHEN user_age BETWEEN 0 AND 119 THEN user_age // 10 * 10 ELSE -1 END AS INT) AS age_decade,
       count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       CAST(sum(duration_ms) AS BIGINT) AS total_listening_time_ms
FROM {LISTENS} LEFT JOIN {PROFILES} USING (user_id) GROUP BY 1, 2, 3, 4
"""

LISTENER_SUMMARIES = f"""
SELECT user_id, count(*) AS listen_count, CAST(sum(duration_ms) AS BIGINT) AS total_listening_time_ms,
       count(DISTINCT day) AS active_days, count(DISTINCT track_id) AS tracks, count(DISTINCT track_genre) AS genres,
       min(listen_date) AS first_date, max(listen_date) AS last_date,
       first(track_genre ORDER BY in_genre DESC, track_genre) AS top_genre,
       first(track_id ORDER BY of_track DESC, track_id) AS top_track_id
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, track_genre) AS in_genre,
             count(*) OVER (PARTITION BY user_id, track_id) AS of_track
      FROM {LISTENS})
GROUP BY user_id
"""

DAILY_ACTIVE_LISTENERS = f"""
WITH active AS (SELECT DISTINCT user_id, day FROM {VALID_PLAYS}),
ages AS (
    SELECT days.day, user_id, list(days.day - active.day) AS ages
    FROM (SELECT DISTINCT day FROM active) days JOIN active ON active.day <= days.day GROUP BY ALL
)
SELECT CAST(day AS VARCHAR) AS listen_date, count(*) FILTER (list_min(ages) = 0) AS active_listeners,
       count(*) FILTER (list_max(ages) = 0) AS new_listeners,
       count(*) FILTER (list_has_all(ages, [0, 1])) AS retained_listeners,
       count(*) FILTER (list_min(ages) < 7) AS active_7d, count(*) FILTER (list_min(ages) < 28) AS active_28d
FROM ages GROUP BY day
"""

SIGNUP_COHORT_RETENTION = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT user_id, {sql.week_start("created_ts")} AS cohort FROM {PROFILES} WHERE created_ts IS NOT NULL)
)
SELECT CAST(cohort AS VARCHAR) AS cohort_week, CAST(({sql.week_start("day")} - cohort) // 7 AS INT) AS weeks_since_signup,
       cohort_size, count(DISTINCT user_id) AS active_listeners, count(DISTINCT user_id) / cohort_size AS retention
FROM {VALID_PLAYS} JOIN members USING (user_id) WHERE day >= cohort GROUP BY 1, 2, 3
"""

GENRE_AUDIENCE_OVERLAP = f"""
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY track_genre) AS n FROM (SELECT DISTINCT track_genre, user_id FROM {LISTENS})
)
SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, a.n AS listeners_a, b.n AS listeners_b,
       count(*) AS shared_listeners, count(*) / (a.n + b.n - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.track_genre < b.track_genre GROUP BY 1, 2, 3, 4
"""

LISTENING_SESSIONS = f"""
SELECT user_id, min(listen_ts) AS session_start, max(listen_ts) AS session_end, session_number, count(*) AS play_count,
       count(DISTINCT track_id) AS tracks, first(track_id ORDER BY listen_ts, track_id) AS first_track_id
FROM {sql.sessions(VALID_PLAYS)} GROUP BY user_id, session_number
"""

TRACK_TRANSITIONS = f"""
SELECT track_id, next_track_id, count(*) AS transitions
FROM (SELECT *, lead(track_id) OVER in_order AS next_track_id, lead(listen_ts) OVER in_order AS next_ts
      FROM {VALID_PLAYS} WINDOW in_order AS (PARTITION BY user_id ORDER BY listen_ts, track_id))
WHERE track_id <> next_track_id AND next_ts <= listen_ts + INTERVAL 30 MINUTE GROUP BY ALL
"""

NEXT_TRACK_LEADERS = f"""
SELECT track_id,
       CAST(row_number() OVER (PARTITION BY track_id ORDER BY transitions DESC, next_track_id) AS INT) AS rank,
       next_track_id, transitions, transitions / sum(transitions) OVER (PARTITION BY track_id) AS share
FROM ({TRACK_TRANSITIONS}) QUALIFY rank <= 3
"""

SIMILAR_TRACKS_BY_AUDIENCE = f"""
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS n FROM (SELECT DISTINCT track_id, user_id FROM {VALID_PLAYS})
    QUALIFY n >= 10
)
SELECT a.track_id AS track_a, b.track_id AS track_b, count(*) AS shared_listeners,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.track_id < b.track_id
GROUP BY a.track_id, b.track_id, a.n, b.n HAVING 3 * count(*) >= a.n + b.n
"""

GENRE_PLAYED_TIME = f"""
WITH gaps AS (
    SELECT *, lead(epoch_us(listen_ts)) OVER (PARTITION BY user_id ORDER BY listen_ts, track_id)
              - epoch_us(listen_ts) AS us
    FROM (SELECT DISTINCT user_id, track_id, listen_ts, listen_date FROM {VALID_PLAYS})
),
timed AS (
    SELECT *, CASE WHEN us <= 1800000000 AND us // 1000 < full_ms THEN us // 1000 ELSE full_ms END AS ms
    FROM gaps JOIN (SELECT track_id, track_genre, greatest(max(duration_ms), 0) AS full_ms
                    FROM {TRACKS} GROUP BY track_id, track_genre) USING (track_id)
)
SELECT listen_date, track_genre, count(*) AS play_count, count(*) FILTER (ms < full_ms AND ms < 30000) AS skipped_plays,
       CAST(sum(full_ms) AS BIGINT) AS credited_ms, CAST(sum(ms) AS BIGINT) AS played_ms,
       sum(ms) / nullif(sum(full_ms), 0) AS played_share
FROM timed GROUP BY listen_date, track_genre
"""

GENRE_LISTENER_FLOWS = f"""
WITH active AS (SELECT DISTINCT track_genre, user_id, {sql.week_start("day")} AS week FROM {LISTENS}),
states AS (
    SELECT w.week, w.track_genre, bool_or(a.week = w.week) AS is_active,
           bool_or(a.week = w.week - 7) AS last_week, bool_or(a.week < w.week) AS ever_before
    FROM (SELECT track_genre, week FROM active
          UNION SELECT track_genre, week + 7 FROM active WHERE week + 7 IN (SELECT week FROM active)) w
    JOIN active a USING (track_genre)
    GROUP BY w.week, w.track_genre, user_id
)
SELECT CAST(week AS VARCHAR) AS week_start, track_genre, count(*) FILTER (is_active) AS listeners,
       count(*) FILTER (is_active AND NOT ever_before) AS new_listeners,
       count(*) FILTER (is_active AND last_week) AS retained_listeners,
       count(*) FILTER (is_active AND ever_before AND NOT last_week) AS returning_listeners,
       count(*) FILTER (last_week AND NOT is_active) AS lost_listeners
FROM states GROUP BY week, track_genre
"""
