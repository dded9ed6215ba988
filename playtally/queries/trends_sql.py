"""DuckDB SQL equivalents of the exact queries in `trends.py`."""

from playtally.queries import sql_fragments as sql
from playtally.queries.quality_sql import IMPLAUSIBLE_LISTENING_DAYS
from playtally.queries.sql_fragments import LISTENS, PROFILES, TRACKS, VALID_PLAYS

_AVG_TIME_PER_LISTENER = sql.time_per_listener(
    "sum(duration_ms)", "count(DISTINCT user_id)"
)

GENRE_PERIOD_KPIS = f"""
WITH listens AS {LISTENS},
periods AS (
    SELECT *, 'day' AS grain, listen_date AS period FROM listens
    UNION ALL SELECT *, 'week', CAST({sql.week_start("day")} AS VARCHAR) FROM listens
    UNION ALL SELECT *, 'month', left(listen_date, 7) FROM listens
    UNION ALL SELECT *, 'all', 'all' FROM listens
)
SELECT grain, period, coalesce(track_genre, '') AS track_genre, count(*) AS listen_count,
       count(DISTINCT user_id) AS unique_listeners, CAST(sum(duration_ms) AS BIGINT) AS total_listening_time_ms,
       {_AVG_TIME_PER_LISTENER} AS avg_listening_time_per_user_ms
FROM periods GROUP BY GROUPING SETS ((grain, period, periods.track_genre), (grain, period))
"""

ROLLING_WEEK_GENRE_KPIS = f"""
WITH listens AS {LISTENS}
SELECT ends.listen_date, ends.track_genre, count(*) AS listen_count_7d, count(DISTINCT user_id) AS unique_listeners_7d,
       CAST(sum(duration_ms) AS BIGINT) AS total_listening_time_ms_7d, {_AVG_TIME_PER_LISTENER} AS avg_listening_time_per_user_ms_7d,
       CAST(count(DISTINCT listens.day) AS INT) AS days_with_listens
FROM (SELECT DISTINCT listen_date, day, track_genre FROM listens) ends
JOIN listens ON listens.track_genre = ends.track_genre AND listens.day BETWEEN ends.day - 6 AND ends.day
GROUP BY ends.listen_date, ends.track_genre
"""

GENRE_SHARE_TREND = f"""
WITH daily AS (SELECT *, CAST(listen_date AS DATE) AS day FROM {sql.ranked_genres(LISTENS)})
SELECT d.listen_date, d.track_genre, d.listen_count, d.rank,
       d.listen_count / sum(d.listen_count) OVER (PARTITION BY d.day) AS share, y.rank AS previous_rank,
       coalesce(w.listen_count, 0) AS week_ago_count, d.listen_count / w.listen_count AS week_ratio
FROM daily d
LEFT JOIN daily y ON y.track_genre = d.track_genre AND y.day = d.day - 1
LEFT JOIN daily w ON w.track_genre = d.track_genre AND w.day = d.day - 7
"""

WEEKLY_SONG_CHART = f"""
WITH chart AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY play_count DESC, track_id) AS INT) AS rank
    FROM (SELECT {sql.week_start("day")} AS week, track_id, track_name, count(*) AS play_count,
                 count(DISTINCT user_id) AS unique_listeners
          FROM {VALID_PLAYS} JOIN (SELECT track_id, min(track_name) AS track_name FROM {TRACKS} GROUP BY track_id)
          USING (track_id) GROUP BY ALL)
    QUALIFY rank <= 100
)
SELECT CAST(week AS VARCHAR) AS week_start, rank, track_id, track_name, play_count, unique_listeners,
       (SELECT max(p.rank) FROM chart p WHERE p.track_id = c.track_id AND p.week = c.week - 7) AS previous_rank,
       (SELECT CAST(count(*) AS INT) FROM chart p WHERE p.track_id = c.track_id AND p.week <= c.week) AS weeks_on_chart
FROM chart c
"""

TOP_SONG_STREAKS = f"""
WITH board AS (
    SELECT track_genre, track_id, CAST(listen_date AS DATE) AS day, min(rank) AS rank
    FROM {sql.top_songs(LISTENS)} GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN lag(day) OVER (PARTITION BY track_genre, track_id ORDER BY day) = day - 1
                   THEN NULL ELSE day END AS opens
    FROM board
)
SELECT track_genre, track_id, CAST(first_day AS VARCHAR) AS first_date, CAST(max(day) AS VARCHAR) AS last_date,
       CAST(max(day) - first_day + 1 AS INT) AS streak_days, min(rank) AS best_rank
FROM (SELECT *, max(opens) OVER (PARTITION BY track_genre, track_id ORDER BY day) AS first_day FROM marked)
GROUP BY track_genre, track_id, first_day
"""

TOP_SONGS_BY_COUNTRY = f"""
WITH located AS (
    SELECT l.*, CAST({sql.week_start("day")} AS VARCHAR) AS week_start, coalesce(p.user_country, 'unknown') AS user_country
    FROM {LISTENS} l LEFT JOIN {PROFILES} p USING (user_id)
)
SELECT * FROM {sql.ranked_songs("located", "week_start, user_country, track_genre")} WHERE rank <= 3
"""

CATALOG_COVERAGE = f"""
WITH counted AS (
    SELECT track_genre, track_id, count(user_id) AS n
    FROM {TRACKS} LEFT JOIN {VALID_PLAYS} USING (track_id) GROUP BY ALL
),
running AS (
    SELECT *, sum(n) OVER (PARTITION BY track_genre ORDER BY n DESC, track_id) - n AS above,
           sum(n) OVER (PARTITION BY track_genre) AS total
    FROM counted
)
SELECT track_genre, count(*) AS catalog_tracks, count(*) FILTER (n > 0) AS played_tracks,
       CAST(sum(n) AS BIGINT) AS listen_count, max(n) / nullif(sum(n), 0) AS top_track_share,
       count(*) FILTER (5 * above < 4 * total) AS tracks_for_80_percent
FROM running GROUP BY track_genre
"""

TOP_SONGS_BY_LISTENERS = f"""
SELECT listen_date, track_genre,
       CAST(row_number() OVER (PARTITION BY listen_date, track_genre
                               ORDER BY count(DISTINCT user_id) DESC, track_id) AS INT) AS rank,
       track_id, track_name, count(DISTINCT user_id) AS unique_listeners, count(*) AS play_count
FROM {VALID_PLAYS}
JOIN (SELECT track_id, track_genre, min(track_name) AS track_name FROM {TRACKS} GROUP BY ALL) USING (track_id)
GROUP BY listen_date, track_genre, track_id, track_name QUALIFY rank <= 3
"""

WEEKLY_ARTIST_CHART = f"""
WITH chart AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY play_count DESC, artist_name) AS INT) AS rank
    FROM (SELECT {sql.week_start("day")} AS week, artist_name, count(*) AS play_count,
                 count(DISTINCT user_id) AS unique_listeners
          FROM {VALID_PLAYS}
          JOIN (SELECT DISTINCT track_id, artist_name FROM {TRACKS} WHERE artist_name <> '') USING (track_id)
          GROUP BY ALL)
    QUALIFY rank <= 20
)
SELECT CAST(c.week AS VARCHAR) AS week_start, c.rank, c.artist_name, c.play_count, c.unique_listeners,
       p.rank AS previous_rank
FROM chart c LEFT JOIN chart p ON p.artist_name = c.artist_name AND p.week = c.week - 7
"""

RISING_TRACKS = f"""
WITH daily AS (SELECT listen_date, day, track_id, count(DISTINCT user_id) AS listeners FROM {VALID_PLAYS} GROUP BY ALL),
totals AS (SELECT day, sum(listeners) AS total FROM daily GROUP BY day),
covered AS (
    SELECT t.day, e.day AS earlier_day
    FROM totals t JOIN totals e ON e.day BETWEEN t.day - 7 AND t.day - 1 AND 10 * e.total >= t.total
),
compared AS (
    SELECT d.listen_date, d.track_id, d.listeners, coalesce(sum(b.listeners), 0) / count(*) AS usual_listeners
    FROM daily d JOIN covered c ON c.day = d.day LEFT JOIN daily b ON b.track_id = d.track_id AND b.day = c.earlier_day
    GROUP BY ALL
)
SELECT listen_date, CAST(row_number() OVER (PARTITION BY listen_date ORDER BY surge DESC, track_id) AS INT) AS rank,
       track_id, listeners, usual_listeners, surge
FROM (SELECT *, (listeners - usual_listeners) / sqrt(usual_listeners + 1) AS surge FROM compared)
WHERE surge > 0 QUALIFY rank <= 10
"""

_PLAUSIBLE_LISTENS = f"(SELECT * FROM {LISTENS} ANTI JOIN ({IMPLAUSIBLE_LISTENING_DAYS}) USING (user_id, listen_date))"

TOP_SONGS_FROM_PLAUSIBLE_DAYS = f"""
SELECT kept.*, published.listen_count - kept.listen_count AS excluded_listens,
       CASE WHEN published.rank <= 3 THEN published.rank END AS published_rank
FROM {sql.ranked_songs(_PLAUSIBLE_LISTENS)} kept JOIN {sql.ranked_songs(LISTENS)} published
  ON (kept.listen_date, kept.track_genre, kept.track_id, kept.track_name)
     IS NOT DISTINCT FROM (published.listen_date, published.track_genre, published.track_id, published.track_name)
WHERE kept.rank <= 3
"""

TOP_SONG_CUTOFF_TIES = f"""
SELECT listen_date, track_genre, cutoff_listens,
       count(*) FILTER (rank <= 3 AND listen_count = cutoff_listens) AS tied_on_board,
       count(*) FILTER (rank > 3 AND listen_count = cutoff_listens) AS tied_left_out,
       cutoff_listens - max(listen_count) FILTER (rank > 3) AS lead_listens
FROM (SELECT *, min(listen_count) FILTER (rank <= 3) OVER (PARTITION BY listen_date, track_genre) AS cutoff_listens
      FROM {sql.ranked_songs(LISTENS)})
GROUP BY listen_date, track_genre, cutoff_listens
"""
