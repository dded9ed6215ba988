"""DuckDB reference SQL for the queries in `daily.py`."""

from playtally.queries import sql_fragments as sql
from playtally.queries.sql_fragments import LISTENS, PROFILES, TRACKS, VALID_PLAYS

CLEAN_PLAYS = (
    f"SELECT source_file, user_id, track_id, listen_ts, listen_date FROM {VALID_PLAYS}"
)

CLEAN_CATALOG = f"SELECT track_id, track_name, track_genre, duration_ms FROM {TRACKS}"

CLEAN_USER_PROFILES = f"SELECT * FROM {PROFILES}"

GENRE_DAILY_KPIS = f"SELECT * FROM {sql.genre_kpis(LISTENS)}"

KPIS_WITHOUT_REPEATS = f"""
WITH merged AS (
    SELECT user_id, track_id, listen_ts, listen_date, track_genre, max(duration_ms) AS duration_ms
    FROM {LISTENS} GROUP BY ALL
)
SELECT clean.*, raw.listen_count AS raw_listen_count
FROM {sql.genre_kpis("merged")} clean JOIN {sql.genre_kpis(LISTENS)} raw USING (date_genre)
"""

DECIMALIZE_NESTED_KPIS = f"""
WITH genres AS (
    SELECT *, CAST(CAST(avg_listening_time_per_user_ms AS VARCHAR) AS DECIMAL(38, 18)) AS avg_ms
    FROM {sql.genre_kpis(LISTENS)}
)
SELECT listen_date, CAST(sum(listen_count) AS BIGINT) AS listen_count, max(avg_ms) AS top_avg_ms,
       list(avg_ms ORDER BY avg_ms) AS avg_ms_list,
       list(struct_pack(track_genre, unique_listeners, avg_ms) ORDER BY track_genre) AS genres
FROM genres GROUP BY listen_date
"""

SONG_DAILY_RANKS = f"SELECT * FROM {sql.ranked_songs(LISTENS)}"

TOP_SONGS_DAILY = f"SELECT * FROM {sql.top_songs(LISTENS)}"

TOP_GENRES_DAILY = f"SELECT * FROM {sql.top_genres(LISTENS)}"
