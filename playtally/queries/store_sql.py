"""DuckDB SQL equivalents of the queries in `store.py`."""

from playtally.queries import sql_fragments as sql
from playtally.queries.sql_fragments import LISTENS, REPLAYED_LISTENS

BUILD_LISTEN_STORE = f"""
SELECT source_file, listen_date, track_genre, user_id, track_id, track_name, duration_ms FROM {LISTENS}
"""

COMPACT_STORE_BY_DAY = f"""
SELECT listen_date, count(*) AS listen_count, count(DISTINCT source_file) AS source_files,
       count(DISTINCT user_id) AS unique_listeners, count(DISTINCT track_id) AS tracks,
       CAST(sum(duration_ms) AS BIGINT) AS total_listening_time_ms
FROM {LISTENS} GROUP BY listen_date
"""

MERGE_LATE_FILES = f"""
SELECT final.*, coalesce(early.listen_count, 0) AS listen_count_before,
       coalesce(early.unique_listeners, 0) AS unique_listeners_before
FROM {sql.genre_kpis(LISTENS)} final
LEFT JOIN {sql.genre_kpis(sql.listens(sql.plays_by_arrival("arrival_day < DATE '2024-06-24'")))} early USING (date_genre)
"""

REPLAY_RESENT_FILES = f"SELECT * FROM {sql.genre_kpis(REPLAYED_LISTENS)}"

REFRESH_AFFECTED_DAYS = f"SELECT * FROM {sql.kpi_changes(LISTENS, REPLAYED_LISTENS)}"

MAINTAIN_SONG_LEADERS = f"""
SELECT final.*, earlier.rank AS rank_before_resends
FROM {sql.top_songs(REPLAYED_LISTENS)} final
LEFT JOIN {sql.top_songs(LISTENS)} earlier
       ON final.date_genre = earlier.date_genre AND final.track_id = earlier.track_id
      AND final.track_name IS NOT DISTINCT FROM earlier.track_name
"""

EXPORT_CHANGED_MONTHS = REPLAY_RESENT_FILES

CATALOG_FROZEN_AT_INGEST = f"""
WITH stored AS (
    SELECT * FROM {sql.listens(sql.plays_by_arrival("arrival_day < DATE '2024-06-20'"), "songs")}
    UNION ALL
    SELECT * FROM {sql.listens(sql.plays_by_arrival("arrival_day >= DATE '2024-06-20'"), "songs_next")}
)
SELECT * FROM {sql.top_songs("stored")}
"""

ERASE_DEPARTED_LISTENERS = f"""
WITH accounts AS (SELECT {sql.parse_long("user_id")} AS user_id FROM user_accounts),
remaining AS (SELECT * FROM {REPLAYED_LISTENS} listens SEMI JOIN accounts USING (user_id)),
erased AS (
    SELECT listen_date, track_genre, count(*) AS listens
    FROM {LISTENS} listens ANTI JOIN accounts USING (user_id) GROUP BY ALL
)
SELECT listen_date, track_genre, listen_count, unique_listeners, total_listening_time_ms,
       coalesce(erased.listens, 0) AS erased_listens
FROM {sql.genre_kpis("remaining")} kpis LEFT JOIN erased USING (listen_date, track_genre)
"""
