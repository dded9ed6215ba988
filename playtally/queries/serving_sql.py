"""DuckDB SQL equivalents of the queries in `serving.py`."""

from playtally.queries import sql_fragments as sql
from playtally.queries.sql_fragments import LISTENS, REPLAYED_LISTENS

_DATA_FILES = """(
    SELECT *, regexp_extract(object_key, '^processed/(genre_daily_kpis|top_songs|top_genres)/', 1) AS target_table
    FROM export_files WHERE ends_with(object_key, '.json') AND target_table <> '')"""

_EXPORT_LINES = rf"""(
    SELECT *, partition_key IS NOT NULL AND rank IS NOT NULL AS usable
    FROM (
        SELECT *, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS item,
               item ->> CASE target_table WHEN 'top_genres' THEN '$.listen_date' ELSE '$.date_genre' END
                   AS partition_key,
               CASE target_table WHEN 'genre_daily_kpis' THEN 0 ELSE TRY_CAST(item ->> '$.rank' AS INT) END AS rank
        FROM (SELECT load_id, target_table, object_key, unnest(lines) AS line,
                     generate_subscripts(lines, 1) AS line_number
              FROM (SELECT *, regexp_split_to_array(file_text, '\r\n|\r|\n') AS lines FROM {_DATA_FILES}))
        WHERE NOT regexp_full_match(line, '[[:space:]]*')))"""

LOOKUP_GENRE_KPIS = (
    f"SELECT * FROM {sql.genre_kpis(LISTENS)} WHERE date_genre = '2024-06-25#acoustic'"
)

LOOKUP_TOP_SONGS = f"SELECT * FROM {sql.top_songs(LISTENS)} WHERE date_genre = '2024-06-25#acoustic' ORDER BY rank"

LOOKUP_TOP_GENRES = f"SELECT * FROM {sql.top_genres(LISTENS)} WHERE listen_date = '2024-06-25' ORDER BY rank"

ANSWER_KEY_LOOKUPS = f"""
WITH listens AS {LISTENS},
served AS (
    SELECT 'genre_daily_kpis' AS target_table, date_genre AS lookup_key, 0 AS rank, track_genre,
           CAST(NULL AS VARCHAR) AS track_id, listen_count
    FROM {sql.genre_kpis("listens")}
    UNION ALL SELECT 'top_songs', date_genre, rank, track_genre, track_id, listen_count FROM {sql.top_songs("listens")}
    UNION ALL SELECT 'top_genres', listen_date, rank, track_genre, NULL, listen_count FROM {sql.top_genres("listens")}
)
SELECT request_id, coalesce(rank, 0) AS rank, listen_count IS NOT NULL AS found, track_genre, track_id, listen_count
FROM key_lookups LEFT JOIN served USING (target_table, lookup_key)
"""

UPSERT_TOP_SONGS = f"""
WITH corrected AS {sql.top_songs(REPLAYED_LISTENS)}
SELECT *, false AS stale FROM corrected
UNION ALL
SELECT *, true FROM {sql.top_songs(LISTENS)} earlier ANTI JOIN corrected USING (date_genre, rank)
"""

PUBLISH_WITH_PRUNE = f"SELECT * FROM {sql.top_genres(REPLAYED_LISTENS, places=3)}"

EXPORT_LOAD_COUNTS = f"""
WITH wanted AS (
    SELECT load_id, unnest(['genre_daily_kpis', 'top_songs', 'top_genres']) AS target_table
    FROM (SELECT DISTINCT load_id FROM export_files)
),
files AS (SELECT load_id, target_table, count(*) AS data_files FROM {_DATA_FILES} GROUP BY ALL),
lines AS (
    SELECT load_id, target_table, count(*) FILTER (usable) AS records, count(*) FILTER (NOT usable) AS bad_lines,
           count(DISTINCT (partition_key, rank)) FILTER (usable) AS distinct_keys
    FROM {_EXPORT_LINES} GROUP BY ALL
)
SELECT load_id, target_table, coalesce(data_files, 0) AS data_files, coalesce(records, 0) AS records,
       coalesce(bad_lines, 0) AS bad_lines, coalesce(distinct_keys, 0) AS distinct_keys
FROM wanted LEFT JOIN files USING (load_id, target_table) LEFT JOIN lines USING (load_id, target_table)
"""

_LATEST_RECORDS_PER_LOAD = f"""(
WITH lines AS {_EXPORT_LINES}
SELECT target_table, partition_key, rank, load_id, item ->> '$.listen_date' AS listen_date,
       item ->> '$.track_genre' AS track_genre, item ->> '$.track_id' AS track_id,
       item ->> '$.track_name' AS track_name,
       CAST(item ->> '$.listen_count' AS BIGINT) AS listen_count,
       CAST(item ->> '$.unique_listeners' AS BIGINT) AS unique_listeners,
       CAST(item ->> '$.total_listening_time_ms' AS BIGINT) AS total_listening_time_ms,
       CAST(item ->> '$.avg_listening_time_per_user_ms' AS DECIMAL(38, 2)) AS avg_listening_time_per_user_ms
FROM lines WHERE load_id NOT IN (SELECT load_id FROM lines WHERE NOT usable)
QUALIFY row_number() OVER (PARTITION BY target_table, partition_key, rank, load_id
                           ORDER BY object_key DESC, line_number DESC) = 1)"""

LOAD_SERVING_TABLES = f"""
SELECT * FROM {_LATEST_RECORDS_PER_LOAD} QUALIFY load_id = max(load_id) OVER (PARTITION BY target_table, partition_key, rank)
"""

_FIELDS = """listen_date, track_genre, track_id, track_name, listen_count, unique_listeners,
    total_listening_time_ms, avg_listening_time_per_user_ms"""
_LOAD_WINDOW = "(PARTITION BY target_table, partition_key, rank ORDER BY load_id)"

SERVING_TABLE_HISTORY = f"""
SELECT target_table, partition_key, rank, load_id AS from_load_id, lead(load_id) OVER {_LOAD_WINDOW} AS to_load_id,
       {_FIELDS}
FROM (SELECT * FROM {_LATEST_RECORDS_PER_LOAD} QUALIFY ({_FIELDS}) IS DISTINCT FROM lag(({_FIELDS})) OVER {_LOAD_WINDOW})
"""

AUDIT_LOADED_LEADERBOARDS = f"""
WITH served AS ({LOAD_SERVING_TABLES}),
boards AS (
    SELECT b.*, k.partition_key AS kpi_key, k.listen_count AS genre_listens,
           lag(b.rank, 1, 0) OVER places AS rank_above, lag(b.listen_count) OVER places AS count_above,
           min(b.rank) OVER (PARTITION BY b.target_table, b.partition_key, b.track_id, b.track_name,
                             CASE WHEN b.target_table = 'top_genres' THEN b.track_genre END) AS best_rank
    FROM served b
    LEFT JOIN served k ON k.target_table = 'genre_daily_kpis' AND k.partition_key =
        CASE b.target_table WHEN 'top_songs' THEN b.partition_key ELSE concat_ws('#', b.listen_date, b.track_genre) END
    WHERE b.target_table <> 'genre_daily_kpis'
    WINDOW places AS (PARTITION BY b.target_table, b.partition_key ORDER BY b.rank)
)
SELECT * FROM (
    SELECT target_table, partition_key, rank, unnest([
        CASE WHEN kpi_key IS NULL THEN 'no_kpi_row' END,
        CASE WHEN listen_count > genre_listens OR (target_table = 'top_genres' AND listen_count < genre_listens)
             THEN 'contradicts_kpis' END,
        CASE WHEN rank <> rank_above + 1 THEN 'rank_gap' END,
        CASE WHEN listen_count > count_above THEN 'out_of_order' END,
        CASE WHEN rank > best_rank THEN 'listed_twice' END]) AS problem
    FROM boards)
WHERE problem IS NOT NULL
"""
