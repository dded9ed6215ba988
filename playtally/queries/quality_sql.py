"""DuckDB SQL equivalents of the queries in `quality.py`."""

from playtally.queries import sql_fragments as sql
from playtally.queries.sql_fragments import TRACKS, VALID_PLAYS
from playtally.schemas import REQUIRED_COLUMNS

_TRACKS_NEXT = sql.valid_tracks("songs_next")
_PLAY_COUNTS = (
    f"(SELECT track_id, count(*) AS play_count FROM {VALID_PLAYS} GROUP BY track_id)"
)


def _column_profile_sql(dataset: str, table: str, column: str) -> str:
    if column in ("user_id", "duration_ms", "user_age"):
        parsed_expr = sql.parse_long(column)
    else:
        parsed_expr = (
            sql.parse_timestamp(column)
            if column in ("listen_time", "created_at")
            else column
        )
    return f"""
        SELECT '{dataset}' AS dataset, '{column}' AS column_name, count(*) AS total_rows,
               count(*) - count(nullif({column}, '')) AS missing,
               count(*) FILTER ({column} <> '' AND ({parsed_expr}) IS NULL) AS unreadable,
               count(DISTINCT nullif({column}, '')) AS distinct_values,
               CAST(max(length(nullif({column}, ''))) AS INT) AS max_length
        FROM {table}"""


QUARANTINE_REJECTED_PLAYS = f"""
SELECT * FROM (
    SELECT source_file, user_id, track_id, listen_time,
           CASE WHEN ({sql.parse_long("user_id")}) IS NULL THEN 'bad_user_id'
                WHEN coalesce(track_id, '') = '' THEN 'missing_track_id'
                WHEN ({sql.parse_timestamp("listen_time")}) IS NULL THEN 'bad_listen_time'
                WHEN track_id NOT IN (SELECT track_id FROM songs WHERE track_id IS NOT NULL) THEN 'unknown_track'
                WHEN track_id NOT IN (SELECT track_id FROM {TRACKS}) THEN 'invalid_track' END AS reason
    FROM plays)
WHERE reason IS NOT NULL
"""

FILE_INGEST_AUDIT = f"""
SELECT source_file, count(*) AS raw_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND n IS NULL) AS unmatched_rows, count(*) FILTER (is_valid AND n > 0) AS matched_rows,
       CAST(coalesce(sum(n) FILTER (is_valid), 0) AS BIGINT) AS listens,
       min(listen_date) FILTER (is_valid) AS first_date, max(listen_date) FILTER (is_valid) AS last_date
FROM {sql.typed_plays()} LEFT JOIN (SELECT track_id, count(*) AS n FROM {TRACKS} GROUP BY track_id) USING (track_id)
GROUP BY source_file
"""

PROFILE_RAW_INPUTS = " UNION ALL ".join(
    _column_profile_sql(dataset, table, column)
    for dataset, table in (
        ("streams", "plays"),
        ("songs", "songs"),
        ("users", "user_accounts"),
    )
    for column in REQUIRED_COLUMNS[dataset]
)

UNKNOWN_TRACKS = f"""
SELECT track_id, count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
       min(listen_date) AS first_date, max(listen_date) AS last_date,
       track_id IN (SELECT track_id FROM songs WHERE track_id IS NOT NULL) AS listed
FROM {VALID_PLAYS} WHERE track_id NOT IN (SELECT track_id FROM {TRACKS}) GROUP BY track_id
"""

ARRIVAL_LATENESS = f"""
WITH delays AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(listen_ts) AS micros,
           (micros - (micros % 1000000 + 1000000) % 1000000) // 1000000 AS delay
    FROM {VALID_PLAYS}
)
SELECT listen_date, count(*) AS play_count, count(DISTINCT source_file) AS source_files,
       count(*) FILTER (CAST({sql.to_utc("arrived_at")} AS DATE) > day) AS late_plays,
       count(*) FILTER (delay < 0) AS future_plays,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_s, max(delay) AS max_delay_s
FROM delays GROUP BY listen_date
"""

IMPLAUSIBLE_LISTENING_DAYS = f"""
WITH timed AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, listen_date, track_id) AS times
    FROM {VALID_PLAYS}
    LEFT JOIN (SELECT track_id, max(duration_ms) AS ms FROM {TRACKS} GROUP BY track_id) USING (track_id)
)
SELECT user_id, listen_date, CAST(sum(ms) AS BIGINT) AS listening_time_ms, count(*) AS play_count,
       count(DISTINCT track_id) AS tracks, first(track_id ORDER BY times DESC, track_id) AS top_track_id
FROM timed GROUP BY user_id, listen_date HAVING sum(ms) > 86400000
"""

CATALOG_CONFLICTS = f"""
WITH repeated AS (
    SELECT track_id, count(*) AS catalog_rows, list_sort(list(DISTINCT track_genre)) AS genres,
           count(DISTINCT coalesce(track_name, '')) AS "names", count(DISTINCT duration_ms) AS durations
    FROM {TRACKS} GROUP BY track_id HAVING count(*) > 1
)
SELECT repeated.*, coalesce(play_count, 0) AS play_count, coalesce(play_count, 0) * (catalog_rows - 1) AS extra_listens
FROM repeated LEFT JOIN {_PLAY_COUNTS} USING (track_id)
"""


def _catalog_summary_sql(tracks: str) -> str:
    return f"""(
        SELECT track_id, count(*) AS n,
               list_sort(list((coalesce(track_name, ''), track_genre, duration_ms))) AS content,
               list_sort(list(DISTINCT coalesce(track_name, ''))) AS titles,
               list_sort(list(DISTINCT track_genre)) AS genres, list_sort(list(DISTINCT duration_ms)) AS durations
        FROM {tracks} GROUP BY track_id)"""


CATALOG_CHANGES = f"""
SELECT track_id, CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       b.titles IS DISTINCT FROM a.titles AS name_changed,
       b.genres IS DISTINCT FROM a.genres AS genre_changed, b.durations IS DISTINCT FROM a.durations AS duration_changed
FROM {_catalog_summary_sql(TRACKS)} b FULL JOIN {_catalog_summary_sql(_TRACKS_NEXT)} a USING (track_id)
WHERE b.content IS DISTINCT FROM a.content
"""

FILES_TO_BACKFILL = f"""
SELECT * FROM (
    SELECT source_file, count(*) FILTER (b IS NULL AND a > 0) AS recovered_plays,
           count(*) FILTER (a IS NULL AND b > 0) AS lost_plays,
           CAST(coalesce(sum(b), 0) AS BIGINT) AS listens_now, CAST(coalesce(sum(a), 0) AS BIGINT) AS listens_after
    FROM {VALID_PLAYS}
    LEFT JOIN (SELECT track_id, count(*) AS b FROM {TRACKS} GROUP BY track_id) USING (track_id)
    LEFT JOIN (SELECT track_id, count(*) AS a FROM {_TRACKS_NEXT} GROUP BY track_id) USING (track_id)
    GROUP BY source_file)
WHERE recovered_plays > 0 OR lost_plays > 0 OR listens_now <> listens_after
"""

RECORDING_GROUPS = f"""
WITH RECURSIVE releases AS (
    SELECT DISTINCT track_id, track_name, duration_ms FROM (FROM {TRACKS} UNION ALL FROM {_TRACKS_NEXT})
),
links AS (SELECT a.track_id AS a, b.track_id AS b FROM releases a JOIN releases b USING (track_name, duration_ms)),
reach(track_id, other) AS (
    SELECT track_id, track_id FROM releases
    UNION
    SELECT track_id, b FROM reach JOIN links ON other = a
)
SELECT reach.track_id, min(other) AS group_id, count(*) AS group_size,
       CAST(coalesce(sum(play_count), 0) AS BIGINT) AS group_plays
FROM reach LEFT JOIN {_PLAY_COUNTS} played ON played.track_id = other GROUP BY reach.track_id
"""

CLASSIFY_RESENT_FILES = f"""
WITH delivered AS (
    SELECT source_file, version,
           (coalesce(user_id, ''), coalesce(track_id, ''), coalesce(listen_time, '')) AS line,
           row_number() OVER (PARTITION BY source_file, version, line) AS occurrence
    FROM (SELECT *, TIMESTAMP '-infinity' AS version FROM plays
          UNION ALL SELECT *, {sql.to_utc("arrived_at")} FROM resent_plays)
),
versions AS (
    SELECT *, lag(version) OVER (PARTITION BY source_file ORDER BY version) AS previous
    FROM (SELECT source_file, version, count(*) AS size FROM delivered GROUP BY ALL)
),
compared AS (
    SELECT v.source_file, v.version, v.size, coalesce(any_value(p.size), 0) AS rows_before, count(old.line) AS shared
    FROM versions v
    JOIN delivered new USING (source_file, version)
    LEFT JOIN versions p ON p.source_file = v.source_file AND p.version = v.previous
    LEFT JOIN delivered old ON old.source_file = v.source_file AND old.version = v.previous
                           AND old.line = new.line AND old.occurrence = new.occurrence
    WHERE isfinite(v.version) GROUP BY v.source_file, v.version, v.size
)
SELECT source_file, version AS arrived_at,
       CASE WHEN rows_before = 0 THEN 'new' WHEN shared = size AND shared = rows_before THEN 'retry'
            WHEN shared = size THEN 'shortened' WHEN shared = rows_before THEN 'extended' ELSE 'correction' END AS kind,
       rows_before, size - shared AS rows_added, rows_before - shared AS rows_removed
FROM compared
"""

KPI_RESTATEMENTS = f"""
SELECT listen_date, track_genre, days_after,
       count(*) FILTER (known) AS listen_count, count(DISTINCT user_id) FILTER (known) AS unique_listeners,
       count(*) AS final_listen_count, count(DISTINCT user_id) AS final_unique_listeners
FROM (SELECT *, CAST({sql.to_utc("arrived_at")} AS DATE) <= day + days_after AS known
      FROM (SELECT *, unnest([0, 1, 3, 7]) AS days_after FROM {sql.LISTENS}))
GROUP BY listen_date, track_genre, days_after
"""

HOURLY_VOLUME_ALERTS = f"""
WITH hourly AS (SELECT date_trunc('hour', listen_ts) AS hour_start, count(*) AS plays FROM {VALID_PLAYS} GROUP BY ALL),
calendar AS (SELECT DISTINCT hour_start + to_days(unnest(range(8))) AS hour_start FROM hourly),
compared AS (
    SELECT c.hour_start, sum(coalesce(plays, 0)) FILTER (age = 0) AS play_count,
           quantile_disc(coalesce(plays, 0), 0.5) FILTER (age > 0) AS usual_plays
    FROM (SELECT *, unnest(range(8)) AS age FROM calendar) c
    LEFT JOIN hourly h ON h.hour_start = c.hour_start - to_days(age)
    GROUP BY c.hour_start
)
SELECT hour_start, CAST(play_count AS BIGINT) AS play_count, usual_plays,
       CASE WHEN usual_plays < 10 THEN 'unknown' WHEN 2 * play_count < usual_plays THEN 'drop'
            WHEN play_count > 2 * usual_plays THEN 'spike' ELSE 'normal' END AS status
FROM compared
WHERE play_count > 0
   OR usual_plays > 0 AND hour_start + INTERVAL 1 HOUR <= (SELECT max({sql.to_utc("arrived_at")}) FROM {VALID_PLAYS})
"""

CATALOG_SWITCH_IMPACT = (
    f"SELECT * FROM {sql.kpi_changes(sql.LISTENS, sql.listens('plays', 'songs_next'))}"
)
