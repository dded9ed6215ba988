"""DuckDB reference SQL for the queries in `landing.py`."""

from playtally.queries import sql_fragments as sql
from playtally.queries.sql_fragments import INPUT_FILES
from playtally.schemas import REQUIRED_COLUMNS


def _csv_records_sql(files: str, dataset: str, passthrough_columns: str) -> str:
    column_names = REQUIRED_COLUMNS[dataset]
    select_exprs = [
        f"nullif(fields[list_position(header_names, '{name}')], '') AS {name}"
        for name in column_names
    ]
    return rf"""(
        SELECT {passthrough_columns}, {", ".join(select_exprs)}
        FROM (SELECT *, {sql.csv_fields("line")} AS fields
              FROM (SELECT {passthrough_columns}, header_names, unnest(regexp_split_to_array(file_text, '\r\n|\r|\n')[2:]) AS line
                    FROM {files})
              WHERE NOT regexp_full_match(line, ' *')))"""


_PLAY_RECORDS = _csv_records_sql(
    f"{INPUT_FILES} WHERE top_level AND ok", "streams", "run_id, source_file"
)
_SONG_RECORDS = _csv_records_sql(
    f"{INPUT_FILES} WHERE dataset = 'songs' AND ok", "songs", "run_id"
)

DISCOVER_PLAY_FILES = f"""
SELECT run_id, object_key, source_file, top_level, strlen(file_text) AS size_bytes, modified_at
FROM {INPUT_FILES} WHERE dataset = 'streams'
"""

CHECK_REQUIRED_COLUMNS = f"SELECT run_id, object_key, dataset, header_names, missing_columns, ok FROM {INPUT_FILES}"

VALIDATE_INPUTS = f"""
WITH files AS {INPUT_FILES},
runs AS (SELECT DISTINCT run_id FROM landing_files),
checks AS (
    SELECT runs.run_id, 1 AS step, 'raw/reference/songs.csv' AS object_key,
           coalesce(missing_columns, {sql.required_names("songs")}) AS missing_columns
    FROM runs LEFT JOIN files ON files.run_id = runs.run_id AND dataset = 'songs'
    UNION ALL
    SELECT runs.run_id, 2, 'raw/reference/users.csv', coalesce(missing_columns, {sql.required_names("users")})
    FROM runs LEFT JOIN files ON files.run_id = runs.run_id AND dataset = 'users'
    UNION ALL
    SELECT run_id, 3, object_key, missing_columns FROM files WHERE dataset = 'streams'
),
first_failures AS (
    SELECT * FROM checks WHERE len(missing_columns) > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step, object_key) = 1
)
SELECT run_id, (SELECT count(*) FROM checks c WHERE c.run_id = runs.run_id AND c.step = 3) AS play_files,
       object_key IS NULL AS passed, object_key AS failed_key, coalesce(missing_columns, []) AS missing_columns
FROM runs LEFT JOIN first_failures USING (run_id)
"""

PLAY_HEADER_LAYOUTS = f"""
SELECT header_names, ok,
       list_sort(list_distinct(list_filter(header_names,
           lambda name: NOT list_contains({sql.required_names("streams")}, name)))) AS extra_columns,
       count(DISTINCT (object_key, modified_at)) AS files, min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM {INPUT_FILES} WHERE dataset = 'streams' GROUP BY header_names, ok
"""

SCAN_PLAY_FILES = f"SELECT * FROM {_PLAY_RECORDS}"

SCAN_CATALOG_FILES = f"SELECT * FROM {_SONG_RECORDS}"

ETL_RUNS_FROM_RAW_FILES = f"""
WITH last_versions AS (
    SELECT source_file, max(run_id) AS run_id FROM {INPUT_FILES}
    WHERE top_level AND run_id IN (SELECT run_id FROM ({VALIDATE_INPUTS}) WHERE passed)
    GROUP BY source_file
),
stored AS (
    SELECT * FROM {sql.listens(_PLAY_RECORDS, _SONG_RECORDS, on="run_id, track_id")}
    JOIN last_versions USING (source_file, run_id)
)
SELECT * FROM {sql.genre_kpis("stored")}
"""

CONSUME_FILES_ONCE = f"""
WITH listed AS (
    SELECT run_id, strlen(file_text) AS size_bytes,
           run_id = min(run_id) OVER (PARTITION BY object_key, modified_at, strlen(file_text)) AS is_new,
           run_id > min(run_id) OVER (PARTITION BY object_key) AS name_seen
    FROM {INPUT_FILES} WHERE top_level
)
SELECT run_id, count(size_bytes) AS listed_files, count(*) FILTER (is_new) AS consumed_files,
       CAST(coalesce(sum(size_bytes) FILTER (is_new), 0) AS BIGINT) AS consumed_bytes,
       count(*) FILTER (is_new AND name_seen) AS replaced_files, count(*) FILTER (NOT is_new) AS skipped_files
FROM (SELECT DISTINCT run_id FROM landing_files) LEFT JOIN listed USING (run_id) GROUP BY run_id
"""

ARCHIVE_RUN_FILES = """
SELECT run_id, object_key AS from_key, 'archive/' || run_id || '/' || substr(object_key, 13) AS to_key,
       strlen(file_text) AS size_bytes, count(*) OVER (PARTITION BY run_id) AS moved_count
FROM landing_files WHERE starts_with(object_key, 'raw/streams/') AND NOT ends_with(object_key, '/')
"""
