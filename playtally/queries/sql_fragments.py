"""Shared DuckDB SQL fragments. Functions that take a relation return a subquery."""

from playtally.schemas import REQUIRED_COLUMNS


def parse_long(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[[:space:]]*[+-]?(\d+(\.\d*)?|\.\d*)[[:space:]]*')
        THEN TRY_CAST(regexp_extract({expr}, '[+-]') || '0'
                      || regexp_extract({expr}, '^[^\d.]*(\d*)', 1) AS BIGINT) END"""


def parse_timestamp(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"
    local_ts = rf"regexp_replace({trimmed}, '(Z|[+-]\d\d:\d\d)$', '')"
    offset = rf"regexp_extract({trimmed}, '([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes'])"
    return rf"""CASE WHEN regexp_full_match({trimmed},
            '\d{{4}}(-\d\d(-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?)?)?')
        THEN TRY_CAST({local_ts} || substr('0000-01-01 00:00:00', length({local_ts}) + 1) AS TIMESTAMP)
            - to_minutes(coalesce(TRY_CAST({offset}.sign || {offset}.hours AS INT) * 60
                                + TRY_CAST({offset}.sign || {offset}.minutes AS INT), 0)) END"""


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def week_start(day: str) -> str:
    return f"CAST(date_trunc('week', {day}) AS DATE)"


def time_per_listener(total_time: str, listener_count: str) -> str:
    """Return SQL for average time per listener, rounded half away from zero to two decimals using integer math."""
    hundredths = f"(200 * abs(CAST({total_time} AS HUGEINT)) + {listener_count}) // (2 * {listener_count})"
    return f"CAST(sign({total_time}) * ({hundredths}) AS DOUBLE) / 100"


def typed_plays(raw_plays: str = "plays") -> str:
    return f"""(
        SELECT *, CAST(listen_ts AS DATE) AS day, CAST(CAST(listen_ts AS DATE) AS VARCHAR) AS listen_date,
               user_id IS NOT NULL AND track_id IS NOT NULL AND listen_ts IS NOT NULL AS is_valid
        FROM (SELECT r.* EXCLUDE (user_id, track_id), {parse_long("r.user_id")} AS user_id,
                     nullif(r.track_id, '') AS track_id, {parse_timestamp("r.listen_time")} AS listen_ts
              FROM {raw_plays} r))"""


def valid_plays(raw_plays: str = "plays") -> str:
    return f"(SELECT * FROM {typed_plays(raw_plays)} WHERE is_valid)"


def valid_tracks(raw_songs: str = "songs") -> str:
    return f"""(
        SELECT * FROM (
            SELECT r.* EXCLUDE (track_name, duration_ms), nullif(r.track_name, '') AS track_name,
                   {parse_long("r.duration_ms")} AS duration_ms
            FROM {raw_songs} r)
        WHERE track_id <> '' AND track_genre <> '' AND duration_ms IS NOT NULL)"""


def listens(
    raw_plays: str = "plays", raw_songs: str = "songs", on: str = "track_id"
) -> str:
    return f"(SELECT * FROM {valid_plays(raw_plays)} JOIN {valid_tracks(raw_songs)} USING ({on}))"


def plays_by_arrival(condition: str) -> str:
    """Return a subquery selecting plays from files whose `arrival_day` satisfies `condition`."""
    return f"""(
        SELECT * EXCLUDE (arrival_day) FROM (
            SELECT *, CAST({to_utc("min(arrived_at) OVER (PARTITION BY source_file)")} AS DATE) AS arrival_day FROM plays)
        WHERE {condition})"""


def genre_kpis(listens_relation: str) -> str:
    return f"""(
        SELECT listen_date || '#' || track_genre AS date_genre, listen_date, track_genre,
               count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
               CAST(sum(duration_ms) AS BIGINT) AS total_listening_time_ms,
               {time_per_listener("sum(duration_ms)", "count(DISTINCT user_id)")} AS avg_listening_time_per_user_ms
        FROM {listens_relation} GROUP BY listen_date, track_genre)"""


def kpi_changes(old_listens: str, new_listens: str) -> str:
    return f"""(
        SELECT listen_date, track_genre,
               CASE WHEN o.listen_count IS NULL THEN 'insert' WHEN n.listen_count IS NULL THEN 'delete'
                    ELSE 'update' END AS change_type,
               o.listen_count AS old_listen_count, n.listen_count AS new_listen_count,
               o.unique_listeners AS old_unique_listeners, n.unique_listeners AS new_unique_listeners,
               o.total_listening_time_ms AS old_total_listening_time_ms,
               n.total_listening_time_ms AS new_total_listening_time_ms
        FROM {genre_kpis(old_listens)} o FULL JOIN {genre_kpis(new_listens)} n USING (listen_date, track_genre)
        WHERE o.listen_count IS DISTINCT FROM n.listen_count OR o.unique_listeners <> n.unique_listeners
           OR o.total_listening_time_ms <> n.total_listening_time_ms)"""


def ranked_songs(
    listens_relation: str, group_cols: str = "listen_date, track_genre"
) -> str:
    return f"""(
        SELECT {group_cols},
               CAST(row_number() OVER (PARTITION BY {group_cols}
                   ORDER BY count(*) DESC, track_name NULLS FIRST, track_id) AS INT) AS rank,
               track_id, track_name, count(*) AS listen_count
        FROM {listens_relation} GROUP BY {group_cols}, track_id, track_name)"""


def top_songs(listens_relation: str) -> str:
    return f"""(
        SELECT listen_date || '#' || track_genre AS date_genre, rank, listen_date, track_genre,
               track_id, track_name, listen_count
        FROM {ranked_songs(listens_relation)} WHERE rank <= 3)"""


def ranked_genres(listens_relation: str) -> str:
    return f"""(
        SELECT listen_date,
               CAST(row_number() OVER (PARTITION BY listen_date ORDER BY count(*) DESC, track_genre) AS INT) AS rank,
               track_genre, count(*) AS listen_count
        FROM {listens_relation} GROUP BY listen_date, track_genre)"""


def top_genres(listens_relation: str, places: int = 5) -> str:
    return f"(SELECT * FROM {ranked_genres(listens_relation)} WHERE rank <= {places})"


def sessions(plays: str) -> str:
    """Return a subquery that adds a per-user `session_number` to each play."""
    return f"""(
        SELECT *, CAST(sum(opens) OVER (PARTITION BY user_id ORDER BY listen_ts) AS INT) AS session_number
        FROM (SELECT *, CASE WHEN epoch_us(listen_ts) - lag(epoch_us(listen_ts))
                                  OVER (PARTITION BY user_id ORDER BY listen_ts) <= 1800000000
                             THEN 0 ELSE 1 END AS opens
              FROM {plays}))"""


def csv_fields(line: str) -> str:
    return rf"""list_transform(regexp_extract_all({line} || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%'
            THEN regexp_replace(regexp_replace(field, '^"|"$', '', 'g'), '\\(["\\])', '\1', 'g') ELSE field END)"""


def required_names(dataset: str) -> str:
    return str(sorted(REQUIRED_COLUMNS[dataset]))


VALID_PLAYS = valid_plays()
TRACKS = valid_tracks()
LISTENS = listens()

REPLAYED_PLAYS = """(
    SELECT * FROM plays WHERE source_file NOT IN (SELECT source_file FROM resent_plays)
    UNION ALL
    SELECT * FROM resent_plays QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY source_file))"""
REPLAYED_LISTENS = listens(REPLAYED_PLAYS)

PROFILES = f"""(
    SELECT user_id, user_name, {parse_long("age_text")} AS user_age, user_country, created_ts, source_rows
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS source_rows
        FROM (SELECT {parse_long("r.user_id")} AS user_id, nullif(user_name, '') AS user_name,
                     nullif(user_age, '') AS age_text, nullif(user_country, '') AS user_country,
                     {parse_timestamp("created_at")} AS created_ts
              FROM user_accounts r)
        WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_ts DESC NULLS LAST,
            user_country NULLS LAST, age_text NULLS LAST, user_name NULLS LAST) = 1))"""

# Input files from all runs with their parsed headers. Headers are truncated to 8,192 bytes.
INPUT_FILES = rf"""(
    WITH named AS (
        SELECT *, regexp_extract(file_text, '^[^\r\n]*') AS first_line,
               CASE WHEN object_key = 'raw/reference/songs.csv' THEN 'songs'
                    WHEN object_key = 'raw/reference/users.csv' THEN 'users'
                    WHEN starts_with(object_key, 'raw/streams/') AND ends_with(object_key, '.csv') THEN 'streams'
               END AS dataset
        FROM landing_files
    ), fitted AS (
        SELECT *, CASE WHEN strlen(first_line) <= 8192 THEN first_line ELSE left(first_line,
            2047 + len(list_filter(range(2048, 8193), lambda n: strlen(left(first_line, n)) <= 8192))) END AS fitting
        FROM named WHERE dataset IS NOT NULL
    ), cut AS (
        SELECT *, regexp_replace(fitting, '^\x{{FEFF}}', '')
                  || CASE WHEN fitting <> first_line AND strlen(fitting) < 8192 THEN chr(65533) ELSE '' END AS header
        FROM fitted
    ), parsed AS (
        SELECT *, CASE WHEN header = '' THEN [] ELSE {csv_fields("header")} END AS header_names,
               CASE dataset WHEN 'songs' THEN {required_names("songs")} WHEN 'users' THEN {required_names("users")}
                            ELSE {required_names("streams")} END AS required
        FROM cut
    )
    SELECT run_id, object_key, {to_utc("modified_at")} AS modified_at, file_text, dataset, header_names,
           list_filter(required, lambda name: NOT list_contains(header_names, name)) AS missing_columns,
           list_has_all(header_names, required) AS ok,
           regexp_extract(object_key, '([^/]*)\.csv$', 1) AS source_file,
           dataset = 'streams' AND NOT contains(substr(object_key, 13), '/') AS top_level
    FROM parsed)"""
