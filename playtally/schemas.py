"""Explicit schemas for all inputs and stored tables. Schemas are never inferred from files."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DAY = DateType()
INSTANT = TimestampType()


def record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Required header columns for each input dataset, in validation order.
REQUIRED_COLUMNS = {
    "songs": ("track_id", "track_name", "duration_ms", "track_genre"),
    "users": ("user_id", "user_name", "user_age", "user_country", "created_at"),
    "streams": ("user_id", "track_id", "listen_time"),
}

RAW_PLAYS = record(
    source_file=TEXT,
    arrived_at=INSTANT,
    user_id=TEXT,
    track_id=TEXT,
    listen_time=TEXT,
    device=TEXT,
)
RAW_SONGS = record(
    track_id=TEXT, track_name=TEXT, duration_ms=TEXT, track_genre=TEXT, artist_name=TEXT
)
RAW_USERS = record(
    user_id=TEXT, user_name=TEXT, user_age=TEXT, user_country=TEXT, created_at=TEXT
)
LANDING_FILES = record(
    run_id=LONG, object_key=TEXT, modified_at=INSTANT, file_text=TEXT
)
EXPORT_FILES = record(load_id=LONG, object_key=TEXT, file_text=TEXT)
KEY_LOOKUPS = record(request_id=LONG, target_table=TEXT, lookup_key=TEXT)

LISTENS = record(
    source_file=TEXT,
    listen_date=DAY,
    track_genre=TEXT,
    user_id=LONG,
    track_id=TEXT,
    track_name=TEXT,
    duration_ms=LONG,
)

SERVING_DECIMAL_PLACES = 2


@dataclass(frozen=True)
class ResultTable:
    """A published result table. The first key column is a string that starts with the row's date."""

    name: str
    keys: tuple[str, ...]
    schema: StructType

    @property
    def lookup_column(self) -> str:
        return self.keys[0]

    @property
    def served_schema(self) -> StructType:
        """The schema with double columns replaced by fixed-precision decimals."""
        decimal_type = DecimalType(38, SERVING_DECIMAL_PLACES)
        return record(
            **{
                f.name: decimal_type if f.dataType == DoubleType() else f.dataType
                for f in self.schema
            }
        )


GENRE_KPIS = ResultTable(
    "genre_daily_kpis",
    ("date_genre",),
    record(
        date_genre=TEXT,
        listen_date=TEXT,
        track_genre=TEXT,
        listen_count=LONG,
        unique_listeners=LONG,
        total_listening_time_ms=LONG,
        avg_listening_time_per_user_ms=DoubleType(),
    ),
)
TOP_SONGS = ResultTable(
    "top_songs",
    ("date_genre", "rank"),
    record(
        date_genre=TEXT,
        rank=INT,
        listen_date=TEXT,
        track_genre=TEXT,
        track_id=TEXT,
        track_name=TEXT,
        listen_count=LONG,
    ),
)
TOP_GENRES = ResultTable(
    "top_genres",
    ("listen_date", "rank"),
    record(listen_date=TEXT, rank=INT, track_genre=TEXT, listen_count=LONG),
)
RESULT_TABLES = (GENRE_KPIS, TOP_SONGS, TOP_GENRES)
