"""Test timeliness reports on small arrival histories with known expected results."""

from playtally.operators.cleaning import valid_plays, get_valid_tracks
from playtally.operators.listens import build_genre_tallies
from playtally.operators.timeliness import check_hourly_volume, compute_kpis_as_of
from playtally.schemas import RAW_PLAYS, RAW_SONGS
from tests.support import parse_utc, to_multiset, records, table


def make_plays_with_arrival_times(spark, rows):
    """Build valid plays of a single track from (arrival time, user ID, listen time) tuples."""
    return valid_plays(
        table(
            spark,
            RAW_PLAYS,
            [
                ("f", parse_utc(arrived_at), user, "t", listen_time)
                for arrived_at, user, listen_time in rows
            ],
        )
    )


def test_hourly_volume_flags_drops_and_spikes_and_ignores_future_hours(spark):
    counts = {
        f"2024-06-{day} {hour}:00": 20 for day in range(10, 19) for hour in (10, 11, 12)
    }
    counts |= {"2024-06-17 10:00": 0, "2024-06-17 11:00": 60}
    plays_df = make_plays_with_arrival_times(
        spark,
        [
            ("2024-06-18 13:00", "1", listen_time)
            for listen_time, count in counts.items()
            for _ in range(count)
        ],
    )
    status_by_hour = {
        f"{row['hour_start']:%Y-%m-%d %H:%M}": row["status"]
        for row in records(check_hourly_volume(plays_df))
    }

    assert status_by_hour.keys() == counts.keys()
    assert {hour for hour in status_by_hour if status_by_hour[hour] == "unknown"} == {
        hour for hour in counts if hour < "2024-06-14"
    }
    anomalies = {
        hour: status
        for hour, status in status_by_hour.items()
        if status in ("drop", "spike")
    }
    assert anomalies == {"2024-06-17 10:00": "drop", "2024-06-17 11:00": "spike"}


def test_as_of_kpis_accumulate_late_plays_and_deduplicate_listeners(spark):
    rows = [
        ("2024-06-25 23:59", "1"),
        ("2024-06-26", "1"),
        ("2024-06-26", "2"),
        ("2024-08-01", "3"),
    ]
    plays_df = make_plays_with_arrival_times(
        spark, [(arrived_at, user, "2024-06-25 12:00") for arrived_at, user in rows]
    )
    tallies_df = build_genre_tallies(
        plays_df, get_valid_tracks(table(spark, RAW_SONGS, [("t", "T", "1", "pop")]))
    )
    snapshots_df = compute_kpis_as_of(tallies_df, (0, 1, 7)).drop(
        "listen_date", "track_genre"
    )
    assert to_multiset(snapshots_df) == to_multiset(
        [(0, 1, 1, 4, 3), (1, 3, 2, 4, 3), (7, 3, 2, 4, 3)]
    )
