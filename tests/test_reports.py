"""Test reports on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from playtally.operators import charts
from playtally.operators.audience import find_implausible_days
from playtally.operators.cleaning import get_valid_tracks
from playtally.operators.deliveries import compare_deliveries
from playtally.operators.kpis import compute_catalog_switch_impact
from playtally.operators.periods import compute_listener_flows
from playtally.operators.ranking import compute_cutoff_ties
from playtally.schemas import RAW_PLAYS, RAW_SONGS
from tests.support import parse_utc, to_multiset, plays, table

DAY = "2024-06-25"


def test_catalog_switch_reports_genre_changes_duplicates_and_duration_changes_but_not_renames(
    spark,
):
    play_rows = [
        (1, "moved"),
        (1, "moved"),
        (2, "doubled"),
        (2, "longer"),
        (3, "longer"),
        (4, "renamed"),
        (5, "unknown"),
    ]
    old_catalog = [
        ("moved", "M", "10", "pop"),
        ("doubled", "D", "20", "jazz"),
        ("longer", "L", "30", "folk"),
        ("renamed", "R", "40", "soul"),
    ]
    new_catalog = [
        ("moved", "M", "10", "rock"),
        *[("doubled", "D", "20", "jazz")] * 2,
        ("longer", "L", "35", "folk"),
        ("renamed", None, "40", "soul"),
        ("unknown", "U", "n/a", "soul"),
    ]
    catalog_dfs = [
        get_valid_tracks(table(spark, RAW_SONGS, rows))
        for rows in (old_catalog, new_catalog)
    ]
    impact_df = compute_catalog_switch_impact(
        plays(spark, [(user, track, DAY) for user, track in play_rows]), *catalog_dfs
    )
    assert to_multiset(impact_df) == to_multiset(
        [
            (DAY, "pop", "delete", 2, None, 1, None, 20, None),
            (DAY, "rock", "insert", None, 2, None, 1, None, 20),
            (DAY, "jazz", "update", 1, 2, 1, 1, 20, 40),
            (DAY, "folk", "update", 2, 2, 2, 2, 60, 70),
        ]
    )


@pytest.mark.parametrize(
    ("listens", "places", "expected"),
    [
        ([9, 7, 5, 2], 3, (5, 1, 0, 3)),
        ([9, 5, 5, 5, 5, 1], 3, (5, 2, 2, 0)),
        ([4, 4, 4, 1], 3, (4, 3, 0, 3)),
        ([4, 4, 4, 1], 1, (4, 1, 2, 0)),
        ([8, 3], 3, (3, 1, 0, None)),
    ],
)
def test_counts_ties_at_rank_cutoff(spark, listens, places, expected):
    rows = [(date.fromisoformat(DAY), "pop", count) for count in listens]
    song_counts_df = table(
        spark, "listen_date date, track_genre string, listen_count long", rows
    )
    assert to_multiset(compute_cutoff_ties(song_counts_df, places)) == to_multiset(
        [(DAY, "pop", *expected)]
    )


@pytest.fixture(scope="module")
def tracks(spark):
    songs = [
        ("a", "A", "60000", "pop", "Ann"),
        ("b", "B", "60000", "pop", "Bo"),
        ("long", "L", "50000000", "pop", "Ann"),
    ]
    return get_valid_tracks(table(spark, RAW_SONGS, songs))


def test_rising_tracks_exclude_already_popular_track_at_start_of_feed(spark):
    listener_counts = {
        ("hit", 24): 1,
        ("hit", 25): 30,
        ("hit", 26): 30,
        ("hit", 27): 30,
        ("new", 26): 6,
        ("new", 27): 9,
    }
    play_rows = [
        (user, track, f"2024-06-{day}")
        for (track, day), count in listener_counts.items()
        for user in range(count)
    ]
    assert to_multiset(
        charts.find_rising_tracks(plays(spark, play_rows))
    ) == to_multiset(
        [("2024-06-26", 1, "new", 6, 0.0, 6.0), ("2024-06-27", 1, "new", 9, 3.0, 3.0)]
    )


def test_full_genre_churn_is_reported_only_for_weeks_with_data(spark):
    rows = [
        ("pop", 1, 3),
        ("pop", 2, 4),
        ("jazz", 1, 3),
        ("jazz", 1, 10),
        ("jazz", 3, 11),
        ("pop", 1, 24),
    ]
    dated_rows = [(genre, user, date(2024, 6, day)) for genre, user, day in rows]
    tallies_df = table(
        spark, "track_genre string, user_id long, listen_date date", dated_rows
    )
    assert to_multiset(compute_listener_flows(tallies_df)) == to_multiset(
        [
            ("2024-06-03", "pop", 2, 2, 0, 0, 0),
            ("2024-06-03", "jazz", 1, 1, 0, 0, 0),
            ("2024-06-10", "pop", 0, 0, 0, 0, 2),
            ("2024-06-10", "jazz", 2, 1, 1, 0, 0),
            ("2024-06-24", "pop", 1, 0, 0, 1, 0),
        ]
    )


def test_repeat_plays_do_not_inflate_rank_by_unique_listeners(spark, tracks):
    plays_df = plays(spark, [(1, "a", DAY)] * 5 + [(1, "b", DAY), (2, "b", DAY)])
    expected = [(DAY, "pop", 1, "b", "B", 2, 2), (DAY, "pop", 2, "a", "A", 1, 5)]
    assert to_multiset(
        charts.get_top_songs_by_listeners(plays_df, tracks)
    ) == to_multiset(expected)


def test_excludes_all_plays_from_user_days_over_24_hours(spark, tracks):
    plays_df = plays(
        spark,
        [(1, "long", DAY)] * 2
        + [(1, "a", DAY)] * 3
        + [(2, "a", DAY), (2, "b", DAY), (3, "b", DAY)],
    )
    top_songs_df = charts.get_top_songs_excluding(
        plays_df, tracks, find_implausible_days(plays_df, tracks)
    )
    actual_df = top_songs_df.select(
        "rank", "track_id", "listen_count", "excluded_listens", "published_rank"
    )
    assert to_multiset(actual_df) == to_multiset([(1, "b", 2, 0, 2), (2, "a", 1, 3, 1)])


def test_weekly_artist_chart_aggregates_tracks_and_includes_previous_rank(
    spark, tracks
):
    play_rows = [
        (1, "a", "2024-06-17"),
        (1, "long", "2024-06-23"),
        (1, "b", "2024-06-23"),
        (1, "b", DAY),
        (2, "b", DAY),
    ]
    assert to_multiset(
        charts.build_weekly_artist_chart(plays(spark, play_rows), tracks)
    ) == to_multiset(
        [
            ("2024-06-17", 1, "Ann", 2, 1, None),
            ("2024-06-17", 2, "Bo", 1, 1, None),
            ("2024-06-24", 1, "Bo", 2, 2, 2),
        ]
    )


def test_compares_each_delivery_with_previous_delivery(spark):
    def make_delivery(source_file: str, day: int, users: str) -> list[tuple]:
        return [
            (source_file, parse_utc(f"2024-07-0{day}"), user, "t", DAY)
            for user in users
        ]

    later_rows = (
        make_delivery("f", 2, "211")
        + make_delivery("f", 3, "12")
        + make_delivery("f", 4, "123")
        + make_delivery("f", 5, "124")
        + make_delivery("g", 2, "1")
    )
    comparison_df = compare_deliveries(
        table(spark, RAW_PLAYS, make_delivery("f", 1, "112")),
        table(spark, RAW_PLAYS, later_rows),
    )
    assert to_multiset(comparison_df.drop("arrived_at")) == to_multiset(
        [
            ("f", "retry", 3, 0, 0),
            ("f", "shortened", 3, 0, 1),
            ("f", "extended", 2, 1, 0),
            ("f", "correction", 3, 1, 1),
            ("g", "new", 0, 1, 0),
        ]
    )
