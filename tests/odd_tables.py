"""Small test tables consisting mostly of edge cases. All names, IDs and malformed records are synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import TABLE_SCHEMAS, make_arrow_table, parse_utc

GENRES = [
    "acoustic",
    "pop",
    "Pop",
    "pop ",
    "drum#bass",
    "lo-fi, chill",
    "民謡",
    "🎸",
    "\uff5e",
]
NAMES = [
    "Alpha",
    "alpha",
    "Bravo",
    'say "hi", ok',
    " padded ",
    "back\\slash",
    "end\\",
    "é",
    "🎵",
    "x" * 3000,
    "",
    None,
]
DURATIONS = [
    "200000",
    "200000",
    "1",
    "90000.9",
    " 180001",
    "0",
    "-180000",
    "50000000",
    "3:41",
    "",
    None,
]
TRACKS = [f"t{number}" for number in range(24)] + ["1st", "2nd", "T1", "t1 "]
USERS = [str(number) for number in range(14)] + [
    "007",
    "+7",
    " 7.9 ",
    "-1",
    "9007199254740993",
    "9007199254740992",
]
INVALID_USER_IDS = [None, "", "1e3", "guest", "9223372036854775808"]
FILES = ["1", "001", "a b", "c[1]", "100%", "day=1", "écoutes", "a+b%20c", "plain.v2"]
EDGE_CASE_TIMESTAMPS = [
    "2024",
    "2024-06",
    "2024-06-25",
    "2024-06-25T23:30:00-02:00",
    "2024-06-25T00:10:00+05:30",
    " 2024-06-25 10:00 ",
    "2024-06-25T10:00:00.000001Z",
    "1969-12-31 23:59:59.5",
    "1970-01-01 00:10:00",
    "2034-01-01 00:00:00",
    "2024-02-30 00:00:00",
    "25/06/2024",
    "1719337393",
    "",
    None,
]
PLAY_HEADER = "user_id,track_id,listen_time"
SONG_HEADER = "track_id,track_name,duration_ms,track_genre"
USER_HEADER = "user_id,user_name,user_age,user_country,created_at"


def _make_play(rng: random.Random) -> tuple:
    """Generate a play with skewed keys: one track and one user each get a third. Many plays are exactly 30 minutes apart."""
    user_id = rng.choice(["3", rng.choice(USERS), rng.choice(USERS + INVALID_USER_IDS)])
    track_id = rng.choice(
        ["t0", rng.choice(TRACKS), rng.choice(TRACKS + ["nowhere", "", None])]
    )
    day_offset = rng.choice([0, 14, 21, 23, 27, 28, 29, 29, 29, 30, 34, 35, 36, 41])
    listen_time = parse_utc("2024-05-27 22:00") + timedelta(
        day_offset, minutes=10 * rng.randrange(24), seconds=rng.choice([0, 0, 0, 1])
    )
    return (
        user_id,
        track_id,
        (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else f"{listen_time:%Y-%m-%d %H:%M:%S}"
        ),
        "phone",
    )


def _plays(rng: random.Random) -> list[tuple]:
    rows = []
    for i, source_file in enumerate(FILES):
        arrived_at = parse_utc("2024-06-05") + timedelta(days=3 * i + 1)
        rows += [
            (
                source_file,
                arrived_at + timedelta(days=rng.choice([0, 0, 9])),
                *_make_play(rng),
            )
            for _ in range(150)
        ]
    rows += rng.sample(rows, 60)
    return rows + [
        ("junk", parse_utc("2024-06-25"), None, None, None),
        ("lonely", parse_utc("2024-06-25"), "1", "t0", "2001-01-01"),
    ]


def _make_resent_plays(rng: random.Random, plays: list[tuple]) -> list[tuple]:
    first_arrival = parse_utc("2024-08-01")
    second_arrival = parse_utc("2024-08-02")
    return [
        *[("1", first_arrival, *row[2:]) for row in plays if row[0] == "1"],
        *[
            ("c[1]", arrived_at, *_make_play(rng))
            for arrived_at in (first_arrival, second_arrival)
            for _ in range(20)
        ],
        *[("new", second_arrival, *_make_play(rng)) for _ in range(20)],
        ("100%", first_arrival, *_make_play(rng)),
        ("100%", second_arrival, None, None, None),
        ("lonely", first_arrival, None, None, None),
    ]


def _make_songs(rng: random.Random) -> list[tuple]:
    def make_song(track_id: str | None) -> tuple:
        return track_id, *map(
            rng.choice, (NAMES, DURATIONS, GENRES + ["", None], ["A", "B", None])
        )

    rows = [make_song(rng.choice(TRACKS + ["unplayed", "", None])) for _ in range(60)]
    rows += rng.sample(rows, 6)
    return rows + [
        ("t0", "Hit", "200001", "acoustic", "A"),
        ("quiet", "Quiet", "1", "silence", "C"),
    ]


def _make_users(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice(USERS + INVALID_USER_IDS),
            rng.choice(["Ann", "Bo", "", None]),
            rng.choice(["0", "9", "34", "119", "120", "-3", "34.5", "old", None]),
            rng.choice(["Brazil", "brazil", "unknown", "", None]),
            rng.choice(
                [
                    "2024-05-01",
                    "2024-06-24",
                    "2024-06-23T23:30:00-02:00",
                    "2024-07-30",
                    "never",
                    None,
                ]
            ),
        )
        for _ in range(40)
    ]


def _make_landing_files() -> list[tuple]:
    songs_csv = f'{SONG_HEADER}\nt1,"say \\"hi\\", ok",100,pop\nt1,,7.5,"lo-fi, chill"\nt2, padded ,x,pop\n\nt3,Short\n'
    valid_csv = f"{PLAY_HEADER}\n1,t1,2024-06-25\n1,t1,2024-06-25\n   \n2,t2,2024-06-25\n,,\n3,t1\n"
    base_objects = {
        "raw/reference/songs.csv": songs_csv,
        "raw/reference/users.csv": USER_HEADER,
        "raw/streams/": "",
    }
    objects_by_run = {
        1: base_objects
        | {
            "raw/streams/a.csv": valid_csv,
            "raw/streams/é [1].x.csv": valid_csv.replace("\n", "\r"),
            "raw/streams/b.csv": valid_csv,
        },
        2: base_objects
        | {
            "raw/streams/a.csv": valid_csv,
            "raw/streams/deep/bad.csv": "user_id\n",
            "raw/streams/z.csv": "",
        },
        3: base_objects
        | {
            "raw/reference/songs.csv": (
                "\ufefftrack_genre,duration_ms,track_id,track_name,track_id\r\nrock,5,t1,N,t9\r\n"
            ),
            "raw/streams/a.csv": '"listen_time",x,"user_id",,track_id\r\n2024-06-26,"a,b",5,,"t1",surplus\r\n',
            "raw/streams/b.csv": PLAY_HEADER,
            "raw/streams/deep/ok.csv": valid_csv,
            "raw/streams/A.CSV": valid_csv,
            "raw/streams/a.csv.tmp": valid_csv,
            "raw/streams_old/a.csv": "junk",
        },
        5: {"raw/reference/users.csv": USER_HEADER, "raw/streams/a.csv": valid_csv},
        6: base_objects
        | {
            "raw/reference/users.csv": "user_id, user_name",
            "raw/streams/a.csv": "\n" + valid_csv,
        },
        7: base_objects,
        8: {"raw/streams/": ""},
        20240625000009: base_objects
        | {
            "raw/streams/cut.csv": "user_id,track_id,x"
            + "民" * 2800
            + ",listen_time\n",
            "raw/streams/fits.csv": "w" * (8192 - len(PLAY_HEADER) - 1)
            + f",{PLAY_HEADER},beyond\n,1,t1,2024\n",
            "raw/streams/upper.csv": PLAY_HEADER.upper(),
        },
    }
    return [
        (run_id, key, parse_utc("2024-06-01") + timedelta(hours=len(text) % 5), text)
        for run_id, objects in objects_by_run.items()
        for key, text in objects.items()
    ]


def _make_export_files() -> list[tuple]:
    def to_json_lines(*items) -> str:
        return "".join(
            (item if isinstance(item, str) else json.dumps(item)) + "\n"
            for item in items
        )

    kpi = {"date_genre": "2023-01-02#é", "listen_date": "2023-01-02", "listen_count": 1}
    song = {
        "date_genre": "2023-01-02#pop",
        "rank": 1,
        "track_id": "t1",
        "track_name": "N",
        "listen_count": 2,
    }
    genre = {
        "listen_date": "2023-01-02",
        "rank": 1,
        "track_genre": "pop",
        "listen_count": 3,
    }
    malformed_lines = [
        '{"rank":1,"listen_date":"2023',
        "[]",
        "7",
        "null",
        "{'rank':1}",
        json.dumps(genre) + " x",
    ]
    return [
        (
            1,
            "processed/genre_daily_kpis/a.json",
            to_json_lines(kpi | {"avg_listening_time_per_user_ms": 0.1}, " ", "\t"),
        ),
        (
            1,
            "processed/genre_daily_kpis/b.json",
            '{"date_genre":"no day","avg_listening_time_per_user_ms":-1.005}\r',
        ),
        (
            1,
            "processed/top_songs/a.json",
            to_json_lines(song, song | {"rank": 2}, song | {"track_name": None}),
        ),
        (1, "processed/top_songs/_SUCCESS", ""),
        (1, "processed/top_genres/z.json", to_json_lines(genre | {"listen_count": 4})),
        (1, "processed/top_genres/deep/a.json", to_json_lines(genre)),
        (1, "processed/top_genres/a.json.tmp", "{"),
        (
            2,
            "processed/genre_daily_kpis/a.json",
            json.dumps(kpi | {"listen_count": 9}, ensure_ascii=False) + "\r\n",
        ),
        (2, "processed/top_songs/empty.json", ""),
        (3, "processed/top_songs/a.json", to_json_lines(song | {"listen_count": 99})),
        (
            3,
            "processed/top_genres/a.json",
            to_json_lines(*malformed_lines, {"rank": 1}, genre | {"listen_date": None}),
        ),
        (
            10,
            "processed/top_songs/a.json",
            to_json_lines(song | {"rank": 2, "track_id": "t2"}),
        ),
        (11, "processed/top_songs_old/a.json", "{"),
    ]


def _make_key_lookups() -> list[tuple]:
    keys = [
        "2024-06-25#acoustic",
        "2024-06-25#Acoustic",
        "2024-06-25#drum#bass",
        "2024-06-25",
        "2024-06-25 ",
        "",
        None,
    ]
    targets = ["genre_daily_kpis", "top_songs", "top_genres", "other", None]
    return [
        (request_id, *request)
        for request_id, request in enumerate((t, k) for t in targets for k in keys * 2)
    ]


def write_odd_tables(folder: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    plays, songs = _plays(rng), _make_songs(rng)
    rows_by_table = {
        "plays": plays,
        "resent_plays": _make_resent_plays(rng, plays),
        "songs": songs,
        "songs_next": songs[12:] + _make_songs(rng)[:8] + songs[-3:],
        "user_accounts": _make_users(rng),
        "landing_files": _make_landing_files(),
        "export_files": _make_export_files(),
        "key_lookups": _make_key_lookups(),
    }
    return write_tables(folder, rows_by_table)


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> Path:
    """Write each input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return folder
