"""Synthetic play data, including invalid rows, with expected results small enough to verify by hand."""

SONGS_CSV = """track_id,track_name,duration_ms,track_genre,popularity
t1,Alpha,200000,rock,10
t2,Bravo,180000,rock,20
t3,Charlie,240000,rock,30
t4,Bravo,100000,rock,40
t5,Echo,150000,pop,50
t5,Echo,150000,dance,50
t6,,120000,jazz,60
t7,Golf,130000,jazz,70
t8,Hotel,90000.9,folk,80
t9,India,60000,soul,90
t10,Juliet,abc,rock,1
t11,Kilo,100000,,2
"""

USERS_CSV = """user_id,user_name,user_age,user_country,created_at
1,User One,30,Ireland,2024-01-01
"""

MORNING_PLAYS_CSV = """user_id,track_id,listen_time
1,t1,2024-06-25 08:00:00
1,t1,2024-06-25 08:00:00
2,t2,2024-06-25 09:00:00
2,t5,2024-06-25 10:00:00
3,t6,2024-06-25 11:00:00
3,t7,2024-06-25 12:00:00
x,t1,2024-06-25 13:00:00
4,,2024-06-25 13:00:00
4,t1,25/06/2024
4,t99,2024-06-25 14:00:00
4,t10,2024-06-25 14:00:00
4,t11,2024-06-25 14:00:00
"""

EVENING_PLAYS_CSV = """user_id,track_id,listen_time
1,t3,2024-06-25 15:00:00
3,t4,2024-06-25T16:00:00
2,t8,2024-06-25 17:00:00
2,t9,2024-06-25 23:59:59
1,t2,2024-06-25T23:30:00-02:00
"""

DAY, NEXT_DAY = "2024-06-25", "2024-06-26"

EXPECTED_RESULTS = {
    "genre_daily_kpis": [
        (f"{DAY}#dance", DAY, "dance", 1, 1, 150000, 150000.0),
        (f"{DAY}#folk", DAY, "folk", 1, 1, 90000, 90000.0),
        (f"{DAY}#jazz", DAY, "jazz", 2, 1, 250000, 250000.0),
        (f"{DAY}#pop", DAY, "pop", 1, 1, 150000, 150000.0),
        (f"{DAY}#rock", DAY, "rock", 5, 3, 920000, 306666.67),
        (f"{DAY}#soul", DAY, "soul", 1, 1, 60000, 60000.0),
        (f"{NEXT_DAY}#rock", NEXT_DAY, "rock", 1, 1, 180000, 180000.0),
    ],
    "top_songs": [
        (f"{DAY}#dance", 1, DAY, "dance", "t5", "Echo", 1),
        (f"{DAY}#folk", 1, DAY, "folk", "t8", "Hotel", 1),
        (f"{DAY}#jazz", 1, DAY, "jazz", "t6", None, 1),
        (f"{DAY}#jazz", 2, DAY, "jazz", "t7", "Golf", 1),
        (f"{DAY}#pop", 1, DAY, "pop", "t5", "Echo", 1),
        (f"{DAY}#rock", 1, DAY, "rock", "t1", "Alpha", 2),
        (f"{DAY}#rock", 2, DAY, "rock", "t2", "Bravo", 1),
        (f"{DAY}#rock", 3, DAY, "rock", "t4", "Bravo", 1),
        (f"{DAY}#soul", 1, DAY, "soul", "t9", "India", 1),
        (f"{NEXT_DAY}#rock", 1, NEXT_DAY, "rock", "t2", "Bravo", 1),
    ],
    "top_genres": [
        (DAY, 1, "rock", 5),
        (DAY, 2, "jazz", 2),
        (DAY, 3, "dance", 1),
        (DAY, 4, "folk", 1),
        (DAY, 5, "pop", 1),
        (NEXT_DAY, 1, "rock", 1),
    ],
}
