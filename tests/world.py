"""Synthetic test data for a small movie rating service, including deliberately malformed and edge-case rows."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelkin.defaults import HASH_PRIME
from reelkin.functions.ratings import VALID_RATINGS
from reelkin.operators.minhash import HashFamily
from reelkin.sources import schemas

GUEST, SIGN_UP_MOVIE = 7, 1
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
MOVIES = [*range(1, 260), -5, 2**40, 3 + HASH_PRIME, LOWEST_ID, HIGHEST_ID]
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
WEEK = timedelta(hours=168)
ONE_MICROSECOND = timedelta(microseconds=1)
INVALID_RATINGS = [None, float("nan"), float("inf"), 0.0, -1.0, 3.7, 5.5]

EDGE_CASE_LINES = [
    None,
    "",
    " \r",
    "userId,movieId,rating,timestamp",
    " userId \r",
    "userid,movieId,rating,timestamp",
    "1,2,3.5",
    "1,2,3.5,4,",
    "1;2;3.5;4",
    ",,,",
    " 007 ,\r08, 03.50 , 0 \r",
    "1,2,5,",
    "1,2,5.,3",
    "1,2,.5,3",
    "1,2,0.0,3",
    "1,2,4.25,3",
    "1,2,4e0,3",
    "1,2,４.0,3",
    "-1,2,3,4",
    "1 1,2,3,4",
    "\t1,2,3,4",
    '"1",2,3,4',
    "999999999999999999,2,0.5,9999999999",
    "9999999999999999999,2,3,4",
    "1,2,3,17000000000",
    "1,2,3,4\n",
    "1,2,3,4" * 2_000,
]


def table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(schemas.TABLES[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_data_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write each table to ``folder`` as Parquet. Omitted tables are empty, except for the default hash coefficients."""
    tables.setdefault("hash_coefficients", list(reversed(HashFamily.seeded().hashes)))
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def _generate_histories(rng: random.Random) -> dict[int, set[int]]:
    def sample_skewed_history(n: int) -> set[int]:
        return {
            SIGN_UP_MOVIE,
            *rng.sample(MOVIES[:25], min(n // 2, 20)),
            *rng.sample(MOVIES, n),
        }

    histories = {
        GUEST: set(MOVIES[:-20]) | {LOWEST_ID, HIGHEST_ID},
        GUEST + 1: set(MOVIES[2:-20]),
    }
    histories |= {
        user: sample_skewed_history(rng.choice([0, 1, 2, 4, 9]))
        for user in range(100, 170)
    }
    histories |= {
        user: sample_skewed_history(rng.randrange(30, 110)) for user in range(200, 220)
    }
    # Exact duplicates, near-duplicates, a chain of overlapping histories, and users on either side of the
    # activity threshold.
    base_history = sample_skewed_history(40)
    histories |= {user: base_history for user in (LOWEST_ID, 301, 305, 309, HIGHEST_ID)}
    histories |= {user: base_history ^ {rng.choice(MOVIES)} for user in range(310, 318)}
    histories |= {300: histories[310], 2**33: histories[310]}
    histories |= {
        400 + step: set(MOVIES[2 * step : 2 * step + 100 + step % 2])
        for step in range(12)
    }
    histories |= {500 + n: set(MOVIES[150 : 150 + n]) for n in (39, 40, 41, 50, 51)}
    return histories


def _generate_ratings(
    rng: random.Random, histories: dict[int, set[int]]
) -> list[tuple]:
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        NEW_YEAR - ONE_MICROSECOND,
    ]
    timestamps += [NEW_YEAR - timedelta(days=days) for days in range(0, 900, 60)]
    rows = [
        (
            user,
            movie,
            5.0 if user % 10 == 9 else rng.choice(VALID_RATINGS),
            rng.choice(timestamps),
        )
        for user, movies in histories.items()
        for movie in sorted(movies)
    ]
    rows += rng.sample(rows, 100)
    rows += [
        (*row[:2], rng.choice(VALID_RATINGS), rng.choice([row[3], *timestamps[:4]]))
        for row in rng.sample(rows, 150)
    ]
    rows += [
        (*row[:2], rng.choice(INVALID_RATINGS), NEW_YEAR)
        for row in rng.sample(rows, 60)
    ]
    rows += [
        (600, movie, rng.choice(INVALID_RATINGS), None) for movie in histories[550]
    ]
    rows += [(301, SIGN_UP_MOVIE, 4.0, None)] * 80 + [
        (540, MOVIES[150], 4.0, None)
    ] * 80
    rows += [
        (None, 2, 4.0, NEW_YEAR),
        (601, None, 4.0, NEW_YEAR),
        (GUEST, None, 3.0, None),
        (None,) * 4,
        (None,) * 4,
    ]
    rng.shuffle(rows)
    return rows


def _generate_lists(rng: random.Random, users: list[int]) -> list[tuple]:
    def sample_entries(n: int) -> list[tuple | None]:
        candidates = [
            (movie, rng.choice([None, 0.5, rng.random()]))
            for movie in [*MOVIES, None, 10**6]
        ] + [None]
        return rng.choices(candidates, k=n)

    served_users = [*rng.choices(users[60:100], k=50), *[GUEST] * 12, None, 10**9]
    rows = [
        (
            i,
            user,
            rng.choice(["b", "B", "é"]),
            NEW_YEAR + timedelta(days=i % 9),
            sample_entries(rng.choice([3, 100, 300])),
        )
        for i, user in enumerate(served_users)
    ]
    return rows + [
        (100, GUEST, "b", NEW_YEAR, None),
        (101, GUEST, "empty", NEW_YEAR, []),
        (102, GUEST, "b", None, sample_entries(20)),
        (103, 700, "b", NEW_YEAR, [(movie, 1.0) for movie in (1, 2, 3, 4)]),
    ]


def _generate_rating_changes(
    rng: random.Random, ratings: list[tuple], histories: dict[int, set[int]]
) -> list[tuple]:
    def sample_timestamp() -> datetime:
        return NEW_YEAR + timedelta(hours=rng.randrange(-48, 400, 12))

    change_types = ["upsert", "upsert", "delete"]
    events = [
        (
            user,
            movie,
            rng.choice(change_types),
            rng.choice(VALID_RATINGS),
            rng.choice([rated_at, sample_timestamp()]),
        )
        for user, movie, _, rated_at in rng.sample(ratings, 120) * 2
    ]
    events += [
        (
            GUEST,
            rng.choice(MOVIES),
            "upsert",
            rng.choice(VALID_RATINGS),
            sample_timestamp(),
        )
        for _ in range(150)
    ]
    events += [
        (user, movie, "upsert", 4.0, sample_timestamp())
        for user in (701, 702)
        for movie in histories[405]
    ]
    events += [
        (539, MOVIES[189], "upsert", 3.0, NEW_YEAR),
        (108, 10**7, "delete", None, NEW_YEAR),
    ]
    events += [
        (541, movie, "delete", None, NEW_YEAR + WEEK) for movie in MOVIES[150:153]
    ]
    boundary_timestamps = (
        NEW_YEAR - ONE_MICROSECOND,
        NEW_YEAR,
        NEW_YEAR + WEEK,
        NEW_YEAR + WEEK + ONE_MICROSECOND,
    )
    events += [
        (700, movie, "upsert", 3.0, changed_at)
        for movie, changed_at in enumerate(boundary_timestamps, 1)
    ]
    events += [
        (101, 2, change_type, 4.0, NEW_YEAR) for change_type in ("UPSERT", "skip", None)
    ]
    events += [(102, 2, "upsert", rating, NEW_YEAR) for rating in INVALID_RATINGS]
    arrival_delays = [
        timedelta(0),
        timedelta(hours=-1),
        WEEK,
        WEEK + ONE_MICROSECOND,
        timedelta(hours=2),
        timedelta(days=900),
    ]
    rows = [
        (i, *event, (event[-1] or NEW_YEAR) + rng.choice(arrival_delays))
        for i, event in enumerate(events)
    ]
    rows += rng.sample(rows, 80)
    rng.shuffle(rows)
    return rows


def _generate_genome(rng: random.Random) -> list[tuple]:
    def sample_vector() -> list[float]:
        return [rng.random() ** 4 for _ in range(64)]

    base_vector = sample_vector()
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        base_vector[:40],
        base_vector + [0.5],
        [None, *base_vector[1:]],
        [1.5, *base_vector[1:]],
        [float("nan")] * 64,
    ]
    rows = [(movie, sample_vector()) for movie in [*MOVIES[::3], *range(1_000, 1_012)]]
    return (
        rows
        + [(movie, base_vector) for movie in range(1_020, 1_024)]
        + list(enumerate(invalid_vectors, 2_000))
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    histories = _generate_histories(rng)
    users = list(histories)
    ratings = _generate_ratings(rng, histories)
    cohorts = ["household", "Household", "friends", None]
    pairs = [
        (*rng.choices([*users, None, 600, 601, 10**9], k=2), rng.choice(cohorts))
        for _ in range(200)
    ]
    pairs += [(user, GUEST, "invited") for user in users[::3]]
    pairs += [(305, 301, None), (301, 305, None), (601, 602, "none")]
    lines = [
        f"{user},{movie},{rating},{rng.randrange(10**9)}"
        for user, movie, rating, _ in ratings[:900]
    ] + EDGE_CASE_LINES
    tags = [
        None,
        "",
        "  ",
        "Quiet",
        " quiet ",
        "QUIET",
        "\tquiet",
        "ÉPIQUE",
        "épique",
        "Тихо",
        "🍿",
        "long" * 500,
    ]
    genres = [None, "", "|", "Drama", " Drama |Drama", "drama|Space", "Space||Sport "]
    return {
        "ratings": ratings,
        "rating_lines": [
            (i, f"part{i % 3}.csv", line) for i, line in enumerate(lines + lines[-40:])
        ],
        "rating_changes": _generate_rating_changes(rng, ratings, histories),
        "user_pairs": pairs,
        "ranked_lists": _generate_lists(rng, users),
        "movie_tags": [
            (
                rng.choice([None, *users[:9]]),
                rng.choice([None, *MOVIES[-30:]]),
                rng.choice(tags),
                None,
            )
            for _ in range(300)
        ],
        "movies": [
            (movie, rng.choice([None, 'A "Film", II']), rng.choice(genres))
            for movie in [*MOVIES[5:], 1_000]
        ],
        "movie_genome": _generate_genome(rng),
    }
