"""Small input tables for tests. All users, titles and corrupt files are synthetic."""

import io
import random
import warnings
import zipfile
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CLIENT_USER_ID = 31324
HOT_MOVIE_ID = 42
NEW_YEAR_2025 = 1_735_689_600

_ID, _TEXT = pa.int64(), pa.string()
_RATING_FIELDS = [
    ("user_id", _ID),
    ("movie_id", _ID),
    ("rating", pa.float64()),
    ("ts", _ID),
]
_TABLE_FIELDS = {
    "ratings": _RATING_FIELDS,
    "movies": [("movie_id", _ID), ("title", _TEXT), ("genres", _TEXT)],
    "rating_archives": [
        ("archive_id", _ID),
        ("file_name", _TEXT),
        ("content", pa.binary()),
    ],
    "rating_lines": [("line_id", _ID), ("file_name", _TEXT), ("line", _TEXT)],
    "movie_lines": [("line_id", _ID), ("line", _TEXT)],
    "rating_feed": [
        ("event_id", _ID),
        *_RATING_FIELDS,
        ("received_at", pa.timestamp("us", "UTC")),
    ],
    "score_requests": [("request_id", _ID), ("user_id", _ID), ("movie_id", _ID)],
    "recommend_requests": [
        ("request_id", _ID),
        ("user_id", _ID),
        ("list_size", pa.int32()),
    ],
}

_USER_IDS = [CLIENT_USER_ID, -4, 5_000_000_000_001, *range(1, 90)]
_MOVIE_IDS = [-7, 6_000_000_000, *range(1, 70)]
_TITLES = [
    "A (1995)",
    "2001: B (1968)",
    "C (1984) (1956)",
    "D",
    "E (19955)",
    "Ｆ （２００３）",
    None,
]
_GENRES = [
    "Drama",
    "drama",
    "Drama|Space",
    "Space|Drama",
    " Music ||Music",
    "(none)",
    "",
    None,
]
_BAD_RATING_LINES = [
    "",
    "   ",
    "user::movie::rating::time",
    "1\t2\t3\t4",
    "1::2::3",
    "1::2::3::4::web",
    '"1"::2::3::4',
    "1:::2::3::4",
    " 1 :: 2 :: 3.5 :: 4 ",
    "1::2::NaN::4",
    "1::2::3,5::4",
    "1::2::４::4",
    "1::2::-1::4",
    "1::2::4::yesterday",
    "1234567890123456789::2::3::4",
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(_TABLE_FIELDS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def build_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for path, content in members:
            archive.writestr(path, content)
    return buffer.getvalue()


@cache
def tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    request_user_ids = [
        *_USER_IDS[:30],
        CLIENT_USER_ID,
        CLIENT_USER_ID,
        None,
        777_777,
        900,
    ]
    return {
        "ratings": _generate_rating_log(rng),
        "movies": [
            (movie_id, *_generate_movie_metadata(rng))
            for movie_id in [*_MOVIE_IDS[:-4], 500, 501]
        ],
        "rating_archives": _generate_archives(rng),
        "rating_lines": [
            (3 * i, f"day-{i % 3}.dat", line)
            for i, line in enumerate(_generate_rating_lines(rng, 200))
        ],
        "movie_lines": list(enumerate(_generate_movie_lines(rng))),
        "rating_feed": _generate_rating_feed(rng),
        "score_requests": [
            (
                request_id,
                rng.choice(request_user_ids),
                rng.choice([*_MOVIE_IDS, 500, 999]),
            )
            for request_id in range(300)
        ],
        "recommend_requests": [
            (request_id, user_id, rng.choice([None, -1, 0, 1, 3, 20, 2**31 - 1]))
            for request_id, user_id in enumerate(request_user_ids * 2)
        ],
    }


def _generate_rating(rng: random.Random, users=_USER_IDS, films=_MOVIE_IDS) -> tuple:
    user_id = rng.choice(users)
    movie_id = rng.choice(films)
    raw_rating = (
        3.3 + (movie_id % 5 - 2) / 3 + (user_id % 3 - 1) / 2 + rng.gauss(0, 0.7)
    )
    ts = NEW_YEAR_2025 - rng.randrange(5 * 365 * 86_400)
    return user_id, movie_id, min(max(round(2 * raw_rating) / 2, 0.5), 5.0), ts


def _generate_movie_metadata(rng: random.Random) -> tuple:
    return rng.choice(_TITLES), rng.choice(_GENRES)


def _generate_rating_log(rng: random.Random) -> list[tuple]:
    rows = [_generate_rating(rng) for _ in range(1500)]
    rows += [_generate_rating(rng, users=[CLIENT_USER_ID]) for _ in range(50)]
    rows += [
        _generate_rating(rng, users=[900], films=[movie_id])
        for movie_id in [*_MOVIE_IDS, 300, 301, 302]
    ]
    rows += [_generate_rating(rng, users=[user_id]) for user_id in range(1000, 1060)]
    rows += [
        _generate_rating(rng, users=[2000 + offset], films=[2000 + offset])
        for offset in range(40)
    ]
    rows += [_generate_rating(rng, films=[3000 + offset]) for offset in range(40)]
    rows += [(*row[:2], 1.0, row[3]) for row in rows[:30]] + rows[:30]
    rows += [(7, HOT_MOVIE_ID, 4.0, NEW_YEAR_2025 - 9)] * 800
    edge_case_ratings = [None, float("nan"), float("inf"), -1.0, 0.0, 99.0, 3.3, 4.25]
    rows += [(3, 5, rating, NEW_YEAR_2025 - 1) for rating in edge_case_ratings * 2]
    rows += [
        (4, 6, 2.5, ts)
        for ts in (None, None, 0, -5, 4_102_444_799, 4_102_444_800, 2**62)
    ]
    rng.shuffle(rows)
    return rows


def _generate_rating_lines(rng: random.Random, n_lines: int) -> list[str]:
    user_ids = [*_USER_IDS, *range(4000, 4030)]
    lines = [
        "::".join(map(str, _generate_rating(rng, users=user_ids)))
        for _ in range(n_lines)
    ]
    lines += lines[:10] + _BAD_RATING_LINES
    rng.shuffle(lines)
    return lines


def _generate_movie_lines(rng: random.Random) -> list[str]:
    movies = [
        (rng.choice([*_MOVIE_IDS, 600, 601]), *_generate_movie_metadata(rng))
        for _ in range(90)
    ]
    lines = [
        f"{movie_id}::{title or ''}::{genres or ''}"
        for movie_id, title, genres in movies
    ]
    return [
        *lines,
        "",
        "m4::X::Y",
        ' 8 ::"Q" (2001)',
        "4::X::Y (1999)::C",
        "5:::Z",
        "9",
    ]


def _generate_archives(rng: random.Random) -> list[tuple]:
    contents = [
        build_zip(
            ("club/ratings.dat", line_ending.join(_generate_rating_lines(rng, 250))),
            (
                "club/movies.dat",
                line_ending.join(_generate_movie_lines(rng)) + line_ending,
            ),
            ("club/old_ratings.dat", "1::1::1::1"),
        )
        for line_ending in ("\n", "\r\n", "\r")
    ]
    contents += [contents[0], contents[1][:-40], None, b"no zip file"]
    contents += [build_zip(("ratings.dat", "\n".join(_generate_rating_lines(rng, 60))))]
    # Conflicting metadata: each archive gives the same movie a unique year and genres.
    contents += [
        build_zip(
            ("ratings.dat", f"{user_id}::1::4::{user_id}"),
            ("movies.dat", f"1::R ({1900 + user_id})::Own{user_id}"),
        )
        for user_id in range(1, 30)
    ]
    return [
        (archive_id, "export.zip", content)
        for archive_id, content in enumerate(contents, start=1)
    ]


def _generate_rating_feed(rng: random.Random) -> list[tuple]:
    start = datetime.fromtimestamp(NEW_YEAR_2025, timezone.utc)
    ratings = [
        _generate_rating(rng, [*_USER_IDS[:25], 8000, 8001], [*_MOVIE_IDS, 999])
        for _ in range(400)
    ]
    ratings += [(*row[:2], 0.5, row[3]) for row in ratings[:20]]
    ratings += [(*row[:2], None, 2**40) for row in ratings[20:30]]
    ratings += [(*row[:3], ts) for row in ratings[30:36] for ts in (None, 0)]
    events = [
        (event_id, *rating, start + timedelta(hours=event_id))
        for event_id, rating in enumerate(ratings)
    ]
    events += rng.sample(events, 80)
    rng.shuffle(events)
    return events
