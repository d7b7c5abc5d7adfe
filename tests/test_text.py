"""Tests for reading and parsing ``::``-delimited text, and for title and genre expressions."""

import re
from collections import Counter

from reelfit.functions.films import genre_labels, release_year
from reelfit.plans.ingest import ingest_text_delivery, parse_rating_lines
from reelfit.runtime.session import session_settings, create_small_dataframe
from reelfit.sources.store import Store
from reelfit.sources.text import parse_movies, parse_ratings, read_lines, screen_ratings
from tests import sample_data
from tests.compare import get_physical_plan, tuples

REJECTED_ROW = (None, None, None, None)


def collect_results_by_input(spark, texts, column, transform) -> dict:
    df = transform(
        create_small_dataframe(spark, [(text,) for text in texts], f"{column} string")
    )
    return {row[0]: tuple(row[1:]) if len(row) > 2 else row[1] for row in df.collect()}


def test_parse_ratings_returns_status_and_typed_fields(spark):
    expected = {
        "1::2::3.5::4": ("ok", 1, 2, 3.5, 4),
        " 007 :: 2 :: -1 :: 4 ": ("ok", 7, 2, -1.0, 4),
        "1::2::4.::4\n": ("ok", 1, 2, None, None),
        "1::2::.5::-4": ("ok", 1, 2, None, None),
        "1::2::1e0::": ("ok", 1, 2, None, None),
        "9" * 18 + "::2::５::4": ("ok", 10**18 - 1, 2, None, 4),
        "": ("blank", *REJECTED_ROW),
        "  ": ("blank", *REJECTED_ROW),
        "\t": ("field_count", *REJECTED_ROW),
        "1::2::3": ("field_count", *REJECTED_ROW),
        "1::2::3::4::": ("field_count", *REJECTED_ROW),
        "1:::2::3::4": ("bad_id", *REJECTED_ROW),
        "\t1::2::3::4": ("bad_id", *REJECTED_ROW),
        "9" * 19 + "::2::3::4": ("bad_id", *REJECTED_ROW),
    }
    assert collect_results_by_input(spark, expected, "line", parse_ratings) == expected


def test_screen_ratings_reports_reason_and_raw_text_only_for_rejected_lines(spark):
    lines_df = create_small_dataframe(
        spark, [("1::2::3::4",), ("1::2::x::4",), ("1::2::6::4",)], "line string"
    )
    assert tuples(screen_ratings(lines_df).select("line", "reason")) == Counter(
        [(None, None), ("1::2::x::4", "no_rating"), ("1::2::6::4", "off_scale")]
    )


def test_parse_movies_preserves_quotes_and_colons(spark):
    expected = {
        '2::"Quoted" Tale: Two (2001)::A': (2, '"Quoted" Tale: Two (2001)', "A"),
        "3::Short (1990)": (3, "Short (1990)", ""),
        "4::X::Y (1999)::C": (4, "X", "Y (1999)::C"),
        "5:::Z": (5, ":Z", ""),
        " 6 :: a\\b\t:: c ": (6, " a\\b\t", " c "),
        "m7::T::G": (None, "T", "G"),
        "": (None, "", ""),
    }
    assert collect_results_by_input(spark, expected, "line", parse_movies) == expected


def test_release_year_extracts_first_four_digit_number_in_parentheses(spark):
    expected = {
        "A (1995)": "1995",
        "2001: B(1968)": "1968",
        "C (1984) (1956)": "1984",
        "F (Alt) (0003)": "0003",
        **dict.fromkeys(
            ["D", "E (19955)", "G (1999-2001)", "H （1999）", "I (１９９９)", None]
        ),
    }
    assert (
        collect_results_by_input(
            spark, expected, "title", lambda df: df.select("*", release_year())
        )
        == expected
    )


def test_genre_labels_are_distinct_trimmed_and_case_sensitive(spark):
    expected = {
        "A| B ||A|a": ["A", "B", "a"],
        "\tA": ["\tA"],
        " ": [],
        "": [],
        None: [],
    }
    assert (
        collect_results_by_input(
            spark, expected, "genres", lambda df: df.select("*", genre_labels())
        )
        == expected
    )


def test_read_lines_assigns_sequential_ids_across_partitions_without_shuffle(
    spark, tmp_path, written_plans
):
    files = {
        name: [f"{name} line {n}" for n in range(700)] for name in ("b.dat", "a.dat")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines = read_lines(spark, str(tmp_path))
        actual = sorted(tuples(lines))
    plans = [*written_plans, get_physical_plan(lines)]
    text_plans = [plan for plan in plans if re.search(r"\bline#", plan)]
    assert len(text_plans) == 2 and not any(
        "partitioning" in plan for plan in text_plans
    )
    expected_lines = [(name, line) for name in sorted(files) for line in files[name]]
    assert actual == [
        (line_id, *line) for line_id, line in enumerate(expected_lines, start=1)
    ]


def test_rejected_lines_are_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    parsed_df = parse_rating_lines(spark, odd_dir, str(tmp_path))
    lines_by_id = {
        line_id: line for line_id, _, line in sample_data.tables()["rating_lines"]
    }
    parsed_rows = [
        (row.line_id, lines_by_id[row.line_id], row.status)
        for row in parsed_df.collect()
    ]
    quarantine_df = (
        Store(spark, str(tmp_path))
        .read("parsed_ratings", "quarantine")
        .drop("file_name")
    )
    assert tuples(quarantine_df) == Counter(
        row for row in parsed_rows if row[2] != "ok"
    )


def test_ingest_text_delivery_is_idempotent(spark, tmp_path):
    files = {
        "rating_lines/day-1.dat": "1::10::4::100\nbroken\n1::11::9::101\n",
        "rating_lines/day-2.dat": "2::10::3.5::102\r\n2::12::1::\r\n",
        "movie_lines/first.dat": "10::Old (1990)::A\nx::No id::B\n",
        "movie_lines/second.dat": '10::"New" (1991)::A|B',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())

    output_dir = str(tmp_path / "out")
    for _ in range(2):
        ingest_text_delivery(spark, str(tmp_path), output_dir)
        store = Store(spark, output_dir)
        assert sorted(tuples(store.read("delivery", "ratings")).elements()) == [
            (1, 1, 10, 4.0, 100, '"New" (1991)', "A|B", "1991"),
            (4, 2, 10, 3.5, 102, '"New" (1991)', "A|B", "1991"),
            (5, 2, 12, 1.0, None, None, None, None),
        ]
        assert sorted(
            tuples(store.read("delivery", "rating_quarantine")).elements()
        ) == [
            (2, "day-1.dat", "broken", "field_count"),
            (3, "day-1.dat", "1::11::9::101", "off_scale"),
        ]
        assert tuples(store.read("delivery", "movie_quarantine")) == {
            (2, "x::No id::B", "bad_id"): 1
        }
