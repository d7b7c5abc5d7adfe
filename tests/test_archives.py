"""Test that zip extraction returns exactly the lines written. All corruption here is synthetic."""

import random
import re
import tracemalloc
import zipfile
from collections import Counter

import pytest

from reelfit.plans.ingest import scan_archive_lines
from reelfit.plans.study import archives_to_holdout, rating_study
from reelfit.runtime.session import session_settings, create_small_dataframe
from reelfit.sources import archives
from reelfit.sources.archives import (
    PART_BYTES_CONFIG_KEY,
    inflate_part,
    plan_parts,
    read_archives,
    unpack,
)
from reelfit.sources.byte_ranges import (
    RANGE_BYTES,
    RangeReader,
    StorageError,
    arrow_address,
)
from reelfit.sources.store import Store
from tests.compare import max_partition_fraction, tuples
from tests.sample_data import build_zip

MAX_LENGTH_CONFIG_KEY = "spark.sql.sources.binaryFile.maxLength"


@pytest.fixture
def fetched(monkeypatch) -> list[int]:
    """Record the length of every byte range fetched during the test."""
    lengths, original_fetch = [], RangeReader._fetch

    def spy_fetch(reader, start, end):
        lengths.append(end - start)
        original_fetch(reader, start, end)

    monkeypatch.setattr(RangeReader, "_fetch", spy_fetch)
    return lengths


def generate_random_lines(seed: int, n_lines: int) -> str:
    """Generate 65-byte hex lines that compress to just over half their size."""
    return random.Random(seed).randbytes(32 * n_lines).hex("\n", 32) + "\n"


def unpack_contents(spark, *contents):
    return unpack(
        create_small_dataframe(
            spark, enumerate(contents), "archive_id long, content binary"
        )
    )


def test_handles_line_endings_blank_lines_and_invalid_utf8(spark):
    expected = {
        b"a\nb\r\nc\rd": ["a", "b", "c", "d"],
        b"a\n\n\r\n": ["a", "", ""],
        b"\n": [""],
        b"": [],
        b"caf\xc3\xa9 \xff\xe2\x80\xa8x\x0b\x00": ["café \ufffd\u2028x\x0b\x00"],
    }
    lines_df = unpack_contents(
        spark, *(build_zip(("ratings.dat", text)) for text in expected)
    ).lines
    assert tuples(lines_df) == Counter(
        (archive_id, "ratings.dat", line_no, line)
        for archive_id, lines in enumerate(expected.values())
        for line_no, line in enumerate(lines, start=1)
    )


def test_reads_only_ratings_and_movies_and_keeps_last_duplicate_member(spark):
    content = build_zip(
        ("a/ratings.dat", "replaced"),
        ("a/ratings.dat", "kept"),
        ("b/c/ratings.dat", "deep"),
        ("movies.dat", "top"),
        ("a/old_ratings.dat", "ignored"),
        ("ratings.dat/notes.txt", "ignored"),
    )
    lines_df, errors_df = unpack_contents(spark, content)
    assert set(tuples(lines_df.select("member", "line"))) == {
        ("a/ratings.dat", "kept"),
        ("b/c/ratings.dat", "deep"),
        ("movies.dat", "top"),
    }
    assert errors_df.isEmpty()


def test_corrupt_archive_is_reported_and_yields_no_lines(spark):
    valid_zip = build_zip(
        ("ratings.dat", "fine"), ("movies.dat", "payload"), method=zipfile.ZIP_STORED
    )
    bad_checksum_zip = valid_zip.replace(b"payload", b"pAyload")
    lines_df, errors_df = unpack_contents(
        spark,
        None,
        b"",
        b"no zip",
        valid_zip[:-30],
        bad_checksum_zip,
        build_zip(("ratings.dat", "only")),
    )
    assert tuples(lines_df) == {(5, "ratings.dat", 1, "only"): 1}
    assert set(tuples(errors_df)) == {
        (0, None, "no_content"),
        *((archive_id, None, "unreadable") for archive_id in (1, 2, 3, 4)),
        (5, "movies.dat", "missing_member"),
    }


def test_single_byte_corruption_never_fails_job(spark):
    valid_zip = build_zip(
        ("club/ratings.dat", "1::2::3::4\n" * 9), ("club/movies.dat", "2::T::G")
    )
    corrupt_zips = [
        valid_zip[:offset] + bytes([valid_zip[offset] ^ mask]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for mask in (0x01, 0x06, 0xFF)
    ]
    lines_df = unpack_contents(spark, *corrupt_zips).lines
    assert set(
        tuples(lines_df.groupBy("archive_id", "line").count().drop("archive_id"))
    ) == {
        ("1::2::3::4", 9),
        ("2::T::G", 1),
    }


def test_large_archive_is_distributed_across_partitions(spark, no_broadcasts):
    lines = [f"{i}::é{'x' * (i % 40)}" for i in range(40_000)] + ["y" * 30_000, "z"]
    lines_df = unpack_contents(
        spark, build_zip(("ratings.dat", "\r\n".join(lines)))
    ).lines
    assert sorted(tuples(lines_df.select("line_no", "line")).elements()) == list(
        enumerate(lines, 1)
    )
    assert max_partition_fraction(lines_df) < 0.3


@pytest.mark.parametrize(
    ("job", "dataset", "read", "reported"),
    [
        (scan_archive_lines, "archive_lines", "lines", "problems"),
        (archives_to_holdout, "holdout", "dev", "archive_quarantine"),
        (rating_study, "study/holdout", "dev", "archive_quarantine"),
    ],
    ids=["lines", "holdout", "study"],
)
def test_every_input_file_is_read_or_reported(
    spark, tmp_path, job, dataset, read, reported
):
    ratings = "".join(f"{n % 3}::{n % 4}::4::{n}\n" for n in range(40)) + "broken"
    archive = build_zip(
        ("x/ratings.dat", ratings), ("x/movies.dat", "1::T::G\nx::T::G")
    )
    files = {
        "B.ZIP": archive,
        "a 100%+.zip": archive,
        "c.zip": b"",
        "d/large.zip": archive + bytes(2000),
        "readme.txt": b"no zip",
    }
    (tmp_path / "rating_archives" / "d").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "rating_archives" / name).write_bytes(content)
    with session_settings(spark, {MAX_LENGTH_CONFIG_KEY: "2000"}):
        job(spark, str(tmp_path), str(tmp_path / "out"))

    store = Store(spark, str(tmp_path / "out"))
    assert set(tuples(store.read(dataset, read).select("archive_id"))) == {
        (1,),
        (2,),
        (4,),
    }
    assert sorted(store.read(dataset, reported).collect()) == [
        (3, None, "empty_file", "c.zip"),
        (5, None, "unreadable", "readme.txt"),
    ]
    if job is not scan_archive_lines:
        assert set(
            tuples(store.read(dataset, "line_quarantine").where("archive_id = 2"))
        ) == {
            (2, "x/ratings.dat", 41, "broken", "field_count"),
            (2, "x/movies.dat", 2, "x::T::G", "bad_id"),
        }


def test_archive_exceeding_binary_file_max_length_is_fully_read(
    spark, tmp_path, no_broadcasts, written_plans
):
    members = {
        f"club {n}/ratings.dat": generate_random_lines(n, 3000) for n in range(5)
    }
    members["club 0/movies.dat"] = "1::T::G\n"
    (tmp_path / "é 100%+[1] #?.zip").write_bytes(
        build_zip(*members.items(), ("notes", generate_random_lines(9, 99)))
    )
    with session_settings(
        spark, {MAX_LENGTH_CONFIG_KEY: "1000", PART_BYTES_CONFIG_KEY: "150000"}
    ):
        lines_df, errors_df = unpack(read_archives(spark, str(tmp_path)))
        assert errors_df.isEmpty()
    assert tuples(lines_df) == Counter(
        (1, member, line_no, line)
        for member, text in members.items()
        for line_no, line in enumerate(text.splitlines(), start=1)
    )
    assert max_partition_fraction(lines_df) < 0.3
    assert re.search(r"RoundRobinPartitioning\(5\)", written_plans[-1])


def test_range_reads_match_in_memory_reads_for_corrupt_and_edge_case_archives(
    spark, tmp_path
):
    members = (("a/ratings.dat", "1::2::3::4\r\n" * 9), ("a/movies.dat", b"2::\xff::G"))
    valid_zip = build_zip(*members)
    contents = [
        valid_zip[:offset] + bytes([valid_zip[offset] ^ mask]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for mask in (0x01, 0xFF)
    ]
    contents += [valid_zip[:length] for length in range(1, len(valid_zip), 7)]
    contents += [
        b"self-extracting stub" + valid_zip,
        build_zip(),
        build_zip(*members, members[0]),
    ]
    methods = (zipfile.ZIP_STORED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA)
    contents += [build_zip(*members, method=method) for method in methods]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(zipfile, "ZIP64_LIMIT", 5)
        contents.append(build_zip(*members))

    for i, content in enumerate(contents):
        (tmp_path / str(i)).write_bytes(content)
    archive_rows = [
        (n, None, (tmp_path / str(n)).as_uri()) for n in range(len(contents))
    ]
    range_read_lines = Counter()
    for archive_id, _, uri in archive_rows:
        records = [
            record
            for part in plan_parts(uri, part_bytes=1)
            for record in (inflate_part(**part) if "members" in part else [part])
        ]
        if {"problem": "unreadable"} not in records:
            texts = [record["text"] for record in records if "text" in record]
            range_read_lines += Counter(
                (archive_id, line) for text in texts for line in text.split("\n")
            )
    lines_df = unpack_contents(spark, *contents).lines
    assert range_read_lines == tuples(lines_df.select("archive_id", "line"))

    tail_df = create_small_dataframe(
        spark, archive_rows[-12:], "archive_id long, content binary, address string"
    )
    assert tuples(unpack(tail_df).lines) == tuples(
        lines_df.where(f"archive_id >= {len(contents) - 12}")
    )


def test_corrupt_part_discards_entire_archive(spark, tmp_path):
    members = [
        (f"{n}/ratings.dat", generate_random_lines(n, 500) + "last line")
        for n in range(3)
    ]
    valid_zip = build_zip(*members, method=zipfile.ZIP_STORED)
    (tmp_path / "damaged.zip").write_bytes(
        valid_zip.replace(b"last line", b"lost line", 2)
    )
    (tmp_path / "sound.zip").write_bytes(valid_zip)
    with session_settings(spark, {PART_BYTES_CONFIG_KEY: "1000"}):
        lines_df, errors_df = unpack(read_archives(spark, str(tmp_path)))
    assert tuples(lines_df.select("archive_id")) == {(2,): 3 * 501}
    assert sorted(errors_df.collect()) == [
        (1, None, "unreadable", "damaged.zip"),
        (2, "movies.dat", "missing_member", "sound.zip"),
    ]


def test_task_fetches_only_central_directory_and_assigned_members(tmp_path, fetched):
    path = tmp_path / "a.zip"
    members = ("posters.bin", "ratings.dat", "movies.dat")
    path.write_bytes(
        build_zip(
            *(
                (name, generate_random_lines(n, 30_000))
                for n, name in enumerate(members)
            )
        )
    )
    ratings_part, movies_part = plan_parts(path.as_uri(), part_bytes=1000)
    assert (ratings_part["members"], movies_part["members"]) == (
        ["ratings.dat"],
        ["movies.dat"],
    )
    assert sum(fetched) < 1000
    assert (
        sum(chunk["text"].count("\n") + 1 for chunk in inflate_part(**movies_part))
        == 30_000
    )
    assert sum(fetched) < 0.4 * path.stat().st_size and len(fetched) < 30


def test_peak_memory_does_not_grow_with_archive_size(tmp_path):
    block = generate_random_lines(0, 16_000).encode()
    peaks = []
    for n_blocks in (20, 80):
        path = tmp_path / f"{n_blocks}.zip"
        with zipfile.ZipFile(
            path, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as archive:
            with archive.open("ratings.dat", "w", force_zip64=True) as member:
                member.writelines([block] * n_blocks)
        tracemalloc.start()
        chunks = inflate_part(path.as_uri(), ["ratings.dat"])
        n_lines = sum(chunk["text"].count("\n") + 1 for chunk in chunks)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert n_lines == 16_000 * n_blocks
    assert peaks[1] < 3 * RANGE_BYTES < path.stat().st_size / 3
    assert peaks[1] < 1.2 * peaks[0]


def test_storage_failure_is_not_treated_as_corruption(tmp_path):
    path = tmp_path / "a.zip"
    with pytest.raises(StorageError, match="cannot open"):
        list(plan_parts(path.as_uri(), part_bytes=1000))
    path.write_bytes(build_zip(("ratings.dat", generate_random_lines(0, 30_000))))
    chunks = inflate_part(path.as_uri(), ["ratings.dat"])
    next(chunks)
    path.write_bytes(b"")
    with pytest.raises(StorageError):
        list(chunks)


def test_large_archives_resolve_through_viewfs_mount_table(spark, tmp_path):
    (tmp_path / "club").mkdir()
    (tmp_path / "club" / "a.zip").write_bytes(
        build_zip(("ratings.dat", generate_random_lines(0, 100)))
    )
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.films.link./delivery", tmp_path.as_uri())
    with session_settings(spark, {MAX_LENGTH_CONFIG_KEY: "1000"}):
        assert (
            unpack(read_archives(spark, "viewfs://films/delivery")).lines.count() == 100
        )


def test_filesystem_unsupported_by_arrow_never_silently_drops_archives(
    spark, tmp_path, monkeypatch
):
    assert arrow_address("s3a://bucket/a%20b") == "s3://bucket/a%20b"
    assert arrow_address("ftp://host/a") is None
    monkeypatch.setattr(archives, "arrow_address", lambda uri: None)
    (tmp_path / "a.zip").write_bytes(
        build_zip(("ratings.dat", generate_random_lines(0, 100)))
    )
    with session_settings(spark, {PART_BYTES_CONFIG_KEY: "1000"}):
        assert unpack(read_archives(spark, str(tmp_path))).lines.count() == 100
    with session_settings(spark, {MAX_LENGTH_CONFIG_KEY: "1000"}), pytest.raises(
        Exception, match="a.zip"
    ):
        unpack(read_archives(spark, str(tmp_path)))
