"""Reader for zip archives of any size that contain ``ratings.dat`` and ``movies.dat``.

A small archive is passed to a task as a single binary value. A large one is read in place: one
task reads its central directory, and the members are distributed to tasks that fetch only their own
byte ranges. A compressed member is not splittable, so a single task streams it from the start.

Python only handles decompression and emits small chunks of complete lines. The chunks are then
shuffled, so the lines of a very large member are split and parsed by many tasks.
"""

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.ranking import with_position
from reelfit.operators.skew import repartition_for_parallelism
from reelfit.runtime.files import Location
from reelfit.runtime.scratch import materialize, materialize_with_metrics
from reelfit.runtime.session import register_pickle_by_value, create_small_dataframe
from reelfit.sources.byte_ranges import RangeReader, arrow_address

register_pickle_by_value(__name__)

# Base names of the two archive members to read.
RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

# Files above this size use range reads, in parts of about this many compressed bytes or one member.
PART_BYTES_CONFIG_KEY = "spark.reelfit.archivePartBytes"
_DEFAULT_PART_BYTES = 64 << 20
_MAX_LENGTH_CONFIG_KEY = "spark.sql.sources.binaryFile.maxLength"

# Spark reads stored chunks into one array in batches of 4,096, which must fit even in a small heap.
_CHUNK_CHARACTERS = 1 << 10
_RECORDS_PER_BATCH = 4096
_CHUNK_SCHEMA = (
    "archive_id long, member string, first_line long, text string, problem string"
)
_PART_SCHEMA = "archive_id long, member string, address string, members array<string>, problem string"
# File listings return ``file:///a`` whereas scans return ``file:/a``.
_EMPTY_HOST_PATTERN = r"(?<=:)//(?=/)"

# Exceptions the zip reader raises on corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnpackResult(NamedTuple):
    """Extracted ``lines`` (``archive_id, member, line_no, line``) and extraction errors.

    ``problems`` has ``archive_id, member, problem`` and, if known, ``file_name``. ``problem`` is
    one of ``no_content``, ``empty_file``, ``unreadable`` or ``missing_member``.
    """

    lines: DataFrame
    problems: DataFrame


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in ``folder``, with ``file_name`` and a path-ordered ``archive_id``.

    Small files have ``content``, large files have an ``address`` for range reads, and empty files
    have a ``problem``. Zip archives are recognized by content rather than extension. Only names
    starting with ``_`` or ``.`` are skipped, as is standard in Spark.

    On file systems that Arrow does not support, every file is loaded as ``content``. A file larger
    than ``spark.sql.sources.binaryFile.maxLength`` then fails the job instead of being dropped.
    """
    scan = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    files = scan.select(_normalize_path("_metadata.file_path"), "length", "content")
    # Empty files produce no rows in the scan, but do appear in its file listing.
    listing = create_small_dataframe(
        spark, zip(scan.inputFiles()), "path string"
    ).select(_normalize_path("path"))
    file_sizes = listing.join(files.drop("content"), "path", "left").fillna(
        {"length": 0}
    )
    escaped_name = F.replace(
        F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    file_index = with_position(file_sizes, ["path"], "archive_id").withColumn(
        "file_name", F.url_decode(escaped_name)
    )

    is_large, address = _range_read_columns(Location(spark, folder))
    is_small = (F.col("length") > 0) & ~is_large
    small_files = attach(
        files.where(is_small).drop("length"), Lookup.over(file_index, "path")
    )
    large_or_empty_files = file_index.where(~is_small).withColumns(
        {
            "address": F.when(is_large, address),
            "problem": F.when(~is_large, "empty_file"),
        }
    )
    archives = small_files.unionByName(large_or_empty_files, allowMissingColumns=True)
    return archives.select("archive_id", "file_name", "content", "address", "problem")


def unpack(archives: DataFrame) -> UnpackResult:
    """Extract the ratings and movies members from each archive's ``content`` or ``address``.

    A corrupt archive produces a problem row and no lines. An inaccessible file is not treated as
    corrupt: it fails the task, which Spark retries.
    """
    chunk_key = ("archive_id", "member", "first_line")
    chunks = materialize(_extract_chunks(archives).repartition(*chunk_key))

    all_problems = chunks.where("problem IS NOT NULL").select(
        "archive_id", "member", "problem"
    )
    # Corruption may only be detected at the end of a member, after earlier chunks were emitted.
    unreadable = all_problems.where("problem = 'unreadable'")
    corrupt_ids = Lookup.over(unreadable, "archive_id").select()
    problems = attach(all_problems, corrupt_ids, how="left_anti").union(
        unreadable.distinct()
    )
    valid_chunks = attach(chunks, corrupt_ids, how="left_anti")
    lines = (
        valid_chunks if corrupt_ids.is_small else valid_chunks.repartition(*chunk_key)
    ).select("*", F.posexplode(F.split("text", "\n")).alias("offset", "line"))
    if "file_name" in archives.columns:
        problems = problems.join(
            archives.select("archive_id", "file_name"), "archive_id"
        )
    return UnpackResult(
        lines.selectExpr(
            "archive_id", "member", "first_line + offset AS line_no", "line"
        ),
        problems,
    )


def is_member(name: str) -> Column:
    """Return a predicate matching lines from members with the given base name."""
    return F.substring_index("member", "/", -1) == name


def plan_parts(address: str, part_bytes: int) -> Iterator[dict]:
    """Yield per-task groups of ``members`` and any problems, using only the central directory."""
    try:
        with RangeReader(address) as file:
            members = _select_members(zipfile.ZipFile(file))
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"problem": "unreadable"}
        return
    paths, n_bytes = [], 0
    for member in members:
        if paths and n_bytes + member.compress_size > part_bytes:
            yield {"address": address, "members": paths}
            paths, n_bytes = [], 0
        paths.append(member.filename)
        n_bytes += member.compress_size
    if paths:
        yield {"address": address, "members": paths}
    yield from _report_missing_members(members)


def inflate_part(address: str, members: list[str]) -> Iterator[dict]:
    """Yield decompressed chunks of ``members`` without having to fetch the other members."""
    try:
        with RangeReader(address) as file:
            archive = zipfile.ZipFile(file)
            for path in members:
                yield from _read_member_chunks(archive, path)
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"problem": "unreadable"}


def _range_read_columns(folder: Location) -> tuple[Column, Column]:
    """Return columns for whether a file in ``folder`` uses range reads, and for its Arrow URI."""
    address = arrow_address(folder.resolved_uri())
    if address is None:
        return F.lit(False), F.lit(None).cast("string")
    size_limit = min(
        _get_part_bytes(folder.spark),
        int(folder.spark.conf.get(_MAX_LENGTH_CONFIG_KEY)),
    )
    relative_path = F.substr(
        "path", F.lit(len(re.sub(_EMPTY_HOST_PATTERN, "", folder.uri())) + 1)
    )
    return F.col("length") > size_limit, F.concat(F.lit(address), relative_path)


def _get_part_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(PART_BYTES_CONFIG_KEY, str(_DEFAULT_PART_BYTES)))


def _normalize_path(column: str) -> Column:
    return F.regexp_replace(column, _EMPTY_HOST_PATTERN, "").alias("path")


def _extract_chunks(archives: DataFrame) -> DataFrame:
    """Return the text chunks and problems of all archives in a single DataFrame."""
    missing_columns = [
        name for name in ("address", "problem") if name not in archives.columns
    ]
    df = archives.select(
        "*", *(F.lit(None).cast("string").alias(name) for name in missing_columns)
    )
    small_archives = df.where("address IS NULL").select(
        "archive_id", "content", "problem"
    )
    chunks = _flat_map(
        repartition_for_parallelism(small_archives, "archive_id"),
        _decompress_archive,
        _CHUNK_SCHEMA,
    )
    if "address" in missing_columns:
        return chunks

    large_archives = repartition_for_parallelism(
        df.where("address IS NOT NULL").select("archive_id", "address"), "archive_id"
    )
    planned, metrics = materialize_with_metrics(
        _flat_map(
            large_archives,
            partial(plan_parts, part_bytes=_get_part_bytes(df.sparkSession)),
            _PART_SCHEMA,
        ),
        n_parts="count(members)",
    )
    # Each part is a tiny row but expensive to process, so use one task per part.
    parts = planned.where("problem IS NULL").select("archive_id", "address", "members")
    part_chunks = _flat_map(
        parts.repartition(max(metrics["n_parts"], 1)), inflate_part, _CHUNK_SCHEMA
    )
    problems = planned.where("problem IS NOT NULL").select(
        "archive_id", "member", "problem"
    )
    return chunks.union(part_chunks).unionByName(problems, allowMissingColumns=True)


def _flat_map(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the columns after ``archive_id``, keeping the ID, in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            {"archive_id": archive_id.as_py(), **record}
            for batch in batches
            for archive_id, *values in zip(*batch.columns)
            for record in func(*(value.as_py() for value in values))
        )
        while batch_records := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_records, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _decompress_archive(content: bytes | None, problem: str | None) -> Iterator[dict]:
    if problem or content is None:
        yield {"problem": problem or "no_content"}
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = _select_members(archive)
        for member in members:
            yield from _read_member_chunks(archive, member.filename)
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"problem": "unreadable"}
        return
    yield from _report_missing_members(members)


def _select_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """Return the ratings and movies members in file order, keeping the last entry per path."""
    by_path = {member.filename: member for member in archive.infolist()}
    selected = [
        info
        for info in by_path.values()
        if _name(info) in (RATINGS_MEMBER, MOVIES_MEMBER)
    ]
    return sorted(selected, key=lambda member: member.header_offset)


def _report_missing_members(members: list[zipfile.ZipInfo]) -> Iterator[dict]:
    for name in sorted({RATINGS_MEMBER, MOVIES_MEMBER} - set(map(_name, members))):
        yield {"member": name, "problem": "missing_member"}


def _name(member: zipfile.ZipInfo) -> str:
    return member.filename.rpartition("/")[2]


def _read_member_chunks(archive: zipfile.ZipFile, path: str) -> Iterator[dict]:
    with io.TextIOWrapper(
        archive.open(path), encoding="utf-8", errors="replace"
    ) as stream:
        first_line = 1
        while chunk := stream.read(_CHUNK_CHARACTERS) + stream.readline():
            yield {
                "member": path,
                "first_line": first_line,
                "text": chunk.removesuffix("\n"),
            }
            first_line += chunk.count("\n")
