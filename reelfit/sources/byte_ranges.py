"""Random access to large files from inside a task.

Spark's built-in readers load a binary file as a single value. Arrow's file systems can fetch a byte
range instead, from a shared mount, HDFS or an object store. They take their credentials from the
executor's environment, not from the Hadoop configuration.
"""

import io
import string
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from reelfit.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

RANGE_BYTES = 4 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


class StorageError(Exception):
    """A file could not be accessed. This does not imply corruption, so the task must fail."""


def arrow_address(hadoop_uri: str) -> str | None:
    """Convert a Hadoop URI to an Arrow URI, or return None if the scheme is unsupported."""
    scheme, _, rest = hadoop_uri.partition(":")
    return f"{ARROW_SCHEMES[scheme]}:{rest}" if scheme in ARROW_SCHEMES else None


class RangeReader(io.RawIOBase):
    """A seekable reader with ``BytesIO`` semantics that buffers one byte range in memory.

    Random reads fetch only the requested bytes. Sequential reads double the read-ahead size up to
    ``RANGE_BYTES``, so a large archive member needs few requests.
    """

    def __init__(self, address: str):
        self._address, self._file = address, None
        self._position = self._range_start = 0
        self._range = b""
        try:
            file_system, path = FileSystem.from_uri(
                quote(address, safe=string.punctuation)
            )
            self._file = file_system.open_input_file(path)
            self._size = self._file.size()
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"cannot open {address}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"negative position {offset}")
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def read(self, size: int | None = -1) -> bytes:
        start = self._position
        end = self._size if size is None or size < 0 else min(start + size, self._size)
        if end <= start:
            return b""
        range_end = self._range_start + len(self._range)
        if start < self._range_start or end > range_end:
            is_sequential = self._range_start <= start <= range_end
            read_ahead = min(2 * len(self._range), RANGE_BYTES) if is_sequential else 0
            self._fetch(start, max(end, min(start + read_ahead, self._size)))
        self._position = end
        return self._range[start - self._range_start : end - self._range_start]

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()

    def _fetch(self, start: int, end: int) -> None:
        try:
            self._range_start, self._range = start, self._file.read_at(
                end - start, start
            )
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"cannot read {self._address}: {error}") from error
        if len(self._range) < end - start:
            raise StorageError(
                f"{self._address} became shorter while it was being read"
            )
