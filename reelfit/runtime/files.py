"""Path utilities for any file system Spark supports: HDFS, object stores or local disk."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.getFileStatus(path).isFile()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def uri(self) -> str:
        """Return the fully qualified URI, escaped the same way as in Spark file scans."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toUri().toString()

    def resolved_uri(self) -> str:
        """Return the URI of an existing path after resolving symlinks and mount tables."""
        file_system, path = self._hadoop()
        return file_system.resolvePath(path).toUri().toString()

    def identity(self) -> dict[str, str]:
        """Return the qualified path and, if it exists, a digest of file names, sizes and mtimes."""
        file_system, path = self._hadoop()
        fingerprint = {"path": file_system.makeQualified(path).toString()}
        if not file_system.exists(path):
            return fingerprint
        status = file_system.getFileStatus(path)
        if status.isFile():
            digest = (status.getLen(), status.getModificationTime())
        else:
            files = self.spark.read.load(
                self.path, "binaryFile", recursiveFileLookup=True
            )
            hash_sql = "bit_xor(xxhash64(path, length, modificationTime))"
            digest = files.selectExpr("sum(length)", hash_sql).first()
        fingerprint["files"] = ":".join(map(str, digest))
        return fingerprint

    def write_json(self, value: Any) -> None:
        """Write a small JSON file. Fails if the file already exists."""
        file_system, path = self._hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        file_system, path = self._hadoop()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_table(self, df: DataFrame, **options: str) -> DataFrame:
        """Write ``df`` as Parquet and read it back. Fails if the path already exists."""
        df.write.options(**options).parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def read_table(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def _hadoop(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class ManagedFolder(Location):
    """A folder with a unique generated name. This is the only location type that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        file_system, path = self._hadoop()
        file_system.delete(path, True)
