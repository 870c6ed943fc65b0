"""Storage for small JSON documents and immutable Parquet parts on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staywatch.errors import StoreError


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and qualified Path for ``path``. PySpark has no file system API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


class Folder:
    """A storage location, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files, self._root = locate(spark, self.path)
        self._own_parts: set[str] = set()

    def _at(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}") if name else self._root

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def matches(self, pattern: str) -> bool:
        """Return whether any path under this folder matches the glob pattern."""
        return bool(self._files.globStatus(self._at(pattern)))

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def full_path(self) -> str:
        """Return the fully qualified path, with its scheme and a trailing slash."""
        return self._root.toString().rstrip("/") + "/"

    def names(self, name: str = "") -> list[str]:
        """Return the sorted non-hidden entries of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def read_document(self, name: str) -> dict:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(
                getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").toString(
                    stream, "UTF-8"
                )
            )
        finally:
            stream.close()

    def publish_document(self, name: str, document: dict) -> None:
        """Atomically create a JSON document. Raise ``StoreError`` if it already exists."""
        target_path = self._at(name)
        temp_path = target_path.getParent().suffix(f"/_pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode() + b"\n")
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise StoreError(f"another writer has created {self.path}/{name}")

    def write_part(
        self, df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
    ) -> dict:
        """Write ``df`` as a new part and return its metadata. It is uncommitted until a document references it."""
        name = f"{prefix}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        self._own_parts.add(name)
        size_bytes = self._files.getContentSummary(self._at(name)).getLength()
        return {"name": name, "schema": df.schema.jsonValue(), "bytes": size_bytes}

    def wrote(self, part: dict) -> bool:
        return part["name"] in self._own_parts

    def discard_part(self, part: dict) -> None:
        """Delete a part that is no longer needed. It must have been written by this instance."""
        self._own_parts.remove(part["name"])
        self._files.delete(self._at(part["name"]), True)

    def read_parts(self, *parts: dict) -> DataFrame:
        """Read parts that share a schema into a single DataFrame."""
        reader = self.spark.read.schema(StructType.fromJson(parts[0]["schema"]))
        return reader.parquet(*(f"{self.path}/{part['name']}" for part in parts))


class Journal:
    """A commit log of JSON entries numbered consecutively from 1. Writing the next entry commits a change."""

    def __init__(self, folder: Folder, name: str) -> None:
        self._folder = folder
        self._name = name

    def _entry_name(self, entry_no: int) -> str:
        return f"{self._name}/{entry_no:010d}.json"

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses binary search because long journals are slow to list."""
        low, high = 0, 1
        while self._folder.exists(self._entry_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.exists(self._entry_name(mid)):
                low = mid
            else:
                high = mid
        return low

    def entry(self, entry_no: int) -> dict:
        return self._folder.read_document(self._entry_name(entry_no))

    def latest(self) -> dict:
        """Return the latest entry, or ``{"entry_no": 0}`` if the journal is empty."""
        entry_no = self.last_number()
        return self.entry(entry_no) if entry_no else {"entry_no": 0}

    def append(self, document: dict) -> int:
        """Append an entry that does not depend on earlier ones, and return its number."""
        return self.amend({"entry_no": self.last_number()}, **document)

    def amend(self, previous: dict, /, **changes) -> int:
        """Append a copy of ``previous`` with ``changes`` applied. Fails if ``previous`` is no longer the latest."""
        entry_no = previous["entry_no"] + 1
        self._folder.publish_document(
            self._entry_name(entry_no), {**previous, **changes, "entry_no": entry_no}
        )
        return entry_no

    def as_table(self, schema: str) -> DataFrame:
        """Return all entries as a DataFrame with ``entry_no`` followed by the columns in ``schema``."""
        paths = (
            [f"{self._folder.path}/{self._name}"]
            if self._folder.exists(self._name)
            else []
        )
        return self._folder.spark.read.schema(f"entry_no bigint, {schema}").json(paths)
