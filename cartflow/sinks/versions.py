"""Tables that change together: one version names the files of all of them.

A version is a small JSON file that lists where each table lies.  It is written last, and its
appearance switches all tables at once: readers see the old version or the new one, never a mix,
and a stop before that moment leaves the old one in place.  Tables that a version does not
change are taken over from the one before, and rows can be added without writing a table anew.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass
class Version:
    """``tables`` gives the folders and the schema (as JSON) of each table."""

    number: int
    name: str
    tables: dict[str, dict] = field(default_factory=dict)


class ConcurrentChange(RuntimeError):
    """Another job has published a version since this one began."""


class VersionedTables:
    """Tables under ``root``, a folder that the whole cluster shares; the last ``keep`` versions stay readable.

    Versions have a name, such as a date; publishing a name again replaces the version of that name.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: list[str] = []  # folders made by this object, the only ones it may remove
        self._known: dict[str, Version] = {}  # published versions never change
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- reading ------------------------------------------------------------
    def _all(self) -> list[Version]:
        folder = self._path(f"{self.root}/versions")
        if not self._files.exists(folder):
            return []
        for status in self._files.listStatus(folder):
            name = status.getPath().getName()
            if name not in self._known and not name.startswith(("_", ".")):
                stream = self._files.open(status.getPath())
                text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                stream.close()
                self._known[name] = Version(**json.loads(text))
        return sorted(self._known.values(), key=lambda v: v.number)

    def versions(self) -> list[Version]:
        """The versions that are kept, oldest first: the latest of each of the last ``keep`` names."""
        kept: dict[str, Version] = {}
        for version in reversed(self._all()):
            if version.name not in kept and len(kept) < self.keep:
                kept[version.name] = version
        return sorted(kept.values(), key=lambda v: v.number)

    def current(self) -> Version | None:
        return max(self._all(), key=lambda v: v.number, default=None)

    def read(self, table: str, version: Version | None = None) -> DataFrame:
        """A table of the current or a given version."""
        version = version or self.current()
        if version is None or table not in version.tables:
            raise LookupError(f"no table {table!r} in {self.root}")
        entry = version.tables[table]
        return self.spark.read.schema(T.StructType.fromJson(entry["schema"])).parquet(*entry["folders"])

    # -- writing ------------------------------------------------------------
    @contextmanager
    def new_version(self, name: str) -> Iterator[NewVersion]:
        """Write tables inside the ``with`` block; they are published together at its end, or not at all if it fails."""
        before = self.current()
        new = NewVersion(self, Version((before.number if before else 0) + 1, name, dict(before.tables) if before else {}))
        yield new
        self._publish(new.version)
        self._remove_unused()

    def _publish(self, version: Version) -> None:
        """Write the version under a name that readers ignore, and give it its own name in one step."""
        draft = self._path(f"{self.root}/versions/_{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        stream.write(bytearray(json.dumps(vars(version)), "utf-8"))
        stream.close()
        final = self._path(f"{self.root}/versions/{version.number:09d}.json")
        if self._files.exists(final) or not self._files.rename(draft, final):
            self._files.delete(draft, False)
            raise ConcurrentChange(f"version {version.number} of {self.root} exists already")

    def unused_folders(self) -> list[str]:
        """Folders that belong to no kept version: those of older versions and of jobs that stopped, or are still writing."""
        data = self._path(f"{self.root}/data")
        if not self._files.exists(data):
            return []
        used = {folder.rsplit("/", 1)[-1] for v in self.versions() for t in v.tables.values() for folder in t["folders"]}
        names = sorted(f.getPath().getName() for f in self._files.listStatus(data))
        return [f"{self.root}/data/{name}" for name in names if name not in used]

    def _remove_unused(self) -> None:
        """Remove unused folders that this object has made; any others are left to ``unused_folders``."""
        for folder in set(self.unused_folders()) & set(self._written):
            self._files.delete(self._path(folder), True)
            self._written.remove(folder)


class NewVersion:
    """The tables of a version that is being written."""

    def __init__(self, store: VersionedTables, version: Version):
        self.store = store
        self.version = version

    def _save(self, table: str, df: DataFrame) -> str:
        folder = f"{self.store.root}/data/{table}-{uuid.uuid4().hex}"
        self.store._written.append(folder)
        df.write.parquet(folder)
        return folder

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Replace ``table`` by ``df`` in this version and return the rows written."""
        # Columns read back from files may be null, whatever the plan knew about them.
        self.version.tables[table] = {"folders": [self._save(table, df)], "schema": _nullable(df.schema).jsonValue()}
        return self.store.read(table, self.version)

    def add(self, table: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to ``table``; its other files stay as they are."""
        entry = self.version.tables[table]
        names = [f["name"] for f in entry["schema"]["fields"]]
        self.version.tables[table] = {**entry, "folders": [*entry["folders"], self._save(table, df.select(*names))]}

    def drop(self, table: str) -> None:
        """Leave ``table`` out of this version."""
        del self.version.tables[table]


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])
