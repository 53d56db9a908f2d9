"""I/O for small files (settings, manifests, commit records) on any file system that Spark can read."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from gapcast.errors import SettingsError

try:
    import yaml
except ImportError:
    yaml = None


class Location:
    """A path or URI, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.qualified.rpartition("/")[0])

    @cached_property
    def qualified(self) -> str:
        """The absolute path with its scheme. Unlike :attr:`uri`, it is not URL-encoded."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self, hidden: bool = False) -> list[str]:
        """List this folder's entries in sorted order. As in Spark, names starting with ``_`` or ``.`` are hidden."""
        if not self.is_folder():
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(
            name for name in entries if hidden or not name.startswith(("_", "."))
        )

    def folder_names(self) -> list[str]:
        """Return the sorted names of non-hidden subfolders, using a single listing call."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.is_folder() else []
        )
        subfolders = (
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return sorted(name for name in subfolders if not name.startswith(("_", ".")))

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches the glob ``pattern``. The listing stays in the JVM."""
        return bool(self._file_system.globStatus((self / pattern)._hadoop_path))

    def require_new(self) -> None:
        if self.exists():
            raise FileExistsError(f"Output location exists already: {self}")

    def require_empty(self) -> None:
        if self.exists() and (not self.is_folder() or self.holds("*")):
            raise FileExistsError(f"Output location is not empty: {self}")

    @contextmanager
    def drafted(self) -> Iterator[Location]:
        """Yield a hidden sibling staging path that is renamed to this path on success and deleted on failure."""
        staging = Location(
            self.spark, f"{self.path.removesuffix(self.name)}_draft-{uuid.uuid4().hex}"
        )
        try:
            yield staging
            staging.move_to(self)
        except Exception:
            staging.discard()
            raise

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(f"No such file: {self}")
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        with self.drafted() as staging, closing(
            self._file_system.create(staging._hadoop_path, False)
        ) as stream:
            stream.write(content)

    def read_record(self) -> Any:
        """Parse this file as JSON, falling back to YAML if PyYAML is installed."""
        text = self.read_bytes().decode()
        try:
            return json.loads(text)
        except json.JSONDecodeError as error:
            if yaml is None or self.name.endswith(".json"):
                raise SettingsError(
                    f"{self} is not valid JSON; YAML files need PyYAML"
                ) from error
            return json.loads(json.dumps(yaml.safe_load(text), default=str))

    def write_record(self, record: Any) -> None:
        """Write ``record`` as JSON. JSON is valid YAML, so ``.yml`` files need no YAML library."""
        self.write_bytes(
            json.dumps(record, indent=2, ensure_ascii=False, default=str).encode()
        )

    def move_to(self, target: Location) -> None:
        target.require_new()
        self._file_system.mkdirs(
            self._file_system.makeQualified(target._hadoop_path).getParent()
        )
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self} to {target}")

    def copy_to(self, target: Location) -> None:
        """Copy this file or small folder atomically."""
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        with target.drafted() as staging:
            copy(
                self._file_system,
                self._hadoop_path,
                staging._file_system,
                staging._hadoop_path,
                False,
                hadoop_conf,
            )

    def discard(self) -> None:
        """Recursively delete a staging path. Use only on paths that the caller has just created."""
        self._file_system.delete(self._hadoop_path, True)


class Journal:
    """An append-only log with one file per record, numbered from 1. Exponential search avoids listing the files."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def _file(self, number: int) -> Location:
        return self.folder / f"{number:012d}.json"

    def __len__(self) -> int:
        upper = 1
        while self._file(upper).exists():
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._file(n).exists(),
            )
            - 1
        )

    def last(self) -> dict[str, Any] | None:
        length = len(self)
        return self._file(length).read_record() if length else None

    def append(self, record: Mapping[str, Any], number: int | None = None) -> int:
        """Write ``record`` at sequence ``number`` (default: the next). Fail if another writer already used it."""
        number = number or len(self) + 1
        self._file(number).write_record({"number": number, **record})
        return number
