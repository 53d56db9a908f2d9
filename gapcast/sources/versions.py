"""Versioned datasets. A version becomes visible once it is registered, which happens after it is fully written.

Each version is a directory under the dataset's base path. The registry is a directory with one small JSON
record per version, so it is append-only and Spark can read it as a table. Each dataset supports
only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import logging
import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapcast.errors import DataError, SettingsError
from gapcast.functions.names import clean_name
from gapcast.layout import PanelLayout
from gapcast.operators.catalog import (
    COLUMNS_FILE,
    LINEAGE_FILE,
    SCHEMA_VERSION,
    SETTINGS_FILE,
)
from gapcast.operators.lineage import RAW_INPUT, UNKNOWN_INPUT
from gapcast.sources.files import Location
from gapcast.sources.panel import resolve_data_source, read_panel
from gapcast.sources.tables import literal_table
from gapcast.sources.task_files import content_hash

log = logging.getLogger(__name__)

REGISTRY_SCHEMA = "dataset_path string, base_key string, version_id string, description string, created_at timestamp_ntz"
ABANDONED = "_abandoned"
_DRAFT_MARKER = "_DRAFT"
_MAX_VERSIONS_IN_MESSAGES = 50


def new_version_id(label: str, settings: Mapping[str, Any]) -> str:
    """Generate a version ID of the form ``<label>_<UTC timestamp>_<settings hash>_<random suffix>``."""
    digest = hashlib.sha1(
        json.dumps(settings, sort_keys=True, default=str).encode()
    ).hexdigest()
    return f"{clean_name(label)}_{datetime.now(UTC):%Y%m%dT%H%M%SZ}_{digest[:8]}_{secrets.token_hex(3)}"


def read_registry(registry: Location) -> DataFrame:
    """Read the registered versions of all datasets. Return an empty DataFrame if the registry is missing."""
    if not registry.holds("*.json"):
        return literal_table(registry.spark, [], REGISTRY_SCHEMA)
    return registry.spark.read.json(
        registry.path, REGISTRY_SCHEMA, multiLine=True, mode="FAILFAST"
    )


def _find_missing_versions(
    versions_df: DataFrame, other_df: DataFrame, limit: int = _MAX_VERSIONS_IN_MESSAGES
) -> list[str]:
    """Return up to ``limit`` sorted version IDs that are in ``versions_df`` but not in ``other_df``."""
    missing_df = versions_df.select("version_id").join(
        other_df, "version_id", "left_anti"
    )
    return [row.version_id for row in missing_df.orderBy("version_id").take(limit)]


class DatasetStore:
    """Publishes and resolves the versions of a single dataset."""

    def __init__(self, base: Location, registry: Location) -> None:
        self.base, self.registry = base, registry

    def _entries(self) -> DataFrame:
        return read_registry(self.registry).where(
            F.col("base_key") == self.base.qualified
        )

    def _as_table(self, versions: Sequence[str]) -> DataFrame:
        return literal_table(
            self.base.spark,
            [{"version_id": name} for name in versions],
            "version_id string",
        )

    def versions(self) -> dict[str, str]:
        """Return a mapping of registered version IDs to descriptions, oldest first."""
        rows = (
            self._entries().select("created_at", "version_id", "description").collect()
        )
        return {row.version_id: row.description for row in sorted(rows)}

    def stored_versions(self) -> list[str]:
        return [
            name
            for name in self.base.folder_names()
            if f"{self.base.qualified}/{name}" != self.registry.qualified
        ]

    def resolve(self, version: str | None = None) -> Location:
        """Return the directory of a registered version, defaulting to the latest."""
        versions_df = (
            self._entries()
            .orderBy(F.desc("created_at"), F.desc("version_id"))
            .select("version_id")
        )
        entry = (
            versions_df
            if version is None
            else versions_df.where(F.col("version_id") == version)
        ).first()
        if entry is None:
            available = [
                row.version_id for row in versions_df.take(_MAX_VERSIONS_IN_MESSAGES)
            ]
            raise DataError(
                f"Version {version or 'latest'!r} of {self.base} is not registered; available: {available}"
            )
        version_dir = self.base / entry.version_id
        if not version_dir.is_folder():
            raise FileNotFoundError(
                f"A registered version is missing from storage: {version_dir}"
            )
        return version_dir

    def check_consistent(self) -> None:
        stored_ids = self.stored_versions()
        if not stored_ids and not self.registry.exists():
            return
        registered_df = self._entries()
        stored_df = self._as_table(stored_ids)
        missing = _find_missing_versions(registered_df, stored_df)
        unregistered = _find_missing_versions(stored_df, registered_df)
        if missing or unregistered:
            raise DataError(
                f"Registry and storage of {self.base} differ; without a folder: {missing}, not registered: {unregistered}"
            )

    def recover(self) -> list[str]:
        """Move uncommitted drafts left by interrupted jobs to ``_abandoned`` for inspection.

        Only directories with this store's draft marker are moved; any other unregistered directory
        is left in place and fails the consistency check.
        """
        marked_ids = [
            name
            for name in self.stored_versions()
            if (self.base / name / _DRAFT_MARKER).exists()
        ]
        draft_ids = (
            _find_missing_versions(
                self._as_table(marked_ids), self._entries(), len(marked_ids)
            )
            if marked_ids
            else []
        )
        for name in draft_ids:
            log.warning("Setting aside the unfinished version %s", self.base / name)
            (self.base / name).move_to(self.base / ABANDONED / name)
        return draft_ids

    def begin(self, label: str, settings: Mapping[str, Any]) -> Location:
        """Create a draft version directory and write its settings. Readers cannot see it until :meth:`commit`."""
        draft = self.base / new_version_id(label, settings)
        draft.require_new()
        (draft / _DRAFT_MARKER).write_bytes(b"")
        (draft / SETTINGS_FILE).write_record(
            {"schema_version": SCHEMA_VERSION, **settings}
        )
        return draft

    def commit(self, draft: Location, description: str) -> None:
        entry = {
            "dataset_path": draft.qualified,
            "base_key": self.base.qualified,
            "version_id": draft.name,
            "description": description,
            "created_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
        }
        (self.registry / f"v-{draft.name}.json").write_record(entry)
        (draft / _DRAFT_MARKER).discard()

    @contextmanager
    def publishing(
        self, label: str, settings: Mapping[str, Any], description: str
    ) -> Iterator[Location]:
        """Yield a draft directory to write to, then commit it on success or delete it on failure."""
        self.recover()
        self.check_consistent()
        draft = self.begin(label, settings)
        try:
            yield draft
        except Exception:
            draft.discard()
            raise
        self.commit(draft, description)


@dataclass(frozen=True)
class DatasetOutput:
    """A job's output dataset. ``label`` is the version ID prefix, usually a site or ``all``."""

    base_path: str
    registry_path: str
    description: str = ""
    label: str = "all"

    def __post_init__(self) -> None:
        if not clean_name(self.label):
            raise SettingsError(f"The label needs a letter or a number: {self.label!r}")

    def store(self, spark: SparkSession) -> DatasetStore:
        return DatasetStore(
            Location(spark, self.base_path), Location(spark, self.registry_path)
        )


@dataclass(frozen=True)
class DatasetInput:
    """A job's input dataset, specified by either a ``path`` or a registered ``version`` (the latest by default)."""

    path: str | None = None
    base_path: str | None = None
    registry_path: str | None = None
    version: str | None = None

    def __post_init__(self) -> None:
        uses_path = self.path and not (
            self.base_path or self.registry_path or self.version
        )
        uses_registry = not self.path and self.base_path and self.registry_path
        if not (uses_path or uses_registry):
            raise SettingsError(
                "Name an input either by path, or by base_path and registry_path"
            )

    def locate(self, spark: SparkSession) -> Location:
        if self.path:
            return Location(spark, self.path)
        return (
            DatasetOutput(self.base_path, self.registry_path)
            .store(spark)
            .resolve(self.version)
        )

    def lineage(self, location: Location) -> dict[str, Any]:
        """Return this input's lineage. Unrecorded lineage is reported as unknown, never inferred."""
        if self.path:
            source, file_format = resolve_data_source(location)
            return {
                "stage": RAW_INPUT,
                "artifact": source.qualified,
                "sha256": content_hash(source, f"*.{file_format}"),
            }
        if (location / LINEAGE_FILE).exists():
            return (location / LINEAGE_FILE).read_record()["lineage"]
        return {
            "stage": UNKNOWN_INPUT,
            "artifact": location.qualified,
            "version": location.name,
        }


@dataclass(frozen=True)
class PanelInput(DatasetInput):
    """A daily panel input with configurable date and site columns."""

    date_column: str = "obs_date"
    site_column: str = "site"
    multi_line: bool = False

    def read(self, location: Location, layout: PanelLayout) -> DataFrame:
        return read_panel(
            location, layout, self.date_column, self.site_column, self.multi_line
        )


def write_version_metadata(
    draft: Location, stage: str, schema: StructType, inputs: Sequence[Mapping]
) -> None:
    """Write a version's schema and lineage, including the upstream lineage of its ``inputs``."""
    column_types = {column.name: column.dataType.simpleString() for column in schema}
    (draft / COLUMNS_FILE).write_record(
        {
            "columns": list(column_types),
            "n_features": len(column_types),
            "types": column_types,
        }
    )
    lineage = {
        "stage": stage,
        "artifact": draft.qualified,
        "version": draft.name,
        "inputs": list(inputs),
    }
    (draft / LINEAGE_FILE).write_record(
        {"schema_version": SCHEMA_VERSION, "lineage": lineage}
    )
