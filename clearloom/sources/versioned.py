"""Versioned output tables that support overwrites and appends without disrupting concurrent readers.

Spark's ``overwrite`` mode deletes existing files before writing new ones. Here, each write goes to a new
numbered subdirectory instead and is committed only once Spark writes its ``_SUCCESS`` marker. A failed
write leaves the table unchanged, and nothing is ever deleted. Each table supports one writer at a time.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clearloom.sources import paths
from clearloom.sources.workspace import new_work_path

# Tag for versions that must be retained after they are superseded.
PINNED = "pinned"

_VERSION_FOLDER_PATTERN = re.compile(r"version=(\d+)_from_(\d+)(?:_(.+))?")


@dataclass(frozen=True, order=True)
class Version:
    """A single write, which supersedes the versions from ``since`` up to its own ``number``."""

    number: int
    since: int
    tag: str = ""

    @property
    def name(self) -> str:
        return f"{self.number:08d}_from_{self.since:08d}" + (
            f"_{self.tag}" if self.tag else ""
        )


@dataclass
class VersionedTable:
    """A table stored as numbered versions under a single directory."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    # Version listing, cached on first write. This instance is then the only writer, so it need not relist per batch.
    _known: list[Version] = field(default_factory=list, init=False, repr=False)

    def replace(self, rows: DataFrame, since: int = 0) -> DataFrame:
        """Replace all versions, or those from ``since`` onward, with ``rows`` and read the new version back."""
        return self._write(rows, since)

    def append(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Append ``rows`` and read them back. Reusing the last commit's ``tag`` is a no-op, so retries are safe."""
        if (
            tag
            and (
                last_commit := next(
                    filter(self._is_complete, reversed(self._listed())), None
                )
            )
            and last_commit.tag == tag
        ):
            return self.read(rows.schema, [last_commit])
        return self._write(rows, tag=tag)

    def read(
        self,
        schema: StructType | None = None,
        versions: Sequence[Version] | None = None,
    ) -> DataFrame:
        """Read the current snapshot or the given versions. File schemas are merged if no schema is provided."""
        versions = self.versions() if versions is None else versions
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = self.spark.read.options(
            **self.options, basePath=self.path, mergeSchema="true"
        )
        rows = reader.load(
            [self.folder(version) for version in versions], self.file_format, schema
        )
        return rows.select(*schema.names) if schema else rows.drop("version")

    def versions(self, through: int | None = None) -> list[Version]:
        """Return the active versions, oldest first, optionally as of version number ``through``."""
        active_versions: list[Version] = []
        for version in reversed(self._listed()):
            if (through is None or version.number <= through) and self._is_complete(
                version
            ):
                active_versions.append(version)
                through = version.since - 1
        return active_versions[::-1]

    def pinned_versions(self) -> list[Version]:
        return [
            version
            for version in self._listed()
            if version.tag == PINNED and self._is_complete(version)
        ]

    def obsolete_folders(self) -> list[str]:
        """List directories of superseded and failed writes, which the owner can delete once no reader needs them."""
        retained = self.pinned_versions() + self.versions()
        return [
            self.folder(v)
            for v in self._listed()
            if retained and v < retained[-1] and v not in retained
        ]

    def folder(self, version: Version) -> str:
        return f"{self.path}/version={version.name}"

    def size_in_bytes(self, version: Version) -> int:
        return paths.size_in_bytes(self.spark, self.folder(version))

    def _write(
        self, rows: DataFrame, since: int | None = None, tag: str = ""
    ) -> DataFrame:
        self._known = self._listed()
        next_number = self._known[-1].number + 1 if self._known else 1
        version = Version(next_number, next_number if since is None else since, tag)
        self._known.append(version)
        writer = rows.write.options(**self.options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            self.folder(version), self.file_format, partitionBy=list(self.partition_by)
        )
        return self.read(rows.schema, [version])

    def _listed(self) -> list[Version]:
        if self._known:
            return self._known
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            paths.list_child_names(self.spark, self.path),
        )
        return sorted(
            Version(int(match[1]), int(match[2]), match[3] or "")
            for match in matches
            if match
        )

    def _is_complete(self, version: Version) -> bool:
        return paths.exists(self.spark, f"{self.folder(version)}/_SUCCESS")


def publish(
    rows: DataFrame,
    target: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Replace the contents of the table at ``<target>/<name>`` with ``rows`` and read them back.

    If no target is given, the table is written to a new path in the shared work directory.
    """
    spark = rows.sparkSession
    path = f"{target}/{name}" if target else new_work_path(spark, name)
    return VersionedTable(spark, path, partition_by, file_format).replace(rows)
