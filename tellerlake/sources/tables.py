"""Versioned tables with atomic commits.

Spark cannot overwrite a plain Parquet table while reading it, and a failed overwrite loses the
existing data. Each write therefore goes to a new folder and is committed by creating a small pointer
file. If a job fails before the commit, readers still see the previous version. Partitioning and pruning
are native to Spark. Files are never overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tellerlake.functions import ColumnOrName
from tellerlake.functions.dates import MICROSECOND_TIMESTAMP_OPTIONS
from tellerlake.sources.folders import Folder

Tag = str | int | None

# Hex keys account for most of a table's size. Zstandard compresses them by half, which Snappy cannot.
# The dictionary page is large enough to hold a key for every second of the day.
COMPACT_PARQUET = {"compression": "zstd", "parquet.dictionary.page.size": 4 * 2**20}


@dataclass(frozen=True)
class Manifest:
    """The schema and folders of written data. Folder paths are relative to the table root."""

    schema: StructType = field(default_factory=StructType)
    folders: list[str] = field(default_factory=list)

    def __add__(self, newer: Manifest) -> Manifest:
        return Manifest(newer.schema, self.folders + newer.folders)


@dataclass(frozen=True)
class TableVersion:
    """Version metadata from a pointer file. Version 0 means the table has never been written.

    ``tags`` record the writer's progress, such as a run timestamp or micro-batch ID. They are
    committed atomically with the data, so a restarted job can skip completed work.
    """

    number: int = 0
    contents: Manifest = field(default_factory=Manifest)
    tags: dict[str, Tag] = field(default_factory=dict)


class Table:
    """A versioned table in any Spark file format. ``on_publish`` is called after every commit."""

    def __init__(
        self,
        folder: Folder,
        file_format: str = "parquet",
        on_publish: Callable[[], None] = lambda: None,
        write_options: Mapping[str, object] | None = None,
    ) -> None:
        self.folder = folder
        self.file_format = file_format
        self.announce = on_publish
        self.write_options = write_options or {}
        self._pointers = folder / "_versions"
        self._latest: TableVersion | None = None

    def latest(self) -> TableVersion:
        """Return the latest committed version."""
        if self._latest is None or self._pointers.holds(
            _pointer_file_name(self._latest.number + 1)
        ):
            pointer_files = self._pointers.names()
            self._latest = (
                self._load(pointer_files[-1]) if pointer_files else TableVersion()
            )
        return self._latest

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest().number > 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be queried before the first rows arrive."""
        if not self.exists():
            self.publish(Manifest(schema))

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later writes don't affect the result."""
        if not self.exists():
            raise FileNotFoundError(
                f"no table has been published at {self.folder.path}"
            )
        return self.scan(self.latest().contents)

    def replace(
        self, df: DataFrame, partition_by: str | None = None, **tags: Tag
    ) -> None:
        """Replace the table's contents with ``df``."""
        self.publish(self.stage(df, partition_by), **tags)

    def append(
        self, df: DataFrame, partition_by: str | None = None, **tags: Tag
    ) -> None:
        """Append ``df`` without rewriting existing data."""
        self.publish(self.latest().contents + self.stage(df, partition_by), **tags)

    def replace_partitions(
        self, df: DataFrame, partition_by: str, values: Collection[object], **tags: Tag
    ) -> None:
        """Replace the partitions in ``values`` with ``df``, including those for which ``df`` has no rows."""
        _, retained = self.split(self.latest().contents, values)
        self.publish(retained + self.stage(df, partition_by), **tags)

    def stage(
        self, df: DataFrame, partition_by: str | None = None, rebalance: bool = True
    ) -> Manifest:
        """Write ``df`` to a new folder without committing it, and return its manifest.

        Args:
            rebalance: Whether to shuffle by the partition column first, so the file count scales
                with the data size. Not worth the shuffle for two or three partitions.
        """
        # Use a Hive-style partition name so Spark reads multiple writes as one partitioned table.
        write_dir = f"write=w{uuid4().hex[:16]}"
        output_df = (
            df.hint("rebalance", partition_by) if partition_by and rebalance else df
        )
        options = {**MICROSECOND_TIMESTAMP_OPTIONS, **self.write_options}
        output_df.write.save(
            (self.folder / write_dir).path,
            self.file_format,
            partitionBy=partition_by,
            **options,
        )
        return Manifest(
            df.schema, [write_dir] if (self.folder / write_dir).names() else []
        )

    def scan(self, manifest: Manifest) -> DataFrame:
        """Read the data listed in a staged or committed manifest."""
        spark, schema = self.folder.spark, manifest.schema
        if not manifest.folders:
            return spark.range(0).select(
                *(
                    lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                )
            )
        paths = [(self.folder / name).path for name in manifest.folders]
        df = spark.read.load(
            paths,
            self.file_format,
            schema,
            basePath=self.folder.path,
            **MICROSECOND_TIMESTAMP_OPTIONS,
        )
        return df.select(*schema.names)

    def split(
        self, manifest: Manifest, values: Collection[object]
    ) -> tuple[Manifest, Manifest]:
        """Split a partitioned manifest into the partitions that match ``values`` and the rest."""
        suffixes = tuple(f"={value}" for value in values)
        partitions = [
            partition
            for name in manifest.folders
            for partition in (
                [name]
                if "/" in name
                else [f"{name}/{child}" for child in (self.folder / name).names()]
            )
        ]
        matched = [name for name in partitions if name.endswith(suffixes)]
        unmatched = [name for name in partitions if not name.endswith(suffixes)]
        return Manifest(manifest.schema, matched), Manifest(manifest.schema, unmatched)

    def publish(self, manifest: Manifest, **tags: Tag) -> None:
        """Atomically commit ``manifest`` as the next table version."""
        version = TableVersion(self.latest().number + 1, manifest, tags)
        pointer = {
            "schema": manifest.schema.jsonValue(),
            "folders": manifest.folders,
            "tags": tags,
        }
        self._pointers.create_text(
            _pointer_file_name(version.number), json.dumps(pointer)
        )
        self._latest = version
        self.announce()

    def _load(self, file_name: str) -> TableVersion:
        pointer = json.loads(self._pointers.read_text(file_name))
        manifest = Manifest(StructType.fromJson(pointer["schema"]), pointer["folders"])
        return TableVersion(
            int(file_name.removesuffix(".json")), manifest, pointer["tags"]
        )


def distinct_periods(df: DataFrame, period: ColumnOrName) -> list[object]:
    """Collect the distinct partition values in ``df``. ``period`` is a calendar period, so the result is small."""
    return [value for (value,) in df.select(period).distinct().collect()]


def _pointer_file_name(version: int) -> str:
    return f"{version:010d}.json"
