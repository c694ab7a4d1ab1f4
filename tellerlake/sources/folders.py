"""Utilities for the session's Hadoop-compatible file system and shared scratch storage."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Mapping
from functools import cache, reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

_GLOB_SYNTAX = re.compile(r"[][{}*?\\]")


class Folder:
    """Hadoop path wrapper for the metadata operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder doesn't exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        fs, path = (self / name)._locate()
        return fs.exists(path)

    def qualified(self) -> str:
        """Return the fully qualified path with its scheme, so it resolves the same from any working directory."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        fs, path = self._locate()
        return fs.getFileStatus(path).isFile()

    def modified_millis(self) -> int:
        """Return the path's last modification time in epoch milliseconds."""
        fs, path = self._locate()
        return fs.getFileStatus(path).getModificationTime()

    def make(self) -> None:
        """Create the folder if it doesn't exist."""
        fs, path = self._locate()
        fs.mkdirs(path)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. An existing file is never overwritten."""
        fs, path = (self / name)._locate()
        _, temp_path = (self / f".{uuid4().hex}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name}")

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new, unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = _local_scratch()
    return Folder(spark, scratch_root) / f"{prefix}_{uuid4().hex[:16]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss, and gives the optimizer the actual size
    of the result. The scratch folder is deleted when the application exits.
    """
    folder = scratch_folder(df.sparkSession, "interim")
    df.write.parquet(folder.path)
    fs, path = folder._locate()
    fs.deleteOnExit(path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def input_digests(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return a digest per DataFrame that changes when an input file is added, removed or rewritten.

    One small job hashes file paths, sizes and modification times without opening any files.
    A DataFrame with no input files falls back to the semantic hash of its plan.
    """
    file_hash = xxhash64("path", "length", "modificationTime").alias("file")
    listings = [
        df.sparkSession.read.load(files, "binaryFile").select(
            lit(name).alias("name"), file_hash
        )
        for name, df in dfs.items()
        if (
            files := [
                _GLOB_SYNTAX.sub(r"\\\g<0>", unquote(file)) for file in df.inputFiles()
            ]
        )
    ]
    digests = (
        dict(
            reduce(DataFrame.union, listings)
            .groupBy("name")
            .agg(bit_xor("file"))
            .collect()
        )
        if listings
        else {}
    )
    return {
        name: digests[name] if name in digests else df.semanticHash()
        for name, df in dfs.items()
    }


@cache
def _local_scratch() -> str:
    return tempfile.mkdtemp(prefix="tellerlake-")
