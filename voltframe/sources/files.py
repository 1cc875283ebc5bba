"""Files and folders in the cluster's storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def landed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of every file below ``paths``; no file is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
            .select("path", "length", "modificationTime"))


class Files:
    """Minimal file-system access through the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def is_folder(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.getFileStatus(p).isDirectory())

    def names(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def rename(self, src: str, dst: str) -> bool:
        """Move ``src`` to ``dst`` unless ``dst`` exists (first writer wins)."""
        fs, s = self._fs(src)
        _, d = self._fs(dst)
        if fs.exists(d):
            return False
        fs.mkdirs(d.getParent())
        return bool(fs.rename(s, d))

    def publish(self, write: Callable[[str], None], root: str, name: str) -> None:
        """Let ``write`` fill a folder and call it ``name`` below ``root`` once it is whole.

        A stopped attempt stays unseen, and a folder that is there already stays as it is.
        """
        attempt = f"{root}/_attempts/{uuid.uuid4().hex}"
        write(attempt)
        self.rename(attempt, f"{root}/{name}")

    def replace(self, write: Callable[[str], None], root: str, name: str) -> None:
        """Let ``write`` fill a folder that becomes ``name`` below ``root``; an earlier one moves to ``_earlier``."""
        attempt = f"{root}/_attempts/{uuid.uuid4().hex}"
        write(attempt)
        if self.exists(f"{root}/{name}"):
            self.rename(f"{root}/{name}", f"{root}/_earlier/{name}-{uuid.uuid4().hex}")
        self.rename(attempt, f"{root}/{name}")
