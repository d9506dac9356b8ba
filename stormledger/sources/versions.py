"""Numbered version folders, each committed by writing a marker file."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stormledger.sources import files


@dataclass(frozen=True)
class VersionStore:
    """The version folders under `path`.

    Only calling `latest` without `before` lists the folder. Streaming jobs know their batch ID and
    can skip the listing, so micro-batches do not slow down as versions accumulate.
    """

    spark: SparkSession
    path: str
    marker: str = "_SUCCESS"

    @staticmethod
    def name(version: int) -> str:
        return f"{version:010d}"

    def folder(self, version: int) -> str:
        return files.join(self.path, self.name(version))

    def has(self, version: int) -> bool:
        """Return whether `version` has been committed."""
        return files.exists(self.spark, files.join(self.folder(version), self.marker))

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below `before`, if given), or None."""
        candidates = self._begun() if before is None else range(before)
        return next(filter(self.has, reversed(candidates)), None)

    def folders(self, versions: Iterable[int]) -> list[str]:
        """Return the folders for `versions`, skipping any that are not committed."""
        return [self.folder(version) for version in versions if self.has(version)]

    def _begun(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return sorted(int(name) for name in names if name.isdigit())
