"""Storage locations of the tables shared between jobs."""

from dataclasses import dataclass

from stormledger.sources import files


@dataclass(frozen=True)
class Workspace:
    """The folder layout under one root path or URI."""

    root: str

    @property
    def raw(self) -> str:
        """Path to the raw feeds, with one CSV folder per source."""
        return self.path("raw")

    @property
    def processed(self) -> str:
        """Path to the cleaned tables."""
        return self.path("processed")

    @property
    def features(self) -> str:
        """Path to the CSV feature table, which excludes the key column."""
        return self.path("final", "features.csv")

    @property
    def keyed_features(self) -> str:
        """Path to the Parquet feature table, which includes the key column."""
        return self.path("final", "keyed_features.parquet")

    @property
    def new_features(self) -> str:
        """Path to features for recent disasters, using encodings and medians from earlier ones."""
        return self.path("final", "new_features.parquet")

    @property
    def forecasts(self) -> str:
        """Path to the cost forecasts for disasters with no recorded cost."""
        return self.path("final", "forecasts.parquet")

    def raw_table(self, source: str) -> str:
        return files.join(self.raw, f"{source}.csv")

    def superseded(self, source: str) -> str:
        """Return the archive path for previous copies of a source's raw table."""
        return self.path("superseded", source)

    def processed_table(self, name: str) -> str:
        return files.join(self.processed, f"{name}.parquet")

    def report(self, name: str) -> str:
        return self.path("reports", name)

    def model(self, name: str) -> str:
        return self.path("models", name)

    def quarantine(self, name: str) -> str:
        return self.path("quarantine", name)

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)
