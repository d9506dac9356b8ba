"""Size thresholds at which operators switch from a direct strategy to a scalable one.

Thresholds do not affect results. Each is a regular Spark setting, read when an operator runs.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default for sessions where it is unset."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of rows per group that a single task may sort.
MAX_GROUP_ROWS = IntSetting("spark.stormledger.maxGroupRows", 100_000)

# Maximum measured, uncompressed size of a table that may be broadcast.
MAX_BROADCAST_BYTES = IntSetting(
    "spark.stormledger.maxBroadcastBytes", 64 * 1024 * 1024
)

# Maximum size of a CSV file or individual record that a single task may read.
MAX_CSV_TASK_BYTES = IntSetting("spark.stormledger.maxCsvTaskBytes", 512 * 1024 * 1024)

# Maximum memory for a model's sufficient statistics. Training rejects a design that needs more.
MAX_MODEL_BYTES = IntSetting("spark.stormledger.maxModelBytes", 1024**3)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
