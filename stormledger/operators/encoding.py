"""Label encoding and one-hot encoding for categorical columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.concurrency import map_concurrently
from stormledger.functions.names import quoted
from stormledger.functions.text import normalize_category
from stormledger.operators.joins import join_lookup
from stormledger.operators.reshape import melt, union_all
from stormledger.settings import MAX_GROUP_ROWS
from stormledger.sources.scratch import (
    Measured,
    create_local_table,
    materialize,
    measure,
    stage,
)
from stormledger.sources.tables import write_parquet

_CODES_SCHEMA = "column_name string, value string, code int"


@dataclass(frozen=True)
class CategoryCodes:
    """Per-column lookup tables that map normalised categories to integer codes.

    A category's code is its zero-based index in code-point order.
    """

    tables: Mapping[str, Measured]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> "CategoryCodes":
        """Assign a code to each category in the named columns, regardless of cardinality."""
        spark = df.sparkSession
        limit = MAX_GROUP_ROWS.get(spark)
        categories_df = melt(df, names, normalize_category).distinct()
        category_rows = categories_df.take(limit + 1)
        if len(category_rows) > limit:
            return cls._of(materialize(_assign_codes_by_range(categories_df)), names)

        code_rows = {name: [] for name in names}
        for name, category in sorted(category_rows):
            code_rows[name].append((name, category, len(code_rows[name])))
        return cls(
            {
                name: create_local_table(spark, code_rows[name], _CODES_SCHEMA)
                for name in names
            }
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, names: Sequence[str]
    ) -> "CategoryCodes":
        """Load the codes for the named columns from a `path` written by `save`."""
        return cls._of(spark.read.schema(_CODES_SCHEMA).parquet(path), names)

    @classmethod
    def _of(cls, codes_df: DataFrame, names: Sequence[str]) -> "CategoryCodes":
        def build_lookup(name: str) -> Measured:
            return measure(codes_df.where(F.col("column_name") == name))

        return cls(map_concurrently(codes_df.sparkSession, names, build_lookup))

    @property
    def sizes(self) -> dict[str, int]:
        """The number of categories in each column."""
        return {name: codes.n_rows for name, codes in self.tables.items()}

    def save(self, path: str) -> None:
        """Overwrite `path` with the codes of all columns as one Parquet table."""
        codes_df = union_all(codes.frame for codes in self.tables.values())
        write_parquet(codes_df.hint("rebalance"), path)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each category with its code. Unseen categories become null."""
        df = normalize_categories(df, list(self.tables))
        shuffle_join_cols = [
            name for name, codes in self.tables.items() if not codes.fits_broadcast()
        ]
        for name, codes in self.tables.items():
            if name in shuffle_join_cols[1:]:
                # Each shuffle lookup scans its input twice; materialise so scans do not compound.
                df = materialize(df)
            lookup = codes.select("value", "code").renamed(
                {"code": "_code", "value": name}
            )
            df = (
                join_lookup(df, lookup, [name])
                .withColumn(name, F.col("_code"))
                .drop("_code")
            )
        return df


def normalize_categories(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Normalise case, trim whitespace and treat null as a separate category."""
    return df.withColumns({name: normalize_category(name) for name in names})


def label_encode(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the named columns with integer codes fitted on this DataFrame."""
    return CategoryCodes.fit(df, names).apply(df)


def one_hot_encode(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the named columns with a single `indicators` array, with one entry per category."""
    codes = CategoryCodes.fit(df, names)
    one_hot_exprs = [
        f"array_repeat(0, {quoted(name)}), array(1), array_repeat(0, {size - 1} - {quoted(name)})"
        for name, size in codes.sizes.items()
    ]
    indicators = F.expr(f"concat({', '.join(one_hot_exprs)})")
    return codes.apply(df).withColumn("indicators", indicators).drop(*names)


def _assign_codes_by_range(categories_df: DataFrame) -> DataFrame:
    """Assign codes without a single-task sort: rank within range partitions, then add offsets."""
    # Range boundaries are sampled, so materialise to keep the partition IDs stable downstream.
    partitioned_df = materialize(
        categories_df.repartitionByRange("column_name", "value").withColumn(
            "part", F.spark_partition_id()
        )
    )
    partition_cols = ["column_name", "part"]
    offset = F.sum("count").over(
        Window.partitionBy("column_name").orderBy("part")
    ) - F.col("count")
    offsets = stage(
        partitioned_df.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, offset.alias("before"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("value")) - 1
    )
    code = (F.col("before") + local_index).cast("int")
    return join_lookup(partitioned_df, offsets, partition_cols).select(
        "column_name", "value", code.alias("code")
    )
