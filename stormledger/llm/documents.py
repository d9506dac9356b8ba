"""Document key expressions and helpers for filtering documents by keep/drop decisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stormledger.functions.names import make_unique_name
from stormledger.operators.joins import N_ROWS, join_lookup
from stormledger.sources.scratch import Measured, materialize

# For Spark regular expressions, where whitespace is ASCII only: 0x09 to 0x0D, and 0x20.
WORD_PATTERN = r"\S+"

_DIGEST_BYTES = 32


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, or an empty string if it is null."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the document text."""
    return F.unhex(F.sha2(text_bytes(), 256))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of for each element that uses it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def filter_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all columns, per document marked `kept` in `decisions_df`.

    `decisions_df` has `doc_id`, `digest` (the `text_digest`) and `kept` for every row of `docs`.
    Uses a semi join on the kept keys or an anti join on the dropped keys, whichever set is smaller.
    Texts are not shuffled if that set can be broadcast. Among duplicate rows of a document, an
    arbitrary one is kept.
    """
    digest_col = make_unique_name("digest", docs.columns)
    join_keys = ["doc_id", digest_col]
    conditions = {
        "once": f"kept AND {N_ROWS} = 1",
        "repeated": f"kept AND {N_ROWS} > 1",
        "not_once": f"NOT kept OR {N_ROWS} > 1",
    }
    observation = Observation()
    doc_decisions_df = materialize(
        decisions_df.groupBy("doc_id", F.col("digest").alias(digest_col))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias(N_ROWS))
        .observe(
            observation,
            *(F.expr(f"count_if({c}) AS {name}") for name, c in conditions.items()),
        )
    )
    counts = observation.get
    keyed_df = docs.withColumn(digest_col, text_digest())

    def join_subset(subset: str, how: str) -> DataFrame:
        keys_df = doc_decisions_df.where(conditions[subset]).select(*join_keys)
        lookup = Measured(
            keys_df, counts[subset], {digest_col: _DIGEST_BYTES * counts[subset]}
        )
        return join_lookup(
            keyed_df,
            lookup,
            join_keys,
            how,
            match_nulls=True,
            key_sizes=doc_decisions_df,
        )

    use_semi_join = counts["once"] <= counts["not_once"]
    filtered_df = (
        join_subset("once", "semi")
        if use_semi_join
        else join_subset("not_once", "anti")
    )
    if counts["repeated"]:
        filtered_df = filtered_df.unionByName(
            join_subset("repeated", "semi").dropDuplicates(join_keys)
        )
    return filtered_df.drop(digest_col)
