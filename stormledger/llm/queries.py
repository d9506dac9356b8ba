"""Run each corpus operator with production settings on a directory of `<table>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.embedding_dedup import find_similar_vectors
from stormledger.llm.exact_dedup import find_exact_duplicates
from stormledger.llm.language_id import identify_languages, train_language_profiles
from stormledger.llm.line_dedup import remove_repeated_chunks
from stormledger.llm.minhash import MinHash
from stormledger.llm.mixing import MixConfig, plan_mix
from stormledger.llm.near_dedup import find_near_duplicates
from stormledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from stormledger.llm.quality import score_quality
from stormledger.llm.token_counts import TokenCountCache, count_tokens
from stormledger.llm.tokenization import Tokenizer
from stormledger.llm.warc_files import read_archives
from stormledger.llm.web_archive import archive_pages, describe_records
from stormledger.sources.scratch import new_scratch_path
from stormledger.sources.tables import read_named

CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 2
TRAINING_MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus from each document."""
    return remove_repeated_chunks(read_named(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at a shingle similarity of at least 85%."""
    dedup_df = find_near_duplicates(
        read_named(spark, data_dir, "documents"), MinHash(percent=85)
    )
    return dedup_df.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Without a `cache_path`, the cache starts empty."""
    cache = TokenCountCache(spark, cache_path or new_scratch_path(spark))
    counts = count_tokens(
        read_named(spark, data_dir, "documents"), Tokenizer.load(spark), cache
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the corpus from training."""
    docs = read_named(spark, data_dir, "documents")
    trusted_ids = load_trusted_ids(spark, data_dir)
    return score_quality(docs, trusted_ids, learn_from=~is_quality_holdout()).select(
        "doc_id",
        is_quality_holdout().alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.9."""
    return find_similar_vectors(
        read_named(spark, data_dir, "embeddings"), threshold=0.9
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the id that is kept: the largest id with identical text."""
    dedup_df = find_exact_duplicates(read_named(spark, data_dir, "documents"))
    return dedup_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each record's metadata.

    Duplicate payloads are written as revisit records.
    """
    archive_dir = new_scratch_path(spark)
    archive_pages(read_named(spark, data_dir, "pages"), archive_dir)
    return describe_records(read_archives(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read_named(spark, data_dir, "documents")
    is_holdout = _in_fold(2, n_folds=4)
    predictions = identify_languages(
        docs, train_language_profiles(docs.where(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = plan_mix(read_named(spark, data_dir, "documents"), TRAINING_MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(read_named(spark, data_dir, "documents"))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece's position and a checksum of its token ids."""
    packed_df = pack_pieces(
        _tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")),
        CONTEXT_TOKENS,
    )
    return packed_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def build_packed_sequences(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each sequence's token ids and the pieces it contains."""
    return assemble_sequences(pack_pieces(_tokenize_documents(docs), CONTEXT_TOKENS))


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of documents that `labels` marks as good and never as bad."""
    labels_by_doc = read_named(spark, data_dir, "labels").groupBy("doc_id")
    return (
        labels_by_doc.agg(F.min("quality").alias("worst"))
        .where("worst = 1")
        .select("doc_id")
    )


def is_quality_holdout() -> Column:
    """Return whether a document is held out from training to evaluate the quality classifier."""
    return _in_fold(1, n_folds=3)


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokenize_and_split(
        docs, Tokenizer.load(docs.sparkSession), CONTEXT_TOKENS, END_OF_DOCUMENT
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
