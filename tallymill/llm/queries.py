"""Queries that run the LLM operators with production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.documents import document_id, write_order_key
from tallymill.llm.embedding_dedup import find_near_duplicate_vectors
from tallymill.llm.exact_dedup import DigestIndex
from tallymill.llm.line_dedup import remove_repeated_runs
from tallymill.llm.mixing import Curriculum, plan_curriculum
from tallymill.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_in_order,
    pack_chunks,
)
from tallymill.llm.quality import QualityModel, train_quality_model
from tallymill.llm.secret_scan import find_secrets
from tallymill.llm.sharding import assign_shards
from tallymill.llm.simhash import find_near_duplicate_groups
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.tokenizing import TextEncoder
from tallymill.storage import create_scratch_folder

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.95
SHARDS = 8
SEQUENCE_TOKENS = 2048
END_ID = 0

# Mixing weight schedules with means 3, 1 and 2: decreasing, increasing, and peaking mid-training.
SCHEDULES = ((4, 2), (0.5, 1.5), (1, 3, 1))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id with identical text, using a temporary digest index."""
    return (
        DigestIndex.temporary(spark)
        .admit(read_documents(spark, data_dir), "corpus")
        .drop("key")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, plus counts and a digest of the strong matches."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(format_spans(F.filter("spans", lambda span: ~span.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    score = build_quality_model(docs, data_dir).score()
    scored = docs.select(
        document_id(), _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum uses from each document and its source's target."""
    return build_curriculum(read_documents(spark, data_dir)).usage()


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards, balanced by row count and stratified by source."""
    return assign_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.col("text_bytes") + 1).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the smallest id in its group."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), MIN_COSINE
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.withColumn("fingerprint", fingerprint_hex).drop("key")


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three lines or fifty words from each document."""
    return remove_repeated_runs(read_documents(spark, data_dir))


def token_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir), _load_encoder("byte_bpe_50k.json"), folder
    )
    return _with_checksum(read_token_files(spark, folder))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    return pack_chunks(
        _with_checksum(_build_chunks(read_documents(spark, data_dir))), SEQUENCE_TOKENS
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the classifier on the labels in ``data_dir``, holding out 20% for evaluation."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return train_quality_model(docs, labels.filter(~_is_holdout()))


def build_curriculum(docs: DataFrame) -> Curriculum:
    """Plan a curriculum of 1.5 times the corpus size, with at most two epochs per document."""
    return plan_curriculum(docs, SCHEDULES, budget=1.5, max_epochs=2)


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack chunks in document write order, replacing each chunk's token ids with a checksum."""
    return pack_in_order(
        _with_checksum(_build_chunks(docs, write_order_key())), SEQUENCE_TOKENS
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Assemble the sequences described by `build_sequence_layout`, including their token ids."""
    return assemble_sequences(
        pack_in_order(_build_chunks(docs, write_order_key()), SEQUENCE_TOKENS)
    )


def _build_chunks(docs: DataFrame, sort_key: Column | None = None) -> DataFrame:
    return chunk_documents(
        docs, _load_encoder("word_bpe_49k.json"), SEQUENCE_TOKENS, sort_key
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _load_encoder(filename: str) -> TextEncoder:
    return TextEncoder.from_file(
        Path(os.environ["TOKENIZER_DIR"], filename), END_ID, reuse_words=True
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
