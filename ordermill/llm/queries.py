"""Queries that run each operator on a full table in a data directory with production settings."""

from __future__ import annotations

import hashlib
import os
import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, rint, size, transform, when

from ordermill.llm.batches import to_list_array, map_slices, select_id_and_text, unpack
from ordermill.llm.decontamination import contamination_report
from ordermill.llm.jaccard.join import JaccardJoin
from ordermill.llm.pii.replacement import replace_personal_data
from ordermill.llm.tokens.byte_bpe import ByteBpe
from ordermill.llm.tokens.library_encoding import tokenize
from ordermill.llm.tokens.packed import ID
from ordermill.llm.tokens.token_files import read_token_files, write_token_files
from ordermill.llm.toxicity.model import (
    THRESHOLD,
    ToxicityModel,
    score_documents,
    train_model,
)
from ordermill.llm.vector_search import ApproximationFile
from ordermill.llm.warc.archives import read_records, write_archives
from ordermill.llm.warc.revisits import resolve_revisits
from ordermill.storage.scratch import create_scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SURROGATE_KEY_SETTING = "spark.ordermill.pii.secret"
NEIGHBOURS = 5
QUERY_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    return spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or None


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, toxic spans and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_documents(documents, fit_toxicity_model(spark, data_dir)).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by fixed-point inner product."""

    def to_fixed_point(component: Column) -> Column:
        scaled = component.cast("double") * 256
        rounded = rint(scaled)
        return when(rounded > scaled, rounded - 1).otherwise(rounded)

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", to_fixed_point).alias("vector")
    )
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0).toDF(
        "query_id", "vector"
    )
    neighbours = ApproximationFile(vectors, NEIGHBOURS).search(
        queries, NEIGHBOURS, skip_own_id=True
    )
    score = (-col("distance")).try_cast("long").alias("score")
    return neighbours.select("query_id", "rank", "vec_id", score)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded bytes."""
    bpe = ByteBpe(spark, get_tokenizer_path(RANK_FILE))

    def round_trip(batch: pa.RecordBatch) -> list:
        packed = bpe.encode_batch(batch["text"])
        ids, offsets = unpack(packed, ID)
        id_strings = pc.binary_join(
            to_list_array(pa.array(ids).cast(pa.string()), offsets), " "
        )
        digests = [
            [hashlib.sha256(value.as_buffer()).hexdigest() for value in column]
            for column in (id_strings, bpe.decode_batch(packed))
        ]
        return [batch["doc_id"], offsets[1:] - offsets[:-1], *digests]

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_slices(
        select_id_and_text(read_table(spark, data_dir, "documents")), round_trip, schema
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read back each page's record."""
    pages = read_table(spark, data_dir, "pages")
    folder = create_scratch_folder(spark)
    write_archives(pages.select("page_id", "url", col("html").alias("payload")), folder)
    return resolve_revisits(read_records(folder, with_payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).groups()


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Huffman-coded token files and read back each document's offset, length and checksum."""

    def compute_checksums(batch: pa.RecordBatch) -> list:
        packed = batch["ids"].to_pylist()
        token_counts = [len(ids) // ID.itemsize for ids in packed]
        return [
            batch["doc_id"],
            batch["start"],
            token_counts,
            list(map(zlib.crc32, packed)),
        ]

    documents = read_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark)
    encoded = tokenize(
        documents, get_tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT
    )
    write_token_files(encoded, folder)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_slices(read_token_files(folder), compute_checksums, schema)


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced, along with the surrogate spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced = replace_personal_data(
        documents, get_surrogate_key(spark), spans_column="spans"
    )
    return replaced.select("doc_id", "text", size("spans").alias("n_replaced"), "spans")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination for each document, with the matching items and passages."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return contamination_report(documents, benchmark)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
