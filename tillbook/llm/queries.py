"""Jobs over a data folder: each applies one operator to its whole table with production parameters."""

from __future__ import annotations

import hashlib
import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm import byte_pairs, decontamination, licences, lines, main_text, near_duplicates, nearest, packing, ranking, toxicity, warc

TOXIC_FROM = 0.3  # score from which a document is predicted to be toxic
VECTOR_SCALE = 64.0


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how similar the passages are."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


@F.arrow_udf(T.LongType())
def _ids_crc32(ids: pa.Array) -> pa.Array:
    return pa.array([zlib.crc32(row.values.to_numpy().astype("<u4")) for row in ids], pa.int64())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its token ids."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", F.size("ids").cast("long").alias("length"), _ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back by the index, and describe each record."""
    index = warc.write_archives(table(spark, data_dir, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, its length, and how many of its blocks neighbouring pages share."""
    texts = main_text.main_text(table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "shared_blocks")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state or consist of."""
    return licences.find_licences(table(spark, data_dir, "documents"), licences.known_licences(spark))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring, never for learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_classifier(spark: SparkSession, data_dir: str) -> toxicity.Classifier:
    labels = table(spark, data_dir, "labels")
    return toxicity.train(table(spark, data_dir, "documents"), labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a classifier that has not seen the labels of held-out ones."""
    scored = toxicity.score(table(spark, data_dir, "documents").select("doc_id", "text"), toxicity_classifier(spark, data_dir), "score")
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of equal or almost equal lines that each line of each document belongs to."""
    return lines.repeated_lines(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one, over quantised components."""
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", nearest.quantised(F.col("embedding"), VECTOR_SCALE).alias("vector"))
    return nearest.top_k(vectors, F.col("vec_id") % 20 == 0)


@F.arrow_udf(T.StringType())
def _ids_sha256(ids: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids], pa.string())


def byte_pair_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary, decode the ids again, and describe both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = table(spark, data_dir, "documents").select("doc_id", byte_pairs.encoder(ranks)("text").alias("ids"))
    decoded = F.sha2(byte_pairs.decoder(ranks)("ids"), 256)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _ids_sha256("ids").alias("ids_sha256"), decoded.alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranking.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
