"""Jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each takes a session and the folder of the tables, runs one operator over the
whole table and returns a row for every input row, with digests in place of
long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import (contamination, lines, ngrams, packing, pages, quality, resampling, shards, simhash,
                          targeting, tokens, warc)
from refinery.operators.join import bounded_broadcast
from refinery.plans.tables import read_table
from refinery.workspace import run_folder

RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def default_ranks() -> dict[bytes, int]:
    """The multilingual ranks of the folder that the variable ``TOKENIZER_DIR`` names."""
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    ranks = default_ranks()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = tokens.decode(tokens.encode(docs, ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        sha256(ids).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    raw = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = pages.extract_text(raw, pages.train_page_model(raw))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in newly written WARC archives tells it."""
    folder = run_folder(spark, "archives")
    warc.write_warc(read_table(spark, tables_dir, "pages"), folder, "page_id", "url", "html")
    records = warc.with_payload(warc.read_warc(spark, folder))
    kind = warc.header_field("header", "WARC-Type")
    stored = kind == "response"
    page = lambda name: F.regexp_extract(warc.header_field("header", name), "record:(.*)>", 1).try_cast("bigint")
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(
            warc.header_field("http", "Content-Length")).cast("bigint").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(
            F.substring_index(warc.header_field("header", "WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        kind.alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample of the documents by how much they read like the labelled good ones.

    The sample is as large a share of all documents as the good ones are of the labelled ones.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good = labelled_texts(docs, labels.where("quality = 1"), most=None)
    return resampling.resample(docs, good, 1.0 if share is None else share).drop("text")


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int | None = 10_000) -> DataFrame:
    """Texts and labels of all labelled documents, or of at most ``most``, chosen by a hash of the id."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    chosen = (bounded_broadcast(known) if most is None else
              F.broadcast(known.orderBy(F.xxhash64("doc_id"), "quality").limit(most)))
    return docs.join(chosen, "doc_id").select("text", F.col("quality").alias("good"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents with near equal bytes, equal texts side by side."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    placed = shards.shard_by_size(docs, 8, size, together=["text"], apart=["doc_id"])
    return placed.select("doc_id", size.alias("size"),
                         F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines found in at least ten documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", sha256(F.col("kept")).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document; groups link fingerprints two bits apart or less."""
    found = simhash.group_near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.apply_quality_rules(docs, quality_model(spark, tables_dir)).drop("text")


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    docs, labels = (read_table(spark, tables_dir, n) for n in ("documents", "labels"))
    return quality.train_quality_model(labelled_texts(docs, labels))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them, chosen by id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    model = ngrams.train_language_model(docs.where(~held_out))
    return ngrams.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.words.total).cast("bigint").alias("train_tokens"), "base_score", "score")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items whose passages each document holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's kind of text, and the 5 % that are drawn by it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    drawn = targeting.draw_like_target(docs, read_table(spark, tables_dir, "benchmark"), percent=5)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
