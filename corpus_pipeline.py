"""From raw documents to token ids: filter, remove repetition and benchmark text, encode.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of the tables ``documents``, ``labels`` and
``benchmark``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import contamination, jobs, lines, quality, simhash, tokens
from refinery.plans.tables import read_table
from refinery.workspace import run_folder, shared_root


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    held = docs.select("text", F.struct("*").alias("row"))
    judged = quality.apply_quality_rules(held, jobs.quality_model(spark, sf_dir))
    return judged.where("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that ten or more documents share in the first of them only."""
    held = docs.select("doc_id", "text", F.struct("*").alias("row"))
    cleaned = lines.drop_shared_lines(held, keep_first="doc_id")
    return (cleaned.select(F.col("row").withField("text", F.col("kept"))
                           .withField("n_chars", F.char_length("kept").cast(docs.schema["n_chars"].dataType)).alias("row"))
            .select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    held = docs.select("text", F.struct("*").alias("row"))
    found = contamination.find_contamination(held, read_table(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select("row.*")


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids; the text is what they decode to.

    The ids are stored before they are decoded. In one pass, each task would
    need a Python worker for either step, and the memory of both.
    """
    ranks = jobs.default_ranks()
    shared_root(spark)
    coded = tokens.decode(tokens.encode(docs, ranks).checkpoint(), ranks)
    return coded.withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
