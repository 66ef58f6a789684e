"""Prepares a document corpus for training, stage by stage.

Toxic documents go; of near duplicates one stays; documents that hold
benchmark passages go; personal data is replaced; what is left is encoded.
Each stage's result is written before the next one reads it, so a lost
executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import byte_bpe, decontaminate, jaccard_join, personal_data, toxicity
from auditlens.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, does not reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels.where(~toxicity.is_held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind; ``n_chars`` follows the text."""
    redacted = personal_data.redact_documents(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, packed token ids and their number."""
    return byte_bpe.encode_texts(docs, byte_bpe.default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
