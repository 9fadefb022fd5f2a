"""Raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet to storage that all executors share before the next stage
reads it. So a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language_id
from ledgerlens.llm.decontaminate import mark_contamination
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.queries import default_tokenizer
from ledgerlens.llm.secrets import mask_secrets
from ledgerlens.llm.simhash import keep_one_per_group
from ledgerlens.llm.warc import fresh_folder
from ledgerlens.sources.tables import read_as_stored, table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear; those without letters, or torn between languages, go."""
    model = language_id.fit(docs)
    found = docs.withColumn("_found", language_id.language(model, "text", spark))
    clear = (F.col("_found.lang") != language_id.UNDETERMINED) & (F.col("_found.score") >= 0.5)
    return found.where(clear).drop("_found")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    marked = mark_contamination(docs, read_as_stored(spark, sf_dir, "benchmark"), into="_contamination")
    return marked.where(~F.col("_contamination.contaminated")).drop("_contamination")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; all documents stay."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("secret masking", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        out = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
