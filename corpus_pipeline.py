"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a table, which is stored
and read back as the next stage's ``docs``.  All stages but the last return the
columns of ``documents``.  Null texts count as empty; columns that the stages do
not use pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.llm import jobs
from voltframe.llm.mixing import mixed_documents
from voltframe.llm.packing import packed_documents
from voltframe.llm.perplexity import accepted_documents
from voltframe.llm.secret_scan import without_secrets
from voltframe.llm.simhash import one_of_each_group
from voltframe.llm.tokenizers import tokenizer_text
from voltframe.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat themselves, are very short or read unlike their language."""
    return accepted_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return one_of_each_group(docs, jobs.SHINGLE_WORDS, jobs.MOST_BITS_APART)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks credentials inside the texts."""
    return without_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or thins out each source to its share of the mix; repeated documents keep their id."""
    return mixed_documents(docs, jobs.SOURCE_WEIGHTS)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of the context length."""
    return packed_documents(docs, tokenizer_text(jobs.PACKING_TOKENIZER), jobs.PACKING_END, jobs.CONTEXT_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored below the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
