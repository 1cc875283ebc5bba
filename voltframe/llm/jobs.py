"""Jobs over stored text tables: each takes ``(spark, data_dir)`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.chat import formatted_conversations
from voltframe.llm.fingerprints import fingerprint_robustness
from voltframe.llm.html_text import extracted_pages
from voltframe.llm.license_scan import license_statements
from voltframe.llm.mixing import words_taken
from voltframe.llm.neighbours import nearest_rows
from voltframe.llm.packing import packed_documents
from voltframe.llm.perplexity import quality_verdicts
from voltframe.llm.secret_scan import secret_spans
from voltframe.llm.simhash import near_duplicates
from voltframe.llm.token_counts import token_counts
from voltframe.llm.tokenizers import tokenizer_text
from voltframe.llm.whitening import whitened_embeddings

SOURCE_WEIGHTS = [1, 2, 3]
CONTEXT_TOKENS = 2048
SHINGLE_WORDS = 4
MOST_BITS_APART = 4
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END = 0
COUNTING_TOKENIZER = "word_bpe_49k.json"
STEPS_PER_UNIT = 256
WHITENED_COMPONENTS = 4
QUERY_EVERY = 100
NEIGHBOURS = 10


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell an edited copy of a document from another document."""
    return fingerprint_robustness(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix of the sources by weight takes."""
    return words_taken(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text figures, perplexity and the keep-or-drop verdict of each document."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds the context length."""
    return token_counts(_table(spark, data_dir, "documents"), tokenizer_text(COUNTING_TOKENIZER), CONTEXT_TOKENS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in each document."""
    return secret_spans(_table(spark, data_dir, "documents"))


def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations with repaired roles as chat text, one row per turn."""
    return formatted_conversations(_table(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording in each document."""
    return license_statements(_table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extracted_pages(_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences of the context length."""
    return packed_documents(_table(spark, data_dir, "documents"), tokenizer_text(PACKING_TOKENIZER), PACKING_END,
                            CONTEXT_TOKENS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are a few bits apart."""
    return near_duplicates(_table(spark, data_dir, "documents"), "doc_id", SHINGLE_WORDS, MOST_BITS_APART)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the leading components of all distinct ones, scaled to unit variance."""
    rows = whitened_embeddings(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", WHITENED_COMPONENTS,
                               STEPS_PER_UNIT)
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every hundredth one."""
    rows = _table(spark, data_dir, "embeddings")
    return nearest_rows(rows, rows.filter(F.col("vec_id") % QUERY_EVERY == 0), "vec_id", "embedding", NEIGHBOURS)
