"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written and read again before the next stage. All but the last return the
columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rigwatch.llm.languages import train_filters, with_known_language
from rigwatch.llm.mixing import emit_copies
from rigwatch.llm.near_duplicates import near_duplicates
from rigwatch.llm.packing import pack_documents
from rigwatch.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, TOKENIZER
from rigwatch.llm.secrets import mask_secrets
from rigwatch.session import materialize


#: Rows that Python workers receive at once. Documents are long, so far fewer than Spark's 10,000 keep a worker's memory small.
ROWS_AT_ONCE = 1000


def _bound_batches(spark: SparkSession) -> None:
    """Set the session's batch size for Python workers, which holds until a stage's result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the languages that the labels teach."""
    _bound_batches(spark)
    return with_known_language(docs, train_filters(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows without an id stay, and so do different texts under one id.
    """
    _bound_batches(spark)
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "leftsemi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts, and count their characters again; no document is dropped."""
    _bound_batches(spark)
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the weights of the sources ask for."""
    _bound_batches(spark)
    return emit_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, with their places in training sequences."""
    _bound_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("secret masking", hide_secrets),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
