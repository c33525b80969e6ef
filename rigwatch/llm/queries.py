"""The corpus operators applied to whole tables, each as (spark, folder) -> DataFrame.

A folder holds Parquet tables: documents (doc_id, text, lang, source), pages
(page_id, url) and embeddings (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rigwatch.llm.exact_top import top_products
from rigwatch.llm.languages import identify_languages, train_filters
from rigwatch.llm.licenses import find_licenses
from rigwatch.llm.mixing import mix_sources
from rigwatch.llm.near_duplicates import near_duplicates
from rigwatch.llm.nearest import nearest_by_product
from rigwatch.llm.packing import pack_pieces, tokenize_pieces
from rigwatch.llm.repeats import remove_repeats
from rigwatch.llm.secrets import find_secrets
from rigwatch.llm.set_join import join_similar
from rigwatch.llm.url_rules import judge_urls, rule_table
from rigwatch.session import materialize

#: Verdict, host and start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its coverage and place."""
    return find_licenses(_table(spark, folder, "documents"))


def held_out(id: Column) -> Column:
    """A fifth of all documents, which training never sees. Documents without an id are not among them."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    filters = train_filters(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), filters).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found for every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def top_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest integer products for every hundredth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = tokenize_pieces(_table(spark, folder, "documents"), tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    pieces = materialize(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))
    return pack_pieces(pieces, SEQUENCE_TOKENS).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    judged = judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in each document."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    digest = F.sha2(listed(known).cast("binary"), 256)
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest.alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated string of 200 bytes takes from each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    spans = F.zip_with("removed_ends", "removed_starts", lambda end, start: end - start)
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda a, x: a + x)
    return remove_repeats(docs, 200).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed_starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, by shingles of four words."""
    return near_duplicates(_table(spark, folder, "documents"), words=4)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that each document is connected with by common shingles of five words."""
    return join_similar(_table(spark, folder, "documents"))
