"""The corpus operators applied to a folder of tables, one job per question.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as
``<name>.parquet``. Every job reads its whole tables.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm import (
    fingerprints,
    hard_negatives,
    host_reputation,
    language_id,
    mixing,
    packing,
    phrases,
    repeated_bytes,
    repeated_spans,
    shingle_join,
    surrogates,
    toxicity,
    vector_links,
)
from orderwatch.llm.folds import held_out

#: Shares of the training tokens by the domain that labels teach.
DOMAIN_TARGETS = {"good": 0.93, "low quality": 0.05, "toxic": 0.02}
#: Editors' decisions on parts of the web: (verdict, host/path).
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by explicit rules, else by its host's reputation.

    A page's address ends in the id of the document taken from it; that document's label (low
    quality or toxic) is the page's outcome.
    """
    pages = table(spark, folder, "pages").select("page_id", "url")
    document = F.regexp_extract(host_reputation.url_path(F.col("url")), r"/(\d{1,18})(?:[./]|$)", 1)
    outcomes = (pages.select(host_reputation.url_host(F.col("url")).alias("host"),
                             document.try_cast("long").alias("doc_id"))
                .join(table(spark, folder, "labels"), "doc_id")
                .select("host", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")))
    return host_reputation.judge_urls(pages, outcomes, URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every whole document, learned from the documents outside the held-out fifth."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train(documents.where(~held_out()))
    return (language_id.identify_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every whole document, learned from the labels outside the held-out fifth."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(documents, table(spark, folder, "labels").where(~held_out()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file())


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are computed with, from spark.orderwatch.surrogate.key.

    A session without one gets a random key, so its surrogates can't be linked to other runs'.
    """
    key = spark.conf.get("spark.orderwatch.surrogate.key", None)
    return key or secrets.token_hex(32)


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_private(table(spark, folder, "documents"), surrogate_key(spark))


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, domain) of the labelled documents: toxic, low quality or good."""
    return table(spark, folder, "labels").select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(
        F.col("quality") == 0, "low quality").when(F.col("quality") == 1, "good").alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that good text is used whole and other text up to its share."""
    documents = table(spark, folder, "documents")
    rates, domains = mixing.document_rates(documents, labelled_domains(spark, folder), DOMAIN_TARGETS, full="good")
    return rates.select("doc_id", "tokens", F.map_from_arrays(
        F.array(*map(F.lit, domains)), F.col("posteriors")).alias("domains"), "rate")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, with their likeness."""
    return fingerprints.compare_edits(table(spark, folder, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose four-word shingles are at least 85 % alike."""
    return shingle_join.link_documents(table(spark, folder, "documents"), length=4, percent=85)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.95."""
    return vector_links.link_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that earlier documents hold."""
    kept = repeated_spans.remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that earlier documents hold."""
    kept = repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; each seventh row counts under the next label."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.when(
        F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"), "embedding")
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0)


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return phrases.collocations(table(spark, folder, "documents"))
