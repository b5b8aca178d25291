"""From raw documents to training sequences, in five stages.

``STAGES`` lists (name, function); each function takes (spark, docs, folder) and returns the next
stage's documents, which ``run`` writes and reads again, so a lost executor never repeats more
than one stage. ``folder`` holds the corpus tables (see ``orderwatch.llm.jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm import jobs, language_id, mixing, packing, shingle_join, surrogates
from orderwatch.sources.staging import stage

#: Texts that look less than this like any language that the documents teach are rejected.
LEAST_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in the language where it is missing."""
    found = language_id.identify_languages(docs, language_id.train(docs), "_lang_found", "_lang_score")
    kept = found.where((F.col("_lang_found") != language_id.UNDETERMINED) & (F.col("_lang_score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "_lang_found")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = shingle_join.link_documents(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates."""
    replaced = surrogates.replace_private(docs, jobs.surrogate_key(spark), replaced="_replaced")
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out low-quality and toxic text that holds more than its share of the tokens."""
    rates, _ = mixing.document_rates(docs, jobs.labelled_domains(spark, folder), jobs.DOMAIN_TARGETS, most=1.0, full="good")
    return mixing.drawn(docs, rates).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every token of the documents in a training sequence."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("private data", replace_private_data),
    ("domain mixing", mix_domains),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed training sequences of the documents in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for number, (_, function) in enumerate(STAGES):
        docs = stage(function(spark, docs, folder), f"corpus_{number}", view=False)
    return docs
