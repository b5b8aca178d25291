"""Patterns of personal data on very long input, made up for the test."""

import time

from pyspark.sql import functions as F

from orderwatch.llm.surrogates import MENTION


def test_long_runs_of_titles_and_long_secrets(spark):
    texts = [("Dr " * 100_000 + "Smith",), ("token = '" + "a1B2" * 200 + "'",), ("Prof Dr Ann Smith left",)]
    found = [r[0] for r in spark.createDataFrame(texts, "text string").select(
        F.regexp_extract_all("text", F.lit(MENTION), F.lit(0))).collect()]
    assert found[0] and found[1] == ["a1B2" * 200] and found[2] == ["Prof Dr Ann Smith"]


def test_plain_text_is_searched_about_as_fast_as_for_mail_addresses_alone(spark):
    text = spark.range(1).select(F.repeat(F.lit("Several quiet words stand here, and none of them names anybody. "), 40_000).alias("text"))

    def seconds(pattern):
        taken = []
        for _ in range(4):
            start = time.perf_counter()
            assert text.select(F.regexp_count("text", F.lit(pattern))).first()[0] == 0
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(MENTION) < 6 * seconds(r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}\.")
