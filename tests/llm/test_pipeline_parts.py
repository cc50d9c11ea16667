"""Pseudonyms, mixtures and the whole corpus pipeline; personal values are invented for the test."""

import re

from pyspark.sql import functions as F

import corpus_pipeline
from veil.llm import jobs
from veil.llm.mixing import mix
from veil.llm.pseudonyms import pseudonymise


def pseudonyms(spark, *values):
    rows = spark.createDataFrame([(i, f"call {v} now") for i, v in enumerate(values)], "doc_id long, text string")
    return [r.text[5:-4] for r in pseudonymise(rows, "key").orderBy("doc_id").collect()]


def test_a_phone_number_has_one_pseudonym_in_every_layout(spark):
    got = pseudonyms(spark, "+14155550123", "+1 415 555 0123", "+1 (415) 555-0123", "(415) 555-0123", "+49 30 5555 0123", "+493055550123")
    digits = [re.sub(r"\D", "", v) for v in got]
    assert digits[0] == digits[1] == digits[2] == "1" + digits[3] and digits[0] != "14155550123"
    assert digits[4] == digits[5] and digits[4].startswith("49") and got[2][:4] == "+1 ("


def test_dates_with_the_month_first_and_long_card_groups(spark):
    old = ["12/31/1990", "31/12/1990", "3782 822463 10005", "99/99/1990"]
    new = pseudonyms(spark, *old)
    assert new[0] != old[0] and new[1] != old[1] and new[2] != old[2] and new[3] == old[3]
    assert re.fullmatch(r"\d{4} \d{6} \d{5}", new[2]) and re.fullmatch(r"\d\d/\d\d/\d{4}", new[0])


def test_different_values_keep_different_pseudonyms(spark):
    cases = [[f"+1 415 555 {i:04d}" for i in range(2000)], [f"19{i // 28 % 90 + 10}-02-{i % 28 + 1:02d}" for i in range(2000)], [f"10.0.{i // 256}.{i % 256}" for i in range(2000)]]
    for values in cases:
        assert len(set(pseudonyms(spark, *values))) == len(set(values))


def test_the_key_is_secret_and_stays_the_same(spark):
    key = jobs.secret_key(spark)
    assert len(key) == 64 and jobs.secret_key(spark) == key


def test_a_weight_of_zero_leaves_a_source_out(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a few words here").alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("block"))
    got = mix(docs, ["block"], {"block": {"s0": 0.0, "s1": 3.0}}, total=400, most_epochs=1).groupBy("block").agg(F.sum("n_tokens").alias("n")).collect()
    assert {r.block: r.n for r in got} == {"s1": 300, "s2": 100}
    assert mix(docs.limit(0), ["block"], {}).collect() == []


def test_the_pipeline_returns_clean_texts(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = corpus_pipeline.run(spark, odd)
    assert set(docs.columns) | {"n_tokens", "epochs"} == set(rows.columns)
    found = rows.collect()
    assert 0 < len(found) < docs.count() and all(r.text and r.epochs > 0 for r in found)
    texts = docs.where("text is not null").groupBy("text").count().where("count > 1")
    repeated = rows.join(texts, "text").groupBy("text").agg(F.count_distinct("doc_id").alias("n")).where("n > 1")
    assert repeated.isEmpty()
