"""Languages of texts, learnt from invented words with the endings of two made-up languages."""

import random

from veil.llm.languages import fit, tell_languages


def words(rng, endings, n):
    return " ".join("".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(2)) + rng.choice(endings) for _ in range(n))


KINDS = {"northern": ["heit", "ung", "sch"], "southern": ["ción", "mente", "ajo"]}


def corpus(spark, seed, n):
    rng = random.Random(seed)
    rows = [(i, words(rng, KINDS[lang], rng.randint(5, 80)), lang) for i in range(n) for lang in KINDS]
    return spark.createDataFrame(rows, "id long, text string, lang string")


def test_held_out_texts_and_mixtures(spark):
    model = fit(corpus(spark, 1, 60))
    told = tell_languages(corpus(spark, 2, 60), model).collect()
    assert sum(r.lang == r.lang_pred for r in told) >= 0.98 * len(told)
    rng = random.Random(3)
    mixed = words(rng, KINDS["northern"], 300) + " " + words(rng, KINDS["southern"], 100)
    r = tell_languages(spark.createDataFrame([(mixed,)], "text string"), model).first()
    assert r.lang_pred == "northern" and 0.65 < r.score < 0.85 and len(r.lang_shares) == 2
    assert abs(sum(s.share for s in r.lang_shares) - 1) < 1e-9


def test_odd_texts(spark):
    model = fit(corpus(spark, 1, 20).unionByName(spark.createDataFrame([(1, None, "northern"), (2, "text", None), (3, "", "southern")], "id long, text string, lang string")))
    rows = [("",), (None,), ("12 . ,",), ("é",), ("\U0001f600",), ("bodaheit " * 50_000,), ("bodaheit",), ("bodaheit",)]
    odd = spark.createDataFrame(rows, "text string").selectExpr("*", "'x' as lang_pred", "5 as score", "1 as n")
    got = tell_languages(odd, model).collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False, True, False, False, False]
    assert all((r.score == 0) == (r.lang_pred == "und") and 0 <= r.score <= 1 and r.n == 1 for r in got)
    assert got[5].lang_pred == got[6].lang_pred == got[7].lang_pred == "northern"


def test_without_labels_every_text_is_unknown(spark):
    docs = corpus(spark, 1, 2)
    assert {(r.lang_pred, r.score) for r in tell_languages(docs, fit(docs.limit(0))).collect()} == {("und", 0.0)}
    assert tell_languages(docs.limit(0), fit(docs)).collect() == []
