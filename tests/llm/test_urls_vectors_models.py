"""Url rules, vectors and classifiers against plain Python, on small rows made up for the tests."""

import random

import numpy as np

from veil.llm.components import components
from veil.llm.quality import score_quality
from veil.llm.toxicity import score_toxicity, telling_marks
from veil.llm.urls import judge_urls
from veil.llm.vectors import near_vectors

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("org", "/fr/", "allow"), ("org", "", "block")]


def test_longest_rule_wins(spark):
    urls = [f"{s}://{h}{p}" for s in ("http",) for h in ("a.Example.NET", "example.net", "myexample.net", "b.org", "c.com", "") for p in ("", "/", "/en/", "/en/xy?q#z", "/fr/1")]
    rows = [*enumerate([*urls, None, "no address"])]
    got = judge_urls(spark.createDataFrame(rows, "page_id int, url string"), spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(got) == len(rows)
    for r in got:
        fits = [(len(h), len(p), h + p, v) for h, p, v in RULES if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow")), r


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(20, 24))
    x = (base[rng.integers(0, 20, 300)] + rng.normal(size=(300, 24)) * 0.12).astype(np.float32)
    x[7] = x[8]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, x[0].tolist(), None), (904, [1.0, None], 0)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    y = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = (y @ y.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(300)] == near.sum(1).tolist() and near.any()
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)


def labelled(spark):
    rng, rows = random.Random(5), []
    for i in range(240):
        words = [f"word{rng.randrange(300)}" for _ in range(40)]
        rude, junk = i % 4 == 0, i % 5 == 0
        if rude:
            words[rng.randrange(40)] = "nastyword" + rng.choice(["", "s", "ish"])
        rows.append((i, " ".join(w.upper() + "!!" if junk else w for w in words), int(rude), int(not junk)))
    return spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, rude int, good int")


def test_held_out_documents_are_classified(spark):
    docs = labelled(spark)
    known = docs.where("doc_id % 3 <> 0")
    truth = {r.doc_id: r for r in docs.collect()}
    rude = score_toxicity(docs, known.selectExpr("doc_id", "1 - good as junk", "rude"), ["junk", "rude"]).collect()
    good = score_quality(docs, known, "good").collect()
    assert len(rude) == len(good) == 241
    held = [r for r in rude if r.doc_id is not None and r.doc_id % 3 == 0]
    assert sum((r.rude > 0.5) == bool(truth[r.doc_id].rude) for r in held) >= 0.9 * len(held)
    held = [r for r in good if r.doc_id is not None and r.doc_id % 3 == 0]
    assert sum((r.score >= 0.7) == bool(truth[r.doc_id].good) for r in held) >= 0.95 * len(held)


def test_marks_spread_over_tasks_are_counted(spark):
    rows = [(f"vile other{i}" if i < 4 else f"plain other{i}", int(i < 4)) for i in range(8)]
    one_each = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "text string, toxic int")
    found = telling_marks(one_each, ["toxic"], 50)
    assert {"vile", "plain"} <= set(found) and "other1" not in found


def test_without_labels_scores_are_constant(spark):
    docs = labelled(spark)
    assert score_quality(docs, docs.limit(0), "good").select("score").distinct().count() == 1
    assert score_toxicity(docs, docs.limit(0), ["rude"]).select("rude").distinct().count() == 1


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(60 + i, 60) for i in range(1, 9)] + [(70, 90), (90, 80), (5, 5), (None, 3)]
    random.Random(2).shuffle(chain)
    got = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 60 for i in range(60, 69)} | {i: 70 for i in (70, 80, 90)}
