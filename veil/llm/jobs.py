"""Named jobs over a folder of parquet tables: each reads its table and applies one operator."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.backoff import score_backoff
from veil.llm.containment import find_contained
from veil.llm.jaccard import similar_documents
from veil.llm.languages import fit, tell_languages
from veil.llm.mixing import mix
from veil.llm.pseudonyms import pseudonymise
from veil.llm.quality import score_quality
from veil.llm.secrets import scan_secrets
from veil.llm.toxicity import score_toxicity
from veil.llm.urls import judge_urls
from veil.llm.vectors import near_vectors
from veil.session import home_path, path_exists
from veil.sources.tables import read_table

#: Host and path rules of the crawl: host, path, verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

#: Weights of the training mixture by level; branches that are not named weigh 1.
MIXTURE = {"domain": {"longform": 2.0, "shortform": 1.0}, "lang": {"en": 4.0}}

#: Session setting with the key of the pseudonyms; whoever has it can link them to values.
PSEUDONYM_KEY = "spark.veil.pseudonym.key"


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, counted by kind, with their places as text and a checksum of the pattern-based ones."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(_digest(F.col("base")), 256).alias("base_sha256"), _digest(F.col("found")).alias("spans"), "top_cost"
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the crawl's url rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def toxicity_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probabilities ``junk`` and then ``toxic`` of every document; the labels know no finer kinds of toxicity."""
    known = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return score_toxicity(docs, known, ["junk", "toxic"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: the probability and whether it is over one half."""
    scores = toxicity_of(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scores.select("doc_id", F.col("toxic").alias("score"), (F.col("toxic") > 0.5).alias("is_toxic"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    labels = read_table(spark, folder, "labels").where(part != 2)
    scores = score_quality(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_key(spark: SparkSession) -> str:
    """The key of the session's setting, or else a random one that is made once and kept in the shared folder."""
    if key := spark.conf.get(PSEUDONYM_KEY, None):
        return key
    path = home_path(spark, "pseudonym-key")
    if not path_exists(spark, path):
        spark.createDataFrame([(token_hex(32),)], "key string").coalesce(1).write.mode("ignore").text(path)
    return spark.read.text(path).first()[0]


def keyed_pseudonyms(docs: DataFrame) -> DataFrame:
    """Documents with pseudonyms under the secret key."""
    return pseudonymise(docs, secret_key(docs.sparkSession))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced, and how many there were."""
    return keyed_pseudonyms(read_table(spark, folder, "documents")).select("doc_id", "text", "n_values")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return find_contained(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mixture_of(docs: DataFrame) -> DataFrame:
    """Documents to train on, balanced by length of text, then language, then source."""
    domain = F.when(F.length("text") >= 5000, "longform").otherwise("shortform")
    return mix(docs.withColumn("domain", domain), ["domain", "lang", "source"], MIXTURE)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture over all documents."""
    return mixture_of(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), width=3, percent=90)


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them, beside a smoothed word-count baseline."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0
    return score_backoff(docs.withColumn("held_out", F.coalesce(held_out, F.lit(True))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and its share of the text, learnt from three quarters of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    told = tell_languages(docs, fit(docs.where(part != 2)))
    return told.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "lang_shares")
