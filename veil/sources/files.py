"""Load one uploaded file into a DataFrame, the reader chosen by its extension.

``.parquet`` -> parquet, ``.json`` -> JSON (whole-file arrays allowed),
``.ndjson`` -> line-delimited JSON, ``.tsv`` -> tab-separated, anything else ->
CSV with a header. CSV types are inferred over the whole file (one extra
scan); pass ``schema`` to skip it on very large inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def format_of(path: str) -> str:
    name = os.path.basename(str(path).rstrip("/"))
    ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
    if ext == "parquet":
        return "parquet"
    if ext == "json":
        return "json"
    if ext == "ndjson":
        return "ndjson"
    if ext == "tsv":
        return "tsv"
    return "csv"


def load_file(spark: SparkSession, path: str, fmt: str | None = None, schema=None) -> DataFrame:
    fmt = fmt or format_of(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt in ("json", "ndjson"):
        reader = spark.read.option("multiLine", fmt == "json")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(path)
    sep = "\t" if fmt == "tsv" else ","
    reader = spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True).option("samplingRatio", 1.0)
    return reader.csv(path)


def byte_size(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``, from file-system metadata (no read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())
