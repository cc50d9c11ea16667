"""Named parquet tables inside one folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from veil.session import is_folder

PAYROLL_COLUMNS = (
    "employee_id",
    "full_name",
    "email",
    "department",
    "level",
    "region",
    "gender",
    "tenure_years",
    "performance_rating",
    "base_salary",
    "bonus",
)

LEDGER_COLUMNS = (
    "entry_id",
    "session_id",
    "seq",
    "at",
    "received_at",
    "tool",
    "verdict",
    "detail",
    "cells_released",
    "bytes_released",
    "groups_suppressed",
    "args",
    "returned",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table read as a stream, whether it is a single file or a folder of files."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)
