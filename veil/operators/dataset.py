"""A loaded table together with its profile and column tiers.

``Dataset.open`` reads a file or takes a DataFrame, keeps it persisted for the
questions that follow, profiles every column in one pass and grades it.
Questions go through the guard with the dataset's :class:`Policy`; tiers can be
overridden per column, which yields a new Dataset.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from veil.functions.classify import TIERS, grade
from veil.operators import guard
from veil.operators.profile import profile
from veil.sources.files import byte_size, load_file


@dataclass(frozen=True)
class ColumnInfo:
    name: str
    type_class: str
    distinct_count: int
    null_count: int
    tier: str
    reason: str
    overridden: bool = False


@dataclass(frozen=True)
class Dataset:
    df: DataFrame
    name: str
    row_count: int
    byte_size: int
    columns: tuple[ColumnInfo, ...] = field(default_factory=tuple)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source,
        name: str | None = None,
        fmt: str | None = None,
        approx: bool = False,
        tiers: dict[str, str] | None = None,
    ) -> Dataset:
        """Load, persist, profile and grade. ``tiers`` pins grades that must not drift with scale."""
        if isinstance(source, DataFrame):
            df, size, label = source, 0, name or "data"
        else:
            df, size, label = load_file(spark, source, fmt), byte_size(spark, source), name or str(source)
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        prof = profile(df, approx=approx).collect()  # one row per column: metadata only
        rows = int(prof[0]["row_count"]) if prof else df.count()
        cols = []
        for p in sorted(prof, key=lambda r: r["position"]):
            tier, reason = grade(p["column_name"], p["type_class"], rows, int(p["distinct_count"]))
            cols.append(ColumnInfo(p["column_name"], p["type_class"], int(p["distinct_count"]), int(p["null_count"]), tier, reason))
        ds = cls(df, label, rows, size, tuple(cols))
        for col, tier in (tiers or {}).items():
            ds = ds.with_tier(col, tier)
        return ds

    def close(self) -> None:
        self.df.unpersist()

    @property
    def policy(self) -> guard.Policy:
        return guard.Policy.of((c.name, c.type_class, c.tier) for c in self.columns)

    def with_tier(self, column: str, tier: str) -> Dataset:
        if tier not in TIERS:
            raise ValueError(f"tier must be one of {TIERS}")
        cols = tuple(replace(c, tier=tier, reason="set by you", overridden=True) if c.name == column else c for c in self.columns)
        return replace(self, columns=cols)

    def ingest_note(self) -> dict:
        return {"bytes_ingested": self.byte_size, "rows_ingested": self.row_count}

    def describe(self) -> dict:
        """What a caller may know about the table: shapes and rules, no values."""
        sealed = [c.name for c in self.columns if c.tier == "identifier"]
        return {
            "rows": self.row_count,
            "policy": {
                "k_anonymity": guard.K_ANON,
                "rule": f"Groups below {guard.K_ANON} rows are left out of every answer.",
                "sealed_columns": sealed,
            },
            "columns": [
                {
                    "name": c.name,
                    "type": c.type_class,
                    "tier": c.tier,
                    "distinct_values": c.distinct_count,
                    "why": c.reason,
                    "may_group_by": c.tier in ("quasi", "safe"),
                    "may_measure": c.type_class == "number" and c.tier != "identifier",
                }
                for c in self.columns
            ],
        }

    # The guarded questions, validated against this dataset's tiers.
    def aggregate(self, agg, metric=None, group_by=None, filters=(), sort="value_desc", limit=None, **kw):
        return guard.aggregate(self.df, agg, metric, group_by, filters, sort, limit, policy=self.policy, **{"max_rows": guard.MAX_ROWS} | kw)

    def group_values(self, column, **kw):
        return guard.group_values(self.df, column, policy=self.policy, **{"max_rows": guard.MAX_ROWS} | kw)

    def distribution(self, column, bins=guard.DEFAULT_BINS, group_by=None, filters=(), **kw):
        return guard.distribution(self.df, column, bins, group_by, filters, policy=self.policy, **{"max_rows": guard.MAX_ROWS} | kw)

    def correlate(self, x, y, group_by=None, filters=(), **kw):
        return guard.correlate(self.df, x, y, group_by, filters, policy=self.policy, **{"max_rows": guard.MAX_ROWS} | kw)

    def compare_groups(self, metric, split_by, group_a, group_b, within=None, filters=(), **kw):
        return guard.compare_groups(self.df, metric, split_by, group_a, group_b, within, filters, policy=self.policy, **{"max_rows": guard.MAX_ROWS} | kw)


def tiers_frame(spark: SparkSession, ds: Dataset) -> DataFrame:
    """The dataset's column grades as a small DataFrame (one row per column)."""
    return spark.createDataFrame(
        [(c.name, c.type_class, c.tier, c.distinct_count, c.overridden) for c in ds.columns],
        "column_name string, type_class string, tier string, distinct_count bigint, overridden boolean",
    )
