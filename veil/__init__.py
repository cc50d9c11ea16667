"""veil: disclosure-guarded analytics on Spark.

Callers that must not read rows ask structured questions (grouped aggregates,
value counts, histograms, correlations, cohort comparisons). Each question is
compiled to one DataFrame plan in which every group smaller than k rows is
dropped before anything leaves the executors. An append-only ledger counts what
was released, and audit jobs look for leaks, thin cells and differencing.
"""

__all__ = []
