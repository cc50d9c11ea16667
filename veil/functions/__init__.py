"""Column-level building blocks: grading, aggregate functions, filters, text."""
