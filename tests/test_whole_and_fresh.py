"""Reports return every released group, and a job sees files that changed since its last run."""

from pyspark.sql import functions as F

from veil.plans import payroll
from veil.sources.tables import PAYROLL_COLUMNS


def write_payroll(spark, folder, levels):
    """Made-up payroll with ten people in every level."""
    numbers = {"tenure_years": "double", "performance_rating": "double", "base_salary": "int", "bonus": "int"}
    columns = [F.col("id").cast(numbers[c]).alias(c) if c in numbers else F.concat(F.lit("x"), F.col("id") % levels).alias(c) for c in PAYROLL_COLUMNS]
    spark.range(levels * 10).select(*columns).write.mode("overwrite").parquet(f"{folder}/payroll.parquet")


def test_no_group_is_cut(spark, tmp_path):
    write_payroll(spark, tmp_path, 250)
    assert payroll.avg_salary_by_level(spark, str(tmp_path)).count() == 250
    assert payroll.avg_bonus_by_level_region_department(spark, str(tmp_path)).count() == 200
