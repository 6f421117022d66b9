"""Approximate headcounts from HyperLogLog sketches, mergeable across years without a rescan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.plans.roster.reconciliation import get_roster_members
from covertide.sources.tables import Tables
from covertide.storage.scratch import resolve_output_folder

# 2^14 registers: at most 16 KB per sketch and a standard error of about 0.8%.
SKETCH_BITS = 14


def build_yearly_sketches(
    employees: DataFrame, domains: DataFrame, bits: int = SKETCH_BITS
) -> DataFrame:
    """Compute the exact `employee_rows` and an email `sketch` per company and arrival year."""
    # Hash the emails first: HLL sketches ignore empty strings, but the roster counts them.
    sketch = F.hll_sketch_agg(F.xxhash64("email"), bits)
    return (
        get_roster_members(employees, domains)
        .groupBy("company_ein", F.year("received_on").alias("year"))
        .agg(F.count("*").alias("employee_rows"), sketch.alias("sketch"))
    )


def estimate_headcounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct emails per year and, by merging yearly sketches, for the period `all`."""
    yearly = sketches.withColumn("period", F.format_string("%04d", "year")).drop("year")
    overall = sketches.groupBy("company_ein").agg(
        F.sum("employee_rows").alias("employee_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
        F.lit("all").alias("period"),
    )
    estimate = F.hll_sketch_estimate("sketch").alias("approx_emails")
    return yearly.unionByName(overall).select(
        "company_ein", "period", "employee_rows", estimate
    )


def approx_headcount(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct employees per company and year, writing the sketches to `output`."""
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output, 'headcount')}/sketches"
    sketches = build_yearly_sketches(tables.employees, tables.company_domains)
    sketches.write.parquet(path)
    return estimate_headcounts(spark.read.schema(sketches.schema).parquet(path))
