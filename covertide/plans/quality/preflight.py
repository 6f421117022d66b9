"""Preflight check of each lookup file's contribution to a load and the impact of unreadable files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.operators.joins import lookup_join, union_all
from covertide.plans.load.cleaning import normalize_identifiers
from covertide.sources.lookup import build_domain_lookup, find_unreadable_lookup_files
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize

_COUNT_COLUMNS = ["domains_in_force", "inferred_rows", "rows_at_stake"]


def assess_lookup_file_impact(files: DataFrame, employees: DataFrame) -> DataFrame:
    """Report whether each file is `readable`, and count its active entries and the EINs they fill in.

    `rows_at_stake` counts rows that still have no EIN but whose domain appears in the unreadable
    file. The file's text is tokenized into candidate domains, so it is only scanned once.
    """
    domain_coverage = materialize(
        normalize_identifiers(employees)
        .filter(F.isnotnull("email") & F.isnull("company_ein"))
        .groupBy("company_domain")
        .agg(F.count("*").alias("rows"))
        .join(build_domain_lookup(files), "company_domain", "full")
    )
    active_entries = domain_coverage.filter(F.isnotnull("file_id")).select(
        "file_id",
        F.lit(1).alias("domains_in_force"),
        F.when(F.isnotnull("company_ein"), F.col("rows")).alias("inferred_rows"),
    )
    unreadable = find_unreadable_lookup_files(files, "json_text")
    tokens = F.transform(
        F.regexp_extract_all("json_text", F.lit("[A-Za-z0-9.-]+"), 0), F.lower
    )
    candidate_domains = unreadable.select(
        "file_id",
        F.lit(False).alias("readable"),
        F.explode_outer(F.array_distinct(tokens)).alias("company_domain"),
    )
    unmatched_domains = domain_coverage.filter(F.isnull("company_ein")).select(
        "company_domain", F.col("rows").alias("rows_at_stake")
    )
    all_files = files.select("file_id", F.lit(True).alias("readable"))
    return (
        union_all(
            [
                all_files,
                active_entries,
                lookup_join(candidate_domains, unmatched_domains, ["company_domain"]),
            ]
        )
        .groupBy("file_id")
        .agg(
            F.bool_and("readable").alias("readable"),
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        .fillna(0, _COUNT_COLUMNS)
    )


def lookup_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreadable lookup files and the employee rows a load may reject as a result."""
    tables = Tables(spark, data_dir)
    return assess_lookup_file_impact(tables.lookup_files, tables.employees)
