"""Completeness and consistency checks for the email domain register and lookup."""

import logging
import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from covertide.functions.identifiers import without_top_level_domain
from covertide.functions.spelling import one_edit_keys
from covertide.operators.joins import lookup_join, union_all
from covertide.operators.ranking import latest_per_key
from covertide.plans.load.cleaning import normalize_identifiers
from covertide.plans.load.enrichment import extract_employee_domains
from covertide.plans.usable_rows import with_standard_ein
from covertide.sources.csv_files import write_csv
from covertide.sources.lookup import find_unreadable_lookup_files
from covertide.sources.tables import Tables
from covertide.storage.scratch import resolve_output_folder

log = logging.getLogger(__name__)

_MERGE_GROUPS = 256


def suggest_domains(employees: DataFrame, domains: DataFrame) -> DataFrame:
    """Match each unknown email domain to a registered domain that it is a subdomain or typo of.

    The longest parent domain takes precedence, then the alphabetically first domain at edit
    distance 1. Both use equi-joins on blocking keys that every match shares, so all matches are
    found without a cross join.
    """
    registered = domains.select(
        F.col("company_domain").alias("suggested_domain"), "company_ein"
    )
    max_length = registered.agg(F.max(F.length("suggested_domain"))).first()[0] or 0
    # Force a sort-merge join. The register grows with the number of companies and each domain
    # explodes into dozens of keys, but Spark would estimate both from the register's file size and
    # collect them on the driver for a broadcast.
    registered = registered.hint("merge")
    unknown_domain = F.col("unknown_domain")
    suggested_domain = F.col("suggested_domain")
    unknown = (
        extract_employee_domains(employees)
        .groupBy(F.col("company_domain").alias("unknown_domain"))
        .agg(F.count("*").alias("employee_rows"))
        .join(registered, unknown_domain == suggested_domain, "left")
        .filter(suggested_domain.isNull())
        .select("unknown_domain", "employee_rows")
    )

    # A match is at most one character longer than the longest registered domain, which bounds the
    # number of join keys.
    labels = F.split(F.right(unknown_domain, F.lit(max_length + 1)), r"\.")
    parent_domains = F.transform(
        F.slice(labels, 2, F.array_size(labels)),
        lambda _, position: F.array_join(
            F.slice(labels, position + 2, F.array_size(labels)), "."
        ),
    )
    parent_candidates = unknown.withColumn(
        "suggested_domain", F.explode(parent_domains)
    )
    subdomain_matches = lookup_join(
        parent_candidates, registered, ["suggested_domain"], "inner"
    ).withColumns(
        {"match_kind": F.lit("subdomain"), "rank": -F.length(suggested_domain)}
    )
    typo_keys = F.when(
        F.length(unknown_domain) <= max_length + 1, one_edit_keys(unknown_domain)
    )
    typo_matches = (
        unknown.withColumn("key", F.explode(typo_keys))
        .join(
            registered.withColumn("key", F.explode(one_edit_keys(suggested_domain))),
            "key",
        )
        .filter(F.levenshtein(unknown_domain, suggested_domain, 1) == 1)
        .withColumns({"match_kind": F.lit("typo"), "rank": F.lit(0)})
        .drop("key")
    )
    best_match = F.min(
        F.struct("rank", "suggested_domain", "match_kind", "company_ein")
    )
    return (
        subdomain_matches.unionByName(typo_matches)
        .groupBy("unknown_domain")
        .agg(
            *[
                best_match[name].alias(name)
                for name in ("suggested_domain", "match_kind", "company_ein")
            ],
            F.count_distinct("suggested_domain").alias("candidates"),
            F.max("employee_rows").alias("employee_rows"),
        )
    )


def find_frequent_unknown_domains(
    employees: DataFrame, domains: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find unregistered domains that account for at least `min_share` of all unregistered rows.

    Each task keeps one fixed-size frequent-items sketch, with a count error below a tenth of
    `min_share`. The threshold is slightly below `min_share` to avoid false negatives.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = F.lit(20 * k)
    employee_domains = extract_employee_domains(employees).filter(
        F.isnotnull("company_domain")
    )
    unknown = lookup_join(employee_domains, domains, ["company_domain"], "left_anti")
    sketch = F.call_function(
        "approx_top_k_accumulate", "company_domain", max_items_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k = F.call_function("approx_top_k_estimate", "sketch", F.lit(k))
    # Merge in two stages to avoid shuffling every task's sketch to a single task.
    return (
        unknown.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("unknown_rows"))
        .select(F.inline(top_k).alias("company_domain", "approx_rows"), "unknown_rows")
        .filter(F.col("approx_rows") >= F.col("unknown_rows") * (0.75 * min_share))
    )


def find_majority_eins(
    employees: DataFrame, lookup: DataFrame, min_votes: int = 3
) -> DataFrame:
    """Infer each domain's EIN by strict majority vote and compare it with the lookup.

    Each distinct pair of valid email and standard EIN counts as one vote, regardless of duplicates.
    """
    vote_counts = (
        normalize_identifiers(with_standard_ein(employees))
        .filter(F.isnotnull("email"))
        .groupBy("company_domain", F.col("company_ein").alias("proposed_ein"))
        .agg(F.count_distinct("email").alias("votes"))
    )
    top_eins = latest_per_key(
        vote_counts, ["company_domain"], ["votes"], F.sum("votes").alias("total")
    )
    status = (
        F.when(F.isnull("company_ein"), "new")
        .when(F.col("company_ein") == F.col("proposed_ein"), "agrees")
        .otherwise("disagrees")
    )
    return (
        top_eins.filter(
            (F.col("votes") >= min_votes) & (F.col("votes") * 2 > F.col("total"))
        )
        .join(lookup, "company_domain", "left")
        .select(
            "company_domain",
            "proposed_ein",
            "votes",
            (F.col("votes") / F.col("total")).alias("confidence"),
            status.alias("lookup_status"),
        )
    )


def compare_domain_lists(
    employees: DataFrame, domains: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return domains whose EIN differs between the register and lookup, with affected row counts."""
    entries = union_all(
        [
            domains.select(
                "company_domain", F.col("company_ein").alias("register_ein")
            ),
            lookup.select("company_domain", F.col("company_ein").alias("lookup_ein")),
            extract_employee_domains(employees).groupBy("company_domain").count(),
        ]
    )
    difference = (
        F.when(F.isnull("lookup_ein"), "register_only")
        .when(F.isnull("register_ein"), "lookup_only")
        .otherwise("different_ein")
    )
    return (
        entries.groupBy("company_domain")
        .agg(
            F.max("register_ein").alias("register_ein"),
            F.max("lookup_ein").alias("lookup_ein"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("employee_rows"),
        )
        .filter(~F.equal_null("register_ein", "lookup_ein"))
        .withColumn("difference", difference)
    )


def domain_lookup_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the JSON lookup files as one table and list unreadable files under `output`."""
    tables = Tables(spark, data_dir)
    report_path = f"{resolve_output_folder(spark, output, 'lookup')}/unreadable_files"
    observation = Observation()
    unreadable = find_unreadable_lookup_files(tables.lookup_files)
    write_csv(unreadable.observe(observation, F.count("*").alias("files")), report_path)
    if observation.get["files"]:
        log.warning(
            "Skipped %d unreadable lookup files, see %s",
            observation.get["files"],
            report_path,
        )
    return tables.lookup


def company_name_from_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a short company name from each registered domain."""
    domains = Tables(spark, data_dir).company_domains
    return domains.withColumn(
        "company_name", without_top_level_domain("company_domain")
    )


def domain_typo_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registered domain for each unknown subdomain or single-character typo."""
    tables = Tables(spark, data_dir)
    return suggest_domains(tables.employees, tables.company_domains)


def frequent_unknown_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unregistered email domains with the most employee rows, using bounded memory."""
    tables = Tables(spark, data_dir)
    return find_frequent_unknown_domains(tables.employees, tables.company_domains)


def domain_ein_by_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer lookup entries by majority vote over the EINs in employee records."""
    tables = Tables(spark, data_dir)
    return find_majority_eins(tables.employees, tables.lookup)


def domain_list_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domain mappings that differ between the roster's register and the load's lookup."""
    tables = Tables(spark, data_dir)
    return compare_domain_lists(tables.employees, tables.company_domains, tables.lookup)
