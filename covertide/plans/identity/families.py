"""Company families, inferred from employees with one company's EIN and another's email domain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.operators.components import connected_components
from covertide.operators.joins import lookup_join
from covertide.plans.quality.employers import find_ein_conflicts
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize


def find_company_families(
    employees: DataFrame,
    company_domains: DataFrame,
    company_names: DataFrame,
    min_emails: int = 2,
) -> DataFrame:
    """Return each registered company's family, family size and number of direct links.

    A family is a connected component, identified by its smallest EIN. Two registered companies are
    linked if at least `min_emails` employees on one domain of the first report the second's EIN.
    A single mismatch may just be a typo.
    """
    edges = find_ein_conflicts(employees, company_domains).filter(
        F.col("conflict_emails") >= min_emails
    )
    endpoints = ["stated_ein", "domain_ein"]
    for endpoint in endpoints:
        edges = lookup_join(
            edges,
            company_names.select(F.col("company_ein").alias(endpoint)),
            [endpoint],
            "inner",
        )
    edges = materialize(
        edges.select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )

    components = connected_components(edges).toDF(
        "company_ein", "family_ein", "family_size"
    )
    degrees = (
        edges.select(F.explode(F.array(*endpoints)).alias("company_ein"))
        .groupBy("company_ein")
        .agg(F.count("*").alias("direct_links"))
    )
    return (
        company_names.select("company_ein")
        .join(components, "company_ein", "left")
        .join(degrees, "company_ein", "left")
        .withColumn("family_ein", F.coalesce("family_ein", "company_ein"))
        .fillna({"family_size": 1, "direct_links": 0})
    )


def company_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group EINs into families of related companies."""
    tables = Tables(spark, data_dir)
    return find_company_families(
        tables.employees, tables.company_domains, tables.company_names
    )
