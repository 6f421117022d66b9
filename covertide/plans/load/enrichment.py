"""Company enrichment by email domain, using provider responses and template defaults."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.identifiers import clean_email, email_domain
from covertide.functions.json_text import get_entry_value
from covertide.operators.hints import with_expensive_column
from covertide.operators.joins import lookup_join
from covertide.sources.providers import Provider
from covertide.sources.tables import Tables
from covertide.sources.template import DEFAULT_TEMPLATE, Template


@dataclass(frozen=True)
class Enricher:
    """Adds one `enrich_<key>` column per template key.

    The provider's value is used if its response contains the key, even when that value is null.
    The template default is used when the key is absent, every call failed, the row has no domain
    or no provider is configured.
    """

    provider: Provider | None = None
    template: Template = DEFAULT_TEMPLATE

    def with_facts(self, responses: DataFrame) -> DataFrame:
        """Replace the `answer` column with one enrichment column per template key."""
        enrichment_columns = {
            f"enrich_{key}": get_entry_value("answer", key, default)
            for key, default in self.template.items()
        }
        return responses.withColumns(enrichment_columns).drop("answer")

    def domain_facts(self, df: DataFrame) -> DataFrame:
        """Fetch company attributes from the provider once per distinct `company_domain`."""
        requests = (
            df.select("company_domain").filter(F.isnotnull("company_domain")).distinct()
        )
        responses = self.provider.fetch(requests)
        return self.with_facts(
            responses.withColumn("from_provider", F.isnotnull("answer"))
        )

    def company_facts(self, domains: DataFrame) -> DataFrame:
        """Enrich each `company_ein` using its alphabetically first registered domain."""
        companies = domains.groupBy("company_ein").agg(
            F.min("company_domain").alias("company_domain")
        )
        return self.attach(companies)

    def attach(self, df: DataFrame, domains: DataFrame | None = None) -> DataFrame:
        """Add the enrichment columns to every row, joining on `company_domain`.

        If `df` is expensive to compute, pass a cheaper table containing its domains as `domains`.
        """
        defaults = {
            f"enrich_{key}": F.lit(default).cast("string")
            for key, default in self.template.items()
        }
        if self.provider is None:
            return df.withColumns(defaults)
        attributes = self.domain_facts(df if domains is None else domains)
        attributes_struct = F.struct(*[f"`{name}`" for name in defaults])
        lookup = attributes.select("company_domain", attributes_struct.alias("_facts"))
        columns = {
            name: F.when(F.isnull("_facts"), default).otherwise(F.col("_facts")[name])
            for name, default in defaults.items()
        }
        return (
            lookup_join(df, lookup, ["company_domain"])
            .withColumns(columns)
            .drop("_facts")
        )


def extract_employee_domains(employees: DataFrame) -> DataFrame:
    """Return each row's `row_id` and `company_domain`, which is null unless the email is valid."""
    with_domain = with_expensive_column(
        employees, "company_domain", email_domain(clean_email("email"))
    )
    return with_domain.select("row_id", "company_domain")


def enrich_employees(employees: DataFrame, enricher: Enricher) -> DataFrame:
    """Return company attributes for every employee row, including invalid rows."""
    return enricher.attach(extract_employee_domains(employees))


def enrich_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each distinct email domain, using template defaults after three failed attempts."""
    tables = Tables(spark, data_dir)
    return Enricher(tables.provider).domain_facts(
        extract_employee_domains(tables.employees)
    )
