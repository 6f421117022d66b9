"""Readers for the Parquet tables in a data folder, stored at `<folder>/<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from covertide import schemas
from covertide.sources.companies import Companies
from covertide.sources.lookup import build_domain_lookup
from covertide.sources.providers import RecordedProvider


@dataclass(frozen=True)
class Tables:
    """Lazy table scans with explicit schemas. Each table is accessed only on request."""

    spark: SparkSession
    folder: str

    def scan(self, name: str, schema: str) -> DataFrame:
        """Read the named table with the given schema."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def raw(self, source: str) -> DataFrame:
        """Read the raw table for `employees`, `plans` or `claims`."""
        return self.scan(
            f"{source}_raw", schemas.to_ddl(schemas.get_raw_columns(source))
        )

    @property
    def sources(self) -> dict[str, DataFrame]:
        return {source: self.raw(source) for source in schemas.SOURCES}

    @property
    def employees(self) -> DataFrame:
        return self.raw("employees")

    @property
    def plans(self) -> DataFrame:
        return self.raw("plans")

    @property
    def claims(self) -> DataFrame:
        return self.raw("claims")

    @property
    def company_names(self) -> DataFrame:
        return self.scan("company_names", schemas.COMPANY_NAMES)

    @property
    def company_domains(self) -> DataFrame:
        return self.scan("company_domains", schemas.COMPANY_DOMAINS)

    @property
    def companies(self) -> Companies:
        expected_roster_df = self.scan("expected_roster", schemas.EXPECTED_ROSTER)
        return Companies(self.company_names, self.company_domains, expected_roster_df)

    @property
    def lookup_files(self) -> DataFrame:
        return self.scan("lookup_files", schemas.LOOKUP_FILES)

    @property
    def lookup(self) -> DataFrame:
        return build_domain_lookup(self.lookup_files)

    @property
    def provider(self) -> RecordedProvider:
        return RecordedProvider(
            self.scan("provider_responses", schemas.PROVIDER_RESPONSES)
        )

    @property
    def feed_files(self) -> DataFrame:
        return self.scan("feed_files", schemas.FEED_FILES)
