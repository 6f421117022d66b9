"""Curated company reference data used to label and validate reports."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, fields, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide import schemas
from covertide.functions.identifiers import without_top_level_domain
from covertide.storage.files import read_text

CompanyList = DataFrame | Iterable[tuple]


@dataclass(frozen=True)
class Companies:
    """Company reference tables. `names` and `expected` are unique by EIN, `domains` by domain."""

    names: DataFrame
    domains: DataFrame
    expected: DataFrame

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        names: CompanyList,
        domains: CompanyList = (),
        expected: CompanyList = (),
    ) -> Self:
        """Build from DataFrames or tuples of (EIN, name), (domain, EIN) and (EIN, headcount)."""

        def to_dataframe(data: CompanyList, schema: str) -> DataFrame:
            if isinstance(data, DataFrame):
                return data
            return spark.createDataFrame(list(data), schema)

        return cls(
            to_dataframe(names, schemas.COMPANY_NAMES),
            to_dataframe(domains, schemas.COMPANY_DOMAINS),
            to_dataframe(expected, schemas.EXPECTED_ROSTER),
        )

    @classmethod
    def from_json(cls, spark: SparkSession, path: str) -> Self:
        """Read small reference tables from a JSON file's `domains`, `expected` and `names` objects.

        If `names` is absent, each name is the company's alphabetically first domain minus the TLD.
        """
        data = json.loads(read_text(spark, path))
        companies = cls.of(
            spark, *[data.get(field.name, {}).items() for field in fields(cls)]
        )
        if "names" in data:
            return companies
        name = without_top_level_domain(F.min("company_domain")).alias("company_name")
        return replace(
            companies, names=companies.domains.groupBy("company_ein").agg(name)
        )
