"""Cache provider responses across runs so that only new or failed domains are requested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.operators.joins import union_all
from covertide.plans.load.enrichment import Enricher, extract_employee_domains
from covertide.plans.upkeep.arrivals import split_by_arrival_year
from covertide.sources.providers import Provider
from covertide.sources.tables import Tables
from covertide.storage.batches import BatchStore, Table
from covertide.storage.scratch import materialize, resolve_output_folder

# One row per domain ever requested. A null `answer` means that all calls so far have failed.
RESPONSE_CACHE = Table(
    "provider_answers",
    "company_domain string, earlier_calls int, answer array<struct<key:string,value:string>>",
    key=["company_domain"],
    bucket_by=["company_domain"],
)


def refresh_response_cache(
    store: BatchStore, df: DataFrame, provider: Provider
) -> DataFrame:
    """Return an `answer` for each distinct `company_domain`, fetching only the cache misses.

    `outcome` is cached, fetched or fallback, and `calls` counts this run's provider calls.
    Successful responses never expire, while failed domains are retried on the next run.
    """
    batch = store.begin()
    domains = (
        df.select("company_domain").filter(F.isnotnull("company_domain")).distinct()
    )
    cache_entries = domains.join(
        batch.read(RESPONSE_CACHE, domains), "company_domain", "left"
    )
    cache_entries = materialize(cache_entries.fillna(0, ["earlier_calls"]))
    cache_misses = cache_entries.filter(F.isnull("answer")).drop("answer")
    fetched = materialize(
        provider.fetch(cache_misses).join(cache_misses, "company_domain")
    )
    total_calls = F.col("earlier_calls") + F.col("attempts")
    batch.upsert(
        RESPONSE_CACHE,
        fetched.withColumn("earlier_calls", total_calls).drop("attempts"),
    )
    batch.commit()

    outcome = (
        F.when(F.isnull("attempts"), "cached")
        .when(F.isnull("answer"), "fallback")
        .otherwise("fetched")
    )
    return union_all([cache_entries.filter(F.isnotnull("answer")), fetched]).select(
        "company_domain",
        outcome.alias("outcome"),
        F.coalesce("attempts", F.lit(0)).alias("calls"),
        "answer",
    )


def enrichment_cache_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich email domains per arrival year using a cache in `output`, and count provider calls."""
    tables = Tables(spark, data_dir)
    store = BatchStore(spark, resolve_output_folder(spark, output, "answer-cache"))
    loads_by_year = split_by_arrival_year(tables.employees) or {None: tables.employees}
    run_results = [
        refresh_response_cache(
            store, extract_employee_domains(load_df), tables.provider
        ).select(F.lit(year).cast("int").alias("run_year"), "*")
        for year, load_df in loads_by_year.items()
    ]
    return Enricher().with_facts(union_all(run_results))
