"""Detect spikes in registered companies' trailing claim cost and identify their causes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertide.functions.measures import from_cents
from covertide.operators.ranking import top_per_group
from covertide.operators.series import assign_run_id
from covertide.plans.costs.rolling import (
    WINDOW_DAYS,
    Baseline,
    filter_reportable_claims,
    daily_totals,
    rename_costs_for_window,
    trailing_costs,
)
from covertide.plans.load.cleaning import deduplicate_claims
from covertide.sources.tables import Tables

# A spike is a relative increase strictly above this threshold, i.e. the cost more than triples.
SPIKE_THRESHOLD = 2.0


def find_spikes(
    daily_costs: DataFrame,
    company_names: DataFrame,
    window_days: int = WINDOW_DAYS,
    threshold: float = SPIKE_THRESHOLD,
    baseline: Baseline = "previous_claim_day",
) -> DataFrame:
    """Return `trailing_costs` rows with a change above `threshold`, limited to `company_names`."""
    spikes = trailing_costs(daily_costs, window_days, baseline).filter(
        F.col("pct_change") > threshold
    )
    return spikes.join(company_names, "company_ein").select(
        "company_ein",
        "company_name",
        "window_start",
        "window_end",
        "previous_cost",
        "current_cost",
        "pct_change",
    )


def find_spike_episodes(
    daily_costs: DataFrame,
    company_names: DataFrame,
    window_days: int = WINDOW_DAYS,
    threshold: float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Group consecutive claim days that spike against the prior period into episodes, with peaks.

    A large claim triggers repeated alerts until it leaves the window; an episode reports it once.
    """
    is_spike = F.coalesce(F.col("pct_change") > threshold, F.lit(False))
    company_window = Window.partitionBy("company_ein").orderBy("window_end")
    peak = F.min(F.struct(-F.col("current_cost"), "window_end"))
    episodes = (
        trailing_costs(daily_costs, window_days, "prior_period")
        .withColumn("run", assign_run_id(~is_spike, company_window))
        .filter(is_spike)
        .groupBy("company_ein", "run")
        .agg(
            F.min("window_end").alias("first_day"),
            F.max("window_end").alias("last_day"),
            F.count("*").alias("spike_days"),
            peak["window_end"].alias("peak_day"),
            F.max("current_cost").alias(f"peak_{window_days}d_cost"),
            F.max("pct_change").alias("peak_pct_change"),
        )
    )
    return episodes.drop("run").join(company_names, "company_ein", "left_semi")


def largest_claims(
    spikes: DataFrame, claims: DataFrame, top_n: int = 3, bin_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the `top_n` largest claims in each spike's window, breaking ties by lowest `row_id`.

    A window's top claims must also be top claims for their service date, so claims are prefiltered
    to the daily top N. A binned range join then matches each claim only to spikes whose window
    overlaps its date bin.
    """

    def to_date_bin(date_col: str):
        return F.floor(F.unix_date(date_col) / bin_days)

    largest_first = [F.desc("cents"), "row_id"]
    claim_amounts = filter_reportable_claims(claims).select(
        "company_ein", "row_id", "claim_id", "service_date", "cents"
    )
    candidates = top_per_group(
        claim_amounts, ["company_ein", "service_date"], largest_first, top_n
    )
    binned_spikes = spikes.withColumn(
        "block",
        F.explode(F.sequence(to_date_bin("window_start"), to_date_bin("window_end"))),
    )
    claims_in_window = (
        candidates.withColumn("block", to_date_bin("service_date"))
        .join(binned_spikes, ["company_ein", "block"])
        .filter(
            F.col("service_date").between(F.col("window_start"), F.col("window_end"))
        )
    )
    return top_per_group(
        claims_in_window, ["company_ein", "window_end"], largest_first, top_n
    ).select(
        "company_ein",
        "window_end",
        F.col("rank").alias("claim_rank"),
        "row_id",
        "claim_id",
        "service_date",
        from_cents("cents").alias("amount"),
        F.try_divide(from_cents("cents"), "current_cost").alias("share_of_window"),
    )


def spikes_before_and_after_cleaning(
    claims: DataFrame, company_names: DataFrame
) -> DataFrame:
    """Return every spike day found in the raw claims, the cleaned claims or both."""

    def get_spike_alerts(claims_df: DataFrame, output_col: str) -> DataFrame:
        spikes = find_spikes(daily_totals(claims_df), company_names)
        return spikes.select(
            "company_ein", "window_end", F.col("pct_change").alias(output_col)
        )

    found_in = (
        F.when(F.isnull("clean_pct_change"), "raw_only")
        .when(F.isnull("raw_pct_change"), "clean_only")
        .otherwise("both")
    )
    join_keys = ["company_ein", "window_end"]
    return (
        get_spike_alerts(claims, "raw_pct_change")
        .join(
            get_spike_alerts(deduplicate_claims(claims), "clean_pct_change"),
            join_keys,
            "full",
        )
        .select(
            *join_keys, found_in.alias("found_in"), "raw_pct_change", "clean_pct_change"
        )
    )


def cost_spikes_prior_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when 90-day claim cost more than tripled compared with the prior 90 days."""
    tables = Tables(spark, data_dir)
    daily_costs = daily_totals(tables.claims)
    return rename_costs_for_window(
        find_spikes(daily_costs, tables.company_names, baseline="prior_period")
    )


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive daily spike alerts into episodes."""
    tables = Tables(spark, data_dir)
    return find_spike_episodes(daily_totals(tables.claims), tables.company_names)


def spike_top_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest claims in each cost spike's window."""
    tables = Tables(spark, data_dir)
    spikes = find_spikes(daily_totals(tables.claims), tables.company_names)
    return largest_claims(spikes, tables.claims)


def cleaning_effect_on_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which spike alerts are caused by dirty data and which are masked by it."""
    tables = Tables(spark, data_dir)
    return spikes_before_and_after_cleaning(tables.claims, tables.company_names)
