"""The distribution of claim amounts: quantiles, outliers and audit samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.measures import is_finite
from covertide.operators.joins import lookup_join
from covertide.operators.ranking import top_per_group
from covertide.plans.usable_rows import standardize_claims, with_standard_ein
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A spread below this is rounding error, so the claim type's amounts are treated as constant.
_MIN_SPREAD = 1e-6


def estimate_amount_quantiles(
    claims: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate amount quantiles per company and claim type, with a per-type rollup as `(all)`.

    Estimates come from mergeable sketches with a relative rank error of at most `rank_error`.
    """
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        standardize_claims(claims.filter(is_finite("amount")))
        .groupingSets(
            [["company_ein", "claim_type"], ["claim_type"]], "company_ein", "claim_type"
        )
        .agg(
            F.count("*").alias("claim_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
        .fillna("(all)", ["company_ein"])
    )


def find_large_claim_outliers(
    claims: DataFrame, min_score: float = 3.0, credibility: int = 10
) -> DataFrame:
    """Return claims whose standardized log-amount residual exceeds `min_score`.

    The expected log amount is the claim type's mean plus a company effect, which is shrunk towards
    0 as if the company had `credibility` additional average claims. Residuals are scaled by their
    RMS per claim type. All statistics derive from the count, mean and variance per company and
    type, so claims are scanned only twice.
    """
    group_keys = ["company_ein", "claim_type"]
    positive = claims.filter(is_finite("amount") & (F.col("amount") > 0))
    log_claims = standardize_claims(positive).withColumn("size", F.log("amount"))
    stats = materialize(
        log_claims.groupBy(*group_keys).agg(
            F.count("*").alias("n"),
            F.avg("size").alias("mean"),
            F.var_pop("size").alias("var"),
        )
    )

    def weighted_mean(value, prior_weight=0):
        return F.sum(F.col("n") * value) / (F.sum("n") + prior_weight)

    def with_group_stat(df: DataFrame, key: str, agg_expr) -> DataFrame:
        return lookup_join(
            df, materialize(df.groupBy(key).agg(agg_expr)), [key], "inner"
        )

    stats = with_group_stat(
        stats, "claim_type", weighted_mean(F.col("mean")).alias("type_level")
    )
    company_effect = weighted_mean(F.col("mean") - F.col("type_level"), credibility)
    stats = with_group_stat(stats, "company_ein", company_effect.alias("company_level"))
    stats = stats.withColumn("usual", F.col("type_level") + F.col("company_level"))
    residual_rms = F.sqrt(
        weighted_mean(F.col("var") + (F.col("mean") - F.col("usual")) ** 2)
    )
    stats = with_group_stat(stats, "claim_type", residual_rms.alias("spread"))

    baselines = stats.filter(F.col("spread") >= _MIN_SPREAD).select(
        *group_keys, "usual", "spread"
    )
    return (
        lookup_join(log_claims, baselines, group_keys, "inner")
        .select(
            "row_id",
            *group_keys,
            "amount",
            F.exp("usual").alias("usual_amount"),
            F.try_divide(F.col("size") - F.col("usual"), "spread").alias("score"),
        )
        .filter(F.col("score") > min_score)
    )


def draw_audit_sample(
    claims: DataFrame, per_company: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of each company's claims, with inverse-probability weights.

    Sampling uses a seeded hash of `row_id`, so it is independent of row order and partitioning.
    """
    eligible = with_standard_ein(claims.filter(is_finite("amount"))).select(
        "row_id", "company_ein", "claim_id", "amount"
    )
    sort_keys = [F.xxhash64(F.lit(seed), "row_id"), "row_id"]
    weight = F.greatest(F.count("*") / per_company, F.lit(1.0))
    weights = eligible.groupBy("company_ein").agg(weight.alias("weight"))
    sampled = top_per_group(eligible, ["company_ein"], sort_keys, per_company)
    return sampled.join(weights, "company_ein").select(*eligible.columns, "weight")


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail claim amounts by type, per company and across all companies."""
    return estimate_amount_quantiles(Tables(spark, data_dir).claims)


def claim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical claim amount per type and company, and return claims far above it."""
    return find_large_claim_outliers(Tables(spark, data_dir).claims)


def claim_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of five claims per company for audit."""
    return draw_audit_sample(Tables(spark, data_dir).claims)
