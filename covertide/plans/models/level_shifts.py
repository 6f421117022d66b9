"""Detect sustained level shifts (change points) in each company's claim cost.

Monthly totals are too noisy to test directly, because one large claim can double them. Cost is
claim count times claim size, and both are far more stable, so each is tested separately: the count
against that month's market volume, and the mean log amount against the market mean for the same
claim types. The market baseline controls for seasonality, inflation and reporting lag.

Change points are found by binary segmentation: split each series where the two sides differ most,
then repeat within each segment.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from covertide.functions.measures import from_cents, relative_change
from covertide.functions.text import normalize_label
from covertide.functions.times import months_since_epoch, month_start
from covertide.operators.joins import lookup_join
from covertide.operators.series import before, cumulative_window
from covertide.plans.usable_rows import (
    filter_costed_claims,
    has_placeholder_date,
    with_standard_ein,
)
from covertide.sources.tables import Tables
from covertide.storage.scratch import Workspace

SERIES_KEYS = ["company_ein", "measure"]
# A company's weight in the market mean is capped at this many claims per month.
_FULL_WEIGHT = 10.0


def find_level_shifts(
    claims: DataFrame,
    min_months: int = 6,
    min_score: float = 4.5,
    min_factor: float = 1.5,
) -> DataFrame:
    """Return one row per level shift, with its month and the levels before and after it.

    `kind` is claim_count (levels are claims per month), claim_size (the typical amount), or stopped
    if the level drops to zero. Both levels must last at least `min_months`, differ by more than a
    factor of `min_factor`, and reach a Welch t-statistic of `min_score`. A brief spike raises its
    segment's standard error as much as its mean, so it cannot score high.

    Late-arriving claims are included regardless of delay. Claims with the placeholder date or a
    service date after their received date are excluded, as they cannot be assigned to a month.
    """
    with Workspace(claims.sparkSession) as workspace:
        monthly = workspace.table(_aggregate_monthly_claims(claims))
        series = _build_claim_count_series(monthly).unionByName(
            _build_claim_size_series(monthly)
        )
        series, num_splits, prev_num_splits = (
            series.withColumn("score", F.lit(None).cast("double")),
            0,
            None,
        )
        while num_splits != prev_num_splits:
            series = workspace.table(
                _split_segments_once(series, min_months, min_score, min_factor)
            )
            num_splits, prev_num_splits = (
                series.filter(F.isnotnull("score")).count(),
                num_splits,
            )
        return workspace.result(_summarize_shifts(series))


def cost_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained level shifts in each company's claim cost."""
    return find_level_shifts(Tables(spark, data_dir).claims)


def _aggregate_monthly_claims(claims: DataFrame) -> DataFrame:
    dated_claims = claims.filter(
        ~has_placeholder_date() & (F.col("service_date") <= F.col("received_on"))
    )
    log_amount = F.when(F.col("cents") > 0, F.log(from_cents("cents")))
    month = months_since_epoch("service_date").alias("month")
    claim_type = normalize_label("claim_type")
    return (
        filter_costed_claims(with_standard_ein(dated_claims))
        .groupBy("company_ein", month, claim_type.alias("claim_type"))
        .agg(
            F.count("*").alias("claims"),
            F.count(log_amount).alias("sized"),
            F.avg(log_amount).alias("size"),
            (F.var_pop(log_amount) * F.count(log_amount)).alias("scatter"),
            F.min(months_since_epoch("received_on")).alias("first_arrival"),
        )
    )


def _build_claim_count_series(monthly: DataFrame) -> DataFrame:
    """Return claim counts normalized by market volume, for every month since a company's first.

    Months before the earliest received date are excluded, as they contain only late-arriving claims.
    """
    bounds = monthly.agg(F.min("first_arrival"), F.max("month")).first()
    first_month, last_month = (F.lit(bound).cast("int") for bound in bounds)
    company_window = Window.partitionBy("company_ein")
    fill_until = F.coalesce(
        F.lead("month").over(company_window.orderBy("month")) - 1, last_month
    )
    gap_filled = (
        monthly.filter(F.col("month") >= first_month)
        .groupBy("company_ein", "month")
        .agg(F.sum("claims").alias("claims"))
        .withColumn("until", fill_until)
        .withColumn("filled", F.explode(F.sequence("month", "until")))
        .select(
            "company_ein",
            F.col("filled").alias("month"),
            F.when(F.col("filled") == F.col("month"), F.col("claims"))
            .otherwise(0)
            .alias("claims"),
        )
        .withColumn("usual", F.avg("claims").over(company_window))
    )
    weight = F.least("usual", F.lit(_FULL_WEIGHT))
    ratio = F.col("claims") / F.col("usual")
    market_volume = F.col("market")
    return _with_market_mean(gap_filled, ["month"], ratio, weight, F.lit(1.0)).select(
        "company_ein",
        F.lit("claim_count").alias("measure"),
        "month",
        (F.col("claims") / market_volume).alias("value"),
        market_volume.alias("weight"),
        F.lit(None).cast("double").alias("variance"),
    )


def _build_claim_size_series(monthly: DataFrame) -> DataFrame:
    """Return the monthly mean log amount, adjusted to market prices for the company's average mix."""
    claim_count = F.col("sized")
    mean_log_amount = F.col("size")
    monthly = monthly.filter(claim_count > 0)
    type_means = monthly.groupBy("claim_type").agg(
        (F.sum(claim_count * mean_log_amount) / F.sum(claim_count)).alias("typical")
    )
    with_market = _with_market_mean(
        lookup_join(monthly, type_means, ["claim_type"], nulls_equal=True),
        ["month", "claim_type"],
        mean_log_amount,
        F.least(claim_count, F.lit(_FULL_WEIGHT)),
        F.col("typical"),
    )
    company_months = with_market.groupBy("company_ein", "month").agg(
        F.sum(claim_count).alias("sized"),
        F.sum(claim_count * (mean_log_amount - F.col("market"))).alias("excess"),
        F.sum(claim_count * F.col("market")).alias("expected"),
        F.sum("scatter").alias("scatter"),
        F.sum(claim_count - 1).alias("freedom"),
    )
    company_window = Window.partitionBy("company_ein")
    baseline = F.sum("expected").over(company_window) / F.sum(claim_count).over(
        company_window
    )
    pooled_variance = F.try_divide(
        F.sum("scatter").over(company_window), F.sum("freedom").over(company_window)
    )
    return company_months.select(
        "company_ein",
        F.lit("claim_size").alias("measure"),
        "month",
        (baseline + F.col("excess") / claim_count).alias("value"),
        # Cap the weight so that a month with a spike in claims can't dominate the months around it.
        F.least(claim_count, 2 * F.median(claim_count).over(company_window)).alias(
            "weight"
        ),
        pooled_variance.alias("variance"),
    )


def _with_market_mean(
    df: DataFrame, keys: list[str], value: Column, weight: Column, prior: Column
) -> DataFrame:
    """Add `market`: the weighted mean over all other companies, smoothed by `prior` at full weight."""
    market_totals = df.groupBy(*keys).agg(
        F.sum(weight * value).alias("total"), F.sum(weight).alias("votes")
    )
    leave_one_out_sum = F.col("total") - weight * value + _FULL_WEIGHT * prior
    joined = lookup_join(df, market_totals, keys, nulls_equal=True)
    return joined.withColumn(
        "market", leave_one_out_sum / (F.col("votes") - weight + _FULL_WEIGHT)
    )


def _assign_segments(series: DataFrame) -> DataFrame:
    """Add a `segment` number that increments at each month with a non-null `score`."""
    running_window = cumulative_window(
        Window.partitionBy(*SERIES_KEYS).orderBy("month")
    )
    return series.withColumn("segment", F.count("score").over(running_window))


def _mean_to_level(mean: Column) -> Column:
    return F.when(F.col("measure") == "claim_size", F.exp(mean)).otherwise(mean)


def _split_segments_once(
    series: DataFrame, min_months: int, min_score: float, min_factor: float
) -> DataFrame:
    """Set `score` on the best split month of each segment, if it meets the thresholds."""
    segment_window = Window.partitionBy(*SERIES_KEYS, "segment")
    weight = F.col("weight")
    value = F.col("value")

    def compute_stats(frame: WindowSpec) -> Column:
        total_weight, weighted_sum, sum_squares = (
            F.sum(weight * value**power).over(frame) for power in range(3)
        )
        months = F.count("*").over(frame)
        mean = F.try_divide(weighted_sum, total_weight)
        variance = F.try_divide(sum_squares - weighted_sum * mean, months - 1)
        fields = {
            "months": months,
            "weight": total_weight,
            "mean": mean,
            "spread": variance,
        }
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    split_stats = {
        "old": compute_stats(before(segment_window.orderBy("month"))),
        "new": compute_stats(
            cumulative_window(segment_window.orderBy(F.desc("month")))
        ),
        # Observed variance can be low by chance, so floor it at the expected sampling variance.
        "chance": F.when(
            F.col("measure") == "claim_count", compute_stats(segment_window)["mean"]
        ).otherwise(F.col("variance")),
    }
    old, new = F.col("old"), F.col("new")
    diff_variance = sum(
        F.greatest(side["spread"], "chance", F.lit(1e-6)) / side["weight"]
        for side in (old, new)
    )
    levels = _mean_to_level(old["mean"]), _mean_to_level(new["mean"])
    has_min_months = F.least(old["months"], new["months"]) >= min_months
    welch_t = F.when(
        has_min_months, F.abs(new["mean"] - old["mean"]) / F.sqrt(diff_variance)
    )
    scored = _assign_segments(series).withColumns(split_stats).withColumn("t", welch_t)
    is_change_point = (
        (F.max(F.struct("t", "month")).over(segment_window)["month"] == F.col("month"))
        & (F.col("t") >= min_score)
        & (F.greatest(*levels) > min_factor * F.least(*levels))
    )
    with_splits = scored.withColumn(
        "score", F.when(is_change_point, F.col("t")).otherwise(F.col("score"))
    )
    return with_splits.select(*series.columns)


def _summarize_shifts(series: DataFrame) -> DataFrame:
    weighted_mean = F.sum(F.col("weight") * F.col("value")) / F.sum("weight")
    previous_level = F.lag("level_after").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("segment")
    )
    return (
        _assign_segments(series)
        .groupBy(*SERIES_KEYS, "segment")
        .agg(
            month_start(F.min("month")).alias("change_date"),
            _mean_to_level(weighted_mean).alias("level_after"),
            F.max("score").alias("score"),
        )
        .withColumn("level_before", previous_level)
        .filter(F.col("segment") > 0)
        .select(
            "company_ein",
            "change_date",
            "level_before",
            "level_after",
            "score",
            relative_change(F.col("level_after"), F.col("level_before")).alias(
                "pct_change"
            ),
            F.when(F.col("level_after") == 0, "stopped")
            .otherwise(F.col("measure"))
            .alias("kind"),
        )
    )
