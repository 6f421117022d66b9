"""Lapse risk: the probability that a plan is followed by a gap in coverage."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertide.operators.joins import lookup_join
from covertide.operators.series import before
from covertide.plans.coverage.carriers import plan_transitions
from covertide.plans.coverage.gaps import GRACE_DAYS
from covertide.plans.usable_rows import LINE_KEYS
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize, parked

# Bin edges in days, for plan duration and for the gap since the previous plan ended.
TERM_BANDS = (0, 45, 135, 270, 450)
ENTRY_BANDS = (-100, 1, 2, GRACE_DAYS + 1)

# Fixed L2 penalty that shrinks every coefficient towards 0; it matters only for rare categories.
_PRIOR_PRECISION = 2.0
_FEATURES = [
    "plan_type",
    "carrier_name",
    "term_band",
    "entry_band",
    "is_nested",
    "has_switched",
    "company_record",
    "ended_lately",
]


def _assign_band(days: Column, edges: tuple[int, ...]) -> Column:
    return F.coalesce(
        sum((days >= edge).cast("int") for edge in edges), F.lit(-1)
    ).cast("string")


def _compute_company_lapse_log_odds(transitions: DataFrame) -> DataFrame:
    """Compute the lapse log odds of earlier full-length plans, per company and start date.

    Pseudocounts of one lapse and five renewals smooth the odds for companies with little history.
    """
    is_full_length = F.datediff("end_date", "start_date") >= TERM_BANDS[1]
    events = F.array(
        F.struct("start_date", F.lit(None).cast("boolean").alias("lapsed")),
        F.struct(
            "next.start_date", F.when(is_full_length, F.col("lapsed")).alias("lapsed")
        ),
    )
    daily_counts = (
        transitions.select("company_ein", F.inline(events))
        .groupBy("company_ein", "start_date")
        .agg(
            F.count_if("lapsed").alias("lapses"),
            F.count_if(~F.col("lapsed")).alias("renewals"),
        )
    )
    history_window = before(Window.partitionBy("company_ein").orderBy("start_date"))
    odds = (F.sum("lapses").over(history_window) + 1) / (
        F.sum("renewals").over(history_window) + 5
    )
    log_odds = F.round(F.log(F.coalesce(odds, F.lit(1 / 5))), 1)
    return daily_counts.select(
        "company_ein", "start_date", log_odds.alias("company_record")
    )


def build_lapse_examples(plans: DataFrame) -> DataFrame:
    """Build features for each ended plan with a successor, from that plan and earlier ones only."""
    transitions = materialize(plan_transitions(plans).filter(F.isnotnull("end_date")))
    previous = F.col("previous")
    company_log_odds = _compute_company_lapse_log_odds(transitions)
    return lookup_join(
        transitions, company_log_odds, ["company_ein", "start_date"]
    ).select(
        "*",
        _assign_band(F.datediff("end_date", "start_date"), TERM_BANDS).alias(
            "term_band"
        ),
        _assign_band(F.datediff("start_date", previous["end_date"]), ENTRY_BANDS).alias(
            "entry_band"
        ),
        (previous["end_date"] > F.col("end_date")).alias("is_nested"),
        (previous["carrier_name"] != F.col("carrier_name")).alias("has_switched"),
    )


def score_lapse_risk(
    plans: DataFrame, cutoff: date, censoring_days: int = 60
) -> DataFrame:
    """Train on plans whose successor started before the cutoff, and score the remaining plans.

    The model is a logistic regression. Its features have low cardinality, so identical examples are
    grouped and weighted by count. Feature hashing keeps its size independent of the carrier count.

    A plan that ended within `censoring_days` of the cutoff is only observed if it renewed promptly.
    Such examples get their own indicator feature, which keeps this censoring bias out of the scores.
    """
    is_training = F.col("next.start_date") < cutoff
    ended_recently = is_training & (
        F.datediff(F.lit(cutoff), "end_date") <= censoring_days
    )
    examples = build_lapse_examples(plans).withColumn("ended_lately", ended_recently)
    label = F.col("lapsed").cast("double").alias("label")
    counts = examples.filter(is_training).groupBy(*_FEATURES, label).count()
    scored = examples.filter(~is_training)
    probability = F.lit(0.5)
    # Fit in a new session: a fitted model is sent to the executors along with its session, and a
    # session that has ever observed metrics can't be serialized.
    with parked(plans.sparkSession.newSession(), counts) as training:
        if n_train := training.agg(F.sum("count")).first()[0]:
            hasher = FeatureHasher(
                inputCols=_FEATURES, outputCol="features", numFeatures=4096
            )
            regression = LogisticRegression(
                weightCol="count",
                regParam=_PRIOR_PRECISION / n_train,
                standardization=False,
                tol=1e-4,
            )
            scored = regression.fit(hasher.transform(training)).transform(
                hasher.transform(scored)
            )
            probability = vector_to_array("probability")[1]
    return scored.select(
        "row_id", *LINE_KEYS, "lapsed", probability.alias("lapse_probability")
    )


def coverage_lapse_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Train a model to predict coverage gaps after a plan ends, and score later renewals."""
    return score_lapse_risk(Tables(spark, data_dir).plans, cutoff)
