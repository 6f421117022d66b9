"""Validate estimates and fitted models against exact results, injected effects or held-out rows."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from covertide.functions.times import months_since_epoch
from covertide.plans import sql_fragments as sql
from covertide.plans.coverage.expected_sql import PLAN_TRANSITIONS
from covertide.plans.models import (
    amounts,
    forecast,
    lapses,
    relativities,
    segments,
    trends,
)
from covertide.plans.models.level_shifts import find_level_shifts
from covertide.plans.quality.domains import (
    frequent_unknown_domains,
    find_frequent_unknown_domains,
)
from covertide.plans.quality.expected_sql import UNKNOWN_DOMAIN_ROWS
from covertide.plans.roster import sketches
from covertide.plans.roster.expected_sql import EXACT_HEADCOUNTS
from covertide.plans.usable_rows import with_standard_ein
from covertide.schemas import COMPANY_DOMAINS
from covertide.sources.tables import Tables
from tests.support import (
    EIN_A,
    EIN_B,
    assert_same_rows,
    day,
    create_df,
    raw,
    collect_sorted_rows,
    run_sql,
)

CUTOFF = date(2025, 7, 1)


def test_quantiles_are_within_rank_error(spark, each_dir):
    amounts_by_group = defaultdict(list)
    claims_table = run_sql(
        f"FROM {sql.STANDARDIZED_CLAIMS} WHERE isfinite(amount)", each_dir
    )
    for ein, claim_type, amount in collect_sorted_rows(
        claims_table, "company_ein", "claim_type", "amount"
    ):
        amounts_by_group[ein, claim_type].append(amount)
        amounts_by_group["(all)", claim_type].append(amount)
    for ein, claim_type, count, *estimates in collect_sorted_rows(
        amounts.approx_claim_quantiles(spark, each_dir)
    ):
        values = np.array(amounts_by_group.pop((ein, claim_type)))
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (values < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * count - 1
    assert not amounts_by_group


def test_headcount_estimates_are_within_tolerance(spark, each_dir):
    estimates = collect_sorted_rows(sketches.approx_headcount(spark, each_dir))
    exact_counts = collect_sorted_rows(run_sql(EXACT_HEADCOUNTS, each_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact_counts], rel=0.05
    )


def test_headcount_sketches_stay_small_and_merge_without_double_counting(spark):
    employees_df = spark.range(300_000).select(
        (F.col("id") % 100_001).cast("string").alias("email"),
        F.lit(EIN_A).alias("company_ein"),
        F.make_date(2023 + F.col("id") % 2, F.lit(1), F.lit(1)).alias("received_on"),
    )
    yearly_sketches_df = sketches.build_yearly_sketches(
        employees_df, create_df(spark, COMPANY_DOMAINS, [])
    )
    assert max(len(row.sketch) for row in yearly_sketches_df.collect()) < 17_000
    estimates = dict(
        collect_sorted_rows(
            sketches.estimate_headcounts(yearly_sketches_df), "period", "approx_emails"
        )
    )
    assert estimates["all"] == pytest.approx(100_001, rel=0.03)


def test_finds_all_frequent_domains(spark, each_dir):
    exact_counts = dict(collect_sorted_rows(run_sql(UNKNOWN_DOMAIN_ROWS, each_dir)))
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(frequent_unknown_domains(spark, each_dir))
    assert {
        domain for domain, count in exact_counts.items() if count >= 0.01 * total
    } <= {x[0] for x in actual}
    for domain, estimate, unknown_rows in actual:
        assert unknown_rows == total and exact_counts[domain] >= 0.005 * total
        assert abs(estimate - exact_counts[domain]) <= 0.005 * total


def test_finds_frequent_domains_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    domain = (
        F.when(bucket < 10, "often").when(bucket < 14, "seldom").otherwise(F.hex("id"))
    )
    employees_df = spark.range(200_000).select(
        F.col("id").alias("row_id"), F.format_string("a@%s.test", domain).alias("email")
    )
    actual = collect_sorted_rows(
        find_frequent_unknown_domains(
            employees_df, create_df(spark, COMPANY_DOMAINS, [])
        )
    )
    assert actual == [("often.test", pytest.approx(2000, abs=200), 200_000)]


def test_audit_sample_is_uniform_weighted_and_deterministic(spark, sample_dir):
    claims_df = Tables(spark, sample_dir).claims
    sample_df = amounts.claim_audit_sample(spark, sample_dir)
    assert_same_rows(sample_df, amounts.draw_audit_sample(claims_df.repartition(7)))
    assert collect_sorted_rows(sample_df) != collect_sorted_rows(
        amounts.draw_audit_sample(claims_df, seed=1)
    )

    eligible = f"FROM {sql.standardize_rows('claims_raw')} WHERE isfinite(amount)"
    eligible = run_sql(eligible, sample_dir).to_pandas()
    row_ids = eligible.groupby("company_ein").row_id
    eligible["place"] = (row_ids.rank() - 0.5) / row_ids.transform("size")
    sample_pdf = sample_df.toPandas().merge(
        eligible, on=["row_id", "company_ein", "amount"]
    )
    by_company = sample_pdf.groupby("company_ein")
    assert (
        by_company.row_id.nunique().to_dict() == row_ids.size().clip(upper=5).to_dict()
    )
    assert by_company.weight.sum().to_dict() == pytest.approx(row_ids.size().to_dict())
    assert abs(sample_pdf.place.mean() - 0.5) < 1.5 / math.sqrt(len(sample_pdf))


def test_relativities_match_iterative_proportional_fitting(spark, each_dir):
    cell_totals_sql = f"""
        SELECT company_ein, claim_type, year(service_date)::INT AS service_year,
            count(*) AS claim_count, sum(cents) / 100 AS actual_cost
        FROM {sql.filter_costed_claims(sql.STANDARDIZED_CLAIMS)} WHERE cents > 0 GROUP BY ALL
    """
    result = relativities.claim_cost_relativities(spark, each_dir).toArrow()
    assert_same_rows(
        result.drop_columns("fitted_cost"), run_sql(cell_totals_sql, each_dir)
    )
    result = result.to_pandas()
    factor_codes = [result[column].factorize()[0] for column in result.columns[:3]]
    fitted = result.claim_count.to_numpy(float)
    for codes in factor_codes * 2000:
        fitted *= (np.bincount(codes, result.actual_cost) / np.bincount(codes, fitted))[
            codes
        ]
    np.testing.assert_allclose(result.fitted_cost, fitted, rtol=1e-4)


def test_forecast_beats_baseline_and_ignores_claims_after_cutoff(spark, sample_dir):
    expected_costs_sql = f"""
        SELECT company_ein,
            coalesce(sum(cents) FILTER (known AND ahead BETWEEN -90 AND -1), 0) / 100
                AS baseline_cost,
            coalesce(sum(cents) FILTER (ahead BETWEEN 0 AND 89), 0) / 100 AS actual_cost
        FROM (
            SELECT *, received_on < '{CUTOFF}' AS known, service_date - DATE '{CUTOFF}' AS ahead
            FROM {sql.filter_costed_claims(sql.standardize_rows("claims_raw"))}
        ) GROUP BY 1 HAVING bool_or(known)
    """
    result_df = forecast.claim_cost_forecast(spark, sample_dir)
    assert_same_rows(
        result_df.drop("predicted_cost"), run_sql(expected_costs_sql, sample_dir)
    )
    baseline, actual, predicted = np.array(
        collect_sorted_rows(result_df.drop("company_ein"))
    ).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert np.abs(predicted - actual).sum() < 0.85 * np.abs(baseline - actual).sum()

    pre_cutoff_claims_df = Tables(spark, sample_dir).claims.where(
        F.col("received_on") < CUTOFF
    )
    pre_cutoff_forecast_df = forecast.forecast_costs(
        pre_cutoff_claims_df.repartition(5), CUTOFF
    )
    columns = "company_ein", "predicted_cost"
    assert collect_sorted_rows(pre_cutoff_forecast_df, *columns) == collect_sorted_rows(
        result_df, *columns
    )


def test_forecast_includes_old_claims_with_lower_weight(spark):
    def predict_cost(low_cost_min_age: int) -> float:
        amounts_by_age = {
            age_days: 10.0 if age_days >= low_cost_min_age else 100.0
            for age_days in range(1, 1800, 10)
        }
        rows = [
            {
                "service_date": day(-age_days),
                "received_on": day(-age_days),
                "amount": amount,
            }
            for age_days, amount in amounts_by_age.items()
        ]
        return (
            forecast.forecast_costs(raw(spark, "claims", rows), day(0))
            .first()
            .predicted_cost
        )

    # The low-cost claims are over three years old and make up a third of all claims.
    assert 0.75 < predict_cost(1200) / predict_cost(1800) < 0.98


def test_lapse_risk_meets_auc_and_calibration_thresholds_on_held_out_plans(
    spark, sample_dir
):
    result = lapses.coverage_lapse_risk(spark, sample_dir).toArrow()
    held_out_sql = f"""
        SELECT row_id, company_ein, plan_type, next_start - end_date > 7 AS lapsed
        FROM ({PLAN_TRANSITIONS}) WHERE end_date IS NOT NULL AND next_start >= '2025-01-01'
    """
    assert_same_rows(
        result.drop_columns("lapse_probability"), run_sql(held_out_sql, sample_dir)
    )
    lapsed = result["lapsed"].to_numpy()
    risk = result["lapse_probability"].to_numpy()
    auc = (np.sign(risk[lapsed][:, None] - risk[~lapsed]).mean() + 1) / 2
    assert auc >= 0.7 and abs(risk.mean() - lapsed.mean()) <= 0.05


def test_segments_are_compact(spark, sample_dir):
    result = segments.company_segments(spark, sample_dir).toArrow()
    features_sql = f"""
        SELECT company_ein, ln(count(*)) AS log_claims, ln(avg(amount)) AS log_mean_amount,
            count(*) FILTER ({sql.normalize_label("claim_type")} = 'medical') / count(*) AS medical_share
        FROM {sql.standardize_rows("claims_raw")} WHERE isfinite(amount) AND amount > 0 GROUP BY 1
    """
    assert_same_rows(result.drop_columns("segment"), run_sql(features_sql, sample_dir))
    points = np.column_stack([result[column] for column in segments.FEATURE_COLUMNS])
    points, labels = (points - points.mean(0)) / points.std(0), result[
        "segment"
    ].to_numpy()
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.97
    assert distances[np.arange(len(points)), labels].sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("count", [0, 1, 2])
def test_models_handle_empty_and_tiny_inputs(spark, count):
    rows = [
        {"service_date": day(0)},
        {"service_date": day(0), "company_ein": EIN_B, "amount": 5.0},
    ]
    claims_df = raw(spark, "claims", rows[:count])
    assert (
        len(collect_sorted_rows(segments.cluster_companies(claims_df, starts=1)))
        == count
    )
    assert len(collect_sorted_rows(relativities.fit_relativities(claims_df))) == count
    forecasts = collect_sorted_rows(
        forecast.forecast_costs(claims_df, day(1)), "predicted_cost"
    )
    assert [cost >= 0 for (cost,) in forecasts] == [True] * count
    plan_rows = [
        {"start_date": day(90 * n), "end_date": day(90 * n + 9)}
        for n in range(count + 2)
    ]
    risks_df = lapses.score_lapse_risk(
        raw(spark, "plans", plan_rows), day(90 * count + 1)
    )
    assert [
        0 <= risk <= 1 for (risk,) in collect_sorted_rows(risks_df, "lapse_probability")
    ] == [True]


def test_trend_slope_is_exactly_zero_for_symmetric_and_constant_series(spark):
    series = {EIN_A: [0.1, 0.7, 0.1], EIN_B: [0.1, 0.1, 0.1]}
    rows = [
        {
            "company_ein": ein,
            "amount": cost,
            "service_date": day(31 * n),
            "received_on": day(99),
        }
        for ein, costs in series.items()
        for n, cost in enumerate(costs)
    ]
    trends_df = trends.fit_trends(raw(spark, "claims", rows))
    assert collect_sorted_rows(trends_df, "company_ein", "slope", "r_squared") == [
        (EIN_A, 0, 0),
        (EIN_B, 0, None),
    ]


def test_distinguishes_level_shifts_from_spikes_and_seasonality(spark):
    rng = random.Random(5)
    level_functions = {
        0: lambda month: 3 if month >= 18 else 1,
        1: lambda month: 0 if month >= 20 else 1,
        2: lambda month: 4 if 12 <= month < 24 else 1,
        3: lambda month: 30 if month in (15, 16) else 1,
    }
    rows = []
    for company in range(40):
        for month in range(36):
            seasonal_factor = 1 + 0.6 * math.cos(month * math.pi / 6)
            level = level_functions.get(company, lambda _: 1)(month) * seasonal_factor
            service_date = date(2023 + month // 12, month % 12 + 1, 15)
            base_row = {
                "company_ein": f"{company:09d}",
                "service_date": service_date,
                "received_on": service_date,
            }
            rows += [
                {**base_row, "amount": level * rng.uniform(50, 150)}
                for _ in range(5)
                if level
            ]
    shifts = collect_sorted_rows(find_level_shifts(raw(spark, "claims", rows)))
    assert [
        (int(ein[-1]), change_date, after > before)
        for ein, change_date, before, after, *_ in shifts
    ] == [
        (0, date(2024, 7, 1), True),
        (1, date(2024, 9, 1), False),
        (2, date(2024, 1, 1), True),
        (2, date(2025, 1, 1), False),
    ]
    assert [row[-1] for row in shifts] == [
        "claim_size",
        "stopped",
        "claim_size",
        "claim_size",
    ]


def test_detects_injected_level_shifts_and_ignores_spikes(spark, large_dir):
    claims_df = with_standard_ein(Tables(spark, large_dir).claims)
    claims_df = claims_df.withColumn("role", F.pmod(F.hash("company_ein"), F.lit(5)))
    is_shifted = (F.col("role") == 0) & (F.col("service_date") >= date(2024, 7, 1))
    # Stagger the two-month spikes by company; simultaneous spikes would be a market-wide effect.
    months_since_spike = months_since_epoch("service_date") % 36 - F.pmod(
        F.xxhash64("company_ein"), F.lit(35)
    )
    is_spike = (F.col("role") == 1) & months_since_spike.between(0, 1)
    scaled_amount = F.col("amount") * F.when(is_shifted, 3).when(
        is_spike, 10
    ).otherwise(1)
    copy_index = F.explode(F.sequence(F.lit(1), F.when(is_spike, 4).otherwise(1)))
    shifts_df = find_level_shifts(
        claims_df.withColumn("amount", scaled_amount).withColumn("copy", copy_index)
    )

    claim_counts_df = claims_df.groupBy("company_ein", "role").count()
    in_expected_window = F.col("change_date").between(
        date(2024, 5, 1), date(2024, 9, 1)
    )
    is_detected = F.bool_or(in_expected_window & (F.col("pct_change") > 1)).alias("hit")
    detections_df = shifts_df.groupBy("company_ein").agg(is_detected)
    results_pdf = claim_counts_df.join(detections_df, "company_ein", "left").toPandas()
    eligible_pdf = results_pdf[results_pdf["count"] >= 180]
    assert eligible_pdf[eligible_pdf.role == 0].hit.eq(True).mean() >= 0.8

    flagged_df = shifts_df.where("kind != 'stopped'").select("company_ein").distinct()
    results_pdf["alarmed"] = results_pdf.company_ein.isin(
        [ein for (ein,) in flagged_df.collect()]
    )
    assert (
        results_pdf[results_pdf.role > 0]
        .groupby(results_pdf.role == 1)
        .alarmed.mean()
        .max()
        <= 0.02
    )
