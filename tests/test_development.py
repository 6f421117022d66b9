"""Tests for incurred but not reported (IBNR) costs: worked example, placeholder dates, backtest."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from covertide.plans.costs.development import estimate_outstanding_costs
from covertide.plans.usable_rows import PLACEHOLDER_DATE, filter_costed_claims
from covertide.sources.tables import Tables
from tests.support import raw, collect_sorted_rows


def sum_outstanding_costs(claims) -> float:
    return estimate_outstanding_costs(claims).agg(F.sum("outstanding_cost")).first()[0]


def test_estimates_match_hand_calculated_lag_triangle(spark):
    incremental_costs = {
        (1, 1): 100,
        (1, 2): 50,
        (1, 3): 15,
        (2, 2): 200,
        (2, 3): 130,
        (3, 3): 105,
    }
    rows = [
        {
            "service_date": date(2024, service_month, 1),
            "received_on": date(2024, received_month, 9),
            "amount": cost,
        }
        for (service_month, received_month), cost in incremental_costs.items()
    ]
    rows.append({"service_date": PLACEHOLDER_DATE, "received_on": date(2024, 2, 1)})
    claims = raw(spark, "claims", rows)
    columns = "service_month", "is_placeholder", "outstanding_cost"

    # Lag 1 adds 180 to 300, or 60%. Lag 2 adds 15 to 150, or 10%.
    unadjusted = collect_sorted_rows(
        estimate_outstanding_costs(claims, credible_months=0), *columns
    )
    assert [row[1] for row in unadjusted] == [True, False, False, False]
    assert [row[2] for row in unadjusted] == pytest.approx(
        [0, 0, 33, 105 * 1.6 * 1.1 - 105]
    )
    # Lag 2 has a base of 150 against a monthly average of 200, so credibility weighting gives 7.5%.
    credibility_weighted = collect_sorted_rows(
        estimate_outstanding_costs(claims), *columns
    )
    assert [row[2] for row in credibility_weighted] == pytest.approx(
        [0, 0, 24.75, 105 * 1.6 * 1.075 - 105]
    )


def test_placeholder_dates_do_not_affect_estimate(spark, sample_dir):
    dated_claims = Tables(spark, sample_dir).claims.filter(
        F.col("service_date") > PLACEHOLDER_DATE
    )
    placeholder_rows = [
        {
            "service_date": PLACEHOLDER_DATE,
            "received_on": date(year, 6, 1),
            "amount": 10.0**power,
        }
        for power, year in enumerate((2023, 2024, 2025), 1)
    ]
    all_claims = dated_claims.unionByName(raw(spark, "claims", placeholder_rows))
    assert sum_outstanding_costs(all_claims) == pytest.approx(
        sum_outstanding_costs(dated_claims), rel=0.001
    )


def test_estimate_is_within_20_percent_of_six_month_runout(spark, large_dir):
    claims = Tables(spark, large_dir).claims
    cutoff = date(2025, 7, 1)
    is_incurred = (F.col("service_date") > PLACEHOLDER_DATE) & (
        F.col("service_date") < cutoff
    )
    actual_runout = (
        filter_costed_claims(claims)
        .filter(is_incurred & (F.col("received_on") >= cutoff))
        .agg(F.sum("amount"))
    )
    estimate = sum_outstanding_costs(claims.filter(F.col("received_on") < cutoff))
    assert estimate == pytest.approx(actual_runout.first()[0], rel=0.2)
