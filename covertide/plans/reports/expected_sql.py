"""DuckDB reference queries for the reports and the scorecard."""

from covertide.plans.costs.expected_sql import DAILY_COSTS, SPIKES
from covertide.plans.coverage.expected_sql import PLAN_SEQUENCE
from covertide.plans.roster.expected_sql import RECONCILED_ROSTER

GAP_REPORT = f"""
    SELECT company_name, prev_end_date AS gap_start,
        prev_end_date + days_since_previous::INT AS gap_end,
        days_since_previous AS gap_length_days, previous_carrier, next_carrier
    FROM ({PLAN_SEQUENCE}) LEFT JOIN company_names USING (company_ein)
    WHERE days_since_previous > 7
"""

SPIKE_REPORT = f"SELECT * EXCLUDE (company_ein) FROM ({SPIKES})"

ROSTER_REPORT = f"SELECT * EXCLUDE (company_ein) FROM ({RECONCILED_ROSTER})"

SCORECARD = f"""
    WITH gaps AS (
        SELECT company_ein, count(*) AS gaps, sum(days_since_previous)::BIGINT AS days
        FROM ({PLAN_SEQUENCE}) WHERE days_since_previous > 7 GROUP BY ALL
    ), spikes AS (
        SELECT company_ein, count(*) AS spikes, max(window_end) AS last_spike_day
        FROM ({SPIKES}) GROUP BY ALL
    ), costs AS (
        SELECT company_ein, sum(daily_cost::DECIMAL(20, 2))::DOUBLE AS cost
        FROM ({DAILY_COSTS}) GROUP BY ALL
    )
    SELECT company_ein, n.company_name, coalesce(gaps, 0) AS gap_count,
        coalesce(days, 0) AS gap_days, coalesce(spikes, 0) AS spike_count, last_spike_day,
        coalesce(cost, 0) AS total_cost, observed, severity
    FROM company_names n LEFT JOIN gaps USING (company_ein) LEFT JOIN spikes USING (company_ein)
    LEFT JOIN costs USING (company_ein) LEFT JOIN ({RECONCILED_ROSTER}) USING (company_ein)
"""
