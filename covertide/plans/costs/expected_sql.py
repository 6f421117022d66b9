"""DuckDB reference SQL that defines the expected results of the cost queries."""

from covertide.plans import sql_fragments as sql


def _build_windows_sql(claims: str) -> str:
    """Build SQL for the rolling cost in cents and both baselines, per company and claim day."""
    return f"""(
        WITH days AS (
            SELECT company_ein, service_date AS day, sum(cents) AS cents
            FROM {sql.filter_costed_claims(claims)} GROUP BY ALL
        )
        SELECT company_ein, a.day - 89 AS window_start, a.day AS window_end,
            sum(b.cents) FILTER (a.day - b.day < 90) AS inside,
            sum(b.cents) FILTER (a.day - b.day >= 90) AS period_before,
            lag(inside) OVER (PARTITION BY company_ein ORDER BY a.day) AS day_before
        FROM days a JOIN days b USING (company_ein)
        WHERE a.day - b.day BETWEEN 0 AND 179 GROUP BY company_ein, a.day
    )"""


def _build_spikes_sql(claims: str, baseline: str) -> str:
    return f"""
        SELECT company_ein, company_name, window_start, window_end,
            {baseline} / 100 AS prev_90d_cost, inside / 100 AS current_90d_cost,
            {sql.relative_change("inside", baseline)} AS pct_change
        FROM {_build_windows_sql(claims)} JOIN company_names USING (company_ein) WHERE pct_change > 2
    """


DAILY_COSTS = f"""
    SELECT company_ein, service_date, sum(cents) / 100 AS daily_cost, count(*) AS claim_count
    FROM {sql.filter_costed_claims("claims_raw")} WHERE company_ein IS NOT NULL GROUP BY ALL
"""

TRAILING_COSTS = f"""
    SELECT company_ein, window_start, window_end, inside / 100 AS current_90d_cost,
        day_before / 100 AS prev_90d_cost, {sql.relative_change("inside", "day_before")} AS pct_change
    FROM {_build_windows_sql("claims_raw")}
"""

SPIKES = _build_spikes_sql("claims_raw", "day_before")
SPIKES_AGAINST_PRIOR_PERIOD = _build_spikes_sql("claims_raw", "period_before")

SPIKE_EPISODES = f"""
    WITH claim_days AS (
        SELECT company_ein, service_date AS window_end,
            row_number() OVER (ORDER BY company_ein, service_date) AS place
        FROM ({DAILY_COSTS})
    ), runs AS (
        SELECT *, place - row_number() OVER (ORDER BY place) AS run
        FROM ({SPIKES_AGAINST_PRIOR_PERIOD}) JOIN claim_days USING (company_ein, window_end)
    )
    SELECT company_ein, min(window_end) AS first_day, max(window_end) AS last_day,
        count(*) AS spike_days,
        first(window_end ORDER BY current_90d_cost DESC, window_end) AS peak_day,
        max(current_90d_cost) AS peak_90d_cost, max(pct_change) AS peak_pct_change
    FROM runs GROUP BY company_ein, run
"""

LARGEST_CLAIMS_OF_SPIKES = f"""
    SELECT company_ein, window_end,
        row_number() OVER (PARTITION BY company_ein, window_end ORDER BY cents DESC, row_id)::INT
            AS claim_rank,
        row_id, claim_id, service_date, cents / 100 AS amount,
        cents / 100 / current_90d_cost AS share_of_window
    FROM ({SPIKES}) JOIN {sql.filter_costed_claims("claims_raw")} USING (company_ein)
    WHERE service_date BETWEEN window_start AND window_end QUALIFY claim_rank <= 3
"""

SPIKES_BEFORE_AND_AFTER_CLEANING = f"""
    SELECT company_ein, window_end,
        CASE WHEN r.pct_change IS NULL THEN 'clean_only'
            WHEN c.pct_change IS NULL THEN 'raw_only' ELSE 'both' END AS found_in,
        r.pct_change AS raw_pct_change, c.pct_change AS clean_pct_change
    FROM ({SPIKES}) r FULL JOIN ({_build_spikes_sql(sql.DISTINCT_CLAIMS, "day_before")}) c
        USING (company_ein, window_end)
"""

MONTHLY_COST_PER_EMPLOYEE = f"""
    WITH costs AS (
        SELECT company_ein, date_trunc('month', service_date)::DATE AS service_month,
            sum(cents) / 100 AS total_cost
        FROM {sql.filter_costed_claims(sql.DISTINCT_CLAIMS)} GROUP BY ALL
    )
    SELECT c.*, count(DISTINCT email) AS headcount,
        total_cost / nullif(headcount, 0) AS cost_per_employee
    FROM costs c LEFT JOIN {sql.VALIDATED_EMPLOYEES} e
        ON c.company_ein = e.company_ein
            AND coalesce(start_date, '-infinity') < service_month + INTERVAL 1 MONTH
    GROUP BY 1, 2, 3
"""

COST_BY_INDUSTRY = f"""
    WITH labelled AS (
        SELECT company_ein, cents, year(service_date)::INT AS service_year,
            coalesce(enrich_industry, 'Unknown') AS trade,
            coalesce({sql.normalize_label("claim_type")}, '(none)') AS kind
        FROM {sql.filter_costed_claims(sql.standardize_rows("claims_raw"))}
        LEFT JOIN {sql.COMPANY_ENRICHMENT} USING (company_ein)
    )
    SELECT service_year, coalesce(trade, '(all)') AS industry,
        coalesce(kind, '(all)') AS claim_type, count(*) AS claim_count,
        count(DISTINCT company_ein) AS companies, sum(cents) / 100 AS total_cost
    FROM labelled GROUP BY service_year, CUBE (trade, kind)
"""

LAG_TRIANGLE = f"""
    WITH cells AS (
        SELECT date_trunc('month', service_date)::DATE AS service_month,
            date_diff('month', service_date, received_on)::INT AS lag_months,
            count(*) AS claim_count, sum(cents) AS cents
        FROM {sql.filter_costed_claims("claims_raw")} WHERE service_date <= received_on GROUP BY ALL
    )
    SELECT service_month, lag_months, claim_count, cents / 100 AS added_cost,
        sum(cents) OVER (served ORDER BY lag_months) / 100 AS cumulative_cost,
        sum(cents) OVER (served ORDER BY lag_months) / nullif(sum(cents) OVER served, 0)
            AS share_known
    FROM cells WINDOW served AS (PARTITION BY service_month)
"""

OUTSTANDING_COSTS = f"""
    WITH claims AS (
        SELECT coalesce({sql.normalize_label("claim_type")}, '(none)') AS kind, cents,
            date_trunc('month', service_date)::DATE AS service_month,
            service_date <= DATE '1970-01-01' AS is_placeholder,
            service_date >= date_trunc('month', min(received_on) OVER ()) AS seen_whole,
            date_diff('month', service_date, received_on) AS lag_months,
            date_diff('month', service_date, max(received_on) OVER ())::INT AS age_months
        FROM {sql.filter_costed_claims("claims_raw")} WHERE service_date <= received_on
    ), sizes AS (
        SELECT kind, sum(cents) / count(DISTINCT service_month) AS usual
        FROM claims WHERE seen_whole GROUP BY kind
    ), factors AS (
        SELECT kind, step, sum(cents) FILTER (lag_months < step) AS base,
            1 + sum(cents) FILTER (lag_months = step) / greatest(base, usual) AS factor
        FROM (SELECT DISTINCT lag_months AS step FROM claims)
        JOIN claims ON seen_whole AND age_months >= step JOIN sizes USING (kind)
        GROUP BY kind, step, usual HAVING base > 0 AND factor > 0
    ), months AS (
        SELECT kind AS claim_type, service_month, age_months, sum(cents) / 100 AS known_cost,
            is_placeholder
        FROM claims GROUP BY ALL
    )
    SELECT months.* EXCLUDE (is_placeholder),
        known_cost * (coalesce(product(factor), 1) - 1) AS outstanding_cost,
        1 / coalesce(product(factor), 1) AS completion, is_placeholder
    FROM months LEFT JOIN factors ON claim_type = kind AND step > age_months
    GROUP BY 1, 2, 3, 4, 7
"""
