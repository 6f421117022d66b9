"""DuckDB reference SQL for the expected results of the coverage queries."""

from covertide.plans import sql_fragments as sql

PLAN_SEQUENCE = """
    SELECT row_id, company_ein, plan_type,
        lag(start_date) OVER line AS prev_start_date,
        lag(end_date) OVER line AS prev_end_date,
        lag(carrier_name) OVER line AS previous_carrier,
        lead(carrier_name) OVER line AS next_carrier,
        start_date - prev_end_date AS days_since_previous
    FROM plans_raw
    WINDOW line AS (
        PARTITION BY company_ein, plan_type ORDER BY start_date, end_date, carrier_name, row_id
    )
"""

TRUE_GAPS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (ORDER BY start_date, end_date, carrier_name) AS place
        FROM {sql.filter_covering_plans("plans_raw")}
    ), reached AS (
        SELECT company_ein, plan_type, this.place, this.start_date AS gap_end,
            this.carrier_name AS resuming_carrier, max(earlier.last_day) AS gap_start,
            last(earlier.carrier_name ORDER BY earlier.last_day, earlier.place) AS previous_carrier
        FROM numbered this JOIN numbered earlier USING (company_ein, plan_type)
        WHERE earlier.place < this.place GROUP BY ALL
    )
    SELECT company_ein, plan_type, gap_start, gap_end, gap_end - gap_start AS gap_length_days,
        previous_carrier, resuming_carrier, company_name
    FROM reached LEFT JOIN company_names USING (company_ein) WHERE gap_start < gap_end - 7
"""

CONTINUOUS_PERIODS = f"""
    WITH plans AS {sql.STANDARDIZED_PLANS}, openings AS (
        SELECT DISTINCT company_ein, plan_type, start_date AS period_start FROM plans this
        WHERE NOT EXISTS (
            FROM plans other
            WHERE (other.company_ein, other.plan_type) = (this.company_ein, this.plan_type)
                AND this.start_date - 1 BETWEEN other.start_date AND other.last_day
        )
    )
    SELECT p.company_ein, p.plan_type, period_start,
        nullif(max(last_day), 'infinity'::DATE) AS period_end,
        period_end - period_start + 1 AS covered_days, count(*) AS plan_rows
    FROM plans p ASOF JOIN openings o
        ON p.company_ein = o.company_ein AND p.plan_type = o.plan_type
            AND p.start_date >= o.period_start
    GROUP BY 1, 2, 3
"""

DOUBLE_COVERAGE = f"""
    WITH plans AS {sql.filter_covering_plans(sql.standardize_rows("plans_raw", "plan_type", "carrier_name"))},
    turns AS (
        SELECT company_ein, plan_type, start_date AS day FROM plans
        UNION SELECT company_ein, plan_type, end_date + 1 FROM plans WHERE end_date IS NOT NULL
    ), depths AS (
        SELECT t.*, count(DISTINCT carrier_name) AS carriers
        FROM turns t LEFT JOIN plans p
            ON t.company_ein = p.company_ein AND t.plan_type = p.plan_type
                AND day BETWEEN start_date AND last_day
        GROUP BY ALL
    ), ended AS (
        SELECT *, min(day - 1) FILTER (carriers < 2)
            OVER (PARTITION BY company_ein, plan_type ORDER BY day DESC) AS overlap_end
        FROM depths
    )
    SELECT company_ein, plan_type, min(day) AS overlap_start, overlap_end,
        max(carriers) AS peak_carriers
    FROM ended WHERE carriers >= 2 GROUP BY ALL
"""

DAILY_COVERED_COMPANIES = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(received_on), max(received_on), INTERVAL 1 DAY))::DATE
            AS calendar_day
        FROM plans_raw
    )
    SELECT plan_type, calendar_day,
        count(*) FILTER (calendar_day BETWEEN period_start AND coalesce(period_end, calendar_day))
            AS covered_companies,
        count(*) FILTER (period_start = calendar_day) AS gained,
        count(*) FILTER (period_end = calendar_day - 1) AS lost
    FROM ({CONTINUOUS_PERIODS}), calendar GROUP BY ALL
"""

PLAN_TRANSITIONS = f"""
    SELECT *, lead(carrier_name) OVER line AS to_carrier, lead(start_date) OVER line AS next_start
    FROM (
        SELECT {sql.PLAN_COLUMNS}, min(row_id) AS row_id
        FROM {sql.standardize_rows("plans_raw", "plan_type", "carrier_name")}
        WHERE start_date IS NOT NULL GROUP BY ALL
    )
    WINDOW line AS (PARTITION BY company_ein, plan_type ORDER BY start_date, end_date, carrier_name)
    QUALIFY next_start IS NOT NULL
"""

CARRIER_FLOWS = f"""
    SELECT plan_type, carrier_name AS from_carrier, to_carrier, count(*) AS handovers,
        count(*) FILTER (next_start - end_date > 7) AS gap_handovers,
        count(*) / sum(count(*)) OVER (PARTITION BY plan_type, carrier_name) AS share
    FROM ({PLAN_TRANSITIONS}) GROUP BY 1, 2, 3
"""

COST_AROUND_SWITCHES = f"""
    WITH switches AS (
        SELECT DISTINCT company_ein, plan_type, next_start AS switch_date
        FROM ({PLAN_TRANSITIONS}) WHERE carrier_name <> to_carrier
    ), sums AS (
        SELECT s.*,
            coalesce(sum(cents) FILTER (service_date - switch_date BETWEEN -90 AND -1), 0) AS was,
            coalesce(sum(cents) FILTER (service_date - switch_date BETWEEN 0 AND 89), 0) AS became
        FROM switches s LEFT JOIN {sql.filter_costed_claims(sql.STANDARDIZED_CLAIMS)} c
            ON s.company_ein = c.company_ein AND plan_type = claim_type
        GROUP BY ALL
    )
    SELECT company_ein, plan_type, switch_date, was / 100 AS cost_before,
        became / 100 AS cost_after, {sql.relative_change("became", "was")} AS pct_change
    FROM sums
"""

COST_BY_CARRIER = f"""
    WITH assigned AS (
        SELECT c.*,
            if(p.row_id IS NULL, '(uncovered)', coalesce({sql.normalize_label("carrier_name")}, '(unnamed)'))
                AS carrier
        FROM {sql.filter_costed_claims(sql.STANDARDIZED_CLAIMS)} c LEFT JOIN {sql.STANDARDIZED_PLANS} p
            ON c.company_ein = p.company_ein AND claim_type = plan_type
                AND service_date BETWEEN start_date AND last_day
        QUALIFY row_number()
            OVER (PARTITION BY c.row_id ORDER BY start_date DESC, p.row_id DESC) = 1
    )
    SELECT carrier, claim_type, date_trunc('month', service_date)::DATE AS service_month,
        count(*) AS claim_count, sum(cents) / 100 AS total_cost
    FROM assigned GROUP BY ALL
"""

UNCOVERED_CLAIMS = f"""
    SELECT c.row_id, c.company_ein, claim_type, service_date,
        CASE WHEN count(p.row_id) = 0 THEN 'no_plan'
            WHEN bool_and(start_date > service_date) THEN 'before_first'
            WHEN bool_and(last_day < service_date) THEN 'after_last'
            ELSE 'between_plans' END AS reason
    FROM {sql.STANDARDIZED_CLAIMS} c LEFT JOIN {sql.STANDARDIZED_PLANS} p
        ON c.company_ein = p.company_ein AND claim_type = plan_type
    WHERE service_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
    HAVING count(*) FILTER (service_date BETWEEN start_date AND last_day) = 0
"""

GAP_COSTS = f"""
    WITH gaps AS (
        SELECT company_ein, plan_type,
            lag(period_end) OVER (PARTITION BY company_ein, plan_type ORDER BY period_start)
                AS gap_start,
            period_start AS gap_end, gap_end - gap_start AS gap_length_days
        FROM ({CONTINUOUS_PERIODS}) QUALIFY gap_length_days > 7
    )
    SELECT g.*, count(cents) AS claim_count, coalesce(sum(cents), 0) / 100 AS exposed_cost
    FROM gaps g LEFT JOIN {sql.filter_costed_claims(sql.STANDARDIZED_CLAIMS)} c
        ON g.company_ein = c.company_ein AND plan_type = claim_type
            AND service_date > gap_start AND service_date < gap_end
    GROUP BY ALL
"""

EXPIRING_PERIODS = f"""
    WITH periods AS ({CONTINUOUS_PERIODS})
    SELECT company_ein, plan_type, period_start, period_end, period_end - today AS days_left, (
        SELECT min(later.period_start) FROM periods later
        WHERE later.company_ein = this.company_ein AND later.plan_type = this.plan_type
            AND later.period_start > this.period_end
    ) AS resumes_on
    FROM periods this, (SELECT max(received_on) AS today FROM plans_raw)
    WHERE today BETWEEN period_start AND period_end AND period_end <= today + 60
"""

EXPOSED_EMPLOYEE_DAYS = f"""
    WITH periods AS ({CONTINUOUS_PERIODS}), staff AS (
        SELECT company_ein, email, min(coalesce(start_date::DATE, '-infinity')) AS since
        FROM {sql.VALIDATED_EMPLOYEES} WHERE email IS NOT NULL AND company_ein IS NOT NULL
        GROUP BY ALL
    ), judged AS (
        SELECT DISTINCT company_ein, plan_type FROM staff LEFT JOIN periods USING (company_ein)
    ), exposed AS (
        FROM (SELECT judged.*, DATE '2023-01-01' + range::INT AS day FROM judged, range(1096)) d
        ANTI JOIN periods p ON p.company_ein = d.company_ein AND p.plan_type = d.plan_type
            AND day BETWEEN period_start AND coalesce(period_end, 'infinity')
    )
    SELECT company_ein, coalesce(plan_type, '(none)') AS plan_type,
        date_trunc('month', day)::DATE AS month, count(DISTINCT day)::INT AS exposed_days,
        count(DISTINCT email) AS employees, count(*) AS employee_days
    FROM exposed JOIN staff USING (company_ein) WHERE since <= day GROUP BY ALL
"""
