"""DuckDB reference queries for the models whose expected results can be computed exactly."""

from covertide.plans import sql_fragments as sql

UNUSUALLY_LARGE_CLAIMS = f"""
    WITH typed AS (
        SELECT *, ln(amount) AS y, avg(ln(amount)) OVER (PARTITION BY claim_type) AS type_level
        FROM {sql.STANDARDIZED_CLAIMS} WHERE isfinite(amount) AND amount > 0
    ), levelled AS (
        SELECT *, type_level + sum(y - type_level) OVER company / (count(*) OVER company + 10)
            AS usual
        FROM typed WINDOW company AS (PARTITION BY company_ein)
    ), spread AS (
        SELECT *, sqrt(avg((y - usual) ** 2) OVER (PARTITION BY claim_type)) AS rms FROM levelled
    )
    SELECT row_id, company_ein, claim_type, amount, exp(usual) AS usual_amount,
        (y - usual) / rms AS score
    FROM spread WHERE rms >= 0.000001 AND score > 3
"""

COST_TRENDS = f"""
    WITH monthly AS (
        SELECT company_ein, date_trunc('month', service_date)::DATE AS month, sum(cents) AS cents
        FROM {sql.filter_costed_claims(sql.standardize_rows("claims_raw"))}
        WHERE received_on - service_date BETWEEN 0 AND 730 GROUP BY ALL
    ), calendar AS (
        SELECT company_ein, min(month) AS first_month,
            unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM monthly GROUP BY company_ein
    ), series AS (
        SELECT *, date_diff('month', first_month, month) AS x, coalesce(cents, 0) / 100 AS y
        FROM calendar LEFT JOIN monthly USING (company_ein, month)
    )
    SELECT company_ein, first_month, count(*)::INT AS months, avg(y) AS mean_cost,
        regr_slope(y, x) AS slope, if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
    FROM series GROUP BY 1, 2 HAVING months >= 3
"""
