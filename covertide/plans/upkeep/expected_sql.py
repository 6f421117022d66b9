"""DuckDB reference queries for the final state of the incrementally maintained tables."""

from covertide.plans import sql_fragments as sql

CURRENT_CLAIMS = f"""
    SELECT claim_id, row_id, company_ein, service_date::DATE AS service_date, amount, claim_type,
        received_on, min(received_on) OVER (PARTITION BY claim_id) AS first_received_on
    FROM {sql.VALIDATED_CLAIMS} WHERE claim_id IS NOT NULL AND company_ein IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_on DESC, row_id DESC) = 1
"""

DUPLICATE_BILLINGS = f"""
    SELECT claim_id, lag(claim_id) OVER charge AS earlier_claim_id, company_ein, service_date,
        cents / 100 AS amount, (service_date - lag(service_date) OVER charge)::INT AS days_apart
    FROM {sql.filter_costed_claims(f"({CURRENT_CLAIMS})")} WHERE claim_type IS NOT NULL AND cents > 0
    WINDOW charge AS (PARTITION BY company_ein, claim_type, cents ORDER BY service_date, claim_id)
    QUALIFY days_apart <= 3
"""

EMPLOYEE_VERSIONS = f"""
    WITH daily AS (
        FROM {sql.NORMALIZED_EMPLOYEES} WHERE person_id IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY person_id, received_on)
    ), changes AS (
        FROM daily QUALIFY [company_ein, email, title] IS DISTINCT FROM
            lag([company_ein, email, title]) OVER (PARTITION BY person_id ORDER BY received_on)
    )
    SELECT person_id, row_number() OVER person::INT AS version_no, company_ein, email, title,
        received_on AS valid_from, lead(received_on) OVER person AS valid_to
    FROM changes WINDOW person AS (PARTITION BY person_id ORDER BY received_on)
"""

RECOVERED_CLAIMS = f"""
    WITH claims AS {sql.VALIDATED_CLAIMS}, marked AS (
        SELECT *, CASE
            WHEN received_on >= '2025-01-01'
                THEN max(service_date) FILTER (received_on < '2025-01-01') OVER ()
            WHEN received_on >= '2024-01-01'
                THEN max(service_date) FILTER (received_on < '2024-01-01') OVER ()
        END AS mark FROM claims
    )
    SELECT min(row_id) AS row_id, claim_id, company_ein, service_date::DATE AS service_date, amount,
        claim_type, if(service_date IS NULL, 'undated', 'late') AS reason
    FROM marked WHERE company_ein IS NOT NULL GROUP BY {sql.CLAIM_COLUMNS}
    HAVING count(*) FILTER (mark IS NULL OR service_date > mark) = 0
"""

_EARLY_LOOKUP = sql.lookup("(FROM lookup_files WHERE received_on < '2024-01-01')")
REPLAYED_REJECTS = f"""
    SELECT row_id, later.email, later.company_ein,
        CASE WHEN later.email IS NULL THEN 'bad_email' WHEN later.company_ein IS NULL THEN 'no_ein'
            ELSE 'released' END AS outcome
    FROM {sql.validate_employees(_EARLY_LOOKUP)} early
    JOIN {sql.VALIDATED_EMPLOYEES} later USING (row_id)
    WHERE early.email IS NULL OR early.company_ein IS NULL
"""

CACHE_RUNS = f"""
    WITH runs AS (
        SELECT DISTINCT year(received_on)::INT AS run_year, company_domain
        FROM {sql.NORMALIZED_EMPLOYEES} WHERE email IS NOT NULL
    ), counted AS (
        SELECT *, call_no + 3
            - 3 * row_number() OVER (PARTITION BY company_domain ORDER BY run_year) AS needed
        FROM runs LEFT JOIN {sql.FIRST_SUCCESS} USING (company_domain)
    )
    SELECT run_year, company_domain,
        CASE WHEN needed < 1 THEN 'cached' WHEN needed <= 3 THEN 'fetched'
            ELSE 'fallback' END AS outcome,
        greatest(least(needed, 3), 0)::INT AS calls, {sql.ENRICHMENT_COLUMNS}
    FROM (SELECT * REPLACE (if(needed <= 3, answer, NULL) AS answer) FROM counted)
"""

WATERMARK_REPAIRS = f"""
    WITH judged AS (
        SELECT *, coalesce(cursor_at::DATE - received_on > 366, false) AS hazard,
            bad_email OR no_ein AS rejected
        FROM {sql.VALIDATED_ROWS}
    ), blocked AS (
        SELECT *, received_on <= coalesce(
            min(received_on) FILTER (hazard) OVER (PARTITION BY source), 'infinity'
        ) AS seen
        FROM judged
    ), repaired AS (
        SELECT *,
            max(cursor_at) FILTER (seen AND NOT hazard) OVER (PARTITION BY source) AS reset_mark,
            min(row_id) FILTER (seen) OVER copies AS first_kept,
            min(row_id) FILTER (NOT hazard) OVER copies AS last_kept
        FROM blocked WINDOW copies AS (PARTITION BY source, content)
    )
    SELECT source, row_id, CASE
            WHEN hazard THEN if(NOT rejected AND row_id = first_kept, 'withdrawn', 'held')
            WHEN rejected THEN 'rejected'
            ELSE if(row_id = last_kept, 'recovered', 'duplicate')
        END AS action, cursor_at, reset_mark
    FROM repaired WHERE hazard OR reset_mark IS NULL OR cursor_at > reset_mark
"""
