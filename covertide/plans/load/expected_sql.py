"""DuckDB reference queries for the expected results of cleaning, validation and enrichment."""

from covertide.plans import sql_fragments as sql

DOMAIN_ENRICHMENT = f"""
    SELECT company_domain, coalesce(call_no, 3)::INT AS attempts,
        call_no IS NOT NULL AS from_provider, {sql.ENRICHMENT_COLUMNS}
    FROM (SELECT DISTINCT company_domain FROM {sql.NORMALIZED_EMPLOYEES} WHERE email IS NOT NULL)
    LEFT JOIN {sql.SUCCESSFUL_RESPONSES} USING (company_domain)
"""

CLEAN_EMPLOYEES = f"""
    WITH kept AS (
        SELECT {sql.EMPLOYEE_COLUMNS}, 'employees' AS __source__,
            min(row_id)::VARCHAR AS __rowid__, company_domain
        FROM {sql.VALIDATED_EMPLOYEES}
        WHERE email IS NOT NULL AND company_ein IS NOT NULL GROUP BY ALL
    )
    SELECT kept.*, {sql.ENRICHMENT_COLUMNS} FROM kept LEFT JOIN {sql.SUCCESSFUL_RESPONSES} USING (company_domain)
"""

CLEAN_PLANS = f"""
    SELECT {sql.PLAN_COLUMNS}, 'plans' AS __source__, min(row_id)::VARCHAR AS __rowid__,
        NULL::VARCHAR AS company_domain, {sql.DEFAULT_ENRICHMENT_COLUMNS}
    FROM {sql.VALIDATED_PLANS} WHERE company_ein IS NOT NULL GROUP BY {sql.PLAN_COLUMNS}
"""

CLEAN_CLAIMS = f"""
    SELECT {sql.CLAIM_COLUMNS}, 'claims' AS __source__, min(row_id)::VARCHAR AS __rowid__,
        NULL::VARCHAR AS company_domain, {sql.DEFAULT_ENRICHMENT_COLUMNS}
    FROM {sql.VALIDATED_CLAIMS} WHERE company_ein IS NOT NULL GROUP BY {sql.CLAIM_COLUMNS}
"""

CLEAN_TABLE = f"""
    ({CLEAN_EMPLOYEES}) UNION ALL BY NAME ({CLEAN_PLANS}) UNION ALL BY NAME ({CLEAN_CLAIMS})
"""

ERROR_LOG = f"""
    WITH checked AS {sql.VALIDATED_ROWS}
    SELECT source, row_id::VARCHAR AS row_id, 'email' AS field,
        'invalid_or_missing_email' AS error_reason
    FROM checked WHERE bad_email
    UNION ALL
    SELECT source, row_id::VARCHAR, 'company_ein', 'missing_ein_infer_failed'
    FROM checked WHERE no_ein
"""
