"""DuckDB reference queries for the roster jobs."""

from covertide.plans import sql_fragments as sql

ROSTER_IDENTIFIERS = rf"""
    SELECT row_id, received_on,
        lower(regexp_replace(email, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')) AS email_norm,
        if(email_norm LIKE '%_@_%', substr(email_norm, instr(email_norm, '@') + 1), NULL)
            AS roster_domain,
        nullif(regexp_replace(company_ein, '{sql.WHITE_SPACE}', '', 'g'), '') AS ein_compact
    FROM employees_raw
"""

ROSTER_MEMBERS = f"""
    FROM (
        SELECT coalesce(company_ein, ein_compact) AS company_ein, email_norm, received_on
        FROM ({ROSTER_IDENTIFIERS}) LEFT JOIN company_domains ON roster_domain = company_domain
    ) WHERE company_ein IS NOT NULL AND email_norm IS NOT NULL
"""

RECONCILED_ROSTER = f"""
    SELECT company_ein, company_name, expected, count(DISTINCT email_norm) AS observed,
        {sql.relative_change("nullif(observed, 0)", "expected")} AS pct_diff,
        {sql.severity("pct_diff")} AS severity
    FROM expected_roster JOIN company_names USING (company_ein)
    LEFT JOIN ({ROSTER_MEMBERS}) USING (company_ein)
    GROUP BY 1, 2, 3
"""

HEADCOUNTS_BY_SOURCE = f"""
    WITH loaded AS (
        SELECT company_ein, count(DISTINCT email) AS people
        FROM {sql.VALIDATED_EMPLOYEES} WHERE email IS NOT NULL GROUP BY ALL
    )
    SELECT company_ein, expected, observed AS roster_observed, severity AS roster_severity,
        coalesce(people, 0) AS clean_observed,
        {sql.severity(sql.relative_change("people", "expected"))} AS clean_severity,
        if(regexp_full_match(enrich_headcount, '[0-9]{{1,9}}'), enrich_headcount, NULL)::BIGINT
            AS provider_headcount
    FROM ({RECONCILED_ROSTER}) LEFT JOIN loaded USING (company_ein)
    LEFT JOIN {sql.COMPANY_ENRICHMENT} USING (company_ein)
"""

# Exact values of the counts that the HyperLogLog sketches estimate.
EXACT_HEADCOUNTS = f"""
    SELECT company_ein, coalesce(year(received_on)::VARCHAR, 'all') AS period,
        count(*) AS employee_rows, count(DISTINCT email_norm) AS emails
    FROM ({ROSTER_MEMBERS}) GROUP BY company_ein, ROLLUP (year(received_on))
"""
