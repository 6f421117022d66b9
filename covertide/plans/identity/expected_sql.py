"""DuckDB reference SQL for the expected results of the identity queries."""

from covertide.plans import sql_fragments as sql
from covertide.plans.quality.expected_sql import EIN_CONFLICTS

COMPANY_FAMILIES = f"""
    WITH RECURSIVE conflicts AS (
        FROM ({EIN_CONFLICTS}) WHERE conflict_emails >= 2
            AND stated_ein IN (SELECT company_ein FROM company_names)
            AND domain_ein IN (SELECT company_ein FROM company_names)
    ), links AS MATERIALIZED (
        FROM (
            SELECT stated_ein AS a, domain_ein AS b FROM conflicts
            UNION SELECT domain_ein, stated_ein FROM conflicts
        )
    ), reached (company_ein, relative) AS (
        SELECT company_ein, company_ein FROM company_names
        UNION SELECT company_ein, b FROM reached JOIN links ON relative = a
    )
    SELECT company_ein, min(relative) AS family_ein, count(*) AS family_size,
        (SELECT count(*) FROM links WHERE a = company_ein) AS direct_links
    FROM reached GROUP BY company_ein
"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE people AS MATERIALIZED (
        SELECT row_id, person_id, email FROM {sql.NORMALIZED_EMPLOYEES}
    ), links AS MATERIALIZED (
        FROM (
            SELECT x.row_id AS a, y.row_id AS b FROM people x JOIN people y USING (person_id)
            UNION SELECT x.row_id, y.row_id FROM people x JOIN people y USING (email)
        )
    ), reached (row_id, fellow) AS (
        SELECT row_id, row_id FROM people
        UNION SELECT row_id, b FROM reached JOIN links ON fellow = a
    )
    SELECT r.row_id, min(fellow) AS cluster_id, count(*) AS cluster_rows,
        count(DISTINCT person_id) AS cluster_person_ids, count(DISTINCT email) AS cluster_emails
    FROM reached r JOIN people p ON fellow = p.row_id GROUP BY ALL
"""
