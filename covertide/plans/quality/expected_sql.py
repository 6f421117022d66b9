"""DuckDB reference SQL for the expected results of the data quality queries."""

from covertide.plans import sql_fragments as sql
from covertide.plans.roster.expected_sql import ROSTER_IDENTIFIERS
from covertide.schemas import SOURCE_COLUMNS


def _build_profile_sql(source: str, column: str, dtype: str) -> str:
    string_metrics = "NULL::BIGINT AS blank_count, NULL::BIGINT AS max_length"
    if dtype == "string":
        string_metrics = (
            f"count(*) FILTER ({sql.strip(column)} = '') AS blank_count, "
            f"max(length({column})) AS max_length"
        )
    return f"""
        SELECT '{source}' AS source, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
            coalesce(max(copies), 0) AS top_count, {string_metrics}
        FROM (SELECT *, count({column}) OVER (PARTITION BY {column}) AS copies FROM {source}_raw)
    """


IDENTIFIER_FORMS = f"""
    SELECT row_id, email_norm, roster_domain, email AS email_clean, company_domain, ein_compact,
        company_ein AS ein_clean
    FROM ({ROSTER_IDENTIFIERS}) JOIN {sql.NORMALIZED_EMPLOYEES} USING (row_id)
"""

PARSED_START_DATES = f"""
    SELECT row_id, {sql.parse_timestamp("start_date")} AS start_at,
        CASE WHEN start_at IS NOT NULL THEN 'parsed'
            WHEN coalesce({sql.strip("start_date")}, '') = '' THEN 'missing'
            ELSE 'unreadable' END AS parse_status
    FROM employees_raw
"""

DELIVERY_QUALITY = f"""
    SELECT source, received_on, count(*) AS input_rows,
        count(*) FILTER (bad_email OR no_ein) AS failed_rows,
        count(*) FILTER (bad_email) + count(*) FILTER (no_ein) AS error_count,
        error_count > 0 AS has_errors
    FROM {sql.VALIDATED_ROWS} GROUP BY 1, 2
"""

_RAW_ROW_RANKS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, row_id,
        dense_rank() OVER (ORDER BY {", ".join(columns)}) AS sent FROM {source}_raw"""
    for source, columns in SOURCE_COLUMNS.items()
)
DROPPED_DUPLICATES = f"""
    SELECT source, row_id, first(row_id) OVER equals AS kept_row_id,
        received_on - first(received_on) OVER equals AS days_apart,
        sent = first(sent) OVER equals AS verbatim
    FROM {sql.VALIDATED_ROWS} JOIN ({_RAW_ROW_RANKS}) USING (source, row_id)
    WHERE NOT (bad_email OR no_ein)
    WINDOW equals AS (PARTITION BY source, content ORDER BY row_id)
    QUALIFY row_id <> kept_row_id
"""

COLUMN_PROFILES = " UNION ALL ".join(
    _build_profile_sql(source, column, dtype)
    for source, columns in SOURCE_COLUMNS.items()
    for column, dtype in columns.items()
)

EIN_CONFLICTS = f"""
    SELECT company_domain, e.company_ein AS stated_ein, d.company_ein AS domain_ein,
        count(*) AS conflict_rows, count(DISTINCT email) AS conflict_emails
    FROM {sql.NORMALIZED_EMPLOYEES} e JOIN company_domains d USING (company_domain)
    WHERE e.company_ein <> d.company_ein GROUP BY ALL
"""

UNKNOWN_EMPLOYERS = rf"""
    WITH stated AS (
        SELECT source, received_on, {sql.clean_ein("company_ein")} AS company_ein FROM (
            SELECT 'employees' AS source, company_ein, received_on FROM employees_raw
            UNION ALL SELECT 'plans', company_ein, received_on FROM plans_raw
            UNION ALL SELECT 'claims', company_ein, received_on FROM claims_raw
        )
    )
    SELECT company_ein, regexp_full_match(company_ein, '\d\d-\d{{7}}') AS well_formed,
        count(*) FILTER (source = 'employees') AS employee_rows,
        count(*) FILTER (source = 'plans') AS plan_rows,
        count(*) FILTER (source = 'claims') AS claim_rows, min(received_on) AS first_received_on
    FROM stated ANTI JOIN company_names USING (company_ein)
    WHERE company_ein IS NOT NULL GROUP BY 1
"""

DOMAIN_LOOKUP = f"FROM {sql.lookup()}"

NAMES_FROM_DOMAINS = """
    SELECT company_domain, company_ein,
        if(len(labels) = 1 OR labels[-1] = '', company_domain, array_to_string(labels[:-2], '.'))
            AS company_name
    FROM (SELECT *, string_split(company_domain, '.') AS labels FROM company_domains)
"""

UNKNOWN_DOMAIN_ROWS = f"""
    SELECT company_domain AS unknown_domain, count(*) AS employee_rows
    FROM {sql.NORMALIZED_EMPLOYEES} ANTI JOIN company_domains USING (company_domain)
    WHERE email IS NOT NULL GROUP BY ALL
"""

# DuckDB's edit distance counts bytes, so replace each non-ASCII character with a single byte first.
DOMAIN_SUGGESTIONS = f"""
    SELECT unknown_domain, company_domain AS suggested_domain,
        if(ends_with(unknown_domain, '.' || company_domain), 'subdomain', 'typo') AS match_kind,
        company_ein, count(*) OVER (PARTITION BY unknown_domain) AS candidates, employee_rows
    FROM ({UNKNOWN_DOMAIN_ROWS}), company_domains
    WHERE match_kind = 'subdomain'
        OR levenshtein(unknown_domain, regexp_replace(company_domain, '[^ -~]', '?', 'g')) = 1
    QUALIFY row_number() OVER (
        PARTITION BY unknown_domain
        ORDER BY if(match_kind = 'subdomain', -length(company_domain), 1), company_domain
    ) = 1
"""

MAJORITY_EINS = rf"""
    WITH tally AS (
        SELECT company_domain, company_ein AS proposed_ein, count(DISTINCT email) AS votes,
            votes / sum(votes) OVER (PARTITION BY company_domain) AS confidence
        FROM {sql.NORMALIZED_EMPLOYEES}
        WHERE email IS NOT NULL AND regexp_full_match(company_ein, '\d\d-\d{{7}}') GROUP BY 1, 2
    )
    SELECT tally.*,
        CASE WHEN company_ein IS NULL THEN 'new' WHEN company_ein = proposed_ein THEN 'agrees'
            ELSE 'disagrees' END AS lookup_status
    FROM tally LEFT JOIN {sql.lookup()} USING (company_domain)
    WHERE votes >= 3 AND confidence > 0.5
"""

DOMAIN_LIST_DIFFERENCES = f"""
    SELECT company_domain, d.company_ein AS register_ein, l.company_ein AS lookup_ein,
        count(e.row_id) AS employee_rows,
        CASE WHEN register_ein IS NULL THEN 'lookup_only'
            WHEN lookup_ein IS NULL THEN 'register_only' ELSE 'different_ein' END AS difference
    FROM company_domains d FULL JOIN {sql.lookup()} l USING (company_domain)
    LEFT JOIN {sql.NORMALIZED_EMPLOYEES} e USING (company_domain)
    WHERE d.company_ein IS DISTINCT FROM l.company_ein GROUP BY 1, 2, 3
"""

FUTURE_CURSORS = f"""
    SELECT source, row_id, received_on, cursor_at, cursor_at::DATE - received_on AS days_ahead
    FROM {sql.VALIDATED_ROWS} WHERE days_ahead > 366
"""

LOOKUP_FILE_IMPACT = f"""
    WITH entries AS (FROM {sql.lookup()}), needy AS (
        SELECT company_domain, entries.company_ein, file_id AS winner
        FROM {sql.NORMALIZED_EMPLOYEES} e LEFT JOIN entries USING (company_domain)
        WHERE email IS NOT NULL AND e.company_ein IS NULL
    ), files AS (
        SELECT *, {sql.json_object("json_text")} IS NOT NULL AS readable FROM lookup_files
    )
    SELECT file_id, readable,
        (SELECT count(*) FROM entries WHERE entries.file_id = files.file_id) AS domains_in_force,
        (SELECT count(company_ein) FROM needy WHERE winner = file_id) AS inferred_rows,
        (
            SELECT count(*) FROM needy WHERE NOT readable AND company_ein IS NULL AND contains(
                ' ' || lower(regexp_replace(json_text, '[^A-Za-z0-9.-]', ' ', 'g')) || ' ',
                ' ' || company_domain || ' '
            )
        ) AS rows_at_stake
    FROM files
"""
