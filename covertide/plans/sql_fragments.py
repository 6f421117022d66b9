"""Shared DuckDB SQL fragments for each package's `expected_sql` module.

The reference queries define expected results over views named after the tables, favouring clarity
over scalability. Tests compare the Spark jobs against them; no job depends on them.
"""

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
CLAIM_COLUMNS = "claim_id, company_ein, service_date, amount, claim_type"
PLAN_COLUMNS = "company_ein, plan_type, carrier_name, start_date, end_date"
EMPLOYEE_COLUMNS = "person_id, full_name, title, email, company_ein, start_date, notes"
DEFAULT_ENRICHMENT_COLUMNS = (
    "'Unknown' AS enrich_industry, NULL::VARCHAR AS enrich_revenue, "
    "NULL::VARCHAR AS enrich_headcount"
)


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def normalize_label(expr: str) -> str:
    return f"lower(trim({expr}, ' '))"


def standard_ein(expr: str) -> str:
    digits = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({digits}) = 9 THEN left({digits}, 2) || '-' || right({digits}, 7) END"


def clean_ein(expr: str) -> str:
    return f"coalesce({standard_ein(expr)}, nullif({strip(expr)}, ''))"


def clean_email(expr: str) -> str:
    normalized = f"lower({strip(expr)})"
    pattern = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"
    return (
        f"CASE WHEN regexp_full_match({normalized}, '{pattern}') THEN {normalized} END"
    )


def parse_timestamp(expr: str) -> str:
    expr = strip(expr)
    tz = r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?"
    offset_minutes = (
        f"(TRY_CAST({expr}[21:22] AS INT) * 60 + TRY_CAST({expr}[24:25] AS INT))"
        f" * if({expr}[20] = '-', -1, 1)"
    )
    return rf"""CASE
        WHEN regexp_matches({expr}, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d|\d{{4}}/\d\d/\d\d')
            THEN try_strptime(replace({expr}, '/', '-'), '%Y-%m-%d')
        WHEN regexp_full_match({expr}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({expr}, '%m/%d/%Y')
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){{2}}{tz}')
            THEN TRY_CAST({expr}[1:19] AS TIMESTAMP) - to_minutes(coalesce({offset_minutes}, 0))
    END"""


def relative_change(value: str, baseline: str) -> str:
    return f"({value} - {baseline})::DOUBLE / nullif({baseline}, 0)"


def severity(pct_diff: str) -> str:
    return f"""CASE (abs({pct_diff}) >= 0.2::DOUBLE)::INT + (abs({pct_diff}) >= 0.5)::INT
            + (abs({pct_diff}) > 1)::INT
        WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' WHEN 2 THEN 'High' WHEN 3 THEN 'Critical'
        ELSE 'Unknown' END"""


def json_object(expr: str) -> str:
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def enrichment_column(key: str, default: str = "NULL::VARCHAR") -> str:
    """Return SQL that extracts `key` from the JSON object in `answer` as `enrich_<key>`."""
    return f"""CASE
        WHEN json_type(answer, '$.{key}') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(answer, '$.{key}')
        WHEN json_type(answer, '$.{key}') IS NULL THEN {default}
    END AS enrich_{key}"""


def standardize_rows(table: str, *label_columns: str) -> str:
    """Return SQL that normalises the EIN and label columns, then drops rows where any is null."""
    replacements = [f"{standard_ein('company_ein')} AS company_ein"]
    replacements += [
        f"{normalize_label(column)} AS {column}" for column in label_columns
    ]
    not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in ("company_ein", *label_columns)
    )
    return f"(FROM (SELECT * REPLACE ({', '.join(replacements)}) FROM {table}) WHERE {not_null})"


def filter_costed_claims(claims: str) -> str:
    """Return SQL for claims with a service date and finite amount, adding the amount in `cents`."""
    return f"""(
        SELECT *, (TRY_CAST(amount::VARCHAR AS DECIMAL(20, 2)) * 100)::BIGINT AS cents
        FROM {claims} WHERE service_date IS NOT NULL AND isfinite(amount)
    )"""


def filter_covering_plans(plans: str) -> str:
    """Return SQL for plans covering at least one day, with an infinite `last_day` if open-ended."""
    return f"""(
        SELECT *, coalesce(end_date, 'infinity'::DATE) AS last_day
        FROM {plans} WHERE start_date <= coalesce(end_date, 'infinity'::DATE)
    )"""


def lookup(files_table: str = "lookup_files") -> str:
    value = "if(type IN ('VARCHAR', 'BIGINT', 'UBIGINT'), value ->> '$', NULL)"
    return f"""(
        WITH entries AS MATERIALIZED (
            SELECT file_id, id, key, {value} AS ein
            FROM {files_table}, json_each(coalesce({json_object("json_text")}, '{{}}'))
        )
        SELECT lower({strip("key")}) AS company_domain,
            last({clean_ein("ein")} ORDER BY file_id, id) AS company_ein, max(file_id) AS file_id
        FROM entries GROUP BY 1
    )"""


def validate_employees(lookup_table: str) -> str:
    """Return SQL for all employee rows, with values cleaned and missing EINs inferred by domain."""
    return f"""(
        SELECT e.* REPLACE (coalesce(e.company_ein, l.company_ein) AS company_ein)
        FROM {NORMALIZED_EMPLOYEES} e LEFT JOIN {lookup_table} l USING (company_domain)
    )"""


STANDARDIZED_CLAIMS = standardize_rows("claims_raw", "claim_type")
STANDARDIZED_PLANS = filter_covering_plans(standardize_rows("plans_raw", "plan_type"))

NORMALIZED_EMPLOYEES = f"""(
    SELECT *, split_part(email, '@', 2) AS company_domain FROM (
        SELECT * REPLACE (
            {clean_email("email")} AS email,
            {clean_ein("company_ein")} AS company_ein,
            {parse_timestamp("start_date")} AS start_date
        ) FROM employees_raw
    )
)"""
VALIDATED_EMPLOYEES = validate_employees(lookup())
VALIDATED_PLANS = f"""(
    SELECT * REPLACE (
        {clean_ein("company_ein")} AS company_ein, start_date::TIMESTAMP AS start_date
    ) FROM plans_raw
)"""
VALIDATED_CLAIMS = f"""(
    SELECT * REPLACE (
        {clean_ein("company_ein")} AS company_ein,
        service_date::TIMESTAMP AS service_date,
        if(isfinite(amount), amount, NULL) AS amount
    ) FROM claims_raw
)"""

# All rows from the three sources, with their cursor, validation flags and deduplication key.
VALIDATED_ROWS = f"""(
    SELECT 'employees' AS source, row_id, received_on, company_ein, company_domain,
        start_date AS cursor_at, email IS NULL AS bad_email, company_ein IS NULL AS no_ein,
        dense_rank() OVER (ORDER BY {EMPLOYEE_COLUMNS}) AS content
    FROM {VALIDATED_EMPLOYEES}
    UNION ALL
    SELECT 'plans', row_id, received_on, company_ein, NULL, start_date, false, company_ein IS NULL,
        dense_rank() OVER (ORDER BY {PLAN_COLUMNS})
    FROM {VALIDATED_PLANS}
    UNION ALL
    SELECT 'claims', row_id, received_on, company_ein, NULL, service_date, false,
        company_ein IS NULL, dense_rank() OVER (ORDER BY {CLAIM_COLUMNS})
    FROM {VALIDATED_CLAIMS}
)"""
DISTINCT_CLAIMS = f"""(
    SELECT DISTINCT claim_id, company_ein, service_date::DATE AS service_date, amount, claim_type
    FROM {VALIDATED_CLAIMS} WHERE company_ein IS NOT NULL
)"""

# The first successful provider call per domain, assuming unlimited retries.
FIRST_SUCCESS = f"""(
    SELECT company_domain, min(call_no) AS call_no, arg_min(answer, call_no) AS answer FROM (
        SELECT *, {json_object("json_text")} AS answer,
            row_number() OVER (PARTITION BY company_domain ORDER BY response_id) AS call_no
        FROM provider_responses
    ) WHERE http_status = 200 AND answer IS NOT NULL GROUP BY ALL
)"""
SUCCESSFUL_RESPONSES = f"(FROM {FIRST_SUCCESS} WHERE call_no <= 3)"
ENRICHMENT_COLUMNS = ", ".join(
    [
        enrichment_column("industry", "'Unknown'"),
        enrichment_column("revenue"),
        enrichment_column("headcount"),
    ]
)
COMPANY_ENRICHMENT = f"""(
    SELECT company_ein, {ENRICHMENT_COLUMNS}
    FROM (SELECT company_ein, min(company_domain) AS company_domain FROM company_domains GROUP BY 1)
    LEFT JOIN {SUCCESSFUL_RESPONSES} USING (company_domain)
)"""
