"""Schemas for the three raw sources and their supporting tables."""

from collections.abc import Mapping

# Columns as delivered by source systems. Employee start dates are strings because formats vary.
SOURCE_COLUMNS = {
    "employees": {
        "person_id": "bigint",
        "full_name": "string",
        "title": "string",
        "email": "string",
        "company_ein": "string",
        "start_date": "string",
        "notes": "string",
    },
    "plans": {
        "company_ein": "string",
        "plan_type": "string",
        "carrier_name": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "claims": {
        "claim_id": "bigint",
        "company_ein": "string",
        "service_date": "date",
        "amount": "double",
        "claim_type": "string",
    },
}
SOURCES = tuple(SOURCE_COLUMNS)

# Ingestion metadata: the row's position in its source and the date it was received.
ARRIVAL_COLUMNS = ("row_id", "received_on")

COMPANY_NAMES = "company_ein string, company_name string"
COMPANY_DOMAINS = "company_domain string, company_ein string"
EXPECTED_ROSTER = "company_ein string, expected int"
LOOKUP_FILES = "file_id bigint, received_on date, json_text string"
PROVIDER_RESPONSES = (
    "response_id bigint, company_domain string, http_status int, json_text string"
)
FEED_FILES = "file_id bigint, feed string, received_on date, csv_text string"


def get_raw_columns(source: str) -> dict[str, str]:
    """Return a raw table's column types: `row_id`, the source columns, then `received_on`."""
    return {"row_id": "bigint", **SOURCE_COLUMNS[source], "received_on": "date"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
