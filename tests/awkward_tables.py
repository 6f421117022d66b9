"""Small edge-case tables with frequent ties, boundary values and dirty data.

All data is synthetic, including the deliberately malformed JSON and CSV text.
Values are drawn from short lists to produce every kind of conflict the jobs must resolve.
"""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from covertide import schemas
from tests.support import create_arrow_table, day

EINS = [f"{number}0-000000{number}" for number in range(1, 9)]
DIRTY_EINS = [
    *(
        None,
        "",
        " \t",
        "\u00a0\u2003",
        "pending",
        " pending",
        "Pending",
        "12-345",
        "1234567890",
    ),
    *(
        "100000001",
        "EIN 20 0000002",
        "30-0000003\n",
        " 40 - 0000004\u00a0",
        "５0-0000005",
    ),
]
DOMAINS = [
    "ash.example",
    "elm.example",
    "elk.example",
    "hq.elm.example",
    "oak.test",
    "yew.co.test",
]
UNMATCHED_DOMAINS = [
    *("el.example", "elx.example", "eelm.example", "lem.example", "a.hq.elm.example"),
    *(".elm.example", "xelm.example", "mail.test", "oak.tests", "unrelated.example"),
]
DIRTY_EMAILS = [
    *(
        None,
        "",
        " ",
        "no email",
        "@elm.example",
        "kim@",
        "@a@elm.example",
        "a@b@elm.example",
    ),
    *(
        "Éva@elm.example",
        "kim@elm",
        "kim@elm.e",
        "kim@elm.example\n",
        "\tkim@oak.test",
        "a@\nb",
    ),
]
PLAN_TYPES = (
    ["Medical"] * 6 + ["Dental"] * 3 + ["MEDICAL", "medical ", "Dental\t", "", None]
)
CARRIERS = ["Alder", "Alder", "alder ", "Birch", 'Cedar, "Ltd"', "Élan", "", None]
START_DATES = [
    *(
        "2023-12-31",
        "2024-07-01",
        "2024/07/02",
        "07/01/2024",
        " 2025-02-03\t",
        "2024-02-29",
    ),
    *("2024-07-01 00:00:01", "2024-06-30T23:30:00-01:00", "2024-07-01T05:30:00+05:30"),
    *(
        "2024-03-10T02:30:00",
        "2024-01-31T23:59:59Z",
        "2024-05-05 10:00:00+18:00",
        "1969-12-31",
    ),
    *(
        "2024-05-05 10:00:00+18:01",
        "2023-02-29",
        "0000-01-01",
        "13/01/2024",
        "2024-1-5",
        "soon",
    ),
    *(
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01T10:00",
        "",
        "\u00a0",
        None,
    ),
]
NOTES = [
    None,
    None,
    "",
    "a,b",
    'said "so"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    " 確認 ",
]
AMOUNTS = [
    *(
        10.0,
        10.0,
        20.0,
        25.0,
        25.0,
        100.0,
        300.0,
        0.1,
        0.2,
        1.005,
        2.675,
        0.004,
        0.005,
        99999.99,
    ),
    *(
        0.0,
        -0.0,
        -10.0,
        -100.0,
        -0.005,
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
    ),
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    '{"a": "b',
    '{"a": 1} tail',
    "{'a': 1}",
    "{},{}",
    "<html>",
]
FEED_HEADERS = [
    *[list(columns) for columns in schemas.SOURCE_COLUMNS.values()],
    ["email", "hire_date", "updated_at"],
    ["amount", "amount", "Billed_AT", "company_ein"],
    ["plan_type", "Start_Date", " end_date"],
    ["company_ein"],
    ["claim_id", "", "a,b", "posted_date", "claim_date"],
]
FEED_NULL_LIKE_VALUES = ["", "NA", "N/A", "NULL", "null", "NaN", "na", " NA"]
FEED_NUMBERS = [
    "1",
    "1",
    "-7",
    "007",
    "12.0",
    "-0.5",
    "1.",
    "+1",
    "1e3",
    "$1,200.50",
    "9" * 19,
]


def build_tables(seed: int) -> dict[str, tuple[str, list]]:
    """Return each table's schema and generated rows, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def inject_noise(edge_cases: list, default, probability: float = 0.15):
        return pick(edge_cases) if rng.random() < probability else default

    def make_ein():
        return inject_noise(DIRTY_EINS, pick(EINS[: pick([1, 4, 8])]), 0.25)

    def make_email():
        local_part = f"{pick(['kim', 'a.b+c'])}{rng.randrange(9)}"
        address = f"{local_part}@{inject_noise(UNMATCHED_DOMAINS, pick(DOMAINS))}"
        return inject_noise(
            DIRTY_EMAILS, inject_noise([f"\u00a0{address.upper()} "], address)
        )

    def make_arrival_date():
        return inject_noise(
            [day(-1), day(0), day(365), day(366)], day(rng.randrange(-360, 720, 9))
        )

    def make_employee():
        person_id = inject_noise([None], rng.randrange(250))
        name = pick(["Kim Lund", "Lund, Kim", "K. Lund", "Åsa Berg", "", None])
        title = pick(["Cook", "Cook", "cook", None])
        return (
            person_id,
            name,
            title,
            make_email(),
            make_ein(),
            pick(START_DATES),
            pick(NOTES),
        )

    def make_plan():
        start_offset = rng.randrange(-360, 720, 30) + pick([0, 0, 0, 1, 6, 7])
        end_date = day(start_offset + pick([0, 29, 29, 29, 30, 59, 200, -1, -20]))
        end_date = inject_noise([None, date(2099, 12, 31)], end_date, 0.02)
        return (
            make_ein(),
            pick(PLAN_TYPES),
            pick(CARRIERS),
            inject_noise([None], day(start_offset), 0.03),
            end_date,
        )

    def make_claim():
        service_date = day(
            rng.randrange(-360, 720, 90) + pick([-1, 0, 0, 1, 3, 4, 29, 30, 37])
        )
        service_date = inject_noise(
            [None, date(1970, 1, 1), date(1969, 12, 30)], service_date, 0.05
        )
        return (
            inject_noise([None], rng.randrange(900)),
            make_ein(),
            service_date,
            pick(AMOUNTS),
            pick(PLAN_TYPES),
        )

    def make_raw_rows(row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        rows += rng.choices(rows[: count // 10], k=count // 4)
        row_ids = rng.sample(range(-5, 20 * count), len(rows))
        return [
            (row_id, *row, make_arrival_date()) for row_id, row in zip(row_ids, rows)
        ]

    def make_lookup_json():
        values = [f'"{pick(EINS)}"'] * 5 + [
            '" 200000002 "',
            "300000003",
            '""',
            '"true"',
        ]
        values += ["null", "true", "1.0", "[100000001]", '{"a": 1, "a": 2}']
        keys = rng.choices(DOMAINS + UNMATCHED_DOMAINS[:3], k=rng.randrange(5))
        keys = [inject_noise([f"\\u00a0{key.upper()}\\t"], key, 0.3) for key in keys]
        entries = ", ".join(f'"{key}": {pick(values)}' for key in keys)
        return inject_noise(MALFORMED_JSON, f" {{{entries}}}\n", 0.3)

    def make_response_json():
        values = [
            '"Retail"',
            '"Caf\\u00e9"',
            '"12"',
            '"1234567890"',
            "34",
            "5.0",
            "null",
            "[1]",
        ]
        keys = rng.sample(
            ["industry", "revenue", "headcount", "ownership"], rng.randrange(5)
        )
        entries = ", ".join(f'"{key}": {pick(values)}' for key in keys)
        return inject_noise(MALFORMED_JSON, f"{{{entries}}}", 0.4)

    def make_feed_value(column: str) -> str:
        if column in ("person_id", "claim_id", "amount"):
            value = pick(FEED_NUMBERS[: pick([2, 6, 20])])
        elif "date" in column.lower() or column.lower().endswith("_at"):
            value = pick(START_DATES[: pick([2, 12, 30])])
        else:
            value = {"email": make_email(), "company_ein": make_ein()}.get(
                column, pick(NOTES)
            )
        return inject_noise(FEED_NULL_LIKE_VALUES, value or "", 0.1)

    def make_feed_csv():
        header = pick(FEED_HEADERS)
        newline = pick(["\n", "\r\n"])
        buffer = io.StringIO()
        quoting = pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=newline, quoting=quoting)
        buffer.write(pick(["", "", "\ufeff", newline]))
        writer.writerow(header)
        for _ in range(rng.randrange(7)):
            record = [make_feed_value(column) for column in header]
            record = inject_noise([record[:-1], [*record, "extra"]], record)
            writer.writerows([record] * pick([1, 1, 2]))
            buffer.write(inject_noise([newline, f" {newline}"], "", 0.1))
        content = buffer.getvalue()
        return inject_noise(
            [None, "", "\ufeff", newline],
            pick([content, content.removesuffix(newline)]),
        )

    def make_raw_table(source: str, row_factory, count: int):
        return schemas.to_ddl(schemas.get_raw_columns(source)), make_raw_rows(
            row_factory, count
        )

    company_names = ["Ash, Inc.", "Élan", "Élan", 'The "Oak"', "Yew\nHoldings", ""]
    registered_domains = [*DOMAINS, "localhost", "dot.", "élm.example"]
    status_codes = [200, 200, 200, 404, 503, None]
    return {
        "employees_raw": make_raw_table("employees", make_employee, 240),
        "plans_raw": make_raw_table("plans", make_plan, 240),
        "claims_raw": make_raw_table("claims", make_claim, 800),
        "company_names": (schemas.COMPANY_NAMES, list(zip(EINS, company_names))),
        "company_domains": (
            schemas.COMPANY_DOMAINS,
            [(domain, pick(EINS)) for domain in registered_domains],
        ),
        "expected_roster": (
            schemas.EXPECTED_ROSTER,
            [(ein, pick([0, 5, 10, 20, 30, 40])) for ein in rng.sample(EINS, 7)],
        ),
        "lookup_files": (
            schemas.LOOKUP_FILES,
            [
                (file_id, make_arrival_date(), make_lookup_json())
                for file_id in rng.sample(range(99), 24)
            ],
        ),
        "provider_responses": (
            schemas.PROVIDER_RESPONSES,
            [
                (
                    response_id,
                    pick(DOMAINS + UNMATCHED_DOMAINS[:7]),
                    pick(status_codes),
                    make_response_json(),
                )
                for response_id in rng.sample(range(999), 90)
            ],
        ),
        "feed_files": (
            schemas.FEED_FILES,
            [
                (
                    file_id,
                    pick([*schemas.SOURCES, "other"]),
                    make_arrival_date(),
                    make_feed_csv(),
                )
                for file_id in rng.sample(range(999), 150)
            ],
        ),
    }


def write_tables(output_dir: Path, seed: int = 0, empty: bool = False) -> str:
    """Write the tables as Parquet files, with schemas but no rows if `empty` is set."""
    for name, (schema, rows) in build_tables(seed).items():
        pq.write_table(
            create_arrow_table(schema, [] if empty else rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
