"""Table-driven tests for column expressions. Inputs are synthetic, some intentionally malformed."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from covertide.functions import (
    csv_text,
    identifiers,
    json_text,
    measures,
    spelling,
    times,
)
from tests.support import create_df, collect_sorted_rows, settings


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def entries(text):
    object_entries = json_text.get_object_entries(json_text.parse_json_object(text))
    return F.transform(
        object_entries, lambda entry: F.array(entry["key"], entry["value"])
    )


TEXT_CASES = {
    identifiers.normalize_email: {
        "\u00a0 ÉVA@Shop ": "éva@shop",
        "\tKim@x": "\tkim@x",
        " ": "",
    },
    identifiers.clean_email: {
        " Kim@Shop.EXAMPLE\t": "kim@shop.example",
        "kim@shop.example\n": "kim@shop.example",
        "a%b+c@d-e.fg": "a%b+c@d-e.fg",
        "a@b": None,
        "a b@c.de": None,
        "a@@c.de": None,
        "é@c.de": None,
    },
    identifiers.loose_email_domain: {
        "a@b@c.de": "b@c.de",
        "@a@b": "a@b",
        "@c.de": None,
        "a@": None,
        "a@\n": "\n",
    },
    identifiers.compact_ein: {
        "45 - 6789012": "45-6789012",
        "4\u00a05\t": "45",
        " \n": None,
    },
    identifiers.standard_ein: {
        "EIN 45 6789012": "45-6789012",
        "1234567890": None,
        "": None,
    },
    identifiers.clean_ein: {
        "456789012": "45-6789012",
        "45-6789012\n": "45-6789012",
        "\u2003 123 ": "123",
        "４56789012": "４56789012",
        "": None,
    },
    identifiers.without_top_level_domain: {
        "shop.co.example": "shop.co",
        "shop": "shop",
        "a.shop.": "a.shop.",
        ".example": "",
    },
    times.parse_utc: {
        "2024-03-10": utc(2024, 3, 10),
        " 2024-03-10\t": utc(2024, 3, 10),
        "2024/03/04": utc(2024, 3, 4),
        "03/04/2024": utc(2024, 3, 4),
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00Z": utc(2024, 3, 10, 2, 30),
        "2024-01-01T00:00:00+05:30": utc(2023, 12, 31, 18, 30),
        "2024-01-01T00:00:00-18:00": utc(2024, 1, 1, 18),
        "0001-01-02": utc(1, 1, 2),
        "2024-01-01T00:00:00+18:01": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01Z": None,
        "2024-02-30": None,
        "0000-01-01": None,
        "01/01/0000": None,
        "2024-1-1": None,
        "2024": None,
        "today": None,
    },
    times.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        " 2024-01-01": None,
    },
    csv_text.split_records: {
        '\ufeffa,b\r\n\r\n"x\n\ny",2\n""\n': ["a,b", '"x\n\ny",2', '""'],
        '5" pipe,1\n6" pipe,2': ['5" pipe,1', '6" pipe,2'],
        "": [],
    },
    csv_text.split_fields: {
        ",a,": ["", "a", ""],
        '"a,""b""",,"",c\\': ['a,"b"', "", "", "c\\"],
        '"\\",x': ["\\", "x"],
    },
    csv_text.parse_integer: {
        "-007": -7,
        "12.0": None,
        "+1": None,
        "1" * 19: None,
        "1\n": None,
    },
    csv_text.parse_number: {
        "-1.50": -1.5,
        "1.": None,
        ".5": None,
        "1e3": None,
        "$1,200.50": None,
    },
    entries: {
        '{"a": "1", "a": 2, "b": 1.0, "c": true, "d": "true", "e": [1]}': [
            *(["a", "1"], ["a", "2"], ["b", None]),
            *(["c", None], ["d", "true"], ["e", None]),
        ],
        '{"q\\"": "\\u00e9\\\\", "": ""}': [['q"', "é\\"], ["", ""]],
        " {} ": [],
        '{"a": "b': None,
        '{"a": 1} and more': None,
        '{"a": 1},{"end": 0}]': None,
        "[{}]": None,
        "null": None,
    },
    spelling.fold_letters: {"Søren ÅSE Nguyễn": "soren ase nguyen", "e\u0301": "e"},
}
NUMBER_CASES = {
    measures.to_cents: {
        0.29: 29,
        1.005: 101,
        2.675: 268,
        -0.005: -1,
        0.004: 0,
        1e15: 10**17,
    },
    measures.finite_or_null: {-1.5: -1.5, float("nan"): None, float("-inf"): None},
    measures.severity: {
        -0.1999: "Low",
        0.2: "Medium",
        -0.5: "High",
        1.0: "High",
        1.0001: "Critical",
        None: "Unknown",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function", TEXT_CASES | NUMBER_CASES, ids=lambda func: func.__name__
)
def test_column_function_returns_expected_values(spark, function, ansi):
    cases = {None: None, **(TEXT_CASES | NUMBER_CASES)[function]}
    dtype = "string" if function in TEXT_CASES else "double"
    input_df = create_df(
        spark, f"number int, value {dtype}", list(enumerate(cases))
    ).repartition(1)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = collect_sorted_rows(
            input_df.select("number", function(F.col("value")).alias("result"))
        )
    assert {list(cases)[index]: result for index, result in results} == cases


@pytest.mark.parametrize("clean", [identifiers.clean_email, identifiers.clean_ein])
def test_cleaning_is_idempotent(spark, clean):
    rows = [(text,) for cases in TEXT_CASES.values() for text in cases]
    cleaned_df = create_df(spark, "value string", rows).select(
        clean("value").alias("value")
    )
    assert collect_sorted_rows(
        cleaned_df.select(clean("value"))
    ) == collect_sorted_rows(cleaned_df)


def test_long_strings_are_parsed_without_truncation(spark):
    note = 'a "quoted", line\n' * 20_000
    rows = [
        (
            'id,note\n1,"' + note.replace('"', '""') + '"',
            '{"k": "' + '\\"x' * 100_000 + '"}',
        )
    ]
    result_df = create_df(spark, "csv string, json string", rows).select(
        csv_text.split_fields(csv_text.split_records("csv")[1])[1].alias("note"),
        entries("json")[0][1].alias("value"),
    )
    assert collect_sorted_rows(result_df) == [(note, '"x' * 100_000)]


def test_edit_keys_overlap_exactly_when_edit_distance_is_one(spark):
    words = [
        "",
        "a",
        "b",
        "ab",
        "ba",
        "aa",
        "aab",
        "aba",
        "abc",
        "abcd",
        "acbd",
        "xabc",
    ]
    words_df = create_df(spark, "word string", [(word,) for word in words])
    keys_by_word = dict(
        words_df.select("word", spelling.one_edit_keys(F.col("word"))).collect()
    )
    pairs_df = create_df(
        spark, "a string, b string", [(a, b) for a in words for b in words if a < b]
    )
    for a, b, distance in pairs_df.select("a", "b", F.levenshtein("a", "b")).collect():
        assert bool(set(keys_by_word[a]) & set(keys_by_word[b])) == (distance == 1), (
            a,
            b,
        )
