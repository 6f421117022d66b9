"""Tests for fuzzy record linkage of employees. All personal data is synthetic."""

from collections import Counter
from math import comb

from pyspark.sql import functions as F

from covertide.functions.identifiers import clean_email
from covertide.operators.ranking import latest_per_key
from covertide.plans.identity.linkage import link_people
from covertide.sources.tables import Tables
from tests.support import EIN_A, EIN_B, EIN_C, raw, collect_sorted_rows


def make_person(name, email=None, **fields):
    return {"full_name": name, "email": email, "start_date": "2020-05-04", **fields}


def assert_linked_groups(spark, groups: list[list[dict]]) -> list[str]:
    """Assert that each group of rows resolves to one person, and return each row's match rule."""
    linked_df = link_people(
        raw(spark, "employees", [row for rows in groups for row in rows])
    )
    expected = []
    for rows in groups:
        expected += [(len(expected), len(rows))] * len(rows)
    actual = sorted(
        collect_sorted_rows(
            linked_df, "row_id", "person_key", "person_rows", "matched_by"
        )
    )
    assert [row[1:3] for row in actual] == expected
    return [row[3] for row in actual]


def test_links_variants_of_same_person_but_not_similar_people(spark):
    groups = [
        [
            make_person("Søren Lindqvist", "soren.lindqvist@shop.example", person_id=1),
            make_person("LINDQVIST, Soren", start_date="05/04/2020"),
            make_person("Lindqvist Soren", company_ein="100000001"),
            make_person("Soren Lindkvist"),
            make_person("Soren Lidnqvist"),
            make_person("S. Lindqvist"),
            make_person(None, "Soren_Lindqvist at shop.example", start_date=None),
            make_person("Soren Berg", person_id=1, company_ein=EIN_B),
        ],
        [
            make_person(
                "Soren Lindqvist", "soren.lindqvist@other.example", company_ein=EIN_B
            )
        ],
        [make_person("Soren Lindqvist", start_date="2011-01-01")],
        [make_person("Maria Okafor", "office@shop.example", person_id=0)],
        [make_person("Martin Okafor", "office@shop.example")],
        [make_person("M. Okafor")],
        [make_person("Wei Zhang", "office@shop.example", person_id=0)],
        [make_person("Al Wu", person_id=2), make_person(None, person_id=2)],
        [make_person("Al Xu")],
        [make_person(None, "office@shop.example")],
        [make_person(None, "office@shop.example")],
    ]
    assert assert_linked_groups(spark, groups)[:9] == [
        *("same_id", "same_name", "same_name", "similar_name", "similar_name"),
        *("initial", "same_name", "same_id", None),
    ]


def test_handles_short_names_misspelled_emails_and_placeholder_ids(spark):
    assert_linked_groups(
        spark,
        [
            [
                make_person("Ann Lee", "alee@shop.example"),
                make_person("Anne Lee", "alee@shop.example"),
            ],
            [
                make_person("Priya Raman", "priya.raman@shop.example"),
                make_person("Priya Raman", "priya.ramna@shop.example", start_date=None),
                make_person("Priya Raman", "priya.raman@shpo.example", start_date=None),
            ],
            [make_person("Priya Raman", "priya.raman2@shop.example", start_date=None)],
            [
                make_person("Jo Keller", "jkeller@shop.example"),
                make_person(None, "jkeller@shop.example"),
            ],
            [make_person("王伟", person_id=5), make_person("王伟", person_id=6)],
            [make_person("王芳")],
            [make_person("Maria Okafor", person_id=0, company_ein=EIN_A)],
            [make_person("Maria Zhang", person_id=0, company_ein=EIN_B)],
            [make_person("Wei Zhang", person_id=0, company_ein=EIN_C)],
            [
                make_person("Lu " + "Abcdefg" * 40),
                make_person("Lu " + "Abcdefg" * 40 + "h"),
            ],
        ],
    )


def test_links_injected_typos_with_high_precision_and_recall(spark, sample_dir):
    def inject_typo(column: str):
        return F.overlay(
            column, F.lit("q"), F.lit(3) + (F.col("row_id") % 2).cast("int"), 1
        )

    original_df = Tables(spark, sample_dir).employees.dropna(
        subset=["person_id", "full_name"]
    )
    original_df = original_df.where(clean_email("email").isNotNull())
    original_df = latest_per_key(original_df, ["person_id"], ["row_id"])
    has_name_typo = F.col("row_id") % 4 < 2
    typo_df = original_df.withColumns(
        {
            "row_id": -1 - F.col("row_id"),
            "person_id": F.lit(None).cast("bigint"),
            "full_name": F.when(has_name_typo, inject_typo("full_name")).otherwise(
                F.col("full_name")
            ),
            "email": F.when(has_name_typo, F.col("email")).otherwise(
                inject_typo("email")
            ),
            "start_date": F.lit(None).cast("string"),
        }
    )
    expected_keys = dict(
        collect_sorted_rows(link_people(original_df), "row_id", "person_key")
    )
    actual_keys = dict(
        collect_sorted_rows(
            link_people(original_df.unionByName(typo_df)), "row_id", "person_key"
        )
    )
    recall = sum(
        actual_keys[row_id] == actual_keys[-1 - row_id] for row_id in expected_keys
    ) / len(expected_keys)

    def count_pairs(labels) -> int:
        return sum(comb(size, 2) for size in Counter(labels).values())

    true_positives = count_pairs(
        (key, expected_keys[max(row_id, -1 - row_id)])
        for row_id, key in actual_keys.items()
    )
    assert recall > 0.95 and true_positives / count_pairs(actual_keys.values()) > 0.99


def test_links_by_name_and_email_when_person_ids_are_masked(spark, sample_dir):
    employees_df = Tables(spark, sample_dir).employees
    linked_df = link_people(
        employees_df.withColumn("person_id", F.lit(None).cast("bigint"))
    )
    linked_pdf = linked_df.drop("person_id").join(employees_df, "row_id").toPandas()
    linked_pdf["employer"] = linked_pdf.company_ein.str.replace(r"\D", "", regex=True)

    def count_pairs(*group_columns) -> int:
        return sum(
            comb(size, 2) for size in linked_pdf.groupby(list(group_columns)).size()
        )

    # Some rows with the same person_id also differ in surname; no rule should link those blindly.
    recall = count_pairs("person_id", "employer", "person_key") / count_pairs(
        "person_id", "employer"
    )
    assert recall > 0.7
    same_name_columns = "person_id", "employer", "full_name"
    assert (
        count_pairs(*same_name_columns, "person_key") / count_pairs(*same_name_columns)
        > 0.98
    )
    assert linked_pdf.person_key.nunique() > 0.9 * linked_pdf.person_id.nunique()
    assert linked_pdf.person_rows.max() < 15
