"""Tests for the initial CSV scan that builds the split index."""

from pyspark.sql import GroupedData

from covertide.sources.csv_records import build_split_index
from tests.support import collect_sorted_rows


def test_early_multiline_record_skips_single_line_scan(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text('id,notes\n1,"two\nlines"\n2,one\n')
    agg_calls, original_agg = [], GroupedData.agg
    monkeypatch.setattr(
        GroupedData, "agg", lambda *args: agg_calls.append(args) or original_agg(*args)
    )
    split_index = build_split_index(spark, str(tmp_path))
    assert not agg_calls
    assert collect_sorted_rows(split_index.records(numbered=False), "record") == [
        ('1,"two\nlines"',),
        ("2,one",),
    ]
