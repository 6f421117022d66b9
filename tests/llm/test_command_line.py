from pyspark.sql import functions as F

from covertide.llm.__main__ import main
from tests.llm.corpora import write_corpus
from tests.support import collect_sorted_rows


def test_cli_query_writes_parquet_for_invalid_utf8_input(spark, tmp_path):
    # The first byte is deliberately invalid UTF-8. The email address is synthetic.
    text_col = F.lit(b"\xff kim@shop.example").cast("string").alias("text")
    data_dir = write_corpus(
        spark.range(1).select(F.col("id").alias("doc_id"), text_col), tmp_path
    )
    main(
        ["personal_data_spans", "--tables", data_dir, "--output", f"{data_dir}/out"],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/out"), "doc_id", "spans"
    ) == [(0, "email:2:18")]
