import pytest
from pyspark.errors import StreamingQueryException

from covertide.streaming.runner import read_sender_files, start_job


def test_stream_rejects_oversized_file_without_opening_it(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    processed_rows = []
    (landing_dir / "claims").mkdir(parents=True)

    def run_stream() -> None:
        files_df = read_sender_files(spark, str(landing_dir), ["claims"], max_bytes=10)
        start_job(
            files_df,
            store,
            lambda _, batch_df: processed_rows.extend(batch_df.collect()),
        ).awaitTermination()

    (landing_dir / "claims" / "small.csv").write_text("claim_id\n1")
    run_stream()
    # This dummy file is not valid gzip, so reading it would raise a different error.
    (landing_dir / "claims" / "large.csv.gz").write_text("claim_id\n12")
    with pytest.raises(StreamingQueryException, match="large.csv.gz has 11 bytes"):
        run_stream()
    assert [row.csv_text for row in processed_rows] == ["claim_id\n1"]
    assert store.latest().state["micro_batch"] == 0
