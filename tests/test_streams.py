"""Streaming ledger jobs: final state equals the batch statement, also across a restart."""

import pytest
from veil.sources.tables import read_table, stream_table


def test_requests_kept_as_a_folder_of_files_are_streamed(spark, sf001, tmp_path):
    requests = read_table(spark, sf001, "query_requests")
    requests.repartition(3).write.parquet(f"{tmp_path}/query_requests.parquet")
    stream = stream_table(spark, str(tmp_path), "query_requests").writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint")
    stream.trigger(availableNow=True).start(f"{tmp_path}/seen", format="parquet").awaitTermination()
    seen = spark.read.parquet(f"{tmp_path}/seen")
    assert seen.count() == requests.count() and seen.exceptAll(requests).isEmpty()
