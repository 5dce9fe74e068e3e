"""Tests for small-file compaction during GTFS feed ingestion."""

from __future__ import annotations

from ridegap.jobs import feeds
from ridegap.session import overridden
from tests.builders import write_files
from tests.comparison import assert_rows


def test_ingest_compacts_many_small_feeds_into_one_file(spark, tmp_path):
    feed_names = [f"feed{i}" for i in range(200)]
    feeds_dir = write_files(
        tmp_path / "feeds",
        {f"{name}/routes.txt": "route_id\nr\n" for name in feed_names},
    )
    with overridden(spark, {"spark.sql.files.minPartitionNum": "1"}):
        report_df = feeds.ingest(spark, [feeds_dir], str(tmp_path / "pooled"))
    assert_rows(
        report_df.filter("row_count > 0"),
        [(name, "routes", 1, 1, f"{name}::r", f"{name}::r") for name in feed_names],
    )
    assert len(list((tmp_path / "pooled/routes").glob("part-*"))) == 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
