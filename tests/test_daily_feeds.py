"""Tests that a site's daily feed round-trips unchanged regardless of size. Test data is synthetic."""

from nimbostar.sources import feed, records
from tests.samples import DAY, feed_row, feed_table
from tests.support import collect_sorted_tuples

EDGE_CASE_TEXTS = [
    " padded ",
    "\t",
    "a,b",
    'say ""hi""',
    '"',
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "end\\",
    None,
]


def test_large_feed_round_trips_across_multiple_splits(space, configure, monkeypatch):
    rows = [(f"{index:03}", text) for index, text in enumerate(EDGE_CASE_TEXTS * 20)]
    feed_df = feed_table(
        space.spark,
        [feed_row(location_code=code, location_name=text) for code, text in rows],
    )
    assert (
        feed.write_daily_feeds(
            feed_df.selectExpr("*", "'S1' as site"), space.folders.inbox, DAY, "row_id"
        )
        == 1
    )

    scans = []

    def scan_lines_spy(*args, scan_lines=records.scan_lines):
        scans.append(scan_lines(*args))
        return scans[-1]

    monkeypatch.setattr(records, "scan_lines", scan_lines_spy)
    configure({"spark.sql.files.maxPartitionBytes": "8192"})
    result_df = feed.read_daily_feeds(space.spark, space.folders.inbox, DAY)
    assert collect_sorted_tuples(
        result_df, "site", "location_code", "location_name"
    ) == [("S1", *row) for row in rows]
    assert scans[0].select("split").distinct().count() > 4
