"""Tests for bundling a day's archived feeds into one file. All values, including malformed ones, are synthetic."""

import csv
from datetime import timedelta
from pathlib import Path

from pyspark.sql.functions import count_distinct
from nimbostar.plans.archive import index_archive
from nimbostar.plans.bundle import bundle_feeds, read_bundles
from nimbostar.schema import FEED_HEADER
from nimbostar.sources.records import scan_lines
from tests.samples import DAY, write_text
from tests.support import collect_sorted_tuples

FEED_FILENAME = f"feed_{DAY:%Y%m%d}.csv"


def read_csv_records(path: Path) -> list[dict[str, str]]:
    with path.open(newline="", encoding="utf-8") as stream:
        return list(csv.DictReader(stream))


def test_large_bundle_preserves_row_order_across_partitions_and_splits(
    space, tmp_path, configure
):
    row_counts = {"S1": 3, "S2": 9000, "S3": 5}
    names_by_site = {
        site: [f"{site} place {n}" for n in range(count)]
        for site, count in row_counts.items()
    }
    for site in names_by_site:
        write_text(
            f"{space.folders.archive}/{site}/{FEED_FILENAME}",
            "\n".join(["location_name", *names_by_site[site]]),
        )
    index_archive(space)
    configure({"spark.sql.files.maxPartitionBytes": "65536"})

    assert bundle_feeds(space, bundle_dir := str(tmp_path / "bundles")) == 1
    expected = [name for site in names_by_site for name in names_by_site[site]]
    assert [
        record["location_name"]
        for record in read_csv_records(Path(bundle_dir, FEED_FILENAME))
    ] == expected
    assert collect_sorted_tuples(
        read_bundles(space.spark, bundle_dir), "line_no", "location_name"
    ) == list(enumerate(expected, 2))
    assert (
        scan_lines(space.spark, {bundle_dir: [FEED_FILENAME]})
        .agg(count_distinct("split"))
        .first()[0]
        > 1
    )


def test_writes_no_bundle_for_day_without_files(space, tmp_path):
    assert bundle_feeds(space, str(tmp_path / "bundles"), DAY + timedelta(days=1)) == 0
    assert read_bundles(space.spark, str(tmp_path / "bundles")).isEmpty()
