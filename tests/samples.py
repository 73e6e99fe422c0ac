"""Sample feed rows, files and API responses for tests. All locations, readings and addresses are synthetic."""

import csv
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from nimbostar.queries.snapshot import SCHEMAS
from nimbostar.schema import FEED_COLUMNS, FEED_HEADER, MEASURES, POLLUTANTS
from nimbostar.workspace import Workspace
from tests.support import table

# DST starts in New York on this date: local time jumps from 02:00 to 03:00.
DAY = date(2025, 3, 9)

_VALID_ROW = {
    **dict.fromkeys(MEASURES, "1.0"),
    **dict.fromkeys(POLLUTANTS, "2.00"),
    "execution_id": "EXT_S1_20250309_001",
    "location_name": "Alder",
    "location_code": "AL",
    "region": "North",
    "country": "Utopia",
    "lat": "10.5000",
    "lon": "106.2500",
    "tz_id": "Asia/Bangkok",
    "localtime_epoch": "1741462260",
    "local_time": "2025-03-09 02:31",
    "humidity": "70",
    "cloud": "20",
    "wind_degree": "90",
    "wind_dir": "E",
    "is_day": "0",
    "condition_text": "Clear",
    "condition_icon": "https://icons.example/clear.png",
    "condition_code": "100",
    "aqi_us": "1",
    "aqi_gb": "2",
    "last_updated": "2025-03-09 02:30",
    "extract_time": "2025-03-09 02:31:05",
}


def feed_row(**overrides: str | None) -> dict[str, str | None]:
    return {name: _VALID_ROW[name] for name in FEED_COLUMNS} | overrides


def feed_table(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Build a raw feed DataFrame, defaulting ``row_id`` to each row's 1-based position."""
    return table(
        spark,
        SCHEMAS["raw_feed"],
        [{"row_id": row_id} | row for row_id, row in enumerate(rows, 1)],
    )


def write_text(path: str, text: str) -> Path:
    file = Path(path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text.encode())
    return file


def deliver(
    workspace: Workspace, site: str, rows: Sequence[dict], day: date = DAY
) -> Path:
    """Write a site's feed CSV to the inbox."""
    file = write_text(f"{workspace.folders.inbox}/{site}/feed_{day:%Y%m%d}.csv", "")
    with file.open("w", newline="", encoding="utf-8") as stream:
        csv.writer(stream).writerows(
            [FEED_HEADER, *([row[name] for name in FEED_COLUMNS] for row in rows)]
        )
    return file


def write_site_catalog(workspace: Workspace, site: str, names: Sequence[str]) -> None:
    """Write a site's XML catalog, using each location's name as its API name."""
    entries = "".join(
        f"<location><name>{name}</name><apiName>{name}</apiName></location>"
        for name in names
    )
    write_text(
        f"{workspace.folders.catalog}/{site}.xml", f"<locations>{entries}</locations>"
    )
