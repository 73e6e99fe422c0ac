"""Synthetic edge-case values to substitute into a copy of a snapshot."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from nimbostar.schema import FEED_COLUMNS, WEATHER_READINGS

_EDGE_CASE_CELLS = [
    None,
    "",
    " \t",
    "\x00",
    "\xa0",
    "null",
    "-0",
    "+.50",
    "007",
    "1e3",
    "32768",
    "-2147483649",
    "\U0001f327",
]
_TIMESTAMP_STRINGS = [
    "2025-03-09 02:30",
    "2025-03-09 02:30:00",
    "2025-03-01 23:59:60",
    "2019-12-31 23:45",
    "2029-12-31 23:59:59",
]
_NAMES = [None, "", "north", "North ", "Ｎorth"]
_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 3, 27, 23, 59, 59, 999999),
]
_LOCATION = {
    "region": _NAMES,
    "country": _NAMES,
    "lat": [None, 90.5, -0.0, 89.999],
    "lon": [None, -180.25, 179.999],
    "tz_id": [
        None,
        "America/New_York",
        "Australia/Lord_Howe",
        "asia/manila",
        "+09:00",
        " UTC",
    ],
}
_WEATHER = {
    **dict.fromkeys((*WEATHER_READINGS, "condition_sk", "batch_id"), [None]),
    "temp_c": [None, 0.25, -12.35],
}
