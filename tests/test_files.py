"""Tests for feed files, catalogs, CSV exports and database tables. The malformed files are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from nimbostar import schema
from nimbostar.operators.calendar import filter_by_day
from nimbostar.plans.export import export_weather, read_export
from nimbostar.queries.publishing import session_database
from nimbostar.queries.snapshot import SCHEMAS
from nimbostar.sources import catalog, feed
from nimbostar.sources.assembly import partition_lines, write_files
from nimbostar.sources.files import (
    batched_listing,
    move_files,
    read_marker,
    replace_marker,
)
from tests.samples import DAY, feed_row, write_text
from tests.support import final_plan, collect_rows, table, collect_sorted_tuples

EDGE_CASE_TEXTS = [
    ' pad, "quote" \\',
    "two\nlines\r\nthree\r",
    "風 \U0001f327",
    "null",
    "#hash",
    '"',
    '""',
    "\t",
]


def test_each_file_is_parsed_with_its_own_header(space):
    inbox = space.folders.inbox
    write_text(
        f"{inbox}/S 1/feed_20250309.csv",
        '\ufefflocation_name, temp_c ,localtime,icon\r\n"Elm, Upper",1.5,noon,e.png,surplus\r\n\t \r\nNA\r\n',
    )
    write_text(
        f"{inbox}/S2/feed_20250310.csv",
        'icon,condition_icon,Temp_C,location_name\nold.png,new.png,9,"say ""null"""\nold.png, ,9,null',
    )
    write_text(f"{inbox}/S3/feed_20250309.csv", "location_name\n")
    write_text(f"{inbox}/S3/notes.csv", "location_name\nnot a feed\n")
    aligned_df = feed.align_by_name(
        feed.read_records(feed.list_files(space.spark, inbox))
    )
    assert collect_sorted_tuples(
        aligned_df,
        "file_path",
        "location_name",
        "temp_c",
        "local_time",
        "condition_icon",
    ) == [
        ("inbox/S 1/feed_20250309.csv", "Elm, Upper", "1.5", "noon", "e.png"),
        ("inbox/S 1/feed_20250309.csv", "NA", None, None, None),
        ("inbox/S2/feed_20250310.csv", "null", None, None, "old.png"),
        ("inbox/S2/feed_20250310.csv", 'say "null"', None, None, "new.png"),
    ]
    assert feed.collect_file_days(
        feed.read_records(feed.list_files(space.spark, inbox, DAY)).rows
    ) == [DAY]


def test_daily_feeds_round_trip(space):
    rows = [
        feed_row(location_name=text, region="") | {"site": "S1", "n": n}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    feed_df = table(
        space.spark,
        f"site string, n int, {schema.ddl(schema.FEED_COLUMNS, 'string')}",
        rows,
    )
    for _ in range(2):
        assert feed.write_daily_feeds(feed_df, space.folders.inbox, DAY, order="n") == 1
    (file,) = Path(space.folders.inbox, "S1").iterdir()
    assert file.name == "feed_20250309.csv"
    assert file.read_text(encoding="utf-8").startswith(
        ",".join(schema.FEED_HEADER) + "\n"
    )
    actual_rows = collect_rows(
        feed.read_daily_feeds(space.spark, space.folders.inbox, DAY)
    )
    assert actual_rows == [
        {"site": "S1"} | feed_row(location_name=text, region=None)
        for text in EDGE_CASE_TEXTS
    ]


def test_large_file_is_written_in_parallel_and_assembled_in_order(spark, tmp_path):
    path_expr = "if(id % 1000 = 7, concat('short/', id), 'long.txt') as path"
    lines_df = (
        spark.range(-30_000, 30_000)
        .selectExpr(path_expr, "id as position", "concat('é', id) as text")
        .repartition(7)
    )
    partition_counts_df = (
        partition_lines(lines_df)
        .filter("path = 'long.txt'")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(collect_sorted_tuples(partition_counts_df, "count")) < (10_000,)

    assert write_files(lines_df, str(tmp_path), opening="first\n", closing="last") == 31
    expected_lines = [
        f"é{number}"
        for number in range(-30_000, 30_000)
        if number % 1000 != 7 or number < 0
    ]
    assert (tmp_path / "long.txt").read_text().split("\n") == [
        "first",
        *expected_lines,
        "last",
    ]
    assert (tmp_path / "short" / "2007").read_text() == "first\né2007\nlast"


def test_batched_listing_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with batched_listing(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


def test_write_files_rejects_path_traversal(spark, tmp_path):
    lines_df = table(
        spark, "path string, position int, text string", [("../outside.csv", 1, "x")]
    )
    with pytest.raises(PySparkException, match="not a plain relative path"):
        write_files(lines_df, str(tmp_path / "inbox"))


def test_move_files_overwrites_existing_files_and_is_idempotent(spark, tmp_path):
    write_text(f"{tmp_path}/from/S1/a.csv", "new")
    target = write_text(f"{tmp_path}/to/S1/a.csv", "old")
    paths_df = table(spark, "path string", [("S1/a.csv",)])
    assert [
        move_files(paths_df, f"{tmp_path}/from", f"{tmp_path}/to") for _ in range(2)
    ] == [1, 0]
    assert target.read_text() == "new"


def test_replace_marker_works_when_filesystem_rename_cannot_overwrite(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.notes.link./mounted", tmp_path.as_uri()
    )
    for content in ("first", "second"):
        replace_marker(spark, "viewfs://notes/mounted/note", content)
        assert read_marker(spark, "viewfs://notes/mounted/note") == content


def test_catalog_fields_are_decoded_trimmed_and_never_null(space):
    entries = {
        "<code>NA</code><name>\n A &amp; B&#233; </name><name>2nd</name>": (
            "A & Bé",
            "",
            "NA",
            "",
        ),
        "<!-- <code>OLD</code> --><apiName>010.50,1.0</apiName><code/>": (
            "",
            "010.50,1.0",
            "",
            "",
        ),
        "<name><![CDATA[</location>]]></name><x><region>no</region></x>": (
            "</location>",
            "",
            "",
            "",
        ),
        "<name>sp<!-- c -->lit</name><region>\xa0null</region>": (
            "split",
            "",
            "",
            "\xa0null",
        ),
        "": ("", "", "", ""),
        "<NAME>wrong</NAME><name>right</name><location><code>no</code></location>": (
            "right",
            "",
            "",
            "",
        ),
        "<name a='>'>A<b>x</b>B</name><code>&lt;b></code>": ("AxB", "", "<b>", ""),
    }
    site = "S/1 +é@"
    ids_spanning_files = [-(2**62), 1, 2, 3, 4, 900_000, 2**62]
    rows = [
        (entry_id, site, f"<location>{children}</location>")
        for entry_id, children in zip(ids_spanning_files, entries)
    ]
    catalog_df = table(space.spark, SCHEMAS["location_catalog"], rows[::-1])
    catalog.write_catalog(catalog_df, space.folders.catalog)
    for parsed_df in (
        catalog.parse_entries(catalog_df),
        catalog.read_catalog(space.spark, space.folders.catalog),
    ):
        sorted_rows = parsed_df.orderBy("entry_id").drop("entry_id").collect()
        assert [tuple(row) for row in sorted_rows] == [
            (site, *fields) for fields in entries.values()
        ]


def test_missing_or_empty_catalog_raises(space):
    with pytest.raises(ValueError, match="lists no locations"):
        catalog.read_catalog(space.spark, space.folders.catalog)
    write_text(f"{space.folders.catalog}/S1.xml", "<locations></locations>")
    with pytest.raises(ValueError, match="lists no locations"):
        catalog.read_catalog(space.spark, space.folders.catalog)


def test_truncated_catalog_raises(space):
    write_text(
        f"{space.folders.catalog}/S1.xml",
        "<locations><location><name>A</name></location><location><name>B",
    )
    with pytest.raises(Exception, match="Invalid XML|Error loading expression"):
        catalog.read_catalog(space.spark, space.folders.catalog).collect()


def test_export_preserves_text_and_overwrites_only_exported_days(spark, tmp_path):
    location_rows = [
        {"location_sk": key, "location_id": text}
        for key, text in enumerate(EDGE_CASE_TEXTS)
    ]
    locations_df = table(spark, schema.DIM_LOCATION, location_rows)
    conditions_df = table(spark, schema.DIM_CONDITION, [])

    def export_day(day: date, location_keys: range) -> None:
        fact_rows = [
            {"location_sk": key, "observation_date": day, "temp_c": 0.25}
            for key in location_keys
        ]
        export_weather(
            table(spark, schema.FACT_WEATHER, fact_rows),
            locations_df,
            conditions_df,
            str(tmp_path),
        )

    export_day(DAY, range(len(EDGE_CASE_TEXTS)))
    export_day(date(2025, 3, 10), range(3))
    export_day(date(2025, 3, 10), range(1))
    assert collect_sorted_tuples(
        read_export(spark, str(tmp_path)),
        "file_day",
        "location_name",
        "temp_c",
        "condition_text",
    ) == [
        *((DAY, text, "0.3", None) for text in sorted(EDGE_CASE_TEXTS)),
        (date(2025, 3, 10), EDGE_CASE_TEXTS[0], "0.3", None),
    ]


def test_replace_day_overwrites_one_day_in_database_table(spark):
    ddl = "k bigint, on_day date, at timestamp_ntz, flag boolean, note string"
    new_rows = [
        (1, DAY, datetime(2025, 3, 9, 2, 30, 0, 123456), True, " é "),
        (2, DAY, None, None, None),
    ]
    other_day_row = (3, date(2025, 3, 10), datetime(2025, 3, 10), False, "kept")
    with session_database(spark) as database:
        database.load(
            table(
                spark,
                ddl,
                [*new_rows, (4, date(2025, 3, 8), None, None, "stays behind")],
            ),
            "source",
        )
        database.load(
            table(spark, ddl, [(9, DAY, None, None, "stale"), other_day_row]), "target"
        )
        source_df = database.read("source", split_by="k")
        for _ in range(2):
            assert database.replace_day("target", source_df, "on_day", DAY) == 2
            assert collect_sorted_tuples(database.read("target", split_by="k")) == [
                *new_rows,
                other_day_row,
            ]

        assert "*GreaterThanOrEqual(on_day,2025-03-09)" in final_plan(
            filter_by_day(source_df, "on_day", DAY)
        )
        with pytest.raises(ValueError, match="no column extra"):
            database.replace_day(
                "target", source_df.withColumn("extra", lit(1)), "on_day", DAY
            )
        database.replace_day("target", source_df.limit(0), "on_day", DAY)
        assert collect_sorted_tuples(database.read("target")) == [other_day_row]
