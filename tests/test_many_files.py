"""Tests for inboxes and catalogs with many small files. All files, including malformed ones, are synthetic."""

from nimbostar.functions.formatting import split_csv_line
from nimbostar.sources import feed, records
from tests.samples import DAY, write_text
from tests.support import collect_stage_metrics, evaluate, table, collect_sorted_tuples

FEED_FILENAME = "feed_20250309.csv"
UTF8_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()
CONTENTS = [
    *(
        b"k,v\n1,2\n",
        b"k\r\n\r\n1",
        b"k,k\rone\r\rthr\xffee\r",
        b'k\n"a\r\nb"\n"open\n\n',
        b'"k\nlost\n',
        b"\n",
    ),
    *(
        b"\nk\n1\xe2\n2",
        UTF8_BOM,
        UTF8_BOM + b'"k\n1',
        UTF8_BOM * 2 + b"k\n" + UTF8_BOM + b"1",
    ),
]


def test_small_file_reads_match_scan_and_only_large_files_are_scanned_by_path(
    spark, tmp_path, monkeypatch
):
    for site, content in [*enumerate(CONTENTS * 4), ("large", b"k\n" + b"1\n" * 100)]:
        write_text(f"{tmp_path}/{site}/{FEED_FILENAME}", "").write_bytes(content)
    scanned_paths = []
    files_df = feed.list_files(spark, str(tmp_path))

    def scan_lines_spy(spark, paths, *args, scan_lines=records.scan_lines):
        scanned_paths.append(paths[str(tmp_path)])
        return scan_lines(spark, paths, *args)

    monkeypatch.setattr(records, "scan_lines", scan_lines_spy)
    monkeypatch.setattr(feed, "_SMALL_FILE_BYTES", 100)
    small_file_result = feed.read_records(files_df)
    monkeypatch.setattr(feed, "_NAMED_FILES", 1000)
    scan_result = feed.read_records(files_df)
    assert (
        scanned_paths[0] == [f"large/{FEED_FILENAME}"] and len(scanned_paths[1]) == 41
    )
    assert (
        small_file_result.headers,
        collect_sorted_tuples(small_file_result.rows),
    ) == (scan_result.headers, collect_sorted_tuples(scan_result.rows))


def test_list_files_returns_each_feed_once_and_skips_unregistered_hidden_folders(
    spark, tmp_path
):
    expected_paths = [
        f"{folder}/{FEED_FILENAME}"
        for folder in ("S 1%", "S2/deep/er", "S3/.kept", "S3/.kept/below", "_a=b")
    ]
    for path in (
        *expected_paths,
        f"_S4/{FEED_FILENAME}",
        f"S2/.old/{FEED_FILENAME}",
        "S2/feed_20250310.csv",
        "S2/notes.csv",
    ):
        write_text(f"{tmp_path}/{path}", "k\n")
    write_text(f"{tmp_path}/empty/{FEED_FILENAME}", "")
    feed.register_hidden_folders(
        table(spark, "path string", [*zip(expected_paths)]), str(tmp_path)
    )
    files_df = feed.list_files(spark, str(tmp_path), DAY)
    write_text(f"{tmp_path}/later/{FEED_FILENAME}", "k\n")
    assert collect_sorted_tuples(files_df, "path", "version.bytes") == [
        (path, 2) for path in sorted(expected_paths)
    ]


def test_stream_setup_does_not_launch_one_task_per_site(spark, tmp_path):
    for site in range(4 * spark.sparkContext.defaultParallelism + 50):
        write_text(f"{tmp_path}/{site}/{FEED_FILENAME}", "k\n")
    metrics = collect_stage_metrics(
        spark, lambda: feed.stream_files(spark, str(tmp_path), 10)
    )
    assert metrics.tasks <= spark.sparkContext.defaultParallelism


def test_task_result_size_does_not_grow_with_feed_count(spark, tmp_path):
    def measure_result_size(num_sites: int) -> int:
        for site in range(num_sites):
            write_text(f"{tmp_path}/{site}/{FEED_FILENAME}", "k\n1\n")
        return collect_stage_metrics(
            spark, lambda: feed.read_records(feed.list_files(spark, str(tmp_path), DAY))
        ).returned

    baseline_size = measure_result_size(200)
    assert measure_result_size(2000) < 1.5 * baseline_size


def test_split_csv_line_trims_padding_on_either_side_of_any_field(spark):
    lines = [
        " a b,c",
        "a b\t,c",
        "a b,\x01c",
        "a b,c ",
        '" a b",c',
        'a b,"c\n"',
        "a b,c",
    ]
    assert evaluate(spark, split_csv_line("x"), lines) == dict.fromkeys(
        lines, ["a b", "c"]
    )
