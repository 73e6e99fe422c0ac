"""Tests for reading CSV files across input splits. The malformed files are synthetic."""

import io
import random
import re

import pytest
from nimbostar.sources.records import read_csv_files, scan_lines
from nimbostar.sources.scratch import materialize
from tests.samples import write_text
from tests.support import final_plan, table, collect_sorted_tuples

MULTILINE_CASES = {
    'a,"b\r\n\n""c""",d\r\ne': [(1, 'a,"b\r\n\n""c""",d', False), (4, "e", False)],
    '"a\n","b\n"\n': [(1, '"a\n","b\n"', False)],
    'a,"open\nb\nc,"whole"\n': [
        (1, 'a,"open', True),
        (2, "b", False),
        (3, 'c,"whole"', False),
    ],
    '5" of rain\n"cut off\nb': [
        (1, '5" of rain', False),
        (2, '"cut off', True),
        (3, "b", False),
    ],
}


def parser_state_after(line: str, state: str) -> str:
    """Return the parser state after a line: "quoted" means an open quote, "broken" means text after a closing quote."""
    transitions = {
        "start": {'"': "quoted", ",": "start", "other": "plain"},
        "plain": {",": "start", "other": "plain"},
        "quoted": {'"': "closed", "other": "quoted"},
        "closed": {'"': "quoted", ",": "start", "other": "broken"},
        "broken": {"other": "broken"},
    }
    for character in line.rstrip("\r\n"):
        state = transitions[state].get(character, transitions[state]["other"])
    return state


def parse_records_sequentially(text: str) -> list[tuple[int, str, bool]]:
    """Return each record's starting line number, its text, and whether it has an unclosed quote."""
    lines = io.StringIO(text, newline="").readlines()
    records = []
    start = 0
    while start < len(lines):
        end = start
        state = parser_state_after(lines[start], "start")
        opens_quote = state == "quoted"
        while state == "quoted" and end + 1 < len(lines):
            end, state = end + 1, parser_state_after(lines[end + 1], state)
        if is_unclosed := opens_quote and state in ("quoted", "broken"):
            end = start
        records.append(
            (start + 1, "".join(lines[start : end + 1]).rstrip("\r\n"), is_unclosed)
        )
        start = end + 1
    return records


def test_parallel_read_preserves_order_and_skips_header_without_udf_or_shuffle(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    names = [f"place {i}" for i in range(12_000)] + ["location_name"]
    write_text(
        f"{tmp_path}/long.csv",
        "\r\n".join(["location_name", *(f'"{name}"' for name in names)]),
    )
    lines_df = scan_lines(spark, {str(tmp_path): ["long.csv"]})
    assert len(materialize(lines_df, "lines").inputFiles()) >= 8

    records = read_csv_files(spark, {str(tmp_path): ["long.csv"]})
    result_df = records.rows.select("line_no", records.cell("location_name"))
    assert collect_sorted_tuples(result_df) == [*enumerate(names, 2)]
    assert (
        records.headers == [["location_name"]]
        and dict(records.rows.dtypes)["header"] == "int"
    )
    line_processing_plan, _ = final_plan(result_df).split("BroadcastExchange")
    assert not re.findall(
        "Python|InArrow|Exchange|Sort|names#",
        final_plan(lines_df) + line_processing_plan,
    )


@pytest.mark.parametrize(
    ("cell_lines", "split_bytes"), [(40, 700), (180_000, 2_000_000)]
)
def test_quoted_field_can_span_multiple_splits(
    spark, tmp_path, configure, cell_lines, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    multiline_value = "".join(f'{i:090d},"x"\r\n' for i in range(cell_lines)) + "\rend"
    write_text(
        f"{tmp_path}/a.csv",
        'k,v\nbefore,1\nlong,"'
        + multiline_value.replace('"', '""')
        + '"\nstray,"2\nafter,3',
    )
    result_df = read_csv_files(spark, {str(tmp_path): ["a.csv"]}).rows
    assert collect_sorted_tuples(result_df, "line_no", "values", "unclosed_text") == [
        (2, ["before", "1"], None),
        (3, ["long", multiline_value], None),
        (cell_lines + 5, ["stray", '"2'], 'stray,"2'),
        (cell_lines + 6, ["after", "3"], None),
    ]


def test_handles_cr_line_endings_invalid_utf8_glob_characters_and_malformed_header(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("nimbostar.sources.records._BROADCAST_BYTES", 0)
    files = {
        "[a] {b}*.csv": b"k,k\rone,two\r\rthr\xffee",
        "open.csv": b'"k\nlost\n',
        "empty.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records = read_csv_files(spark, {str(tmp_path): [*files]})
    result_df = records.rows.withColumns(
        {"k": records.cell("k"), "fields": records.field_names()}
    )
    assert collect_sorted_tuples(
        result_df, "file_path", "line_no", "k", "fields", "unclosed_text"
    ) == [
        ("[a] {b}*.csv", 2, "one", ["k", None], None),
        ("[a] {b}*.csv", 4, "thr�ee", ["k", None], None),
        ("open.csv", 2, None, ['"k'], "lost"),
    ]
    assert read_csv_files(spark, {}).rows.isEmpty()
