"""Tests for reading XML location catalogs in input splits. The malformed files are synthetic."""

import random
import re

import pytest
from nimbostar.sources.catalog import read_catalog
from tests.samples import write_text
from tests.support import collect_sorted_tuples

DECOYS = [
    "",
    "\r\n  ",
    "<!-- <location><name>old</name></location> <![CDATA[ <location> -->",
    "<![CDATA[ </location> <location> <!-- <location/> ?> ]]>",
    "<?note <location> --> ]]> <location a='?>",
    "<locationNote>--></locationNote>",
    "<!--" + "<location>retired</location>" * 60 + "-->",
]
CHILDREN = [
    *DECOYS,
    "<location><code>inner</code></location>",
    "<location/>",
    "<region a='/>'>Bắc</region>",
]


def random_catalog_xml(rng: random.Random, num_entries: int) -> tuple[str, list[str]]:
    """Generate a random catalog and return its XML text and location entries."""
    start_tags = ["<location>", "<location >", '<location a=">">']
    entries = [
        (
            f"{rng.choice(start_tags)}<name>{index}</name>{''.join(rng.sample(CHILDREN, 2))}</location >"
            if index % 7
            else "<location/>"
        )
        for index in range(num_entries)
    ]
    prolog = rng.choice(
        [
            "",
            "\N{ZERO WIDTH NO-BREAK SPACE}",
            '<?xml version="1.0"?>\n',
            "\n<!-- <location> -->",
        ]
    )
    return (
        f"{prolog}<locations>{''.join(entry + rng.choice(DECOYS) for entry in entries)}</locations>\n",
        entries,
    )


def test_read_catalog_preserves_entry_order_across_large_and_small_files(
    spark, tmp_path
):
    for filename, names in {
        "S%2F1.xml": "ABC",
        "S%2F1@1.xml": "D",
        "S%2F1@2.xml": "EFG",
    }.items():
        entries = "".join(
            f"<location><name> {name} </name></location>" for name in names
        )
        write_text(
            f"{tmp_path}/{filename}",
            f"<config><locations>{entries}</locations></config>",
        )
    rows = collect_sorted_tuples(
        read_catalog(spark, str(tmp_path), whole_file_bytes=100),
        "entry_id",
        "site",
        "location_name",
    )
    assert [row[1:] for row in rows] == [("S/1", name) for name in "ABCDEFG"]


@pytest.mark.parametrize(
    "text",
    [
        "<locations><location/><location/>",
        "<locations><location/><!-- <location/></locations>",
        "<location/><location/>",
    ],
)
def test_malformed_xml_raises_when_read_in_splits(spark, tmp_path, text):
    write_text(f"{tmp_path}/S1.xml", text)
    with pytest.raises(Exception, match="Invalid XML|Error loading expression"):
        read_catalog(spark, str(tmp_path), whole_file_bytes=0).collect()
