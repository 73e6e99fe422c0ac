"""WARC read, write and deduplication tests. All pages and archives are synthetic; some are deliberately corrupt."""

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from nimbostar.llm import warc
from nimbostar.llm.warc_format import IDENTICAL_PAYLOAD_PROFILE, decode_records
from tests.support import collect_rows, table, collect_sorted_tuples

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
LARGE, SMALL = "é" * 50, "s" * 99
EMBEDDED_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 4


def make_captures(spark, rows):
    pages = table(spark, "page_id bigint, url string, html string", rows)
    return warc.pages_as_captures(
        pages.withColumns({"payload": lit("own"), "record_id": lit("own")}), NOON
    )


def make_external_record(
    record_type: str, name: str, body: bytes, extra_headers: str = ""
) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{name}>\r\n"
    )
    header += f"WARC-Target-URI:\r\n http://x/{name}\r\n"
    header += f"WARC-Date: 2020-01-0{name}T00:00:00Z\r\nContent-Type: application/http\r\n{extra_headers}"
    return f"{header}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def test_payloads_round_trip_and_large_duplicates_are_stored_once(spark, tmp_path):
    htmls = {
        9: LARGE,
        3: LARGE,
        None: LARGE,
        4: SMALL,
        5: SMALL,
        6: None,
        7: "",
        8: EMBEDDED_WARC_HEADERS,
        10: "long " * 2_000_000,
    }
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in htmls.items()
    ]
    rows += [
        rows[0],
        rows[1],
        (11, None, EMBEDDED_WARC_HEADERS),
        (12, "http://a.example/\r\nWARC-Type: revisit", "x"),
    ]
    warc_dir = str(tmp_path / "web archives")
    assert (
        warc.write_archives(
            warc.deduplicate(make_captures(spark, rows)).coalesce(1),
            warc_dir,
            archive_bytes=900,
        )
        > 3
    )

    resolved = warc.resolve_revisits(warc.read_archives(spark, warc_dir))
    revisits = collect_sorted_tuples(
        resolved.filter("record_type = 'revisit'"), "capture_id", "refers_to"
    )
    assert revisits == [(None, 3), (9, 3), (9, 3), (11, 8)]
    assert collect_sorted_tuples(
        resolved, "capture_id", "payload"
    ) == collect_sorted_tuples(make_captures(spark, rows), "capture_id", "payload")
    assert all(
        row["payload_digest"] == hashlib.sha256(row["payload"]).hexdigest()
        for row in collect_rows(resolved)
    )


def test_revisits_refer_to_lowest_id_with_identical_payload(spark, tmp_path):
    rng = random.Random(0)
    htmls = [
        rng.choice("aé") * rng.choice([49, 50, 99, 100, rng.randrange(300)])
        for _ in range(400)
    ]
    rows = rng.sample(
        [
            (page_id, f"http://a.example/{page_id}", html)
            for page_id, html in enumerate(htmls)
        ],
        len(htmls),
    )
    warc.write_archives(
        warc.deduplicate(make_captures(spark, rows).repartition(3)), str(tmp_path)
    )
    resolved = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert collect_sorted_tuples(resolved, "capture_id", "refers_to", "payload") == [
        (
            page_id,
            (
                htmls.index(html)
                if html in htmls[:page_id] and len(html.encode()) >= 100
                else None
            ),
            html.encode(),
        )
        for page_id, html in enumerate(htmls)
    ]


def test_revisit_references_original_response_and_omits_payload(spark, tmp_path):
    records = warc.deduplicate(
        make_captures(spark, [(1, "http://a/1", LARGE), (2, "http://a/2", LARGE)])
    )
    warc.write_archives(records, str(tmp_path))
    # Simulate a partial file left by a failed task.
    (tmp_path / "_pending" / "lost.warc.gz").write_bytes(b"half a file")
    text = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    ).decode()
    ids = dict(
        collect_sorted_tuples(
            warc.read_archives(spark, str(tmp_path)), "capture_id", "record_id"
        )
    )
    assert (
        text.count(LARGE) == 1
        and text.count("WARC/1.1\r\n") == len(set(ids.values())) == 2
    )
    assert (
        f"WARC-Refers-To: {ids[1]}\r\nWARC-Refers-To-Target-URI: http://a/1\r\n" in text
    )
    assert (
        f"WARC-Profile: {IDENTICAL_PAYLOAD_PROFILE}\r\n" in text
        and "WARC-Date: 2025-03-01T12:00:00Z\r\n" in text
    )


def test_external_archives_are_resolved_and_rewritten(spark, tmp_path):
    header = b"HTTP/1.1 200 OK\r\n\r\n"
    payload = b"\xff" * 200
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "crawl 1.warc").write_bytes(
        make_external_record("request", "1", b"GET / HTTP/1.1\r\n\r\n")
        + make_external_record("response", "2", header + payload)
        + make_external_record("response", "3", header + payload)
        + make_external_record(
            "revisit",
            "4",
            header,
            "WARC-Refers-To: <urn:x:3>\r\nWARC-Payload-Digest: sha1:ABC\r\n",
        )
        + make_external_record(
            "revisit",
            "5",
            header,
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}\r\n",
        )
        + make_external_record(
            "revisit", "6", header, "WARC-Refers-To: <urn:x:elsewhere>\r\n"
        )
    )
    resolved = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "old")))
    assert [row[1] for row in collect_sorted_tuples(resolved, "url", "payload")] == [
        payload
    ] * 4 + [None]
    with pytest.raises(Exception, match="no payload for http://x/6"):
        warc.deduplicate(resolved)

    warc.write_archives(
        warc.deduplicate(resolved.dropna(subset="payload")), str(tmp_path / "new")
    )
    rewritten = collect_sorted_tuples(
        warc.read_archives(spark, str(tmp_path / "new")), "url", "original_url"
    )
    assert rewritten == [
        ("http://x/2", None),
        *((f"http://x/{name}", "http://x/2") for name in "345"),
    ]


@pytest.mark.parametrize(
    "damaged",
    [
        make_external_record("response", "1", b"\r\n\r\nbody")[:-6],
        make_external_record(
            "response",
            "1",
            b"\r\n\r\nbody",
            f"WARC-Payload-Digest: sha256:{'0' * 64}\r\n",
        ),
        b"not an archive\r\n",
    ],
)
def test_corrupt_archive_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(decode_records(io.BytesIO(damaged)))


def test_empty_input_yields_no_files_or_records(spark, tmp_path):
    assert (
        warc.write_archives(warc.deduplicate(make_captures(spark, [])), str(tmp_path))
        == 0
    )
    assert warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).isEmpty()
