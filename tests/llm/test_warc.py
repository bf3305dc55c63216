"""Tests for WARC reading and writing, using round trips and deliberately corrupted synthetic records."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from isoclime.llm import warc_records
from isoclime.llm.warc import read_warc, resolve_revisits, write_warc
from isoclime.llm.warc_records import read_records
from isoclime.session import create_small_dataframe
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import assert_same_rows


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(block: bytes, *headers: str, length: int | None = None) -> bytes:
    """Build a gzip member containing one WARC record, as a third-party writer would."""
    lines = [
        "WARC/1.0",
        "warc-type: resource",
        *headers,
        f"Content-Length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0
    )


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_records_are_framed_by_content_length_regardless_of_chunk_size(
    monkeypatch, chunk_bytes
):
    monkeypatch.setattr(warc_records, "_CHUNK_BYTES", chunk_bytes)
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n\r\n",
        random.Random(0).randbytes(3_000),
        b"x" * 70_000,
        member(b"nested"),
    ]
    members = [
        member(
            block, f"WARC-Block-Digest:\r\n sha256:{hashlib.sha256(block).hexdigest()}"
        )
        for block in blocks
    ]
    archive = b"".join(members)
    records = list(read_records(io.BytesIO(archive), 1 << 20))
    assert [(record.payload, record.problem) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [archive[record.offset :][: record.length] for record in records] == members


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (
            member(b"abc", f"WARC-Block-Digest: sha1:{digest(b'abd')}"),
            "block-digest doesn't match",
        ),
        (
            member(b"abc", f"WARC-Payload-Digest: sha1:{digest(b'abd')}"),
            "payload-digest doesn't match",
        ),
        (member(b"abc", "WARC-Block-Digest: crc:0"), "unknown algorithm"),
        (member(b"abc", length=2), "doesn't frame"),
        (member(b"abc", length=4), "doesn't frame"),
        (member(bytes(10_000_000)), "larger than"),
        (gzip.compress(b"not a record", mtime=0), "no WARC record"),
        (member(b"abc")[:-9], "gzip"),
        (member(b"abc")[:-8] + bytes(8), "gzip"),
        (b"stray bytes", "gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_records_without_losing_valid_records(damaged, problem):
    first, corrupt, third, truncated = read_records(
        io.BytesIO(member(b"1") + damaged + member(b"3") + member(b"4")[:-3]), 1_000
    )
    assert (first.payload, corrupt.payload, third.payload) == (b"1", None, b"3")
    assert problem in corrupt.problem and "ends inside" in truncated.problem


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, folder):
    long_html = generate_text(0, 400_000)
    injection_html = "é\r\n\r\nWARC/1.1\r\n\0"
    pages = [
        (5, "http://a.test/5", injection_html, "revisit", -2),
        (-2, "http://a.test/é", injection_html, "response", None),
        (-2, "http://a.test/é", injection_html, "response", None),
        (None, "http://a.test/null", injection_html, "response", None),
        (7, None, None, "response", None),
        (8, "http://a.test/\r\nPage-ID: 1", "", "revisit", 7),
        (2**63 - 1, "http://a.test/long", long_html, "response", None),
    ]
    path = f"{folder.path} é%20"
    assert write_warc(make_pages_df(spark, [page[:3] for page in pages]), path) == len(
        pages
    )
    records_df = read_warc(spark, path)
    payloads = [(html or "").encode() for _, _, html, _, _ in pages]
    assert_same_rows(
        resolve_revisits(records_df).select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        [
            (page[0], len(payload), digest(payload), *page[3:])
            for page, payload in zip(pages, payloads)
        ],
    )
    rows_by_id = {row.page_id: row for row in records_df.collect()}
    assert [rows_by_id[page_id].payload for page_id in (5, -2, 7, 2**63 - 1)] == [
        None,
        injection_html.encode(),
        b"",
        long_html.encode(),
    ]
    assert [rows_by_id[page_id].url for page_id in (-2, 7, 8)] == [
        "http://a.test/é",
        "about:blank",
        "http://a.test/%0D%0APage-ID: 1",
    ]
    for row in rows_by_id.values():
        record_bytes = gzip.decompress(
            Path(row.file.removeprefix("file:")).read_bytes()[row.offset :][
                : row.length
            ]
        )
        assert (
            record_bytes.startswith(b"WARC/1.1\r\n")
            and record_bytes.count(b"WARC-Record-ID") == 1
        )


def test_dedup_skips_small_payloads_and_handles_skew_without_broadcasts(
    spark, folder, no_broadcasts
):
    write_warc(
        make_pages_df(
            spark,
            [(page_id, "u", "four" if page_id % 2 else "abc") for page_id in range(99)],
        ),
        folder.path,
        4,
    )
    records_df = resolve_revisits(read_warc(spark, folder.path, payloads=False))
    expected = [
        (page_id, 1 if page_id % 2 and page_id > 1 else None, 3 + page_id % 2)
        for page_id in range(99)
    ]
    assert_same_rows(
        records_df.select("page_id", "refers_to", "payload_bytes"), expected
    )


def test_read_skips_uncommitted_files_and_fails_on_corruption_in_strict_mode(
    spark, tmp_path
):
    (tmp_path / "a.warc.gz").write_bytes(member(b"whole") + member(b"abc", length=1))
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "_draft-lost").write_bytes(member(b"whole"))
    assert_same_rows(
        read_warc(spark, str(tmp_path), strict=False).select("payload"),
        [(b"whole",), (None,)],
    )
    with pytest.raises(Exception, match="a.warc.gz at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_handles_empty_input_and_rejects_existing_output(spark, folder):
    assert write_warc(make_pages_df(spark, []), folder.path) == 0
    assert resolve_revisits(read_warc(spark, folder.path)).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), folder.path)
