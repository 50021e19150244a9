import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from collections import Counter

import pytest

from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import make_pages_df, random_text, read_stored_rows
from threatloom.llm import queries, warc
from threatloom.llm.warc_format import (
    HEADER_FIELDS,
    RecordWriter,
    WarcError,
    read_chunks,
)

THIRD_PARTY_ARCHIVE = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nwarc-record-id: <urn:a>\r\nContent-Length: 3\r\n\r\n"
    b"x:y\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:b>\r\nContent-Length: 24\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nhello\r\n\r\n"
)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(spark, rows, output_dir, **options):
    chunks = warc.chunk_pages(make_pages_df(spark, rows), chunk_bytes=1000, **options)
    return warc.read_archives(
        warc.write_archives(chunks, str(output_dir), archive_bytes=2000), 700
    )


def test_query_returns_size_and_digest_per_page(spark, data_dir):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(read_stored_rows(data_dir, "pages", "page_id", "html")):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), sha1_base32(payload), *record_fields, True)
        )
    assert sorted(collect_tuples(queries.warc_round_trip(spark, data_dir))) == expected


def test_edge_case_payloads_round_trip_with_running_digests(spark, tmp_path):
    htmls = ["é" * 1500, "x" * 1000, "\r\n\r\nWARC/1.1\r\n\0", ""]
    htmls.append(random_text(random.Random(13), 100_000))
    url = "http://a.example/é b\r\nWARC-Type: forged"
    chunks = round_trip(
        spark, [(n, url, html) for n, html in enumerate(htmls)], tmp_path / "a b%"
    )
    payloads = [b""] * len(htmls)
    for chunk in sorted(collect_dicts(chunks), key=lambda chunk: chunk["chunk_no"]):
        payloads[chunk["page_id"]] += chunk["data"]
        assert len(chunk["data"]) <= 700 and chunk["record_type"] == "response"
        assert chunk["digest"] == f"sha1:{sha1_base32(payloads[chunk['page_id']])}"
        assert chunk["is_last"] == (chunk["digest"] == chunk["payload_digest"])
        assert chunk["url"] == "http://a.example/é%20b%0D%0AWARC-Type:%20forged"
    assert payloads == [html.encode() for html in htmls]

    copied = warc.read_archives(
        warc.write_archives(chunks, str(tmp_path / "copy")), 700
    )
    assert Counter(collect_tuples(copied)) == Counter(collect_tuples(chunks))


@pytest.mark.parametrize("least", [0, 1])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path, least):
    rows = [(3, "u", "same"), *[(2, None, "same")] * 2, (None, "u", "same")]
    rows += [(5, "", None), (4, "u", "")]
    summary = warc.summarise_records(
        round_trip(spark, rows, tmp_path, min_revisit_bytes=least)
    )
    columns = (
        "page_id",
        "record_type",
        "original_page_id",
        "payload_bytes",
        "verified",
    )
    assert Counter(collect_tuples(summary.select(*columns))) == {
        (2, "response", None, 4, True): 2,
        (3, "revisit", 2, 4, True): 1,
        (None, "revisit", 2, 4, True): 1,
        (4, "response", None, 0, True): 1,
        (5, *(("response", None) if least else ("revisit", 4)), 0, True): 1,
    }


def test_writes_one_gzip_member_per_record_and_ignores_orphaned_files(spark, tmp_path):
    round_trip(
        spark, [(n, "http://a.example/", f"page {n}") for n in range(9)], tmp_path
    )
    members = []
    for remaining in (path.read_bytes() for path in tmp_path.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(members) == 9
    for header, _, block in (member.partition(b"\r\n\r\n") for member in members):
        assert header.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
        )
        assert header.endswith(
            b"Content-Length: %d" % len(block.removesuffix(b"\r\n\r\n"))
        )

    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"\x1f\x8b")
    assert warc.read_archives(warc.list_archives(spark, str(tmp_path))).count() == 9


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain 1.warc").write_bytes(THIRD_PARTY_ARCHIVE)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_ARCHIVE))
    chunks = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    actual = Counter(collect_tuples(chunks.select("record_id", "data")))
    assert actual == {("<urn:a>", b"x:y"): 2, ("<urn:b>", b"hello"): 2}


@pytest.mark.parametrize(
    "damaged", [THIRD_PARTY_ARCHIVE[:-7], b"<html>", b"WARC/1.0\r\n\r\n"]
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(WarcError):
        list(read_chunks(io.BytesIO(damaged), 10))


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    data, num_chunks = bytes(1 << 16), 1000
    record = dict.fromkeys(HEADER_FIELDS) | {
        "record_id": "<urn:a>",
        "payload_bytes": len(data) * num_chunks,
    }
    tracemalloc.start()
    with open(tmp_path / "huge", "wb") as stream:
        writer = RecordWriter(stream, level=1)
        for chunk_no in range(num_chunks):
            position = {"chunk_no": chunk_no, "is_last": chunk_no == num_chunks - 1}
            writer.write({**record, **position, "data": data})
        with pytest.raises(WarcError, match="out of order"):
            writer.write(record | {"chunk_no": 1})
    with gzip.open(tmp_path / "huge") as stream:
        size = sum(len(chunk["data"]) for chunk in read_chunks(stream, len(data)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == len(data) * num_chunks and peak < size / 30


def test_empty_input(spark, tmp_path):
    assert warc.summarise_records(round_trip(spark, [], tmp_path)).isEmpty()
