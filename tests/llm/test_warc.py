import hashlib
import re
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from basketweave.llm.warc import read_archives, read_record, write_archives
from tests.llm.corpus import make_df_with_conflicting_columns, generate_prose
from tests.support.tables import bag, to_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
AT_THE_LIMIT, BELOW_IT = "é" * 500, "x" * 999

# Synthetic injection payloads that try to break out of a header line and a record.
INJECTION_URL = "http://a.example/ x\r\nWARC-Type: revisit"
INJECTION_HTML = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"


def make_site_pages(count):
    template = f"<html><head><title>{generate_prose(0, 9)}</title></head><body><nav>{generate_prose(1, 80)}</nav>%s</body></html>"
    return [
        (n, f"https://shop.example/{n}", template % generate_prose(n, 30))
        for n in range(100, 100 + count)
    ]


def test_pages_round_trip_and_revisit_records_refer_to_max_page_id(
    any_session, tmp_path
):
    duplicates = [
        (n, f"http://b.example/{n}", html)
        for n, html in enumerate([AT_THE_LIMIT, BELOW_IT] * 10)
    ]
    edge_cases = [
        (None, "http://c.example", AT_THE_LIMIT),
        (30, None, None),
        (31, "", ""),
        (32, INJECTION_URL, INJECTION_HTML),
    ]
    pages = [
        *make_site_pages(50),
        *duplicates,
        duplicates[18],
        *edge_cases,
        (33, "http://d.example", generate_prose(2, 500_000)),
    ]
    files = write_archives(
        make_df_with_conflicting_columns(any_session, pages, PAGES_SCHEMA),
        str(tmp_path),
        file_bytes=1,
    )
    assert files.count() == len(list(tmp_path.glob("*.warc.zst"))) == len(pages)

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == AT_THE_LIMIT and page_id != 18
        record = ("revisit", 18, None) if is_revisit else ("response", None, payload)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record

    records = read_archives(any_session, str(tmp_path))
    actual = records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert bag(actual) == Counter(
        make_expected_row(page_id, html) for page_id, _, html in pages
    )


def test_archive_has_dictionary_frame_then_one_compressed_frame_per_record(
    spark, tmp_path
):
    pages = [
        *make_site_pages(300),
        (1, INJECTION_URL, AT_THE_LIMIT),
        (2, "http://b.example/é", AT_THE_LIMIT),
    ]
    pages_df = make_df_with_conflicting_columns(spark, pages, PAGES_SCHEMA).coalesce(1)
    write_archives(
        pages_df,
        str(tmp_path),
        date=datetime(2024, 5, 6, tzinfo=UTC),
        sample_records=100,
    )
    [path] = tmp_path.glob("*.warc.zst")
    content = path.read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D

    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    )
    decompressed = decompressor.stream_reader(content, read_across_frames=True).read()
    assert Counter(re.findall(rb"\nWARC-Type: (\w+)", decompressed)) == {
        b"warcinfo": 1,
        b"response": 301,
        b"revisit": 1,
    }
    assert decompressed.count(b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n") == 303

    offsets = dict(
        to_tuples(read_archives(spark, str(tmp_path)).select("page_id", "offset"))
    )
    records = {
        page_id: read_record(str(path), offset) for page_id, offset in offsets.items()
    }
    assert all(
        records[page_id].endswith(f"{html}\r\n\r\n".encode())
        for page_id, _, html in pages
        if page_id != 1
    )
    assert re.findall(rb"WARC-Refers-To: (\S+)", records[1]) == re.findall(
        rb"WARC-Record-ID: (\S+)", records[2]
    )
    assert b"WARC-Refers-To-Target-URI: http://b.example/%C3%A9\r\n" in records[1]
    assert (
        len(content) - dict_size
        < sum(len(zstandard.compress(record)) for record in records.values()) / 2
    )


def test_reading_truncated_archive_raises(spark, tmp_path):
    write_archives(
        make_df_with_conflicting_columns(spark, make_site_pages(1), PAGES_SCHEMA),
        str(tmp_path),
    )
    [path] = tmp_path.glob("*.warc.zst")
    path.write_bytes(path.read_bytes()[:-3])
    with pytest.raises(Exception, match="ends within the record"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(
        make_df_with_conflicting_columns(spark, [], PAGES_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
