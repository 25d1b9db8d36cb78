"""All pages, URLs and corrupt records in this module are synthetic test data."""

import cProfile
import gzip
import json
import tracemalloc
import zlib
from base64 import b32encode
from hashlib import sha1
from html.parser import HTMLParser
from pathlib import Path
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendlake.llm import html_text, warc
from lendlake.llm.html_text import parse_html
from lendlake.llm.warc import read_warc, with_derivatives, write_derivatives, write_warc
from lendlake.llm.warc_records import parse_record
from tests.support import configured

PAGE = (
    '<!DOCTYPE html><html><head><title>Tea &amp; cake</title><script>var end="</p>";</script></head><body>'
    '<!-- <a href="/hidden"> --><h1>Café</h1><p>One <b>bo</b>ld\n word<br><A title="a>b" HREF=/x?a=1&copy=2>link</a>'
)
TEXT = "Tea & cake\nCafé\nOne bold word\nlink"


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def response(
    payload: bytes,
    http_headers: str = "Content-Type: text/html",
    kind: str = "response",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    headers = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: https://example.org/\r\nWARC-Payload-Digest: {digest(payload)}\r\n"
        f"WARC-Block-Digest: {digest(block)}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return headers.encode() + block + b"\r\n\r\n"


def make_derivatives_df(spark, records: list):
    table = pa.table(
        {
            "record": pa.array(records, pa.binary()),
            "status": pa.array([0] * len(records), pa.int32()),
        }
    )
    return with_derivatives(spark.createDataFrame(table).coalesce(1))


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    source = response(
        PAGE.encode(), "Content-Type: text/html\r\nVary: a\r\nVary: b,\r\n c"
    )
    row, duplicate_row = make_derivatives_df(spark, [source, source]).collect()
    assert row == duplicate_row and (row.status, row.digests_match) == (
        "converted",
        True,
    )

    metadata = parse_record(row.metadata_record)
    conversion = parse_record(row.conversion_record)
    for record, kind in ((metadata, "metadata"), (conversion, "conversion")):
        assert (record.get("WARC-Type"), record.get("WARC-Record-ID")) == (
            kind,
            row[f"{kind}_id"],
        )
        assert (record.get("WARC-Refers-To"), record.get("WARC-Target-URI")) == (
            "<urn:test:1>",
            "https://example.org/",
        )
        assert record.get("WARC-Date") == "2020-01-02T03:04:05Z"
        assert record.get("WARC-Block-Digest") == digest(record.body)
    assert metadata.get("WARC-Concurrent-To") == row.conversion_id != row.metadata_id
    assert conversion.body.decode() == TEXT

    envelope = json.loads(metadata.body)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert (
        list(map(tuple, envelope["WARC-Header-Metadata"]))
        == parse_record(source).headers
    )
    assert http["Headers"] == [
        ["Content-Type", "text/html"],
        ["Vary", "a"],
        ["Vary", "b, c"],
    ]
    assert http["Entity-Digest"] == row.payload_digest == digest(PAGE.encode())
    links = [{"path": "A@/href", "url": "/x?a=1&copy=2"}]
    assert http["HTML-Metadata"] == {"Head": {"Title": "Tea & cake"}, "Links": links}


def test_edge_case_records_get_expected_status(spark):
    compressed = gzip.compress(PAGE.encode("latin-1"))
    chunked = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    chunked_headers = "Content-Type: text/html; charset=ISO-8859-1\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip"
    cases = [
        (response(chunked, chunked_headers), "converted", True, TEXT),
        (response(b"<meta charset=nonsense>a\xff"), "converted", True, "a\ufffd"),
        (response(b" <b> ", "Content-Type: text/plain"), "converted", True, " <b> "),
        (response(b""), "converted", True, ""),
        (
            response(b"<p>word" * 200_000),
            "converted",
            True,
            "\n".join(["word"] * 200_000),
        ),
        (
            response(b"before").replace(b"before", b"behind"),
            "converted",
            False,
            "behind",
        ),
        (
            response(zlib.compress(PAGE.encode())[2:-4], "Content-Encoding: deflate"),
            "converted",
            True,
            TEXT,
        ),
        (
            response(gzip.compress(b"<p>a") * 2, "Content-Encoding: gzip"),
            "converted",
            True,
            "a\na",
        ),
        (response(PAGE.encode(), "Server: no type"), "converted", True, TEXT),
        (response(b"\x89PNG", "Server: no type"), "not_text", True, None),
        (response(b"\x89PNG", "Content-Type: image/png"), "not_text", True, None),
        (response(compressed[:-9], "Content-Encoding: gzip"), "unreadable", True, None),
        (response(chunked[:30], chunked_headers), "unreadable", True, None),
        (response(b"", kind="request"), "not_response", None, None),
        *[
            (data, "malformed", None, None)
            for data in (None, b"", b"\xff\x00", response(b"cut short")[:-8])
        ],
    ]
    rows = make_derivatives_df(spark, [case[0] for case in cases]).collect()
    texts = [
        row.conversion_record and parse_record(row.conversion_record).body.decode()
        for row in rows
    ]
    assert [
        (row.record, row.status, row.digests_match, text)
        for row, text in zip(rows, texts)
    ] == cases
    assert all(
        (row.metadata_record is None) == (row.digests_match is None) for row in rows
    )
    assert make_derivatives_df(spark, []).collect() == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_byte_for_byte(spark, out_dir, compression):
    nested = response(response(b"inner") * 2, "Content-Type: application/warc")
    records = [
        response(bytes(range(256))),
        nested,
        response(b"\r\n\r\n"),
        response(b""),
        nested,
    ]
    write_warc(
        make_derivatives_df(spark, [None, *records]), "record", out_dir, compression
    )
    assert [row.record for row in read_warc(spark, out_dir).collect()] == records


def test_reader_recovers_from_corrupt_record_in_split_and_gzip_files(spark, tmp_path):
    records = [response(b"page %d" % n) for n in range(40)]
    records[7] = records[7].replace(b"content-length: ", b"content-length: 9")
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        rows = with_derivatives(read_warc(spark, str(tmp_path))).collect()
    assert sorted(row.record for row in rows if row.status == "converted") == sorted(
        2 * (records[:7] + records[8:])
    )
    assert [row.status for row in rows].count("malformed") == 2


def test_decompression_bomb_is_rejected_with_bounded_memory(spark):
    compressor = zlib.compressobj()
    bomb = (
        b"".join(compressor.compress(bytes(2**20)) for _ in range(200))
        + compressor.flush()
    )
    record = response(bomb, "Content-Type: text/html\r\nContent-Encoding: deflate")
    tracemalloc.start()
    status = warc._derive_records(record, 2**20)["status"]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert status == "too_large" and peak_bytes < 5 * 2**20
    (row,) = make_derivatives_df(spark, [record]).collect()
    assert (row.status, row.conversion_record) == ("too_large", None) and parse_record(
        row.metadata_record
    )


def test_oversized_content_length_does_not_trigger_read_ahead():
    chunks = iter(
        [
            response(b"x").replace(b"content-length: ", b"content-length: 999999")[:-4],
            response(b"y"),
        ]
    )
    assert next(warc._iter_records(chunks, warc.MAX_RECORD_BYTES)).endswith(b"x")
    assert list(chunks) == [response(b"y")]


def read_gzip_members(directory: str) -> list[bytes]:
    members = []
    for data in map(Path.read_bytes, sorted(Path(directory).glob("*.warc.gz"))):
        while data:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            members.append(decompressor.decompress(data))
            assert decompressor.eof
            data = decompressor.unused_data
    return members


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, out_dir):
    records = [response(b"a"), response(bytes(2**24)), response(b"")]
    write_warc(
        spark.createDataFrame(pa.table({"record": records})).coalesce(1),
        "record",
        out_dir,
    )
    assert list(filter(None, read_gzip_members(out_dir))) == records


class ReferenceHtmlParser(HTMLParser):
    """Extract a page's text lines and links with the standard library parser."""

    def __init__(self, markup: str) -> None:
        super().__init__()
        self.lines = [""]
        self.links = []
        self.hidden = False
        self.feed(markup)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        self.hidden = tag in ("script", "style")
        self.links += [
            value
            for name, value in attrs
            if name == html_text._LINK_ATTRIBUTES.get(tag)
        ]

    def handle_endtag(self, tag):
        self.hidden = False
        self.lines += [""] * (tag in html_text._BLOCK_TAGS)

    def handle_data(self, data):
        self.lines[-1] += "" if self.hidden else data


def test_written_text_and_links_match_stdlib_parser(spark, sample_dir, out_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    records = pa.table(
        {"html": pages, "record": [response(page.encode()) for page in pages]}
    )
    rows = write_derivatives(spark.createDataFrame(records), out_dir).collect()
    assert len(rows) == len(pages) > 100
    for subdir, column in (("wat", "metadata_record"), ("wet", "conversion_record")):
        assert sorted(read_gzip_members(f"{out_dir}/{subdir}")) == sorted(
            row[column] for row in rows
        )
    for row in rows:
        reference, envelope = (
            ReferenceHtmlParser(row.html),
            json.loads(parse_record(row.metadata_record).body)["Envelope"],
        )
        lines = [" ".join(line.split()) for line in reference.lines]
        assert parse_record(row.conversion_record).body.decode() == "\n".join(
            filter(None, lines)
        )
        links = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]["HTML-Metadata"][
            "Links"
        ]
        assert [link["url"] for link in links] == reference.links


def test_input_is_fully_consumed_before_archives_are_written(spark, tmp_path, out_dir):
    staged_path = tmp_path / "crawl.warc"
    outputs_at_callback = []
    staged_path.write_bytes(response(PAGE.encode()))

    def on_read_complete():
        outputs_at_callback.extend(path.name for path in Path(out_dir).iterdir())
        staged_path.unlink()

    (row,) = write_derivatives(
        read_warc(spark, str(staged_path)), out_dir, once_read=on_read_complete
    ).collect()
    assert (
        outputs_at_callback == ["derivatives"]
        and parse_record(row.conversion_record).body.decode() == TEXT
    )
    for subdir, column in (("wat", "metadata_record"), ("wet", "conversion_record")):
        assert list(read_gzip_members(f"{out_dir}/{subdir}")) == [row[column]]


@pytest.mark.parametrize(
    "opening", ["<a x='", "<!--", "<script ", "<a", "<", "&#1", "<a href= ", '<p ="']
)
def test_unclosed_markup_is_parsed_in_one_pass(opening):
    assert parse_html("seen" + opening * 50_000).text.startswith("seen")
    assert parse_html("seen&#" + "9" * 5000).text == "seen\ufffd"


def count_derivation_calls(record: bytes) -> int:
    with cProfile.Profile() as profile:
        assert (
            warc._derive_records(record, warc.MAX_RECORD_BYTES)["status"] == "converted"
        )
    return sum(entry.callcount for entry in profile.getstats())


def test_function_calls_per_plain_paragraph_are_bounded():
    short_record, long_record = (
        response(b"<p>Some\nplain words</p>" * n) for n in (100, 1100)
    )
    assert (
        count_derivation_calls(long_record) - count_derivation_calls(short_record)
        <= 5 * 1000
    )


def test_all_whitespace_characters_separate_words_but_not_lines():
    markup = "<TITLE>_a_b</TITLE><p_id='>'>c_<b>_d&#10;e</b>_<p>_<p>&am<i>p;_<a_href_=_'_/x__y'>f_g<p>_h_i_"
    for space in filter(str.isspace, map(chr, range(0x110000))):
        assert parse_html(markup.replace("_", space)) == (
            "a b\nc d e\n& f g\nh i",
            "a b",
            [("A@/href", "/x y")],
        )


def test_id_and_digest_formats_match_stdlib():
    for record in (response(b"page %d" % n) for n in range(100)):
        row = warc._derive_records(record, warc.MAX_RECORD_BYTES)
        block_digest = digest(parse_record(record).body)
        for kind in ("metadata", "conversion"):
            assert (
                row[f"{kind}_id"]
                == f"<{uuid5(NAMESPACE_URL, f'{kind} <urn:test:1> {block_digest}').urn}>"
            )
