"""Read and write WARC files, and derive metadata and plain text from their response records.

Each response produces a ``metadata`` record (as in a WAT file) and, if it contains text, a ``conversion``
record (as in a WET file). Both reference the response in ``WARC-Refers-To``, and the metadata references
the conversion in ``WARC-Concurrent-To``. Their ids are hashed from the response and their dates are
copied from it, so task retries write identical bytes. No step requires a shuffle.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from uuid import NAMESPACE_URL

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lendlake.llm import warc_records
from lendlake.llm.html_text import ParsedPage, parse_html
from lendlake.llm.warc_records import (
    END_OF_RECORD,
    Message,
    BodyTooLargeError,
    is_digest_mismatch,
    format_record,
    format_warc_digest,
)
from lendlake.llm.workers import SLICE_BYTES, map_slices, prepare_workers
from lendlake.settings import require_count
from lendlake.sources import files

# Limit on what a task buffers for one untrusted record: its decompressed body or its declared Content-Length.
MAX_RECORD_BYTES = 32 * 2**20

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_LOOKS_LIKE_HTML = re.compile(
    r"(?i)\s*<(?:!doctype html|!--|(?:html|head|body|title|script|div|h1|p|a)[\s>])"
)
_GZIP_LEVEL = 6
_RECORD_START = b"WARC/1."
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_ID_NAMESPACE = NAMESPACE_URL.bytes
_JSON_ENCODER = json.JSONEncoder(check_circular=False)
_DERIVED_TYPE = pa.struct(
    {
        "status": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "payload_digest": pa.string(),
        "digests_match": pa.bool_(),
        "metadata_id": pa.string(),
        "metadata_record": pa.binary(),
        "conversion_id": pa.string(),
        "conversion_record": pa.binary(),
    }
)


def with_derivatives(
    records: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Add the metadata and text records derived from the raw bytes in the ``record`` column.

    ``metadata_record`` holds JSON with all WARC and HTTP headers of the response, its digests, title and
    links. ``conversion_record`` holds its full text. The other new columns are ``metadata_id``,
    ``conversion_id``, ``refers_to``, ``target_uri``, ``payload_digest`` (as declared, otherwise computed),
    ``digests_match`` (no declared digest fails verification) and ``status``:

    * ``converted``: both records exist. An empty page gives an empty text. HTML is detected even without
      a declared content type.
    * ``not_text``, ``unreadable`` or ``too_large``: the payload has another content type, cannot be decoded,
      or would decompress to more than ``max_record_bytes``. Only the metadata record is produced.
    * ``not_response`` or ``malformed``: the record has another WARC type, or is null, empty, truncated or
      missing its id. The other columns are null.

    Duplicate records give identical rows, and empty input gives empty output. Existing columns with the
    new names are overwritten.
    """
    require_count("max_record_bytes", max_record_bytes)

    def derive(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (
                _derive_records(data or b"", max_record_bytes)
                for data in batch.to_pylist()
            )
            for output_batch in _batch_by_size(rows, _derived_size_bytes):
                yield pa.array(output_batch, _DERIVED_TYPE)

    prepare_workers(records.sparkSession)
    derived = F.arrow_udf(derive, from_arrow_type(_DERIVED_TYPE))(
        F.col("record").cast("binary")
    )
    return records.withColumns(
        {field.name: derived[field.name] for field in _DERIVED_TYPE}
    )


def write_derivatives(
    records: DataFrame,
    out_dir: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    once_read: Callable[[], None] | None = None,
) -> DataFrame:
    """Derive records in one pass and write them to a new directory as gzipped WARC: metadata to ``wat``, text to ``wet``.

    The output of ``with_derivatives``, minus the ``record`` column, is saved there as ``derivatives`` and returned.
    The ``once_read`` callback runs after the last read of ``records`` and before the archives are written. Callers
    can use it to delete responses staged on scratch space, so that input and archives never occupy the disk at once.
    """
    derived_df = with_derivatives(records, max_record_bytes).drop("record")
    derived_df.write.parquet(f"{out_dir}/derivatives", compression="zstd")
    if once_read:
        once_read()
    derived_df = records.sparkSession.read.schema(derived_df.schema).parquet(
        f"{out_dir}/derivatives"
    )
    write_warc(derived_df, "metadata_record", f"{out_dir}/wat")
    write_warc(derived_df, "conversion_record", f"{out_dir}/wet")
    return derived_df


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record, with its source ``file`` and raw ``record`` bytes.

    Files are streamed and split wherever a record terminator is followed by a version line. A record whose
    block contains that delimiter, such as a nested archive, is reassembled using its declared length. If that
    length exceeds ``max_record_bytes``, or an input split of a large plain file falls at that delimiter, the
    record stays in fragments, the first of which is malformed. An incorrect length therefore never causes the
    rest of a file to be dropped or buffered.
    """
    require_count("max_record_bytes", max_record_bytes)
    prepare_workers(spark)
    raw_df = spark.read.option(
        "lineSep", (END_OF_RECORD + _RECORD_START).decode()
    ).text(path)
    fragments_df = raw_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    return fragments_df.mapInArrow(
        lambda batches: _reassemble_record_batches(batches, max_record_bytes),
        "file string, record binary",
    )


def write_warc(
    df: DataFrame, column: str, path: str, compression: str = "gzip"
) -> None:
    """Write the non-null records of a column to a new directory, one ``.warc.gz`` or ``.warc`` file per partition.

    ``compression`` is ``gzip`` or ``none``. Each record is a separate gzip member, so a reader can seek to it.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(f"compression must be gzip or none, not {compression!r}")
    spark = df.sparkSession
    record = F.col(column).cast("binary")
    # Spark's text writer appends a separator to each value, so strip the record's trailing bytes and use them as the separator.
    if compression == "gzip":
        serialized = map_slices(spark, record, _gzip_without_last_byte, "binary")
        line_sep = b"\0"
        suffix = ".warc.gz"
    else:
        serialized = F.substring(record, 1, F.octet_length(record) - len(END_OF_RECORD))
        line_sep, suffix = END_OF_RECORD, ".warc"
    df.where(record.isNotNull()).select(serialized.cast("string")).write.text(
        path, "none", line_sep.decode()
    )
    for name in files.list_names(spark, path):
        if name.endswith(".txt"):
            files.move(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}{suffix}"
            )


def _gzip_without_last_byte(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the last byte, which is the high byte of the uncompressed size.

    If that byte is nonzero, an empty gzip member is appended first so that the dropped byte is always 0.
    """
    members = (
        gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in records.to_pylist()
    )
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def _batch_by_size(items: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    """Group items into batches of roughly ``SLICE_BYTES``."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item)
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _derived_size_bytes(row: dict) -> int:
    return len(row.get("metadata_record") or b"") + len(
        row.get("conversion_record") or b""
    )


def _derive_records(data: bytes, max_bytes: int) -> dict:
    try:
        source = warc_records.parse_record(data)
    except ValueError:
        return {"status": "malformed"}
    get_header, block = source.fields.get, source.body
    if get_header("warc-type") != "response":
        return {"status": "not_response"}

    response = (
        Message.parse(block)
        if block.startswith(b"HTTP/")
        else Message("", [], {}, block)
    )
    declared_block_digest = get_header("warc-block-digest")
    declared_payload_digest = get_header("warc-payload-digest")
    block_digest = format_warc_digest(block)
    payload_digest = declared_payload_digest or format_warc_digest(response.body)
    status, page = _parse_response_page(response, max_bytes)
    source_id = get_header("warc-record-id")
    target_uri = get_header("warc-target-uri")
    inherited_headers = {
        "WARC-Refers-To": source_id,
        "WARC-Date": get_header("warc-date"),
        "WARC-Target-URI": target_uri,
        "WARC-Truncated": get_header("warc-truncated"),
    }

    def build_record(
        record_type: str, record_id: str, content: str, extra_headers: dict
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            **inherited_headers,
            **extra_headers,
        }
        return format_record(headers, content.encode(errors="replace"))

    metadata_id = _make_record_id(f"metadata {source_id} {block_digest}")
    conversion_id = (
        _make_record_id(f"conversion {source_id} {block_digest}") if page else None
    )
    envelope = _build_wat_envelope(
        source, declared_block_digest or block_digest, response, payload_digest, page
    )
    metadata_headers = {
        "WARC-Concurrent-To": conversion_id,
        "Content-Type": "application/json",
    }
    text_headers = {
        "WARC-Source-Payload-Digest": payload_digest,
        "Content-Type": "text/plain; charset=utf-8",
    }
    return {
        "status": status,
        "refers_to": source_id,
        "target_uri": target_uri,
        "payload_digest": payload_digest,
        "digests_match": not (
            is_digest_mismatch(declared_block_digest, block)
            or is_digest_mismatch(declared_payload_digest, response.body)
        ),
        "metadata_id": metadata_id,
        "metadata_record": build_record(
            "metadata", metadata_id, _JSON_ENCODER.encode(envelope), metadata_headers
        ),
        "conversion_id": conversion_id,
        "conversion_record": (
            build_record("conversion", conversion_id, page.text, text_headers)
            if page
            else None
        ),
    }


def _make_record_id(name: str) -> str:
    """Return the UUIDv5 of ``name`` as a WARC record id, formatted directly from the SHA-1 digest."""
    hex_digest = hashlib.sha1(_ID_NAMESPACE + name.encode()).hexdigest()
    variant = "89ab"[int(hex_digest[16], 16) % 4]
    return f"<urn:uuid:{hex_digest[:8]}-{hex_digest[8:12]}-5{hex_digest[13:16]}-{variant}{hex_digest[17:20]}-{hex_digest[20:32]}>"


def _parse_response_page(
    response: Message, max_bytes: int
) -> tuple[str, ParsedPage | None]:
    media_type = response.get("Content-Type", "").partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain", ""):
        return "not_text", None
    try:
        text = warc_records.decode_response_body(response, max_bytes)
    except BodyTooLargeError:
        return "too_large", None
    except ValueError:
        return "unreadable", None
    if media_type == "text/plain":
        return "converted", ParsedPage(text, None, [])
    return (
        ("converted", parse_html(text))
        if media_type or _LOOKS_LIKE_HTML.match(text)
        else ("not_text", None)
    )


def _build_wat_envelope(
    source: Message,
    block_digest: str,
    response: Message,
    payload_digest: str,
    page: ParsedPage | None,
) -> dict:
    """Build the metadata in WAT layout, except that headers are lists of pairs to preserve duplicates."""
    http_metadata = {
        "Status-Line": response.first_line,
        "Headers": response.headers,
        "Entity-Length": len(response.body),
        "Entity-Digest": payload_digest,
    }
    if page:
        links = [{"path": path, "url": url} for path, url in page.links]
        http_metadata["HTML-Metadata"] = {"Head": {"Title": page.title}, "Links": links}
    return {
        "Envelope": {
            "Format": source.first_line,
            "WARC-Header-Metadata": source.headers,
            "Block-Digest": block_digest,
            "Payload-Metadata": {"HTTP-Response-Metadata": http_metadata},
        }
    }


def _reassemble_record_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (file_path, _), split_rows in groupby(rows, key=lambda row: row[:2]):
        for records in _batch_by_size(
            _iter_records((fragment for _, _, fragment in split_rows), max_bytes), len
        ):
            yield pa.record_batch(
                {"file": [file_path] * len(records), "record": records}
            )


def _iter_records(fragments: Iterator[bytes], max_bytes: int) -> Iterator[bytes]:
    """Reassemble the records of one input split. An incorrect declared length does not consume subsequent records."""
    pushback: deque[bytes] = deque()

    def next_fragment() -> bytes | None:
        if pushback:
            return pushback.popleft()
        fragment = next(fragments, None)
        return (
            fragment
            if fragment is None or fragment.startswith(b"WARC/")
            else _RECORD_START + fragment
        )

    while (first_fragment := next_fragment()) is not None:
        message = Message.parse(first_fragment)
        declared_length = message.get("Content-Length", "")
        remaining_bytes = (
            int(declared_length) - len(message.body)
            if _CONTENT_LENGTH_PATTERN.fullmatch(declared_length)
            else 0
        )
        continuations = []
        while (
            0 < remaining_bytes
            and int(declared_length) <= max_bytes
            and (fragment := next_fragment()) is not None
        ):
            continuations.append(fragment)
            remaining_bytes -= len(END_OF_RECORD) + len(fragment)
        # The last fragment of a file still includes its record terminator.
        if remaining_bytes in (0, -len(END_OF_RECORD)):
            yield END_OF_RECORD.join([first_fragment, *continuations]) + END_OF_RECORD[
                -remaining_bytes:
            ]
        else:
            pushback.extendleft(reversed(continuations))
            yield first_fragment
