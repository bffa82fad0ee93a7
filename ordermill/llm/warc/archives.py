"""Read WARC files, and write captures as WARC files with deduplicated payloads.

A *capture* has a ``page_id``, a ``url`` and a binary ``payload``, and optionally a ``fetched_at``
timestamp and an ``http_head``.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    translate,
    unix_micros,
)

from ordermill.llm.batches import SLICE_BYTES, map_batches, slice_batches
from ordermill.llm.joins import not_among, deduplicate_keys
from ordermill.llm.warc.records import (
    RESPONSE,
    REVISIT,
    parse_digest,
    compute_digest,
    format_record,
    parse_records,
    build_default_http_head,
    split_http,
    canonicalize_field_name,
)
from ordermill.llm.warc.revisits import resolve_revisits
from ordermill.storage.files import open_file, write_file_atomically
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_RECORDS = (
    "record_id string, record_type string, page_id long, url string, fetched_at string, "
    "refers_to_record string, refers_to_url string, refers_to_time string, "
    "payload_digest string, payload_bytes long"
)
_CONTENT = "revisit_fields map<string,string>, http_head binary, payload binary"
_TIMES = ("fetched_at", "refers_to_time")


def write_archives(
    captures: DataFrame,
    folder: Folder,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> None:
    """Write one record per capture, with new headers, to ``.warc.gz`` files in a new folder.

    Among captures with identical payloads of at least ``min_revisit_bytes``, the lowest ``page_id``
    becomes the response and the rest become revisits of it. Null ids sort last, and ties go to the
    earlier timestamp. This step shuffles only headers, and revisits are written from those headers.

    A null payload defaults to empty, a null URL to ``about:blank`` and a null timestamp to the
    write time. Rows with the same id, URL, timestamp and payload are deduplicated. Payloads are
    never truncated; other columns are ignored.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    df = _add_header_columns(captures)
    with ScratchSpace(folder.spark) as scratch:
        header_cols = ["record_id", "page_id", "url", "date", "digest", "size"]
        http_head = F.min("http_head").alias("http_head")
        headers = scratch.keep(
            df.groupBy(*header_cols).agg(http_head, count("*").alias("rows"))
        )
        revisits = scratch.keep(_find_revisits(headers, min_revisit_bytes, scratch))
        responses = _select_responses(df, headers, revisits, scratch)
        records = responses.unionByName(revisits.drop("rows"), allowMissingColumns=True)
        _write_files(
            records, folder, "part", partial(_format_capture, level=compression_level)
        )


def deduplicate_archives(
    source: Folder,
    target: Folder,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> None:
    """Rewrite the archives under ``source`` to ``target``, deduplicated by ``write_archives``.

    A revisit whose original is missing, for example because it is in an earlier crawl, is copied
    with its existing fields. It can still be resolved when read together with that crawl.
    """

    def format_revisit(revisit: dict) -> bytes:
        fields = {
            canonicalize_field_name(name): value
            for name, value in revisit["revisit_fields"]
        }
        return format_record(fields, revisit["http_head"], compression_level)

    records = resolve_revisits(read_records(source))
    is_unresolved = col("payload").isNull()
    write_archives(
        records.where(~is_unresolved), target, min_revisit_bytes, compression_level
    )
    unresolved_df = records.where(is_unresolved).select("revisit_fields", "http_head")
    _write_files(unresolved_df, target, "unresolved", format_revisit)


def read_records(folder: Folder, with_payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files under a folder.

    A response's ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` are computed from the
    stored bytes. A revisit has only its declared digest and its ``refers_to_*`` references.
    ``with_payloads`` adds the ``http_head``, the ``payload`` and, for a revisit, all its fields as
    ``revisit_fields``. Files are streamed, and a corrupt file raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for *header, fields, http_head, payload in _read_file(uri):
                buffer.append(
                    [*header, fields, http_head, payload] if with_payloads else header
                )
                buffered_bytes += len(http_head) + len(payload or b"") + 256
                if buffered_bytes >= SLICE_BYTES:
                    yield list(zip(*buffer))
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    reader = folder.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    schema = f"{_RECORDS}, {_CONTENT}" if with_payloads else _RECORDS
    records = map_batches(
        reader.load(folder.path).select("path"), read_partition, schema
    )
    return records.withColumns(
        {name: col(name).try_cast("timestamp") for name in _TIMES}
    )


def _write_files(
    df: DataFrame, folder: Folder, prefix: str, format_row: Callable[[dict], bytes]
) -> None:
    """Write one file per non-empty partition, named so that a retried task rewrites its file."""
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        records = (
            format_row(row)
            for batch in slice_batches(batches)
            for row in batch.to_pylist()
        )
        if first := next(records, None):
            name = f"{prefix}-{TaskContext.get().partitionId():08d}.warc.gz"
            yield [[write_file_atomically(f"{uri}/{name}", chain([first], records))]]

    map_batches(df, write_partition, "size long").write.format("noop").mode(
        "append"
    ).save()


def _add_header_columns(captures: DataFrame) -> DataFrame:
    def get_optional_column(name: str, data_type: str) -> Column:
        return (col(name) if name in captures.columns else lit(None)).try_cast(
            data_type
        )

    if dict(captures.dtypes).get("fetched_at") == "timestamp_ntz":
        fetched_at_utc = col("fetched_at")
    else:
        micros = unix_micros(get_optional_column("fetched_at", "timestamp"))
        fetched_at_utc = (
            expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL 1 MICROSECOND") * micros
        )
    now = datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")
    date = translate(coalesce(fetched_at_utc.cast("string"), lit(now)), " ", "T")
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    df = captures.select(
        col("page_id").cast("long"),
        make_valid_utf8(coalesce("url", lit(_NO_URL))).alias("url"),
        concat(date, lit("Z")).alias("date"),
        get_optional_column("http_head", "binary").alias("http_head"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
        length(payload).alias("size"),
    )
    # Use a name-based UUID so that record ids are deterministic across task retries.
    key_hash = md5(to_json(struct("page_id", "url", "date", "digest")))
    uuid = regexp_replace(
        key_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return df.withColumn("record_id", concat(lit("<urn:uuid:"), uuid, lit(">")))


def _find_revisits(
    headers: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    eligible = headers.where(col("size") >= min_bytes)
    sort_key = struct(col("page_id").isNull(), "page_id", "date", "url", "record_id")
    per_payload = eligible.groupBy("digest", "size").agg(
        F.min(sort_key).alias("original"), count("*").alias("captures")
    )
    return (
        eligible.join(
            scratch.keep(per_payload.where(col("captures") > 1)), ["digest", "size"]
        )
        .where(col("record_id") != col("original.record_id"))
        .drop("captures")
    )


def _select_responses(
    captures: DataFrame, headers: DataFrame, revisits: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the deduplicated captures that are not revisits.

    Broadcasting a page id takes one bit while a record id takes many bytes, so record ids are used
    only for pages with a null id or with both a response and revisits.
    """
    page_id = col("page_id")
    record_id = col("record_id")
    count_deltas = headers.selectExpr("page_id", "1 AS vote").union(
        revisits.selectExpr("page_id", "-1")
    )
    revisit_only_pages = scratch.keep(
        count_deltas.dropna()
        .groupBy(page_id)
        .agg(F.sum("vote").alias("n"))
        .where("n = 0")
        .drop("n")
    )

    def drop_revisit_only(df: DataFrame) -> DataFrame:
        return not_among(df, page_id, revisit_only_pages)

    responses = not_among(
        drop_revisit_only(captures),
        record_id,
        drop_revisit_only(revisits).select(record_id),
    )
    return deduplicate_keys(
        responses, record_id, headers.where(col("rows") > 1).select(record_id)
    )


def _format_capture(capture: dict, level: int) -> bytes:
    original = capture["original"]
    http_head = capture["http_head"] or build_default_http_head(capture["size"])
    block = http_head if original else http_head + capture["payload"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": f"sha1:{parse_digest(capture['digest'])}",
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "X-Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    return format_record(fields, block, level)


def _read_file(uri: str) -> Iterator[tuple]:
    with open_file(uri) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if uri.endswith(".gz")
            else io.BufferedReader(file)
        )
        for fields, block in parse_records(stream):
            if fields.get("warc-type") == RESPONSE:
                http_head, payload = split_http(block)
                yield *_parse_header_fields(fields), compute_digest(payload), len(
                    payload
                ), None, http_head, payload
            elif fields.get("warc-type") == REVISIT:
                digest = parse_digest(fields.get("warc-payload-digest", ""))
                http_head, _ = split_http(block)
                yield *_parse_header_fields(fields), digest, None, list(
                    fields.items()
                ), http_head, None


def _parse_header_fields(fields: dict[str, str]) -> tuple:
    def get_url(name: str) -> str | None:
        """Return a URL field without the angle brackets that some WARC 1.0 writers add."""
        value = fields.get(name)
        return value[1:-1] if value and value[0] + value[-1] == "<>" else value

    return (
        fields.get("warc-record-id"),
        fields["warc-type"],
        int(fields["x-page-id"]) if "x-page-id" in fields else None,
        get_url("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        get_url("warc-refers-to-target-uri"),
        fields.get("warc-refers-to-date"),
    )
