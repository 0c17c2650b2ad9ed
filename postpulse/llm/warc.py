"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles, indexed by record ID.

    <folder>/bundles/<name>.warc.zst    uniquely named files written by Spark tasks
    <folder>/index/                     Parquet: record_id, page_id, bundle, frame, offset, length

The index is the source of truth for an archive's contents. Spark only commits index rows from
successful tasks, so orphaned bundles from failed tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, octet_length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from postpulse.llm.batches import encode_utf8
from postpulse.llm.seekable import SeekableReader, SeekableWriter
from postpulse.operators.joins import lookup_join, get_shuffle_partitions
from postpulse.sources.folders import Folder, open_file_system
from postpulse.sources.scratch import Scratch

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:x-page:unknown"
_BLANK_LINE = b"\r\n\r\n"
_ROWS_PER_BATCH = 256
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class Archive:
    """A WARC archive stored in a folder accessible to all executors."""

    folder: Folder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Archive:
        return cls(Folder(spark, path))

    def write(
        self,
        pages_df: DataFrame,
        *,
        revisit_from_bytes: int = 0,
        captured_at: datetime | None = None,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 1 << 30,
    ) -> None:
        """Write a new archive with one record per input row (`page_id`, `url`, `html`; other columns are ignored).

        Payloads of at least `revisit_from_bytes` are deduplicated: the page with the highest ID becomes
        the response record and the rest become revisit records. Null HTML is an empty payload, and null IDs
        rank lowest. Tied rows, such as duplicates, are all written with the same record ID. URL characters
        that are invalid in a header are percent-encoded. A large page gets its own frame.
        """
        pages_df = pages_df.select(
            col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
        )
        # Deduplicate on SHA-256 because SHA-1, used for the record digests, has known collisions.
        pages_df = pages_df.withColumn("content", unhex(sha2("payload", 256)))
        duplicates = pages_df.where(
            octet_length("payload") >= revisit_from_bytes
        ).groupBy("content")
        duplicates = duplicates.agg(
            F.max("page_id").alias("response"), count("*").alias("pages")
        ).where("pages > 1")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        bundles_path = (self.folder / "bundles").path
        with Scratch(pages_df.sparkSession) as scratch:
            joined_df = lookup_join(
                pages_df, scratch.save(duplicates.drop("pages")), ["content"], "left"
            )
            write_partition = partial(
                _write_bundles, bundles_path, date, frame_bytes, bundle_bytes
            )
            joined_df.mapInArrow(
                write_partition, from_arrow_schema(_INDEX_SCHEMA)
            ).write.parquet((self.folder / "index").path)

    def index(self) -> DataFrame:
        """Return each record's location: bundle, frame, and offset and length within the decompressed frame."""
        return self.folder.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            (self.folder / "index").path
        )

    def records(self, ids_df: DataFrame | None = None) -> DataFrame:
        """Return parsed records, optionally filtered by the `record_id` or `page_id` values in `ids_df`.

        Only frames with matching records are read. Revisit records have a null `payload` but keep its size
        and digest; `refers_to` is the response's page ID. A payload digest mismatch raises an error.
        """
        index_df = (
            self.index()
            if ids_df is None
            else self.index().join(ids_df, ids_df.columns, "left_semi")
        )
        index_df = index_df.select("bundle", "frame", "offset", "length")
        frame_group = floor(col("frame") / _FRAMES_PER_READ)
        partitioned_df = index_df.repartition(
            get_shuffle_partitions(index_df), "bundle", frame_group
        )
        read_partition = partial(_read_records, (self.folder / "bundles").path)
        return partitioned_df.sortWithinPartitions(
            "bundle", "frame", "offset"
        ).mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _write_bundles(
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = open_file_system(folder)
    pages = _iter_rows(batches)
    for first_page in pages:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        index_entries = []
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{bundle_name}", compression=None) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            for page in chain([first_page], pages):
                record_id, record = _format_record(page, date)
                entry = (
                    record_id,
                    page["page_id"],
                    bundle_name,
                    *writer.add(record),
                    len(record),
                )
                index_entries.append(dict(zip(_INDEX_SCHEMA.names, entry)))
                if len(index_entries) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(index_entries, _INDEX_SCHEMA)
                    index_entries = []
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()
        yield pa.RecordBatch.from_pylist(index_entries, _INDEX_SCHEMA)


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = open_file_system(folder)
    for bundle_name, bundle_entries in groupby(
        _iter_rows(batches), itemgetter("bundle")
    ):
        with fs.open_input_file(f"{path}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_index, entries in groupby(bundle_entries, itemgetter("frame")):
                frame = reader.frame(frame_index)
                records = [
                    _parse_record(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return a page's record ID and serialized record. Revisit records keep the HTTP header but omit the body."""
    payload = page["payload"]
    record_id = _record_id(page["page_id"], page["content"])
    is_revisit = page["response"] not in (None, page["page_id"])
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": (
            _NO_URL
            if page["url"] is None
            else quote(page["url"], safe=string.punctuation)
        ),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "X-Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["response"], page["content"])
        fields["X-Refers-To-Page-ID"] = page["response"]
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    raw_ids = (fields.get(name) for name in ("X-Page-ID", "X-Refers-To-Page-ID"))
    page_id, refers_to = (None if raw_id is None else int(raw_id) for raw_id in raw_ids)
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": page_id,
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To"),
    }


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{content_hash.hex()}').urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
