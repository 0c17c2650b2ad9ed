import base64
import hashlib
import io

import duckdb
import pyarrow as pa
import pytest
import zstandard

from postpulse.llm import jobs, jobs_sql
from postpulse.llm.seekable import SeekableReader, SeekableWriter
from postpulse.llm.warc import Archive
from tests.helpers import assert_same_rows, records, collect_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_table,
)


def make_pages_df(spark, rows):
    """Build a pages DataFrame from rows of `page_id, html` and an optional `url`."""
    return make_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "lang": "url"}
    )


def test_bundle_is_readable_by_frame_and_as_standard_zstd_stream():
    payloads = [generate_text(n, 10 * n + 1).encode() for n in range(30)]
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream, frame_bytes=500)
    locations = [writer.add(payload) for payload in payloads]
    writer.finish()
    buffer = stream.getvalue()
    reader = SeekableReader(pa.BufferReader(buffer))
    assert 1 < locations[-1][0] < len(payloads) - 1
    assert all(
        reader.frame(frame)[offset:].startswith(payload)
        for (frame, offset), payload in zip(locations, payloads)
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(buffer), read_across_frames=True)
        .read()
    )
    assert decompressed == b"".join(payloads)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(buffer[:-3]))


@pytest.mark.parametrize("revisit_from_bytes", [0, 5])
def test_pages_round_trip_and_duplicates_refer_to_highest_id(
    spark, tmp_path, nothing_is_small, revisit_from_bytes
):
    rows = make_edge_case_rows() + [
        (1, "tiny"),
        (2, "tiny"),
        (3, "a\r\n\r\nWARC/1.1\r\n\r\n"),
    ]
    rows += [(n, "common") for n in range(4, 40)]
    archive = Archive.at(spark, str(tmp_path))
    archive.write(
        make_pages_df(spark, rows),
        revisit_from_bytes=revisit_from_bytes,
        frame_bytes=2_000,
        bundle_bytes=1_500,
    )
    expected = []
    for page_id, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        ]
        response_page_id = (
            max(matching_ids, default=None)
            if len(payload) >= revisit_from_bytes
            else page_id
        )
        record_fields = (
            ("response", payload, None)
            if response_page_id == page_id
            else ("revisit", None, response_page_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    actual = records(archive.records())
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        "refers_to",
    )
    assert sort_rows(
        tuple(row[column] for column in columns) for row in actual
    ) == sort_rows(expected)
    responses = {
        row["record_id"]: row["page_id"]
        for row in actual
        if row["record_type"] == "response"
    }
    assert all(
        responses[row["refers_to_record"]] == row["refers_to"]
        for row in actual
        if row["payload"] is None
    )
    assert len(list(tmp_path.glob("bundles/*"))) > 3


def test_lookup_by_record_id_does_not_read_other_frames(spark, tmp_path):
    archive = Archive.at(spark, str(tmp_path))
    rows = [
        (n, generate_text(n, 300), f"http://example.com/{n} é\r\nX-Page-ID: 0")
        for n in range(6)
    ]
    archive.write(make_pages_df(spark, rows).coalesce(1), frame_bytes=1)
    last_entry = max(records(archive.index()), key=lambda entry: entry["frame"])
    bundle_path = tmp_path / "bundles" / last_entry["bundle"]
    # Deliberately corrupt the first frame, and add an orphaned bundle to simulate partial output from a lost task.
    bundle_path.write_bytes(bytes(50) + bundle_path.read_bytes()[50:])
    bundle_path.with_name("stray.warc.zst").write_bytes(b"half written")
    result_df = archive.records(
        spark.createDataFrame([(last_entry["record_id"],)], "record_id string")
    )
    page_id = last_entry["page_id"]
    url = f"http://example.com/{page_id}%20%C3%A9%0D%0AX-Page-ID:%200"
    assert collect_sorted_tuples(result_df.select("page_id", "url", "payload")) == [
        (page_id, url, generate_text(page_id, 300).encode())
    ]


def test_archived_pages_job_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.register("pages", read_parquet_table(sample_data, "pages"))
        expected = connection.sql(jobs_sql.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(jobs.archived_pages(spark, sample_data), expected)
