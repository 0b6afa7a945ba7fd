"""Test web archive round trips and validate the file format with a standard decompressor and header parser."""

import base64
import hashlib
import io
import random
import shutil
import struct
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.errors import PythonException

from tallywick.llm.seekable import SeekableReader, SeekableWriter
from tallywick.llm.web_archive import BundleLimits, WebArchive, write_web_archive
from tests.helpers import frame, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, losing_executors, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"
# All pages are synthetic. One body contains a fake WARC record, and one URL contains a fake WARC header.
HTML = [
    *(
        "<p>the same page</p>" if n % 3 == 0 else f"<p>{generate_text(n % 70, 80)}</p>"
        for n in range(150)
    ),
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]
CORPUS = {
    2**40 * (n % 2) - 5 * n: (f"http://example.com/{n}?q=a%20b", html)
    for n, html in enumerate(HTML)
}
EDGE_CASE_URLS = {
    None: "about:blank",
    "": "about:blank",
    "http://example.com/é <b>\r\nWARC-Type: revisit": "http://example.com/%C3%A9%20%3Cb%3E%0D%0AWARC-Type:%20revisit",
}
CORPUS |= {n: (url, f"page {n % 2}") for n, url in enumerate(EDGE_CASE_URLS, 1)}


def encode_payload(html):
    return (html or "").encode()


def compute_payload_digest(html):
    return base64.b32encode(hashlib.sha1(encode_payload(html)).digest()).decode()


def reference_records(pages, min_bytes=0):
    """Return the expected ``(page_id, record_type, url, payload_bytes, payload_digest, refers_to, payload)`` rows."""
    first_id_by_payload, records = {}, []
    for page_id, (url, html) in sorted(pages.items()):
        payload = encode_payload(html)
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        record_type, trailing_fields = (
            ("response", (None, payload))
            if original_id == page_id
            else ("revisit", (original_id, None))
        )
        records.append(
            (
                page_id,
                record_type,
                EDGE_CASE_URLS.get(url, url),
                len(payload),
                f"sha1:{compute_payload_digest(html)}",
                *trailing_fields,
            )
        )
    return records


def collect_records(df):
    return collect_sorted_rows(df.drop("record_id", "date", "refers_to_record"))


def make_pages_df(spark, pages):
    rows = [(page_id, *page) for page_id, page in pages.items()]
    if rows:
        rows += [
            rows[1],
            (rows[1][0], "a smaller address", rows[1][2]),
            (rows[1][0], "z", None),
            (None, "no id", "x"),
        ]
    random.Random(0).shuffle(rows)
    return (
        frame(spark, PAGE_SCHEMA, rows)
        .repartition(3)
        .selectExpr("*", "0 AS payload", "0 AS key", "0 AS refers_to")
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "an archive"
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)
    with losing_executors(spark):
        write_web_archive(
            make_pages_df(spark, CORPUS),
            str(archive_dir),
            bundling=BundleLimits(4_000, 6_000),
            captured_at=captured_at,
        )
    return archive_dir


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, folder):
    (folder / "bundle-left-by-a-lost-task.warc.zst").write_bytes(b"half a file")
    archive = WebArchive.open(spark, str(folder))
    assert collect_records(archive.read()) == reference_records(CORPUS)
    expected_pages = [
        (page_id, EDGE_CASE_URLS.get(url, url), html or "")
        for page_id, (url, html) in sorted(CORPUS.items())
    ]
    assert (
        collect_sorted_rows(archive.pages(make_pages_df(spark, CORPUS)))
        == expected_pages
    )


def test_bundles_are_valid_seekable_warc_files_and_index_offsets_match(spark, folder):
    index_rows = WebArchive.open(spark, str(folder)).index.collect()
    headers = {}
    locations = {}
    for bundle_name in {row.bundle for row in index_rows}:
        data = (folder / bundle_name).read_bytes()
        n_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        seek_table = data[-17 - 12 * n_frames : -9]
        stream = io.BytesIO(data)
        contents = []
        assert (flags, magic, *struct.unpack("<II", seek_table[:8])) == (
            0x80,
            0x8F92EAB1,
            0x184D2A5E,
            12 * n_frames + 9,
        )
        for frame_index, (compressed_size, size, checksum) in enumerate(
            struct.iter_unpack("<III", seek_table[8:])
        ):
            content = zstandard.decompress(stream.read(compressed_size))
            offset = 0
            assert (len(content), xxhash.xxh64_intdigest(content) % 2**32) == (
                size,
                checksum,
            )
            while offset < size:
                raw_header = content[offset:].partition(b"\r\n\r\n")[0]
                header = BytesHeaderParser().parsebytes(
                    raw_header.removeprefix(b"WARC/1.1\r\n")
                )
                length = len(raw_header) + 4 + int(header["Content-Length"]) + 4
                assert (header["WARC-Type"] == "warcinfo") == (frame_index == 0)
                assert content[: offset + length].endswith(b"\r\n\r\n")
                assert header["WARC-Date"] == "2020-01-02T03:04:05Z"
                if frame_index:
                    headers[header["WARC-Record-ID"]] = header
                    locations[header["WARC-Record-ID"]] = (
                        bundle_name,
                        frame_index,
                        offset,
                        length,
                    )
                offset += length
            contents.append(content)
        assert zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        ).read() == b"".join(contents)

    assert locations == {
        row.record_id: (row.bundle, row.frame, row.offset, row.length)
        for row in index_rows
    }
    assert (
        len(locations)
        == len(CORPUS)
        > 3 * len({location[:2] for location in locations.values()})
    )
    assert len({row.bundle for row in index_rows}) > 3
    for revisit in (
        header for header in headers.values() if header["WARC-Type"] == "revisit"
    ):
        response = headers[revisit["WARC-Refers-To"]]
        assert (response["WARC-Type"], response["WARC-Payload-Digest"]) == (
            "response",
            revisit["WARC-Payload-Digest"],
        )
        assert response["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_fetch_reads_only_target_frame_and_full_read_detects_corruption(
    spark, folder, tmp_path
):
    archive = WebArchive.open(spark, str(shutil.copytree(folder, tmp_path / "copy")))
    target = archive.index.filter("frame = 2 AND offset > 0").first()
    bundle_path = tmp_path / "copy" / target.bundle
    data = bytearray(bundle_path.read_bytes())
    # Simulate corruption in the frame that precedes the target frame.
    data[data.index(zstandard.FRAME_HEADER, 1) + 100] ^= 0xFF
    bundle_path.write_bytes(data)
    requests_df = frame(
        spark,
        "record_id string",
        [(target.record_id,)] * 2 + [("<urn:unknown>",), (None,)],
    )
    assert collect_records(archive.fetch(requests_df)) == [
        row for row in reference_records(CORPUS) if row[0] == target.page_id
    ]
    with pytest.raises(PythonException, match="frame 1 is damaged"):
        archive.read().collect()


def test_small_payloads_are_not_deduplicated_with_broadcast_disabled(
    spark, tmp_path, as_if_huge, short_batches
):
    archive = write_web_archive(
        make_pages_df(spark, CORPUS), str(tmp_path / "archive"), min_revisit_bytes=20
    )
    assert (
        collect_records(archive.read())
        == reference_records(CORPUS, 20)
        != reference_records(CORPUS)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "u", "long " * 4_000_000)]], ids=["empty", "one long page"]
)
def test_handles_empty_input_and_page_larger_than_frame(spark, tmp_path, rows):
    archive = write_web_archive(
        frame(spark, PAGE_SCHEMA, rows), str(tmp_path / "archive")
    )
    assert collect_records(archive.read()) == reference_records(
        {page_id: page for page_id, *page in rows}
    )
    with pytest.raises(FileExistsError):
        write_web_archive(frame(spark, PAGE_SCHEMA, rows), str(tmp_path / "archive"))


def test_rejects_truncated_file():
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream, level=1)
    assert [writer.add(content) for content in (b"one", b"two")] == [0, 1]
    writer.finish()
    data = stream.getvalue().to_pybytes()
    reader = SeekableReader(pa.BufferReader(data))
    assert (len(reader), reader.frame(1)) == (2, b"two")
    for truncated in (data[:-1], data[1:], data[-9:], data[:3], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(pa.BufferReader(truncated))
