"""Serialize and parse WARC 1.1 (ISO 28500) records for web pages.

A *response* record holds an HTTP header and the page. A *revisit* record holds only the header and refers to the
response with the same payload. Two extension fields, ``Page-ID`` and ``Refers-To-Page-ID``, link records to their
source table.
"""

import base64
import hashlib
import uuid
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa

# The version line, revisit profile and characters allowed unescaped in a URI, as defined by the WARC and URI specs.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_CHARACTERS = ":/?#[]@!$&'()*+,;=%"
NO_URI = "about:blank"
_HEADER_TERMINATOR = b"\r\n\r\n"

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _HEADER_TERMINATOR
    )


def _encode_uri(url: bytes | None) -> str:
    return quote(url, URI_CHARACTERS) if url else NO_URI


@dataclass(frozen=True)
class Capture:
    """One archiving run. Record ids are derived deterministically from ``namespace``, so tasks need no coordination."""

    date: str
    namespace: uuid.UUID

    def record_id(self, name: int | str) -> str:
        return f"<{uuid.uuid5(self.namespace, str(name)).urn}>"

    def info(self, file_name: str) -> bytes:
        """Serialize the ``warcinfo`` record that starts a file."""
        fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
        return self._record(
            "warcinfo",
            file_name,
            fields,
            b"software: tallywick\r\nformat: WARC File Format 1.1\r\n",
        )

    def page(
        self,
        page_id: int,
        url: bytes | None,
        payload: bytes,
        refers_to: int | None,
        refers_to_url: bytes | None,
    ) -> bytes:
        """Serialize a page as a response record, or as a revisit record if ``refers_to`` is set."""
        http_header = _format_header(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": len(payload),
            },
        )
        fields = {
            "WARC-Target-URI": _encode_uri(url),
            "WARC-Payload-Digest": payload_digest(payload),
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if refers_to is None:
            return self._record("response", page_id, fields, http_header + payload)
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": self.record_id(refers_to),
            "WARC-Refers-To-Target-URI": _encode_uri(refers_to_url),
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": refers_to,
        }
        return self._record("revisit", page_id, fields | revisit_fields, http_header)

    def _record(
        self, record_type: str, name: int | str, fields: dict[str, object], block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self.record_id(name),
            "WARC-Date": self.date,
        }
        return b"".join(
            [
                _format_header(
                    VERSION, {**common_fields, **fields, "Content-Length": len(block)}
                ),
                block,
                _HEADER_TERMINATOR,
            ]
        )


def _read_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(_HEADER_TERMINATOR, start)
    return dict(
        line.split(": ", 1) for line in data[start:end].decode().split("\r\n")[1:]
    ), end + len(_HEADER_TERMINATOR)


def read_page(data: bytes, start: int) -> tuple[dict, int]:
    """Parse the response or revisit record at ``start``, and return a ``RECORD_SCHEMA`` row and the end offset.

    Validates the record length and, for responses, the payload digest.
    """
    if not data.startswith(VERSION.encode(), start):
        raise ValueError(f"no record begins at offset {start}")
    fields, block_start = _read_header(data, start)
    http_fields, payload_start = _read_header(data, block_start)
    end = block_start + int(fields["Content-Length"])
    is_response = fields["WARC-Type"] == "response"
    payload = data[payload_start:end]
    digest = fields["WARC-Payload-Digest"]
    if (
        not data.startswith(_HEADER_TERMINATOR, end)
        or is_response
        and payload_digest(payload) != digest
    ):
        raise ValueError(
            f"the record {fields['WARC-Record-ID']} does not have its stated length and digest"
        )
    row = {
        "page_id": int(fields["Page-ID"]),
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "payload_bytes": (
            len(payload) if is_response else int(http_fields["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if is_response else None,
    }
    return row, end + len(_HEADER_TERMINATOR)
