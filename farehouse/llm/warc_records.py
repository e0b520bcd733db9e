"""Build and parse WARC 1.1 records. Each is a separate gzip member, so it can be read by offset."""

import base64
import gzip
import hashlib
import re
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"
# The standard WARC profile for a revisit whose payload is unchanged.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_URL = "urn:farehouse:no-url"
_BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32, the conventional format for web archives."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def build_warcinfo_record(warc_date: str, label: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(warc_date, label),
        "WARC-Date": warc_date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: farehouse\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, digest: str, warc_date: str) -> bytes:
    """Build a response with the page's payload, or a revisit without it if `refers_to` is set."""
    headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": _record_id(warc_date, page["page_id"], page["url"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers)
    if page["refers_to"] is None:
        return _build_record(headers, block + page["payload"])
    revisit_headers = {
        "WARC-Type": REVISIT,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(
            warc_date, page["refers_to"], page["original_url"], digest
        ),
        "WARC-Refers-To-Target-URI": _escape_target_uri(page["original_url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": page["refers_to"],
    }
    return _build_record(headers | revisit_headers, block)


def parse_page_record(gzip_member: bytes) -> dict:
    """Parse `build_page_record` output. Raise ValueError if a response fails its digest check."""
    header_bytes, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == RESPONSE:
        payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
        if payload_digest(payload) != digest:
            raise ValueError(
                f"record {headers['WARC-Record-ID']} does not match its digest"
            )

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return {
        "page_id": get_int_header("Page-ID"),
        "url": (
            None
            if headers["WARC-Target-URI"] == _NO_URL
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "payload_digest": digest,
        "payload": payload,
    }


def _build_record(headers: dict, block: bytes) -> bytes:
    header_bytes = _format_headers("WARC/1.1", headers | {"Content-Length": len(block)})
    return gzip.compress(header_bytes + block + _BLANK_LINE, compresslevel=6, mtime=0)


def _format_headers(first_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(*parts) -> str:
    """Return a deterministic id, so a revisit can derive its response's id without a lookup."""
    return f"<{uuid5(NAMESPACE_URL, repr(parts)).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode control characters and spaces to prevent header injection."""
    if url is None:
        return _NO_URL
    return re.sub(r"[\x00-\x20\x7F]", lambda match: f"%{ord(match[0]):02X}", url)
