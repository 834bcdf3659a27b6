"""Serialisation and parsing of WARC 1.1 records (ISO 28500)."""

import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
MAX_HEADER_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20


def build_page_record(page: dict, date: str) -> bytes:
    """Build a ``response`` record with the page's payload, or a ``revisit`` if ``refers_to`` is set."""
    is_revisit = page["refers_to"] is not None
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_header}Content-Length: {page['size']}\r\n\r\n".encode()
    block += b"" if is_revisit else page["payload"]
    digest = page["digest"] if is_revisit else hashlib.sha1(page["payload"]).hexdigest()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"], digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next header's raw bytes and its fields by lowercase name, or ``None`` at EOF."""
    while (line := stream.readline(MAX_HEADER_BYTES)) in (LINE_END, b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
    header, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(MAX_HEADER_BYTES)) not in (LINE_END, b"\n"):
        header += line
        if not line.endswith(b"\n") or len(header) > MAX_HEADER_BYTES:
            raise ValueError("A record's head does not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A record lacks its Content-Length")
    return bytes(header + line), fields


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Stream the content block after a header in chunks, so records of any size can be copied."""
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, CHUNK_BYTES))):
            raise ValueError("A record is shorter than its Content-Length")
        remaining -= len(chunk)
        yield chunk


def extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    """Return the content block with its HTTP headers, if any, removed."""
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return block.partition(RECORD_END)[2] if is_http else block


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"
