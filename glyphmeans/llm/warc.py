"""WARC record serialisation, and writing and range-reading of multi-member gzip files in tasks."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from urllib.parse import quote

import pyarrow.fs

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None = None,
) -> bytes:
    """Build a response record, or a revisit record if given the ``original`` page's id and URL."""
    digest = hashlib.sha1(payload).digest()
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], date, digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into WARC headers and HTTP payload, verifying the digest of a response."""
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or len(body) != int(headers["Content-Length"]) + 4
    ):
        raise ValueError("This is not one whole WARC record")
    payload = body[:-4].partition(b"\r\n\r\n")[2]
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    if headers["WARC-Type"] == "response" and digest != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return headers, payload


class MemberWriter:
    """Write gzip members to a temporary file, then publish it under a name unique per attempt."""

    def __init__(self, folder_uri: str, extension: str):
        self.name = f"{uuid.uuid4().hex}.{extension}"
        self.size = 0
        self._files, self._folder = _resolve_filesystem(folder_uri)
        self._files.create_dir(self._folder)
        self._stream = self._files.open_output_stream(
            f"{self._folder}/_{self.name}", compression=None, buffer_size=1 << 20
        )

    def add(self, content: bytes) -> tuple[str, int, int]:
        """Append a gzip member and return its file name, offset and length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self.size += len(member)
        return self.name, self.size - len(member), len(member)

    def publish(self) -> None:
        self._stream.close()
        self._files.move(f"{self._folder}/_{self.name}", f"{self._folder}/{self.name}")


class MemberReader:
    """Read gzip members by byte range from a folder, keeping the most recently used file open."""

    def __init__(self, folder_uri: str):
        self._files, self._folder = _resolve_filesystem(folder_uri)
        self._name = self._open = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.close()
            self._name, self._open = name, self._files.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._open.read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        if self._open:
            self._open.close()


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI for PyArrow. Hadoop leaves paths unescaped and uses ``s3a`` for S3."""
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _target_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARACTERS) if url else "about:blank"


def _record_id(page_id: int | None, url: str | None, date: str, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {date} {digest.hex()}').urn}>"
