"""Deriving metadata and plain-text records from archived web responses (WARC 1.1)."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

_RECORD = "record_type string, record_id string, refers_to string, header string, block binary"

#: Elements whose content is never shown, those that begin a new line, and table cells.
_HIDDEN = {"script", "style", "template", "noscript"}
_BLOCKS = set(
    "p div br li ul ol dl dt dd tr table h1 h2 h3 h4 h5 h6 article section nav main aside header footer title body pre blockquote hr form".split()
)
_CELLS = {"td", "th"}

_MARKUP = re.compile(r"<(?:!--|[!?]|/?([a-zA-Z][^\s/>]*)|/)")
_TAG_END = re.compile(r">|=\s*+([\"'])")
_SPACE = re.compile(r"[^\S\n]+")


def _after_tag(page: str, at: int) -> int:
    """Where the tag around ``at`` ends. A ``>`` in a quoted value doesn't end it."""
    while found := _TAG_END.search(page, at):
        if not found[1]:
            return found.end()
        at = page.find(found[1], found.end()) + 1
        if not at:
            break
    return len(page)


def _after_hidden(page: str, name: str, at: int) -> int:
    """Where the closing tag of a hidden element begins."""
    found = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
    return found.start() if found else len(page)


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line per block, without blank lines.

    Table cells are parted by a space. Line ends of the source count as spaces, except in ``pre``.
    As in a browser, a comment, tag or script that is never closed hides the rest of the page.
    The page is gone through once, however broken it is.
    """
    pieces, at, preformatted = [], 0, False
    while at < len(page):
        found = _MARKUP.search(page, at)
        text = html.unescape(page[at : found.start() if found else len(page)])
        pieces.append(text if preformatted else text.replace("\n", " "))
        if not found:
            break
        name, opens = (found[1] or "").lower(), found[0][1] != "/"
        if found[0] == "<!--":
            at = page.find("-->", found.end() - 2) + 3
            at = at if at > 2 else len(page)
        elif not name:  # a declaration or a stray sign
            at = page.find(">", found.end()) + 1 or len(page)
        else:
            at = _after_tag(page, found.end())
            if name in _HIDDEN and opens:
                at = _after_hidden(page, name, at)
            preformatted = opens if name == "pre" else preformatted
            pieces.append("\n" if name in _BLOCKS else " " if name in _CELLS else "")
    lines = (line.strip() for line in _SPACE.sub(" ", "".join(pieces)).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    """A labelled digest as WARC headers give it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and body of an HTTP message.

    A block that does not begin with a status line is all body.
    """
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = [line.partition(":") for line in lines if ":" in line]
    return status, [(name.strip(), value.strip()) for name, _, value in pairs], body


def derive(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> list[dict]:
    """The metadata record of a response, and its text record if it holds HTML or plain text."""
    block = block or b""
    status, headers, body = read_response(block)
    kind = next((value for name, value in headers if name.lower() == "content-type"), "text/html")
    found = re.search(r"charset=[\"']?([\w-]+)", kind, re.I)
    payload, source = digest(body), record_id or ""

    fields = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in headers)]
    fields += [("payload-digest", payload), ("payload-length", str(len(body)))]
    content = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    made = [("metadata", "application/warc-fields", content)]
    if kind.lower().startswith(("text/html", "application/xhtml", "text/plain")):
        try:
            text = body.decode(found[1] if found else "utf-8", "replace")
        except LookupError:  # a charset that nobody knows
            text = body.decode("utf-8", "replace")
        text = text if kind.lower().startswith("text/plain") else page_text(text)
        made.append(("conversion", "text/plain; charset=utf-8", text.encode()))

    records = []
    for record_type, content_type, content in made:
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {source} {uri} {date} {payload}')}>"
        names = {
            "WARC-Type": record_type,
            "WARC-Record-ID": own,
            "WARC-Refers-To": record_id,
            "WARC-Target-URI": uri,
            "WARC-Date": date,
            "WARC-Block-Digest": digest(content),
            "Content-Type": content_type,
            "Content-Length": str(len(content)),
        }
        header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in names.items() if value is not None) + "\r\n"
        records.append({"record_type": record_type, "record_id": own, "refers_to": record_id, "header": header, "block": content})
    return records


def derive_records(responses: DataFrame) -> DataFrame:
    """Make the metadata and the plain-text record of every archived response.

    Both name the response in ``refers_to``, so they can be kept apart from the archive. The
    metadata record holds the source's status, headers in their order and payload digest.
    Record ids follow from the source, so a repeated run makes the same records.

    Args:
        responses: ``record_id``, ``target_uri``, ``date`` (as in the WARC header) and ``block``,
            the HTTP message. Other columns are kept unless an output column has their name.

    Returns:
        One or two rows per response: its other columns with ``target_uri``, ``date``,
        ``record_type``, ``record_id``, ``refers_to``, ``header`` and ``block``. ``header``,
        ``block`` and two line ends make the record of a WARC file. A null or empty block gives a
        record of empty text; content that is no text gives metadata only.
    """

    def run(ids: pa.Array, uris: pa.Array, dates: pa.Array, bodies: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), uris.to_pylist(), dates.to_pylist(), bodies.to_pylist())
        fields = [(name, pa.binary() if name == "block" else pa.string()) for name in _NAMES]
        return pa.array([derive(*row) for row in rows], pa.list_(pa.struct(fields)))

    records = arrow_udf(run, f"array<struct<{_RECORD.replace(' ', ':').replace(',:', ',')}>>")
    kept = [c for c in responses.columns if c not in _NAMES]
    made = F.explode(records("record_id", "target_uri", "date", "block")).alias("made")
    return responses.select(*kept, made).select(*kept, "made.*")


_NAMES = [field.split()[0] for field in _RECORD.split(", ")]
