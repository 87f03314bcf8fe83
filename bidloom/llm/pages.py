"""Extraction of text, title, meta tags and links from HTTP responses."""

import codecs
import html
import re
import zlib
from contextlib import suppress
from dataclasses import dataclass, field

from bidloom.llm.warc import Message

# A body that decompresses beyond this size is reported as unreadable instead of exhausting memory.
_MAX_BODY_BYTES = 256 << 20

_HTML_TYPES = ("text/html", "application/xhtml+xml")

# Elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption dd div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul".split()
)

# Unclosed markup matches to the end of the page, so no position is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|template|title)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


@dataclass
class Page:
    """Content extracted from a payload. ``text`` is None if the payload is not text."""

    text: str | None = None
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def read_page(response: Message) -> Page:
    """Decode and parse a response body. Raises ValueError if it cannot be decoded."""
    content_type = (response.get("Content-Type") or _HTML_TYPES[0]).lower()
    if not content_type.startswith(("text/", *_HTML_TYPES)):
        return Page()
    body = response.body
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        body = _decode_chunked(body)
    if (response.get("Content-Encoding") or "identity").lower() != "identity":
        body = _inflate(body)
    source = _decode(body, content_type)
    return (
        read_html(source) if content_type.startswith(_HTML_TYPES) else Page(text=source)
    )


def read_html(source: str) -> Page:
    """Extract the visible text (one line per block), title, meta tags and unresolved links."""
    page, lines, position = Page(), [[]], 0
    for markup in _MARKUP.finditer(source):
        lines[-1].append(source[position : markup.start()])
        position = markup.end()
        raw_element, raw_text, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif attributes:
            items = _parse_attributes(attributes).items()
            page.links += [
                {"tag": tag, "url": url} for key, url in items if key in ("href", "src")
            ]
        elif raw_element.lower() == "title" and page.title is None:
            page.title = _plain(raw_text)
    lines[-1].append(source[position:])
    page.text = "\n".join(filter(None, (_plain("".join(line)) for line in lines)))
    return page


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(source)
    }


def _plain(source: str) -> str:
    return " ".join(_unescape(source).split())


def _unescape(source: str) -> str:
    """Unescape HTML entities, returning the input unchanged on failure.

    Python raises ValueError for a numeric character reference with thousands of digits.
    """
    with suppress(ValueError):
        return html.unescape(source)
    return source


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header; such a body is returned unchanged.
    """
    size_line = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
    chunks, position = [], 0
    while (match := size_line.match(body, position)) and (size := int(match[1], 16)):
        position = match.end() + size
        chunks.append(body[match.end() : position])
    return b"".join(chunks) if chunks or match else body


def _inflate(body: bytes) -> bytes:
    gzip_or_zlib = 32 + zlib.MAX_WBITS
    raw_deflate = -zlib.MAX_WBITS
    for wbits in (gzip_or_zlib, raw_deflate):
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(wbits)
            decompressed = decompressor.decompress(body, _MAX_BODY_BYTES)
            if decompressor.eof:
                return decompressed
    raise ValueError("unreadable content encoding")


def _decode(body: bytes, content_type: str) -> str:
    """Decode using the BOM, the header charset, the in-page charset or UTF-8, in that order."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if not body.startswith(codecs.BOM_UTF8):
        for charset in _CHARSET.findall(
            f"{content_type} {body[:1024].decode('latin-1')}"
        ):
            with suppress(LookupError, ValueError):
                return body.decode(charset, "replace").encode(errors="replace").decode()
    return body.decode("utf-8-sig", "replace")
