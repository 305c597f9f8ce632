"""Find credentials in texts, also where they are encoded.

Every text is searched as it is.  Then what looks encoded in it is unwrapped into
new layers (percent-encoding, Unicode escapes, base64, compressed data) and each
layer is searched and unwrapped in turn, until nothing new appears.  Layers know
which characters they came from, so what is found has a place in the original.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex")

# Codes may be encoded repeatedly (%2541 is %41 is A): one step takes all of that.
_PERCENT = re.compile(r"%(?:25)*[0-7][0-9A-Fa-f]|(?:%(?:25)*[89A-Fa-f][0-9A-Fa-f])+")
_HIGH_BYTE = re.compile(r"%(?:25)*([89A-Fa-f][0-9A-Fa-f])")
_ESCAPE = re.compile(
    r"\\+u[dD][89abAB][0-9a-fA-F]{2}\\+u[dD][c-fC-F][0-9a-fA-F]{2}|\\+(?:u005[cC]|x5[cC])*(?:u[0-9a-fA-F]{4}|x[0-9a-fA-F]{2})"
)
_ESCAPED_CODE = re.compile(r"[ux]([0-9a-fA-F]+)")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]+|[A-Za-z0-9+/_-]{16,})={0,2}")
_UNPRINTABLE = re.compile(r"[\x00-\x08\x0e-\x1f\x7f\ufffd]")
UNPACKED_BYTES = 1 << 26


@dataclass
class Layer:
    """A text, and for any part of it the characters of the original that it came from."""

    text: str
    origin: Callable[[int, int], tuple[int, int]]


def find_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of the credentials that stand in ``text`` as they are."""
    for found in _ASSIGN.finditer(text):
        if found.end(2) - found.start(2) >= 12:
            yield "assign", *found.span()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for found in pattern.finditer(text):
            yield kind, *found.span()


def _replace(layer: Layer, pattern: re.Pattern, decode: Callable[[str], str]) -> Iterator[Layer]:
    """The whole layer with every match decoded in its place."""
    parts, ends, sources, size, at = [], [], [], 0, 0
    for found in pattern.finditer(layer.text):
        # Plain text before the match, then the match; a source without an end stands for itself.
        for text, start, end in ((layer.text[at : found.start()], at, None), (decode(found.group()), *found.span())):
            if text:
                parts.append(text)
                size += len(text)
                ends.append(size)
                sources.append((start, end, size - len(text)))
        at = found.end()
    if not parts:
        return
    parts.append(layer.text[at:])
    ends.append(size + len(parts[-1]))
    sources.append((at, None, size))

    def origin(start: int, end: int) -> tuple[int, int]:
        a, a_end, a_at = sources[bisect_right(ends, start)]
        b, b_end, b_at = sources[bisect_right(ends, end - 1)]
        return layer.origin(a if a_end else a + start - a_at, b_end or b + end - b_at)

    yield Layer("".join(parts), origin)


def _percent(code: str) -> str:
    return bytes.fromhex("".join(_HIGH_BYTE.findall(code)) or code[-2:]).decode("utf-8", "replace")


def _escape(code: str) -> str:
    *_, high, low = "0", *_ESCAPED_CODE.findall(code)
    pair = high + low if high[0] in "dD" else low.zfill(4)
    return bytes.fromhex(pair).decode("utf-16-be", "replace")


def _unpack(data: bytes) -> bytes | None:
    """Decompressed data, the first ``UNPACKED_BYTES`` of it; None if ``data`` isn't compressed."""
    if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0):
        tool = zlib.decompressobj(47)
    elif data[:3] == b"BZh":
        tool = bz2.BZ2Decompressor()
    elif data[:6] == b"\xfd7zXZ\x00":
        tool = lzma.LZMADecompressor()
    else:
        return None
    try:
        return tool.decompress(data, UNPACKED_BYTES)
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return None


def _decoded(layer: Layer) -> Iterator[Layer]:
    """A layer for every stretch of base64 that holds text, compressed or not."""
    for found in _BASE64.finditer(layer.text):
        places = None
        code = found.group().rstrip("=")
        if "\n" in code:
            places = [i for i, c in enumerate(code) if c not in "\r\n"]
            code = code.replace("\r", "").replace("\n", "")
        code = code[: len(code) - (len(code) % 4 == 1)].replace("-", "+").replace("_", "/")
        data = base64.b64decode(code + "=" * (-len(code) % 4))
        packed, seen = False, set()
        while (inner := _unpack(data)) is not None and data not in seen:
            seen.add(data)  # some compressed data unpacks to itself
            packed, data = True, inner
        try:
            text = data.decode()
        except UnicodeDecodeError:
            continue
        if not text or _UNPRINTABLE.search(text):
            continue

        def origin(start: int, end: int, found=found, text=text, places=places, packed=packed, size=len(code)) -> tuple[int, int]:
            if packed:
                return layer.origin(*found.span())
            # Three bytes are four characters.
            first = len(text[:start].encode()) * 4 // 3
            last = min(size, -(-len(text[:end].encode()) * 4 // 3)) - 1
            if places:
                first, last = places[first], places[last]
            return layer.origin(found.start() + first, found.start() + last + 1)

        yield Layer(text, origin)


def find_secrets(text: str) -> dict[tuple[str, int, int], bool]:
    """All credentials in ``text``: kind, start and end, and whether they had to be decoded."""
    found = {span: False for span in find_plain(text)}
    todo, seen = [Layer(text, lambda start, end: (start, end))], set()
    while todo:
        layer = todo.pop()
        place = (layer.text, layer.origin(0, len(layer.text)) if layer.text else None)
        if place in seen:
            continue
        seen.add(place)
        if len(seen) > 1:
            for kind, start, end in find_plain(layer.text):
                found.setdefault((kind, *layer.origin(start, end)), True)
        if "%" in layer.text:
            todo.extend(_replace(layer, _PERCENT, _percent))
        if "\\" in layer.text:
            todo.extend(_replace(layer, _ESCAPE, _escape))
        todo.extend(_decoded(layer))
    return found


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The credentials in every whole text of ``docs``: ``doc_id`` and ``secrets``, an array.

    Each has a ``kind``, the characters ``start`` to ``end`` (exclusive) of the text,
    and whether it was ``decoded``:

    * ``assign``: a name such as ``password`` or ``api_key`` with a value of 12 characters or more;
    * ``access``: an access key id, ``AKIA`` and 14 characters or more;
    * ``hex``: 16 hexadecimal digits or more.

    They are sorted by start, kind in this order, and end.  Where one is found both
    plain and decoded, it counts as plain.  A place inside base64 is exact to a few
    characters; inside compressed data it is that of the whole data.  Compressed
    data is searched up to its first 64 MB, a guard against small texts that unpack
    to huge ones.  A null or empty text has none.  Repeated rows are reported each
    time; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    secret = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("decoded", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = find_secrets(text.as_py() or "").items()
                found = sorted(found, key=lambda x: (x[0][1], KINDS.index(x[0][0]), x[0][2]))
                rows.append([{"kind": k, "start": a, "end": b, "decoded": d} for (k, a, b), d in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(secret))], ["doc_id", "secrets"])

    schema = f"doc_id {id_type}, secrets array<struct<kind: string, start: long, end: long, decoded: boolean>>"
    return docs.select(id_col, text_col).mapInArrow(run, schema)
