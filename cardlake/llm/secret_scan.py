"""Finding credentials in text, also where they are hidden under layers of encoding.

The scan keeps a worklist of layers. The text itself is the first. Whenever a layer holds percent escapes, character
escapes or base64 runs, wrapped ones included, what they decode to becomes a further layer. Decoded layers may be any bytes:
those that aren't UTF-8 are kept as lone surrogates, so compressed data and UTF-16 text in them are decoded as well.
Each layer is searched in turn until none is left. A layer seen before at the same place is not searched
again, so data that decodes to itself ends. A finding in an inner layer is reported at the characters of the original text
that encode it.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The kinds of credentials, in the order in which findings at one position are listed.
KINDS = ("assign", "access", "hex")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});")
#: Escapes of single characters, which stand beside numeric ones where bytes are written as text.
SIMPLE = {"n": "\n", "r": "\r", "t": "\t", "\\": "\\", "'": "'", '"': '"'}
ANY_ESCAPE = re.compile(ESCAPE.pattern + r"""|\\([nrt\\'"])""")
#: A run of base64, with the lines that follow it directly.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
LEAST_BASE64 = 20
#: How gzip, zlib, bzip2 and xz data start.
COMPRESSED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9][1\x17]|\xfd7zXZ\x00")
LONGEST_START = 6
#: Surrogates that stand for no byte.
NO_BYTE = re.compile("[\ud800-\udc7f\udd00-\udfff]")
#: Bytes of compressed data read at once, and of its contents made at once.
READ, MADE = 1 << 12, 1 << 16
#: Decompressed data is searched in pieces of about this many bytes, cut at white space. A piece that ends at a space is
#: continued from so many bytes before the marks that may stand between a name and its value.
PIECE, NAME = 1 << 22, 64

Locate = Callable[[int, int], tuple[int, int]]
#: Its name, its text, where a part of it comes from, and where all of it does.
Layer = tuple[str, str, Locate, tuple[int, int]]


def find_credentials(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each credential written plainly in ``text``."""
    for m in ASSIGNMENT.finditer(text):
        if m.end(2) - m.start(2) >= LEAST_ASSIGNED:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX_RUN)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _replaced(text: str, pattern: re.Pattern, decode: Callable[[re.Match], list[tuple[str, int]]], locate: Locate):
    """``text`` with each match decoded, and where its parts come from. decode: characters, each with the length it had."""
    parts, starts, sources, at, size = [], [0], [0], 0, 0
    for m in pattern.finditer(text):
        parts.append(text[at : m.start()])
        size += m.start() - at
        source = m.start()
        for char, length in decode(m):
            starts.append(size)
            sources.append(source)
            parts.append(char)
            size += len(char)
            source += length
        starts.append(size)
        sources.append(m.end())
        at = m.end()
    parts.append(text[at:])

    def source_of(i: int) -> int:
        k = bisect_left(starts, i + 1) - 1
        return sources[k] + i - starts[k]

    def end_of(i: int) -> int:
        k = bisect_left(starts, i)  # the part that starts here, else the one around it
        return sources[k] if k < len(starts) and starts[k] == i else sources[k - 1] + i - starts[k - 1]

    return "".join(parts), lambda a, b: locate(source_of(a), end_of(b))


def _percent_characters(m: re.Match) -> list[tuple[str, int]]:
    text = bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "surrogateescape")
    return [(c, 3 * len(c.encode("utf-8", "surrogateescape"))) for c in text]


def _escaped_character(m: re.Match) -> list[tuple[str, int]]:
    if simple := m[m.re.groups]:
        return [(SIMPLE[simple], len(m[0]))]
    code = int(next(filter(None, m.groups())), 16)
    if 0x80 <= code <= 0xFF:
        code += 0xDC00  # as a byte, which may be part of compressed data
    return [(chr(code) if code < 0x110000 else m[0], len(m[0]))]


def _decompressor(data: bytes):
    """A decompressor for data that starts as gzip, zlib, bzip2 or xz data does, else None."""
    if not COMPRESSED.match(data):
        return None
    return {b"B": bz2.BZ2Decompressor, b"\xfd": lzma.LZMADecompressor}.get(data[:1], lambda: zlib.decompressobj(47))()


def _members(chunks: Iterator[bytes], most: int, left: list[int]) -> Iterator[bytes]:
    """The contents of compressed members that follow each other, up to ``most`` bytes at once; left: bytes not used so far."""
    data = b""
    while True:
        while len(data) < LONGEST_START and (more := next(chunks, b"")):
            data = (data + more).lstrip(b"\0")
        left[0] = len(data)
        if not (machine := _decompressor(data)):
            return
        while not machine.eof:
            piece = machine.decompress(data, most)
            data = getattr(machine, "unconsumed_tail", b"")
            left[0] = len(data)
            if piece:
                yield piece
            elif not data and not machine.eof and not (data := next(chunks, b"")):
                return
        data = machine.unused_data.lstrip(b"\0")


def _contents(read: Callable[[], Iterator[bytes]], left: list[int]) -> Iterator[bytes]:
    """What compressed data holds. Damaged data is read again byte by byte, so that all before the damage comes out."""
    given = 0
    for most in (MADE, 1):
        made = 0
        try:
            for piece in _members(read(), most, left):
                made += len(piece)
                if made > given:
                    yield piece[given - made :]
                    given = made
            return
        except (zlib.error, OSError, EOFError, lzma.LZMAError):
            continue


def _cut(data: bytes) -> int:
    """Where to cut before the end: after a line, but not within wrapped base64, else at a space; 0 if nowhere."""
    cut = data.rfind(b"\n") + 1
    while cut:
        before = data.rfind(b"\n", 0, cut - 1) + 1
        last = data[before : cut - 1].split()[-1:]
        if not last or len(last[0]) < LEAST_BASE64 or not BASE64_LINE.fullmatch(last[0].decode("latin-1")):
            return cut
        cut = before
    return 0 if b"\n" in data else data.rfind(b" ") + 1


def _pieces(read: Callable[[], Iterator[bytes]], left: list[int]) -> Iterator[bytes]:
    """The contents of compressed data in pieces of about PIECE bytes; large contents that are compressed again are unpacked."""
    carried, first, wanted = bytearray(), True, PIECE
    for made in _contents(read, left):
        carried += made
        if len(carried) < wanted:
            continue
        if first and COMPRESSED.match(carried):
            yield from _pieces(lambda: _contents(read, left), [0])
            return
        first = False
        if cut := _cut(bytes(carried)):
            piece = bytes(carried[:cut])
            yield piece
            del carried[: cut if piece.endswith(b"\n") else max(len(piece.rstrip(b" \"':=")) - NAME, 0)]
        wanted = max(PIECE, 2 * len(carried))
    if carried:
        yield bytes(carried)


def _base64_runs(m: re.Match) -> Iterator[list[tuple[int, int]]]:
    """The lines, as start and end, of each run to decode: every long line, and lines of equal width with a shorter last one.

    The first line may be shorter too, where other text stands before it.
    """
    lines = [(m.start() + x.start(), m.start() + x.end()) for x in BASE64_LINE.finditer(m[0])]
    yield from ([x] for x in lines if x[1] - x[0] >= LEAST_BASE64)
    width = [b - a for a, b in lines]
    i = 0
    while i < len(lines) - 1:
        end = i + 1
        while end < len(lines) and width[end] == width[i]:
            end += 1
        last = end + (end < len(lines) and width[end] < width[i])
        if width[i] >= LEAST_BASE64:
            if last - i > 1:
                yield lines[i:last]
            if i and width[i - 1] < width[i]:
                yield lines[i - 1 : last]
        i = end


def _byte_places(text: str, wide: bool = False) -> Sequence[int]:
    """Where each character of ``text`` and its end lie in UTF-8, or in UTF-16 if ``wide``. Lone surrogates stand for one byte in UTF-8."""
    if text.isascii():
        return range(0, (len(text) + 1) * (1 + wide), 1 + wide)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    widths = np.where(points > 0xFFFF, 4, 2) if wide else np.where(points >> 11 == 27, 1, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
    return np.r_[0, np.cumsum(widths)]


def _base64_layers(text: str, locate: Locate) -> Iterator[Layer]:
    for m in BASE64.finditer(text):
        for lines in _base64_runs(m):
            run = "".join(text[a:b] for a, b in lines).rstrip("=").translate({45: 43, 95: 47})
            try:
                data = base64.b64decode(run[: len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))
            except binascii.Error:
                continue
            inner = data.decode("utf-8", "surrogateescape")
            offsets = [0, *accumulate(b - a for a, b in lines)]
            places = cache(partial(_byte_places, inner))

            def inside(a: int, b: int, lines=lines, offsets=offsets, places=places) -> tuple[int, int]:
                first, last = int(places()[a]) * 4 // 3, -(-int(places()[b]) * 4 // 3)
                i, j = (min(max(k, 0), len(lines) - 1) for k in (bisect_right(offsets, first) - 1, bisect_left(offsets, last) - 1))
                return locate(lines[i][0] + first - offsets[i], min(lines[j][1], lines[j][0] + last - offsets[j]))

            yield "base64", inner, inside, locate(lines[0][0], lines[-1][1])


def _byte_layers(text: str, locate: Locate, whole: tuple[int, int]) -> Iterator[Layer]:
    """Compressed data and UTF-16 text in a decoded layer."""
    data = NO_BYTE.sub("?", text).encode("utf-8", "surrogateescape")

    own_places = cache(partial(_byte_places, text))

    def characters(n: int) -> int:
        return min(bisect_left(own_places(), n), len(text))

    at = 0
    while m := COMPRESSED.search(data, at):
        start, left, fed = m.start(), [0], [0]

        def read(start=start, fed=fed) -> Iterator[bytes]:
            for i in range(start, len(data), READ):
                fed[0] = min(i + READ, len(data))
                yield data[i : i + READ]

        made = sum(map(len, _contents(read, left)))
        at = max(fed[0] - left[0], start + 1) if made else start + 1
        place = whole if start == 0 and at == len(data) else locate(characters(start), characters(at))
        for piece in _pieces(read, [0]) if made else ():
            yield "compressed", piece.decode("utf-8", "surrogateescape"), lambda a, b, place=place: place, place
    if b"\0" in data:
        for kind in ("utf-16-le", "utf-16-be"):
            inner = data[: len(data) // 2 * 2].decode(kind, "surrogatepass")
            places = cache(partial(_byte_places, inner, wide=True))

            def inside(a: int, b: int, places=places) -> tuple[int, int]:
                return locate(*(characters(int(places()[i])) for i in (a, b)))

            yield kind, inner, inside, whole


def _inner_layers(text: str, locate: Locate, whole: tuple[int, int] | None) -> Iterator[Layer]:
    for name, marks, search, pattern, decode in (
        ("percent", "%", PERCENT, PERCENT, _percent_characters), ("escape", "\\&", ESCAPE, ANY_ESCAPE, _escaped_character)
    ):
        if any(c in text for c in marks) and search.search(text):
            inner, inside = _replaced(text, pattern, decode, locate)
            yield name, inner, inside, inside(0, len(inner))
    yield from _base64_layers(text, locate)
    if whole:
        yield from _byte_layers(text, locate, whole)


def scan(text: str) -> list[tuple[str, int, int, str]]:
    """Every finding as kind, start, end and layer, by start and kind; the layer of plain findings is ''.

    Positions count characters of ``text``; ends are exclusive. A place found plainly is not repeated for inner layers. Where
    several inner layers hold the same credential at places that lie within each other, the widest place is reported.
    """
    found: dict[tuple[str, int, int], str] = {}
    written: dict[tuple[str, str], list[tuple[int, int]]] = {}
    seen = set()
    work = deque([("", text, lambda a, b: (a, b), None)])
    while work:
        path, layer, locate, whole = work.popleft()
        place = (*whole, blake2b(layer.encode("utf-8", "surrogatepass"), digest_size=16).digest()) if path else None
        if place in seen:
            continue
        seen.add(place)
        for kind, start, end in find_credentials(layer):
            at = locate(start, end)
            if found.setdefault((kind, *at), path):
                written.setdefault((kind, layer[start:end]), []).append(at)
        for name, inner, *places in _inner_layers(layer, locate, whole):
            if inner:
                work.append((f"{path}>{name}".lstrip(">"), inner, *places))
    for (kind, _), places in written.items():
        reach = -1
        for start, end in sorted(set(places), key=lambda p: (p[0], -p[1])):
            if end <= reach:
                found.pop((kind, start, end), None)
            reach = max(reach, end)
    return sorted(((*k, path) for k, path in found.items()), key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layer", pa.string())])


def _scan_column(texts: pa.Array) -> pa.Array:
    found = ([dict(zip(("kind", "start", "end", "layer"), f)) for f in scan(t.as_py() or "")] for t in texts)
    return pa.array(found, pa.list_(SPAN))


def _mask_column(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([mask(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], pa.string())


def mask(text: str | None, spans: list[dict] | None, mark: str = "[secret]") -> str | None:
    """``text`` with each stretch of overlapping findings replaced by ``mark``."""
    if not text or not spans:
        return text
    parts, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(text: Column) -> Column:
    """All findings of a whole text as structs of kind, start, end and layer; an empty array for a null text."""
    return F.arrow_udf(_scan_column, "array<struct<kind:string,start:int,end:int,layer:string>>")(text)


def mask_secrets(text: Column, findings: Column) -> Column:
    """The text with its findings masked; a text without findings, or null, stays as it is."""
    return F.arrow_udf(_mask_column, "string")(text, findings)
