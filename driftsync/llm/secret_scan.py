"""Search for secrets in texts, inside nested encodings too.

A worklist starts with the text itself.  Each layer is scanned.  The layer with
its URL and Unicode escapes decoded in place becomes a new one, and so does the
text inside every base64 token, compressed or not, until nothing new appears.
Decompressed text comes in chunks, so memory stays small whatever its size.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import io
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ESCAPES = re.compile(r"\\u([0-9A-Fa-f]{4})|%([0-7][0-9A-Fa-f])|(?:%[89A-Fa-f][0-9A-Fa-f])+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
_TEXT = re.compile(r"[^\x00-\x08\x0e-\x1f\x7f�]+")
#: The same broken over lines, as in e-mail.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/]{20,}+\r?\n)+[A-Za-z0-9+/]+={0,2}")
#: Decompressed text is read in chunks of about STEP characters, cut where no secret or token goes on.  Where there is no
#: such place in LONGEST characters, the next chunk repeats the last OVERLAP ones.
STEP, LONGEST, OVERLAP = 1 << 20, 1 << 24, 4096


def scan_layer(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, stop) of the secrets that stand in ``text`` as it is."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


class _Source(io.RawIOBase):
    """A readable file made of chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self.chunks, self.left = chunks, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self.left = self.left or next(self.chunks, b"")
        n = min(len(buffer), len(self.left))
        buffer[:n], self.left = self.left[:n], self.left[n:]
        return n


def _inflated(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """All gzip or zlib members, one after another; anything else after the first is left out."""
    reader, members = zlib.decompressobj(47), 0
    for chunk in chunks:
        out = b""
        while chunk or len(out) == STEP:
            try:
                out = reader.decompress(chunk, STEP)
            except zlib.error:
                if not members:
                    raise
                return
            yield out
            chunk = reader.unconsumed_tail
            if reader.eof:
                chunk, out, reader, members = reader.unused_data, b"", zlib.decompressobj(47), members + 1


def _expanded(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """All zstandard frames."""
    with zstandard.ZstdDecompressor().stream_reader(_Source(chunks), read_across_frames=True) as reader:
        while out := reader.read(STEP):
            yield out


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Bytes without gzip, zlib or zstandard compression, however often it was applied; nothing if that never ends."""
    chunks, seen = iter([data]), set()
    while (head := next(filter(None, chunks), b"")) not in seen:
        seen.add(head)
        reader = _expanded if head[:4] == b"\x28\xb5\x2f\xfd" else _inflated if head[:2] == b"\x1f\x8b" or head[:1] == b"\x78" else None
        if not reader:
            yield head
            yield from chunks
            return
        inner = reader(chain([head], chunks))
        try:
            first = next(filter(None, inner), b"")
        except (zlib.error, zstandard.ZstdError):
            yield head
            return
        chunks = chain([first], inner)


def _texts(data: bytes) -> Iterator[str]:
    """The text in ``data``, decompressed, in chunks; chunks that are no text are left out."""
    decoder, text = codecs.getincrementaldecoder("utf-8")("replace"), ""
    try:
        for part in _unpacked(data):
            text += decoder.decode(part)
            if len(text) >= STEP:
                cut = 1 + max(text.rfind(c) for c in "\n\t,;<>(){}")
                if cut or len(text) >= LONGEST:
                    yield text[: cut or None]
                    text = text[cut or -OVERLAP :]
    except (zlib.error, zstandard.ZstdError):
        pass  # what came before the damage is still text
    yield text + decoder.decode(b"", True)


def _unescaped(text: str) -> tuple[str, array]:
    """``text`` with its URL and Unicode escapes decoded, and where each character, and the end, was before.

    An escape that gives ``%`` or a backslash may go on with the characters after
    it; such a chain is followed to its end at once, however long it is.
    """
    kept, places, at = [], array("q"), 0
    while m := _ESCAPES.search(text, at):
        kept.append(text[at : m.start()])
        places.extend(range(at, m.start()))
        start, at = m.span()
        if code := m[1] or m[2]:
            c = chr(int(code, 16))
            while c in "%\\" and (m := _ESCAPES.match(c + text[at : at + 5])) and (code := m[1] or m[2]):
                c, at = chr(int(code, 16)), at + m.end() - 1
            kept.append(c)
            places.append(start)
        else:
            for c in bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "surrogateescape"):
                stray = "\udc80" <= c <= "\udcff"
                kept.append("\ufffd" if stray else c)
                places.append(start)
                start += 3 if stray else 3 * len(c.encode())
    places.extend(range(at, len(text) + 1))
    return "".join([*kept, text[at:]]), places


def _decoded(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, stop, text inside) of every base64 token of ``text`` that decodes to text, also if it is broken over lines."""
    for m in chain(_BASE64.finditer(text), _WRAPPED.finditer(text)):
        lines = m[0].split()
        # An ordinary word may stand in the line after the last one.
        for token in ("".join(lines), "".join(lines[:-1])) if len(lines) > 1 else lines:
            token = token.rstrip("=").replace("-", "+").replace("_", "/")
            try:
                data, found = base64.b64decode(token + "=" * (-len(token) % 4)), False
            except binascii.Error:
                continue
            for inside in _texts(data):
                if _TEXT.fullmatch(inside):
                    found = True
                    yield *m.span(), inside
            if found:
                break


def scan_text(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Secrets in the text as it stands, and those that show once escapes and encoded tokens are decoded, at any depth.

    Escapes are decoded in their surrounding text, so a secret may begin before
    them; it is placed where its characters stood.  A secret in a base64 token
    is placed at the outermost token that holds it.
    """
    text = text or ""
    plain, hidden, seen = scan_layer(text), set(), set()

    def placed(start: int, stop: int, places: array | None, token: tuple[int, int] | None) -> tuple[int, int]:
        return token or ((places[start], places[stop]) if places else (start, stop))

    def inner(layer: str, places: array | None, token: tuple[int, int] | None) -> Iterator[tuple]:
        for start, stop, inside in _decoded(layer):
            span = placed(start, stop, places, token)
            known = (*span, hashlib.blake2b(inside.encode("utf-8", "surrogatepass"), digest_size=16).digest())
            if known not in seen:
                seen.add(known)
                yield inside, None, span
        if _ESCAPES.search(layer):
            plainer, before = _unescaped(layer)
            yield plainer, None if token else array("q", (places[k] for k in before)) if places else before, token

    # Each entry lists layers found in one; of each, one layer is in memory.  A layer has either its characters' places in
    # the text or the token that holds it.
    work = [inner(text, None, None)]
    while work:
        if (found := next(work[-1], None)) is None:
            work.pop()
            continue
        layer, places, token = found
        hidden.update((kind, *placed(start, stop, places, token)) for kind, start, stop in scan_layer(layer))
        work.append(inner(layer, places, token))
    return plain, sorted(hidden - set(plain))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for id_, text in zip(batch["id"], batch["text"]):
            for part in scan_text(text):
                rows.append([",".join(f"{k}:{a}:{b}" for k, a, b in part)])
        out = pd.DataFrame({"plain": [r[0] for r in rows[::2]], "hidden": [r[0] for r in rows[1::2]]})
        yield out.assign(id=batch["id"].astype("Int64"))[["id", "plain", "hidden"]]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, plain, hidden) per row of ``docs``: arrays of (kind, start, stop), by start, then kind as in ``KINDS``.

    ``plain`` lists secrets that stand in the text, ``hidden`` those that
    show once it is decoded, placed as in :func:`scan_text`.  Offsets are code points, stop exclusive.
    Null and empty texts have none.  Repeated rows are scanned once each.
    """
    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(_scan, "id long, plain string, hidden string")
    order = ", ".join(f"'{k}'" for k in KINDS)

    def spans(column: str) -> str:
        fields = "split(s, ':')"
        one = f"struct(int({fields}[1]) AS start, array_position(array({order}), {fields}[0]) AS rank, int({fields}[2]) AS stop, {fields}[0] AS kind)"
        listed = f"array_sort(transform(filter(split({column}, ','), s -> s <> ''), s -> {one}))"
        return f"transform({listed}, s -> struct(s.kind AS kind, s.start AS start, s.stop AS stop))"

    return found.select("id", F.expr(spans("plain")).alias("plain"), F.expr(spans("hidden")).alias("hidden"))
