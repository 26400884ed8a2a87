"""Text of PDF pages, for documents with one-byte Latin text.

Covers PDF 1.4 without encryption: page trees, plain and Flate streams, and the
operators that place and show text.  Lines are found by their baselines.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

HEADER = re.compile(rb"(\d+)\s+\d+\s+obj\b")
STREAM = re.compile(rb"stream\r?\n|endobj")
REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R\b")
TOKEN = re.compile(rb"%[^\r\n]*|\(|<<|>>|<[0-9A-Fa-f\s]*>|[\[\]{}]|/?[^\s()<>\[\]{}/%]+|/")
BRACKET = re.compile(rb"\\.|[()]", re.DOTALL)
ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.DOTALL)
ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}
NUMBER = re.compile(rb"[+-]?(?:\d+\.?\d*|\.\d+)$")
UNMOVED = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)


class DamagedPdf(ValueError):
    """Content that is not a readable PDF document."""


def _objects(content: bytes) -> dict[int, tuple[bytes, bytes]]:
    """Dictionary text and raw stream of each numbered object; the last definition counts."""
    found, at = {}, 0
    while header := HEADER.search(content, at):
        mark = STREAM.search(content, header.end())
        if not mark:
            raise DamagedPdf("an object does not end")
        body, data, at = content[header.end():mark.start()], b"", mark.end()
        if mark[0] != b"endobj":
            length = re.search(rb"/Length\s+(\d+)(?!\s+\d+\s+R)\b", body)
            end = content.find(b"endstream", at + int(length[1]) if length else at)
            if end < 0:
                raise DamagedPdf("a stream does not end")
            data, at = content[at:at + int(length[1]) if length else end], end
        found[int(header[1])] = body, data
    return found


def _entry(body: bytes, name: bytes) -> list[int]:
    """Object numbers that an entry of a dictionary refers to."""
    value = re.search(rb"/" + name + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", body)
    return [int(n) for n in REFERENCE.findall(value[1])] if value else []


def _tokens(stream: bytes) -> Iterator[bytes]:
    """Tokens of a content stream; strings are unescaped and keep their opening bracket."""
    at = 0
    while token := TOKEN.search(stream, at):
        at, text = token.end(), token[0]
        if text == b"(":
            depth = 1
            while depth:
                bracket = BRACKET.search(stream, at)
                if not bracket:
                    raise DamagedPdf("a string does not end")
                depth += {b"(": 1, b")": -1}.get(bracket[0], 0)
                at = bracket.end()
            yield b"(" + ESCAPE.sub(_unescaped, stream[token.end():at - 1])
        elif text[:1] == b"<" and text != b"<<":
            digits = re.sub(rb"\s", b"", text[1:-1])
            yield b"(" + bytes.fromhex((digits + b"0" * (len(digits) % 2)).decode())
        elif text[:1] != b"%":
            yield text


def _unescaped(match: re.Match) -> bytes:
    code = match[1]
    return bytes([int(code, 8) & 255]) if code.isdigit() and code < b"8" else ESCAPED.get(code, code)


def _times(a: tuple, b: tuple) -> tuple:
    """The transformation ``a`` followed by ``b``."""
    return (a[0] * b[0] + a[1] * b[2], a[0] * b[1] + a[1] * b[3], a[2] * b[0] + a[3] * b[2], a[2] * b[1] + a[3] * b[3],
            a[4] * b[0] + a[5] * b[2] + b[4], a[4] * b[1] + a[5] * b[3] + b[5])


def stream_text(stream: bytes) -> str:
    """Lines of a page's content from top to bottom, each from left to right."""
    runs: list[tuple[float, float, list[bytes]]] = []
    page, saved, line, leading, operands, placed = UNMOVED, [], UNMOVED, 0.0, [], False
    for token in _tokens(stream):
        if token[:1] in b"(/[]" or NUMBER.match(token):
            operands.append(token)
            continue
        numbers = [float(o) for o in operands if NUMBER.match(o)]
        moved = None
        if token == b"q":
            saved.append((page, leading))
        elif token == b"Q" and saved:
            page, leading = saved.pop()
        elif token == b"cm":
            page = _times(tuple(numbers), page)
        elif token == b"BT":
            line, placed = UNMOVED, False
        elif token == b"Tm":
            line, placed = tuple(numbers), False
        elif token == b"TL":
            leading = numbers[0]
        elif token in (b"Td", b"TD"):
            moved = numbers
            leading = -numbers[1] if token == b"TD" else leading
        elif token in (b"T*", b"'", b'"'):
            moved = 0.0, -leading
        if moved:
            line, placed = _times((1.0, 0.0, 0.0, 1.0, *moved), line), False
        if token in (b"Tj", b"TJ", b"'", b'"'):
            if not placed:
                x, y = _times(line, page)[4:]
                runs.append((-round(y, 2), x, []))
                placed = True
            runs[-1][2].extend(o[1:] for o in operands if o[:1] == b"(")
        operands = []
    lines: dict[float, bytes] = {}
    for y, _, parts in sorted(runs, key=lambda r: r[:2]):
        lines[y] = lines.get(y, b"") + b"".join(parts)
    return "\n".join(text.decode("cp1252", "replace") for text in lines.values() if text)


def page_texts(content: bytes) -> list[str]:
    """The text of each page in page order; raises :class:`DamagedPdf` if there is no readable document."""
    if b"%PDF-" not in content[:1024]:
        raise DamagedPdf("not a PDF file")
    try:
        objects = _objects(content)
        root = re.findall(rb"/Root\s+(\d+)\s+\d+\s+R", content)
        waiting, seen, texts = _entry(objects[int(root[-1])][0], b"Pages"), set(), []
        while waiting:
            number = waiting.pop(0)
            if number in seen:
                raise DamagedPdf("the page tree has a loop")
            seen.add(number)
            body = objects[number][0]
            if re.search(rb"/Type\s*/Pages\b", body):
                waiting = _entry(body, b"Kids") + waiting
                continue
            parts = [objects[n] for n in _entry(body, b"Contents")]
            texts.append(stream_text(b"\n".join(zlib.decompress(data) if b"/FlateDecode" in part else data for part, data in parts)))
        return texts
    except (LookupError, TypeError, ValueError, zlib.error) as error:
        raise DamagedPdf(str(error)) from error
