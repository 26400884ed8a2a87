"""Recursive character splitting of one page into overlapping chunks.

This is the one piece of per-row Python on the retrieval path: the walk is
sequential and recursive, so it has no expression in Spark SQL.  It runs on
executors inside an Arrow-batched pandas UDF (see ``operators.documents``).

Rules, with lengths in code points:

1. Pick the first separator present in the text (the empty string always is)
   and cut the text before each occurrence, so a separator starts the piece
   that follows it; empty pieces are dropped.
2. Pieces shorter than ``size`` are packed greedily into a buffer.  When the
   next piece would overflow, the buffer is emitted, then leading pieces are
   dropped while it is longer than ``overlap`` or the next piece still does not
   fit.
3. A piece of ``size`` or more flushes the buffer and is split again with the
   remaining separators; no overlap crosses that boundary.
4. Emitted texts are stripped of outer white space and empty ones dropped.
"""

from __future__ import annotations

import re

# Separators tried in order: blank line, line break, space, single characters.
SEPARATORS = ["\n\n", "\n", " ", ""]
CHUNK_SIZE = 500
CHUNK_OVERLAP = 100


def _cut(text: str, separator: str) -> list[str]:
    if separator == "":
        return list(text)
    parts = re.split(f"({re.escape(separator)})", text)
    pieces = [parts[0]]
    for i in range(1, len(parts), 2):
        pieces.append(parts[i] + (parts[i + 1] if i + 1 < len(parts) else ""))
    return [p for p in pieces if p != ""]


def _emit(buffer: list[str], out: list[str]) -> None:
    text = "".join(buffer).strip()
    if text:
        out.append(text)


def _pack(pieces: list[str], size: int, overlap: int, out: list[str]) -> None:
    buffer: list[str] = []
    total = 0
    for piece in pieces:
        n = len(piece)
        if total + n > size:
            if buffer:
                _emit(buffer, out)
            while total > overlap or (total + n > size and total > 0):
                total -= len(buffer[0])
                buffer.pop(0)
        buffer.append(piece)
        total += n
    if buffer:
        _emit(buffer, out)


def _split(text: str, separators: list[str], size: int, overlap: int, out: list[str]) -> None:
    chosen, rest = separators[-1], []
    for i, sep in enumerate(separators):
        if sep == "":
            chosen, rest = sep, []
            break
        if sep in text:
            chosen, rest = sep, separators[i + 1:]
            break
    run: list[str] = []
    for piece in _cut(text, chosen):
        if len(piece) < size:
            run.append(piece)
            continue
        if run:
            _pack(run, size, overlap, out)
            run = []
        if rest:
            _split(piece, rest, size, overlap, out)
        else:
            out.append(piece)
    if run:
        _pack(run, size, overlap, out)


def split_text(text: str | None, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
               separators: list[str] | None = None) -> list[str]:
    """Chunks of one page, in order."""
    if not text:
        return []
    out: list[str] = []
    _split(text, separators or SEPARATORS, size, overlap, out)
    return out
