"""Page texts of small PDF files that the test writes."""

from __future__ import annotations

import zlib

import pytest

from lumenlake.functions.pdf import DamagedPdf, page_texts, stream_text
from lumenlake.operators.documents import read_pdf_files


def make_pdf(pages: list[bytes], order: list[int]) -> bytes:
    """A PDF whose pages are stored as given and shown in ``order``; every second stream is compressed."""
    kids = b" ".join(b"%d 0 R" % (10 + i) for i in order)
    parts = [b"1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj", b"2 0 obj\n<< /Type /Pages /Kids [3 0 R] >>\nendobj", b"3 0 obj\n<< /Type /Pages /Parent 2 0 R /Kids [" + kids + b"] >>\nendobj"]
    for i, text in enumerate(pages):
        data, kind = (zlib.compress(text), b" /Filter /FlateDecode") if i % 2 else (text, b"")
        parts.append(b"%d 0 obj\n<< /Type /Page /Parent 3 0 R /Contents [%d 0 R] >>\nendobj" % (10 + i, 50 + i))
        parts.append(b"%d 0 obj\n<< /Length %d%s >>\nstream\n" % (50 + i, len(data), kind) + data + b"\nendstream\nendobj")
    return b"%PDF-1.4\n" + b"\n".join(parts) + b"\ntrailer\n<< /Root 1 0 R >>\n%%EOF\n"


def test_lines_by_baseline():
    assert stream_text(rb"BT 50 100 Td (low) Tj 0 40 Td (high ) Tj (er) Tj ET BT 10 140 Td (left ) Tj ET") == "left high er\nlow"
    assert stream_text(rb"BT 14 TL 1 0 0 1 9 700 Tm [(a) -250 (b c)] TJ T* (d) Tj (e) ' ET") == "ab c\nd\ne"
    assert stream_text(rb"q 1 0 0 1 0 500 cm BT 0 10 Td (top) Tj ET Q BT 0 400 Td (end) Tj ET") == "top\nend"
    assert stream_text(rb"BT (\(a\) \\ (b) \351\
!) Tj <41 42> Tj ET") == "(a) \\ (b) é!AB"


def test_pages_in_shown_order():
    pdf = make_pdf([b"BT (endobj one) Tj ET", b"BT (two) Tj ET", b"0 0 9 9 re f"], [1, 2, 0])
    assert page_texts(pdf) == ["two", "", "endobj one"]


@pytest.mark.parametrize("content", [b"", b"<html>404</html>", b"%PDF-1.4\n", make_pdf([b"BT (a) Tj ET"], [0])[:250], make_pdf([b"BT (a) Tj ET"], [0, 7]), make_pdf([b"BT (a Tj ET"], [0])])
def test_damaged_files(content):
    with pytest.raises(DamagedPdf):
        page_texts(content)


def test_unreadable_files_do_not_stop_the_job(spark):
    files = [(1, "a", bytearray(make_pdf([b"BT (a) Tj ET"], [0]))), (2, "b", None), (3, "c", bytearray(b"junk"))]
    got = {r.file_id: r for r in read_pdf_files(spark.createDataFrame(files, "file_id long, source string, content binary")).collect()}
    assert got[1].pages == ["a"] and got[1].problem is None
    assert got[2].pages is None and got[3].pages is None and got[2].problem and got[3].problem
