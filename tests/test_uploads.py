"""The index of uploaded files follows its folder and reads each version of a file once."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from lumenlake.plans.uploads import UploadIndex
from test_pdf import make_pdf


def test_index_follows_folder(spark, tmp_path):
    folder, index = tmp_path / "in {1} [a]", UploadIndex(spark, str(tmp_path / "index"))

    def put(name: str, content: bytes) -> None:
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    def indexed():
        assert index.vectors().count() == index.chunks().count()
        return sorted((r.source, r.page, r.text, r.run) for r in index.chunks().collect())

    put("t/a [1].txt", "First page\fSécond page".encode())
    put("t/b*.txt", b"Old text")
    put("p/c.PDF", make_pdf([b"BT (drawn) Tj ET"], [0]))
    put("p/junk.pdf", b"<html>")
    put("t/latin.txt", b"\xe9t\xe9")
    put("t/empty.txt", b"")
    assert len(index.update(str(folder))) == 5  # all but the empty one
    first = [("p/c.PDF", 0, "drawn", 1), ("t/a [1].txt", 0, "First page", 1), ("t/a [1].txt", 1, "Sécond page", 1), ("t/b*.txt", 0, "Old text", 1)]
    assert indexed() == first
    bad = spark.read.parquet(f"{tmp_path}/index/quarantine").collect()
    assert sorted(r.source for r in bad) == ["p/junk.pdf", "t/latin.txt"] and all(r.problem for r in bad)

    assert index.update(str(folder)) == [] and index.files.versions() == [1]
    put("t/b*.txt", b"New text!")
    put("t/d.txt", b"Added")
    Path(folder, "p/c.PDF").unlink()
    assert index.update(str(folder)) == ["t/b*.txt", "t/d.txt"]
    assert indexed() == [*first[1:3], ("t/b*.txt", 0, "New text!", 2), ("t/d.txt", 0, "Added", 2)]
    terms = spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/index/terms/run=2")
    assert terms.where(F.exists(F.array(*[F.col(c).cast("string") for c, t in terms.dtypes if t == "string"]), lambda t: t == "old")).count() == 0

    Path(folder, "t/d.txt").unlink()
    assert index.update(str(folder)) == [] and len(indexed()) == 3 and index.files.versions() == [1, 2, 3]
