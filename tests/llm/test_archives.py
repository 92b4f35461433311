import base64
import hashlib
import io
import random
import zipfile

import pyarrow as pa
import pytest
from tablewise.llm import archives


def test_pages_come_back_from_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "RANGE", 2000)
    rng = random.Random(1)
    # Made-up pages with copies, empty ones and control characters.
    bodies = ["", "<p>é</p>", "WARC/1.1\r\n\r\nx\r\n\r\n", "a" * 100_000] + ["".join(rng.choices("ab<>\r\n", k=200)) for _ in range(20)]
    rows = [(i, f"http://x/é {i}\r\n" if i % 7 else None, rng.choice([*bodies, None]), 1) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    got = {r.page_id: r for r in archives.archive_pages(spark, pages, str(tmp_path / "out")).collect()}
    last = {}
    for i, _, html, _ in rows:
        last[html or ""] = i
    for i, _, html, _ in rows:
        data = (html or "").encode()
        keeper = last[html or ""]
        assert tuple(got[i]) == (i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *(("response", None) if keeper == i else ("revisit", keeper)))
    paths = spark.createDataFrame([(str(p),) for p in (tmp_path / "out").glob("*.wacz")], "path string")
    assert {(r.page_id, r.url) for r in archives.read_archives(paths).collect()} == {(i, u) for i, u, _, _ in rows}
    assert archives.archive_pages(spark, pages.limit(0)).count() == 0
    odd = archives.archive_pages(spark, spark.createDataFrame([(None, None, "x", 1), (3, None, "y", 1), (3, None, "y", 1)], pages.schema)).collect()
    assert sorted((str(r.page_id), r.record_type, r.payload_bytes) for r in odd) == [("3", "response", 1), ("3", "response", 1), ("None", "response", 1)]


def test_wide_directories_are_read(monkeypatch):
    out = io.BytesIO()
    with monkeypatch.context() as m:
        m.setattr(zipfile, "ZIP64_LIMIT", 10)  # writes 64-bit fields for small members
        m.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
        with zipfile.ZipFile(out, "w") as z:
            z.writestr("a", b"x" * 50)
            z.writestr("b/c", b"yz" * 20)
    file = pa.BufferReader(out.getvalue())
    found = archives.members(file)
    assert {n: file.read_at(length, at) for n, (at, length) in found.items()} == {"a": b"x" * 50, "b/c": b"yz" * 20}
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a", b"x" * 50)
    with pytest.raises(ValueError, match="compressed"):
        archives.members(pa.BufferReader(packed.getvalue()))
