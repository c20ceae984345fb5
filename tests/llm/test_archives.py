"""Reading ordinary WARC archives, made up for the tests, in ranges of any size."""

from __future__ import annotations

import random
import uuid
import zlib

import pytest

from tessera.llm import warc


def member(kind: str, block: bytes, level: int, **fields: str) -> tuple[str, bytes]:
    name = f"<urn:uuid:{uuid.UUID(int=random.Random(len(block)).getrandbits(128))}>"
    head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
    data = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode()
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return name, packer.compress(data + block + b"\r\n\r\n") + packer.flush()


@pytest.mark.parametrize("split", [97, 700, 5000, 1 << 20])
def test_records_survive_any_split(spark, tmp_path, split):
    r = random.Random(1)
    want, files = {}, []
    for f in range(2):
        data = b""
        for i in range(25):
            # level 0 stores the payload as it is, with the mark of a new member inside
            payload = b"".join(r.choice([b"\x1f\x8b\x08", b"\x1f\x8b\x08\0", b"text ", r.randbytes(40)]) for _ in range(r.randrange(60)))
            kind = ("warcinfo", "request", "response")[i % 3]
            block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + payload if kind == "response" else payload + b"%d" % (100 * f + i)
            name, packed = member(kind, block, r.choice([0, 0, 6]), WARC_Target_URI=f"http://x/{f}/{i}")
            want[f"http://x/{f}/{i}"] = (kind, name, payload if kind == "response" else block)
            data += packed
        (tmp_path / ("crawl.warc", "crawl.warc.gz")[f]).write_bytes(data)
        files.append(data)
    assert sum(data.count(warc.MAGIC) for data in files) > 200
    settings = {"spark.sql.files.maxPartitionBytes": str(split), "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = warc.read_archive(spark, str(tmp_path)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    assert len(got) == 50
    assert {x["url"]: (x["record_type"], x["record_id"], bytes(x["payload"])) for x in got} == want


def test_pages_without_an_id_have_one_record_each(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "one"), (None, "v", "two"), (4, "w", "two"), (None, "x", "two")], "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "a"))
    got = sorted((r["url"], r["record_type"], r["refers_to"]) for r in warc.read_archive(spark, str(tmp_path / "a")).collect())
    assert got == [("u", "response", None), ("v", "revisit", 4), ("w", "response", None), ("x", "revisit", 4)]
    warc.write_archive(pages.limit(0), str(tmp_path / "empty"))
    assert warc.read_archive(spark, str(tmp_path / "empty")).count() == 0
