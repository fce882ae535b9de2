"""WARC archives: exact round trips, shared payloads and damaged files."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from siteplan.llm import warc

BIG = "é" * 600 + "<p>shared</p>"


def test_pages_survive_the_round_trip(spark, tmp_path):
    pages = [(i, f"http://example.com/{i}", f"<p>{i}</p>" * (i * 40)) for i in range(40)]
    pages += [(100 + i, None if i % 2 else "http://example.com/a b\r\nc", BIG) for i in range(30)]
    pages += [(200, "u", None), (201, "u", ""), (202, "small", "same"), (203, "small", "same"), (None, "no id", BIG)]
    pages += [(300, "x", "y" * 1000), (300, "x", "y" * 1000), (299, "x", "y" * 1000), (None, None, "z" * 2000), (None, None, "z" * 2000)]
    pages += [(400, "long", "long text " * 2_000_000)]  # 20 MB
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'clash' as digest", "1 as holder")
    path = str(tmp_path / "archives")
    warc.write_archives(table.repartition(4), path)
    got = warc.read_archives(spark, path).collect()
    assert len(got) == len(pages) and all(r.intact for r in got)
    assert sum(r.record_id == "<urn:page:>" for r in got) == 3
    by_id = {r.record_id: r for r in got}
    for page_id, _, html in pages:
        if page_id is None:
            continue
        body, r = (html or "").encode(), by_id[f"<urn:page:{page_id}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        holder = {BIG: 129, "y" * 1000: 300}.get(html, page_id)
        assert r.record_type == ("response" if holder == page_id else "revisit")
        assert r.refers_to == (None if holder == page_id else f"<urn:page:{holder}>")
        assert r.payload == (body if holder == page_id else None)
    assert by_id["<urn:page:100>"].target_uri == "http://example.com/a%20b%0D%0Ac"
    assert [r.record_type for r in got if r.record_id == "<urn:page:>"].count("revisit") == 1
    with pytest.raises(FileExistsError):
        warc.write_archives(table, path)


def test_no_pages_give_no_records(spark, tmp_path):
    path = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def member(i: int, body: bytes) -> bytes:
    return warc.record_bytes({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:page:{i}>"}, body)


def test_reading_goes_on_after_damage(monkeypatch):
    monkeypatch.setattr(warc, "_CHUNK", 7)
    members = [member(i, bytes([65 + i]) * 50 * i) for i in range(6)]
    damaged = bytearray(members[2])
    damaged[20] ^= 0xFF
    members[2] = bytes(damaged)
    got = list(warc.records_of(io.BytesIO(b"".join(members)[:-5])))
    assert [r["record_id"] for r in got if r["intact"]] == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
    assert [r["position"] for r in got if r["intact"]][2] == sum(map(len, members[:3]))
    assert not got[2]["intact"] and not got[-1]["intact"]


def test_wrong_length_or_digest_is_reported():
    plain = gzip.decompress(member(1, b"body"))
    records = [plain, plain.replace(b"body", b"bodi"), plain.replace(b"Length: 4", b"Length: 3"), b"not a record"]
    got = [r for data in records for r in warc.records_of(io.BytesIO(gzip.compress(data)))]
    assert [r["intact"] for r in got][:2] == [True, False] and not any(r["intact"] for r in got[1:])
    both = list(warc.records_of(io.BytesIO(gzip.compress(plain + plain))))
    assert len(both) == 2 and all(r["intact"] for r in both)
