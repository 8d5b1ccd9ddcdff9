"""Archives read back as written."""

import gzip
import hashlib
import os

from sieve.llm import warc
from sieve.llm.staging import materialize


def test_round_trip_with_repeated_payloads(spark, tmp_path):
    same, short = "é<p>" + "x" * 200, "short"
    rows = [(5, "http://a", same), (3, "http://b\r\nX: y", same), (9, None, same), (None, "u", same), (1, "u", None),
            (2, "u", ""), (7, "u", short), (8, "u", short), (4, "u", "\r\n\r\nWARC/1.1\r\n" * 40), (4, "u", "other" * 40)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    index = materialize(warc.write_archives(df.repartition(2), folder, archive_bytes=500), "index")
    got = {(r.page_id, r.payload_digest): r for r in warc.read_records(index, folder).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        found = got[page_id, hashlib.sha256(payload).hexdigest()]
        revisit = html == same and page_id != 3
        assert (found.payload_bytes, found.record_type, found.refers_to) == (
            len(payload), "revisit" if revisit else "response", 3 if revisit else None)
        assert found.payload == (None if revisit else payload)
    one = warc.read_records(index.where("page_id = 4"), folder)
    assert sorted(bytes(r.payload)[:5] for r in one.collect()) == [b"\r\n\r\nW", b"other"]
    for name in os.listdir(tmp_path / "archives"):
        if not name.startswith("."):
            assert gzip.decompress((tmp_path / "archives" / name).read_bytes()).startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    index = materialize(warc.write_archives(df, f"file://{tmp_path}/none"), "index")
    assert warc.read_records(index, f"file://{tmp_path}/none").count() == 0


def test_near_ranges_are_read_together():
    far = 10 * warc.GAP_BYTES
    ranges = [("a", 0, 10), ("a", 10, 5), ("a", 500, 5), ("a", far, 7), ("b", 0, 3)]
    assert list(warc.coalesced(iter(ranges))) == [
        ("a", 0, 505, [(0, 10), (10, 5), (500, 5)]), ("a", far, far + 7, [(far, 7)]), ("b", 0, 3, [(0, 3)])]
