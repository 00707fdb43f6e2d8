"""Archives written and read back, from payloads made up for the tests."""
import base64
import hashlib

import pytest

from rulegrove.llm import warc
from rulegrove.session import new_output_dir

BORDER = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
PAYLOADS = [None, "", "<p>short</p>", BORDER * 3, "WARC/1.0", "é梦🙂" * 40, "<p>short</p>", "x" * 5000 + BORDER, "\r\n" * 50, ""]


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture
def pages(spark):
    rows = [(i, p, f"http://x.example/{i}\r\nX: y", "z") for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "page_id long, html string, url string, digest string").repartition(2)


@pytest.mark.parametrize("piece_bytes", [7, 64, 1 << 20])
def test_round_trip(spark, pages, piece_bytes):
    path = new_output_dir(spark, "archives")
    warc.write_archives(pages, path, piece_bytes=piece_bytes)
    pieces = warc.read_pieces(spark, path)
    assert max(len(r.data) for r in pieces.collect()) <= piece_bytes
    found = {int(r.record_id): r for r in warc.whole_records(pieces).collect()}
    assert len(found) == len(PAYLOADS)
    for i, payload in enumerate(PAYLOADS):
        last = max(j for j, other in enumerate(PAYLOADS) if (other or "") == (payload or ""))
        r = found[i]
        assert (r.payload_bytes, r.payload_digest, r.intact) == (len((payload or "").encode()), sha1(payload), True)
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", str(last)))
        assert r.uri == f"http://x.example/{i}  X: y"


def test_pieces_join_to_the_payload(spark, pages):
    path = new_output_dir(spark, "archives")
    warc.write_archives(pages, path, least_bytes=1 << 20, piece_bytes=50)  # nothing is long enough for a revisit
    pieces = {}
    for r in sorted(warc.read_pieces(spark, path).collect(), key=lambda r: (r.origin or "", r.piece)):
        pieces.setdefault(r.origin or r.record_id, []).append(bytes(r.data))
    assert sorted(b"".join(p) for p in pieces.values()) == sorted((p or "").encode() for p in PAYLOADS)


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "a" * 90), (1, "a" * 90), (1, "b" * 90), (None, "a" * 90), (None, "c" * 90), (2, "b" * 90)]
    path = new_output_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([(*r, None) for r in rows], "page_id long, html string, url string"), path, piece_bytes=40)
    found = [(r.record_id, r.payload_digest, r.record_type) for r in warc.whole_records(warc.read_pieces(spark, path)).collect()]
    a, b, c = (sha1(x * 90) for x in "abc")
    assert sorted(found) == sorted([("1", a, "response"), ("1", a, "response"), ("1", b, "revisit"), ("", a, "response"),
                                    ("", c, "response"), ("2", b, "response")])


def test_changed_payloads_are_noticed_and_short_records_refused():
    record = b"1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <x>\r\nWARC-Payload-Digest: sha1:" + sha1("abc").encode()
    assert warc._parse(record + b"\r\nContent-Length: 3\r\n\r\nabd", True)[8] != sha1("abc")
    with pytest.raises(ValueError, match="Content-Length"):
        warc._parse(record + b"\r\nContent-Length: 4\r\n\r\nabc", True)


def test_empty_table(spark, pages):
    path = new_output_dir(spark, "archives")
    warc.write_archives(pages.limit(0), path)
    assert warc.whole_records(warc.read_pieces(spark, path)).count() == 0
