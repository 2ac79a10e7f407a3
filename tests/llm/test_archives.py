import gzip
import hashlib

import pytest

from tillroll.llm.archives import ARC_FIELDS, convert_and_read, read_arc, read_warc, to_warc
from tillroll.session import scratch_path


def block(version):
    about = f"{version} 0 test\n{' '.join(ARC_FIELDS[version])}\n".encode()
    return b"filedesc://t.arc 0.0.0.0 20010101000000 text/plain %d\n%s\n" % (len(about), about)


def record(url, payload, version="1", date="20010203040506", http=True):
    head = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) if http else b""
    more = "200 - - 0 t.arc " if version == "2" else ""
    return f"{url} 192.0.2.1 {date} text/html {more}{len(head + payload)}\n".encode() + head + payload + b"\n"


# made-up payloads; one imitates the headers of both formats
TRAP = b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\nhttp://b/ 192.0.2.1 2001 text/html 2\nxx"


@pytest.mark.parametrize("version", ["1", "2"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_declared_lengths_decide_where_a_record_ends(version, pack):
    data = block(version) + record("http://a/with space", TRAP, version) + b"noise\n\n" + record("http://c/", b"", version) + record("dns:c", b"\xff\x00", version, "2001", http=False)
    found = list(read_arc(pack(data)))
    assert [(r.url, r.split()[1]) for r in found[1:]] == [("http://a/with space", TRAP), ("http://c/", b""), ("dns:c", b"\xff\x00")]
    assert [r.date for r in found[1:]] == ["2001-02-03T04:05:06Z"] * 2 + ["2001-01-01T00:00:00Z"]
    back = [next(read_warc(to_warc(r, "t.arc"))) for r in found]
    assert [h["warc-type"] for h, _ in back] == ["warcinfo", "response", "response", "resource"]
    assert [b for _, b in back] == [r.content for r in found]
    assert len({h["warc-record-id"] for h, _ in back}) == 4


def test_a_record_that_ends_early_is_marked():
    found = list(read_arc(block("1") + record("http://a/", b"whole")[:-4]))
    assert found[-1].truncated and b"WARC-Truncated" in to_warc(found[-1], "t.arc")


def test_equal_payloads_become_revisits_of_the_latest(spark):
    big, small = b"<p>\xc3\xa9" * 400, b"same"
    files = [block("1") + record("http://a/", big, date="2001") + record("http://b/", small), block("2") + record("http://c/", big, "2", "2003") + record("http://d/", small, "2") + record("http://e/", big, "2", "2002")]
    source = scratch_path(spark, "test-arc")
    spark.createDataFrame([(f[:-1].decode(),) for f in files], "value string").repartition(2).write.option("compression", "gzip").text(source)
    got = {r["url"]: (r["type"], r["bytes"], r["digest"], r["refers_to_url"]) for r in convert_and_read(spark, source).collect()}
    of = lambda p: (len(p), hashlib.sha1(p).hexdigest())
    assert got == {
        "http://a/": ("revisit", *of(big), "http://c/"), "http://e/": ("revisit", *of(big), "http://c/"), "http://c/": ("response", *of(big), None),
        "http://b/": ("response", *of(small), None), "http://d/": ("response", *of(small), None)}
