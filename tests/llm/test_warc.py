"""Archives written and read back, in splits far smaller than a record."""

import gzip
import hashlib
import random
from collections import defaultdict

import pytest

from barworks.llm import warc
from barworks.llm.warc import read_warc, write_warc

SCHEMA = "page_id long, url string, html string"


def texts(rng, n):
    return "".join(rng.choices("abc <p>é字\r\n\x1f", k=n))


def test_pages_come_back(spark, scratch):
    rng = random.Random(4)
    copied = [texts(rng, 1200) for _ in range(4)] + [texts(rng, 60)]
    rows = [(i, f"http://a.example/{i}?q=a b", rng.choice([rng.choice(copied), texts(rng, rng.randrange(3000))])) for i in range(300)]
    rows += [(300, None, None), (301, "", ""), (302, "http://a.example/\r\nWARC-Type: metadata", "x" * 999),
             (303, "u", "x" * 999), (304, "u", "y" * 1000), (305, "u", "y" * 1000), (306, "u", texts(rng, 90_000)),
             (None, "u", copied[0]), (None, "u", "no id"), (299, "u", copied[1]), (299, "u", copied[1])]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert write_warc(pages, f"{scratch}/a", archive_bytes=40_000) == len(rows)
    newest = defaultdict(list)
    for i, _, html in rows:
        newest[html or ""].append(-1 if i is None else i)
    want = []
    for i, _, html in rows:
        data, top = (html or "").encode(), max(newest[html or ""])
        revisit = len(data) >= 1000 and top != (-1 if i is None else i)
        want.append((f"urn:page:{i}" if i is not None else None, "revisit" if revisit else "response",
                     f"urn:page:{top}" if revisit else None, hashlib.sha1(data).hexdigest(), len(data), None if revisit else data))
    key = lambda r: tuple(str(x) for x in r)
    for split in (5_000, 1 << 26):
        got = [(r.record_id if "page" in r.record_id else None, r.record_type, r.refers_to, r.payload_digest,
                r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in read_warc(spark, f"{scratch}/a", split).collect()]
        assert sorted(got, key=key) == sorted(want, key=key)


def record(kind, block, **more):
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:x:{len(block)}>", "Content-Length": len(block), **more}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_other_archives(spark, scratch):
    """Bytes inside a payload that look like a member's start, and records of other kinds."""
    noise = random.Random(1).randbytes(3000) + warc.MAGIC + b"\x00" * 7 + gzip.compress(b"no record") + random.Random(2).randbytes(3000)
    members = [record("warcinfo", b"made here"), record("response", noise), record("response", b"") + record("response", b"two")]
    with open(f"{scratch}/other.warc.gz", "wb") as f:
        f.write(b"".join(gzip.compress(m) for m in members))
    for split in (500, 1 << 20):
        assert sorted(bytes(r.payload) for r in read_warc(spark, scratch, split).collect()) == sorted([noise, b"", b"two"])
    with open(f"{scratch}/cut.warc.gz", "wb") as f:
        f.write(gzip.compress(members[1])[:-900])
    with pytest.raises(Exception, match="ends inside the record"):
        read_warc(spark, scratch).collect()


def test_no_pages(spark, scratch):
    assert write_warc(spark.createDataFrame([], SCHEMA), f"{scratch}/none") == 0
    assert read_warc(spark, f"{scratch}/none").collect() == []
