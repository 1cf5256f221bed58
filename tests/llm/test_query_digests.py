"""The jobs over whole tables against plain versions of what their digests say."""

import hashlib
import os
import re
from collections import Counter

import pytest

from barworks.llm import queries
from test_repeated_windows import plain_bytes, plain_passages


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def rows(spark, tables):
    return [tuple(r) for r in queries.documents(spark, tables).select("doc_id", "text").collect()]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_without_repeated_passages(spark, tables, rows):
    words = lambda t: " ".join(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    want = plain_passages([(i, words(t)) for i, t in rows], 35)
    got = queries.without_repeated_passages(spark, tables).collect()
    assert Counter(map(tuple, got)) == Counter({(i, n, gone, sha256(kept.encode())): c for (i, n, gone, kept), c in want.items()})


def test_without_earlier_bytes(spark, tables, rows):
    want = plain_bytes(rows, 50)
    got = queries.without_earlier_bytes(spark, tables).collect()
    assert Counter(map(tuple, got)) == Counter({(i, n, n - len(kept), spans, sha256(kept)): c for (i, n, spans, kept), c in want.items()})


def digits(text):
    return [int(d) for d in re.findall("[0-9]", text)]


def luhn(text):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits(text)))) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(s)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
}


def test_personal_data(spark, tables, rows):
    want = Counter()
    for i, text in rows:
        found = {k: [m.span() for m in re.finditer(p, text or "") if holds(m.group())] for k, (p, holds) in KINDS.items()}
        spans = sorted((start, at, f"{kind}:{start}:{end}") for at, kind in enumerate(KINDS) for start, end in found[kind])
        want[(i, *map(len, found.values()), sha256(",".join(s for _, _, s in spans).encode()))] += 1
    got = queries.personal_data(spark, tables).collect()
    assert Counter(tuple(r)[:6] for r in got) == want
    assert sum(n for r, n in want.items() if r[3] or r[4]) > 0
