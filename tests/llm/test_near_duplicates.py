"""Fingerprints, their links and groups against all pairs."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barworks.llm.components import components
from barworks.llm.simhash import GrayIndex, near_duplicates, similar_fingerprints


def plain_fingerprint(text, n=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, most):
    """Root position of each code, joining all pairs within ``most`` bits."""
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= most:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(codes))]


def close_codes(seed=5):
    rng = random.Random(seed)
    codes = {0}
    for _ in range(60):
        code = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            codes.add(code)
            for bit in rng.sample(range(64), rng.randrange(5)):
                code ^= 1 << bit
    return sorted(codes)


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_links_join_exactly_the_close_fingerprints(spark, most):
    codes = close_codes()
    signed = np.array(codes, dtype=np.uint64).view(np.int64).tolist()
    links = similar_fingerprints(spark.createDataFrame([(c,) for c in signed], "fp long"), most)
    found = {r.node: r.root for r in components(links).collect()}
    got = [found.get(c, c) for c in signed]
    assert len(set(zip(plain_groups(codes, most), got))) == len(set(got)) == len(set(plain_groups(codes, most)))


def test_index_prunes_nothing_that_is_close():
    codes = np.array(close_codes(8), dtype=np.uint64)
    index = GrayIndex(np.zeros(len(codes), np.int64), codes)
    got = {frozenset((int(index.codes[a]), int(index.codes[b]))) for p, q in index.pairs(4) for a, b in zip(p, q)}
    plain = {frozenset((int(a), int(b))) for a in codes for b in codes if a < b and (int(a) ^ int(b)).bit_count() <= 4}
    assert got == plain


def test_groups_match_all_pairs(as_frame, corpus):
    rows = [r for r in corpus if r[0] is not None]
    codes = [plain_fingerprint(t) for _, t in rows]
    groups = plain_groups(codes, 2)
    least = {}
    for (doc_id, _), g in zip(rows, groups):
        least[g] = min(least.get(g, doc_id), doc_id)
    want = Counter((doc_id, f"{c:016x}", least[g]) for (doc_id, _), c, g in zip(rows, codes, groups))
    got = near_duplicates(as_frame(rows)).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == want


def test_null_ids_and_clashing_columns(as_frame):
    docs = as_frame([(None, "a b c d"), (4, "a b c d"), (None, "e f g h"), (2, None), (3, "")])
    docs = docs.withColumns({"fingerprint": F.lit(1), "root": F.lit("r"), "least": F.lit("l"), "fp": F.lit("f")})
    got = near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 4), (2, 2), (3, 2), (4, 4)]
    assert {(r.root, r["least"], r.fp) for r in got} == {("r", "l", "f")}


def test_empty_table(as_frame):
    assert near_duplicates(as_frame([])).collect() == []


def test_long_chains_become_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components(edges).collect()} == {0}
