"""Removal of repeated passages and bytes against plain searches over all windows."""

import random
import uuid
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barworks.llm.batches import text_bytes
from barworks.llm.recompression import WordWindows, remove_repeated_passages
from barworks.llm.suffix_dedup import ByteWindows, common, merge_runs, remove_repeated_bytes
from barworks.llm.windows import repeated_windows


def plain_passages(rows, length):
    words = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = [False] * len(w)
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        out.append((doc_id, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    return Counter(out)


def plain_bytes(rows, length):
    last = 1 << 63
    key = lambda doc_id: last if doc_id is None else doc_id
    first = {}
    for doc_id, t in rows:
        b = (t or "").encode()
        for i in range(len(b) - length + 1):
            first[b[i:i + length]] = min(first.get(b[i:i + length], last), key(doc_id))
    out = []
    for doc_id, t in rows:
        b = (t or "").encode()
        gone = [False] * (len(b) + 1)
        for i in range(len(b) - length + 1):
            if first[b[i:i + length]] < key(doc_id):
                gone[i:i + length] = [True] * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((doc_id, len(b), sum(g and not h for g, h in zip(gone, [False, *gone])), kept))
    return Counter(out)


@pytest.mark.parametrize("length", [2, 12, 35, 64])
def test_passages_match_a_plain_search(as_frame, corpus, length):
    got = remove_repeated_passages(as_frame(corpus), length).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == plain_passages(corpus, length)


@pytest.mark.parametrize("length", [20, 50, 64])
def test_bytes_match_a_plain_search(as_frame, corpus, length):
    got = remove_repeated_bytes(as_frame(corpus), length).collect()
    assert Counter((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in got) == plain_bytes(corpus, length)


def test_few_letters_in_many_orders(as_frame):
    """Highly repetitive texts give many equal anchors and long runs of one symbol."""
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices("ab ", weights=(5, 1, 1), k=rng.randrange(20, 400)))) for i in range(80)]
    rows += [(100 + i, "a b " * rng.randrange(5, 60) + "a " * rng.randrange(60)) for i in range(30)]
    passages = remove_repeated_passages(as_frame(rows), 8).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in passages) == plain_passages(rows, 8)
    cut = remove_repeated_bytes(as_frame(rows), 24).collect()
    assert Counter((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in cut) == plain_bytes(rows, 24)


def test_passages_whose_hashes_agree_in_half_their_bits_are_different(as_frame):
    """The hashes of these two passages, which share an anchor, have the same upper 32 bits."""
    shared = " ".join(f"shared{i}" for i in range(34))
    rows = [(1, f"{shared} own8625"), (2, f"{shared} own42046")]
    assert [r.n_removed for r in remove_repeated_passages(as_frame(rows)).collect()] == [0, 0]


@pytest.mark.parametrize("scheme", [WordWindows, ByteWindows])
def test_edges_of_a_common_passage_are_compared_in_many_tasks(spark, as_frame, tmp_path, scheme):
    """Each document has own words beside the passage, so its edge differs in all of them."""
    rng = random.Random(5)
    passage = " ".join(f"common{i}" for i in range(40))
    rows = [(i, " ".join(f"{rng.getrandbits(60):x}" for _ in range(150)) + " " + passage) for i in range(1000)]
    log = str(tmp_path)

    class Watched(scheme):
        def compare(self, payloads):
            bits = super().compare(payloads)
            with open(f"{log}/{uuid.uuid4().hex}", "w") as out:
                out.write(str(sum(map(len, bits))))
            return bits

    docs = as_frame(rows).withColumn("_text", text_bytes()).drop("text")
    finish = lambda text, units, covered: {"gone": int(covered.sum())}
    repeated_windows(docs, "doc_id", Watched(), finish, pa.schema([("gone", pa.int64())]), "gone long").collect()
    compared = [int(f.read_text()) for f in tmp_path.iterdir()]
    assert sum(compared) >= 1000 and max(compared) < sum(compared) / 4


def test_common_passages_with_edges_of_their_own_match_a_plain_search(as_frame):
    rng = random.Random(6)
    passage = " ".join(f"common{i}" for i in range(40))
    own = lambda n: " ".join(f"w{rng.randrange(6)}" for _ in range(n))
    rows = [(i // 2, f"{own(rng.randrange(9))} {passage} {own(rng.randrange(60))}") for i in range(1200)]
    passages = remove_repeated_passages(as_frame(rows)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in passages) == plain_passages(rows, 35)
    cut = remove_repeated_bytes(as_frame(rows)).collect()
    assert Counter((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in cut) == plain_bytes(rows, 50)


@pytest.mark.parametrize("shared_id", [None, 7, -(1 << 63), (1 << 62) + 1])
def test_rows_that_share_an_id_are_dealt_to_many_tasks(spark, as_frame, shared_id):
    rng = random.Random(8)
    own = lambda n: " ".join(f"{rng.getrandbits(40):x}" for _ in range(n))
    passages = [own(40) for _ in range(30)]
    rows = [(shared_id if i % 3 else i, f"{own(60)} {rng.choice(passages)} {own(60)}") for i in range(1200)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = remove_repeated_bytes(as_frame(rows)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert Counter((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in got) == plain_bytes(rows, 50)
    assert len({r.task for r in got if r.doc_id == shared_id}) > 1


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_other_columns_stay_and_clashing_ones_are_replaced(as_frame, remove):
    text = " ".join(f"word{i}" for i in range(60))
    docs = as_frame([(1, text), (2, text), (3, None)]).withColumns({
        "kept": F.lit("old"), "n_words": F.lit("old"), "key": F.col("doc_id") * 2, "bucket": F.lit(None).cast("string")})
    rows = {r.doc_id: r for r in remove(docs).collect()}
    assert {i: (r.key, r.bucket) for i, r in rows.items()} == {1: (2, None), 2: (4, None), 3: (6, None)}
    assert not rows[2].kept and not rows[3].kept


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_table(as_frame, remove):
    assert remove(as_frame([])).collect() == []


def test_merging_sorted_runs():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(6))) for _ in range(rng.randrange(30))) for _ in range(5)]

    def coded(run):
        before = b""
        for s in run:
            yield common(before, s, 0) if before else 0, s
            before = s

    merged = list(merge_runs([coded(r) for r in runs]))
    assert [s for _, _, s in merged] == sorted(s for r in runs for s in r)
    for (_, _, a), (_, shared, b) in zip(merged, merged[1:]):
        assert shared == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
