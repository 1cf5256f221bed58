"""Ranked lexical search with the Best Position Algorithm.

Every term has a list of the documents that hold it, those with the highest impact first. A query
reads its terms' lists from the top. A document that turns up is looked up in all the other lists
at once (direct access), which gives its whole score and its position in each of them. A list's
best position is the last one up to which every position has been seen, read or looked up. No
unseen document can score more than what the lists add just below their best positions, so reading
stops once that is strictly below the k-th best score.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from barworks.llm.batches import chunks, text_bytes
from barworks.llm.meeting import meet
from barworks.session import work_dir, written

#: Postings in a block of documents.
BLOCK_POSTINGS = 1 << 20
#: Positions that a query first reads in each list; every later step reads twice as many.
FIRST_STEP = 64
#: Places in the filter that tells which terms any query may have.
FILTER_BITS = 1 << 20

#: Letters and digits, all characters beyond ASCII; only A-Z become small letters.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(_TERMS).split()


def _counted(wanted: np.ndarray | None):
    """Each text's number of terms, and its different terms (those in the filter) with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sizes, ends, terms, times = [], [0], [], []
            for text in batch["_text"]:
                found = split_terms(text.as_py())
                sizes.append(len(found))
                counts = Counter(found)
                if wanted is not None:
                    counts = {t: n for t, n in counts.items() if wanted[zlib.crc32(t) % FILTER_BITS]}
                terms += counts
                times += counts.values()
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], batch["_id"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], names=["_row", "_id", "n", "terms", "times"])

    return count


def _terms_of(texts: DataFrame, id_column: str, text: str, wanted: np.ndarray | None = None) -> DataFrame:
    rows = texts.select(F.monotonically_increasing_id().alias("_row"), F.col(id_column).cast("long").alias("_id"), text_bytes(text).alias("_text"))
    return rows.mapInArrow(_counted(wanted), "_row long, _id long, n long, terms array<binary>, times array<int>")


def _filter(asked: DataFrame) -> np.ndarray:
    """Marks the places of all queries' terms. It has a fixed size, however many queries there are."""
    place = 1 + F.pmod(F.crc32("term"), F.lit(FILTER_BITS))
    parts = asked.select(F.explode("terms").alias("term")).groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    wanted = np.zeros(FILTER_BITS, bool)
    for part in parts:
        bits = np.unpackbits(np.frombuffer(part.bits, np.uint8), bitorder="little")
        wanted[(part.part - 1) * len(bits):part.part * len(bits)] = bits
    return wanted


class ImpactLists:
    """A block's documents by term. Documents are numbered from 0."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int):
        """Postings in ascending order of ``doc``."""
        by_impact = np.lexsort((-impact, term))
        self.impact, self.docs = impact[by_impact], docs
        self.read_order = doc[by_impact]
        self.starts = np.searchsorted(term[by_impact], np.arange(term.max(initial=-1) + 2))
        # For direct access: the same lists by document, with each one's position by impact.
        position = np.empty(len(term), np.int64)
        position[by_impact] = np.arange(len(term))
        by_doc = np.argsort(term, kind="stable")
        self.lookup, self.position = doc[by_doc], position[by_doc]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Documents that may be among the best ``k``, ties included, their scores, and the positions read."""
        lists = [(self.starts[t], self.starts[t + 1], w) for t, w in zip(terms.tolist(), weights.tolist())]
        known = [np.zeros(b - a, bool) for a, b, _ in lists]
        best = [0] * len(lists)
        score, met = np.zeros(self.docs, np.int64), np.zeros(self.docs, bool)
        depth, step = 0, FIRST_STEP
        while True:
            read = [self.read_order[a + depth:min(b, a + depth + step)] for a, b, _ in lists]
            new = np.unique(np.concatenate(read)) if read else np.array([], np.int64)
            new = new[~met[new]]
            met[new] = True
            for (a, b, weight), seen in zip(lists, known):
                at = a + np.searchsorted(self.lookup[a:b], new)
                there = at < b
                there[there] = self.lookup[at[there]] == new[there]
                position = self.position[at[there]]
                score[new[there]] += weight * self.impact[position]
                seen[position - a] = True
            ceiling = 0
            for i, ((a, b, weight), seen) in enumerate(zip(lists, known)):
                rest = seen[best[i]:]
                best[i] += len(rest) if rest.all() else int(rest.argmin())
                ceiling += weight * int(self.impact[a + best[i]]) if a + best[i] < b else 0
            depth, step = depth + step, 2 * step
            found = np.flatnonzero(score)
            least = np.partition(score[found], len(found) - k)[-k] if len(found) >= k else 0
            if ceiling == 0 or least > ceiling:
                found = found[score[found] >= least]
                return found, score[found], depth


def _searched(k: int, docs: int, words: int):
    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        terms = block["terms"].combine_chunks()
        names = terms.flatten().dictionary_encode()
        counts = np.diff(terms.offsets.to_numpy())
        doc = np.repeat(np.arange(len(counts)), counts)
        size, times = block["n"].to_numpy()[doc], block["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        middle = 50 + 50 * size * docs // max(1, words)
        lists = ImpactLists(names.indices.to_numpy().astype(np.int64), doc, 10**9 * times // (1000 * times + 20 * middle), len(counts))
        code = {t: i for i, t in enumerate(names.dictionary.to_pylist())}
        ids = block["_id"].to_numpy(zero_copy_only=False) if not block["_id"].null_count else block["_id"].fill_null(0).to_numpy()
        without = block["_id"].is_null().to_numpy()
        out = [[], [], []]
        for row, own, weights in zip(*(asked[c].to_pylist() for c in ("_row", "terms", "weights"))):
            here = [(code[t], w) for t, w in zip(own, weights) if t in code]
            if here:
                found, score, _ = lists.search(*np.array(here, np.int64).T, k)
                top = np.lexsort((ids[found], without[found], -score))[:k]
                out[0].append(np.full(len(top), row))
                out[1].append(pa.array(ids[found[top]], pa.int64(), mask=without[found[top]]))
                out[2].append(score[top])
        ints = lambda parts: pa.chunked_array([pa.array(p, pa.int64()) for p in parts], pa.int64())
        return pa.table({"_row": ints(out[0]), "doc_id": ints(out[1]), "score": ints(out[2])})

    return search


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50, text: str = "text", doc_id: str = "doc_id",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each item, the ``k`` documents with the highest scores above 0: item_id, rank, doc_id and score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z as small letters. A
    term counts by how rare it is among the documents and, less and less, by how often a document
    has it against the document's length; an item's repeated terms count once. All but the
    logarithm in a term's weight is integer arithmetic, so scores don't depend on the partitions.
    Equal scores rank by ascending id, null last. Null and empty texts have no terms: such items
    have no rows, and such documents are never found. Repeated items each have their own rows, and
    repeated documents each take a rank. Other columns of both tables are ignored.

    The driver gets the corpus's totals and a filter of fixed size, which keeps terms that no
    item has out of the exchange.
    """
    asked = written(_terms_of(items, item_id, item_text))
    path = f"{work_dir(docs.sparkSession)}/postings-{uuid.uuid4().hex}"
    _terms_of(docs, doc_id, text, _filter(asked)).write.parquet(path)
    postings = docs.sparkSession.read.parquet(path)
    number, words, size = postings.agg(F.count_if(F.col("n") > 0), F.sum("n"), F.sum(F.size("terms"))).first()
    number, words = number or 0, words or 0
    holding = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * number + 2) / (2 * F.col("df") + 1)))
    weighed = asked.select("_row", F.explode("terms").alias("term")).join(holding, "term").select(
        "_row", F.struct("term", weight.alias("w")).alias("_t")).where("_t.w > 0")
    queries = weighed.groupBy("_row").agg(F.collect_list("_t").alias("_t")).select("_row", F.col("_t.term").alias("terms"), F.col("_t.w").alias("weights"))
    blocks = max(1, -(-(size or 0) // BLOCK_POSTINGS))
    held = postings.where(F.size("terms") > 0).withColumn("_block", F.pmod(F.xxhash64("_row"), F.lit(blocks)))
    found = meet(held, blocks, written(queries), _searched(k, number, words), "_row long, doc_id long, score long")
    best = Window.partitionBy("_row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(asked.select("_row", F.col("_id").alias("item_id")), "_row").select("item_id", "rank", "doc_id", "score")
