"""Toxicity by a classifier chain over word stems.

Categories are predicted one after the other. Each is a logistic model over the texts' telling
stems plus the probabilities of the categories before it. For training, those probabilities come
from models that haven't seen the row (out-of-fold), so later models learn how far earlier ones
can be trusted on new texts.

Models are fitted on a bounded sample of labelled documents; scoring runs over all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barworks.llm.batches import chunks, schema_with, text_bytes, with_columns

#: Labelled documents that the models are fitted on, at most.
SAMPLE_DOCS = 6000
#: Telling stems kept for each category.
STEMS = 200
FOLDS = 3
#: Stem lengths in characters; whole words count too.
PREFIXES = (4, 5, 6, 7)
#: A stem's share of the words that counts as dense.
DENSE = 0.05
CACHED_WORDS = 300_000


def stems(word: bytes) -> tuple[int, ...]:
    """Hashed stems of a word: itself without punctuation at its ends, and its beginnings."""
    w = word.decode("utf-8", "replace").strip(".,;:!?\"'()[]{}|*#$%&").lower()
    return tuple({crc32(p.encode()) for p in (w, *(w[:n] for n in PREFIXES if n < len(w)))}) if w else ()


def _sampled_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        ids, shares = [], []
        for text in batch.column("_text"):
            words = text.as_py().split()
            found = Counter(s for w in words for s in stems(w))
            ids.append(list(found))
            shares.append([n / len(words) for n in found.values()])
        yield with_columns(batch, ("_text",), stems=pa.array(ids, pa.list_(pa.int64())),
                           shares=pa.array(shares, pa.list_(pa.float32())))


def _features(share: np.ndarray) -> np.ndarray:
    """A stem's two features from its share of a text's words: present, and how dense."""
    return np.concatenate([share > 0, np.minimum(share / DENSE, 1)], axis=-1).astype(np.float32)


@dataclass
class Logistic:
    weights: np.ndarray
    bias: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 3e-4, steps: int = 300) -> Logistic:
    """Logistic regression with a small L2 penalty by accelerated gradient steps."""
    x1 = np.c_[x, np.ones(len(x), np.float32)]
    v = np.ones(x1.shape[1], np.float32)
    for _ in range(15):
        v = x1.T @ (x1 @ v)
        v /= np.linalg.norm(v) or 1
    rate = 1 / (np.linalg.norm(x1 @ v) ** 2 / (4 * len(x1)) * 1.1 + penalty)
    w = ahead = np.zeros(x1.shape[1], np.float32)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ ahead, -30, 30)))
        slope = x1.T @ (p - y) / len(x1) + penalty * np.r_[ahead[:-1], 0]
        new = (ahead - rate * slope).astype(np.float32)
        ahead = new + (k / (k + 3)) * (new - w)
        w = new
    return Logistic(w[:-1], float(w[-1]))


@dataclass
class ChainModel:
    """The fitted chain: for each category, in order, its model over stems and earlier categories."""

    categories: tuple[str, ...]
    stems: np.ndarray
    models: list[Logistic]

    def predict(self, share: np.ndarray) -> np.ndarray:
        """Probabilities (rows x categories) from the stems' shares."""
        x = _features(share)
        for model in self.models:
            x = np.c_[x, model(x)].astype(np.float32)
        return x[:, x.shape[1] - len(self.models):]


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], text: str = "text",
              doc_id: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> ChainModel:
    """Fits the chain on the texts of up to ``sample_docs`` rows of ``labels`` (ids with 0/1 columns).

    Labels are chosen by a hash of their id before texts are looked up, so reruns agree, texts
    aren't shuffled, and what is broadcast has at most ``sample_docs`` rows. Rows with a null id or
    label are left out. If ids repeat, there are still no more than ``sample_docs`` texts.
    A category whose sample has a single class gets that class's probability everywhere. Without any
    documents there is nothing to score, and the model has no stems; documents without labels are an error.
    """
    rows = labels.where(" and ".join(f"`{c}` is not null" for c in (doc_id, *categories)))
    chosen = (
        rows.select(F.col(doc_id).alias("_id"), F.xxhash64(doc_id).alias("_order"), *categories)
        .orderBy("_order", *categories).limit(sample_docs)
    )
    texts = docs.select(F.col(doc_id).alias("_id"), text_bytes(text).alias("_text"))
    sample = texts.join(F.broadcast(chosen), "_id").withColumn("_tie", F.xxhash64("_text")).drop("_id")
    table = sample.mapInArrow(_sampled_stems, schema_with(sample, ("_text",), "stems array<long>, shares array<float>"))
    table = table.orderBy("_order", "_tie", *categories).limit(sample_docs).toArrow().combine_chunks()
    n = len(table)
    if not n and not docs.isEmpty():
        raise ValueError("there are no labelled documents to fit on")
    if not n:
        x = _features(np.zeros((1, 0), np.float32))
        models = [fit_logistic(np.c_[x, np.zeros((1, i))].astype(np.float32), np.zeros(1, np.float32)) for i in range(len(categories))]
        return ChainModel(tuple(categories), np.array([], np.int64), models)
    order = np.argsort(table["_order"].to_numpy(), kind="stable")
    lists = table["stems"].combine_chunks()
    row = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    known, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    share = table["shares"].combine_chunks().flatten().to_numpy()
    labels = np.column_stack([table[c].to_numpy().astype(np.float32) for c in categories])

    chosen: set[int] = set()
    dense = np.minimum(share / DENSE, 1)
    seen = np.bincount(column, minlength=len(known))
    for y in labels.T:
        # Difference of the classes' means in units of its chance spread, by presence and density.
        for value in (np.ones_like(share), dense):
            total = np.bincount(column, value, len(known))
            spread = np.sqrt(np.bincount(column, value * value, len(known)) * max(y.mean() * (1 - y.mean()), 1e-9) + 1e-9)
            z = np.where(seen >= 4, np.abs(np.bincount(column, value * y[row], len(known)) - total * y.mean()) / spread, 0)
            chosen.update(np.argsort(-z, kind="stable")[:STEMS // 2].tolist())
    kept = np.array(sorted(chosen), dtype=np.int64)
    place = np.full(len(known), -1)
    place[kept] = np.arange(len(kept))
    matrix = np.zeros((n, len(kept)), np.float32)
    use = place[column] >= 0
    matrix[row[use], place[column][use]] = share[use]

    fold = np.empty(n, dtype=np.int64)
    fold[order] = np.arange(n) % FOLDS
    x, models = _features(matrix), []
    for y in labels.T:
        models.append(fit_logistic(x, y))
        unseen = np.empty(n, np.float32)
        for k in range(FOLDS):
            inside = fold != k
            unseen[~inside] = fit_logistic(x[inside], y[inside])(x[~inside]) if inside.any() else y.mean()
        x = np.c_[x, unseen]
    return ChainModel(tuple(categories), known[kept], models)


def _score(batches: Iterator[pa.RecordBatch], model: ChainModel) -> Iterator[pa.RecordBatch]:
    place = {int(s): i for i, s in enumerate(model.stems)}
    cache: dict[bytes, tuple[int, ...]] = {}
    for batch in chunks(batches):
        share = np.zeros((batch.num_rows, len(place)), np.float32)
        for i, text in enumerate(batch.column("_text")):
            words = text.as_py().split()
            for word in words:
                found = cache.get(word)
                if found is None:
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    found = cache[word] = tuple(place[s] for s in stems(word) if s in place)
                for s in found:
                    share[i, s] += 1
            share[i] /= max(1, len(words))
        p = model.predict(share)
        yield with_columns(batch, ("_text",), **{f"p_{c}": pa.array(p[:, j].astype(np.float64)) for j, c in enumerate(model.categories)})


def score_toxicity(docs: DataFrame, model: ChainModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """All rows of ``docs`` with the probability ``p_<category>`` of each category.

    The text column is dropped unless ``keep_text``. Null and empty texts are scored as texts
    without words; repeated rows get equal scores. Columns named like the results are replaced.
    """
    rows = docs.drop(*(f"p_{c}" for c in model.categories)).withColumn("_text", text_bytes(text))
    rows = rows if keep_text else rows.drop(text)
    added = ", ".join(f"`p_{c}` double" for c in model.categories)
    return rows.mapInArrow(partial(_score, model=model), schema_with(rows, ("_text",), added))
