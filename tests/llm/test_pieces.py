"""Piece encoding against plain merging and scoring, and exact round trips."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from barworks.llm.pieces import PieceEncoder, PieceModel, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with piece_bpe_32k.model")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def small_pieces(rng):
    names = list("abc▁") + sorted({"".join(rng.choices("abc", k=rng.randrange(2, 5))) for _ in range(14)})
    return [(p, i + 1, -float(i)) for i, p in enumerate(names)]


def test_unigram_finds_the_best_score():
    rng = random.Random(1)
    for _ in range(40):
        encoder = PieceEncoder([(p, i, -rng.random() * 5) for p, i, _ in small_pieces(rng)], bpe=False)
        text = "".join(rng.choices("abc", k=12))
        best = [0.0] + [float("-inf")] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[a] + encoder.scores[text[a:end]] for a in range(end) if text[a:end] in encoder.scores)
        found = encoder.pieces(text)
        assert "".join(found) == text and sum(encoder.scores[p] for p in found) == pytest.approx(best[-1])


def test_bpe_gives_what_merging_gives():
    rng = random.Random(2)
    for _ in range(60):
        encoder = PieceEncoder(small_pieces(rng), bpe=True)
        text = "".join(rng.choices("abc", k=rng.randrange(1, 25)))
        assert encoder.pieces(text) == encoder._merged(list(text), [])


def test_same_ids_as_the_models_own_encoder(model_path, corpus):
    model, own = PieceModel(model_path), sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = {t for _, t in corpus if t} | {"Hello, world!  Two  spaces.\nA line\n\n  indented", "1,024.50 € <s> </s> 字😀", "ab" * 500}
    for text in texts:
        assert model.encode(text).tolist() == own.encode(text), text[:80]


def test_round_trip(as_frame, corpus, model_path):
    docs = as_frame(corpus).withColumn("ids", F.lit("old")).withColumn("own", F.col("text"))
    encoded = encode_pieces(docs, model_path)
    assert encoded.where("size(ids) <> n_pieces").count() == 0
    rows = decode_pieces(encoded, model_path).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        if r.round_trip:
            assert r.text == (r.own or "")
    assert sum(r.round_trip for r in rows) >= len(rows) - 10
    assert encode_pieces(as_frame([]), model_path).collect() == []


def test_the_model_file_says_how_pieces_are_chosen(spark, as_frame, scratch):
    """A unigram model made up here, against the library's own encoder."""
    made = sentencepiece_model_pb2.ModelProto()
    made.trainer_spec.model_type = made.trainer_spec.UNIGRAM
    made.normalizer_spec.add_dummy_prefix = made.normalizer_spec.escape_whitespaces = True
    kinds = made.SentencePiece
    rng = random.Random(8)
    names = {"".join(rng.choices("ab\u2581", k=rng.randrange(1, 5))) for _ in range(40)} | set("ab\u2581")
    for name, kind in [("<unk>", kinds.UNKNOWN), *((n, kinds.NORMAL) for n in sorted(names))]:
        made.pieces.add(piece=name, score=-rng.random() * 5 * len(name) if kind == kinds.NORMAL else 0, type=kind)
    path = f"{scratch}/unigram.model"
    with open(path, "wb") as f:
        f.write(made.SerializeToString())
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["".join(rng.choices("ab ", k=30)) for _ in range(50)]
    got = {r.doc_id: r.ids for r in encode_pieces(as_frame(list(enumerate(texts))), path).collect()}
    # The same pieces in another order score alike.
    total = lambda ids: round(sum(own.get_score(i) for i in ids), 4)
    assert {i: total(ids) for i, ids in got.items()} == {i: total(own.encode(t)) for i, t in enumerate(texts)}
    assert [own.decode(got[i]) for i in range(50)] == [own.decode(own.encode(t)) for t in texts]
