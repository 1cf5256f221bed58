import random

import pytest

#: Texts that break naive code. All are made up for the tests.
ODD_TEXTS = [None, "", " \t\n", "one", " non ascii space \x0b\x0c words\x1f", "ÄÖ 字字 😀 naïve", "a " * 40, "\n\n\n"]


@pytest.fixture(scope="session")
def corpus():
    """(doc_id, text) rows with shared passages, copies, repeats inside a text, and odd texts."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    draw = lambda n: " ".join(rng.choices(words, k=n))
    shared = [draw(n) for n in (12, 30, 60, 90)]
    texts = list(ODD_TEXTS)
    for i in range(60):
        parts = [draw(rng.randrange(0, 50))]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(shared), draw(rng.randrange(0, 20))]
        texts.append(rng.choice([" ", "\n"]).join(parts))
    texts += [texts[20]] * 15 + [texts[30] + " more", "x" * 5000, "x y " * 900, shared[3] * 3, draw(9000)]
    rng.shuffle(texts)
    rows = [(i * 3 - 20, t) for i, t in enumerate(texts)]
    return rows + rows[5:9] + [(None, texts[11]), (None, None), (None, draw(70))]


@pytest.fixture(scope="session")
def as_frame(spark):
    """Turns (doc_id, text) rows into a DataFrame."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
