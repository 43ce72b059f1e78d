"""Toxicity: accuracy on held-out texts that the test makes up, and the grammar on single clauses."""

import random

import pytest

from farebox.llm.toxicity import EXPECTED, OTHER, ToxicityModel, learn_toxicity, with_toxicity


@pytest.fixture(scope="module")
def model():
    return ToxicityModel([], EXPECTED)


@pytest.mark.parametrize("text, marks", [
    ("You idiot! Go on.", ["insult+directed"]), ("An idiot, are you?", ["insult+directed"]),
    ("Nobody here is an idiot.", ["insult+negated"]), ("She said it was a moron's idea.", ["insult+reported"]),
    ("He said you aren't an idiot.", ["insult+directed+negated+reported"]), ("I will kill you.", ["threat+directed"]),
    ("Das ist kein Dummkopf.", ["insult+negated"]), ("You. Idiot.", ["insult"]), ("The skilled kilometre counter.", []),
    (None, []), ("", []), ("?" * 100_000, []),
])
def test_clauses_are_marked(model, text, marks):
    assert model.clauses(text) == marks


def test_learned_insults_hold_for_held_out_texts(spark):
    # Made-up language: toxic texts hold words that begin with "zorg", in ever new forms.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["ba", "le", "mi", "to", "ru", "sen"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(600):
        toxic = i % 6 == 0
        words = [word() for _ in range(40)]
        if toxic:
            words[rng.randrange(40)] = "zorg" + word()
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(1000 + i, "copied words " + "quibble " * 5 + "again and again", 1) for i in range(80)]  # one text, many copies
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, ""), (5002, "quibble " * 30_000)], "n long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5] + [(5000, 1), (7, None)], "n long, toxic int")
    model = learn_toxicity(docs, labels, "n", "text", "toxic")
    assert model.insults == ["zorg"]
    scores = {r["n"]: r["toxicity"] for r in with_toxicity(docs, "text", model).collect()}
    assert len(scores) == len(rows) + 3 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i < 1000 and i % 5 == 0)
    assert scores[5000] == scores[5001] == scores[5002] == model.shares[OTHER] < 0.5


def test_without_labels_and_rows(spark):
    docs = spark.createDataFrame([(1, "you idiot", "kept")], "n long, text string, toxicity string")
    labels = spark.createDataFrame([], "n long, toxic int")
    model = learn_toxicity(docs, labels, "n", "text", "toxic")
    assert model.insults == [] and with_toxicity(docs, "text", model, "score").first()["score"] > 0.5
    assert with_toxicity(docs.limit(0), "text", model).count() == 0
    one_kind = spark.createDataFrame([(1, 1)], "n long, toxic int")
    assert learn_toxicity(docs, one_kind, "n", "text", "toxic").insults == []
