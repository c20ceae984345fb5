"""Toxicity scores on held-out texts; the texts and their insults are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.llm.toxicity import FEATURES, _Lexicon, features, toxicity_scores

SCHEMA = "doc_id long, text string, lang string, score string, features string, fold string"  # clashing names on purpose
HELD_OUT = "doc_id % 4 = 2"


def corpus(n: int) -> tuple[list[tuple], list[tuple]]:
    """Texts of random words; toxic ones hold given insults or forms of an invented one."""
    r = random.Random(9)
    word = lambda: "".join(r.choices("abdeghilmnoprstu", k=r.randint(2, 8)))
    docs, labels = [], []
    for i in range(n):
        words = [word() for _ in range(r.randint(5, 200))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(2):
                words.insert(r.randrange(len(words)), r.choice(["idiot", "Moron!", "st00pid stupid", "zworblix" + word()]))
        docs.append((i, " ".join(words), "en", "", "", ""))
        labels.append((i, int(toxic)))
    return docs, labels


def test_held_out_texts_are_told_apart(spark):
    docs, labels = corpus(1200)
    table = spark.createDataFrame([*docs, (5000, None, None, "", "", ""), (5001, "", "en", "", "", "")], SCHEMA)
    # a wrong label for every held-out text: none may have an effect
    wrong = spark.createDataFrame([(i, 1 - y if i % 4 == 2 else y) for i, y in labels], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity_scores(table, wrong, F.expr(HELD_OUT)).collect()}
    assert len(got) == 1202 and all(0 <= r["score"] <= 1 for r in got.values())
    held = [(got[i]["predicted"], y) for i, y in labels if i % 4 == 2]
    assert all(got[i]["held_out"] == (i % 4 == 2) for i, _ in labels)
    assert sum(p for p, y in held if y) >= 0.9 * sum(y for _, y in held)
    assert sum(p for p, y in held if not y) <= 0.02 * len(held)
    assert got[5000]["predicted"] == got[5001]["predicted"] == 0


def test_labels_missing_or_all_alike(spark):
    docs = spark.createDataFrame([(i, "some words", "", "", "", "") for i in range(8)], SCHEMA)
    labels = lambda *rows: spark.createDataFrame(list(rows), "doc_id long, toxic int")
    scores = lambda given: {r["score"] for r in toxicity_scores(docs, given, F.expr(HELD_OUT)).collect()}
    assert scores(labels()) == scores(labels((1, None), (2, 1))) == {0.0}
    assert scores(labels((1, 1), (3, 1))) == {1.0}
    assert toxicity_scores(docs.limit(0), labels((1, 1)), F.expr(HELD_OUT)).count() == 0


def test_features_see_disguise_and_person():
    of = lambda text: dict(zip(FEATURES, features(text, _Lexicon({"zworb": 3.0}))))
    near, far = of("you are an 1d10t"), of("you " + "word " * 9 + "idiot")
    assert near["disguised_insults"] > 0 and near["near_person"] > 0 and far["near_person"] == 0
    assert of("Zworblix!")["strongest"] == 3.0 and of("A GREAT day")["shouted"] == 1 / 3
    assert set(of("").values()) == {0.0}
    assert of("x" * 3_000_000 + " idiot")["insults"] > 0
