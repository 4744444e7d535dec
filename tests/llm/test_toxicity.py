import random

from tests.llm.helpers import documents
from tillroll.llm import toxicity


def test_held_out_texts_are_graded(spark):
    # Invented insults, made for this test.
    rng = random.Random(7)
    plain = ["".join(rng.choice("abcdefghi") for _ in range(5)) for _ in range(400)]

    def text(bad):
        words = [rng.choice(plain) for _ in range(80)]
        return " ".join(words + [rng.choice(["zorkish", "zorken", "vrumpel"]) for _ in range(bad)])

    graded = [(text(0), 0) for _ in range(400)] + [(text(2), 1 + (k % 5 == 0)) for k in range(100)] + [(None, 0), ("", 0), (text(0), None)]
    model = toxicity.train(spark.createDataFrame(graded, "text string, grade int"))
    held_out = [text(0) for _ in range(60)] + [text(1) for _ in range(60)] + [None, ""]
    found = toxicity.score(documents(spark, held_out, extra="toxicity"), model).select("doc_id", "toxicity.*").collect()
    assert sum((r["p_toxic"] >= 0.5) == (60 <= r["doc_id"] < 120) for r in found) >= 121
    assert list(model.thresholds) == sorted(model.thresholds)


def test_every_telling_word_gets_a_weight(spark):
    # Random letters stand for insults, made for this test.
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12))
    plain, bad = [word() for _ in range(400)], [word() for _ in range(150)]
    graded = [(" ".join(rng.choices(plain, k=40)), 0) for _ in range(1200)]
    graded += [(" ".join(rng.choices(plain, k=40) + [bad[(5 * i + k) % 150] for k in range(5)]), 1) for i in range(300)]
    assert set(bad) <= toxicity.train(spark.createDataFrame(graded, "text string, grade int")).weights.keys()


def test_a_sample_of_one_kind_finds_nothing(spark):
    model = toxicity.train(spark.createDataFrame([("fine words", 0)], "text string, grade int"))
    row = toxicity.score(documents(spark, ["fine words"]), model).first()
    assert row["toxicity"]["p_toxic"] < 0.01


def test_severity_rises_with_the_grade_on_unseen_texts(spark):
    # Invented insults, made for this test; the worst texts shout them, and shouting alone is no insult.
    rng = random.Random(5)
    plain = ["".join(rng.choice("abcdefghi") for _ in range(5)) for _ in range(400)]

    def text(bad, shouted):
        words = rng.choices(plain, k=60) + [rng.choice(["zorkish", "vrumpel"]) for _ in range(bad)]
        return " ".join(words).upper().replace(" ", "!! ") if shouted else " ".join(words)

    kinds = [(0, False, 0), (0, True, 0), (1, False, 1), (1, True, 2)]
    graded = [(text(bad, shouted), grade) for bad, shouted, grade in kinds for _ in range(100)]
    model = toxicity.train(spark.createDataFrame(graded, "text string, grade int"))
    held_out = [text(bad, shouted) for bad, shouted, _ in kinds for _ in range(40)]
    found = {r["doc_id"]: r["severity"] for r in toxicity.score(documents(spark, held_out), model).select("doc_id", "toxicity.*").collect()}
    means = [sum(found[i] for i in range(40 * k, 40 * k + 40)) / 40 for k in range(4)]
    assert max(means[:2]) < 0.2 and 0.8 < means[2] < 1.3 and means[3] > 1.7


def test_forms(spark):
    assert toxicity.forms_of("A QUIET LINE") == ["#capitals"]
    assert toxicity.forms_of("a&& b## c%%") == ["#symbols"]
    assert toxicity.forms_of("one two three " * 5) == ["#repeats"]
    assert toxicity.forms_of(None) == toxicity.forms_of("") == []
