import random

import pytest

from tests.llm.helpers import documents
from tillroll.llm import periodic_runs


def plainly(text, least, repeats):
    """Runs and collapsed text, by trying every period at every place."""
    words = (text or "").encode().split()
    runs = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period):
                runs.setdefault((start, end - start), period)
            start = end - period + 1
    found = sorted((start, length, period) for (start, length), period in runs.items())
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return len(words), found, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def looped(rng, words):
    """Words with stretches that repeat a few of them, some after each other or within each other."""
    out = []
    for _ in range(rng.randrange(1, 5)):
        part = [rng.choice(words) for _ in range(rng.randrange(1, 9))]
        part = (part * rng.randrange(1, 6))[: rng.randrange(1, 40)]
        out += part * rng.randrange(1, 4) + [rng.choice(words) for _ in range(rng.randrange(4))]
    return out


@pytest.mark.parametrize(("least", "repeats"), [(24, 3), (1, 2), (5, 3)])
def test_runs_match_trying_every_period(spark, monkeypatch, least, repeats):
    monkeypatch.setattr(periodic_runs, "AT_ONCE", 700)
    rng = random.Random(11)
    texts = [" ".join(looped(rng, words)) for words in (["a", "b"], ["tea", "Été", "of", "1"], list("abcdefghij")) for _ in range(60)]
    texts += [None, "", " \n", "a", "a " * 50, " ".join("abc" * 9) + "\t\n" + " ".join("abc" * 9), " ".join("abcdefgh" * 3), " ".join("abcdefgh" * 3)[:-2]]
    found = periodic_runs.find_runs(documents(spark, texts, "runs").repartition(3), least, repeats).collect()
    got = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found}
    assert got == {i: plainly(text, least, repeats) for i, text in enumerate(texts)}


def test_long_texts_repeated_rows_and_no_rows(spark):
    line = "\n".join(f"item {i} of the list that says the same again and again for all of us who read it" for i in range(4000))
    table = documents(spark, ["x y " * 100_000, line])
    found = periodic_runs.find_runs(table.union(table)).collect()
    assert sorted((r["doc_id"], [tuple(x) for x in r["runs"]]) for r in found) == [(0, [(0, 200_000, 2)])] * 2 + [(1, [])] * 2
    assert periodic_runs.find_runs(documents(spark, [])).count() == 0
