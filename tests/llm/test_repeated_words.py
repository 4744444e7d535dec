import random

import pytest

from tests.llm.helpers import documents
from tillroll.llm import repeated_words

SPACE = " \t\n\v\f\r"


def plainly(texts, length):
    """Kept words and removed ranges, by remembering every window in order."""
    seen, out = {}, []
    for doc, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - length + 1):
            if seen.setdefault(tuple(words[at : at + length]), (doc, at)) != (doc, at):
                gone |= {*range(at, at + length)}
        ranges = [(a, b) for a in range(len(words)) for b in range(a + 1, len(words) + 1) if a - 1 not in gone and b not in gone and {*range(a, b)} <= gone]
        out.append((len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), ranges))
    return out


@pytest.mark.parametrize("length", [1, 3])
def test_ranges_match_remembering_every_window(spark, monkeypatch, length):
    # Small blocks and groups, so that equal windows meet across them.
    monkeypatch.setattr(repeated_words, "BLOCK", 80)
    monkeypatch.setattr(repeated_words, "GROUP", 200)
    rng = random.Random(5)
    words = ["tea", "price", "Été", "é b", "a", "b", "shop", "1", "day"]
    texts = ["".join(rng.choice(words) + rng.choice(SPACE) for _ in range(rng.randrange(12))) for _ in range(60)]
    texts += [None, "", " \n ", "one", "tea " * 15, texts[3] + texts[4], texts[3]]
    found = repeated_words.without_repeated_words(documents(spark, texts, "starts").repartition(5), length).collect()
    got = {r["doc_id"]: (r["n_words"], r["kept"], [tuple(x) for x in r["removed"]]) for r in found}
    assert got == dict(enumerate(plainly(texts, length)))


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x " + text)], "doc_id long, text string")
    found = repeated_words.without_repeated_words(table.repartition(3)).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in found) == [(0, text), (1, text), (1, text), (2, "x")]
    assert repeated_words.without_repeated_words(table.limit(0)).count() == 0


def test_a_very_long_text(spark):
    words = [str(i) for i in range(300_000)]
    found = repeated_words.without_repeated_words(documents(spark, [" ".join(words), " ".join(words[5:])])).collect()
    assert {r["doc_id"]: len(r["kept"].split()) for r in found} == {0: 300_000, 1: 0}
