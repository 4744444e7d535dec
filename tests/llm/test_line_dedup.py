import random

from tests.llm.helpers import documents
from tillroll.llm.line_dedup import drop_repeated_lines


def plainly(texts, run=3, long=50):
    """Compare every run of lines with all runs that start earlier."""
    seen, out = set(), []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line]
        gone = set()
        places = [full[k : k + n] for n in range(1, run + 1) for k in range(len(full) - n + 1)]
        places = [place for place in places if len(place) == run or sum(lines[i].count(" ") + 1 for i in place) >= long]
        for place in places:
            key = tuple(lines[i] for i in place)
            if key in seen:
                gone.update(place)
            seen.add(key)
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def test_same_as_comparing_all_runs(spark):
    rng = random.Random(5)
    lines = [f"line {k}" for k in range(12)] + ["", "", "word " * 60, "other " * 49 + "end", "half " * 24 + "a", "half " * 24 + "b"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14))) for _ in range(150)] + [None, "", "\n\n"]
    found = drop_repeated_lines(documents(spark, texts, extra="lines"))
    assert found.columns == ["doc_id", "text", "lines", "lines_removed"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == dict(enumerate(plainly(texts)))


def test_two_lines_that_are_long_together(spark):
    passage = " ".join(f"a{k}" for k in range(30)) + "\n\n" + " ".join(f"b{k}" for k in range(20))
    short = passage.removesuffix(" b19")
    texts = [f"one\n{passage}\ntwo", f"three\n{passage}\nfour", f"five\n{short}\nsix", f"seven\n{short}\neight"]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "three\n\nfour", 2: texts[2], 3: texts[3]}


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
