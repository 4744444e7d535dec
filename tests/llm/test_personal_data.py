import random
import re

from tests.llm.helpers import documents
from tillroll.llm import personal_data as p

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def plainly(text):
    only = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(only(m)) <= 19 and luhn(only(m))]
    return sorted(found + [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(only(m)) <= 15])


def test_plain_finds_match_the_patterns():
    # Invented fragments, made for this test.
    rng = random.Random(1)
    bits = ["a", "@", ".", "b-", "1", "22", "300", " ", "-", "+", "(", ")", ".4", "x@y.z", "%", "4111 1111", "7"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 30)))
        assert p.find_plain(text) == plainly(text)


def test_disguised_finds_lie_where_they_were_written(spark):
    # Invented addresses and numbers, made for this test.
    hidden = ["john dot doe at example dot com", "jo (at) ex [dot] org", "аnna@ехample.com", "plus four nine three zero five five five one two three four"]
    texts = [f"reach {h}, please" for h in hidden] + ["it was at home. dot", None, "a@b.cd and c (at) d.ef"]
    found = {r["doc_id"]: r for r in p.find_personal_data(documents(spark, texts)).collect()}
    for i, h in enumerate(hidden):
        kind = "phone" if h.startswith("plus") else "email"
        assert found[i]["spans"] == f"{kind}:6:{6 + len(h)}"
    assert [found[i]["spans"] for i in (4, 5, 6)] == ["", "", "email:0:6,email:11:22"]
    assert found[6]["base"] == "email:0:6" and found[6]["n_email"] == 1


def test_long_digits_and_words_take_linear_time():
    assert p.find_plain("1" * 200_000 + "a" * 200_000) == []
