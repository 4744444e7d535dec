import random

from tests.llm.helpers import documents
from tillroll.llm.decontamination import benchmark_leaks, common_words, words_of


def test_finds_exact_and_changed_passages_only(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(3000)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [words(rng.randint(15, 60)) for _ in range(20)]
    changed = [w if k % 6 else "changed" for k, w in enumerate(items[3])]
    changed[-5:] = items[3][-5:]
    texts = [" ".join(words(150)) for _ in range(60)] + [None, ""]
    texts += [" ".join(words(40) + items[k] + words(70)) for k in (0, 1, 2)] + [" ".join(words(33) + changed + words(20)).upper()]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    found = benchmark_leaks(documents(spark, texts), benchmark, items_at_once=12).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(62, 0), (63, 1), (64, 2), (65, 3)}
    assert benchmark_leaks(documents(spark, []), benchmark).count() == 0
    assert benchmark_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_finds_copies_among_words_that_point_elsewhere(spark):
    rng = random.Random(10)
    topics = [["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(30)] for _ in range(12)]
    items = [[rng.choice(topic) for _ in range(15)] for topic in topics] + [["rare", "pair"]]
    # Every document is about one topic and holds the item of another one, or the pair of words.
    texts = []
    for k, item in enumerate(items):
        about = [rng.choice(topics[(k + 1) % 12]) for _ in range(200)]
        texts.append(" ".join(about[:90] + item + about[90:]))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["share"] for r in benchmark_leaks(documents(spark, texts), benchmark, min_cosine=0.99).collect()}
    assert {(k, k) for k in range(13)} <= {key for key, share in found.items() if share == 1}


def test_long_items_count_as_a_whole(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(3000)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [words(n) for n in (65, 66, 130, 300)]
    texts = [" ".join(words(50) + item[-2:] + words(50)) for item in items]
    texts += [" ".join(words(50) + item[:64] + words(50)) for item in items[2:]]
    texts += [" ".join(words(45) + item + words(50)) for item in items]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["share"]) for r in found} == {(6 + k, k, 1.0) for k in range(4)}


def test_common_words_is_the_longest_common_subsequence():
    import numpy as np

    rng = random.Random(9)
    for _ in range(200):
        a, b = ([rng.randint(1, 5) for _ in range(rng.randint(1, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_words(a, np.array(b)) == best[-1][-1]
    assert words_of("The A-b, ÉTÉ.") == [b"the", b"a", b"b", "été".encode()]
