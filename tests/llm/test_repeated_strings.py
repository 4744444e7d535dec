import random

import numpy as np

from tests.llm.helpers import documents
from tillroll.llm.repeated_strings import _dealt, _group_of, spread_group, without_repeated_strings


def plainly(texts):
    """Every 50-byte string of every document, compared with those of all documents before."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        covered = bytearray(len(data))
        for k, part in enumerate(own):
            if part in seen:
                covered[k : k + 50] = b"\1" * 50
        seen.update(own)
        out.append(bytes(c for c, gone in zip(data, covered) if not gone))
    return out


def test_same_as_comparing_all_strings(spark):
    rng = random.Random(3)
    base = "".join(rng.choice("abcdefgh ") for _ in range(3000))
    texts = ["", None, "a" * 5000, "a" * 700, base[:900], base[100:400] + "x" + base[500:620], "é" * 60, "qé" + "é" * 70]
    texts += [base * 2, "ab" * 400, "ba" * 300 + "zz", base[:49], base] + [base[k : k + 120] for k in range(0, 2500, 333)]
    found = without_repeated_strings(documents(spark, texts), docs_in_group=3).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == dict(enumerate(plainly(texts)))
    for row in found:
        assert row["n_bytes"] - len(row["kept"]) == sum(s["end"] - s["start"] for s in row["removed"])


def test_different_texts_with_half_a_hash_in_common_stay(spark):
    # Random letters around one mark, made up so that the content hashes agree in their lower 32 bits.
    texts = ["moppsijgyaadnjzqddwfnsheoogvhoweqthsbzvdbdrmetbnic", "yadslvssndhlicmexdwfnsheoogvhoweqvqcjgskxyxlsvybbw"]
    found = without_repeated_strings(documents(spark, texts)).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in found} == dict(enumerate(texts))


def test_a_batch_deals_out_one_copy_of_what_its_documents_share():
    rng = random.Random(4)
    text = "".join(rng.choice("abcdefgh ") for _ in range(2000)).encode()
    sizes = [sum(len(starts) // 4 for starts, known in zip(f["start"], f["partial"]) if not known) for f in (_dealt({5: text}, 7), _dealt(dict.fromkeys(range(300, 0, -1), text), 7))]
    assert sizes[0] == sizes[1] > 50


def test_empty_table(spark):
    assert without_repeated_strings(documents(spark, [])).count() == 0


def test_documents_are_spread_evenly_whatever_their_ids(spark):
    for step, first in ((1, 0), (1000, 0), (4096, 7), (-3, 0), (1, 2**62)):
        ids = [first + step * i for i in range(3000)]
        own = _group_of(np.array(ids), 100)
        table = spark.createDataFrame([(i,) for i in ids], "doc_id long")
        assert [r[0] for r in table.select(spread_group(100)).collect()] == own.tolist()
        assert np.bincount(own, minlength=100).max() <= 90
