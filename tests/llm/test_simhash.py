import random

import xxhash

from tests.llm.helpers import documents
from tillroll.llm import simhash
from tillroll.llm.components import connected_components


def plainly(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def grouped(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choice("the of and store price day tea ÉTÉ A".split()) for _ in range(60)) for _ in range(25)]
    texts = [*base, *(b.upper() for b in base[:9]), *(b + " more" for b in base), *(b + " more words" for b in base[:12]), "", None, "one", "two words", " \t\n"]
    prints = [plainly(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["fp"] % 2**64 for r in found} == dict(enumerate(prints))
    assert {r["doc_id"]: r["component_id"] for r in found} == grouped(range(len(texts)), links)


def test_tiles_cut_into_blocks_lose_no_pair(spark):
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in list(values)}
    nodes = [(v - 2**63, i) for i, v in enumerate(sorted(values))]
    wanted = {(i, j) for a, i in nodes for b, j in nodes if i < j and (a % 2**64 ^ b % 2**64).bit_count() <= 2}
    found = simhash.close_pairs(spark.createDataFrame(nodes, "fp long, node long"), 2, tile_rows=0.03).collect()
    assert sorted((min(r), max(r)) for r in found) == sorted(wanted)


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found} == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
