import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.helpers import documents
from tillroll.llm import token_alignment


@pytest.fixture(scope="module")
def tools():
    return token_alignment.load_tokenizers()


def plainly(text, tools):
    """Tokens, groups and links of one text, by comparing all byte ranges that can overlap."""
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    sides = [plain.encode(" " + text, add_special_tokens=False).ids, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model")).encode(text)]
    spans = []
    for ids, tool in zip(sides, tools):
        at, out = 0, []
        for i in ids:
            out.append((at, at + len(tool.pieces[i]), i))
            at = out[-1][1]
        if b"".join(tool.pieces[i] for i in ids) != f" {text}".encode():
            return 0, 0, "", []
        spans.append(out)
    a, b = spans
    ends = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
    groups = ["|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in spans) for start, end in zip([0, *ends], ends)]
    links = [(i, j) for s, e, i in a for t, u, j in b if s < u and t < e]
    return len(a), len(b), ";".join(groups), links


def test_links_and_groups_match_comparing_all_tokens(spark, tools, monkeypatch):
    # Blocks of a few links, so that counts are put together from several.
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 40)
    monkeypatch.setattr(token_alignment, "AT_ONCE", 60)
    texts = ["The price of tea.", "The price of tea.", "Größe  für\n\n12345 Läden 東京\t☃ é", None, "", "a▁b", " ", "<|endoftext|> <s> </s>", "x", "the the the " * 9, "naïve cafés cost 1.50€"]
    found = {r["doc_id"]: r for r in token_alignment.count_links(token_alignment.align(documents(spark, texts, "block"), *tools)).collect()}
    wanted = {i: plainly(text, tools) if text else (0, 0, "", []) for i, text in enumerate(texts)}
    counts = Counter(link for *_, links in wanted.values() for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    assert wanted[5][0] == 0 and wanted[2][0] > 0
    for i, (n_a, n_b, groups, links) in wanted.items():
        row = found[i].asDict()
        assert row == {
            "doc_id": i,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": len(groups.split(";")) if groups else 0,
            "n_links": len(links),
            "groups": groups,
            "n_best": sum(counts[link] == best[link[1]] for link in links),
            "count_sum": sum(counts[link] for link in links),
        }


def test_long_white_space_repeated_rows_and_no_rows(spark, tools):
    table = documents(spark, [" " * 1_200_000, "once more"]).union(documents(spark, ["other", "once more"]))
    found = token_alignment.count_links(token_alignment.align(table, *tools)).collect()
    assert sorted((r["doc_id"], r["n_a"] > 0) for r in found) == [(0, True), (0, True), (1, True), (1, True)]
    assert token_alignment.count_links(token_alignment.align(documents(spark, []), *tools)).count() == 0
