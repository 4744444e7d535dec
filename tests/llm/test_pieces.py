import os

import numpy as np
import pytest

from tests.llm.helpers import documents
from tillroll.llm.pieces import PieceModel, segment_documents


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def every_path(model, text):
    """Scores of all segmentations of a short text, best first."""
    text, out = " " + text, []

    def walk(at, score):
        if at == len(text):
            out.append(score)
        for end in range(at + 1, len(text) + 1):
            step = model.scores.get(text[at:end], model.spelled if end == at + 1 else None)
            if step is not None:
                walk(end, score + step)

    walk(0, 0.0)
    return sorted(out, reverse=True)


@pytest.mark.parametrize("text", ["the hand", "a  b.", "é漢\n x", "▁ ok", "to be or", "x"])
def test_n_best_match_all_paths(model, text):
    ((ids, score, more),) = model.segment_all([text], 4)
    assert np.allclose([score, *[m["score"] for m in more]], every_path(model, text)[:4])
    assert model.decode(ids) == text
    for way in more:
        other = ids.tolist()
        for change in sorted(way["changes"], key=lambda c: -c["at"]):
            other[change["at"] : change["at"] + change["dropped"]] = change["pieces"]
        assert model.decode(np.array(other)) == text


def test_documents_get_the_five_best(spark, model):
    row = segment_documents(documents(spark, ["the hand"]), model).first()
    assert np.allclose([row["score"], *[m["score"] for m in row["alternatives"]]], every_path(model, "the hand")[:5])


def test_every_text_is_restored(spark, model):
    texts = [None, "", " ", "\n\n a\tb\0c", "word " * 5000, "a" * 3000, "\U0001f600▁<0x41>", "Same text.", "Same text."]
    rows = {r["doc_id"]: r for r in segment_documents(documents(spark, texts, extra="pieces"), model).collect()}
    assert all(r["restored"] for r in rows.values()) and len(rows) == len(texts)
    assert rows[0]["pieces"] == rows[1]["pieces"] == [] and rows[7]["pieces"] == rows[8]["pieces"]
    assert segment_documents(documents(spark, []), model).count() == 0
