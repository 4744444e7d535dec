"""Toxicity severity by cumulative-link ordinal regression over the word stems of a text.

Features are the beginnings of words, so that one stem covers its inflected forms. A text's telling stems are
scaled to sum to one: their mean weight does not grow with length. The form of a text, such as many symbols or
repeated passages, adds to its score only beside telling stems: it makes an insult worse, and is none itself. Ordered thresholds cut that one score into severity grades: P(grade > k) = sigmoid(score - threshold_k). All thresholds share the weights,
so every graded example informs every grade. The output is the expected grade and the chance of any
toxicity.

Null and empty texts hold no words and get the score 0. Repeated rows are scored alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
SHINGLE = 5
#: Lengths of the beginnings; a shorter word is its own stem.
STEMS = (4, 5, 6, 7, 8, 12)


#: Names of the forms; no word holds a number sign.
FORMS = ("#symbols", "#capitals", "#repeats")


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of stems and forms and ascending thresholds, one fewer than there are grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score (rows) and threshold k (columns)."""
        return _sigmoid(scores[:, None] - np.array(self.thresholds)[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def stems_of(text: str | None, heads: set[str]) -> set[str]:
    """Stems of the words that start with one of the heads, the shortest beginnings."""
    words = {w for w in WORD.findall((text or "").lower()) if w[: STEMS[0]] in heads}
    return {w[:k] for w in words for k in STEMS}


def forms_of(text: str | None) -> list[str]:
    """Which forms a text has: a tenth of it symbols, half of its letters capitals, half of its word triples repeated."""
    text = text or ""
    words = text.lower().split()
    triples = len(set(zip(words, words[1:], words[2:])))
    letters = sum(map(str.isalpha, text))
    symbols = len(text) - sum(map(str.isalnum, text)) - sum(map(str.isspace, text))
    has = (10 * symbols > len(text), 2 * sum(map(str.isupper, text)) > letters, 2 * triples < len(words) - 2)
    return [name for name, true in zip(FORMS, has) if true]


def severity_grades(labels: DataFrame) -> DataFrame:
    """Grade 0: not toxic, 1: toxic, 2: toxic and of low quality. Rows without a toxicity label are left out."""
    toxic, good = F.col("toxic"), F.coalesce(F.col("quality"), F.lit(1))
    grade = F.when(toxic == 0, 0).when(good == 1, 1).otherwise(2)
    return labels.where(toxic.isNotNull()).select("doc_id", grade.alias("grade"))


def labelled_sample(documents: DataFrame, grades: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Texts with their grades: all of them, or about max_rows chosen by a hash of doc_id.

    Only the sampled ids are broadcast, at most max_rows of them, so the texts are not shuffled.
    """
    total = grades.count()
    share = int(1_000_000 * min(1.0, max_rows / max(total, 1)))
    chosen = grades.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).limit(max_rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")


def _word_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text, grade in zip(frame["text"], frame["grade"]):
            tokens = WORD.findall((text or "").lower())
            spans = {" ".join(tokens[i : i + SHINGLE]) for i in range(max(1, len(tokens) - SHINGLE + 1))}
            rows.append((int(grade), min(xxhash.xxh64_intdigest(s) >> 1 for s in spans), sorted(set(tokens)), forms_of(text)))
        yield pd.DataFrame(rows, columns=["grade", "passage", "words", "forms"])


def train(sample: DataFrame, grades: int = 3, min_texts: int = 5, min_z: float = 4.0, purity: float = 0.8) -> OrdinalModel:
    """Fit on graded texts (text, grade); the sample must be bounded, see labelled_sample.

    Texts that share their smallest shingle hash are near copies and count once, so a passage that was
    copied often cannot make its words look toxic. Features are all stems that occur in
    min_texts toxic texts or more, over min_z standard errors more often than by chance, and hardly (1 -
    purity) in others. A sample without both
    toxic and other texts gives a model that finds nothing.
    """
    texts = (
        sample.where(F.col("grade").isNotNull())
        .mapInPandas(_word_sets, "grade int, passage long, words array<string>, forms array<string>")
        .dropDuplicates(["passage"])
        .checkpoint()
    )
    lengths = ", ".join(map(str, STEMS))
    stems = F.expr(f"array_distinct(flatten(transform(words, w -> transform(array({lengths}), k -> left(w, k)))))")
    sizes = texts.groupBy().agg(F.count("*"), F.sum((F.col("grade") > 0).cast("long"))).first()
    n, n_toxic = int(sizes[0]), int(sizes[1] or 0)
    if not 0 < n_toxic < n:
        return OrdinalModel({}, tuple(20.0 + k for k in range(grades - 1)))
    count, toxic = F.count("*"), F.sum((F.col("grade") > 0).cast("long"))
    spread = F.sqrt(F.col("n") * n_toxic / n * (1 - n_toxic / n) + 0.25)
    found = (
        texts.select("grade", F.explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(count.alias("n"), toxic.alias("toxic"))
        .where(F.col("toxic") >= min_texts)
        .withColumn("z", (F.col("toxic") - F.col("n") * n_toxic / n) / spread)
        .where((F.col("z") >= min_z) & (F.col("toxic") >= purity * F.col("n")))
        .orderBy(F.desc("z"), "stem")
    )
    vocabulary = [row["stem"] for row in found.collect()]

    def held(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = set(vocabulary)
        for frame in frames:
            stems = [sorted({w[:k] for w in words for k in STEMS} & known) for words in frame["words"]]
            forms = [list(has) if found else [] for found, has in zip(stems, frame["forms"])]
            yield pd.DataFrame({"grade": frame["grade"], "stems": stems, "forms": forms})

    rows = texts.select("grade", "words", "forms").mapInPandas(held, "grade int, stems array<string>, forms array<string>").toPandas()
    return _fit(rows["stems"], rows["forms"], rows["grade"].to_numpy(), [*vocabulary, *FORMS], grades)


def _fit(stem_lists, form_lists, grade: np.ndarray, vocabulary: list[str], grades: int, rounds: int = 600) -> OrdinalModel:
    """Maximise the penalised likelihood of the grades by Adam steps on the weights and thresholds."""
    column = {w: i for i, w in enumerate(vocabulary)}
    # Only the stems that a text holds are stored: its number, the stem's, and the stem's share.
    sizes = np.array([len(held) for held in stem_lists], int)
    text, stem = np.repeat(np.arange(len(sizes)), sizes), np.array([column[w] for held in stem_lists for w in held], int)
    part = 1 / np.repeat(sizes, sizes)
    # A form counts in full.
    formed = [(i, column[name]) for i, has in enumerate(form_lists) for name in has]
    more = np.array(formed, int).reshape(-1, 2)
    text, stem, part = np.r_[text, more[:, 0]], np.r_[stem, more[:, 1]], np.r_[part, np.ones(len(more))]
    above = (grade[:, None] > np.arange(grades - 1)[None, :]).astype(float)
    share = np.clip(above.mean(0), 1e-4, 1 - 1e-4)
    base = -np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(base), 1e-2))
    p = np.concatenate([np.zeros(len(vocabulary)), base[:1], gaps])
    m, v, w_n = np.zeros_like(p), np.zeros_like(p), len(vocabulary)
    for step in range(1, rounds + 1):
        steps = np.exp(p[w_n + 1 :])
        cut = np.concatenate([p[w_n : w_n + 1], p[w_n] + np.cumsum(steps)])
        up = _sigmoid(np.bincount(text, part * p[stem], len(grade))[:, None] - cut[None, :])
        # Each grade's probability is a difference of neighbouring cumulative ones.
        full = np.hstack([np.ones((len(grade), 1)), up, np.zeros((len(grade), 1))])
        prob = np.maximum(full[np.arange(len(grade)), grade] - full[np.arange(len(grade)), grade + 1], 1e-9)
        slope = up * (1 - up)
        at = np.arange(grades - 1)[None, :]
        d = ((at == grade[:, None] - 1) * slope - (at == grade[:, None]) * slope) / prob[:, None]
        d_cut = -d.mean(0)
        d_gap = np.array([d_cut[k + 1 :].sum() for k in range(grades - 2)]) * steps
        g = -np.concatenate([np.bincount(stem, part * d.sum(1)[text], w_n) / len(grade) - 1e-6 * p[:w_n], [d_cut.sum()], d_gap])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        p = p - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    cut = np.concatenate([p[w_n : w_n + 1], p[w_n] + np.cumsum(np.exp(p[w_n + 1 :]))])
    return OrdinalModel({w: float(p[i]) for w, i in column.items()}, tuple(map(float, cut)))


def score(documents: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """The rows with a struct column toxicity: score, severity (expected grade), p_toxic.

    A column of that name in the input is replaced.
    """

    @F.pandas_udf("score double, severity double, p_toxic double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        weights = model.weights
        heads = {stem[: STEMS[0]] for stem in weights}
        held = [sorted(weights.keys() & stems_of(t, heads)) for t in texts]
        scores = np.zeros(len(held))
        for i, (found, t) in enumerate(zip(held, texts)):
            if found:
                scores[i] = sum(weights[w] for w in found) / len(found) + sum(weights[name] for name in forms_of(t))
        above = model.above(scores)
        return pd.DataFrame({"score": scores, "severity": above.sum(1), "p_toxic": above[:, 0]})

    return documents.withColumn("toxicity", graded(F.col(text)))
