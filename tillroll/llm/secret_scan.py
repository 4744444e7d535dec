"""Find credentials in texts by patterns, and random strings by a character Markov model.

Three patterns find assigned secrets, access keys and long hexadecimal strings. The model adds other random
strings: two tables of character pairs, one from known random strings and one from ordinary identifiers,
give each long token a log-likelihood ratio. All steps are DataFrame functions.

Positions count code points from 0; ends are exclusive. Null texts count as empty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
}
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SHORTEST_ASSIGNED = 6
TOKEN_LENGTH = 16
TOKEN = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{TOKEN_LENGTH},}}"
#: Log-likelihood ratio from which on a token counts as random: unseen keys of 20 characters reach 55 or more in 99 of
#: 100 cases, unseen names stay below 41 in 98.
MIN_RATIO = 45.0
KNOWN_TOKEN = r"^(AKIA[A-Z0-9]{16,}|[0-9a-f]{24,})\z"
#: Alphabets of generated keys: letters and digits, base 64 in both forms, capitals with digits, small letters with digits.
KEY_ALPHABETS = (ALPHABET[:62], ALPHABET[:64], ALPHABET[:62] + "_-", ALPHABET[:26] + ALPHABET[52:62], ALPHABET[26:62])
#: Everyday words that names of variables, files and addresses are made of.
NAME_WORDS = """account action address amount api app archive array asset audit auth backup balance base batch binary block
    branch bucket buffer build cache call card cart category change channel check child client cloud cluster code column
    command comment commit company config connection content context count country create currency customer daily data
    date debug default delete delivery device disk document domain download driver edit email employee enable entry error
    event export feature field file filter first folder format function gateway global group handler hash header health
    height history host hour image import index info input insert invoice item job key language last layer length level
    library limit line link list load local location log login manager master max member memory message method metric min
    mobile model module month name network node number object offset open option order output owner package page parent
    path payment price process product profile project public query queue rate record region release report request
    response result return role route""".split()
#: Sums of more numbers than this are formed from sums of blocks, so their cost does not grow with the square.
SUM_BLOCK = 256


def _pair(text: Column, at: Column) -> Column:
    """Number of the pair of characters at a place (from 1); characters outside the alphabet count as one."""
    first, second = (F.position(F.substr(text, at + k, F.lit(1)), F.lit(ALPHABET)) for k in (0, 1))
    return first * (len(ALPHABET) + 1) + second


def _places(text: Column) -> Column:
    return F.when(F.length(text) > 1, F.sequence(F.lit(1), F.length(text) - 1))


@dataclass(frozen=True)
class MarkovModel:
    """The log-likelihood ratio of every pair of characters: random strings against ordinary identifiers."""

    ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Sum of the ratios over neighbouring characters; null for texts of fewer than two."""
        ratios = F.lit(list(self.ratios))
        return F.aggregate(_places(text), F.lit(0.0), lambda total, at: total + F.get(ratios, _pair(text, at)))


def _log_likely(counts: list[list[int]], weight: float = 5.0) -> list[list[float]]:
    """Log probability of each next character; rare pairs lean on how common the next character is."""
    totals = [sum(column) + 0.5 for column in zip(*counts)]
    shares = [t / sum(totals) for t in totals]
    return [[math.log((c + weight * share) / (sum(line) + weight)) for c, share in zip(line, shares)] for line in counts]


def train(samples: DataFrame) -> MarkovModel:
    """Fit on labelled strings (text, random): counts of character pairs.

    Spark adds the counts up; the driver gets one row for each label and pair. Null texts and labels are left
    out. Without samples every ratio is 0.
    """
    width = len(ALPHABET) + 1
    counts = {label: [[0] * width for _ in range(width)] for label in (True, False)}
    places = samples.where("random IS NOT NULL").select("text", F.col("random").cast("boolean").alias("random"), F.explode(_places(F.col("text"))).alias("at"))
    for row in places.groupBy("random", _pair(F.col("text"), F.col("at")).alias("pair")).count().collect():
        counts[row["random"]][row["pair"] // width][row["pair"] % width] += row["count"]
    likely = {label: _log_likely(table) for label, table in counts.items()}
    return MarkovModel(tuple(r - o for random, ordinary in zip(likely[True], likely[False]) for r, o in zip(random, ordinary)))


def generated_strings(spark: SparkSession, rows: int = 10_000) -> DataFrame:
    """(text, random): random keys in several alphabets, and as many ordinary names, constants, paths and dates.

    Every choice is a hash of the row's number, so the samples are the same on each run.
    """
    choice = lambda seed, n: f"int(pmod(xxhash64(id, {seed}), {n}))"
    alphabets, words = (", ".join(f"'{x}'" for x in listed) for listed in (KEY_ALPHABETS, NAME_WORDS))
    alphabet = f"array({alphabets})[{choice(-1, len(KEY_ALPHABETS))}]"
    key = f"array_join(transform(sequence(1, 16 + {choice(-2, 33)}), k -> substr({alphabet}, 1 + {choice('k', f'length({alphabet})')}, 1)), '')"
    names = f"transform(sequence(1, 3 + {choice(-3, 4)}), k -> array({words})[{choice('k', len(NAME_WORDS))}])"
    day = f"date_add(DATE'2000-01-01', {choice(-4, 15_000)})"
    number = choice(-5, 100_000)
    ordinary = [
        "array_join(names, '_')",
        "upper(array_join(names, '_'))",
        f"concat(array_join(names, '-'), '-', {number})",
        f"concat(array_join(names, '/'), '/', replace({day}, '-', '/'), '/', names[0], '-', {number})",
        f"concat(replace({day}, '-', '/'), '/', array_join(names, '-'))",
        "array_join(transform(names, w -> initcap(w)), '')",
        f"concat({day}, '-', lpad({number}, 6, '0'), '-', names[0])",
    ]
    ids = spark.range(rows)
    named = ids.select("id", F.expr(names).alias("names")).selectExpr(f"array({', '.join(ordinary)})[{choice(-6, len(ordinary))}] AS text", "false AS random")
    return ids.selectExpr(f"{key} AS text", "true AS random").union(named)


def labelled_strings(documents: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """(text, random) from about max_documents documents, chosen by a hash of the text.

    Values that the patterns find are random strings; the other words of 8 characters or more are ordinary. Texts
    hold few kinds of keys and names, so generated ones are added.
    """
    total = max(documents.count(), 1)
    share = int(1_000_000 * min(1.0, max_documents / total))
    chosen = documents.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
    hexes = F.regexp_extract_all("text", F.lit(KINDS["hex"]), F.lit(0))
    keys = F.regexp_extract_all("text", F.lit(KINDS["access"]), F.lit(0))
    assigned = F.filter(F.regexp_extract_all("text", F.lit(KINDS["assign"]), F.lit(2)), lambda x: F.length(x) >= TOKEN_LENGTH)
    words = F.regexp_extract_all("text", F.lit("[A-Za-z0-9_]{8,}"), F.lit(0))
    found = chosen.select(F.array_distinct(F.concat(hexes, keys, assigned)).alias("random"), F.array_distinct(words).alias("words"))
    return found.select(F.explode("random").alias("text"), F.lit(True).alias("random")).union(
        found.select(F.explode(F.array_except("words", "random")), F.lit(False))
    ).union(generated_strings(documents.sparkSession))


def _running_sums(name: str) -> str:
    """SQL for the running sums of an array column: sums within blocks, on top of the blocks before."""
    return f"""transform(array(transform(sequence(0, greatest(size({name}) - 1, 0), {SUM_BLOCK}), b -> slice({name}, b + 1, {SUM_BLOCK}))), blocks ->
        transform(array(transform(blocks, b -> aggregate(b, 0, (x, y) -> x + y))), totals ->
            flatten(transform(blocks, (b, k) -> transform(array(aggregate(slice(totals, 1, k), 0, (x, y) -> x + y)), below ->
                transform(b, (x, j) -> below + aggregate(slice(b, 1, j + 1), 0, (x, y) -> x + y)))[0])))[0])[0]"""


def _spans(kind: str, keep: Column) -> Column:
    """Kept matches of a kind as structs (start, place of the kind, end), from its columns of matches and steps."""
    order = [*KINDS, "random"].index(kind)
    found = F.arrays_zip(F.col(f"{kind}_found").alias("text"), F.col(f"{kind}_at").alias("start"), keep.alias("keep"))
    kept = F.filter(found, lambda x: x["keep"])
    return F.transform(kept, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("kind"), (x["start"] + F.length(x["text"])).alias("end")))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, [*KINDS, "random"]))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, model: MarkovModel, min_ratio: float = MIN_RATIO) -> DataFrame:
    """(doc_id, assign, access, hex, random, base, spans) for every row.

    The first four are arrays of spans (start, kind, end). base lists the spans of the patterns as
    kind:start:end and spans lists all. A random span is a whole token of 16 characters or more whose
    log-likelihood ratio reaches min_ratio; it may cover the value of an assigned secret. Tokens that are an access key
    or hexadecimal string as a whole are listed as those alone.
    """
    patterns = KINDS | {"random": TOKEN}
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # A match starts after all gaps and matches before it.
    matched = documents.select("doc_id", text.alias("text")).select(
        "doc_id",
        *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{k}_found") for k, p in patterns.items()],
        *[F.transform(F.split("text", p, -1), F.length).alias(f"{k}_gaps") for k, p in patterns.items()],
    )
    steps = matched.withColumns(
        {f"{k}_gaps": F.expr(f"transform({k}_found, (m, i) -> {k}_gaps[i] + IF(i > 0, length({k}_found[i - 1]), 0))") for k in patterns}
    )
    placed = steps.withColumns({f"{k}_at": F.expr(_running_sums(f"{k}_gaps")) for k in patterns})
    all_true = lambda k: F.transform(f"{k}_found", lambda _: F.lit(True))
    long_value = F.transform("assign_found", lambda m: F.length(F.regexp_extract(m, KINDS["assign"], 2)) >= SHORTEST_ASSIGNED)
    unlikely = F.transform("random_found", lambda m: ~m.rlike(KNOWN_TOKEN) & (model.score(m) >= min_ratio))
    keep = {"assign": long_value, "access": all_true("access"), "hex": all_true("hex"), "random": unlikely}
    spans = placed.select("doc_id", *[_spans(k, keep[k]).alias(k) for k in patterns])
    base = F.concat(*KINDS)
    return spans.select("*", _listed(base).alias("base"), _listed(F.concat(base, "random")).alias("spans"))
