"""Each operator applied to its whole table, with the parameters used in production.

Every function takes (spark, folder), where folder holds the tables as Parquet, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, line_dedup, neighbours, periodic_runs, personal_data, pieces, repeated_strings, repeated_words, secret_scan, simhash, token_alignment, toxicity
from tillroll.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.OrdinalModel:
    """Severity model fitted on the labelled documents, about 10,000 of them at most."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return toxicity.train(toxicity.labelled_sample(documents, toxicity.severity_grades(labels)))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is more likely toxic than not."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(spark, folder))
    return scored.select("doc_id", "toxicity.severity", "toxicity.p_toxic", (F.col("toxicity.p_toxic") >= 0.5).alias("toxic"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place of the corpus already holds."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or paraphrased."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def piece_model(folder: str | None = None) -> pieces.PieceModel:
    """piece_bpe_32k.model of a tokenizer folder, by default the one that TOKENIZER_DIR names in the environment."""
    return pieces.PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in pieces, with its five best segmentations."""
    return pieces.segment_documents(_table(spark, folder, "documents"), piece_model())


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the credentials in it, by pattern and by the character model."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(documents, secret_scan.train(secret_scan.labelled_strings(documents)))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in (*secret_scan.KINDS, "random")]
    return found.select("doc_id", *counts[:3], F.sha2("base", 256).alias("base_sha256"), "spans", counts[3])


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the personal data in it, plain and disguised."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, against all others."""
    vectors = neighbours.usable_vectors(_table(spark, folder, "embeddings"))
    return neighbours.nearest_neighbours(vectors, vectors.where("id % 20 = 0"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once the 50-byte strings of earlier documents are removed."""
    found = repeated_strings.without_repeated_strings(_table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer cover each other in every document."""
    aligned = token_alignment.align(_table(spark, folder, "documents"), *token_alignment.load_tokenizers())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once the runs of 20 words that the corpus holds earlier are removed."""
    found = repeated_words.without_repeated_words(_table(spark, folder, "documents"))
    removed = F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)")
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def periodic_stretches(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the one with the most repetitions, and digests of all and of what is left."""
    longer = "x.length * bigint(y.period) > y.length * bigint(x.period)"
    first = "CASE WHEN x.length * bigint(y.period) != y.length * bigint(x.period) THEN 1 WHEN x.start != y.start THEN x.start - y.start ELSE x.period - y.period END"
    best = F.expr(f"get(array_sort(runs, (x, y) -> IF({longer}, -1, {first})), 0)")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return periodic_runs.find_runs(documents).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{name}").cast("long").alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * bigint(best.length) DIV best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
