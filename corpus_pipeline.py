"""Cleans and mixes a document corpus in stages, each written to storage before the next.

In order: documents without any letter go and missing languages are filled in, one document of each group of
near duplicates stays, documents that contain benchmark items go, personal data is
masked, and the rest is drawn so that the languages reach their target shares.

Every stage takes and returns a documents table (``doc_id, text, lang, source,
n_chars``). The last one adds ``rate`` and ``copy``, and repeats documents whose rate is
above one. Extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.decontamination import drop_contaminated
from barsmith.llm.folds import held_out
from barsmith.llm.language_id import UNKNOWN, identify_languages, train_language_model
from barsmith.llm.mixing import LANGUAGE_WEIGHTS, domain_sample, draw_mixture, mixing_rates
from barsmith.llm.personal_data import mask_personal_data
from barsmith.llm.simhash import keep_one_per_group
from barsmith.llm.storage import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any letter, null and empty ones included, and names the language where ``lang`` is null."""
    found = identify_languages(docs, train_language_model(docs.where(~held_out())))
    named = found.groupBy("doc_id").agg(F.min("lang_pred").alias("lang_pred"))  # rows can share a doc_id
    joined = docs.alias("doc").join(named.alias("named"), F.col("doc.doc_id") == F.col("named.doc_id"), "left")
    known = joined.where(F.coalesce(F.col("named.lang_pred") != UNKNOWN, F.lit(True)))
    filled = F.coalesce("doc.lang", "named.lang_pred").alias("lang")
    return known.select(*[filled if c == "lang" else F.col(f"doc.{c}") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group whose fingerprints link."""
    return keep_one_per_group(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind, and counts the characters anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws each document as often as its fitted rate says."""
    return draw_mixture(docs, mixing_rates(docs, domain_sample(docs.where(~held_out()), F.col("lang")), LANGUAGE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned and mixed corpus of the ``documents`` table in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
