"""Selects the documents that look most like a target set, by importance resampling.

Two bags of hashed one- and two-word runs are counted: one over the target documents,
one over all documents. A document's weight is the ratio of its probability under
the two. Adding Gumbel noise to the log weights and taking the largest draws
documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.sampling import sample_of_each
from barsmith.llm.storage import staged
from barsmith.llm.wordhash import Runs, Words, text_slices

BUCKETS = 10_000
TARGET_DOCUMENTS = 20_000
KEPT_SHARE = 0.9
SMOOTHING = 1.0


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every one- and two-word run in a slice, and the text it is in."""
    words = Words(data, offsets)
    hashes, text = words.hashes(), words.text_of_word()
    pairs = np.flatnonzero(text[:-1] == text[1:])
    grams = np.concatenate([hashes, Runs(hashes).grams(2)[pairs]])
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[pairs]])


def log_ratios(docs: DataFrame, target_ids: np.ndarray) -> np.ndarray:
    """For every bucket, the log ratio of its probability in the target to that in all documents."""

    def counted(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            ids = pc.fill_null(batch.column(0), -1).to_numpy(zero_copy_only=False)
            for start, end, data, offsets in text_slices(batch):
                buckets, text = gram_buckets(data, offsets)
                chosen = np.isin(ids[start:end], target_ids)[text]
                total[0] += np.bincount(buckets, minlength=BUCKETS)
                total[1] += np.bincount(buckets[chosen], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])], ["bucket", "raw", "target"])

    rows = (
        docs.select("doc_id", "text")
        .mapInArrow(counted, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .collect()
    )
    counts = np.zeros((2, BUCKETS))
    for row in rows:
        counts[:, row.bucket] = row.raw, row.target
    raw, target = (np.log((c + SMOOTHING) / (c + SMOOTHING).sum()) for c in counts)
    return target - raw


def log_weights(docs: DataFrame, target_ids: np.ndarray) -> DataFrame:
    """``doc_id, log_weight``: the log importance weight of every whole text; zero without words."""
    ratios = log_ratios(docs, target_ids)

    def weighed(batches):
        for batch in batches:
            for start, end, data, offsets in text_slices(batch):
                buckets, text = gram_buckets(data, offsets)
                weights = np.bincount(text, ratios[buckets], minlength=end - start).astype(float)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(weights)], ["doc_id", "log_weight"])

    return docs.select("doc_id", "text").mapInArrow(weighed, "doc_id long, log_weight double")


def resample(docs: DataFrame, target_ids: np.ndarray, share: float = KEPT_SHARE) -> DataFrame:
    """``doc_id, log_weight, draw, kept``: exactly the ``share`` of documents with the largest draws is kept.

    The noise is a hash of ``doc_id``, so a repeated task draws the same. Ties go to
    the smaller ``doc_id``. Null and empty texts have log weight zero and take part.
    """
    chance = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = staged(log_weights(docs, target_ids).withColumn("draw", F.col("log_weight") - F.log(-F.log(chance))), "draws")
    last = row_at_rank(drawn.select("draw", "doc_id"), share)
    if last is None:
        return drawn.withColumn("kept", F.lit(False))
    return drawn.withColumn("kept", (F.col("draw") > last.draw) | ((F.col("draw") == last.draw) & (F.col("doc_id") <= last.doc_id)))


def row_at_rank(drawn: DataFrame, share: float):
    """The last row within the top ``share`` by draw; None if there is none.

    The rows are sorted over many tasks. Row numbers hold the task in their upper bits,
    so the rows of each task locate the wanted one, and only it reaches the driver.
    """
    ordered = staged(drawn.orderBy(F.desc("draw"), "doc_id").withColumn("at", F.monotonically_increasing_id()), "ordered-draws")
    tasks = ordered.groupBy(F.shiftright("at", 33).alias("task")).count().orderBy("task").collect()
    left = round(share * sum(r["count"] for r in tasks))
    for task in tasks if left else []:
        if left <= task["count"]:
            return ordered.where(F.col("at") == (task.task << 33) + left - 1).first()
        left -= task["count"]
    return None


def target_sample(labels: DataFrame, size: int = TARGET_DOCUMENTS) -> np.ndarray:
    """The ids of at most ``size`` documents labelled good, spread evenly by hash."""
    good = sample_of_each(labels.where("quality = 1 and doc_id is not null").select("doc_id", "quality"), "quality", size)
    return np.array([r.doc_id for r in good.collect()], np.int64)


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight towards the documents labelled good, and whether it is drawn."""
    target = target_sample(spark.read.parquet(f"{folder}/labels.parquet"))
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), target)
