"""Quality filter by importance resampling.

Two bags of hashed n-grams, one of texts labelled good and one of all texts,
give each document the weight p(good) / p(any).  Documents are then drawn
without replacement in proportion to that weight, by adding Gumbel noise to its
logarithm and taking the top k.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.cuts import weighted_cuts
from quayside.llm.tables import content_key, keep_by_key, saved

#: Runs of letters and digits, or of other marks.
TOKEN = r"[\p{L}\p{M}\p{N}_]+|[^\s\p{L}\p{M}\p{N}_]+"
#: Steps of the log weight that the top k tells apart.
STEP = 1e-9


def with_grams(texts: DataFrame, buckets: int) -> DataFrame:
    """Adds ``grams``: the buckets of the text's tokens and token pairs.  A token
    that repeats one of the two before it forms the same pair whatever it says."""
    def bucket(*tokens: Column) -> Column:
        return F.pmod(F.xxhash64(*tokens), F.lit(buckets)).cast("int")

    def pair(token: Column, place: Column) -> Column:
        before, earlier = F.get("tokens", place - 1), F.get("tokens", place - 2)
        again = F.coalesce(token == before, F.lit(False)) | F.coalesce(token == earlier, F.lit(False))
        return F.when(again, F.lit(buckets)).otherwise(bucket(before, token))

    tokens = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TOKEN), F.lit(0))
    return texts.withColumn("tokens", tokens).withColumn(
        "grams", F.concat(F.transform("tokens", lambda token: bucket(token)), F.transform("tokens", pair))).drop("tokens", "text")


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The score with the highest mean of the shares of good ones at or above and
    bad ones below it, in the middle of the gap there."""
    scores = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([[scores[0] - 1], (scores[1:] + scores[:-1]) / 2])
    right = (np.searchsorted(np.sort(bad), cuts) / max(len(bad), 1)
             - np.searchsorted(np.sort(good), cuts) / max(len(good), 1))
    return float(cuts[np.argmax(right)])


def log_weights(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, buckets: int,
                most_labels: int) -> tuple[DataFrame, float]:
    """``doc_id, key, log_weight`` for each document, and the weight that parts
    good from bad among labelled documents that the model has not seen."""
    labelled = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
                .agg(F.min("quality").alias("quality"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
                .withColumn("fits", F.xxhash64("doc_id", F.lit("fit")) % 2 == 0))
    labelled = saved(labelled)  # at most `most_labels` rows, so it may be broadcast
    texts = docs.select(F.col(id_column).alias("doc_id"), content_key(id_column, text_column).alias("key"),
                        F.col(text_column).alias("text"))
    target = F.broadcast(labelled.where("fits and quality = 1").select("doc_id", F.lit(1).alias("target")))
    counted = (with_grams(texts.join(target, "doc_id", "left"), buckets)
               .select("target", F.explode_outer("grams").alias("gram"))  # outer: else Spark first tests each array's size
               .where("gram is not null")
               .groupBy("gram").agg(F.count("*").alias("any"), F.count("target").alias("good")))
    anywhere, good = np.ones(buckets + 1), np.ones(buckets + 1)
    for row in counted.collect():  # one row per bucket
        anywhere[row["gram"]] += row["any"]
        good[row["gram"]] += row["good"]
    ratios = np.log(good / good.sum()) - np.log(anywhere / anywhere.sum())
    table = F.split(F.lit(",".join(map(repr, ratios.tolist()))), ",").cast("array<double>")
    scored = saved(with_grams(texts, buckets).select(
        "doc_id", "key", F.lit(0).alias("node"), F.aggregate("grams", F.lit(0.0), lambda total, gram: total + F.get(table, gram)).alias("log_weight")))
    seen = scored.join(F.broadcast(labelled.where("not fits")), "doc_id").select("quality", "log_weight").toPandas()
    good, bad = (seen["log_weight"][seen["quality"] == quality].to_numpy() for quality in (1, 0))
    return scored, best_cut(good, bad) if len(good) and len(bad) else float("-inf")


def resample_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  buckets: int = 10_000, most_labels: int = 20_000, seed: int = 1) -> DataFrame:
    """The documents drawn: ``doc_id, log_weight, key``.

    ``labels(doc_id, quality)`` marks some documents 1 (good) or 0; half of at
    most ``most_labels`` of them shape the model of good text and half set k,
    the number of documents drawn: all that weigh more than the value that best
    parts those.  Contradicting labels count as 0.  Without good and bad labels
    everything is drawn.  Null and empty texts weigh 1, as a text about which
    nothing is known.  Repeated rows share their noise, so all of them are drawn or none.  Equal ``seed``,
    equal draw.
    """
    scored, cut = log_weights(docs, labels, id_column, text_column, buckets, most_labels)
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = scored.withColumn("place", ((F.col("log_weight") - F.log(-F.log(uniform))) / STEP).cast("long"))
    ranked = drawn.select("node", "place", F.lit(1).alias("weight"))
    ranges = saved(drawn.groupBy("node").agg(F.min("place").alias("low"), F.max("place").alias("high"),
                                             F.count_if(F.col("log_weight") < cut).cast("double").alias("goal")))
    cuts = weighted_cuts(ranked, ranges).first()
    return drawn.where(F.col("place") >= (cuts["cut"] if cuts else 0)).select("doc_id", "log_weight", "key")


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents drawn, with all their columns; of repeated rows one."""
    return keep_by_key(docs, resample_good(docs, labels, id_column, text_column, **options), id_column, text_column)
