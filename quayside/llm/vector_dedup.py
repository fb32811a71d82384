"""Near-duplicate embeddings found in sorted projection passes.

Each pass orders the vectors of a label lexicographically by a string of random
sign hashes and compares every vector with a bounded window of neighbours.
Linked pairs of all passes are united into components; the links inside each
component are then counted in full, so a window narrower than a large group
costs no link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.graph import components, smallest_reachable
from quayside.llm.tables import numbered, saved, share_package

#: Vectors of one component that a task compares with as many others at a time.
BLOCK = 1024


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector) -> bool:
    values = np.asarray([np.nan] if vector is None or not len(vector) else vector, np.float64)
    return bool(np.isfinite(values).all() and values.any())


def passes_for(vectors: int, window: int, threshold: float, recall: float) -> int:
    """Passes after which two of ``vectors`` at ``threshold`` have met with the chance ``recall``.

    They meet in a pass when the leading signs that leave about half a ``window`` of vectors
    agree, each with the chance 1 - angle / pi.  There are at least 16 passes, as vectors in
    clusters share more signs than evenly spread ones.
    """
    signs = max(0.0, math.log2(max(1, vectors) / (window / 2)))
    meet = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** signs
    return max(16, math.ceil(math.log(1 - recall) / math.log1p(-meet))) if meet < 1 else 16


def hash_orders(passes: int, bits: int, seed: int):
    """Adds to each usable vector its place in the order of every pass: ``bits`` signs of
    random projections, the first sign weighing most."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 2.0 ** np.arange(bits - 1, -1, -1)
        for frame in frames:
            frame = frame[frame["vector"].map(usable).to_numpy(bool)]
            for length, part in frame.groupby(frame["vector"].map(len)):
                planes = np.random.default_rng([seed, length]).standard_normal((length, passes * bits))
                signs = (unit_rows(part["vector"]) @ planes > 0).reshape(len(part), passes, bits)
                yield part.assign(length=length, places=list((signs @ weights).astype(np.int64)))

    return add


def compare_neighbours(threshold: float, window: int):
    """Links within ``window`` places of sorted vectors, as a spanning set of pairs."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = ["turn", "label", "length"]
        tail = None
        for frame in frames:
            for start in range(0, len(frame), window):
                step = frame.iloc[start:start + window]
                step = step if tail is None else pd.concat([tail, step])
                tail = step.iloc[-window:]
                for _, part in step.groupby(group, sort=False):
                    rows = unit_rows(part["vector"])
                    nodes = part["row"].to_numpy()
                    places = np.arange(len(part))
                    near = np.abs(places[:, None] - places[None, :]) <= window
                    roots = smallest_reachable((rows @ rows.T >= threshold) & near, nodes)
                    moved = roots != nodes
                    yield pd.DataFrame({"a": nodes[moved], "b": roots[moved]})

    return compare


def count_block(threshold: float):
    """Links between the vectors asked for and the others of one block."""

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        asked, others = frame[frame["asked"]], frame[~frame["asked"]]
        if asked.empty or others.empty:
            return pd.DataFrame({"row": [], "links": []})
        linked = unit_rows(asked["vector"]) @ unit_rows(others["vector"]).T >= threshold
        linked &= asked["row"].to_numpy()[:, None] != others["row"].to_numpy()[None, :]
        core = others["core"].to_numpy(bool)
        return pd.concat([
            pd.DataFrame({"row": asked["row"], "links": linked.sum(axis=1)}),
            pd.DataFrame({"row": others["row"][core], "links": linked[:, core].sum(axis=0)})])

    return count


def links_inside(members: DataFrame, threshold: float) -> DataFrame:
    """``row, links`` of ``members(component, row, vector)``: all links in each component.

    Vectors within half the threshold's angle of their component's mean are
    all linked with each other, which needs a count and no comparison.  Only
    the rest is compared with the whole component, block by block.
    """
    as_vector = array_to_vector(F.col("vector").cast("array<double>"))
    means = members.groupBy("component").agg(
        vector_to_array(Summarizer.mean(as_vector)).alias("mean"), F.count("*").alias("size"))
    half = math.cos(math.acos(max(-1.0, min(1.0, threshold))) / 2) + 1e-9

    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)

    closeness = dot("vector", "mean") / F.sqrt(dot("vector", "vector") * dot("mean", "mean"))
    placed = saved(members.join(means, "component")
                   .withColumn("core", F.coalesce(closeness >= half, F.lit(False))).drop("mean"))
    cores = placed.where("core").groupBy("component").agg((F.count("*") - 1).alias("links"))
    sure = placed.where("core").select("component", "row").join(cores, "component").select("row", "links")

    blocks = F.ceil(F.col("size") / BLOCK)
    fringe = placed.where("not core").withColumn("asked", F.lit(True))
    open_components = fringe.select("component").distinct()
    others = (placed.join(open_components, "component").withColumn("asked", F.lit(False))
              .withColumn("block", F.pmod(F.xxhash64("row"), blocks))
              .withColumn("asked_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    fringe = (fringe.withColumn("asked_block", F.pmod(F.xxhash64("row"), blocks))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    compared = (fringe.unionByName(others).groupBy("component", "asked_block", "block")
                .applyInPandas(count_block(threshold), "row long, links long"))
    return sure.unionByName(compared).groupBy("row").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", threshold: float = 0.93, recall: float = 0.9999,
                           window: int = 128, bits: int = 48, seed: int = 1) -> DataFrame:
    """One row per input row: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked when their labels are equal and not null, their
    lengths agree and their cosine, in double precision, is at least
    ``threshold``.  ``n_links`` counts the vectors linked directly;
    ``component_id`` is the smallest id reachable over links, its own included;
    ``kept`` marks the row with that id.  Null, empty, zero and non-finite
    vectors and those with a null label or null components link with nothing.
    Repeated rows are vectors of their own.  Other columns are not read.

    ``recall`` is the chance that a pair right at ``threshold`` meets in some pass;
    the number of passes follows from it and from the largest label (``passes_for``).
    """
    share_package(vectors.sparkSession)
    source = numbered(vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"),
                                     F.col(label_column).alias("label")))
    kinds = dict(source.dtypes)
    labelled = source.where("label is not null").select("row", F.xxhash64("label").alias("label"), "vector")
    largest = labelled.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    passes = passes_for(largest, window, threshold, recall)
    ordered = labelled.mapInPandas(
        hash_orders(passes, bits, seed),
        f"row long, label long, vector {kinds['vector']}, length long, places array<long>")
    turns = ordered.select("row", "label", "vector", "length", F.posexplode("places").alias("turn", "place"))
    order = ["turn", "label", "length", "place", "row"]
    sorted_turns = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    pairs = sorted_turns.drop("place").mapInPandas(compare_neighbours(threshold, window), "a long, b long")
    members = components(pairs).withColumnRenamed("node", "row")
    links = links_inside(members.join(source.select("row", "vector"), "row"), threshold)

    found = (source.select("row", "vec_id").join(members, "row", "left").join(links, "row", "left")
             .withColumn("component", F.coalesce("component", "row")))
    first = found.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return found.join(first, "component").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
