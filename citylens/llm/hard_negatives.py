"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

A hard negative is a vector of another label that scores close to, but safely below, one of
the anchor's positives.  Candidates are listed once per dimension, sorted by their value
there.  An anchor walks down all lists at once, from the end that its own sign makes the
better one, and scores each new candidate in full.  The values at the current depth bound
the score of all candidates not yet met, so the walk stops once that bound lies strictly
below what every wanted window of scores still needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.vector_search import is_finite
from citylens.workspace import shared_root

#: Rows that meet in one task: this many candidates and anchors at most, on average.
CANDIDATES_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 4096
#: Depth of the first stretch of sorted access; each further one goes twice as deep.
FIRST_DEPTH = 32

FOUND = "anchor_id long, low long, high long, vec_id long, score long"


class SortedLists:
    """Candidates of one block with one sorted list per dimension."""

    def __init__(self, ids, labels, vectors) -> None:
        import numpy as np

        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        columns = np.ascontiguousarray(self.vectors.T)
        self.lists = np.argsort(columns, kind="stable")
        self.values = np.take_along_axis(columns, self.lists, axis=1)

    def best(self, anchor, allowed, windows: list[tuple[float, float]], k: int) -> list[tuple]:
        """Per window of scores, its ``k`` highest (candidate, score); ties go to the smaller id."""
        import numpy as np

        rows, used = len(self.ids), np.flatnonzero(anchor)
        falling = anchor[used] > 0
        met = np.zeros(rows, bool)
        places, scores = np.zeros(0, np.int64), np.zeros(0)
        depth, reached = 0, FIRST_DEPTH
        while depth < rows:
            reached = min(reached, rows)
            seen = met.copy() if len(used) else np.ones(rows, bool)
            seen[self.lists[used[falling], rows - reached : rows - depth]] = True
            seen[self.lists[used[~falling], depth:reached]] = True
            new = np.flatnonzero((seen > met) & allowed)
            met = seen
            places, scores = np.concatenate([places, new]), np.concatenate([scores, self.vectors[new] @ anchor])
            last = np.where(falling, self.values[used, rows - reached], self.values[used, reached - 1])
            bound = last @ anchor[used]
            depth, reached = reached, 2 * reached
            if not len(used) or all(bound < self._needed(scores, low, high, k) for low, high in windows):
                break
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            top = inside[np.lexsort((self.ids[places[inside]], -scores[inside]))[:k]]
            found.append((self.ids[places[top]], scores[top]))
        return found

    @staticmethod
    def _needed(scores, low: float, high: float, k: int) -> float:
        """What a candidate must score to enter a window: its k-th score so far, or its lower end."""
        import numpy as np

        inside = scores[(scores >= low) & (scores <= high)]
        return np.partition(inside, -k)[-k] if len(inside) >= k else low


def _matrix(column, dims: int):
    import numpy as np

    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), dims)


def _best_of_block(anchors, candidates, k: int, same_label: bool):
    """The ``k`` best candidates of one block for each window of each anchor."""
    import numpy as np
    import pyarrow as pa

    found: list[tuple] = []
    if len(anchors) and len(candidates):
        dims = anchors["dims"][0].as_py()
        ids, labels, vectors = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy(), _matrix(candidates["vector"], dims)
        # Where only an anchor's own label counts, each label has lists of its own.
        parts = {label: labels == label for label in np.unique(labels)} if same_label else {None: np.ones(len(ids), bool)}
        blocks = {label: SortedLists(ids[rows], labels[rows], vectors[rows]) for label, rows in parts.items()}
        columns = [anchors[c].to_pylist() for c in ("vec_id", "label", "windows")]
        for anchor_id, label, windows, anchor in zip(*columns, _matrix(anchors["vector"], dims)):
            block = blocks.get(label if same_label else None)
            if block is None:
                continue
            allowed = block.ids != anchor_id if same_label else block.labels != label
            limits = [(-np.inf if w["low"] is None else w["low"], np.inf if w["high"] is None else w["high"]) for w in windows]
            for w, (ids, scores) in zip(windows, block.best(anchor, allowed, limits, k)):
                found += [(anchor_id, w["low"], w["high"], i, s) for i, s in zip(ids.tolist(), scores.tolist())]
    names = ("anchor_id", "low", "high", "vec_id", "score")
    columns = list(zip(*found)) or [()] * 5
    return pa.table({n: pa.array(c, pa.float64()).cast(pa.int64()) if n == "score" else pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def best_in_windows(anchors: DataFrame, candidates: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best candidates within each window of each anchor: ``anchor_id, low, high, vec_id, score, rank``.

    Both have ``vec_id, label, vector, dims``; anchors also ``windows``, a list of distinct
    (low, high) where null is no limit.  Candidates are dealt into blocks of bounded size
    whatever their label, and each block meets each block of anchors in one group.
    """
    many, asking = 1 + candidates.count() // CANDIDATES_PER_BLOCK, 1 + anchors.count() // ANCHORS_PER_BLOCK
    own = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    offered = candidates.select("vec_id", "label", "vector", "dims", own(many, 1).alias("c"), each(asking).alias("a"))
    asked = anchors.select("vec_id", "label", "vector", "dims", "windows", own(asking, 2).alias("a"), each(many).alias("c"))

    def best(some_anchors, some_candidates):
        return _best_of_block(some_anchors, some_candidates, k, same_label)

    found = asked.groupBy("dims", "a", "c").cogroup(offered.groupBy("dims", "a", "c")).applyInArrow(best, FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    from_percent: int = 50,
    to_percent: int = 95,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score within the given share.

    ``vectors`` has ``vec_id`` (long), ``label`` and ``vector`` (array of long); other columns
    are ignored.  Scores are inner products and must stay below 2^53 over 100; ties go to the
    smaller ``vec_id``.  A positive shares the anchor's label, a negative has another one.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Rows with a null label or vector take no part; a repeated ``vec_id`` counts once, with its
    smallest label and vector; vectors of different lengths aren't compared.  A positive with
    a score below 0 has no negatives.
    """
    shared_root(vectors.sparkSession)
    chosen = F.min(F.struct(F.col("label").cast("long").alias("label"), "vector", is_anchor.alias("asks")))
    rows = (
        vectors.where("label IS NOT NULL AND vector IS NOT NULL AND vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(chosen.alias("row"))
        .select("vec_id", "row.*", F.size("row.vector").alias("dims"))
        .checkpoint()
    )
    anchors = rows.where("asks")
    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    open_window = anchors.withColumn("windows", F.array(window(F.lit(None), F.lit(None))))
    liked = best_in_windows(open_window, rows, positives, same_label=True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # Bounds as whole numbers, since a division of doubles could round past an exact multiple.
    liked = (
        liked.where("positive_score >= 0")
        .withColumn("low", F.expr(f"(positive_score * {from_percent} + 99) div 100"))
        .withColumn("high", F.expr(f"(positive_score * {to_percent}) div 100"))
        .checkpoint()
    )
    windows = liked.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(window(F.col("low"), F.col("high"))).alias("windows"))
    unlike = best_in_windows(anchors.join(windows, "vec_id").checkpoint(), rows, negatives, same_label=False)
    return liked.join(unlike, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, with a seventh of all labels moved to the next one.

    Components are scaled by 256 and rounded down, so scores are exact integers.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(is_finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = embeddings.select("vec_id", label.alias("label"), scaled.alias("vector"))
    return mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)
