"""Hard negatives for contrastive training: per anchor and positive, the closest rows with another label in a score band.

Anchors are compared with all rows, block by block. Within a block of anchors a spanning tree links each anchor to a near
one. If an anchor's parent scores s against a row, the anchor itself scores within s plus or minus the length of the edge
times the norm of the row. Only rows whose bounds overlap the wanted window of scores are scored again. Bounds that were
not needed are passed on to the children, widened by their edges.

Components are scaled and rounded down to whole numbers, so scores are exact while they stay below 2^53. The first pass
finds each anchor's positives, the second one the negatives in the bands that the positives' scores define.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventfold.llm.texts import staged

ANCHOR_BLOCK = 2048
ROW_BLOCK = 32768
TREE = "vec_id long, label long, vector array<double>, block long, turn int, parent int, edge double"
POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) with whole-number components; rows with a null or non-finite part are left out.

    Of rows that repeat a vec_id, the one with the smallest label and vector counts.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    kept = vectors.where("vec_id is not null and label is not null and embedding is not null").where(~broken)
    row = F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))
    return kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _width(*columns: pd.Series) -> int:
    return max((len(v) for column in columns for v in column), default=0)


def plant_tree(anchors: pd.DataFrame) -> pd.DataFrame:
    """Order a block of anchors so that each follows its parent in a minimum spanning tree, depth first."""
    anchors = anchors.sort_values("vec_id", ignore_index=True)
    points = _matrix(anchors["vector"], _width(anchors["vector"]))
    n = len(points)
    squares = (points**2).sum(axis=1)
    nearest, link = np.full(n, np.inf), np.full(n, -1)
    outside = np.ones(n, dtype=bool)
    children: list[list[int]] = [[] for _ in range(n)]
    here = 0
    for _ in range(n):
        outside[here] = False
        if link[here] >= 0:
            children[link[here]].append(here)
        distance = np.maximum(squares + squares[here] - 2 * (points @ points[here]), 0)
        closer = outside & (distance < nearest)
        nearest[closer], link[closer] = distance[closer], here
        here = int(np.argmin(np.where(outside, nearest, np.inf)))
    order, stack = [], [0]
    while stack:
        here = stack.pop()
        order.append(here)
        stack.extend(children[here])
    turn = np.empty(n, dtype=np.int32)
    turn[order] = np.arange(n)
    parent = np.where(link >= 0, turn[link], -1)
    edge = np.where(link >= 0, np.sqrt(nearest), 0.0)
    return anchors.assign(turn=turn, parent=parent, edge=edge).sort_values("turn")


def _scores(anchors: pd.DataFrame, rows: pd.DataFrame, in_window):
    """Walk the tree; yield (anchor's turn, row numbers, exact scores) of the rows that may lie in its window.

    `in_window(turn, low, high)` picks those rows from the bounds of all scores.
    """
    width = _width(anchors["vector"], rows["vector"])
    points, others = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    norms = np.sqrt((others**2).sum(axis=1))
    parents, edges = anchors["parent"].to_numpy(), anchors["edge"].to_numpy()
    waiting = np.bincount(parents[parents >= 0], minlength=len(anchors))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for turn, point in enumerate(points):
        parent = int(parents[turn])
        if parent < 0:
            low = high = others @ point
        else:
            reach = edges[turn] * norms * (1 + 1e-9) + 1e-3  # rounding must not narrow the bounds
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            waiting[parent] -= 1
            if not waiting[parent]:
                del bounds[parent]
        near = in_window(turn, low, high)
        exact = others[near] @ point
        if waiting[turn]:
            low, high = low.copy(), high.copy()
            low[near] = high[near] = exact
            bounds[turn] = low, high
        yield turn, near, exact


def _first(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Positions of the `most` highest scores, ties by smaller id."""
    if len(scores) > most:
        kept = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))][:most]


def _table(*columns) -> np.ndarray:
    """Whole-number columns side by side; single values are repeated."""
    return np.stack(np.broadcast_arrays(*columns), axis=-1).astype(np.int64)


def _frame(tables: list[np.ndarray], schema: str) -> pd.DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    return pd.DataFrame(np.concatenate([np.empty((0, len(names)), np.int64), *tables]), columns=names)


def find_positives(anchors: pd.DataFrame, rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """The best rows of each anchor's own label within one block of rows."""
    anchors = anchors.sort_values("turn")
    names, labels, ids = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), rows["vec_id"].to_numpy()
    row_labels = rows["label"].to_numpy()

    def may_be_best(turn: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        own = np.flatnonzero((row_labels == labels[turn]) & (ids != names[turn]))
        if len(own) <= most:
            return own
        # That many rows score at least this much, so what stays below cannot be among the best.
        return own[high[own] >= np.partition(low[own], -most)[-most]]

    found = []
    for turn, near, exact in _scores(anchors, rows, may_be_best):
        best = _first(ids[near], exact, most)
        found.append(_table(names[turn], ids[near][best], exact[best]))
    return _frame(found, POSITIVES)


def find_negatives(anchors: pd.DataFrame, rows: pd.DataFrame, most: int, band: tuple[int, int]) -> pd.DataFrame:
    """For each anchor and positive, the best rows of other labels in the positive's band, within one block of rows."""
    anchors = anchors.sort_values("turn")
    names, labels, ids = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), rows["vec_id"].to_numpy()
    row_labels = rows["label"].to_numpy()
    positives = [[(p["positive_id"], p["positive_score"]) for p in ps] for ps in anchors["positives"]]
    least = np.array([min((s * band[0] / 100 for _, s in ps), default=np.inf) for ps in positives])
    highest = np.array([max((s * band[1] / 100 for _, s in ps), default=-np.inf) for ps in positives])

    def may_be_in_band(turn: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.flatnonzero((high >= least[turn] - 1) & (low <= highest[turn] + 1) & (row_labels != labels[turn]))

    found = []
    for turn, near, exact in _scores(anchors, rows, may_be_in_band):
        for positive, score in positives[turn]:
            inside = np.flatnonzero((100 * exact >= band[0] * score) & (100 * exact <= band[1] * score))
            best = inside[_first(ids[near[inside]], exact[inside], most)]
            found.append(_table(names[turn], positive, score, ids[near[best]], exact[best]))
    return _frame(found, NEGATIVES)


def _best(found: DataFrame, keys: list[str], score: str, row_id: str, most: int) -> DataFrame:
    """The first `most` rows per key by score, ties by id, with their rank."""
    order = W.partitionBy(*keys).orderBy(F.col(score).desc(), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
    band: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Each anchor's closest rows of its label, each with the closest rows of other labels in its score band.

    `vectors` has vec_id, label and embedding; other columns are ignored. `band` is the part of the positive's score, in
    percent, that a negative may reach. Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Higher scores come first, ties by smaller vec_id.

    Rows with a null or non-finite part take no part, and rows that repeat a vec_id count once. Shorter vectors are filled
    up with zeros. Anchors without a positive, and positives without a negative in their band, give no row; so does an
    empty table.
    """
    rows = staged(usable_vectors(vectors, scale), "whole-vectors")
    anchors = rows.where(is_anchor)
    row_blocks = max(1, -(-rows.count() // ROW_BLOCK))
    anchor_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))

    def block_of(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")

    trees = staged(anchors.select("*", block_of(anchor_blocks)).groupBy("block").applyInPandas(plant_tree, TREE), "anchor-trees")

    def compare(planted: DataFrame, search, schema: str) -> DataFrame:
        """Every block of anchors meets every block of rows in a task of its own."""
        part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1))).alias("part")
        block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(anchor_blocks - 1))).alias("block")
        left = planted.select("*", part).groupBy("block", "part")
        right = rows.select("*", block_of(row_blocks).alias("part"), block).groupBy("block", "part")
        return left.cogroup(right).applyInPandas(search, schema)

    near = compare(trees, _unless_empty(partial(find_positives, most=positives), POSITIVES), POSITIVES)
    near = _best(near, ["anchor_id"], "positive_score", "positive_id", positives)
    pairs = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    pairs = staged(pairs, "anchor-positives")
    known = trees.join(pairs, trees.vec_id == pairs.anchor_id, "left").drop("anchor_id").withColumn(
        "positives", F.coalesce("positives", F.array().cast(pairs.schema["positives"].dataType))
    )
    far = compare(known, _unless_empty(partial(find_negatives, most=negatives, band=band), NEGATIVES), NEGATIVES)
    return _best(far, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _unless_empty(search, schema: str):
    """Skip blocks that hold anchors or rows only."""
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if anchors.empty or rows.empty:
            return _frame([], schema)
        return search(anchors, rows)

    return run
