"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Rows lie in blocks, and each block has a multiway hyperplane tree. A node has some split points, and every row
belongs to the nearest one; for each split point the node knows the range of distances to the rows of each
of its siblings. A search wants scores within a window, which is a ring around the anchor; a subtree goes if
its range from any split point does not meet the ring. Leaves are compared exactly.

Anchors are searched in waves of bounded size, each of which every block answers with its best rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import expand, mix
from cohortlens.session import fresh_path, materialize

SCALE = 256
EXACT = float(1 << 53)  # sums of products below it are exact in a double
SPLIT_POINTS = 16
LEAF_ROWS = 256
SEARCHED_TOGETHER = 2048
WAVE_ANCHORS = 20_000

INDEX = "vec_id array<long>, label array<int>, is_anchor array<boolean>, width int, points array<double>"
NEGATIVES = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
             "negative_score long")


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers floor(256 x), filled up with zeros to one width."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(SCALE * pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    row, place = expand(np.zeros(len(sizes), np.int64), sizes)
    out[row, place] = flat
    return out


def widen(points: np.ndarray, width: int) -> np.ndarray:
    return np.pad(points, ((0, 0), (0, width - points.shape[1])))


def build_index(vectors: DataFrame, anchors: str) -> DataFrame:
    """One row per block of vectors, each of which counts once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_numbers(batch["embedding"])
            exact = (points ** 2).sum(axis=1) < EXACT
            points, batch = points[exact], batch.filter(pa.array(exact))
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch[c])
                       for c in ("vec_id", "label", "is_anchor")), pa.array([points.shape[1]], pa.int32()),
                     pa.ListArray.from_arrays(pa.array([0, points.size], pa.int32()), pa.array(points.ravel()))],
                    ["vec_id", "label", "is_anchor", "width", "points"])

    valid = F.expr("vec_id is not null and label is not null and "
                   "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    once = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"),
                           F.col("embedding").cast("array<double>")).where(valid)
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")))
    return once.select("vec_id", "row.*", F.expr(f"coalesce({anchors}, false)").alias("is_anchor")).mapInArrow(run, INDEX)


class Node:
    """Rows of a leaf, or split points with their subtrees and distance ranges."""

    def __init__(self, tree: Tree, rows: np.ndarray):
        self.rows, self.children = rows, []
        if len(rows) <= LEAF_ROWS:
            return
        some = rows[np.linspace(0, len(rows) - 1, 3 * SPLIT_POINTS).astype(int)]
        chosen, far = [some[0]], tree.distances(some, some[:1])[:, 0]
        while len(chosen) < SPLIT_POINTS and far.max() > 0:
            chosen.append(some[far.argmax()])
            far = np.minimum(far, tree.distances(some, np.array(chosen[-1:]))[:, 0])
        distance = tree.distances(rows, np.array(chosen))
        owner = distance.argmin(axis=1)
        groups = [np.flatnonzero(owner == i) for i in range(len(chosen))]
        groups = [g for g in groups if len(g)]
        if len(groups) < 2:
            return
        self.split = np.array(chosen)
        self.nearest = np.stack([distance[g].min(axis=0) for g in groups])
        self.farthest = np.stack([distance[g].max(axis=0) for g in groups])
        self.children = [Node(tree, rows[g]) for g in groups]


class Tree:
    """Search tree over one block.

    A further dimension gives all points one length, so that among them a higher score with an anchor
    always means a smaller distance to it.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.labels, self.points = ids, labels, points
        squares = (points ** 2).sum(axis=1)
        self.square = squares.max()
        self.height = np.sqrt(self.square - squares)
        self.root = Node(self, np.arange(len(ids)))

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        dots = self.points[a] @ self.points[b].T + self.height[a][:, None] * self.height[b]
        return np.sqrt(np.maximum(2 * (self.square - dots), 0))


@dataclass
class Search:
    """Searches for the best `count` rows of a score window, each with the label of its anchor or with others."""

    names: pa.Table  # what identifies each search in the results
    anchors: np.ndarray
    anchor: np.ndarray  # of each search, its row in `anchors`
    anchor_ids: np.ndarray
    labels: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    count: int

    def start(self) -> None:
        self.scores = np.full((len(self.anchor), self.count), -np.inf)
        self.found = np.zeros((len(self.anchor), self.count), np.int64)

    def look(self, tree: Tree) -> None:
        width = max(tree.points.shape[1], self.anchors.shape[1])
        tree.points, self.anchors = widen(tree.points, width), widen(self.anchors, width)
        self.squares = (self.anchors ** 2).sum(axis=1)
        for a in range(0, len(self.anchor), SEARCHED_TOGETHER):
            self.visit(tree, tree.root, np.arange(a, min(a + SEARCHED_TOGETHER, len(self.anchor))))

    def dots(self, some: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Scores of points for some searches, computed once per anchor."""
        anchors, back = np.unique(self.anchor[some], return_inverse=True)
        return (self.anchors[anchors] @ points.T)[back]

    def ring(self, tree: Tree, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest distance of rows that can still be among the best."""
        base = tree.square + self.squares[self.anchor[some]]
        worst = np.maximum(self.least[some], self.scores[some, -1])
        slack = 1e-7 * np.sqrt(base)
        return (np.sqrt(np.maximum(base - 2 * self.most[some], 0)) - slack,
                np.sqrt(np.maximum(base - 2 * worst, 0)) + slack)

    def visit(self, tree: Tree, node: Node, some: np.ndarray) -> None:
        if not node.children:
            self.compare(tree, node.rows, some)
            return
        base = tree.square + self.squares[self.anchor[some]]
        away = np.sqrt(np.maximum(base[:, None] - 2 * self.dots(some, tree.points[node.split]), 0))
        middle = (node.nearest + node.farthest) / 2
        first = np.abs(away[:, None, :] - middle).max(axis=2).argmin(axis=1)
        # Every search goes to its likeliest subtree first, which narrows its ring for the others.
        for likeliest in (True, False):
            for i, child in enumerate(node.children):
                near, far = self.ring(tree, some)
                meets = ((away - far[:, None] <= node.farthest[i]) & (away + far[:, None] >= node.nearest[i])
                         & (near[:, None] - away <= node.farthest[i])).all(axis=1)
                chosen = meets & ((first == i) == likeliest)
                if chosen.any():
                    self.visit(tree, child, some[chosen])

    def compare(self, tree: Tree, rows: np.ndarray, some: np.ndarray) -> None:
        scores = self.dots(some, tree.points[rows])
        worst = np.maximum(self.least[some], self.scores[some, -1])[:, None]
        fits = (scores >= worst) & (scores <= self.most[some][:, None])
        fits &= (tree.labels[rows] == self.labels[some][:, None]) == self.same_label
        fits &= tree.ids[rows] != self.anchor_ids[some][:, None]
        i, j = np.nonzero(fits)
        if not len(i):
            return
        changed = np.unique(i)
        old = np.repeat(changed, self.count)
        owner = np.concatenate([old, i])
        score = np.concatenate([self.scores[some[changed]].ravel(), scores[i, j]])
        found = np.concatenate([self.found[some[changed]].ravel(), tree.ids[rows[j]]])
        order = np.lexsort((found, -score, owner))
        owner, score, found = owner[order], score[order], found[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        best = rank < self.count
        self.scores[some[owner[best]], rank[best]] = score[best]
        self.found[some[owner[best]], rank[best]] = found[best]

    def results(self) -> pa.RecordBatch:
        i, j = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [*(c.combine_chunks().take(pa.array(i)) for c in self.names.columns), pa.array(self.found[i, j]),
             pa.array(self.scores[i, j].astype(np.int64))], [*self.names.column_names, "found", "score"])


def best_rows(index: DataFrame, search: Search) -> DataFrame:
    """The search's names, `found`, `score` and rank of the best rows of the whole index."""
    shared = index.sparkSession.sparkContext.broadcast(search)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        search.start()
        for batch in batches:
            for i in range(batch.num_rows):
                points = batch["points"][i].values.to_numpy().reshape(-1, batch["width"][i].as_py())
                search.look(Tree(batch["vec_id"][i].values.to_numpy(), batch["label"][i].values.to_numpy(), points))
        yield search.results()

    names = search.names.column_names
    found = index.select("vec_id", "label", "width", "points").mapInArrow(
        run, ", ".join(f"{c} long" for c in [*names, "found", "score"]))
    order = Window.partitionBy(*names).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.count)


def anchor_rows(index: DataFrame, wave: int, waves: int) -> pa.Table:
    """vec_id, label and vector of one wave's anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch["vec_id"][i].values.to_numpy()
                chosen = np.flatnonzero(batch["is_anchor"][i].values.to_numpy(zero_copy_only=False)
                                        & (mix(ids.view(np.uint64)) % np.uint64(waves) == wave))
                points = batch["points"][i].values.to_numpy().reshape(len(ids), -1)[chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[chosen]), batch["label"][i].values.take(pa.array(chosen)),
                     pa.array(list(points), pa.list_(pa.float64()))], ["vec_id", "label", "points"])

    return (index.select("vec_id", "label", "is_anchor", "points")
            .mapInArrow(run, "vec_id long, label int, points array<double>").toArrow())


def wave_negatives(index: DataFrame, anchors: pa.Table, positives: int, negatives: int, share: int) -> DataFrame:
    """Hard negatives of some anchors: their best positives first, then the window below each of these."""
    ids, labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
    points = anchors["points"].to_pylist()
    width = max(map(len, points))
    vectors = np.array([p + [0.0] * (width - len(p)) for p in points]).reshape(len(ids), width)
    every = np.arange(len(ids))
    found = best_rows(index, Search(pa.table({"anchor": every}), vectors, every, ids, labels, np.full(len(ids), -np.inf),
                                    np.full(len(ids), np.inf), True, positives)).toArrow()
    anchor, score = found["anchor"].to_numpy(), found["score"].to_numpy()
    names = pa.table({"anchor_id": ids[anchor], "positive_id": found["found"], "positive_score": found["score"]})
    least = -(-share * score // 100)  # the least whole score of at least `share` per cent
    return (best_rows(index, Search(names, vectors, anchor, ids[anchor], labels[anchor], least.astype(float),
                                    score.astype(float), False, negatives))
            .select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5,
                        share: int = 80) -> DataFrame:
    """Hard negatives (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of all anchors.

    `vectors` has vec_id, label and embedding; `anchors` is an SQL condition on vec_id. Scores are inner
    products of vectors rounded down to 1/256, in whole numbers. An anchor's positives are its best
    `positives` other rows with its label. For each, the best `negatives` rows of other labels count that
    score at least `share` per cent of the positive, and no more than it. Equal scores go by vec_id.

    Rows with a null vec_id, label or vector, or with a component that is null or not finite, take no part,
    nor do vectors longer than 370,000, whose products wouldn't be exact. Rows that share a vec_id count
    once, with the smallest label and vector. Shorter vectors are filled up with zeros. Other columns are ignored.
    """
    spark = vectors.sparkSession
    index = materialize(build_index(vectors, anchors), "vector_blocks")
    total = index.agg(F.sum(F.expr("size(filter(is_anchor, a -> a))"))).first()[0] or 0
    path = fresh_path(spark, "hard_negatives")
    spark.createDataFrame([], NEGATIVES).write.parquet(path)
    waves = -(-total // WAVE_ANCHORS)
    for wave in range(waves):
        some = anchor_rows(index, wave, waves)
        if some.num_rows:
            wave_negatives(index, some, positives, negatives, share).write.mode("append").parquet(path)
    return spark.read.schema(NEGATIVES).parquet(path)
