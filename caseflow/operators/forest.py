"""Random forests grown over all rows, one level of all trees at a time.

Each slot's values are cut into at most 32 bins of about equally many rows, so a row is a
few bytes. For every level, each task adds up its rows' labels by tree, node and bin;
the sums are merged per tree, and each node takes the cut that lowers the squared error
most. For classes the error is that of their shares, which is the Gini impurity.

Trees are arrays of nodes: the children of node i are 2i + 1 (up to the threshold) and
2i + 2. A node that isn't split passes its rows and its value on to the left.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
BLOCK_ROWS = 65_536

# Ranks at which a slot's values are looked up to place its cuts.
_GRID = f"array({', '.join(f'{i / 1_000}D' for i in range(1_001))})"

# Above every bin, so that all rows go left.
_UNSPLIT = 255

_TREES_SCHEMA = "tree int, slots int, feature array<int>, threshold array<double>, value array<double>"

# How often a bootstrap sample draws a row, by a random 16-bit number: Poisson with mean 1.
_DRAWS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(65_536) + 0.5) / 65_536
).astype(np.uint8)


@dataclass(frozen=True)
class Forest:
    """Fitted trees. ``value`` holds the mean label, or the share of each class, per tree and node."""

    numFeatures: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @property
    def toDebugString(self) -> str:
        """The forest's size, then every split as text."""
        lines = [f"{len(self.feature)} trees over {self.numFeatures} features"]
        for tree, node in np.argwhere(np.isfinite(self.threshold)):
            left, right = self.value[tree, 2 * node + 1].tolist(), self.value[tree, 2 * node + 2].tolist()
            at = f"feature {self.feature[tree, node]} <= {self.threshold[tree, node]}"
            lines.append(f"tree {tree} node {node}: {at}: {left} else {right}")
        return "\n".join(lines)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per tree as Parquet, replacing an earlier forest."""
        rows = [
            (tree, self.numFeatures, f.tolist(), t.tolist(), v.ravel().tolist())
            for tree, (f, t, v) in enumerate(zip(self.feature, self.threshold, self.value))
        ]
        spark.createDataFrame(rows, _TREES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Read what ``save`` wrote."""
        rows = spark.read.schema(_TREES_SCHEMA).parquet(path).orderBy("tree").collect()
        feature, threshold = np.array([r["feature"] for r in rows]), np.array([r["threshold"] for r in rows])
        value = np.array([r["value"] for r in rows]).reshape(*feature.shape, -1)
        return cls(rows[0]["slots"], feature, threshold, value)

    def predicted(self, features: str = "features") -> Column:
        """The trees' mean value for each row: one number, or one per class, as an array."""
        cuts = [np.unique(self.threshold[(self.feature == i) & np.isfinite(self.threshold)]) for i in range(self.numFeatures)]
        cut = np.full(self.feature.shape, _UNSPLIT, dtype=np.uint8)
        for i, edges in enumerate(cuts):
            own = (self.feature == i) & np.isfinite(self.threshold)
            cut[own] = np.searchsorted(edges, self.threshold[own])
        slots, feature, value = self.numFeatures, self.feature.astype(np.intp), self.value
        levels = (feature.shape[1] + 1).bit_length() - 2

        @F.arrow_udf("array<double>")
        def score(column: pa.Array) -> pa.Array:
            binned = _binned(_matrix(column, slots), cuts).ravel()
            start = np.arange(len(column)) * slots
            total = np.zeros((len(column), value.shape[2]))
            for tree in range(len(feature)):
                total += value[tree].take(_descend(binned, start, feature[tree], cut[tree], levels), axis=0)
            return pa.array(list(total / len(feature)), pa.list_(pa.float64()))

        return score(F.col(features))


def _matrix(column: pa.Array, slots: int) -> np.ndarray:
    """Feature arrays as rows of a matrix; a missing value is NaN."""
    if column.null_count or not pc.all(pc.equal(pc.list_value_length(column), slots)).as_py():
        raise ValueError(f"every row needs {slots} features")
    return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(-1, slots)


def _binned(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The number of cuts below each value; NaN lies above all."""
    out = np.empty(features.shape, dtype=np.uint8)
    for i, edges in enumerate(cuts):
        out[:, i] = np.searchsorted(edges, features[:, i])
    return out


def _at(values: np.ndarray, index: np.ndarray) -> np.ndarray:
    """``values[index]`` without numpy's check of each index, which takes as long as the rest."""
    return values.take(index, mode="clip")


def _descend(binned: np.ndarray, start: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches; a row's bins begin at its ``start``."""
    node = np.zeros(len(start), dtype=np.intp)
    for _ in range(levels):
        right = _at(binned, start + _at(feature, node)) > _at(cut, node)
        node *= 2
        node += 1
        node += right
    return node


def even_cuts(grid: list[float]) -> np.ndarray:
    """At most 31 cuts between the values of ``grid``, which lie at even ranks.

    Few values are all told apart. Of many, a frequent one fills a bin and the others
    share the rest evenly.
    """
    values, counts = np.unique(np.array(grid, dtype=float), return_counts=True)
    between = values[:-1] + (values[1:] - values[:-1]) / 2
    if len(values) <= BINS:
        return between
    chosen, held, left = [], 0, counts.sum()
    for i, count in enumerate(counts[:-1]):
        held += count
        if held * (BINS - len(chosen)) >= left:
            chosen.append(i)
            held, left = 0, left - held
    return between[chosen]


def _packed(cuts: list[np.ndarray]):
    """One task's rows as blocks of bins and labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, labels = [], []
        for batch in batches:
            bins.append(_binned(_matrix(batch.column("features"), len(cuts)), cuts))
            labels.append(batch.column("label").to_numpy())
        if not bins:
            return
        bins, labels = np.concatenate(bins), np.concatenate(labels)
        task = TaskContext.get().partitionId()
        for i, at in enumerate(range(0, len(labels), BLOCK_ROWS)):
            block = bins[at : at + BLOCK_ROWS].tobytes(), labels[at : at + BLOCK_ROWS].tobytes()
            columns = [pa.array([task]), pa.array([i]), *[pa.array([b], pa.binary()) for b in block]]
            yield pa.RecordBatch.from_arrays(columns, ["task", "block", "bins", "labels"])

    return run


def _label_sums(feature: np.ndarray, cut: np.ndarray, level: int, places: np.ndarray, tried: list[np.ndarray], classes: int, slots: int, seed: int):
    """One task's number of drawn rows and sums of labels, by tree, tried slot, node and bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in batches:
            for r in batch.to_pylist():
                blocks.append((r["task"], r["block"], np.frombuffer(r["bins"], np.uint8), np.frombuffer(r["labels"])))
        for tree, slots_tried in enumerate(tried):
            nodes, width = slots_tried.shape
            if not nodes or not blocks:
                continue
            sums = np.zeros((1 + max(1, classes), width, nodes * BINS))
            for task, block, binned, labels in blocks:
                random = np.random.default_rng([seed, tree, task, block])
                draws = _at(_DRAWS, random.integers(0, 65_536, len(labels), dtype=np.uint16))
                rows = np.flatnonzero(draws)
                place = _at(places[tree], _descend(binned, rows * slots, feature[tree], cut[tree], level) - (2**level - 1))
                if place.min(initial=0) < 0:
                    rows, place = rows[place >= 0], place[place >= 0]
                weight, label, start = _at(draws, rows).astype(float), _at(labels, rows), rows * slots
                weighted = [weight * (label == c) for c in range(classes)] or [weight * label]
                first_cell = place * BINS
                for i, slot in enumerate(np.ascontiguousarray(slots_tried.T)):
                    cell = first_cell + _at(binned, start + _at(slot, place))
                    for total, of in zip(sums[:, i], [weight, *weighted]):
                        total += np.bincount(cell, of, nodes * BINS)
            columns = [pa.array([tree]), pa.array([blocks[0][0]]), pa.array([sums.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "task", "sums"])

    return run


def best_cuts(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """The best cut of each node from sums by (count and labels, tried slot, node, bin).

    Returns the nodes that gain by a cut, the position of its slot, its bin, and the
    count and labels of the rows on its left and right.
    """
    left = np.cumsum(sums, axis=-1)[..., :-1]
    # Added up from the other end, for a difference of large sums would lose digits.
    right = np.cumsum(sums[..., ::-1], axis=-1)[..., ::-1][..., 1:]
    explained = lambda part: (part[1:] ** 2).sum(axis=0) / np.maximum(part[0], 1)
    whole = explained(sums.sum(axis=-1))[..., None]
    gain = np.where((left[0] > 0) & (right[0] > 0), explained(left) + explained(right) - whole, 0)
    by_node = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)
    best = by_node.argmax(axis=1)
    # Less than this is rounding.
    nodes = np.flatnonzero(by_node.max(axis=1) > 1e-12 * whole[0, :, 0])
    slot, at = np.divmod(best[nodes], BINS - 1)
    return nodes, slot, at, left[:, slot, nodes, at].T, right[:, slot, nodes, at].T


def _merged(widths: list[int], targets: int):
    """The best cuts of one tree's nodes, from the sums of all tasks."""

    def run(parts: pa.Table) -> pa.Table:
        tree, sums = parts["tree"][0].as_py(), 0
        # In a fixed order, so that rounding is the same in every run.
        for part in parts.sort_by("task")["sums"]:
            sums = sums + np.frombuffer(part.as_buffer())
        nodes, slot, at, left, right = best_cuts(sums.reshape(1 + targets, widths[tree], -1, BINS))
        numbers = [pa.array(x.astype(np.int32)) for x in (np.full(len(nodes), tree), nodes, slot, at)]
        sides = [pa.array(list(x), pa.list_(pa.float64())) for x in (left, right)]
        return pa.Table.from_arrays([*numbers, *sides], ["tree", "place", "slot", "cut", "left", "right"])

    return run


def grow_forest(rows: DataFrame, trees: int, depth: int, seed: int, tried_slots: Callable[[int], int], classes: int = 0) -> Forest:
    """Fit ``trees`` trees to the ``label`` of all ``rows`` by their ``features``.

    With ``classes``, labels are class numbers from 0. Each tree sees a bootstrap sample of
    the rows, and each node tries ``tried_slots(n)`` random ones of the n slots. A task holds
    its rows' bins in memory. The same partitions in the same order give the same forest.
    """
    first = rows.first()
    if first is None:
        raise ValueError("no rows to fit a forest to")
    slots, targets = len(first["features"]), max(1, classes)
    values = [F.nanvl(F.get("features", i), F.lit(None).cast("double")) for i in range(slots)]
    means = [F.avg((F.col("label") == c).cast("double")) for c in range(classes)] or [F.avg("label")]
    grid = F.expr(_GRID)
    known = rows.agg(
        F.array(*[F.percentile_approx(v, grid, 10_000) for v in values]), F.array(*means), F.min("label"), F.max("label")
    ).first()
    cuts = [even_cuts(found or []) for found in known[0]]

    size = 2 ** (depth + 1) - 1
    feature, cut = np.zeros((trees, size), dtype=np.intp), np.full((trees, size), _UNSPLIT, dtype=np.uint8)
    threshold, value = np.full((trees, size), np.inf), np.zeros((trees, size, targets))
    value[:, 0] = known[1]
    random = np.random.default_rng(seed)
    open_nodes = [np.zeros(1, dtype=np.intp)] * trees
    blocks = rows.mapInArrow(_packed(cuts), "task long, block long, bins binary, labels binary").persist()
    try:
        for level in range(depth):
            begin = 2**level - 1
            places = np.full((trees, 2**level), -1, dtype=np.intp)
            for tree, nodes in enumerate(open_nodes):
                places[tree, nodes - begin] = np.arange(len(nodes))
            tried = [random.random((len(nodes), slots)).argsort(axis=1)[:, : tried_slots(slots)] for nodes in open_nodes]
            sums = blocks.mapInArrow(
                _label_sums(feature, cut, level, places, tried, classes, slots, seed), "tree long, task long, sums binary"
            )
            best = sums.groupBy("tree").applyInArrow(
                _merged([t.shape[1] for t in tried], targets),
                "tree int, place int, slot int, cut int, left array<double>, right array<double>",
            )
            # At most one row per node of the level.
            found = best.toArrow().combine_chunks()
            tree_of, place, slot, at = (found[c].to_numpy() for c in ("tree", "place", "slot", "cut"))
            sides = [pc.list_flatten(found[c]).to_numpy().reshape(-1, 1 + targets) for c in ("left", "right")]
            value[:, 2 * begin + 1 : 4 * begin + 3 : 2] = value[:, begin : 2 * begin + 1]
            for tree in range(trees):
                own = tree_of == tree
                nodes = open_nodes[tree][place[own]]
                feature[tree, nodes] = tried[tree][place[own], slot[own]]
                cut[tree, nodes] = at[own]
                threshold[tree, nodes] = [cuts[f][b] for f, b in zip(feature[tree, nodes], at[own])]
                reached = []
                for side, stats in enumerate(sides):
                    child, stats = 2 * nodes + 1 + side, stats[own]
                    value[tree, child] = stats[:, 1:] / stats[:, :1]
                    reached.append(child[stats[:, 0] > 1])
                open_nodes[tree] = np.sort(np.concatenate(reached))
            if not any(map(len, open_nodes)):
                # The values of finished nodes go down to the last level.
                for later in range(level + 1, depth):
                    begin = 2**later - 1
                    value[:, 2 * begin + 1 : 4 * begin + 3 : 2] = value[:, begin : 2 * begin + 1]
                break
    finally:
        blocks.unpersist()
    lowest, highest = (0, 1) if classes else known[2:]
    return Forest(slots, feature, threshold, value.clip(lowest, highest))
