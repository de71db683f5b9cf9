"""Long boosted ensembles at one Spark job per round, where MLlib starts one for every level of every tree.

Successive trees grow one level apart. Each job adds up the residuals of all rows by node and split for all of them,
which completes the oldest tree and gives each other one more level. So a tree's upper splits are chosen a few rounds
early, while its last splits and its leaves see the residuals of all trees before it. Losses, weights and the fitted
model are MLlib's.
"""

from __future__ import annotations

import itertools
import json
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import pickle_module_by_value
from tallyloom.sources.local import create_local_dataframe
from tallyloom.sources.workspace import (
    enable_checkpoints,
    new_scratch_path,
    scratch_scope,
)

pickle_module_by_value(__name__)

MAX_BINS = 255
_BIN_EDGE_SAMPLE_SIZE = 10_000
_ROWS_PER_BLOCK = 32_768
_MAX_JOINT_CELLS = 16_384
_ROUNDS_PER_UPDATE = 8
_ROUNDS_PER_CHECKPOINT = 12 * _ROUNDS_PER_UPDATE
_SUMS_AT_ONCE = 32
_BITMASK_LEVELS = 5
_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: long, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

# Some rows: ``bins`` by feature, ``codes`` by bundle, ``label``, ``margin`` so far and the ``seed`` of their draws.
Block = dict[str, np.ndarray]
# Its ``number``, the ``depth`` reached, and per node in heap order a ``feature`` and the ``last_bin`` that goes left.
# A complete tree also has the weighted value of its ``leaves``.
Tree = dict


class _Plan(NamedTuple):
    """What all steps of one fit agree on. Features of few bins share a bundle, which is added up in one go."""

    classifies: bool
    trees: int
    depth: int
    step: float
    min_leaf: int
    subsample: float
    widths: list[int]
    bundles: list[list[int]]
    joint_cells: int


def fit_staggered(
    estimator: GBTRegressor | GBTClassifier, rows: DataFrame, size: int, most_tasks: int
) -> GBTRegressionModel | GBTClassificationModel:
    """Fit the estimator's settings to ``size`` stored rows of a label and then finite features, all doubles.

    A round has a task for each partition of the rows, or ``most_tasks`` if those are fewer.
    """
    seed = estimator.getSeed()
    # As in MLlib, a sample places the edges of the bins. Splits and leaves are learned from every row.
    drawn = rows.sample(
        min(1.0, max(_BIN_EDGE_SAMPLE_SIZE, estimator.getMaxBins() ** 2) / size), seed
    ).toArrow()
    edges = [
        _edges(column.to_numpy(), estimator.getMaxBins())
        for column in drawn.columns[1:]
    ]
    widths = [len(cuts) + 1 for cuts in edges]
    names = (
        "maxIter",
        "maxDepth",
        "stepSize",
        "minInstancesPerNode",
        "subsamplingRate",
    )
    # Trees can share a pass only if they learn from the same rows, and gain from it only if rows outnumber its cells.
    joint_cells = (
        _MAX_JOINT_CELLS
        if estimator.getSubsamplingRate() == 1 and size > _MAX_JOINT_CELLS
        else 0
    )
    settings = map(estimator.getOrDefault, names)
    plan = _Plan(
        isinstance(estimator, GBTClassifier),
        *settings,
        widths,
        _bundle_features(widths),
        joint_cells,
    )
    packed = rows.mapInArrow(
        partial(_pack, edges=edges, plan=plan, seed=seed), "block binary"
    )
    blocks = packed.rdd.map(lambda row: pickle.loads(row.block))
    if blocks.getNumPartitions() > most_tasks:
        by_origin = blocks.keyBy(lambda block: block["seed"][1:])
        blocks = by_origin.repartitionAndSortWithinPartitions(most_tasks, sum).values()
    if blocks.getNumPartitions() == 1:
        trees = blocks.mapPartitions(partial(_boost_alone, plan=plan)).collect()
    else:
        enable_checkpoints(rows.sparkSession)
        trees = _boost_together(blocks, plan)
    return _to_mllib_model(rows.sparkSession, estimator, trees, edges)


def _edges(drawn: np.ndarray, bins: int) -> np.ndarray:
    """Points midway between values that part them into at most so many bins of about equal count."""
    values, counts = np.unique(drawn, return_counts=True)
    middles = values[:-1] / 2 + values[1:] / 2
    if len(values) <= bins:
        return middles
    wanted = np.arange(1, bins) * len(drawn) / bins
    return np.unique(
        middles[np.abs(counts.cumsum()[:-1, None] - wanted).argmin(axis=0)]
    )


def _bundle_features(widths: Sequence[int]) -> list[list[int]]:
    bundles = [[]]
    for feature, width in enumerate(widths):
        if width * math.prod(widths[other] for other in bundles[-1]) > max(widths):
            bundles.append([])
        bundles[-1].append(feature)
    return bundles


def _pack(
    batches: Iterator[pa.RecordBatch], edges: list, plan: _Plan, seed: int
) -> Iterator[pa.RecordBatch]:
    labels, binned = [], []
    for batch in batches:
        label, *columns = (column.to_numpy() for column in batch.columns)
        labels.append(2 * label - 1 if plan.classifies else label.copy())
        binned.append(np.array(list(map(np.searchsorted, edges, columns)), np.uint8))
    if count := math.ceil(sum(map(len, labels)) / _ROWS_PER_BLOCK):
        parts = zip(
            np.array_split(np.hstack(labels), count),
            np.array_split(np.hstack(binned), count, 1),
            strict=True,
        )
        for number, (label, bins) in enumerate(parts):
            codes = [
                np.ravel_multi_index(bins[bundle], np.take(plan.widths, bundle))
                for bundle in plan.bundles
            ]
            block = {
                "bins": bins.copy(),
                "codes": np.array(codes, np.uint8),
                "label": label,
            }
            block |= {
                "margin": np.zeros(len(label)),
                "seed": [seed % 2**64, TaskContext.get().partitionId(), number],
            }
            yield pa.record_batch({"block": [pickle.dumps(block)]})


def _boost(
    plan: _Plan, add_up: Callable[[list[Tree], list[Tree]], np.ndarray]
) -> list[Tree]:
    """All trees. ``add_up`` gives the :func:`_sums` of all rows for the complete and the growing trees."""
    feature = np.repeat(np.arange(len(plan.widths)), plan.widths)
    ends = np.cumsum(plan.widths)
    last_bin = np.arange(len(feature)) - (ends - plan.widths)[feature]
    complete, growing = [], []
    while len(complete) < plan.trees:
        started = len(complete) + len(growing)
        # The first tree has full weight, so the residuals before it say nothing about those after it.
        if started < plan.trees and (complete or not growing):
            growing.append(
                {"number": started, "depth": 0}
                | dict.fromkeys(["feature", "last_bin", "rows", "gain"], ())
            )
        left = add_up(complete, growing)
        total = left[:, :, ends[feature] - 1]
        counts, sums = np.stack([left, total - left], axis=1)
        means = sums / np.maximum(counts, 1)
        rows = total[0, :, 0]
        gains = np.where(
            counts.min(axis=0) >= plan.min_leaf,
            counts[0] * counts[1] * (means[0] - means[1]) ** 2,
            0,
        )
        best = gains.argmax(axis=1)
        gain = gains.max(axis=1) / np.maximum(rows, 1) ** 2
        # A node without a useful split sends all its rows to the left.
        found = {
            "feature": feature[best],
            "last_bin": np.where(gain > 0, last_bin[best], MAX_BINS).astype(np.uint8),
        }
        found |= {"rows": rows, "gain": gain}
        leaves = np.where(
            gain > 0,
            means[:, np.arange(len(best)), best],
            total[1, :, 0] / np.maximum(rows, 1),
        ).T
        first = 0
        for tree in growing:
            nodes = slice(first, first := first + 2 ** tree["depth"])
            tree |= {
                name: np.append(tree[name], new[nodes]).astype(new.dtype)
                for name, new in found.items()
            }
            tree["depth"] += 1
        if growing[0]["depth"] == plan.depth:
            weight = plan.step if complete else 1.0
            complete.append(
                growing.pop(0) | {"leaves": weight * leaves.ravel()[: 2**plan.depth]}
            )
    return complete


def _boost_alone(blocks: Iterable[Block], plan: _Plan) -> list[Tree]:
    """Rows too few for a second task need no exchange of sums, so their task goes through all rounds."""
    held, applied = list(blocks), 0

    def add_up(complete: list[Tree], growing: list[Tree]) -> np.ndarray:
        nonlocal held, applied
        held, applied = [_advanced(block, complete[applied:]) for block in held], len(
            complete
        )
        return _compute_histograms(held, growing, plan)

    return _boost(plan, add_up)


def _boost_together(blocks: RDD, plan: _Plan) -> list[Tree]:
    """One job per round. The cached margins are renewed every few rounds, and tasks add the trees since then."""
    cached, applied = [blocks.persist(StorageLevel.MEMORY_AND_DISK)], 0

    def add_up(complete: list[Tree], growing: list[Tree]) -> np.ndarray:
        nonlocal applied
        recent = complete[applied:]
        if len(recent) == _ROUNDS_PER_UPDATE:
            cached.append(
                cached[-1]
                .map(partial(_advanced, trees=recent))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            recent, applied = [], len(complete)
            if applied % _ROUNDS_PER_CHECKPOINT == 0:
                cached[-1].checkpoint()

        def of_task(task: int, held: Iterable[Block]) -> list[tuple[int, np.ndarray]]:
            return [
                (
                    task,
                    _compute_histograms(
                        (_advanced(block, recent) for block in held), growing, plan
                    ),
                )
            ]

        sums = cached[-1].mapPartitionsWithIndex(of_task)
        while (tasks := sums.getNumPartitions()) > _SUMS_AT_ONCE:
            groups = sums.groupBy(
                lambda part: part[0] // _SUMS_AT_ONCE,
                math.ceil(tasks / _SUMS_AT_ONCE),
                int,
            )
            sums = groups.mapValues(_in_order)
        total = _in_order(sums.collect())
        if len(cached) > 1:
            cached.pop(0).unpersist()
        return total

    try:
        return _boost(plan, add_up)
    finally:
        for stale in cached:
            stale.unpersist()


def _in_order(parts: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    """Added by task number, so that rounding does not depend on which task came first."""
    return sum(sums for _, sums in sorted(parts, key=lambda part: part[0]))


def _assign_nodes(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Each row's place among the nodes at the tree's depth.

    The upper levels have so few splits that it is cheaper to try each on all rows, and to keep a node's rows as bits,
    than to look up each row's own split. Below them nothing needs clipping; that mode is just faster.
    """
    size = bins.shape[1]
    upper = min(tree["depth"], _BITMASK_LEVELS)
    node, members = np.zeros(size, np.uint8), np.full(
        (1, math.ceil(size / 8)), 255, np.uint8
    )
    splits = zip(tree["feature"], tree["last_bin"], strict=True)
    for level in range(upper):
        right = members & [
            np.packbits(bins[feature] > last)
            for feature, last in itertools.islice(splits, 2**level)
        ]
        members = np.hstack([members ^ right, right]).reshape(2 * len(right), -1)
        node += node
        node += np.unpackbits(np.bitwise_or.reduce(right), count=size)
    if upper == tree["depth"]:
        return node
    node, row, starts = (
        node.astype(np.intp),
        np.arange(size),
        np.asarray(tree["feature"]) * size,
    )
    for level in range(upper, tree["depth"]):
        start, last_bin = (
            values[2**level - 1 :].take(node, mode="clip")
            for values in (starts, tree["last_bin"])
        )
        node += node
        node += bins.take(start + row, mode="clip") > last_bin
    return node


def _advanced(block: Block, trees: Sequence[Tree]) -> Block:
    steps = (
        tree["leaves"].take(_assign_nodes(tree, block["bins"]), mode="clip")
        for tree in trees
    )
    return block | {"margin": sum(steps, block["margin"])}


def _group_trees_by_pass(growing: Sequence[Tree], plan: _Plan) -> list[list[Tree]]:
    """The trees in groups that each take one pass over the rows, adding them up by their nodes in all its trees."""
    passes = []
    for tree in growing:
        fitting = (
            trees
            for trees in passes
            if max(plan.widths) << sum(other["depth"] for other in [*trees, tree])
            <= plan.joint_cells
        )
        if trees := next(fitting, None):
            trees.append(tree)
        else:
            passes.append([tree])
    return passes


def _compute_histograms(
    blocks: Iterable[Block], growing: Sequence[Tree], plan: _Plan
) -> np.ndarray:
    """The count and the residual sum of rows, by open node of the growing trees and up to each bin of each feature."""
    width = max(plan.widths)
    passes = _group_trees_by_pass(growing, plan)
    # Count and residual go as the two parts of a complex number, so that one pass adds both.
    shapes = [[2 ** tree["depth"] for tree in trees] for trees in passes]
    tables = [np.zeros((len(plan.bundles), *shape, width), complex) for shape in shapes]
    for block in blocks:
        label, margin = block["label"], block["margin"]
        slope = (
            2 * label * (1 - np.tanh(label * margin))
            if plan.classifies
            else 2 * (label - margin)
        )
        values = drawn = 1 + 1j * (slope if growing[0]["number"] else label)
        for trees, table in zip(passes, tables, strict=True):
            if plan.subsample < 1:
                draws = np.random.default_rng(
                    [*block["seed"], trees[0]["number"]]
                ).random(len(label))
                drawn = values * (draws < plan.subsample)
            offsets = np.zeros(len(label), np.min_scalar_type(table[0].size))
            for tree in trees:
                offsets = (offsets << tree["depth"]) + _assign_nodes(
                    tree, block["bins"]
                ).astype(offsets.dtype)
            offsets *= width
            for totals, codes in zip(
                table.reshape(len(table), -1), block["codes"], strict=True
            ):
                np.add.at(totals, (offsets + codes).astype(np.intp), drawn)
    by_tree = {}
    for trees, table in zip(passes, tables, strict=True):
        for tree in trees[:-1]:
            by_tree[tree["number"]], table = table.sum(
                axis=tuple(range(2, table.ndim - 1))
            ), table.sum(axis=1)
        by_tree[trees[-1]["number"]] = table
    running = []
    for totals, bundle in zip(
        np.hstack([by_tree[tree["number"]] for tree in growing]),
        plan.bundles,
        strict=True,
    ):
        shape = [plan.widths[feature] for feature in bundle]
        for place, bins in enumerate(shape):
            grid = totals[:, : math.prod(shape)].reshape(
                len(totals), math.prod(shape[:place]), bins, -1
            )
            running.append(grid.sum(axis=(1, 3)).cumsum(axis=1))
    joined = np.hstack(running)
    return np.stack([joined.real, joined.imag])


def _serialize_subtree(
    tree: Tree, edges: Sequence[np.ndarray], at: int = 0, number: int = 0
) -> list[tuple]:
    """The subtree at a place of the heap as MLlib stores it, in pre-order from ``number`` on."""
    if at >= len(tree["gain"]):
        value = float(tree["leaves"][at - len(tree["gain"])])
        return [(number, value, 0.0, [0.0, 0.0, 0.0], 0, -1.0, -1, -1, (-1, [], -1))]
    if tree["last_bin"][at] == MAX_BINS:
        return _serialize_subtree(tree, edges, 2 * at + 1, number)
    left = _serialize_subtree(tree, edges, 2 * at + 1, number + 1)
    right = _serialize_subtree(tree, edges, 2 * at + 2, number + 1 + len(left))
    feature, last_bin, rows, gain = (
        tree[name][at].item() for name in ("feature", "last_bin", "rows", "gain")
    )
    split = (feature, [float(edges[feature][last_bin])], -1)
    return [
        (
            number,
            0.0,
            0.0,
            [rows, 0.0, 0.0],
            int(rows),
            gain,
            left[0][0],
            right[0][0],
            split,
        ),
        *left,
        *right,
    ]


def _to_mllib_model(
    spark: SparkSession,
    estimator: GBTRegressor | GBTClassifier,
    trees: Sequence[Tree],
    edges: Sequence[np.ndarray],
) -> GBTRegressionModel | GBTClassificationModel:
    """Hand the trees to MLlib as a saved model, so that scoring and storing stay in the JVM."""
    kind = (
        GBTClassificationModel
        if isinstance(estimator, GBTClassifier)
        else GBTRegressionModel
    )
    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def metadata(name: str, params: dict, **more: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | {"uid": estimator.uid, "paramMap": params, "defaultParamMap": {}}
            | more
        )

    name = f"{kind.__module__.removeprefix('pyspark.ml.')}.{kind.__name__}"
    whole = metadata(name, settings, numFeatures=len(edges), numTrees=len(trees))
    each = metadata("regression.DecisionTreeRegressionModel", {})
    members = [(tree["number"], each, 1.0) for tree in trees]
    nodes = [
        (tree["number"], node)
        for tree in trees
        for node in _serialize_subtree(tree, edges)
    ]
    with scratch_scope(spark):
        path = new_scratch_path(spark, "trees")
        create_local_dataframe(spark, [(whole,)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        create_local_dataframe(spark, members, _TREE_METADATA_SCHEMA).write.parquet(
            f"{path}/treesMetadata"
        )
        create_local_dataframe(spark, nodes, _NODE_DATA_SCHEMA).write.parquet(
            f"{path}/data"
        )
        return kind.read().session(spark).load(path)
