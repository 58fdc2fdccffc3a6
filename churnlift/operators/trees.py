"""Decision trees grown from counts: boosted trees and random forests for 0/1 labels.

Inputs are cut into at most ``max_bins`` intervals and kept as one byte a value, one block a partition.  Every level of a
tree takes one pass: tasks add up members and labels per node, input and interval, and only these sums leave them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from churnlift.config import ForestParams, ModelParams

#: Inputs are counted together as long as they have no more combinations of intervals than this.
JOINT_CELLS = 1024
#: Values by which a partition describes an input that has more.
SUMMARY_VALUES = 512
#: Members and positive members are summed up in one number: members below this factor, the others above.
PACK = float(1 << 26)
#: Rows counted at a time, few enough to stay in a core's own cache.
PIECE = 1 << 16


@dataclass(frozen=True)
class Trees:
    """Binary trees of one depth.  Node i has the children 2i + 1 (value <= cut) and 2i + 2.

    A node that is not split has feature -1; its rows are in the leftmost leaf below it.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray

    def only(self, which: np.ndarray) -> Trees:
        """Some of the trees."""
        return Trees(self.feature[which], self.cut[which], self.gain[which], self.leaf[which])

    def sums(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """The sum of all trees' leaves for every row."""
        # Places among an input's few cuts stand for its values: most take one byte, which is quicker to compare.
        cuts = {i: np.unique(self.cut[self.feature == i]) for i in np.unique(self.feature).tolist() if i >= 0}
        kind = np.min_scalar_type(max(map(len, cuts.values()), default=0))
        places, cut_places = {0: columns[0]}, np.zeros(self.cut.shape, kind)
        for i, known in cuts.items():
            places[i] = np.where(np.isnan(columns[i]), 0, np.searchsorted(known, columns[i])).astype(kind)
            cut_places[self.feature == i] = np.searchsorted(known, self.cut[self.feature == i])
        total = np.zeros(len(columns[0]))
        for feature, cut, leaf in zip(self.feature, cut_places, self.leaf):
            total += leaf.take(positions(places, feature, cut, len(leaf).bit_length() - 1))
        return total


def positions(columns: Sequence[np.ndarray], feature: np.ndarray, cut: np.ndarray, height: int, node: int = 0):
    """Where each row is ``height`` levels below ``node``, counted from the left."""
    if height == 0 or feature[node] < 0:
        return np.zeros(len(columns[0]), np.uint8)
    right = (columns[feature[node]] > cut[node]).view(np.uint8)
    if height == 1:
        return right
    low, high = [positions(columns, feature, cut, height - 1, 2 * node + side) for side in (1, 2)]
    # Takes high + 2 ** (height - 1) where right is 1, else low; bit by bit, which is several times quicker than np.where.
    return low ^ ((low ^ high ^ np.uint8(1 << height - 1)) & -right)


# --------------------------------------------------------------------------
# Intervals
# --------------------------------------------------------------------------

def input_cuts(rows: DataFrame, names: Sequence[str], max_bins: int) -> list[np.ndarray]:
    """Upper ends of each input's intervals: between all values if they are few, else with about equal numbers of rows."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        for i in range(len(names) if batches else 0):
            values, n = np.unique(np.concatenate([numbers(b.column(i)) for b in batches]), return_counts=True)
            if len(values) > SUMMARY_VALUES:
                up_to = n.cumsum()
                kept = np.unique(np.searchsorted(up_to, np.linspace(0, up_to[-1], SUMMARY_VALUES + 1)[1:]))
                values, n = values[kept], np.diff(up_to[kept], prepend=0)
            yield pa.record_batch({"i": np.full(len(n), i, np.int32), "value": values, "n": n})

    found = (rows.select(*names).mapInArrow(summarise, "i int, value double, n long")
             .groupBy("i", "value").agg({"n": "sum"}).toArrow())
    of, values, n = [found.column(k).to_numpy() for k in range(3)]
    cuts = []
    for i in range(len(names)):
        order = np.argsort(values[of == i])
        value, up_to = values[of == i][order], n[of == i][order].cumsum()
        ends = np.arange(len(value) - 1)
        if len(value) > max_bins:
            ends = np.unique(np.searchsorted(up_to, up_to[-1] * np.arange(1, max_bins) / max_bins))
            ends = ends[ends < len(value) - 1]
        cuts.append((value[ends] + value[ends + 1]) / 2)
    return cuts


def numbers(column: pa.Array) -> np.ndarray:
    """The column as doubles; nulls are an error."""
    if column.null_count:
        raise ValueError("model inputs must not be null")
    return column.to_numpy(zero_copy_only=False).astype(np.float64)


def binned(rows: DataFrame, names: Sequence[str], cuts: Sequence[np.ndarray], others: Sequence[str]) -> RDD:
    """One block for each partition: the interval of every input and the small whole numbers ``others``, a byte each."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([np.searchsorted(c, numbers(b.column(i))).astype(np.uint8) for i, c in enumerate(cuts)]
                          + [numbers(b.column(len(cuts) + i)).astype(np.uint8) for i in range(len(others))])
                 for b in batches]
        if parts:
            yield pa.record_batch({"block": pa.array([np.concatenate(parts, axis=1).tobytes()], pa.binary())})

    height = len(names) + len(others)
    return (rows.select(*names, *others).mapInArrow(encode, "block binary").rdd
            .map(lambda r: np.frombuffer(r[0], np.uint8).reshape(height, -1)))


def joint_inputs(sizes: Sequence[int]) -> list[list[int]]:
    """Inputs to count together, few intervals first."""
    groups, cells = [], JOINT_CELLS + 1
    for i in np.argsort(sizes, kind="stable").tolist():
        if cells * sizes[i] > JOINT_CELLS:
            groups.append([])
            cells = 1
        groups[-1].append(i)
        cells *= sizes[i]
    return groups


class Coded:
    """The inputs of some rows as one number for each group of inputs that are counted together."""

    def __init__(self, codes: np.ndarray, groups: Sequence[Sequence[int]], sizes: Sequence[int]):
        self.codes, self.groups, self.sizes = codes, groups, sizes

    def __getitem__(self, i: int) -> np.ndarray:
        """The intervals of an input."""
        at = next(k for k, group in enumerate(self.groups) if i in group)
        shape = [self.sizes[j] for j in self.groups[at]]
        return np.indices(shape, np.uint8)[self.groups[at].index(i)].ravel()[self.codes[at]]


def joined(groups: Sequence[Sequence[int]], sizes: Sequence[int]) -> Callable:
    """Cuts blocks into pieces of (joint codes of the inputs, label)."""
    def run(block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, block.shape[1], PIECE):
            piece = block[:, start:start + PIECE]
            codes = np.zeros((len(groups), piece.shape[1]), np.uint16)
            for code, group in zip(codes, groups):
                for i in group:
                    code *= np.uint16(sizes[i])
                    code += piece[i]
            yield codes, piece[-1].copy()
    return run


def node_sums(pieces: Iterator[tuple], groups: Sequence[Sequence[int]], sizes: Sequence[int], nodes: int) -> np.ndarray:
    """Sums by node, input and interval.

    A piece has the joint codes of its rows, the rows that count, and for each of those its node and its values to add up.
    """
    shapes = [[sizes[i] for i in group] for group in groups]
    joint = None
    for codes, rows, node, values in pieces:
        if joint is None:
            joint = [np.zeros((len(values), nodes * int(np.prod(shape)))) for shape in shapes]
        node = node.astype(np.int64)
        for code, shape, found in zip(codes, shapes, joint):
            key = node * int(np.prod(shape))
            key += code[rows]
            for k, value in enumerate(values):
                found[k] += np.bincount(key, value, found.shape[1])
    out = np.zeros((len(joint[0]), nodes, len(sizes), max(sizes)))
    for group, shape, found in zip(groups, shapes, joint):
        found = found.reshape(-1, nodes, *shape)
        for axis, i in enumerate(group, 2):
            out[:, :, i, :sizes[i]] = found.sum(tuple(a for a in range(2, found.ndim) if a != axis))
    return out


def unpacked(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members and positive members from sums of 1 + PACK * label."""
    positive = np.floor(packed / PACK)
    return packed - positive * PACK, positive


@dataclass(frozen=True)
class Split:
    """The best split of a node; members, weight and sum of labels on its left and right side."""

    feature: int
    interval: int
    gain: float
    sides: np.ndarray


def best_split(sums: np.ndarray, least: int, allowed: np.ndarray | None = None) -> Split | None:
    """The split that lowers the squared error most, from members, weights and weighted labels by input and interval.

    Both sides keep at least ``least`` members.
    """
    below = sums.cumsum(axis=2)
    above = below[..., -1:] - below
    valid = (below[0] >= least) & (above[0] >= least)
    if allowed is not None:
        valid &= allowed[:, None]
    if not valid.any():
        return None
    error = lambda part: part[2] ** 2 / np.where(part[1] > 0, part[1], 1)
    gain = np.where(valid, error(below) + error(above) - error(below[..., -1:]), -np.inf)
    i, k = np.unravel_index(gain.argmax(), gain.shape)
    if gain[i, k] <= 1e-12 * below[1, i, -1]:
        return None
    return Split(int(i), int(k), float(gain[i, k]), np.stack([below[:, i, k], above[:, i, k]]))


class _Tree:
    """A tree while it grows, cut at intervals instead of values."""

    def __init__(self, depth: int):
        self.depth = depth
        self.feature, self.cut = np.full((1 << depth) - 1, -1, np.int16), np.zeros((1 << depth) - 1, np.uint8)
        self.gain, self.leaf = np.zeros((1 << depth) - 1), np.zeros(1 << depth)

    def split(self, level: int, place: int, split: Split) -> None:
        node = (1 << level) - 1 + place
        self.feature[node], self.cut[node], self.gain[node] = split.feature, split.interval, split.gain
        for side in (0, 1):
            self.leaf[2 * place + side << self.depth - level - 1] = split.sides[side, 2] / split.sides[side, 1]


def _finished(trees: Sequence[_Tree], cuts: Sequence[np.ndarray]) -> Trees:
    """The trees with values in place of intervals."""
    feature, gain, leaf = [np.stack([getattr(t, a) for t in trees]) for a in ("feature", "gain", "leaf")]
    cut = np.array([[cuts[i][k] if i >= 0 else 0.0 for i, k in zip(t.feature, t.cut)] for t in trees])
    return Trees(feature, cut, gain, leaf)


# --------------------------------------------------------------------------
# Boosted trees
# --------------------------------------------------------------------------

def boosted_trees(rows: DataFrame, names: Sequence[str], label: str, pos_weight: float, params: ModelParams) -> Trees:
    """Trees whose sum F gives the chance of label 1 as 1 / (1 + exp(-2F)); rows of label 1 weigh ``pos_weight``.

    Each tree fits the slope of the logistic loss on a random part of the rows, drawn by partition and round.
    """
    rows = rows.select(*names, label).persist()
    cuts = input_cuts(rows, names, params.max_bins)
    sizes = [len(c) + 1 for c in cuts]
    groups = joint_inputs(sizes)
    blocks = binned(rows, names, cuts, [label]).flatMap(joined(groups, sizes)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    # Without the checkpoint, every job of every round would carry the plan that made the rows.
    blocks.checkpoint()
    blocks.count()
    rows.unpersist()
    pick = np.random.default_rng(params.seed)
    tried = int(np.ceil(float(params.feature_subset) * len(names)))
    trees: list[_Tree] = []
    state = None
    for number in range(params.max_iter):
        # The sums so far follow from the last ones; now and then from all trees, which keeps a lost block cheap to restore.
        previous = state
        if number % params.checkpoint_interval == 0:
            state = blocks.map(_with_sums(list(trees), groups, sizes))
        else:
            state = previous.map(_with_tree(trees[-1], groups, sizes))
        state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        tree, sums = _Tree(params.max_depth), {}
        wanted = [0]
        for level in range(params.max_depth):
            counted = sum(state.mapPartitionsWithIndex(
                _residual_sums(tree, level, wanted, number, groups, sizes, pos_weight, params)).collect())
            if level == 0:
                if previous is not None:
                    previous.unpersist()
                if not np.ndim(counted):
                    raise ValueError("a model needs rows to learn from")
                total = counted[:, 0, 0].sum(axis=1)
                if total[0]:
                    tree.leaf[0] = total[2] / total[1]
            # Only the smaller side of a split was counted; the other one is the rest.
            found = {place: counted[:, k] for k, place in enumerate(wanted)}
            if level:
                found |= {place ^ 1: sums[place >> 1] - part for place, part in found.items()}
            sums, wanted = {}, []
            for place in sorted(found):
                allowed = np.zeros(len(names), bool)
                allowed[pick.permutation(len(names))[:tried]] = True
                split = best_split(found[place], params.min_instances_per_node, allowed)
                if split:
                    tree.split(level, place, split)
                    sums[place] = found[place]
                    wanted.append(2 * place + int(split.sides[1, 0] < split.sides[0, 0]))
            if not wanted:
                break
        if number:
            tree.leaf *= params.step_size
        trees.append(tree)
    for kept in (state, blocks):
        kept.unpersist()
    return _finished(trees, cuts)


def _with_sums(trees: list[_Tree], groups: list[list[int]], sizes: list[int]) -> Callable:
    def run(item: tuple[np.ndarray, np.ndarray]):
        total = np.zeros(len(item[1]))
        for tree in trees:
            total += _leaves(tree, Coded(item[0], groups, sizes))
        return *item, total
    return run


def _with_tree(tree: _Tree, groups: list[list[int]], sizes: list[int]) -> Callable:
    def run(item: tuple[np.ndarray, np.ndarray, np.ndarray]):
        return *item[:2], item[2] + _leaves(tree, Coded(item[0], groups, sizes))
    return run


def _leaves(tree: _Tree, inputs: Coded) -> np.ndarray:
    return tree.leaf.take(positions(inputs, tree.feature, tree.cut, tree.depth))


def _residual_sums(tree: _Tree, level: int, wanted: list[int], number: int, groups: list[list[int]], sizes: list[int],
                   pos_weight: float, params: ModelParams) -> Callable:
    """Members, weights and weighted slopes of the nodes ``wanted`` of a level, summed up over a partition."""
    slots = np.full(1 << level, 255, np.uint8)
    slots[wanted] = range(len(wanted))

    def pieces(items: Iterator[tuple], draw: np.random.Generator) -> Iterator[tuple]:
        for codes, labels, sums in items:
            slot = slots[positions(Coded(codes, groups, sizes), tree.feature, tree.cut, level)]
            rows = np.flatnonzero((draw.random(len(sums), np.float32) < params.subsampling_rate) & (slot != 255))
            label = labels[rows].astype(np.float64)
            slope = 2 * label - 1
            if number:
                slope *= 4 / (1 + np.exp(2 * slope * sums[rows]))
            slope *= 1 + (pos_weight - 1) * label
            yield codes, rows, slot[rows], [1 + PACK * label, slope]

    def run(index: int, items: Iterator[tuple]) -> Iterator[np.ndarray]:
        first = next(items, None)
        if first is not None:
            draw = np.random.default_rng([params.seed, number, index])
            packed, slopes = node_sums(pieces(chain([first], items), draw), groups, sizes, len(wanted))
            members, positive = unpacked(packed)
            yield np.stack([members, members + (pos_weight - 1) * positive, slopes])
    return run


# --------------------------------------------------------------------------
# Random forests
# --------------------------------------------------------------------------

#: What a forest predicts: a 0/1 column, and if only some rows count another such column with the value they have.
Target = tuple[str, tuple[str, int] | None]
#: How often a row is drawn, with replacement, for each of 65,536 equally likely numbers.
TIMES_DRAWN = np.searchsorted(np.cumsum([np.exp(-1) / factorial(k) for k in range(9)]),
                              (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def random_forests(rows: DataFrame, names: Sequence[str], targets: Sequence[Target], params: ForestParams) -> list[Trees]:
    """A forest for each target: the mean of its trees' leaves is the chance of label 1.

    Every tree draws its own rows, by partition.  All trees of all forests grow by a level in one pass over the rows; their
    sums are added up and searched for splits one tree at a time on the executors.
    """
    others = sorted({column for label, only in targets for column in [label, *(only or ())[:1]]})
    cuts = input_cuts(rows, names, params.max_bins)
    sizes = [len(c) + 1 for c in cuts]
    blocks = binned(rows, names, cuts, others).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    places = {column: len(names) + i for i, column in enumerate(others)}
    chosen = [(places[label], only and (places[only[0]], only[1])) for label, only in targets]
    forests = [[_Tree(params.max_depth) for _ in range(params.trees)] for _ in targets]
    wanted = {(k, i): [0] for k in range(len(targets)) for i in range(params.trees)}
    for level in range(params.max_depth):
        found = (blocks.mapPartitionsWithIndex(_forest_sums(forests, level, wanted, chosen, sizes, params.seed))
                 .reduceByKey(np.add).mapValues(_forest_splits(sizes, params.min_instances_per_node)).collectAsMap())
        if level == 0:
            for k, (label, _) in enumerate(targets):
                rates = [found[k, i][0] if (k, i) in found else 0.0 for i in range(params.trees)]
                if not 0 < sum(rates) < params.trees:
                    raise ValueError(f"a forest needs members with both values of {label}")
                for tree, rate in zip(forests[k], rates):
                    tree.leaf[0] = rate
        following = {}
        for (k, i), (_, splits) in found.items():
            for place, split in zip(wanted[k, i], splits):
                if split:
                    forests[k][i].split(level, place, split)
                    following.setdefault((k, i), []).extend(
                        2 * place + side for side in (0, 1) if split.sides[side, 0] >= 2 * params.min_instances_per_node)
        wanted = {tree: nodes for tree, nodes in following.items() if nodes}
        if not wanted:
            break
    blocks.unpersist()
    return [_finished(trees, cuts) for trees in forests]


def _forest_sums(forests: list[list[_Tree]], level: int, wanted: dict[tuple[int, int], list[int]], chosen: list[tuple],
                 sizes: list[int], seed: int) -> Callable:
    """Members and members of label 1 by node, input and interval for each tree that still grows, summed up over a partition."""
    groups, used = joint_inputs(sizes), _used(sizes)

    def run(index: int, blocks: Iterator[np.ndarray]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for block in blocks:
            for k, (label, only) in enumerate(chosen):
                part = block[[*range(len(sizes)), label]]
                if only:
                    part = part[:, block[only[0]] == only[1]]
                pieces = [(part[:, n * PIECE:(n + 1) * PIECE], codes, 1 + PACK * labels)
                          for n, (codes, labels) in enumerate(joined(groups, sizes)(part))]
                for i, tree in enumerate(forests[k] if pieces else ()):
                    if (k, i) in wanted:
                        nodes = wanted[k, i]
                        drawn = _drawn(pieces, tree, level, nodes, np.random.default_rng([seed, k, i, index]))
                        packed = node_sums(drawn, groups, sizes, len(nodes))[0]
                        yield (k, i), np.stack(unpacked(packed[:, used])).astype(np.int32)
    return run


def _drawn(pieces: list[tuple], tree: _Tree, level: int, nodes: list[int], draw: np.random.Generator) -> Iterator[tuple]:
    slots = np.full(1 << level, 255, np.uint8)
    slots[nodes] = range(len(nodes))
    for inputs, codes, values in pieces:
        times = TIMES_DRAWN[draw.integers(0, 1 << 16, len(values), np.uint16)]
        slot = slots[positions(inputs, tree.feature, tree.cut, level)]
        rows = np.flatnonzero((times > 0) & (slot != 255))
        yield codes, rows, slot[rows], [times[rows] * values[rows]]


def _used(sizes: Sequence[int]) -> np.ndarray:
    """Which intervals each input has."""
    return np.arange(max(sizes)) < np.array(sizes)[:, None]


def _forest_splits(sizes: list[int], least: int) -> Callable:
    """The share of label 1 in the first node, and the best split of every node."""
    def run(counts: np.ndarray) -> tuple[float, list[Split | None]]:
        sums = np.zeros((*counts.shape[:2], len(sizes), max(sizes)))
        sums[:, :, _used(sizes)] = counts
        members, positive = sums[:, 0, 0].sum(axis=1)
        return positive / max(members, 1), [best_split(sums[[0, 0, 1], node], least) for node in range(sums.shape[1])]
    return run
