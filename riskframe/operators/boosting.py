"""Gradient-boosted trees from histograms of gradients, level by level or best leaf first.

Every feature is cut into at most 64 bins at its quantiles, and missing values have a bin of their own. For each level of a
tree, gradients, second derivatives and rows are summed per node, feature and bin, and each node takes the split with the
largest gain, which includes the side that missing values go to. Of two sister nodes only the smaller one is summed; the
other has what is left of their parent's sums. As a node's best split depends on its own rows only, growing best leaf first
comes down to choosing among the splits of a fully grown tree.

The sums are of whole numbers (gradients in fixed point), so a model depends neither on the order of the rows nor on how they
are partitioned. Rows travel as blocks of binned columns, about 80 bytes a row, and only once per fit. Up to ``TASK_ROWS``
rows, a task holds all blocks and boosts a whole trial, so a search runs its trials side by side. The rows of a larger table
are shared out among the tasks of a barrier stage: each sums its own rows, the tasks exchange these sums, and so all grow the
same tree. Spark takes a second for an exchange, of which each level needs one, so this pays for large tables only. It needs a
fixed number of executors.
"""

from __future__ import annotations

import base64
import json
import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, TaskContext, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.operators.ranks import exact_quantiles
from riskframe.operators.trees import Ensemble, Tree

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 64
MISSING = BINS
TASK_ROWS = 2_000_000  # blocks of this many rows take some 160 MB
JOINT_CELLS = (BINS + 1) ** 2
SPAN = 1 << 16  # rows counted at a time; what is worked out for them fits a core's cache
G, H, N = range(3)  # gradients, second derivatives, rows


@dataclass(frozen=True)
class Settings:
    rounds: int = 100
    depth: int = 6
    leaves: int | None = None  # grow best leaf first up to so many
    rate: float = 0.1
    row_share: float = 1.0  # of each round
    column_share: float = 1.0  # of each tree
    min_gain: float = 0.0
    min_weight: float = 1.0  # sum of second derivatives in a leaf
    min_rows: int = 1
    l1: float = 0.0
    l2: float = 1.0
    weights: tuple[float, float] = (1.0, 1.0)  # of rows labelled 0 and 1
    columns: tuple[int, ...] | None = None  # places of the features that trees may split by; None: all
    seed: int = 42


@dataclass
class Fit:
    """One trial: its trees, the score they start from, and the validation ROC area after every round."""

    start: float
    trees: list[dict] = field(default_factory=list)
    aucs: list[float | None] = field(default_factory=list)

    def best(self) -> int:
        """The round with the largest area, the earliest of equal ones; without areas the last."""
        known = [-math.inf if a is None else a for a in self.aucs]
        return known.index(max(known)) + 1 if known else len(self.trees)


# -- blocks of binned rows ------------------------------------------------------------------


def bin_edges(train: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Per feature, the values at which its bins end: a value belongs to the first edge that is not below it."""
    found = exact_quantiles(train, features, [k / BINS for k in range(1, BINS)])
    return [np.unique(np.array(found[f] or [0.0])) for f in features]


@dataclass
class Block:
    key: np.ndarray
    label: np.ndarray
    valid: np.ndarray  # whether a row only validates
    bins: np.ndarray  # features x rows
    score: np.ndarray  # log-odds so far


BLOCKS = "key binary, label binary, valid binary, bins binary"


def _blocks(table: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    for row in table.select(["key", "label", "valid", "bins"]).to_pylist():
        label = np.frombuffer(row["label"], np.int8)
        yield Block(np.frombuffer(row["key"], np.int64), label, np.frombuffer(row["valid"], bool),
                    np.frombuffer(row["bins"], np.uint8).reshape(-1, len(label)), np.zeros(len(label)))


def _batch(block: Block) -> pa.RecordBatch:
    parts = [block.key, block.label, block.valid, np.ascontiguousarray(block.bins)]
    return pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], names=["key", "label", "valid", "bins"])


def binned(rows: DataFrame, features: list[str], edges: list[np.ndarray], key: str, label: str) -> DataFrame:
    """Blocks of ``rows``, which carry a boolean column ``valid``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = np.empty((len(edges), len(batch)), np.uint8)
            for k, ends in enumerate(edges):
                values = batch.column(k + 3).to_numpy(zero_copy_only=False).astype(np.float64)
                bins[k] = np.where(np.isnan(values), MISSING, np.searchsorted(ends, values))
            ids, labels, valid = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            yield _batch(Block(ids.astype(np.int64), labels.astype(np.int8), valid.astype(bool), bins, np.zeros(len(batch))))

    values = [F.col(f).cast("double").alias(f"f{k}") for k, f in enumerate(features)]
    return rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label"), "valid", *values).mapInArrow(cut, BLOCKS)


# -- trees ------------------------------------------------------------------------------------


def _sides(tree: dict, node: int, bins: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of a node's rows that go left, and those that go right."""
    value = bins[tree["feature"][node]].take(rows)
    left = value <= tree["edge"][node]
    if tree["missing_left"][node]:
        left |= value == MISSING
    return rows.compress(left), rows.compress(~left)


def leaf_of(tree: dict, bins: np.ndarray) -> np.ndarray:
    """The node without a split that each row arrives at."""
    found, waiting = np.zeros(bins.shape[1], np.int64), [(0, np.arange(bins.shape[1]))]
    while waiting:
        node, rows = waiting.pop()
        if tree["feature"][node] >= 0:
            waiting += zip((tree["left"][node], tree["right"][node]), _sides(tree, node, bins, rows))
        else:
            found[rows] = node
    return found


def _uniform(key: np.ndarray, seed: int) -> np.ndarray:
    """A number in [0, 1) for each key that depends on nothing but key and seed."""
    x = key.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def _margins(joint: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """Sums over all dimensions of ``joint`` (nodes x cells) but one, for each of the dimensions that make up its cells."""
    if len(sizes) == 1:
        return [joint]
    half = len(sizes) // 2
    table = joint.reshape(len(joint), math.prod(sizes[:half]), -1)
    return _margins(table.sum(axis=2), sizes[:half]) + _margins(table.sum(axis=1), sizes[half:])


class Rows:
    """A task's share of the rows. ``exchange`` gives an array of every task; without it the task has all rows."""

    def __init__(self, blocks: list[Block], widths: list[int], exchange: Callable[[np.ndarray], list[np.ndarray]] | None = None) -> None:
        none = Block(np.empty(0, np.int64), np.empty(0, np.int8), np.empty(0, bool), np.empty((len(widths), 0), np.uint8), np.empty(0))
        self.block = Block(*(np.concatenate([getattr(b, name) for b in [none, *blocks]], axis=-1) for name in ("key", "label", "valid", "bins", "score")))
        self.widths, self.exchange = widths, exchange
        self.training = np.flatnonzero(~self.block.valid)
        self.joined = self._join_columns()

    def _join_columns(self) -> list[tuple[list[int], list[int], np.ndarray]]:
        """Columns whose bins are counted together: the columns, how many bins each has, and every row's joint bin.

        Counting a row once for several columns saves time if there are more rows than joint bins.
        """
        most = min(JOINT_CELLS, 16 + len(self.training) // 16)
        gaps = (self.block.bins == MISSING).any(axis=1)
        sizes = [width + int(gap) for width, gap in zip(self.widths, gaps)]
        groups: list[list[int]] = []
        for column in sorted(range(len(sizes)), key=lambda c: sizes[c]):
            if groups and math.prod(sizes[c] for c in groups[-1]) * sizes[column] <= most:
                groups[-1].append(column)
            else:
                groups.append([column])
        out = []
        for group in groups:
            joint = np.zeros(len(self.block.key), np.uint16)
            for column in group:
                joint *= np.uint16(sizes[column])
                joint += np.minimum(self.block.bins[column], self.widths[column])  # missing values come last
            out.append((group, [sizes[c] for c in group], joint))
        return out

    def draw(self, s: Settings, step: int, scale: float) -> np.ndarray:
        """The rows that a tree is grown on; sets their gradients and second derivatives."""
        p = 1 / (1 + np.exp(-self.block.score))
        weight = np.where(self.block.label == 1, s.weights[1], s.weights[0])
        self.slopes = np.rint((p - self.block.label) * weight * scale), np.rint(p * (1 - p) * weight * scale)
        if s.row_share < 1:
            return self.training[_uniform(self.block.key[self.training], s.seed * 100_003 + step) < s.row_share]
        return self.training

    def histograms(self, nodes: list[np.ndarray], shelves: list[tuple[list[int], int]]) -> list[np.ndarray]:
        """Sums (G, H, N) per column, node and bin, as whole numbers, over all tasks: an array for each of ``shelves``.

        A shelf is a list of columns and the number of bins that its widest one has; missing values have one more.
        """
        rows = np.concatenate(nodes)
        node = np.repeat(np.arange(len(nodes)), [len(n) for n in nodes])
        slopes = [slope.take(rows) for slope in self.slopes]
        spans = []  # rows of one node follow each other, so a span has few nodes
        for start in range(0, len(rows), SPAN):
            part = slice(start, start + SPAN)
            first, last = int(node[part][0]), int(node[part][-1]) + 1
            node[part] -= first
            spans.append((rows[part], [slope[part] for slope in slopes] + [None], part, first, last))
        out = [np.zeros((3, len(columns), len(nodes), width + 1)) for columns, width in shelves]
        bases: dict[int, np.ndarray] = {}  # the first cell of each row's node; groups of equal size follow each other
        place = {column: (sums, k) for (columns, _), sums in zip(shelves, out) for k, column in enumerate(columns)}
        for group, sizes, joint in self.joined:
            if not any(column in place for column in group):
                continue
            cells = math.prod(sizes)
            if cells not in bases:
                bases = {cells: node * cells}
            counted = np.zeros((3, len(nodes), cells))
            for chosen, values, part, first, last in spans:
                at = bases[cells][part] + joint.take(chosen)
                for kind, weights in enumerate(values):
                    counted[kind, first:last] += np.bincount(at, weights, (last - first) * cells).reshape(-1, cells)
            for column, found in zip(group, _margins(counted.reshape(-1, cells), sizes)):
                if column in place:
                    sums, k = place[column]
                    width, found = self.widths[column], found.reshape(3, len(nodes), -1)
                    sums[:, k, :, :width] = found[..., :width]
                    if found.shape[2] > width:
                        sums[:, k, :, -1] = found[..., -1]
        if self.exchange:
            total = np.sum(self.exchange(np.concatenate([sums.ravel() for sums in out])), axis=0)
            ends = np.cumsum([sums.size for sums in out])
            out = [part.reshape(sums.shape) for part, sums in zip(np.split(total, ends[:-1]), out)]
        return out

    def add(self, tree: dict) -> None:
        self.block.score = self.block.score + np.array(tree["value"])[leaf_of(tree, self.block.bins)]

    def area(self) -> float | None:
        """ROC area of the validation rows of all tasks."""
        return ranking_area(self.block.label[self.block.valid], self.block.score[self.block.valid], self.exchange)


def _worth(g: np.ndarray, h: np.ndarray, s: Settings) -> np.ndarray:
    return np.maximum(np.abs(g) - s.l1, 0) ** 2 / np.maximum(h + s.l2, 1e-12)


def leaf_value(g: float, h: float, s: Settings) -> float:
    """The second-order optimum with both penalties, times the learning rate."""
    return -s.rate * math.copysign(max(abs(g) - s.l1, 0.0), g) / max(h + s.l2, 1e-12)


def best_splits(sums: np.ndarray, s: Settings, scale: float) -> np.ndarray:
    """For every column and node: gain (0: none), edge, whether missing goes left, (G, H, N) on the left, and in all."""
    edges = sums.shape[-1] - 1
    sums = sums / np.array([scale, scale, 1.0]).reshape(3, 1, 1, 1)
    total = sums.sum(axis=3)
    known = np.cumsum(sums[..., :-1], axis=3)
    gaps = sums[N, :, :, -1] > 0
    # Missing values right, then left.
    left = np.stack([known, known + sums[..., -1:]] if gaps.any() else [known], axis=3)
    right = total[..., None, None] - left
    gain = _worth(left[G], left[H], s) + _worth(right[G], right[H], s) - _worth(total[G], total[H], s)[..., None, None]
    rows, weight = np.minimum(left[N], right[N]), np.minimum(left[H], right[H])
    gain = np.where((rows >= max(s.min_rows, 1)) & (weight >= s.min_weight) & (gain > max(s.min_gain, 1e-6)), gain, 0.0)
    flat = gain.reshape(*gain.shape[:2], -1)
    at = flat.argmax(axis=2)
    take = lambda x: np.take_along_axis(x.reshape(*gain.shape[:2], -1), at[..., None], 2)[..., 0]
    side, edge = np.divmod(at, edges)
    # Where a node has no missing values, later ones follow the larger side.
    side = np.where(gaps, side, take(left[N]) >= take(right[N]))
    return np.stack([take(gain), edge, side, *(take(left[k]) for k in range(3)), *total], axis=2)


def grow_tree(rows: Rows, columns: list[int], s: Settings, step: int, scale: float) -> dict:
    """A tree that splits by ``columns``."""
    tree = {"feature": [-1], "edge": [0], "missing_left": [False], "left": [-1], "right": [-1], "gain": [0.0], "sums": [None]}
    few = [c for c in columns if rows.widths[c] <= 4]
    shelves = [(part, max(rows.widths[c] for c in part)) for part in (few, [c for c in columns if rows.widths[c] > 4]) if part]
    order = [c for part, _ in shelves for c in part]
    by_column = np.argsort(order)
    rows_of, level, sums = {0: rows.draw(s, step, scale)}, [0], []
    parents: list[tuple[int, int]] = []  # nodes that the level above has split, after their places in its sums
    for depth in range(s.depth):
        able = [n for n in level if tree["sums"][n] is None or (tree["sums"][n][N] >= 2 * max(s.min_rows, 1) and tree["sums"][n][H] >= 2 * s.min_weight)]
        if not able:
            break
        if depth == 0:
            sums = rows.histograms([rows_of[0]], shelves)
        else:
            wanted, pairs = set(able), []
            for place, node in parents:
                left, right = tree["left"][node], tree["right"][node]
                if left in wanted or right in wanted:
                    rows_of[left], rows_of[right] = _sides(tree, node, rows.block.bins, rows_of.pop(node))
                    pairs.append((place, *((left, right) if tree["sums"][left][N] <= tree["sums"][right][N] else (right, left))))
            counted = rows.histograms([rows_of[small] for _, small, _ in pairs], shelves)
            above = [place for place, _, _ in pairs]
            position = {node: k for k, node in enumerate([small for _, small, _ in pairs] + [large for _, _, large in pairs])}
            use = [position[n] for n in able]
            sums = [np.concatenate([part, whole[:, :, above] - part], axis=2)[:, :, use] for whole, part in zip(sums, counted)]
        found = np.concatenate([best_splits(part, s, scale) for part in sums])[by_column]
        choice, parents, following = found[:, :, 0].argmax(axis=0), [], []
        for k, node in enumerate(able):
            gain, edge, side, *totals = found[choice[k], k].tolist()
            inside, total = totals[:3], totals[3:]
            tree["sums"][node] = total
            if gain <= 0:
                continue
            children = [len(tree["feature"]), len(tree["feature"]) + 1]
            for name, value in zip(("feature", "edge", "missing_left", "left", "right", "gain"), (columns[choice[k]], int(edge), bool(side), *children, gain)):
                tree[name][node] = value
            for part in (inside, [a - b for a, b in zip(total, inside)]):
                for name, value in zip(tree, (-1, 0, False, -1, -1, 0.0, part)):
                    tree[name].append(value)
            parents.append((k, node))
            following += children
        level = following
    return _kept(tree, s)


def _kept(tree: dict, s: Settings) -> dict:
    """The tree cut to its leaf limit, best splits first, with the value of every node."""
    chosen, reachable, limit = set(), [0], s.leaves or len(tree["feature"])
    while len(chosen) + 1 < limit:
        reachable = [n for n in reachable if tree["feature"][n] >= 0]
        if not reachable:
            break
        node = max(reachable, key=lambda n: (tree["gain"][n], -n))
        reachable.remove(node)
        chosen.add(node)
        reachable += [tree["left"][node], tree["right"][node]]
    order = [0]
    for node in order:
        if node in chosen:
            order += [tree["left"][node], tree["right"][node]]
    number = {node: k for k, node in enumerate(order)}
    out = {name: [tree[name][n] if n in chosen else empty for n in order] for name, empty in (("feature", -1), ("edge", 0), ("missing_left", False), ("gain", 0.0))}
    out |= {name: [number[tree[name][n]] if n in chosen else -1 for n in order] for name in ("left", "right")}
    sums = [tree["sums"][n] or [0.0, 0.0, 0.0] for n in order]
    return out | {"value": [leaf_value(t[G], t[H], s) for t in sums], "cover": [t[N] for t in sums]}


# -- boosting -------------------------------------------------------------------------------------


def ranking_area(label: np.ndarray, score: np.ndarray, exchange: Callable[[np.ndarray], list[np.ndarray]] | None = None) -> float | None:
    """ROC area of default probabilities, tied ones counting half; None with a single class.

    With ``exchange`` over the rows of all tasks: each holds its repaid loans against the defaults of all.
    """
    p = 1 / (1 + np.exp(-score))
    bad, good = p[label == 1], np.sort(p[label == 0])
    if exchange:
        bad = np.concatenate(exchange(bad))
    below = np.searchsorted(good, bad, "left").sum() + np.searchsorted(good, bad, "right").sum()
    counts = np.array([below, len(good)], np.int64)
    if exchange:
        counts = np.sum(exchange(counts), axis=0)
    pairs = len(bad) * int(counts[1])
    return int(counts[0]) / 2 / pairs if pairs else None


def boost(rows: Rows, s: Settings, start: float, scale: float, patience: int | None) -> Fit:
    """Adds trees until the budget is used or ``patience`` rounds pass without a better validation area."""
    fit, usable = Fit(start), list(range(len(rows.widths)) if s.columns is None else s.columns)
    rows.block.score = np.full(len(rows.block.key), start)
    for step in range(s.rounds):
        columns = usable
        if s.column_share < 1:
            drawn = np.random.default_rng([s.seed, step]).permutation(len(usable))[: max(1, round(s.column_share * len(usable)))]
            columns = [usable[k] for k in sorted(drawn.tolist())]
        tree = grow_tree(rows, columns, s, step, scale)
        rows.add(tree)
        fit.trees.append(tree)
        if patience is not None:
            fit.aucs.append(rows.area())
            if step + 1 - fit.best() >= patience:
                break
    return fit


def fit_trials(train: DataFrame, valid: DataFrame | None, features: list[str], trials: list[Settings], patience: int | None = None,
               keep_trees: bool = True, key: str = "sk_id_curr", label: str = "target", task_rows: int = TASK_ROWS,
               edges: list[np.ndarray] | None = None) -> tuple[list[Fit], list[np.ndarray]]:
    """Boosts every trial on ``train``; returns the fits in order and the bin edges that their trees refer to.

    With ``patience`` each round is judged on ``valid``. A search needs no trees and leaves them out of the result. ``edges``
    are those of an earlier fit on the same rows and features, if there was one.
    """
    edges = edges or bin_edges(train, features)
    counts = dict(train.groupBy(F.col(label).cast("int")).count().collect())
    n_train = sum(counts.values())
    rows, n_valid = train.withColumn("valid", F.lit(False)), 0
    if patience is not None:
        rows, n_valid = rows.unionByName(valid.withColumn("valid", F.lit(True))), valid.count()
    blocks = binned(rows, features, edges, key, label)

    def fit(blocks: list[Block], trial: int, exchange: Callable[[np.ndarray], list[np.ndarray]] | None = None) -> pa.RecordBatch:
        weight = trials[trial].weights
        start = math.log(max(counts.get(1, 0) * weight[1], 1e-6) / max(counts.get(0, 0) * weight[0], 1e-6))
        scale = 2.0 ** min(30, 52 - math.ceil(math.log2(max(n_train, 1) * max(*weight, 1.0) + 1)))  # sums stay whole numbers
        found = boost(Rows(blocks, [len(e) + 1 for e in edges], exchange), trials[trial], start, scale, patience)
        if not keep_trees:
            found.trees = []
        return pa.RecordBatch.from_arrays([pa.array([trial], pa.int32()), pa.array([json.dumps(asdict(found))])], names=["trial", "fit"])

    if max(n_train, n_valid) <= task_rows:
        found = _side_by_side(blocks, trials, fit)
    else:
        found = _shared_out(blocks, len(trials), fit, n_train + n_valid)
    return [Fit(**json.loads(r.fit)) for r in sorted(found, key=lambda r: r.trial)], edges


def _side_by_side(blocks: DataFrame, trials: list[Settings], fit: Callable[..., pa.RecordBatch]) -> list[Row]:
    """One task per trial; the blocks, of a size that was checked, go to each. Slow learners, which take longest, start first."""
    slowest = sorted(range(len(trials)), key=lambda k: trials[k].rate)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[Block]] = {}
        for batch in batches:
            for trial, block in zip(batch.column("trial").to_pylist(), _blocks(batch)):
                held.setdefault(trial, []).append(block)
        while held:
            trial, parts = held.popitem()
            yield fit(parts, trial)

    place = F.posexplode(F.array(*map(F.lit, slowest))).alias("place", "trial")
    return blocks.select("*", place).repartitionById(len(trials), "place").mapInArrow(run, "trial int, fit string").collect()


def _all_tasks(part: np.ndarray) -> list[np.ndarray]:
    """``part`` of every task of a barrier stage."""
    found = BarrierTaskContext.get().allGather(base64.b64encode(part.tobytes()).decode())
    return [np.frombuffer(base64.b64decode(text), part.dtype) for text in found]


def _shared_out(blocks: DataFrame, n_trials: int, fit: Callable[..., pa.RecordBatch], n_rows: int) -> list[Row]:
    """One trial after the other, each by several tasks at once, which all end up with the same fit.

    Spark starts the tasks of a barrier stage together, so there are no more of them than cores.
    """
    tasks = min(n_rows, blocks.sparkSession.sparkContext.defaultParallelism)

    def run_trial(trial: int) -> list[Row]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = fit([block for batch in batches for block in _blocks(batch)], trial, _all_tasks)
            if TaskContext.get().partitionId() == 0:
                yield found

        return blocks.repartition(tasks).mapInArrow(run, "trial int, fit string", barrier=True).collect()

    return [row for trial in range(n_trials) for row in run_trial(trial)]


def ensemble(fit: Fit, edges: list[np.ndarray], rounds: int | None = None, columns: tuple[int, ...] | None = None) -> Ensemble:
    """The first ``rounds`` trees with the features' own values in place of bins; with ``columns`` it knows these features only."""
    trees, known = [], range(len(edges)) if columns is None else columns
    place = {-1: -1} | {column: k for k, column in enumerate(known)}
    for t in fit.trees[:rounds]:
        # An edge past the last one has every known value on its left.
        ends = [0.0 if f < 0 else float(edges[f][e]) if e < len(edges[f]) else math.inf for f, e in zip(t["feature"], t["edge"])]
        parts = {k: np.array(t[k]) for k in ("left", "right", "missing_left", "value", "cover", "gain")}
        trees.append(Tree(feature=np.array([place[f] for f in t["feature"]]), **parts, threshold=np.array(ends)))
    return Ensemble(trees, len(known), fit.start)
