"""Saved decision trees compiled into column expressions.

A saved tree is a handful of rows in a node table (``artifact_id, node_id,
prediction, impurity, class_counts, gain, left_child, right_child, split``).
It is model-sized, so it is read to the driver once and turned into one nested ``CASE WHEN`` expression that yields the leaf's struct.
Scoring is then a projection: no join, no shuffle, no Python worker, and it
stays inside whole-stage code generation next to the scan.

A row goes to the left child when its feature value is ``<= threshold``
(numeric split) or is one of ``left_categories`` (categorical split).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trees compiled into one projection hold about this many nodes together.
GROUP_NODES = 20_000

LEAF_FIELDS = ["leaf", "count_0", "count_1", "probability", "prediction"]
SCORES_TYPE = ("ARRAY<STRUCT<artifact_id: BIGINT, s: STRUCT<leaf: INT, count_0: DOUBLE, count_1: DOUBLE, "
               "probability: DOUBLE, prediction: DOUBLE>>>")


@dataclass(frozen=True)
class Node:
    node_id: int
    prediction: float
    impurity: float
    counts: tuple[float, ...]
    gain: float
    left: int
    right: int
    feature: str | None
    threshold: float | None
    categories: tuple[str, ...] | None

    @property
    def is_leaf(self) -> bool:
        return self.left < 0

    @property
    def probability(self) -> float | None:
        total = sum(self.counts)
        return self.counts[1] / total if total > 0 and len(self.counts) > 1 else None


Tree = dict[int, Node]


def load_trees(nodes: DataFrame, artifact_ids: Iterable[int] | None = None) -> dict[int, Tree]:
    """Read saved trees to the driver, keyed by artifact id.

    Name the artifacts to read only those.  Exact repeated rows count once.
    """
    sel = nodes
    if artifact_ids is not None:
        ids = [int(a) for a in artifact_ids]
        sel = sel.where(F.col("artifact_id").isin(ids))
    sel = sel.select("artifact_id", "node_id", "prediction", "impurity", "class_counts", "gain",
                     "left_child", "right_child", "split").dropDuplicates(["artifact_id", "node_id"])
    trees: dict[int, Tree] = {}
    for r in sel.toLocalIterator():
        split = r["split"]
        node = Node(
            node_id=int(r["node_id"]), prediction=float(r["prediction"]),
            impurity=float(r["impurity"]), counts=tuple(float(c) for c in r["class_counts"]),
            gain=float(r["gain"]), left=int(r["left_child"]), right=int(r["right_child"]),
            feature=split["feature"] if split else None,
            threshold=split["threshold"] if split else None,
            categories=tuple(split["left_categories"]) if split and split["left_categories"] is not None else None,
        )
        trees.setdefault(int(r["artifact_id"]), {})[node.node_id] = node
    return trees


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _double(value: float | None) -> str:
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if value != value or value in (float("inf"), float("-inf")):
        return f"CAST('{value}' AS DOUBLE)"
    return f"{float(value)!r}D"


def condition_sql(node: Node, feature_map: Mapping[str, str]) -> str:
    """SQL text of the test sending a row to the left child.

    An internal node without a split sends every row right.
    """
    if node.feature is None or (node.threshold is None and node.categories is None):
        return "FALSE"
    if node.feature not in feature_map:
        raise KeyError(f"tree splits on unknown feature {node.feature!r}")
    col = _ident(feature_map[node.feature])
    if node.threshold is not None:
        return f"CAST({col} AS DOUBLE) <= {_double(node.threshold)}"
    cats = ", ".join(_string(c) for c in (node.categories or ()))
    return f"CAST({col} AS STRING) IN ({cats})" if cats else "FALSE"


def leaf_sql(node: Node) -> str:
    c0 = node.counts[0] if len(node.counts) > 0 else 0.0
    c1 = node.counts[1] if len(node.counts) > 1 else 0.0
    return (f"named_struct('leaf', {node.node_id}, 'count_0', {_double(c0)}, 'count_1', {_double(c1)}, "
            f"'probability', {_double(node.probability)}, 'prediction', {_double(node.prediction)})")


def compile_tree_sql(tree: Tree, feature_map: Mapping[str, str]) -> str:
    """One nested CASE expression (SQL text) giving the leaf struct a row reaches."""

    def walk(node_id: int, depth: int) -> str:
        if node_id not in tree:
            raise ValueError(f"tree refers to missing node {node_id}")
        if depth > len(tree):
            raise ValueError("tree has a cycle")
        node = tree[node_id]
        if node.is_leaf:
            return leaf_sql(node)
        return (f"CASE WHEN {condition_sql(node, feature_map)} THEN {walk(node.left, depth + 1)} "
                f"ELSE {walk(node.right, depth + 1)} END")

    return walk(0, 0)


def compile_tree(tree: Tree, feature_map: Mapping[str, str]) -> Column:
    """The compiled tree as a column (parsed once by Spark's SQL parser)."""
    return F.expr(compile_tree_sql(tree, feature_map))


def score(df: DataFrame, tree: Tree, feature_map: Mapping[str, str], out: str = "_leaf") -> DataFrame:
    """Append ``leaf, count_0, count_1, probability, prediction`` for one tree."""
    scored = df.withColumn(out, compile_tree(tree, feature_map))
    return scored.select(*[c for c in df.columns], *[F.col(f"{out}.{f}").alias(f) for f in LEAF_FIELDS])


def explained(df: DataFrame, tree: Tree, feature_map: Mapping[str, str]) -> DataFrame:
    """Append ``base``, an ``<feature>_effect`` per feature, and the leaf's ``probability``, their sum.

    ``base`` is the root's share of class 1.  Each step down a row's path
    changes that share; the change is the effect of the feature that the node
    splits on, or part of ``base`` where a node has no split.  A node without
    training rows has share 0.
    """
    def walk(node_id: int, effects: dict[str, float]) -> str:
        node = tree[node_id]
        share = node.probability or 0.0
        if node.is_leaf:
            fields = [f"'{name}', {_double(value)}" for name, value in effects.items()]
            return f"named_struct({', '.join(fields)}, 'probability', {_double(share)})"
        credited = f"{node.feature}_effect" if node.feature else "base"
        left, right = (walk(child, effects | {credited: effects[credited] + (tree[child].probability or 0.0) - share})
                       for child in (node.left, node.right))
        return f"CASE WHEN {condition_sql(node, feature_map)} THEN {left} ELSE {right} END"

    start = {"base": tree[0].probability or 0.0} | {f"{name}_effect": 0.0 for name in feature_map}
    return df.select("*", F.expr(walk(0, start)).alias("_explained")).select(*df.columns, "_explained.*")


def tree_groups(trees: Mapping[int, Tree], nodes: int) -> list[list[int]]:
    """Artifact ids in groups of about ``nodes`` tree nodes each (at least one tree)."""
    groups: list[list[int]] = [[]]
    held = 0
    for artifact, tree in sorted(trees.items()):
        if groups[-1] and held + len(tree) > nodes:
            groups.append([])
            held = 0
        groups[-1].append(artifact)
        held += len(tree)
    return groups


def score_many(df: DataFrame, trees: Mapping[int, Tree], feature_map: Mapping[str, str],
               keep: Iterable[str], group_nodes: int = GROUP_NODES) -> DataFrame:
    """Score every row with every tree: one output row per (row, tree).

    Each row carries one array with every tree's leaf struct, computed by the
    compiled trees and expanded in the same stage, so a following
    aggregation merges partially before any shuffle.  Trees are compiled in
    groups of bounded size, one scan each; without trees there are no rows.
    """
    keep = list(keep)
    scored = []
    for group in tree_groups(trees, group_nodes):
        entries = ", ".join(
            f"named_struct('artifact_id', CAST({int(a)} AS BIGINT), 's', {compile_tree_sql(trees[a], feature_map)})"
            for a in group)
        expanded = df.select(*keep, F.expr(f"inline(CAST(array({entries}) AS {SCORES_TYPE}))"))
        scored.append(expanded.select(*keep, "artifact_id", *[F.col(f"s.{f}").alias(f) for f in LEAF_FIELDS]))
    return reduce(DataFrame.unionByName, scored)


def score_assigned(df: DataFrame, trees: Mapping[int, Tree], feature_map: Mapping[str, str], artifact: str,
                   group_nodes: int = GROUP_NODES) -> DataFrame:
    """Append the leaf that each row reaches in the one tree its column ``artifact`` names.

    A row passes through its own tree only, so the work does not grow with the
    number of trees.  Rows that name none of ``trees`` (at least one) are left out.
    """
    scored = []
    for group in tree_groups(trees, group_nodes):
        cases = " ".join(f"WHEN {int(a)} THEN {compile_tree_sql(trees[a], feature_map)}" for a in group)
        leaf = F.expr(f"CASE {_ident(artifact)} {cases} END").alias("_leaf")
        scored.append(df.where(F.col(artifact).isin(group)).select(*df.columns, leaf)
                      .select(*df.columns, *[F.col(f"_leaf.{f}").alias(f) for f in LEAF_FIELDS]))
    return reduce(DataFrame.unionByName, scored)


def depth(tree: Tree) -> int:
    """Edges on the longest root-to-leaf path."""
    best = 0
    stack = [(0, 0)]
    while stack:
        node_id, d = stack.pop()
        node = tree[node_id]
        if node.is_leaf:
            best = max(best, d)
        else:
            stack += [(node.left, d + 1), (node.right, d + 1)]
    return best


def fmt_threshold(value: float) -> str:
    """Shortest decimal text of a double."""
    return repr(float(value))


def leaf_rules(tree: Tree) -> list[tuple[int, int, str, float]]:
    """(leaf, depth, rule, prediction) for each leaf; conditions joined by ' AND '."""
    out = []
    stack: list[tuple[int, int, list[str]]] = [(0, 0, [])]
    while stack:
        node_id, d, conds = stack.pop()
        node = tree[node_id]
        if node.is_leaf:
            out.append((node.node_id, d, " AND ".join(conds) if conds else "TRUE", node.prediction))
            continue
        if node.feature is None or (node.threshold is None and node.categories is None):
            # No split: every row goes right, none left.
            left, right = ["FALSE"], []
        elif node.threshold is not None:
            t = fmt_threshold(node.threshold)
            left, right = [f"{node.feature} <= {t}"], [f"{node.feature} > {t}"]
        else:
            cats = ", ".join(node.categories or ())
            left, right = [f"{node.feature} IN ({cats})"], [f"{node.feature} NOT IN ({cats})"]
        stack.append((node.left, d + 1, conds + left))
        stack.append((node.right, d + 1, conds + right))
    return sorted(out)


def depth_predictions_sql(tree: Tree, depths: Sequence[int], feature_map: Mapping[str, str]) -> str:
    """SQL giving a row's predictions with the tree cut at each of ``depths``.

    Cutting a greedily grown tree at depth d turns the nodes at depth d into
    leaves; a row's prediction is then that of the deepest node on its path
    not below d.  One expression yields every cut at once.
    """

    def walk(node_id: int, path: tuple[float, ...]) -> str:
        node = tree[node_id]
        path = path + (node.prediction,)
        if node.is_leaf:
            preds = [_double(path[min(d, len(path) - 1)]) for d in depths]
            return f"array({', '.join(preds)})"
        return (f"CASE WHEN {condition_sql(node, feature_map)} THEN {walk(node.left, path)} "
                f"ELSE {walk(node.right, path)} END")

    return walk(0, ())
