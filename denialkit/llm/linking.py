"""Groups of linked rows: shared keys, connected components and similar sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from denialkit.llm import signature_tree
from denialkit.llm.words import signed
from denialkit.session import briefly_stored, cut_lineage, free_shuffle_files

# Keys gathered in a task before repeated ones are folded.
FOLD_KEYS = 2_000_000
KEY_SCHEMA = "key long, node long, first long"

# Links held in a task while components are searched: some 200 MB with working arrays.
TASK_LINKS = 2_000_000

# A group of candidate sets is compared in one task up to this many sets and shingles;
# larger groups are split.
TASK_SETS = 2000
TASK_SHINGLES = 8_000_000
SHARED_SETS = 32
# Smaller blocks are handed to the comparison together, this many sets at a time on average.
BUNDLE_SETS = 256


def fold_keys(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows ``(key, node, first)`` from arrays of (key, node).

    Per key and fold only the smallest node goes on under the key; the others become
    finished links ``node - first``.  A key that a third of all nodes share thus sends
    one row per fold, not one per node.
    """
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def fold() -> pa.RecordBatch:
        key = signed(np.concatenate([k for k, _ in kept]))
        node = signed(np.concatenate([n for _, n in kept]))
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        head = np.ones(len(key), dtype=bool)
        head[1:] = key[1:] != key[:-1]
        first = node[head][np.cumsum(head) - 1]
        links = np.unique(np.stack([node, first], 1)[node != first], axis=0)
        none = np.zeros(int(head.sum()), dtype=np.int64)
        return pa.record_batch({
            "key": np.concatenate([key[head], links[:, 0]]),
            "node": np.concatenate([node[head], links[:, 0]]),
            "first": pa.array(np.concatenate([none, links[:, 1]]),
                              mask=np.arange(len(none) + len(links)) < len(none))})

    for key, node in parts:
        kept.append((key, node))
        size += len(key)
        if size >= FOLD_KEYS:
            yield fold()
            kept, size = [], 0
    if size:
        yield fold()


def key_links(keys: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes sharing a key, from ``fold_keys`` rows:
    each node to the smallest one of its key.  Links may repeat."""
    first = F.min("node").over(Window.partitionBy("key"))
    return (keys.select("node", F.coalesce("first", first).alias("b"))
            .where("node <> b").select(F.col("node").alias("a"), "b"))


def _stars(links: list[np.ndarray]) -> np.ndarray:
    """Each node of ``links`` (rows of two nodes) with the smallest node connected to it."""
    node, at = np.unique(np.concatenate(links), return_inverse=True)
    a, b = at.reshape(-1, 2).T
    root = np.arange(len(node))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return np.stack([node, node[root]], 1)


def _contract(task_links: int):
    """Fewer links with the same components within a task: each node to the smallest of
    its own.  About ``task_links`` links are held at a time."""
    def fewer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def fold() -> np.ndarray:
            stars = _stars(held)
            return stars[stars[:, 0] != stars[:, 1]]

        for batch in batches:
            held.append(np.stack([batch.column("a").to_numpy(), batch.column("b").to_numpy()], 1))
            size += len(held[-1])
            if size >= task_links:
                held = [fold()]
                size = len(held[0])
                if 2 * size >= task_links:
                    yield pa.record_batch({"a": held[0][:, 0], "b": held[0][:, 1]})
                    held, size = [], 0
        if size:
            last = fold()
            yield pa.record_batch({"a": last[:, 0], "b": last[:, 1]})
    return fewer


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links of a task."""
    held = [np.stack([b.column("a").to_numpy(), b.column("b").to_numpy()], 1) for b in batches]
    if held:
        stars = _stars(held)
        yield pa.record_batch({"node": stars[:, 0], "component": stars[:, 1]})


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Connected components of links ``(a, b)``: one row ``(node, component)`` per node
    that has a link.  ``component`` is one of the group's nodes.

    Links shrink as in a tree reduction.  Each pass joins what is linked within a task,
    then points every node at the first of itself and its neighbours, and goes on with
    the links between the nodes pointed at, until ``task_links`` or fewer are left; one
    task labels those.  Nodes are taken by number and at random in turn: the former
    finishes stars at once, the latter halves long chains.  Passes are stored as tables.
    """
    contract = _contract(task_links)
    left = cut_lineage(links.select("a", "b").where("a <> b").mapInArrow(contract, "a long, b long"), "links")
    steps: list[DataFrame] = []
    while left.count() > task_links:
        both = left.union(left.select("b", "a"))
        drawn = [F.struct((F.xxhash64(c, F.lit(len(steps))) if len(steps) % 2 else F.lit(0)).alias("draw"),
                          F.col(c).alias("node")) for c in "ab"]
        step = cut_lineage(both.groupBy("a").agg(F.min(drawn[1]).alias("low"))
                           .select(F.col("a").alias("node"), F.least(drawn[0], "low")["node"].alias("component")),
                           "labels")
        steps.append(step)
        ends = [step.select(F.col("node").alias(c), F.col("component").alias(f"to_{c}")) for c in "ab"]
        left = cut_lineage(left.join(ends[0], "a").join(ends[1], "b").where("to_a <> to_b")
                           .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                           .mapInArrow(contract, "a long, b long"), "links")
    steps.append(cut_lineage(left.coalesce(1).mapInArrow(_label, "node long, component long"), "labels"))
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("component"), F.col("component").alias("later"))
        found = (found.join(later, "component", "left")
                 .select("node", F.coalesce("later", "component").alias("component")))
    return cut_lineage(found, "components") if len(steps) > 1 else found


def _compare(num: int, den: int):
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node = table["node"].to_numpy()
        _, at = np.unique(node, return_index=True)
        flat = table["shingles"].combine_chunks()
        values, offsets = flat.flatten().to_numpy(), flat.offsets.to_numpy() - flat.offsets[0].as_py()
        sets = [values[offsets[i]:offsets[i + 1]].view(np.uint64) for i in at]
        label, block = table["label"].to_numpy()[at], table["block"].to_numpy()[at]
        found = signature_tree.link_sets(sets, num, den, label, block)
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": node[at][pairs[:, 0]], "b": node[at][pairs[:, 1]]})
    return links


def link_similar(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Links that connect all sets of Jaccard similarity ``num / den`` or more.

    ``sets`` has ``node``, ``block`` and the sorted ``shingles``; only sets of one block
    are compared.  Repeated nodes are allowed.  The links span the groups; a pair whose
    members other links already connect gets none.

    A large block is dealt over many tasks that share a few members, which usually
    connects it.  What stays apart is then compared with all the rest of its block.
    """
    with briefly_stored(sets.select("node", "block", "shingles", F.size("shingles").alias("size")), "sets") as stored:
        free_shuffle_files(sets.sparkSession)
        links = _link_stored(stored, num, den)
    free_shuffle_files(sets.sparkSession)
    return links


def _link_stored(sets: DataFrame, num: int, den: int) -> DataFrame:
    """``link_similar`` for stored sets; the links are stored too."""
    blocks = cut_lineage(
        sets.groupBy("block").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
        .select("block", "n", F.ceil(F.greatest(F.col("n") / TASK_SETS, F.col("total") / TASK_SHINGLES))
                .cast("int").alias("parts")), "blocks")
    compare = _compare(num, den)
    bundles = sets.count() // BUNDLE_SETS + 1
    # Rows are dealt anew by part: after a join by block, a whole block would share a task.
    spot = F.xxhash64("node")
    shared = F.pmod(F.xxhash64(spot), F.ceil(F.col("n") / SHARED_SETS)) == 0
    dealt = (sets.join(blocks, "block").withColumn("part", F.explode(
        F.when((F.col("parts") > 1) & shared, F.sequence(F.lit(0), F.col("parts") - 1))
        .otherwise(F.array(F.pmod(spot, F.col("parts")).cast("int"))))))
    alone = F.col("parts") > 1
    dealt = dealt.select(F.when(alone, F.col("block")).otherwise(F.pmod(F.xxhash64("block"), F.lit(bundles))).alias("bundle"),
                         F.when(alone, F.col("part")).otherwise(-1).alias("part"),
                         "block", "node", F.col("node").alias("label"), "shingles")
    links = cut_lineage(dealt.repartition("bundle", "part").groupBy("bundle", "part")
                        .applyInArrow(compare, "a long, b long"), "similar")
    large = blocks.where("parts > 1")
    if large.isEmpty():
        return links
    free_shuffle_files(sets.sparkSession)
    labels = components(links)
    members = (sets.drop("size").join(large, "block").join(labels, "node", "left")
               .withColumn("label", F.coalesce("component", "node")).drop("component"))
    main = (members.groupBy("block", "label").count().groupBy("block")
            .agg(F.max_by("label", F.struct("count", "label")).alias("main"),
                 F.ceil((F.sum("count") - F.max("count")) / TASK_SETS).cast("int").alias("rests"))
            .where("rests > 0"))
    members = members.join(main, "block")
    row, column = F.pmod(spot, F.col("rests")).cast("int"), F.pmod(spot, F.col("parts")).cast("int")
    every = (members.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("rests") - 1)))
             .withColumn("j", column))
    rest = (members.where("label <> main").withColumn("i", row)
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    columns = ["block", "i", "j", "node", "label", "shingles"]
    more = (every.select(columns).union(rest.select(columns)).repartition("block", "i", "j").groupBy("block", "i", "j")
            .applyInArrow(compare, "a long, b long"))
    return links.union(cut_lineage(more, "similar"))
