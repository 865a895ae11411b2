"""A Merkle tree over a dataset, one tree per group of rows and one over the groups.

Each row is a leaf; 16 neighbours are hashed into their parent, level by level.  The tree is stored in
blocks: aligned subtrees of a fixed height, a table row each.  Within a block the nodes lie in van Emde Boas
order: the upper half of the levels first, then each subtree below it, all split at half their height
again.  Nodes are found by arithmetic on their level and index, both when a block is built and when
siblings are read for a proof.  The roots of the blocks are the leaves of the next round of blocks.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.common import broadcast_if_small, join_by_key, materialize, number_rows

ARITY = 16
#: Levels of hashing in a block, which then covers ARITY ** HEIGHT leaves.
HEIGHT = 2
SPAN = ARITY ** HEIGHT

_PATH = "array<struct<place:int,run:array<string>>>"


def _nodes(levels: int) -> int:
    """How many nodes a full subtree of so many levels has."""
    return (ARITY ** levels - 1) // (ARITY - 1)


@functools.cache
def address(depth: int, index: int, levels: int) -> int:
    """Where a subtree of ``levels`` levels stores its node ``index`` at ``depth`` (the root has depth 0)."""
    if levels == 1:
        return 0
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    below, depth = levels - upper, depth - upper
    subtree, index = divmod(index, ARITY ** depth)
    return _nodes(upper) + subtree * _nodes(below) + address(depth, index, below)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def grow_block(leaves: list[str], height: int) -> list[str | None]:
    """The nodes of a block with ``height`` levels of hashing, in storage order; missing ones are null."""
    stored, level = [None] * _nodes(height + 1), leaves
    for depth in range(height, -1, -1):
        for index, node in enumerate(level):
            stored[address(depth, index, height + 1)] = node
        level = [digest("".join(level[k:k + ARITY])) for k in range(0, len(level), ARITY)]
    return stored


def path_within(stored: list[str | None], leaf: int, height: int) -> list[dict]:
    """The run that holds the leaf, then its parent's run and so on, with the place in each."""
    path = []
    for depth in range(height, 0, -1):
        first = leaf - leaf % ARITY
        run = [stored[address(depth, k, height + 1)] for k in range(first, min(first + ARITY, ARITY ** depth))]
        path.append({"place": leaf - first, "run": [node for node in run if node is not None]})
        leaf //= ARITY
    return path


def siblings(path: list[dict]) -> str:
    return "".join("".join(step["run"][:step["place"]] + step["run"][step["place"] + 1:]) for step in path)


def fold(leaf: str, path: list[dict]) -> str:
    """The root that follows from a leaf and the siblings on its path."""
    for step in path:
        leaf = digest("".join(step["run"][:step["place"]]) + leaf + "".join(step["run"][step["place"] + 1:]))
    return leaf


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of all values: `-` for null, else the length in UTF-8 bytes, a colon and the value."""
    fields = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")),
                         F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def audit(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Build the tree over ``leaf`` and check each row's ``shown`` digest against its root.

    ``rows`` has the columns ``group``, ``key``, leaf (the digest on record) and shown (that of the row as it is
    found now).  Leaves of a group are ordered by key, nulls first, equal keys by digest; groups are ordered by
    name, null first.  Returns a row per row: the key, leaf, subroot (of the group), root, proof_sha256
    (digest of all siblings from the leaf to the root), folded_root (from ``shown`` and the siblings) and
    verified.  A lone leaf is its group's subroot, a lone subroot the root.  No rows give no rows.
    """
    rows = rows.select(F.col(group).alias("name"), F.col(key).alias("key"), "leaf", "shown")
    groups = materialize(number_rows(rows.groupBy("name").agg(F.count("*").alias("size")), [], [
        F.asc_nulls_first("name")], "tree"), "groups")
    leaves = number_rows(join_by_key(rows, broadcast_if_small(groups), ["name"]).drop("name"), ["tree"],
                         [F.asc_nulls_first("key"), F.asc("leaf"), F.asc("shown")])
    item = F.struct(F.col("key").cast("string").alias("key"), F.nullif("shown", "leaf").alias("shown"))  # most rows are as they were
    rounds = _grow(leaves.select("tree", "size", "position", F.col("leaf").alias("node"), item.alias("item")))
    tops = functools.reduce(DataFrame.union, [r.where("top").select("tree", F.get("nodes", F.lit(0)).alias("node"))
                                              for r in rounds])
    no_item = F.lit(None).cast(leaves.select(item.alias("item")).schema["item"].dataType)
    crown = _grow(tops.select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("size"),
                              F.col("tree").alias("position"), "node", no_item.alias("item")))
    whole = rows.sparkSession.range(1).select(F.col("id").alias("tree"), F.array().cast(_PATH).alias("path"),
                                              F.lit(None).cast("string").alias("subroot"))
    below_root = _children(_reach(crown, whole)).select(F.col("position").alias("tree"), "path", "node")
    placed = _reach(rounds, below_root.withColumnRenamed("node", "subroot"))
    top = crown[-1].where("top").select(F.get("nodes", F.lit(0)).alias("root")).first()
    return (_prove(placed).withColumn(key, F.col("_key").cast(rows.schema["key"].dataType))
            .withColumn("root", F.lit(top and top.root))
            .withColumn("verified", F.col("folded_root") == F.col("root"))
            .select(key, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"))


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """Rounds of blocks over the leaves (tree, size, position, node, item) of many trees.

    A block has tree, size, position, height, top (whether it holds the tree's root), its members and nodes.
    """
    rounds, level = [], leaves
    while True:
        done = len(rounds) * HEIGHT
        # How many levels of hashing the whole tree has; what is left of them bounds the block's height.
        total = sum((F.when(F.col("size") > ARITY ** k, 1).otherwise(0) for k in range(15)), F.lit(0))
        blocks = (level.groupBy("tree", "size", F.floor(F.col("position") / SPAN).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("position", "node", "item"))).alias("members"))
                  .select("tree", "size", F.col("block").alias("position"),
                          F.least(total - done, F.lit(HEIGHT)).cast("int").alias("height"),
                          (total <= done + HEIGHT).alias("top"), "members"))
        schema = f"{blocks.schema.simpleString()[7:-1]},nodes:array<string>"
        rounds.append(materialize(blocks.mapInArrow(_fill, schema), "blocks"))
        level = rounds[-1].where("not top").select(
            "tree", "size", "position", F.get("nodes", F.lit(0)).alias("node"),
            F.lit(None).cast(leaves.schema["item"].dataType).alias("item"))
        if level.isEmpty():
            return rounds


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("members")
        digests = members.flatten().field("node").to_pylist()
        offsets = (members.offsets.to_numpy() - members.offsets[0].as_py()).tolist()
        nodes = [grow_block(digests[a:b], height)
                 for a, b, height in zip(offsets, offsets[1:], batch.column("height").to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.list_(pa.string()))],
                                         [*batch.schema.names, "nodes"])


def _reach(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks, each with the path from its own root up; ``above`` has that of each tree's root."""
    found = None
    for blocks in reversed(rounds):
        tops = blocks.where("top").join(above, "tree")
        if found is None:
            placed = tops
        else:
            lower = blocks.where("not top").join(found, ["tree", "position"])
            placed = tops.unionByName(lower.select(tops.columns))
        found = None if blocks is rounds[0] else _children(placed).drop("node")
    return placed


def _children(blocks: DataFrame) -> DataFrame:
    """Each member of the blocks with its path: tree, position, subroot, node, path."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            paths = [{"tree": row["tree"], "position": member["position"], "subroot": row["subroot"],
                      "node": member["node"], "path": path_within(row["nodes"], k, row["height"]) + row["path"]}
                     for k, member in enumerate(row["members"])]
            yield pa.RecordBatch.from_pylist(paths, _CHILD)

    return materialize(blocks.select("tree", "height", "subroot", "nodes", "path", F.transform(
        "members", lambda m: F.struct(m.position.alias("position"), m.node.alias("node"))).alias("members"))
        .mapInArrow(step, f"tree long, position long, subroot string, node string, path {_PATH}"), "paths")


_CHILD = pa.schema([("tree", "int64"), ("position", "int64"), ("subroot", "string"), ("node", "string"),
                    ("path", pa.list_(pa.struct([("place", pa.int32()), ("run", pa.list_(pa.string()))])))])


def _prove(blocks: DataFrame) -> DataFrame:
    """Fold every member of the blocks up to the root: _key, leaf, subroot, proof_sha256, folded_root."""
    names = ["_key", "leaf", "subroot", "proof_sha256", "folded_root"]

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            above, found = siblings(row["path"]), []
            for k, member in enumerate(row["members"]):
                own = path_within(row["nodes"], k, row["height"])
                found.append((member["item"]["key"], member["node"], row["subroot"], digest(siblings(own) + above),
                              fold(member["item"]["shown"] or member["node"], own + row["path"])))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*found)], names)

    return blocks.select("height", "subroot", "nodes", "path", "members").mapInArrow(
        prove, ", ".join(f"{name} string" for name in names))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Blocks are large, so only one at a time becomes Python objects."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]
