"""A Merkle manifest of a dataset: a root digest, a proof for every row, and the root after a row was tampered with.

Rows are the leaves of one tree per source, and the trees' roots are the leaves
of a tree over all sources.  Each level is cut into aligned blocks, one task's
work each: a block becomes a single node of the next level, so every level is a
far smaller table than the one below.  Trees are persistent: a changed leaf
makes a new version that copies its ancestors and shares every other node.  The
copies begin in the leaf's block and go on over the ancestors above it, which
the block gets from the levels above.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emolens.session import shared_dir, table_path

FAN = 3
# Levels within a block, which so has 2,187 nodes at most.
BLOCK_LEVELS = 7

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODE = "tree string, at long, size long, digest string"
PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes; null is a dash."""
    texts = [value.cast("string") for value in values]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*(F.coalesce(text, F.lit("-")) for text in sized)), 256)


def in_place(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with ``at``, their place from 0 by ``order`` within their ``tree``, and ``size``, its number of rows.

    Rows are sorted in ranges of the whole order, so a large tree is spread over many tasks.
    """
    rows = (
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    )
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def node(digests: list[str]) -> str:
    """The parent of a run of nodes."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def block_nodes(leaves: list[str], tree_size: int, fan: int, most: int) -> list[list[str]]:
    """The levels of a block from its leaves up; a block that is a whole tree ends with the tree's root."""
    levels, left = [leaves], tree_size
    while left > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([node(below[i : i + fan]) for i in range(0, len(below), fan)])
        left = -(-left // fan)
    return levels


def siblings(levels: list[list[str]], at: int, fan: int) -> list[tuple[str, str]]:
    """What stands left and right of a leaf and of each ancestor within the block, as joined digests."""
    found = []
    for nodes in levels[:-1]:
        first = at - at % fan
        found.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + fan])))
        at //= fan
    return found


def new_version(leaf: str, path: list[tuple[str, str]]) -> list[str]:
    """The copied ancestors of a changed leaf, up to the new version's root; all nodes beside the path are shared."""
    copies = [leaf]
    for left, right in path:
        copies.append(node([left, copies[-1], right]))
    return copies


def levels_above(nodes: DataFrame, fan: int, block_levels: int) -> list[DataFrame]:
    """The node tables from ``nodes`` up, each one block of nodes to a node, to the roots of all trees."""

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        size, at = table["size"][0].as_py(), table["at"][0].as_py()
        root = block_nodes(table["digest"].to_pylist(), size, fan, block_levels)[-1][0]
        block = fan**block_levels
        return pa.table({"tree": table["tree"][:1], "at": [at // block], "size": [-(-size // block)], "digest": [root]})

    levels = [nodes.select("tree", "at", "size", "digest")]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        block = F.floor(F.col("at") / fan**block_levels)
        levels.append(levels[-1].groupBy("tree", block.alias("block")).applyInArrow(top, NODE).checkpoint())
        largest = -(-largest // fan**block_levels)
    return levels


def paths_below(nodes: DataFrame, above: DataFrame, fan: int, block_levels: int) -> DataFrame:
    """``nodes`` with the path to the root, which goes on with the path of the block's own node ``above``.

    ``nodes`` has ``changed``, the digest that a leaf has after tampering, and
    gets ``version_root``, the root of the version that this makes.
    """

    def extend(below: pa.Table, upper: pa.Table) -> pa.Table:
        below = below.sort_by("at")
        levels = block_nodes(below["digest"].to_pylist(), below["size"][0].as_py(), fan, block_levels)
        rest = [(step["left"], step["right"]) for step in upper["path"][0].as_py()]
        paths = [siblings(levels, at, fan) + rest for at in range(len(below))]
        roots = [new_version(leaf, path)[-1] for leaf, path in zip(below["changed"].to_pylist(), paths)]
        steps = [[{"left": left, "right": right} for left, right in path] for path in paths]
        columns = {name: below[name] for name in ("tree", "at", "id", "digest")}
        step = pa.struct([("left", pa.string()), ("right", pa.string())])
        for name in ("subroot", "root"):
            columns[name] = pa.array(upper[name].to_pylist() * len(below), pa.string())
        return pa.table(columns | {"path": pa.array(steps, pa.list_(step)), "version_root": pa.array(roots, pa.string())})

    kind = nodes.schema["id"].dataType.simpleString()
    schema = f"tree string, at long, id {kind}, digest string, subroot string, root string, path {PATH}, version_root string"
    block = F.floor(F.col("at") / fan**block_levels)
    below = nodes.withColumn("block", block).groupBy("tree", "block")
    return below.cogroup(above.withColumn("block", F.col("at")).groupBy("tree", "block")).applyInArrow(extend, schema)


def tree_paths(nodes: DataFrame, levels: list[DataFrame], above: DataFrame, fan: int, block_levels: int) -> DataFrame:
    """The paths of ``nodes``, the lowest of ``levels``, from the paths ``above`` of the trees' roots."""
    for middle in reversed(levels[1:-1]):
        upper = middle.withColumns({"id": F.lit(None).cast("long"), "changed": F.col("digest")})
        above = paths_below(upper, above, fan, block_levels).checkpoint()
    return paths_below(nodes, above, fan, block_levels)


def manifest(
    docs: DataFrame,
    tampered: dict[str, Column] | None = None,
    fields: tuple[str, ...] = FIELDS,
    source: str = "source",
    doc_id: str = "doc_id",
    fan: int = FAN,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per input row: its id, ``leaf``, ``subroot``, ``root``, ``proof`` and ``version_root``.

    ``leaf`` digests the ``fields``.  Leaves stand by id within their source, and
    sources by name, nulls first both times; rows that share an id stand by
    digest.  ``subroot`` is the root of the source's tree and ``root`` that of
    all.  ``proof`` holds, level by level up to the root, the digests left and
    right of the row's ancestor.  ``tampered`` gives fields of a row new values,
    and ``version_root`` is the root that the row's new leaf would make; it
    equals ``root`` where nothing changed.  An empty table has an empty manifest.
    """
    shared_dir(docs.sparkSession)
    new = {name: (tampered or {}).get(name, F.col(name)) for name in fields}
    leaves = docs.select(
        # A sign before the name keeps the order and tells a missing source from an empty one.
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
        F.col(doc_id).alias("id"),
        row_digest(*map(F.col, fields)).alias("digest"),
        row_digest(*new.values()).alias("changed"),
    )
    leaves = in_place(leaves, "id", "digest", "changed").checkpoint()
    levels = levels_above(leaves, fan, block_levels)

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.col("digest").alias("changed"))
    subroots = in_place(subroots, "id").checkpoint()
    upper = levels_above(subroots, fan, block_levels)
    root = upper[-1].select("tree", "at", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.lit([]).cast(PATH).alias("path"))
    sources = tree_paths(subroots, upper, root, fan, block_levels)
    trees = sources.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("subroot"), "root", "path")

    found = tree_paths(leaves, levels, trees.checkpoint(), fan, block_levels)
    names = F.col("id").alias(doc_id), F.col("digest").alias("leaf"), "subroot", "root", F.col("path").alias("proof"), "version_root"
    return found.select(*names)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it notices when half of them lose their line breaks."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    half = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = manifest(docs, {"text": F.when(half, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))})
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(beside, 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"),
        (F.col("version_root") == F.col("root")).alias("verified"),
    )
