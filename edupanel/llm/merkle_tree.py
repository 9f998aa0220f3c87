"""A Merkle tree over the rows of a table, and a proof for every row.

The rows of each group, such as a language, are the leaves of a binary tree; the roots of the groups are
the leaves of one more tree, whose root stands for the whole table. Built levels are stored as node
rows that know their parent. A recursive query then climbs from every leaf to the root: each step
appends the siblings it passes and folds the digest of the row as it is presented now, which ends in the
stored root only if the row is unchanged.

To keep the recursion short, one node row leads LEVELS levels up and holds the siblings on that way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupanel.llm.staging import staged

LEVELS = 12
# The number of the tree over the groups' roots; groups count from 0.
TOP = -1
# All leaves of a large group pass its upper nodes, so these are dealt over so many parts.
PARTS = 32
# What stays with a leaf: its row's id, and the digest of the row as presented.
CARRIED = ["id", "folded"]

# The digest that is reached from the climber c along the siblings of the node n.
FOLDED = """aggregate(n.siblings, struct(c.folded AS digest, c.pos AS pos), (a, s) -> struct(
    sha2(CASE WHEN s IS NULL THEN a.digest WHEN a.pos % 2 = 1 THEN concat(s, a.digest) ELSE concat(a.digest, s) END, 256) AS digest,
    a.pos div 2 AS pos), a -> a.digest)"""
# One step up: what a climber holds after passing the node n.
STEP = f"""c.id, c.leaf, c.part, n.up_tree AS tree, n.up_step AS step, n.up_pos AS pos, {FOLDED} AS folded,
    concat(c.proof, unhex(array_join(n.siblings, ''))) AS proof, coalesce(c.subroot, n.top) AS subroot, n.top AS root"""
CLIMB = f"""
WITH RECURSIVE climb MAX RECURSION LEVEL 1000 AS (
    SELECT {STEP.replace("c.", "n.")} FROM {{leaves}} n
    UNION ALL
    SELECT {STEP} FROM climb c JOIN {{upper}} n ON c.tree = n.tree AND c.step = n.step AND c.pos = n.pos AND c.part = n.part
)
SELECT id, leaf, subroot, root, proof, folded FROM climb WHERE tree IS NULL LIMIT ALL"""


def row_digest(values: list[Column]) -> Column:
    """SHA-256 (hex) of a row: each value as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def rise(digests: list[str], levels: int) -> tuple[list[list[str | None]], str]:
    """The siblings that each of the neighbouring nodes ``digests`` meets on its way ``levels`` levels up, None
    where it is alone, and the digest of the node above them all."""
    siblings: list[list[str | None]] = [[] for _ in digests]
    for level in range(levels):
        for i, found in enumerate(siblings):
            other = (i >> level) ^ 1
            found.append(digests[other] if other < len(digests) else None)
        digests = [hashlib.sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
    return siblings, digests[0]


def node_steps(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The node rows of every tree, from the lowest step up.

    ``nodes`` are the leaves: tree, n (leaves of the tree, ``largest`` at most), pos, digest, and the columns of CARRIED,
    which stay with them. The node rows add siblings, up_pos and up_digest (the node LEVELS levels up, or the
    root); n counts the nodes of each step.
    """

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: dict[str, pa.DataType] = {}

        def rows() -> Iterator[tuple]:
            for batch in batches:
                kinds.update((f.name, f.type) for f in batch.schema)
                yield from zip(*(c.to_pylist() for c in batch.columns))

        for (tree, n, block), members in groupby(rows(), lambda r: (r[0], r[1], r[2] >> LEVELS)):  # 2^LEVELS at most
            _, _, pos, digests, *carried = zip(*members)
            siblings, above = rise(list(digests), min(LEVELS, (n - 1).bit_length()))
            columns = {"tree": [tree] * len(pos), "n": [n] * len(pos), "pos": pos, "digest": digests} | dict(zip(CARRIED, carried))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(values, kinds[name]) for name, values in columns.items()), pa.array(siblings, pa.list_(pa.string())),
                 pa.array([block] * len(pos), pa.int64()), pa.array([above] * len(pos))], [*columns, "siblings", "up_pos", "up_digest"])

    names = ["tree", "n", "pos", "digest", *CARRIED]
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.select(names).schema)
    steps = []
    while True:
        blocks = nodes.select(names).repartition("tree", F.shiftright("pos", LEVELS)).sortWithinPartitions("tree", "pos")
        steps.append(staged(blocks.mapInArrow(climb, f"{types}, siblings array<string>, up_pos long, up_digest string"), "tree-nodes"))
        if largest <= 1 << LEVELS:
            return steps
        largest = -(-largest >> LEVELS)
        nodes = block_heads(steps[-1]).where(F.col("n") > 1 << LEVELS).select(
            "tree", F.shiftright(F.col("n") + ((1 << LEVELS) - 1), LEVELS).alias("n"), F.col("up_pos").alias("pos"),
            F.col("up_digest").alias("digest"), *CARRIED)


def block_heads(nodes: DataFrame) -> DataFrame:
    """The first node row of each block, which stands for the node above the block."""
    return nodes.where(F.col("pos") % (1 << LEVELS) == 0)


def with_parents(steps: list[DataFrame], top: bool) -> list[DataFrame]:
    """Each step's node rows with their parent. Above the root of a group lies its leaf in the top tree, above
    the top tree's root nothing."""
    ends = F.col("n") <= 1 << LEVELS
    up = [F.lit(None).cast("long")] * 3 if top else [F.lit(TOP).cast("long"), F.lit(0).cast("long"), F.col("tree")]
    return [rows.select("tree", F.lit(i).cast("long").alias("step"), "pos", "siblings", "digest", *CARRIED,
                        F.when(ends, up[0]).otherwise(F.col("tree")).alias("up_tree"),
                        F.when(ends, up[1]).otherwise(F.lit(i + 1)).alias("up_step"),
                        F.when(ends, up[2]).otherwise(F.col("up_pos")).alias("up_pos"),
                        F.when(ends, F.col("up_digest")).alias("top")) for i, rows in enumerate(steps)]


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (id, group, leaf, folded) as leaves of trees: the number of their tree, its size n, their place pos in it, and digest:
    groups in order, null first, then ids in order, equal ids by digest."""
    order = ["group", "id", "leaf"]
    rows = staged(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    runs = rows.groupBy("task", "group").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("task").alias("run_task"), F.col("group").alias("run_group"), F.sum("rows").over(group).alias("n"),
                       (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    trees = runs.select("run_group").distinct().select(
        F.col("run_group").alias("tree_group"), (F.row_number().over(Window.orderBy("run_group")) - 1).cast("long").alias("tree"))
    runs = runs.join(trees, runs.run_group.eqNullSafe(trees.tree_group))
    return staged(rows.join(runs, (rows.task == runs.run_task) & rows.group.eqNullSafe(runs.run_group))
                  .select("tree", "n", (F.col("row") + F.col("shift")).alias("pos"), F.col("leaf").alias("digest"), *CARRIED), "numbered-leaves")


def merkle_proofs(docs: DataFrame, columns: list[str], id_column: str = "doc_id", group_column: str = "lang",
                  presented: Mapping[str, Column] | None = None) -> DataFrame:
    """Prove for every row that it belongs to the table as it is.

    A leaf is the digest of ``columns``. ``presented`` gives columns as they are presented for the check,
    by default as they are in ``docs``. One row per input row: doc_id, leaf, subroot (of the row's group), root,
    proof_sha256 (of all siblings on the way up), folded_root (from the presented row and those siblings) and
    verified (whether it equals root).

    Null groups form a tree of their own; a null id comes first, and rows of one id are ordered by their digest;
    texts of any length are hashed whole; other columns are ignored; an empty table gives no rows.
    """
    presented = presented or {}
    leaves = staged(docs.select(
        F.col(id_column).alias("id"), F.col(group_column).cast("string").alias("group"), row_digest([F.col(c) for c in columns]).alias("leaf"),
        row_digest([presented.get(c, F.col(c)) for c in columns]).alias("folded")), "leaves")
    leaves = numbered(leaves)
    sizes = leaves.agg(F.coalesce(F.max("n"), F.lit(0)).alias("largest"), F.coalesce(F.max("tree") + 1, F.lit(0)).alias("trees")).first()
    steps = node_steps(leaves, sizes.largest)
    subroots = reduce(DataFrame.unionByName, [block_heads(s).where(F.col("n") <= 1 << LEVELS) for s in steps])
    subroots = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(sizes.trees).cast("long").alias("n"),
                               F.col("tree").alias("pos"), F.col("up_digest").alias("digest"), *CARRIED)
    lowest, *upper = with_parents(steps, top=False)
    upper += with_parents(node_steps(subroots, sizes.trees), top=True)
    upper = reduce(DataFrame.unionByName, upper).drop("digest", *CARRIED)
    parts = F.explode(F.array(*[F.lit(i).cast("long") for i in range(PARTS)])).alias("part")
    lowest = lowest.withColumnRenamed("digest", "leaf").withColumns({
        "part": F.col("pos") % PARTS, "proof": F.lit(b""), "subroot": F.lit(None).cast("string")})
    ends = docs.sparkSession.sql(CLIMB, leaves=lowest, upper=upper.select("*", parts))
    return ends.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root",
                       F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"), F.col("folded").alias("folded_root"),
                       (F.col("folded") == F.col("root")).alias("verified"))
