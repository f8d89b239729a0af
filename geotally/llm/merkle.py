"""A Merkle manifest of a dataset: one root digest for all rows, a root for
every group of rows, and for each row the proof that it belongs to them.

Every row is a leaf.  A group's leaves stand in the order of their keys, and
each run of three neighbours becomes a parent until one node is left; the roots
of the groups, in order of their names, form one more tree in the same way.

The trees are worked off by time-forward processing.  Nodes are visited in the
order of their labels (tree, level, place), and a node sends its digest to its
parent through a priority queue that is ordered by label.  Inside a block of
neighbouring nodes the queue is a heap; between blocks it is Spark's sorted
shuffle, which spills to disk.  A second sweep from the roots down sends every
node the part of its proof that lies above it.  A block holds six levels, so a
group of half a billion rows takes four rounds, and one that holds most rows is
spread over as many tasks as any other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.llm.common import settled
from geotally.tasks import ship_by_value

ship_by_value(__name__)

#: Children of a node.
WIDTH = 3
#: Levels of a tree that one task works off at a time, for 729 nodes of the lowest.
BLOCK_LEVELS = 6
BLOCK_NODES = WIDTH ** BLOCK_LEVELS
#: Rows in one Arrow batch of results.
BATCH_ROWS = 2_000


def row_digest(*values: Column | str) -> Column:
    """SHA-256, in lower-case hex, of the values: each as its UTF-8 byte count,
    ``:`` and itself, or ``-`` for null."""
    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a path, from the leaf's to the root's."""
    return F.sha2(F.replace(F.array_join(path, ""), F.lit("."), F.lit("")), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(
        F.concat(F.substring_index(step, ".", 1), digest, F.substring_index(step, ".", -1)), 256))


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree``, from 0, and its
    number of rows ``n``.

    Rows are sorted over all tasks.  A place is the row's number in its task
    plus what earlier tasks hold of the same tree."""
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The upper bits of these numbers are the task, the lower 33 the row in it.
    lines = settled(dealt.withColumn("line", F.monotonically_increasing_id())) \
        .withColumn("task", F.shiftright("line", 33))
    parts = lines.groupBy("tree", "task").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = parts.select("tree", "task", "first", F.sum("rows").over(tree).alias("n"),
                          (F.sum("rows").over(tree.orderBy("task")) - F.col("rows")).alias("before"))
    return (lines.join(before, ["tree", "task"])
                 .withColumn("at", F.col("line") - F.col("first") + F.col("before"))
                 .drop("line", "task", "first", "before"))


def levels_of(n: int) -> int:
    """Levels of a block above its lowest, in a tree of ``n`` nodes."""
    levels, reach = 0, 1
    while reach < n and levels < BLOCK_LEVELS:
        levels, reach = levels + 1, reach * WIDTH
    return levels


def block_nodes(digests: list[str], levels: int) -> list[list[str]]:
    """The digests of a block by level, from its lowest nodes to its root."""
    nodes = [digests] + [[] for _ in range(levels)]
    # Messages: (level and place of the parent, place of the child, digest).
    queue = [(1, place // WIDTH, place, digest) for place, digest in enumerate(digests)]
    while queue[0][0] <= levels:
        label, children = queue[0][:2], []
        while queue and queue[0][:2] == label:
            children.append(heappop(queue)[3])
        level, place = label
        digest = sha256("".join(children).encode()).hexdigest()
        nodes[level].append(digest)
        heappush(queue, (level + 1, place // WIDTH, place, digest))
    return nodes


def block_paths(nodes: list[list[str]], above: list[str]) -> list[list[str]]:
    """The path of each lowest node: per level the siblings before and after
    it, with a dot between, and then the path ``above`` the block."""
    paths = [above]
    for level in reversed(nodes[:-1]):
        runs = [level[i:i + WIDTH] for i in range(0, len(level), WIDTH)]
        paths = [["".join(run[:i]) + "." + "".join(run[i + 1:])] + paths[parent]
                 for parent, run in enumerate(runs) for i in range(len(run))]
    return paths


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield batch()
            held.clear()
    if held:
        yield batch()


def _in_blocks(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with whole blocks in one task each, one after the other."""
    return (nodes.withColumn("block", F.floor(F.col("at") / BLOCK_NODES))
                 .repartition("tree", "block").sortWithinPartitions("tree", "block", *order))


def rise(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, at, n, digest and any others), then the roots of their
    blocks, and so on to the roots of the trees."""
    schema = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("n", pa.int64()), ("digest", pa.string())])

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for (tree, block), rows in groupby(_rows(batches), key=lambda r: r[:2]):
                _, _, sizes, digests = zip(*rows)
                top = block_nodes(list(digests), levels_of(sizes[0]))[-1][0]
                yield tree, block, -(-sizes[0] // BLOCK_NODES), top

        return _batches(each(), schema)

    rounds = [nodes]
    while (rounds[-1].agg(F.max("n")).first()[0] or 0) > 1:
        blocks = _in_blocks(rounds[-1].select("tree", "at", "n", "digest"), "at").select("tree", "block", "n", "digest")
        rounds.append(settled(blocks.mapInArrow(roots, "tree string, at long, n long, digest string")))
    return rounds


def sink(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes of :func:`rise` with their ``path``; ``above`` has the
    path (tree, path) of every tree's root."""
    from pyspark.sql.pandas.types import to_arrow_schema

    paths = above.select("tree", F.lit(0).cast("long").alias("at"), "path")
    if len(rounds) == 1:  # every tree is a single node
        return rounds[0].join(above, "tree")
    for nodes in reversed(rounds[:-1]):
        known = nodes.schema.names
        message = paths.select("tree", (F.col("at") * BLOCK_NODES).alias("at"), "path")
        both = message.unionByName(nodes.withColumn("path", F.lit(None).cast("array<string>")), allowMissingColumns=True)
        schema = T.StructType([*nodes.schema.fields, T.StructField("path", T.ArrayType(T.StringType()))])
        arrow = to_arrow_schema(schema)
        n, digest = known.index("n"), known.index("digest")

        def deliver(batches: Iterator[pa.RecordBatch], arrow=arrow, n=n, digest=digest) -> Iterator[pa.RecordBatch]:
            def each() -> Iterator[tuple]:
                for _, rows in groupby(_rows(batches), key=lambda r: r[:2]):
                    first = next(rows)  # the message from above
                    lowest = [r[2:-1] for r in rows]
                    block = block_nodes([r[digest] for r in lowest], levels_of(lowest[0][n]))
                    for row, path in zip(lowest, block_paths(block, first[-1])):
                        yield *row, path

            return _batches(each(), arrow)

        # The message of a block is its only row with a path, and so comes first.
        dealt = _in_blocks(both.withColumn("below", F.col("path").isNull()), "below", "at")
        paths = dealt.select("tree", "block", *(F.col(c).alias(f"{c}_") for c in known), "path").mapInArrow(deliver, schema)
    return paths


def manifest(rows: DataFrame, digest: Column, key: str = "doc_id", group: str = "source",
             keep: dict[str, Column] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, path) and the columns ``keep`` for each of
    ``rows``, whose leaf is ``digest``.

    ``path`` has the siblings of every level from the leaf to the root, for
    :func:`proof_digest` and :func:`folded`.  Null keys come first, rows with
    equal keys are ordered by their digest, rows without a group form the first
    tree.  Repeated rows are leaves of their own.  An empty table gives no rows."""
    kept = keep or {}
    # A name without nulls that sorts like the group: null before every text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = settled(rows.select(tree.alias("tree"), digest.alias("digest"), F.col(key).alias("key"),
                                 *(value.alias(f"kept_{i}") for i, value in enumerate(kept.values()))))
    rounds = rise(settled(numbered(leaves, [F.col("key"), F.col("digest")])))
    groups = rounds[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name"))
    above = rise(settled(numbered(groups, [F.col("name")])))
    top = above[-1].select("digest").first()
    start = above[-1].select("tree", F.array().cast("array<string>").alias("path"))
    subroots = settled(sink(above, start).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "path"))
    paths = sink(rounds, subroots.select("tree", "path"))
    return paths.join(subroots.drop("path"), "tree").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot",
        F.lit(top["digest"] if top else None).cast("string").alias("root"), "path",
        *(F.col(f"kept_{i}").alias(name) for i, name in enumerate(kept)))
