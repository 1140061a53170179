"""Prefix trie of conversations: which of them begin alike, and how much text they could share.

A node stands for all conversations that begin with the same turns.  Paths are
cut at half depth, again and again: the part above a cut gets a name that says
all it holds, the upper tries and the lower forests that hang from such names
are handled at the same time, and so on until single turns are left.  The
number of steps grows with the logarithm of the longest conversation, and no
step needs more than two values of one conversation together, however long it
is.  The totals of the subtrees come the same way from the other end: those of
the lower forests are grafted onto the tries above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import stored

CHUNK_IDS = 50_000  # ids joined to one text at a time


def numbered(rows: DataFrame, group: str, order: list[str], name: str = "position") -> DataFrame:
    """``rows`` with their place, from 0, in their group; ties share the group's order in any way.

    A group may be larger than a task: it is sorted in ranges, and only the
    sizes of these ranges, for groups that span several, are put together.
    """
    ranged = stored(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    sizes = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # A range border lies within one group at most, so few rows have something before them.
    earlier = sizes.select(group, "_range", F.sum("_size").over(before).alias("_before")).where("_before is not null")
    return (ranged.withColumn(name, place).join(earlier, [group, "_range"], "left")
            .withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).drop("_range", "_before"))


def _carried(rows: DataFrame, steps: int, combine: Callable[[Column, Column], Column], start: Column, from_end: bool = False) -> DataFrame:
    """``conv_id``, ``depth``, ``value`` and ``carried``: all earlier values (``from_end``: all later ones) combined.

    ``combine`` gives null where one of its two values is null, as a half that is cut short has none.
    """
    halves = [rows.select("conv_id", F.col("depth").alias("block"), "value")]
    for _ in range(steps):
        lower = F.col("block") % 2 == 1
        pair = halves[-1].groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(
            F.max(F.when(~lower, F.col("value"))).alias("upper"), F.max(F.when(lower, F.col("value"))).alias("lower"), F.max(lower).alias("cut"))
        halves.append(stored(pair.withColumn("value", combine(F.col("upper"), F.col("lower"))), "halves"))
    pieces = halves[-1].select("conv_id", "block", start.alias("carried"))
    for half in reversed(halves[1:]):
        above, below = F.col("carried"), F.col("carried")
        if from_end:
            above = F.when(F.col("cut"), combine(above, F.col("lower"))).otherwise(above)
        else:
            below = combine(below, F.col("upper"))
        both = F.array(F.struct((F.col("block") * 2).alias("block"), above.alias("carried")),
                       F.struct((F.col("block") * 2 + 1).alias("block"), below.alias("carried")))
        pieces = (pieces.join(half, ["conv_id", "block"])
                  .select("conv_id", F.explode(F.when(F.col("cut"), both).otherwise(F.slice(both, 1, 1))).alias("piece"))
                  .select("conv_id", "piece.*"))
    return rows.join(pieces.withColumnRenamed("block", "depth"), ["conv_id", "depth"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of all ``conversations`` (``conv_id``, whole numbers).

    ``turns``: ``conv_id``, ``position`` (from 0, without gaps), ``role`` and
    ``text``; null roles and texts are empty.  A node is named by its depth
    (turns from the start) and ``conv_id``, the smallest conversation that
    begins with these turns.  Further columns: ``parent_conv_id``, the name of
    the node one turn above; ``n_convs``, the conversations that begin so;
    ``n_children``; ``n_leaves`` below or at the node; ``saved_tokens``, the
    characters of repeated turns that need no second processing when the
    subtree's common beginnings are shared; and ``ends_sha256``, a digest of
    the ids of the conversations that end here, in order.

    Conversations without turns end at the root.  Rows with a null ``conv_id``
    belong to no conversation.  Without conversations there is no root.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    everyone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    root = everyone.select("conv_id", F.lit(0).cast("long").alias("depth"), F.md5(F.lit("")).alias("value"), F.lit(0).cast("long").alias("chars"))
    rows = stored(root.unionByName(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), (F.col("position") + 1).cast("long").alias("depth"), content.alias("value"), F.length(text).cast("long").alias("chars"))), "turns")
    steps = (rows.agg(F.max("depth")).first()[0] or 0).bit_length()

    join_names = lambda a, b: F.md5(F.concat(a, b))  # null if one is
    named = _carried(rows, steps, join_names, F.md5(F.lit("")))
    path = stored(named.select("conv_id", "depth", join_names(F.col("carried"), F.col("value")).alias("node"), "chars"), "paths")
    nodes = stored(path.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                            F.count(F.lit(1)).alias("n_convs"), F.first("chars").alias("chars")), "nodes")
    above = path.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    linked = stored(nodes.join(above, ["conv_id", "depth"], "left"), "links")
    children = linked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    known = stored(linked.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "children")

    # Each node's own share stands once, on the path of the conversation that names it.
    own = F.struct(F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
                   ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    nothing = F.struct(F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    shares = stored(path.select("conv_id", "depth", "node").join(known.select("conv_id", "depth", own.alias("value")), ["conv_id", "depth"], "left")
                    .withColumn("value", F.coalesce("value", nothing)), "shares")

    def add(a: Column, b: Column) -> Column:
        part = lambda c, f: F.coalesce(c[f], F.lit(0))
        return F.struct(*((part(a, f) + part(b, f)).alias(f) for f in ("leaves", "saved")))

    totals = (_carried(shares, steps, add, nothing, from_end=True).select("node", add(F.col("value"), F.col("carried")).alias("total"))
              .groupBy("node").agg(F.sum("total.leaves").alias("n_leaves"), F.sum("total.saved").alias("saved_tokens")))
    last = path.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = _id_digests(path.join(last, ["conv_id", "depth"]).select("node", "conv_id"))
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (known.join(totals, "node").join(ends, "node", "left").join(names, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _id_digests(members: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: digest of its ids in order, joined by commas.

    A node may have any number of ids.  They are sorted in ranges and joined to
    long texts there, so that one task has to read only few rows of a node.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []

        def done() -> Iterator[pa.RecordBatch]:
            if ids:
                yield pa.RecordBatch.from_pydict({"node": [node], "first": [ids[0]], "ids": [",".join(map(str, ids))]})

        for batch in batches:
            for n, i in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if n != node or len(ids) == CHUNK_IDS:
                    yield from done()
                    node, ids = n, []
                ids.append(i)
        yield from done()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            out = {"node": [], "ends_sha256": []}
            for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if n != node:
                    if sha:
                        out["node"].append(node)
                        out["ends_sha256"].append(sha.hexdigest())
                    node, sha = n, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(ids.encode())
            yield pa.RecordBatch.from_pydict(out, pa.schema([("node", pa.string()), ("ends_sha256", pa.string())]))
        if sha:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [sha.hexdigest()]})

    ranges = members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ranges.mapInArrow(join, "node string, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node string, ends_sha256 string")
