"""Merkle manifest of a dataset: a root digest, and a proof for every row.

Rows are the leaves of one hash tree per group; the groups' roots, in group
order, are the leaves of a last tree whose root stands for the whole dataset.
A row's proof lists the digests beside its path to the root, so anyone with the
row and its proof can recompute the root without the other rows.

Trees are built in blocks of ``2 ** BLOCK_LEVELS`` neighbouring nodes, one
grouping per ``BLOCK_LEVELS`` levels. Proofs come from pointer jumping: each node
holds the digests beside its way to an ancestor, first its parent. Joining the
table with itself doubles the distance of all ancestors at once and chains the
digests, so a tree of height h takes log2(h) joins. Inner nodes that no longer
lie on another node's way are dropped after each join, which leaves the leaves
to join with ever smaller tables.

Defined results: rows are ordered by key, then digest, nulls first; repeated rows
are leaves of their own; null keys and groups are values like others; an
empty table has no rows and no root; extra columns do not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from marigold.llm.tables import stored
from marigold.session import new_workspace

#: Levels of a tree built by one grouping: 1024 nodes come together at most.
BLOCK_LEVELS = 10
#: The tree over the groups' roots; groups are numbered from 0.
TOP = -1

NODE = "struct<tree:bigint,height:int,index:bigint>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: each value's size in bytes, a colon and the value as
    text; null values are a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, group: str | None, order: Sequence[str], path: str) -> DataFrame:
    """Add ``place``: 0, 1, ... within each group along ``order``, nulls first.

    Rows are sorted in ranges of about equal size, whatever the groups' sizes;
    only each range's row counts are added up in one place."""
    columns = [*([group] if group else []), *order]
    cut = rows.repartitionByRange(*[F.col(c).asc_nulls_first() for c in columns]).sortWithinPartitions(*columns)
    cut = stored(cut.withColumn("__at", F.monotonically_increasing_id()), path)
    cut = cut.withColumn("__range", F.shiftright("__at", 33))
    keys = ["__range", *([group] if group else [])]
    counts = cut.groupBy(*keys).agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(*keys[1:]).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias(f"{k}_") for k in keys], "__first", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_"))
    placed = cut.join(offsets, same)
    return placed.select(*rows.columns, (F.col("__before") + F.col("__at") - F.col("__first")).alias("place"))


def height_above(leaves: Column) -> Column:
    """Levels above the leaves of a tree: twice as many leaves need one more."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def blocks_of_levels(nodes: DataFrame) -> DataFrame:
    """(tree, top, block, leaf, level0, level1, ...) per block of neighbouring
    nodes of one height: ``level0`` holds their digests and ``leaf`` what they
    carry, each further level the digests one level higher."""
    block = F.shiftright("index", BLOCK_LEVELS).alias("block")
    members = F.array_sort(F.collect_list(F.struct("index", "digest", "leaf")))
    blocks = nodes.groupBy("tree", "top", block).agg(members.alias("members"))
    blocks = blocks.select("tree", "top", "block", F.col("members.leaf").alias("leaf"), F.col("members.digest").alias("level0"))
    for i in range(BLOCK_LEVELS):
        below = F.col(f"level{i}")
        runs = F.transform(F.sequence(F.lit(0), F.size(below) - 1, F.lit(2)), lambda at: digest(F.get(below, at), F.coalesce(F.get(below, at + 1), F.lit(""))))
        blocks = blocks.withColumn(f"level{i + 1}", runs)
    return blocks


def build_trees(leaves: DataFrame, path: str) -> DataFrame:
    """(tree, top, height, index, digest, before, after, leaf) for every node.

    ``leaves`` has tree, top (the tree's height), index, digest and leaf (what
    the leaf carries). ``before`` and ``after`` are the digests hashed
    together with the node's, empty if there are none."""
    carried = leaves.schema["leaf"].dataType
    highest = leaves.agg(F.max("top")).first()[0] or 0
    nodes, built = leaves, None
    for base in range(0, highest + 1, BLOCK_LEVELS):
        blocks = stored(blocks_of_levels(nodes), f"{path}/{base}")
        levels = [nodes_of_level(i, base, carried) for i in range(BLOCK_LEVELS)]
        rows = blocks.select("tree", "top", F.explode(F.concat(*levels)).alias("n")).select("tree", "top", "n.*").where("height <= top")
        built = rows if built is None else built.unionByName(rows)
        highest_digest = F.element_at(f"level{BLOCK_LEVELS}", 1).alias("digest")
        higher = blocks.where(F.col("top") >= base + BLOCK_LEVELS)
        nodes = higher.select("tree", "top", F.col("block").alias("index"), highest_digest, F.lit(None).cast(carried).alias("leaf"))
    return built


def nodes_of_level(level: int, base: int, carried: DataType) -> Column:
    """One level of a block as an array of nodes."""
    digests = F.col(f"level{level}")

    def node(own: Column, at: Column) -> Column:
        return F.struct(
            F.lit(base + level).alias("height"),
            (F.shiftleft("block", BLOCK_LEVELS - level) + at).alias("index"),
            own.alias("digest"),
            F.when(at % 2 == 1, F.get(digests, at - 1)).otherwise("").alias("before"),
            F.when(at % 2 == 0, F.coalesce(F.get(digests, at + 1), F.lit(""))).otherwise("").alias("after"),
            (F.lit(None).cast(carried) if level else F.get("leaf", at)).alias("leaf"),
        )

    return F.transform(digests, node)


def place_of(tree: Column, top: Column, height: Column, index: Column) -> Column:
    """A node's identity; the root of a group's tree is a leaf of the last one."""
    in_group = F.struct(tree.alias("tree"), height.alias("height"), index.alias("index"))
    as_leaf = F.struct(F.lit(TOP).alias("tree"), F.lit(0).alias("height"), tree.alias("index"))
    return F.when((height == top) & (tree != TOP), as_leaf).otherwise(in_group).cast(NODE)


def jump(ways: DataFrame, further: DataFrame) -> DataFrame:
    """Ways to an ancestor, prolonged by that ancestor's own way."""
    more = further.select(F.col("node").alias("__node"), F.col("up").alias("__up"), F.col("beside").alias("__beside"))
    joined = ways.join(more, F.col("up") == F.col("__node"), "left")
    longer = F.when(F.col("__node").isNull(), F.col("beside")).otherwise(F.concat("beside", "__beside"))
    return joined.select("node", F.coalesce("__up", "up").alias("up"), longer.alias("beside"), *[c for c in ways.columns if c not in ("node", "up", "beside")])


def ways_up(nodes: DataFrame) -> DataFrame:
    """(node, up, beside, tree, height, leaf): each node's way to its parent. The
    root of a group's tree is where its way in the last tree starts."""
    tree, top, height, index = (F.col(c) for c in ("tree", "top", "height", "index"))
    node, parent = place_of(tree, top, height, index), place_of(tree, top, height + 1, F.shiftright(index, 1))
    is_root = height == top
    beside = F.filter(F.array(F.struct("before", "after")), lambda _: ~is_root)
    return nodes.select(node.alias("node"), F.when(is_root, node).otherwise(parent).alias("up"), beside.alias("beside"), "tree", "height", "leaf")


def prove(leaves: DataFrame, group: str, key: str, digest_column: str) -> DataFrame:
    """``leaves`` with columns subroot, root and proof added.

    ``proof`` lists the steps from the leaf to the root: the text before and
    after the digest so far, hashed together with it (see ``fold``)."""
    work = new_workspace(leaves.sparkSession, "merkle")
    placed = numbered(leaves, group, [key, digest_column], f"{work}/ordered")
    sizes = placed.groupBy(F.col(group).alias("__group")).agg(height_above(F.count(F.lit(1))).alias("top"))
    trees = stored(numbered(sizes, None, ["__group"], f"{work}/groups").withColumnRenamed("place", "tree"), f"{work}/sizes")
    placed = placed.join(trees, F.col(group).eqNullSafe(F.col("__group")))
    placed = placed.select("tree", "top", F.col("place").alias("index"), F.col(digest_column).alias("digest"), F.struct(*leaves.columns).alias("leaf"))
    nodes = build_trees(placed, f"{work}/trees")

    subroots = stored(nodes.where("height = top").select(F.col("tree").alias("index"), "digest"), f"{work}/subroots")
    above = subroots.agg(height_above(F.count(F.lit(1)))).first()[0]
    last = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(above).alias("top"), "index", "digest", F.lit(None).cast("string").alias("leaf"))
    last = build_trees(last, f"{work}/top")
    root = last.where("height = top").select("digest").first()

    inner = ways_up(nodes).where(f"height > 0 and node.tree <> {TOP}").drop("leaf")
    table = stored(inner.unionByName(ways_up(last).where("up <> node").drop("leaf")), f"{work}/ways1")
    proofs = ways_up(nodes).where("height = 0").drop("height")
    tallest = (trees.agg(F.max("top")).first()[0] or 0) + above
    step = 1
    while step <= tallest:
        proofs = jump(proofs, table)
        step *= 2
        needed = table.where(f"tree = {TOP} or height % {step} = 0")
        table = stored(jump(needed, table), f"{work}/ways{step}")
    named = subroots.select(F.col("index").alias("tree"), F.col("digest").alias("subroot"))
    return proofs.join(named, "tree").select("leaf.*", "subroot", F.lit(root and root["digest"]).alias("root"), F.col("beside").alias("proof"))


def siblings(proof: Column) -> Column:
    """The digests of a proof, from the leaf's level to the root's, as one text."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda so_far, s: digest(s["before"], so_far, s["after"]))
