"""A manifest of a dataset: one digest for all rows, and a proof for each row that it belongs to them.

Rows are leaves of one tree for each group.  Every eight neighbours become one node, named by the digest of their
digests, until one node is left; the trees' tops are joined in the same way under one root.  The manifest keeps, for
every node, a record from its digest to its children's digests.  Requests for leaves start at the root together and go
down by the digits of their rank: at each node they read its record, follow the child that the digit names and note
the others.  What was noted, turned round, is the proof from the leaf up.  Requests below one node travel as one row
until they part, so the top of the tree is no busy key and work stays in proportion to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.session import checkpoint_dir
from orrery.sources.sinks import write_table

FANOUT = 8
PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition's number above these
PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns: ``-`` for a null, else the value's UTF-8 length, ``:`` and the value."""
    def field(c):
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def document_digest(text: str | Column = "text") -> Column:
    """The digest of a document's columns, with ``text`` as its text."""
    return row_digest("doc_id", "source", "lang", "n_chars", text)


def in_places(rows: DataFrame, tree: str, order: list[Column]) -> DataFrame:
    """``rows`` plus ``place`` (from 0, in ``order`` within each ``tree``) and ``size``, the tree's number of rows.

    Rows are dealt by range, so a tree that holds most of them is spread over many tasks.  They are checkpointed
    because the ranges are sampled anew whenever they are computed again.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (rows.repartitionByRange(parts, F.col(tree), *order).sortWithinPartitions(F.col(tree), *order)
             .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
             .withColumn("_part", F.shiftright("_at", PARTITION_BITS)))
    runs = dealt.groupBy(tree, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(tree)
    before = F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select(tree, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(whole).alias("size"))
    return (dealt.join(starts, [tree, "_part"]).withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_shift"))


def _height(size: str, tallest: int) -> Column:
    """Levels above the leaves of a tree with ``size`` of them."""
    return sum((F.col(size) > FANOUT ** k).cast("int") for k in range(tallest)) if tallest else F.lit(0)


def _parent(place: str = "place") -> Column:
    return F.expr(f"{place} div {FANOUT}")


@dataclass(frozen=True)
class Forest:
    """Records of every level above the leaves, lowest first, and one row (tree, top, height) for each tree."""

    records: list[DataFrame]
    tops: DataFrame


def build_forest(leaves: DataFrame, folder: str) -> Forest:
    """Write the records above ``leaves`` (tree, place, size, digest) to ``folder``, one table for each level."""
    widest = leaves.agg(F.max("size")).first()[0] or 0
    tallest = 0
    while FANOUT ** tallest < widest:
        tallest += 1
    level = leaves.select("tree", "place", "size", "digest")
    finished = [level.where("size = 1")]
    records = []
    for k in range(tallest):
        children = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
        runs = (level.where(F.col("size") > FANOUT ** k).groupBy("tree", "size", _parent().alias("place"))
                .agg(children.alias("children")).withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        level = write_table(runs, f"{folder}/level-{k + 1}")
        records.append(level.select("digest", "children"))
        finished.append(level.where(F.col("size") <= FANOUT ** (k + 1)).select(finished[0].columns))
    tops = finished[0]
    for more in finished[1:]:
        tops = tops.union(more)
    return Forest(records, tops.select("tree", F.col("digest").alias("top"), _height("size", tallest).alias("height")))


def _asked(requests: DataFrame, height: int) -> list[DataFrame]:
    """The nodes (tree, place) above the requests, one table for each level from the leaves' parents up."""
    found = []
    below = requests
    for _ in range(height):
        below = below.select("tree", _parent().alias("place")).distinct()
        found.append(below)
    return found


def descend(requests: DataFrame, forest: Forest, above: DataFrame | None = None) -> DataFrame:
    """``requests`` (tree, place and columns of their own) plus ``top``, their tree's top, and ``path``.

    ``path`` has one entry for each level, from the top down: the digests of the other children before and after.
    ``above`` (tree, path) holds paths that lead to the tops of the trees.
    """
    at = forest.tops.withColumn("path", F.array().cast(PATH)) if above is None else forest.tops.join(above, "tree")
    at = at.select("tree", F.lit(0).cast("long").alias("place"), "top", "height", F.col("top").alias("node"), "path")
    asked = [requests, *_asked(requests, len(forest.records))]
    digit = (F.col("place") % FANOUT).cast("int")
    others = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                      F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"))
    for k in range(len(forest.records), 0, -1):
        stored = forest.records[k - 1].dropDuplicates(["digest"]).withColumnRenamed("digest", "node")
        parents = at.join(stored, "node", "left").withColumnRenamed("place", "_up")
        at = asked[k - 1].withColumn("_up", _parent()).join(parents, ["tree", "_up"])
        inside = F.col("height") >= k  # less tall trees wait at their top
        at = (at.withColumn("path", F.when(inside, F.concat("path", F.array(others))).otherwise(F.col("path")))
              .withColumn("node", F.when(inside, F.col("children")[digit]).otherwise(F.col("node")))
              .drop("_up", "children"))
    if not forest.records:
        at = requests.join(at.drop("place"), "tree")
    return at.drop("height", "node")


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest leads to by a proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def with_proofs(leaves: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """``leaves`` plus ``subroot`` (of their group), ``root`` (of all) and ``proof``, the way from the leaf to the root.

    ``leaves`` has a column ``digest``.  Leaves of a group stand in ``order``, nulls first and ties by digest; groups
    stand in the order of their names, null first.  Equal rows are leaves of their own.  A lone leaf is its group's
    subroot, and a lone subroot the root.  Without leaves there are no rows.  Records are written to ``folder``.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    placed = in_places(named, "tree", [*map(F.col, order), F.col("digest")])
    forest = build_forest(placed, f"{folder}/groups")
    groups = forest.tops.select(F.lit("").alias("tree"), F.col("tree").alias("group_tree"), F.col("top").alias("digest"))
    groups = in_places(groups, "tree", [F.col("group_tree")])
    upper = build_forest(groups, f"{folder}/top")
    above = descend(groups, upper).select(F.col("group_tree").alias("tree"), "path")
    found = descend(placed, forest, above)
    root = upper.tops.first()
    return (found.withColumn("proof", F.reverse("path")).withColumn("root", F.lit(root and root["top"]).cast("string"))
            .withColumnRenamed("top", "subroot").drop("tree", "place", "size", "path"))


def verified(proofs: DataFrame, received: str) -> DataFrame:
    """``proofs`` plus ``folded_root``, where the digest of a row as ``received`` leads, and whether that is the root.

    A null in ``received`` stands for the recorded digest.
    """
    checked = proofs.withColumn("folded_root", folded(F.coalesce(received, "digest"), "proof"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
