"""The tree of all beginnings that conversations share, with totals for each.

The tree is built by halving its height, as a van Emde Boas tree is laid out.  Every
sequence of turns is cut at half the height.  The upper parts make one tree and the
lower parts a forest for each of its cut points, named by a hash of what leads there.
All trees of one step are cut together, and equal parts become one, until each part
is a single turn: a node.  Then totals go up the same way: the forests' totals are
grafted onto the paths above their cut points, doubling the height each time.  So a
tree of height h takes about 2 log2(h) steps instead of h.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.runs import NOTHING_SHA256, joined_sha256, together
from lakeaudit.session import cut_lineage

NAME = "struct<a:bigint,b:bigint>"
TOTALS = ("n_leaves", "saved_tokens")


def _root() -> Column:
    return F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))


def _below(top: Column, turn: Column) -> Column:
    """The name of the node that ``turn`` leads to from ``top``."""
    return F.struct(top["a"].bitwiseXOR(turn["a"]).alias("a"), top["b"].bitwiseXOR(turn["b"]).alias("b"))


def _end(top: Column, turns: Column) -> Column:
    return F.aggregate(turns, top, _below)


def _path(top: Column, turns: Column) -> Column:
    """The names of all nodes that ``turns`` pass below ``top``."""
    none = F.array().cast(f"array<{NAME}>")
    return F.aggregate(turns, F.struct(top.alias("at"), none.alias("passed")), lambda s, turn: F.struct(
        _below(s["at"], turn).alias("at"), F.array_append(s["passed"], _below(s["at"], turn)).alias("passed")),
        lambda s: s["passed"])


def _sequences(conversations: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``conv_id, turns``: 128 bits for each turn's place, role and text, and its bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(64)).alias("head"), F.xxhash64(role, text).alias("a"),
                    F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).cast("bigint").alias("size"))
    rows = conversations.select("conv_id", turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda t, at: F.struct(
        F.xxhash64(at, t["a"]).alias("a"), F.xxhash64(at, t["b"]).alias("b"), t["size"].alias("size"))).alias("turns"))


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("top", "depth", "turns").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def _cut(parts: DataFrame, half: int) -> DataFrame:
    """Every part of more than ``half`` turns as two."""
    upper = F.slice("turns", 1, half)
    whole = F.struct("top", "depth", "turns", "n_convs", "conv_id")
    above = F.struct("top", "depth", upper.alias("turns"), "n_convs", "conv_id")
    below = F.struct(_end(F.col("top"), upper).alias("top"), (F.col("depth") + half).alias("depth"),
                     F.slice(F.col("turns"), F.lit(half + 1), F.size("turns")).alias("turns"), "n_convs", "conv_id")
    pieces = F.when(F.size("turns") > half, F.array(above, below)).otherwise(F.array(whole))
    return _merged(parts.select(F.explode(pieces).alias("part")).select("part.*"))


def _joints(parts: DataFrame, half: int) -> DataFrame:
    """``top, path``: each cut point and the nodes of the upper part that lead to it."""
    path = _path(F.col("top"), F.slice("turns", 1, half))
    return (parts.where(F.size("turns") > half).select(path.alias("path"))
            .groupBy(F.element_at("path", -1).alias("top")).agg(F.any_value("path").alias("path")))


def _graft(totals: DataFrame, joints: DataFrame) -> DataFrame:
    """Totals of the forests below ``joints`` added to every node above them."""
    forests = totals.groupBy("top").agg(*[F.sum(c).alias(c) for c in TOTALS])
    grafts = (forests.join(joints, "top")
              .select(F.explode("path").alias("name"), F.lit(None).cast(NAME).alias("top"), *TOTALS))
    return (totals.unionByName(grafts).groupBy("name")
            .agg(F.max("top").alias("top"), *[F.sum(c).alias(c) for c in TOTALS]))


def shared_beginnings(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations, the empty one included:
    ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256``.

    ``conversations`` has ``conv_id, turn, role, text``; turns of equal number, and
    those without one, which come first, follow each other by role and text.  Null
    roles and texts count as empty, rows without an id as one conversation.  ``ids``
    may name further conversations, which have no turns.  Without any conversation
    there are no rows.

    ``depth`` turns begin ``n_convs`` conversations, of which ``conv_id`` is the
    smallest; ``parent_conv_id`` is that of the beginning one turn shorter.
    ``n_leaves`` counts the beginnings at or below this one that nothing continues;
    ``saved_tokens`` are the bytes of text saved there by storing shared turns once.
    ``ends_sha256`` digests the ids of the conversations that end here, in ascending
    order and joined by commas.
    """
    sequences = cut_lineage(_sequences(conversations, ids))
    height = sequences.agg(F.max(F.size("turns"))).first()[0] or 0
    whole = sequences.where(F.size("turns") > 0).select(
        _root().alias("top"), F.lit(0).alias("depth"), "turns", F.lit(1).cast("bigint").alias("n_convs"), "conv_id")
    parts = cut_lineage(_merged(whole))
    halves = [1 << n for n in reversed(range((height - 1).bit_length()))] if height else []
    joints = {}
    for half in halves:
        joints[half] = _joints(parts, half)
        parts = cut_lineage(_cut(parts, half))

    turn = F.element_at("turns", 1)
    nodes = parts.select(_below(F.col("top"), turn).alias("name"), "top", (F.col("depth") + 1).alias("depth"),
                         "n_convs", "conv_id", ((F.col("n_convs") - 1) * turn["size"]).alias("saved_tokens"))
    children = nodes.groupBy(F.col("top").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, "name", "left").fillna(0, ["n_children"]))
    totals = nodes.select("name", "top", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), "saved_tokens")
    for half in reversed(halves):
        totals = cut_lineage(_graft(totals, joints[half]))

    # The root is no turn's node; its totals are those of the trees below it.
    members = sequences.select(F.lit(1).alias("n_convs"), "conv_id")
    top = totals.where(F.col("top") == _root()).select(F.lit(1).alias("n_children"), *TOTALS)
    root = (members.unionByName(top, allowMissingColumns=True)
            .agg(F.min("conv_id").alias("conv_id"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                                      for c in ("n_convs", "n_children", *TOTALS)]).where("n_convs > 0")
            .withColumns({"name": _root(), "top": F.lit(None).cast(NAME), "depth": F.lit(0),
                          "n_leaves": F.greatest("n_leaves", F.lit(1))}))
    tree = nodes.drop("saved_tokens").join(totals.drop("top"), "name").unionByName(root)
    parents = tree.select(F.col("name").alias("top"), F.col("conv_id").alias("parent_conv_id"))
    ends = sequences.select(_end(_root(), F.col("turns")).alias("name"), "conv_id",
                            F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("id"))
    digests = joined_sha256(together(ends, ["name"], ["conv_id"]), ["name"], "id", ",")
    return (tree.join(parents, "top", "left").join(digests, "name", "left")
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("sha256", F.lit(NOTHING_SHA256)).alias("ends_sha256")))
