"""Merkle manifests: one digest vouches for a whole table, and each row can be checked alone.

Rows are the leaves of one tree per group; the roots of those trees are the
leaves of a tree above them.  A row's proof holds the digests beside its way to
the root, so a changed row is noticed without reading any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens.llm.frames import numbered, stored, table

#: A proof: for each level upwards, the digests of a node's run and the node's slot among them.
STEPS = "array<struct<slot: int, digests: array<string>>>"
LOWER_CASE = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of some values; lengths keep them apart, and a null differs from any value."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent_digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def fold_steps(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to, with every sibling taken from its proof."""
    def up(digest: Column, step: Column) -> Column:
        return parent_digest(F.transform(step["digests"], lambda d, slot: F.when(slot == step["slot"], digest).otherwise(d)))

    return F.aggregate(steps, leaf, up)


def sibling_digests(steps: Column) -> Column:
    """The proof's digests without those on the way itself, level by level, left to right."""
    return F.flatten(F.transform(steps, lambda step: F.filter(step["digests"], lambda d, slot: slot != step["slot"])))


def sibling_runs(nodes: DataFrame, arity: int) -> DataFrame:
    """The runs of siblings at one level, each as its parent: ``tree``, ``place``, ``width`` and the run's ``digests``.

    The node at slot zero works out where its siblings are and meets each by an
    equijoin, then speaks for its parent.  ``nodes`` has ``tree``, ``place``,
    ``width`` (the tree's nodes at this level) and ``digest``.
    """
    last = F.least(F.col("place") + (arity - 1), F.col("width") - 1)
    sought = (nodes.where((F.col("width") > 1) & (F.col("place") % arity == 0))
              .select("tree", "width", F.explode(F.sequence("place", last)).alias("place")))
    met = sought.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
    return (met.groupBy("tree", F.expr(f"place div {arity}").alias("place"), F.ceil(F.col("width") / arity).alias("width"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "digest")))["digest"].alias("digests")))


def grow(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level from the leaves up, and the root (``tree``, ``digest``) of every tree."""
    widest = leaves.agg(F.max("width")).first()[0] or 0
    nodes, levels, roots = leaves.select("tree", "place", "width", "digest"), [], None
    while True:
        done = nodes.where("width = 1").select("tree", "digest")
        roots = done if roots is None else roots.unionByName(done)
        if widest <= 1:
            return levels, stored(roots, "tree-roots")
        levels.append(stored(sibling_runs(nodes, arity), "tree-runs"))
        nodes = levels[-1].select("tree", "place", "width", parent_digest(F.col("digests")).alias("digest"))
        widest = -(-widest // arity)


def prove(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """``leaves`` with ``root`` of their tree and ``steps`` from there to the very top.

    ``above`` has ``tree``, ``root`` and the root's own ``steps``.  Proofs are
    handed down level by level, each to at most ``arity`` children.
    """
    runs = None
    for nodes in [*reversed(levels), leaves]:
        proved = nodes.where("width = 1").join(above, "tree")
        if runs is not None:
            upper = runs.select("tree", F.col("place").alias("_up"), F.col("digests").alias("_run"), "root", F.col("steps").alias("_steps"))
            step = F.struct((F.col("place") % arity).cast("int").alias("slot"), F.col("_run").alias("digests"))
            inner = (nodes.where("width > 1").withColumn("_up", F.expr(f"place div {arity}")).join(upper, ["tree", "_up"])
                     .withColumn("steps", F.concat(F.array(step), "_steps")).drop("_up", "_run", "_steps"))
            proved = proved.unionByName(inner)
        runs = proved
    return runs


def merkle_proofs(rows: DataFrame, group: str, order: Sequence[str], digest: str, arity: int = 16) -> DataFrame:
    """``rows`` with ``subroot`` of their group, ``root`` of the table and ``steps``, the proof that leads there.

    Each group's rows are leaves in ascending ``order``; ``digest`` names the
    column with their digests.  Groups follow each other by name, a null first.
    Columns already called ``subroot``, ``root`` or ``steps`` are replaced.

    A null in ``order`` comes first.  Rows equal in ``order`` are taken by
    digest, so repeated rows may swap places but never change the root.  An
    empty table gives no rows.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "steps")]
    held = stored(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{digest}`").alias("digest"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("-")).alias("tree"),
        *[F.col(f"`{c}`").alias(f"order{i}") for i, c in enumerate(order)]), "leaves")
    placed = numbered(held, "tree", [*[f"order{i}" for i in range(len(order))], "digest"], "place", few_groups=False)
    widths = stored(held.groupBy("tree").agg(F.count("*").alias("width")), "tree-widths")
    leaves = stored(placed.join(widths, "tree").select("row", "tree", "place", "width", "digest"), "placed-leaves")
    levels, subroots = grow(leaves, arity)
    ranked = (numbered(subroots.withColumn("all", F.lit(0)), "all", ["tree"], "place")
              .select(F.col("all").alias("tree"), F.col("tree").alias("name"), "place", F.lit(subroots.count()).cast("long").alias("width"), "digest"))
    ranked = stored(ranked, "subroots")
    upper_levels, top = grow(ranked, arity)
    nothing = F.from_json(F.lit("[]"), STEPS)
    above = prove(ranked, upper_levels, top.select("tree", F.col("digest").alias("root"), nothing.alias("steps")), arity)
    above = stored(above.select(F.col("name").alias("tree"), F.struct(F.col("digest").alias("subroot"), "root").alias("root"), "steps"), "subroot-proofs")
    return prove(leaves, levels, above, arity).select("row.*", "root.subroot", "root.root", "steps")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus manifest by source, and whether each document still leads to the root.

    For a fifth of the documents, chosen by a checksum of their id, the check is
    put to the test: their text is lower-cased first, which must show wherever
    it held a capital letter.
    """
    def leaf(text: Column) -> Column:
        return row_digest("doc_id", "source", "lang", "n_chars", text)

    text, chosen = F.col("text"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", leaf(text).alias("leaf"), F.when(chosen, leaf(F.translate(text, *LOWER_CASE))).alias("changed"))
    proofs = merkle_proofs(docs, "source", ["doc_id"], "leaf")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(sibling_digests(F.col("steps")), ""), 256).alias("proof_sha256"),
        fold_steps(F.coalesce("changed", "leaf"), F.col("steps")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
