"""Mix sources to target weights.

The sources of a corpus form a tree (domain, then language, then source).  A
budget of tokens flows down from the root: the children of a node share its
budget by weight.  A child that holds too little takes all it has, and its
shortage goes to its siblings first; only when a whole branch runs out does
the rest pass to the branches beside it.  Each source then fills its budget
from seeded epochs: whole passes over its documents, then the first documents
of one more pass in an order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiplens.llm.frames import order_key, prefix_cuts, stored, table

LEVELS = ("domain", "lang", "source")

#: Target shares of the training mix; a level without weights is shared by the tokens each node holds.
TARGET_WEIGHTS: Mapping[str, Mapping[str, float]] = {
    "domain": {"prose": 0.95, "tables": 0.05},
    "lang": {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15},
}


def domain_of(text: Column) -> Column:
    """``tables`` for text laid out in cells, else ``prose``."""
    return F.when(F.contains(text, F.lit(" | ")), "tables").otherwise("prose")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    given = weights.get(level)
    if not given:
        return F.col("held")
    column = F.lit(1.0)
    for value, weight in given.items():
        column = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(column)
    return column


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 share: float, max_epochs: int) -> DataFrame:
    """``leaves`` (the levels and ``held`` tokens, a row each) with ``budget`` in tokens.

    The root's budget is ``share`` of all tokens.  A node can give at most
    ``max_epochs`` times the tokens below it, those below a weight of 0 left
    out.  Values without a weight on a level that has some weigh 1.
    """
    barred = [_weight(level, weights) <= 0 for level in levels if weights.get(level)]
    given = F.when(reduce(Column.__or__, barred, F.lit(False)), 0.0).otherwise(F.col("held") * F.lit(float(max_epochs)))
    leaves = leaves.withColumn("room", given)
    budgets = leaves.agg((F.sum("held") * F.lit(float(share))).alias("budget"))
    for depth in range(1, len(levels) + 1):
        above, here = list(levels[:depth - 1]), list(levels[:depth])
        nodes = (leaves.groupBy(*here).agg(F.sum("held").cast("double").alias("held"), F.sum("room").alias("room"))
                 .withColumn("weight", _weight(levels[depth - 1], weights)))
        nodes = nodes.join(budgets, above) if above else nodes.crossJoin(F.broadcast(budgets))
        # Children in the order in which a rising level fills them: the level is the highest that any of them sees.
        by_fill = Window.partitionBy(*above).orderBy(F.try_divide("room", "weight"), levels[depth - 1])
        filled = F.coalesce(F.sum("room").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        budgets = (nodes.withColumn("level", F.try_divide(F.col("budget") - filled, open_weight))
                   .withColumn("level", F.max("level").over(Window.partitionBy(*above)))
                   .select(*here, "held", F.coalesce(F.least("room", F.greatest(F.lit(0.0), F.col("weight") * F.col("level"))), F.lit(0.0)).alias("budget")))
        if depth < len(levels):
            budgets = budgets.drop("held")
    return budgets.withColumn("budget", F.floor(F.col("budget") + 1e-6)).withColumn("held", F.col("held").cast("long"))


def mix_documents(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
                  share: float = 1.0, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Choose documents so that each source fills its part of the token budget.

    ``docs`` needs ``doc_id`` and ``text``; ``levels`` names the tree's levels
    from the root down and how each is read from a row.  Returns the chosen rows
    with all their columns and ``epoch``, once for each epoch from 0 on that
    they are taken in.  Tokens are counted as words of the whole text.

    A null level value counts as an empty string.  Documents without words
    (null or empty text) cost nothing and come with every whole or begun pass.
    Rows with the same ``doc_id``, null too, are taken or left together.  A
    column already called ``epoch`` is replaced.  An empty table gives no rows.
    """
    names, docs = list(levels), docs.drop("epoch")
    leaf = F.to_json(F.struct(*[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()]))
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    digest = stored(docs.select("doc_id", leaf.alias("leaf"), tokens.alias("tokens")), "mixing-digest")
    leaves = (digest.groupBy("leaf").agg(F.sum("tokens").alias("held"))
              .select(F.from_json("leaf", ", ".join(f"`{n}` string" for n in names)).alias("node"), "held").select("node.*", "held"))
    budgets = leaf_budgets(leaves, names, weights, share, max_epochs).withColumn("leaf", F.to_json(F.struct(*names)))
    plan = stored(budgets.select(
        "leaf", F.coalesce(F.expr("budget div nullif(held, 0)"), F.lit(1)).alias("passes"),
        F.coalesce(F.expr("budget % nullif(held, 0)"), F.lit(0)).alias("rest")), "mixing-plan")
    keyed = digest.join(plan.select("leaf", "passes"), "leaf").withColumn("key", order_key(F.lit(seed), F.col("passes"), F.col("doc_id")))
    cuts = stored(prefix_cuts(keyed, plan, "leaf", "key", "tokens", "rest").select(F.struct("leaf", "passes", "cut").alias("_plan")), "mixing-cuts")
    begun = order_key(F.lit(seed), F.col("_plan.passes"), F.col("doc_id")) <= F.col("_plan.cut")
    last = (F.col("_plan.passes") - F.when(begun, 0).otherwise(1)).cast("int")
    return (docs.join(cuts, leaf == F.col("_plan.leaf")).withColumn("_last", last).where("_last >= 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_last")))).drop("_plan", "_last"))


def source_levels() -> dict[str, Column]:
    return {"domain": domain_of(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed to the target weights by domain, language and source."""
    mixed = mix_documents(table(spark, folder, "documents"), source_levels(), TARGET_WEIGHTS)
    return mixed.select("doc_id", domain_of(F.col("text")).alias("domain"), "lang", "source", "epoch")
