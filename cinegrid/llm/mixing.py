"""Mixing sources to target weights by hierarchical budgeting.

A token budget flows down a tree of domains, languages and sources by weight.
A branch that holds fewer tokens than its share gives what is left to its
siblings; only what they cannot use goes back to the level above. Unless a size
is asked for, the budget is the least that holds every document once, and short
branches are repeated towards their weight. Each leaf then contributes whole epochs and, of one more, the documents that come first
in that epoch's seeded order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrid.llm.words import saved

LEVELS = ("domain", "lang", "source")
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Mixture:
    """Target weights by level and value (1 where none is given), how often a
    document may be taken, and the size of the mixture as a share of the corpus
    (by default, what the weights need to leave no document out)."""

    domain: Column
    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    share: float | None = None
    max_epochs: int = 1
    seed: int = 1

    def weight(self, level: str) -> Column:
        given = self.weights.get(level, {})
        out = F.lit(1.0)
        for value, weight in given.items():
            out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
        return out


def _levels(mixture: Mixture) -> list[Column]:
    named = {"domain": mixture.domain, "lang": F.col("lang"), "source": F.col("source")}
    return [F.coalesce(column.cast("string"), F.lit("")).alias(level) for level, column in named.items()]


def leaf_columns(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """``doc_id``, the three levels (missing values form a branch of their own)
    and the tokens of each document: its words and one for its end."""
    tokens = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long") + 1
    return docs.select("doc_id", *_levels(mixture), tokens.alias("tokens"))


def spread(nodes: DataFrame, parents: list[str], weight: Column) -> DataFrame:
    """Share each parent's ``budget`` among its nodes by weight, none getting
    more than its ``supply``.

    With nodes in order of supply per weight, those before some node are used
    up and the rest is shared evenly; the right place is where that even level
    is highest.
    """
    nodes = nodes.withColumn("weight", weight).where("weight > 0")
    order = Window.partitionBy(*parents).orderBy(F.col("supply") / F.col("weight"), *LEVELS[: len(parents) + 1])
    used = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nodes = nodes.withColumn("level", (F.col("budget") - used) / sharing)
    level = F.max("level").over(Window.partitionBy(*parents))
    return nodes.withColumn("budget", F.least(F.col("supply").cast("double"), level * F.col("weight"))).drop("weight", "level")


def least_budget(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """The smallest ``budget`` from which ``spread`` gives every leaf its
    ``tokens`` at least once: on each level, the node with the most need per
    weight sets the level for its siblings."""
    nodes = leaves.withColumn("budget", F.col("tokens").cast("double"))
    for depth in range(len(LEVELS), 0, -1):
        parents = list(LEVELS[: depth - 1])
        nodes = nodes.withColumn("weight", mixture.weight(LEVELS[depth - 1]))
        nodes = nodes.withColumn("level", F.max(F.col("budget") / F.col("weight")).over(Window.partitionBy(*parents)))
        shared = F.least(F.col("supply").cast("double"), F.col("level") * F.col("weight"))
        nodes = nodes.groupBy(*parents).agg(F.sum("supply").alias("supply"), F.sum(shared).alias("budget"))
    return nodes.select("budget")


def leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Tokens to take from each leaf. ``leaves`` has the three levels and the
    ``tokens`` of each leaf."""
    leaves = leaves.withColumn("supply", F.col("tokens") * mixture.max_epochs)
    wanted = leaves
    for level in LEVELS:
        wanted = wanted.where(mixture.weight(level) > 0)
    total = least_budget(wanted, mixture) if mixture.share is None else leaves.agg((F.sum("tokens") * mixture.share).alias("budget"))
    budgets = None
    for depth, level in enumerate(LEVELS, 1):
        path = list(LEVELS[:depth])
        nodes = wanted.groupBy(*path).agg(F.sum("supply").alias("supply"), F.sum("tokens").alias("tokens"))
        nodes = nodes.crossJoin(F.broadcast(total)) if budgets is None else nodes.join(budgets, path[:-1])
        shared = spread(nodes, path[:-1], mixture.weight(level))
        budgets = shared.select(*path, "budget")
    return shared.select(*LEVELS, "tokens", "budget")


def epoch_order(seed: int) -> Column:
    """Place of a document in the seeded order of the leaf's last epoch."""
    return F.xxhash64("doc_id", F.lit(seed), "epochs")


def selection_plan(spark: SparkSession, units: DataFrame, mixture: Mixture) -> DataFrame:
    """Per leaf of a table as ``leaf_columns`` gives it: ``epochs`` to take in full, and the ``cutoff`` up to which the
    order of the next epoch is taken (null for none of it).

    A leaf may hold most of the corpus, so its order is not sorted as a whole:
    token sums over slices of the order find the one slice with the cutoff, and
    only its documents are put in order.
    """
    budgets = leaf_budgets(units.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), mixture)
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    budgets = budgets.withColumn("epochs", epochs).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
    budgets = saved(spark, budgets.select(*LEVELS, "epochs", "rest"), "mixing-budgets")

    ordered = units.join(budgets.where("rest >= 1"), list(LEVELS)).withColumn("place", epoch_order(mixture.seed))
    ordered = ordered.withColumn("slice", F.shiftright("place", 52))
    slices = ordered.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"), F.max("place").alias("end"))
    before = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("slice")) - F.col("tokens")
    slices = slices.withColumn("before", before).where("before < rest")
    whole = slices.where("before + tokens <= rest").select(*LEVELS, F.col("end").alias("place"))
    cut = slices.where("before + tokens > rest").select(*LEVELS, "slice", "before")
    running = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place"))
    part = ordered.join(cut, [*LEVELS, "slice"]).withColumn("reached", F.col("before") + running).where("reached <= rest")
    cutoffs = whole.union(part.select(*LEVELS, "place")).groupBy(*LEVELS).agg(F.max("place").alias("cutoff"))
    # Saved, the plan shows Spark its true size: one row a leaf, which is sent to
    # the documents; the documents never move.
    return saved(spark, budgets.select(*LEVELS, "epochs").join(cutoffs, list(LEVELS), "left"), "mixing-plan")


def copies_to_take(plan: DataFrame, units: DataFrame, seed: int) -> DataFrame:
    """Add ``copies`` to rows with ``doc_id`` and the three levels: how often
    the mixture holds the document, 0 for not at all."""
    more = F.coalesce((epoch_order(seed) <= F.col("cutoff")).cast("long"), F.lit(0))
    return units.join(plan, list(LEVELS), "left").withColumn("copies", F.coalesce(F.col("epochs") + more, F.lit(0))).drop("epochs", "cutoff")


def mix_sources(spark: SparkSession, docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Choose how often each document enters the training mixture.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``domain``, ``lang``,
    ``source``, ``tokens`` and ``copies``. Null levels form a branch named by
    the empty string, null texts count as one token, and repeated rows are
    taken or left together. The selected tokens stay within each leaf's budget;
    they fall short of it by less than the next document.
    """
    units = saved(spark, leaf_columns(docs, mixture), "mixing-documents")
    return copies_to_take(selection_plan(spark, units, mixture), units, mixture.seed)


def take_mixture(spark: SparkSession, docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The rows of the mixture with all their columns, each as often as the
    mixture holds it."""
    units = saved(spark, leaf_columns(docs, mixture), "mixing-documents")
    plan = selection_plan(spark, units, mixture)
    row = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", *_levels(mixture))
    taken = copies_to_take(plan, row, mixture.seed).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
