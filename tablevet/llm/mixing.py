"""A training mix with target weights at every level of a tree of sources.

The token budget flows from the root of the tree to its leaves.  Each node divides its share
among its children by weight; a child that cannot use its part leaves it to its siblings,
and only what a whole family cannot use returns to the level above.  Every leaf then supplies
the first documents, up to its budget, of a seeded order that starts anew each epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablevet.llm.common import stored, text_or_empty

#: Leading bits of the seeded order by which the tokens of a leaf are summed before any sorting.
ORDER_BITS = 12


def _divide(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Budgets of all children whose parents have one (column `above`).

    A level l exists at which every child gets min(capacity, weight * l) and the parent's
    budget is used up; children in order of capacity / weight fill up one after another.
    """
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    by_need = family.orderBy(F.expr("capacity / weight"), "name")
    up_to = by_need.rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum("capacity").over(up_to), F.lit(0.0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("above") - filled) / open_weight
    return (nodes.withColumn("level", level)
            .withColumn("enough", F.max(F.when(F.expr("capacity / weight >= level"), F.col("level"))).over(family))
            .withColumn("budget", F.coalesce(F.least("capacity", F.col("weight") * F.col("enough")), F.col("capacity")))
            .drop("level", "enough"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """(levels, budget) per leaf, given (levels, capacity).

    `weights` gives, for each level, the weight of a value among its siblings; others have
    weight 1, and a weight of 0 leaves a branch out.  The tables here have one row per node
    of the tree.
    """
    above = None
    for depth, level in enumerate(levels, 1):
        path = levels[:depth]
        own = weights.get(level) or {}
        weight = F.lit(1.0)
        for value, w in own.items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        nodes = leaves.groupBy(path).agg(F.sum("capacity").cast("double").alias("capacity")).withColumn("weight", weight)
        nodes = nodes.where("weight > 0 and capacity > 0").withColumn("name", F.col(level))
        nodes = (nodes.withColumn("above", F.lit(float(budget))) if above is None
                 else nodes.join(above, path[:-1]))
        above = _divide(nodes, path[:-1]).select(*path, F.col("budget").alias("above"))
    return above.withColumnRenamed("above", "budget")


def mix(docs: DataFrame, levels: dict[str, F.Column], weights: dict[str, dict[str, float]],
        budget_share: float = 1.0, epochs: int = 2, seed: int = 17) -> DataFrame:
    """The rows of `docs` that make up the mix, a row once for each epoch that takes it.

    `levels` names the levels from the root down and how to read them off a document; a null
    there is a branch of its own, called "unknown".  The budget is `budget_share` times the
    words of all documents.  A leaf supplies at most `epochs` times its own words, and takes
    whole documents while its budget is not reached, so it exceeds it by less than one.
    Documents without words are free and stay out.  Equal rows take equal places in the order
    and come and go together.  An empty table gives an empty mix.
    """
    names = [f"_mix_{k}" for k in levels]
    rename = dict(zip(levels, names))
    words = F.size(F.filter(F.split(text_or_empty(), r"[ \t-\r]+"), lambda w: w != "")).cast("double")
    keyed = docs.withColumns({
        **{rename[k]: F.coalesce(v.cast("string"), F.lit("unknown")) for k, v in levels.items()},
        "_mix_text": F.xxhash64(text_or_empty())})
    place = ["_mix_id", "_mix_text"]
    keyed = keyed.withColumn("_mix_id", F.xxhash64(F.lit(seed), "doc_id", "_mix_text"))
    sizes = stored(keyed.select(*names, *place, words.alias("tokens")).where("tokens > 0"), "mix-sizes")
    leaves = sizes.groupBy(names).agg((F.sum("tokens") * epochs).alias("capacity"))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0.0
    budgets = leaf_budgets(leaves, names, {rename[k]: w for k, w in weights.items()}, budget_share * total)
    turns = sizes.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))).withColumn(
        "at", F.xxhash64(F.lit(seed), "epoch", *place))
    turns = turns.withColumn("part", F.shiftrightunsigned("at", 64 - ORDER_BITS))
    # Sum the parts of the order first: only the part in which a leaf's budget ends is sorted.
    parts = turns.groupBy(*names, "epoch", "part").agg(F.sum("tokens").alias("held"))
    before = F.sum("held").over(Window.partitionBy(*names).orderBy("epoch", "part")) - F.col("held")
    parts = parts.withColumn("before", before).join(budgets, names).where("before < budget")
    chosen = turns.join(parts, [*names, "epoch", "part"])
    whole = chosen.where("before + held <= budget").select("epoch", *place)
    ends = chosen.where("before + held > budget")
    own = Window.partitionBy(*names, "epoch", "part").orderBy("at")
    cut = (ends.groupBy(*names, "epoch", "part", "at", *place, "before", "budget").agg(F.sum("tokens").alias("tokens"))
           .withColumn("start", F.col("before") + F.sum("tokens").over(own) - F.col("tokens"))
           .where("start < budget").select("epoch", *place))
    takes = whole.unionByName(cut).groupBy(place).agg(F.collect_set("epoch").alias("_mix_epochs"))
    return (keyed.join(takes, place).withColumn("_mix_epoch", F.explode("_mix_epochs"))
            .select(*docs.columns))
