"""Mixing sources to target weights, by budgets passed down a tree.

A tree of domains, languages and sources gets a token budget. Each node shares
its budget among its children by weight. A child that holds less than its share
takes all it has, and what it lacks goes to its siblings; only what a whole
subtree lacks goes to the subtrees beside it. Each leaf then repeats its
documents in whole epochs and takes the rest of its budget from the start of one
more, seeded, epoch.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.text import text_or_empty
from stratus.sources.stored import store
from stratus.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}
MAX_EPOCHS = 4.0
SEED = 17
BIN_BITS = 12
RESULTS = ("n_tokens", "copies")


def _weight(path: list[str], weights: dict[str, float]) -> Column:
    """A node's weight by its path ("bulk/en"), else by its name, else 1."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for x in chain(*((k, float(v)) for k, v in weights.items()))])
    return F.coalesce(F.try_element_at(table, F.concat_ws("/", *path)),
                      F.try_element_at(table, F.col(path[-1])), F.lit(1.0))


def _share(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split ``budget`` among siblings by ``weight``, none above its ``capacity``."""
    fill = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    siblings = Window.partitionBy(*parents)
    order = siblings.orderBy("fill", "weight", "capacity").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("capacity").over(order), F.lit(0.0))
    weights = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    level = F.try_divide(F.col("budget") - F.col("taken"), F.col("weights"))
    full = F.coalesce(F.col("fill") <= level, F.lit(False))
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    return (nodes.withColumn("fill", fill).withColumn("taken", taken).withColumn("weights", weights)
            .withColumn("full", full)
            .withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(
                F.coalesce(F.try_divide(rest * F.col("weight"), open_weight), F.lit(0.0))))
            .drop("fill", "taken", "weights", "full", "weight", "capacity"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, float],
                 budget: float | None, max_epochs: float) -> DataFrame:
    """The token budget of every leaf.

    ``leaves`` has the ``levels`` (no nulls) and ``tokens``. Without a ``budget``
    the mixture has as many tokens as the leaves together.
    """
    tree = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs))
    shared = tree.agg(F.sum("capacity").alias("capacity"), F.sum("tokens").cast("double").alias("tokens")).select(
        F.least("capacity", F.col("tokens") if budget is None else F.lit(float(budget))).alias("budget"))
    parents: list[str] = []
    for depth in range(len(levels)):
        path = levels[:depth + 1]
        nodes = tree.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.join(shared, parents) if parents else nodes.join(F.broadcast(shared))  # one row
        shared = _share(nodes.withColumn("weight", _weight(path, weights)), parents)
        parents = path
    return leaves.join(shared, levels)


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[str, float], budget: float | None = None,
                max_epochs: float = MAX_EPOCHS, seed: int = SEED, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The documents of the mixture, with ``n_tokens`` and ``copies`` added.

    ``levels`` names the tree's columns from the root down; nulls there count as
    "unknown". A token is a word, and a document without words counts as one.
    ``copies`` is how often the mixture holds the document: once per whole epoch
    of its leaf, and once more if it falls in the leaf's token prefix of the last
    epoch. The document in which that prefix ends belongs to it. Input columns
    called ``n_tokens`` or ``copies`` are replaced. Repeated rows stand together in
    an epoch and each count; no rows give no rows.
    """
    leaf = [f"__level{i}" for i in range(len(levels))]
    text = text_or_empty(F.col(text_column))
    name = F.coalesce(F.col(id_column).cast("string"), text)
    marked = docs.drop(*RESULTS).withColumns({
        **{n: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for n, c in zip(leaf, levels)},
        "n_tokens": F.size(F.split(F.trim(text), r"\s+")).cast("long"),
        "__order": F.shiftrightunsigned(F.xxhash64(F.lit(seed), name), 1)})
    rows = store(marked.select(*leaf, "n_tokens", "__order", F.shiftright("__order", 63 - BIN_BITS).alias("bin")),
                 "token-counts")
    bins = rows.groupBy(*leaf, "bin").agg(F.sum("n_tokens").alias("tokens"))
    budgets = store(leaf_budgets(bins.groupBy(*leaf).agg(F.sum("tokens").alias("tokens")),
                                 leaf, weights, budget, max_epochs)
                    .withColumn("__epochs", F.floor(F.col("budget") / F.col("tokens")))
                    .select(*leaf, "__epochs", (F.col("budget") - F.col("__epochs") * F.col("tokens")).alias("rest")),
                    "budgets")
    # Only the bin in which a leaf's prefix ends needs its documents in order.
    ends = (_running(bins, leaf, "bin").join(budgets, leaf)
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
            .select(*leaf, "bin", F.col("before").alias("skipped"), "rest"))
    last = (_running(rows.join(ends, [*leaf, "bin"]).groupBy(*leaf, "skipped", "rest", "__order")
                     .agg(F.sum("n_tokens").alias("tokens")), leaf, "__order")
            .where(F.col("skipped") + F.col("before") < F.col("rest"))
            .groupBy(*leaf).agg(F.max("__order").alias("__last")))
    plan = store(budgets.join(last, leaf, "left").select(*leaf, "__epochs", "__last"), "prefixes")
    copies = F.col("__epochs") + F.coalesce((F.col("__order") <= F.col("__last")).cast("long"), F.lit(0))
    return (marked.join(plan, leaf).withColumn("copies", copies).where("copies > 0")
            .select(*[c for c in docs.columns if c not in RESULTS], *RESULTS))


def _running(frame: DataFrame, leaf: list[str], order: str) -> DataFrame:
    """Add the tokens that stand ``before`` each row of its leaf."""
    earlier = Window.partitionBy(*leaf).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return frame.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def with_domain(docs: DataFrame, domains: dict[str, str] | None = None) -> DataFrame:
    """Add each source's ``domain``: the one that ``domains`` names, else the source's name without its final number.

    So the numbered parts of one collection share a domain. An existing ``domain`` is replaced.
    """
    source = text_or_empty(F.col("source"))
    domain = F.regexp_replace(source, r"[\W_]*\d+$", "")
    if domains:
        table = F.create_map(*[F.lit(x) for x in chain(*domains.items())])
        domain = F.coalesce(F.try_element_at(table, source), domain)
    return docs.withColumn("domain", domain)


def mix_documents(docs: DataFrame, domains: dict[str, str] | None = None) -> DataFrame:
    """Mix documents by domain, language and source to the default weights. Nulls there count as a value."""
    return mix_sources(with_domain(docs, domains), list(LEVELS), WEIGHTS)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mixture of all documents: which ones it holds, and how often."""
    return mix_documents(read_table(spark, base_dir, "documents")).drop("text")
