"""Sample a corpus to match target weights over a hierarchy of domains, languages and sources.

The token budget is allocated top-down. Each node is capped at the capacity of its leaves, and any
excess is redistributed to its siblings; only when they are all exhausted does it go to the parent's
siblings. Each leaf then fills its budget with full epochs plus a prefix of one more, in an order
determined by the seed. Everything runs in the JVM, and no leaf requires a full sort.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import pack_rows, unpack_rows
from tallyhouse.llm.staging import join_lookup, materialize_with_metrics, materialize
from tallyhouse.llm.text import word_count
from tallyhouse.operators.joins import lookup

_DIGIT_BITS = 8
_MOST_SORTED_ROWS = 100_000


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture hierarchy.

    Attributes:
        key: Column or expression that gives each row's node name. Null is a valid name.
        weights: Weight of each name relative to its siblings. Weights need not sum to 1.
        default: Weight for names not in ``weights``. Use 0 to exclude them.
    """

    key: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min((self.default, *self.weights.values())) < 0:
            raise ValueError("weights cannot be negative")

    @property
    def name(self) -> Column:
        return (F.col(self.key) if isinstance(self.key, str) else self.key).cast(
            "string"
        )

    def weight_of(self, name: Column) -> Column:
        entries = (
            F.lit(part) for key, value in self.weights.items() for part in (key, value)
        )
        weights = F.create_map(*entries).cast("MAP<STRING, DOUBLE>")
        return F.coalesce(weights[name], F.lit(float(self.default)))


@dataclass(frozen=True)
class MixtureRecipe:
    """Configuration for a data mixture.

    Attributes:
        levels: Levels of the hierarchy, from the top down.
        total_tokens: Token budget. Defaults to the number of tokens in the corpus.
        max_epochs: Maximum number of times a document may be sampled.
        seed: Seed for the shuffle order of each epoch.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a recipe needs a level, an epoch and a budget of 0 or more"
            )


def sample_mixture(
    docs: DataFrame,
    recipe: MixtureRecipe,
    *,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``epoch``, ``n_tokens`` and ``draw``.

    Epochs start at 0, and sorting by ``epoch`` and ``draw`` gives the seeded order. A document is
    included in full if it starts within its leaf's budget, so a leaf overshoots by less than the
    length of its last document. ``tokens`` is the per-row token count, by default the word count.

    Rows with no tokens, such as null or empty texts, are never sampled. Duplicate rows each count
    towards the budget and are sampled together, since they tie in the sort order. Null ids and
    names are treated as ordinary values. If the corpus is too small, all of it is used
    ``max_epochs`` times; an empty corpus yields no rows. Other columns pass through unless they
    share a name with an output column.
    """
    token_count = word_count(F.col(text_col)) if tokens is None else tokens.cast("long")
    packed = pack_rows(
        docs,
        leaf=F.array(*(level.name for level in recipe.levels)),
        ticket=F.xxhash64(id_col, text_col),
        tokens=F.greatest(token_count, F.lit(0)),
    )
    candidates = materialize(packed.drop("row")).filter("tokens > 0")
    leaves = materialize(
        candidates.groupBy("leaf").agg(F.sum("tokens").alias("available"))
    )
    leaf_epochs = materialize_with_metrics(
        compute_leaf_budgets(leaves, recipe).selectExpr(
            "leaf",
            "budget DIV available AS whole_epochs",
            "budget % available AS wanted",
        )
    )
    cutoffs = _find_cutoff_draws(
        join_lookup(candidates, leaf_epochs, ["leaf"], hot_in=candidates), recipe.seed
    )
    quotas = materialize_with_metrics(
        lookup(leaf_epochs.read().drop("wanted"), cutoffs, ["leaf"])
    )

    in_partial_epoch = _seeded_draw(recipe.seed, "whole_epochs") <= F.col("last_draw")
    num_epochs = F.col("whole_epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    epoch_indices = F.when(
        (num_epochs > 0) & (F.col("tokens") > 0), F.sequence(F.lit(0), num_epochs - 1)
    )
    docs_with_quotas = join_lookup(packed, quotas, ["leaf"], hot_in=candidates)
    return unpack_rows(
        docs_with_quotas.withColumn("epoch", F.explode(epoch_indices)),
        {
            "epoch": F.col("epoch").cast("int"),
            "n_tokens": F.col("tokens"),
            "draw": _seeded_draw(recipe.seed, "epoch"),
        },
    )


def compute_leaf_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Add a ``budget`` to each ``(leaf, available)`` row; ``leaf`` is an array of node names."""
    total_tokens = recipe.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("available")).first()[0] or 0
    for depth, level in enumerate(recipe.levels):
        leaves = leaves.filter(level.weight_of(F.col("leaf")[depth]) > 0)

    allocations = None
    for depth, level in enumerate(recipe.levels):
        nodes = (
            leaves.groupBy(F.slice("leaf", 1, depth + 1).alias("node"))
            .agg(F.sum("available").alias("available"))
            .withColumn("parent", F.slice("node", 1, depth))
            .withColumn("weight", level.weight_of(F.col("node")[depth]))
            .withColumn("capacity", F.col("available") * recipe.max_epochs)
        )
        if allocations is None:
            nodes = nodes.withColumn("pool", F.lit(total_tokens).cast("long"))
        else:
            parent_budgets = allocations.selectExpr("node AS parent", "budget AS pool")
            nodes = lookup(nodes, parent_budgets, ["parent"])
        allocations = _allocate_budget(nodes)
    return allocations.selectExpr("node AS leaf", "available", "budget")


def _allocate_budget(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``pool`` by weight, exact to the token and capped at each capacity.

    Uses water-filling: siblings are ordered by capacity-to-weight ratio, and a node is exhausted if
    its share of the budget left by earlier siblings would exceed its capacity. The remaining nodes
    split the rest.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.expr("capacity / weight"), "node")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(amount: Column | str) -> Column:
        return F.coalesce(F.sum(amount).over(preceding_window), F.lit(0))

    remaining_weight = F.sum("weight").over(sibling_window) - sum_preceding("weight")
    weighted_budget = (F.col("pool") - sum_preceding("capacity")) * F.col("weight")
    is_exhausted = F.col("exhausted")
    active_weight = F.when(~is_exhausted, F.col("weight"))
    remaining_budget = F.col("pool") - F.sum(
        F.when(is_exhausted, F.col("capacity")).otherwise(0)
    ).over(sibling_window)

    def cumulative_share(weight: Column) -> Column:
        return F.round(
            remaining_budget * (weight / F.sum(active_weight).over(sibling_window))
        ).cast("long")

    share = cumulative_share(
        F.sum(active_weight).over(ordered_window)
    ) - cumulative_share(sum_preceding(active_weight))
    return (
        nodes.withColumn(
            "exhausted", weighted_budget >= F.col("capacity") * remaining_weight
        )
        .withColumn("budget", F.least("capacity", F.when(~is_exhausted, share)))
        .select("node", "available", "budget")
    )


def _find_cutoff_draws(candidates: DataFrame, seed: int) -> DataFrame:
    """Return ``(leaf, last_draw)``, the draw at which each partial epoch reaches ``wanted`` tokens.

    Uses radix selection: each pass sums tokens by one more byte of the draw and keeps only the
    bucket containing the cutoff, until that bucket is small enough to sort.
    """
    remaining = candidates.filter("wanted > 0").select(
        "leaf", "tokens", "wanted", _seeded_draw(seed, "whole_epochs").alias("draw")
    )
    for shift in range(64 - _DIGIT_BITS, 0, -_DIGIT_BITS):
        cutoff_buckets = materialize_with_metrics(
            _find_cutoff_buckets(remaining, shift), F.max("size").alias("largest")
        )
        remaining = materialize(
            join_lookup(
                remaining.drop("wanted"), cutoff_buckets, ["leaf"], hot_in=remaining
            )
            .filter(F.shiftright("draw", shift) == F.col("bucket"))
            .select("leaf", "tokens", "wanted", "draw")
        )
        if (cutoff_buckets.metrics["largest"] or 0) <= _MOST_SORTED_ROWS:
            break
    return _find_cutoff_buckets(remaining, 0).selectExpr("leaf", "bucket AS last_draw")


def _find_cutoff_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Return each leaf's cutoff ``bucket`` and the number of tokens still ``wanted`` from it."""
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("bucket")
    ) - F.col("tokens")
    return (
        candidates.groupBy(
            "leaf", "wanted", F.shiftright("draw", shift).alias("bucket")
        )
        .agg(F.sum("tokens").alias("tokens"), F.count("*").alias("size"))
        .withColumn("wanted", F.col("wanted") - preceding_tokens)
        .filter("wanted > 0 AND wanted <= tokens")
        .select("leaf", "bucket", "wanted", "size")
    )


def _seeded_draw(seed: int, epoch_col: str) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), F.col(epoch_col).cast("long"), "ticket")
