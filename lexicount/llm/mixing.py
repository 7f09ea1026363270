"""Mix sources to target weights by Poisson replication.

A source with the share w of the wanted size and t of the present one is
repeated w / t times on average. Each document draws its own number of copies
from the Poisson distribution with that mean, by inverting the distribution at
a hash of its id, or of the whole row where the id is null: no document needs to
know of another, expected sizes meet the weights, and the same seed gives the
same mix on any cluster. The copies are then shuffled globally.

Everything is DataFrame work: two small aggregates by source, one join with
them, and one shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.llm.storage import stored

# A mean beyond this is drawn as a sum of independent draws with smaller means.
LARGEST_MEAN = 8.0
# Terms of the distribution that are told apart; at the largest mean, more
# copies have a chance below 1e-15.
TERMS = 48
SMOOTHING = 0.7


def source_rates(docs: DataFrame, source: str, size: Column, weights: Mapping[str, float] | None = None,
                 smoothing: float = SMOOTHING, growth: float = 1.0) -> DataFrame:
    """Mean number of copies by source: source, size, rate.

    Target shares are the given `weights` (a source that is not listed gets
    none) or, without them, the present shares raised to `smoothing`, which
    lifts small sources. `growth` is the wanted size of the mix relative to the
    input. A source without text keeps its documents once on average.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size.cast("double")).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(smoothing))
    else:
        listed = [v for name, w in weights.items() for v in (F.lit(name), F.lit(float(w)))]
        weight = F.coalesce(F.create_map(*listed)[F.col("source")] if listed else F.lit(None), F.lit(0.0))
    weighted = sizes.withColumn("weight", weight)
    # Sources with text share the wanted size; the totals are one row.
    totals = weighted.where("size > 0").agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    wanted = F.lit(growth) * F.col("all_size") * F.col("weight") / F.nullif("all_weight", F.lit(0.0))
    return weighted.join(F.broadcast(totals), F.lit(True), "left").select(
        "source", "size",
        F.when(F.col("size") > 0, F.coalesce(wanted / F.nullif("size", F.lit(0.0)), F.lit(0.0)))
        .otherwise(1.0).alias("rate"),
    )


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0 ** -53)


def with_distribution(rates: DataFrame) -> DataFrame:
    """Add `draws` and `chances`: the Poisson probabilities of at most 0, 1, 2 ... copies per draw."""
    mean = F.col("rate") / F.col("draws")
    chances = F.aggregate(
        F.sequence(F.lit(1), F.lit(TERMS)),
        F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto")),
        lambda acc, k: F.struct(
            (acc["p"] * mean / k).alias("p"),
            F.concat(acc["upto"], F.array(F.element_at(acc["upto"], -1) + acc["p"] * mean / k)).alias("upto"),
        ),
        lambda acc: acc["upto"],
    )
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN).cast("int"))
    return rates.withColumn("draws", draws).withColumn("chances", chances)


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, doc_id: str = "doc_id",
        source: str = "source", text: str = "text", copy: str = "copy", seed: int = 0,
        smoothing: float = SMOOTHING, growth: float = 1.0) -> DataFrame:
    """Documents repeated by their source's rate, in random order, with the number of the copy (from 1).

    All columns of `docs` stay; one named like `copy` is replaced. Documents
    without a source form a source of their own. Rows with the same id draw the
    same number of copies, and so do equal rows without an id.
    """
    kept = [c for c in docs.columns if c != copy]
    size = F.coalesce(F.char_length(F.col(text)), F.lit(0))
    # Written, so that its true size decides whether it is broadcast.
    rates = stored(with_distribution(source_rates(docs, source, size, weights, smoothing, growth)), "mix-rates")

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"))
    drawn = packed.join(rates, F.col(f"doc.`{source}`").eqNullSafe(F.col("source")))
    # Hashes skip nulls, so a row with an id draws by that alone.
    given = F.col(f"doc.`{doc_id}`")
    key = [given, F.when(given.isNull(), F.xxhash64(F.to_json("doc")))]
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda n, i: n + F.size(F.filter("chances", lambda p: p <= _uniform(*key, F.lit(seed), i))),
    )
    repeated = drawn.withColumn("copies", copies).where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("nth")
    )
    place = F.xxhash64(*key, F.lit(seed), F.lit("place"), F.col("nth"))
    shuffled = repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select("doc.*", F.col("nth").alias(copy))
