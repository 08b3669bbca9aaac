"""Mixing sources to target weights by Poisson replication, in built-in functions only.

A source's repetition rate is its target share of the output over its share of the input. Each
document is repeated a Poisson number of times with that mean, so one rule both thins and repeats.
The draw comes from a hash, and a retried task therefore gives the same rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnan,
    isnotnull,
    lit,
    octet_length,
    sequence,
    sha2,
    shiftright,
    sqrt,
    unhex,
    when,
    xxhash64,
)

from fundscope.llm.frames import (
    disambiguate_keys,
    unnest_input_columns,
    nest_input_columns,
)
from fundscope.operators.joins import salted_lookup
from fundscope.session import shuffle_partitions
from fundscope.storage import materialize

MAX_BROADCAST_STEPS = 1_000_000


def _source_key() -> Column:
    """A key of fixed size that also joins the null source with itself."""
    return coalesce(unhex(sha2(col("source").cast("string"), 256)), lit(b""))


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Rows of (source, size), where a document counts its UTF-8 bytes unless `size` says else."""
    measure = octet_length("text") if size is None else size
    sized = docs.select("source", coalesce(measure, lit(0)).alias("size"))
    return materialize(sized.groupBy("source").agg(F.sum("size").alias("size")))


def temperature_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Rows of (source, weight) that lift the small sources: 1 keeps the shares, 0 levels them."""
    return sizes.select("source", F.pow("size", exponent).alias("weight"))


def repetition_rates(
    sizes: DataFrame, weights: DataFrame, epochs: float = 1.0
) -> DataFrame:
    """Rows of (source, rate) that meet `weights` in an output of `epochs` times the input's size.

    Weights are relative, and several for one source add up. A source without a positive weight or
    size gets rate 0, and the weight of a source that has nothing to give goes to the others.
    """
    if epochs < 0:
        raise ValueError("epochs must not be negative")
    stacked = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = stacked.groupBy("source").agg(
        *(F.sum(c).alias(c) for c in ("size", "weight"))
    )
    gives = (col("size") > 0) & (col("weight") > 0) & ~isnan("weight")
    size, weight = sources.agg(F.sum("size"), F.sum(when(gives, col("weight")))).first()
    budget = epochs * float(size) / float(weight) if weight else 0.0
    rate = when(gives, lit(budget) * col("weight") / col("size")).otherwise(0.0)
    return sources.filter(isnotnull("size")).select("source", rate.alias("rate"))


def _poisson_cdf(rates: DataFrame) -> DataFrame:
    """Per source, the cumulative distribution `steps` from the count `least` on.

    It spans nine standard deviations, beyond which less lies than a 53-bit draw can resolve. Each
    term follows from the one before and they are scaled at the end, so no rate underflows.
    """
    margin = 9 * sqrt("rate")
    bounded = rates.withColumns(
        {
            "least": greatest(floor(col("rate") - margin), lit(0)),
            "most": ceil(col("rate") + margin + 12),
        }
    )
    sums = """
        aggregate(sequence(least + 1, most), named_struct('term', 1D, 'sums', array(1D)),
                  (so_far, k) -> named_struct(
                      'term', so_far.term * rate / k,
                      'sums', so_far.sums
                              || array(element_at(so_far.sums, -1) + so_far.term * rate / k)),
                  whole -> transform(whole.sums, part -> part / element_at(whole.sums, -1)))"""
    return bounded.select("source_key", "least", expr(sums).alias("steps"))


def _hash_to_unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 up to 1, in the same order."""
    return shiftright(hashed, 11) / lit(float(1 << 53)) + 0.5


def poisson_resample(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    numbered: bool = True,
    max_broadcast_steps: int = MAX_BROADCAST_STEPS,
) -> DataFrame:
    """Each row a Poisson number of times, with its source's rate as the mean, in random order.

    If `numbered`, adds copy_no, from 0, and shuffle_key. The partitions and their rows ascend by
    that key, so the order depends on the seed alone, and a document's copies lie far apart.

    A null source is a source like any other, and one without a positive rate gives no rows. The
    draw is seeded by doc_id. Rows that share an id, or a null one, are also seeded by their place
    in the input, so each has a count of its own and they spread over all partitions.
    """
    given = rates.filter(~isnan("rate")).groupBy(_source_key().alias("source_key"))
    means = given.agg(F.sum(col("rate").cast("double")).alias("rate")).filter(
        "rate > 0"
    )
    distributions = materialize(_poisson_cdf(means))
    draw = xxhash64(lit(seed), col("doc_id").cast("bigint"))
    rows = disambiguate_keys(
        nest_input_columns(docs, source_key=_source_key(), draw=draw), "draw"
    )
    if (
        distributions.agg(F.sum(F.size("steps"))).first()[0] or 0
    ) <= max_broadcast_steps:
        rows = rows.join(broadcast(distributions), "source_key")
    else:
        rows = salted_lookup(rows, distributions, "source_key", "draw")

    uniform = _hash_to_unit_interval(col("draw"))
    count = col("least") + F.size(F.filter("steps", lambda step: step <= uniform))
    copy_no = explode(when(count > 0, sequence(lit(0), count - 1)))
    copies = rows.select("row", "draw", copy_no.alias("copy_no")).select(
        "row", "copy_no", xxhash64("draw", "copy_no").alias("shuffle_key")
    )
    # The keys are uniform, so their ranges are known without the extra scan that orderBy makes.
    partitions = shuffle_partitions(docs.sparkSession)
    partition = (_hash_to_unit_interval(col("shuffle_key")) * partitions).cast("int")
    shuffled = copies.repartitionById(partitions, partition).sortWithinPartitions(
        "shuffle_key"
    )
    return (
        unnest_input_columns(shuffled, "copy_no", "shuffle_key")
        if numbered
        else unnest_input_columns(shuffled)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    exponent: float = 0.7,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """`replicate` the documents so that each source's expected share of the size is its weight.

    `weights` has rows of (source, weight). Without it, a source weighs its size to the power
    `exponent`. Null and empty texts have size 0 and are repeated at their source's rate.
    """
    sizes = source_sizes(docs, size)
    targets = temperature_weights(sizes, exponent) if weights is None else weights
    return poisson_resample(
        docs, repetition_rates(sizes, targets, epochs), seed, numbered
    )
