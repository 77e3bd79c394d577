"""Mix sources to target weights by Poisson resampling.

A source is upsampled if its target share exceeds its share of the corpus, and downsampled if it
is lower. Each document's copy count is sampled independently from a hash, so no source has to be
collected or ranked, and task retries are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.corpus import checkpoint_to_parquet, unpack_doc, text_or_empty
from orderlake.llm.expressions import let, deterministic_uniform
from orderlake.operators.joins import lookup
from orderlake.session import get_shuffle_partitions

# If a source's rate exceeds this, each document's copies are spread over tasks in ranges this size.
_COPIES_PER_TASK = 32


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, target ``share`` and ``rate`` (copies per document) of each ``source``.

    Shares are measured by ``size``, which defaults to text bytes, and the mix is ``epochs`` times
    as large as the corpus. ``weights`` are normalised to sum to 1 over the sources present, and
    omitted sources get weight 0. Without ``weights``, each source is weighted by its size to the
    power of 1 / ``temperature``. Null is treated as its own source. A source of size 0 gets share 0.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs must not be negative, nor temperature 0 or less"
        )
    size = F.octet_length(text_or_empty()) if size is None else size
    weight = (
        F.pow("size", 1 / temperature) if weights is None else _source_weight(weights)
    )
    sources = checkpoint_to_parquet(
        docs.groupBy("source")
        .agg(F.sum(size).alias("size"))
        .withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0))
    )
    # Sum as decimals so that the total does not depend on row order.
    totals = sources.agg(
        F.sum("size"), F.sum(F.col("weight").cast("decimal(38, 15)"))
    ).first()
    total_size, total_weight = (float(total or 0) for total in totals)
    share = F.col("weight") / (total_weight or 1)
    rate = F.when(share > 0, share * epochs * total_size / F.col("size")).otherwise(0.0)
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Replicate each document a Poisson number of times, with its source's ``rate`` as the mean.

    ``rates`` defaults to ``source_rates(docs)``. Copies are numbered from 0 in ``copy`` and sorted
    globally, across and within partitions, by the random key ``position``. Rows with a null ID or
    text are sampled normally. Rows with the same ID, text and source get the same sample.
    """
    rates = source_rates(docs) if rates is None else rates
    source_key = F.struct("source").alias("source")
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "source", text_or_empty()).alias(
        "identity"
    )
    sampled = lookup(
        docs.select(F.struct("*").alias("doc"), source_key, doc_hash),
        rates.where(F.col("rate") > 0).select(source_key, "rate"),
        "source",
        "inner",
    ).withColumn(
        "copies", poisson_quantile(F.col("rate"), deterministic_uniform("identity"))
    )

    n_partitions = get_shuffle_partitions(docs.sparkSession)
    copy_ranges = _split_copy_ranges(sampled)
    is_high_rate = F.col("rate") > _COPIES_PER_TASK
    if not rates.where(is_high_rate).isEmpty():
        repartitioned = copy_ranges.where(is_high_rate).repartition(
            n_partitions, "identity", "first"
        )
        copy_ranges = copy_ranges.where(~is_high_rate).unionByName(repartitioned)
    copies = copy_ranges.select(
        "doc", "identity", F.explode(F.sequence("first", "last")).alias("copy")
    )
    # Positions are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    return unpack_doc(
        copies.select(
            "doc", "copy", deterministic_uniform("identity", "copy").alias("position")
        )
        .repartitionById(n_partitions, (F.col("position") * n_partitions).cast("int"))
        .sortWithinPartitions("position")
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space, because the first ones underflow for a large ``mean``.
    The sum is truncated where the remaining tail probability is below 1e-16.
    """

    def make_state(count: Column, log_term: Column, prev_cdf: Column) -> Column:
        return F.struct(
            count.alias("count"), log_term.alias("log_term"), prev_cdf.alias("below")
        )

    def invert_cdf(target: Column) -> Column:
        def step(acc: Column, count: Column) -> Column:
            cdf = acc["below"] + F.exp(acc["log_term"])
            next_state = make_state(count, acc["log_term"] + F.log(mean / count), cdf)
            return F.when(cdf > target, acc).otherwise(next_state)

        counts = F.sequence(F.lit(1), (mean + 9 * F.sqrt(mean) + 12).cast("int"))
        return F.aggregate(
            counts, make_state(F.lit(0), -mean.cast("double"), F.lit(0.0)), step
        )["count"]

    return let(probability, invert_cdf)


def _split_copy_ranges(sampled: DataFrame) -> DataFrame:
    """Explode each document into one row per range of copy numbers, ``first`` to ``last``."""
    last_copy = F.col("copies") - 1
    range_starts = F.when(
        last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_TASK))
    )
    copy_ranges = sampled.withColumn("first", F.explode(range_starts))
    return copy_ranges.withColumn(
        "last", F.least(F.col("first") + _COPIES_PER_TASK - 1, last_copy)
    )


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    entries = [
        (source, float(weight))
        for source, weight in weights.items()
        if source is not None
    ]
    weight_map = F.create_map(*[F.lit(value) for pair in entries for value in pair])
    mapped_weight = F.coalesce(
        weight_map.cast("map<string, double>")[F.col("source")], F.lit(0.0)
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )
