"""Interleave sources according to target weights using proportionate-fair scheduling.

Each source is shuffled and split into blocks, which are joined to their slots in the `pfair`
schedule. After any number of slots, each source is less than one block away from its exact share.
Only keys are ranked and scheduled, so the full rows are shuffled just once.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.cluster import skew_join, settle
from quotemill.llm.ordering import uniform, with_prefix_sum
from quotemill.llm.pfair import Pfair, build_schedule
from quotemill.llm.rows import pack_with_unique_key, unpack_rows

Weights = Mapping[str | None, float] | DataFrame

# Join key for the null source. All other labels start with "=", so they cannot collide with it.
_NULL_SOURCE_LABEL = ""


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    max_blocks: int | None = None,
    *,
    block_size: int = 1,
    size_col: str | None = None,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Select and schedule rows so that the source mixture matches ``weights``.

    The schedule ends after ``max_blocks``, or once any source exhausts its ``max_epochs`` epochs.
    ``weights`` is a mapping, or a DataFrame of any size with one ``weight`` per ``source``.
    The weight for the key None is shared by all unlisted sources and rows with a null source.
    Sources with no weight or less than one full block are excluded, and the remaining weights are
    renormalized. Weights and ``block_size`` are measured in rows, or in the units of ``size_col``
    (such as tokens) if set. A row then belongs to the block in which it starts, and null or
    negative sizes are treated as 0.

    Returns the selected rows with ``epoch``, ``block``, ``release``, ``deadline``, ``slot`` and
    ``offset`` added; sort by the last two to get the schedule order. Existing columns with these
    names are replaced, and all others pass through. Text content is not inspected. If any ids are
    null or duplicated, each row is still treated separately, and the shuffle is based on input
    position. Empty input returns an empty result.
    """
    lanes, lane_weights = _assign_lanes(docs.sparkSession, weights)
    if block_size < 1 or max_epochs < 1 or any(weight < 0 for weight in lane_weights):
        raise ValueError(
            "block_size and max_epochs must be positive, and no weight negative"
        )
    packed = pack_with_unique_key(docs, id_col)
    size = F.greatest(F.col("row")[size_col], F.lit(0)) if size_col else F.lit(1)
    keys = settle(_labelled_keys(packed, lanes, source_col, size.cast("bigint"), seed))

    sources = (
        keys.groupBy("label")
        .agg(F.sum("size").alias("supply"))
        .join(lanes, "label")
        .selectExpr("*", f"supply * {max_epochs} div {block_size} AS blocks")
        .filter("blocks > 0")
        .withColumn("draw", uniform("label", F.lit(seed)))
    )
    ranked_sources = settle(
        with_prefix_sum(sources, "seat", F.lit(1), "draw", "label", within=["lane"])
    )
    slots = _build_truncated_schedule(ranked_sources, lane_weights, max_blocks)
    # Nest ``lane`` in a struct to avoid colliding with the salted join's own ``lane`` column.
    source_lookup = ranked_sources.select(
        "label", F.struct("lane", "seat", "supply").alias("place")
    )
    enriched_keys = skew_join(keys, source_lookup, "label").select(
        "key", "size", "draw", "place.*"
    )
    scheduled = (
        with_prefix_sum(
            enriched_keys,
            "start",
            F.col("size"),
            "draw",
            "key",
            within=["lane", "seat"],
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .selectExpr(
            "*",
            f"(epoch * supply + start) div {block_size} AS block",
            f"(epoch * supply + start) % {block_size} AS offset",
        )
        .join(slots, ["lane", "seat", "block"])
    )
    schedule_cols = ["epoch", "block", "release", "deadline", "slot", "offset"]
    return unpack_rows(packed.join(scheduled, "key"), *schedule_cols)


def even_sample(
    docs: DataFrame,
    budget: float,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Sample rows using `mix_sources` with `even_weights`, preserving the input schema.

    ``budget`` only determines the weights. Mixing continues until a source is exhausted, so at
    least that fraction of the rows is kept. If the input already matches the weights, all rows are.
    """
    packed = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.struct("*").alias("own"),
    )
    return mix_sources(packed, even_weights(packed, budget)).select("own.*")


def even_weights(
    docs: DataFrame, budget: float, *, source_col: str = "source"
) -> DataFrame:
    """Compute the most uniform weights that sample a ``budget`` fraction without replacement.

    Small sources are used in full, and large ones are capped at the smallest common size that
    fills the budget (UniMax, Chung et al. 2023). The ``weight`` of each ``source``, including null,
    is its capped row count. Only the histogram of source sizes is collected to the driver; for
    ``n`` rows it has fewer than ``sqrt(2 * n)`` entries.
    """
    source_counts = settle(
        docs.groupBy(F.col(source_col).cast("string").alias("source")).count()
    )
    histogram = dict(
        source_counts.groupBy(F.col("count").alias("size")).count().collect()
    )
    cap = F.lit(_compute_source_cap(histogram, budget))
    return source_counts.select("source", F.least("count", cap).alias("weight"))


def with_target_weight(
    docs: DataFrame, weights: DataFrame, *, source_col: str = "source"
) -> DataFrame:
    """Add ``target_weight``, the normalized weight of the row's source, or null if unlisted."""
    total_weight = weights.agg(F.sum("weight")).first()[0] or 1
    normalized_weights = weights.select(
        _source_join_key("source"),
        (F.col("weight") / total_weight).alias("target_weight"),
    )
    packed = settle(
        docs.select(_source_join_key(source_col), F.struct("*").alias("row"))
    )
    return unpack_rows(
        skew_join(packed, normalized_weights, "label", "left"), "target_weight"
    )


def _compute_source_cap(histogram: Mapping[int, int], budget: float) -> int:
    """Return the smallest per-source row cap that fills ``budget``, given a size histogram."""
    remaining_rows = round(
        budget * sum(size * num_sources for size, num_sources in histogram.items())
    )
    remaining_sources = sum(histogram.values())
    for size, num_sources in sorted(histogram.items()):
        if size * remaining_sources >= remaining_rows:
            return -(-remaining_rows // remaining_sources)
        remaining_rows = remaining_rows - size * num_sources
        remaining_sources = remaining_sources - num_sources
    return max(histogram, default=0)


def _build_truncated_schedule(
    sources: DataFrame, weights: list[float], max_blocks: int | None
) -> DataFrame:
    """Build the schedule, stopping at ``max_blocks`` or the first slot of an exhausted source."""
    first_missing = F.min(F.struct(F.col("blocks").alias("block"), "seat")).alias(
        "missing"
    )
    lanes = sources.groupBy("lane").agg(F.count("*").alias("seats"), first_missing)
    lane_stats = lanes.collect()
    scheduler = Pfair(
        {x.lane: weights[x.lane] for x in lane_stats},
        {x.lane: x.seats for x in lane_stats},
    )
    missing_blocks = [
        scheduler.block(x.lane, x.missing.block) for x in lane_stats if weights[x.lane]
    ]
    horizon = min((block.deadline for block in missing_blocks), default=0)
    if max_blocks is not None:
        horizon = min(horizon, max_blocks)
    slots = settle(build_schedule(sources.sparkSession, scheduler, horizon))
    unfilled_slots = slots.join(
        F.broadcast(lanes.select("lane", "missing.*")), ["lane", "seat", "block"]
    )
    end_slot = unfilled_slots.agg(F.coalesce(F.min("slot"), F.lit(horizon))).first()[0]
    return slots.filter(F.col("slot") < end_slot)


def _assign_lanes(
    spark: SparkSession, weights: Weights
) -> tuple[DataFrame, list[float]]:
    """Return a lookup table from source ``label`` to ``lane`` and each lane's per-source weight."""
    if isinstance(weights, Mapping):
        sources = [None, *sorted(weights.keys() - {None})]
        lane_table = pa.table(
            {"source": pa.array(sources, pa.string()), "lane": range(len(sources))}
        )
        lanes = spark.createDataFrame(lane_table)
        lane_weights = [weights.get(x, 0) for x in sources]
    else:
        if (
            not weights.groupBy(_source_join_key("source"))
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ValueError("no source may have more than one weight")
        weights = weights.select("source", "weight").fillna({"weight": 0})
        distinct_weights = (
            weights.select("weight").distinct().toArrow().sort_by("weight")
        )
        distinct_weights = distinct_weights.append_column(
            "lane", pa.array(range(len(distinct_weights)), pa.int64())
        )
        lanes = weights.join(
            F.broadcast(spark.createDataFrame(distinct_weights)), "weight"
        )
        lane_weights = distinct_weights["weight"].to_pylist()
    return lanes.select(_source_join_key("source"), "lane"), lane_weights


def _labelled_keys(
    packed: DataFrame, lanes: DataFrame, source_col: str, size: Column, seed: int
) -> DataFrame:
    """Return each row's key, size, random sort key and source label.

    Rows whose source has no lane get the null source's label.
    """
    keys = packed.select(
        "key",
        _source_join_key(F.col("row")[source_col]),
        size.alias("size"),
        uniform("key", F.lit(seed), F.lit("mixing")).alias("draw"),
    )
    joined = skew_join(
        keys, lanes.selectExpr("label", "label AS named"), "label", "left"
    )
    return joined.withColumn(
        "label", F.coalesce("named", F.lit(_NULL_SOURCE_LABEL))
    ).drop("named")


def _source_join_key(source: Column | str) -> Column:
    """Build a non-null join key that uniquely identifies the source."""
    return F.coalesce(
        F.concat(F.lit("="), source).cast("string"), F.lit(_NULL_SOURCE_LABEL)
    ).alias("label")
