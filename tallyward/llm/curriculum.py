"""Mix data sources according to target weights that change over the course of training.

Training runs from position 0 to 1. A source's schedule defines its weight at evenly spaced positions, with linear
interpolation between them. The integral of the full schedule determines how many tokens the source supplies, and the
integral up to a position gives its cumulative demand. Each source's documents follow a seeded random order, repeated
every epoch, and inverting the cumulative demand at a document's offset in that order gives its training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm.columns import pack_row, unpack_row
from tallyward.operators.ordering import with_row_number
from tallyward.sources.scratch import materialize

MAX_EPOCHS = 3

_RANGES_PER_PARTITION = 4


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source: str = "source"
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted in code point order with nulls last."""
    sources = materialize(docs.select(F.col(source).alias("source")).distinct())
    numbered_sources = with_row_number(sources, [F.asc_nulls_last("source")], "place")
    schedule_array = F.array(
        *[F.lit([float(weight) for weight in weights]) for weights in schedules]
    )
    return numbered_sources.select(
        "source",
        F.get(
            schedule_array, ((F.col("place") - 1) % len(schedules)).cast("int")
        ).alias("weights"),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    *,
    keys: Sequence[str] = ("doc_id",),
    source: str = "source",
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` (one per time the document is sampled).

    ``schedules`` has one row per ``source`` with its ``weights``; a single weight is a constant schedule. The budget,
    ``budget_share`` of the corpus size, is allocated in proportion to the schedule integrals. Each ``target`` is capped
    at ``max_epochs`` times the source size, and the excess is redistributed to the other sources. Documents are never
    split, so a source's total ``taken`` differs from its target by at most half a document.

    All rows are preserved, and existing columns with the five output names are overwritten. Null is a valid source.
    Sources without a schedule and documents with a null or non-positive size are not sampled. ``keys`` and ``seed``
    determine the order, regardless of partitioning. Keys may be null or non-unique; rows with equal keys and size are
    ordered consecutively. A duplicate source, or a missing, negative or non-finite weight, raises ``ValueError``.
    """
    packed_docs = pack_row(
        docs,
        source=_null_safe_key(source),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=F.xxhash64(F.lit(seed), *keys),
    )
    # Split each source into ranges by the leading bits of the seeded hash, so no task holds an entire source.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed_docs = packed_docs.withColumn(
        "stretch",
        F.shiftright(
            "draw", 64 - (num_partitions * _RANGES_PER_PARTITION).bit_length()
        ),
    )
    range_sizes = materialize(
        packed_docs.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    )

    source_sizes = range_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(_integrate_schedules(schedules), "source", "left").fillna(
            {"weight": 0.0}
        )
    )
    source_window = Window.partitionBy("source").orderBy("stretch")
    range_offsets = range_sizes.select(
        "source",
        "stretch",
        (F.sum("size").over(source_window) - F.col("size")).alias("start"),
    )
    range_offsets = materialize(
        range_offsets.join(_with_targets(sources, budget_share, max_epochs), "source")
    )

    cumulative_window = (
        Window.partitionBy("source", "stretch")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    docs_with_offsets = packed_docs.withColumn(
        "end", F.sum("size").over(cumulative_window)
    ).join(range_offsets, ["source", "stretch"])
    midpoint = F.col("start") + F.col("end") - F.col("size") / 2
    epochs = F.ceil(F.try_divide(F.col("target") - midpoint, F.col("source_size")))
    docs_with_counts = docs_with_offsets.withColumn(
        "uses",
        F.when(F.col("size") > 0, F.greatest(epochs, F.lit(0)))
        .otherwise(0)
        .cast("int"),
    )
    positions = F.transform(
        F.array_repeat(midpoint, "uses"),
        lambda offset, epoch: _position_at_share(
            (offset + epoch * F.col("source_size")) / F.col("target")
        ),
    )
    results = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_row(
        docs_with_counts,
        docs.columns,
        {**results, "taken": F.col("size") * F.col("uses"), "positions": positions},
    )


def training_order(plan: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Explode the plan to one row per sample, with ``epoch`` and ``position``, range-sorted by position then ``keys``."""
    exploded = pack_row(plan).select(
        "row", F.posexplode("row.positions").alias("epoch", "position")
    )
    columns = [name for name in plan.columns if name != "positions"]
    samples = unpack_row(
        exploded, columns, {"epoch": F.col("epoch"), "position": F.col("position")}
    )
    return samples.orderBy("position", *keys)


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative integral at each schedule point with unit step width, and the mean ``weight``."""
    keyed_schedules = materialize(
        schedules.select(
            _null_safe_key("source").alias("source"),
            F.col("weights").cast("array<double>"),
        )
    )
    weights = F.col("weights")
    is_valid = F.forall(
        weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    ) & (F.array_size(weights) > 0)
    validation_counts = keyed_schedules.groupBy("source").agg(
        F.count("*").alias("rows"), F.count_if(is_valid).alias("sound")
    )
    invalid_row = validation_counts.filter(
        (F.col("rows") > 1) | (F.col("sound") == 0)
    ).first()
    if invalid_row:
        raise ValueError(
            f"source {invalid_row.source.name!r} needs exactly one schedule of finite weights from zero up"
        )

    padded_schedules = keyed_schedules.withColumn(
        "weights",
        F.when(F.size(weights) == 1, F.concat(weights, weights)).otherwise(weights),
    )
    num_steps = F.size(weights) - 1
    trapezoids = F.zip_with(
        F.slice(weights, 1, num_steps),
        F.slice(weights, 2, num_steps),
        lambda a, b: (a + b) / 2,
    )
    areas = F.aggregate(
        trapezoids,
        F.lit([0.0]),
        lambda acc, area: F.array_append(acc, F.array_max(acc) + area),
    )
    return padded_schedules.withColumn("areas", areas).withColumn(
        "weight", F.array_max("areas") / num_steps
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by raising tokens per unit weight until the budget is allocated. Each pass caps at least one more source."""
    cap = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight")
    tokens_per_weight, num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * tokens_per_weight
        totals = sources.agg(
            F.sum("source_size").alias("size"),
            F.count_if(is_capped).alias("filled"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)).alias("spent"),
            F.sum(F.when(is_capped, 0.0).otherwise(weight)).alias("open_weight"),
        ).first()
        if totals.filled == num_capped or not totals.open_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * tokens_per_weight)
            )
        tokens_per_weight = max(
            tokens_per_weight,
            (totals.size * budget_share - totals.spent) / totals.open_weight,
        )
        num_capped = totals.filled


def _position_at_share(share: Column) -> Column:
    """Return the position where a source's cumulative demand, quadratic within each step, reaches ``share`` of its total."""
    target_area = share * F.array_max("areas")
    num_steps = F.size("weights") - 1
    step = F.size(
        F.filter(F.slice("areas", 2, num_steps - 1), lambda area: area < target_area)
    )
    remaining_area = target_area - F.get("areas", step)
    start_weight = F.get("weights", step)
    end_weight = F.get("weights", step + 1)
    interpolated_weight = F.sqrt(
        F.greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_area,
            F.lit(0.0),
        )
    )
    return (
        step
        + F.least(
            F.try_divide(2 * remaining_area, start_weight + interpolated_weight),
            F.lit(1.0),
        )
    ) / num_steps


def _null_safe_key(source: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key, since nulls inside structs compare equal."""
    return F.struct(F.col(source).alias("name"))
