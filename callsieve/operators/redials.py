"""Detect redials: the same call placed again within minutes, with about the same duration.

Matching avoids a pairwise self-join. Each potential original emits a candidate row for every duration within
tolerance that a nearby call has, and each call probes for the latest candidate with its own duration. Calls
with the same caller, destination, start and duration are first deduplicated into one point. Points are then
partitioned into cells by hour and duration bucket (``band``), which bounds the size of every window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.functions.times import HOUR, period_index
from callsieve.operators.joins import lookup
from callsieve.sources.scratch import materialize

_POINT = ["source_no", "destination_number", "start_second", "call_duration"]
_CELL = ["source_no", "destination_number", "band", "hour"]

# A duration bucket spans 2 ** _BAND_BITS durations, one for each bit of a long bitmask.
_BAND_BITS = 6


def _duration_bucket(duration: Column) -> Column:
    return F.shiftright(duration, _BAND_BITS)


def _offset_in_bucket(duration: Column) -> Column:
    return duration.bitwiseAND(2**_BAND_BITS - 1).cast("int")


def _explode_distinct(*values: Column) -> Column:
    return F.explode(F.array_distinct(F.array_compact(F.array(*values))))


def _assign_points_to_cells(
    calls: DataFrame, max_gap: int, tolerance: int
) -> DataFrame:
    """Replicate each point to every cell that could contain its redial, dropping rows with no neighbour within ``max_gap``."""
    start_second = F.col("start_second")
    duration = F.col("call_duration")
    buckets = [
        _duration_bucket(F.try_add(duration, F.lit(offset)))
        for offset in (-tolerance, 0, tolerance)
    ]
    cell_window = Window.partitionBy(*_CELL).orderBy(start_second)
    return (
        calls.groupBy(*_POINT)
        .agg(F.min("call_id").alias("lowest_id"))
        .withColumn("band", _explode_distinct(*buckets))
        .withColumn(
            "hour",
            _explode_distinct(
                period_index(start_second, HOUR),
                period_index(start_second + max_gap, HOUR),
            ),
        )
        .withColumn(
            "nearest",
            F.least(
                start_second - F.lag(start_second).over(cell_window),
                F.lead(start_second).over(cell_window) - start_second,
            ),
        )
        .filter(F.col("nearest") <= max_gap)
    )


def _with_duration_bitmask(points: DataFrame) -> DataFrame:
    """Add ``wanted``, a bitmask of the durations that the cell's own points probe for."""
    duration = F.col("call_duration")
    is_own_cell = (_duration_bucket(duration) == F.col("band")) & (
        period_index(F.col("start_second"), HOUR) == F.col("hour")
    )
    duration_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), _offset_in_bucket(duration)
    )
    return points.withColumn(
        "wanted",
        F.bit_or(F.when(is_own_cell, duration_bit)).over(Window.partitionBy(*_CELL)),
    )


def link_redials(
    calls: DataFrame, gap_range: tuple[int, int] = (30, 300), tolerance: int = 10
) -> DataFrame:
    """Link each redial to the latest call it repeats, breaking ties by lowest id. Call ids must be unique.

    A redial has the same caller and destination, starts within ``gap_range`` seconds after the original,
    and differs in duration by at most ``tolerance``. All bounds are inclusive; nulls never match.
    """
    min_gap, max_gap = gap_range
    if not 0 < min_gap <= max_gap <= HOUR or not 0 <= tolerance <= 2**_BAND_BITS:
        raise ValueError(
            f"the gap must lie within an hour and the tolerance be at most {2**_BAND_BITS}"
        )
    valid_df = materialize(calls.dropna(subset=_POINT))
    start_second = F.col("start_second")
    duration = F.col("call_duration")

    # Each point emits one candidate row per duration offset, plus one probe row with a null offset.
    offsets = F.array_append(
        F.sequence(F.lit(-tolerance), F.lit(tolerance)), F.lit(None).cast("int")
    )
    is_probe = F.col("shift").isNull()
    events = (
        _with_duration_bitmask(_assign_points_to_cells(valid_df, max_gap, tolerance))
        .withColumn("shift", F.explode(offsets))
        .withColumn(
            "matches",
            F.when(is_probe, duration).otherwise(F.try_add(duration, "shift")),
        )
        .withColumn(
            "due", F.when(is_probe, start_second).otherwise(start_second + min_gap)
        )
        .filter(_duration_bucket(F.col("matches")) == F.col("band"))
        .filter(F.bit_get("wanted", _offset_in_bucket(F.col("matches"))) == 1)
        # Repartition so that tasks are sized for the exploded candidates rather than the far fewer points.
        .repartition(*_CELL, "matches")
    )
    latest_candidate = F.min_by(
        F.struct(start_second, "lowest_id"),
        F.when(~is_probe, F.struct(-start_second, "lowest_id")),
    )
    links_df = (
        events.withColumn(
            "original",
            latest_candidate.over(Window.partitionBy(*_CELL, "matches").orderBy("due")),
        )
        .withColumn("gap_seconds", start_second - F.col("original.start_second"))
        .filter(
            is_probe
            & (period_index(start_second, HOUR) == F.col("hour"))
            & (F.col("gap_seconds") <= max_gap)
        )
        .select(
            *_POINT,
            F.col("original.lowest_id").alias("original_call_id"),
            "gap_seconds",
        )
    )
    return lookup(valid_df, links_df, _POINT, "inner").select(
        "call_id", "original_call_id", "gap_seconds"
    )
