"""Skew-resistant window computations over each key's ordered rows.

A plain ``Window.partitionBy(key)`` sends all of a key's rows to one task, and adaptive execution cannot
split it. ``with_window_columns`` range-partitions each hot key into slices of similar size, evaluates the
window within each slice, and then merges in the aggregates of the preceding slices. Slice boundaries come
from a sample, but they only affect partitioning: the result is exact for any boundaries.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    first,
    get,
    isnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from clearloom.operators.shapes import with_column_once
from clearloom.operators.versions import latest
from clearloom.sources.workspace import materialize

# Session config key for the minimum target number of rows per slice.
SLICE_ROWS_SETTING = "spark.clearloom.timeline.minSliceRows"
DEFAULT_SLICE_ROWS = 20_000

# Caps the sample, the collected boundaries and both broadcasts, regardless of table size.
MAX_SLICES = 65_536
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 20

Measures = Mapping[str, Column]


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    running: Measures | None = None,
    previous: Measures | None = None,
    overall: Measures | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted ascending by ``order``.

    Args:
        running: values to sum cumulatively, including the current row. Rows tied in ``order`` get the same sum.
        previous: values to take from the nearest preceding row where they are not null. Rows with a
            non-null value must not tie with other rows in ``order``.
        overall: aggregate functions over all of the key's rows.
        like: a cheaper DataFrame with a similar distribution of ``keys`` and ``order``, such as the source
            table of ``df``. It is counted and sampled in place of ``df``, which is then computed only once.
    """
    running, previous, overall = running or {}, previous or {}, overall or {}
    key, position = struct(*keys), struct(*order)
    hot_key_boundaries = _compute_hot_key_boundaries(
        df if like is None else like, key, position
    )
    if hot_key_boundaries is None:
        return df.withColumns(
            _build_window_columns(keys, order, running, previous, overall)
        )

    df = df if like is None else materialize(df)
    sliced_df = _assign_slices(
        df.withColumns({"_key": key, "_position": position}), *hot_key_boundaries
    )
    # Rows exactly on a boundary are all tied, so they need no window and can be salted across partitions.
    windowed_df = sliced_df.withColumn(
        "_salt", when(col("_on_cut"), F.hash(*df.columns))
    )
    windowed_df = windowed_df.withColumns(
        _build_window_columns(
            [*keys, "_slice", "_salt"], order, running, previous, overall
        )
    )
    slice_totals = _compute_slice_totals(
        sliced_df.filter(col("_hot_key").isNotNull()), running, previous, overall
    )

    merged_cols = {name: coalesce(name, f"_before_{name}") for name in previous}
    for name in running:
        slice_sum = when(col("_on_cut"), col(f"_within_{name}")).otherwise(col(name))
        merged_cols[name] = coalesce(
            slice_sum + col(f"_before_{name}"), slice_sum, f"_before_{name}"
        )
    for name in overall:
        merged_cols[name] = when(col("_slice").isNull(), col(name)).otherwise(
            col(f"_overall_{name}")
        )
    return windowed_df.join(broadcast(slice_totals), "_slice", "left").select(
        *df.columns,
        *(
            merged_cols[name].cast(windowed_df.schema[name].dataType).alias(name)
            for name in running
        ),
        *(merged_cols[name].alias(name) for name in (*previous, *overall)),
    )


def with_next_event_time(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Add ``event_time_col`` with the time of the key's first event at or after ``row_time_col``, or null.

    The inputs are unioned into one timeline to avoid joining each row to all of its key's events.
    """
    timeline_df = df.select(
        *keys,
        (-unix_micros(row_time_col)).alias("_age"),
        lit(True).alias("_is_row"),
        struct("*").alias("_row"),
    ).unionByName(
        events.select(
            *keys,
            (-unix_micros(event_time_col)).alias("_age"),
            lit(False).alias("_is_row"),
        ).distinct(),
        allowMissingColumns=True,
    )
    event_time = when(~col("_is_row"), timestamp_micros(-col("_age")))
    filled_df = with_window_columns(
        materialize(timeline_df),
        keys,
        ["_age", "_is_row"],
        previous={event_time_col: event_time},
    )
    return filled_df.filter("_is_row").select("_row.*", event_time_col)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_order: Sequence[str],
) -> DataFrame:
    """Add an ``event`` struct with the key's latest event at or before ``row_time_col``.

    The first column of ``event_order`` is the event time; the remaining columns break ties.
    """

    def build_timeline(events_df: DataFrame) -> DataFrame:
        left_df = df.select(
            *keys, col(row_time_col).alias("_time"), struct("*").alias("_row")
        )
        right_df = events_df.select(
            *keys, col(event_order[0]).alias("_time"), struct("*").alias("event")
        )
        return left_df.unionByName(right_df, allowMissingColumns=True).withColumn(
            "_is_row", isnull("event")
        )

    timeline_df = build_timeline(latest(events, [*keys, event_order[0]], event_order))
    filled_df = with_window_columns(
        timeline_df,
        keys,
        ["_time", "_is_row"],
        previous={"_last": col("event")},
        like=build_timeline(events),
    )
    return filled_df.filter("_is_row").select("_row.*", col("_last").alias("event"))


def find_invalid_transitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state_col: str,
    allowed_transitions: Mapping[str, Collection[str]],
    like: DataFrame | None = None,
) -> DataFrame:
    """Return rows whose change in ``state_col`` from the previous row is not in ``allowed_transitions``.

    Adds a ``before`` struct with the previous row's state and ``order`` columns.
    """
    transitions_df = with_window_columns(
        df, keys, order, previous={"before": struct(state_col, *order)}, like=like
    )
    old_state = col("before")[state_col]
    new_state = col(state_col)
    is_valid = old_state == new_state
    for from_state, to_states in allowed_transitions.items():
        is_valid |= (old_state == from_state) & new_state.isin(*to_states)
    return transitions_df.filter(~is_valid)


def _build_window_columns(
    partition_cols: Sequence[str],
    order: Sequence[str],
    running: Measures,
    previous: Measures,
    overall: Measures,
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{name: F.sum(value).over(window) for name, value in running.items()},
        **{
            name: last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        },
        **{
            name: aggregate.over(unbounded_window)
            for name, aggregate in overall.items()
        },
    }


def _compute_hot_key_boundaries(
    df: DataFrame, key: Column, position: Column
) -> tuple[DataFrame, int] | None:
    """Sample slice boundaries for the keys that are too large for one task.

    Returns a DataFrame of hot keys with their IDs and sorted boundaries, and the maximum number of
    boundaries per key. Returns None if there are no hot keys.
    """
    spark = df.sparkSession
    row_count = df.count()
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    if row_count <= min_slice_rows * _SLICES_PER_TASK:
        return None
    num_slices = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_TASK,
        MAX_SLICES,
    )
    rows_per_slice = max(min_slice_rows, math.ceil(row_count / num_slices))
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries_df = (
        df.select(key.alias("_key"), position.alias("_position"))
        .sample(fraction=stride / rows_per_slice, seed=0)
        .withColumn(
            "_place", row_number().over(Window.partitionBy("_key").orderBy("_position"))
        )
        .filter(col("_place") % stride == 0)
        .groupBy("_key")
        .agg(sort_array(collect_set("_position")).alias("_cuts"))
        .coalesce(1)
        .withColumn("_hot_key", monotonically_increasing_id())
    )
    # Collect the boundaries to the driver so that slice assignment is deterministic across task retries.
    arrow_table = boundaries_df.toArrow()
    if not arrow_table.num_rows:
        return None
    return spark.createDataFrame(arrow_table, boundaries_df.schema), max(
        map(len, arrow_table["_cuts"])
    )


def _assign_slices(
    df: DataFrame, boundaries_df: DataFrame, max_boundaries: int
) -> DataFrame:
    """Add the boundary flag ``_on_cut`` and the slice ID ``_slice``.

    The slice ID is null for non-hot keys and otherwise increases with hot key ID and position.
    The binary search is unrolled into projections to keep it in generated code, where the boundary array
    is read in place instead of being copied for each row.
    """
    offset = col("_passed")
    boundaries = col("_cuts")
    position = col("_position")
    df = df.join(broadcast(boundaries_df), "_key", "left").withColumn("_passed", lit(0))
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        should_advance = get(boundaries, offset + step - 1) <= position
        df = df.withColumn("_passed", offset + when(should_advance, step).otherwise(0))
    df = df.withColumn(
        "_on_cut", get(boundaries, offset - 1).eqNullSafe(position)
    ).drop("_cuts")
    first_slice = col("_hot_key") * (2 * max_boundaries + 1)
    return with_column_once(
        df, "_slice", first_slice + 2 * offset - col("_on_cut").cast("int")
    )


def _compute_slice_totals(
    hot_df: DataFrame, running: Measures, previous: Measures, overall: Measures
) -> DataFrame:
    """Return one row per hot key slice, with aggregates over the slice, its preceding slices and the whole key."""
    slice_aggs = {name: F.sum(value) for name, value in running.items()}
    preceding_aggs = {name: F.sum(f"_within_{name}") for name in running}
    for name, value in previous.items():
        slice_aggs[name] = max_by(value, when(value.isNotNull(), col("_position")))
        preceding_aggs[name] = last(f"_within_{name}", ignorenulls=True)
    agg_exprs = [value.alias(f"_within_{name}") for name, value in slice_aggs.items()]
    agg_exprs += [value.alias(f"_overall_{name}") for name, value in overall.items()]
    # Per-key aggregates are computed in the same pass, as a row with a null slice ID that sorts first.
    grouping_sets = (
        [["_hot_key", "_slice"], ["_hot_key"]] if overall else [["_hot_key", "_slice"]]
    )
    window = Window.partitionBy("_hot_key").orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        hot_df.groupingSets(grouping_sets, "_hot_key", "_slice")
        .agg(*agg_exprs)
        .withColumns(
            {
                f"_overall_{name}": first(f"_overall_{name}").over(window)
                for name in overall
            }
        )
        .filter(col("_slice").isNotNull())
        .withColumns(
            {
                f"_before_{name}": value.over(preceding_window)
                for name, value in preceding_aggs.items()
            }
        )
    )
