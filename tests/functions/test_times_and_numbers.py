from datetime import date
from decimal import Decimal

from clearloom.clock import HOUR, start_of_day, previous_month_range
from clearloom.functions.numbers import rounded_percent
from clearloom.functions.risk import PROFILE_SCORE_CUTS, label_by_threshold, risk_band
from clearloom.functions.times import (
    floor_time,
    format_iso,
    parse_iso,
    utc_day,
    elapsed_whole_units,
)
from clearloom.sources.tables import create_small_table
from tests.rows import NOW, at, values


def create_timestamp_df(spark, *iso_strings):
    return create_small_table(
        spark, [(at(text),) for text in iso_strings], "time timestamp"
    )


def test_day_and_hour_truncation_uses_utc_including_before_epoch(spark):
    df = create_timestamp_df(
        spark, "2026-05-30T00:00", "2026-05-29T23:59:59.999999", "1969-12-31T23:59:59.5"
    )
    assert values(df, utc_day("time"), floor_time("time", HOUR)) == [
        (date(2026, 5, 30), at("2026-05-30T00:00")),
        (date(2026, 5, 29), at("2026-05-29T23:00")),
        (date(1969, 12, 31), at("1969-12-31T23:00")),
    ]


def test_iso_format_round_trips_including_session_time_zone_dst_gap(spark):
    iso_strings = [
        "2026-03-08T02:30:00",
        "2026-03-08T02:30:00.500000",
        "2025-11-02T04:00:00.000001",
    ]
    df = create_timestamp_df(spark, *iso_strings).withColumn("text", format_iso("time"))
    assert values(df, "text", parse_iso("text")) == [
        (text, at(text)) for text in iso_strings
    ]


def test_elapsed_days_truncate_toward_zero(spark):
    df = create_timestamp_df(
        spark, "2026-05-27T13:00", "2026-05-27T12:00", "2026-05-31T11:00"
    )
    assert values(df, elapsed_whole_units("time", NOW)) == [2, 3, 0]


def test_calendar_helpers_handle_year_boundary():
    assert start_of_day(at("2026-01-02T09:00"), days_earlier=2) == at("2025-12-31")
    assert previous_month_range(at("2026-01-01")) == (
        at("2025-12-01"),
        at("2026-01-01"),
    )


def test_percentages_round_half_up_exactly(spark):
    df = create_small_table(
        spark, [(1, 6), (201, 20_000), (0, 0)], "part bigint, whole bigint"
    )
    assert values(df, rounded_percent("part", "whole")) == [
        Decimal("16.67"),
        Decimal("1.01"),
        None,
    ]


def test_lower_bound_is_inclusive_for_risk_bands_and_exclusive_for_threshold_labels(
    spark,
):
    scores_df = create_small_table(
        spark, [(-1.0,), (0.25,), (0.7,), (0.9,), (None,)], "score double"
    )
    label_col = label_by_threshold(
        "score", {"top": 0.7, "middle": 0.25}, otherwise="rest"
    )
    assert values(
        scores_df, risk_band("score"), risk_band("score", PROFILE_SCORE_CUTS), label_col
    ) == [
        ("LOW", "LOW", "rest"),
        ("LOW", "MEDIUM", "rest"),
        ("HIGH", "HIGH", "middle"),
        ("CRITICAL", "CRITICAL", "top"),
        (None, None, "rest"),
    ]
