"""Tests for date and timestamp functions."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tellerline.functions import dates
from tellerline.session import overridden
from tests.comparing import collect_sorted


@pytest.mark.parametrize(
    ("moment", "months", "expected"),
    [
        ("2024-02-29 12:00", 2, "2023-12-31 12:00"),
        ("2024-02-29 12:00", 3, "2023-11-30 12:00"),
        ("2024-02-28 00:00", 3, "2023-11-28 00:00"),
        ("2024-04-30 08:15", 3, "2024-01-31 08:15"),
        ("2024-05-30 00:00", 3, "2024-02-29 00:00"),
        ("2023-12-01 00:00", -1, "2024-01-01 00:00"),
    ],
)
def test_months_before_preserves_month_end(moment, months, expected):
    actual = dates.months_before(datetime.fromisoformat(moment), months)
    assert actual == datetime.fromisoformat(expected)


def test_tenure_cutoff_matches_months_between(spark):
    def make_february_end_timestamps(year):
        return [datetime(year, 2, 26) + timedelta(hours=11 * n) for n in range(12)]

    cases = [
        (now, start, start < dates.tenure_cutoff(now, 5))
        for year in (2023, 2024, 2025)
        for now in make_february_end_timestamps(year)
        for start in make_february_end_timestamps(year - 5)
    ]
    cases_df = spark.createDataFrame(
        cases, "now timestamp_ntz, start timestamp_ntz, tenured boolean"
    )
    assert cases_df.filter(
        "tenured != (months_between(now, start, false) >= 60)"
    ).isEmpty()


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = datetime(2023, 3, 26, 3, 30, 59, 999_999)
    with overridden(spark, {"spark.sql.session.timeZone": "Europe/Sofia"}):
        input_df = spark.range(1).select(
            F.explode(dates.timestamp_array_literal([timestamp])).alias("at")
        )
        transforms = (dates.whole_seconds, dates.hour_start, dates.epoch_seconds)
        actual_df = input_df.select(*(transform("at") for transform in transforms))
        assert collect_sorted(actual_df) == [
            (datetime(2023, 3, 26, 3, 30, 59), datetime(2023, 3, 26, 3), 1_679_801_459)
        ]
