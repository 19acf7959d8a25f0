from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import timestamp_micros

from shoptrail.functions import numbers, times
from tests.builders import evaluate_expression


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


CASES = {
    "money": (
        numbers.money,
        {
            "1.00005": Decimal("1.0001"),
            "-1.00005": Decimal("-1.0001"),
            "1e2": Decimal(100),
            " 7 ": Decimal(7),
            **dict.fromkeys(
                [
                    "100000000",
                    "99999999.99995",
                    "1,299.00",
                    "abc",
                    "",
                    "NaN",
                    "1e-999999999",
                    None,
                ]
            ),
        },
    ),
    "nearest_integer": (
        numbers.nearest_integer,
        {
            "3.0": 3,
            "2.7": 3,
            "2.5": 2,
            "3.5": 4,
            "-2.5": -2,
            "0": 0,
            **dict.fromkeys(["2147483648", "3d", "true", "1e40"]),
        },
    ),
    "exact_integer": (
        numbers.exact_integer,
        {"-3": -3, **dict.fromkeys(["3.0", "9" * 20, ""])},
    ),
    "digits": (
        lambda column: numbers.digits(column, 3),
        {"007": 7, **dict.fromkeys(["1000", "", "-1", "1\n", " 1", "١"])},
    ),
    "from_iso_8601": (
        times.from_iso_8601,
        {
            "2024-01-01T10:00:00Z": utc(2024, 1, 1, 10),
            "2024-01-01T10:00:00": utc(2024, 1, 1, 10),
            "2024-01-01T05:00:00.123456-05:00": utc(2024, 1, 1, 10, 0, 0, 123456),
            "2024-01-01T15:30+0530": utc(2024, 1, 1, 10),
            "2024-01-01": utc(2024, 1, 1),
            "20240301T101500Z": utc(2024, 3, 1, 10, 15),
            "2024-03-01T10:15:00,5Z": utc(2024, 3, 1, 10, 15, 0, 500_000),
            "2024-03-01T10Z": utc(2024, 3, 1, 10),
            "20240301T12+02": utc(2024, 3, 1, 10),
            "2024-W09-5T10:15Z": utc(2024, 3, 1, 10, 15),
            "2020W537": utc(2021, 1, 3),
            "2025-W01-1": utc(2024, 12, 30),
            "2024-366": utc(2024, 12, 31),
            "2024061T12+02": utc(2024, 3, 1, 10),
            **dict.fromkeys(
                [
                    "2024-W53-1",
                    "2024-W00-1",
                    "2024-W09-8",
                    "2023-366",
                    "2024-000",
                    "2024061",
                    "2024-061T",
                ]
            ),
            **dict.fromkeys(
                [
                    "later",
                    "now",
                    "",
                    "2024",
                    "10:30",
                    "2024-02-30T00:00:00Z",
                    "2024-0301",
                    "1709288100",
                ]
            ),
        },
    ),
    "folder_date": (
        times.folder_date,
        {
            "2024/02/29/a": date(2024, 2, 29),
            **dict.fromkeys(
                ["2024/02/30/a", "old/2024/02/28/a", "2024/2/8/a", "2024/02/28"]
            ),
        },
    ),
    "from_epoch": (
        lambda column: times.from_epoch(column.cast("long"), "milliseconds"),
        {"1704103200000": utc(2024, 1, 1, 10), "1704103200000000": None},
    ),
    "utc_date": (
        lambda column: times.utc_date(timestamp_micros(column.cast("long"))),
        {
            "-1": date(1969, 12, 31),
            "0": date(1970, 1, 1),
            "99999964799999999": date(5138, 11, 15),
        },
    ),
    "utc_hour": (
        lambda column: times.utc_hour(timestamp_micros(column.cast("long"))),
        {"-1": 23, "3600000000": 1},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_conversion(spark, name):
    convert, expected = CASES[name]
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, list(expected), convert),
                strict=True,
            )
        )
        == expected
    )
