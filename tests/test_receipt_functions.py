from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.support import make_df
from tillroll.functions import receipts
from tillroll.functions.sampling import is_sampled

CASES = {
    receipts.shop_number: {
        "Sklep027": 27,
        "Sklep27 till 2": 27,
        "Sklep-7": 7,
        "000000000000012": 12,
        "2147483647": 2147483647,
        "2147483648": None,
        "Depot": None,
        "Sklep\u0663": None,
        None: None,
    },
    receipts.product_number: {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "1" * 19: None,
        "12\n": None,
        " 12": None,
        "+12": None,
        "101.0": None,
        "": None,
    },
    receipts.hour_text: {
        "7:05": "7",
        "07:05:01": "07",
        ":30": "",
        "n/a": "n/a",
        "": "",
        None: None,
    },
    receipts.clock_hour: {
        "7:05": 7,
        "07:": 7,
        "23:59": 23,
        "24:00": None,
        "007:00": None,
        " 9:10": None,
        "x\n9:10": None,
        "7.45": None,
    },
    receipts.is_valid_month: {
        "2024-12": True,
        "2024-13": False,
        "0000-00": False,
        "2024-01\n": False,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_is_parsed_strictly(spark, function):
    df = make_df(spark, [(text,) for text in CASES[function]], "text string")
    assert dict(df.select("text", function(col("text"))).collect()) == CASES[function]


def test_day_fractions_are_rounded_to_nearest_minute(spark):
    expected = {
        0.0: "0:00",
        0.2951: "7:05",
        0.9895833333333334: "23:45",
        1e300: None,
        None: None,
    }
    df = make_df(spark, [(fraction,) for fraction in expected], "day double")
    assert (
        dict(df.select("day", receipts.format_time_of_day(col("day"))).collect())
        == expected
    )


def test_period_start_is_unaffected_by_dst_gap(spark):
    df = make_df(spark, [(datetime(2025, 3, 30, 2, 47, 9),)], "at timestamp_ntz")
    period_starts = df.select(
        *[receipts.start_of_period("at", minutes) for minutes in (10, 60)]
    ).first()
    assert tuple(period_starts) == (
        datetime(2025, 3, 30, 2, 40),
        datetime(2025, 3, 30, 2, 0),
    )


def test_sampling_is_unbiased_and_depends_only_on_key_and_seed(spark):
    def sample_ids(seed, num_partitions):
        keys_df = spark.range(20_000, numPartitions=num_partitions)
        return {row.id for row in keys_df.filter(is_sampled(0.1, seed, "id")).collect()}

    assert abs(len(sample_ids(42, 1)) - 2000) < 200
    assert sample_ids(42, 1) == sample_ids(42, 7) != sample_ids(43, 7)
