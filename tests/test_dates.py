from datetime import date

import pytest
from pyspark.sql.functions import explode, lit, struct

from stallbook.functions import dates


def evaluate(spark, expression, texts):
    return dict(
        spark.range(1)
        .select(explode(lit(list(texts))).alias("text"))
        .select("text", expression)
        .collect()
    )


def test_parses_only_valid_timestamps_in_expected_format(spark):
    expected = {
        "05/06/2023 07:08:09": "2023-06-05 07:08:09",
        "5/6/2023 7:8:9": "2023-06-05 07:08:09",
        "29/02/2024 23:59:59": "2024-02-29 23:59:59",
        "29/02/2023 10:00:00": None,
        "10/29/2023 09:30:44": None,
        "1/1/2023 24:00:00": None,
        "1/1/2023 10:00:60": None,
        "1/1/23 10:00:00": None,
        "1/1/0000 10:00:00": None,
        "1/1/2023 10:00": None,
        " 1/1/2023 10:00:00": None,
        "1/1/2023 10:00:00\n": None,
        "2023-10-29 18:40:12": None,
        "": None,
        None: None,
    }

    assert (
        evaluate(spark, dates.parse_timestamp_ntz("text").cast("string"), expected)
        == expected
    )


def test_timestamp_functions_ignore_session_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Europe/Madrid")
    dst_gap_time = "26/3/2023 2:30:00"
    timestamp = dates.parse_timestamp_ntz("text")
    parts = struct(
        dates.format_time_of_day(timestamp),
        dates.epoch_seconds(timestamp),
        dates.date_key(timestamp.cast("date")),
    )

    assert tuple(evaluate(spark, parts, [dst_gap_time])[dst_gap_time]) == (
        "02:30:00",
        1679797800,
        "20230326",
    )


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (
            dates.compact_date,
            {
                "a-20230701093000-b": date(2023, 7, 1),
                "a-20230231093000-20230701093000-": None,
            },
        ),
        (dates.compact_date, {"undated": None}),
        (
            dates.iso_date,
            {
                "a-2023-07-1-b": date(2023, 7, 1),
                "a-2023-07-123": date(2023, 7, 12),
                "a-2023-7-1": None,
            },
        ),
        (
            dates.day_first_date,
            {
                "a_1-06-2023_": date(2023, 6, 1),
                "a_31-06-2023_": None,
                "a_1-06-2023.": None,
            },
        ),
        (
            dates.spelled_date,
            {
                "a_9_de_diciembre_de_2023": date(2023, 12, 9),
                "a_3_de_Julio_de_2023": None,
            },
        ),
        (
            dates.reported_day,
            {
                "5 de octubre de 2023 14:32 hs.": date(2023, 10, 5),
                "el 5 de octubre de 2023": None,
            },
        ),
    ],
)
def test_parses_dates_from_file_names_and_reports(spark, read, expected):
    assert evaluate(spark, read("text"), expected) == expected
