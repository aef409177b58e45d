from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from footfall.functions import addresses, times, urls
from footfall.functions.draws import Draws
from footfall.functions.measures import argmax
from footfall.functions.text import ascii_lower
from tests.support import evaluate, make_df, collect_sorted_rows

TEXT_CASES = {
    addresses.address_number: {
        "0.0.0.0": 0,
        "1.2.3.004": 0x01020304,
        "255.255.255.255": 2**32 - 1,
        "1.2.3.256": None,
        "1.2.3": None,
        "1.2.3.4.5": None,
        "1.2.3.0004": None,
        "::1": None,
    },
    addresses.mask_host: {
        "1.02.3.4": "1.02.3.0",
        "999.1.1.1": "999.1.1.0",
        "::1": "-",
        "-": "-",
    },
    ascii_lower: {"AbC": "abc", "É\u212aİ": "É\u212aİ", "A\0B": "a\0b"},
    urls.url_path: {"/a?b?c": "/a", "?b": "", "/a#b": "/a#b"},
    urls.extension: {
        "/a.tar.GZ": "gz",
        "/a.b/c": "",
        "/a.": "",
        "/.env": "env",
        "/a.é": "",
    },
    urls.fold_ids: {
        "/a/12/34//5x": "/a/{id}/{id}//5x",
        "7": "{id}",
        "/0123456789abcDE-/0123456789abcde": "/{id}/0123456789abcde",
    },
    urls.referrer_host: {
        "HTTPS://Shop.Example:8080/a": "shop.example",
        "http://a?b": "a",
        "http:///a": "",
        "android-app://a": "",
        "-": "",
    },
    urls.referrer_path: {
        "http://a": "/",
        "http://a?b=/c": "/",
        "http://a:1/b/c#d?e": "/b/c",
    },
    urls.decode_ascii_escapes: {
        "%2e%2E+": "..+",
        "%252e": "%2e",
        "%80%C3%A9%%4": "%80%C3%A9%%4",
    },
    urls.decode_form_value: {
        "a+%2B%C3%A9": "a +é",
        "%ff": "\ufffd",
        "100%": None,
        "%+1": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_day_and_week_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        datetime(2026, 3, 2, tzinfo=UTC),
    ]
    days = evaluate(spark, times.utc_day, timestamps, "timestamp")
    weeks = evaluate(spark, times.utc_week, timestamps, "timestamp")
    assert days == [date(1969, 12, 31), date(2026, 3, 2)]
    assert weeks == [date(1969, 12, 29), date(2026, 3, 2)]


def test_hour_of_day_handles_dst_transition(spark):
    def paris_hour(timestamp):
        return times.hour_of_day(timestamp, "Europe/Paris")

    timestamps = [datetime(2026, 3, 29, hour, 30, tzinfo=UTC) for hour in (0, 1, 22)]
    assert evaluate(spark, paris_hour, [*timestamps, None], "timestamp") == [
        1,
        3,
        0,
        None,
    ]


def test_argmax_breaks_ties_by_smallest_value(spark):
    votes = make_df(spark, "name string, votes int", [("c", 2), ("b", 2), ("a", 1)])
    assert votes.agg(argmax("name", by="votes")).first()[0] == "b"


def test_random_values_depend_on_seed_not_partitioning(spark):
    def generate_rows(seed: int, partitions: int) -> list[tuple]:
        ids = spark.range(0, 200, numPartitions=partitions)
        return collect_sorted_rows(
            ids.withColumn("value", Draws("id", seed).integer("value", 1, 10**6))
        )

    assert (
        generate_rows(seed=0, partitions=1)
        == generate_rows(seed=0, partitions=7)
        != generate_rows(seed=1, partitions=7)
    )


def test_random_values_with_different_names_are_independent(spark):
    rng = Draws("id", 0)
    pair = F.concat(rng.one_of("first", "ab"), rng.weighted("second", {"x": 3, "y": 1}))
    counts = Counter(row[0] for row in spark.range(40_000).select(pair).collect())
    assert counts == pytest.approx(
        {"ax": 15_000, "bx": 15_000, "ay": 5000, "by": 5000}, abs=400
    )
