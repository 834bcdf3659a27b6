import hashlib
import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from reelrank.functions import labels, payloads, times
from reelrank.functions.statistics import two_sided_p_value
from reelrank.sources.tables import create_small_df
from tests.helpers import at, collect_sorted_rows
from tests.samples import EDGE_CASE_IDS


def apply(spark, column_fn, data_type, values) -> dict:
    df = create_small_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(1)
    return dict(
        collect_sorted_rows(df.select("value", column_fn(col("value")).alias("result")))
    )


def test_parses_valid_timestamps(spark):
    expected = {
        "2025-04-14": at("2025-04-14"),
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
        "2025-04-14T01:02:03Z": at("2025-04-14 01:02:03"),
        "2025-04-14T01:02:03.5": at("2025-04-14 01:02:03.500000"),
        "2025-04-14T01:02:03.123456999999Z": at("2025-04-14 01:02:03.123456"),
        "2025-04-14T01:02:03+05:30": at("2025-04-13 19:32:03"),
        "2025-04-14 01:02:03.25-00:45": at("2025-04-14 01:47:03.250000"),
        "2025-04-14T23:00:00+23:00": at("2025-04-14"),
        "2025-03-09 02:30:00": at("2025-03-09 02:30:00"),
        "0": at("1970-01-01"),
        "2025": at("1970-01-01 00:33:45"),
        "9999999999": at("2286-11-20 17:46:39"),
    }
    assert apply(spark, times.parse_time, "string", expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    invalid_values = [
        *(
            None,
            "",
            "now",
            "epoch",
            "10:00:00",
            "14/04/2025 10:00",
            "1744605047000",
            "-5",
            "1.5",
        ),
        *(
            "2025-02-30",
            "2025-13-01",
            "0000-01-01",
            "2025-4-1",
            "2025-04",
            "2025-04-14Z",
            "٢٠٢٥",
        ),
        *(" 2025-04-14", "2025-04-14 ", "2025-04-14\n", "12\n", "2025-04-14T10:00"),
        *("2025-04-14T24:00:00", "2025-04-14T10:00:60Z", "2025-04-14T10:00:00+0530"),
    ]
    assert apply(spark, times.parse_time, "string", invalid_values) == dict.fromkeys(
        invalid_values
    )


def test_days_and_weeks_are_utc(spark):
    timestamps = [
        at("1969-12-31 23:59:59.5"),
        at("2025-01-05 23:59:59"),
        at("2025-01-06"),
    ]
    days = apply(spark, times.utc_date, "timestamp", timestamps)
    weeks = apply(spark, times.week_start, "date", days.values())
    assert [days[ts] for ts in timestamps] == [ts.date() for ts in timestamps]
    assert sorted(weeks.values()) == [
        date(1969, 12, 29),
        date(2024, 12, 30),
        date(2025, 1, 6),
    ]


def test_epoch_seconds_round_to_the_microsecond(spark):
    expected = {
        1710000000.000001: at("2024-03-09 16:00:00.000001"),
        -1.0: None,
        1e30: None,
    }
    assert apply(spark, times.from_epoch_seconds, "double", expected) == expected


def test_body_must_be_a_single_valid_json_object(spark):
    # These payloads are intentionally malformed.
    malformed = [
        *(
            None,
            b"",
            b"null",
            b"17",
            b'"ok"',
            b'""',
            b"[]",
            b'[{"a":1}]',
            b'{"a":',
            b'{"a":1,}',
        ),
        *(
            b"{'a':1}",
            b'{"a":1} x',
            b'{"a":1}{"a":2}',
            b'{"a":1},{"a":2}',
            b'{"a":1}]}',
        ),
        *(b'{"a":1}}', b'{"a":1},', b'{"a":01}', b'{"a":"\xfc"}', b'{"a":1,"b":[1,}'),
        *(
            b'{"a":1}],"x":[1',
            b'{"a":1},{}]} x',
            b'1],"all":[{},{"a":1}',
            b'{"a":1}],"x":[{}',
        ),
    ]
    valid = {
        b' {"a": 7}\n': ("7",),
        b'{"A":1,"b":{"a":2}}': (None,),
        b'{"a":[1, true]}': ("[1,true]",),
    }
    df = create_small_df(
        spark, [(payload,) for payload in [*malformed, *valid]], "payload binary"
    )
    parsed_df = payloads.with_json_body(df, col("payload"), "a")
    parsed_df = parsed_df.withColumn("body", col("body").dropFields("_seal"))
    assert dict(collect_sorted_rows(parsed_df)) == {**dict.fromkeys(malformed), **valid}


def test_parses_numeric_strings(spark):
    invalid = dict.fromkeys(["", "4,5", " 4", "4d", "NaN", "Infinity", "0x10", "true"])
    numbers = {"4.5": 4.5, "-1": -1.0, "1.5E3": 1500.0, **invalid}
    integers = {
        "12": 12,
        "12.0": 12,
        "1.2E1": 12,
        "12.5": None,
        "1e30": None,
        **invalid,
    }
    integers["9007199254740993"] = 9007199254740993
    assert apply(spark, payloads.as_number, "string", numbers) == numbers
    assert apply(spark, payloads.as_whole_number, "string", integers) == integers


def test_p_value_matches_the_error_function(spark):
    z_scores = [0.0, -0.3, 1.959963984540054, 3.2975, -6.0, 8.4, 40.0]
    p_values = apply(spark, two_sided_p_value, "double", [*z_scores, None])
    assert p_values.pop(None) is None
    assert p_values == pytest.approx(
        {z: math.erfc(abs(z) / 2**0.5) for z in z_scores}, abs=1e-13
    )


def test_experiment_arm_matches_md5_digest_parity(spark):
    ids = [*EDGE_CASE_IDS, *(f"u{i}" for i in range(50))]
    parities = {
        user: int(hashlib.md5(user.encode()).hexdigest(), 16) % 2 for user in ids
    }
    expected = {user: labels.ARMS[parity] for user, parity in parities.items()}
    assert apply(spark, labels.experiment_arm, "string", ids) == expected


def test_activity_segments(spark):
    expected = {None: "cold", 0: "cold", 1: "cold", 2: "warm", 3: "warm", 4: "hot"}
    assert apply(spark, labels.activity_segment, "int", expected) == expected
