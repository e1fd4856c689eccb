"""Unit tests for the column helpers on single values. The malformed inputs are synthetic."""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime, timezone

from pyspark.sql.functions import array, col, lit, parse_json, size

from clinlake.functions import clock, documents, fhir, keys
from tests.compare import to_dicts
from tests.samples import make_concept, make_df


def check(spark, column_fn, cases: dict, as_json: bool = False):
    """Assert that `column_fn` maps each key of `cases` to its value, parsing keys as JSON if `as_json` is set."""
    source_col = parse_json("source") if as_json else col("source")
    result_df = make_df(spark, "source string", [(text,) for text in cases]).select(
        "source", column_fn(source_col).alias("result")
    )
    assert {row["source"]: row["result"] for row in to_dicts(result_df)} == cases


JSON_VALIDITY_CASES = {
    '{"a": 1}': True,
    ' \n{"a": 1}\t\r\n': True,
    '{"a": 1, "a": 2}': True,
    '{"a": {"b": 1, "b": 2}}': True,
    "[1, 2]": True,
    "null": True,
    '"text"': True,
    "12": True,
    None: False,
    "": False,
    " ": False,
    '{"a": 1': False,
    '{"a": 1} x': False,
    '{"a": 1}}': False,
    '{"a": 1}]}': False,
    '{"a": 1}{"a": 2}': False,
    '{"a": 1},{"a": 2}': False,
    '{"a": 1}],"b":[{"a": 2}': False,
    '{"a": []}],"values":[{"a": [1, 2]}': False,
    '{"a": 1},{"clinlake_end_of_text":true}': False,
    '{"a": 1,}': False,
    "{'a': 1}": False,
    '{"b": NaN}': False,
    '{"b": 01}': False,
    '{"b": "line\nbreak"}': False,
    "<html></html>": False,
}


def test_parsing_requires_exactly_one_json_value(spark):
    check(spark, lambda text: documents.parse(text).isNotNull(), JSON_VALIDITY_CASES)
    check(
        spark,
        lambda text: documents.parse_fields(text, "a: variant")["valid"],
        JSON_VALIDITY_CASES,
    )


def test_schema_mismatch_nulls_only_the_affected_value(spark):
    cases = {
        '{"a": [{"b": "1"}, 5, {"b": "2"}, [{"b": "x"}], null, "", {"b": "3"}]}': [
            "1",
            None,
            "2",
            None,
            None,
            None,
            "3",
        ],
        '{"\\u0061": [{"b": "escaped"}]}': ["escaped"],
        '{"A": [{"b": "other case"}]}': None,
        '{"a": {"b": "1"}}': None,
        '[{"a": [{"b": "1"}]}]': None,
    }
    check(
        spark,
        lambda text: documents.parse_fields(text, "a: array<struct<b: string>>")[
            "body"
        ]["a"]["b"],
        cases,
    )


def test_casts_json_scalars_to_string(spark):
    cases = {
        "72.50": "72.5",
        "5.0": "5",
        "100": "100",
        "1e3": "1000",
        "-1.5E-7": "-0.00000015",
        "12345678901234567890.123456789": "12345678901234567890.123456789",
        '"72.50"': "72.50",
        '""': "",
        "true": "true",
        "null": None,
        "[1]": None,
        "{}": None,
    }
    check(spark, documents.text, cases, as_json=True)


def test_objects_are_copied_from_source_unless_precision_could_be_lost(spark):
    def extract_item_json(text):
        return documents.items_with_json(
            text, "list", documents.items(documents.parse(text), "list")
        )["json"]

    # Copying from the source text preserves key order; serializing a VARIANT sorts the keys.
    cases = {
        '{"list": [{"b": 1.5, "a": "urn:uuid:3e12"}, "x", null]}': [
            '{"b":1.5,"a":"urn:uuid:3e12"}',
            '"x"',
            "null",
        ],
        '{"list": [{"b": 0.12345678901234567891, "a": 1}]}': [
            '{"a":1,"b":0.12345678901234567891}'
        ],
    }
    check(spark, extract_item_json, cases)


def test_numeric_and_boolean_casts(spark):
    cases = {
        "1.5": 1.5,
        '"-2.25"': -2.25,
        "1e2": 100.0,
        '"<0.5"': None,
        '"NaN"': None,
        '"1d"': None,
        "true": None,
    }
    check(spark, documents.number, cases, as_json=True)
    check(
        spark,
        documents.whole,
        {"2.5": 3, "-2.5": -3, "0": 0, '"4"': 4, "1e12": None},
        as_json=True,
    )
    check(
        spark,
        documents.flag,
        {"true": True, "false": False, "null": False, '"maybe"': False},
        as_json=True,
    )


def test_timestamp_parsing_preserves_wall_clock_time(spark):
    cases = {
        "2010-05-01T23:00:00-04:00": datetime(2010, 5, 1, 23),
        "2010-05-01T23:00:00.123456789Z": datetime(2010, 5, 1, 23, 0, 0, 123456),
        "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
        "2010-05-01": datetime(2010, 5, 1),
        "2001-02-30": None,
        "2010-05-01T25:00:00Z": None,
        "2010-05-01T10:00": None,
        "2010-05-01\n": None,
        "2019-07": None,
        "0000-01-01": None,
        "": None,
    }
    check(spark, clock.parse_time, cases)
    check(spark, clock.parse_date, {"2010-05-01T23:00:00-04:00": date(2010, 5, 1)})


def test_key_timestamps_use_millisecond_precision(spark):
    cases = {
        "2021-03-14T02:30:00": "2021-03-14 02:30:00.000",
        "2021-03-14T02:30:00.5": "2021-03-14 02:30:00.500",
        "2021-03-14T02:30:00.123999": "2021-03-14 02:30:00.123",
        "unknown": None,
    }
    check(
        spark, lambda text: clock.format_timestamp_millis(clock.parse_time(text)), cases
    )


def test_time_differences_count_unit_boundaries_crossed(spark):
    timestamps_df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2019, 12, 31, 23, 59, 59), datetime(2020, 1, 1, 0, 1))],
    )
    diff_fns = (
        clock.years_between,
        clock.days_between,
        clock.hours_between,
        clock.minutes_between,
    )
    assert tuple(
        timestamps_df.select(*(diff_fn("a", "b") for diff_fn in diff_fns)).first()
    ) == (1, 1, 1, 2)
    assert tuple(
        timestamps_df.select(*(diff_fn("b", "a") for diff_fn in diff_fns)).first()
    ) == (-1, -1, -1, -2)


def test_converts_instant_to_utc_timestamp_ntz(spark):
    instant = datetime(2026, 11, 1, 6, 30, 0, 123457, tzinfo=timezone.utc)
    actual = spark.range(1).select(clock.to_utc_timestamp_ntz(lit(instant))).first()[0]
    assert actual == instant.replace(tzinfo=None)


def test_staging_and_mart_surrogate_keys(spark):
    key_cols = lit("é"), lit(None), lit(date(2020, 1, 2))
    staging_key, mart_key = (
        spark.range(1)
        .select(keys.staging_key(*key_cols), keys.mart_key(*key_cols))
        .first()
    )
    assert staging_key == hashlib.md5("é||2020-01-02".encode()).hexdigest()
    assert (
        mart_key
        == hashlib.md5(
            "é-_dbt_utils_surrogate_key_null_-2020-01-02".encode()
        ).hexdigest()
    )


REFERENCE_CASES = {
    "urn:uuid:a/b": ("a/b", "urn", "a/b"),
    "Patient/7/_history/2": ("7", "relative", "7"),
    "https://host.example/fhir/Patient/7": ("", "url", "7"),
    "Practitioner?identifier=http://host.example/npi|99": ("", "search", "99"),
    "Practitioner?name=x": ("Practitioner?name=x", "search", None),
    "7": ("7", "bare", "7"),
    "": ("", "bare", ""),
    None: (None, None, None),
}


def test_parses_reference_id_form_and_target(spark):
    id_cases = {
        json.dumps({"reference": reference}): expected[0]
        for reference, expected in REFERENCE_CASES.items()
    }
    check(spark, fhir.reference_id, id_cases, as_json=True)
    check(
        spark,
        fhir.reference_form,
        {reference: expected[1] for reference, expected in REFERENCE_CASES.items()},
    )
    check(
        spark,
        fhir.reference_target,
        {reference: expected[2] for reference, expected in REFERENCE_CASES.items()},
    )


def test_codeable_concepts_fall_back_to_text(spark):
    cases = {
        json.dumps(make_concept("C1", "Shown", "Typed")): [
            "C1",
            "Shown",
            "Shown",
            "C1",
        ],
        json.dumps({"text": "Typed"}): [None, None, "Typed", "Typed"],
    }
    extractors = (fhir.code, fhir.display, fhir.label, fhir.code_or_text)
    check(
        spark,
        lambda value: array(*(extract(value) for extract in extractors)),
        cases,
        as_json=True,
    )


def test_extension_lookup_by_name_returns_first_or_greatest_value(spark):
    def make_race_extension(*texts):
        return {
            "url": "http://host.example/race",
            "extension": [{"url": "text", "valueString": text} for text in texts],
        }

    def extract_first_and_greatest(value):
        matches = fhir.child_extensions(value, "race", "text")
        return array(
            fhir.first_text(matches, "valueString"),
            fhir.greatest_text(matches, "valueString"),
        )

    cases = {
        json.dumps(
            [
                make_race_extension(),
                make_race_extension("a", "c"),
                make_race_extension("b"),
            ]
        ): ["a", "c"],
        json.dumps([make_race_extension(None, "b")]): [None, "b"],
        json.dumps(
            [
                {
                    "url": "http://host.example/embrace",
                    "extension": make_race_extension("x")["extension"],
                }
            ]
        ): [None, None],
    }
    check(spark, extract_first_and_greatest, cases, as_json=True)
    full_url_cases = {
        json.dumps([make_race_extension(), {"url": "http://other.example/race"}]): 1
    }
    check(
        spark,
        lambda value: size(fhir.extensions(value, "http://host.example/race")),
        full_url_cases,
        as_json=True,
    )
