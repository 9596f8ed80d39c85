import datetime
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import token, vector
from visitlore.functions import identifiers, json_values, text, times, vectors

A, B, C, D = map(token, "abcd")


@pytest.fixture
def check(spark):
    """Assert that an expression over column ``x`` maps each input to its expected value."""

    def assert_expression_results(data_type, expression, cases):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"x {data_type}"
        )
        results = [row[0] for row in input_df.select(expression).collect()]
        assert results == [expected for _, expected in cases]

    return assert_expression_results


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    padding = "\t\n " + chr(0xA0) + chr(0x2003)
    check(
        "string",
        text.strip("x"),
        {f"{padding}a  b{padding}": "a  b", padding: "", None: None},
    )


def test_words_are_runs_of_letters_and_decimal_digits(check):
    cases = {
        "Day_12: ÉTÉ½ 通訳🙂x": ["day", "12", "été", "通訳", "x"],
        "?!": [],
        None: None,
    }
    check("string", text.words("x"), cases)


def test_render_sentences_uses_fallbacks_and_skips_templates_with_nulls(check):
    templates = ["A {x}.", ("B {x} {none}.", "C {x}."), "D {none}."]
    values = {"x": F.col("x"), "none": F.lit(None).cast("string")}
    check(
        "string",
        text.render_sentences(templates, values),
        {"{x}": "A {x}. C {x}.", "": "", None: ""},
    )


def test_format_epoch_millis_ignores_session_timezone(check):
    cases = {
        1709629500000: "March 05, 2024 at 09:05 AM",
        1710037800000: "March 10, 2024 at 02:30 AM",
        0: "January 01, 1970 at 12:00 AM",
        43_200_000: "January 01, 1970 at 12:00 PM",
        -1: "December 31, 1969 at 11:59 PM",
        times.MIN_EPOCH_MILLIS: "January 01, 0001 at 12:00 AM",
        times.MAX_EPOCH_MILLIS: "December 31, 9999 at 11:59 PM",
        times.MAX_EPOCH_MILLIS + 1: "253402300800000",
        -(2**63): str(-(2**63)),
        None: None,
    }
    check("bigint", times.format_epoch_millis(F.col("x")), cases)


def test_format_epoch_millis_handles_date_skipped_by_session_timezone(spark, check):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    try:
        cases = {1325246400000: "December 30, 2011 at 12:00 PM"}
        check("bigint", times.format_epoch_millis(F.col("x")), cases)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_to_epoch_millis_treats_timestamp_ntz_as_utc(check):
    cases = {
        datetime.datetime(2024, 3, 10, 2, 30): 1710037800000,
        datetime.datetime(1969, 12, 31, 23, 59, 59, 999_500): -1,
        datetime.datetime(9999, 12, 31, 23, 59, 59, 999_000): times.MAX_EPOCH_MILLIS,
        None: None,
    }
    check("timestamp_ntz", times.to_epoch_millis(F.col("x")), cases)


def test_only_valid_timestamp_strings_are_reformatted(check):
    unchanged = [
        "2024-02-30 09:05:00",
        "2024-03-05T09:05:00Z",
        "2024-03-05 24:00:00",
        "soon",
        "",
    ]
    unchanged += [
        "2024-03-05 09:05:00\n",
        " 2024-03-05 09:05:00",
        "0000-01-01 00:00:00",
    ]
    cases = {
        "2024-3-5 9:5:0": "March 05, 2024 at 09:05 AM",
        "2024-03-10 02:30:59": "March 10, 2024 at 02:30 AM",
    }
    check(
        "string",
        times.format_time_text(F.col("x")),
        cases | {value: value for value in unchanged},
    )


def test_parse_object_requires_single_complete_json_object(check):
    # The malformed JSON is synthetic test data.
    invalid_inputs = [
        "",
        "{",
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1},{}',
        '{"a":1}]',
        "{'a':1}",
        "[{}]",
        "1",
    ]
    cases = {' {"a":1}\r\n': '{"a":1}', "{}": "{}", None: None} | dict.fromkeys(
        invalid_inputs
    )
    check("string", F.to_json(json_values.parse_object(F.col("x"))), cases)


def test_json_accessors_are_strictly_typed_and_case_sensitive(check):
    parsed = json_values.parse_object(F.col("x"))
    accessors = (
        json_values.string_member,
        json_values.integer_member,
        json_values.has_keys,
    )
    cases = {
        '{"a":"7"}': ("7", None, False),
        '{"a":7}': (None, 7, False),
        '{"a":{"b":null}}': (None, None, True),
    }
    unmatched_inputs = [
        '{"A":7}',
        '{"a":7.5}',
        '{"a":true}',
        '{"a":[7]}',
        '{"a":{}}',
        '{"a":null}',
        "oops",
    ]
    cases |= dict.fromkeys(
        [*unmatched_inputs, json.dumps({"a": 2**63})], (None, None, False)
    )
    check("string", F.struct(*(accessor(parsed, "a") for accessor in accessors)), cases)


def test_record_keys_flatten_lists_and_skip_nulls(check):
    key = identifiers.build_record_key(F.parse_json("x"), ["a", "b"])
    cases = {
        '{"a":0}': "0",
        '{"a":"7","b":null}': "7",
        '{"a":[1,"2"],"b":3}': "1_2_3",
        '{"a":[]}': None,
        "{}": None,
    }
    check("string", key, cases)


def test_extracts_adjacent_tokens_as_names_and_unpaired_tokens_as_mrns(check):
    em_space = chr(0x2003)
    cases = {
        f"{A} {B} or record {C}.": ([f"{A} {B}"], [C]),
        f"{A} {B} and {C}{em_space}{D}": ([f"{A} {B}", f"{C}{em_space}{D}"], []),
        f"{C} {A} {B}": ([f"{C} {A}"], [B]),
        f"{A}  {A}{B}": ([], [A, A, B]),
        f"chart{A} {B[:-1]} short==": ([], [f"chart{A}"]),
        "visits of Ann Lee " + "x" * 200_000: ([], []),
    }
    check("string", identifiers.extract_patient_identifiers(F.col("x")), cases)


def test_vector_validation_is_consistent_between_spark_and_python(check):
    invalid_vectors = [
        None,
        [],
        [1.0],
        vector(None),
        vector(math.nan),
        vector(math.inf),
        vector(-math.inf),
    ]
    metrics = F.struct(
        vectors.is_valid_vector("x"),
        vectors.is_nonzero_vector("x"),
        vectors.inner_product("x", "x"),
        vectors.cosine("x", "x"),
    )
    cases = [
        (vector(3.0, -4.0), (True, True, 25.0, 1.0)),
        (vector(), (True, False, 0.0, None)),
    ]
    check(
        "array<float>",
        metrics,
        cases + [(value, (False, False, None, None)) for value in invalid_vectors],
    )


@pytest.mark.parametrize("width", [1, 33, 384])
def test_pack_unpack_round_trip_is_lossless(width):
    rng = np.random.default_rng(width)
    nonzero_mask = rng.random((9, width)) < np.linspace(0, 1, 9)[:, None]
    matrix = rng.standard_normal((9, width), np.float32) * nonzero_mask
    packed = vectors.pack(matrix)
    assert (vectors.unpack(packed, width) == matrix).all()
    assert (vectors.unpack(packed[3:7], width) == matrix[3:7]).all()
