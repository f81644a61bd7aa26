import datetime
import itertools
import json
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.builders import table
from tillstream.functions import keys, numbers, payloads, text, times, values


def evaluate(spark, expression, inputs, data_type="string"):
    """Evaluate the expression for each input, supplied in column ``x``."""
    return [
        row[0]
        for row in table(spark, f"x {data_type}", [(item,) for item in inputs])
        .select(expression)
        .collect()
    ]


def assert_evaluates_to(spark, expression, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_json_object_requires_single_valid_object(spark):
    # These synthetic payloads are deliberately malformed.
    malformed = [
        None,
        "",
        "text",
        "null",
        "7",
        '""',
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
    ]
    malformed += [
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"b":"\\q","a":1}',
    ]
    malformed += [
        '{"a":1}],"x":[1',
        '{"a":1},{"closed":true}]}',
        '{"a":01.5}',
        '{"a":1.}',
        "{1.5:2}",
        '{"a":1.5.5}',
    ]
    for schema in ("struct<a:string>", "struct<a:string,b:array<string>>"):
        assert evaluate(spark, payloads.json_object("x", schema), malformed) == [
            None
        ] * len(malformed)


def test_json_object_preserves_numeric_literals(spark):
    payload = (
        r'{"a": 99999999999999.99 ,"b":"x\":1.50,\\","c":[-12.50,7,1E+400,12345678.90]}'
    )
    parsed = payloads.json_object("x", "struct<a:string,b:string,c:array<string>>")
    expected = (
        "99999999999999.99",
        'x":1.50,\\',
        ["-12.50", "7", "1E+400", "12345678.90"],
    )
    large_payload = json.dumps({"c": ["\n"] * 50_000, "a": 0.5})
    assert evaluate(spark, parsed, [payload, large_payload]) == [
        expected,
        ("0.5", None, ["\n"] * 50_000),
    ]


def test_json_object_ignores_duplicate_unknown_keys(spark):
    parsed = payloads.json_object(
        "x", "struct<page:struct<a:string>,common:struct<mid:string>,ts:string>"
    )
    duplicate_key_payloads = [
        '{"x":1,"x":2,"page":7,"common":{"mid":"d"},"ts":5}',
        '{"page":[],"common":{"y":1,"y":1,"mid":7}}',
    ]
    assert evaluate(spark, parsed, duplicate_key_payloads) == [
        (None, ("d",), "5"),
        (None, ("7",), None),
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    parsed = payloads.json_object(
        "x", "struct<inner:struct<a:string>,rows:array<map<string,string>>,n:string>"
    )
    payload = ' {"inner":"text","rows":[5,{"k":1,"j":null},null],"n":7}\n'
    assert evaluate(spark, parsed, [payload, "{}"]) == [
        (None, [None, {"k": "1", "j": None}, None], "7"),
        (None,) * 3,
    ]


def test_raw_text_prefilters_never_drop_entry_events(spark):
    distractors = [{}, {"last_page_id": "x"}, {"page": {"last_page_id": "x"}}]
    distractors += [{"note": '}{"last_page_id":"x"'}, {"note": "page"}]
    pages = [{}, {"last_page_id": None}, {"inner": {"last_page_id": "x"}}]
    pages += [{'a"last_page_id': "x"}, {"note": "last_page_id"}]
    entries = [
        json.dumps(
            {"before": before, "page": page, "after": after, **extra},
            separators=(",", ":"),
        )
        for before, page, after, extra in itertools.product(
            distractors, pages, distractors, distractors[:2]
        )
    ]
    entries += [entry.replace("page", "p\\u0061ge") for entry in entries]
    prefilter = payloads.may_mention("x", "page") & ~payloads.surely_has_text(
        "x", "page", "last_page_id"
    )
    assert all(evaluate(spark, prefilter, entries))
    assert not any(
        evaluate(
            spark,
            prefilter,
            ['{"page":{"page_id":"a","last_page_id":""}}', '{"start":{}}'],
        )
    )


def test_parses_integers_and_epoch_millis(spark):
    invalid_cases = dict.fromkeys(
        ["", " 7", "7\n", "+7", "7.0", "1e3", "７", str(2**63), None]
    )
    assert_evaluates_to(
        spark,
        values.integer("x"),
        {"007": 7, "-7": -7, str(-(2**63)): -(2**63), **invalid_cases},
    )
    assert_evaluates_to(
        spark,
        values.parse_epoch_millis("x"),
        {"0": 0, "9" * 13: 10**13 - 1, "1" * 14: None, "-7": None, **invalid_cases},
    )


def test_amounts_round_half_away_from_zero(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.5E7": Decimal(15_000_000),
    }
    assert_evaluates_to(
        spark,
        values.money("x"),
        {**cases, "": None, "n/a": None, "NaN": None, "1" * 15: None},
    )


def test_timestamps_must_be_valid_and_match_full_format(spark):
    invalid = [
        "2024-03-10",
        "2024-3-10 02:30:00",
        "2024-02-30 00:00:00",
        "0000-00-00 00:00:00",
        "2024-03-10 24:00:00",
    ]
    new_york_dst_gap = {"2024-03-10 02:30:00": "2024-03-10 02:30:00"}
    assert_evaluates_to(
        spark,
        times.time_text(values.wall_time("x")),
        {**new_york_dst_gap, **dict.fromkeys(invalid)},
    )


def test_epoch_millis_round_down_before_1970(spark):
    just_before_epoch = datetime.datetime(1969, 12, 31, 23, 59, 59, 999_999)
    assert_evaluates_to(
        spark, times.epoch_ms("x"), {just_before_epoch: -1}, "timestamp_ntz"
    )
    assert_evaluates_to(
        spark,
        times.period_start_ms("x", 5),
        {just_before_epoch: -5000},
        "timestamp_ntz",
    )


def test_date_and_hour_use_given_time_zone(spark):
    local_time = times.from_epoch_ms("x", "Asia/Shanghai")
    date_hour = F.concat_ws(
        " ", times.day_text(local_time), times.format_hour(local_time)
    )
    assert_evaluates_to(spark, date_hour, {1709222400000: "2024-03-01 00"}, "long")


def test_age_uses_365_day_years_truncated_toward_zero(spark):
    birth_date = datetime.datetime(2000, 1, 1)
    ages = {
        birth_date + datetime.timedelta(days): age
        for days, age in {364.99: 0, 365: 1, -364: 0, -365: -1}.items()
    }
    assert_evaluates_to(
        spark, times.age_at(F.lit(birth_date.date()), "x"), ages, "timestamp_ntz"
    )


@pytest.mark.parametrize(
    "day", ["2024-3-1", "20240301", "2024-02-30", "2024-W09-5", "", None]
)
def test_validate_day_rejects_malformed_dates(day):
    with pytest.raises(ValueError):
        times.validate_day(day)


def test_percentages_match_exact_arithmetic(spark):
    pairs = [
        (1, 2000),
        (-1, 2000),
        (1, -2000),
        (3, 2000),
        (-3, 2000),
        (2, 3),
        (0, 5),
        (10**18 - 1, 2000 * 10**18),
    ]
    df = table(
        spark,
        "part decimal(26,2), whole decimal(26,2)",
        [tuple(map(Decimal, p)) for p in [*pairs, (1, 0)]],
    )
    expected = [
        math.floor(Fraction(1000 * part, whole) + Fraction(1, 2)) / 10
        for part, whole in pairs
    ]
    assert [
        row[0] for row in df.select(numbers.percent("part", "whole")).collect()
    ] == [*expected, None]


def test_row_keys_are_padded_reversed_and_round_trip(spark):
    assert_evaluates_to(
        spark, keys.rowkey("x"), {"123": "3210000000", "12345678901": "10987654321"}
    )
    ids = [0, 7, 100, -5, 12345678901]
    assert evaluate(spark, keys.id_of_rowkey(keys.rowkey("x")), ids, "bigint") == ids
    assert_evaluates_to(
        spark,
        keys.id_of_rowkey(keys.rowkey("x")),
        {"007": 7, "00000000007": None, "x": None},
    )


def test_tokenizes_text(spark):
    cases = {
        "Red手机 2-Pack": ["red", "手", "机", "2", "pack"],
        "ＲＥＤ Café😀": ["ｒｅｄ", "café"],
        " !": [],
        None: None,
    }
    assert_evaluates_to(spark, text.tokens("x"), cases)


@pytest.mark.parametrize(
    "term", ["red", "k", "s", "ß", "i", "İ", "ΑΣ", "ασ", "σ", "ǆ", "手", "𐐨", "1"]
)
def test_keyword_pattern_counts_match_token_counts(spark, term):
    fragments = [
        "red",
        "RED",
        "k",
        "K",
        "s",
        "ſ",
        "ß",
        "ẞ",
        "i",
        "I",
        "ı",
        "İ",
        "Α",
        "α",
        "Σ",
        "σ",
        "ς",
        "ǅ",
        "Ǆ",
    ]
    fragments += ["手", "𠀀", "𐐀", "𐐨", "😀", "1", "²", "́", "\n", *" " * 12]
    choices = random.Random(1).choices
    titles = ["".join(choices(fragments, k=8)) for _ in range(3000)]
    (pattern,) = text.keyword_patterns(spark, term)
    matching_token_count = F.size(
        F.filter(text.tokens("x"), lambda token: token == term.lower())
    )
    expected = evaluate(spark, matching_token_count, titles)
    assert (
        any(expected)
        and evaluate(spark, text.occurrences("x", pattern), titles) == expected
    )


def test_highlight_terms_preserves_unmatched_text(spark):
    highlighted = text.highlight_terms(
        "x", text.keyword_patterns(spark, "RED 手机"), "$[", "\\]"
    )
    assert_evaluates_to(
        spark, highlighted, {"Red手机\tinfrared": "$[Red\\]$[手\\]$[机\\]\tinfrared"}
    )
