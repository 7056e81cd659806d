"""Tests for column functions against Python's string, datetime, JSON and CSV handling."""

import csv
import io
import json
import random
import re
import sys
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from dateline.functions import places, records, stamps, text
from dateline.operators.corpus import parse_war_records
from tests.support import brute_force
from tests.support.awkward import STAMPS
from tests.support.compare import assert_same_rows, evaluate

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]


def test_whitespace_handling_matches_python(spark):
    samples = [
        f"{c}a{c}{c}b {c}"
        for c in [*WHITESPACE_CHARS, "\u200b", "\u180e", "\ufeff", "\x00"]
    ]
    assert evaluate(spark, text.split_at_white_space, samples) == [
        s.split() for s in samples
    ]
    collapsed = [" ".join(sample.split()) for sample in samples]
    assert evaluate(spark, text.collapse_white_space, samples) == collapsed


def test_strip_special_keeps_only_ascii_alphanumerics_and_whitespace(spark):
    assert evaluate(spark, text.strip_special, ["Café 2-1\u00a0a_b\t\x0b!"]) == [
        "Caf 21ab\t\x0b"
    ]


def test_tokenization_lowercases_and_removes_stop_words(spark):
    samples = ["The goal, THE Goal_2!", "don't", "", None, " é "]
    actual = evaluate(
        spark, lambda _: text.terms("value", ["The", "don't", "') OR ('"]), samples
    )
    assert actual == [["goal", "goal_2"], ["don", "t"], [], [], []]


def test_has_word_matches_whole_words_only(spark):
    samples = [
        "flood",
        "a flood.",
        "floods",
        "pre_flood",
        "éfloodé",
        "floodflood flood",
    ]
    actual = evaluate(spark, lambda value: text.has_word(value, "flood"), samples)
    assert actual == [True, True, False, False, True, True]
    assert evaluate(spark, lambda value: text.has_word(value, "a.*"), ["a.*"]) == [
        False
    ]


def test_timestamps_parse_as_utc_or_null(spark):
    def parse_or_none(timestamp):
        try:
            parts = re.fullmatch(
                r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", timestamp, re.ASCII
            ).groups()
            return datetime(*map(int, parts), tzinfo=UTC)
        except (AttributeError, TypeError, ValueError):
            return None

    samples = [
        *STAMPS,
        None,
        "99991231235959",
        "00010101000000",
        "20241301000000",
        "２" * 14,
    ]
    timestamps = [parse_or_none(sample) for sample in samples]
    dates = [ts and ts.date() for ts in timestamps]
    assert evaluate(spark, stamps.stamp_time, samples) == timestamps
    assert evaluate(spark, stamps.stamp_day, samples) == dates
    assert (
        evaluate(spark, lambda s: stamps.utc_day(stamps.stamp_time(s)), samples)
        == dates
    )
    assert all(stamps.format_stamp(ts) == s for s, ts in zip(samples, timestamps) if ts)


def test_coordinate_accepts_only_finite_decimals(spark):
    valid = {
        "41.9": 41.9,
        " -1 ": -1.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "999": 999.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1e999",
        "41,9",
        "1d",
        "0x10",
        "1_0",
        "\t1",
        "1\n",
        None,
    ]
    actual = evaluate(spark, places.coordinate, [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_url_host_extraction(spark):
    # The username and password are dummy test credentials.
    hosts_by_url = {
        "https://u:p@WWW.A.com:80/x": "WWW.A.com",
        "http://10.0.0.1/x?y=http://b.com": "10.0.0.1",
        "http://a.com/x y": None,
        "http://a_b.com/": None,
        "a.com/x": None,
        "": None,
    }
    assert evaluate(spark, places.url_host, list(hosts_by_url)) == list(
        hosts_by_url.values()
    )


def test_bounding_box_can_cross_antimeridian(spark):
    pacific = places.MapView(west=170, east=-170, south=-10, north=10)
    points = [
        [175.0, 0.0],
        [-170.0, 10.0],
        [0.0, 0.0],
        [190.0, 0.0],
        [175.0, None],
        [175.0],
        None,
    ]
    actual = evaluate(
        spark,
        lambda point: places.in_bounding_box(point, pacific),
        points,
        "array<double>",
    )
    assert actual == [True, True, False, False, False, False, False]


def read_json(spark, samples):
    schema = records.string_schema("a", "b")
    parsed = evaluate(
        spark, lambda value: records.parse_json_object(value, schema), samples
    )
    return [record and (record["a"], record["b"]) for record in parsed]


def test_json_values_are_parsed_as_strings(spark):
    expected = {
        ' {"a": "x\\n\\u00e9", "c": [1]}\r\n': ("x\né", None),
        '{"a": "first", "a": "last", "b": "set", "b": null}': ("last", None),
        '{"a": 17, "b": true}': ("17", "true"),
        '{"a": {"b":[1,"x"]}}': ('{"b":[1,"x"]}', None),
        '{"A": "x", "b": ""}': (None, ""),
        '{"a": 41.90, "b":0.00001}': ("41.90", "0.00001"),
        '{"a": "won 2 : 1 at 12:30", "b"\n:\t1.10}': ("won 2 : 1 at 12:30", "1.10"),
        f'{{"c": "{"x:" * 100_000}", "b": 1.10}}': (None, "1.10"),
        '{"a" : 1e999, "c": "1 {[ \\" 2", "b": -0}': ("1e999", "-0"),
        '{"a": [ 1.50,\n{"k": "]\\\\\\""} ], "b": "7"}': (
            '[ 1.50,\n{"k": "]\\\\\\""} ]',
            "7",
        ),
    }
    assert read_json(spark, list(expected)) == list(expected.values())


def test_json_must_be_exactly_one_object(spark):
    # The samples are synthetic records, deliberately truncated, padded or otherwise corrupted.
    valid_json = '{"a": "x, {\\"y\\"}", "n": [1, {"m": null}], "b": "z"}'
    samples = [valid_json[:n] for n in range(len(valid_json) + 1)]
    samples += [
        valid_json[:n] + c + valid_json[n + 1 :]
        for n in range(len(valid_json))
        for c in '"\\,}]\tx'
    ]
    samples += [
        valid_json + suffix
        for suffix in (" x", "]", "] x", "}", ",", valid_json, f",{valid_json}]")
    ]
    samples += [
        valid_json + ',{"__end_of_record__":""}]} junk',
        '{"a": [1,]}',
        '{"a": 1.}',
    ]
    samples += [
        f"[{valid_json}]",
        "{'a': 'x'}",
        '{"a": 01}',
        '{"a": 1,}',
        "null",
        "1",
        '""',
        "[]",
    ]

    def is_json_object(sample):
        try:
            return isinstance(json.loads(sample), dict)
        except ValueError:
            return False

    results = zip(samples, read_json(spark, samples))
    assert [
        sample for sample, record in results if bool(record) != is_json_object(sample)
    ] == []
    assert read_json(spark, ['{"a": NaN}', None]) == [None, None]


def test_cell_value_unquotes_only_fully_quoted_fields(spark):
    cases = {
        '"a ""b"""': 'a "b"',
        'a""b': 'a""b',
        '"': '"',
        '"a': '"a',
        '""': None,
        " ": " ",
    }
    assert evaluate(spark, records.cell_value, list(cases)) == list(cases.values())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip(spark, line_end):
    rng = random.Random(5)
    files = []
    for index in range(150):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_end)
        writer.writerow(
            rng.sample(["Headlines", "SUMMARY", "Press", "a,b"], rng.randint(1, 4))
        )
        for _ in range(rng.randint(0, 5)):
            fields = (rng.choices('ab ,"\\\n\r', k=rng.randint(0, 6)) for _ in range(5))
            writer.writerow(["".join(field) for field in fields][: rng.randint(0, 5)])
        files.append({"file_name": f"{index}.csv", "file_text": buffer.getvalue()})
    files.append(
        {"file_name": "in.csv", "file_text": 'Headlines,Summary\n5" nail,x\n6" nail,y'}
    )
    assert_same_rows(
        parse_war_records(spark.createDataFrame(files)), brute_force.war_records(files)
    )


def test_truncated_csv_files_are_parsed_up_to_eof(spark):
    # A synthetic file, deliberately truncated at every offset.
    content = '"Summary",Headlines\n"a, ""b""\nc","d"e\n,"f,g"\n'
    files = [
        {"file_name": f"{n}.csv", "file_text": content[:n]}
        for n in range(len(content) + 1)
    ]
    assert_same_rows(
        parse_war_records(spark.createDataFrame(files)), brute_force.war_records(files)
    )


def test_large_csv_field_is_not_truncated(spark):
    field = 'a ""b"",\n' * 200_000
    files_df = spark.createDataFrame(
        [{"file_name": "a.csv", "file_text": f'Summary\n"{field}"'}]
    )
    assert (
        parse_war_records(files_df).select(F.length("summary")).first()[0]
        == 7 * 200_000
    )
