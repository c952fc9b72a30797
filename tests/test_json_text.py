"""Tests comparing strict JSON decoding with Python's parser. Malformed inputs are synthetic."""

import json
import random

import pytest

from stockpot.functions import json_text
from stockpot.runtime.execution import create_local_df
from tests.comparing import collect_rows

KEYS = ("a", "b")
SEEDS = [
    '{"a": "x\\"y\\\\", "b": [1, "\\u00f1 \\ud83c\\udf36", null], "c": {"a": "inner"}}',
    '{"a": 1, "a": null, "b": "7", "": false}',
    '{"a": "[\\"\\\\uD83C\\\\uDF36\\"]", "b": {"z": 1, "y": [true]}, "A": "upper"}',
    '[{"a": "é"}, {}, {"b": -20, "b": "last"}]',
    " [ ] ",
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    mutations = [seed[:end] for seed in SEEDS for end in range(len(seed) + 1)]
    for _ in range(3000):
        seed = rng.choice(SEEDS)
        position = rng.randrange(len(seed) + 1)
        fragment = rng.choice([*"{}[],:\"\\' \t\n\f0x", "", "null", "NaN", "]}", "},{"])
        mutations.append(
            seed[:position] + fragment + seed[position + rng.randrange(2) :]
        )
    return [mutation for mutation in mutations if _is_unicode(_parse_objects(mutation))]


def _is_unicode(value) -> bool:
    return not any(
        "\ud800" <= char <= "\udfff" for char in json.dumps(value, ensure_ascii=False)
    )


def _parse_objects(text: str) -> list[dict] | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    items = value if isinstance(value, list) else [value]
    return items if all(isinstance(item, dict) for item in items) else None


def _as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _evaluate(spark, texts, expression) -> list:
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return [row["value"] for row in collect_rows(df.select(expression.alias("value")))]


def test_parses_objects_and_arrays_of_objects(spark, texts):
    parsed_arrays = _evaluate(spark, texts, json_text.parse_objects("text", KEYS))
    parsed_objects = _evaluate(spark, texts, json_text.parse_object("text", KEYS))
    for text, array, obj in zip(texts, parsed_arrays, parsed_objects):
        items = _parse_objects(text)
        expected = items and [
            {key: _as_text(item.get(key)) for key in KEYS} for item in items
        ]
        assert array == expected, text
        assert obj == (
            expected[0] if expected and text.strip().startswith("{") else None
        ), text


def test_describe_objects_reports_value_types(spark, texts):
    kinds = {str: "string", type(None): "null"}
    for text, actual in zip(
        texts, _evaluate(spark, texts, json_text.describe_objects("text"))
    ):
        items = _parse_objects(text)
        expected = items and [
            [
                {"field": key, "kind": kinds.get(type(value), "other")}
                for key, value in item.items()
            ]
            for item in items
        ]
        assert actual == expected, text


def test_long_strings_with_many_escapes(spark):
    value = 'é"\\' * 100_000
    text = json.dumps({"a": value})
    assert _evaluate(spark, [text], json_text.parse_object("text", ("a",))) == [
        {"a": value}
    ]
    assert (
        _evaluate(spark, [text], json_text.describe_objects("text"))[0][0][0]["kind"]
        == "string"
    )
    (unescaped,) = _evaluate(spark, [text], json_text.unescape_non_ascii("text"))
    assert unescaped == json.dumps({"a": value}, ensure_ascii=False)


def test_unescapes_only_complete_non_ascii_characters(spark):
    text = r'{"a": "\u00F1\ud83c\udf36 \\u00f1 \\\u00e9 \u0022\n \ud83c", "a": 1.50}'
    expected = r'{"a": "ñ🌶 \\u00f1 \\é \u0022\n \ud83c", "a": 1.50}'
    assert _evaluate(spark, [text], json_text.unescape_non_ascii("text")) == [expected]


def test_preserves_non_string_literals(spark):
    numbers = [
        "0.0001",
        "12345678.5",
        "0.12345678901234567890123",
        "1e400",
        "-0",
        "1.50E+2",
    ]
    expected = {number: number for number in numbers} | {
        '{"z": "🌶", "b": 1}': '{"z":"🌶","b":1}',
        '[ "🌶" ,\n 2.0 ]': '["🌶",2.0]',
        '[{"1": [0.0001]}, "\'1:", "a \\" 2.0", "", true]': (
            '[{"1":[0.0001]},"\'1:","a \\" 2.0","",true]'
        ),
        '"\'1:"': "'1:",
    }
    texts = [f'{{"b": 7, "a": {value}}}' for value in expected]
    actual = _evaluate(spark, texts, json_text.parse_object("text", KEYS))
    assert [record["a"] for record in actual] == list(expected.values())
    malformed = [
        '{"b": 7, 1: 2}',
        '{"b": 07}',
        '{"b": 7.}',
        '{"b": 7, "a": "x\\1}',
        '{"b": 7 8}',
    ]
    assert _evaluate(spark, malformed, json_text.parse_object("text", KEYS)) == [
        None
    ] * len(malformed)
