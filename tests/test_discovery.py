"""Test schema discovery against a recursive traversal of parsed JSON. The malformed inputs are intentional."""

import datetime
import json
from collections import Counter, defaultdict

from callsieve import schemas
from callsieve.operators.discovery import discover_schema
from tests.compare import assert_same_rows
from tests.rows import make_df

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
}

VALID_BODIES = [
    f'[1, -0, 1.0, 1e2, -1.5E-7, {"9" * 1500}, 0.{"3" * 1500}, true, false, null, "", "{{}}", "null", [], {{}}]',
    r'[{"a": "say \"x\": 1, \\", "A": "\\\"", "12": 3, "ab": "true", "é\n\"": [1, [2.5], {"": null}]}]',
    ' \n[ {"a" : 1 , "a"\t: {"b": 1, "b": [false]}, "a.b": "same path"}, {"a": {"b": 2}, "a": null} ]\r\n',
    "[" + '{"in": [' * 7 + "7" + "]}" * 7 + "]",
    json.dumps([{"a": number, "long": 'x"\\' * 9000} for number in range(5)]),
    "[]",
]
MALFORMED_BODIES = [
    "",
    "[1,]",
    "[01]",
    "[1] 2",
    "[1],[2]",
    '{"a": 1}',
    "[NaN]",
    "['a']",
    '["cut',
    '"[1]"',
    '["a\tb"]',
    "null",
]


def walk_json(path: str, value):
    yield path, JSON_TYPES.get(type(value), "null")
    for name, member in value.items() if isinstance(value, dict) else ():
        yield from walk_json(f"{path}.{name}", member)
    for item in value if isinstance(value, list) else ():
        yield from walk_json(f"{path}[]", item)


def test_counts_values_by_path_and_type(spark):
    dated_bodies = [
        (datetime.date(2024, 10, 15 + i % 4), body)
        for i, body in enumerate(VALID_BODIES * 3)
    ]
    per_file_counts = defaultdict(list)
    for day, body in dated_bodies:
        for path_and_type, count in Counter(
            pair for element in json.loads(body) for pair in walk_json("$", element)
        ).items():
            per_file_counts[day, *path_and_type].append(count)
    expected = [
        (
            *key,
            sum(counts),
            len(counts),
            min(other[0] for other in per_file_counts if other[1:] == key[1:]),
        )
        for key, counts in per_file_counts.items()
    ]
    files = [(f"calls_{day}_{i}", body) for i, (day, body) in enumerate(dated_bodies)]
    files += [
        (f"calls_2024-10-01_{i}", body) for i, body in enumerate(MALFORMED_BODIES)
    ]
    files += [("calls_2024-02-30_x", "[1]"), ("backup", "[1]")]
    assert_same_rows(
        discover_schema(make_df(spark, files, schemas.LANDING_FILE_SCHEMA)).collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        discover_schema(make_df(spark, [], schemas.LANDING_FILE_SCHEMA)).collect() == []
    )
