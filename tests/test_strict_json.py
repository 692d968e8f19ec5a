"""Text that is one JSON value, and text that only begins with one."""

from __future__ import annotations

import pytest

from taskledger.functions import is_json, is_json_object, json_map, json_objects

# Made-up texts: (text, is JSON, is a JSON object).
CASES = [
    ('{"a":1}', True, True), ('\n {"a":1} ', True, True), ('{"a":1,"a":2}', True, True), ("{}", True, True),
    ('{"a":1} junk', False, False), ('{"a":1}{"b":2}', False, False), ('{"a":1},{"b":2}', False, False),
    ('{"a":1}] junk', False, False), ('{"a":1}} junk', False, False), ('{"a":1}]}', False, False), ('{"a":1},"k":2', False, False),
    ('{"a":1},"d":{"b":2}', False, False), ('{"a":1},null', False, False), ('{"a":{"b":[1]},"c":null}', True, True),
    ('{"a":NaN}', False, False), ('{"a":-Infinity}', False, False), ('{"a":"NaN","b":1.5}', True, True), ("NaN", False, False),
    ("null\n", True, False), ('{"a":', False, False), ("{'a':1}", False, False), ("[1, 2]", True, False), ("15", True, False),
    ('"x"', True, False), ("null", True, False), ("", False, False), (None, False, False), ("plain text", False, False),
]


@pytest.fixture(scope="module")
def judged(spark):
    df = spark.createDataFrame([(n, c[0]) for n, c in enumerate(CASES)], "n int, t string")
    return {r["n"]: r for r in df.select("n", is_json("t").alias("v"), is_json_object("t").alias("o"),
                                         json_map("t").alias("m"), json_objects("t").alias("l")).collect()}


@pytest.mark.parametrize("n", range(len(CASES)))
def test_whole_text_is_judged(judged, n):
    row = judged[n]
    assert (row["v"], row["o"], row["m"] is not None) == (CASES[n][1], CASES[n][2], CASES[n][2])


@pytest.mark.parametrize("n", range(len(CASES)))
def test_objects_are_listed_as_they_are_mapped(judged, n):
    row = judged[n]
    assert row["l"] == (None if row["m"] is None else [row["m"]])
