import json
import random

import pytest
from pyspark.sql import functions as F

from touchline.sources import keyed_json, large_json

SMALL_BLOCKS = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get(SMALL_BLOCKS)
    yield lambda size: spark.conf.set(SMALL_BLOCKS, size)
    spark.conf.set(SMALL_BLOCKS, before)


def read(spark, path):
    """Keys and parsed values in file order, or None for a damaged file."""
    parts = keyed_json.parse_documents(large_json.read_objects(spark, str(path)))
    parts = parts.select("file_path", "place", "sound", "last", "valid", "body")
    rows = parts.collect()
    if not rows:
        return None
    try:
        large_json.require_whole(spark.createDataFrame(rows, parts.schema))
    except large_json.DamagedFileError:
        return None
    entries = {}
    for row in sorted(rows, key=lambda r: r.place):
        entries |= {k: json.loads(v) for k, v in large_json.raw_entries(row.body).items()}
    return entries


# Made-up values that make it hard to tell braces in strings from real ones.
VALUES = [
    {}, [], None, 3, 1.5, "}", '"}{', "\\", '\\"}', {"a": {"b": [{}, {"c": "}}"}]}}, [{"x": 1}, {"y": [2]}], "é漢😀}", {"k": "\\\\"}, {"n": [[], [{}]]},
]


@pytest.mark.parametrize("size", ["16", "64", "1000"])
def test_blocks_give_the_entries_of_the_whole_text(spark, scratch, small_blocks, size):
    small_blocks(size)
    rng = random.Random(size)
    for i in range(6):
        value = {f"k{j}{rng.choice(['', '}', chr(34), '{'])}": rng.choice(VALUES) for j in range(rng.choice([0, 1, 3, 40]))}
        text = json.dumps(value, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5)
        path = scratch / f"large_{size}_{i}.json"
        path.write_text(rng.choice(["", "﻿"]) + rng.choice(["", " \n"]) + text + rng.choice(["", "\n", "\r\n "]), encoding="utf-8")
        assert read(spark, path) == value


DAMAGED = [
    '{"a": {"b": 1}', '{"a": {"b": 1}}}', '{"a": {"b": 1}} x', '{"a": {"b": 1},}', '{"a": {"b": 1} "c": {}}', '{"a": {}, , "b": {}}',
    '[{"a": {}}, {"b": {}}]', '{"a": {"b": "1}}', '{"a": {}, "b"', '{,"a": {}}', '{"a": {}}{"b": {}}', "x", "{", '{"a": [}', '3', '{"a": {}, "b": 1',
]


@pytest.mark.parametrize("text", DAMAGED)
def test_damaged_files_are_refused(spark, scratch, small_blocks, text):
    small_blocks("8")
    path = scratch / f"damaged_{DAMAGED.index(text)}.json"
    path.write_text(text)
    assert read(spark, path) is None


def test_raw_entries_keep_digits_and_last_values():
    text = ' {"a" : {"x": 1.10,  "y": 1e5} , "b":"q\\u00e9", "a": [1.0 , 2], "é": null}'
    assert large_json.raw_entries(text) == {"a": "[1.0 , 2]", "b": '"q\\u00e9"', "é": "null"}
    assert large_json.raw_entries("{ }") == {}
