import json
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.plans import matches, merged
from touchline.sources import large_json
from touchline.workspace import Workspace


def test_values_are_copied_exactly(spark, scratch):
    # Made-up matches with values that a parser would rewrite.
    bodies = ['{"1": {"odds": 1.10, "n": 1e5, "n": 2}, "2": 7.50, "q\\"": "x"}', '﻿{"2": [1.0 , {}], "é": null}', '{"3": {}']
    rows = [(f"f{i}", datetime(2024, 1, i + 1), b) for i, b in enumerate(bodies)]
    files = spark.createDataFrame(rows, "file_path string, modified_at timestamp, body string")
    texts = merged.match_texts(files)
    want = {"1": '{"odds": 1.10, "n": 1e5, "n": 2}', "2": "[1.0 , {}]", 'q"': '"x"', "é": "null"}
    assert dict(texts.collect()) == want
    ws = Workspace.open(spark, "merged_values")
    folder = merged.write_merged_file(ws, texts, ws.path("merged_values"))
    found = {r.match_id: r.field_count for r in merged.load_merged_file(spark, folder).collect()}
    assert found == {"1": 2, "2": 0, 'q"': 0, "é": 0}
    empty = merged.write_merged_file(ws, texts.where(F.lit(False)), ws.path("merged_values"))
    assert merged.load_merged_file(spark, empty).collect() == []


def test_cut_short_file_is_refused(spark, scratch):
    path = scratch / "cut_short.json"
    path.write_text('{"1": {"team1": "A"}, "2": {"team1": "B"}')
    with pytest.raises(large_json.DamagedFileError, match="cut_short"):
        merged.load_merged_file(spark, str(path))


def test_writer_passes_entries_on_as_they_come():
    taken = []

    def batches():
        for values in ([None], ['"1": 1', None, '"2": 2'], ['"3": 3']):
            taken.append(values)
            yield pa.record_batch([pa.array(values, pa.string())], names=["value"])

    lines = merged._object_lines(batches())
    assert next(lines).column("value").to_pylist() == ['{"1": 1', ',"2": 2'] and len(taken) == 2
    assert [v for batch in lines for v in batch.column("value").to_pylist()] == [',"3": 3', "}"]
    assert [b.column("value").to_pylist() for b in merged._object_lines(iter([]))] == [["{}"]]
