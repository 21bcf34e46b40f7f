"""Keyed JSON parsing against Python's json module on hand-made odd documents."""

import datetime as dt
import json

from touchline.plans.matches import match_records, validate_files
from touchline.sources import keyed_json

# Made-up match files for the test: BOM, CRLF, truncation, trailing text,
# duplicate keys, dotted keys, non-array lineups, NULL elements and {}.
BODIES = {
    "a/plain.json": '{"0": {"team1_startings": ["Ada", "Çağrı"], "team2_startings": ["Lee, Jr.", "Mo"]}}',
    "a/bom.json": '\ufeff{"1": {"team1_startings": ["Ada", "Ada"], "team2_startings": ["Mo", "Ghost"]}}',
    "a/crlf.json": '{\r\n  "10": {"team1_startings": ["Çağrı", null],\r\n "team2_startings": []}\r\n}\r\n',
    "a/dotted.json": '{"cup.1": {"team1_startings": ["Free", "ada"], "team2_startings": null}, "11": {"venue": "x"}}',
    "a/empty.json": "{}",
    "a/truncated.json": '{"12": {"team1_startings": ["Ada"',
    "a/trailing.json": '{"13": {}} {"14": {}}',
    "a/array.json": '[{"15": {}}]',
    "a/dupkey.json": '{"16": {"team1_startings": ["old"]}, "16": {"team1_startings": ["new"], "team2_startings": "Mo"}}',
    "a/notobject.json": '{"17": 5, "18": {"team1_startings": {"x": 1}}}',
    "b/double_bom.json": '\ufeff\ufeff{"19": {}}',
}


def python_parse(body: str):
    text = body[1:] if body.startswith("\ufeff") else body
    try:
        doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def lineup(value, field):
    if not isinstance(value, dict):
        return None
    arr = value.get(field)
    if not isinstance(arr, list):
        return None
    return [x if x is None else str(x) for x in arr]


def files_frame(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(p, t + dt.timedelta(minutes=i), b) for i, (p, b) in enumerate(sorted(BODIES.items()))]
    return spark.createDataFrame(rows, "file_path STRING, modified_at TIMESTAMP, body STRING")


def test_validation_matches_python(spark):
    got = {r.file_path: r for r in validate_files(files_frame(spark)).collect()}
    for path, body in BODIES.items():
        ref = python_parse(body)
        row = got[path]
        assert row.has_bom == body.startswith("\ufeff"), path
        assert row.valid == (ref is not None), path
        assert row.n_matches == (None if ref is None else len(ref)), path
        assert (row.error is None) == (ref is not None), path


def test_records_match_python(spark):
    got = sorted(
        (r.file_path, r.match_id, r.team1_startings, r.team2_startings)
        for r in match_records(files_frame(spark)).collect()
    )
    want = []
    for path, body in BODIES.items():
        ref = python_parse(body)
        for key, value in (ref or {}).items():
            want.append((path, key, lineup(value, "team1_startings"), lineup(value, "team2_startings")))
    assert got == sorted(want)


def test_quarantine_resolution_odd_cases(spark):
    from touchline.plans.matches import quarantine_resolution

    t = dt.datetime(2024, 1, 1)
    # Made-up deliveries: truncated files and their retries.
    rows = [
        ("s/a.json", t, '{"1": {'),
        ("s/a_retry.json", t + dt.timedelta(days=2), '{"1": {}}'),
        ("s/a_retry_retry.json", t + dt.timedelta(days=3), "{}"),
        ("s/b.json", t + dt.timedelta(days=5), '{"2": ['),
        ("s/b_retry.json", t + dt.timedelta(days=1), '{"2": {}}'),
        ("s/c.json", t, '{"3": ['),
        ("s/c_retry.json", t + dt.timedelta(days=1), '{"3": ['),
        ("s/d.json", t, "oops"),
    ]
    df = spark.createDataFrame(rows, "file_path STRING, modified_at TIMESTAMP, body STRING")
    got = {r.file_path: (r.retry_file, r.resolved) for r in quarantine_resolution(validate_files(df)).collect()}
    assert got == {
        "s/a.json": ("s/a_retry.json", True),
        "s/b.json": (None, False),
        "s/c.json": (None, False),
        "s/c_retry.json": (None, False),
        "s/d.json": (None, False),
    }


def test_text_after_the_object_is_invalid(spark):
    # Made-up damaged files.
    bodies = ['{"1": {}}]', '{"1": {}}] junk', '{"1": {}},', '{"1": {}} {"2": {}}', '{"1": {}}, "x"', ' {"1": {}} ']
    files = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    valid = {r.n: r.valid for r in keyed_json.parse_documents(files).collect()}
    assert valid == {0: False, 1: False, 2: False, 3: False, 4: False, 5: True}


def test_element_text_does_not_depend_on_neighbours(spark):
    match = '"1": {"a": [1.0, "x", null, true]}'
    files = spark.createDataFrame([(0, "{" + match + "}"), (1, "{" + match + ', "2": 5}')], "n int, body string")
    entries = keyed_json.typed_entries(keyed_json.parse_documents(files).drop("body"), "key", ["a"])
    rows = [r.a for r in entries.where("key = '1'").collect()]
    assert len(rows) == 2 and rows[0] == rows[1]
