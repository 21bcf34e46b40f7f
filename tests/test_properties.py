"""Property tests: generated keyed JSON files against Python's parser; counts add up."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.operators import lineups
from touchline.plans.matches import current_matches, match_records, validate_files

# Made-up player names: letters with accents, blanks, commas and quotes.
names = st.one_of(st.none(), st.text(alphabet="AaÇçĞğ ,.'\"-Øé", min_size=0, max_size=8))
lineup = st.one_of(st.none(), st.lists(names, max_size=4), st.integers(), st.text(max_size=3))
match = st.fixed_dictionaries({}, optional={"team1_startings": lineup, "team2_startings": lineup, "venue": st.text(max_size=3)})
document = st.dictionaries(st.text(alphabet="0123456789cup.", min_size=1, max_size=5), match, max_size=4)
layout = st.tuples(st.sampled_from([None, 2, 4]), st.booleans(), st.booleans(), st.integers(min_value=0, max_value=3))


def render(doc, fmt):
    indent, crlf, bom, cut = fmt
    text = json.dumps(doc, indent=indent, ensure_ascii=False)
    if crlf:
        text = text.replace("\n", "\r\n")
    if cut and len(text) > 2:
        text = text[: len(text) - cut]
    return ("\ufeff" if bom else "") + text


def python_records(path, body):
    text = body[1:] if body.startswith("\ufeff") else body
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    out = []
    for key, value in doc.items():
        arrays = []
        for f in ("team1_startings", "team2_startings"):
            v = value.get(f) if isinstance(value, dict) else None
            arrays.append(v if isinstance(v, list) else None)
        out.append((path, key, *arrays))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(document, layout), min_size=1, max_size=6))
def test_generated_files_parse_like_python(spark, files):
    t = dt.datetime(2024, 1, 1)
    rows = [(f"f/{i}.json", t + dt.timedelta(hours=i), render(doc, fmt)) for i, (doc, fmt) in enumerate(files)]
    df = spark.createDataFrame(rows, "file_path STRING, modified_at TIMESTAMP, body STRING")
    valid = {r.file_path: r.valid for r in validate_files(df).collect()}
    want = []
    for path, _, body in rows:
        recs = python_records(path, body)
        assert valid[path] == (recs is not None), body
        want += recs or []
    got = [(r.file_path, r.match_id, r.team1_startings, r.team2_startings) for r in match_records(df).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_counts_add_up_to_entries(spark, data_dir):
    files = spark.read.parquet(str(data_dir / "sf0.01" / "match_files.parquet"))
    current = current_matches(match_records(files))
    starters = lineups.flatten_starters(current)
    total = current.select(
        F.sum(F.coalesce(F.array_size("team1_startings"), F.lit(0)) + F.coalesce(F.array_size("team2_startings"), F.lit(0)))
    ).first()[0]
    counted = lineups.appearance_counts(starters).agg(F.sum("played_games")).first()[0]
    assert counted == starters.count() == total
