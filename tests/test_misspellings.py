from itertools import product

import pytest

from touchline.functions.names import _fold
from touchline.plans import misspellings
from touchline.plans.roster import current_roster
from touchline.sources import landing


def errors(name, letters):
    """All texts one typing error away from a name."""
    cuts = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    for a, b in cuts:
        out |= {a + c + b for c in letters} | {a + c + b[1:] for c in letters if b}
    return out - {name}


def test_one_error_apart_finds_all_short_names(spark):
    names = ["".join(p) for n in range(5) for p in product("abé", repeat=n)]
    frame = spark.createDataFrame([(n,) for n in names], "one string")
    other = frame.withColumnRenamed("one", "other")
    forms = frame.select("one", misspellings.F.explode(misspellings.shortened("one")).alias("form")).join(
        other.select("other", misspellings.F.explode(misspellings.shortened("other")).alias("form")), "form"
    )
    got = {(r.one, r.other) for r in forms.where(misspellings.one_error_apart("one", "other")).collect()}
    assert got == {(a, b) for a in names for b in errors(a, "abé") if b in names}


def test_suggestions_equal_a_search_through_all_errors(spark, data_dir):
    roster = current_roster(landing.player_info(spark, str(data_dir / "sf0.001")))
    members = {(r.player_name, r.team) for r in roster.collect() if r.player_name is not None}
    folded = {}
    for name, _ in members:
        folded.setdefault(_fold(name), set()).add(name)
    letters = set("".join(folded))
    # Made-up typing errors in real roster names.
    entries = []
    for i, (name, team) in enumerate(sorted(members, key=str)[:60]):
        wrong = [name[:2] + name[3:], name[1:2] + name[:1] + name[2:], name + "x", name, name[:-2]][i % 5]
        entries += [(wrong, team), (wrong, "Elsewhere"), (wrong, None)]
    entries.append((None, "Elsewhere"))
    want = {}
    for name, club in entries:
        if name is None or _fold(name) in folded:
            continue
        for meant in errors(_fold(name), letters) & set(folded):
            for suggestion in folded[meant]:
                games, at_club = want.get((name, suggestion), (0, 0))
                want[name, suggestion] = games + 1, at_club + ((suggestion, club) in members and club is not None)
    got = misspellings.name_suggestions(spark.createDataFrame(entries, "player_name string, club string"), roster)
    assert {(r.player_name, r.suggestion): (r.played_games, r.club_games) for r in got.collect()} == want
    assert len(want) > 20 and got.count() == len(want)


def test_shortened_names_are_never_sent_whole_to_every_task(spark):
    roster = spark.createDataFrame([("Made Upname", "A"), ("Other Name", "B")], "player_name string, team string")
    starters = spark.createDataFrame([("Mde Upname", "A"), ("Other Name", "B")], "player_name string, club string")
    found = misspellings.name_suggestions(starters, roster)
    assert [tuple(r) for r in found.collect()] == [("Mde Upname", "Made Upname", 1, 1)]
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
