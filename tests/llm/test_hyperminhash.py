import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import hyperminhash as hmh
from touchline.operators.graph import star_forest


def shingles(text, width=3):
    words = (text or "").lower().split()
    return {" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(sets, percent=85):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                old, new = sorted((label[i], label[j]), reverse=True)
                label = [new if x == old else x for x in label]
    return label


def families(rng, groups, copies, words):
    """Texts in families whose members differ in a few to many words."""
    texts = []
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice(words))]
        for _ in range(rng.choice(copies)):
            text = list(base)
            for _ in range(rng.randrange(1 + len(base) // 15)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(text).upper() if rng.random() < 0.1 else " ".join(text))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("limits", [{}, {"BAND_CLASSES": 3, "TILE_CLASSES": 5}])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, limits):
    rng = random.Random(5)
    texts = families(rng, 60, [1, 2, 3, 25], [1, 2, 4, 8, 9, 30, 200]) + ["", None, " \n", "one", "ONE"]
    if limits:
        monkeypatch.setattr(hmh.candidate_links, "__defaults__", (limits["BAND_CLASSES"],))
        monkeypatch.setattr(hmh.confirmed_links, "__defaults__", (limits["TILE_CLASSES"], hmh.TILE_SHINGLES))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    sets = [shingles(t) for t in texts]
    got = {r.doc_id: r for r in hmh.near_duplicates(frame, 3, 85).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == components(sets)


def test_full_set_links_of_a_dense_group():
    rng = np.random.default_rng(6)
    sets = []
    for _ in range(150):
        kept = rng.random(100) > rng.random() * 0.25
        sets.append(np.unique(np.concatenate([np.flatnonzero(kept), 1000 + rng.integers(0, 300, rng.integers(0, 12))])))
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    ours, theirs = hmh.full_set_links(np.concatenate(sets).astype(np.uint64), owners, len(sets), 85)
    label = list(range(len(sets)))
    for u, v in zip(ours, theirs):
        old, new = sorted((label[u], label[v]), reverse=True)
        label = [new if x == old else x for x in label]
    assert label == components([set(s.tolist()) for s in sets]) and len(ours) < len(sets)


@pytest.mark.parametrize("size", [10, 300, 20_000])
def test_estimates_are_corrected_for_registers_that_agree_by_chance(size):
    rng = np.random.default_rng(size)
    found = []
    for _ in range(40):
        pool = np.unique(rng.integers(0, 1 << 64, size + size // 4, dtype=np.uint64))
        rng.shuffle(pool)
        one, other = np.sort(pool[:size]), np.sort(pool[-size:])
        both = hmh.registers(np.append(one, other), np.repeat([0, 1], size), 2)
        odds = hmh.register_odds(np.array([size]))[0]
        found.append(hmh.similarity((both[0] == both[1]).mean(), odds @ odds))
    shared = 2 * size - len(pool)
    assert abs(np.mean(found) - shared / len(pool)) < 0.04 and min(found) > shared / len(pool) - hmh.MARGIN


def test_register_bytes():
    values = np.array([1 << 63, (1 << 63) | (0b1011 << 59), 1 << 62, 1, 0, (1 << 49) - 1, (1 << 64) - 1], dtype=np.uint64)
    assert hmh.compressed(values).tolist() == [0, 0b1011, 16, 240, 240, 255, 15]
    low, high = hmh._CELLS
    assert np.isclose((high - low).sum(), 1) and np.allclose(hmh.register_odds(np.array([3, 9000])).sum(axis=1), 1)


def test_odd_documents(odd_documents, no_documents):
    rows = {r.doc_id: r for r in hmh.near_duplicates(odd_documents).collect()}
    assert len(rows) == odd_documents.count() and rows[8].component_id == 7
    assert all(r.component_id == r.doc_id for r in rows.values() if r.doc_id != 8)
    assert [rows[i].n_shingles for i in (0, 1, 2, 3, 4)] == [0, 0, 0, 1, 1]
    assert hmh.near_duplicates(no_documents).collect() == []
    repeated = odd_documents.unionByName(odd_documents).withColumn("doc_id", F.nullif(F.col("doc_id"), F.lit(7)))
    found = hmh.near_duplicates(repeated).collect()
    assert len(found) == 2 * len(rows)
    # Texts without an id take the component of an equal text; empty ones have none to take.
    assert sorted(r.component_id for r in found if r.doc_id is None) == [8, 8]
