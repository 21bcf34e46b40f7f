import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import simhash


def components(values, max_bits=3):
    """Smallest place reachable over close values, found by comparing all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if label[j] < label[i] and (a ^ b).bit_count() <= max_bits:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_follows_its_definition(spark):
    text = "One two  THREE four two three Four"
    words = "one two three four two three four".split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    frame = spark.createDataFrame([(s,) for s in shingles], "s string")
    hashes = [r.h % 2**64 for r in frame.select(F.xxhash64("s").alias("h")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text.encode(), 3) % 2**64 == want


@pytest.mark.parametrize("lookup_from", [simhash.LOOKUP_FROM, 1])
def test_links_join_all_close_fingerprints(spark, monkeypatch, lookup_from):
    random.seed(1)
    values = []
    for _ in range(60):
        value = random.getrandbits(64)
        for _ in range(random.choice([1, 1, 2, 12])):
            values.append(value)
            for _ in range(random.choice([1, 2, 3, 4])):
                value ^= 1 << random.randrange(64)
    values = sorted(set(values))
    signed = [v - 2**64 if v >> 63 else v for v in values]
    prints = spark.createDataFrame(list(zip(range(len(values)), signed)), "doc_id long, fingerprint long")
    links = simhash.fingerprint_links(prints)
    forest = {r.u: r.v for r in simhash.star_forest(links).collect()}
    assert [forest.get(i, i) for i in range(len(values))] == components(values)
    # The two ways to find neighbours within a group agree.
    group = np.unique(np.array([0, 1, 3, 7, 1 << 12, 0xFFFF, 0xFFFE], dtype=np.uint64))
    choice = next(i for i, s in enumerate(simhash.combinations(range(8), 5)) if s == (3, 4, 5, 6, 7))
    monkeypatch.setattr(simhash, "LOOKUP_FROM", lookup_from)
    ours, theirs = simhash.spanning_links(group, 3, simhash._close_values(3)[choice])
    assert len(ours) == 5 and all((int(group[a]) ^ int(group[b])).bit_count() <= 3 for a, b in zip(ours, theirs))


def test_large_groups_with_mixed_top_bits_are_linked_like_small_ones(monkeypatch):
    # Fingerprints that differ in the top byte and two others meet under one key only.
    random.seed(3)
    free = [8 * byte + k for byte in (0, 4, 7) for k in range(8)]
    values = sorted({sum(1 << b for b in free if random.random() < 0.5) for _ in range(400)})
    signed = np.sort(np.array(values, dtype=np.uint64).view(np.int64))
    choice = next(i for i, s in enumerate(simhash.combinations(range(8), 5)) if s == (1, 2, 3, 5, 6))
    rows = simhash.pa.RecordBatch.from_pydict({
        "choice": np.full(len(signed), choice), "shared": np.zeros(len(signed), dtype=np.int64),
        "fingerprint": signed, "doc_id": np.arange(len(signed)),
    })

    def groups():
        links = [pair for b in simhash._link_batches(iter([rows]), 3) for pair in zip(*b.to_pydict().values())]
        assert all(((int(signed[u]) ^ int(signed[v])) % 2**64).bit_count() <= 3 for u, v in links)
        label = list(range(len(signed)))
        for u, v in links:
            label = [label[u] if x == label[v] else x for x in label]
        return [label.index(x) for x in label]

    compared = groups()
    monkeypatch.setattr(simhash, "LOOKUP_FROM", 1)
    assert groups() == compared == components([int(v) % 2**64 for v in signed])


def test_odd_documents(odd_documents, no_documents):
    rows = {r.doc_id: r for r in simhash.near_duplicates(odd_documents).collect()}
    assert len(rows) == odd_documents.count()
    assert rows[0].fingerprint == rows[1].fingerprint == 0
    assert {rows[i].component_id for i in (0, 1, 2)} == {0} and rows[8].component_id == 7
    assert simhash.near_duplicates(no_documents).count() == 0
    repeated = odd_documents.unionByName(odd_documents).withColumn("doc_id", F.nullif(F.col("doc_id"), F.lit(3)))
    assert simhash.near_duplicates(repeated).count() == 2 * len(rows)
