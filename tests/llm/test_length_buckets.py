import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from touchline.llm import length_buckets


def test_bounds_give_the_least_padding():
    random.seed(5)
    for _ in range(20):
        lengths = sorted(random.sample(range(1, 60), 8))
        counts = [random.randrange(1, 30) for _ in lengths]

        def padding(bounds):
            return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts))

        got = length_buckets.bucket_bounds(np.array(lengths), np.array(counts), 3)
        best = min(padding([*c, lengths[-1]]) for c in combinations(lengths[:-1], 2))
        assert len(got) == 3 and padding(got) == best


def test_batches_hold_every_token_once(spark, odd_documents, no_documents):
    rows = length_buckets.pack(odd_documents.unionByName(odd_documents), max_length=150, batch_tokens=300).collect()
    words = {r.doc_id: len((r.text or "").split()) for r in odd_documents.collect()}
    for doc, count in words.items():
        own = [r for r in rows if r.doc_id == doc]
        assert sum(r.n_tokens for r in own) == 2 * count
        assert all(r.batch is None for r in own) == (count == 0)
    batches = {}
    for r in rows:
        if r.batch is not None:
            assert r.n_tokens <= r.padded_to
            batches.setdefault((r.padded_to, r.batch), []).append(r.place)
    for (padded, _), places in batches.items():
        assert sorted(places) == list(range(len(places))) and len(places) * padded <= 300
    assert length_buckets.pack(no_documents).count() == 0
    assert length_buckets.pack(odd_documents, tokens=F.length("text")).count() > 0


def test_reruns_agree_when_rows_share_an_id(spark):
    rows = [(7 if i % 2 else None, f"w{i} " * (1 + i % 90)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    packed = (length_buckets.pack(frame.repartition(n), max_length=50, batch_tokens=400) for n in (2, 7))
    one, other = (sorted(map(str, p.collect())) for p in packed)
    assert one == other
