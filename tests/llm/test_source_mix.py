from pyspark.sql import functions as F

from touchline.llm import source_mix


def filled(sizes):
    """Targets by repeated sharing; sizes in the order of their sources."""
    weights = [i % 3 + 1 for i in range(len(sizes))]
    targets, rest = [0.0] * len(sizes), float(sum(sizes))
    while rest > 1e-9:
        free = [i for i, s in enumerate(sizes) if targets[i] < 3 * s]
        share = rest / sum(weights[i] for i in free)
        rest = 0.0
        for i in free:
            targets[i] += share * weights[i]
            rest += max(0.0, targets[i] - 3 * sizes[i])
            targets[i] = min(targets[i], 3 * sizes[i])
    return targets


def test_targets_and_takes(spark):
    # A source with most documents, a tiny one, one without words and one without a name.
    sizes = {"a": 40, "b": 900, "c": 3000, "d": 40_000, "e": 0, None: 5000}
    rows, doc = [], 0
    for source, left in sizes.items():
        while left > 0 or source == "e" and doc % 7:
            words = min(left, 1 + doc * 37 % 400)
            rows.append((doc, "w " * words, source))
            left, doc = left - words, doc + 1
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    result = source_mix.mix(frame)
    got = result.collect()
    assert sorted(r.doc_id for r in got) == list(range(doc))
    assert all(r.taken <= 3 * r.size for r in got)
    names = [s for s in ["a", "b", "c", "d", "e", None] if any(r[2] == s for r in rows)]
    want = dict(zip(names, filled([sizes[s] for s in names])))
    for source, target in want.items():
        own = [r for r in got if r.source == source]
        assert abs(own[0].target - target) < 1e-6 * (1 + target) and own[0].source_size == sizes[source]
        assert abs(sum(r.taken for r in own) - target) <= 4 * source_mix.BLOCK_WORDS
    again = source_mix.mix(frame.repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    copies = source_mix.mixed_documents(frame.withColumn("row", F.col("doc_id")), "row").groupBy("doc_id").count().collect()
    taken = {r.doc_id: r.taken / r.size for r in got if r.size}
    assert all(abs(r["count"] - taken[r.doc_id]) <= 0.5 for r in copies)


def test_rows_without_or_with_repeated_ids_are_mixed_one_by_one(spark):
    rows = [(row, doc, "w " * 50, "a") for row, doc in enumerate([None, None, 7, 7, 7, 8])]
    rows += [(100 + i, 100 + i, "w " * 500, "b") for i in range(20)]
    frame = spark.createDataFrame(rows, "row long, doc_id long, text string, source string")
    taken = {r.row: r.taken / r.size for r in source_mix.mix(frame, others=["row"]).collect()}
    mixed = source_mix.mixed_documents(frame, "row")
    assert mixed.columns == ["doc_id", "text", "source"]
    copies = {r.doc_id: r["count"] for r in mixed.where("source = 'a'").groupBy("doc_id").count().collect()}
    # The small source is used up: three times each row.
    assert all(abs(taken[row] - 3) < 1e-9 for row in range(6)) and copies == {None: 6, 7: 9, 8: 3}


def test_reruns_agree_when_rows_share_an_id(spark):
    rows = [(7 if i % 2 else None, f"w{i} " * (1 + i % 90), "ab"[i % 3 == 0]) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    one, other = (sorted(map(str, source_mix.mix(frame.repartition(n)).collect())) for n in (2, 7))
    assert len(one) == 600 and one == other


def test_odd_documents(odd_documents, no_documents):
    assert source_mix.mix(odd_documents.unionByName(odd_documents)).count() == 2 * odd_documents.count()
    assert source_mix.mix(odd_documents.where("text IS NULL")).select(F.sum("taken")).first()[0] == 0
    assert source_mix.mix(no_documents).count() == 0
