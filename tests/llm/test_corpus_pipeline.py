import random
import uuid

import corpus_pipeline


def test_cuts_drop_only_characters_that_they_break(spark):
    # Made-up texts; the replacement characters are part of them.  The first bytes of é and è are equal.
    random.seed(4)
    passage = "".join(random.choices("abcdefgh ", k=200))
    rows = [(1, passage + "é end"), (2, "\ufffd start: " + passage + "è tail \ufffd"), (3, "Not cut \ufffd at all")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    want = {1: rows[0][1], 2: "\ufffd start:  tail \ufffd", 3: rows[2][1]}
    assert got == {i: (t, len(t)) for i, t in want.items()}


# Names that steps use for columns of their own.
NAMES = ["kept", "n_bytes", "sorted", "runs", "passes", "pass", "of", "row_key", "others", "scored_text", "taken", "a.b"]


def texts(count, words=60):
    rng = random.Random(count)
    return [" ".join(f"w{rng.randrange(10_000)}" for _ in range(words)) for _ in range(count)]


def corpus(spark, scratch, rows):
    """Documents with clashing column names, and labels that accept everything."""
    names = ", ".join(f"`{n}` string" for n in NAMES)
    values = [(i, t, "en", s, len(t or ""), *[f"{n} {i}" for n in NAMES]) for i, t, s in rows]
    docs = spark.createDataFrame(values, f"doc_id long, text string, lang string, source string, n_chars int, {names}")
    folder = str(scratch / f"corpus_{uuid.uuid4().hex}")
    spark.createDataFrame([(i, 1) for i in range(1000)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return docs, folder


def after(spark, docs, folder, steps):
    for place, (_, step) in enumerate(corpus_pipeline.STAGES[:steps]):
        step(spark, docs, folder).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs


def test_rows_are_told_apart_without_their_ids(spark, scratch):
    x, y, z, a, b = texts(5)
    rows = [(1, x, "s"), (5, x, "s"), (5, y, "s"), (9, z, None), (9, z, None), (None, a, "t"), (None, b, "t"), (7, None, "t"), (8, "", "t")]
    docs, folder = corpus(spark, scratch, rows)
    kept = after(spark, docs, folder, 3)
    assert set(docs.columns) <= set(kept.columns)
    found = sorted((r.text, r.doc_id or 0) for r in kept.collect())
    # Texts without words are copies of each other; the first one stays.
    assert found == sorted([(x, 1), (y, 5), (z, 9), (a, 0), (b, 0), ("", 7)])
    assert all(r[n] == f"{n} {r.doc_id}" for r in kept.collect() for n in NAMES)
    mixed = corpus_pipeline.mix_sources(spark, kept, folder)
    assert set(mixed.columns) == set(docs.columns) and {r.text for r in mixed.collect()} <= {x, y, z, a, b}
    packed = corpus_pipeline.run_stages(spark, docs, folder)
    assert packed.where("n_tokens > 0").count() > 0


def test_empty_corpus(spark, scratch):
    docs, folder = corpus(spark, scratch, [(1, "a text", "s")])
    assert corpus_pipeline.run_stages(spark, docs.limit(0), folder).collect() == []
