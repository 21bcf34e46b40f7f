import random

from pyspark.sql import functions as F

from touchline.llm import quality_classifier as quality


def test_learns_from_some_and_judges_others(spark, odd_documents, no_documents):
    # Made-up prose, and the same kind of words drowned in signs.
    random.seed(6)
    words = ["".join(random.choices("aeiourtns", k=random.randrange(2, 9))) for _ in range(500)]
    rows = []
    for i in range(400):
        text = random.choices(words, k=random.randrange(5, 80))
        rows.append((i, " ".join(text) if i % 2 else "$$$ ".join(text) + "###", i % 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, good int")
    weights = quality.fit(frame, frame.where("doc_id < 300"), F.col("good"))
    scored = quality.score(frame, weights).join(frame, "doc_id").where("doc_id >= 300")
    assert scored.where("(score >= 0.5) <> (good = 1)").count() <= 2
    assert quality.accepted(frame, weights, 0.5).columns == frame.columns
    odd = quality.score(odd_documents.unionByName(odd_documents), weights)
    assert odd.count() == 2 * odd_documents.count() and odd.where("score BETWEEN 0 AND 1").count() == odd.count()
    assert quality.score(no_documents, weights).count() == 0
    assert quality.accepted(no_documents, weights, 0.5).count() == 0


def test_without_labels_every_score_is_a_half(odd_documents):
    weights = quality.fit(odd_documents, odd_documents.limit(0), F.lit(1))
    assert {r.score for r in quality.score(odd_documents, weights).collect()} == {0.5}
