import random

import numpy as np
import pytest

from touchline.llm.repeated_passages import LENGTH, without_repeats
from touchline.llm.suffix_order import suffix_order


def plain(documents):
    """The same result from a set of all strings of LENGTH bytes."""
    seen, out = set(), {}
    for doc, text in sorted(documents):
        data = (text or "").encode()
        removed = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - LENGTH + 1):
            window = data[i : i + LENGTH]
            if window in seen:
                removed[i : i + LENGTH] = True
            seen.add(window)
        runs = int(np.count_nonzero(np.diff(removed.astype(int), prepend=0) == 1))
        out[doc] = (len(data), runs, bytes(np.frombuffer(data, np.uint8)[~removed]))
    return out


def made_up_documents():
    random.seed(3)
    phrases = ["".join(random.choice("abcé \n") for _ in range(random.choice([20, 99, 130, 300]))) for _ in range(12)]
    texts = ["".join(random.choices(phrases, k=random.randrange(6))) for _ in range(60)]
    return list(enumerate([None, "x" * 99, "ab" * 400, "y" * 500, "z" + "y" * 300, *texts, texts[-1]]))


@pytest.mark.parametrize("largest_group", [10_000, 1])
def test_equals_plain_search(spark, largest_group):
    rows = made_up_documents()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    result = without_repeats(frame, largest_group=largest_group).collect()
    assert {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept)) for r in result} == plain(rows)


def test_rows_without_or_with_repeated_ids(spark, no_documents):
    long = "".join(map(str, range(200)))
    frame = spark.createDataFrame([(None, long), (None, long), (1, long), (1, long), (2, long)], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, len(r.kept)) for r in without_repeats(frame).collect())
    assert kept == [(0, len(long)), (0, len(long)), (1, len(long)), (1, len(long)), (2, 0)]
    assert without_repeats(no_documents).count() == 0


def test_suffix_order():
    random.seed(4)
    text = "".join(random.choice("ab") for _ in range(600)) + "banana" * 40
    data = np.frombuffer(text.encode() + bytes(60), dtype=np.uint8)
    wanted = np.arange(len(data)) < len(text)
    places, equal = suffix_order(data, wanted, 40)
    heads = [bytes(data[p : p + 40]) for p in places]
    assert heads == sorted(heads) and sorted(places) == list(range(len(text)))
    assert equal.tolist() == [i > 0 and heads[i] == heads[i - 1] for i in range(len(heads))]
