import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm import rule_ledger as rules


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(grams), set()
    for i, gram in enumerate(grams):
        if times[gram] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_measurements_equal_plain_python(spark, odd_documents):
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in rules.measure(odd_documents).collect()}
    assert got == {r.doc_id: measured(r.text) for r in odd_documents.collect()}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c#", "\n", "é"]), max_size=60), min_size=1, max_size=20))
def test_repetition_in_generated_texts(spark, lists):
    texts = [" ".join(words) for words in lists]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in rules.measure(frame).collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_verdicts_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(40))
    texts = [good, good + "".join(f" #{i}$" for i in range(12)), "few words", "few ! ! !"]
    entries = rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.base_failed, r.kept) for r in entries.collect()} == {
        0: (False, True), 1: (False, False), 2: (True, False), 3: (True, False)
    }
    mask = rules.policy_mask(rules.RULES)
    found = {r.rule: (r.failed, r.failed_alone) for r in rules.ablation(entries, mask).collect()}
    assert found["few_words"] == (2, 1) and found["symbols"] == (1, 1)
    assert all(r.failed == 0 for r in rules.ablation(entries.limit(0), mask).collect())


def test_no_python_in_the_plan(odd_documents):
    plan = rules.judge(odd_documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
