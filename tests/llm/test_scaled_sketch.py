import hashlib
import random
from functools import reduce

import numpy as np

from touchline.llm import scaled_sketch
from touchline.llm.scaled_sketch import compare_with_edits, likeness, merged, sketches


def test_edits_follow_the_next_document(spark, odd_documents, no_documents):
    rows = sorted((r.doc_id, r.text or "") for r in odd_documents.collect())
    got = {r.doc_id: r for r in compare_with_edits(odd_documents.repartition(3)).collect()}
    assert len(got) == len(rows)
    for i, (doc, text) in enumerate(rows):
        following, moved = rows[(i + 1) % len(rows)][1], len(text) // 4
        edited = text[: len(text) - moved] + following[:moved]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[doc].n_chars == len(text)
    assert got[7].fingerprint == got[8].fingerprint and got[7].near_next == 1.0
    assert compare_with_edits(no_documents).count() == 0
    assert compare_with_edits(odd_documents.unionByName(odd_documents)).count() == 2 * len(rows)


def test_a_part_is_found_in_a_much_longer_text():
    words = [f"w{i * i % 99991}" for i in range(40_000)]
    whole, part, other = sketches([" ".join(words), " ".join(words[500:2500]), " ".join(f"v{i}" for i in range(2000))])
    assert likeness(whole, part) > 0.98 and likeness(whole, other) == 0.0
    assert abs(len(whole) / 39_996 - scaled_sketch.LIMIT / 2**32) < 0.01


def test_short_texts_have_one_fingerprint_wherever_they_stand():
    first, _, last = sketches(["a b", "one two three four five six", "a b"])
    assert first.tolist() == last.tolist()


def test_merged_fingerprints_equal_that_of_all_shingles():
    rng = random.Random(3)
    for n_texts, most in ((2, 12), (3, 60), (40, 80), (6, 900)):
        texts = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(most))] for _ in range(n_texts)]
        prints = sketches([" ".join(t) for t in texts])
        # One text a shingle gives the hashes of all shingles, without those across two texts.
        shingles = {" ".join(t[i : i + 5]) for t in texts if t for i in range(max(1, len(t) - 4))}
        every = np.unique(np.concatenate([np.zeros(0, np.uint32), *sketches(sorted(shingles))]))
        want = every[: max(scaled_sketch.LEAST, int((every < scaled_sketch.LIMIT).sum()))]
        for order in (prints, prints[::-1]):
            assert reduce(merged, order).tolist() == want.tolist()
