import base64

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm.token_counts import PieceCounter, count_tokens


def greedy(word, pieces):
    count = 0
    while word:
        best = max((p for p in pieces if word.startswith(p)), key=len, default=None)
        if best is None:
            return 1
        word, count = word[len(best) :], count + 1
    return count


@settings(max_examples=300, deadline=None)
@given(
    st.sets(st.text("abc", min_size=1, max_size=5), min_size=1, max_size=12), st.lists(st.text("abcd", min_size=1, max_size=14), max_size=20)
)
def test_counts_equal_greedy_matching(pieces, words):
    pieces = {p.encode() for p in pieces}
    counter = PieceCounter(pieces)
    assert [counter[w.encode()] for w in words] == [greedy(w.encode(), pieces) for w in words]


def test_documents(spark, odd_documents, no_documents, tmp_path):
    pieces = [bytes([b]) for b in range(256)] + [b" same", b" te", b"xt"]
    file = tmp_path / "pieces.txt"
    file.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(odd_documents, str(file)).collect()}
    assert got[0] == got[1] == got[2] == (0, 0)
    assert got[3] == (1, 4) and got[7] == got[8] == (3, 1 + 2 + 5)
    assert len(got) == odd_documents.count() and count_tokens(no_documents, str(file)).count() == 0
