"""Token counts by greedy longest match, without building the tokens.

A text's words are cut into the longest vocabulary pieces from left to right.  A trie of
the vocabulary with failure links (as in Aho-Corasick) does this in one pass over a word's
bytes: where a node has no way on, its failure link leads to the node that reads the same
bytes after the pieces which are then complete, and the node knows how many those are.  So
a word's length in pieces is a sum of small numbers met on the way.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import slices

REMEMBERED_WORDS = 500_000


def read_vocabulary(lines: Iterable[bytes]) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank in each line."""
    return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter(dict):
    """Number of pieces of a word; words seen lately are remembered.

    A word with a byte that no piece can take counts as one unknown token.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        super().__init__()
        self.ways: list[dict[int, int]] = [{}]
        complete = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                following = self.ways[node].get(byte)
                if following is None:
                    following = self.ways[node][byte] = len(self.ways)
                    self.ways.append({})
                    complete.append(False)
                node = following
            complete[node] = True
        self.fail = [-1] * len(self.ways)
        self.popped = [0] * len(self.ways)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.ways[parent].items():
                    below.append(node)
                    if complete[node]:
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    count, at = self.popped[parent], self.fail[parent]
                    while at >= 0 and byte not in self.ways[at]:
                        count += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[node], self.popped[node] = self.ways[at][byte], count
            level = below

    def __missing__(self, word: bytes) -> int:
        ways, fail, popped = self.ways, self.fail, self.popped
        count = node = 0
        for byte in word:
            while node >= 0 and byte not in ways[node]:
                count += popped[node]
                node = fail[node]
            if node < 0:
                break
            node = ways[node][byte]
        while node > 0:
            count += popped[node]
            node = fail[node]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count if node == 0 else 1
        return self[word]


def _count_batches(batches: Iterator[pa.RecordBatch], file: str) -> Iterator[pa.RecordBatch]:
    with open(SparkFiles.get(file), "rb") as lines:
        counter = PieceCounter(read_vocabulary(lines))
    for rows, data, bounds in slices(batches, "text"):
        raw = data.tobytes()
        words = [raw[a:b].split() for a, b in zip(bounds[:-1], bounds[1:])]
        tokens = [sum(map(counter.__getitem__, map(b" ".__add__, w))) for w in words]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(list(map(len, words)), pa.int64()), pa.array(tokens, pa.int64())],
            names=["doc_id", "n_words", "n_tokens"],
        )


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text.

    ``vocabulary`` is the path of a rank file on the driver; Spark ships it to the
    executors.  White space separates words; each word is matched with one space before it,
    which is how such vocabularies mark the start of a word.  Null and blank texts have no
    tokens.  Repeated rows are counted each.
    """
    documents.sparkSession.sparkContext.addFile(vocabulary)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        partial(_count_batches, file=vocabulary.rsplit("/", 1)[-1]), f"doc_id {id_type}, n_words long, n_tokens long"
    )
