"""Token counts by greedy longest-match word pieces, in time linear in the text.

A trie holds the vocabulary.  Where a word leaves the trie, a failure link leads to the
node for what remains once the longest pieces have been taken off, and says how many
pieces that took.  Those counts are worked out ahead, so counting never builds a piece,
never goes back in the word, and takes one pass.

Defined results: a null or blank text has no tokens; a word that no sequence of longest
pieces covers is one unknown token; words have no length limit; repeated rows are counted
alike; an empty table gives an empty result; other columns may have any name.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.words import documents

MARK = "▁"  # starts the pieces that begin a word
_REMEMBERED = 500_000  # word counts that a task keeps


class PieceCounter:
    """Counts the pieces of words.  ``first`` are the pieces that start a word and
    ``later`` those that continue it.  An empty one in ``first`` is the marker alone:
    it counts as a piece, and the whole word continues it."""

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        first = set(first)
        self.next: list[dict[str, int]] = [{}, {}]  # roots: word start, continuation
        whole = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in self.next[node]:
                        self.next[node][c] = len(self.next)
                        self.next.append({})
                        whole.append(False)
                    node = self.next[node][c]
                whole[node] = whole[node] or node > 1
        # where to go on when no child fits (-1: nowhere), and the pieces taken by that
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        if "" in first:
            self.fail[0], self.popped[0] = 1, 1
        queue = deque((root, c, child) for root in (0, 1) for c, child in self.next[root].items())
        while queue:
            parent, c, node = queue.popleft()
            if whole[node]:
                self.fail[node], self.popped[node] = 1, 1
            else:
                back, taken = self.fail[parent], self.popped[parent]
                while back >= 0 and c not in self.next[back]:
                    taken += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[node], self.popped[node] = self.next[back][c], taken
            queue.extend((node, d, child) for d, child in self.next[node].items())

    def count(self, word: str) -> int:
        """The number of pieces of ``word``, 0 if it has no cover."""
        following, fail, popped = self.next, self.fail, self.popped
        node = total = 0
        for c in word:
            while c not in following[node]:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 0
            node = following[node][c]
        while node > 1:
            total += popped[node]
            node = fail[node]
        return total if node == 1 else 0


class _Counts(dict):
    """Piece counts of the words met lately."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        n = self.counter.count(word.decode(errors="replace"))
        if len(word) <= 64:
            self[word] = n
        return n


def token_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per document.  In
    ``vocabulary`` the pieces that begin a word start with U+2581."""
    counter = PieceCounter([p[1:] for p in vocabulary if p.startswith(MARK)], [p for p in vocabulary if MARK not in p])
    shared = docs.sparkSession.sparkContext.broadcast(vars(counter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = PieceCounter.__new__(PieceCounter)
        vars(automaton).update(shared.value)
        counts = _Counts(automaton)
        for batch in batches:
            words, tokens, unknown = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = [counts[w] for w in (text.as_py() or b"").split()]
                none = found.count(0)
                words.append(len(found))
                tokens.append(sum(found) + none)
                unknown.append(none)
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(words, pa.int64()),
                                   "n_tokens": pa.array(tokens, pa.int64()), "n_unknown": pa.array(unknown, pa.int64())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, n_words long, n_tokens long, n_unknown long")


def piece_file(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(path: str) -> list[str]:
    """The ordinary pieces of a piece model, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts(documents(spark, folder), read_vocabulary(piece_file()))
