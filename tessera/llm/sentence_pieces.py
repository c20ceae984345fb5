"""Encoding texts as sentence pieces, and decoding them again.

A text is cut into the sequence of pieces with the highest total log score, found by the
Viterbi algorithm.  The pieces stand in a double-array trie, two flat arrays in which a
step by one byte is one addition and one comparison.  Characters without a piece fall
back to one piece per byte.  A space becomes the marker U+2581, and one more marker is
put before the text; a marker that a text itself contains is encoded by its bytes, so
decoding always gives the text back.

No piece goes on from another character to a marker, so the best sequence for a text is
made of the best ones of its stretches between such places, and stretches met before
need no second search.

Defined results: a null text is encoded like an empty one, without pieces; repeated rows
are encoded alike; an empty table gives an empty result; other columns may have any name.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import documents
from tessera.llm.wordpiece import piece_file

MARK = "▁".encode()
_REMEMBERED = 200_000  # stretches whose pieces a task keeps
_STRETCH = re.compile(rb" *[^ ]+| +")


def double_array(keys: dict[bytes, int]) -> tuple[list[int], list[int], list[int]]:
    """A trie of ``keys`` with a number each, as ``base``, ``check`` and ``value``.

    From state ``s``, byte ``b`` leads to ``base[s] + b + 1`` if ``check`` there is
    ``s``; ``value`` is the number of the key that ends in a state, or -1.
    """
    children: list[dict[int, int]] = [{}]
    values = [-1]
    for key, value in keys.items():
        node = 0
        for b in key:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                values.append(-1)
            node = children[node][b]
        values[node] = value
    base, check, value_at = [-1], [0], [-1]
    waiting, single, several = [(0, 0)], 1, 1
    while waiting:
        node, state = waiting.pop()
        value_at[state] = values[node]
        if not children[node]:
            continue
        codes = sorted(b + 1 for b in children[node])
        # lone children fill the gaps that larger families leave
        at = max(0, (single if len(codes) == 1 else several) - codes[0])
        while True:
            if at + 600 > len(check):
                more = len(check) + 1024
                base += [-1] * more
                check += [-1] * more
                value_at += [-1] * more
            if all(check[at + c] < 0 for c in codes):
                break
            at += 1
        if len(codes) == 1:
            single = at + codes[0]
        else:
            several = at + codes[0]
        base[state] = at
        for b, child in children[node].items():
            check[at + b + 1] = state
            waiting.append((child, at + b + 1))
    return base, check, value_at


class PieceCoder:
    """Encodes and decodes with ``pieces``: (bytes, log score) by id, where
    ``byte_ids`` gives the id of the piece for each single byte."""

    def __init__(self, pieces: dict[int, tuple[bytes, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.base, self.check, self.value = double_array(
            {piece.replace(MARK, b" "): i for i, (piece, _) in pieces.items() if b" " not in piece})
        self.score = {i: score for i, (_, score) in pieces.items()}
        self.byte_score = min(self.score.values(), default=0.0) - 10.0
        # by first byte: how long a character is, and its score without a piece
        self.width = [1 if b < 0xC0 else 2 if b < 0xE0 else 3 if b < 0xF0 else 4 for b in range(256)]
        self.unknown = [self.byte_score * (len(MARK) if b == 0x20 else n) for b, n in enumerate(self.width)]
        # what each piece stands for: markers are spaces only in ordinary pieces
        self.plain = {i: piece.replace(MARK, b" ") for i, (piece, _) in pieces.items()}
        self.plain |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.known: dict[bytes, list[int]] = {}

    def best(self, stretch: bytes) -> list[int]:
        """The pieces of ``stretch``, in which spaces are still spaces."""
        base, check, value, score, width, unknown = self.base, self.check, self.value, self.score, self.width, self.unknown
        n = len(stretch)
        total: list[float] = [0.0] + [-math.inf] * n
        came: list[tuple[int, int]] = [(0, -1)] * (n + 1)
        for start in range(n):
            here = total[start]
            if here == -math.inf:
                continue
            state, at = 0, start
            while at < n:
                step = base[state]
                if step < 0:
                    break
                step += stretch[at] + 1
                if check[step] != state:
                    break
                state, at = step, at + 1
                piece = value[state]
                if piece >= 0:
                    reached = here + score[piece]
                    if reached > total[at]:
                        total[at], came[at] = reached, (start, piece)
            first = stretch[start]
            end = start + width[first]
            if end > n:
                end = n
            if here + unknown[first] > total[end]:
                total[end], came[end] = here + unknown[first], (start, -1)
        out: list[int] = []
        at = n
        while at:
            start, piece = came[at]
            if piece >= 0:
                out.append(piece)
            else:
                out.extend(self.byte_ids[b] for b in reversed(stretch[start:at]))
            at = start
        return out[::-1]

    def encode(self, text: bytes) -> tuple[np.ndarray, bool]:
        """The piece ids of ``text``, and whether they decode to it again."""
        known, found, restored = self.known, [], True
        for stretch in _STRETCH.findall(b" " + text) if text else ():
            ids = known.get(stretch)
            if ids is None:
                pieces = self.best(stretch)
                ids = array("i", pieces).tobytes()
                if b" " + self.decode(pieces) != stretch:
                    restored = False
                elif len(stretch) <= 64:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    known[stretch] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32), restored

    def decode(self, ids: Iterable[int]) -> bytes:
        """The text that was encoded as ``ids``."""
        return b"".join(map(self.plain.__getitem__, ids))[1:]


def read_pieces(path: str) -> tuple[dict[int, tuple[bytes, float]], list[int]]:
    """The pieces of a model file.  Files of the merge kind rank their pieces; a
    rank becomes a log probability by Zipf's law, so fewer and commoner pieces win."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, byte_ids, ranked = {}, [0] * 256, True
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i] = (model.id_to_piece(i).encode(), model.get_score(i))
            ranked = ranked and float(pieces[i][1]).is_integer()
    if ranked:
        whole = math.log(sum(1 / (10 - s) for _, s in pieces.values()))
        pieces = {i: (p, -math.log(10 - s) - whole) for i, (p, s) in pieces.items()}
    inner = re.compile(rb"(?<!" + MARK + rb")" + MARK)
    return {i: p for i, p in pieces.items() if not inner.search(p[0], 1)}, byte_ids


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``pieces`` (the ids) and ``restored``, whether decoding them
    gives the text back, for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(PieceCoder(*read_pieces(model))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder.__new__(PieceCoder)
        vars(coder).update(shared.value, known={})
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids, ends, restored = [], [0], []
                for text in part.column(1).cast(pa.binary()):
                    text = text.as_py() or b""
                    found, same = coder.encode(text)
                    restored.append(same)
                    ids.append(found)
                    ends.append(ends[-1] + len(found))
                yield pa.record_batch({
                    "doc_id": part.column(0),
                    "pieces": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                    "restored": pa.array(restored)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, pieces array<int>, restored boolean")


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents."""
    return encode_texts(documents(spark, folder), piece_file()).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "restored", "pieces")
