"""SentencePiece encoding and decoding by a weighted finite-state transducer.

A model with byte-pair merges is compiled into one machine that reads letters
and writes pieces.  Its states are the beginnings of pieces, and each arc reads
a letter.  The normaliser is composed with it while it is built: where a piece
has the mark ``▁``, an arc for a space leads to the same state.  From a state
where a piece is complete the machine may write it and start again.  Byte
fallback is one more arc from the start, which reads a letter outside the
vocabulary and writes the pieces of its UTF-8 bytes.

A second machine weighs the borders of pieces; its state is the last piece
written.  Two neighbours weigh 0 if the merges leave the border between them
alone, and infinity if some merge would cross it.  Both are composed with the
text, and the shortest path in the tropical semiring (weights add up along a
path, and the least total wins) is the sequence of pieces that the merges produce.

Where no piece reaches across two neighbouring characters, no path is lost by
cutting the text between them: in front of spaces, around line ends, and in
front of a stop or comma.  The path of each different part is computed once and
remembered.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

MARK = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Parts of texts, and borders of pieces, that one Python worker remembers.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


class PieceTransducer:
    """Encodes and decodes texts with a SentencePiece model that has byte-pair merges and byte fallback."""

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i) for i in range(size)]
        self.byte_ids = {bytes([int(p[3:5], 16)]): i for i, p in enumerate(pieces) if vocabulary.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        if vocabulary.normalize("ﬁ  a ") != f"{MARK}ﬁ{MARK * 2}a{MARK}":
            raise ValueError("the model rewrites text before encoding; only marking spaces is supported")
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i] and not vocabulary.is_byte(i)}
        self.scores = {p: vocabulary.get_score(i) for p, i in self.ids.items()}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("the model joins words to one piece")
        self._compile()
        self.output = [b""] * size
        for piece, i in self.ids.items():
            self.output[i] = piece.replace(MARK, " ").encode()
        for byte, i in self.byte_ids.items():
            self.output[i] = byte
        for i in range(size):
            if vocabulary.is_unknown(i):
                self.output[i] = " ⁇ ".encode()
        self.borders: dict[tuple[str, str], float] = {}
        self.paths: dict[str, bytes] = {}
        self.parts = re.compile(self._cuts())

    def _compile(self) -> None:
        """Build the machine: the arcs of each state by letter, and the piece that is complete there."""
        self.arcs: list[dict[str, int]] = [{}]
        self.complete: list[str | None] = [None]
        for piece in self.ids:
            state = 0
            for letter in piece:
                to = self.arcs[state].get(letter)
                if to is None:
                    to = len(self.arcs)
                    self.arcs.append({})
                    self.complete.append(None)
                    self.arcs[state].update(dict.fromkeys(MARK + " " if letter == MARK else letter, to))
                state = to
            self.complete[state] = piece

    def _cuts(self) -> str:
        """Pattern of the parts of a text between which no piece, and so no merge, can reach."""
        line_end = "" if any("\n" in p for p in self.ids) else "\n"
        space = f"[ {MARK}]"
        other = f"{space}*[^ {MARK}{line_end}]+|{space}+|\n"
        if any(re.search(f"[{LETTERS}][.,]", p) for p in self.ids):
            return other
        return f"{space}*[{LETTERS}]+(?=[ {MARK}\n.,])|{other}"

    def merges(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours are joined again and again, leftmost first on a tie."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-math.inf)
            if best == -math.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def border(self, left: str, right: str) -> float:
        """Weight of two neighbouring pieces: 0 if they stay apart and whole, else infinity."""
        kept = self.merges(left + right) == ([left, right] if left else [right])
        if len(self.borders) >= REMEMBERED:
            self.borders.clear()
        weight = self.borders[left, right] = 0.0 if kept else math.inf
        return weight

    def shortest_path(self, part: str) -> list[str]:
        """Pieces of the lightest path through the machines composed with ``part``.

        A state of the composition is a place in ``part`` and the last piece
        written.  The merges cut the text up to a place in one way only, so at
        each place one state at most has a finite total, which is 0.  The search
        takes the lightest open state, of several the one reached last, by the
        longest piece; borders that it never meets are not weighed.
        """
        arcs, complete, borders, end = self.arcs, self.complete, self.borders, len(part)
        last, waiting, at = {0: ""}, [], 0
        while at < end:
            state, to = 0, at
            while to < end and (state := arcs[state].get(part[to])) is not None:
                to += 1
                if complete[state] is not None:
                    waiting.append((at, to, complete[state]))
                elif to == at + 1:
                    waiting.append((at, to, part[at]))  # byte fallback
            if to == at:
                waiting.append((at, at + 1, part[at]))
            while True:
                start, at, piece = waiting.pop()
                if at not in last:
                    pair = last[start], piece
                    weight = borders.get(pair)
                    if (self.border(*pair) if weight is None else weight) == 0:
                        break
            last[at] = piece
        path = []
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def part_ids(self, part: str) -> bytes:
        found: list[int] = []
        for piece in self.shortest_path(part):
            i = self.ids.get(piece)
            found += [i] if i is not None else [self.byte_ids[bytes([b])] for b in piece.encode("utf-8", "replace")]
        ids = np.array(found, dtype="<i4").tobytes()
        if len(part) <= LONGEST_REMEMBERED:
            if len(self.paths) >= REMEMBERED:
                self.paths.clear()
            self.paths[part] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for null or an empty text."""
        if not text:
            return np.zeros(0, dtype="<i4")
        known = self.paths
        parts = self.parts.findall(" " + text)
        return np.frombuffer(b"".join([known.get(p) or self.part_ids(p) for p in parts]), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids`` (list of int) and ``decoded`` (the text read back from them) to ``documents`` (…, text).

    Null and empty texts have no ids and decode to an empty text.  Columns
    of these names that are there already are replaced.
    """
    kept = [c for c in documents.columns if c not in ("ids", "decoded")]
    source = documents.select(*kept)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = kept.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTransducer(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids = [pieces.encode(t.as_py()) for t in batch.column(place)]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array([pieces.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, decoded], [*kept, "ids", "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    return source.mapInArrow(encode, f"{fields}, ids array<int>, decoded string")
