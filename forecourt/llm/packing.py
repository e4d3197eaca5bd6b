"""Packing tokenized documents into training sequences, by minimum bin slack.

Each document becomes its token ids and an end id.  Whole windows are cut off
first; the remaining pieces are combined so that every sequence is filled as
closely as possible.  Which lengths can be combined to which totals is a
subset-sum dynamic programme over the multiset of waiting lengths, held as the
bits of one integer, and walked back to get how many pieces of each length to
take.  The small slack that may be left is filled by cutting one more piece.

Every task packs its own part of the table and holds only a bounded pool of
waiting pieces.  What is left at its end, less than one window, goes into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

ID_BYTES = 4
PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long")


class Piece(NamedTuple):
    """Token ids ``start ..`` of a document, as little-endian unsigned 32-bit numbers."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def size(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


def closest_fill(waiting: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their total comes closest to ``capacity`` from below.

    ``waiting`` maps lengths to counts.  Longer lengths are tried first, and
    the search ends as soon as the capacity can be met exactly.
    """
    reach, steps = 1, []
    within = (1 << capacity + 1) - 1
    for length in sorted(waiting, reverse=True):
        left, part = waiting[length], 1
        while left and length * part <= capacity:
            take = min(part, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & within
            left -= take
            part *= 2
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + take
            total -= length * take
    return taken


class Packer:
    """Fills sequences from a pool of at most ``pool`` waiting pieces."""

    def __init__(self, capacity: int, first_sequence: int, pool: int = 1024) -> None:
        self.capacity, self.sequence, self.pool = capacity, first_sequence, pool
        self.waiting: dict[int, list[Piece]] = {}
        self.pieces = self.tokens = 0

    def put(self, piece: Piece) -> None:
        if piece.size:
            self.waiting.setdefault(piece.size, []).append(piece)
            self.pieces += 1
            self.tokens += piece.size

    def take(self, length: int) -> Piece:
        same = self.waiting[length]
        piece = same.pop()
        if not same:
            del self.waiting[length]
        self.pieces -= 1
        self.tokens -= length
        return piece

    def close(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset, total = 0, sum(p.size for p in pieces)
        for p in pieces:
            yield (p.doc_id, p.start, p.size, crc32(p.ids), p.doc_tokens, self.sequence, offset, total)
            offset += p.size
        self.sequence += 1

    def fill(self, capacity: int) -> Iterator[tuple]:
        """One sequence of exactly ``capacity`` tokens; the pool must hold as many."""
        wanted = closest_fill({n: len(same) for n, same in self.waiting.items()}, capacity)
        chosen = [self.take(n) for n, count in wanted.items() for _ in range(count)]
        if slack := capacity - sum(p.size for p in chosen):
            head, rest = self.take(max(self.waiting)).cut(slack)
            chosen.append(head)
            self.put(rest)
        yield from self.close(chosen)

    def add(self, piece: Piece) -> Iterator[tuple]:
        while piece.size >= self.capacity:
            head, piece = piece.cut(self.capacity)
            yield from self.close([head])
        self.put(piece)
        while self.pieces > self.pool and self.tokens >= self.capacity:
            yield from self.fill(self.capacity)

    def finish(self) -> Iterator[tuple]:
        while self.tokens >= self.capacity:
            yield from self.fill(self.capacity)
        while self.tokens:
            yield from self.fill(1 << self.tokens.bit_length() - 1)


class WordIds(dict):
    """Token ids of words as bytes, looked up in the tokenizer once per word.

    Only for lower-case vocabularies that drop white space, where a text's ids
    are the ids of its words in a row.  Closing punctuation is looked up apart
    from a word of letters, as such vocabularies split there too, and a word
    of plain letters goes straight to the vocabulary's merges.  The first
    ``remembered`` words are kept; common words are among them.
    """

    CLOSING = ".,;:!?%*&$#|\")"

    def __init__(self, tokenizer_file: str, remembered: int = 400_000) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_file(tokenizer_file), remembered

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        stem = text.rstrip(self.CLOSING)
        if stem != text and stem.isalpha():
            ids = self[stem.encode()] + self[text[len(stem):].encode()]
        elif text.isascii() and text.isalpha():
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(text)], dtype="<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) < self.remembered:
            self[word] = ids
        return ids


_WORDS: dict[str, WordIds] = {}


def word_tokenizer(tokenizer_file: str) -> Callable[[bytes], bytes]:
    """Ids of a UTF-8 text.  What a worker process has looked up serves its later tasks too.

    Words are looked up in lower case, but for those that may hold a special token: ``<|end|>`` is one,
    ``<|END|>`` is plain text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    known = _WORDS.setdefault(tokenizer_file, None) or WordIds(tokenizer_file)
    _WORDS[tokenizer_file] = known

    def ids(text: bytes) -> bytes:
        words = [w if b"<|" in w else w.lower() for w in text.split()] if b"<|" in text else text.lower().split()
        return b"".join(map(known.__getitem__, words))

    return ids


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document, saying where in which sequence it lies.

    ``start`` counts the document's ids before the piece, ``offset`` those
    before it in its sequence; ``ids_crc32`` is over the piece's ids as
    little-endian unsigned 32-bit numbers.  ``sequence_length`` is
    ``capacity`` or a power of two.  Null and empty texts have just the end
    id; repeated rows are packed each for itself.  ``tokenizer_file`` must be
    readable by every executor and hold a vocabulary that drops white space.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_file)
        end = end_id.to_bytes(ID_BYTES, "little")
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encode(text or b"") + end
                rows.extend(packer.add(Piece(doc_id, 0, ids, len(ids) // ID_BYTES)))
            yield packed(rows)
        yield packed(list(packer.finish()))

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        names = [column.split()[0] for column in PACKED.split(", ")]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    return docs.selectExpr("doc_id", "cast(text as binary)").mapInArrow(pack, PACKED)
