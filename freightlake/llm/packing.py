"""Packing of tokenized documents into training sequences of a fixed length.

Documents are packed by best-two-fit. A sequence is filled greedily, the longest
document that fits first. While a gap is left, its smallest document gives way to
two waiting ones that together fill its place more tightly. Only documents longer
than a sequence are cut.

A task packs about ``TASK_SEQUENCES`` sequences dealt to it evenly. Each task may
leave one sequence partly filled, so a corpus needs at most about one sequence in
``TASK_SEQUENCES`` more than if all of it were packed together.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightlake.llm.bpe import byte_symbols
from freightlake.llm.tables import stored

CAPACITY = 4096
VOCABULARY_FILE = "word_bpe_49k.json"
#: The id behind each document.
END_ID = 1
#: Most sequences' worth of tokens, and most pieces, that one task packs.
TASK_SEQUENCES, TASK_PIECES = 8192, 200_000
#: Words and parts of words whose ids a task remembers, and the greatest length of one.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 40
#: Bytes of ids that go into one batch of rows.
BATCH_BYTES = 1 << 23

_SYMBOLS = {byte: symbol for symbol, byte in byte_symbols().items()}


_WORDS = re.compile(r"[^ \t-\r]+")
#: White space, printable ASCII and Latin letters that have one small letter each.
_PLAIN = re.compile(r"[ \t-\r!-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017F]*")
#: How the vocabulary cuts such text, once it is in small letters.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00DF-\u017F]+|[0-9]|[^ \t-\ra-z0-9\u00DF-\u017F]+")


@dataclass
class WordTokenizer:
    """Token ids of texts by a vocabulary that drops white space, so that words can be remembered apart.

    Plain text is cut into parts here, and the ``tokenizers`` library merges each
    new part. It also encodes each new word of all other text.
    """

    definition: str
    known: dict[str, bytes] = field(default_factory=dict)
    library: Tokenizer | None = None

    def _load(self) -> Tokenizer:
        self.library = Tokenizer.from_str(self.definition)
        self.library.no_truncation()
        self.library.no_padding()
        return self.library

    def _learn(self, piece: str, plain: bool) -> bytes:
        library = self.library or self._load()
        if plain:
            symbols = piece if piece.isascii() else "".join(map(_SYMBOLS.__getitem__, piece.encode()))
            packed = b"".join([token.id.to_bytes(4, "little") for token in library.model.tokenize(symbols)])
        else:
            packed = np.array(library.encode(piece, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[piece] = packed
        return packed

    def pack(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        plain = _PLAIN.fullmatch(text) is not None and "<|" not in text  # which starts special tokens
        pieces = _PARTS.findall(text.lower()) if plain else _WORDS.findall(text)
        packed = list(map(self.known.get, pieces))
        if None in packed:
            packed = [self._learn(piece, plain) if ids is None else ids for piece, ids in zip(pieces, packed, strict=True)]
        return b"".join(packed)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and the packed ``ids`` of each row's whole ``text``.

    A document is its token ids and ``end_id``; a null text has ``end_id`` alone.
    Longer ones than ``capacity`` are cut into pieces of that length, the last of
    which may be shorter. ``start`` counts the ids before a piece. ``vocabulary``
    is the path of a ``tokenizers`` file whose words end at white space, by default
    the one in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(file.read()))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = shared.value, end_id.to_bytes(4, "little")
        for batch in batches:
            found, held = [], 0

            def made():
                row, piece, ids = zip(*found, strict=True)
                lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(np.array(piece, dtype=np.int64) * capacity),
                     pa.array(lengths), pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

            for i, text in enumerate(batch.column(1)):
                ids = tokenizer.pack(text.as_py() or "") + end
                found += [(i, piece, ids[at: at + 4 * capacity]) for piece, at in enumerate(range(0, len(ids), 4 * capacity))]
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield made()
                    found, held = [], 0
            if found:
                yield made()

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        rows, f"doc_id {id_type}, piece int, start long, length long, ids binary")


class _Waiting:
    """Pieces that aren't packed yet, by length. Bit ``k`` of ``sizes`` says that one of length ``k`` waits."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity, self.rows = capacity, defaultdict(list)
        for row, size in enumerate(lengths.tolist()):
            self.rows[size].append(row)
        self.sizes = sum(1 << size for size in self.rows)
        self.mirrored = sum(1 << capacity - size for size in self.rows)

    def take(self, size: int) -> tuple[int, int]:
        rows = self.rows[size]
        row = rows.pop()
        if not rows:
            self.sizes ^= 1 << size
            self.mirrored ^= 1 << self.capacity - size
        return size, row

    def put_back(self, size: int, row: int) -> None:
        self.rows[size].append(row)
        self.sizes |= 1 << size
        self.mirrored |= 1 << self.capacity - size

    def longest(self, room: int) -> int | None:
        """The longest length that fits."""
        fits = self.sizes & ((2 << room) - 1)
        return fits.bit_length() - 1 if fits else None

    def pair(self, room: int, more_than: int) -> tuple[int, int] | None:
        """The two lengths that fill the room best, if they take more than ``more_than``."""
        for total in range(room, more_than, -1):
            hits = self.sizes & (self.mirrored >> self.capacity - total)
            if total % 2 == 0 and hits >> total // 2 & 1 and len(self.rows[total // 2]) < 2:
                hits ^= 1 << total // 2
            if hits:
                first = hits.bit_length() - 1
                return first, total - first
        return None


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and its place there. No length is above ``capacity``."""
    waiting = _Waiting(lengths, capacity)
    sequence, offset = np.zeros((2, len(lengths)), dtype=np.int64)
    number = 0
    while waiting.sizes:
        held, gap = [], capacity
        while (size := waiting.longest(gap)) is not None:
            held.append(waiting.take(size))
            gap -= size
        while gap and waiting.sizes:
            smallest = min(held)
            pair = waiting.pair(gap + smallest[0], smallest[0])
            if pair is None:
                break
            held.remove(smallest)
            held += [waiting.take(size) for size in pair]
            waiting.put_back(*smallest)
            gap += smallest[0] - sum(pair)
        at = 0
        for size, row in held:
            sequence[row], offset[row] = number, at
            at += size
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity`` tokens.

    All other columns are carried along; columns that have the two new names are
    replaced. ``pieces`` is read twice, so it should be a stored table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    size = pieces.agg(F.count("*").alias("n"), F.sum("length").alias("tokens")).first()
    tasks = 1 + max(size["n"] // TASK_PIECES, (size["tokens"] or 0) // (TASK_SEQUENCES * capacity))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if not own:
            return
        lengths = np.concatenate([batch.column("length").to_numpy() for batch in own])
        sequence, offset = best_two_fit(lengths, capacity)
        sequence += TaskContext.get().partitionId() << 32
        at = 0
        for batch in own:
            until = at + batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence[at:until]), pa.array(offset[at:until])],
                                             names=[*batch.schema.names, "sequence_id", "offset"])
            at = until

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInArrow(rows, f"{types}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id``, ``length`` and ``ids`` of each sequence, from packed rows that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # together at most one sequence long
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
            .select("sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Training sequences of all documents: ``sequence_id``, ``length`` and the packed ``ids``."""
    return sequences(pack(stored(token_pieces(docs, capacity, vocabulary=vocabulary), "token-pieces"), capacity))
