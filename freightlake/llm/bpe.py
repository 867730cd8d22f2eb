"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut into words by the vocabulary's split pattern, and each word's
bytes are merged pair by pair, lowest rank first. A word is one contiguous array
of parts beside the ranks of adjacent parts: find the smallest rank, drop the
boundary there, and look up the two ranks next to it. Scanning is fastest for
the short words that make up text; long runs use a heap over the same ranks.

Token ids travel packed as little-endian unsigned 32-bit integers in a binary
column, the layout of token files for training.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies of this family cut text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest word, in bytes, that is merged by scanning.
SHORT_WORD = 128
#: Words whose ids a task remembers, and the longest of them in characters.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 40

_NONE = 1 << 62


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Merge ranks, the id that each merge makes, and the bytes of every id."""

    ranks: dict[tuple[int, int], int]
    merged: list[int]
    byte_ids: list[int]
    pieces: list[bytes]
    special: dict[str, int]
    known: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file of a byte-level BPE model without a normalizer."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, kind = content["model"], content["pre_tokenizer"]
        if model["type"] != "BPE" or content["normalizer"] or kind["type"] != "ByteLevel" or kind["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids, symbols = model["vocab"], byte_symbols()
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for piece, i in ids.items():
            pieces[i] = bytes(symbols[c] for c in piece)
        for piece, i in special.items():
            pieces[i] = piece.encode()
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        return cls({(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}, [ids[a + b] for a, b in pairs],
                   [ids[c] for c, _ in sorted(symbols.items(), key=lambda item: item[1])], pieces, special)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        ranks = [self.ranks.get(pair, _NONE) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != _NONE:
            at = ranks.index(low)
            parts[at: at + 2] = [self.merged[low]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get((parts[at - 1], parts[at]), _NONE)
            if at < len(ranks):
                ranks[at] = self.ranks.get((parts[at], parts[at + 1]), _NONE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        end = len(parts)
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank, i) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = following[at]
            if parts[at] < 0 or right == end or self.ranks.get((parts[at], parts[right])) != rank:
                continue  # one of the two parts has been merged since
            parts[at], parts[right] = self.merged[rank], -1
            following[at] = following[right]
            if following[at] < end:
                previous[following[at]] = at
            for left in (previous[at], at):
                if left >= 0 and following[left] < end:
                    rank = self.ranks.get((parts[left], parts[following[left]]))
                    if rank is not None:
                        heapq.heappush(heap, (rank, left))
        return [part for part in parts if part >= 0]

    def pack(self, word: str) -> bytes:
        """The packed ids of one word, remembered if it is short."""
        packed = np.array(self.merge(word.encode()), dtype="<u4").tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = packed
        return packed


def _encoder(vocabulary):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = regex.compile(SPLIT_PATTERN).findall
        own = vocabulary.value
        known, pack = own.known.get, own.pack
        special = regex.compile("(" + "|".join(map(regex.escape, own.special)) + ")") if own.special else None
        for batch in batches:
            packed = []
            for text in batch.column(1):
                text = text.as_py() or ""
                pieces = special.split(text) if special and special.search(text) else [text]
                packed.append(b"".join(
                    own.special[piece].to_bytes(4, "little") if i % 2 else b"".join([known(w) or pack(w) for w in words_of(piece)])
                    for i, piece in enumerate(pieces)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["doc_id", "ids"])

    return rows


def _decoder(vocabulary):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary.value.pieces
        for batch in batches:
            texts = []
            for packed in batch.column(1):
                ids = np.frombuffer(packed.as_py() or b"", dtype="<u4")
                texts.append(b"".join(map(pieces.__getitem__, ids[ids < len(pieces)].tolist())).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return rows


def _shared(docs: DataFrame, vocabulary: str | None):
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return docs.sparkSession.sparkContext.broadcast(Vocabulary.load(path))


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the packed token ids, of each row's whole ``text``.

    Equals the ``tokenizers`` library's ``encode`` without added special tokens:
    the strings of special tokens in a text become their ids. A null text has no
    tokens. ``vocabulary`` is the path of a vocabulary file, by default the one
    in the folder that ``TOKENIZER_DIR`` names.
    """
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(_encoder(_shared(docs, vocabulary)), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary"))


def decode(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the text that the packed ids stand for.

    Ids outside the vocabulary are passed over, bytes that aren't UTF-8 become
    U+FFFD, and null ids give an empty text.
    """
    return (tokens.select("doc_id", F.col("ids").cast("binary").alias("ids"))
            .mapInArrow(_decoder(_shared(tokens, vocabulary)), f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids binary, text string"))
