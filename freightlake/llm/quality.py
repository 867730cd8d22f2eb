"""Quality rules on repetition inside a document.

For several lengths, every run of that many words is hashed, and the characters
of words inside runs that occur twice or more in the text are counted, each
once. Repeated lines are measured likewise. A document that consists largely of
its own repetitions is dropped.

All counts are of whole texts. A null or empty text has no words and counts of
zero, and isn't kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm import words as W

#: Largest share of a text's characters inside repeated runs, by words in a run.
RUN_LIMITS = {5: 0.30, 7: 0.26, 10: 0.20}
#: Largest share of a text's characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30
#: Fewest words, and largest percentage of words inside repeated runs of five.
LEAST_WORDS, MOST_REPEATED = 10, 20

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between successive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _copies(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the keys that occur twice or more, and of those among them that aren't the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    several = later.copy()
    several[order[:-1][same]] = True
    return several, later


def _covered(words: W.Words, size: int, seed: np.ndarray) -> np.ndarray:
    """Marks the words inside runs of ``size`` words that occur twice or more in their text."""
    at, hashes = W.windows(words, size)
    repeated = at[_copies(hashes ^ seed[words.texts()[at]])[0]]
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    change[repeated] += 1
    change[repeated + size] -= 1
    return np.cumsum(change[:-1]) > 0


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in W.chunks(batch.column(1)):
            words = W.split(texts)
            seed = W.mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
            letters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)])
            length = letters[words.ends] - letters[words.starts]

            breaks = np.flatnonzero(texts.data == 0x0A)
            starts = np.concatenate([texts.offsets[:-1], breaks + 1])
            ends = np.concatenate([breaks, texts.offsets[1:]])
            starts.sort()
            ends.sort()
            filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
            starts, ends = starts[filled], ends[filled]
            owner = np.searchsorted(texts.offsets, starts, side="right") - 1
            again = _copies(W.hash_spans(texts, starts, ends) ^ seed[owner])[1]
            edges = np.searchsorted(owner, np.arange(len(texts) + 1))
            in_words = np.concatenate([[0], np.cumsum(length)])
            line_length = in_words[np.searchsorted(words.starts, ends)] - in_words[np.searchsorted(words.starts, starts)]

            runs = {size: _covered(words, size, seed) for size in RUN_LIMITS}
            counts = [words.counts(), _sums(length, words.bounds), _sums(_SYMBOL[texts.data], texts.offsets), _sums(again, edges),
                      _sums(runs[5], words.bounds), _sums(line_length * again, edges),
                      *(_sums(length * marks, words.bounds) for marks in runs.values())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first_row, len(texts)), *(pa.array(c.astype(np.int64)) for c in counts)], names=["doc_id", *_COUNTS])


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars", *(f"run{n}_chars" for n in RUN_LIMITS)]


def repetition(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols and repetition of each row's ``text``.

    Returns ``doc_id``; ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``, the characters among ``#*$%&|<>``; ``n_dup_lines``, the lines
    with a word that equal an earlier one; ``n_repeat_words``, the words inside
    repeated runs of five; and the characters of words in repeated lines
    (``dup_line_chars``) and in repeated runs (``run5_chars`` and so on).
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(_measures, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in _COUNTS)))


def apply_rules(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short, or too many repeated runs of five words) and ``kept``."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    fits = F.col("dup_line_chars") <= LINE_LIMIT * F.col("word_chars")
    for size, limit in RUN_LIMITS.items():
        fits &= F.col(f"run{size}_chars") <= limit * F.col("word_chars")
    return measures.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fits)
