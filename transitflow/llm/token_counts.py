"""Token counts of byte-level BPE vocabularies, without producing tokens.

A text's tokens are its UTF-8 bytes less the merges that byte-pair merging makes.
The merging keeps the symbols of a word in a linked list and the mergeable
neighbours in a heap, and pops the pair of lowest rank until none is left. Words
repeat, so each worker keeps the counts of those that it has seen.
"""

from __future__ import annotations

import functools
import heapq
import json
import os

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.tables import read_table
from transitflow.shipping import ship_package

# How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words that a worker remembers, about 150 bytes each.
REMEMBERED = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class Remembered(dict):
    """Results of ``count`` by word; forgets all when there are too many."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, word):
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = self.count(word)
        return n


class TokenCounter:
    """Counts the tokens of texts by the merges of a vocabulary file's JSON text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self.letters = byte_letters()
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.pieces = Remembered(self.piece)
        self.words = Remembered(lambda word: sum(map(self.pieces.__getitem__, SPLIT.findall(" " + word))))

    def piece(self, piece: str) -> int:
        """Tokens of one piece of text: its bytes less the merges."""
        symbols: list[str | None] = [self.letters[b] for b in piece.encode()]
        size = count = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = self.ranks
        heap = [(rank, i) for i in range(size - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= size or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # a neighbour was merged away since
            symbols[i] += symbols[j]
            symbols[j] = None
            count -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h))
        return count

    def plain(self, text: str) -> int:
        """Tokens of a text without special strings."""
        if "  " in text or text.endswith(" "):
            return sum(map(self.pieces.__getitem__, SPLIT.findall(text)))
        # No piece reaches from another character over a single space, so the words after spaces are independent.
        first, *rest = text.split(" ")
        return sum(map(self.pieces.__getitem__, SPLIT.findall(first))) + sum(map(self.words.__getitem__, rest))

    def text(self, text: str) -> int:
        """Tokens of a text; each special string of the vocabulary is one token."""
        if self.special is None or not self.special.search(text):
            return self.plain(text)
        return sum(map(self.plain, self.special.split(text))) + len(self.special.findall(text))


@functools.lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_count(spark: SparkSession, text: Column | str, vocabulary_file: str) -> Column:
    """Number of tokens of a text column by a byte-level BPE vocabulary file (JSON); 0 for NULL and empty texts.

    The driver reads the file and broadcasts it; it holds a vocabulary, not data.
    """
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary.value)
        return pa.array([counter.text(t) if t else 0 for t in texts.to_pylist()], pa.int64())

    return counts(text)


def token_counts_job(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(spark, "text", vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
