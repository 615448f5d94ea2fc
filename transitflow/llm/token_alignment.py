"""Aligns the tokens of two tokenizers, and counts which tokens of one stand for which of the other.

Both tokenizers cut a text into tokens that cover the same bytes. The places where
both end a token cut the tokens into groups, and in a group every token of one is
linked to every token of the other.

A range of a text's bytes gives a :class:`Fragment`: the tokens before its first
common end, the closed groups, and the tokens after its last. Fragments of
neighbouring ranges join into the fragment of both, in whatever order they are
joined. So a very long document is tokenized in ranges by many tasks, and its
fragments are joined in a tree; in shorter ones the words are the ranges, and each
distinct word of a few megabytes of text is tokenized once.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.llm.packs import packed, unpacked
from transitflow.llm.tables import read_table, utf8
from transitflow.llm.token_counts import SPLIT, byte_letters
from transitflow.session import stored
from transitflow.shipping import ship_package

# Longer texts are cut into ranges of so many bytes.
RANGE_BYTES = 64 << 10
# So far from a range's end a place is looked for at which both tokenizers start anew.
CONTEXT = 4 << 10
# Fragments that one task joins at a time.
FAN = 8
# Text of a pack. Its groups, as text, take about eight times as much.
PACK_BYTES = 2 << 20
# Documents that are handed back to Spark at a time.
DOCUMENTS_AT_ONCE = 100
# Words that are tokenized in one text.
TOGETHER = 2000
# Words whose links are compared at a time.
WORDS_AT_ONCE = 50_000
# A space at which both tokenizers start anew: not after a space, and before a character that is no white space.
_START = re.compile(rb"(?<=[^ ]) (?=[!-~\xC3-\xDF\xE4-\xED\xF0-\xF4])")
_OTHER_SPACE = re.compile(rb"^ |  | (?![!-~\xC3-\xDF\xE4-\xED\xF0-\xF4])")
# Words between which there are such spaces when they are joined; U+2581 stands for a space in pieces.
_BETWEEN = re.compile(rb"(?!.*\xE2\x96\x81)[!-~\xC3-\xDF\xE4-\xED\xF0-\xF4].*(?<! )\Z", re.S)
_RANGE = "doc long, doc_id long, at int, n int, text binary, skip int, keep int"
_FRAGMENT = "doc long, doc_id long, at int, head binary, groups binary, tail binary"


class Fragment(NamedTuple):
    """Aligned tokens of a range of bytes, as text: ids by commas, the two tokenizers' by a bar, groups by semicolons.

    ``head`` is None if the range has no common end; all its tokens are in ``tail`` then.
    """

    head: bytes | None
    groups: bytes
    tail: bytes

    def joined(self, other: Fragment) -> Fragment:
        """The fragment of this range and the next."""
        ours, theirs = self.tail.split(b"|"), (other.tail if other.head is None else other.head).split(b"|")
        middle = b"|".join(b",".join(filter(None, ids)) for ids in zip(ours, theirs))
        if other.head is None:
            return Fragment(self.head, self.groups, middle)
        if self.head is None:
            return Fragment(middle, other.groups, other.tail)
        return Fragment(self.head, b";".join(filter(None, (self.groups, middle, other.groups))), other.tail)


class Tokens(NamedTuple):
    """Aligned words: ids of the two tokenizers end to end, how many of each a group has, and how many groups a word has.

    A word whose tokens' bytes differ from its own has no groups.
    """

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray


class Aligner:
    """Aligns a byte-level BPE vocabulary (a file's JSON text) and a sentencepiece BPE model that puts a space before a text."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        spec = json.loads(byte_level)
        vocabulary, special = spec["model"]["vocab"], {token["content"] for token in spec["added_tokens"]}
        ids = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if ids != sorted(ids):
            raise ValueError("the byte-level vocabulary's ids aren't in the order of its merges")
        ranks = {bytes(letters[letter] for letter in token): i for token, i in vocabulary.items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the sentencepiece model has pieces that reach over a space")
        a_bytes = dict(zip(ranks.values(), ranks))
        self.a_bytes = self.table([a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)])
        self.b_bytes = self.table([bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)])
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_bytes, self.b_bytes))
        # An id as text, within its list and at the list's end.
        most = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.comma, self.bar, self.semicolon = (self.table([b"%d%c" % (i, mark) for i in most]) for mark in b",|;")

    @staticmethod
    def table(values: list[bytes]) -> np.ndarray:
        out = np.empty(len(values), object)
        out[:] = values
        return out

    def tokens(self, text: bytes) -> tuple[np.ndarray, ...] | None:
        """Both tokenizers' tokens of space + text, and their ends; None if their bytes aren't those of the text."""
        plain = text.decode(errors="replace")
        a, b = self.a.encode_to_numpy(" " + plain).astype(np.int64), np.array(self.b.encode(plain), np.int64)
        if not b"".join(self.a_bytes[a].tolist()) == b"".join(self.b_bytes[b].tolist()) == b" " + text:
            return None
        return a, b, np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])

    def as_text(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, n_groups: np.ndarray) -> list[bytes]:
        """Texts of so many groups each, which have ``n_a`` and ``n_b`` tokens."""
        out = np.empty(len(a) + len(b), object)
        a_ends, b_ends = np.cumsum(n_a), np.cumsum(n_b)
        out[np.arange(len(a)) + np.repeat(b_ends - n_b, n_a)] = self.comma[a]
        out[np.arange(len(b)) + np.repeat(a_ends, n_b)] = self.comma[b]
        out[a_ends - 1 + b_ends - n_b] = self.bar[a[a_ends - 1]]
        out[a_ends + b_ends - 1] = self.semicolon[b[b_ends - 1]]
        ends = np.concatenate([[0], a_ends + b_ends])[np.concatenate([[0], np.cumsum(n_groups)])].tolist()
        pieces = out.tolist()
        return [b"".join(pieces[start:end])[:-1] for start, end in zip(ends, ends[1:])]

    def aligned(self, words: list[bytes]) -> Tokens:
        """The alignment of each word after a space; those whose tokens' bytes differ from them have none.

        The words are tokenized in one text: between them, both tokenizers start anew.
        """
        found = self.tokens(b" ".join(words))
        if found is None:
            if len(words) == 1:
                return Tokens(*[np.empty(0, np.int64)] * 4, np.zeros(1, np.int64))
            return together([self.aligned(words[: len(words) // 2]), self.aligned(words[len(words) // 2 :])])
        a, b, a_ends, b_ends = found
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        n_a, n_b = (np.diff(np.searchsorted(ends, cuts, "right"), prepend=0) for ends in (a_ends, b_ends))
        ends = np.searchsorted(cuts, np.cumsum([len(word) + 1 for word in words]), "right")
        return Tokens(a, b, n_a, n_b, np.diff(ends, prepend=0))

    def fragment(self, text: bytes, skip: int, keep: int) -> Fragment | None:
        """The fragment of the bytes ``skip`` to ``keep`` of space + ``text``; None if the tokens' bytes aren't those of the text."""
        found = self.tokens(text)
        if found is None:
            return None
        a, b, a_ends, b_ends = found
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        places = np.concatenate([[skip], cuts[(cuts > skip) & (cuts <= keep)], [keep]])
        at, to = (np.searchsorted(ends, places, "right") for ends in (a_ends, b_ends))
        groups = self.as_text(a[at[0] : at[-2]], b[to[0] : to[-2]], np.diff(at[:-1]), np.diff(to[:-1]), np.ones(len(places) - 2, np.int64))
        tail = b"|".join(b",".join(b"%d" % i for i in ids) for ids in (a[at[-2] : at[-1]], b[to[-2] : to[-1]]))
        return Fragment(groups[0] if groups else None, b";".join(groups[1:]), tail)


def from_groups(groups: list[bytes]) -> Tokens:
    """Words of one group each, from text."""
    a, b = zip(*(group.split(b"|") for group in groups))
    n_a, n_b = (np.array([ids.count(b",") + 1 for ids in side]) for side in (a, b))
    return Tokens(*(np.array(b",".join(side).split(b","), np.int64) for side in (a, b)), n_a, n_b, np.ones(len(groups), np.int64))


def sums_to(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring ends."""
    return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])[ends], axis=0)


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in order, each once; sorting is several times faster here than numpy's hashing."""
    values.sort()
    return values[np.diff(values, prepend=-1) != 0]


def together(parts: list[Tokens]) -> Tokens:
    return Tokens(*(np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*parts))) if parts else Tokens(*[np.empty(0, np.int64)] * 5)


class PackWords:
    """The words of a pack's documents: ``of`` has their numbers, end to end, up to each document's end, and ``tokens`` each distinct one."""

    def __init__(self, tokens: Tokens, of: np.ndarray, ends: np.ndarray):
        self.tokens, self.of, self.ends = tokens, of, ends
        # Every token of one tokenizer in a group is linked to every one of the other.
        a, b, n_a, n_b, n_groups = tokens
        n = n_a * n_b
        group = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
        left = a[(np.cumsum(n_a) - n_a)[group] + place // n_b[group]]
        self.links = left << 32 | b[(np.cumsum(n_b) - n_b)[group] + place % n_b[group]]
        sums = sums_to(np.stack([n_a, n_b, n], 1), np.concatenate([[0], np.cumsum(n_groups)]))
        self.sizes, self.n_links = np.stack([sums[:, 0], sums[:, 1], n_groups], 1), sums[:, 2]
        # A document with a word without tokens has none.
        self.without = (self.sums(n_groups == 0) > 0) | (np.diff(ends) == 0)

    @classmethod
    def of_texts(cls, aligner: Aligner, texts: list[bytes], is_aligned: bool) -> PackWords:
        """Aligns the words of texts, or takes those of texts that are aligned groups."""
        if is_aligned:
            split = [text.split(b";") if text else [] for text in texts]
        else:
            split = [(_START.split(text) if _OTHER_SPACE.search(text) else text.split(b" ")) if text else [] for text in texts]
        numbers = dict.fromkeys(chain.from_iterable(split))
        # Words that may not stand between others come last, and are tokenized alone.
        joint, alone = [], []
        for word in numbers:
            (joint if is_aligned or _BETWEEN.match(word) else alone).append(word)
        numbers = {word: i for i, word in enumerate(joint + alone)}
        align = from_groups if is_aligned else aligner.aligned
        parts = [align(joint[at : at + TOGETHER]) for at in range(0, len(joint), TOGETHER)] + [aligner.aligned([word]) for word in alone]
        of = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64)
        return cls(together(parts), of, np.cumsum([0, *map(len, split)]))

    @classmethod
    def loaded(cls, arrays: list[bytes]) -> PackWords:
        """The words that :meth:`saved` gave."""
        *tokens, of, ends = (np.frombuffer(zstandard.decompress(array), np.int32).astype(np.int64) for array in arrays)
        return cls(Tokens(*tokens), of, ends)

    def saved(self) -> list[bytes]:
        """The tokens and places of the words, compressed."""
        return [zstandard.compress(array.astype(np.int32).tobytes()) for array in (*self.tokens, self.of, self.ends)]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each document, the sum of its words' values."""
        return sums_to(values[self.of], self.ends)

    def groups(self, aligner: Aligner) -> Iterator[bytes]:
        """The groups of each document as text; empty without tokens."""
        words = aligner.as_text(*self.tokens)
        for start, end, without in zip(self.ends, self.ends[1:], self.without):
            yield b"" if without else b";".join([words[i] for i in self.of[start:end].tolist()])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct links, and the number of documents that hold each."""
        pairs, number = np.unique(self.links, return_inverse=True)
        number, docs = number.astype(np.int32), np.zeros(len(pairs), np.int64)
        starts = np.cumsum(self.n_links) - self.n_links
        # A bounded number of words at a time, but whole documents.
        first = 0
        while first < len(self.without):
            last = max(first + 1, int(np.searchsorted(self.ends, self.ends[first] + WORDS_AT_ONCE, "right")) - 1)
            doc = np.repeat(np.arange(last - first), np.diff(self.ends[first : last + 1]))
            words = self.of[self.ends[first] : self.ends[last]]
            # Each document's distinct words, then their distinct links.
            held = distinct((doc * len(starts) + words)[~self.without[first:last][doc]])
            doc, word = np.divmod(held, len(starts))
            n = self.n_links[word]
            link = np.repeat(starts[word] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            held = distinct(np.repeat(doc * len(pairs), n) + number[link])
            docs += np.bincount(held % max(len(pairs), 1), minlength=len(pairs))[: len(pairs)]
            first = last
        return pairs[docs > 0], docs[docs > 0]


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def ranges(text: bytes, size: int) -> list[tuple[bytes, int, int]]:
    """A text's ranges, each with the words around it: (text, skip, keep) as for :meth:`Aligner.fragment`.

    A range ends at any byte, also within a word, if near it there are places at
    which the tokenizers start anew; else it goes on.
    """
    whole, out, start, first = b" " + text, [], 0, 0
    for end in range(size, len(whole), size):
        before = [m.start() for m in _START.finditer(whole, max(0, end - CONTEXT), end)]
        after = _START.search(whole, end, end + CONTEXT)
        if before and after:
            out.append((whole[first + 1 : after.start()], start - first, end - first))
            start, first = end, before[-1]
    return [*out, (whole[first + 1 :], start - first, len(whole) - first)]


def _ranges(size: int):
    def batches(source):
        from pyspark import TaskContext

        doc = TaskContext.get().partitionId() << 32
        for batch in source:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                cut, doc = ranges(text.as_py(), size), doc + 1
                yield _batch([(doc, doc_id, at, len(cut), *part) for at, part in enumerate(cut)], _RANGE)

    return batches


def _batch(rows: list[tuple], schema: str, kind=pa.RecordBatch):
    fields = [field.split() for field in schema.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return kind.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows), fields)], [name for name, _ in fields])


def _fragments(aligner):
    def batches(source):
        for batch in source:
            rows = [(r["doc"], r["doc_id"], r["at"], *(aligner().fragment(r["text"], r["skip"], r["keep"]) or (None, None, None))) for r in batch.to_pylist()]
            if rows:
                yield _batch(rows, _FRAGMENT)

    return batches


def _joined(table: pa.Table) -> pa.Table:
    """Neighbouring fragments of one document as one; without groups if any has none."""
    rows = sorted(table.to_pylist(), key=lambda row: row["at"])
    parts = [Fragment(row["head"], row["groups"], row["tail"]) for row in rows]
    whole = (None, None, None) if any(part.groups is None for part in parts) else functools.reduce(Fragment.joined, parts)
    return _batch([(rows[0]["doc"], rows[0]["doc_id"], rows[0]["at"] // FAN, *whole)], _FRAGMENT, pa.Table)


_WORDS = "pack long, pair long, docs long, doc_ids array<long>, words array<binary>"


def _pairs(aligner):
    """The links of a pack, each with the number of its documents that hold it, and one row with its aligned words."""

    def batches(source):
        for batch in source:
            for row in batch.to_pylist():
                pack = PackWords.of_texts(aligner(), unpacked(row["texts"]), row["aligned"])
                pairs, docs = pack.pairs()
                none = pa.nulls(len(pairs))
                columns = [[row["pack"]] * (len(pairs) + 1), [*pairs.tolist(), None], [*docs.tolist(), None]]
                lists = [pa.concat_arrays([none.cast(kind), pa.array([value], kind)])
                         for value, kind in ((row["doc_ids"], pa.list_(pa.int64())), (pack.saved(), pa.list_(pa.binary())))]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), *lists], [f.split()[0] for f in _WORDS.split(", ")])

    return batches


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _documents(aligner):
    def pack(packs: pa.Table, counts: pa.Table) -> pa.Table:
        counts, parts = counts.sort_by("pair"), []
        asked, docs, best = (counts.column(name).to_numpy() for name in ("pair", "docs", "best"))
        for row in packs.to_pylist():
            pack = PackWords.loaded(row["words"])
            sums = np.zeros((len(pack.without), 6), np.int64)
            if len(asked):
                # Links that no document holds, since another word of theirs has no tokens, aren't counted.
                at = np.minimum(np.searchsorted(asked, pack.links), len(asked) - 1)
                of_words = sums_to(np.stack([best[at], docs[at]], 1), np.concatenate([[0], np.cumsum(pack.n_links)]))
                sums = pack.sums(np.concatenate([pack.sizes, pack.n_links[:, None], of_words], axis=1))
                sums[pack.without] = 0
            groups = pack.groups(aligner())
            for at in range(0, len(sums), DOCUMENTS_AT_ONCE):
                own = slice(at, at + DOCUMENTS_AT_ONCE)
                texts = pa.array(list(islice(groups, DOCUMENTS_AT_ONCE)), pa.binary()).cast(pa.string())
                parts.append(pa.table([pa.array(row["doc_ids"][own], pa.int64()), *map(pa.array, sums[own].T.copy()), texts], [f.split()[0] for f in _ALIGNED.split(", ")]))
        return pa.concat_tables(parts)

    return pack


def token_alignment(docs: DataFrame, byte_level_file: str, piece_file: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row of ``docs`` (doc_id, text).

    ``groups`` has the tokens of space + text by the byte-level vocabulary (a) and of
    the text by the sentencepiece model (b): ``a1,a2|b1;a3|b2,b3``. A link's count is
    the number of rows that hold it; ``count_sum`` adds up the counts of a row's links,
    and ``n_best`` has those whose count is the highest of their a token's.

    A NULL or empty text has no tokens, and neither has one that a tokenizer changes
    (as with U+2581, which stands for a space): zeros and an empty string. Texts of
    more than ``range_bytes`` are tokenized in ranges, which changes no result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level_file, encoding="utf-8") as byte_level, open(piece_file, "rb") as pieces:
        files = spark.sparkContext.broadcast((byte_level.read(), pieces.read()))

    def aligner() -> Aligner:
        return _aligner(*files.value)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    parts = stored(texts.where(F.length("text") > range_bytes).mapInArrow(_ranges(range_bytes), _RANGE), "ranges")
    most = parts.agg(F.max("n")).first()[0] or 1
    # Dealt anew, so that one document's ranges go to many tasks.
    long = parts.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(_fragments(aligner), _FRAGMENT)
    while most > 1:
        long = long.groupBy("doc", F.expr(f"at div {FAN}")).applyInArrow(_joined, _FRAGMENT)
        most = -(-most // FAN)
    # The first common end closes a document's first group.
    long = long.select("doc_id", F.concat_ws(";", F.col("head").cast("string"), F.expr("nullif(string(groups), '')")).alias("text"))
    # Stored, so that each task below needs one Python worker, not one for each step.
    long = stored(long, "aligned")
    packs = stored(packed(texts.where(F.length("text") <= range_bytes), PACK_BYTES).withColumn("aligned", F.lit(False)).union(
        packed(long, PACK_BYTES).select(-F.col("pack") - 1, "doc_ids", "size", "texts", F.lit(True))), "packs")

    # Texts are tokenized once: the words' tokens are stored beside the links.
    found = stored(packs.mapInArrow(_pairs(aligner), _WORDS), "pairs")
    pairs = found.where("pair IS NOT NULL").select("pack", "pair", "docs")
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("docs"))
    # At most as many rows for each token as the other tokenizer has tokens.
    counts = counts.withColumn("best", (F.col("docs") == F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))).cast("int"))
    asked = pairs.select("pack", "pair").join(counts, "pair")
    words = found.where("pair IS NULL").select(F.col("pack").alias("of"), "doc_ids", "words")
    return words.groupBy("of").cogroup(asked.groupBy("pack")).applyInArrow(_documents(aligner), _ALIGNED)


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document, with the groups as a checksum."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    found = token_alignment(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
