"""Benchmark decontamination: find, and remove, benchmark passages in training documents.

Every benchmark item becomes its windows of consecutive normalised words. The
windows are broadcast as a hash set; each document is scanned once, and only
where enough neighbouring words all belong to the benchmark's vocabulary are
windows looked up. The lookup compares whole windows, so a hit is verified.
A benchmark with more windows than one broadcast may hold is taken in blocks,
one scan of the documents each.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from transitflow.llm.tables import read_table, utf8
from transitflow.session import stored
from transitflow.shipping import by_value

# (window, item) pairs that one broadcast holds, about 200 bytes each.
BROADCAST_WINDOWS = 1_000_000
# Letters a-z, digits and all characters beyond ASCII, as UTF-8.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOUND = "struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def words_of(text: bytes) -> list[bytes]:
    """The text's words, A-Z lower-cased."""
    return _WORD.findall(text.lower())


def windows_of(text: bytes, size: int) -> set[bytes]:
    """The text's windows of ``size`` words; a text with fewer words, but not none, is one window."""
    words = words_of(text)
    width = min(size, len(words))
    return {b" ".join(words[at : at + width]) for at in range(len(words) - width + 1)} if words else set()


class WindowSet:
    """Benchmark windows by length, with the items they come from."""

    def __init__(self, pairs: list[tuple[bytes, str | None]]):
        self.items: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for window, item in pairs:
            self.items[window.count(b" ") + 1][window].add(item)
        self.items = {length: dict(windows) for length, windows in self.items.items()}
        self.words = {word for window, _ in pairs for word in window.split(b" ")}

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word spans (start, end) that lie in a window, merged, and the items of these windows."""
        spans, items = [], set()
        if not self.items:
            return spans, items
        known = bytes(map(self.words.__contains__, words))
        for run in re.finditer(rb"\x01{%d,}" % min(self.items), known):
            for length, windows in self.items.items():
                for at in range(run.start(), run.end() - length + 1):
                    if found := windows.get(b" ".join(words[at : at + length])):
                        spans.append((at, at + length))
                        items |= found
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scanner(shared):
    """UDF: what one block of windows finds in a text, added to what earlier blocks found."""

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        windows, out = shared.value, []
        for text, old in zip(texts, before):
            words = words_of(text.as_py())
            spans, items = windows.scan(words)
            if old.is_valid:
                old = old.as_py()
                spans = merged(spans + [(x["start"], x["end"]) for x in old["hits"]])
                items = items | set(old["items"])
            out.append({"n_words": len(words), "hits": [{"start": a, "end": b} for a, b in spans], "items": sorted(i for i in items if i is not None)})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return scan


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with the struct ``found``: n_words, hits and items.

    ``hits`` are the word spans of the text that lie inside any occurrence of a
    benchmark window of ``size`` words, ``items`` the item_ids (as text) whose
    windows occur. A NULL or empty text has no words and no hits, and neither has a
    NULL item text. An item without an item_id counts for hits but is not named.
    """
    spark = docs.sparkSession
    pairs = benchmark.select(F.col("item_id").cast("string").alias("item"), utf8("text").alias("text")).mapInArrow(_item_windows(size), "window binary, item string")
    pairs = stored(pairs.distinct(), "benchmark-windows")
    blocks = max(1, -(-pairs.count() // BROADCAST_WINDOWS))
    out = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.lit(None).cast(_FOUND).alias("found"))
    for block in range(blocks):
        rows = pairs.where(F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == block).collect()
        scan = _scanner(spark.sparkContext.broadcast(WindowSet([(bytes(r.window), r.item) for r in rows])))
        out = out.select("doc", scan(utf8("doc.text"), F.col("found")).alias("found"))
        if block < blocks - 1:
            out = stored(out, "scanned")
    return out


def _item_windows(size: int):
    def batches(source):
        for batch in source:
            rows = [(window, item) for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for window in windows_of(text, size)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["window", "item"])

    return batches


def n_hit() -> Column:
    """Words of the text that lie in a hit."""
    return F.aggregate("found.hits", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])


def is_contaminated(percent: int = 5) -> Column:
    """Whether hits cover at least ``percent`` of the text's words, and any."""
    return (n_hit() > 0) & (100 * n_hit() >= percent * F.col("found.n_words"))


@F.arrow_udf(StringType())
def _without_spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts, hits):
        text, at, kept = text.as_py(), 0, []
        places = [m.span() for m in _WORD.finditer(text.lower())]
        for span in spans.as_py():
            kept.append(text[at : places[span["start"]][0]])
            at = places[span["end"] - 1][1]
        out.append(b"".join([*kept, text[at:]]).decode())
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = 13, percent: int = 5, remove: str = "documents") -> DataFrame:
    """``docs`` without its benchmark passages.

    ``remove="documents"`` drops the documents of which hits cover ``percent`` or
    more and leaves all others as they are; ``"spans"`` keeps every document and
    cuts the hit words, from the first to the last of each span, out of its text.
    """
    found = contamination(docs, benchmark, size)
    if remove == "documents":
        return found.where(~is_contaminated(percent)).select("doc.*")
    if remove != "spans":
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    cut = F.when(F.size("found.hits") > 0, _without_spans(utf8("doc.text"), F.col("found.hits"))).otherwise(F.col("doc.text"))
    return found.select(*[cut.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in 13-word windows of benchmark items, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    items = F.col("found.items")
    return found.select("doc.doc_id", "found.n_words", n_hit().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


by_value(__name__)
