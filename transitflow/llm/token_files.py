"""Token files: every document's token ids, compressed one by one with a shared dictionary.

A folder holds two Parquet tables. ``dictionary`` has one row: a zstandard
dictionary trained on serialised id arrays, and its SHA-256. ``packs`` has rows
of up to a few megabytes, each with the frames of consecutive documents, their
ids, lengths and offsets, and the dictionary's hash. To read one document, Spark
skips to its pack by the ids' range and one frame is decompressed, which a
shared dictionary keeps small even for short texts. Spark writes and commits the
files, so a lost task leaves nothing half written.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.llm.tables import read_table, utf8
from transitflow.llm.token_counts import Remembered, byte_letters
from transitflow.session import scratch_dir
from transitflow.shipping import ship_package

PACK_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on the first ids of so many documents, picked by a hash of doc_id.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 1000, 8192
# Words of these letters alone are never split before merging.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PACK = ("shard int, first_doc long, last_doc long, start long, n_ids long, dictionary string, "
         "doc_ids array<long>, counts array<long>, offsets array<long>, frames binary")


class WordEncoder:
    """Token ids of texts by a vocabulary whose tokens never span white space, encoded word by word and remembered.

    Ids are serialised little-endian, with two bytes each if the vocabulary allows, else four.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = Remembered(self.word)
        self.letters = dict(enumerate(byte_letters()))
        # Whether the vocabulary lower-cases words and spells them in byte letters, so that its merges can be called directly.
        self.direct = self._merged("Aàé") == self.tokenizer.encode("Aàé", add_special_tokens=False).ids

    def _merged(self, word: str) -> list[int]:
        """Ids of a word of letters by the vocabulary's merges alone, several times faster than a whole encoding."""
        spelled = word.lower().encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.tokenizer.model.tokenize(spelled)]

    def word(self, word: bytes) -> bytes:
        """Serialised ids of one word."""
        stem = word.rstrip(b".,!?;:")
        if stem != word and stem[-1:].isalpha():
            # A letter and the mark after it are never one token.
            return self.words[stem] + self.words[word[len(stem) :]]
        text = word.decode()
        letters = self.direct and _LETTERS.fullmatch(text)
        return np.array(self._merged(text) if letters else self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Serialised ids of a UTF-8 text."""
        return b"".join(map(self.words.__getitem__, text.replace(b"\n", b" ").split(b" ")))


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
    return WordEncoder(vocabulary)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary of the samples; with too few of them to train on, their own content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def _packer(vocabulary, dictionary: bytes, end_id: int):
    name = hashlib.sha256(dictionary).hexdigest()

    def batches(source):
        from pyspark import TaskContext

        encoder, shard, start = _encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        zstd = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        end, pack, size = np.array([end_id], encoder.type).tobytes(), [], 0

        def row():
            nonlocal start, pack, size
            docs, counts, frames = zip(*pack)
            offsets = np.cumsum([0, *map(len, frames)])
            values = [shard, docs[0], docs[-1], start, sum(counts), name, docs, counts, offsets, b"".join(frames)]
            start, pack, size = start + sum(counts), [], 0
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _types)], _names)

        for batch in source:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py())
                frame = zstd.compress(ids + end)
                pack.append((doc, len(ids) // encoder.type.itemsize + 1, frame))
                size += len(frame)
                if size >= PACK_BYTES:
                    yield row()
        if pack:
            yield row()

    return batches


_longs = pa.list_(pa.int64())
_types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), _longs, _longs, _longs, pa.binary()]
_names = [c.split()[0] for c in _PACK.split(", ")]


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, end_id: int) -> None:
    """Writes the token ids of ``docs`` (doc_id, text) to the new folder ``path``, in ascending doc_id order.

    ``end_id`` is appended to each document; a NULL or empty text has only that.
    Rows that share a doc_id follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))

    def ids(source):
        encoder = _encoder(vocabulary.value)
        for batch in source:
            found = [encoder.encode(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([x[: SAMPLE_IDS * encoder.type.itemsize] for x in found], pa.binary())], ["ids"])

    picked = [r.doc_id for r in texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()]
    samples = texts.where(F.col("doc_id").isin(picked)).select("text").limit(SAMPLE_DOCUMENTS).mapInArrow(ids, "ids binary").collect()
    dictionary = train_dictionary(sorted(bytes(r.ids) for r in samples))
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))], "name string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_packer(vocabulary, dictionary, end_id), _PACK).write.option("compression", "none").parquet(f"{path}/packs")


def _unpacker(dictionary: bytes, wanted: set | None):
    name = hashlib.sha256(dictionary).hexdigest()

    def batches(source):
        zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in source:
            for pack in batch.to_pylist():
                if pack["dictionary"] != name:
                    raise ValueError(f"the pack needs dictionary {pack['dictionary']}, not {name}")
                start, rows, size = pack["base"] + pack["start"], [], 0
                for i, (doc, count) in enumerate(zip(pack["doc_ids"], pack["counts"])):
                    if wanted is None or doc in wanted:
                        ids = zstd.decompress(pack["frames"][pack["offsets"][i] : pack["offsets"][i + 1]])
                        ids = np.frombuffer(ids, f"<u{len(ids) // count}").astype("<u4").tobytes()
                        rows.append((doc, start, count, ids))
                        size += len(ids)
                    start += count
                    if size > PACK_BYTES:
                        yield _documents(rows)
                        rows, size = [], 0
                if rows:
                    yield _documents(rows)

    return batches


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the folder, or of ``doc_ids`` only.

    ``ids`` are little-endian unsigned 32-bit integers, ``start`` counts the ids of
    all documents before.
    """
    packs = spark.read.parquet(f"{path}/packs")
    content = bytes(spark.read.parquet(f"{path}/dictionary").first().content)
    before = Window.orderBy("first_doc", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, whatever the number of documents.
    shards = packs.groupBy("shard").agg(F.min("first_doc").alias("first_doc"), F.sum("n_ids").alias("n_ids"))
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    if doc_ids is not None:
        packs = packs.where(F.col("first_doc") <= max(doc_ids)).where(F.col("last_doc") >= min(doc_ids))
    # The packs are still compressed here, so the join moves little.
    placed = packs.join(shards, "shard")
    return placed.mapInArrow(_unpacker(content, None if doc_ids is None else set(doc_ids)), "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame) -> DataFrame:
    """Writes token files of ``docs`` with end id 2 and gives what they hold: start, length and checksum of each document's ids."""
    spark = docs.sparkSession
    path = scratch_dir(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back as one digest row each."""
    return token_digests(read_table(spark, folder, "documents"))
