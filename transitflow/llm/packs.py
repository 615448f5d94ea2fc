"""Packs: documents gathered to rows of a few megabytes, compressed.

Jobs that look up what a document's parts have in common with the corpus ask once
for each pack, not for each document, and read the texts again when answers come.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.tables import utf8
from transitflow.shipping import by_value

PACK_BYTES = 4 << 20
PACK = "pack long, doc_ids array<long>, size long, texts binary"
# Never part of UTF-8.
_END = b"\xff"


def _pack(most: int):
    def batches(source):
        from pyspark import TaskContext

        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def row():
            nonlocal number, held, size
            held.sort(key=lambda doc: (doc[0] is None, doc))
            texts = zstandard.compress(_END.join(text for _, text in held))
            out = pa.RecordBatch.from_arrays([pa.array([number]), pa.array([[i for i, _ in held]], pa.list_(pa.int64())), pa.array([size]), pa.array([texts])],
                                             ["pack", "doc_ids", "size", "texts"])
            number, held, size = number + 1, [], 0
            return out

        for batch in source:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc, text.as_py()))
                size += len(held[-1][1])
                if size >= most:
                    yield row()
        if held:
            yield row()

    return batches


def packed(docs: DataFrame, size: int | None = None) -> DataFrame:
    """Rows (pack, doc_ids, size, texts) of ``docs`` (doc_id, text), each in the order of its doc_ids, NULL last.

    A pack ends with the document that brings it to ``size`` bytes, by default PACK_BYTES.

    A NULL text is packed as an empty one. The numbers in ``pack`` hold once the
    result is stored; computing it again may deal the documents otherwise.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).mapInArrow(_pack(size or PACK_BYTES), PACK)


def unpacked(texts: bytes) -> list[bytes]:
    """The texts of a pack."""
    return zstandard.decompress(texts).split(_END)


by_value(__name__)
