"""Texts as blocks of word codes, so that work on words is done once per distinct word.

A block holds a run of texts from one task: for each text the codes of its
words, and the block's distinct words in hash buckets. Only distinct words are
shuffled, once per block, and what they are looked up for comes back by
position. Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

import ctypes
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.session import new_run_dir

#: Words of a block at most, unless a single text has more. Sets the memory of a task.
BLOCK_WORDS = 1_500_000


def free_memory() -> None:
    """Return unused memory to the system: Spark keeps Python workers for later tasks, and they would hold on to it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def freeing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """`work` on the batches of a task, then free its memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        free_memory()

    return run


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all lowest bytes first, then the next ones, which are mostly alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: bytes, dtype: str) -> np.ndarray:
    """The numbers that `pack` was given."""
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def pack_words(words: list[bytes]) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"\n".join(words))


def unpack_words(data: bytes) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(data).split(b"\n")


def word_blocks(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    buckets: int,
    *,
    fold_case: bool = False,
    end: bytes | None = None,
    counted: Callable[[object], bool] | None = None,
) -> DataFrame:
    """Write the texts as blocks of word codes and return the table.

    Columns: block, ids (the texts' ids, in order), sizes (words per text),
    codes (packed; frequent words have small ones), order (packed: the code of
    each distinct word, through all parts), parts (bucket, size, words, counts). A null text has no words. `fold_case`
    lowers A-Z; `end` is appended to every text as a last word. With `counted`,
    counts has how often the words stand in texts whose id it accepts.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("ids", T.ArrayType(id_type)),
            T.StructField("sizes", T.ArrayType(T.IntegerType())),
            T.StructField("codes", T.BinaryType()),
            T.StructField("order", T.BinaryType()),
            T.StructField(
                "parts",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("bucket", T.IntegerType()),
                            T.StructField("size", T.IntegerType()),
                            T.StructField("words", T.BinaryType()),
                            T.StructField("counts", T.BinaryType()),
                        ]
                    )
                ),
            ),
        ]
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        ids, sizes, codes, seen, total, n = [], [], [], {}, 0, 0

        def block() -> pa.RecordBatch:
            words = list(seen)
            found = np.concatenate(codes) if codes else np.empty(0, np.uint32)
            bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int64, len(words))
            by_count = np.argsort(-np.bincount(found, minlength=len(words)), kind="stable")
            code = np.empty(len(words), np.uint32)
            code[by_count] = np.arange(len(words), dtype=np.uint32)
            order = by_count[np.argsort(bucket[by_count], kind="stable")]
            counts = None
            if counted:
                own = np.repeat(np.fromiter(map(counted, ids), bool, len(ids)), sizes)
                counts = np.bincount(found[own], minlength=len(words)).astype(np.uint32)
            ends = np.cumsum(np.bincount(bucket, minlength=buckets))
            parts = [
                {
                    "bucket": b,
                    "size": int(hi - lo),
                    "words": pack_words([words[i] for i in order[lo:hi]]),
                    "counts": None if counts is None else pack(counts[order[lo:hi]]),
                }
                for b, (lo, hi) in enumerate(zip([0, *ends[:-1]], ends, strict=True))
                if hi > lo
            ]
            row = {
                "block": [first + n],
                "ids": [ids],
                "sizes": [sizes],
                "codes": [pack(code[found])],
                "order": [pack(code[order])],
                "parts": [parts],
            }
            return pa.RecordBatch.from_pydict(row, schema=arrow)

        arrow = None
        for batch in batches:
            if arrow is None:
                part = pa.struct([("bucket", pa.int32()), ("size", pa.int32()), ("words", pa.binary()), ("counts", pa.binary())])
                arrow = pa.schema(
                    [
                        ("block", pa.int64()),
                        ("ids", pa.list_(batch.schema.types[0])),
                        ("sizes", pa.list_(pa.int32())),
                        ("codes", pa.binary()),
                        ("order", pa.binary()),
                        ("parts", pa.list_(part)),
                    ]
                )
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                words = (data.lower() if fold_case else data).split()
                if end is not None:
                    words.append(end)
                ids.append(key)
                sizes.append(len(words))
                codes.append(np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.uint32, len(words)))
                total += len(words)
                if total >= BLOCK_WORDS:
                    yield block()
                    ids, sizes, codes, seen, total, n = [], [], [], {}, 0, n + 1
        if ids:
            yield block()

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    spark, name = docs.sparkSession, f"word_blocks_{uuid.uuid4().hex}"
    # Bucketed by block, so that answers come to the codes and these are never shuffled.
    table = texts.mapInArrow(freeing(blocks), schema).write.bucketBy(buckets, "block").option("path", new_run_dir(spark, "word_blocks"))
    table.saveAsTable(name)
    return spark.table(name)


def distinct_words(blocks: DataFrame, buckets: int) -> DataFrame:
    """The blocks' distinct words as rows (block, bucket, size, words, counts), a bucket's rows in one task."""
    return blocks.select("block", F.explode("parts").alias("p")).select("block", "p.*").repartition(buckets, "bucket")


def with_answers(
    blocks: DataFrame, answers: DataFrame, schema: str | T.StructType, assemble: Callable[[dict, list[dict]], pa.Table]
) -> DataFrame:
    """Bring each block and the answers to its words together: `assemble` gets the block and its answers by bucket.

    Answers to words stand in the order of the block's parts; `code_places` leads from a code to its answer.
    """

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        made = assemble(left.to_pylist()[0], right.sort_by("bucket").to_pylist())
        free_memory()
        return made

    found = answers.groupBy("block")
    return blocks.drop("parts").groupBy("block").cogroup(found).applyInArrow(join, schema)


def code_places(block: dict) -> np.ndarray:
    """For every code of a block the place of its word in the order of the parts."""
    order = unpack(block["order"], "u4")
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return places
