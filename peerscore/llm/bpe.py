"""Byte-pair encoding of whole corpora through a table of distinct words, and decoding through a table of pieces."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from peerscore.llm.wordblocks import (
    code_places,
    distinct_words,
    freeing,
    pack,
    unpack,
    unpack_words,
    with_answers,
    word_blocks,
)


def _tokenizer(vocabulary: str):
    """A tokenizer from the JSON text of its file, without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    add: Callable[[pa.ListArray], dict[str, pa.Array]] | None = None,
    added: str = "",
    drop_ids: bool = False,
) -> DataFrame:
    """Token ids of every text: one row (`id_col`, ids) per row of `docs`, repeated and null ids included.

    The ids are those of the tokenizer applied to the whole text without added
    special tokens. This holds for tokenizers that never join characters across
    white space, as those which drop it. Null and blank texts have no ids;
    other columns are ignored.

    Each task codes its texts as a block of word numbers. The distinct words go
    to hash buckets, where each is encoded once; the ids return to the blocks
    by position. A task holds one bucket's or one block's words.

    `add` makes further columns, named and typed in `added`, from the id lists
    where they arise; with `drop_ids` only these are returned.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(vocabulary)
    blocks = word_blocks(docs, id_col, text_col, buckets)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = None, {}
        for batch in batches:
            tokenizer = tokenizer or _tokenizer(shared.value)
            for row in batch.to_pylist():
                words = unpack_words(row["words"])
                new = [w for w in words if w not in known]
                for lo in range(0, len(new), 10_000):
                    part = new[lo : lo + 10_000]
                    found = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
                    known.update((w, np.array(x.ids, np.uint32).tobytes()) for w, x in zip(part, found, strict=True))
                ids = [known[w] for w in words]
                sizes = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([row["block"]], pa.int64()),
                        "bucket": pa.array([row["bucket"]], pa.int32()),
                        "sizes": [pack(sizes)],
                        "ids": [pack(np.frombuffer(b"".join(ids), np.uint32))],
                    }
                )

    def assemble(block: dict, answers: list[dict]) -> pa.Table:
        sizes = np.concatenate([np.empty(0, np.uint32), *(unpack(a["sizes"], "u4") for a in answers)]).astype(np.int64)
        ids = np.concatenate([np.empty(0, np.uint32), *(unpack(a["ids"], "u4") for a in answers)])
        of_words = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(ids.view(np.int32)))
        codes = code_places(block)[unpack(block["codes"], "u4")]
        before = np.r_[0, np.cumsum(sizes[codes])]
        ends = before[np.r_[0, np.cumsum(np.array(block["sizes"], np.int64))]]
        values = of_words.take(pa.array(codes)).flatten()
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        columns = {id_col: pa.array(block["ids"], key), "ids": lists, **(add(lists) if add else {})}
        return pa.table({name: columns[name] for name in schema.names})

    ids_field = [] if drop_ids else [T.StructField("ids", T.ArrayType(T.IntegerType()))]
    schema = T.StructType([docs.schema[id_col], *ids_field, *(T.StructType.fromDDL(added) if added else [])])
    key = to_arrow_type(docs.schema[id_col].dataType)
    encoded = distinct_words(blocks, buckets).mapInArrow(freeing(encode_words), "block long, bucket int, sizes binary, ids binary")
    return with_answers(blocks, encoded, schema, assemble)


def piece_table(tokenizer_file: str) -> list[str | None]:
    """The piece of every id, special tokens included, for tokenizers that decode by joining pieces with a space."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = _tokenizer(file.read())
    if tokenizer.decoder is not None:
        raise ValueError("this tokenizer has a decoder; only those that join pieces by a space are decoded here")
    by_id = {i: piece for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    return [by_id.get(i) for i in range(max(by_id) + 1)]


def texts_of(lists: pa.ListArray, pieces: list[str | None], rows: int = 32) -> Iterator[pa.StringArray]:
    """The texts of id lists, some rows at a time: ids are joined to their pieces, those without one are left out."""
    table = pa.array([*pieces, None], pa.string())
    outside = len(table) - 1
    for lo in range(0, len(lists), rows):
        part = lists.slice(lo, rows)
        ids = part.flatten().to_numpy(zero_copy_only=False)
        found = table.take(pa.array(np.where((ids >= 0) & (ids < outside), ids, outside)))
        kept = np.r_[0, np.cumsum(found.is_valid().to_numpy(zero_copy_only=False))]
        ends = kept[np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy())]]
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.drop_null()), " ")
        yield pc.if_else(part.is_valid(), joined, None)


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each id list, special tokens included, as column `text_col`.

    For tokenizers without a decoder of their own: pieces are joined by a
    space. Ids outside the vocabulary are left out; a null list gives a null.
    The table of pieces is as large as the vocabulary file, so every task has it.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(piece_table(tokenizer_file))

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.concat_arrays([pa.array([], pa.string()), *texts_of(lists, shared.value)])

    return encoded.withColumn(text_col, texts(F.col(ids_col)))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text and the text that these decode to: (doc_id, ids, decoded)."""
    shared = docs.sparkSession.sparkContext.broadcast(piece_table(tokenizer_file))

    def decoded(lists: pa.ListArray) -> dict[str, pa.Array]:
        # Some texts at a time, so that a block's texts are never copied into one array.
        return {"decoded": pa.chunked_array(texts_of(lists, shared.value, 256), pa.string())}

    return encode(docs, tokenizer_file, add=decoded, added="decoded string")


def digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and digests of both directions for every text: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    Ids are digested as little-endian unsigned 32-bit integers, decoded texts as UTF-8.
    """
    shared = docs.sparkSession.sparkContext.broadcast(piece_table(tokenizer_file))

    def digest(lists: pa.ListArray) -> dict[str, pa.Array]:
        ids = [hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in lists]
        texts = [hashlib.sha256(x.as_buffer()).hexdigest() for part in texts_of(lists, shared.value) for x in part]
        sizes = pc.list_value_length(lists).cast(pa.int64())
        return {"n_tokens": sizes, "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(texts, pa.string())}

    added = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode(docs, tokenizer_file, add=digest, added=added, drop_ids=True)
