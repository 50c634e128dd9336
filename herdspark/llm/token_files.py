"""Token-id files: flat unsigned integers with 64-bit document offsets, to be memory-mapped.

Layout of a folder, written by Spark's file writer and so committed task by task:

* ``kind=ids/part-N...``: the token ids of consecutive documents, each document
  closed by the end id, as little-endian unsigned integers (16 bits where the
  vocabulary fits, else 32);
* ``kind=offsets/part-N...``: one record per document: its id and the place of
  its first token in the part (both 64 bits), then the end id.

Parts follow ascending document ids. A part's base, the number of ids in all
parts before it, is the prefix sum of the parts' lengths.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Bytes of ids that the reader hands on at once.
BATCH_BYTES = 4 << 20
#: Stands in the offset records for a missing document id.
NO_ID = -(1 << 63)
#: Byte-level vocabularies spell bytes that are no visible Latin-1 letter as the letters from 256 on.
_BYTE_LETTERS = dict(zip((b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)),
                         range(256, 512)))


def id_type(vocabulary: int) -> np.dtype:
    """The smallest unsigned little-endian type that holds every id."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


class WordIds(dict):
    """Encoded ids of words, for lower-casing byte-level tokenizers that drop white space and split off punctuation.

    Such a tokenizer encodes a text as its words one by one, so a repeated word
    costs one look-up. A closing comma or full stop is looked up apart.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.code = "H" if dtype.itemsize == 2 else "I"

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        plain = word.isalpha()
        if plain and word.isascii() and not word.islower():
            ids = self[word.lower()]
        elif plain and word == word.lower() and is_normalized("NFC", word):
            # Normalizing and splitting leave such a word as it is: the model can take its bytes.
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = array(self.code, [t.id for t in self.model.tokenize(spelled)]).tobytes()
        elif len(word) > 1 and word[-1] in ",." and word[-2].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, body: str) -> bytes:
        return b"".join(map(self.__getitem__, body.replace("\n", " ").split(" ")))


@cache
def _word_ids(tokenizer_json: str) -> WordIds:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return WordIds(tokenizer, id_type(tokenizer.get_vocab_size()))


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Encode every whole ``text`` and write ids and offsets in ascending ``doc_id`` order.

    The tokenizer must be of the kind that :class:`WordIds` names. A null text
    counts as empty and has only its end id. Rows without a ``doc_id`` come
    first; repeated ids stand next to each other. An empty table writes no parts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    dtype = id_type(Tokenizer.from_str(tokenizer_json).get_vocab_size())
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, start, number = _word_ids(shared.value), 0, 0
        for batch in batches:
            ids = [words.encode(body.as_py() or "") for body in batch.column("text")]
            starts = start + np.concatenate([[0], np.cumsum([len(x) // dtype.itemsize + 1 for x in ids])])
            keys = [NO_ID if k is None else k for k in batch.column("doc_id").to_pylist()]
            offsets = np.array([keys, starts[:-1]], "<i8").T
            order = np.arange(number, number + len(ids))
            yield pa.RecordBatch.from_pydict({"kind": ["ids"] * len(ids), "number": order, "value": pa.array(ids)})
            yield pa.RecordBatch.from_pydict({"kind": ["offsets"] * len(ids), "number": order,
                                              "value": pa.array([x.tobytes() for x in offsets])})
            start, number = starts[-1], number + len(ids)

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "kind string, number long, value binary")
     .sortWithinPartitions("kind", "number").select("kind", F.col("value").cast("string"))
     # The writer closes every record with the separator: here, the end id.
     .write.partitionBy("kind").option("encoding", "ISO-8859-1").option("lineSep", end.decode("latin-1")).text(folder))


def map_file(uri: str, dtype: np.dtype) -> np.ndarray:
    """The file's records: memory-mapped on a mounted folder, read whole from another store."""
    where = urlparse(uri)
    if where.scheme in ("", "file"):
        return np.memmap(unquote(where.path), dtype, "r")
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(spark: SparkSession, folder: str, dtype: np.dtype) -> DataFrame:
    """Per document, ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the document's ids with the end id as little-endian 32-bit
    integers. One row per file is planned; its documents are read in the tasks.
    """
    record = np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("end", dtype)])
    files = (spark.read.format("binaryFile").load(folder).select("path", "length", "kind")
             .withColumn("part", F.regexp_extract("path", r"/part-(\d+)", 1).cast("int"))
             .groupBy("part").pivot("kind", ["ids", "offsets"]).agg(F.max("path").alias("path"), F.max("length").alias("n")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.select("ids_path", "offsets_path", F.coalesce(F.sum("ids_n").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids, offsets = map_file(part["ids_path"], dtype), map_file(part["offsets_path"], record)
                bounds = np.append(offsets["start"], len(ids))
                row = 0
                while row < len(offsets):
                    stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BATCH_BYTES // 4, "right")) - 1)
                    stop = min(stop, len(offsets))
                    keys = offsets["doc_id"][row:stop]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(keys, mask=keys == NO_ID),
                        "start": part["base"] // dtype.itemsize + bounds[row:stop],
                        "n_tokens": np.diff(bounds[row:stop + 1]),
                        "ids": pa.array([ids[a:b].astype("<u4").tobytes()
                                         for a, b in zip(bounds[row:stop], bounds[row + 1:stop + 1])], pa.binary())})
                    row = stop

    count = max(1, parts.count())
    return parts.repartition(count).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def file_type(tokenizer_file: str) -> np.dtype:
    """The type of the ids that this tokenizer's files hold."""
    return id_type(Tokenizer.from_file(tokenizer_file).get_vocab_size())


def tokenizer_path(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
