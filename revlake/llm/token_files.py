"""Token files: each document's ids compressed on its own, for quick access to single documents.

Short documents compress badly alone, so all share one zstandard dictionary,
trained on serialized id arrays. A file holds, in this order:

- the compressed ids of each document, in ascending order of document id
- an Arrow stream with one row per document: ``doc_id``, ``offset``, ``bytes``, ``n_tokens``
- the SHA-256 of the dictionary (32 bytes), the length of the Arrow stream (8 bytes,
  little-endian), the bytes per id (1 byte) and the mark ``IDZ1``

The dictionary lies beside the files as ``<its SHA-256>.dict``.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.llm.files import attempt_name, locate, make_folder
from revlake.llm.tokens import TextEncoder, worker_encoder
from revlake.session import stored

END_ID = 1
MARK = b"IDZ1"
TAIL_BYTES = 32 + 8 + 1 + len(MARK)
DICTIONARY_BYTES = 65_536
# Documents whose ids train the dictionary.
SAMPLE_DOCUMENTS = 1000
LEVEL = 3


def train_dictionary(texts: list[str], encoder: TextEncoder, width: int) -> bytes:
    """A dictionary for id arrays of ``width`` bytes per id; empty when the sample is too small to train one."""
    samples = [serialized(encoder.ids(t), width)[:16_384] for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def serialized(ids: bytes, width: int) -> bytes:
    """Unsigned 32-bit ids in ``width`` bytes each, little-endian."""
    return np.frombuffer(ids, np.uint32).astype(f"<u{width}").tobytes()


class TokenFile:
    """Read single documents of one token file; each access reads only that document's bytes."""

    def __init__(self, uri: str):
        self.store, path = locate(uri)
        self.file = self.store.open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(TAIL_BYTES, size - TAIL_BYTES)
        if tail[-len(MARK):] != MARK:
            raise ValueError(f"{uri} is not a token file")
        self.width = tail[40]
        length = int.from_bytes(tail[32:40], "little")
        self.index = pa.ipc.open_stream(self.file.read_at(length, size - TAIL_BYTES - length)).read_all()
        self.offsets, self.sizes = (self.index[c].to_numpy() for c in ("offset", "bytes"))
        with self.store.open_input_stream(f"{path.rpartition('/')[0]}/{tail[:32].hex()}.dict") as f:
            dictionary = f.read()
        if hashlib.sha256(dictionary).digest() != tail[:32]:
            raise ValueError(f"{uri} was written with another dictionary")
        self.decoder = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def __len__(self) -> int:
        return len(self.offsets)

    def ids(self, row: int) -> np.ndarray:
        """The ids of the document in ``row`` of the index."""
        frame = self.file.read_at(int(self.sizes[row]), int(self.offsets[row]))
        return np.frombuffer(self.decoder.decompress(frame), f"<u{self.width}").astype("<u4")


def write_token_files(documents: DataFrame, tokenizer_json: str, folder: str) -> DataFrame:
    """Write the ids of every document, closed by id 1, to files in ``folder``; return the list of files.

    The list has ``part`` (files in ascending document order), ``file``,
    ``documents`` and ``tokens``, and names only files of tasks that succeeded.
    A null text counts as empty. Rows without an id come first; repeated rows
    are all written; other columns are ignored.
    """
    encoder = TextEncoder(tokenizer_json)
    width = 2 if encoder.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
    make_folder(folder)
    sample = (documents.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS))
    texts = [r["text"] for r in documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").collect()]
    dictionary = train_dictionary(texts, encoder, width)
    digest = hashlib.sha256(dictionary).digest()
    store, path = locate(folder)
    with store.open_output_stream(f"{path}/{digest.hex()}.dict") as out:
        out.write(dictionary)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_json)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if shared:
            shared.precompute_compress(level=LEVEL)
        coder = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        part = TaskContext.get().partitionId()
        store, path = locate(folder)
        name = attempt_name("tokens", part, ".ids")
        end = np.array([END_ID], np.uint32).tobytes()
        doc_ids, sizes, tokens = [], [], []

        def texts() -> Iterator[str | None]:
            for batch in batches:
                doc_ids.append(pa.array(batch["doc_id"], pa.int64(), from_pandas=True))
                yield from batch["text"]

        with store.open_output_stream(f"{path}/{name}") as out:
            for ids in encoder.all_ids(texts()):
                ids += end
                frame = coder.compress(serialized(ids, width))
                out.write(frame)
                sizes.append(len(frame))
                tokens.append(len(ids) // 4)
            encoder.forget()
            ends = np.cumsum(sizes, dtype=np.int64)
            index = pa.table({"doc_id": pa.chunked_array(doc_ids, pa.int64()), "offset": ends - np.array(sizes, np.int64),
                              "bytes": pa.array(sizes, pa.int64()), "n_tokens": pa.array(tokens, pa.int64())})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, index.schema) as stream:
                stream.write_table(index)
            footer = sink.getvalue().to_pybytes()
            out.write(footer + digest + len(footer).to_bytes(8, "little") + bytes([width]) + MARK)
        if tokens:
            yield pd.DataFrame({"part": [part], "file": [f"{folder}/{name}"], "documents": [len(tokens)], "tokens": [sum(tokens)]})

    return stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
                  .sortWithinPartitions("doc_id").mapInPandas(write, "part long, file string, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one short row per file
    placed = files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, first in zip(batch["file"], batch["first"]):
                source = TokenFile(uri)
                tokens = source.index["n_tokens"].to_numpy()
                checks = []
                for row in range(len(source)):
                    ids = source.ids(row)
                    if len(ids) != tokens[row]:
                        raise ValueError(f"{uri} is damaged at row {row}")
                    checks.append(zlib.crc32(ids.tobytes()))
                yield pd.DataFrame({"doc_id": source.index["doc_id"].to_pandas().astype("Int64"), "start": first + np.cumsum(tokens) - tokens,
                                    "n_tokens": tokens, "ids_crc32": checks})

    return placed.repartition(max(1, files.count()), "part").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
