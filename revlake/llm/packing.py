"""Packing documents into training sequences of a fixed length.

Each document is tokenized and cut into full sequences and a rest. The rests
are dealt at random into groups of bounded size, and each group is packed on
its own: longest first, each into the first sequence with room for it. A
tournament tree over the free space finds that sequence in logarithmic time.
Only lengths take part in that; the ids stay in a stored table and get their
places by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.tokens import worker_encoder
from revlake.session import sized_broadcast, small_python_batches, stored

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 16_384
END_ID = 0
# Three long values per row.
PLACE_BROADCAST_ROWS = 1_000_000
# Bytes of ids that a task collects before it passes them on.
BATCH_BYTES = 4 << 20


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: longest first, each into the first bin with room.

    ``room[1]`` is the root of a tournament tree; each node holds the most free
    space below it, and the leaves are the bins.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, at = int(lengths[i]), 1
        while at < leaves:
            at *= 2
            if room[at] < need:
                at += 1
        bins[i], offsets[i] = at - leaves, capacity - room[at]
        room[at] -= need
        while at > 1:
            at //= 2
            most = max(room[2 * at], room[2 * at + 1])
            if room[at] == most:
                break
            room[at] = most
    return bins, offsets


def token_pieces(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Cut each document's ids, closed by id 0, into pieces of at most ``SEQUENCE_TOKENS``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_json)
        end = np.array([END_ID], np.uint32).tobytes()
        table = lambda rows: pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"]).astype({"doc_id": "Int64"})
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids = encoder.ids(text) + end
                rows += [(doc_id, at // 4, len(part) // 4, part, len(ids) // 4)
                         for at in range(0, len(ids), 4 * SEQUENCE_TOKENS) for part in (ids[at:at + 4 * SEQUENCE_TOKENS],)]
                held += len(ids)
                if held > BATCH_BYTES:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)
        encoder.forget()

    return small_python_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def packed(documents: DataFrame, tokenizer_json: str, seed: int = 11) -> DataFrame:
    """Place every token of ``documents`` in a sequence: one row per piece.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset``. The ``ids`` of a sequence's pieces, joined in
    the order of ``offset``, are the training sequence. A null text counts as
    empty and still yields its closing id. Repeated rows and rows without an id
    are packed like any other; other columns are ignored.
    """
    pieces = stored(token_pieces(documents, tokenizer_json).withColumn("_piece", F.monotonically_increasing_id()), "packing-pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_piece", ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), SEQUENCE_TOKENS)
        return pd.DataFrame({"_piece": group["_piece"], "sequence_id": group["_group"].to_numpy(np.int64) * 2**32 + bins, "offset": offsets})

    places = stored(pieces.select("_piece", "length", F.floor(F.rand(seed) * groups).cast("int").alias("_group")).groupBy("_group")
                    .applyInPandas(pack, "_piece long, sequence_id long, offset long"), "packing-places")
    return pieces.join(sized_broadcast(places, PLACE_BROADCAST_ROWS), "_piece").drop("_piece")
