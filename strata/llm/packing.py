"""Packing documents into training sequences of one length, with all sources in proportion.

Every source is a queue of tokens. While sequences are filled, each source earns
credit in proportion to its target share, and the one whose next chunk has been
covered by its credit for longest puts that chunk in. What it has earned beyond
the chunks taken is its deficit; it carries over to the next sequence.

Credits count from the start of the corpus, so the place of a chunk follows from
the sizes of the queues alone. Each task places its own documents, and deficits
carry over between tasks without one waiting for another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.vocabularies import byte_tokenizer, id_type, portions
from strata.operators.components import saved
from strata.operators.joins import broadcast_if_small

SEQUENCE = 1024
#: Tokens that a source puts in at a time.
CHUNK = 128
SLICE_BYTES = 4 << 20
#: Target shares are whole numbers that add up to about this.
SHARES = 1 << 20
MAX_BROADCAST_ROWS = 1_000_000

Batches = Iterator[pa.RecordBatch]


def _tokenise(path: str, end: int) -> Callable[[Batches], Batches]:
    """Ids of every text, and how many tokens of its source come before it in the task."""

    def run(batches: Batches) -> Batches:
        tokenizer = byte_tokenizer(path)
        kind, part, seen = id_type(tokenizer.size), TaskContext.get().partitionId(), defaultdict(int)
        for batch in portions(batches, "text", SLICE_BYTES):
            ids, sizes, before = [], [], []
            for text, source in zip(batch.column("text").to_pylist(), batch.column("source").to_pylist(), strict=True):
                found = np.array([*tokenizer.encode(text or ""), end], kind)
                ids.append(found.tobytes())
                sizes.append(len(found))
                before.append(seen[source])
                seen[source] += len(found)
            rest = [pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), pa.array(before, pa.int64()), pa.array([part] * len(ids), pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), *rest], ["doc_id", "source", "ids", "size", "before", "part"]
            )

    return run


def chunk_places(queue: np.ndarray, chunk: np.ndarray, shares: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Tokens that are put in before each chunk: those of every queue whose credit covers them earlier.

    The k-th chunk of a queue is due once its credit reaches k + 1/2 chunks, at
    time (2k + 1) / share; of chunks due together, the first queue's comes first.
    """
    place = chunk * width
    due, own = 2 * chunk + 1, shares[queue]
    for other, (share, size) in enumerate(zip(shares, sizes, strict=True)):
        earlier = ((due * share - (queue <= other)) // own + 1) // 2
        place = place + np.where(queue == other, 0, np.minimum(earlier * width, size))
    return place


def _pieces(start: np.ndarray, size: np.ndarray, queue: np.ndarray, shares, sizes, width: int, length: int):
    """(row, start, length, place) of the pieces that documents are cut into; ``start`` is the place in the queue."""
    first, last = start // width, (start + size - 1) // width
    n = last - first + 1
    row = np.repeat(np.arange(len(start)), n)
    chunk = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    begin = np.maximum(chunk * width, start[row])
    end = np.minimum((chunk + 1) * width, start[row] + size[row])
    place = chunk_places(queue[row], chunk, shares, sizes, width) + begin - chunk * width
    # A chunk may reach into the next sequence.
    inside = np.minimum(end - begin, length - place % length)
    rest = np.flatnonzero(inside < end - begin)
    row, begin, end, place = (
        np.concatenate(pair)
        for pair in ((row, row[rest]), (begin, (begin + inside)[rest]), (begin + inside, end[rest]), (place, (place + inside)[rest]))
    )
    order = np.lexsort((begin, row))
    row, begin, end, place = row[order], begin[order], end[order], place[order]
    # Chunks that follow each other in one sequence are one piece.
    joined = (row[1:] == row[:-1]) & (place[1:] == place[:-1] + (end - begin)[:-1]) & (place[1:] % length != 0)
    head = np.flatnonzero(np.concatenate([[True], ~joined]))
    tail = np.concatenate([head[1:] - 1, [len(row) - 1]])
    return row[head], begin[head] - start[row[head]], end[tail] - begin[head], place[head]


def _cut(kind: np.dtype, shares: np.ndarray, sizes: np.ndarray, width: int, length: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in portions(batches, "ids", SLICE_BYTES):
            position, size, queue = (batch.column(c).to_numpy().astype(np.int64) for c in ("position", "size", "queue"))
            row, start, taken, place = _pieces(position, size, queue, shares, sizes, width, length)
            ids = [np.frombuffer(x, kind).astype("<u4").tobytes() for x in batch.column("ids").to_pylist()]
            tokens = [ids[r][4 * a : 4 * (a + n)] for r, a, n in zip(row.tolist(), start.tolist(), taken.tolist(), strict=True)]
            kept = batch.select(["doc_id", "source", "size"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *map(pa.array, (start, taken, place // length, place % length)), pa.array(tokens, pa.binary())],
                ["doc_id", "source", "doc_tokens", "start", "length", "sequence_id", "offset", "tokens"],
            )

    return run


def pack(
    documents: DataFrame,
    tokenizer: str,
    end: int = 0,
    targets: Mapping[str | None, float] | None = None,
    length: int = SEQUENCE,
    chunk: int = CHUNK,
) -> DataFrame:
    """Cut ``documents`` (doc_id, text, source) into pieces that fill sequences of ``length`` tokens.

    ``tokenizer`` is the path of a byte-level vocabulary; ``end`` is the id put
    after every text. ``targets`` are relative shares of the sources, by default
    their shares of all tokens, so that all last until the end; a source that runs
    out leaves its room to the others, and one without a target comes after them.

    One row per piece: doc_id, source, doc_tokens (of the whole document), start
    and length (in the document), sequence_id, offset (in the sequence) and tokens
    (unsigned 32-bit little-endian ids). Only the last sequence may be short. A null
    or empty text has the end token alone; a null source is a source of its own;
    repeated rows are packed each; other columns are ignored; no documents give no
    rows. The number of sources must fit in memory.
    """
    if not 0 < chunk <= length:
        raise ValueError("a chunk must not be longer than a sequence")
    spark, id_kind = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    slim = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.col("source").cast("string").alias("source"))
    stored = saved(
        slim.mapInArrow(
            _tokenise(tokenizer, end), f"doc_id {id_kind}, source string, ids binary, size long, before long, part int"
        )
    )
    parts = saved(stored.groupBy("source", "part").agg(F.sum("size").alias("tokens")))
    queues = parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = np.array([r["tokens"] for r in queues], np.int64)
    wanted = sizes / max(1, sizes.sum()) if targets is None else np.array([targets.get(r["source"], 0) for r in queues], float)
    shares = np.maximum(1, np.rint(wanted / max(wanted.sum(), 1e-300) * SHARES)).astype(np.int64)

    numbers = spark.createDataFrame([(r["source"], i) for i, r in enumerate(queues)], "name string, queue int")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.withColumn("ahead", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("source").alias("of"), F.col("part").alias("at"), "ahead", "queue")
    )
    placed = stored.join(
        broadcast_if_small(offsets, MAX_BROADCAST_ROWS), (F.col("part") == F.col("at")) & F.col("source").eqNullSafe(F.col("of"))
    ).select("doc_id", "source", "ids", "size", (F.col("before") + F.col("ahead")).alias("position"), "queue")
    kind = id_type(byte_tokenizer(tokenizer).size)
    return placed.mapInArrow(
        _cut(kind, shares, sizes, chunk, length),
        f"doc_id {id_kind}, source string, doc_tokens long, start long, length long, sequence_id long, offset long, tokens binary",
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: sequence_id and its ids, from the pieces that ``pack`` returns."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    ids = F.aggregate(inside, F.lit(b""), lambda all_, piece: F.concat(all_, piece["tokens"]))
    return pieces.groupBy("sequence_id").agg(ids.alias("tokens"))
