"""Packing documents into training sequences of several context lengths.

Each task packs the documents it reads, so no text is shuffled. A document fills
whole long windows first; what is left goes to the shortest context that holds
it. Contexts are packed from the longest down, and a gap is filled by the longest
fitting piece of a shorter context, else by cutting one. Finished sequences are
dealt to training steps so that steps hold about equal numbers of tokens.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pitwall.llm.textbytes import release_memory
from pitwall.llm.tokens import TextEncoder

CONTEXTS = (2048, 1024, 512, 256, 128, 64)
END_ID = 1
#: Tokens of document ends gathered before they are packed together.
BLOCK = 1 << 19
#: Tokens that a training step takes from one task's sequences.
STEP_TOKENS = 1 << 17

FIELDS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "context": pa.int32(), "step": pa.int64(), "ids": pa.list_(pa.int32()),
}
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step long, ids array<int>"
)


class Packer:
    """Packs pieces (doc_id, start, ids, document tokens) as they come; `part` keeps ids apart between tasks."""

    def __init__(self, contexts: tuple[int, ...], part: int):
        self.contexts = sorted(contexts)
        self.sequences = self.steps = part << 32
        self.done: list[tuple[int, list[tuple]]] = []
        self.waiting: list[tuple[int, int]] = []
        self.pieces: dict[int, tuple] = {}
        self.tokens = self.serial = 0

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        window = self.contexts[-1]
        whole = len(ids) // window * window
        for at in range(0, whole, window):
            self.done.append((window, [(doc, at, ids[at : at + window], len(ids))]))
        if len(ids) > whole:
            self._wait((doc, whole, ids[whole:], len(ids)))

    def _wait(self, piece: tuple) -> None:
        self.serial += 1
        self.pieces[self.serial] = piece
        insort(self.waiting, (len(piece[2]), self.serial))
        self.tokens += len(piece[2])

    def _take(self, place: int) -> tuple:
        size, serial = self.waiting.pop(place)
        self.tokens -= size
        return self.pieces.pop(serial)

    def _head(self, piece: tuple, size: int) -> tuple:
        """The first `size` tokens of a piece; the rest waits."""
        doc, start, ids, total = piece
        if len(ids) > size:
            self._wait((doc, start + size, ids[size:], total))
        return doc, start, ids[:size], total

    def pack(self, last: bool) -> None:
        """Pack what waits; an unfinished sequence waits on unless these are the last documents."""
        while self.waiting:
            row = [self._take(-1)]
            filled = len(row[0][2])
            context = next(c for c in self.contexts if c >= filled)
            while filled < context and self.waiting:
                fits = bisect_left(self.waiting, (context - filled + 1, 0)) - 1
                row.append(self._head(self._take(max(fits, 0)), context - filled))
                filled += len(row[-1][2])
            if filled < context and not last:
                for piece in row:
                    self._wait(piece)
                return
            if filled < context and filled > self.contexts[0]:
                # Too little is left for this context: fill the next shorter one.
                room = max(c for c in self.contexts if c <= filled)
                kept = []
                for piece in row:
                    if room:
                        kept.append(self._head(piece, room))
                        room -= len(kept[-1][2])
                    else:
                        self._wait(piece)
                row, context = kept, sum(len(p[2]) for p in kept)
            self.done.append((context, row))

    def flush(self, with_ids: bool) -> pa.RecordBatch:
        """Finished sequences as rows, dealt to steps: the longest first, each to the step with least tokens."""
        total = sum(context for context, _ in self.done)
        steps = [(0, self.steps + i) for i in range(max(1, round(total / STEP_TOKENS)))]
        self.steps += len(steps)
        rows, held = [], []
        for context, pieces in sorted(self.done, key=lambda x: -x[0]):
            tokens, step = steps[0]
            heapq.heapreplace(steps, (tokens + context, step))
            offset = 0
            for doc, start, ids, size in pieces:
                rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), size, self.sequences, offset, context, step))
                held.append(ids)
                offset += len(ids)
            self.sequences += 1
        self.done = []
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(FIELDS), FIELDS.values())]
        if with_ids and rows:
            places = np.cumsum([0, *map(len, held)], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(held).view(np.int32))))
        elif rows:
            columns.append(pa.nulls(len(rows), FIELDS["ids"]))
        return pa.RecordBatch.from_arrays(columns, names=list(FIELDS))


def pack_documents(
    docs: DataFrame, tokenizer: str, contexts: tuple[int, ...] = CONTEXTS, end_id: int = END_ID, with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document of `docs` (doc_id, text), placed in a training sequence.

    A piece holds `length` token ids of its document from `start` on and lies at
    `offset` of sequence `sequence_id`, whose length is `context`; `step` groups
    sequences into balanced training steps. `ids` has the token ids, unless
    `with_ids` is off. Each document ends with `end_id`, so a null or empty text
    has one token. Rows that repeat a doc_id are packed one by one. Only the last
    sequence of a task can be shorter than its context. Other columns are ignored;
    an empty table gives no rows. `tokenizer` is the path of its JSON file.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(definition), Packer(contexts, TaskContext.get().partitionId())
        for batch in batches:
            release_memory()
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                packer.add(doc, np.append(ids, np.uint32(end_id)))
                if packer.tokens > BLOCK or len(packer.done) > 1000:
                    packer.pack(last=False)
                    yield packer.flush(with_ids)
        packer.pack(last=True)
        yield packer.flush(with_ids)

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)
