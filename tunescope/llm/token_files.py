"""Token files: a corpus as sequences of equal length that training reads by position.

Documents are put in order, encoded, ended with an end token and laid end to end. The ids are cut into
sequences of equal length and written as Arrow IPC files, whose footer says where each record batch
lies. A batch has three columns:

* ``ids``: a fixed-size list of token ids, 16 bits wide where the vocabulary allows it;
* ``mask``: a fixed-size list of booleans, false for the padding after a file's last document;
* ``docs``: doc_id and place of every document that begins in the sequence.

Files are not compressed and lists of equal length need no offsets. A reader that maps a file into memory
so reaches any sequence without copying or decoding anything; see ``sequence``.

Files live in a folder that all executors share, given as a path or a URI that pyarrow can open. Each attempt
of a task writes files of its own, and only files named in the result of a finished task count.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunescope.llm.tokens import pieces, text_buffer
from tunescope.session import cut_lineage

LENGTH = 1024
#: Sequences of a record batch, and tokens after which a task starts the next file.
BATCH = 256
FILE_TOKENS = 1 << 28
#: Distinct spans of text that a task remembers the ids of.
REMEMBERED = 1 << 19

_KINDS = np.zeros(256, dtype=np.uint8)  # 0: neither of these
_KINDS[[c for c in range(128) if chr(c).isalpha()]] = 1
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = 2
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 13, 32]] = True


class Encoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library (its JSON), and remembers spans.

    Byte-level tokenizers split a text by a fixed pattern and encode every part on its own. Where the pattern
    always splits (before white space, and between ASCII letters and punctuation), the text may be cut
    beforehand. Most spans of a text recur, so few of them need to be encoded. Other tokenizers, and texts
    that hold one of the tokenizer's added tokens, get whole texts."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        split = json.loads(tokenizer).get("pre_tokenizer") or {}
        plain = not json.loads(tokenizer).get("normalizer")
        self.by_span = plain and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.type = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=self.type).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _end_to_end(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, and the place of each part's first one and the last one's end."""
        places = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64) // self.type.itemsize))
        return np.frombuffer(b"".join(parts), dtype=self.type), places

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The start of every span, and the end of the last."""
        kind, space = _KINDS[data], _SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (space[1:] & ~space[:-1] & (data[:-1] < 128)) | (kind[1:] + kind[:-1] == 3)
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids start and the last ones end. A null is empty."""
        data, offsets = text_buffer(column)
        special = np.zeros(len(column), dtype=bool)
        for token in self.added:
            special |= pc.fill_null(pc.match_substring(column, token), False).to_numpy(zero_copy_only=False)
        if special.any() or not self.by_span:
            return self._end_to_end(self._encoded([t or "" for t in column.to_pylist()]))
        if not len(data):
            return np.zeros(0, self.type), np.zeros(len(offsets), dtype=np.int64)
        cuts = self._cuts(data, offsets)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
        spans = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
        distinct = spans.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [s for s in distinct if s not in self.known]
        self.known.update(zip(new, self._encoded([s.decode() for s in new]), strict=True))
        ids, places = self._end_to_end([self.known[s] for s in distinct])
        # Gather them in the order of the text.
        which = spans.indices.to_numpy()
        counts = np.diff(places)[which]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1]) + np.repeat(places[which] - (ends - counts), counts)
        return ids[at], np.concatenate(([0], ends))[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a Python worker, with what it remembers."""
    return Encoder(tokenizer)


class _File:
    """One token file as it is written."""

    def __init__(self, folder: str, length: int, batch: int, kind: np.dtype):
        files, where = pyarrow.fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.arrow"
        self.path, self.length, self.batch, self.kind = f"{folder}/{name}", length, batch, kind
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
            ("mask", pa.list_(pa.bool_(), length)),
            ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())]))),
        ])
        self.sink = files.open_output_stream(f"{where}/{name}", compression=None)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting, self.begun, self.held, self.tokens, self.docs = [], [], 0, 0, 0

    def add(self, ids: np.ndarray, offsets: np.ndarray, doc_ids: list[int | None]) -> None:
        """Add whole documents: their ids end to end, and where each starts."""
        self.begun += zip((offsets[:-1] + self.held).tolist(), doc_ids, strict=True)
        self.waiting.append(ids)
        self.held, self.tokens, self.docs = self.held + len(ids), self.tokens + len(ids), self.docs + len(doc_ids)
        whole = self.length * self.batch
        if self.held >= whole:
            flat = np.concatenate(self.waiting)
            for start in range(0, self.held - whole + 1, whole):
                self._write(flat[start : start + whole], start)
            done = self.held - self.held % whole
            self.waiting, self.held = [flat[done:]], self.held % whole
            self.begun = [(at - done, doc) for at, doc in self.begun if at >= done]

    def _write(self, flat: np.ndarray, start: int) -> None:
        n = -(-len(flat) // self.length)
        padded = np.zeros(n * self.length, dtype=self.kind)
        padded[: len(flat)] = flat
        begun = [(at - start, doc) for at, doc in self.begun if start <= at < start + len(flat)]
        places = np.array([at for at, _ in begun], dtype=np.int64)
        docs = pa.StructArray.from_arrays([pa.array([d for _, d in begun], pa.int64()), pa.array(places % self.length, pa.int32())], ["doc_id", "at"])
        firsts = pa.array(np.searchsorted(places, np.arange(n + 1) * self.length), pa.int32())
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(flat)), self.length),
            pa.ListArray.from_arrays(firsts, docs),
        ]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> tuple[str, int, int]:
        """Write what is left and return path, documents and tokens."""
        if self.held:
            self._write(np.concatenate(self.waiting), 0)
        self.writer.close()
        self.sink.close()
        return self.path, self.docs, self.tokens


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, length: int = LENGTH, batch: int = BATCH, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode the whole texts of ``docs`` (doc_id, text) with ``tokenizer`` (the JSON of a tokenizer of the
    ``tokenizers`` library), end each with ``end_id``, and write them in the order of doc_id.

    Returns the files in order: number, path, docs, tokens, and start (tokens of all files before). Other
    columns are ignored. A null or empty text is its end token alone. Rows without doc_id come first, rows that
    repeat one stand next to each other by their texts. An empty table gives no files."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task its cores
        encoder, part, done, file = _encoder(sent.value), TaskContext.get().partitionId(), [], None
        for piece in pieces(batches, "text"):
            ids, offsets = encoder.encode(piece.column("text"))
            ends = np.insert(ids, offsets[1:], encoder.type.type(end_id))
            if file is None:
                file = _File(folder, length, batch, encoder.type)
            file.add(ends, offsets + np.arange(len(offsets)), piece.column("doc_id").to_pylist())
            if file.tokens >= file_tokens:
                done.append(file.close())
                file = None
        if file is not None:
            done.append(file.close())
        if done:
            paths, counts, tokens = zip(*done, strict=True)
            numbers = pa.array([(part << 32) + k for k in range(len(done))], pa.int64())
            yield pa.RecordBatch.from_arrays([numbers, pa.array(paths), pa.array(counts, pa.int64()), pa.array(tokens, pa.int64())], names=["number", "path", "docs", "tokens"])

    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    files, where = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(where, recursive=True)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = cut_lineage(ordered.mapInArrow(run, "number long, path string, docs long, tokens long"))
    # One row for each file, so one task can add up what lies before each.
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.select("number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return written.join(F.broadcast(starts), "number")


def sequence(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, pa.Array]:
    """Ids and mask of sequence ``i`` of a record batch, as views of the batch's memory. With batches of ``n``
    sequences, sequence ``k`` of a file is number ``k % n`` of ``reader.get_batch(k // n)``."""
    length = batch.schema.field("ids").type.list_size
    ids, mask = batch.column("ids"), batch.column("mask")
    at = (ids.offset + i) * length
    return ids.values.slice(at, length).to_numpy(), mask.values.slice((mask.offset + i) * length, length)


def open_tokens(path: str) -> pa.ipc.RecordBatchFileReader:
    """A token file, mapped into memory if it is a local one."""
    files, where = pyarrow.fs.FileSystem.from_uri(path)
    local = isinstance(files, pyarrow.fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(where) if local else files.open_input_file(where))


def _documents(reader: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[int | None, np.ndarray]]:
    """doc_id and ids of every document of a file."""
    doc_id, parts = None, None
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        length = batch.schema.field("ids").type.list_size
        flat = batch.column("ids").values.to_numpy()[: batch.column("mask").values.true_count]
        lists = batch.column("docs")
        places = lists.flatten().field("at").to_numpy() + np.repeat(np.arange(len(lists)) * length, lists.value_lengths().to_numpy())
        rest, *begun = np.split(flat, places)
        if parts is not None:
            parts.append(rest)
        for new, ids in zip(lists.flatten().field("doc_id").to_pylist(), begun, strict=True):
            if parts is not None:
                yield doc_id, np.concatenate(parts)
            doc_id, parts = new, [ids]
    if parts is not None:
        yield doc_id, np.concatenate(parts)


def read_documents(files: DataFrame) -> DataFrame:
    """Read the documents back from token files (path, start): doc_id, start (tokens of all documents before),
    n_tokens and ids, as unsigned little-endian 32-bit integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for batch in batches for f in batch.to_pylist()):
            start, rows, size = file["start"], [], 0
            for doc_id, ids in _documents(open_tokens(file["path"])):
                rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                start, size = start + len(ids), size + len(ids)
                if size >= 1 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "start", "n_tokens", "ids"])

    return files.select("path", "start").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
