"""Token streams in Arrow files of equal-length sequences.

Documents are encoded in the order of their ids, each closed by an end token,
and laid end to end.  Every output file holds a run of that stream as record
batches of fixed-size lists, ``tokens`` and ``mask``, in the Arrow stream
format: a memory map of the file gives every sequence without copying.  The
mask is false on the padding after a file's last token.  Beside each token file
lies a file with the documents in it, so a document can be found again.
Tasks name their files by attempt and report them in a manifest; files that a
lost or repeated task left behind are in no manifest and are never read.
"""

from __future__ import annotations

import functools
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxlake.llm.bpe import SPACES, Memo

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 64
NOT_SPACE = re.compile(f"[^{SPACES}]+")
# the parts that many vocabularies split lower-case words into, for ASCII
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
PARTS_SAMPLE = "It's WE'LL rock'n'roll!'s x19,007-b_c 'd''T (o'clock)..."
MANIFEST = "part int, tokens_path string, docs_path string, n_tokens bigint"
DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class WordEncoder:
    """Encodes texts with a ``tokenizer.json`` whose tokens never hold white space.

    The library encodes each word once; the ids of a text are those of its
    words.  This holds for vocabularies that drop white space.  Where a vocabulary
    also ignores case and splits words as PARTS does, which a sample tells,
    ASCII words are put together from their parts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.type = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.words, self.parts = Memo(self._word), Memo(self._part)
        self.has_parts = all(self._joined(w) == self._whole(w) for w in PARTS_SAMPLE.split())

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.type).tobytes()

    def _part(self, part: str) -> bytes:
        """The ids of a part by the merge model alone, without normalising or splitting it again."""
        return np.array([t.id for t in self.model.tokenize(part)], self.type).tobytes()

    def _joined(self, word: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, PARTS.findall(word.lower())))

    def _word(self, word: str) -> bytes:
        plain = self.has_parts and word.isascii() and word.isprintable() and not any(s in word for s in self.special)
        return self._joined(word) if plain else self._whole(word)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, NOT_SPACE.findall(text)))


@functools.lru_cache(maxsize=4)
def load(path: str) -> WordEncoder:
    """The encoder of a file, made once in each worker process."""
    return WordEncoder(path)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the folder's path in it."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


class SequenceWriter:
    """Packs a stream of tokens into fixed-size lists, one batch in memory."""

    def __init__(self, sink: pa.NativeFile, kind: np.dtype, length: int):
        self.kind, self.length, self.held = kind, length, bytearray()
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_stream(sink, self.schema)
        self.batch_bytes = BATCH_SEQUENCES * length * kind.itemsize

    def add(self, ids: bytes) -> None:
        self.held += ids
        whole = len(self.held) // self.batch_bytes * self.batch_bytes
        for at in range(0, whole, self.batch_bytes):
            self._write(np.frombuffer(bytes(self.held[at:at + self.batch_bytes]), self.kind))
        del self.held[:whole]

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.kind)
        padded[:len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (padded, np.arange(len(padded)) < len(ids))]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(np.frombuffer(bytes(self.held), self.kind))
        self.writer.close()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Write the texts' tokens below ``folder`` and return the manifest, one row a file.

    ``folder`` must be storage that all executors share, and is made if it is
    missing.  Null texts count as empty and give the end token alone; null ids
    come first.  Rows with the same id are all written, one after the other.
    No documents give no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = load(tokenizer), TaskContext.get()
        first = next(batches, None)
        if first is None:
            return
        store, path = open_store(folder)
        store.create_dir(path)
        name = f"{path}/part-{task.partitionId():05d}-{uuid.uuid4().hex}"
        end, total = np.array([end_id], encoder.type).tobytes(), 0
        with store.open_output_stream(f"{name}.tokens.arrow") as tokens, store.open_output_stream(f"{name}.docs.arrow") as index:
            sequences, listed = SequenceWriter(tokens, encoder.type, length), pa.ipc.new_stream(index, DOCS)
            for batch in (b for group in ([first], batches) for b in group):
                rows = []
                for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                    ids = encoder.encode(text.as_py() or "") + end
                    n = len(ids) // encoder.type.itemsize
                    sequences.add(ids)
                    rows.append((doc_id, total, n))
                    total += n
                if rows:
                    listed.write_batch(pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], schema=DOCS))
            sequences.close()
            listed.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([task.partitionId()], pa.int32()), "tokens_path": [f"{name}.tokens.arrow"],
                                          "docs_path": [f"{name}.docs.arrow"], "n_tokens": [total]})

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first())
    manifest = f"{folder.rstrip('/')}/manifest"
    ordered.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return docs.sparkSession.read.schema(MANIFEST).parquet(manifest)


def read_sequences(folder: str, path: str) -> Iterator[pa.RecordBatch]:
    """The record batches of one token file; on a local or mounted store they are memory-mapped."""
    store, _ = open_store(folder)
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    with source, pa.ipc.open_stream(source) as batches:
        yield from batches


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Every written document, read back from the files of the manifest.

    Columns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian
    unsigned 32-bit integers.
    """
    def read(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for tokens_path, docs_path, offset in (r.values() for f in files for r in f.to_pylist()):
            runs, held, at = read_sequences(folder, tokens_path), np.zeros(0, np.uint32), 0
            with store.open_input_file(docs_path) as source:
                for listed in pa.ipc.open_stream(source):
                    sums = []
                    for n in listed["n_tokens"].to_pylist():
                        while len(held) - at < n:
                            batch = next(runs)
                            ids = batch["tokens"].flatten().to_numpy()[batch["mask"].flatten().to_numpy(zero_copy_only=False)]
                            held, at = np.concatenate([held[at:], ids.astype("<u4")]), 0
                        sums.append(zlib.crc32(held[at:at + n].tobytes()))
                        at += n
                    starts = pa.array(listed["start"].to_numpy() + offset)
                    yield pa.RecordBatch.from_arrays([listed["doc_id"], starts, listed["n_tokens"], pa.array(sums, pa.int64())],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spark = manifest.sparkSession
    files = manifest.orderBy("part").collect()  # one small row a file
    offsets = np.cumsum([0, *(f.n_tokens for f in files)]).tolist()
    rows = [(f.tokens_path, f.docs_path, offset) for f, offset in zip(files, offsets)]
    listed = spark.createDataFrame(rows, "tokens_path string, docs_path string, offset bigint")
    return listed.repartition(max(1, len(rows))).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
