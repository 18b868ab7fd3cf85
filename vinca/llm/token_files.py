"""Token ids as Arrow stream files of equal-length sequences.

Documents are laid end to end in doc_id order and cut into sequences of one
length. A file is an Arrow stream whose batches hold ``ids`` and ``mask`` as
fixed-size lists, so a mapped file gives any sequence without copying. Every
task writes one file; an index table says where each document begins.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinca.llm import words as W
from vinca.llm.batches import small_batches
from vinca.session import fresh_dir, write_snapshot

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
# Kept words per worker (about 60 bytes each); beyond it they start anew.
KEPT_WORDS = 2_000_000


class WordTokenizer:
    """A tokenizer that drops white space, so that each word's ids can be kept.

    Words are looked up by hash. New ones go through the library in one call,
    parted by a special token. Texts in which no special token can stand are
    taken in lower case, as the tokenizer itself does with every word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        special = self.library.get_added_tokens_decoder()
        if not special:
            raise ValueError("the tokenizer has no special token to part words by")
        self.divider, self.divider_text = next((i, t.content) for i, t in special.items())
        self.marks = {t.content[:2].lower().encode() for t in special.values()}
        self.lowers = self._ids("ABC").tolist() == self._ids("abc").tolist()
        self.plain = self.lowers and all(
            self._ids(word).tolist() == [t.id for t in self.library.model.tokenize(word)]
            for word in ("a", "word", "untokenized"))
        self._restart()

    def _restart(self) -> None:
        self.known = W.HashIndex()
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, self.dtype)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.dtype)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = [], []
        if self.plain:
            # Words of ASCII letters alone need none of the tokenizer's other steps.
            letters = np.array([word.isascii() and word.isalpha() for word in words])
            tokenize = self.library.model.tokenize
            own = [[t.id for t in tokenize(words[i].lower())] for i in np.flatnonzero(letters)]
            sizes += map(len, own)
            ids.append(np.fromiter(chain.from_iterable(own), self.dtype))
            hashes = np.concatenate([hashes[letters], hashes[~letters]])
            words = [words[i] for i in np.flatnonzero(~letters)]
        for at in range(0, len(words), 4096):
            part = words[at:at + 4096]
            if any(self.divider_text in word for word in part):
                own = [self._ids(word) for word in part]
                ids += own
                sizes += map(len, own)
                continue
            found = self._ids(self.divider_text.join(part))
            stops = np.flatnonzero(found == self.divider)
            sizes += (np.diff(np.concatenate([[-1], stops, [len(found)]])) - 1).tolist()
            ids.append(found[found != self.divider])
        sizes = np.array(sizes, np.int64)
        self.known.add(hashes)
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pool = np.concatenate([self.pool, *ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, without special tokens, and the
        number of ids of each text."""
        if self.known.size > KEPT_WORDS:
            self._restart()
        words = W.words(texts, part=True, lower=self.lowers, unless=self.marks)
        numbers = self.known.find(words.hashes)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            hashes, first = np.unique(words.hashes[new], return_index=True)
            raw = words.data.tobytes()
            self._learn(hashes, [raw[a:b].decode() for a, b in
                                 zip(words.starts[new[first]].tolist(), words.stops[new[first]].tolist())])
            numbers[new] = self.known.find(words.hashes[new])
        sizes = self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.pool[at], np.diff(ends[words.first])


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer file at ``path``, read once per worker."""
    return WordTokenizer(path)


class SequenceWriter:
    """Cuts a run of ids into sequences and writes them as an Arrow stream."""

    def __init__(self, uri: str, dtype: np.dtype, length: int):
        system, path = fs.FileSystem.from_uri(uri)
        self.sink = system.open_output_stream(path)
        self.dtype, self.length, self.held, self.size = dtype, length, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.writer = ipc.new_stream(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= self.length * SEQUENCES_PER_BATCH:
            self._flush(self.size // self.length * self.length)

    def _flush(self, upto: int) -> None:
        ids = np.concatenate([np.zeros(0, self.dtype), *self.held])
        self.held, self.size = [ids[upto:]], max(0, len(ids) - upto)
        ids = ids[:upto]
        full = -(-upto // self.length) * self.length
        mask = np.arange(full) < len(ids)
        ids = np.concatenate([ids, np.zeros(full - len(ids), self.dtype)])
        if full:
            self.writer.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
                 pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def close(self) -> None:
        """Write what is left, the last sequence padded with masked zeros."""
        if self.size:
            self._flush(self.size)
        self.writer.close()
        self.sink.close()


def write_sequences(docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 1,
                    length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode every whole text, add ``end_id``, and write all ids in doc_id
    order to sequence files under ``folder`` (a new one in the shared work
    folder by default).

    Returns the index, one row per input row: ``part`` and ``file`` (in order),
    ``doc_id``, ``start`` (ids in front of it in its file) and ``n_tokens``. A
    null or empty text is its end id alone. Rows without a doc_id come first,
    and repeated ones are neighbours. Other columns are ignored. A task that
    runs again writes another file, and the index names the one that counts.
    """
    spark = docs.sparkSession
    folder = folder or fresh_dir(spark, "token-sequences")

    def run(parts: Iterator[pa.RecordBatch]):
        tokenizer, writer, start = load_tokenizer(tokenizer_path), None, 0
        number = TaskContext.get().partitionId()
        uri = f"{folder}/part-{number:05d}-{uuid.uuid4().hex}.arrows"
        for part in parts:
            if writer is None:
                system, path = fs.FileSystem.from_uri(folder)
                system.create_dir(path, recursive=True)
                writer = SequenceWriter(uri, tokenizer.dtype, length)
            sizes = []
            for _, texts in W.runs(part.column("text")):
                ids, counts = tokenizer.encode(texts)
                writer.add(np.insert(ids, np.cumsum(counts), end_id))
                sizes += (counts + 1).tolist()
            starts = start + np.cumsum([0, *sizes])
            start, n = int(starts[-1]), len(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * n, pa.int32()), pa.array([uri] * n), part.column("doc_id"),
                 pa.array(starts[:-1], pa.int64()), pa.array(sizes, pa.int64())],
                names=["part", "file", "doc_id", "start", "n_tokens"])
        if writer is not None:
            writer.close()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (small_batches(docs).select("doc_id", "text").repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id"))
    return write_snapshot(ordered.mapInArrow(
        run, f"part int, file string, doc_id {id_type}, start long, n_tokens long"), "token-index")


def read_ids(uri: str) -> Iterator[np.ndarray]:
    """The ids of one file in order, a batch at a time, without padding."""
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as source, ipc.open_stream(source) as stream:
        for batch in stream:
            ids, mask = batch.column("ids").flatten(), batch.column("mask").flatten()
            yield ids.to_numpy()[:mask.true_count]


def read_documents(index: DataFrame) -> DataFrame:
    """Read every document's ids back from the sequence files.

    Takes the index that ``write_sequences`` returns and gives ``doc_id``,
    ``start`` (ids of all documents before it, over all files), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    spark = index.sparkSession
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = [0, *accumulate(t["n"] for t in totals)]
    bases = spark.createDataFrame([(t["part"], b) for t, b in zip(totals, before)],
                                  "part int, base long")

    def run(batches: Iterator[pa.RecordBatch]):
        current, stream, held, at = None, iter(()), np.zeros(0, "<u2"), 0
        for batch in batches:
            sums = []
            for uri, start, n in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "n_tokens"))):
                if uri != current:
                    current, stream, held, at = uri, read_ids(uri), np.zeros(0, "<u2"), 0
                while at + len(held) < start + n:
                    more = next(stream)
                    held, at = np.concatenate([held[start - at:], more]), start
                sums.append(zlib.crc32(held[start - at:start - at + n].astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("doc_id"), batch.column("start"),
                 batch.column("n_tokens"), pa.array(sums, pa.int64())],
                names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = index.schema["doc_id"].dataType.simpleString()
    found = (index.repartition("part").sortWithinPartitions("part", "start")
             .mapInArrow(run, f"part int, doc_id {id_type}, start long, n_tokens long, ids_crc32 long"))
    return (found.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32"))
