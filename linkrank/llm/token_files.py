"""Token ids of a corpus in bit-packed blocks.

``write_token_files`` tokenises whole texts in ascending order of their id and
stores every token id in the fewest bits the vocabulary needs.  A block is one
row of a Parquet table: its packed ids, where each of its texts ends, and how
many ids of the same shard stand before it.  Shards follow each other in id order.  Any
text can be unpacked with numpy without reading the ids before it.

Null texts count as empty and get the end id alone.  Rows with a null id come
first; rows that repeat an id stand next to each other, ordered by text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.textblocks import LOWER, span_hashes, spans_of, text_slices, word_spans
from linkrank.session import run_folder
from linkrank.sources.tables import read_table

END_ID = 1
BLOCK_IDS = 1 << 20
#: Words whose ids a worker remembers; above that it forgets all and goes on.
REMEMBERED_WORDS = 2_000_000

BLOCKS = (
    "shard int, before long, width int, n_ids long, doc_ids array<long>, ends array<long>, packed binary"
)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Store each id in ``width`` bits, lowest bit first."""
    cells = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return np.ascontiguousarray(cells[:, : width // 8]).tobytes()
    out = [
        np.packbits(np.unpackbits(part, axis=1, bitorder="little")[:, :width], bitorder="little").tobytes()
        for part in (cells[i : i + (1 << 16)] for i in range(0, len(cells), 1 << 16))
    ]
    return b"".join(out)


def unpack(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive) of a packed block."""
    low = start * width
    data = np.frombuffer(packed, np.uint8)[low // 8 : -(-end * width // 8)]
    if width % 8 == 0:
        bytes_ = data.reshape(-1, width // 8)
    else:
        bits = np.unpackbits(data, bitorder="little")[low % 8 :][: (end - start) * width]
        bytes_ = np.packbits(bits.reshape(-1, width), axis=1, bitorder="little")
    cells = np.zeros((end - start, 4), np.uint8)
    cells[:, : bytes_.shape[1]] = bytes_
    return cells.view("<u4").ravel()


class WordEncoder:
    """Ids of texts, with the ids of words remembered from text to text.

    For tokenizers that drop white space and split text at it, and that put a
    final ASCII punctuation mark after a letter or digit in a token of its own;
    there, a text's ids are those of its words one after another.
    """

    PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
    LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789"))

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = max(1, int(self.tokenizer.get_vocab_size() - 1).bit_length())
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words that aren't known yet."""
        counts, ids = [], []
        for i in range(0, len(words), 2000):
            part = words[i : i + 2000]
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begins = spans_of(np.array([len(w) + 1 for w in part]))
            at = np.array([a for a, _ in encoded.offsets], np.int64)
            counts.append(np.diff(np.searchsorted(at, begins)))
            ids.append(np.array(encoded.ids, np.uint32))
        count = np.concatenate(counts)
        first = spans_of(count)[:-1] + len(self.ids)
        self.ids = np.concatenate([self.ids, *ids])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a slice, and each text's offset in them."""
        lower = LOWER[data]
        starts, ends, _ = word_spans(lower, offsets)
        mark = self.PUNCTUATION[lower[ends - 1]] & (ends - starts > 1) if len(starts) else np.zeros(0, bool)
        mark[mark] = self.LETTER[lower[ends[mark] - 2]]
        place = np.arange(len(starts)) + np.cumsum(mark) - mark
        s, e = np.empty((2, len(starts) + int(mark.sum())), np.int64)
        s[place], e[place] = starts, ends - mark
        s[place[mark] + 1], e[place[mark] + 1] = ends[mark] - 1, ends[mark]
        hashes = span_hashes(lower, s, e)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.ones(len(ranked), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        unique, where = ranked[new], order[new]
        missing = ~self._known(unique)[1]
        if len(self.known) + int(missing.sum()) > REMEMBERED_WORDS:
            self.forget()
            missing[:] = True
        if missing.any():
            text, at = lower.tobytes(), where[missing]
            words = [text[a:b].decode("utf-8", "replace") for a, b in zip(s[at].tolist(), e[at].tolist())]
            self.learn(unique[missing], words)
        found = np.empty(len(hashes), np.int64)
        found[order] = np.repeat(self._known(unique)[0], np.diff(np.append(np.flatnonzero(new), len(ranked))))
        count = self.count[found]
        ends_of = spans_of(count)
        index = np.arange(ends_of[-1]) + np.repeat(self.first[found] - ends_of[:-1], count)
        return self.ids[index], ends_of[np.searchsorted(s, offsets)]

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.known, hashes)
        if not len(self.known):
            return at, np.zeros(len(hashes), bool)
        return at, self.known[np.minimum(at, len(self.known) - 1)] == hashes


_encoders: dict[str, WordEncoder] = {}


def encode_texts(column: pa.Array, tokenizer: str) -> Iterator[np.ndarray]:
    """The ids of each text of a column, without an end id."""
    encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
    for _, _, data, offsets in text_slices(column):
        ids, at = encoder.encode(data, offsets)
        # The names of special tokens count only as they are written, so such texts are encoded whole.
        raw = data.tobytes() if ((data[:-1] == 60) & (data[1:] == 124)).any() else b""
        for i in range(len(offsets) - 1):
            if raw and b"<|" in (text := raw[offsets[i] : offsets[i + 1]]):
                text = text.decode("utf-8", "replace")
                yield np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            else:
                yield ids[at[i] : at[i + 1]]


def default_tokenizer() -> str:
    """The tokenizer file that is used when none is named."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of ids of ``text`` without an end id, in its place."""
    others = [c for c in docs.columns if c != "text"]
    docs = docs.select(*others, F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len(ids) for ids in encode_texts(batch.column(len(others)), tokenizer)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sizes], [*others, "n_tokens"])

    return docs.mapInArrow(count, docs.select(*others).schema.add("n_tokens", "long"))


def token_width(tokenizer: str) -> int:
    """Bits an id needs in this vocabulary."""
    return WordEncoder(tokenizer).width


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Tokenise ``docs`` and write the packed blocks as a Parquet table to ``path``."""
    width = max(token_width(tokenizer), int(end_id).bit_length())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        n = 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in held])
            values = [[shard], [before], [width], [n], [doc_ids], [ends], [pack(np.concatenate(held), width)]]
            types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["shard", "before", "width", "n_ids", "doc_ids", "ends", "packed"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

        end = np.array([end_id], np.uint32)
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1), tokenizer)):
                if held and n + len(ids) >= BLOCK_IDS:
                    yield row()
                    held, doc_ids, n, before = [], [], 0, before + n
                held.append(np.append(ids, end))
                doc_ids.append(doc_id)
                n += len(ids) + 1
        if held:
            yield row()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per text: doc_id, start, n_tokens and the ids' CRC-32, from the files.

    ``start`` counts the ids of all texts before it.  The CRC is taken over the
    ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row for each writing task
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                first, width, ends, doc_ids = (batch.column(c)[r] for c in ("first", "width", "ends", "doc_ids"))
                packed, first, width = batch.column("packed")[r].as_buffer(), first.as_py(), width.as_py()
                ends = spans_of(np.diff(ends.values.to_numpy(), prepend=0))
                crcs = [zlib.crc32(unpack(packed, width, a, b)) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(ends[:-1] + first), pa.array(np.diff(ends)), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    located = blocks.join(F.broadcast(shards), "shard").withColumn("first", F.col("shard_start") + F.col("before"))
    return located.mapInArrow(
        texts, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files into a new run folder and list what they hold."""
    path = run_folder(spark, "token-files")
    write_token_files(docs, path, tokenizer or default_tokenizer())
    return read_token_files(spark, path)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of every text of ``documents``."""
    return tokenize_documents(spark, read_table(spark, data_dir, "documents"))
