"""Removes passages that occurred earlier in the corpus, found with a count-min prefilter.

A window is ``length`` consecutive words of one document.  Each word covered by a
window that also starts earlier goes: in a document with a smaller id, or further up
in the same one.  Windows are judged on the input, not on what is left.

1. Documents are dealt into chunks of a few MB.  Each chunk makes a count-min sketch
   of its windows: two rows of cells, kept as sorted lists since most cells are empty.
2. The sketches are merged cell range by cell range.  Each chunk learns which of
   its cells count two or more; such counts may be too high, never too low.
3. Only windows whose cells are both repeated are then grouped by a 128-bit hash, one
   entry for each window and chunk, to find where each starts first.

So a window that half of all documents share is one entry of each chunk, and cells,
chunks and ranges grow in number with the input, not in size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.keylists import MESSAGE, contains, distinct, expand, key_ranges, message_table, repeated_keys, squeeze
from linkrank.llm.textblocks import mix, run_hashes, run_starts, span_hashes, text_slices, word_spans
from linkrank.sources.tables import read_table

CHUNK_BYTES = 8 << 20
#: Cells of a sketch row for each window, and windows that one merging step takes from each row.
CELLS_PER_WINDOW, RANGE_WINDOWS = 4, 1 << 20
NULL_ID = np.iinfo(np.int64).min



class _Chunk:
    """The windows of a chunk's documents, in order of document id and place."""

    def __init__(self, docs: pa.Table, length: int, bits: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.id, self.length = docs["chunk"][0].as_py(), length
        self.doc_ids = docs["doc_id"]
        ids = self.doc_ids.fill_null(NULL_ID).to_numpy()
        self.slices, hashes, seconds, owners, places = [], [], [], [], []
        for a, b, data, offsets in text_slices(docs["text"]):
            starts, ends, at = word_spans(data, offsets)
            words = span_hashes(data, starts, ends)
            whole = np.flatnonzero(run_starts(at, length))
            hashes.append(run_hashes(words, length)[whole])
            seconds.append(run_hashes(words, length, seed=0x1F123BB5159A55E5)[whole])
            doc = np.searchsorted(at, whole, side="right") - 1
            owners.append(ids[a + doc])
            places.append(whole - at[doc])
            self.slices.append((data, offsets, starts, ends, at, whole))
        self.hashes, self.seconds, self.owners, self.places = map(np.concatenate, (hashes, seconds, owners, places))
        self.cells = [self.hashes >> np.uint64(64 - bits), mix(self.seconds + np.uint64(1)) >> np.uint64(64 - bits)]

    def candidates(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that may be repeated, ordered by hash and then place; where each hash begins; the range of each."""
        maybe = np.ones(len(self.hashes), bool)
        parts = messages["part"].to_numpy()
        for part in (0, 1):
            found = [expand(messages["data"][i].as_py()) for i in np.flatnonzero(parts == part)]
            maybe &= contains(np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64), self.cells[part])
        at = np.flatnonzero(maybe)
        if len(self.slices):
            at = at[np.lexsort((self.places[at], self.owners[at], self.seconds[at], self.hashes[at]))]
        new = np.ones(len(at), bool)
        new[1:] = (self.hashes[at][1:] != self.hashes[at][:-1]) | (self.seconds[at][1:] != self.seconds[at][:-1])
        return at, np.flatnonzero(new)


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed, kept_sha256 and the text that is left.

    The kept words are joined by one space.  Null texts count as empty.  A null
    doc_id comes before all others.  Rows that repeat an id count as the same document:
    a window at the same place in both isn't earlier in either.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, windows = size // CHUNK_BYTES + 1, size // 5 + 1
    bits = max(16, int(windows * CELLS_PER_WINDOW).bit_length())
    range_bits = min(bits, max(0, int(windows // RANGE_WINDOWS).bit_length()))
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    by_chunk = docs.groupBy("chunk")

    def sketch(group: pa.Table) -> pa.Table:
        chunk, out = _Chunk(group, length, bits), []
        for part, cells in enumerate(chunk.cells):
            cells = np.sort(cells)
            first = distinct(cells)
            twice = np.diff(np.append(first, len(cells))) > 1
            cells = cells[first]
            for r, a, b in key_ranges(cells, bits, range_bits):
                out.append((chunk.id, part, r, squeeze(cells[a:b]), np.packbits(twice[a:b]).tobytes()))
        return message_table(out)

    def send(group: pa.Table, messages: pa.Table) -> pa.Table:
        if not group.num_rows:
            return message_table([])
        chunk, out = _Chunk(group, length, bits), []
        at, first = chunk.candidates(messages)
        at = at[first]
        for r, a, b in key_ranges(chunk.hashes[at], 64, range_bits):
            own = at[a:b]
            places = [squeeze(x[own]) for x in (chunk.seconds, chunk.owners.view(np.uint64), chunk.places.view(np.uint64))]
            out.append((chunk.id, 2, r, squeeze(chunk.hashes[own]), b"".join(len(p).to_bytes(8, "little") + p for p in places)))
        return message_table(out)

    def locate(group: pa.Table) -> pa.Table:
        hashes, others = [expand(x.as_py()) for x in group["data"]], []
        for data in group["more"].to_pylist():
            parts = []
            while data:
                n = int.from_bytes(data[:8], "little")
                parts.append(expand(data[8 : 8 + n]))
                data = data[8 + n :]
            others.append(parts)
        key, second, owner, place = (np.concatenate(x) for x in (hashes, *zip(*others)))
        owner, place = owner.view(np.int64), place.view(np.int64)
        order = np.lexsort((place, owner, second, key))
        same = np.zeros(len(order), bool)
        same[1:] = (key[order][1:] == key[order][:-1]) & (second[order][1:] == second[order][:-1])
        first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        late = np.empty(len(order), bool)
        late[order] = (owner[order] != owner[first]) | (place[order] != place[first])
        ends = np.cumsum([len(h) for h in hashes])
        chunk = group["chunk"].to_pylist()
        return message_table([(c, 3, r, None, np.packbits(x).tobytes()) for c, r, x in zip(chunk, group["range"].to_pylist(), np.split(late, ends[:-1]))])

    def remove(group: pa.Table, messages: pa.Table) -> pa.Table:
        names = ["doc_id", "n_words", "n_removed", "kept_sha256", "text"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        if not group.num_rows:
            return pa.table([pa.array([], t) for t in types], names)
        chunk = _Chunk(group, length, bits)
        at, first = chunk.candidates(messages)
        answers = {m["range"]: m["more"] for m in messages.filter(pc.equal(messages["part"], 3)).to_pylist()}
        late = [np.unpackbits(np.frombuffer(answers[r], np.uint8), count=b - a) for r, a, b in key_ranges(chunk.hashes[at[first]], 64, range_bits)]
        late = np.concatenate(late).astype(bool) if late else np.zeros(0, bool)
        sizes = np.diff(np.append(first, len(at)))
        begin = np.repeat(at[first], sizes)
        later = (chunk.owners[at] != chunk.owners[begin]) | (chunk.places[at] != chunk.places[begin])
        gone = np.zeros(len(chunk.hashes), bool)
        gone[at] = np.repeat(late, sizes) | later
        out, done = [], 0
        for data, offsets, starts, ends, word_at, whole in chunk.slices:
            own = whole[gone[done : done + len(whole)]]
            done += len(whole)
            cover = np.zeros(len(starts) + 1, np.int64)
            cover[own] += 1
            np.subtract.at(cover, own + length, 1)
            out.append(_kept(data, starts, ends, word_at, np.cumsum(cover[:-1]) == 0))
        n_words, n_removed, shas, texts = (sum(x, []) for x in zip(*out))
        return pa.table([chunk.doc_ids, *(pa.array(x, t) for x, t in zip((n_words, n_removed, shas, texts), types[1:]))], names)

    merged = by_chunk.applyInArrow(sketch, MESSAGE).groupBy("part", "range").applyInArrow(repeated_keys, MESSAGE)
    sent = by_chunk.cogroup(merged.groupBy("chunk")).applyInArrow(send, MESSAGE)
    located = sent.groupBy("range").applyInArrow(locate, MESSAGE)
    return by_chunk.cogroup(merged.unionByName(located).groupBy("chunk")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"
    )


def _kept(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, keep: np.ndarray) -> tuple[list, ...]:
    """Word counts, removed counts, digests and texts of a slice's documents after removal."""
    n_words = np.diff(at)
    total = np.append(0, np.cumsum(keep))
    n_kept = total[at[1:]] - total[at[:-1]]
    s, e = starts[keep], ends[keep]
    follows = np.ones(len(s), np.int64)  # a space comes after each kept word but the last of its document
    follows[total[at[1:]][n_kept > 0] - 1] = 0
    text = data.copy()
    text[e[follows > 0]] = 32
    edge = np.zeros(len(data) + 1, np.int8)
    edge[s] += 1
    np.subtract.at(edge, e + follows, 1)
    text = text[np.cumsum(edge[:-1], dtype=np.int8) > 0].tobytes()
    cut = np.append(0, np.cumsum(e - s + follows))[total[at]].tolist()
    texts = [text[a:b] for a, b in zip(cut[:-1], cut[1:])]
    return n_words.tolist(), (n_words - n_kept).tolist(), [hashlib.sha256(t).hexdigest() for t in texts], [t.decode("utf-8", "replace") for t in texts]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages of 20 words take from each document."""
    out = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", "kept_sha256")
