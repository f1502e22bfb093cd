"""Removes every byte covered by a string of 400 bytes that occurs more than once.

Suffixes are sorted by induction, with the lengths of their common prefixes, but only
where texts can agree:

1. Each window of ``length`` bytes has an anchor: its 32 bytes with the smallest hash.
   Equal windows have equal anchors, so text whose anchors occur once needs no sorting.
2. The stretches of text around anchors that occur again are dealt into shards by
   anchor.  A shard sorts the suffixes that begin at its anchors.  The order of those
   that begin one byte earlier follows from it: by that byte, and by the order found
   before.  The common prefix of neighbours is carried along in the same step.  So
   every suffix of the shard is placed without comparing texts again.
3. An anchor with too many stretches for one sort is split: their windows get longer
   anchors, up to the whole window, until every anchor has few.  Equal stretches are
   repeated as they are, and one of them goes on for all.
4. A window is repeated where neighbours share ``length`` bytes.

Spark's shuffle sorts and spills the stretches on disk; shards grow in number with the
input.  Equal stretches of one chunk of documents travel as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.keylists import MESSAGE, contains, distinct, expand, key_ranges, message_table, repeated_keys, squeeze
from linkrank.llm.joins import broadcast_if_small
from linkrank.llm.textblocks import mix, prefix_hashes, text_slices
from linkrank.session import run_folder
from linkrank.sources.tables import read_table

CHUNK_BYTES = 8 << 20
ANCHOR = 32
#: Bytes looked at together; places in them fit into ``PLACE_BITS``.
PIECE_BYTES, PLACE_BITS = 1 << 19, 20
#: Bytes of input for each shard, and for each range of anchors in the first step.
SHARD_BYTES, RANGE_BYTES = 8 << 20, 128 << 20
#: Stretches sorted together, but for those that share an anchor.
SORTED_TOGETHER = 4096
#: Stretches that may share an anchor in a sort; about 2 KB of memory each.
MOST_STRETCHES = 1 << 14

STRETCH = "shard long, anchor long, chunk long, rows array<int>, starts array<long>, back int, least int, text binary"
SPANS = "chunk long, rows array<int>, starts array<long>, ends array<long>"


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes with the row of each text in them, where it begins there, and its place in the whole text.

    A long text comes in pieces that overlap, so that each of its windows is in one.
    """
    for first, last, data, offsets in text_slices(column, PIECE_BYTES):
        if len(data) < 1 << PLACE_BITS:
            yield data, np.arange(first, last), offsets, np.zeros(last - first, np.int64)
            continue
        for low in range(0, len(data) - length + 1, PIECE_BYTES):
            part = data[low : low + PIECE_BYTES + length - 1]
            yield part, np.array([first]), np.array([0, len(part)]), np.array([low])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _stretches(column: pa.Array, length: int, gram: int = ANCHOR) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: bytes, anchor hash, row, place in the text, first and last window, anchor.

    Anchors have ``gram`` bytes.
    """
    low = np.uint64((1 << PLACE_BITS) - 1)
    for data, rows, offsets, places in _pieces(column, length):
        if len(data) < length:
            continue
        hashes = prefix_hashes(data)
        grams = mix(hashes(np.arange(len(data) - gram + 1), gram))
        anchor = _least(grams & ~low | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & low
        anchor = anchor.astype(np.int64)
        ends = np.repeat(offsets[1:], np.diff(offsets))[: len(anchor)]
        whole = np.arange(len(anchor)) + length <= ends
        new = whole.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
        begin = np.flatnonzero(new)
        last = whole.copy()
        last[:-1] &= (anchor[1:] != anchor[:-1]) | ~whole[1:]
        end = np.flatnonzero(last)
        text = np.searchsorted(offsets, begin, side="right") - 1
        content = hashes(begin, end - begin + length)
        keys = mix(grams[anchor[begin]] + np.uint64(1))  # minima are small numbers; keys have to spread over all
        yield data, keys, rows[text], begin - offsets[text] + places[text], begin, end, anchor[begin], content


def sort_by_induction(anchors: np.ndarray, texts: list[bytes], back: np.ndarray, least: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch, which of its windows occur again; the first entry is the window furthest before the anchor.

    ``back`` and ``least`` say how many bytes before the anchor a stretch's first and
    last window begin.
    """
    n, most = len(texts), int(back.max()) + 1
    left = np.zeros((most, n), np.uint8)
    right = np.zeros((n, length), np.uint8)
    for i, text in enumerate(texts):
        data, b = np.frombuffer(text, np.uint8), back[i]
        left[1 : b + 1, i] = data[:b][::-1]
        right[i, : len(data) - b] = data[b:]
    order = np.lexsort((np.ascontiguousarray(right).view(f"V{length}").ravel().argsort().argsort(), anchors)) if n else np.zeros(0, int)
    common = np.zeros(n, np.int64)
    for i in range(1, n, 4096):
        a, b = order[i - 1 : i + 4095], order[i : i + 4096]
        differ = right[a[: len(b)]] != right[b]
        common[i : i + 4096] = np.where(differ.any(axis=1), differ.argmax(axis=1), length) * (anchors[a[: len(b)]] == anchors[b])
    _, group = np.unique(anchors, return_inverse=True)
    found = np.zeros((most, n), bool)
    for step in range(most):
        if step:
            stay = back[order] >= step
            keys = group[order] * 256 + left[step, order]
            place = np.argsort(keys, kind="stable")
            place = place[stay[place]]
            # Between neighbours of the new order lie those that went elsewhere: the smallest common prefix counts.
            between = np.minimum.reduceat(np.append(common, 0), place + 1) if len(place) else common[:0]
            joined = keys[place][1:] == keys[place][:-1]
            common = np.append(0, np.where(joined, between[:-1] + 1, 0)) if len(place) else between
            order = order[place]
        active = least[order] <= step
        run = np.cumsum(common < length)
        found[step, order] = active & (np.bincount(run, active, int(run[-1]) + 1 if len(run) else 1)[run] > 1)
    found |= copies > 1
    return [found[least[i] : back[i] + 1, i][::-1] for i in range(n)]


def split_anchors(stretches: DataFrame, length: int, shard_bits: int, most: int = MOST_STRETCHES) -> tuple[DataFrame, DataFrame]:
    """Stretches of which at most ``most`` share an anchor, and the spans of those found equal on the way."""
    spark, names = stretches.sparkSession, [c.split()[0] for c in STRETCH.split(", ")]
    folder = run_folder(spark, "repeated-strings")
    few, spans, gram, level = None, spark.createDataFrame([], SPANS), ANCHOR, 0

    def longer_anchors(gram: int):
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunks, rows, starts = (batch.column(c).to_pylist() for c in ("chunk", "rows", "starts"))
                for data, keys, at, places, begin, end, anchor, _ in _stretches(batch.column("text"), length, gram):
                    shards = (keys >> np.uint64(64 - shard_bits) if shard_bits else keys * np.uint64(0)).astype(np.int64)
                    moved = [[s + p for s in starts[i]] for i, p in zip(at.tolist(), places.tolist())]
                    texts = [data[a : b + length].tobytes() for a, b in zip(begin.tolist(), end.tolist())]
                    values = [shards, keys.view(np.int64), [chunks[i] for i in at], [rows[i] for i in at], moved, anchor - begin, anchor - end, texts]
                    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int32(), pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

        return split

    while True:
        stretches.write.parquet(f"{folder}/{level}")
        stretches = spark.read.parquet(f"{folder}/{level}")
        many = broadcast_if_small(stretches.groupBy("anchor").count().where(F.col("count") > most).select("anchor"))
        if many.isEmpty():
            return (stretches if few is None else few.unionByName(stretches)), spans
        rest = stretches.join(many, "anchor", "left_anti").select(*names)
        few = rest if few is None else few.unionByName(rest)
        heavy = stretches.join(many, "anchor").withColumn("content", F.xxhash64("text"))
        one = F.first(F.struct("chunk", "rows", "starts", "text")).alias("one")
        merged = heavy.groupBy("anchor", "content").agg(F.sum(F.size("rows")).alias("copies"), one)
        merged.write.parquet(f"{folder}/{level}-merged")
        merged = spark.read.parquet(f"{folder}/{level}-merged")
        equal = heavy.join(merged.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
        size = F.octet_length("text")
        spans = spans.unionByName(equal.select("chunk", "rows", "starts", F.transform("starts", lambda s: s + size).alias("ends")))
        gram, level = (gram + length + 1) // 2, level + 1
        stretches = merged.select("one.*").mapInArrow(longer_anchors(gram), STRETCH)


def remove_repeated_strings(docs: DataFrame, length: int = 400, most: int = MOST_STRETCHES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the bytes that are left.

    Texts are taken as UTF-8; null is empty.  Strings are judged on the input and never
    cross documents.  Rows that repeat an id are documents of their own.
    At most ``most`` stretches that share an anchor are sorted together.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits, shard_bits = (int(size // b).bit_length() for b in (RANGE_BYTES, SHARD_BYTES))
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(size // CHUNK_BYTES + 1))
    by_chunk = docs.withColumn("chunk", chunk).groupBy("chunk")

    def ordered(group: pa.Table) -> pa.Table:
        return group.sort_by([("doc_id", "ascending"), ("text", "ascending")])

    def count(group: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([s[1] for s in _stretches(ordered(group)["text"], length)] or [np.zeros(0, np.uint64)]))
        first, number, out = distinct(keys), group["chunk"][0].as_py(), []
        twice, keys = np.diff(np.append(first, len(keys))) > 1, keys[first]
        for r, a, b in key_ranges(keys, 64, range_bits):
            out.append((number, 0, r, squeeze(keys[a:b]), np.packbits(twice[a:b]).tobytes()))
        return message_table(out)

    def send(group: pa.Table, messages: pa.Table) -> pa.Table:
        names = [c.split()[0] for c in STRETCH.split(", ")]
        found: dict[tuple, list] = {}
        repeated = np.sort(np.concatenate([expand(m.as_py()) for m in messages["data"]] or [np.zeros(0, np.uint64)]))
        for data, keys, rows, places, begin, end, anchor, content in _stretches(ordered(group)["text"], length):
            for i in np.flatnonzero(contains(repeated, keys)).tolist():
                a, b = int(begin[i]), int(end[i])
                same = found.setdefault((int(keys[i]), int(content[i]), b - a), [[], [], int(anchor[i]) - a, int(anchor[i]) - b, data[a : b + length].tobytes()])
                same[0].append(int(rows[i]))
                same[1].append(int(places[i]))
        keys = np.array([k[0] for k in found], np.uint64)
        shards = (keys >> np.uint64(64 - shard_bits) if shard_bits else keys * np.uint64(0)).astype(np.int64)
        number = [group["chunk"][0].as_py()] * len(found) if found else []
        values = [shards, keys.view(np.int64), number, *(list(v) for v in zip(*found.values()))] if found else [[]] * 8
        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int32(), pa.int32(), pa.binary()]
        return pa.table([pa.array(v, t) for v, t in zip(values, types)], names)

    def sort(group: pa.Table) -> pa.Table:
        group = group.sort_by("anchor").drop(["shard"])
        new = distinct(group["anchor"].to_numpy())
        cuts = [0, *new[np.flatnonzero(np.diff(new // SORTED_TOGETHER)) + 1].tolist(), group.num_rows]
        parts = [spans_of_part(group.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.concat_tables(parts)

    def spans_of_part(group: pa.Table) -> pa.Table:
        rows, starts = group["rows"].to_pylist(), group["starts"].to_pylist()
        copies = np.array([len(r) for r in rows])
        anchors, back, least, chunks = (group[c].to_numpy() for c in ("anchor", "back", "least", "chunk"))
        again = sort_by_induction(anchors, group["text"].to_pylist(), back, least, copies, length)
        out: dict[int, tuple[list, list, list]] = {}
        for number, own, places, windows in zip(chunks.tolist(), rows, starts, again):
            edges = np.flatnonzero(np.diff(windows, prepend=False, append=False)).tolist()
            spans = out.setdefault(number, ([], [], []))
            for a, b in zip(edges[::2], edges[1::2]):
                spans[0].extend(own)
                spans[1].extend(p + a for p in places)
                spans[2].extend(p + b - 1 + length for p in places)
        types = [pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        columns = zip(*out.values()) if out else [[]] * 3
        return pa.table([pa.array(out, pa.int64()), *(pa.array(list(c), t) for c, t in zip(columns, types))], [c.split()[0] for c in SPANS.split(", ")])

    def remove(group: pa.Table, spans: pa.Table) -> pa.Table:
        group = ordered(group)
        row, start, end = (spans[c].combine_chunks().flatten().to_numpy() for c in ("rows", "starts", "ends"))
        out: list[list] = [[], [], [], [], []]
        for first, last, data, offsets in text_slices(group["text"]):
            own = (row >= first) & (row < last)
            edge = np.zeros(len(data) + 1, np.int32)
            np.add.at(edge, offsets[row[own] - first] + start[own], 1)
            np.subtract.at(edge, offsets[row[own] - first] + end[own], 1)
            gone = np.cumsum(edge[:-1]) > 0
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                cut = gone[a:b]
                left = data[a:b][~cut].tobytes()
                begins = int((cut[1:] & ~cut[:-1]).sum()) + int(b > a and cut[0])
                for column, value in zip(out, (b - a, int(cut.sum()), begins, hashlib.sha256(left).hexdigest(), left)):
                    column.append(value)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        return pa.table([group["doc_id"], *(pa.array(v, t) for v, t in zip(out, types))], names)

    repeated = by_chunk.applyInArrow(count, MESSAGE).groupBy("part", "range").applyInArrow(repeated_keys, MESSAGE)
    stretches = by_chunk.cogroup(repeated.groupBy("chunk")).applyInArrow(send, STRETCH)
    stretches, equal = split_anchors(stretches, length, shard_bits, most)
    spans = stretches.groupBy("shard").applyInArrow(sort, SPANS).unionByName(equal)
    return by_chunk.cogroup(spans.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated strings of 400 bytes take from each document."""
    out = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
