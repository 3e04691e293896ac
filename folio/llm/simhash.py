"""Near copies by SimHash fingerprints, with Golay codewords as keys of a fuzzy join.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ in at most three bits,
either each segment has one error, or one segment is equal and another has at most one error. A segment
with one error lies within four bits of the codeword nearest to its partner, so keys made from codewords
meet: each fingerprint is stored under its nearest codewords and looks under all within four bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from folio.llm import golay, words
from folio.llm.common import documents, map_arrow, store
from folio.llm.components import components
from folio.llm.regions import close_pairs

# Most fingerprints stored under one key that all lookups of the key are compared with.
HOT = 64
MOST_ERRORS = 3
SEED = 42

U64 = np.uint64
# The multipliers of the XXH64 hash function.
_P1, _P2, _P3, _P4, _P5 = map(U64, (11400714785074694791, 14029467366897019727, 1609587929392839161,
                                    9650029242287828579, 2870177450012600261))
# ASCII capitals in lower case and all ASCII white space as blanks.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_FOLD = np.frombuffer(_FOLDED, np.uint8)
_LONG = 1 << 22


def _turn(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << U64(bits)) | (h >> U64(64 - bits))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of each byte span. Spans under 32 bytes are hashed together, eight bytes at a time."""
    size = ends - starts
    order = np.argsort(np.minimum(size, 32).astype(np.uint8), kind="stable")
    size, at = size[order], starts[order]
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    h = U64(SEED) + _P5 + size.astype(np.uint64)
    short = int(np.searchsorted(size, 32))
    for done in (0, 8, 16):
        part = slice(int(np.searchsorted(size, done + 8)), short)
        lane = _turn(eight[at[part] + done] * _P2, 31) * _P1
        h[part] = _turn(h[part] ^ lane, 27) * _P1 + _P4
    at = at + (size & ~7)
    part = np.flatnonzero(size[:short] & 4)
    h[part] = _turn(h[part] ^ ((eight[at[part]] & U64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
    at = at + (size & 4)
    for done in range(3):
        part = np.flatnonzero((size[:short] & 3) > done)
        h[part] = _turn(h[part] ^ (padded[at[part] + done].astype(np.uint64) * _P5), 11) * _P1
    h = (h ^ (h >> U64(33))) * _P2
    h = (h ^ (h >> U64(29))) * _P3
    h ^= h >> U64(32)
    whole = data.tobytes() if short < len(h) else b""
    for i, row in enumerate(order[short:].tolist(), short):
        h[i] = xxh64_intdigest(whole[starts[row]:ends[row]], SEED)
    out = np.empty_like(h)
    out[order] = h
    return out


def _set_bits(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every text, how often each bit is set in its shingles' hashes, and the number of shingles."""
    data = _FOLD[data]
    blank = data == 32
    after = np.concatenate(([True], blank))[:-1]
    after[offsets[:-1][offsets[:-1] < len(data)]] = True
    keep = ~(blank & after)  # one blank between words
    offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
    data = data[keep]
    starts, ends = words.runs(data != 32, offsets)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    sizes = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    bits = np.zeros((len(count), 64), np.int64)
    used = np.flatnonzero(sizes)
    if len(used):
        begin = np.concatenate(([0], np.cumsum(sizes)))
        word = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], sizes)
        last = word + np.repeat(np.minimum(count, width), sizes) - 1
        hashes = span_hashes(data, starts[word], ends[last])
        # Four 16-bit counters fit a word; runs are short enough not to overflow them.
        runs = np.union1d(begin[used], np.arange(0, begin[-1], 1 << 15))
        totals = np.empty((len(runs), 64), np.int64)
        for bit in range(16):
            lanes = np.add.reduceat((hashes >> U64(bit)) & U64(0x0001000100010001), runs)
            for lane in range(4):
                totals[:, bit + 16 * lane] = (lanes >> U64(16 * lane)) & U64(0xFFFF)
        bits[used] = np.add.reduceat(totals, np.searchsorted(runs, begin[used]), axis=0)
    return bits, sizes


def _long_text(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``_set_bits`` of one text, some megabytes at a time."""
    bits, sizes, held = np.zeros((1, 64), np.int64), np.zeros(1, np.int64), []
    for piece in words.pieces(text, _FOLDED, _LONG):
        held += piece
        if len(held) >= width:
            joined = np.frombuffer(b" ".join(held), np.uint8)
            more, n = _set_bits(joined, np.array([0, len(joined)]), width)
            bits, sizes, held = bits + more, sizes + n, held[len(held) - width + 1:]
    if not sizes[0] and held:
        joined = np.frombuffer(b" ".join(held), np.uint8)
        return _set_bits(joined, np.array([0, len(joined)]), width)
    return bits, sizes


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.slices(batch.column("text")):
                bits, sizes = _long_text(data.tobytes(), width) if len(data) > _LONG else _set_bits(data, offsets, width)
                packed = np.packbits(2 * bits > sizes[:, None], axis=1, bitorder="little").view(np.int64)[:, 0]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(packed)), pa.array(packed)],
                                                 names=["doc_id", "fingerprint"])
    return run


def _keys(lookup: bool):
    """The keys that a fingerprint is stored under, or those it looks under."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.asarray(batch.column("fingerprint"))
            whole = prints.view(np.uint64)
            parts = [(whole >> U64(shift) & U64((1 << bits) - 1)).astype(np.int64)
                     for shift, bits in ((0, 22), (22, 21), (43, 21))]
            codes, exists = zip(*map(golay.nearby, parts))
            if not lookup:
                codes, exists = [c[:, :1] for c in codes], [e[:, :1] for e in exists]
            keys, owners = [], []

            def add(key: np.ndarray, found: np.ndarray) -> None:
                keys.append(key[found])
                owners.append(np.broadcast_to(prints[:, None], key.shape)[found])

            for equal in range(3):
                for near in range(3):
                    if equal != near:
                        add((equal * 3 + near) << 40 | parts[equal][:, None] << 12 | codes[near], exists[near])
            # One error in each segment changes the parity of all three.
            parity = sum((np.bitwise_count(part) & 1).astype(np.int64) << i for i, part in enumerate(parts))
            parity = parity ^ 7 if lookup else parity
            both = codes[0][:, :, None] << 12 | codes[1][:, None, :]
            add((9 << 40 | parity[:, None] << 24) | both.reshape(len(prints), -1),
                (exists[0][:, :, None] & exists[1][:, None, :]).reshape(len(prints), -1))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))],
                                             names=["key", "fingerprint"])
    return run


def _changed_bits(rows: DataFrame) -> DataFrame:
    """The bits in which a fingerprint and the pivot of its region differ."""
    changed = F.expr("filter(sequence(0L, 63L), i -> getbit(item ^ pivot, CAST(i AS INT)) = 1)")
    return rows.select("region", "pivot", "item", F.lit(64).alias("n"), F.lit(64).alias("m"), changed.alias("difference"))


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs of different fingerprints that join all those at most three bits apart: ``pivot, class``.

    ``prints`` has distinct values of ``fingerprint``. Under a key with many fingerprints not all pairs are
    compared: its members are joined through pivots instead, which leads to the same groups.
    """
    schema = "key long, fingerprint long"
    stored = map_arrow(prints, _keys(False), schema)
    looking = map_arrow(prints, _keys(True), schema)
    hot = store(stored.groupBy("key").count().where(F.col("count") > HOT).select("key"), "simhash-hot")
    some = not hot.isEmpty()
    few = stored.join(hot, "key", "left_anti") if some else stored
    near = F.bit_count(F.col("pivot").bitwiseXOR(F.col("class"))) <= MOST_ERRORS
    # Either of two close fingerprints finds the other, so one direction is enough. Spark sizes both sides as the
    # fingerprints themselves, though these have over fifty keys each: without the hint it may broadcast them.
    links = (few.withColumnRenamed("fingerprint", "pivot").hint("merge").join(looking.withColumnRenamed("fingerprint", "class"), "key")
             .where((F.col("pivot") < F.col("class")) & near).select("pivot", "class"))
    if some:
        members = stored.unionByName(looking).join(hot, "key", "left_semi").distinct()
        members = store(members.select(F.col("key").alias("region"), F.col("fingerprint").alias("item")), "simhash-members")
        known, pairs = close_pairs(members, _changed_bits, lambda n, m: F.lit(MOST_ERRORS), 100)
        links = links.unionByName(known).unionByName(pairs.where(near))
    return links


def fingerprint_groups(docs: DataFrame, width: int = 3) -> DataFrame:
    """The 64-bit SimHash of every document and the group of near copies it belongs to.

    Texts are cut into ``width``-word shingles (ASCII letters in lower case, words split at ASCII white
    space, repeats included); a text of fewer words is one shingle. A bit of the fingerprint is set if it is
    set in the XXH64 hashes of more than half of them. Documents link if their fingerprints differ in at most
    three bits.

    Returns ``doc_id, fingerprint, component_id`` for every row: the fingerprint in hexadecimal digits and the
    smallest ``doc_id`` reachable over links. A null, empty or blank text has fingerprint zero and links like any
    other. Repeated rows are each returned. An empty table gives an empty result. Other columns aren't read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = store(map_arrow(texts, _fingerprints(width), "doc_id long, fingerprint long"), "simhash-documents")
    smallest = store(found.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "simhash-fingerprints")
    labels = components(close_fingerprints(smallest.select("fingerprint")), "pivot", "class")
    known = smallest.join(labels.select(F.col("node").alias("fingerprint"), "label"), "fingerprint", "left") \
        .withColumn("label", F.coalesce("label", "fingerprint"))
    groups = known.select("fingerprint", "label").join(
        known.groupBy("label").agg(F.min("smallest").alias("component_id")), "label")
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the stored documents by their fingerprints."""
    return fingerprint_groups(documents(spark, data_dir))
