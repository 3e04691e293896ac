"""Token ids of whole texts in compressed binary files, in document order.

A file is a Parquet table of segments. A segment holds the ids of consecutive documents:
one frequency table, and independent blocks coded with it (see ``rans``). Segments are
written by the task that made them, so a lost executor repeats only its own part.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from folio.llm import rans, words
from folio.llm.common import documents, map_arrow
from folio.session import job_path

END_ID = 1
SEGMENT, BLOCK = 1 << 23, 1 << 20
# Texts whose pieces a worker remembers before it starts afresh.
REMEMBERED = 1 << 21

_BLOCK = pa.struct([("tokens", pa.int64()), ("lanes", pa.int32()), ("points", pa.binary()),
                    ("states", pa.binary()), ("words", pa.binary()), ("checksum", pa.int64())])
_SEGMENT = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("tokens", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("table", pa.binary()),
                      ("blocks", pa.list_(_BLOCK))])
SEGMENT_SCHEMA = ("part int, segment int, before long, tokens long, doc_ids array<long>, lengths array<long>, "
                  "table binary, blocks array<struct<tokens:long,lanes:int,points:binary,states:binary,"
                  "words:binary,checksum:long>>")

# A tokenizer that splits like this treats letters and what surrounds them apart, so pieces can be encoded alone.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_OTHER = np.zeros(256, bool)
_OTHER[:128] = ~_LETTER[:128] & ~words._WHITE[:128]


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of UTF-8 texts, with ASCII punctuation and digits split off.

    Letters are A-Z and the accented Latin-1 ones (two bytes, the first 0xC3); other characters
    stay with what surrounds them, and so does what follows an apostrophe.
    """
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter, other = _LETTER[data], _OTHER[data]
    opening = letter.copy()
    opening[:-1] |= accented[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((letter | accented)[:-1] & other[1:]) | (other[:-1] & (data[:-1] != 39) & opening[1:])
    return words.runs(~words._WHITE[data], np.concatenate((offsets, np.flatnonzero(cut))))


class TextEncoder:
    """Encodes slices of texts, each distinct piece once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        splitter = json.loads(self.tokenizer.to_str()).get("pre_tokenizer") or {}
        self.by_piece = any(p.get("pattern") == {"Regex": _SPLIT} for p in splitter.get("pretokenizers", []))
        # Lower-case ASCII words need no normalising and no splitting but at blanks.
        self.bare = Tokenizer.from_file(path)
        self.bare.normalizer, self.bare.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
        self._forget()

    def _forget(self) -> None:
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Add the ids of new pieces. Pure words go through the tokenizer together; each ends with a closing id."""
        plain = [i for i, t in enumerate(texts) if t.isalpha() and t.isascii()]
        other = [i for i, t in enumerate(texts) if t.isalpha() and not t.isascii()]
        found: list[np.ndarray | None] = [None] * len(texts)
        for pure, i in [(pure, i) for pure in (plain, other) for i in range(0, len(pure), 4096)]:
            some = pure[i:i + 4096]
            text = " ".join(texts[k] for k in some)
            ids = np.array(self.bare.encode(text.lower(), add_special_tokens=False).ids, np.uint32) \
                if pure is plain else self._plain([text])[0]
            ends = np.flatnonzero(self.closes[ids]) + 1
            parts = np.split(ids, ends[:-1]) if len(ends) == len(some) else self._plain([texts[k] for k in some])
            for k, part in zip(some, parts):
                found[k] = part
        rest = [i for i, f in enumerate(found) if f is None]
        for k, part in zip(rest, self._plain([texts[i] for i in rest])):
            found[k] = part
        new = np.arange(len(found)) + len(self.first) - 1
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum([len(f) for f in found])))
        self.ids = np.concatenate((self.ids, *found))
        at = np.searchsorted(self.known, hashes)
        self.known, self.entry = np.insert(self.known, at, hashes), np.insert(self.entry, at, new)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice in one array, and how many each text has."""
        raw = data.tobytes()
        if not self.by_piece or any(t in raw for t in self.added):
            ids = self._plain([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
            return np.concatenate((np.zeros(0, np.uint32), *ids)), np.array([len(i) for i in ids], np.int64)
        starts, ends = pieces(data, offsets)
        hashes, sample, which = np.unique(words.span_hashes(data, starts, ends), return_index=True,
                                          return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != hashes
        if new.any():
            spans = zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())
            self._learn(hashes[new], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.known, hashes)
        entry = self.entry[at][which]
        length = self.first[entry + 1] - self.first[entry]
        total = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.repeat(self.first[entry] - total[:-1], length) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(starts, offsets)])


_encoders: dict[str, TextEncoder] = {}


def _encoder(path: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def _segments(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(path), TaskContext.get().partitionId()
        docs, lengths, ids = [], [], []
        segment = before = held = 0

        def finish() -> pa.RecordBatch:
            nonlocal segment, before, held
            tokens, sizes = np.concatenate(ids), np.concatenate(lengths)
            frequency = rans.frequencies(tokens)
            table = rans.Table(frequency)
            row = {"part": part, "segment": segment, "before": before, "tokens": len(tokens),
                   "doc_ids": pa.concat_arrays(docs).to_pylist(), "lengths": sizes, "table": rans.pack_table(frequency),
                   "blocks": [rans.encode(tokens[i:i + BLOCK], table) for i in range(0, len(tokens), BLOCK)]}
            segment, before, held = segment + 1, before + len(tokens), 0
            for kept in (docs, lengths, ids):
                kept.clear()
            return pa.RecordBatch.from_pylist([row], _SEGMENT)

        for batch in batches:
            for row, data, offsets in words.slices(batch.column("text"), 1 << 21):
                found, sizes = encoder.encode(data, offsets)
                ids.append(np.insert(found, np.cumsum(sizes), end_id))
                lengths.append(sizes + 1)
                docs.append(batch.column("doc_id").slice(row, len(sizes)))
                held += len(ids[-1])
                if held >= SEGMENT:
                    yield finish()
        if docs:
            yield finish()
    return run


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write the token ids of every text to a new folder ``path``, in ascending ``doc_id`` order.

    ``tokenizer`` is the file of a ``tokenizers`` vocabulary that every worker can read. Each
    document's ids end with ``end_id``. A null or empty text has only that id. Null ids come
    first; repeated rows are each written. Only ``doc_id`` and ``text`` are read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_arrow(ordered, _segments(tokenizer, end_id), SEGMENT_SCHEMA).write.parquet(path)


def _read(before: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                table = rans.unpack_table(row["table"])
                ids = np.concatenate([rans.decode(b, table) for b in row["blocks"]]).astype("<u4", copy=False)
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                raw = memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + before[row["part"]] + row["before"]),
                     pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64()),
                     pa.LargeListArray.from_arrays(np.concatenate(([0], ends)), ids.astype(np.int32))
                     .cast(pa.list_(pa.int32()))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])
    return run


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the unsigned CRC-32
    of its ids as little-endian 32-bit integers. Damaged blocks fail the read.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before, total = {}, 0
    for part, tokens in sorted(map(tuple, segments.groupBy("part").agg(F.sum("tokens")).collect())):
        before[part], total = total, total + tokens
    return map_arrow(segments, _read(before),
                     "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored documents, write them as token files and report each from what is read back."""
    return encode_documents(documents(spark, data_dir))


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder; where each document lies and its checksum.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    path = job_path(spark, "token-files")
    write_tokens(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_tokens(spark, path).drop("ids")
