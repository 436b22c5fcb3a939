"""Pack documents into training sequences of a fixed number of tokens.

Shortest-pack-first over the length histogram (Krell et al., 2021): lengths
are placed longest first, each into the fullest open packs that still have
room, and whole groups of equal packs move at once, so the work depends on the
sequence size, not on the number of documents.  The resulting patterns are
joined back to the documents by their rank among pieces of equal length.

Only documents longer than a sequence are cut, into full sequences and a rest.
NULL and empty texts hold just the closing token; repeated rows are packed as
documents of their own.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.support import saved, table, text_slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: White space as tokenizers see it, which is Unicode's property.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and the word after it.  No token of a byte-level BPE reaches
#: from a word into the white space behind it, so these units encode apart.
_UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Distinct units a task remembers before it starts afresh.
_CACHE_UNITS = 400_000
PIECES = "start long, length long, doc_tokens long, ids binary"


class ByteTokenizer:
    """Token ids of a byte-level BPE file, as packed little-endian uint32.

    Gives what ``Tokenizer.encode(text, add_special_tokens=False)`` gives, and
    encodes each distinct unit of text once."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.special = [token["content"] for token in model["added_tokens"]]
        # Byte-level vocabularies write each byte as one printable character.
        bytes_of = {pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0]: b
                    for b in range(128)}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        bytes_of |= {chr(b): b for b in printable}
        bytes_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {bytes(bytes_of[c] for c in token): rank
                 for token, rank in model["model"]["vocab"].items() if token not in self.special}
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.units = tiktoken.Encoding("units", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.asarray(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        units, known = _UNIT.findall(text), self.known
        try:
            return b"".join([known[unit] for unit in units])
        except KeyError:
            if len(known) > _CACHE_UNITS:
                known.clear()
            for unit in set(units).difference(known):
                known[unit] = np.asarray(self.units.encode_ordinary(unit), "<u4").tobytes()
            return b"".join([known[unit] for unit in units])


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents into pieces of at most ``size`` tokens.

    Columns: doc_id, start, length, doc_tokens, and ids, the piece's token ids
    as little-endian unsigned 32-bit numbers."""
    end = np.asarray([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_path)
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokenizer.encode(text or "") + end
                tokens = len(ids) // 4
                rows += [(doc_id, start, min(size, tokens - start), tokens, ids[4 * start:4 * (start + size)])
                         for start in range(0, tokens, size)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, f"doc_id long, {PIECES}")


def pack_patterns(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple[int, ...]]]:
    """(number of equal packs, lengths in a pack) for a histogram of lengths."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {size: []}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        moved = []
        for room in range(length, size):
            while left and open_packs.get(room):
                count, lengths = open_packs[room].pop()
                used = min(count, left)
                if count > used:
                    open_packs[room].append((count - used, lengths))
                moved.append((room - length, used, (*lengths, length)))
                left -= used
            if not left:
                break
        if left:
            fits = size // length
            if left >= fits:
                moved.append((size - fits * length, left // fits, (length,) * fits))
            if left % fits:
                moved.append((size - left % fits * length, 1, (length,) * (left % fits)))
        for room, count, lengths in moved:
            open_packs.setdefault(room, []).append((count, lengths))
    return [pack for packs in open_packs.values() for pack in packs]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``size``.

    ``pieces`` is read twice, so pass a stored table."""
    # Ranks are counted within chunks and shifted by what earlier chunks hold,
    # so that no task sees all pieces of one length.
    chunked = pieces.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "start"), F.lit(4096)))
    counts = chunked.groupBy("length", "_chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "_chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    rows = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row for each length up to size

    taken: dict[int, int] = {}
    slots, first = [], 0
    for count, lengths in pack_patterns({row["length"]: row["n"] for row in rows}, size):
        offset = 0
        for length in lengths:
            low = taken.get(length, 0)
            slots.append((length, low, low + count, first, offset))
            taken[length] = low + count
            offset += length
        first += count
    places = pieces.sparkSession.createDataFrame(
        pd.DataFrame(slots, columns=["length", "low", "high", "first", "offset"], dtype="int64"),
        "length long, low long, high long, first long, offset long")
    # Slots depend on the histogram alone: a few for each length.
    by_length = places.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("low", "high", "first", "offset"))).alias("_slots"))

    within = Window.partitionBy("length", "_chunk").orderBy(*pieces.columns)
    ranked = (chunked.withColumn("_rank", F.row_number().over(within) - 1)
              .join(F.broadcast(by_length), "length")
              .join(shifts, ["length", "_chunk"]))
    rank = F.col("_rank") + F.col("_before")
    slot = F.filter("_slots", lambda s: (s["low"] <= rank) & (rank < s["high"]))[0]
    return (ranked.withColumn("_slot", slot)
            .select(*pieces.columns,
                    (F.col("_slot.first") + rank - F.col("_slot.low")).alias("sequence_id"),
                    F.col("_slot.offset").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = tokenized_pieces(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(saved(pieces))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_documents(table(spark, data_dir, "documents"))
