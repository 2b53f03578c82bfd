"""Remove every byte of text that lies in a long string standing anywhere else too.

Each text position starts a suffix, and two suffixes match if their first ``MATCH`` bytes are
equal.  An index keeps suffixes as sorted arrays, in levels that double in size: a new batch of
documents gets its own array, is scanned against every level for matches, and levels of equal
size are merged.  Only whole matches count, so suffixes are sorted and compared by
fingerprints of their text, which need no access to the documents.

Indexing every position would take many times the size of the corpus.  Each suffix therefore has
an anchor: the run of ``ANCHOR`` bytes within its match length whose hash is smallest.
Neighbouring suffixes share their anchor and form a block.  Equal strings have equal anchors, so
most positions are settled with one entry per block: if the text under a whole block stands
elsewhere too, all its suffixes match, and if its anchor stands nowhere else, none does.
Only where one anchor has different surroundings are the suffixes indexed one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.storage import discard, remove_folder, stored
from postpulse.session import new_work_dir

MATCH = 200
ANCHOR = 128
BATCHES = 3
SEGMENT = 1 << 20  # positions hashed at a time

KEY = ["anchor", "print"]
_LONGS = pa.list_(pa.int64())
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash per pair of neighbouring strings, from the hashes of both."""
    mixed = left * _MIX[0]
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _MIX[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def string_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length of 8 or more, the hash of the string of that length at every position of ``data``."""
    words = data.astype(np.uint64)
    for size in (1, 2, 4):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    by_size, size = {8: _combine(words, words)}, 8
    while 2 * size <= max(lengths):
        by_size[2 * size] = _combine(by_size[size][:-size], by_size[size][size:])
        size *= 2
    found = []
    for length in lengths:
        half = by_size[1 << (length.bit_length() - 1)]
        rest = length - (1 << (length.bit_length() - 1))
        found.append(_combine(half[:len(half) - rest], half[rest:]) if rest else half)
    return found


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _blocks(data: np.ndarray, ends: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
    """First position, number of suffixes, anchor and fingerprint of each block in one segment of joined texts.

    ``data`` starts at position ``first`` of the joined texts, which end at ``ends``.
    """
    anchors, matches = string_hashes(data, (ANCHOR, MATCH))
    low = np.uint64(2 * SEGMENT - 1)
    places = (_smallest_in_window((anchors & ~low) | np.arange(len(anchors), dtype=np.uint64), MATCH - ANCHOR + 1) & low).astype(np.int64)
    starts = np.arange(first, first + len(matches))
    inside = np.flatnonzero(starts + MATCH <= ends[np.searchsorted(ends, starts, side="right")])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 4
    new = np.flatnonzero(np.r_[True, (np.diff(inside) > 1) | (np.diff(places[inside]) > 0)])
    begin, end = inside[new], inside[np.r_[new[1:] - 1, len(inside) - 1]]
    prints = _combine(matches[begin], matches[end]) + (end - begin).astype(np.uint64)
    return begin + first, end - begin + 1, anchors[places[begin]].view(np.int64), prints.view(np.int64)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of every text (doc, text): per document the lists of places, anchors and fingerprints."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        ends = np.cumsum([len(t) for t in texts] + [2 * MATCH])
        data = np.frombuffer(b"".join(texts) + bytes(2 * MATCH), np.uint8)
        parts = [_blocks(data[k:k + SEGMENT + MATCH - 1], ends, k) for k in range(0, int(ends[-1]) - 2 * MATCH, SEGMENT)]
        begin, sizes, anchors, prints = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 4
        document = np.searchsorted(ends, begin, side="right")
        offsets = np.searchsorted(document, np.arange(len(texts) + 1))
        places = place(begin - np.r_[0, ends][document], sizes)
        yield pa.RecordBatch.from_arrays([batch.column(0), *[_lists(v, offsets) for v in (places, anchors, prints)]],
                                         names=["doc", "place", "anchor", "print"])


def place(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Start and number (below 256) of neighbouring suffixes as one number."""
    return start * 256 + size


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every suffix of the listed blocks of a text (doc, text, blocks of place and anchor) on its own."""
    for batch in batches:
        for doc, text, blocks in zip(*(c.to_pylist() for c in batch.columns)):
            places, anchors = (np.array([b[name] for b in blocks], np.int64) for name in ("place", "anchor"))
            starts, sizes = places // 256, places % 256
            data = np.frombuffer(text, np.uint8)
            opened = [(np.arange(s, s + n), np.full(n, a), string_hashes(data[s:s + n + MATCH - 1], (MATCH,))[0].view(np.int64))
                      for s, n, a in zip(starts, sizes, anchors)]
            start, anchor, prints = (np.concatenate(p) for p in zip(*opened))
            yield pa.RecordBatch.from_pydict({"doc": np.full(len(start), doc), "place": place(start, 1), "anchor": anchor, "print": prints})


class SuffixIndex:
    """Sorted arrays of suffix fingerprints, in levels whose sizes double.

    An array has each fingerprint (anchor, print) once and is a table bucketed and sorted by it, so
    that scanning a new array against a level, and merging two levels, moves no rows between tasks.
    Levels of equal size are merged when the next batch arrives, so b batches are held in about
    log2(b) levels.  :meth:`drop` removes the tables.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[tuple[int, DataFrame]] = []
        self.tables: dict[str, str] = {}

    def _stored(self, array: DataFrame) -> DataFrame:
        name = f"suffix_array_{uuid.uuid4().hex}"
        self.tables[name] = new_work_dir(self.spark, "suffix-array")
        array.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", self.tables[name]).format("parquet").saveAsTable(name)
        return self.spark.table(name)

    def _merge_equal_levels(self) -> None:
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._stored(newer.join(older, KEY, "full_outer").select(*KEY))))

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch and return the fingerprints (anchor, print) in it that are not alone, here or in a level."""
        self._merge_equal_levels()
        array = self._stored(suffixes.groupBy(*KEY).agg((F.count(F.lit(1)) > 1).alias("again")))
        found = array.where("again").select(*KEY)
        for _, level in self.levels:
            found = found.unionByName(array.join(level, KEY, "left_semi").select(*KEY))
        self.levels.append((1, array.select(*KEY)))
        return found

    def drop(self) -> None:
        """Remove the tables; what :meth:`add` returned must be stored by then."""
        for name, path in self.tables.items():
            self.spark.sql(f"DROP TABLE {name}")
            remove_folder(self.spark, path)


def matching_suffixes(suffixes: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Fingerprints (anchor, print) that ``suffixes`` (doc, place, anchor, print) has more than once."""
    index = SuffixIndex(suffixes.sparkSession)
    found = index.add(suffixes.where(F.pmod("doc", F.lit(batches)) == 0))
    for k in range(1, batches):
        found = found.unionByName(index.add(suffixes.where(F.pmod("doc", F.lit(batches)) == k)))
    matches = stored(found.distinct(), "matches")
    index.drop()
    return matches


def repeated_places(texts: DataFrame) -> DataFrame:
    """(doc, places): where suffixes of ``texts`` (doc, text as binary) match others, as start * 256 + number."""
    sampled = stored(texts.mapInArrow(_sample, "doc long, place array<long>, anchor array<long>, print array<long>"), "suffix-blocks")
    # Stored apart from the join, so that the join can split an anchor that many documents have.
    again = stored(sampled.select(F.explode("anchor").alias("anchor")).groupBy("anchor").count().where("count > 1").select("anchor"),
                   "repeated-anchors")
    blocks = stored(sampled.select("doc", F.inline(F.arrays_zip("place", *KEY))).join(again, "anchor").select("doc", "place", *KEY),
                    "repeated-blocks")
    discard(sampled, again)
    contexts = blocks.groupBy(*KEY).agg(F.first("doc").alias("doc"), F.first("place").alias("place"))  # of any one block
    mixed = contexts.groupBy("anchor").count().where("count > 1").select("anchor")
    to_open = contexts.join(mixed, "anchor").groupBy("doc").agg(F.collect_list(F.struct("place", "anchor")).alias("blocks"))
    opened = stored(texts.join(to_open, "doc").select("doc", "text", "blocks").mapInArrow(
        _open, "doc long, place long, anchor long, print long"), "single-suffixes")
    suffixes = blocks.unionByName(opened)
    matches = matching_suffixes(suffixes)
    found = stored(suffixes.join(matches, KEY, "left_semi").groupBy("doc").agg(F.collect_set("place").alias("places")), "matching-places")
    discard(blocks, opened, matches)
    return found


def _cut(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge the matches of each text into spans and cut those out."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, places in zip(batch.column("_text").to_pylist(), batch.column("_places").to_pylist()):
                at = np.sort(np.array(places or [], np.int64))
                start, end = at // 256, np.maximum.accumulate(at // 256 + at % 256 + MATCH - 1)
                first = np.r_[True, start[1:] > end[:-1]] if len(at) else np.zeros(0, bool)
                spans = list(zip(start[first].tolist(), end[np.r_[first[1:], True]].tolist() if len(at) else []))
                borders = [0, *(b for span in spans for b in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
                removed.append([{"start": a, "length": b - a} for a, b in spans])
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], pa.array(kept, pa.binary()), spans],
                                             names=[*columns, "kept", "removed"])
    return cut


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, kept, removed) per row of ``docs`` (doc_id, text).

    A byte is removed if a string of ``MATCH`` bytes over it also starts anywhere else, in the same
    text or another.  ``kept`` is the rest of the UTF-8 text, ``removed`` the spans cut out.  NULL
    texts are empty; rows with the same id, or none, are documents of their own.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64("doc_id", text).alias("doc"), text.cast("binary").alias("text"))
    found = repeated_places(texts.select("doc", "text"))
    joined = texts.join(found, "doc", "left").select("doc_id", F.col("text").alias("_text"), F.col("places").alias("_places"))
    kept = joined.mapInArrow(_cut(["doc_id"]), "doc_id long, kept binary, removed array<struct<start: long, length: long>>")
    cut_away = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.length)
    return kept.withColumn("n_removed", cut_away).select(
        "doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "kept", "removed")
