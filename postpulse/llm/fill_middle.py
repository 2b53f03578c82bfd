"""Fill-in-the-middle training texts, put together by a secondary sort.

A text is cut into prefix, middle and suffix, which are then put in another order behind
the marks ``<P>``, ``<M>`` and ``<S>``.  The transformed text is never built as one value.
Its parts leave the scan as pieces of at most ``PIECE_CHARS`` code points, are shuffled by
document and sorted by their place in the output, and stream past in that order.  Sorting the
same pieces once more, by the section that the marks name, gives back the original text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, MIDDLE, SUFFIX = "<P>", "<M>", "<S>"
PLAIN_PERCENT = 10
SPM_PERCENT = 20
PIECE_CHARS = 1 << 16

_SECTIONS = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}
_WHOLE_OUTPUT = 3
_ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


def _draw(k: int, seed: str) -> Column:
    """The k-th unsigned 32-bit number drawn for a document, from a hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def _with_lengths(docs: DataFrame, seed: str) -> DataFrame:
    """``docs`` (doc_id, n, form and others) with the lengths of prefix and middle, NULL for plain ones."""
    first, second = (F.pmod(_draw(k, seed), F.col("n") + 1) for k in (0, 1))
    moved = F.col("form") != "plain"
    return docs.withColumns({"prefix_chars": F.when(moved, F.least(first, second)),
                             "middle_chars": F.when(moved, F.abs(first - second))})


def plan_cuts(docs: DataFrame, seed: str = "1") -> DataFrame:
    """(doc_id, text, n, form, prefix_chars, middle_chars) per row of ``docs``.

    Cuts and form are drawn from a hash of seed and document id, so every run draws the same;
    a NULL id is hashed as an empty one.  Lengths are code points.  A text without characters or
    with one of the marks in it stays ``plain``, as do ``PLAIN_PERCENT`` of the others; plain texts
    have no lengths.  NULL texts are empty.
    """
    marked = F.lit(False)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("n") == 0) | marked | (_draw(2, seed) % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(_draw(3, seed) % 100 < SPM_PERCENT, "spm").otherwise("psm")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _with_lengths(docs.withColumn("n", F.length("text").cast("long")).withColumn("form", form), seed)


def _pieces_of(mark: str, start: Column, length: Column, piece_chars: int) -> Column:
    """The code points from ``start`` (0-based) on as pieces, the first behind ``mark``; at least one."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(length - 1, F.lit(0)), F.lit(piece_chars).cast("long"))
    return F.transform(starts, lambda at: F.concat(
        F.when(at == 0, mark).otherwise(""),
        F.substring(F.col("text"), (start + at + 1).cast("int"), F.least(length - at, F.lit(piece_chars)).cast("int"))))


def output_pieces(cuts: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(document, doc_id, n, form, position, piece): the transformed texts of :func:`plan_cuts` rows in pieces.

    ``document`` numbers the rows, so that rows with the same id stay apart.  The pieces of a
    document, joined by ``position``, are its transformed text; each document has one at least.
    """
    after = F.col("prefix_chars") + F.col("middle_chars")
    spans = {PREFIX: (F.lit(0), F.col("prefix_chars")), MIDDLE: (F.col("prefix_chars"), F.col("middle_chars")),
             SUFFIX: (after, F.col("n") - after)}
    pieces = _pieces_of("", F.lit(0), F.col("n"), piece_chars)
    for form, order in _ORDERS.items():
        moved = F.concat(*[_pieces_of(mark, *spans[mark], piece_chars) for mark in order])
        pieces = F.when(F.col("form") == form, moved).otherwise(pieces)
    return (cuts.withColumn("document", F.monotonically_increasing_id())
            .select("document", "doc_id", "n", "form", F.posexplode(pieces).alias("position", "piece")))


def _columns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
                                      [pa.array([], f.type) for f in schema], schema=schema)


_KEYS = [("document", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string())]
_SORTED = pa.schema([*_KEYS, ("section", pa.int32()), ("position", pa.int32()), ("piece", pa.binary())])
_DIGESTS = pa.schema([*_KEYS, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])


def _read_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces in output order, each with the section its mark names, then the digest of the whole output."""
    keys, digest, section = None, None, 0
    for batch in batches:
        rows = []
        for *new, position, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if keys is None or new[0] != keys[0]:
                if keys:
                    rows.append((*keys, _WHOLE_OUTPUT, 0, digest.digest()))
                keys, digest, section = new, hashlib.sha256(), 0
            digest.update(piece)
            if keys[3] != "plain" and piece[:3] in _SECTIONS:
                section, piece = _SECTIONS[piece[:3]], piece[3:]
            rows.append((*keys, section, position, piece))
        yield _columns(rows, _SORTED)
    if keys:
        yield _columns([(*keys, _WHOLE_OUTPUT, 0, digest.digest())], _SORTED)


def _read_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each document's pieces in their original order, beside that of its output."""
    digest = hashlib.sha256()
    for batch in batches:
        rows = []
        for *keys, section, _, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if section == _WHOLE_OUTPUT:
                rows.append((*keys, piece.hex(), digest.hexdigest()))
                digest = hashlib.sha256()
            else:
                digest.update(piece)
        yield _columns(rows, _DIGESTS)


def digest_outputs(pieces: DataFrame) -> DataFrame:
    """(document, doc_id, n, form, output_sha256, restored_sha256) per document of :func:`output_pieces`.

    Documents are shuffled whole and read piece by piece, so no task holds a long text.  The
    restored text is put together from the output alone: its marks tell the sections.
    """
    sorted_pieces = (pieces.withColumn("piece", F.col("piece").cast("binary"))
                     .repartition("document").sortWithinPartitions("document", "position"))
    sections = sorted_pieces.mapInArrow(
        _read_output, "document long, doc_id long, n long, form string, section int, position int, piece binary")
    return sections.sortWithinPartitions("document", "section", "position").mapInArrow(
        _read_restored, "document long, doc_id long, n long, form string, output_sha256 string, restored_sha256 string")


def fill_in_middle(docs: DataFrame, seed: str = "1", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256) per row of ``docs``.

    Repeated rows each have a row, an empty table gives none, and other columns are ignored.
    See :func:`plan_cuts` for NULLs.  The transformed texts themselves are :func:`output_pieces`.
    """
    digests = digest_outputs(output_pieces(plan_cuts(docs, seed), piece_chars))
    return _with_lengths(digests, seed).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
