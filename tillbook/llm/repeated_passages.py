"""Removal of passages that an earlier document already holds.

Every byte is removed that lies in a string of 50 bytes which also starts in a
document with a smaller id.  Strings are judged on the texts as given.

A corpus has too many strings to compare, so they are brought together by their
anchors: the anchor of a 50-byte string is the smallest hash among its
20-byte parts.  Equal strings have equal anchors, and neighbouring strings
mostly share theirs, which makes them one segment of text.

1. Anchors are grouped; those of a single text need no more work.
2. Segments at the other anchors go to the task that owns the anchor.  It puts
   the different segments into a run-length index, streams them through it and
   learns the smallest document of every string.
3. What was found is cut out of the texts.

Copies of a whole text are settled by their digest and skip these steps.

Texts are taken as UTF-8 bytes, null as empty; texts under 50 bytes stay whole.
Ids must be whole numbers; a null id is larger than any other.  Rows with equal
ids never remove anything from one another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.run_length_index import RunLengthIndex
from tillbook.session import materialize

LENGTH = 50  # bytes of a string that counts as repeated
PART = 20  # bytes of the hashed parts of a string
PARTS = LENGTH - PART + 1
SCAN_BYTES = 1 << 19  # text hashed at a time
INDEX_BYTES = 1 << 18  # text indexed at a time, but for one larger anchor
GROUP_BYTES = 64 << 20  # text whose anchors one task groups
NO_ID = (1 << 63) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of the string at each place of ``data``, a number of 40 bits."""
    packed = data.astype(np.uint64)
    for step in (1, 2, 4):
        packed = (packed[:-step] << np.uint64(8 * step)) | packed[step:]
    # Words of eight bytes at these places cover a part.
    low = np.zeros(len(data) - PART + 1, np.uint64)
    for at in (0, 8, PART - 8):
        low = _mixed((low + np.uint64(1)) ^ packed[at : at + len(low)])
    width = 1
    while width * 2 <= PARTS:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < PARTS:
        low = np.minimum(low[: width - PARTS], low[PARTS - width :])
    return (_mixed(low + np.uint64(1)) >> np.uint64(24)).view(np.int64)


def segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with one anchor: arrays of the text's number, the
    run's start in it, its number of strings and its anchor."""

    def scan(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
        doc, first = (np.array([p[i] for p in pieces]) for i in (0, 1))
        sizes = np.array([len(p[2]) for p in pieces])
        strings = sizes - LENGTH + 1
        piece = np.repeat(np.arange(len(pieces)), strings)
        place = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        anchor = _anchors(np.frombuffer(b"".join(p[2] for p in pieces), np.uint8))
        anchor = anchor[(np.cumsum(sizes) - sizes)[piece] + place]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1]))
        begin = np.flatnonzero(new)
        # Periodic texts have long runs; cut them into pieces of ordinary size.
        within = np.arange(len(new)) - np.repeat(begin, np.diff(np.append(begin, len(new))))
        begin = np.flatnonzero(within % PARTS == 0)
        count = np.diff(np.append(begin, len(new)))
        return doc[piece[begin]], first[piece[begin]] + place[begin], count, anchor[begin]

    pieces, size = [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text) - LENGTH + 1, SCAN_BYTES):
            pieces.append((i, start, text[start : start + SCAN_BYTES + LENGTH - 1]))
            size += len(pieces[-1][2])
            if size >= SCAN_BYTES:
                yield scan(pieces)
                pieces, size = [], 0
    if pieces:
        yield scan(pieces)


def _packed(anchors: np.ndarray, numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Anchors in five bytes each, and the numbers of their texts as steps by
    byte position: most steps are small, so their high bytes compress away."""
    steps = np.diff(numbers, prepend=0).view(np.uint8).reshape(-1, 8).T
    return _five_bytes(anchors), steps.tobytes()


def _unpacked(parts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    numbers = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel().cumsum() for x in parts["numbers"]]
    return _from_five_bytes(b"".join(parts["anchors"])), np.concatenate(numbers)


def _five_bytes(anchors: np.ndarray) -> bytes:
    return np.ascontiguousarray(anchors).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _from_five_bytes(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view(np.int64).ravel()


def _distinct(anchors: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both without pairs that equal the one before, as periodic texts have them."""
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (numbers[1:] != numbers[:-1]))[: len(anchors)]
    return anchors[new], numbers[new]


def _dealt(to: np.ndarray, anchors: np.ndarray, numbers: np.ndarray) -> pd.DataFrame:
    """A row of packed anchors and numbers for each value of ``to``."""
    order = np.argsort(to, kind="stable")
    to, anchors, numbers = to[order], anchors[order], numbers[order]
    cuts = np.flatnonzero(np.append(True, to[1:] != to[:-1])) if len(to) else []
    ends = np.append(cuts[1:], len(to)).astype(int)
    rows = [(to[i], *_packed(anchors[i:j], numbers[i:j])) for i, j in zip(cuts, ends)]
    return pd.DataFrame(rows, columns=["to", "anchors", "numbers"])


def shared_anchors(texts: DataFrame, groups: int) -> DataFrame:
    """One row per text that shares anchors with others: its ``number`` and
    these ``anchors``, in five bytes each.

    ``texts`` holds different texts and their numbers.  Anchors travel in large
    packed rows, first to the group that compares them, then to the group
    that gathers those of a text."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(anchor, doc) for doc, _, _, anchor in segments([t.encode() for t in batch["text"]])]
            if found:
                anchor, doc = (np.concatenate(x) for x in zip(*found))
                anchor, number = _distinct(anchor, batch["number"].to_numpy()[doc])
                yield _dealt(anchor % groups, anchor, number)

    def share(parts: pd.DataFrame) -> pd.DataFrame:
        anchor, number = _unpacked(parts)
        order = np.argsort(anchor)
        anchor, number = anchor[order], number[order]
        begin = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        several = np.minimum.reduceat(number, begin) != np.maximum.reduceat(number, begin)
        several = np.repeat(several, np.diff(np.append(begin, len(anchor))))
        anchor, number = anchor[several], number[several]
        order = np.lexsort((anchor, number))
        anchor, number = _distinct(anchor[order], number[order])
        return _dealt(number % groups, anchor, number)

    def gather(parts: pd.DataFrame) -> pd.DataFrame:
        anchor, number = _unpacked(parts)
        order = np.argsort(number)
        anchor, number = anchor[order], number[order]
        begin = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
        return pd.DataFrame({"number": number[begin], "anchors": [_five_bytes(x) for x in np.split(anchor, begin[1:])]})

    packed = "to long, anchors binary, numbers binary"
    return (
        texts.select("number", "text").mapInPandas(collect, packed)
        .groupBy("to").applyInPandas(share, packed)
        .groupBy("to").applyInPandas(gather, "number long, anchors binary")
    )


_SEGMENTS = T.ArrayType(T.StructType().add("anchor", "long").add("start", "long").add("segment", "binary"))


@F.pandas_udf(_SEGMENTS)
def _segments_at(texts: pd.Series, anchors: pd.Series) -> pd.Series:
    """The segments of each text at its ``anchors``."""
    out = []
    for text, wanted in zip(texts, anchors):
        data, wanted, rows = text.encode(), np.sort(_from_five_bytes(wanted)), []
        for _, start, count, anchor in segments([data]):
            hit = wanted[np.minimum(np.searchsorted(wanted, anchor), len(wanted) - 1)] == anchor
            ends = start + count + LENGTH - 1
            rows += [(a, s, data[s:e]) for a, s, e in zip(anchor[hit].tolist(), start[hit].tolist(), ends[hit].tolist())]
        out.append([{"anchor": a, "start": s, "segment": x} for a, s, x in rows])
    return pd.Series(out)


def _repeated(block: pd.DataFrame) -> pd.DataFrame:
    """Stretches of the block's segments that smaller ids hold as well."""
    which, texts = pd.factorize(block["segment"])
    ids = block["id"].to_numpy()
    owners = np.full(len(texts), NO_ID)
    np.minimum.at(owners, which, ids)
    smallest, begins = RunLengthIndex(list(texts), owners, LENGTH).owners_of()
    strings = np.array([len(t) for t in texts])[which] - LENGTH + 1
    row = np.repeat(np.arange(len(block)), strings)
    place = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    hit = smallest[begins[which][row] + place] < ids[row]
    row, place = row[hit], place[hit]
    if not len(row):
        return pd.DataFrame({"number": [], "start": [], "end": []})
    new = np.append(True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1))
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(row)) - 1
    base = block["start"].to_numpy()[row[begin]]
    return pd.DataFrame(
        {"number": block["number"].to_numpy()[row[begin]], "start": base + place[begin], "end": base + place[last] + LENGTH}
    )


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index the segments of whole anchors, as many at a time as fit."""
    held = None
    for batch in batches:
        block = batch if held is None else pd.concat([held, batch], ignore_index=True)
        anchor, size = block["anchor"].to_numpy(), block["segment"].map(len).to_numpy()
        start, upto = 0, np.append(0, np.cumsum(size))
        for end in np.flatnonzero(anchor[1:] != anchor[:-1]) + 1:
            if upto[end] - upto[start] >= INDEX_BYTES:
                yield _repeated(block.iloc[start:end])
                start = end
        held = block.iloc[start:]  # the last anchor may go on in the next batch
    if held is not None and len(held):
        yield _repeated(held)


@F.pandas_udf(T.StructType().add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))
def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        data, kept, at, count = text.encode(), [], 0, 0
        end = -1
        for span in sorted((s["start"], s["end"]) for s in found):
            if span[0] > end:
                kept.append(data[max(end, 0) : span[0]])
                count += 1
            end = max(end, span[1])
        kept.append(data[max(end, 0) :])
        left = b"".join(kept)
        rows.append((len(data) - len(left), count, left))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed stretches) and ``kept_sha256`` of the bytes that stay."""
    texts = docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        _text(text_col).alias("text"),
    )
    key = F.xxhash64("id", "text").alias("key")
    rows = materialize(
        texts.select("doc", "id", key, F.octet_length("text").cast("long").alias("n_bytes"),
                     F.sha2(F.col("text").cast("binary"), 256).alias("sha")),
        "text-digests",
    )
    firsts = rows.groupBy("sha").agg(F.min("id").alias("first_id"))
    rows = materialize(rows.join(firsts, "sha").withColumn("copied", (F.col("id") > F.col("first_id")) & (F.col("n_bytes") >= LENGTH)), "copies")

    searched = rows.where((F.col("n_bytes") >= LENGTH) & ~F.col("copied")).select("key", "n_bytes").distinct()
    total = searched.agg(F.sum("n_bytes")).first()[0] or 0
    different = materialize(
        texts.where(F.octet_length("text") >= LENGTH).select(key, "id", "text")
        .join(searched.select("key"), "key").dropDuplicates(["key"])
        .select(F.monotonically_increasing_id().alias("number"), "id", "text"),
        "different-texts",
    )
    anchors = materialize(shared_anchors(different, int(total // GROUP_BYTES) + 1), "anchors")
    # Both joins to the texts read the same columns, so that Spark shuffles the texts once.
    spans = (
        different.join(anchors, "number")
        .select("number", "id", F.explode(_segments_at("text", "anchors")).alias("s"))
        .select("number", "id", "s.*")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(_compare, "number long, start long, end long")
        .groupBy("number").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    cut = different.join(spans, "number").select(key, _cut("text", "spans").alias("c"))
    cut = cut.select("key", "c.n_removed", "c.n_spans", F.sha2("c.kept", 256).alias("kept_sha"))
    nothing = hashlib.sha256().hexdigest()
    return rows.join(cut, "key", "left").select(
        F.col("doc").alias(id_col), "n_bytes",
        F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("copied"), F.lit(nothing)).otherwise(F.coalesce("kept_sha", "sha")).alias("kept_sha256"),
    )
