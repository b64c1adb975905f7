"""SentencePiece encoding and decoding of documents of any length.

Texts are encoded with a given SentencePiece BPE model, to the same ids as the
library gives for the whole text.  A giant document would keep one task busy
while others idle, so it is cut into chunks, at any character, that are encoded in
parallel.  What is unknown at a cut is the piece that lies across it:

1. Every chunk yields a transfer matrix in max-plus algebra: for each piece that
   may lie across its left cut and each that may lie across its right one, 0 if
   pieces between them exist that the model would leave as they are, else
   minus infinity.  A row of pieces is the model's encoding exactly when each
   two neighbours are, so these weights have one path of weight 0.
2. Matrices combine associatively; per document their product from either side
   picks the piece across every cut.
3. With its ends known, each chunk is encoded on its own.

Pieces of such a model never run past the start of a word, so a matrix is
usually settled by the first and the last word of its chunk.

A null text has no ids and reads back as empty.  The character U+2581 stands
for a space in the model and reads back as one.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillbook.session import materialize

CHUNK = 1 << 15  # characters
BATCH_ROWS = 1_000
SPACE = "▁"


class Pieces:
    """A model's pieces and which of them it leaves side by side."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.names = {
            self.model.id_to_piece(i): i
            for i in range(self.model.get_piece_size())
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))
        }
        self.longest = max(map(len, self.names))
        self.prefix = self.model.encode("\n")
        self.apart = lru_cache(maxsize=1 << 18)(self._apart)

    def part(self, text: str) -> list[int]:
        """Ids of a part of a text; the library would put a space before it
        but for the line break, which never joins a piece."""
        return self.model.encode("\n" + text)[len(self.prefix) :]

    def _apart(self, left: str, right: str) -> bool:
        """Whether the model leaves two neighbouring pieces as they are."""
        if left not in self.names or right not in self.names:
            return True  # a character without a piece joins nothing
        return self.part(left + right) == [self.names[left], self.names[right]]

    def _from(self, text: str, at: int) -> list[str]:
        """Pieces that may begin at a place; an unknown character is one."""
        ends = range(at + 1, min(len(text), at + self.longest) + 1)
        return [text[at:end] for end in ends if end == at + 1 or text[at:end] in self.names]

    def across(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Start and end of every piece that may begin before ``cut`` and end
        at it or later."""
        starts = range(max(0, cut - self.longest), cut)
        return [(s, s + len(p)) for s in starts for p in self._from(text, s) if s + len(p) >= cut]

    def follow(self, text: str, start: int, last: str | None, stop: int) -> dict[int, str | None]:
        """The piece that ends at each place from ``start`` up to ``stop``,
        where the text from the piece ``last`` to that place is encoded."""
        ends = {start: last}
        for at in range(start, stop):
            if at in ends:
                for piece in self._from(text, at):
                    if ends[at] is None or self.apart(ends[at], piece):
                        ends[at + len(piece)] = piece
        return ends

    def transfer(self, text: str, left: int, right: int) -> np.ndarray:
        """The matrix of the chunk between two cuts of ``text``, which goes on
        for the length of a piece on either side.  A cut at the start or end
        of the document has the single state that a piece ends there."""
        entries = self.across(text, left) if left else [(0, 0)]
        exits = self.across(text, right) if right < len(text) else [(right, right)]
        starts = [i for i in range(left + self.longest, right - self.longest) if text[i] == SPACE != text[i - 1]]
        matrix = np.full((len(entries), len(exits)), -np.inf)

        def reaches(ends: dict[int, str | None], start: int, end: int) -> bool:
            return start in ends and (start == end or ends[start] is None or self.apart(ends[start], text[start:end]))

        if starts:  # all paths pass the start of a word
            first, last = starts[0], starts[-1]
            ends = self.follow(text, last, None, right)
            out = np.array([reaches(ends, *e) for e in exits])
        for i, (start, end) in enumerate(entries):
            ends = self.follow(text, end, text[start:end] or None, first if starts else right)
            if starts:
                matrix[i, out & (first in ends)] = 0
            else:
                matrix[i, [e == (start, end) or reaches(ends, *e) for e in exits]] = 0
        return matrix


def through(matrices: list[np.ndarray]) -> list[int]:
    """The state at each cut on the best path through all matrices."""
    best = [np.zeros(matrices[0].shape[0])]
    for m in matrices:
        best.append((best[-1][:, None] + m).max(0))
    state = [int(best[-1].argmax())]
    for m, before in zip(reversed(matrices), reversed(best[:-1])):
        state.append(int((before + m[:, state[-1]]).argmax()))
    return state[::-1]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the model in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text_col: str = "text", out: str = "ids", chunk: int = CHUNK) -> DataFrame:
    """``docs`` with the column ``out``, the ids of each text.

    Lowers the session's number of rows per batch sent to Python to
    ``BATCH_ROWS``: texts and their ids take far more memory than usual rows."""
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    docs.sparkSession.conf.set(rows, str(min(BATCH_ROWS, int(docs.sparkSession.conf.get(rows)) or BATCH_ROWS)))

    @F.pandas_udf("array<int>")
    def whole(texts: pd.Series) -> pd.Series:
        # Lists of Python numbers are large: keep those of one text at a time.
        encode_one = _pieces(model).model.encode
        return pd.Series([np.array(encode_one(x or ""), np.int32) for x in texts], dtype=object)

    @F.pandas_udf("struct<rows: int, weights: array<float>>")
    def transfer(texts: pd.Series, left: pd.Series, right: pd.Series) -> pd.DataFrame:
        found = [_pieces(model).transfer(*x) for x in zip(texts, left, right)]
        return pd.DataFrame({"rows": [m.shape[0] for m in found], "weights": [m.ravel() for m in found]})

    @F.pandas_udf("array<int>")
    def states(matrices: pd.Series) -> pd.Series:
        return matrices.map(lambda ms: through([np.reshape(m["weights"], (m["rows"], -1)) for m in ms]))

    @F.pandas_udf("array<int>")
    def between(texts: pd.Series, left: pd.Series, right: pd.Series, entry: pd.Series, leave: pd.Series) -> pd.Series:
        p, found = _pieces(model), []
        for text, a, b, i, j in zip(texts, left, right, entry, leave):
            start = p.across(text, a)[i][1] if a else 0
            end = p.across(text, b)[j][1] if b < len(text) else b
            found.append(p.part(text[start:end]) if end > start else [])
        return pd.Series(found, dtype=object)

    long = F.coalesce(F.length(text_col) > chunk, F.lit(False))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text_col).alias("text"), long.alias("long"))
    short = packed.where("not long").select("doc", whole("text").alias("ids"))

    # The model reads a text with a space before it and marks for spaces.
    margin = _pieces(model).longest
    giant = materialize(packed.where("long").select("doc", F.monotonically_increasing_id().alias("row")), "giant-texts")
    marked = giant.select("row", F.concat(F.lit(SPACE), F.translate(f"doc.{text_col}", " ", SPACE)).alias("text"))
    begin, size = F.col("nth") * chunk, F.length("text")
    first = F.greatest(begin - margin, F.lit(0))
    chunks = materialize(
        marked.withColumn("nth", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int"))))
        .select(
            "row", "nth", (begin - first).alias("left"), (F.least(begin + chunk, size) - first).alias("right"),
            F.substring("text", first + 1, begin + chunk + margin - first).alias("text"),
        )
        .repartition("row", "nth"),
        "chunks",
    )
    paths = (
        chunks.select("row", "nth", transfer("text", "left", "right").alias("matrix"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("nth", "matrix"))).alias("all"))
        .select("row", states(F.col("all.matrix")).alias("states"))
    )
    state = [F.element_at("states", F.col("nth") + i) for i in (1, 2)]
    ids = (
        chunks.join(paths, "row")
        .select("row", "nth", between("text", "left", "right", *state).alias("ids"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("nth", "ids"))).alias("all"))
        .select("row", F.flatten("all.ids").alias("ids"))
    )
    return short.union(giant.join(ids, "row").select("doc", "ids")).select("doc.*", F.col("ids").alias(out))


def decode(ids: str, model: bytes) -> Column:
    """The text of a column of ids."""

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        decode_one = _pieces(model).model.decode
        return pd.Series(["" if r is None or not len(r) else decode_one(np.asarray(r).tolist()) for r in rows], dtype=object)

    return text(ids)
