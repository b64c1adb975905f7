"""Token ids in files that hold each document as a frame of its own.

Most documents are too short to compress well alone, yet a reader wants one
without its neighbours.  So all frames share one zstandard dictionary, trained on
the ids of a sample of documents.  A file starts with ``MAGIC`` and the hash of its
dictionary, followed by the frames, in ascending order of document ids over all
files.  The index, a table beside the files, says where each frame lies and how many
ids come before it, so a single document costs one seek and one frame.

Texts are encoded word by word, each word once for as long as a worker remembers
it.  That is exact for tokenizers whose tokens never reach across white space and
that drop it, as ``word_bpe_49k.json`` does.  A null text counts as empty and holds
the end id alone.  Rows that share an id, or have none, are documents of their own;
those without an id come first.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.rows import text_parts
from tillbook.session import materialize

MAGIC = b"IDFRAMES1"
END_ID = 1
LEVEL = 3
DICTIONARY_BYTES = 1 << 16
SAMPLE_DOCUMENTS = 1_000  # at most this many, of at most SAMPLE_CHARACTERS, train the dictionary
SAMPLE_CHARACTERS = 1 << 14
REMEMBERED_WORDS = 3 << 19
READ_BYTES = 1 << 23
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
_IS_LETTER = frozenset(LETTERS)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder as Spark names it, and its path in there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


class WordIds(dict):
    """The ids of words, as bytes of 32-bit numbers, encoded when first met."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.marks = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Where a word of Latin letters reaches the model letter by letter, the model alone is much faster.
        splitter = self.tokenizer.pre_tokenizer

        def pieces(text: str) -> list[str]:
            text = text if normalizer is None else normalizer.normalize_str(text)
            return [text] if splitter is None else [p for p, _ in splitter.pre_tokenize_str(text)]

        self.spelled = {ord(c): "".join(pieces(c)) for c in LETTERS}
        self.letters_stay = pieces(LETTERS) == [LETTERS.translate(self.spelled)] and not any(m.isalpha() for m in self.marks)
        self.model = self.tokenizer.model

    def text(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._part, text_parts(text))), "<u4")

    def _part(self, text: str) -> bytes:
        data = text.encode()
        low = data.lower() if self.ignores_case else data
        if any(m in low for m in self.marks):  # their case matters
            low = data
        return b"".join([self[w] for w in low.split()])

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text[-1] in ".," and text[-2:-1] in _IS_LETTER:  # the mark is a token of its own
            ids = self[word[:-1]] + self[word[-1:]]
        elif self.letters_stay and _IS_LETTER.issuperset(text):
            ids = array("I", [t.id for t in self.model.tokenize(text.translate(self.spelled))]).tobytes()
        else:
            found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            ids = array("I", found.ids).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids


_WORDS: dict[str, WordIds] = {}


def encode_text(text: str | None, path: str) -> np.ndarray:
    """The ids of a whole text and the end id."""
    if path not in _WORDS:
        _WORDS[path] = WordIds(path)
    return np.append(_WORDS[path].text(text), np.uint32(END_ID)).astype("<u4")


def serialized(ids: np.ndarray) -> bytes:
    """Ids as bytes, in planes: all lowest bytes first.  The high ones are alike."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def deserialized(data: bytes) -> bytes:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.tobytes()


def train_dictionary(docs: DataFrame, path: str, id_col: str, text_col: str) -> bytes:
    """A dictionary for the ids of ``docs``, from a bounded sample that is the
    same in every run."""
    short = docs.where(F.length(text_col).between(1, SAMPLE_CHARACTERS)).select(text_col, F.xxhash64(id_col, text_col).alias("_hash"))
    # Only hashes are compared, so tasks send few bytes to the driver.
    last = short.select("_hash").orderBy("_hash").limit(SAMPLE_DOCUMENTS).agg(F.max("_hash")).first()[0]
    rows = short.where(F.col("_hash") <= last).limit(SAMPLE_DOCUMENTS).collect() if last is not None else []
    sample = [serialized(encode_text(r[0], path)) for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too few texts to learn from: they are the dictionary
        return b"".join(sample)[-DICTIONARY_BYTES:].rjust(8, b"\0")


def _hash(dictionary: bytes) -> bytes:
    return hashlib.sha256(dictionary).digest()


def write_ids(docs: DataFrame, folder: str, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs`` with the tokenizer file ``path``, write the ids below
    ``folder``, and return the index: ``id``, ``file``, ``offset``, ``length``,
    ``n_tokens`` and ``start``, the number of ids of all documents before."""
    dictionary = train_dictionary(docs, path, id_col, text_col)

    @F.pandas_udf("struct<frame: binary, n_tokens: long>")
    def frames(texts: pd.Series) -> pd.DataFrame:
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        rows = []
        for text in texts:
            ids = encode_text(text, path)
            rows.append((packer.compress(serialized(ids)), len(ids)))
        return pd.DataFrame(rows, columns=["frame", "n_tokens"])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        file, out = f"{uuid.uuid4().hex}.ids", None
        offset = before = 0
        for batch in batches:
            if out is None:
                store.create_dir(base)
                out = store.open_output_stream(f"{base}/{file}", compression=None)
                offset = out.write(MAGIC + _hash(dictionary))
            out.write(b"".join(batch["frame"]))
            length, n = batch["frame"].map(len), batch["n_tokens"]
            yield pd.DataFrame({
                "id": batch["id"], "part": TaskContext.get().partitionId(), "file": file,
                "offset": offset + length.cumsum() - length, "length": length,
                "n_tokens": n, "before": before + n.cumsum() - n,
            })
            offset, before = offset + length.sum(), before + n.sum()
        if out is not None:
            out.close()

    coded = materialize(docs.select(F.col(id_col).alias("id"), frames(text_col).alias("_")).select("id", "_.*"), "id-frames")
    # Ids travel as text: pandas would turn whole numbers with nulls into floats.
    kind = coded.schema["id"].dataType.simpleString()
    # Rows with equal ids go by a hash: Spark samples these columns on the driver, and frames are large.
    order = ["id", F.xxhash64("frame")]
    ordered = coded.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.col("id").cast("string"))
    rows = materialize(
        ordered.mapInPandas(write, "id string, part int, file string, offset long, length long, n_tokens long, before long"), "id-files"
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")
    )
    save_dictionary(folder, dictionary)
    return rows.join(files, "part").select(
        F.col("id").cast(kind).alias("id"), "file", "offset", "length", "n_tokens", (F.col("earlier") + F.col("before")).alias("start")
    )


def save_dictionary(folder: str, dictionary: bytes) -> None:
    """Put the dictionary beside the files, named for its hash."""
    store, base = open_store(folder)
    store.create_dir(base)
    with store.open_output_stream(f"{base}/{_hash(dictionary).hex()}.dictionary", compression=None) as out:
        out.write(dictionary)


def read_ids(index: DataFrame, folder: str) -> DataFrame:
    """The documents that ``index`` lists, all or a few, with the column
    ``ids``: little-endian unsigned 32-bit numbers, for ``numpy.frombuffer``."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        for batch in batches:
            for file, places in batch.groupby("file", sort=False):
                with store.open_input_file(f"{base}/{file}") as source:
                    head = source.read(len(MAGIC) + 32)
                    if head[: len(MAGIC)] != MAGIC:
                        raise ValueError(f"{file} does not hold token ids")
                    with store.open_input_stream(f"{base}/{head[len(MAGIC):].hex()}.dictionary", compression=None) as saved:
                        dictionary = saved.read()
                    if _hash(dictionary) != head[len(MAGIC) :]:
                        raise ValueError(f"the dictionary of {file} has changed")
                    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
                    part = (places["length"].cumsum() // READ_BYTES).to_numpy()
                    for _, some in places.groupby(part):
                        ids = []
                        for offset, length in zip(some["offset"], some["length"]):
                            source.seek(offset)
                            ids.append(deserialized(unpack(source.read(length))))
                        yield some[["id", "start", "n_tokens"]].assign(ids=ids)

    kind = index.schema["id"].dataType.simpleString()
    found = index.withColumn("id", F.col("id").cast("string")).mapInPandas(fetch, "id string, start long, n_tokens long, ids binary")
    return found.withColumn("id", F.col("id").cast(kind))
