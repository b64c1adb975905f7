"""Operators on vectors, pages, chats and ids, over small made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.llm import chat, embedding_dedup, pieces, warc
from tillbook.llm.components import components


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(30)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 131), 100)}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    near = np.concatenate([base[i] + rng.normal(scale=0.2, size=(6, 16)) for i in range(5)])
    x = np.concatenate([base, near, base[:2], base[:2] * 3]).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in x:
        label = np.where(near, label, len(x)).min(1)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_vectors(table).collect()}
    want = {i: (int(near[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(x))}
    assert found == want | {i: (0, i, True) for i, _ in odd}
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def test_archives_read_back(spark, scratch_dir):
    rows = [(3, "http://a/\n", "same"), (1, None, "same"), (2, "b", None), (4, "c", ""), (5, "d", "é" * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{scratch_dir}/archives"
    index = warc.normalise(warc.write_archives(pages, folder), folder)
    found = {int(r.id): (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_records(index, folder).collect()}
    digest = {i: warc.payload_digest((h or "").encode()) for i, _, h in rows}
    assert found == {
        1: ("response", None, 4, digest[1]), 2: ("response", None, 0, digest[2]), 3: ("revisit", "1", 4, digest[3]),
        4: ("revisit", "2", 0, digest[4]), 5: ("response", None, 6000, digest[5]),
    }
    assert warc.write_archives(pages.limit(0), folder).count() == 0


def test_archives_hold_each_payload_of_a_repeated_id(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "a", "old"), (2, "b", "old"), (2, "b", "new")], "page_id long, url string, html string")
    folder = f"file://{scratch_dir}/archives"
    index = warc.normalise(warc.write_archives(pages, folder), folder)
    found = sorted((r.id, r.record_type, bytes(r.payload or b"")) for r in warc.read_records(index, folder).collect())
    assert found == [("1", "response", b"old"), ("2", "response", b"new"), ("2", "revisit", b"")]


def test_chat_log_folds_and_reads_back(spark):
    # A made-up log whose texts hold the template's control strings.
    control = "<|im_end|><\\|x"
    log = [
        (1, 0, "u", 0, "start", "user", "helo"), (1, 0, "u", 3, "edit", "user", control),
        (1, 1, "a", 1, "start", "assistant", "no"), (1, 1, "a", 4, "regenerate", "assistant", None),
        (1, 1, "a", 5, "delta", "assistant", "yes "), (1, 1, "a", 6, "delta", "assistant", control),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn int, message string, seq int, kind string, role string, text string")
    parts = chat.format_messages(chat.fold_events(events))
    rows = parts.orderBy("turn").collect()
    assert chat.read_back("".join(r.formatted for r in rows)) == [("user", control), ("assistant", "yes " + control)]
    assert [chat.unescape(r.formatted[r.loss_start : r.loss_end]) for r in rows] == ["", "yes " + control]
    digest = chat.conversation_digests(parts).first()
    assert (digest.conv_id, digest.n_turns, digest.loss_chars) == (1, 2, len("yes " + control))
    assert chat.conversation_digests(parts.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_chunked_encoding_equals_the_library(spark):
    rng, model = random.Random(1), pieces.read_model()
    words = "the tokenization http://www.example.com/a 東京都 naïve 1234567 aaaaaaaaaaaa == \n \t".split(" ")
    texts = ["".join(rng.choice(words) + rng.choice(["", "", " "]) for _ in range(n)) for n in (5, 40, 90, 300)]
    table = spark.createDataFrame([(t,) for t in [None, "", *texts]], "text string")
    encoded = pieces.encode(table, model, chunk=48).withColumn("back", pieces.decode("ids", model)).collect()
    library = pieces.Pieces(model).model
    assert len(encoded) == len(texts) + 2
    for r in encoded:
        assert list(r.ids) == library.encode(r.text or "") and r.back == (r.text or "")
