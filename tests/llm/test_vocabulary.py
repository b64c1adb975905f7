"""Token files, vocabularies of sources and phrases against brute force, over small
made-up rows: nulls, empty texts, ties, repeated rows and clashing columns."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillbook.llm import collocations, source_divergence, token_files
from tillbook.llm.rows import text_parts

SCHEMA = "doc_id long, text string, lang string, source string, id string, n long, block string, word string, chunk string, part string"


def _low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["The", "the", "river-bank", "Don't", "é", "ÉÀ", "x", "1a2b", "old town", "new\ttown hall", "a b", "<|endoftext|>", "|", "κόσμος"]
    texts = [None, "", " \t\n", "x", "x" * 3000]
    texts += ["".join(rng.choice(words) + rng.choice((" ", "  ", ", ", "\n", "\x0b", ".")) for _ in range(rng.randint(1, 90))) for _ in range(150)]
    found = [(i, t, rng.choice(("en", "en", "de", "", None)), rng.choice(("a", "a", "b", "", None))) for i, t in enumerate(texts)]
    found += [(7, "the same row twice", "en", "a")] * 2 + [(None, "x", "en", "b"), (None, "y", "only", "a")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "i", 1, "b", "w", "c", "p") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_read_back_as_the_library_encodes(docs, rows, tokenizer, scratch_dir):
    encode = Tokenizer.from_file(tokenizer).encode
    want = Counter((i, tuple(encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t, _, _ in rows)
    index = token_files.write_ids(docs, scratch_dir, tokenizer)
    found = sorted(token_files.read_ids(index, scratch_dir).collect(), key=lambda r: r.start)
    assert Counter((r.id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == want
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    ids = [-1 if r.id is None else r.id for r in found]
    assert ids == sorted(ids)
    one = token_files.read_ids(index.where("id = 20"), scratch_dir).first()
    assert np.frombuffer(one.ids, "<u4").tolist() == encode(rows[20][1], add_special_tokens=False).ids + [1]


def test_accented_words_are_encoded_by_the_model_alone(tokenizer):
    words = token_files.WordIds(tokenizer)
    text = "Über Straße, élan. ÀÉ ñandú"
    expected = words.tokenizer.encode(text, add_special_tokens=False).ids
    words.text(". ,")
    words.tokenizer = None
    assert words.text(text).tolist() == expected


def test_token_files_of_an_empty_table(docs, tokenizer, scratch_dir):
    assert token_files.read_ids(token_files.write_ids(docs.limit(0), scratch_dir, tokenizer), scratch_dir).count() == 0


def test_words_are_encoded_again_once_forgotten(monkeypatch, tokenizer):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 3)
    text = "one two three two one four five one"
    words = token_files.WordIds(tokenizer)
    assert [words.text(text).tolist() for _ in range(2)] == [Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids] * 2


@pytest.mark.parametrize("text", [
    "The END. Of it, (so) A.B. x.. y., , . 1. é. É.", "a <|EndOfText|> B", "A<|endoftext|>B <|ENDOFTEXT|>. x", "A\u030a a\u030a. \u212a K",
])
def test_words_keep_the_ids_of_the_whole_text(tokenizer, text):
    assert token_files.WordIds(tokenizer).text(text).tolist() == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids


def _divergence(rows, least, top):
    counts, documents, groups, out = defaultdict(Counter), defaultdict(Counter), set(), []
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = Counter(_low(t) for t in re.findall(source_divergence.TERM, text or ""))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        documents[lang].update(terms.keys())
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = [s for x, s in groups if x == lang]

        def shares(*of):
            n = {t: sum(counts[lang, s][t] for s in of) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 5) // (sum(n.values()) + 5 * len(kept)) for t in kept}

        own, usual = {s: shares(s) for s in sources}, shares(*sources)
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            more = [(usual[t] - own[s][t], t) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)]
    return Counter(out)


@pytest.mark.parametrize("least,top", [(30, 50), (2, 3)])
def test_divergence_equals_brute_force(docs, rows, least, top):
    found = source_divergence.divergence(docs, least, top).select("lang", "source", "part", "item", "value", "rank")
    assert Counter(map(tuple, found.collect())) == _divergence(rows, least, top)


def test_a_block_counts_all_chunks_and_lists_few_documents(rows):
    block = source_divergence.Block()
    for _, text, _, source in rows:
        block.add(len(source or ""), text)
    found = block.rows(30)
    counts = Counter(c for _, t, _, _ in rows for c in _low(t or "").encode().split())
    assert dict(zip(found["chunk"].to_pylist(), map(sum, found["counts"].to_pylist()))) == counts
    assert max(map(len, found["documents"].to_pylist())) == 30


def test_divergence_of_an_empty_table(docs):
    assert source_divergence.divergence(docs.limit(0)).count() == 0


def _collocations(rows, least, top):
    counts, out = defaultdict(Counter), []
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", _low(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            inside = [b for q, b in f.items() if len(q) == 3 > len(p) and b >= least and p in (q[:2], q[1:])]
            if len(p) > 1 and a >= least and not any(100 * b >= 50 * a for b in inside):
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p, -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return Counter(out)


@pytest.mark.parametrize("least,top", [(10, 2000), (2, 7)])
def test_collocations_equal_brute_force(docs, rows, least, top):
    assert Counter(map(tuple, collocations.collocations(docs, least, top).collect())) == _collocations(rows, least, top)


def test_collocations_of_an_empty_table(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 20, 21, 22, 31])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    words = [rng.integers(1, 1 << bits, 5000, dtype=np.uint64) for _ in range(3)]
    words[2][:100] = 0
    packing = collocations.Packing(bits)
    segments, keys = packing.pack(*words)
    for segment in np.unique(segments)[:20]:
        here = segments == segment
        assert all((a == b[here]).all() for a, b in zip(packing.unpack(int(segment), keys[here]), words))
    distinct, counts = np.unique(keys, return_counts=True)
    counts[::7] += 1000
    size = packing.size
    halves = [(distinct[i::2], counts[i::2]) for i in (0, 1)]
    back = collocations.merged([collocations.filter_content(collocations.filter_bytes(*h, size), size) for h in halves if len(h[0])])
    assert (back[0] == distinct).all() and (back[1] == counts).all()


def test_long_texts_are_cut_behind_white_space():
    text = "ab cd\nefghijkl m  n" * 3
    parts = list(text_parts(text, 4))
    assert "".join(parts) == text and len(parts) > 5
    assert [w for p in parts for w in p.split()] == text.split()
    assert list(text_parts(None)) == [""] and list(text_parts("x" * 9, 4)) == ["x" * 9]
