"""Operators on documents against brute force, over small made-up rows: nulls,
empty texts, copies, repeated rows and columns whose names an operator uses."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.llm import exact_dedup, mixing, near_dedup, quality, repeated_passages, toxicity

SCHEMA = "doc_id long, text string, source string, row string, sha string, size string, text_sha256 string"


def _texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioubcdst") for _ in range(rng.randint(2, 8)))
    base = [" ".join(word() for _ in range(60)) for _ in range(6)]
    near = [re.sub(r"\w+$", f"end{i}", base[0]) for i in range(5)]
    passage = base[1][40:140]
    return [
        None, "", " ", "x", *base, base[0].upper(), base[0], *near, f"intro {passage} outro", passage * 3, "ab" * 70,
        "ab" * 60 + "É<|", "de " * 40,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("a", "b", None)[i % 3], "r", "s", "z", "t") for i, t in enumerate(_texts())]
    rows += [(50, "the same row twice", "a", "r", "s", "z", "t")] * 2 + [(None, "x", "b", "r", "s", "z", "t")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def _folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_exact_groups_keep_the_largest_id(docs, none):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = exact_dedup.exact_groups(docs).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(_folded(text), []).append(i)
    want = sorted(
        (-1 if i is None else i, max((x for x in groups[_folded(t)] if x is not None), default=None), len(groups[_folded(t)]))
        for i, t in rows
    )
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.keep_id, r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.drop_exact_copies(none).count() == 0


def test_near_classes_equal_brute_force(docs, none):
    rows = [(r.doc_id, r.text) for r in docs.where("doc_id is not null").collect()]

    def bag(text):
        words = re.findall(r"\w+", (text or "").lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    bags = {i: bag(t) for i, t in rows}
    label = {i: i for i in bags}
    for _ in bags:
        for i, a in bags.items():
            for j, b in bags.items():
                if a and b and (a & b).total() >= 0.8 * (a | b).total():
                    label[i] = label[j] = min(label[i], label[j])
    found = near_dedup.near_classes(docs.where("doc_id is not null")).collect()
    assert {r.doc_id: r.class_id for r in found} == label
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert near_dedup.drop_near_copies(none).count() == 0


@pytest.mark.parametrize("apart", [0, 1, 40, 700, 5000])
def test_parity_sketches_never_overstate_a_difference(apart):
    numbers = np.random.default_rng(apart).integers(0, 2**63, 3000 + apart, dtype=np.uint64)
    one, other = near_dedup.parities(numbers[:3000]), near_dedup.parities(numbers[apart:])
    bits = sum(int(x).bit_count() for x in (one ^ other).view(np.uint64))
    assert bits <= 2 * apart and (apart == 0 or bits > 0)


def test_group_of_looser_copies_equals_brute_force(spark):
    """Made-up variants of one text, many of them just below the similarity."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(900)}" for _ in range(150)]
    texts = []
    for _ in range(150):
        words = list(base)
        for place in rng.sample(range(5, 150, 13), rng.randint(1, 6)):
            words[place] = rng.choice("abc")
        texts.append(" ".join(words))
    bags = [Counter(tuple(t.split()[i : i + 5]) for i in range(146)) for t in texts]
    label = list(range(len(bags)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if label[i] != label[j] and (a & b).total() >= 0.8 * (a | b).total():
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = near_dedup.near_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(set(label)) > 1 and [r.class_id for r in sorted(found)] == label


def test_near_classes_of_a_lower_similarity(spark):
    # Pairs that share 70 of 130 shingles.
    rows = []
    for i in range(40):
        shared = [f"s{i}x{n}" for n in range(74)]
        rows += [(2 * i + k, " ".join(shared + [f"d{i}x{k}x{n}" for n in range(30)])) for k in (0, 1)]
    found = near_dedup.near_classes(spark.createDataFrame(rows, "doc_id long, text string"), similarity=0.5).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i, _ in rows}
    with pytest.raises(ValueError):
        near_dedup.sketch_limits(0.01)


def test_repeats_equal_brute_force(docs, none):
    rows = sorted((r.doc_id, (r.text or "").encode()) for r in docs.where("doc_id is not null").collect())
    first, want = {}, {}
    for i, data in rows:
        gone = set()
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], i) < i:
                gone.update(range(p, p + 50))
        kept = bytes(b for p, b in enumerate(data) if p not in gone)
        want[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(kept).hexdigest())
    found = repeated_passages.remove_repeats(docs.where("doc_id is not null")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == want
    assert repeated_passages.remove_repeats(none).count() == 0


def test_a_text_has_one_row_of_shared_anchors(spark):
    passage = " ".join(f"shared{n}" for n in range(60))
    rows = [(i, f"{i} {passage} {i * i}") for i in range(12)] + [(i, " ".join(f"own{i}x{n}" for n in range(60))) for i in range(12, 20)]
    texts = spark.createDataFrame(rows, "number long, text string").repartition(3)
    one, many = ([(r.number, len(r.anchors)) for r in repeated_passages.shared_anchors(texts, n).collect()] for n in (1, 7))
    assert sorted(one) == sorted(many)
    assert [number for number, _ in sorted(many)] == list(range(12))


def test_mix_meets_its_targets(docs, none):
    found = mixing.mix(docs).collect()
    total = sum(r.size for r in found)
    by_target = {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    assert sum(t for _, t in by_target) == pytest.approx(total)
    assert all(target <= 3 * size and abs(sum(taken) - target) <= 1 for (size, target), taken in by_target.items())
    assert sorted(mixing.mix(docs).collect(), key=str) == sorted(found, key=str)
    assert mixing.mix(none).count() == 0


def test_mixed_documents_hold_the_words_taken(docs):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    mixed = mixing.mixed_documents(unique)
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == mixing.mix(unique).agg(F.sum("taken")).first()[0]


def test_mixed_documents_of_repeated_and_missing_ids(spark):
    rows = [(i, " ".join(f"w{k}" for k in range(n)), s) for i, n, s in
            [(1, 9, "a"), (1, 2, "a"), (1, 30, "b"), (None, 5, "b"), (None, 40, "a"), (None, 1, "b"), (2, 7, "a"), (2, 7, "b")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = F.sum(F.regexp_count("text", F.lit(mixing.WORD)))
    found = {r[0]: r[1] for r in mixing.mixed_documents(docs).groupBy("source").agg(words).collect()}
    want = {r[0]: r[1] for r in mixing.source_targets(
        docs.select("source", F.regexp_count("text", F.lit(mixing.WORD)).alias("size")), (1, 2, 3), 3).select("source", "target").collect()}
    assert found == {s: round(t) for s, t in want.items()}


def test_quality_finds_junk_in_part_of_a_document(spark):
    rng = random.Random(5)
    clean = lambda n: " ".join("".join(rng.choice("aeioubcdst") for _ in range(rng.randint(2, 8))) for _ in range(n))
    rows = [(i, clean(150) + (" buy!! NOW!! ###" * 30 if i % 3 == 0 else clean(60)), float(i % 3 != 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality double")
    model = quality.fit_quality(docs.drop("quality"), docs.where("doc_id < 160").select("doc_id", "quality"))
    scored = docs.where("doc_id >= 160").withColumn("score", quality.quality_score(model, F.col("text"))).collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in scored) >= 0.95 * len(scored)
    assert 0 <= model.score([quality.encode(None)])[0] <= 1
    assert quality.fit_quality(docs, docs.limit(0)).score([quality.encode("x")])[0] == 0.5


def test_swapped_terms_do_not_raise_toxicity():
    # Made-up rows in which toxic texts happen to name one group more often.
    rng = random.Random(7)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        found = {rng.choice(("table", "river", "window")), *(("muslim",) if rng.random() < (0.9 if toxic else 0.1) else ())}
        found |= {"idiot"} if toxic and rng.random() < 0.8 else set()
        rows.append((sorted(found), sorted(toxicity.swapped(found)), float(toxic)))
    words = sorted({w for r in rows for w in r[0] + r[1]})
    gap = {}
    for fairness in (0.0, 5.0):
        model = toxicity.fit_terms(words, rows, fairness)
        gap[fairness] = abs(model.weights["muslim"] - model.weights[next(iter(toxicity.swapped({"muslim"})))])
        assert model.weights["idiot"] > 1
    assert gap[5.0] < 0.2 * gap[0.0]
