"""Operators checked against brute force or held-out labels: duplicates, benchmark passages, likelihoods, classifiers."""

import itertools
import tracemalloc

import numpy as np

from oddsframe.llm import decontaminate, hmm, language, neardup, toxicity


def made_up_text(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def test_duplicate_classes(spark):
    rng = np.random.default_rng(1)
    texts = [made_up_text(rng, 200) for _ in range(6)]
    rows = [(i, t) for i, t in enumerate(texts)]
    words = texts[0].split()
    rows += [(10 + k, " ".join(words[:k * 9] + ["new"] + words[k * 9 + 1:])) for k in range(20)]  # near copies
    rows += [(40, texts[1]), (41, texts[1]), (50, None), (51, None), (52, ""), (53, ""), (54, "short one"), (55, "short one")]
    r = neardup.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {x.doc_id: x.class_id for x in r}
    assert all(got[10 + k] == 0 for k in range(20)) and got[40] == got[41] == 1
    assert [got[i] for i in (2, 3, 4, 5, 50, 51, 52, 53, 54, 55)] == [2, 3, 4, 5, 50, 51, 52, 52, 54, 54]


def test_copies_in_a_bucket_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BUCKET", 16)
    rng = np.random.default_rng(7)
    base, other = made_up_text(rng, 150).split(), made_up_text(rng, 150)
    rows = [(0, " ".join(base)), (500, other)]
    for k in range(1, 80):  # each with up to two words of its own
        words = list(base)
        for at in rng.integers(0, 150, k % 3):
            words[at] = f"own{k}"
        rows.append((k, " ".join(words)))
    got = {r.doc_id: r.class_id for r in neardup.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: 0 for k in range(80)} | {500: 500}


def test_split_buckets_give_the_classes_of_whole_ones(spark, monkeypatch):
    rng = np.random.default_rng(11)
    base, rows = made_up_text(rng, 200).split(), []
    for k in range(240):  # changed in so many places that similarities lie on both sides of the limit
        words = list(base)
        for at in rng.choice(200, 2 + k % 4, replace=False):
            words[at] = f"own{k}x{at}"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r.doc_id: r.class_id for r in neardup.duplicate_classes(docs).collect()}
    monkeypatch.setattr(neardup, "BUCKET", 8)
    assert {r.doc_id: r.class_id for r in neardup.duplicate_classes(docs).collect()} == whole
    assert 1 < len(set(whole.values())) < 240


def test_weighted_similarity_counts_repeated_shingles():
    texts = [b"a b c d e f", b"a b c d e f a b c d e f", b"a b c d e f g", b"q r s t u v", b"x"]
    words, bags = [], []
    for text in texts:
        (_, _, hashes, counts), = neardup.shingle_sets([text])
        words.append(np.repeat(hashes, counts).astype("<u4").tobytes())
        bags.append(dict(zip(hashes.tolist(), counts.tolist())))
    got = neardup.similarities(words, np.ones(1 << neardup.DF_BITS, np.float32))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags):
            both = sum(min(n, b.get(h, 0)) for h, n in a.items())
            assert np.isclose(got[i, j], both / (sum(a.values()) + sum(b.values()) - both), atol=1e-5)


def test_language_sample_is_bounded_and_keeps_small_languages(spark):
    rows = [(i, "some text", "en" if i % 10 else "fr") for i in range(2000)] + [(-1, None, "en"), (-2, "text", None), (-3, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.lang: r["count"] for r in language.training_texts(docs, per_language=250).groupBy("lang").count().collect()}
    assert got == {"en": 250, "fr": 200}


def test_benchmark_passages(spark):
    rng = np.random.default_rng(2)
    item = made_up_text(rng, 30).split()
    changed = item[:7] + ["x"] + item[8:19] + ["y"] + item[20:]
    docs = [(1, made_up_text(rng, 50) + " " + " ".join(item)), (2, " ".join(changed)), (3, made_up_text(rng, 300)),
            (4, None), (5, ""), (6, " ".join(item[:6]))]
    r = decontaminate.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(9, " ".join(item)), (8, None), (7, "too short")], "item_id long, text string")).collect()
    assert {(x.doc_id, x.item_id, x.matching_words) for x in r} == {(1, 9, 30), (2, 9, 28)}


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(4)
    start, move, emit = (rng.dirichlet(np.ones(n), size) for n, size in ((3, None), (3, 3), (5, 3)))
    seq = np.array([0, 4, 2, 2])
    total = sum(start[p[0]] * emit[p[0], seq[0]] * np.prod([move[a, b] * emit[b, s] for a, b, s in zip(p, p[1:], seq[1:])])
                for p in itertools.product(range(3), repeat=4))
    got = hmm.log_likelihoods([seq, seq[:0], seq[:1]], hmm.Model(start, move, emit))
    assert np.allclose(got, [np.log10(total), 0, np.log10(start @ emit[:, 0])])


def test_classifiers_on_held_out_texts():
    rng = np.random.default_rng(5)
    plain = [made_up_text(rng, 150) for _ in range(600)]
    # Made-up insults, put into every third text.
    texts = [t.replace(" ", " dreadful oafish ", 6) if i % 3 == 0 else t for i, t in enumerate(plain)]
    labels = [int(i % 3 == 0) for i in range(600)]
    model = toxicity.fit([t.encode() for t in texts[:400]], labels[:400])
    pair = toxicity._compressors(model.toxic, model.ordinary)
    x = np.array([toxicity.distances(t.encode(), *pair) for t in texts[400:]])
    found = (x - model.centre) / model.spread @ model.weights + model.bias > 0
    assert (found == np.array(labels[400:], bool)).mean() > 0.95
    other = ["".join(rng.choice(list("éèçà lmn"), 300)) for _ in range(200)]
    net = language.fit([t.encode() for t in plain[:200] + other[:150]], ["en"] * 200 + ["fr"] * 150)
    windows, _ = language.text_windows([t.encode() for t in other[150:]])
    assert (language.window_chances(net, windows).argmax(1) == 1).mean() > 0.95


def test_fitting_the_toxicity_classifier_takes_little_memory():
    rng = np.random.default_rng(8)
    # Made-up insults, put into every other text.
    texts = [made_up_text(rng, 60).replace(" ", " dreadful oafish " if i % 2 else " ", 6).encode() for i in range(80)]
    tracemalloc.start()
    try:
        toxicity.fit(texts, [i % 2 for i in range(80)])
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()
