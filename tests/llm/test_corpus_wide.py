"""Token alignment, ranked search and source mixing, each against a plain version over small made-up tables."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from oddsframe.llm import alignment, mixing, neardup, ranked

# Made up for the tests: control strings, odd blanks, marks that pieces use for blanks, and repeated rows.
ODD_TEXTS = [None, "", " ", "a  b\n\tc ", "<|endoftext|> and </s>", "das Mädchen läuft", "▁blank mark", "x" * 3000, "数学は楽しい 12345",
             "the same text", "the same text", "  odd blanks​", "🙂🙂 fine", "Word word WORD straße"]


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    grouped = []
    for text in texts:
        groups, a, b = [], [], []
        if text:
            full = (" " + text).encode()
            enc = bpe.encode(" " + text, add_special_tokens=False)
            upto = [len((" " + text)[:end].encode()) for _, end in enc.offsets]
            found, at = pieces.encode(text), 0
            for i in found:
                name = pieces.id_to_piece(i)
                raw = bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                b.append((i, at + len(raw)))
                if full[at:at + len(raw)] != raw:
                    b = None
                    break
                at += len(raw)
            a = list(zip(enc.ids, upto))  # exact for ASCII texts; elsewhere several tokens may share a character
        grouped.append((a, b))
    return grouped


def test_new_words_are_encoded_together_like_each_alone(monkeypatch):
    coder = alignment.PieceEncoder(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    # The mark of blanks inside a word can't be given back.
    words = [f"made{k}up\n" for k in range(1000)] + ["é漢🙂", "so\t", "lost▁here"]
    alone = [coder._ids(" " + word) for word in words]
    own, encoded = coder._ids, []
    monkeypatch.setattr(coder, "_ids", lambda text: encoded.append(text) or own(text))
    assert coder.encode([" " + " ".join(words)]) == [b"".join(alone)]
    assert len(encoded) < 250


def test_few_rows_pass_besides_those_of_the_ids(spark):
    rows = spark.range(40_000).selectExpr("int(id % 20000) as doc_id", "string(id) as text")
    ids = spark.range(0, 20_000, 200).withColumnRenamed("id", "doc_id")
    found = [r.doc_id for r in neardup.likely_among(rows, ids).collect()]
    assert sorted(d for d in found if d % 200 == 0) == sorted(2 * list(range(0, 20_000, 200)))
    assert len(found) < 220


def test_shared_cuts_equal_a_plain_intersection():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 500):
        a, b, lo, hi, base = [], [], [], [], 0
        for _ in range(20):
            ends = [np.unique(np.append(rng.integers(1, 3 * size + 1, size), 3 * size + 1)) + base for _ in range(2)]
            lo.append(sum(map(len, a)))
            a.append(ends[0])
            b.append(ends[1])
            hi.append(sum(map(len, a)) - 1)
            base += 3 * size + 1
        a, b = np.concatenate(a), np.concatenate(b)
        assert a[alignment.shared_cuts(a, b, np.array(lo), np.array(hi))].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_large_groups_give_the_same_links(monkeypatch):
    rng = np.random.default_rng(4)
    n_a, n_b = rng.integers(1, 9, 50), rng.integers(1, 9, 50)
    a, b = rng.integers(0, 5, n_a.sum()), rng.integers(0, 5, n_b.sum())

    def links():
        total = Counter()
        for g, pair, times in zip(*map(np.ndarray.tolist, alignment.group_links(a, b, n_a, n_b))):
            total[g, pair] += times
        return total

    direct = links()
    monkeypatch.setattr(alignment, "LARGE_GROUP", 4)
    assert links() == direct and direct.total() == (n_a * n_b).sum()


@pytest.mark.parametrize("sent", [500_000, 5])
def test_alignment_of_whole_texts(spark, monkeypatch, sent):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
    texts = [t for t in ODD_TEXTS if t is None or t.isascii()] + ["words in plain letters, many of them unusual: zyxglorb"]
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(k, t, "kept out") for k, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.doc_id: r for r in alignment.align_tokens(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").collect()}
    groups, holding = [], Counter()
    for a, b in plain_alignment(texts):
        own, cuts = [], sorted({e for _, e in a} & {e for _, e in b})
        for lo, hi in zip([0] + cuts, cuts):
            own.append(tuple([i for i, e in side if lo < e <= hi] for side in (a, b)))
        groups.append((len(a), len(b), own))
        holding.update({(x, y) for ga, gb in own for x in ga for y in gb})
    highest = {}
    for (x, _), n in holding.items():
        highest[x] = max(n, highest.get(x, 0))
    for k, (n_a, n_b, own) in enumerate(groups):
        links = [(x, y) for ga, gb in own for x in ga for y in gb]
        text = ";".join(f"{','.join(map(str, ga))}|{','.join(map(str, gb))}" for ga, gb in own)
        r = got[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(own), len(links))
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if own else "")
        assert r.count_sum == sum(holding[p] for p in links) and r.n_best == sum(holding[p] == highest[p[0]] for p in links)


def test_texts_that_pieces_cannot_give_back_have_no_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    run = lambda d: alignment.align_tokens(d, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").collect()
    got = {ODD_TEXTS[r.doc_id]: r for r in run(docs)}
    assert all(got[t].n_a == got[t].n_links == 0 and got[t].groups_sha256 == "" for t in (None, "", "▁blank mark"))
    assert all(r.n_groups > 0 for t, r in got.items() if t not in (None, "", "▁blank mark"))
    assert run(docs.limit(0)) == []


def plain_search(docs, items, top):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    found = [(i, Counter(split(t))) for i, t in docs]
    n, length = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    holding, out = Counter(t for _, c in found for t in c), []
    for item, text in items:
        scores = []
        for doc, c in found:
            m = 75 + 25 * c.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in split(text) if c[t])
            if score:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, k + 1, s[3], -s[0]) for k, s in enumerate(sorted(scores)[:top])]
    return out


def test_ranked_search_equals_scoring_all_documents(spark, monkeypatch):
    for name, value in {"ITEMS": 7, "FIRST": 40, "GROWTH": 3}.items():  # several passes and several blocks of items
        monkeypatch.setattr(ranked, name, value)
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(200)] + ["Straße", "数学", "ÉTÉ", "A-b"]
    text = lambda n: " ".join(rng.choice(words, n, p=np.arange(len(words), 0, -1) / (len(words) * (len(words) + 1) / 2)))
    docs = [(k, text(rng.integers(1, 80))) for k in range(600)] + [(700 + k, t) for k, t in enumerate(ODD_TEXTS)]
    docs += [(3, docs[3][1]), (None, docs[5][1]), (900, docs[5][1])]
    items = [(k, text(12)) for k in range(20)] + [(30, None), (31, "..."), (32, "nowhere"), (33, "w1 w1 w1 W2")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    got = ranked.search(frame, spark.createDataFrame(items, "item_id long, text string"), 5).collect()
    assert sorted(map(repr, ((r.item_id, r.rank, r.doc_id, r.score) for r in got))) == sorted(map(repr, plain_search(docs, items, 5)))
    assert ranked.search(frame.limit(0), spark.createDataFrame(items, "item_id long, text string")).collect() == []
    assert ranked.search(frame, spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_search_leaves_out_most_pairs():
    rng = np.random.default_rng(6)
    values = np.zeros((512, 600))
    for k, row in enumerate(values):  # documents on 32 topics with words of their own
        row[k // 16 * 18 + rng.integers(0, 18, 10)] = rng.integers(1, 1000, 10)
    items = (values[::16] > 0).astype(float)
    best = ranked.Best(np.zeros(len(items)), 5)
    scored = ranked.search_block(ranked.tree(items), values, np.arange(512), best)
    full = items @ values.T
    assert np.bincount(best.item).tolist() == [5] * 32 and scored < items.shape[0] * 512 / 10
    assert all(sorted(best.score[best.item == k]) == sorted(full[k])[-5:] for k in range(32))


def reshared(sizes, weights, most):
    """Targets by sharing out again, round after round, what exceeds the limits."""
    fixed, total = {}, sum(sizes)
    while True:
        free = [k for k in range(len(sizes)) if k not in fixed]
        level = (total - sum(fixed.values())) / max(sum(weights[k] for k in free), 1)
        over = {k: most * sizes[k] for k in free if level * weights[k] > most * sizes[k]}
        if not over:
            return [fixed.get(k, level * weights[k]) for k in range(len(sizes))]
        fixed |= over


def test_mix_meets_the_targets(spark):
    rng = np.random.default_rng(8)
    many = {"a": 4, "b": 900, "c": 30, "d": 1, "é": 60, None: 25, "empty": 0}
    rows = [(s, " ".join("w" * n)) for s, k in many.items() for n in rng.integers(1, 40, k)] + [("empty", None), ("empty", "")]
    rows = [(k, s, t) for k, (s, t) in enumerate(rows)]
    rows += [rows[10]] * 3 + [(None, "b", "odd one")]
    docs = spark.createDataFrame([(*r, -5.0, "x") for r in rows], "doc_id long, source string, text string, weight double, key string")
    quality = spark.createDataFrame([(k, (None, 2.0, -1.0)[k % 3]) for k in range(0, 900, 2)] + [(None, 3.0)], "doc_id long, weight double")
    got = mixing.mix_sources(docs, quality).collect()
    assert len(got) == len(rows)
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix_sources(docs.repartition(7), quality).collect()))
    names = sorted((s for s in many if s is not None)) + [None]
    sizes = [sum(len((t or "").split()) for _, s, t in rows if s == name) for name in names]
    targets = reshared(sizes, [(5, 2, 1)[k % 3] for k in range(len(names))], 3)
    for name, size, target in zip(names, sizes, targets):
        own = [r for r in got if r.source == name]
        assert all(r.source_size == size and r.target == pytest.approx(target) for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 1
        passes = target // max(size, 1)
        assert all(passes * r.size <= r.taken <= min(3, passes + 1) * r.size for r in own)
        assert sum(r.taken % max(r.size, 1) > 0 for r in own) <= 1  # only the last document is cut
    assert mixing.mix_sources(docs.limit(0), quality).collect() == []


def test_heavier_documents_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(k, "b" if k % 2 else "a", "one two three") for k in range(8000)], "doc_id long, source string, text string")
    quality = spark.createDataFrame([(k, 4.0) for k in range(8000) if k % 4 < 2], "doc_id long, weight double")
    got = mixing.mix_sources(docs, quality, (1, 3)).collect()
    taken = [sum(r.taken for r in got if r.source == "a" and (r.doc_id % 4 < 2) == heavy) / 3 for heavy in (True, False)]
    # Half of the documents are drawn: chances 1 - x^4 and 1 - x that add up to one.
    x = next(x / 1000 for x in range(1000) if (x / 1000) ** 4 + x / 1000 >= 1)
    assert abs(taken[0] / 2000 - (1 - x**4)) < 0.04 and abs(taken[1] / 2000 - (1 - x)) < 0.04
