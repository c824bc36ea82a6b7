"""Every stage of the corpus pipeline on small made-up documents, odd rows included."""

import numpy as np
import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made up for the test: plain and toxic texts, copies, a benchmark passage, personal data, repeated and odd rows."""
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words, n))
    plain = [text(80) for _ in range(120)]
    foul = [" ".join(rng.choice(["vilefoul", "scumword", "hatefulslur", "nastything", *words[:20]], 80)) for _ in range(120)]
    passage = text(60)
    rows = list(enumerate(plain + foul))
    rows += [(300, plain[0]), (301, plain[1] + " " + words[5]), (302, text(30) + " " + passage + " " + text(30)),
             (303, text(40) + " Mrs. Anna Smith, a.smith@mail.org " + text(20)), (304, text(40_000))]
    rows += [(303, rows[-2][1])] * 2 + [(305, None), (306, ""), (None, text(50)), (None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k >= 120)) for k in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: -1 if i is None else i)


def test_stages_one_by_one(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    clean = STAGES["toxicity"](spark, docs, corpus)
    assert clean.columns == docs.columns and not set(ids(clean)) & set(range(125, 240)) and set(ids(clean)) >= {*range(120), 302, 303, 304, None}
    unique = STAGES["near duplicates"](spark, docs, corpus)
    left = ids(unique)
    assert unique.columns == docs.columns and left.count(303) == 1 and left.count(None) == 2 and not {300, 301} & set(left)
    assert {0, 1, 302, 304} <= set(left)
    fair = STAGES["benchmark decontamination"](spark, docs, corpus)
    assert fair.columns == docs.columns and ids(fair) == [i for i in ids(docs) if i != 302]
    private = STAGES["personal data"](spark, docs, corpus)
    assert private.columns == docs.columns and ids(private) == ids(docs)
    assert private.where("text like '%Smith%' or text like '%a.smith@%'").isEmpty()
    packed = STAGES["packing"](spark, docs, corpus)
    assert set(ids(packed)) == set(ids(docs))


def test_whole_run(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    left = set(ids(packed))
    assert {0, 1, 303, 304} <= left and not left & {300, 301, 302, *range(125, 240)}


@pytest.mark.parametrize("name", STAGES)
def test_empty_table(spark, corpus, name):
    assert STAGES[name](spark, spark.createDataFrame([], COLUMNS), corpus).collect() == []
