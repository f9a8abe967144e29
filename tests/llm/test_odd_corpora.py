"""Corpus operators on repeated ids, clashing column names and odd texts. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlake.llm import fingerprints, language, mixing, near_dedup, tokens


def sentence(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))


def test_unique_texts_survive_repeated_ids(spark):
    a, b, c = map(sentence, (1, 2, 3))
    rows = [(1, a, 1), (5, a, 2), (5, b, 3), (7, c, 4), (7, c, 4), (None, a, 5), (None, sentence(4), 6), (8, "", 7), (8, "", 7), (9, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `component_id` int").repartition(3)
    got = [r.text for r in near_dedup.without_near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([a, b, c, sentence(4), "", "", None], key=str)
    assert near_dedup.without_near_duplicates(docs).columns == docs.columns
    assert near_dedup.without_near_duplicates(docs.limit(0)).count() == 0


def test_mixing_takes_any_column_name_and_source(spark):
    names = ["doc_id", "text", "source", "whole", "rest", "stop", "leaf", "draw", "row", "taken", "tokens", "with.dot"]
    sources = ["a\x1fb", 'quote " and \\', None, "", "\x00"]
    rows = [(i, "x" * 40, sources[i % 5], *range(9)) for i in range(100)]
    docs = spark.createDataFrame(rows, names)
    got = mixing.mixed(docs, {"source": F.col("source")}, {(None,): 2.0})
    assert got.columns == [*names, "epoch"]
    taken = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert taken == {s: pytest.approx(100 * (2 if s is None else 1) / 6, abs=1) for s in sources}
    assert mixing.mixed(docs.limit(0), {"source": F.col("source")}, {}).count() == 0


def test_number_signs_are_no_letters(spark):
    model = language.fit(["some words here", "und noch ein paar"], ["en", "de"])
    docs = spark.createDataFrame([("½ ² ①",), ("12 ٣",), ("½ é",), (None,), ("",)], "text string")
    assert [r.lang_pred == "und" for r in language.with_language(docs, model).collect()] == [True, True, False, True, True]


def test_every_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_TEXTS", 40)
    rows = [(i, "common words", "en") for i in range(2000)] + [(5000 + i, f"word{i}", f"l{i}") for i in range(9)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(model.languages) == {"en", *(f"l{i}" for i in range(9))}


def test_containment_of_a_short_text_in_a_long_one(spark):
    long = sentence(1, 3000)
    parts = {"short": " ".join(long.split()[:10]), "half": " ".join(long.split()[:1500]), "other": sentence(2, 1500), "empty": ""}
    df = spark.createDataFrame([(k, t, long) for k, t in parts.items()], "k string, a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    got = {r.k: r.c for r in df.select("k", fingerprints.containment(a, b).alias("c")).collect()}
    assert got["short"] in (None, 1.0) and (got["half"], got["other"], got["empty"]) == (1.0, 0.0, 1.0)
    back = {r.k: r.c for r in df.select("k", fingerprints.containment(b, a).alias("c")).collect()}
    assert back["half"] == pytest.approx(0.5, abs=0.15) and back["other"] == 0.0
    size = df.where("k = 'half'").select(fingerprints.distinct_shingles(b)).first()[0]
    assert size == pytest.approx(2996, rel=0.3)


def test_fingerprints_of_parts_merge(spark):
    words = sentence(3, 2000).split()
    df = spark.createDataFrame([(" ".join(words[:1000]), " ".join(words[996:]), " ".join(words))], "a string, b string, whole string")
    prints = [fingerprints.fingerprint(F.col(c)) for c in df.columns]
    got = df.select(fingerprints.merged(*prints[:2]), prints[2]).first()
    assert got[0] == got[1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_in_whole_texts(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 5)
    monkeypatch.setattr(tokens, "CACHED_STARTS", 3)
    encoder = tokens.TextEncoder(tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    texts = ["İstanbul İ ŉ ǅ ﬁ ª º 1ª Straße ẞ µ ÿ Łódź", "don't I'M they'll o'clock", "éa éa", "Σας ΣΑΣ", "a b  ", "½ ² ①", "x  y\t z \n\n w ", "一 二三",
             "one\ntwo three.\nfour", "<|endoftext|> <|startoftext|>", "again and again and once more and again", sentence(5)]
    for text in texts * 2:
        assert encoder.ids(text) == encoder.whole(text), text


def test_pipeline_runs_from_documents_to_sequences(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = corpus_pipeline.run(spark, base).toPandas()
    known = {r.doc_id for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id").collect()}
    assert 50 < got.doc_id.nunique() and set(got.doc_id) <= known
    assert got.groupby("sequence_id").length.sum().max() <= 1024
    assert got.length.sum() / (1024 * got.sequence_id.nunique()) > 0.95
