"""Corpus operators on small rows built here, odd rows included. All texts are made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlake.llm import fingerprints, language, mixing, near_dedup, neighbours, packing, quality, runs, token_files, tokens, url_filter, warc
from revlake.llm.common import is_held_out
from revlake.llm.tokens import TextEncoder, read_tokenizer
from revlake.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, score string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(words(2, 3000)), "three short words", "Three  short\twords",
             "", None, "  \n ", "line one\nline two  double é ü !!", " ".join(words(3, 40))]
    return spark.createDataFrame([(i * 3, t, None, "s", "clash") for i, t in enumerate(texts)], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_near_copies_share_a_component(docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == {0: 0, 3: 0, 6: 0, 9: 9, 12: 12, 15: 12, 18: 18, 21: 21, 24: 24, 27: 27, 30: 30}
    assert [got[i].n_shingles for i in (0, 12, 18, 21, 24)] == [116, 1, 0, 0, 0]
    assert all(r.kept == (i == r.component_id) for i, r in got.items())
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_edited_families_match_brute_force(spark):
    """Two large families of edited copies, many of them too far from most others, and their edits often shared."""
    pick, texts = random.Random(11), []
    for family in (21, 22):
        base, edits = words(family, 110), words(family + 10, 6)
        for _ in range(330):
            copy = list(base)
            for _ in range(pick.randint(0, 7)):
                copy[pick.randrange(0, 110, 3)] = pick.choice(edits)
            texts.append(" ".join(copy))
    sets = [set(near_dedup.shingles(t).tolist()) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if component[a] != component[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))
    assert 20 < len(set(component)) < 600


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 50), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, 40: 40, 50: 40}


def test_packing_keeps_every_token_once(docs, tokenizer):
    got = packing.packed(docs, tokenizer).toPandas().sort_values(["doc_id", "start"])
    encoder = TextEncoder(tokenizer)
    for row in docs.collect():
        ids = encoder.whole(row.text or "") + np.uint32(0).tobytes()
        at = 0
        for piece in got[got.doc_id == row.doc_id].itertuples():
            part = ids[4 * at:4 * (at + piece.length)]
            assert (piece.start, bytes(piece.ids), piece.doc_tokens) == (at, part, len(ids) // 4)
            at += piece.length
        assert at == len(ids) // 4
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == (s.length.cumsum() - s.length).tolist()
        assert s.length.sum() <= packing.SEQUENCE_TOKENS


def test_packed_query_returns_ids_and_their_checksum(spark, data_root):
    got = runs.packed_sequences(spark, f"{data_root}/sf0.001").toPandas()
    assert got.ids.map(len).tolist() == (4 * got.length).tolist()
    assert got.ids.map(zlib.crc32).tolist() == got.ids_crc32.tolist()


def test_token_files_give_back_all_ids(docs, tokenizer, scratch_dir):
    files = token_files.write_token_files(docs, tokenizer, f"{scratch_dir}/ids")
    encoder, start = TextEncoder(tokenizer), 0
    got = sorted(token_files.read_token_files(files).collect())
    for row, doc in zip(got, sorted(docs.collect()), strict=True):
        ids = encoder.whole(doc.text or "") + np.uint32(1).tobytes()
        assert tuple(row) == (doc.doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_keep_their_ids(name, monkeypatch):
    """Groups of a few texts, spaces of all kinds at every place, and a table that is soon full."""
    pick = random.Random(5)
    parts = ["word", "Word's", "end.", "x\ny", "\n", "\t", "", " ", "é", "\u0130x", "日本", "12", "<|endoftext|>", "a\t", "\u00a0b", "'s"]
    texts = [None, "", " ", " a", "a ", "a\t b", "a \tb"] + [" ".join(pick.choices(parts, k=pick.randint(1, 6))) for _ in range(600)]
    encoder = TextEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    monkeypatch.setattr(tokens, "GROUP_BYTES", 2000)
    monkeypatch.setattr(tokens, "LEAST_GROUP_BYTES", 0)
    for most in (1 << 20, 1000):
        monkeypatch.setattr(tokens, "TABLE_BYTES", most)
        assert list(encoder.all_ids(texts)) == [encoder.whole(t or "") for t in texts]
    assert list(encoder.all_ids([])) == []


def test_words_of_earlier_groups_are_not_encoded_again(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "LEAST_GROUP_BYTES", 0)
    monkeypatch.setattr(tokens, "KEPT_WORDS", 0)
    encoder, text = TextEncoder(tokenizer), " ".join(["start", *words(4, 500)])
    first = list(encoder.all_ids([text]))
    encoder.forget()
    assert list(encoder.all_ids([text])) == first
    assert not encoder.words


def test_archives_give_back_all_payloads(spark, scratch_dir):
    long = "<p>" + "é long page " * 20_000
    pages = [(5, "http://a.org/x y", long), (2, "http://b.org", long), (3, None, None), (4, "u", "short"), (6, "u", "short")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(9)  # some partitions stay empty
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(df, f"{scratch_dir}/warc"), with_payload=True).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        2: ("response", None), 5: ("revisit", 2), 3: ("response", None), 4: ("response", None), 6: ("response", None)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert page_id == 5 or bytes(got[page_id].payload) == payload


def test_archives_keep_every_row_of_a_repeated_page(spark, scratch_dir):
    """Long payloads take several segments; the made-up page 1 was crawled twice unchanged, and page 2 changed in between."""
    old, new, third = ("<p>" + f"{name} page " * 20_000 for name in ("first", "other", "third"))
    pages = [(1, old), (1, old), (2, new), (2, third), (3, old), (None, new), (None, new)]
    df = spark.createDataFrame([(i, "http://a.org", html) for i, html in pages], "page_id long, url string, html string").repartition(3)
    got = warc.read_archives(warc.write_archives(df, f"{scratch_dir}/warc"), with_payload=True).collect()
    key = lambda row: (row[0] or 0, *row[1:])
    assert sorted(((r.page_id, r.payload_digest) for r in got), key=key) == sorted(
        ((i, hashlib.sha256(html.encode()).hexdigest()) for i, html in pages), key=key)
    assert [(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"] == [(3, 1)]
    assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in got if r.record_type == "response")


def test_url_rules(spark):
    urls = {"http://News.Example.org/es/a?b": ("example.org/es/", "block"), "https://x.org": (None, "allow"), "https://x.org/": ("org/", "allow"),
            "http://a.com/de/1#f": ("com/de/", "block"), "http://notexample.org/en/12": ("org/", "allow"), "no scheme": (None, "allow"), None: (None, "allow")}
    df = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    assert {r.url: (r.rule, r.verdict) for r in url_filter.judged(df, runs.URL_RULES).collect()} == urls


def test_neighbours_match_brute_force_and_skip_odd_vectors(spark):
    x = np.random.default_rng(3).normal(size=(300, 8))
    x[7] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    got = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    for q in range(0, 300, 20):
        score = (x * x[q]).sum(1)
        score[q] = -np.inf
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == np.lexsort((np.arange(300), -score))[:5].tolist()


def test_fingerprints_estimate_likeness(spark):
    """Against exact shares of common five-word shingles, for texts that agree in 0 to 100% of their words."""
    words = [f"w{i}" for i in range(4000)]
    pairs = [(i, " ".join(words[:2000]), " ".join(words[at:at + 2000])) for i, at in enumerate((0, 100, 500, 1000, 2000))]
    pairs += [(5, None, " \n"), (6, "", "two words"), (7, "Two  Words", "two words"), (7, "Two  Words", "two words")]
    got = fingerprints.with_likeness(spark.createDataFrame(pairs, "id long, text string, near_other string").withColumnRenamed("near_other", "other")
                                     .withColumn("near_other", F.lit("clash")), "text", ["other"]).collect()
    assert len(got) == len(pairs)

    def exact(a, b):
        sets = []
        for w in ((t or "").lower().split() for t in (a, b)):
            sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
        return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0

    for row in got:
        assert row.near_other == pytest.approx(exact(row.text, row.other), abs=0.13)  # three standard errors of 128 hashes
        assert (row.text_fingerprint == row.other_fingerprint) == (exact(row.text, row.other) == 1.0)


def test_shortages_go_to_siblings_first():
    sizes = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    assert mixing.leaf_budgets(sizes, {}, 100, 1) == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50})
    assert mixing.leaf_budgets(sizes, {("a",): 3.0}, 200, 1) == pytest.approx({("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 90})


def test_mixing_keeps_to_budgets(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x" * 40).alias("text"), F.when(F.col("id") < 1000, "a").alias("source"))
    got = mixing.mixed(df, {"source": F.col("source")}, {}).groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in got} == {"a": 1500, None: 1500}


def test_unknown_languages_keep_to_their_share(spark):
    """A third of the documents have no listed language; all have ten tokens."""
    langs = ["en"] * 300 + ["de"] * 100 + ["fr"] * 100 + ["es"] * 100 + [None] * 200 + ["it"] * 50 + ["pl"] * 50
    df = spark.createDataFrame([(i, "x" * 40, lang, "s") for i, lang in enumerate(langs)], "doc_id long, text string, lang string, source string")
    drawn = [r.lang for r in mixing.mixed(df, runs.mix_levels(), runs.MIX_WEIGHTS).collect()]
    listed = {lang: drawn.count(lang) for lang in ("en", "de", "fr", "es")}
    whole = 900 / 1.05
    assert listed == pytest.approx({"en": 0.55 * whole, "de": 0.15 * whole, "fr": 0.15 * whole, "es": 0.15 * whole}, abs=1.1)
    assert len(drawn) - sum(listed.values()) == pytest.approx(0.05 * whole, abs=1.1)


def test_mixed_query_returns_whole_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    got = runs.mixed_documents(spark, f"{data_root}/sf0.001")
    assert got.columns == [*documents.columns, "domain", "tokens", "epoch"]
    assert got.count() and not got.select(documents.columns).subtract(documents).count()


def test_quality_and_language_on_held_out_rows(spark, data_root):
    base = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality")
    right = runs.quality_scores(spark, base).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.93
    known = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    right = runs.document_languages(spark, base).where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_foreign_languages_are_rejected_and_clean_texts_stay(spark, data_root):
    """The Italian and Polish texts are made up for the test, and so is the junk with a wrong language."""
    foreign = ["La mattina presto il mercato si riempie di gente che cerca verdure fresche, formaggi e pane appena sfornato. I venditori gridano "
               "i prezzi e scherzano con i clienti abituali, mentre i bambini corrono tra le bancarelle. Verso mezzogiorno la piazza si svuota. ",
               "Wczesnym rankiem rynek wypełnia się ludźmi, którzy szukają świeżych warzyw, serów i chleba prosto z pieca. Sprzedawcy wykrzykują "
               "ceny i żartują ze stałymi klientami, a dzieci biegają między straganami. Około południa plac pustoszeje. "]
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang").toPandas()
    held = known.doc_id.map(is_held_out)
    junk = ["zqxj wvkq " * n for n in (10, 50, 200, 1000)]
    model = language.fit([*known.text[~held], *junk], [*known.lang[~held], *["en"] * len(junk)])
    rows = [("foreign", (text * 10)[:n]) for text in foreign for n in (120, 250, 400, 1600)] + [("clean", t) for t in known.text[held]]
    got = language.with_language(spark.createDataFrame(rows, "kind string, text string"), model).toPandas()
    assert got.rejected[got.kind == "foreign"].all()
    assert got.rejected[got.kind == "clean"].mean() < 0.01


def test_quality_curve_of_hardly_overlapping_classes():
    """Made-up features (hundredths) on which undamped Newton steps run away to a useless curve."""
    bad = [(14, -129), (-3, -51), (-2, -337), (-29, -231), (-1, -309), (-32, -221), (-30, -236), (-1, -304)]
    good = [(11, -61), (-10, 36), (11, -59), (9, -61)]
    x = np.array([(1, d / 100, s / 100, (s / 100) ** 2) for d, s in bad + good])
    y = np.repeat([0.0, 1.0], [len(bad), len(good)])
    beta = quality._logistic(x, y, np.where(y == 1, 6.0, 1.0))
    assert ((x @ beta > 0) == y).all()


def test_quality_is_learned_from_the_end_of_long_texts():
    """Made-up texts that differ in quality only after their first 10,000 characters."""
    good, bad = words(31, 60), words(32, 60)

    def text(seed: int, marks: list[str]) -> str:
        pick = random.Random(seed)
        return " ".join(words(seed, 2500))[:10_000] + "\n" + " ".join(pick.choice(marks) for _ in range(1500))

    model = quality.fit([text(100 + i, (bad, good)[i % 2]) for i in range(80)], [i % 2 for i in range(80)])
    sizes = quality._Sizes(model.good, model.bad)
    right = [(np.dot(sizes.features(text(500 + i, (bad, good)[i % 2])), model.weights) > 0) == bool(i % 2) for i in range(30)]
    assert all(right)


def test_models_without_examples(docs):
    scored = quality.with_quality(docs, quality.fit([], [])).collect()
    assert {r.score for r in scored if r.text} == {0.5} and {r.score for r in scored if not r.text} == {0.0}
    assert {r.lang_pred for r in language.with_language(docs, language.fit([], [])).collect()} == {"und"}
