"""Lexical search, repeated lines and periodic runs on small rows. All texts are made up for the tests."""

import hashlib
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from revlake.llm import lexical_search, line_dedup, periodic_runs


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def answer(sql: str, **tables) -> list[tuple]:
    con = duckdb.connect()
    for name, df in tables.items():
        con.register(name, df.toPandas())
    return sorted(con.execute(sql).fetchall(), key=str)


@pytest.fixture(scope="module")
def documents(spark):
    pick = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["Ébène", "x y"]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=pick.randint(1, 90))) for _ in range(300)]
    texts += [texts[0]] * 30 + ["", "?! ...", "w1 " * 5000]
    return spark.createDataFrame([(7 * i % 333, t, "clash", 5) for i, t in enumerate(texts)], "doc_id long, text string, rank string, score int").repartition(5).cache()


def test_search_equals_scoring_every_document(spark, documents):
    items = spark.createDataFrame([(1, "W1 w3, w3 w30!"), (2, "w39-w38-w37 nowhere"), (3, ""), (4, None), (5, "ébène Ébène x y"), (6, "none of these")],
                                  "item_id long, text string")
    got = lexical_search.search(documents, items)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(got) == answer(lexical_search.LEXICAL_SEARCH_SQL, documents=documents, benchmark=items)


def test_search_finds_all_results_without_a_full_list_to_start_from(spark, documents, monkeypatch):
    """With no document tried first there is no limit; no result may get lost."""
    monkeypatch.setattr(lexical_search, "TRIED", 0)
    monkeypatch.setattr(lexical_search, "ITEMS", 2)
    items = spark.createDataFrame([(i, f"w{i} w{2 * i} w{3 * i}") for i in range(5)], "item_id long, text string")
    assert rows(lexical_search.search(documents, items)) == answer(lexical_search.LEXICAL_SEARCH_SQL, documents=documents, benchmark=items)


def test_search_on_odd_rows(spark, documents):
    items = spark.createDataFrame([(1, "w1"), (1, "w1"), (1, "w2")], "item_id long, text string")
    docs = spark.createDataFrame([(5, "w1 w2 a"), (5, "w1 w2 a"), (None, "w1 w2"), (6, None), (7, "b"), (8, "c"), (9, "d"), (10, "w2 e")], "doc_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.search(docs, items).orderBy("rank").collect()] == [(1, 1, 5), (1, 2, 5), (1, 3, 10)]
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


LONG = "This notice is repeated below many pages of this site"


def test_repeated_lines_stay_in_one_document(spark):
    short, pair = "short line", LONG + " and twice in each"
    texts = [f"first {i}\n {LONG.upper()}\t\n{short}\n{pair}\n{pair}" for i in range(6)]
    texts += ["", None, "\n", f"{LONG}", f"{LONG} ", "É" + LONG, *["é" + LONG] * 4]
    docs = spark.createDataFrame([(i * 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string").repartition(4)
    got = line_dedup.without_repeated_lines(docs)
    assert sorted(got.columns) == ["doc_id", "n_dropped", "n_lines", "text"]
    digest = got.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
    assert rows(digest) == answer(line_dedup.LINE_DEDUP_SQL, documents=docs.select("doc_id", "text"))
    by_id = {r.doc_id: r for r in got.collect()}
    assert by_id[0].text == f"first 0\n{short}" and by_id[0].n_dropped == 3
    assert by_id[10].text == f"first 5\n{short}\n{pair}\n{pair}"
    assert by_id[18].text == LONG
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_of_rows_without_or_with_equal_ids(spark):
    same = [(None, LONG)] * 5 + [(3, LONG + "!"), (3, LONG + "!")] + [(None, LONG + "!")] * 3
    got = line_dedup.without_repeated_lines(spark.createDataFrame(same, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(0, LONG)] * 5 + [(3, LONG + "!")] * 2 + [(0, "")] * 3)


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs found by comparing every word with the one each possible period later."""
    least: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(12, 2 * q):
                    least.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in least.items())


def test_runs_equal_brute_force():
    pick, texts = random.Random(8), []
    for _ in range(1200):
        words = [b"%d" % pick.randrange(pick.choice([1, 2, 3, 60])) for _ in range(pick.randint(0, 150))]
        if words and pick.random() < 0.6:
            a = pick.randrange(len(words))
            p = pick.randint(1, max(1, (len(words) - a) // 2))
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(len(words))]
        texts.append(words)
    got = periodic_runs.find_runs(texts)
    expected = [(d, *run) for d, words in enumerate(texts) for run in all_runs(words)]
    assert len(expected) > 500 and list(got.itertuples(index=False, name=None)) == expected


def test_runs_of_very_long_and_odd_texts(spark):
    texts = ["again " * 200_000, None, "", " \n", "a b c d e f " * 2, "a b c d e f " * 2, "a b c d e " * 2, "x " + "p q r " * 5 + "y y"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs.with_runs(docs).collect()}
    assert {i: [tuple(x) for x in r.runs] for i, r in got.items()} == {
        0: [(0, 200_000, 1)], 1: [], 2: [], 3: [], 4: [(0, 12, 6)], 5: [(0, 12, 6)], 6: [], 7: [(1, 15, 3)]}
    assert (got[0].collapsed, got[1].collapsed, got[5].collapsed, got[7].collapsed) == ("again", "", "a b c d e f", "x p q r y y")
    assert got[7].n_words == 18
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert tuple(digests[7])[1:6] == (1, 1, 15, 3, 5000) and digests[7].runs_sha256 == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert tuple(digests[1])[1:6] == (0, None, None, None, None) and digests[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0
