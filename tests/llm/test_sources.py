"""Source mixing, URL rules and aliases, and the pipeline."""

from __future__ import annotations

import random
import time

import corpus_pipeline
from loadsmith.llm.source_mix import balance, copies_by_size, mix_sources, source_targets
from loadsmith.llm.url_aliases import RULES, declared_aliases, judge_urls


def _shares(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share the total out by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        level = (total - sum(full.values())) / max(sum(weight[s] for s in rest), 1)
        over = [s for s in rest if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in rest}
        full |= {s: most * sizes[s] for s in over}


def test_sources_meet_their_targets(spark):
    dice = random.Random(4)
    names = [None, "", "A", "a", "hot", "é", "tiny", "none"]
    rows = [(k, "w " * dice.choice((1, 3, 10, 200)), dice.choice(names[:6] + ["hot"] * 6), 1, 2) for k in range(3000)]
    rows += [(5000, "w", "tiny", 1, 2), (5001, None, "none", 1, 2), (5002, " ", "hot", 1, 2), (None, "w w", "hot", 1, 2), (7, "w w", "hot", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n int, rate int")
    found = mix_sources(docs).collect()
    sizes, taken = {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
    want = _shares(sizes)
    assert len(found) == len(rows) and all(abs(r.target - want[r.source]) < 1e-6 * max(want[r.source], 1) for r in found)
    assert all(abs(taken[s] - want[s]) <= 3 for s in want)
    key = lambda rows: sorted((r.doc_id or -1, r.size, r.taken) for r in rows)
    assert key(mix_sources(docs.repartition(7)).collect()) == key(found)
    assert mix_sources(docs.limit(0)).count() == 0


def test_rules_aliases_and_odd_urls(spark):
    # Made-up pages.
    link = '<link href="https://good.example.net/en/1" rel="canonical">'
    away = '<meta http-equiv="refresh" content="0; url=https://x.example.com/de/1">'
    pages = [
        (1, "https://a.Example.net/en/x?q", ""), (2, "https://a.example.net/fr", ""), (3, "http://example.netx/", ""), (4, None, link), (5, "nothing", away),
        (6, "https://lone.example.org/q", link), (7, "https://moved.example.org/q", away), (8, "http://moved.example.org/q#top", ""), (9, "x://NET", ""), (9, "x://NET/", None),
        (10, "https://both.example.org/", link + away.replace("/1", "/2")), (11, "ftp://a://b/c", ""),
    ]
    docs = spark.createDataFrame([(*p, "v") for p in pages], "page_id long, url string, html string, verdict string")
    rules = spark.createDataFrame(list(RULES), "verdict string, host string, path string")
    found = judge_urls(docs, declared_aliases(docs), rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict, r.by_alias) for r in found if r.page_id != 9) == [
        (1, "a.example.net", "/en/x", "example.net/en/", "allow", False),
        (2, "a.example.net", "/fr", "net/", "block", False),
        (3, "example.netx", "/", None, "allow", False),
        (4, "", "", None, "allow", False),
        (5, "", "", None, "block", True),
        (6, "lone.example.org", "/q", None, "allow", True),
        (7, "moved.example.org", "/q", None, "block", True),
        (8, "moved.example.org", "/q", None, "block", True),
        (10, "both.example.org", "/", None, "allow", True),
        (11, "a:", "//b/c", None, "allow", False),
    ]
    assert sorted((r.path, r.verdict) for r in found if r.page_id == 9) == [("", "allow"), ("/", "block")]


def test_relative_aliases_are_resolved(spark):
    # Made-up pages.
    link, away = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        ("https://example.com/x/y?q#f", away.format("/de/1"), "https://example.com/de/1"),
        ("http://a.org", link.format("//b.org/x"), "http://b.org/x"),
        ("https://a.org/x/y/z?q", link.format("../w?v=1"), "https://a.org/x/w?v=1"),
        ("https://a.org/x/y", away.format("w/./v/.."), "https://a.org/x/w/"),
        ("https://a.org", away.format("../../w"), "https://a.org/w"),
        ("https://a.org/x?q", away.format("?p=https://b.org/"), "https://a.org/x?p=https://b.org/"),
        ("nothing", away.format("/de/1"), None),
        ("https://a.org/m", away.format("mailto:x"), None),
    ]
    docs = spark.createDataFrame([(k, url, html) for k, (url, html, _) in enumerate(pages)], "page_id long, url string, html string")
    ties = {(r.a, r.b) for r in declared_aliases(docs).collect()}
    assert {(url, to) for url, _, to in pages if to} <= ties
    assert {a for a, _ in ties}.isdisjoint(url for url, _, to in pages if not to)
    rules = spark.createDataFrame(list(RULES), "verdict string, host string, path string")
    assert [(r.verdict, r.by_alias) for r in judge_urls(docs, declared_aliases(docs), rules).where("page_id = 0").collect()] == [("block", True)]


def test_mix_of_very_many_sizes(spark):
    sizes = spark.range(1, 100_001).selectExpr("'a' AS source", "id AS size", "1L AS n")
    sizes = sizes.union(spark.createDataFrame([(None, 7, 5), (None, 90_000, 1), ("b", 3, 2), ("b", 1, 4), ("c", 10**7, 100)], "source string, size long, n long"))
    targets = source_targets(sizes.selectExpr("source", "size * n AS words")).cache()
    started = time.monotonic()
    mixed = copies_by_size(sizes, balance(sizes, targets)).cache()
    assert mixed.where("copies < 0 OR copies > 3 * n").count() == 0 and mixed.count() == sizes.count()
    taken = {r[0]: r[1] for r in mixed.selectExpr("source", "size * copies AS words").groupBy("source").sum("words").collect()}
    want = {r.source: r.target for r in targets.collect()}
    assert time.monotonic() - started < 120
    # All documents of source c have the same size, so it may miss half of one; the others end within a few words.
    assert all(abs(taken[source] - want[source]) <= (10**7 / 2 if source == "c" else 8) for source in want)


def test_pipeline_decides_by_row(spark, tmp_path):
    # Made-up texts: the bad ones shout.
    dice = random.Random(1)
    word = lambda: "".join(dice.choices("aeioulnrst", k=dice.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(80))
    bad = lambda: " ".join(word().upper() + "!!" for _ in range(80))
    rows = [(k, good() if k % 4 else bad()) for k in range(400)]
    leak, shared, alone = good(), good(), good()
    want = [t for k, t in rows if k % 4] + [shared, alone]
    # Repeated rows, a clean row with the id of a bad one, and copies, bad and known texts without an id.
    rows += [rows[1], rows[1], (4, shared), (None, bad()), (None, rows[5][1]), (None, rows[6][1] + " x"), (None, leak), (7, leak + " x"), (None, alone), (None, alone)]
    spark.createDataFrame([(*r, "ab"[k % 2]) for k, r in enumerate(rows)], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(400) if k != 4], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert done.columns == ["doc_id", "text", "source", "copies", "rate"]
    assert sorted(r.text for r in done.collect()) == sorted(want)


def test_pipeline_drops_what_its_stages_find(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    done = corpus_pipeline.run(spark, sf_small)
    assert set(docs.columns) < set(done.columns)
    assert 0 < done.count() < docs.count() and done.select("text").distinct().count() == done.count()
