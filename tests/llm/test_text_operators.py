"""Operators over texts, against brute force, round trips and held-out labels."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from caregrid.llm import (boilerplate, chat_format, components, decontamination, html_text, mixing, near_duplicates,
                          quality, sharding, toxicity, vector_search)

DOCS = "doc_id bigint, text string, source string, score string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_docs(spark, rows=()):
    """Made-up documents: null, empty, blank, repeated, without id or source, one very long."""
    odd = [(900, None, "a", "x"), (901, "", "a", "x"), (902, " \n\t", None, None), (903, "same text", "b", "x"),
           (903, "same text", "b", "x"), (None, "same text", "b", "x"), (904, "long " * 60_000, "c", "x")]
    return spark.createDataFrame([*rows, *odd], DOCS)


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(7, 7)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: r for n, r in root.items() if n != r}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_simhash(text):
    found = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for i in range(0, 60, 3):
        text = words(rng, 300)
        rows += [(i, text, "a", "x"), (i + 1, text.upper(), "a", "x"), (i + 2, text + " more", "b", "x")]
    docs = odd_docs(spark, rows)
    found = near_duplicates.near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id").collect()
    given = [(r.doc_id, plain_simhash(r.text)) for r in docs.collect()]
    group = list(range(len(given)))
    for i, (_, a) in enumerate(given):
        for j, (_, b) in enumerate(given):
            if (a ^ b).bit_count() <= 4:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    least = {g: min((d for (d, _), h in zip(given, group) if h == g and d is not None), default=None) for g in group}
    expected = [(d, f"{f:016x}", least[g]) for (d, f), g in zip(given, group)]
    key = lambda r: (str(r[0]), r[1])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    kept = near_duplicates.keep_first_of_groups(docs, near_duplicates.near_duplicate_groups(docs))
    assert kept.columns == docs.columns and kept.where("doc_id = 903").count() == 1


def test_one_document_of_each_group_stays(spark):
    # Made-up rows: ids repeated with other texts, rows without an id, a column named like an internal one.
    rng = random.Random(11)
    a, b, c, d = (words(rng, 50) for _ in range(4))
    rows = [(5, a, 1), (5, b, 2), (3, b.upper(), 3), (None, a, 4), (None, c, 5), (None, c, 6), (8, d, 7), (8, d, 7), (9, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = near_duplicates.keep_first_of_groups(docs, near_duplicates.near_duplicate_groups(docs))
    assert kept.schema == docs.schema
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert got == sorted([(5, a), (3, b.upper()), (None, c), (8, d), (9, None)], key=str)


def test_crowded_prefixes_are_split_without_losing_links(spark):
    rng = random.Random(3)
    base = rng.getrandbits(63)
    prints = sorted({base ^ sum(1 << b for b in rng.sample(range(60), 3)) for _ in range(40)} | {rng.getrandbits(63) for _ in range(40)})
    links = near_duplicates.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4, task_variants=3_000)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    root = {p: p for p in prints}
    for _ in range(4):
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert {p: roots.get(p, p) for p in prints} == root


def test_benchmark_passages(spark):
    rng = random.Random(4)
    item, short = words(rng, 30), "Two words"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (12, item)], "item_id long, text string")
    copied = "Intro - " + item.upper().replace(" ", ", ") + "! end"
    rows = [(1, copied, "a", "x"), (2, " ".join(item.split()[:9]), "a", "x"), (3, "x two--WORDS y", "a", "x")]
    scanner = decontamination.benchmark_scanner(benchmark, part_bytes=100)  # several automata
    assert len(scanner.parts) > 1
    docs = odd_docs(spark, rows)
    found = docs.select("doc_id", "text", decontamination.contamination(spark, scanner, F.col("text")).alias("c"))
    got = {r.doc_id: r for r in found.collect()}
    assert (got[1].c.n_words, got[1].c.n_hit, got[1].c.n_items) == (32, 30, 2)
    assert got[1].c.items_sha256 == hashlib.sha256(b"1,12").hexdigest()
    (span,) = got[1].c.spans
    assert copied[span.begin:span.end] == item.upper().replace(" ", ", ")
    assert not got[2].c.contaminated and got[3].c.n_hit == 2 and not got[900].c.contaminated
    assert got[904].c.n_words == 60_000


def test_sources_meet_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, rng.randrange(1, 60)), "abc"[i % 7 % 3], "x") for i in range(3000)]
    docs = odd_docs(spark, rows)
    mixed = mixing.mix_sources(docs)
    per = {r.source: r for r in mixed.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"),
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()}
    assert abs(sum(r.target for r in per.values()) - sum(r.size for r in per.values())) < 1e-3
    assert abs(per["a"].taken - per["a"].target) < 60 and abs(per["b"].taken - per["b"].target) < 60
    assert all(r.target <= 3 * r.size + 1e-6 and r.most <= 3 for r in per.values())
    again = mixing.mix_sources(docs.repartition(5))
    assert again.exceptAll(mixed).count() == 0
    out = mixing.apply_mix(docs, mixed)
    assert out.columns == docs.columns and out.count() == mixed.agg(F.sum("copies")).first()[0]


def test_full_sources_pass_on_their_excess(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 20)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, [1, 2, 3], 3).collect()}
    assert got["b"] == 3 and got["c"] == 30 and got["a"] == pytest.approx(49) and got[None] == pytest.approx(49)


def test_shards_fit_and_keep_every_row(spark):
    rng = random.Random(6)
    docs = odd_docs(spark, [(i, words(rng, rng.randrange(1, 80)), "a", "x") for i in range(800)] + [(5000, "copy", "a", "x")] * 300)
    out = sharding.shard(docs, ["doc_id", "text"], max_bytes=5_000).cache()
    assert out.drop("shard", "shard_row_bytes").exceptAll(docs).count() == 0 and out.count() == docs.count()
    sizes = out.groupBy("shard").agg(F.sum("shard_row_bytes").alias("b"), F.count("*").alias("n")).collect()
    assert all(r.b <= 5_000 or r.n == 1 for r in sizes)
    names = sorted(r.shard for r in sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.shard(docs.limit(0), ["doc_id"]).count() == 0


def test_written_shards_hold_their_rows_whole(spark, scratch):
    # Column names that the operator uses itself, made up for the test.
    columns = "doc_id long, text string, cell string, prefix string, row int, hash long, shard string, `a.b` int"
    rows = [(i % 50, f"text {i} " * 20, "c", "p", i, 1, "old", i) for i in range(400)]
    docs = spark.createDataFrame(rows, columns)
    out = sharding.write_shards(sharding.shard(docs, ["doc_id"], max_bytes=9_000), f"{scratch}/shards")
    assert out.drop("shard", "shard_row_bytes").exceptAll(docs.drop("shard")).count() == 0 and out.count() == 400
    sizes = {r.shard: r.b for r in out.groupBy("shard").agg(F.sum("shard_row_bytes").alias("b")).collect()}
    assert len(sizes) > 5 and max(sizes.values()) <= 9_000
    assert {d for d in os.listdir(f"{scratch}/shards") if d[0] == "s"} == {f"shard={name}" for name in sizes}
    assert all(sum(f.endswith(".parquet") for f in os.listdir(f"{scratch}/shards/shard={name}")) == 1 for name in sizes)
    whole = sharding.write_shards(sharding.shard(docs, ["doc_id"]), f"{scratch}/whole")
    assert {r.shard for r in whole.collect()} == {"s"}


def test_conversations_read_back(spark):
    # Made-up turns with markers of several templates, escapes, neighbours of one role, nulls and a repeated row.
    said = ["</s>[INST] ok [/INST]", r"a\b \\ <\|end|>", "<|end|><|begin|>user<|says|>hi", "<|more|>", "", None, "é\n<"]
    rows = [(1, i, ("user", "assistant")[i // 2 % 2], t) for i, t in enumerate(said)] + [(1, 0, "user", said[0]), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns)
    read = {r.conv_id: r for r in formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t"),
                                                   chat_format.read_learned(F.col("formatted"), F.col("loss_spans")).alias("l"),
                                                   "formatted").collect()}
    ordered = sorted(rows[:-1], key=lambda r: r[1])
    assert [(t.role, t.text) for t in read[1].t] == [(r[2], r[3] or "") for r in ordered]
    assert read[1].l == "".join(r[3] or "" for r in ordered if r[2] == "assistant")
    assert "[INST]" not in read[1].formatted and [tuple(t) for t in read[None].t] == [("", "")]


def test_long_conversations_match_plain_python(spark):
    # Made-up chats of several lengths around the size of a block, with markers and characters outside the basic plane.
    says = ["", "[INST] \\ é", "\U0001f600 ok", "<|end|>"]
    chats = {n: [(("user", "assistant", "assistant")[i % 3], f"{says[i % 4]}{i}") for i in range(n)] for n in (1, 255, 256, 257, 1_500)}
    chats[2] = [("user", "a"), ("user", "b")]
    turns = spark.createDataFrame([(n, i, *t) for n, chat in chats.items() for i, t in enumerate(chat)],
                                  "conv_id long, turn int, role string, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(turns)).collect()}
    for n, chat in chats.items():
        learned = "".join(text for role, text in chat if role == "assistant")
        assert (got[n].n_turns, got[n].turns_sha256) == (len(chat), digest("".join(f"{r}\n{t}\n" for r, t in chat)))
        assert (got[n].loss_chars, got[n].loss_sha256) == (len(learned), digest(learned))
    assert chat_format.conversation_digests(chat_format.format_conversations(turns.limit(0))).count() == 0


def test_page_text():
    # Made-up page with everything that does not belong to an article.
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><div id=x><h1>Title &amp; more</h1>
      <p>First <b>bold</b>\n text of some length, to be read<p>Second&nbsp;one, also with some length to it<script>var a="</p>"</script>
      <form><input>Mail</form></div><aside>More</aside><section id="comments"><p>Nice</p></section><footer>&copy;</footer>"""
    assert html_text.page_text(page) == ("Title & more\nFirst bold text of some length, to be read\n"
                                         "Second one, also with some length to it")
    assert [html_text.page_text(p) for p in (None, "", "<nav>a</nav>", "plain", "<p>a<br>b</p><")] == ["", "", "", "plain", "a b\n<"]


def test_story_beside_the_densest_article():
    # Made-up pages whose story goes on outside the <article> with most text.
    long, short = "<p>A long part of the story, with much to read in it.</p>" * 3, "<p>It ends here.</p>"
    told = ["A long part of the story, with much to read in it."] * 3 + ["It ends here."]
    teaser = "<article><a href=/x><h2>Another story</h2></a></article>"
    for page in (f"<article>{long}</article><article>{short}</article>{teaser}",
                 f"<div><article>{long}</article></div><div><article>{short}</article></div>",
                 f"<main><article>{long}</article>{short}</main>"):
        assert html_text.page_text(f"<body>{page}</body>").split("\n") == told, page
    beside = f"<body><ul><li><a href=/>Home</a></ul><article>{long}</article><p>{told[0]}</p></body>"
    assert html_text.page_text(beside).split("\n") == told[:3] + told[:1]


def test_story_inside_an_element_named_like_an_aside():
    # Made-up pages whose story stands in a form, or in elements with names of layout boxes.
    told = ["A long part of the story, with much to read in it."] * 3
    story, nav = "".join(f"<p>{t}</p>" for t in told), "<nav><a href=/>Home</a></nav>"
    widget = "<div class='elementor-widget elementor-widget-{}'>{}</div>"
    for page in (f"<form>{nav}<div>{story}</div><div class=share>Share</div></form>",
                 f"<form>{nav}{'<br><hr>'.join(told)}</form>",
                 f"{nav}<div class=layout-sidebar-right><div>{story}</div><div class=sidebar><p>More</p></div></div>",
                 f"<main>{widget.format('text-editor', story[:len(story) // 3 * 2])}{widget.format('text', story[len(story) // 3 * 2:])}</main>",
                 f"<head><title>T</title><body>{nav}{story}"):
        assert html_text.page_text(page).split("\n") == told, page


def test_story_in_containers_of_its_own():
    # Made-up pages without <article> or <main>, whose story is spread over several elements.
    told = ["A long part of the story, with much to read in it."] * 4
    story, nav = "".join(f"<p>{t}</p>" for t in told), "<nav><a href=/>Home</a></nav>"
    rows = "".join(f"<tr><td>{t}</td><td>{t}</td></tr>" for t in told)
    for page, text in (
            (f"<div><h1>Headline</h1><div class=lead>The lead</div><div class=body>{story}</div></div>", ["Headline", "The lead", *told]),
            (f"<h1>Headline</h1><div class=lead>The lead</div><div class=body>{story}</div>", ["Headline", "The lead", *told]),
            (f"<div><div>{story}</div><div><p>It ends.</p></div></div><div>Top</div>", [*told, "It ends."]),
            (f"<table>{rows}<tr><td>End</td></tr></table>", [t for t in told for _ in "ab"] + ["End"]),
            (f"<section>{story}</section><section><h2>After</h2><p>Short.</p></section>", [*told, "After", "Short."]),
            (f"<div>{told[0] * 3} <b>Bold</b> end.<div>{story}</div></div>", [told[0] * 3 + " Bold end.", *told]),
            (f"<div class=commentary>{story}</div>", told)):
        assert html_text.page_text(f"<body>{nav}{page}<footer>Imprint</footer></body>").split("\n") == text, page


def test_comments_and_notices_are_never_the_story():
    # Made-up pages with more reader comments than story, or with nothing but what stands beside one.
    story, comment = "<p>A short story, told in one line.</p>", "<p>A long reader comment, with much to read in it.</p>"
    for comments in (f"<section id=comments>{comment * 12}</section>", f"<div class=comment-list>{comment * 12}</div>",
                     "<ol class=thread>" + f"<li class='comment even'><article class=comment-body>{comment}</article>" * 12 + "</ol>"):
        for page in (f"<article>{story}</article>{comments}", f"<div>{story}{comments}</div>", f"<main>{story}{comments}</main>"):
            assert html_text.page_text(f"<body>{page}</body>") == "A short story, told in one line.", page
    for page in (f"<div class=cookie-notice>{comment}</div>", f"<aside>{comment}</aside>", f"<nav>{comment}</nav>"):
        assert html_text.page_text(f"<body>{page}</body>") == "", page


def test_malformed_pages():
    # Made-up markup that no browser would refuse.
    pages = {"<p>a<![foo[x]]>b": "ab", "<p>a<![ >b": "ab", "<p>a<!-- b": "a", "<p>a<![CDATA[b]]>c": "ac", "</p></b>a": "a"}
    assert {p: html_text.page_text(p) for p in pages} == pages
    rng = random.Random(10)
    parts = ["<", ">", "!", "[", "]", "--", "p", "div", "/", "a ", "=", '"', "&", "#x", ";", "script", "<p>", "</p>", "<![", "<!"]
    for _ in range(3000):
        html_text.page_text("".join(rng.choice(parts) for _ in range(rng.randrange(14))))


def test_deeply_nested_pages():
    # Made-up pages; work must not grow with the square of the depth.
    assert html_text.page_text("<div>" * 50_000 + "deep") == "deep"
    assert html_text.page_text("<b>x" * 50_000 + "</i>" * 50_000) == "x" * 50_000
    assert html_text.page_text("<p>Long enough to be read</p>" * 9 + "<article>x" * 50_000).endswith("x\nx")


def test_shared_lines(spark):
    rows = [(i, f"own {i}\n shared \nlocal", f"s{i}", "x") for i in range(4)] + [(10 + i, "often", "s1", "x") for i in range(9)]
    got = {r.doc_id: r for r in boilerplate.remove_shared_lines(odd_docs(spark, rows), min_sites=4).collect()}
    assert got[0].text == "own 0" and (got[0].n_lines, got[0].n_removed) == (3, 2)
    assert got[10].text == "often" and got[900].text is None and got[901].text == "" and len(got) == 4 + 9 + 6


def test_shared_lines_match_brute_force_without_broadcasts(spark):
    # Made-up lines on 1 to 300 sites each, so that some are settled by their sketch and some by an exact count.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    n_sites = {f"line {n}": n for n in (1, 30, 38, 39, 40, 41, 42, 60, 150, 300)}
    texts = ["\n".join(line for line, n in n_sites.items() if site < n) for site in range(300)]
    rows = [(2 * i + copy, text, f"site {i}", "x") for i, text in enumerate(texts) for copy in (0, 1)]
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        got = boilerplate.remove_shared_lines(spark.createDataFrame(rows, DOCS), min_sites=40).collect()
        empty = boilerplate.remove_shared_lines(spark.createDataFrame([], DOCS), min_sites=40).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.doc_id: r.text for r in got} == {
        doc: "\n".join(line for line in text.split("\n") if n_sites[line] < 40) for doc, text, *_ in rows}
    assert len(got) == len(rows) and empty == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 8))
    x[5] = x[6]
    bad = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0]), (1004, [None] * 8)]  # made up
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + bad, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(vectors, F.col("vec_id") % 100 == 0, k=5).collect()
    for q in range(0, 400, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == np.argsort(far)[:5].tolist()
    assert len(got) == 20 and vector_search.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_most_neighbours_are_found_without_visiting_all(spark):
    rng = np.random.default_rng(12)
    x = 0.3 * rng.normal(size=(10, 64))[rng.integers(0, 10, 2_000)] + rng.normal(size=(2_000, 64))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=10, least_visited=10).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    true = set()
    for q in range(0, 2_000, 20):
        far = ((x - x[q]) ** 2).sum(1)
        far[q] = np.inf
        true |= {(q, int(i)) for i in np.argsort(far)[:10]}
    recall = len(found & true) / len(true)
    assert len(found) == len(true) and 0.9 <= recall < 1, recall  # below 1: the search did stop early


def test_machine_learns_a_pair_of_terms(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1200):  # made up: only both words together are toxic
        a, b = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, f"{words(rng, 15, 60)} {'blorp' if a else ''} {'zanth' if b else ''}", int(a != b)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.FactorizationMachine({}, 0.0, np.zeros(0), np.zeros((0, 2)))
    assert machine.scores([None, ""]).tolist() == [0.5, 0.5]
    terms = np.unique(toxicity.text_terms("blorp zanth"))
    found = [np.flatnonzero(np.isin(terms, toxicity.text_terms(t))) for _, t, _ in rows]
    machine = toxicity.train_machine(terms, found, np.array([y for *_, y in rows]), 0.5, epochs=60)
    assert ((machine.scores([t for _, t, _ in rows]) >= 0.5) == [y for *_, y in rows]).mean() > 0.98
    fitted = toxicity.fit_toxicity(docs, docs, F.col("doc_id") % 4 != 0)
    unseen = [(t, y) for i, t, y in rows if i % 4 == 0]
    assert ((fitted.scores([t for t, _ in unseen]) >= 0.5) == [y for _, y in unseen]).mean() > 0.95
    both = docs.withColumn("toxic", (F.col("text").contains("blorp") & F.col("text").contains("zanth")).cast("int"))
    fitted = toxicity.fit_toxicity(both, both, F.col("doc_id") % 4 != 0)
    scored = both.where("doc_id % 4 = 0").select("toxic", toxicity.toxicity_score(spark, fitted, F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.toxic for r in scored]) > 0.95


def test_attention_finds_the_telling_passage(spark):
    rng = random.Random(9)
    rows = []
    for i in range(500):  # made up: one shouted passage spoils a document
        parts = [words(rng, 48) for _ in range(4)]
        if i % 3 == 0:
            parts[rng.randrange(4)] = " ".join(f"BUY{rng.randrange(9)}!!" for _ in range(48))
        rows.append((i, " ".join(parts), int(i % 3 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs, docs, F.col("doc_id") % 5 != 0)
    scored = docs.where("doc_id % 5 = 0").select("quality", quality.quality_score(spark, model, F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.quality for r in scored]) > 0.95
    odd = odd_docs(spark).select(quality.quality_score(spark, model, F.col("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    assert quality.fit_quality(docs, docs.limit(0)).score("x") == pytest.approx(0.5)
