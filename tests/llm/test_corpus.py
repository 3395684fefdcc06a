"""Corpus operators against brute force, round trips and held-out labels.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dropsight.llm import queries
from dropsight.llm.bpe import WordBpe, encode_texts
from dropsight.llm.exact_dedup import CuckooIndex, exact_duplicates, text_digest, update_index
from dropsight.llm.language import EVIDENCE, SMOOTHING, identify_languages, pair_profiles
from dropsight.llm.letters import pair_counts
from dropsight.llm.linking import connected_components
from dropsight.llm.main_text import content_side, main_texts, page_text
from dropsight.llm.minhash import near_duplicates
from dropsight.llm.packing import fullest_window, pack_documents, plan_windows, tokenized_pieces
from dropsight.llm.quality import quality_scores
from dropsight.llm.toxicity import fit_field, toxicity_scores
from dropsight.llm import vector_links
from dropsight.llm.vector_links import CoverTree, Groups, close_pairs, linked_vectors

DOCS = "doc_id long, text string, digest string, node long"
ODD_TEXTS = [None, "", " \n\t ", "one", "One", "it's ΑΣ <|endoftext|> x", "é" * 3000, "a b c d e f", "A b c d E f"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, long and repeated texts, a null id, and columns whose names the operators use."""
    rows = [(n, text, "x", 7) for n, text in enumerate(ODD_TEXTS)] + [(None, "one", None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_cuckoo_index_inserts_deletes_and_grows():
    index = CuckooIndex(buckets=2)
    digests = [hashlib.sha256(str(n).encode()).digest() for n in range(5000)]
    for n, digest in enumerate(digests):
        index.insert(digest, n)
    index.insert(digests[3], 9000)
    assert all(d in index for d in digests) and len(index) == 5000
    assert all(index.delete(d) for d in digests[:1000]) and not index.delete(digests[0])
    assert not any(d in index for d in digests[:1000]) and all(d in index for d in digests[1000:])
    assert len(index.entries()) == 4000


def test_exact_duplicates_and_index_updates(spark, odd_docs):
    found = {r["doc_id"]: r for r in exact_duplicates(odd_docs).collect()}
    assert (found[0]["keep_id"], found[0]["group_size"], found[1]["kept"]) == (1, 2, True)
    assert (found[3]["keep_id"], found[3]["group_size"], found[None]["kept"]) == (4, 3, False)
    assert found[8]["text_sha256"] == hashlib.sha256(b"a b c d e f").hexdigest()
    assert exact_duplicates(odd_docs.limit(0)).count() == 0
    rows = odd_docs.where("doc_id in (3, 7)").select(
        text_digest(F.col("text")).alias("digest"), F.col("doc_id").alias("keep_id"))
    index = update_index(rows)
    left = update_index(rows.limit(0), index, withdrawn=rows.where("keep_id = 3").select("digest"))
    assert [r["keep_id"] for r in left.collect()] == [7]


def test_encoding_equals_the_library(spark, odd_docs):
    path = queries.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    draw = random.Random(3)
    texts = ["".join(draw.choice("theingaorsé'1 !\n") for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        odd_docs.where("doc_id is not null").select((F.col("doc_id") + 1000).alias("doc_id"), "text"))
    by_id = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in encode_texts(docs, path).collect():
        ids = library.encode(by_id[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_latin_words_are_encoded_without_the_library_rules(monkeypatch):
    """Made-up words with capitals, accents and marks give the library's ids at less work."""
    path = queries.tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    library = Tokenizer.from_file(path)
    draw = random.Random(4)
    latin = [chr(n) for n in (*range(33, 127), *range(192, 256)) if n not in (215, 247)]
    texts = ["".join(draw.choice((*latin, *"   aeinrst'")) for _ in range(80)) for _ in range(400)]
    monkeypatch.setattr(bpe, "_normalize", None)
    ids, decoded = bpe.encode_column(pa.array(texts))
    for text, found, back in zip(texts, ids.to_pylist(), decoded.to_pylist(), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found, "<u4").tolist() == expected
        assert back == library.decode(expected, skip_special_tokens=False)


def test_packing_places_every_id_once(spark, odd_docs):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    draw = random.Random(5)
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").unionByName(
        spark.createDataFrame([(100 + n, "ab " * draw.randint(0, 90)) for n in range(200)],
                              "doc_id long, text string"))
    rows = pack_documents(docs, path, capacity=64).collect()
    library = Tokenizer.from_file(path)
    pieces, windows = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in docs.collect():
        ids = b"".join(part for _, part in sorted(pieces[r["doc_id"]]))
        assert np.frombuffer(ids, "<u4").tolist() == [
            *library.encode(r["text"] or "", add_special_tokens=False).ids, 0]
    assert sorted(windows) == list(range(len(windows)))
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 64 or at & (at - 1) == 0
    assert pack_documents(docs.limit(0), path).count() == 0


def test_pieces_take_two_bytes_an_id(spark):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "two words " * 50), (2, None)], "doc_id long, text string")
    pieces = tokenized_pieces(docs, path, 64, "doc_id", "text").collect()
    assert len(pieces) > 2 and all(len(p["ids"]) == 2 * p["length"] for p in pieces)


def test_gaps_cut_few_pieces():
    draw = random.Random(3)
    counts = Counter(draw.randint(20, 1023) for _ in range(3000))
    plan = plan_windows(counts, 1024)
    filled, cut = Counter(), 0
    for length, count in counts.items():
        for n in range(count):
            parts = plan.places(length, n)
            cut += len(parts) > 1
            assert sum(size for *_, size in parts) == length
            filled.update({window: size for window, _, _, size in parts})
    assert sorted(filled) == list(range(len(filled)))
    assert sum(size < 1024 for size in filled.values()) <= 10 and cut < 300


def test_fullest_window_is_the_best_multiset():
    chosen = fullest_window({7: 1, 5: 1, 4: 2}, 15)
    assert sum(k * n for k, n in chosen.items()) == 15


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    draw = random.Random(1)
    words = [f"w{n}" for n in range(500)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = draw.choices(words, k=120)
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(120)] = draw.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a").replace("E", "e")
                            .replace("O", "o"))
        sets.append({tuple(tokens[k:k + 4]) for k in range(max(len(tokens) - 3, min(len(tokens), 1)))})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in near_duplicates(docs, size=4).collect()}
    assert [found[n]["component_id"] for n in range(len(texts))] == group
    assert [found[n]["n_shingles"] for n in range(len(texts))] == [len(s) for s in sets]


def test_long_chains_are_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges).collect()
    assert len(found) == 301 and {r["component"] for r in found} == {0}


def test_a_dense_group_gives_fewer_edges_than_vectors():
    draw = np.random.default_rng(5)
    near = draw.normal(size=64) + draw.normal(size=(4000, 64)) * 0.09
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    begun = time.process_time()
    tree, groups, links = CoverTree(near), Groups(len(near)), 0
    for i, j in close_pairs(tree, tree, 0.98):
        links += len(i)
        groups.join(i, j)
    assert time.process_time() - begun < 10
    close = near @ near.T >= 0.98
    assert links == close.sum() > 4_000_000
    assert len(groups.edges) == len(near) - len(set(groups.group)) < 4000
    # Linked points share a group.
    assert all((groups.group[row] == own).all() for row, own in zip(close, groups.group, strict=True)
               for row in [np.flatnonzero(row)])


def test_vector_links_over_several_chunks(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CHUNK", 100)
    draw = np.random.default_rng(6)
    base = draw.normal(size=(40, 12))
    vectors = np.vstack([base + draw.normal(size=base.shape) * 0.1 for _ in range(20)])
    # Odd rows: no id, and columns named like the operator's own.
    rows = [(n, v.tolist(), 0, 1, "x") for n, v in enumerate(vectors)] + [(None, vectors[0].tolist(), 0, 1, "x")]
    schema = "vec_id long, embedding array<double>, label int, node int, component string"
    found = linked_vectors(spark.createDataFrame(rows, schema)).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.98
    reached = np.arange(len(vectors))
    while True:
        lower = np.where(links, reached, len(vectors)).min(axis=1)
        if (lower == reached).all():
            break
        reached = lower
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found}
    assert got.pop(None) == (0, None)
    assert got == {n: (int(links[n].sum()) - 1, int(reached[n])) for n in range(len(vectors))}
    assert linked_vectors(spark.createDataFrame([], schema)).count() == 0


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(20, 8))
    vectors = np.vstack([base + draw.normal(size=base.shape) * 0.07 for _ in range(6)])
    rows = [(n, v.tolist(), int(n % 2)) for n, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows += [(1000 + n, v, 1) for n, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    found = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 2
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert links.sum() > len(vectors)
    assert [found[n]["n_links"] for n in range(len(vectors))] == (links.sum(axis=1) - 1).tolist()
    assert all(found[n]["n_links"] == 0 and found[n]["kept"] for n in found if n >= 1000)


def test_page_text_keeps_the_article_only():
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><article><h1>Head &amp; line</h1>"
            "<p><b>First\n part.<br><p>Of.</p><div class='ad'>Buy now, buy here, buy today.</div>"
            "<p>Second part of the story.</p></article><section class=comments><p>I disagree with all of this."
            "</p></section><footer>&copy; me</footer><script>var t='</p>';</script></body></html>")
    assert page_text(page) == "Head & line\nFirst part.\nOf.\nSecond part of the story."
    assert page_text("") == page_text("<nav>Menu</nav>") == ""


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article>{}</article></body>",
    "<body class=sidebar><article class='post comments-open comments'>{}</article></body>",
    "<div class='overflow-hidden'><article>{}</article></div>",
    "<div class='page' aria-hidden=false><div id=overlay><article>{}</article></div></div>",
    "<div class=widget>{}</div>",
])
def test_layout_names_do_not_hide_the_article(page):
    story = "The river rose by a metre in one night, and the people of the village moved to the hill. " * 4
    furniture = "<div class=sidebar><a href=x>More</a></div><p hidden>Secret</p><p style='display:none'>Gone</p>"
    assert page_text(page.format(f"<p>{story}</p>") + furniture) == story.strip()


STORY = "The river rose by a metre in one night, and the people of the village moved to the hill. " * 4
REMARK = "I was there that night too, and what I remember most is the sound of the water in the dark. " * 5


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><article><p>{}</p></article>",
    "<form action=x><div class=wrap><article><p>{}</p></article></div></form>",
    "<form><h1 hidden></h1><div><p>{}</p></div></form>",
    "<article><p>{}</p><div class=comments><p>@</p></div></article>",
    "<article><p>{}</p></article><ol class=comment-list><li><article class=comment>@</article></ol>",
    "<article><p>{}</p><div class=sidebar>@</div><div class='ad'>@</div></article>",
    "<div class=cookie-banner>@</div><main><div class=entry-header></div><p>{}</p></main>",
    "<article><p title=it's>{}</p></article>",
    "<article><p class=\"a\"\">{}</p></article>",
    "<article><p data-x='a>b' title = \"x > y\">{}</p><button>@</button></article>",
])
def test_articles_stay_and_furniture_goes(page):
    assert page_text(page.replace("@", REMARK).replace("{}", STORY)) == STORY.strip()


def test_a_short_page_keeps_its_paragraph():
    assert page_text("<nav><a href=x>Home</a></nav><p>Closed today.</p><footer>Us</footer>") == "Closed today."


@pytest.mark.parametrize("page", [
    "<p title=\"x>word " * 50_000, "<b>word <div>more</div>" * 40_000, "<p>" + "<a href=x>link</a> word<p>" * 30_000,
    "".join(f"<p>{'word ' * (n % 40)}<p><a href=x>link {n}</a>" for n in range(9_000)), "<!-- x " * 100_000,
    "</div>" * 100_000 + "<div>" * 50_000,
])
def test_bad_markup_takes_linear_time(page):
    begin = time.process_time()
    page_text(page)
    # Generous for slow machines; square time would take minutes.
    assert time.process_time() - begin < 20


def test_main_texts_of_odd_pages(spark):
    pages = spark.createDataFrame(
        [(1, f"<article>{STORY}</article>", "old"), (1, f"<article>{STORY}</article>", "old"), (2, None, "old"),
         (None, "", "old"), (3, "<nav>Menu</nav>", None)], "page_id long, html string, text string")
    found = [tuple(r) for r in main_texts(pages).select("page_id", "text").collect()]
    assert sorted(found, key=str) == sorted(
        [(1, STORY.strip()), (1, STORY.strip()), (2, ""), (None, ""), (3, "")], key=str)
    assert main_texts(pages.limit(0)).collect() == []


def test_labelling_is_a_minimum_cut():
    draw = random.Random(4)
    for _ in range(60):
        worth = [draw.uniform(-3, 3) for _ in range(7)]
        edges = [(a, a + 1, draw.uniform(0, 2)) for a in range(6)] + [(0, 5, 1.0)]

        def cost(sides: list[bool], worth=worth, edges=edges) -> float:
            return (sum(max(-w, 0) if s else max(w, 0) for w, s in zip(worth, sides, strict=True))
                    + sum(c for a, b, c in edges if sides[a] != sides[b]))
        best = min(cost([bool(n >> k & 1) for k in range(7)]) for n in range(128))
        assert cost(content_side(worth, edges)) == pytest.approx(best)


def test_language_evidence_settles_short_texts(spark):
    rows = [(n, "the thing that is with them", "en", "uk", "a.uk", "x.a.uk") for n in range(30)]
    rows += [(100 + n, "der die und das nicht", "de", "de", "b.de", "y.b.de") for n in range(30)]
    rows += [(200, None, None, "de", "b.de", "y.b.de"), (201, "", None, None, None, None)]
    found = {r["id"]: r["language"] for r in identify_languages(spark.createDataFrame(
        rows, "id long, text string, declared string, suffix string, domain string, host string")).collect()}
    assert (found[0], found[100], found[200]) == ("en", "de", "de") and len(found) == 62


def test_posteriors_equal_a_plain_computation(spark):
    """A table of few rows, one of its languages declared once."""
    texts = ["the thing that is with them", "the other thing in this house", "der die und das nicht",
             "questa mattina siamo usciti", "the end", "", "die stadt und das haus " * 5_000]
    declared = ["en", "en", "de", "it", None, None, "de"]
    hosts = ["a.x", "a.x", "b.y", "c.y", "a.x", "b.y", None]
    rows = [(n, t, d, h and h[-1], h, h, "clash") for n, (t, d, h) in
            enumerate(zip(texts, declared, hosts, strict=True))]
    found = {r["id"]: r for r in identify_languages(spark.createDataFrame(
        rows, "id long, text string, declared string, suffix string, domain string, host string, "
              "language string")).collect()}
    names = ["de", "en", "it", "other"]
    counts = np.vstack(list(pair_counts(pa.array(texts)))).astype(float)
    weights = np.log(pair_profiles(np.array(
        [counts[[d == name for d in declared]].sum(axis=0) for name in names[:3]])))
    size = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    like = counts @ weights.T * np.minimum(EVIDENCE / size, 1)
    chance = np.exp(like - like.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    share = (chance.sum(axis=0) + 1) / (chance.sum() + 4)
    for n, row in enumerate(rows):
        others = {at: np.maximum(sum(chance[m] for m in range(len(rows)) if rows[m][at] == row[at]) - chance[n], 0)
                  if row[at] else np.zeros(4) for at in range(2, 6)}
        prior = share
        for at in (4, 5):
            prior = (others[at] + SMOOTHING * prior) / (others[at].sum() + SMOOTHING)
        logs = like[n] + np.log(prior)
        for at in (2, 3):
            if row[at]:
                logs = logs + np.log((others[at] + 0.5) / (share * (chance.sum() + 1)))
        posterior = np.exp(logs - logs.max())
        posterior /= posterior.sum()
        assert found[n]["probability"] == pytest.approx(posterior.max(), rel=1e-6)
        assert found[n]["language"] == names[int(posterior.argmax())]


def test_rare_languages_are_named_and_kept(spark):
    rows = [(n, "the thing that is with them and the others in this house", "en") for n in range(3000)]
    rows += [(5000 + n, "questa mattina siamo usciti di casa con gli amici", "it") for n in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit("s"))
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert {5000, 5001, 5002} <= kept and len(kept) == len(rows)
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").collect() == []


def test_texts_in_no_declared_language_are_dropped(spark):
    known = {"en": "the thing that is with them and the others in this house",
             "de": "der die und das nicht mit einem alten haus in der stadt",
             "it": "questa mattina siamo usciti di casa con gli amici"}
    strange = ["Сегодня утром мы вышли из дома и пошли к реке", "今朝、私たちは家を出て川まで歩きました。",
               "39184 20481 99201 4471 0029 18374 55102", "#$%&*()!@ ~~^^ {}[]|| <>?:; +=-_ ,./"]
    rows = [(k * 200 + n, text, lang) for k, (lang, text) in enumerate(known.items()) for n in range(200)]
    rows += [(900, known["it"].upper(), None), *((1000 + n, text, "en") for n, text in enumerate(strange))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit("s"))
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows if r[0] < 1000}
    undeclared = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, undeclared, "").count() == len(rows)


def test_toxic_spans_lie_on_the_telling_words():
    draw = random.Random(8)
    plain = [" ".join(draw.choices([f"w{n}" for n in range(60)], k=30)) for _ in range(200)]
    texts = [f"{t[:40]} zonk {t[40:]}" if n % 2 else t for n, t in enumerate(plain)]
    field = fit_field(texts, [bool(n % 2) for n in range(200)])
    chance, spans = field.tag("w1 w2 Zonk, w3")
    assert chance > 0.7 and spans == [(6, 10)]
    assert field.tag("w1 w2 w3")[0] < 0.3 and field.tag("")[1] == []


@pytest.mark.parametrize(("score", "label", "least"),
                         [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.8)])
def test_held_out_labels_are_predicted(spark, test_data, odd_docs, score, label, least):
    docs, labels = (spark.read.parquet(f"{test_data}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = score(docs, labels).join(labels, "doc_id").where("held_out").select("score", label).collect()
    one, zero = ([r["score"] for r in rows if r[label] == k] for k in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in one for b in zero) / (len(one) * len(zero))
    assert wins >= least
    assert score(odd_docs, labels.limit(0)).count() == odd_docs.count()


def test_pipeline_ends_in_packed_sequences(spark, test_data):
    packed = corpus_pipeline.run(spark, os.path.join(test_data, "sf0.001"))
    assert packed.where("length > 1024 or offset + length > 1024").count() == 0 and packed.count() > 0
