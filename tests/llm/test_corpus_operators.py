"""The corpus operators against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from amity.llm import (
    decontamination,
    language_model,
    main_text,
    mixing,
    quality,
    sharding,
    shingle_join,
    token_files,
    url_filter,
    vector_links,
)

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, source string, Text_2 string"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Random prose with near copies, exact copies, and missing, empty, blank and very long texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    for text in texts[:15]:
        near = text.split(" ")
        near[len(near) // 2] = "changed"
        texts += [" ".join(near), text]
    texts += [None, None, "", " \n\t", "word", "word", " ".join(rng.choices(vocabulary, k=30_000))]
    return [(i, t, [None, "a", "b", "a"][i % 4], "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def plain_groups(rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("width,percent,task_shingles", [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 80, 50)])
def test_jaccard_groups(docs, rows, width, percent, task_shingles):
    found = shingle_join.jaccard_groups(docs, width, percent, task_shingles).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == plain_groups(rows, width, percent)


def test_large_region_is_split_by_pivots():
    rng = np.random.default_rng(0)
    sets = []
    for _ in range(12):
        base = np.unique(rng.integers(0, 1 << 40, 60).astype(np.uint64))
        sets += [np.unique(np.append(base[rng.random(len(base)) > 0.04], rng.integers(0, 99))) for _ in range(20)]
    groups = shingle_join.Cluster(sets, 80).join()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            assert 100 * both < 80 * (len(a) + len(b) - both) or groups[i] == groups[j]


def test_mix_reaches_its_targets(docs, rows):
    plan = mixing.mix_plan(docs, mixing.cyclic_weights(docs), block_words=64, shards=3)
    found = plan.withColumn("taken", mixing.words_taken()).collect()
    sizes = {i: len(words(t)) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in found} == sizes
    assert all(r.taken <= 2 * r["size"] for r in found)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert abs(sum(r.taken for r in found if r.source == source) - target) <= 1
    mixed = mixing.mixed_documents(docs, plan)
    assert mixed.agg(F.sum(mixing.word_count())).first()[0] == sum(r.taken for r in found)
    assert set(docs.columns) < set(mixed.columns)


def test_hypergeometric_draw(spark):
    draws = spark.range(4000).select(mixing._hypergeometric(
        F.lit(50).cast("bigint"), F.lit(20).cast("bigint"), F.lit(10).cast("bigint"), (F.col("id") + 0.5) / 4000).alias("x"))
    mean, variance = draws.agg(F.avg("x"), F.var_pop("x")).first()
    assert mean == pytest.approx(4.0, abs=0.01)
    assert variance == pytest.approx(10 * 0.4 * 0.6 * 40 / 49, abs=0.02)


def test_shards_are_even_and_gapless(spark, scratch_dir):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int")))
                                    .otherwise("copied text").alias("text"))
    found = sharding.shard_places(docs, 8, f"{scratch_dir}/map").toPandas()
    loads = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and len(loads) == 8 and loads.max() <= 1.05 * loads.min()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_tokens_survive_a_round_trip(spark, docs, rows, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, path, 2, f"{scratch_dir}/tokens")
    found = {r.doc_id: r for r in token_files.read_tokens(spark, f"{scratch_dir}/tokens").collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i].start, found[i].n_tokens, found[i].tokens) == (start, len(ids), ids)
        start += len(ids)


def test_word_by_word_encoding_equals_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    texts = ["", " ", "  ", " a", "a ", "a  b", "x\n y", "a \n b", "don't", "a  b", "<|endoftext|> a", "é\n\n ü\t x", "a" * 99 + " b",
             "a \u00a0 \u00a0 b", "a\u00a0 b \u00a0c", "a \n \n b", "a\n ", "a\u3000 \tb"]
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_a_full_word_store_keeps_frequent_words(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    learned, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "KEPT", 100)
    monkeypatch.setattr(encoder, "_learn", lambda new: learned.extend(new) or learn(new))
    for batch in range(5):
        # Made-up words: one in every batch, many in one only, and a long one.
        text = " ".join(["start", "often", "x" * 60, *(f"w{batch}n{i}" for i in range(150))])
        assert encoder.encode([text]) == encoder._ids([text])
        assert len(encoder.words) <= 100 + 151 and "x" * 60 not in encoder.words
    assert learned.count("often") == 1


def test_leaks_are_found_with_edits(spark, docs, rows):
    rng = random.Random(1)
    passage = "".join(rng.choices("abcdefgh ", k=150)).strip()
    edited = passage[:40] + "zz" + passage[43:90] + passage[92:]
    planted = [(900, "some text " + passage.upper().replace(" ", "\n") + " more"), (901, edited), (902, passage[:60])]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, "short"), (4, "never seen " * 9)], "item_id long, text string")
    found = decontamination.contaminated(more, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(900, 1), (901, 1)}
    assert {r.doc_id: r.edits for r in found}[900] == 0
    assert decontamination.without_leaks(more, benchmark).count() == len(rows) + 1


def test_quality_is_learnt(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices(["the", "of", "and", "river", "stone", "light"], k=40)) for _ in range(150)]
    texts = good + [t.upper().replace(" ", "!! ") for t in good]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(998, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.scored(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i < 150) for i in range(1, 300, 2)) >= 145


def test_url_rules_and_templates(spark):
    urls = {1: "http://A.Com/x", 2: "https://m.example.com/en/1", 3: "https://www.example.com/en/1?q", 4: "x", 5: None, 6: "http://b.com"}
    bad = {100 + i: f"http://s.org/spam/{i}" for i in range(60)}
    fine = {300 + i: f"http://s.org/news/{i}" for i in range(60)}
    pages = spark.createDataFrame(list((urls | bad | fine).items()), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in [*bad, *fine] if i % 2], "page_id long, bad int")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    found = {r.page_id: r for r in url_filter.judged(pages, labels, rules).collect()}
    assert (found[1].host, found[1].path, found[1].rule) == ("a.com", "/x", "com/")
    assert [found[i].verdict for i in (1, 2, 3)] == ["allow", "block", "allow"]
    assert (found[4].host, found[5].path, found[6].rule) == ("", "", None)
    assert {found[i].verdict for i in bad} == {"block"} and {found[i].verdict for i in fine} == {"allow"}


@pytest.mark.parametrize("part_bytes,batch_tokens", [(16 << 20, 1_000_000), (1 << 14, 500), (1 << 14, 1_000_000), (16 << 20, 1)])
def test_language_model_equals_plain_counts(docs, rows, part_bytes, batch_tokens):
    import math
    from collections import Counter

    found = {r.doc_id: r for r in language_model.language_scores(docs, F.col("doc_id") % 3 > 0, part_bytes, batch_tokens).collect()}
    tokens = {i: [*words(t), "\0"] for i, t, *_ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    scale = math.log10(sum(counts.values()) + len(counts) + 1)
    for i, ws in tokens.items():
        assert (found[i].n_tokens, found[i].n_known) == (len(ws), sum(w in counts for w in ws))
        assert found[i].base_score == pytest.approx(sum(math.log10(counts[w] + 1) - scale for w in ws))
    pairs = Counter(p for i, ws in tokens.items() if i % 3 for p in zip(ws, ws[1:]))
    followers = Counter(h for h, _ in pairs)
    for i, ws in tokens.items():
        score = math.log10(counts[ws[0]] + 1) - scale
        for h, w in zip(ws, ws[1:]):
            single = (counts[w] + 1) / 10 ** scale
            score += math.log10((max(pairs[h, w] - 0.75, 0) + 0.75 * followers[h] * single) / counts[h] if followers[h] else single)
        # Bigrams are rounded to a byte.
        assert found[i].score == pytest.approx(score, abs=0.024 * len(ws) + 1e-6)
        assert found[i].score < 0


def test_language_model_scores_do_not_depend_on_its_parts(docs):
    one, many = ({r.doc_id: r.score for r in language_model.language_scores(docs, F.col("doc_id") % 2 > 0, size).collect()} for size in (1 << 30, 1 << 12))
    assert one == pytest.approx(many, rel=1e-12)


def test_vector_groups(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    near = base[:10] + rng.normal(size=(10, 16)) * 0.05
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:5]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, [2.0] * 3]
    rows = [(i, v, i % 2 if i < 40 else (i - 40) % 10 % 2) for i, v in enumerate(vectors)] + [(100 + i, v, 1) for i, v in enumerate(odd)]
    rows.append((200, vectors[0], None))
    found = {r.vec_id: r for r in vector_links.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and (i < 100 or i > 104)}
    labels = {i: label for i, _, label in rows}
    for i in found:
        links = [j for j in units if i in units and j != i and labels[i] == labels[j] and len(units[i]) == len(units[j])
                 and units[i] @ units[j] >= 0.93]
        assert found[i].n_links == len(links)
        assert found[i].component_id == min([i, *links]) and found[i].kept == (found[i].component_id == i)


def test_main_text_of_varied_pages(spark):
    page = ("<html><head><title>T</title></head><body><header>Top</header><div class='cookie-notice'>We use</div><main><article>"
            "<header><h1>Head&amp;line</h1></header><p>One <b>bo</b>ld <a href='x'>link</a>.<p>Two<br>three<aside>Side</aside>"
            "<div class=comments><p>nice</p></div><form>Mail <input></form></article></main><footer>f</footer><script>a='<p>'</script>")
    plain = [f"<div><a href=/>Home</a></div><div class=c><h2>Title {i}</h2><p>Text {i}.</p><p>More {i}.</p></div><div>All rights reserved.</div>"
             for i in range(9)]
    rows = [(1, "http://a.org/1", page), (2, None, None), (3, "http://c.org", "")] + [(10 + i, f"http://b.org/{i}", p) for i, p in enumerate(plain)]
    found = {r.page_id: r for r in main_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "Head&line One bold link. Two three"
    assert [found[i].text for i in (2, 3)] == ["", ""]
    assert found[14].text == "Title 4 Text 4. More 4." and found[14].n_chars == 23


def test_main_text_of_a_host_with_two_layouts(spark):
    notice = "<div class=hinweis>Alle Angaben ohne Gewähr.</div>"
    rows = [(i, f"<div><a href=/>Home</a></div><article><h1>Title {i}</h1>{notice}<p>A longer text of page {i}.</p></article>") for i in range(9)]
    rows += [(i, f"<div>Menu</div><div class=c><h2>Title {i}</h2><p>Text {i}.</p></div><span>All rights reserved.</span>") for i in range(10, 15)]
    # Copies of one page are not a template.
    rows += [(i, "<article><h1>Same</h1><h2>Part</h2><p>The same text.</p></article>") for i in range(20, 24)]
    pages = spark.createDataFrame([(i, f"http://{'b' if i < 20 else 'c'}.org/{i}", p) for i, p in rows], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extracted(pages).collect()}
    assert [found[i] for i in range(9)] == [f"Title {i} A longer text of page {i}." for i in range(9)]
    assert [found[i] for i in range(10, 15)] == [f"Title {i} Text {i}." for i in range(10, 15)]
    assert {found[i] for i in range(20, 24)} == {"Same Part The same text."}


@pytest.mark.parametrize("operator", [
    lambda d, s: shingle_join.jaccard_groups(d), lambda d, s: mixing.mix_plan(d, mixing.cyclic_weights(d)),
    lambda d, s: sharding.shard_places(d, 8, f"{s}/map"), lambda d, s: language_model.language_scores(d, F.lit(True)),
    lambda d, s: quality.scored(d, quality.FactorisationMachine())])
def test_empty_tables(docs, scratch_dir, operator):
    assert operator(docs.where("doc_id < 0"), scratch_dir).count() == 0
