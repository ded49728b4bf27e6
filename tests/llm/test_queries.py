"""The corpus jobs over a small folder of made-up tables, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import pytest

from amity.llm import queries

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(i, n):
    return crc32(str(i).encode()) % n


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdeéT.", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(70)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts += [texts[0], texts[1] + " more", None, "", " \n", f"{texts[2]} {passage}\n{texts[3]}", " ".join(rng.choices(vocabulary, k=20_000))]
    hosts = ["a.com", "example.com", "WWW.Example.com", "m.example.com", "b.net", "c.org"]
    urls = [None, "", "no scheme", "http://b.net", "https://b.net?x=/es/"] + [
        f"http://{h}/{lang}/{i}{end}" for i, h in enumerate(hosts) for lang in ("en", "es", "fr", "EN") for end in ("", "/", "?a=://x", "#top")]
    return {
        "documents": ("doc_id long, text string, source string", [(i * 3, t, rng.choice(["x", "x", "x", "y", "z", None])) for i, t in enumerate(texts)]),
        "labels": ("doc_id long, quality int, toxic int", [(i * 3, int(len(words(t)) > 60), 0) for i, t in enumerate(texts)]),
        "benchmark": ("item_id long, text string", [(1, passage), (2, None), (3, "x" * 90)]),
        "pages": ("page_id long, url string, html string", [(i, u, f"<article><p>Text &amp; {i}</p></article>" if i % 9 else None) for i, u in enumerate(urls)]),
    }


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def docs(tables):
    return {i: (text, source) for i, text, source in tables["documents"][1]}


def found(job, spark, folder, key="doc_id"):
    rows = job(spark, folder).collect()
    assert len(rows) == len({r[key] for r in rows})
    return {r[key]: r for r in rows}


def test_source_mix(spark, folder, docs):
    rows = found(queries.source_mix, spark, folder)
    sizes = Counter()
    for text, source in docs.values():
        sizes[source] += len(words(text))
    weight = {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    full = set()
    while True:
        level = (1.5 * sizes.total() - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in sizes if s not in full and level * weight[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    taken, shards = Counter(), Counter()
    for i, (text, source) in docs.items():
        r = rows[i]
        assert (r["size"], r.source_size) == (len(words(text)), sizes[source]) and r.taken <= 2 * r["size"]
        assert r.target == pytest.approx(2 * sizes[source] if source in full else level * weight[source])
        assert sum(r.shard_words) == r.taken and len(r.shards) == len(r.shard_words)
        taken[source] += r.taken
        for shard, n in zip(r.shards, r.shard_words):
            shards[shard] += n
    assert all(abs(taken[s] - rows[i].target) <= 1 for i, (_, s) in docs.items())
    # The splitting tree deals whole blocks of 1,024 words, as evenly as halving allows.
    assert set(shards) == set(range(8)) and max(shards.values()) - min(shards.values()) <= 1024 * (len(sizes) + 3)


def test_document_shards(spark, folder, docs):
    rows = found(queries.document_shards, spark, folder)
    for i, (text, _) in docs.items():
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i].text_crc32, rows[i].law) == (len(data) + 1, crc32(data), "bytes")


def test_quality_scores_ignore_held_out_labels(spark, folder, docs, tables, tmp_path):
    rows = found(queries.quality_scores, spark, folder)
    assert all(r.held_out == (fold(i, 5) == 0) and r.predicted == (r.score >= 0.3) for i, r in rows.items()) and set(rows) == set(docs)
    schema, labels = tables["labels"]
    flipped = [(i, 1 - q if fold(i, 5) == 0 else q, t) for i, q, t in labels]
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(flipped, schema).repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    again = found(queries.quality_scores, spark, str(tmp_path))
    assert {i: r.score for i, r in again.items()} == pytest.approx({i: r.score for i, r in rows.items()}, abs=1e-6)


def test_url_verdicts(spark, folder, tables):
    rows = found(queries.url_verdicts, spark, folder, "page_id")
    for i, url, _ in tables["pages"][1]:
        after = url.split("://", 1)[1] if url and "://" in url else ""
        host, path = re.match("([^/?#]*)([^?#]*)", after).groups()
        fits = [r for r in RULES if f".{host.lower()}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host.lower(), path, rule)
        assert rows[i].verdict == (RULES[rule] if rule else rows[i].verdict) and rows[i].verdict in ("allow", "block")


def test_stored_tokens(spark, folder, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, start = found(queries.stored_tokens, spark, folder), 0
    for i in sorted(docs):
        ids = tokenizer.encode(docs[i][0] or "", add_special_tokens=False).ids + [2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_benchmark_leaks(spark, folder, docs, tables):
    passage = tables["benchmark"][1][0][1]
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()} == {(i, 1) for i, (t, _) in docs.items() if passage in (t or "")}


def test_near_copy_groups(spark, folder, docs):
    rows, sets = found(queries.near_copy_groups, spark, folder), {}
    for i, (text, _) in docs.items():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    links = defaultdict(set)
    for i, a in sets.items():
        links[i] = {j for j, b in sets.items() if a & b and 100 * len(a & b) >= 90 * len(a | b)} | {i}
    # In this folder every group is a group of direct links.
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == {i: (len(s), min(links[i])) for i, s in sets.items()}


def test_language_model_scores(spark, folder, docs):
    rows = found(queries.language_model_scores, spark, folder)
    tokens = {i: [*(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)), None] for i, (t, _) in docs.items()}
    counts = Counter(w for i, ws in tokens.items() if fold(i, 7) != 2 for w in ws)
    for i, ws in tokens.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 7) == 2, len(ws), sum(w in counts for w in ws), counts.total())
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in ws)) and r.score < 0


def test_encoded_pieces(spark, folder, docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = found(queries.encoded_pieces, spark, folder)
    for i, (text, _) in docs.items():
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        digests = [hashlib.sha256(b).hexdigest() for b in (struct.pack(f"<{len(ids)}I", *ids), model.decode(ids).encode())]
        assert [rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256] == [len(ids), *digests]


def test_page_texts(spark, folder, tables):
    rows = found(queries.page_texts, spark, folder, "page_id")
    for i, url, html in tables["pages"][1]:
        text = f"Text & {i}" if html else ""
        assert (rows[i].url, rows[i].text, rows[i].n_chars) == (url, text, len(text))
