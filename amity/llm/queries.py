"""The corpus jobs over one data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity import config
from amity.llm import (
    decontamination,
    filter_audit,
    language_model,
    main_text,
    mixing,
    piece_tokens,
    quality,
    sharding,
    shingle_join,
    token_files,
    url_filter,
    vector_links,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder for this run's files on the cluster's shared storage."""
    return f"{config.checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _remainder(divisor: int) -> Column:
    """The checksum of ``doc_id`` as text, modulo ``divisor``: a fixed random fold of the documents."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every page."""
    return main_text.extracted(_table(spark, data_dir, "pages"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: vectors of one label with a cosine of 0.93 or more."""
    return vector_links.vector_groups(_table(spark, data_dir, "embeddings"), least=0.93)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, shards, shard_words)``: what a mix of 1.5 times the corpus takes of each document.

    ``shards`` names the output shards that the taken words go to, a shard once per
    reading of the text, and ``shard_words`` how many go to each.
    """
    docs = _table(spark, data_dir, "documents")
    plan = mixing.mix_plan(docs, mixing.cyclic_weights(docs, (3, 1, 2)), share=1.5, repeats=2)
    return plan.select("doc_id", "size", "source_size", "target", mixing.words_taken().alias("taken"),
                       F.col("pieces.shard").alias("shards"), F.col("pieces.words").alias("shard_words"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 8 shards of near-equal bytes.

    ``grown_shard`` is null: where a document goes with one more shard depends
    on the sizes of all slots then.
    """
    places = sharding.shard_places(_table(spark, data_dir, "documents"), 8, _new_folder(spark, "slot-map"))
    return places.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: the quality of every document, learnt from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    machine = quality.fit_quality(docs, labels.where(_remainder(5) != 0))
    return quality.scored(docs, machine).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, branch, good_share)`` of every page's URL.

    A page shows the document whose number its path names, so that document's
    label tells whether the page is bad: of low quality, or toxic.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    shown = F.regexp_extract(url_filter.path_of("url"), "([0-9]{1,18})", 1)
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    labelled = pages.select("page_id", F.when(shown != "", shown).cast("bigint").alias("doc_id")).join(_table(spark, data_dir, "labels"), "doc_id").select("page_id", bad.alias("bad"))
    return url_filter.judged(pages, labelled, URL_RULES)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from its token files."""
    folder = _new_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(_table(spark, data_dir, "documents"), tokenizer, 2, folder)
    return token_files.token_digests(token_files.read_tokens(spark, folder))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, item_id, edits, match_end)``: documents that hold a benchmark passage."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: 3-word shingles, Jaccard similarity of 0.9 or more."""
    return shingle_join.jaccard_groups(_table(spark, data_dir, "documents"), width=3, percent=90)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` of every document, learnt from six sevenths."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = language_model.language_scores(docs, _remainder(7) != 2)
    return scores.withColumn("held_out", _remainder(7) == 2)


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order and at every step."""
    counts = filter_audit.failure_counts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return filter_audit.order_report(counts)


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of every document's SentencePiece ids and of the text they give."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokens.piece_tokens(_table(spark, data_dir, "documents"), model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
