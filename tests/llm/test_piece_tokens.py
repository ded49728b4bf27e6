"""SentencePiece ids and texts against the library's own."""

from __future__ import annotations

import os
import random

import numpy as np
import sentencepiece

from amity.llm import piece_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(2)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    texts = [None, "", " ", "\n", "\0a", "<s> </s> <0x0A>", "▁▁ ▁", "né 𓀀☃", "x" * 5000, "-" * 777, " " * 1000 + "end", "word " * 30_000]
    texts += ["a" + " " * k + after for k in range(70) for after in ("", "b", "☃")]
    texts += ["".join(rng.choices("ab-=. \t▁é☃the", k=rng.randint(1, 80))) for _ in range(500)]
    return texts + ["".join(rng.choices(pieces, k=rng.randint(1, 40))).replace("▁", " ") for _ in range(1500)]


def test_ids_and_texts_equal_the_library(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(t, "x", i) for i, t in enumerate(texts)] + [(texts[9], "x", 9)], "text string, ids string, doc_id long")
    found = piece_tokens.piece_tokens(docs.repartition(3), MODEL).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert len(found) == len(texts) + 1
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_words_forgotten_are_encoded_again():
    with open(MODEL, "rb") as file:
        encoder = piece_tokens.PieceEncoder(file.read())
    encoder.KEPT, encoder.SLICE = 5, 40
    for _ in range(3):
        for text in ["one two three four five six seven", "one two", "eight nine ten eleven"]:
            assert encoder.encode([text])[0].tolist() == encoder.library.encode(text)


def test_empty_table(spark):
    assert piece_tokens.piece_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
