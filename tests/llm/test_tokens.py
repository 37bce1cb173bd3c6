"""Piece ids and token counts against the tokenizer libraries run on whole texts."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    generate_text,
    tokenizer,
)
from tests.support import Stopped, stop_before_publishing
from zonewatt.llm.pieces import decode_pieces, encode_pieces
from zonewatt.llm.token_counts import open_token_count_cache, count_tokens

_TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "▁",
    " ",
    "the",
    "é",
    "'s",
    "12",
    ".",
    "😀",
    "<|endoftext|>",
]
DOCS = [
    *EDGE_CASE_DOCS,
    *(
        (100 + n, "".join(random.Random(n).choices(_TEXT_FRAGMENTS, k=n % 25)))
        for n in range(400)
    ),
]


@pytest.fixture(scope="module")
def piece_model():
    return tokenizer("piece_bpe_32k.model")


@pytest.mark.parametrize(
    "is_cramped", [False, True], ids=["one block", "many blocks and a full table"]
)
def test_ids_and_decoded_texts_are_the_librarys(
    spark, piece_model, monkeypatch, is_cramped
):
    limits = [
        "batches.BATCH_BYTES",
        "pieces._BLOCK_BYTES",
        "pieces._OUTPUT_CHUNKS",
        "pieces._TABLE_CHUNKS",
    ]
    for limit in limits if is_cramped else []:
        monkeypatch.setattr(f"zonewatt.llm.{limit}", 300)
    processor = SentencePieceProcessor(model_file=piece_model)
    encoded = encode_pieces(
        create_documents_df(spark, DOCS, clashing=["ids", "block"]),
        piece_model,
        decode=True,
    ).collect()
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in DOCS]
    assert to_multiset(
        (n, tuple(ids), text) for n, ids, text in encoded
    ) == to_multiset(
        (n, tuple(ids), processor.decode(ids) if ids else "") for n, ids in expected
    )


def test_decoding_restores_the_text_and_skips_nulls(spark, piece_model):
    encoded = encode_pieces(
        create_documents_df(spark, [(1, f" {generate_text(1)} 😀\n")]), piece_model
    )
    odd = spark.createDataFrame([(2, None), (3, [None])], "doc_id long, ids array<int>")
    decoded = decode_pieces(
        encoded.union(odd).withColumn("decoded", F.lit(0)), piece_model
    )
    assert to_multiset(decoded.select("doc_id", "decoded")) == to_multiset(
        [(1, f" {generate_text(1)} 😀\n"), (2, ""), (3, "")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_nothing_to_encode(spark, piece_model, tmp_path, rows):
    docs = create_documents_df(spark, rows)
    assert to_multiset(
        encode_pieces(docs, piece_model).select("doc_id", F.size("ids"))
    ) == to_multiset((n, 0) for n, _ in rows)
    assert to_multiset(
        count_tokens(docs, tokenizer("byte_bpe_50k.json"), tmp_path)
    ) == to_multiset((n, 0, 0) for n, _ in rows)


def test_counts_are_the_librarys_and_tokenizers_share_a_cache_without_mixing(
    spark, piece_model, tmp_path
):
    docs = create_documents_df(spark, DOCS, clashing=["n_tokens", "content_digest"])
    encoders = {piece_model: SentencePieceProcessor(model_file=piece_model).encode}
    for path in map(tokenizer, ("byte_bpe_50k.json", "word_bpe_49k.json")):
        encoders[path] = lambda text, loaded=Tokenizer.from_file(path): loaded.encode(
            text, add_special_tokens=False
        )
    for path, encode in encoders.items():
        expected = (
            (n, len((text or "").encode()), len(encode(text or ""))) for n, text in DOCS
        )
        assert to_multiset(count_tokens(docs, path, tmp_path)) == to_multiset(expected)
    assert open_token_count_cache(spark, tmp_path).read().count() == 3 * len(
        {text or "" for _, text in DOCS}
    )


def test_only_distinct_misses_are_encoded_and_a_stop_leaves_the_cache_valid(
    spark, tmp_path
):
    path = tokenizer("byte_bpe_50k.json")
    cache = open_token_count_cache(spark, tmp_path)
    count_tokens(create_documents_df(spark, [(1, "one"), (2, "one")]), path, tmp_path)
    # A wrong count, planted on purpose, shows that a hit is not encoded again.
    cache.replace(cache.read().withColumn("n_tokens", F.lit(77)))
    later = create_documents_df(
        spark, [(3, " one "), (4, "two words"), (5, "two words ")]
    )
    with stop_before_publishing(), pytest.raises(Stopped):
        count_tokens(later, path, tmp_path, normalize=F.trim)
    assert to_multiset(
        count_tokens(later, path, tmp_path, normalize=F.trim)
    ) == to_multiset([(3, 3, 77), (4, 9, 2), (5, 9, 2)])
    assert to_multiset(cache.read().select("n_tokens")) == to_multiset([(77,), (2,)])
