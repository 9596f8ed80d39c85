import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    write_table_dir,
    create_docs_df,
    generate_prose,
    table,
)
from visitlore.llm import bpe, jobs

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LONG_PIECES = [
    *("a" * n for n in (3, 5, 511, 512, 513, 20_001)),
    " " * 3_000 + "x",
    "".join(random.Random(0).choices("etaoin", k=5_000)),
    "語" * 700,
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return bpe.Vocabulary.from_ranks(f"{tokenizer_dir}/{RANKS_FILE}")


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    lines = Path(tokenizer_dir, RANKS_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken_encoder(ranks, bpe.SPLIT_PATTERN)


def tiktoken_encoder(ranks, pattern):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_ids_match_tiktoken_and_round_trip(spark, sample_dir, expected, tmp_path):
    texts = [row["text"] for row in table(sample_dir, "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *LONG_PIECES,
        generate_prose(1, 300_000),
    ]
    rows = jobs.bpe_round_trip(
        spark, write_table_dir(create_docs_df(spark, texts), tmp_path)
    ).collect()
    for row, text in zip(sorted(rows), texts, strict=True):
        ids = np.array(expected(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        )
        assert row[1:] == (len(ids), *digests)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text(" \t\n\r\x1c\xa0\u2003'stredlmvaé語1٣.!", max_size=30), min_size=1)
)
def test_mixed_whitespace_letters_and_punctuation_match_tiktoken(
    vocabulary, expected, texts
):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_all_code_points_match_tiktoken_and_tokenizers(
    vocabulary, expected, tokenizer_dir
):
    code_points = [code for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    # The apostrophe is grouped with the "s" after a letter or number, but not after punctuation or symbols.
    texts = [
        "".join(f"{chr(c)}'s" for c in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    encodings = Tokenizer.from_file(path).encode_batch_fast(
        texts, add_special_tokens=False
    )
    ids = bpe.Vocabulary.from_json(path).encode(pa.array(texts)).to_pylist()
    assert ids == [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("seed", range(8))
def test_long_pieces_match_tiktoken_with_out_of_order_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
    }
    splits = ((token[:i], token[i:]) for token in ranks for i in range(1, len(token)))
    synthetic_vocab = bpe.Vocabulary(
        ranks, [pair for pair in splits if ranks.keys() >= set(pair)]
    )
    texts = ["".join(rng.choices(["a", "b", "aaaa", "abab"], k=n)) for n in (520, 700)]
    expected = tiktoken_encoder(ranks, bpe.SPLIT_PATTERN)
    assert synthetic_vocab.encode(pa.array(texts)).to_pylist() == list(
        map(expected, texts)
    )


def test_token_ids_to_bytes_skips_nulls(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([None],), ([1, None, 258],)], "ids array<int>"
    )
    packed = ids_df.coalesce(1).select(bpe.token_ids_to_bytes("ids")).collect()
    assert [row[0] for row in packed] == [b"", b"", b"\1\0\0\0\2\1\0\0"]


def test_supports_custom_split_pattern(tokenizer_dir, ranks):
    pattern = r"\S+\s*|\s+"
    texts = [*EDGE_CASE_TEXTS, generate_prose(2, 200)]
    encoded = bpe.Vocabulary.from_ranks(
        f"{tokenizer_dir}/{RANKS_FILE}", pattern
    ).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(tiktoken_encoder(ranks, pattern), texts))


def test_json_vocabulary_matches_tokenizers_library(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = [*EDGE_CASE_TEXTS[1:], *LONG_PIECES]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert bpe.Vocabulary.from_json(path).encode(pa.array(texts)).to_pylist() == ids
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_json(f"{tokenizer_dir}/word_bpe_49k.json")


def test_decode_skips_unknown_and_null_ids(spark, vocabulary, expected):
    rows = [(None,), ([],), ([-1, *expected("yes"), None, 50_256],)]
    decoded = spark.createDataFrame(rows, "ids array<int>").select(
        bpe.decode("ids", vocabulary)
    )
    assert [row[0] for row in decoded.collect()] == [b"", b"", b"yes"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], f"{DOCS_SCHEMA}, ids string")
    assert jobs.bpe_round_trip(spark, write_table_dir(docs, tmp_path)).isEmpty()
