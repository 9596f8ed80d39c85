import hashlib
import itertools
import math
import unicodedata
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.onnx_model import write_model
from tests.support import make_entry, make_request, collect_sorted_rows, write_data
from visitlore.functions.vectors import unpack
from visitlore.operators import encoders
from visitlore.operators.onnx_encoder import TOKENIZER_FILE, OnnxEncoder
from visitlore.plans import training

TEXTS = [
    "",
    " ",
    "?!",
    "Day 1, day_1",
    "İstanbul ΟΔΟΣ ½ ٣ 通訳🙂",
    "a" + chr(0x2003) + "b\n" * 9000,
]


def hashed(text):
    def is_word_char(character):
        return unicodedata.category(character).startswith(("L", "Nd"))

    counts = np.zeros(384)
    for is_word, characters in itertools.groupby(text.lower(), is_word_char):
        digest = hashlib.md5("".join(characters).encode()).hexdigest()
        counts[int(digest[:8], 16) % 384] += is_word * (-1) ** int(digest[8], 16)
    return counts / (np.linalg.norm(counts) or 1)


def test_hashing_encoder_matches_reference_implementation(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in [None, *TEXTS]], "text string"
    )
    for n_partitions in 1, 8:
        null_row, *rows = (
            texts_df.coalesce(n_partitions).select(encoders.embed("text")).collect()
        )
        assert tuple(null_row) == (None,)
        np.testing.assert_allclose(
            [row[0] for row in rows], list(map(hashed, TEXTS)), atol=1e-7
        )


def test_onnx_encoder_does_not_truncate_long_text(spark, tmp_path, monkeypatch):
    onnxruntime, tokenizers = map(pytest.importorskip, ("onnxruntime", "tokenizers"))
    vocabulary = {"[PAD]": 0, "[CLS]": 1, "[SEP]": 2, "early": 3, "late": 4}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[PAD]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 2), ("[CLS]", 1)
    )
    tokenizer.enable_truncation(4)
    tokenizer.save(str(tmp_path / TOKENIZER_FILE))

    def encode_one_hot(_, inputs):
        assert inputs["input_ids"].shape[1] <= 6
        return [np.eye(5)[inputs["input_ids"]]]

    fake_session = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")], run=encode_one_hot
    )
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_: fake_session)
    encoder = OnnxEncoder.distribute(
        spark, str(tmp_path), width=5, max_tokens=6, batch_size=3
    )
    vectors = encoder.load()(pa.array(["early " * 9 + "late", "late", "late"]))
    token_counts = np.array([[0, 3, 3, 9, 1], [0, 1, 1, 0, 1], [0, 1, 1, 0, 1]])
    np.testing.assert_allclose(
        vectors, token_counts / np.linalg.norm(token_counts, axis=1, keepdims=True)
    )


def test_onnx_encoder_embeds_documents_and_prompts_identically(spark, tmp_path):
    _, tokenizers = map(pytest.importorskip, ("onnxruntime", "tokenizers"))
    text = "Day 1 Blood Draw, café 🙂"
    model_dir = tmp_path / "model"
    data_dir = write_data(
        tmp_path,
        vector_entry=[make_entry("1", None) | {"document": text}],
        query_request=[
            make_request(1, text, None),
            make_request(2, "", None, body="{"),
        ],
    )
    embedding_table = write_model(model_dir, 384)
    token_ids = (
        tokenizers.Tokenizer.from_file(str(model_dir / TOKENIZER_FILE)).encode(text).ids
    )
    expected = embedding_table[token_ids].mean(axis=0)
    vectors = collect_sorted_rows(
        training.embed_with_model(spark, data_dir, str(model_dir)), "embedding"
    )
    np.testing.assert_allclose(
        vectors, [[expected / np.linalg.norm(expected)]] * 2, atol=1e-6
    )


def test_fine_tuning_increases_similarity_of_positive_pairs(spark, tmp_path):
    labelled_pairs = [("通訳", "interpreter", 1.0), ("通訳", "parking", 0.0)] * 40
    columns = "pair_id", "query_text", "passage", "label"
    data_dir = write_data(
        tmp_path,
        training_pair=[
            dict(zip(columns, (pair_id, *pair)))
            for pair_id, pair in enumerate(labelled_pairs)
        ],
        vector_entry=[
            make_entry(text, None) | {"document": text}
            for _, text, _ in labelled_pairs[:2]
        ],
        query_request=[make_request(1, "通訳", None)],
    )
    embedded_rows = collect_sorted_rows(training.embed_with_model(spark, data_dir))
    positive_vector, negative_vector, prompt_vector = (
        np.array(embedding) for *_, embedding in embedded_rows
    )
    assert hashed("通訳") @ hashed("interpreter") == 0
    assert prompt_vector @ positive_vector > 0.01 > abs(prompt_vector @ negative_vector)
