"""A stub ONNX sentence encoder for tests that maps each character to a random vector."""

from __future__ import annotations

import string
from pathlib import Path

import numpy as np

from visitlore.operators.onnx_encoder import MODEL_FILE, TOKENIZER_FILE

_FLOAT, _INT64 = 1, 7


def write_model(folder: Path, width: int) -> np.ndarray:
    """Write the model and its tokenizer, and return the token embedding matrix."""
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

    characters = string.ascii_lowercase + string.digits
    tokens = [
        "[PAD]",
        "[UNK]",
        "[CLS]",
        "[SEP]",
        *characters,
        *(f"##{c}" for c in characters),
    ]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.BertNormalizer()
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    embeddings = np.random.default_rng(0).standard_normal(
        (len(vocabulary), width), dtype=np.float32
    )

    folder.mkdir(parents=True)
    tokenizer.save(str(folder / TOKENIZER_FILE))
    (folder / MODEL_FILE).write_bytes(_build_lookup_model(embeddings))
    return embeddings


def _build_lookup_model(embeddings: np.ndarray) -> bytes:
    """Serialize a model with a single Gather node. Protobuf field numbers follow onnx.proto."""
    node = _encode_message(
        (1, "table"), (1, "input_ids"), (2, "vectors"), (4, "Gather")
    )
    dimensions = ((1, size) for size in embeddings.shape)
    weights = _encode_message(
        *dimensions, (2, _FLOAT), (8, "table"), (9, embeddings.tobytes())
    )
    graph = _encode_message(
        (1, node),
        (2, "lookup"),
        (5, weights),
        (11, _encode_tensor_info("input_ids", _INT64)),
        (11, _encode_tensor_info("attention_mask", _INT64)),
        (12, _encode_tensor_info("vectors", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_tensor_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
