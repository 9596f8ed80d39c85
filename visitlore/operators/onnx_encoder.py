"""Run a user-supplied pretrained or fine-tuned sentence encoder with ONNX Runtime."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from visitlore.functions.vectors import normalize_rows
from visitlore.operators.encoders import EncodeFn
from visitlore.schemas import EMBEDDING_DIM

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"


@dataclass(frozen=True)
class OnnxEncoder:
    """Sentence encoder that mean-pools a model's token embeddings and L2-normalizes the result.

    The model takes ``input_ids``, plus ``attention_mask`` and ``token_type_ids`` if it declares
    them, and returns one vector per token. Text longer than ``max_tokens`` is split into
    consecutive windows rather than truncated.
    """

    folder_name: str
    width: int = EMBEDDING_DIM
    max_tokens: int = 256
    batch_size: int = 64

    @property
    def name(self) -> str:
        return f"onnx {self.folder_name}"

    @classmethod
    def distribute(
        cls, spark: SparkSession, model_dir: str, **options: int
    ) -> OnnxEncoder:
        """Distribute the model and tokenizer directory to all current and future executors.

        Spark identifies these directories by basename, so use a unique one for each model.
        """
        spark.sparkContext.addFile(model_dir, recursive=True)
        return cls(os.path.basename(model_dir.rstrip("/")), **options)

    def load(self) -> EncodeFn:
        import onnxruntime
        from tokenizers import Tokenizer

        model_dir = SparkFiles.get(self.folder_name)
        tokenizer = Tokenizer.from_file(os.path.join(model_dir, TOKENIZER_FILE))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        window_size = self.max_tokens - tokenizer.num_special_tokens_to_add(False)
        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(
            os.path.join(model_dir, MODEL_FILE), options
        )

        def split_windows(text: str) -> list[list[int]]:
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(window_size)
            encoding = tokenizer.post_process(tokens)
            return [part.ids for part in (encoding, *encoding.overflowing) if part.ids]

        def encode(texts: pa.Array) -> np.ndarray:
            dict_encoded = texts.dictionary_encode()
            distinct = dict_encoded.dictionary.to_pylist()
            windows = [
                (row, ids)
                for row, text in enumerate(distinct)
                for ids in split_windows(text)
            ]
            windows.sort(key=lambda window: len(window[1]))
            sums = np.zeros((len(distinct), self.width))
            for start in range(0, len(windows), self.batch_size):
                rows, ids = zip(*windows[start : start + self.batch_size], strict=True)
                np.add.at(sums, list(rows), _summed_token_vectors(model, ids))
            return normalize_rows(sums)[dict_encoded.indices.to_numpy()]

        return encode


def _summed_token_vectors(model, windows: tuple[list[int], ...]) -> np.ndarray:
    lengths = np.array([len(ids) for ids in windows])
    mask = np.arange(lengths.max()) < lengths[:, None]
    input_ids = np.zeros(mask.shape, dtype=np.int64)
    input_ids[mask] = np.concatenate(windows)
    inputs = {
        "input_ids": input_ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(input_ids),
    }
    vectors = model.run(
        None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
    )[0]
    return np.einsum("btw,bt->bw", vectors, mask.astype(vectors.dtype))
