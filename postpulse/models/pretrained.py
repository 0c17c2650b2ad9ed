"""Load pretrained ONNX text classifiers as plugin models.

Each model is a folder on the shared file system with the standard export layout:
`model.onnx`, `tokenizer.json`, and `config.json` with `id2label`.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from postpulse.models.classify import PluginModel
from postpulse.schemas import LABELS
from postpulse.sources.folders import Folder, open_file_system

# Maximum sequence length, in tokens, of models designed for short posts.
WINDOW_TOKENS = 128
_WINDOWS_PER_RUN = 64


class WindowedClassifier:
    """Classifies texts of any length using a model with a limited sequence length.

    Long texts are split into windows and classified by the length-weighted average of their logits.
    """

    def __init__(
        self,
        session: Any,
        tokenizer: Any,
        labels: Sequence[str],
        pad_id: int,
        window: int,
    ):
        tokenizer.no_padding()
        tokenizer.enable_truncation(window)
        self._session = session
        self._tokenizer = tokenizer
        self._labels = labels
        self._pad_id = pad_id

    def __call__(self, texts: list[str]) -> list[str]:
        encodings = self._tokenizer.encode_batch(texts)
        windows = [
            (row, chunk.ids)
            for row, encoding in enumerate(encodings)
            for chunk in (encoding, *encoding.overflowing)
        ]
        logit_sums = np.zeros((len(texts), len(self._labels)))
        for start in range(0, len(windows), _WINDOWS_PER_RUN):
            row_indices, token_ids = zip(*windows[start : start + _WINDOWS_PER_RUN])
            lengths = np.array([len(window) for window in token_ids])
            np.add.at(
                logit_sums,
                list(row_indices),
                self._logits(token_ids, lengths) * np.maximum(lengths, 1)[:, None],
            )
        return [self._labels[label_id] for label_id in logit_sums.argmax(axis=1)]

    def _logits(self, windows: Sequence[list[int]], lengths: np.ndarray) -> np.ndarray:
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.full(mask.shape, self._pad_id, np.int64)
        input_ids[mask] = [token for window in windows for token in window]
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        return self._session.run(
            None, {node.name: inputs[node.name] for node in self._session.get_inputs()}
        )[0]


def load_onnx(folder: str, window: int = WINDOW_TOKENS) -> WindowedClassifier:
    """Load an exported ONNX model. Inference is single-threaded because Spark runs one task per core."""
    import onnxruntime
    from tokenizers import Tokenizer

    fs, root = open_file_system(folder)

    def read_file(name: str) -> bytes:
        with fs.open_input_stream(f"{root}/{name}") as stream:
            return stream.read()

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    config = json.loads(read_file("config.json"))
    return WindowedClassifier(
        onnxruntime.InferenceSession(
            read_file("model.onnx"), options, onnxruntime.get_available_providers()
        ),
        Tokenizer.from_buffer(read_file("tokenizer.json")),
        [
            config["id2label"][str(label_id)]
            for label_id in range(len(config["id2label"]))
        ],
        config.get("pad_token_id") or 0,
        window,
    )


def load_pretrained_models(
    spark: SparkSession,
    folder: str,
    labels: Sequence[str] = LABELS,
    window: int = WINDOW_TOKENS,
) -> dict[str, PluginModel]:
    """Return one classifier per label column, backed by the exported model in `<folder>/<column>`."""
    root = Folder(spark, folder)
    return {
        label: PluginModel(partial(load_onnx, (root / label).path, window))
        for label in labels
    }
