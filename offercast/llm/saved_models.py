"""Save and load fitted models so they can be reused on later crawls.

A model file is a NumPy archive of plain arrays. Its size does not grow with the corpus, and loading
it never executes code from the file.
"""

import io
import json
import zipfile

import numpy as np
from pyspark.sql import SparkSession

from offercast.errors import InputError
from offercast.llm.language import LanguageModel
from offercast.llm.quality import FourierFeatures, QualityModel
from offercast.llm.skip_chain import Tagger
from offercast.llm.whitening import Whitener
from offercast.sources import files

# Weights are tied to their features, so bump the format version when a model's features change.
_QUALITY_FORMAT = "quality 1"
_FLAT_MODEL_CLASSES = {
    "language 1": LanguageModel,
    "personal data 1": Tagger,
    "whitening 1": Whitener,
}

type Model = QualityModel | LanguageModel | Tagger | Whitener


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write `model` to a new file."""
    if isinstance(model, QualityModel):
        arrays = {**vars(model), **vars(model.features), "kind": _QUALITY_FORMAT}
        del arrays["features"]
    else:
        [kind] = [
            name
            for name, model_cls in _FLAT_MODEL_CLASSES.items()
            if isinstance(model, model_cls)
        ]
        json_fields = {
            k: json.dumps(v)
            for k, v in vars(model).items()
            if not isinstance(v, np.ndarray)
        }
        arrays = {**vars(model), **json_fields, "kind": kind}
    np.savez_compressed(buffer := io.BytesIO(), **arrays)
    files.write_bytes(spark, path, buffer.getvalue())


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`. It produces the same scores as the original."""
    buffer = io.BytesIO(
        files.read_bytes(spark, path) if files.exists(spark, path) else b""
    )
    arrays = dict(np.lib.npyio.NpzFile(buffer)) if zipfile.is_zipfile(buffer) else {}
    if (kind := str(arrays.pop("kind", None))) == _QUALITY_FORMAT:
        features = FourierFeatures(
            arrays["centre"], arrays["scale"], arrays["frequencies"]
        )
        calibration = tuple(arrays["calibration"].tolist())
        return QualityModel(
            features, arrays["weights"], arrays["prior"].item(), calibration
        )
    if kind in _FLAT_MODEL_CLASSES:
        json_fields = {
            k: json.loads(v.item()) for k, v in arrays.items() if v.dtype.kind == "U"
        }
        return _FLAT_MODEL_CLASSES[kind](**arrays | json_fields)
    raise InputError(f"there is no saved model at {path}")
