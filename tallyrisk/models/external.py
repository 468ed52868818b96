"""Score requests with an externally trained classifier loaded from a file.

ONNX models run in ONNX Runtime. A pickle or joblib file must contain an object with
`predict_proba`; loading one can execute arbitrary code, so use only trusted files.
"""

import pickle
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.scoring import ModelError, with_prediction
from tallyrisk.schemas import REQUEST_FIELDS
from tallyrisk.sources.files import Location
from tallyrisk.sources.workspace import new_run_dir

# Pickle the loaders by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ExternalModel:
    """A model artifact distributed to all executors. Its inputs are the nine request fields, in order."""

    version: str
    file_name: str

    @staticmethod
    def recognises(path: str) -> bool:
        """Return whether the file extension is a supported model format."""
        return path.rpartition(".")[2].lower() in _LOADERS

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ExternalModel":
        """Distribute the artifact, failing fast if it is missing or cannot score a request."""
        suffix = path.rpartition(".")[2].lower()
        source = Location(spark, path)
        if not cls.recognises(path) or not source.is_file():
            raise ModelError(
                f"{path} is not a model file of a kind in {list(_LOADERS)}"
            )
        # Stage under a unique name: Spark identifies files by name alone, and versions often share one.
        staged_path = f"{new_run_dir(spark, 'model')}.{suffix}"
        source.copy_to(Location(spark, staged_path))
        spark.sparkContext.addFile(staged_path)
        model = cls(version=path, file_name=staged_path.rpartition("/")[2])
        try:
            _open(model.file_name)(np.zeros((2, len(REQUEST_FIELDS))))
        except Exception as error:
            raise ModelError(
                f"{path} cannot score the nine request fields: {error}"
            ) from error
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction`. The model is loaded once per task and reused for all batches."""
        file_name = self.file_name

        @F.pandas_udf("double")
        def predict_probability(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            predict = _open(file_name)
            for batch in batches:
                complete_rows = batch.dropna()
                scores = (
                    predict(complete_rows.to_numpy(np.float64))
                    if len(complete_rows)
                    else []
                )
                yield pd.Series(scores, complete_rows.index, np.float64).reindex(
                    batch.index
                )

        inputs = F.struct(*REQUEST_FIELDS)
        return with_prediction(
            df.withColumn("probability", predict_probability(inputs))
        )


def _open(file_name: str) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps a request matrix to the probability of default (the last class)."""
    predict = _LOADERS[file_name.rpartition(".")[2]](SparkFiles.get(file_name))
    return lambda inputs: np.asarray(predict(inputs)).reshape(len(inputs), -1)[:, -1]


def _load_onnx(path: str) -> Callable:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        path, options, providers=["CPUExecutionProvider"]
    )
    (model_input,) = session.get_inputs()
    dtype = np.float32 if model_input.type == "tensor(float)" else np.float64

    def predict(inputs: np.ndarray):
        max_value = np.finfo(dtype).max
        matrix = inputs.clip(-max_value, max_value).astype(dtype)
        scores = session.run(None, {model_input.name: matrix})[-1]
        # Converted classifiers often return one dictionary per row, keyed by class.
        return [row[1] for row in scores] if isinstance(scores, list) else scores

    return predict


def _load_pickle(path: str) -> Callable:
    with open(path, "rb") as file:
        return pickle.load(file).predict_proba


def _load_joblib(path: str) -> Callable:
    try:
        import joblib
    except ImportError as error:
        raise ImportError("reading .joblib files needs the joblib package") from error
    return joblib.load(path).predict_proba


_LOADERS = {"onnx": _load_onnx, "pkl": _load_pickle, "joblib": _load_joblib}
