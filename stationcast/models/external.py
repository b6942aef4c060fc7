"""Inference with an externally trained neural network exported to ONNX."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stationcast.models.kinds import register_kind, spec_from_record
from stationcast.operators import WindowSpec
from stationcast.sources.tables import read_table
from stationcast.storage import Folder

MAX_NETWORK_BYTES = 1 << 30


def _require_loadable(name: str, size_bytes: int) -> None:
    if size_bytes > MAX_NETWORK_BYTES:
        raise ValueError(
            f"{name} has {size_bytes} bytes, too many to load in every task"
        )


class OnnxForecaster:
    """An ONNX model with one input of scaled windows (window, row, feature) and one output of scaled forecasts.

    The model is broadcast if a SparkSession is given, and loaded once per task. Executors need ``onnxruntime``.
    """

    def __init__(
        self,
        spark: SparkSession | None,
        content: bytes,
        spec: WindowSpec,
        batch_size: int = 256,
    ):
        self.spec = spec
        self._batch_size = batch_size
        self._held = content if spark is None else spark.sparkContext.broadcast(content)
        self._session = None

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, spec: WindowSpec
    ) -> OnnxForecaster:
        _require_loadable(path, Folder(spark, path).size_in_bytes())
        return cls(
            spark,
            bytes(spark.read.format("binaryFile").load(path).first().content),
            spec,
        )

    @classmethod
    def from_table(cls, spark: SparkSession, source: str, name: str) -> OnnxForecaster:
        """Load the latest network named ``name`` from ``saved_networks``, along with its stored window spec."""
        df = read_table(spark, source, "saved_networks").filter(
            F.col("model_name") == name
        )
        latest = (
            df.select("network_id", F.length("model_file").alias("size"))
            .orderBy(F.desc("network_id"))
            .first()
        )
        if latest is None:
            raise LookupError(f"there is no saved network named {name!r}")
        _require_loadable(name, latest.size)
        record = df.filter(F.col("network_id") == latest.network_id).first().asDict()
        return cls(spark, bytes(record["model_file"]), spec_from_record(record))

    @classmethod
    def from_record(cls, spec: WindowSpec, record: dict) -> OnnxForecaster:
        spark = SparkSession.active() if TaskContext.get() is None else None
        return cls(spark, bytes(record["content"]), spec)

    @property
    def content(self) -> bytes:
        return self._held if isinstance(self._held, bytes) else self._held.value

    def to_record(self) -> dict:
        return {"kind": "onnx", "content": self.content}

    def __repr__(self) -> str:
        return f"OnnxForecaster({self.spec}, checksum={sha256(self.content).hexdigest()[:16]})"

    def __getstate__(self) -> dict:
        return vars(self) | {"_session": None}

    def _open(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.content, options, providers=["CPUExecutionProvider"]
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        self._session = self._session or self._open()
        (model_input,) = self._session.get_inputs()
        dtype = np.float64 if model_input.type == "tensor(double)" else np.float32
        size = self._batch_size
        batches = (
            np.ascontiguousarray(x[start : start + size], dtype)
            for start in range(0, len(x), size)
        )
        forecast = np.concatenate(
            [self._session.run(None, {model_input.name: batch})[0] for batch in batches]
        )
        if forecast.size != len(x) * self.spec.n_outputs:
            raise ValueError(
                f"the network gives {forecast.shape[1:]} values per window, not {self.spec.n_outputs}"
            )
        return forecast.reshape(len(x), -1)


register_kind("onnx", OnnxForecaster.from_record)
