"""Saving and reusing fitted tuning results.

A hold-out search is the most expensive step of the tuned jobs, and several
jobs (the summary, coefficients, grid, coefficient path, batch scoring) need
the same result. The result -- per-setting accuracies, the coefficient path,
the refitted weights and the encoders' state -- is a few kilobytes, so it is
kept as one JSON document in the shared folder, keyed by the job and by a
fingerprint of the training rows' content. A later job on the same rows
reads it back instead of refitting; changed rows give a new fingerprint and
a fresh search.

The fingerprint is one aggregate over the rows: their count and a decimal
sum of a 64-bit hash of the columns the search uses, so it follows the data
and not file names or times.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabclass.operators.encoding import OneHotCodes, StringIndex, feature_layout
from tabclass.operators.logistic import LinearModel
from tabclass.operators.tuning import EncodedModel, GridResult
from tabclass.session import shared_dir


def fingerprint(df: DataFrame, cols: Sequence[str], extra: str = "") -> str:
    """Content fingerprint of ``df`` over ``cols`` (order-independent), plus ``extra``."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(20,0)")).alias("h")
                 ).collect()[0]
    text = f"{row['n']}:{row['h']}:{','.join(cols)}:{extra}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:20]


def _model_dict(m: LinearModel) -> dict:
    return {"names": m.names, "coefficients": m.coefficients, "intercept": m.intercept,
            "kind": m.kind, "params": m.params, "iterations": m.iterations}


def _model_from(d: dict) -> LinearModel:
    return LinearModel(d["names"], d["coefficients"], d["intercept"], d["kind"], d["params"],
                       d["iterations"])


def result_to_json(result: GridResult) -> str:
    refit = result.refit
    return json.dumps({
        "settings": [list(s) for s in result.settings],
        "accuracies": result.accuracies,
        "n_fit": result.n_fit, "n_validation": result.n_validation, "best": result.best,
        "path": [_model_dict(m) for m in result.path],
        "refit": None if refit is None else {
            "model": _model_dict(refit.model),
            "maxima": refit.codes.maxima, "labels": refit.index.labels,
            "counts": refit.index.counts},
    })


def result_from_json(text: str, one_hot: Sequence[str], indexed: Sequence[str],
                     numeric: Sequence[str]) -> GridResult:
    d = json.loads(text)
    refit = None
    if d["refit"] is not None:
        codes = OneHotCodes({k: int(v) for k, v in d["refit"]["maxima"].items()})
        index = StringIndex(d["refit"]["labels"], d["refit"]["counts"])
        layout = feature_layout(codes, index, one_hot, indexed, numeric)
        refit = EncodedModel(_model_from(d["refit"]["model"]), codes, index, layout)
    return GridResult([tuple(s) for s in d["settings"]], d["accuracies"], d["n_fit"],
                      d["n_validation"], d["best"], [_model_from(m) for m in d["path"]], refit)


# Version of the saved document and of the fitting code behind it; results
# saved by another version are not reused.
STORE_VERSION = 2


def _path(spark: SparkSession, name: str, key: str) -> str:
    return f"{shared_dir(spark)}/models/{name}-s{STORE_VERSION}-{key}"


def load(spark: SparkSession, name: str, key: str) -> str | None:
    """The saved document for (name, key), or None when there is none."""
    try:
        rows = spark.read.text(_path(spark, name, key)).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows[0][0] if rows else None


def save(spark: SparkSession, name: str, key: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode(
        "overwrite").text(_path(spark, name, key))


def save_model(spark: SparkSession, model: EncodedModel, path: str, one_hot: Sequence[str], indexed: Sequence[str],
               numeric: Sequence[str]) -> None:
    """Save a model with its encoders and the roles of its columns as one document under ``path``."""
    document = json.dumps({
        "version": STORE_VERSION, "one_hot": list(one_hot), "indexed": list(indexed), "numeric": list(numeric),
        "model": _model_dict(model.model), "maxima": model.codes.maxima, "labels": model.index.labels, "counts": model.index.counts})
    spark.createDataFrame([(document,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_model(spark: SparkSession, path: str) -> tuple[EncodedModel, list[str]]:
    """The model saved under ``path`` and the names of its input columns. Nothing else is read."""
    d = json.loads(spark.read.text(path).first()[0])
    if d["version"] != STORE_VERSION:
        raise ValueError(f"the model was saved by version {d['version']}, this is {STORE_VERSION}")
    codes, index = OneHotCodes(d["maxima"]), StringIndex(d["labels"], d["counts"])
    roles = d["one_hot"], d["indexed"], d["numeric"]
    return EncodedModel(_model_from(d["model"]), codes, index, feature_layout(codes, index, *roles)), sum(roles, [])
