"""Hold-out search over an elastic-net grid, with encoders, and the refit.

The training split is divided again by a keyed hash (a different seed from
the outer split, else the hold-out would be empty). Encoders are fitted on
the inner fitting rows once -- not once per setting -- and every setting is
fitted in the same data passes by :func:`fit_logistic_grid`. All settings
are then scored on the hold-out rows in one pass. The first setting with the
highest accuracy (grid order, regParam outermost) wins and is refitted,
encoders included, on the whole training split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions.expressions import keyed_unit
from tabclass.operators.encoding import (
    FeatureLayout,
    OneHotCodes,
    StringIndex,
    feature_layout,
    fit_one_hot,
    fit_string_index,
)
from tabclass.operators.logistic import LinearModel, cross_validate_grid, fit_logistic_grid, grid_accuracies


@dataclass
class EncodedModel:
    """A linear model together with the encoders that build its features."""

    model: LinearModel
    codes: OneHotCodes
    index: StringIndex
    layout: FeatureLayout

    def margin(self) -> Column:
        return self.model.margin(self.layout.columns)

    def probability(self) -> Column:
        return self.model.probability(self.layout.columns)


@dataclass
class GridResult:
    """Per-setting hold-out results, the path of fitted models, and the refit."""

    settings: list[tuple[float, float]]
    accuracies: list[float | None]
    n_fit: int
    n_validation: int
    best: int
    path: list[LinearModel]
    refit: EncodedModel | None


def fit_encoders(df: DataFrame, one_hot: Sequence[str], indexed: Sequence[str],
                 numeric: Sequence[str]) -> tuple[OneHotCodes, StringIndex, FeatureLayout]:
    """Fit one-hot codes and string indexes on ``df`` and lay out the features."""
    codes = fit_one_hot(df, one_hot) if one_hot else OneHotCodes({})
    index = fit_string_index(df, indexed) if indexed else StringIndex({})
    return codes, index, feature_layout(codes, index, one_hot, indexed, numeric)


def design_matrix(df: DataFrame, layout: FeatureLayout, label: str) -> tuple[DataFrame, list[str]]:
    """Project rows to numbered double feature columns and the label."""
    cols = [f"f{i}" for i in range(len(layout.columns))]
    design = df.select(*[c.cast("double").alias(n) for c, n in zip(layout.columns, cols)],
                       F.col(label).cast("double").alias("__label"))
    return design, cols


def fit_encoded(train: DataFrame, one_hot: Sequence[str], indexed: Sequence[str],
                numeric: Sequence[str], label: str, reg: float, l1_ratio: float) -> EncodedModel:
    """Fit encoders and one elastic-net logistic model on ``train``."""
    codes, index, layout = fit_encoders(train, one_hot, indexed, numeric)
    design, cols = design_matrix(train, layout, label)
    model = fit_logistic_grid(design, cols, "__label", [(reg, l1_ratio)], layout.names).models[0]
    return EncodedModel(model, codes, index, layout)


def fit_pipeline(train: DataFrame, one_hot: Sequence[str], indexed: Sequence[str],
                 numeric: Sequence[str], label: str, reg: float = 0.0,
                 l1_ratio: float = 0.0) -> EncodedModel:
    """Fit encoders, assembly and the classifier as one unit on ``train``."""
    return fit_encoded(train, one_hot, indexed, numeric, label, reg, l1_ratio)


def grid(reg_values: Sequence[float], ratio_values: Sequence[float]) -> list[tuple[float, float]]:
    """All (regParam, elasticNetParam) pairs, regParam outermost."""
    return [(r, a) for r in reg_values for a in ratio_values]


def stored_holdout_search(train: DataFrame, name: str, key: str, label: str,
                          one_hot: Sequence[str], indexed: Sequence[str],
                          numeric: Sequence[str], settings: Sequence[tuple[float, float]],
                          seed: int, ratio: float, reuse_saved: bool = False) -> GridResult:
    """:func:`holdout_search`, by default run anew on every call.

    With ``reuse_saved`` the result is saved, and read back by later calls that
    ask for it with the same rows (by their content) and search parameters.
    """
    if not reuse_saved:
        return holdout_search(train, key, label, one_hot, indexed, numeric, settings, seed, ratio,
                              refit=True)
    from tabclass.operators import model_store

    cols = [key, label, *one_hot, *indexed, *numeric]
    tag = f"{list(settings)}:{seed}:{ratio}"
    rows_key = model_store.fingerprint(train, cols, tag)
    spark = train.sparkSession
    saved = model_store.load(spark, name, rows_key)
    if saved is not None:
        return model_store.result_from_json(saved, one_hot, indexed, numeric)
    result = holdout_search(train, key, label, one_hot, indexed, numeric, settings, seed, ratio,
                            refit=True)
    model_store.save(spark, name, rows_key, model_store.result_to_json(result))
    return result


def holdout_search(train: DataFrame, key: str, label: str, one_hot: Sequence[str],
                   indexed: Sequence[str], numeric: Sequence[str],
                   settings: Sequence[tuple[float, float]], seed: int, ratio: float,
                   refit: bool = True) -> GridResult:
    """Score every setting on a keyed hold-out of ``train`` and refit the winner.

    ``train`` is read several times (encoders, the design, the hold-out and
    the refit), so callers should cache it; the fitting design itself is
    cached by the solver.
    """
    inner = keyed_unit(seed, key) < F.lit(float(ratio))
    fit_rows = train.filter(inner)
    val_rows = train.filter(~inner)
    codes, index, layout = fit_encoders(fit_rows, one_hot, indexed, numeric)
    design, cols = design_matrix(fit_rows, layout, label)
    fitted = fit_logistic_grid(design, cols, "__label", list(settings), layout.names)
    val_design, _ = design_matrix(val_rows, layout, label)
    n_val, accs = grid_accuracies(val_design, cols, "__label", fitted.models)
    scored = [a if a is not None else -1.0 for a in accs]
    best = max(range(len(scored)), key=lambda i: (scored[i], -i)) if scored else -1
    refit_model = None
    if refit and best >= 0:
        reg, ratio_best = settings[best]
        refit_model = fit_encoded(train, one_hot, indexed, numeric, label, reg, ratio_best)
    return GridResult(list(settings), accs, fitted.n_rows, n_val, best, fitted.models, refit_model)


@dataclass
class CrossValidation:
    """Rows predicted rightly per fold and setting, the rows of each fold, the first
    setting with the most right predictions over all folds, and its refit."""

    settings: list[tuple[float, float]]
    fold_rows: list[int]
    correct: list[list[int]]
    best: int
    refit: EncodedModel


def cross_validated_search(train: DataFrame, fold: str, n_folds: int, label: str, one_hot: Sequence[str],
                           indexed: Sequence[str], numeric: Sequence[str],
                           settings: Sequence[tuple[float, float]]) -> CrossValidation:
    """Fit every setting, encoders included, on all folds but one and predict that one.

    ``fold`` numbers the folds from 0. All folds and settings share each pass over the
    rows: features that are encoded alike for several folds are laid out once. The
    winner is refitted on all of ``train``, which is read often and should be cached.
    """
    columns: dict[tuple, Column] = {}
    fold_features = []
    for held_out in range(n_folds):
        _, index, layout = fit_encoders(train.filter(F.col(fold) != held_out), one_hot, indexed, numeric)
        learned = {f"{c}_index": tuple(values) for c, values in index.labels.items()}
        keys = [(name, learned.get(name)) for name in layout.names]
        columns |= dict(zip(keys, layout.columns))
        fold_features.append(keys)
    names = {key: f"f{i}" for i, key in enumerate(columns)}
    design = train.select(*[c.cast("double").alias(names[key]) for key, c in columns.items()],
                          F.col(label).cast("double").alias("__label"), F.col(fold).alias("__fold"))
    fold_rows, correct, _ = cross_validate_grid(
        design, list(names.values()), "__label", "__fold", [[names[k] for k in keys] for keys in fold_features], settings)
    totals = [sum(c) for c in zip(*correct)]
    best = totals.index(max(totals))
    return CrossValidation(list(settings), fold_rows, correct, best,
                           fit_encoded(train, one_hot, indexed, numeric, label, *settings[best]))
