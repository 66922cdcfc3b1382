"""Preprocessing stages that learn on training rows and apply anywhere.

Each estimator fits with one aggregation and returns a model whose state is a
small JSON document (per-column statistics or levels) stored as a Param, so a
``PipelineModel`` holding these stages saves and loads with Spark's own
writers. Every transform is a single ``select`` of column expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce
from importlib import import_module

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeat.functions.columns import sql_name
from riskfeat.operators.cleaning import null_counts
from riskfeat.operators.impute import fit_means, fit_modes, fit_ranges, min_max_expr


class _HasColumns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns the stage works on", TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class _StateModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """A model whose fitted state is a JSON string Param."""

    state = Param(Params._dummy(), "state", "fitted state as JSON", TypeConverters.toString)

    def __init__(self, inputCols: list[str] | None = None, state: str = "{}"):
        super().__init__()
        self._set(inputCols=inputCols or [], state=state)

    def get_state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


class _ColumnsEstimator(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(inputCols=inputCols or [])


# --- sparse column drop -------------------------------------------------------

class SparseColumnDropModel(_StateModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        drop = set(self.get_state()["drop"])
        return df.select(*[c for c in df.columns if c not in drop])


class SparseColumnDrop(_ColumnsEstimator):
    """Drops columns whose training null share is strictly above ``threshold``."""

    threshold = Param(Params._dummy(), "threshold", "largest null share kept", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, threshold: float = 0.2):
        super().__init__()
        self._set(inputCols=inputCols or [], threshold=threshold)

    def _fit(self, df: DataFrame) -> SparseColumnDropModel:
        cols = self.getInputCols()
        row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]).first()
        n = max(int(row["_n"]), 1)
        limit = self.getOrDefault(self.threshold)
        drop = [c for i, c in enumerate(cols) if row[f"n{i}"] / n > limit]
        return SparseColumnDropModel(cols, json.dumps({"drop": drop}))


# --- mean imputation ------------------------------------------------------------

class MeanImputerModel(_StateModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        state = self.get_state()
        means, drop = state["means"], set(state.get("drop", []))
        return df.select(
            *[
                F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c) if c in means else F.col(c)
                for c in df.columns
                if c not in drop
            ]
        )


class MeanImputer(_ColumnsEstimator):
    """Fills nulls with the training mean (kept fractional); columns null in
    every training row are dropped."""

    def _fit(self, df: DataFrame) -> MeanImputerModel:
        cols = [c for c in self.getInputCols() if c in df.columns]
        means = fit_means(df, cols)
        kept = {c: m for c, m in means.items() if m is not None}
        model = MeanImputerModel(cols, json.dumps({"means": kept, "drop": [c for c in cols if c not in kept]}))
        return model


# --- constant fill (the "no imputation" variant for learners without null support)

class ConstantFillModel(_StateModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.get_state()["fills"]
        # as SQL text, since a call into the JVM for each part of hundreds of columns takes seconds
        return df.selectExpr(
            *[
                f"coalesce(CAST({sql_name(c)} AS DOUBLE), CAST('{float(fills[c])!r}' AS DOUBLE)) AS {sql_name(c)}" if c in fills else sql_name(c)
                for c in df.columns
            ]
        )


class BelowRangeFill(_ColumnsEstimator):
    """Marks missing values with a constant below the training range
    (min - 1 - range), which tree learners can split off like a native
    missing-value branch."""

    def _fit(self, df: DataFrame) -> ConstantFillModel:
        cols = [c for c in self.getInputCols() if c in df.columns]
        ranges = fit_ranges(df, cols)
        fills = {}
        for c, (lo, hi) in ranges.items():
            lo = 0.0 if lo is None else lo
            hi = lo if hi is None else hi
            fills[c] = float(lo - 1.0 - (hi - lo))
        return ConstantFillModel(cols, json.dumps({"fills": fills}))


# --- min-max scaling ---------------------------------------------------------------

class MinMaxModel(_StateModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        ranges = self.get_state()["ranges"]
        return df.select(*[min_max_expr(c, *ranges[c]) if c in ranges else F.col(c) for c in df.columns])


class MinMax(_ColumnsEstimator):
    """(x - min) / (max - min) with training min and max; no clipping; a
    constant column scales to 0; nulls stay null."""

    def _fit(self, df: DataFrame) -> MinMaxModel:
        cols = [c for c in self.getInputCols() if c in df.columns]
        return MinMaxModel(cols, json.dumps({"ranges": fit_ranges(df, cols)}))


# --- mode imputation ------------------------------------------------------------

class ModeImputerModel(_StateModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        modes = self.get_state()["modes"]
        return df.select(
            *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) if modes.get(c) is not None else F.col(c) for c in df.columns]
        )


class ModeImputer(_ColumnsEstimator):
    """Fills nulls with the most frequent training value (ties: smallest)."""

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        cols = [c for c in self.getInputCols() if c in df.columns]
        return ModeImputerModel(cols, json.dumps({"modes": fit_modes(df, cols)}))


# --- one-hot encoding with levels learned on train ----------------------------------

class OneHotModel(_StateModel):
    def output_columns(self) -> list[str]:
        return [name for _, name, _ in self._indicators()]

    def _indicators(self) -> list[tuple[str, str, str]]:
        levels = self.get_state()["levels"]
        names = self.get_state()["names"]
        return [(c, names[c][i], v) for c in levels for i, v in enumerate(levels[c])]

    def _transform(self, df: DataFrame) -> DataFrame:
        levels = self.get_state()["levels"]
        keep = [F.col(c) for c in df.columns if c not in levels]
        ind = [F.col(c).eqNullSafe(F.lit(v)).cast("double").alias(name) for c, name, v in self._indicators()]
        return df.select(*keep, *ind)


class OneHot(_ColumnsEstimator):
    """One 0/1 column per level seen in training; a level not seen there sets no
    indicator. The source column is dropped.

    With ``nullLevel``, null is a level like any other where training has it,
    named ``<col>_nan``; otherwise it sets no indicator. Names are made safe for
    learners unless ``safeNames`` is off.
    """

    nullLevel = Param(Params._dummy(), "nullLevel", "whether null is a level", TypeConverters.toBoolean)
    safeNames = Param(Params._dummy(), "safeNames", "whether names are made safe", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, nullLevel: bool = False, safeNames: bool = True):
        super().__init__()
        self._set(inputCols=inputCols or [], nullLevel=nullLevel, safeNames=safeNames)

    def _fit(self, df: DataFrame) -> OneHotModel:
        from riskfeat.functions.columns import sanitize_name
        from riskfeat.operators.rollup import vocabulary

        cols = [c for c in self.getInputCols() if c in df.columns]
        levels: dict[str, list[str | None]] = dict(vocabulary(df, cols))
        if self.getOrDefault(self.nullLevel):
            for c, n in null_counts(df, cols).items():
                levels[c] = levels[c] + [None] * (n > 0)
        safe = sanitize_name if self.getOrDefault(self.safeNames) else str
        taken = {c.lower() for c in df.columns}
        names: dict[str, list[str]] = {}
        for c in cols:
            names[c] = []
            for v in levels[c]:
                base = safe(f"{c}_{'nan' if v is None else v}")
                cand, k = base, 2
                while cand.lower() in taken:
                    cand, k = f"{base}_{k}", k + 1
                taken.add(cand.lower())
                names[c].append(cand)
        return OneHotModel(cols, json.dumps({"levels": levels, "names": names}))


# --- a user's own function -----------------------------------------------------------

class FunctionStage(_StateModel):
    """Calls a function from DataFrame to DataFrame, with fixed arguments.

    The stage saves where the function can be imported from, and its arguments
    as JSON; a loaded stage imports it again. So it must be a named function of a
    module that is there when the stage is loaded.
    """

    @classmethod
    def of(cls, function: Callable[..., DataFrame], **arguments) -> FunctionStage:
        module, name = function.__module__, function.__qualname__
        if "<" in name or module == "__main__":
            raise ValueError(f"{module}.{name} can't be imported by name when the stage is loaded")
        return cls([], json.dumps({"module": module, "name": name, "arguments": arguments}))

    def _transform(self, df: DataFrame) -> DataFrame:
        state = self.get_state()
        function = reduce(getattr, state["name"].split("."), import_module(state["module"]))
        return function(df, **state["arguments"])


# --- family fill ------------------------------------------------------------------------

class FamilyFill(_ColumnsEstimator):
    """Zero for rolled-up history features (by name prefix), training mean
    for the other listed columns."""

    prefixes = Param(Params._dummy(), "prefixes", "name prefixes of zero-filled columns", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, prefixes: list[str] | None = None):
        super().__init__()
        self._set(inputCols=inputCols or [], prefixes=prefixes or [])

    def _fit(self, df: DataFrame) -> ConstantFillModel:
        cols = [c for c in self.getInputCols() if c in df.columns]
        pre = tuple(self.getOrDefault(self.prefixes))
        rolled = [c for c in cols if c.startswith(pre)]
        other = [c for c in cols if not c.startswith(pre)]
        means = fit_means(df, other)
        fills = {c: 0.0 for c in rolled}
        fills.update({c: float(m) if m is not None else 0.0 for c, m in means.items()})
        return ConstantFillModel(cols, json.dumps({"fills": fills}))


class CastDoubleModel(_StateModel):
    """Casts the listed columns to double (stateless)."""

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = set(self.getInputCols())
        return df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in df.columns])
