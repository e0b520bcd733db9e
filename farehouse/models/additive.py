"""Linear models fitted on pre-aggregated trips and scored with a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.sources.scratch import stash

CELL_WEIGHT = "trips"


@dataclass(frozen=True)
class AdditiveModel:
    """An `intercept`, `effects` by categorical column and label, and `slopes` by numeric column.

    Plain coefficients keep the model interpretable and allow scoring without a feature vector.
    """

    intercept: float
    effects: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        aggregated_df: DataFrame,
        categorical_cols: Sequence[str],
        numeric_cols: Sequence[str],
        estimator: Estimator,
    ) -> AdditiveModel | None:
        """Fit a linear or logistic `estimator` on aggregated rows weighted by `CELL_WEIGHT`.

        There is one row per feature combination, so optimisation cost does not grow with the
        number of trips. Return None if the input is empty.
        """
        aggregated_df = stash(aggregated_df)
        if aggregated_df.isEmpty():
            return None
        pipeline = Pipeline(
            stages=[*_build_feature_stages(categorical_cols, numeric_cols), estimator]
        )
        indexer, *_, model = pipeline.fit(aggregated_df).stages
        coefficients = iter(model.coefficients.toArray().tolist())
        effects = {
            name: {label: next(coefficients) for label in labels}
            for name, labels in zip(categorical_cols, indexer.labelsArray, strict=True)
        }
        return cls(
            model.intercept, effects, dict(zip(numeric_cols, coefficients, strict=True))
        )

    def score(self) -> Column:
        """Return the linear predictor. Categories not seen in training contribute zero."""
        terms = [F.col(name) * slope for name, slope in self.slopes.items()]
        for name, effects in self.effects.items():
            effect_map = F.map_from_arrays(
                F.lit(list(effects)), F.lit(list(effects.values()))
            )
            terms.append(F.zeroifnull(F.try_element_at(effect_map, F.col(name))))
        return sum(terms, F.lit(self.intercept))


def _build_feature_stages(
    categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> list:
    """Build stages that assemble `features`: one-hot categories in order, then numeric columns."""
    index_cols = [f"_{name}_index" for name in categorical_cols]
    one_hot_cols = [f"_{name}_flags" for name in categorical_cols]
    return [
        # The encoder drops the last index, which here is the extra bucket for unseen labels.
        StringIndexer(
            inputCols=list(categorical_cols),
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*one_hot_cols, *numeric_cols], outputCol="features"),
    ]
