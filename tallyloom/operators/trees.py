"""Reproducible training and scoring of MLlib gradient-boosted trees and random forests on scalar feature columns."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    when,
    zeroifnull,
)

from tallyloom.functions.arrays import literal_array
from tallyloom.operators.binning import (
    MAX_ABS_VALUE,
    QUANTIZATION_LEVELS,
    finite,
    aggregate_into_pools,
    with_bins,
)
from tallyloom.operators.partitioning import fit_task_count
from tallyloom.operators.staggered_boosting import MAX_BINS, fit_staggered
from tallyloom.sources.workspace import enable_checkpoints, materialize

logger = logging.getLogger(__name__)

_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "predictionCol": "_prediction",
}
_PROBABILITY = "_probability"
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_MIN_LOOKUP_ROWS = 200_000
_MAX_LOOKUP_CELLS = 1 << 19
_MAX_LOOKUP_NODES = 500_000
# MLlib launches one job per level of each boosted tree. This many jobs take minutes even on a small dataset.
_MAX_LEVEL_JOBS = 2_000
_MIN_STAGGERED_ROWS = 50_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees."""

    trees: int = 1000
    learning_rate: float = 0.05
    depth: int = 6
    min_leaf: int = 1
    subsample: float = 1.0
    bins: int = 64
    seed: int = 42

    max_rows_per_task: ClassVar[int] = 1_000_000

    @property
    def min_rows_per_task(self) -> int:
        return (
            _MIN_STAGGERED_ROWS
            if _should_use_staggered(self.trees, self.depth, self.bins)
            else 20_000
        )

    def regressor(self) -> Estimator:
        # MLlib fits each tree to twice the residual, so halve the step size to get the configured learning rate.
        return GBTRegressor(stepSize=self.learning_rate / 2, **self._parameters())

    def classifier(self) -> Estimator:
        estimator = GBTClassifier(stepSize=self.learning_rate, **self._parameters())
        return estimator.setProbabilityCol(_PROBABILITY).setRawPredictionCol("_raw")

    def _parameters(self) -> dict:
        return _COLUMNS | {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf,
            "subsamplingRate": self.subsample,
            "maxBins": self.bins,
            "seed": self.seed,
        }


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for a random forest. ``balanced`` gives both classes the same total weight."""

    trees: int = 200
    depth: int = 8
    min_leaf: int = 1
    feature_subset: str = "sqrt"
    balanced: bool = False
    seed: int = 42

    min_rows_per_task: ClassVar[int] = 2_000
    # MLlib caches each row with a bootstrap count and its latest node IDs for every tree, a few kilobytes per row.
    max_rows_per_task: ClassVar[int] = 150_000

    def regressor(self) -> Estimator:
        return RandomForestRegressor(**self._parameters())

    def classifier(self) -> Estimator:
        """Return a regression forest for the 0/1 label, where variance splits are equivalent to Gini splits.

        MLlib's forest classifier merges sibling leaves with the same majority class. If one class is rare in
        every leaf, as with conversions, the model would predict a constant probability.
        """
        return (
            self.regressor().setWeightCol("_weight")
            if self.balanced
            else self.regressor()
        )

    def _parameters(self) -> dict:
        return _COLUMNS | {
            "numTrees": self.trees,
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf,
            "featureSubsetStrategy": self.feature_subset,
            "seed": self.seed,
            # Cache each row's node IDs to avoid sending the partial forest to every task at every level.
            "cacheNodeIds": True,
        }


@dataclass(frozen=True)
class _PredictionLookup:
    """Lookup table with a ``_prediction`` for each ``_cell`` of the grid defined by a model's split thresholds."""

    thresholds: dict[str, list[float]]
    predictions: DataFrame

    def look_up(self, df: DataFrame, output: str) -> DataFrame:
        binned, bin_cols = with_bins(df, self.thresholds)
        cell = lit(0).cast("long")
        for bin_col, edges in zip(bin_cols, self.thresholds.values(), strict=True):
            cell = cell * (len(edges) + 1) + col(bin_col)
        joined = (
            binned.withColumn("_cell", cell)
            .drop(*bin_cols)
            .join(broadcast(self.predictions), "_cell", "left")
        )
        return joined.withColumn(output, col("_prediction")).drop(
            "_cell", "_prediction"
        )


@dataclass(frozen=True)
class Predictor:
    """A fitted model and the names of its feature columns."""

    features: tuple[str, ...]
    model: Transformer
    table: _PredictionLookup | None = None

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a regressor's prediction or a classifier's probability of class 1. Supports streaming DataFrames."""
        if self.table:
            return self.table.look_up(df, output)
        scored = self.model.transform(_with_feature_vector(df, self.features))
        value = (
            vector_to_array(col(_PROBABILITY))[1]
            if _PROBABILITY in scored.columns
            else col("_prediction")
        )
        return scored.withColumn(output, value).drop(
            "_features", "_prediction", "_raw", _PROBABILITY
        )

    def tabulated(self, spark: SparkSession, rows: int) -> Predictor:
        """Return an equivalent lookup-table predictor if it is cheaper for this many ``rows``, otherwise ``self``.

        Rows between the same split thresholds get the same prediction. If the threshold grid is small enough, each
        cell is scored once and rows are joined to their cell's prediction.
        """
        if (
            self.table
            or rows < _MIN_LOOKUP_ROWS
            or isinstance(self.model, SQLTransformer)
        ):
            return self
        if self.model.totalNumNodes > _MAX_LOOKUP_NODES:
            return self
        thresholds = self._thresholds()
        stride = math.prod(len(edges) + 1 for edges in thresholds.values())
        if stride > min(rows, _MAX_LOOKUP_CELLS):
            return self
        cells = spark.range(stride).toDF("_cell")
        upper_bounds = {}
        for name, edges in thresholds.items():
            stride //= len(edges) + 1
            bin_index = expr(f"CAST(_cell DIV {stride} % {len(edges) + 1} AS INT)")
            upper_bounds[name] = literal_array([*edges, MAX_ABS_VALUE], "double")[
                bin_index
            ]
        scored = self.predict(cells.withColumns(upper_bounds), "_value").selectExpr(
            "_cell", "_value AS _prediction"
        )
        return replace(self, table=_PredictionLookup(thresholds, materialize(scored)))

    def boosted_rmse(self, held_out: TrainingSet) -> float:
        """Compute a boosted regressor's RMSE in one pass. Return 0 if the training or held-out set is empty."""
        if isinstance(self.model, SQLTransformer) or held_out.size == 0:
            return 0.0
        return math.sqrt(
            self.model.evaluateEachIteration(
                _with_feature_vector(held_out.rows, self.features), "squared"
            )[-1]
        )

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based feature importances, with 0 for features not used in any split."""
        if isinstance(self.model, SQLTransformer):
            return dict.fromkeys(self.features, 0.0)
        return dict(
            zip(
                self.features,
                self.model.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def save(self, path: str) -> None:
        """Save the model as an MLlib pipeline whose first stage assembles the feature columns."""
        assembler = VectorAssembler(
            inputCols=list(self.features), outputCol="_features", handleInvalid="keep"
        )
        PipelineModel([assembler, self.model]).write().overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Predictor:
        assembler, model = PipelineModel.read().session(spark).load(path).stages
        return cls(tuple(assembler.getInputCols()), model)

    def _thresholds(self) -> dict[str, list[float]]:
        """Return each feature's split thresholds. MLlib exposes them to Python only as text, at full precision."""
        splits = set(_SPLIT_PATTERN.findall(self.model.toDebugString))
        return {
            name: sorted(
                {
                    float(threshold)
                    for feature, threshold in splits
                    if int(feature) == position
                }
            )
            for position, name in enumerate(self.features)
        }


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, partitioned once and reused across fits. Forests train on the pre-aggregated ``pools`` if set.

    ``concurrent_fits`` is the number of fits running in parallel. They share the cores, so each needs fewer tasks
    per round.
    """

    rows: DataFrame
    features: tuple[str, ...]
    size: int
    mean_label: float
    pools: DataFrame | None = None
    concurrent_fits: int = 1

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        label: str,
        params: BoostingParams | ForestParams,
    ) -> TrainingSet:
        """Repartition and sort the rows by their unique ``keys``, then checkpoint them.

        MLlib's sampling depends on partitioning and row order. Fixing both makes a fit depend only on the data
        and the seed. Unlabelled rows are dropped. For a forest, data exceeding ``max_rows_per_task`` is
        pre-aggregated with :func:`aggregate_into_pools`, and only the pools are checkpointed.
        """
        spark = df.sparkSession
        labelled = df.withColumn("_label", col(label).cast("double")).dropna(
            subset=["_label"]
        )
        size, mean_label = labelled.agg(count("*"), zeroifnull(avg("_label"))).first()
        rows = _repartition_for_training(labelled, size, keys, params).select(
            "_label", *features
        )
        enable_checkpoints(spark)
        if isinstance(params, BoostingParams) or size <= params.max_rows_per_task:
            return cls(rows.checkpoint(), tuple(features), size, mean_label)
        pools = materialize(aggregate_into_pools(labelled, keys, features, params.seed))
        pools = _repartition_for_training(
            pools, pools.count(), [*features, "_pool"], params
        )
        return cls(rows, tuple(features), size, mean_label, pools.checkpoint())

    def fit_regressor(
        self,
        params: BoostingParams | ForestParams,
        features: Sequence[str] | None = None,
    ) -> Predictor:
        """Fit a regressor on ``features``, defaulting to all prepared features."""
        if self.pools is not None and isinstance(params, ForestParams):
            return self._fit_pools(params, self.pools, 1.0, features)
        return self._fit(params.regressor(), self.rows, features)

    def fit_classifier(
        self,
        params: BoostingParams | ForestParams,
        features: Sequence[str] | None = None,
    ) -> Predictor:
        """Fit a classifier for the probability of label 1 on ``features``, defaulting to all prepared features."""
        if self.pools is not None and isinstance(params, ForestParams):
            if not (params.balanced and 0 < self.mean_label < 1):
                return self.fit_regressor(params, features)
            pos_weight = 0.5 / self.mean_label
            neg_weight = 0.5 / (1 - self.mean_label)
            avg_weight = col("_label") * pos_weight + (1 - col("_label")) * neg_weight
            reweighted = {
                "_weight": col("_weight") * avg_weight,
                "_label": col("_label") * pos_weight / avg_weight,
            }
            return self._fit_pools(
                params,
                self.pools.withColumns(reweighted),
                max(pos_weight, neg_weight),
                features,
            )
        class_frequency = when(col("_label") == 1, self.mean_label).otherwise(
            1 - self.mean_label
        )
        return self._fit(
            params.classifier(),
            self.rows.withColumn("_weight", 0.5 / class_frequency),
            features,
        )

    def _fit_pools(
        self,
        params: ForestParams,
        pools: DataFrame,
        max_row_weight: float,
        features: Sequence[str] | None,
    ) -> Predictor:
        """Fit a forest on pre-aggregated rows.

        MLlib counts each pool as one row, so ``min_leaf`` is enforced as a minimum leaf weight that fewer than
        ``min_leaf`` original rows cannot reach.
        """
        min_fraction = (
            (params.min_leaf - 0.5) * max_row_weight / self.size
            if params.min_leaf > 1
            else 0.0
        )
        estimator = replace(params, min_leaf=1).regressor().setWeightCol("_weight")
        # Add two bins, for missing values and MLlib's implicit zero, so that each quantization level gets its own bin.
        estimator.setParams(
            minWeightFractionPerNode=min(min_fraction, math.nextafter(0.5, 0)),
            maxBins=QUANTIZATION_LEVELS + 2,
        )
        return self._fit(estimator, pools, features)

    def _fit(
        self, estimator: Estimator, rows: DataFrame, features: Sequence[str] | None
    ) -> Predictor:
        feature_cols = tuple(features or self.features)
        if self.size == 0:
            logger.warning("No training rows: the model predicts 0 for everything")
            return Predictor(
                feature_cols,
                SQLTransformer(statement="SELECT *, 0D AS _prediction FROM __THIS__"),
            )
        is_gbt = isinstance(estimator, GBTRegressor | GBTClassifier)
        if is_gbt and _should_use_staggered(
            estimator.getMaxIter(), estimator.getMaxDepth(), estimator.getMaxBins()
        ):
            exprs = [
                f"{finite(name)} AS _{position}"
                for position, name in enumerate(feature_cols)
            ]
            min_rows_per_task = _MIN_STAGGERED_ROWS * self.concurrent_fits
            max_tasks = max(
                2,
                fit_task_count(
                    self.size, min_rows_per_task, BoostingParams.max_rows_per_task
                ),
            )
            return Predictor(
                feature_cols,
                fit_staggered(
                    estimator, rows.selectExpr("_label", *exprs), self.size, max_tasks
                ),
            )
        return Predictor(
            feature_cols, estimator.fit(_with_feature_vector(rows, feature_cols))
        )


def _should_use_staggered(trees: int, depth: int, bins: int) -> bool:
    return trees * depth > _MAX_LEVEL_JOBS and bins <= MAX_BINS


def _repartition_for_training(
    rows: DataFrame,
    size: int,
    keys: Sequence[str],
    params: BoostingParams | ForestParams,
) -> DataFrame:
    num_partitions = fit_task_count(
        size, params.min_rows_per_task, params.max_rows_per_task
    )
    return rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``_features`` vector column with every feature coerced to a finite value."""
    features_sql = ", ".join(map(finite, features))
    return df.withColumn("_features", array_to_vector(expr(f"array({features_sql})")))
