"""Gradient-boosted tree model of credit default: training, scoring, truncation and persistence."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, when

from riskloom.models.examples import (
    FEATURES_COLUMN,
    Examples,
    ImputationValues,
    build_feature_vector,
)
from riskloom.operators.cleaning import split_by_label
from riskloom.operators.folds import SEED
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.storage import exists, read_json, write_json

PROBABILITY_COLUMN = "probability"

# MLlib's two raw output columns. Spark prunes whichever one a query does not use.
_MARGINS_COLUMN = "_margins"
_LEAVES_COLUMN = "_leaves"


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Attributes:
        max_trees: Maximum number of trees.
        patience: Number of trees without a validation AUC improvement before early stopping.
        learning_rate: Weight of every tree except the first, which MLlib always gives weight 1.
        max_leaves: Maximum leaves per tree. Limits tree size together with `max_depth`.
        feature_share: Fraction of features considered at each split.
        row_share: Fraction of rows sampled for each tree.
        min_leaf_rows: Minimum number of rows per leaf.
        min_split_gain: Minimum loss reduction required for a split, summed over its rows.
    """

    max_trees: int = 10_000
    patience: int = 200
    learning_rate: float = 0.02
    max_leaves: int = 34
    max_depth: int = 8
    feature_share: float = 0.9497036
    row_share: float = 0.8715623
    min_leaf_rows: int = 158
    min_split_gain: float = 0.0222415
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.max_trees, self.patience) < 1 or self.max_leaves < 2:
            raise ValueError(
                "Boosting needs at least one tree, two leaves and a patience of one"
            )

    @property
    def depth(self) -> int:
        """Effective maximum depth. MLlib grows trees level-wise, so `max_leaves` also caps it."""
        return min(self.max_depth, int(math.log2(self.max_leaves)))


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble and the metadata needed to predict default probabilities."""

    trees: GBTClassificationModel
    features: Sequence[str]
    fills: ImputationValues
    prior_log_odds: float
    training_partitions: int

    def score(
        self, df: DataFrame, keep_columns: Sequence[str] = (APPLICANT_ID,)
    ) -> DataFrame:
        """Score a batch or streaming DataFrame, returning `keep_columns` and `probability`."""
        vectors = df.select(
            *keep_columns, build_feature_vector(df, self.features, self.fills)
        )
        return self.with_probability(vectors).drop(FEATURES_COLUMN)

    def with_probability(
        self, vectors: DataFrame, output_column: str = PROBABILITY_COLUMN
    ) -> DataFrame:
        """Add the default probability to rows that already have a feature vector."""
        log_odds = 2 * vector_to_array(col(_MARGINS_COLUMN))[1] + self.prior_log_odds
        probability = 1 / (1 + exp(-log_odds))
        return (
            self.trees.transform(vectors)
            .withColumn(output_column, probability)
            .drop(_MARGINS_COLUMN, _LEAVES_COLUMN)
        )

    def with_leaves(self, vectors: DataFrame) -> DataFrame:
        """Add `leaves`, the row's leaf index in each tree."""
        leaves = vector_to_array(col(_LEAVES_COLUMN)).cast("array<int>")
        return (
            self.trees.transform(vectors)
            .withColumn("leaves", leaves)
            .drop(_MARGINS_COLUMN, _LEAVES_COLUMN)
        )

    def cut(self, num_trees: int) -> "TreeModel":
        """Return the model truncated to its first `num_trees` trees."""
        if num_trees >= self.trees.getNumTrees:
            return self
        # MLlib exposes this constructor only on the JVM.
        java_model = self.trees._java_obj
        jvm = SparkSession.active()._jvm
        trees = java_model.trees()[:num_trees]
        weights = java_model.treeWeights()[:num_trees]
        truncated = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(), trees, weights, java_model.numFeatures()
        )
        return replace(
            self, trees=self.trees._copyValues(GBTClassificationModel(truncated))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees in MLlib format, and the feature names and other metadata as JSON."""
        self.trees.write().overwrite().save(f"{path}/trees")
        metadata = {
            "features": list(self.features),
            "fills": asdict(self.fills),
            "prior_log_odds": self.prior_log_odds,
            "training_partitions": self.training_partitions,
            "learning_rate": self.trees.getStepSize(),
        }
        write_json(spark, metadata, f"{path}/inputs.json")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether `save` has completed at this path."""
        return exists(spark, f"{path}/inputs.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load a model written by `save`."""
        metadata = read_json(spark, f"{path}/inputs.json")
        trees = GBTClassificationModel.load(f"{path}/trees")
        training_stats = metadata["prior_log_odds"], metadata["training_partitions"]
        return cls(
            trees,
            metadata["features"],
            ImputationValues(**metadata["fills"]),
            *training_stats,
        )


def fit_trees(examples: Examples, settings: BoostingSettings) -> TreeModel:
    """Fit `max_trees` trees on the labelled examples.

    MLlib starts from even odds and, at a low learning rate, would need hundreds of trees to reach
    the base rate. Balancing the class weights and adding the prior log-odds back at scoring time
    gives calibrated probabilities from the first tree.
    """
    labelled_df, _ = split_by_label(examples.rows, TARGET)
    num_rows, num_defaults = labelled_df.agg(count("*"), F.sum(TARGET)).first()
    if num_rows == 0:
        raise ValueError("There are no labelled rows to train on")
    odds = (num_defaults + 0.5) / (num_rows - num_defaults + 0.5)
    weighted_df = labelled_df.withColumn(
        "weight", when(col(TARGET) == 1, 1 / odds).otherwise(1.0)
    )
    # MLlib's gain is per unit of weight, so divide by the minimum weight of a splittable node.
    min_split_weight = 2 * settings.min_leaf_rows * min(1, 1 / odds)
    classifier = GBTClassifier(
        featuresCol=FEATURES_COLUMN,
        labelCol=TARGET,
        weightCol="weight",
        leafCol=_LEAVES_COLUMN,
        predictionCol="",
        maxIter=settings.max_trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.depth,
        featureSubsetStrategy=str(float(settings.feature_share)),
        subsamplingRate=settings.row_share,
        minInstancesPerNode=settings.min_leaf_rows,
        minInfoGain=settings.min_split_gain / min_split_weight,
        seed=settings.seed,
    )
    classifier.setRawPredictionCol(_MARGINS_COLUMN).setProbabilityCol("")
    with examples.turn:
        trees = classifier.fit(weighted_df)
    num_partitions = examples.rows.rdd.getNumPartitions()
    return TreeModel(
        trees, examples.features, examples.fills, math.log(odds), num_partitions
    )
