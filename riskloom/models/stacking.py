"""Model stacking with a ridge logistic regression meta-learner."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp

from riskloom.functions.arithmetic import weighted_sum
from riskloom.functions.names import quoted
from riskloom.storage import checkpointed

RIDGE_PENALTY = 0.0005


@dataclass(frozen=True)
class Stacker:
    """A fitted meta-learner with an intercept and one coefficient per base model."""

    intercept: float
    coefficients: dict[str, float]

    def probability(self) -> Column:
        """Return the stacked probability for each row of a score table."""
        return 1 / (1 + exp(-(weighted_sum(self.coefficients) + self.intercept)))


def fit_stacker(
    score_table: DataFrame,
    label_col: str,
    models: Sequence[str],
    penalty: float = RIDGE_PENALTY,
) -> Stacker | None:
    """Fit on unscaled scores, minimising mean log loss plus `penalty` times the squared L2 norm.

    Returns None unless both classes are present.
    """
    features = array_to_vector(array(*map(quoted, models))).alias("features")
    train_df = checkpointed(score_table.select(label_col, features))
    if not train_df.agg(F.min(label_col) < F.max(label_col)).first()[0]:
        return None
    # Double the penalty because MLlib halves its L2 term.
    estimator = LogisticRegression(
        labelCol=label_col,
        regParam=2 * penalty,
        standardization=False,
        tol=1e-13,
        maxIter=500,
    )
    lr_model = estimator.fit(train_df)
    return Stacker(
        lr_model.intercept,
        dict(zip(models, map(float, lr_model.coefficients.toArray()))),
    )
