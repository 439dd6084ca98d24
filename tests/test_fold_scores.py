"""Tests for out-of-fold scoring, using stub models that raise on rows from other folds."""

from dataclasses import dataclass

from pyspark.sql.functions import col, raise_error, when

from riskloom.models.examples import Examples
from riskloom.models.validation import CrossValidation, FoldFit


@dataclass
class FoldCheckingModel:
    fold: int

    def with_probability(self, df, output_col):
        fold_check = when(col("fold") != self.fold, raise_error("Not this model's row"))
        return df.withColumn(output_col, fold_check.otherwise(self.fold / 4))


def test_labelled_row_is_scored_only_by_its_own_fold_model(spark):
    df = spark.range(4).selectExpr("id AS sk_id_curr", "int(nullif(id, 0)) AS fold")
    examples = Examples(df.withColumn("target", col("fold") % 2), [])
    fits = {fold: FoldFit(FoldCheckingModel(fold), 1, [], []) for fold in (1, 2, 3)}
    scores_df = CrossValidation(examples, fits).scores().select("fold", "probability")
    assert dict(scores_df.collect()) == {None: 0.5, 1: 0.25, 2: 0.5, 3: 0.75}
