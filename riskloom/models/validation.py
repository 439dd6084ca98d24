"""Cross-validation: train one early-stopped model per fold and score examples with them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from operator import call
from statistics import mean

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when, xxhash64

from riskloom.functions.rowwise import row_mean, row_std
from riskloom.models.boosting import (
    PROBABILITY_COLUMN,
    BoostingSettings,
    TreeModel,
    fit_trees,
)
from riskloom.models.curves import compute_auc_per_tree, quantile_sample_flag
from riskloom.models.examples import (
    FEATURES_COLUMN,
    Examples,
    FoldPlan,
    prepare_examples,
)
from riskloom.models.importance import read_leaf_values
from riskloom.operators.cleaning import split_by_label
from riskloom.operators.columns import melt
from riskloom.operators.folds import FOLD_COL, split_fold
from riskloom.operators.roc import roc_auc
from riskloom.session import run_concurrently
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.storage import read_json, get_shared_folder, create_small_df, write_json
from riskloom.versions import find_latest_version, new_version

# Fold number used in reports for metrics pooled across all folds.
POOLED_FOLD = 0

_TREES_PER_BLOCK = 100
_MIN_BOOSTED_TREES = 2

AucCurve = Sequence[float | None]


@dataclass(frozen=True)
class FoldFit:
    """A fold's model, truncated at its best iteration, and its AUC curves until training stopped."""

    model: TreeModel
    kept_trees: int
    valid_auc: AucCurve
    train_auc: AucCurve


def find_early_stop(curve: AucCurve, patience: int) -> tuple[int, int | None]:
    """Return the earliest best round and the early-stopping round (or None), both 1-based."""
    best_round = 1
    for round_no, auc in enumerate(curve, start=1):
        if auc is not None and auc > curve[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return best_round, round_no
    return best_round, None


@dataclass(frozen=True)
class CrossValidation:
    """The result of cross-validation: the input examples and each fold's fit."""

    examples: Examples
    fits: Mapping[int, FoldFit]

    def scores(self) -> DataFrame:
        """Return every example's label, fold and `probability` in a single pass.

        Labelled examples get their out-of-fold prediction. Unlabelled examples get the mean
        prediction of all fold models.
        """
        scored, columns = self._score_with_all(self.examples.rows)
        # Spark evaluates a model's trees only for rows where its probability is not masked out.
        has_model = coalesce(col(FOLD_COL).isin(list(self.fits)), lit(False))
        masked_scores = {
            column: when(~has_model | (col(FOLD_COL) == fold), col(column))
            for fold, column in zip(self.fits, columns)
        }
        probability = row_mean(columns).alias(PROBABILITY_COLUMN)
        return scored.withColumns(masked_scores).select(
            APPLICANT_ID, TARGET, FOLD_COL, probability
        )

    def scores_per_model(self) -> DataFrame:
        """Return each unlabelled example's per-fold probabilities, with their mean and stddev."""
        _, unlabelled = split_by_label(self.examples.rows, TARGET)
        scored, columns = self._score_with_all(unlabelled)
        stats = {
            "mean_probability": row_mean(columns),
            "std_probability": row_std(columns),
        }
        return melt(scored.withColumns(stats), columns, [APPLICANT_ID, *stats]).select(
            APPLICANT_ID,
            (col("column_no") + 1).alias(FOLD_COL),
            col("value").alias(PROBABILITY_COLUMN),
            *stats,
        )

    def training_aucs(self) -> DataFrame:
        """Compute the training AUC of each fold's truncated model."""
        labelled, _ = split_by_label(self.examples.rows, TARGET)
        scored, columns = self._score_with_all(
            labelled.withColumnRenamed(FOLD_COL, "own_fold")
        )
        per_model = melt(scored, columns, [TARGET, "own_fold"])
        train_scores = per_model.withColumn(FOLD_COL, col("column_no") + 1).filter(
            f"{FOLD_COL} != own_fold"
        )
        return roc_auc(train_scores, TARGET, "value", [FOLD_COL])

    def curves(self) -> DataFrame:
        """Return the AUC per fold and boosting round. `train_auc` is null unless it was tracked."""
        points = [
            (fold, round_no, *aucs, round_no == fit.kept_trees)
            for fold, fit in self.fits.items()
            for round_no, aucs in enumerate(zip(fit.train_auc, fit.valid_auc), start=1)
        ]
        schema = f"{FOLD_COL} int, round_no int, train_auc double, valid_auc double, is_best boolean"
        return create_small_df(self.examples.rows.sparkSession, points, schema)

    def save_models(self, output_dir: str) -> dict[int, str]:
        """Save each fold's model under `output_dir` and return the paths by fold."""
        spark = self.examples.rows.sparkSession
        paths = {fold: f"{output_dir}/fold-{fold}" for fold in self.fits}
        run_concurrently(
            spark, lambda fold: self.fits[fold].model.save(spark, paths[fold]), paths
        )
        return paths

    def _score_with_all(self, vectors: DataFrame) -> tuple[DataFrame, list[str]]:
        columns = [f"{PROBABILITY_COLUMN}_{fold}" for fold in self.fits]
        for column, fit in zip(columns, self.fits.values()):
            vectors = fit.model.with_probability(vectors, column)
        return vectors, columns


def cross_validate(
    examples: Examples, settings: BoostingSettings, track_training: bool = False
) -> CrossValidation:
    """Train each fold's model with early stopping on validation AUC, truncating at the best round.

    Folds run concurrently. Each fit is cached in the application's shared folder under a hash of
    its data and settings, so jobs that report on the same training run reuse it. `track_training`
    also records training AUC.
    """
    if not examples.folds:
        raise ValueError("Prepare the examples with a FoldPlan to cross-validate them")
    spark = examples.rows.sparkSession
    cache_dir = f"{get_shared_folder(spark)}/fits-{_compute_fingerprint(examples, settings, track_training)}"

    def load_or_fit(fold: int) -> FoldFit:
        if path := find_latest_version(spark, f"{cache_dir}/fold-{fold}"):
            return FoldFit(
                TreeModel.load(spark, path), *read_json(spark, f"{path}/curves.json")
            )
        with new_version(spark, f"{cache_dir}/fold-{fold}") as path:
            fit = _fit_with_early_stopping(
                examples, fold, settings, track_training, path
            )
            write_json(
                spark,
                [fit.kept_trees, fit.valid_auc, fit.train_auc],
                f"{path}/curves.json",
            )
        return fit

    fits = run_concurrently(spark, load_or_fit, examples.folds)
    truncated_fits = (replace(fit, model=fit.model.cut(fit.kept_trees)) for fit in fits)
    return CrossValidation(examples, dict(zip(examples.folds, truncated_fits)))


def fit_with_cross_validation(
    feature_matrix: DataFrame, settings: BoostingSettings
) -> TreeModel:
    """Fit one model on all labelled rows, using the mean best tree count across folds.

    A single fit leaves most cores idle, so it runs alongside the folds at their initial tree count.
    A smaller model is a prefix of a larger one, so it is then truncated, or refitted if too small.
    """
    examples = prepare_examples(feature_matrix, FoldPlan(seed=settings.seed))
    initial_settings = replace(settings, max_trees=_next_tree_count(0, settings))
    tasks = (
        lambda: cross_validate(examples, settings),
        lambda: fit_trees(examples, initial_settings),
    )
    cv_result, model = run_concurrently(feature_matrix.sparkSession, call, tasks)
    mean_tree_count = mean(fit.kept_trees for fit in cv_result.fits.values())
    tree_count = min(
        max(round(mean_tree_count), _MIN_BOOSTED_TREES), settings.max_trees
    )
    if tree_count <= initial_settings.max_trees:
        return model.cut(tree_count)
    return fit_trees(examples, replace(settings, max_trees=tree_count))


def build_auc_report(scores: DataFrame) -> DataFrame:
    """Compute out-of-fold AUC from `CrossValidation.scores`, per fold and overall (`POOLED_FOLD`)."""
    labelled, _ = split_by_label(scores, TARGET)
    with_pooled_fold = labelled.withColumn(
        FOLD_COL, explode(array(FOLD_COL, lit(POOLED_FOLD)))
    )
    return roc_auc(with_pooled_fold, TARGET, PROBABILITY_COLUMN, [FOLD_COL])


def pooled_auc(scores: DataFrame) -> tuple[int, float | None]:
    """Return the number of labelled rows in `CrossValidation.scores` and their pooled AUC."""
    labelled, _ = split_by_label(scores, TARGET)
    pooled = roc_auc(labelled, TARGET, PROBABILITY_COLUMN).first()
    return pooled.positives + pooled.negatives, pooled.auc


def _compute_fingerprint(examples: Examples, *options: object) -> str:
    labelled, _ = split_by_label(examples.rows, TARGET)
    row_hash = xxhash64(
        APPLICANT_ID, TARGET, FOLD_COL, vector_to_array(col(FEATURES_COLUMN))
    )
    checksum = labelled.agg(F.sum(row_hash.cast("decimal(28)"))).first()[0]
    layout = (
        list(examples.features),
        examples.fills,
        examples.rows.rdd.getNumPartitions(),
    )
    return sha256(repr((checksum, layout, options)).encode()).hexdigest()


def _next_tree_count(fitted_trees: int, settings: BoostingSettings) -> int:
    return min(2 * fitted_trees or settings.patience * 3 // 2, settings.max_trees)


def _fit_with_early_stopping(
    examples: Examples,
    fold: int,
    settings: BoostingSettings,
    track_training: bool,
    path: str,
) -> FoldFit:
    """Fit one fold, save its untruncated model at `path` and return it with its AUC curves.

    MLlib can neither monitor AUC nor resume training, so a model that is still improving is
    refitted with twice as many trees. The fixed seed reproduces the earlier trees, so only the new
    ones are evaluated, one block at a time. The curves end where early stopping triggers.
    """
    spark = examples.rows.sparkSession
    is_held_out = col(FOLD_COL) == fold
    train_examples = replace(examples, rows=split_fold(examples.rows, fold)[0])
    eval_df = examples.rows.filter(
        is_held_out.isNotNull() if track_training else is_held_out
    )
    flags = is_held_out.alias("held_out"), quantile_sample_flag(examples.labelled_rows)
    valid_auc = []
    train_auc = []
    leaf_values = []
    stop_round = None
    while not stop_round and len(valid_auc) < settings.max_trees:
        if len(valid_auc) == len(leaf_values):
            tree_count = _next_tree_count(len(leaf_values), settings)
            model = fit_trees(train_examples, replace(settings, max_trees=tree_count))
            model.save(spark, path)
            leaf_values = read_leaf_values(spark, path)
        block = range(
            len(valid_auc), min(len(valid_auc) + _TREES_PER_BLOCK, len(leaf_values))
        )
        leaves_df = model.with_leaves(eval_df).select(TARGET, *flags, "leaves")
        aucs = _auc_after_trees(leaves_df, leaf_values, block)
        valid_auc += [aucs.get((True, tree)) for tree in block]
        train_auc += [aucs.get((False, tree)) for tree in block]
        best_round, stop_round = find_early_stop(valid_auc, settings.patience)
    return FoldFit(model, best_round, valid_auc[:stop_round], train_auc[:stop_round])


def _auc_after_trees(
    reached: DataFrame, values: Sequence[Sequence[float]], block: range
) -> dict[tuple[bool, int], float | None]:
    """Return the exact AUC after each tree in `block`, keyed by `(held_out, tree)`."""
    points = compute_auc_per_tree(reached, values, block).collect()
    return {(point.held_out, point.tree): point.auc for point in points}
