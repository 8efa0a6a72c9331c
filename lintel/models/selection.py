"""Classifier comparison and hyperparameter tuning using exact ROC AUC on held-out data.

Imputation and scaling are refitted on each training set to prevent leakage from held-out rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.concurrency import MAX_CONCURRENT_JOBS, map_jobs
from lintel.frames import union_all
from lintel.functions.draws import SEED
from lintel.functions.sql import col, literal, named
from lintel.models.base import TrainingSet, Learner, Model, fit_model
from lintel.models.features import Encoder
from lintel.models.trees import Forest, TreeModel, depth_of, fit_size
from lintel.operators.metrics import unpivot_model_scores
from lintel.operators.roc import classifier_metrics, roc_auc
from lintel.operators.sampling import N_FOLDS, ExactSampler, stratified_folds
from lintel.sources.scratch import checkpoint, materialize

CURVE_PERCENTS = (20, 40, 60, 80, 100)

# Limit concurrency: each forest already runs several fits, and deep forests are memory-intensive.
_MAX_CONCURRENT_FORESTS = 4
_MAX_CONCURRENT_FOREST_ROWS = 200_000


@dataclass(frozen=True)
class ClassificationTask:
    """A classification problem: ``rows`` with a unique ``key``, a 0/1 ``label`` and a ``split`` column."""

    rows: DataFrame
    features: Encoder
    key: str
    label: str = "label"

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out test split."""
        return self.rows.filter("split = 'test'")

    def examples(self, df: DataFrame | None = None) -> TrainingSet:
        """Build a training set from ``df`` (default: the training split), fitting the encoder on the same rows."""
        return TrainingSet.build(
            self.features, self.train if df is None else df, self.key, self.label
        )

    def fit(self, learner: Learner) -> Model:
        """Fit the learner on the training split."""
        return fit_model(learner, self.features, self.train, self.key, self.label)


def fit_models(
    task: ClassificationTask, learners: Mapping[str, Learner]
) -> dict[str, Model]:
    """Fit several learners concurrently on a shared encoded training set."""
    training_set = task.examples()
    models = map_jobs(
        task.rows.sparkSession,
        lambda learner: learner.fit(training_set),
        learners.values(),
    )
    return dict(zip(learners, models, strict=True))


def score_models(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Add one score column per model, named after the model."""
    for name, model in models.items():
        df = model.score(df, name)
    return df


def compare_models(
    scores_df: DataFrame, models: Sequence[str], label: str = "label"
) -> DataFrame:
    """Compute train accuracy, test accuracy and test ROC AUC from ``split`` and one probability column per model."""
    unpivoted_df = unpivot_model_scores(
        scores_df, {name: name for name in models}, "split", label
    )
    metric_aggs = named(
        n_train="sum(IF(split = 'train', n_rows, 0))",
        n_test="sum(IF(split = 'test', n_rows, 0))",
        train_accuracy="max(IF(split = 'train', accuracy, NULL))",
        test_accuracy="max(IF(split = 'test', accuracy, NULL))",
        test_auc="max(IF(split = 'test', auc, NULL))",
    )
    return (
        classifier_metrics(unpivoted_df, label, "score", ["model", "split"])
        .groupBy("model")
        .agg(*metric_aggs)
    )


def cross_validate(
    task: ClassificationTask,
    learners: Mapping[str, Learner],
    k: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return each learner's ROC AUC on ``k`` shared stratified folds, with the mean and population standard deviation.

    Forests that differ only in tree count and depth share one fit, because truncating a random forest
    to its first trees and top levels gives exactly the forest that the smaller settings would produce.
    """
    spark = task.rows.sparkSession
    folds_df = stratified_folds(task.train, task.key, task.label, k, seed)
    training_sets = map_jobs(
        spark, lambda fold: task.examples(folds_df.filter(f"fold != {fold}")), range(k)
    )

    def score_fold(job: tuple[Mapping[str, Learner], int]) -> DataFrame:
        group, fold = job
        score_cols = {name: f"_score{i}" for i, name in enumerate(group)}
        learners_by_col = {score_cols[name]: learner for name, learner in group.items()}
        model, scored_df = _fit_and_score(
            learners_by_col, training_sets[fold], folds_df.filter(f"fold = {fold}")
        )
        return _materialize_scores_and_release(
            model, unpivot_model_scores(scored_df, score_cols, "fold", task.label)
        )

    jobs = [
        (group, fold) for fold in range(k) for group in _group_by_shared_fit(learners)
    ]
    only_forests = all(isinstance(learner, Forest) for learner in learners.values())
    max_concurrency = (
        _forest_concurrency(training_sets[0].n_rows)
        if only_forests
        else MAX_CONCURRENT_JOBS
    )
    scores_df = union_all(map_jobs(spark, score_fold, jobs, max_concurrency))
    fold_aucs_sql = ", ".join(f"max(IF(fold = {fold}, auc, NULL))" for fold in range(k))
    summary_aggs = named(
        n_train="sum(n_positive + n_negative)", fold_aucs=f"array({fold_aucs_sql})"
    )
    auc_aggs = named(mean_auc="avg(auc)", std_auc="stddev_pop(auc)")
    return (
        roc_auc(scores_df, task.label, "score", ["model", "fold"])
        .groupBy("model")
        .agg(*summary_aggs, *auc_aggs)
    )


def grid_search(
    task: ClassificationTask,
    grid: Sequence[Learner],
    k: int = N_FOLDS,
    seed: int = SEED,
) -> tuple[DataFrame, Model]:
    """Return the :func:`rank_settings` report and the best learner refitted on the training split."""
    report_df = rank_settings(task, grid, k, seed)
    return report_df, task.fit(grid[report_df.filter("is_best").first().setting])


def rank_settings(
    task: ClassificationTask,
    grid: Sequence[Learner],
    k: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate every setting and select the highest mean AUC, breaking ties by grid order.

    The report has one row per ``setting`` (its index in ``grid``), with the selected one flagged as ``is_best``.
    """
    cv_results_df = cross_validate(
        task, {str(i): learner for i, learner in enumerate(grid)}, k, seed
    )
    report_df = checkpoint(
        cv_results_df.selectExpr("int(model) AS setting", "* EXCEPT (model)")
    )
    best_setting = (
        report_df.orderBy(F.desc_nulls_last("mean_auc"), "setting").first().setting
    )
    return report_df.withColumn("is_best", F.col("setting") == best_setting)


def feature_ablation(
    task: ClassificationTask, forest: Forest, n_drop: int = 5
) -> DataFrame:
    """Return one row comparing a forest's test ROC AUC with and without its ``n_drop`` least important features."""
    full_model = task.fit(forest)
    least_important = (
        full_model.importances(task.rows.sparkSession)
        .orderBy(F.desc("importance_rank"))
        .head(n_drop)
    )
    dropped_features = [row.feature for row in least_important]
    reduced_model = replace(task, features=task.features.without(dropped_features)).fit(
        forest
    )

    scored_df = score_models(
        {"_full": full_model, "_reduced": reduced_model}, task.test
    )
    unpivoted_df = unpivot_model_scores(
        scored_df, {"full": "_full", "reduced": "_reduced"}, task.label
    )
    summary_df = roc_auc(unpivoted_df, task.label, "score", ["model"]).agg(
        *named(
            n_features=str(len(full_model.encoder.features)),
            n_reduced=str(len(reduced_model.encoder.features)),
            dropped_features=literal(dropped_features),
            auc_full="max(IF(model = 'full', auc, NULL))",
            auc_reduced="max(IF(model = 'reduced', auc, NULL))",
        )
    )
    return summary_df.selectExpr("*", "auc_full - auc_reduced AS auc_difference")


def learning_curve(
    task: ClassificationTask,
    learner: Learner,
    percents: Sequence[int] = CURVE_PERCENTS,
    seed: int = SEED,
    on_largest_model: Callable[[Model], None] | None = None,
) -> DataFrame:
    """Refit on nested random training samples of increasing size and return the train and test ROC AUC of each.

    If the learner caps its training rows, percentages are relative to that cap; ``n_fit`` is each fit's actual size.
    Models are released right after scoring. The one fitted on the largest sample is first passed to ``on_largest_model``.
    """
    spark = task.rows.sparkSession
    train_df = task.train.filter(col(task.label).isNotNull())
    sampler = ExactSampler(train_df, task.key, ["curve"], seed)
    max_size = fit_size(learner, sampler.n_rows)
    sizes = {pct: max_size * pct // 100 for pct in sorted(percents, reverse=True)}
    sample_filters = dict(
        zip(
            sizes,
            sampler.winners([("curve", size) for size in sizes.values()]),
            strict=True,
        )
    )

    def score_sample(pct: int) -> DataFrame:
        eval_df = task.rows.filter((F.col("split") == "test") | sample_filters[pct])
        if sizes[pct] == 0:
            model = None
            scored_df = eval_df.selectExpr("*", "double(NULL) AS _score")
        else:
            model = learner.fit(task.examples(train_df.filter(sample_filters[pct])))
            if on_largest_model is not None and pct == max(percents):
                on_largest_model(model)
            scored_df = model.score(eval_df, "_score")
        return _materialize_scores_and_release(
            model,
            scored_df.select(
                F.lit(pct).alias("train_pct"), "split", col(task.label), "_score"
            ),
        )

    scores_df = union_all(
        map_jobs(spark, score_sample, sizes, _forest_concurrency(max_size))
    )
    metric_aggs = named(
        n_fit="sum(IF(split = 'train', n_positive + n_negative, 0))",
        n_test=literal(task.test.count()),
        train_auc="max(IF(split = 'train', auc, NULL))",
        test_auc="max(IF(split = 'test', auc, NULL))",
    )
    return (
        roc_auc(scores_df, task.label, "_score", ["train_pct", "split"])
        .groupBy("train_pct")
        .agg(*metric_aggs)
    )


def _materialize_scores_and_release(
    model: Model | None, scores_df: DataFrame
) -> DataFrame:
    """Materialize the scores of a model that is no longer needed, then release its cluster resources."""
    materialized_df = materialize(scores_df)
    if isinstance(model, TreeModel):
        model.release()
    return materialized_df


def _forest_concurrency(n_rows: int) -> int:
    return max(
        1, min(_MAX_CONCURRENT_FORESTS, _MAX_CONCURRENT_FOREST_ROWS // max(n_rows, 1))
    )


def _group_by_shared_fit(learners: Mapping[str, Learner]) -> list[dict[str, Learner]]:
    """Group learners that can share a single fit."""
    groups: dict[object, dict[str, Learner]] = {}
    for name, learner in learners.items():
        group_key = _shared_fit_key(learner) if isinstance(learner, Forest) else name
        groups.setdefault(group_key, {})[name] = learner
    return list(groups.values())


def _shared_fit_key(forest: Forest) -> Forest:
    """Return the settings that must match to share a fit. With ``max_rows``, depth determines the training sample."""
    return replace(
        forest, n_trees=0, max_depth=forest.max_depth if forest.max_rows else None
    )


def _fit_and_score(
    learners: Mapping[str, Learner], training_set: TrainingSet, validation_df: DataFrame
) -> tuple[Model, DataFrame]:
    """Fit one shared model for a group of learners and add a score column for each learner."""
    (column, learner), *others = learners.items()
    if not others:
        model = learner.fit(training_set)
        return model, model.score(validation_df, column)
    n_trees = {column: forest.n_trees for column, forest in learners.items()}
    depths = {column: depth_of(forest) for column, forest in learners.items()}
    largest_forest = replace(
        learner, n_trees=max(n_trees.values()), max_depth=max(depths.values())
    )
    model = largest_forest.fit(training_set, stops=n_trees.values())
    return model, model.score_first_trees(validation_df, n_trees, depths)
