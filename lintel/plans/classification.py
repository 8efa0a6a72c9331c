"""Training and model selection for classifiers that predict whether a home is priced above the median."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from lintel.concurrency import run_jobs
from lintel.frames import create_small_dataframe
from lintel.functions.sql import literal, literal_at
from lintel.models import selection
from lintel.models.base import Learner, Model, classify
from lintel.models.linear import Logistic
from lintel.models.selection import ClassificationTask
from lintel.models.storage import load_model, save_model
from lintel.models.trees import Boosting, Forest, Tree, TreeModel
from lintel.operators import metrics, profiling, roc
from lintel.operators.bootstrap import bootstrap_auc_difference
from lintel.plans.housing import KEY, clean, coerce_listing_types, build_high_value_task
from lintel.sources.scratch import checkpoint
from lintel.sources.store import Store
from lintel.sources.tables import read_table

VALUE_MODEL = "value_model"
GRID_REPORT = "forest_grid"

LOGISTIC_MODELS = {"baseline": Logistic(c=1.0), "strong": Logistic(c=0.01)}
CONTROLLED_TREE = Tree(max_depth=5, min_split=20)
FOREST = Forest(n_trees=100, max_depth=10)
BOOSTING = Boosting(n_trees=100, learning_rate=0.1, max_depth=3)
TUNED_FOREST = Forest(n_trees=200, max_depth=None, min_leaf=1)
FOREST_GRID = tuple(
    Forest(*params) for params in product((50, 100, 200), (None, 10, 5), (1, 5))
)
TREE_MODELS = {
    "tree_full": Tree(),
    "tree_controlled": CONTROLLED_TREE,
    "tree_gini": Tree(max_depth=5),
    "tree_entropy": Tree(max_depth=5, criterion="entropy"),
    "forest": FOREST,
    "boosting": BOOSTING,
}


def train_value_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train logistic regression at two regularization strengths and evaluate both on the test set.

    Writes the test scores, the class balance, the baseline's classification report, ROC curve and
    threshold sweep, and a bootstrap confidence interval for the difference in ROC AUC.
    """
    store = Store(spark, output_dir)
    task = _build_task(spark, data_dir)
    scored = selection.score_models(
        selection.fit_models(task, LOGISTIC_MODELS), task.test
    )
    scores = store.write(
        "logistic_scores", scored.select(KEY, "label", *LOGISTIC_MODELS)
    )
    unpivoted = metrics.unpivot_model_scores(
        scores, {name: name for name in LOGISTIC_MODELS}, "label"
    )
    metric_exprs = (
        "n_rows AS n_test",
        "tp",
        "fp",
        "fn",
        "tn",
        "precision",
        "recall",
        "f1",
        "auc",
    )
    reports = {
        "auc_difference": lambda: bootstrap_auc_difference(
            scores, KEY, "label", "baseline", "strong"
        ),
        "roc_curve": lambda: roc.roc_curve(scores, "label", "baseline"),
        "train_class_balance": lambda: profiling.class_balance(task.train, "label"),
        "classification_report": lambda: metrics.classification_report(
            scores, "label", "baseline"
        ),
        "threshold_sweep": lambda: metrics.threshold_sweep(scores, "label", "baseline"),
        "logistic_metrics": lambda: roc.classifier_metrics(
            unpivoted, "label", "score", ["model"]
        ).selectExpr(
            "model", f"{literal(task.train.count())} AS n_train", *metric_exprs
        ),
    }
    return store.write_all(reports)["logistic_metrics"]


def train_tree_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train four decision trees, a random forest and boosted trees, and compare train and test performance.

    Writes ``tree_scores`` for every home, ``forest_top_features`` and ``fit_sizes`` (training row count per model).
    """
    task = _build_task(spark, data_dir)
    models = selection.fit_models(task, TREE_MODELS)
    fit_sizes = [(name, model.n_fit) for name, model in models.items()]
    tables = Store(spark, output_dir).write_all(
        {
            "fit_sizes": lambda: create_small_dataframe(
                spark, fit_sizes, "model string, n_fit bigint"
            ),
            "tree_scores": lambda: selection.score_models(models, task.rows).select(
                KEY, "split", "label", *models
            ),
            "forest_top_features": lambda: models["forest"]
            .importances(spark)
            .filter("importance_rank <= 5"),
        }
    )
    return selection.compare_models(tables["tree_scores"], list(models))


def tune_and_save_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search 18 forest configurations, save the best model with its preprocessing, and verify that it reloads."""
    store = Store(spark, output_dir)
    task = _build_task(spark, data_dir)
    report = store_forest_search(task, store)
    _save_and_verify(task.fit(load_best_forest_params(store)), task.test, store)
    return report


def store_forest_search(task: ClassificationTask, store: Store) -> DataFrame:
    """Cross-validate the forest parameter grid and write per-fold results with the best configuration flagged."""
    report = selection.rank_settings(task, FOREST_GRID)
    param_values = {
        "n_trees": [forest.n_trees for forest in FOREST_GRID],
        "max_depth": [forest.max_depth or 0 for forest in FOREST_GRID],
        "min_leaf": [forest.min_leaf for forest in FOREST_GRID],
    }
    param_exprs = (
        f"int({literal_at(values, 'setting')}) AS {name}"
        for name, values in param_values.items()
    )
    return store.write(
        GRID_REPORT,
        report.selectExpr(*param_exprs, "n_train", "fold_aucs", "mean_auc", "is_best"),
    )


def load_best_forest_params(store: Store) -> Forest:
    """Return the best configuration from the saved grid search, or the default forest if none is saved."""
    if not store.has(GRID_REPORT):
        return FOREST
    best_params = store.read(GRID_REPORT).filter("is_best").first()
    return Forest(
        best_params.n_trees, best_params.max_depth or None, best_params.min_leaf
    )


def logistic_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all homes at two regularization strengths and return predicted probabilities."""
    task = _build_task(spark, data_dir, hold_out=False)
    models = selection.fit_models(
        task, {f"prob_{name}": learner for name, learner in LOGISTIC_MODELS.items()}
    )
    return selection.score_models(models, task.rows).select(KEY, "label", *models)


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shallow, interpretable decision tree and return each home's leaf ID and predicted probability."""
    task = _build_task(spark, data_dir)
    tree = task.fit(CONTROLLED_TREE)
    scored = classify(tree, tree.with_leaf(task.rows))
    return scored.select(
        KEY, "split", "label", "leaf_id", "probability", "predicted_class"
    )


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and score all homes."""
    return _score_all_homes(_build_task(spark, data_dir), FOREST)


def boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training set and score all homes."""
    return _score_all_homes(_build_task(spark, data_dir), BOOSTING)


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the encoded features by random forest feature importance."""
    return _build_task(spark, data_dir).fit(FOREST).importances(spark)


def score_listings_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a random forest with its preprocessing, reload it, and write its scores for the raw listings.

    The output includes probabilities from both the original and reloaded models to show that they match.
    """
    store = Store(spark, output_dir)
    model = _build_task(spark, data_dir, hold_out=False).fit(FOREST)
    save_model(model, store, "listing_model")
    listings = model.score(
        coerce_listing_types(read_table(spark, data_dir, "listing_feed")),
        "probability_before",
    )
    scored = classify(load_model(store, "listing_model"), listings)
    return store.write(
        "scored_listings",
        scored.select(
            "delivery_id", KEY, "probability_before", "probability", "predicted_class"
        ),
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping the five least important features affects random forest performance."""
    return selection.feature_ablation(_build_task(spark, data_dir), FOREST)


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four classifiers using stratified five-fold cross-validation on the training set."""
    slowest_first = {
        "boosting": BOOSTING,
        "forest": FOREST,
        "logistic": Logistic(),
        "tree_controlled": CONTROLLED_TREE,
    }
    return selection.cross_validate(_build_task(spark, data_dir), slowest_first)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the tuned forest on increasing fractions of the training set to assess whether more data would help."""
    return selection.learning_curve(_build_task(spark, data_dir), TUNED_FOREST)


def _build_task(
    spark: SparkSession, data_dir: str, hold_out: bool = True
) -> ClassificationTask:
    return build_high_value_task(clean(spark, data_dir).rows, hold_out)


def _save_and_verify(model: TreeModel, test_df: DataFrame, store: Store) -> None:
    """Save and reload the model, raising ``RuntimeError`` if any test set score changes."""

    def score_test_set(scorer: Model) -> DataFrame:
        return checkpoint(
            scorer.score(test_df, "probability").select(KEY, "probability")
        )

    def round_trip_and_score() -> DataFrame:
        save_model(model, store, VALUE_MODEL)
        return score_test_set(load_model(store, VALUE_MODEL))

    original_scores, reloaded_scores = run_jobs(
        store.spark, lambda: score_test_set(model), round_trip_and_score
    )
    if n_mismatches := original_scores.exceptAll(reloaded_scores).count():
        raise RuntimeError(
            f"The reloaded model scores {n_mismatches} test homes differently."
        )


def _score_all_homes(task: ClassificationTask, learner: Learner) -> DataFrame:
    return classify(task.fit(learner), task.rows).select(
        KEY, "split", "label", "probability", "predicted_class"
    )
