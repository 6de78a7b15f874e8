"""Regression jobs for house prices and wine quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from fitloom.cluster import run_concurrently
from fitloom.jobs.datasets import (
    WINE_MEASUREMENTS,
    dated_house_price_experiment,
    house_price_experiment,
    wine_quality_experiment,
)
from fitloom.models.linear import LinearRegression
from fitloom.models.svm import SupportVectorMachine
from fitloom.models.trees.forest import DecisionTree, Forest, RandomForest
from fitloom.operators.evaluation import regression_metrics
from fitloom.operators.imputation import Imputer
from fitloom.operators.moments import compute_moments
from fitloom.operators.rows import drop_incomplete_rows
from fitloom.operators.scaling import LinearScaler
from fitloom.plans.experiment import regress_raw_table
from fitloom.plans.reports import save_coefficients, save_report
from fitloom.plans.tree_rules import extract_tree_rules
from fitloom.sources.tables import small_table
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY


def regression_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess raw sales, fit a linear price model and report test metrics, without leaking test data."""
    sales = drop_incomplete_rows(
        spark.read.parquet(f"{data_dir}/house_sales.parquet"), ["price"]
    )
    features = ["area", "lot_area", "bedrooms", "bathrooms", "grade", "age"]
    workspace = Workspace.fresh(spark, "regression_end_to_end")
    experiment, result = regress_raw_table(sales, "price", features, workspace)
    metric_names = (
        "mse",
        "rmse",
        "mae",
        "mean_error",
        "median_absolute_error",
        "r2",
        "explained_variance",
        "adj_r2",
    )
    n_train = lit(experiment.data.n_rows).cast("long")
    report = result.metrics.select(
        n_train.alias("n_train"), col("n_rows").alias("n_test"), *metric_names
    )
    return workspace.save(report, "report")


def house_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on area, age and bedrooms, after imputing missing ages with the floored median."""
    sales = drop_incomplete_rows(
        spark.read.parquet(f"{data_dir}/house_sales.parquet"),
        ["price", "area", "bedrooms"],
    )
    imputer = Imputer(["age"], "floored_median").fit(sales)
    features = ["area", "age", "bedrooms"]
    moments = compute_moments(imputer.transform(sales), [*features, "price"])
    model = LinearRegression().solve(moments, features)
    solution = [
        value if model.is_unique else None
        for value in (model.intercept, *model.coefficients)
    ]
    schema = "n_rows BIGINT, age_fill DOUBLE, intercept DOUBLE, coef_area DOUBLE, coef_age DOUBLE, coef_bedrooms DOUBLE"
    return small_table(spark, [(moments.n, imputer.values["age"], *solution)], schema)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set prices from area alone, as a baseline for more complex models."""
    workspace = Workspace.fresh(spark, "linear_regression")
    model, predictions, _ = house_price_experiment(spark, data_dir, ["area"]).run(
        LinearRegression(), workspace
    )
    save_coefficients(
        model.intercept, dict(zip(model.terms, model.coefficients)), workspace
    )
    return predictions


def polynomial_regression(
    spark: SparkSession, data_dir: str, degree: int = 2
) -> DataFrame:
    """Predict prices from polynomial features of area, grade and age to capture nonlinearity and interactions."""
    features = ["area", "grade", "age"]
    workspace = Workspace.fresh(spark, "polynomial_regression")
    experiment = house_price_experiment(spark, data_dir, features)
    model, predictions, _ = experiment.run(
        LinearRegression(degree=degree), workspace, keep=features
    )
    save_coefficients(
        model.intercept, dict(zip(model.terms, model.coefficients)), workspace
    )
    return predictions.select(
        ROW_KEY,
        array(lit(1.0), *model.terms.values()).alias("terms"),
        "actual",
        "prediction",
    )


def _fit_price_segments(
    data_dir: str, estimator: DecisionTree, workspace: Workspace
) -> tuple[Forest, DataFrame]:
    """Fit a price regression tree and save the model, each sale's leaf assignment and the test metrics."""
    experiment = house_price_experiment(workspace.spark, data_dir)
    tree = estimator.fit(experiment.data)
    leaves = workspace.save(experiment.leaves(tree), "leaves")
    save_report(
        leaves.filter(col("is_test")),
        None,
        workspace,
        meanwhile=[experiment.saving(tree, workspace)],
    )
    return tree, leaves


def tree_regressor(
    spark: SparkSession,
    data_dir: str,
    criterion: str = "squared_error",
    max_depth: int | None = 8,
    max_leaves: int | None = None,
    min_leaf: int = 5,
    min_split: int = 2,
) -> DataFrame:
    """Segment all sales with a regression tree whose leaves predict their mean training price."""
    tree_params = {
        "max_depth": max_depth,
        "max_leaves": max_leaves,
        "min_leaf": min_leaf,
        "min_split": min_split,
    }
    workspace = Workspace.fresh(spark, "tree_regressor")
    return _fit_price_segments(
        data_dir, DecisionTree(criterion=criterion, **tree_params), workspace
    )[1]


def absolute_error_tree(
    spark: SparkSession,
    data_dir: str,
    criterion: str = "absolute_error",
    max_depth: int | None = 8,
    max_leaves: int | None = None,
    min_leaf: int = 5,
    min_split: int = 2,
) -> DataFrame:
    """Segment all sales with a tree whose leaves predict their median training price, for robustness to outliers."""
    tree_params = {
        "max_depth": max_depth,
        "max_leaves": max_leaves,
        "min_leaf": min_leaf,
        "min_split": min_split,
    }
    workspace = Workspace.fresh(spark, "absolute_error_tree")
    return _fit_price_segments(
        data_dir, DecisionTree(criterion=criterion, **tree_params), workspace
    )[1]


def exact_tree_rules(
    spark: SparkSession,
    data_dir: str,
    criterion: str = "squared_error",
    max_depth: int | None = 16,
    max_leaves: int | None = 84,
    min_leaf: int = 1,
    min_split: int = 2,
) -> DataFrame:
    """Fit a price regression tree with exact split finding and save its rules with each node's test error."""
    tree_params = {
        "max_depth": max_depth,
        "max_leaves": max_leaves,
        "min_leaf": min_leaf,
        "min_split": min_split,
    }
    workspace = Workspace.fresh(spark, "exact_tree_rules")
    tree, leaves = _fit_price_segments(
        data_dir, DecisionTree(criterion=criterion, **tree_params), workspace
    )
    return workspace.save(
        extract_tree_rules(tree, leaves, medians=criterion == "absolute_error"), "rules"
    )


def house_price_forest(
    spark: SparkSession, data_dir: str, n_trees: int = 100, max_depth: int | None = None
) -> DataFrame:
    """Predict prices with a random forest, saving both training and test metrics to reveal overfitting."""
    experiment = dated_house_price_experiment(spark, data_dir)
    workspace = Workspace.fresh(spark, "house_price_forest")
    forest = RandomForest(n_trees, max_depth=max_depth).fit(experiment.data)

    def save_training_metrics() -> None:
        train_predictions = workspace.save(
            experiment.outcomes(forest, experiment.train), "training_predictions"
        )
        workspace.save(regression_metrics(train_predictions), "training_metrics")

    result, _ = run_concurrently(
        spark,
        lambda: experiment.evaluate(
            forest, workspace, keep=["sale_year", "sale_month"]
        ),
        save_training_metrics,
    )
    return result.outcomes


def svm_regressor(
    spark: SparkSession, data_dir: str, kernel: str = "rbf", c: float = 1.0
) -> DataFrame:
    """Predict wine quality with kernel support vector regression on standardised features."""
    experiment = wine_quality_experiment(spark, data_dir, classify=False).prepared(
        LinearScaler(WINE_MEASUREMENTS)
    )
    return experiment.run(
        SupportVectorMachine(kernel, c), Workspace.fresh(spark, "svm_regressor")
    ).outcomes
