"""Registry of learners, for callers that select one by name."""

from collections.abc import Sequence

from fitloom.models.bagging import Bagging
from fitloom.models.bayes import NaiveBayes
from fitloom.models.knn import NearestNeighbours
from fitloom.models.linear import LinearRegression
from fitloom.models.logistic import LogisticRegression
from fitloom.models.networks.network import DenseNetwork
from fitloom.models.networks.training import NeuralNetwork
from fitloom.models.svm import SupportVectorMachine
from fitloom.models.trees.boosting import (
    AdaBoost,
    GradientBoosting,
    HistogramBoosting,
    NewtonBoosting,
)
from fitloom.models.trees.forest import DecisionTree, RandomForest


def _build_dense_network(
    hidden_units: Sequence[int] = (100,), **training
) -> NeuralNetwork:
    return NeuralNetwork(DenseNetwork(tuple(hidden_units)), **training)


LEARNERS = {
    "linear": LinearRegression,
    "logistic": LogisticRegression,
    "naive_bayes": NaiveBayes,
    "knn": NearestNeighbours,
    "svm": SupportVectorMachine,
    "tree": DecisionTree,
    "forest": RandomForest,
    "bagging": Bagging,
    "adaboost": AdaBoost,
    "gradient_boosting": GradientBoosting,
    "histogram_boosting": HistogramBoosting,
    "newton_boosting": NewtonBoosting,
    "dense_network": _build_dense_network,
}
