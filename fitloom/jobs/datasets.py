"""Column definitions, dataset loaders and train/test splits shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit, month, year

from fitloom.functions.cells import parse_date
from fitloom.functions.expressions import quote_all
from fitloom.functions.scores import threshold_label
from fitloom.operators.rows import drop_incomplete_rows
from fitloom.operators.splitting import Holdout
from fitloom.plans.experiment import Experiment
from fitloom.stages import ROW_KEY

HOUSE_FEATURES = (
    "bedrooms",
    "bathrooms",
    "area",
    "area_above",
    "lot_area",
    "floors",
    "waterfront",
    "grade",
    "age",
    "dwellings",
    "x_km",
    "y_km",
)
HOUSE_COORDINATES = ("x_km", "y_km")
PATIENT_FEATURES = (
    "age",
    "anaemia",
    "creatinine_phosphokinase",
    "diabetes",
    "ejection_fraction",
    "high_blood_pressure",
    "platelets",
    "serum_creatinine",
    "serum_sodium",
    "sex",
    "smoking",
    "followup_days",
)
WINE_MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
FLOWER_MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
SUBSCRIBER_FLAGS = (
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "paperless_billing",
    "churn",
)
SUBSCRIBER_CATEGORIES = ("internet_service", "contract_term", "payment_method")


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the row key and ``columns``, dropping rows where any of those columns is null or non-finite."""
    return drop_incomplete_rows(df, columns).select(ROW_KEY, *quote_all(columns))


def load_complete_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    patients = spark.read.parquet(f"{data_dir}/patients.parquet")
    return complete_cases(patients, [*PATIENT_FEATURES, "death_event"]).filter(
        col("death_event").isin(0, 1)
    )


def load_complete_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    wines = spark.read.parquet(f"{data_dir}/wines.parquet")
    return complete_cases(wines, [*WINE_MEASUREMENTS, "quality"])


def load_labelled_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subscribers whose churn label is exactly Yes or No, and encode it as 1 or 0."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet").filter(
        col("churn").isin("Yes", "No")
    )
    return subscribers.withColumn("churn", (col("churn") == "Yes").cast("int"))


def with_sale_month(sales: DataFrame) -> DataFrame:
    """Add ``sale_year`` and ``sale_month``, which are null if the sale date is missing or invalid."""
    sale_date = parse_date(col("sale_date"))
    return sales.withColumns(
        {"sale_year": year(sale_date), "sale_month": month(sale_date)}
    )


def patient_death_experiment(
    spark: SparkSession, data_dir: str, holdout: Holdout = Holdout()
) -> Experiment:
    return Experiment.of(
        load_complete_patients(spark, data_dir),
        PATIENT_FEATURES,
        "death_event",
        True,
        holdout,
    )


def wine_quality_experiment(
    spark: SparkSession, data_dir: str, classify: bool, holdout: Holdout = Holdout()
) -> Experiment:
    return Experiment.of(
        load_complete_wines(spark, data_dir),
        WINE_MEASUREMENTS,
        "quality",
        classify,
        holdout,
    )


def flower_species_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    flowers = spark.read.parquet(f"{data_dir}/flowers.parquet")
    flowers = complete_cases(flowers, [*FLOWER_MEASUREMENTS, "species"])
    return Experiment.of(flowers, FLOWER_MEASUREMENTS, "species", classify=True)


def house_price_experiment(
    spark: SparkSession, data_dir: str, features: Sequence[str] = HOUSE_FEATURES
) -> Experiment:
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    return Experiment.of(
        complete_cases(sales, [*features, "price"]), features, "price", False
    )


def dated_house_price_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    """Build a price regression experiment on all numeric features plus sale year and month, with a 70/30 split."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    sales = complete_cases(sales, [*HOUSE_FEATURES, "price", "sale_date"])
    dated_sales = with_sale_month(sales).filter(col("sale_year").isNotNull())
    return Experiment.of(
        dated_sales,
        [*HOUSE_FEATURES, "sale_year", "sale_month"],
        "price",
        False,
        Holdout(0.7, seed=64),
    )


def with_positive_class_probability(
    predictions: DataFrame, classes: Sequence[int] = (0, 1)
) -> DataFrame:
    """Replace ``probabilities`` with the ``probability`` of class 1 and threshold it into a 0/1 ``prediction``."""
    probability = (
        col("probabilities")[list(classes).index(1)] if 1 in classes else lit(0.0)
    )
    other_columns = quote_all(
        name
        for name in predictions.columns
        if name not in ("probabilities", "prediction")
    )
    return predictions.select(
        *other_columns,
        probability.alias("probability"),
        threshold_label(probability).alias("prediction"),
    )


def with_predicted_class_probability(predictions: DataFrame) -> DataFrame:
    """Replace ``probabilities`` with the ``probability`` of the predicted class."""
    return predictions.withColumn("probability", array_max("probabilities")).drop(
        "probabilities"
    )
