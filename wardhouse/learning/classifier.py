"""Logistic regression training and scoring, and the patient demographic features shared by the models."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import age_in_years
from wardhouse.models import tables as t
from wardhouse.models.terms import age_group
from wardhouse.operators.joins import Salt, lookup
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Tables

# Default train/test split date: predictions are made from this day onward.
DEFAULT_CUTOFF = date(2025, 10, 1)

_NUM_HASHED_FEATURES = 2**13
_FEATURE_DIGITS = 2


def with_patient_details(
    df: DataFrame, tables: Tables, as_of: date, salt: Salt | None = None
) -> DataFrame:
    """Inner join to patients to add `gender` and `age_group`. `age_group` is null if the birth date is missing."""
    age_group_col = F.when(
        F.isnotnull("date_of_birth"), age_group(age_in_years("date_of_birth", as_of))
    )
    demographics = tables[t.STG_PATIENTS].select(
        "patient_id", "gender", age_group_col.alias("age_group")
    )
    return lookup(df, demographics, ["patient_id"], "inner", salt=salt)


def predict_probability(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a logistic regression for the boolean `label` on `train_df` and add its `probability` to `test_df`.

    String features are categorical. Feature hashing avoids building a vocabulary and handles unseen categories.
    Numeric features are rounded for training and identical examples are aggregated into one weighted row, which
    bounds the size of the training set as the data grows. If the training set is empty, the probability is 0.5.
    """
    dtypes = dict(train_df.dtypes)
    quantized = [
        name if dtypes[name] == "string" else F.round(name, _FEATURE_DIGITS).alias(name)
        for name in features
    ]
    examples = materialize(
        train_df.groupBy(*quantized, F.col(label).cast("double").alias("label")).count()
    )
    if examples.isEmpty():
        return test_df.withColumn("probability", F.lit(0.5))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    estimator = LogisticRegression(weightCol="count", regParam=0.005, tol=1e-4)
    scored = estimator.fit(hasher.transform(examples)).transform(
        hasher.transform(test_df)
    )
    return scored.select(
        *test_df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )
