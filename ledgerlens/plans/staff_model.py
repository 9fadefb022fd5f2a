"""Attrition likelihood scores from HR attributes.

A logistic regression (Spark ML) over one-hot encoded categories and
standardised numbers. Scores are cross-fitted: employees are split into
folds by a hash of their number, and each fold is scored by a model trained
on the other folds only, so no employee's score comes from a model that saw
that employee's label. The feature encoding (category indexes, medians for
missing numbers, scaling) never looks at labels, so it is fitted once on all
rows and shared by the folds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

CATEGORICAL = ["BusinessTravel", "Department", "EducationField", "Gender", "JobRole",
               "MaritalStatus", "OverTime"]
NUMERIC = ["Age", "DistanceFromHome", "Education", "JobLevel", "JobSatisfaction",
           "EnvironmentSatisfaction", "WorkLifeBalance", "MonthlyIncome", "PercentSalaryHike",
           "PerformanceRating", "TotalWorkingYears", "YearsAtCompany", "YearsInCurrentRole",
           "YearsSinceLastPromotion"]


def _features() -> Pipeline:
    idx = [StringIndexer(inputCol=f"_c_{c}", outputCol=f"_i_{c}", handleInvalid="keep")
           for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"_i_{c}" for c in CATEGORICAL],
                        outputCols=[f"_o_{c}" for c in CATEGORICAL], handleInvalid="keep")
    imp = Imputer(inputCols=[f"_n_{c}" for c in NUMERIC],
                  outputCols=[f"_m_{c}" for c in NUMERIC], strategy="median")
    num = VectorAssembler(inputCols=[f"_m_{c}" for c in NUMERIC], outputCol="_num")
    scale = StandardScaler(inputCol="_num", outputCol="_num_z", withMean=True, withStd=True)
    feats = VectorAssembler(inputCols=["_num_z", *[f"_o_{c}" for c in CATEGORICAL]],
                            outputCol="_features")
    return Pipeline(stages=[*idx, ohe, imp, num, scale, feats])


def _classifier() -> LogisticRegression:
    return LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01,
                              elasticNetParam=0.0, maxIter=50)


def attrition_scores(raw: DataFrame, folds: int = 3, seed: int = 17) -> DataFrame:
    """One score in [0, 1] per distinct employee number, cross-fitted over ``folds``.

    Identical repeated rows count once. Categories are compared trimmed and
    lower-cased, so a stray trailing space or lower-case spelling in the
    export does not create a separate category. Rows without a label are
    scored but never used for training.
    """
    rows = raw.dropDuplicates(["EmployeeNumber"])
    prepared = rows.select(
        F.col("EmployeeNumber").alias("employee_number"),
        F.when(F.col("Attrition").isNull(), F.lit(None))
        .otherwise((F.col("Attrition") == "Yes").cast("double")).alias("_label"),
        *[F.lower(F.trim(F.col(c))).alias(f"_c_{c}") for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(f"_n_{c}") for c in NUMERIC],
        F.pmod(F.xxhash64(F.col("EmployeeNumber"), F.lit(seed)), F.lit(folds)).alias("_fold"),
    )
    # Every fold reads the encoded rows; checkpointing them once keeps the
    # fits from recomputing the de-duplication shuffle and the encoding.
    checkpoint_root(raw.sparkSession)
    encoded = (_features().fit(prepared).transform(prepared)
               .select("employee_number", "_label", "_fold", "_features").checkpoint())
    scored = []
    for k in range(folds):
        train = encoded.where((F.col("_fold") != k) & F.col("_label").isNotNull())
        model = _classifier().fit(train)
        scored.append(model.transform(encoded.where(F.col("_fold") == k)).select(
            "employee_number",
            vector_to_array("probability")[1].alias("attrition_score")))
    out = scored[0]
    for part in scored[1:]:
        out = out.unionByName(part)
    return out
