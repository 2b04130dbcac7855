"""Learn length of stay and predict it for admissions that have not departed.

A Spark ML pipeline (string indexing, one-hot encoding, ridge regression)
trained on the stays of an earlier year whose arrival and departure are known,
with the penalty chosen on a validation split; training is distributed over the
data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.scalar import whole
from starmart.operators.joins import materialize
from starmart.operators.staging import decode_codes
from starmart.plans.inputs import Inputs

CATEGORICAL = ["visatype", "visa_category", "i94cit", "i94res", "transportation_method",
               "i94port"]
NUMERIC = ["age"]
# L2 penalties tried; the one with the lowest error on a held-out fifth of the
# training rows is kept, so sparse one-hot categories (rare ports or classes)
# cannot over-fit when the inputs carry little signal.
REG_PARAMS = [1.0, 10.0, 100.0]


def stay_features(clean: DataFrame, record: str = "cicid") -> DataFrame:
    """Model inputs of decoded admissions: codes as text (NULL as 'missing') and age."""
    arr, dep = whole("arrdate", "int"), whole("depdate", "int")
    return clean.select(
        record,
        *[F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in CATEGORICAL],
        F.coalesce(whole("i94bir", "int"), F.lit(-1)).cast("double").alias("age"),
        (dep - arr).cast("double").alias("stay"),
        arr.alias("_arr"),
        F.col("depdate").isNull().alias("_open"),
    )


def stay_model(train: DataFrame, seed: int = 17):
    """Fit the pipeline on rows with a known stay, choosing the penalty by validation.

    The feature stages are fitted once and the assembled features are written
    once to the checkpoint folder; each candidate penalty is then fitted on
    four fifths of them and scored on the rest, and the best penalty is
    refitted on all training rows.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    indexed = [f"{c}_ix" for c in CATEGORICAL]
    onehot = [f"{c}_oh" for c in CATEGORICAL]
    features = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=onehot + NUMERIC, outputCol="features"),
    ]).fit(train)
    assembled = materialize(features.transform(train).select("features", "stay"))
    fit_part, score_part = assembled.randomSplit([0.8, 0.2], seed=seed)
    evaluator = RegressionEvaluator(labelCol="stay", metricName="rmse")

    def regression(reg: float) -> LinearRegression:
        return LinearRegression(featuresCol="features", labelCol="stay", regParam=reg,
                                elasticNetParam=0.0, maxIter=50)

    scores = {reg: evaluator.evaluate(regression(reg).fit(fit_part).transform(score_part))
              for reg in REG_PARAMS}
    best = min(scores, key=scores.get)
    return PipelineModel(stages=features.stages + [regression(best).fit(assembled)])


def training_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("stay").isNotNull() & (F.col("stay") >= 0))


def past_stay_features(src: Inputs) -> DataFrame:
    """Model inputs of the earlier year's admissions with a known stay."""
    decoded = decode_codes(src.past_stays, src.labels, src.labels_bounded)
    return training_rows(stay_features(decoded, "record_id"))


def predict_stay_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted stay in days for admissions with an arrival but no departure.

    Learned from the admissions of the year before.
    """
    src = Inputs(spark, base_dir)
    features = stay_features(src.clean_immigration)
    model = stay_model(past_stay_features(src))
    pending = features.where(F.col("_open") & F.col("_arr").isNotNull())
    return model.transform(pending).select(
        "cicid", "visatype", "visa_category",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_stay_days"))
