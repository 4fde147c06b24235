"""Impute missing wages with a regression model trained on the roster.

Position, employment type and the other features affect wages multiplicatively, so the model is a
linear regression on log wage. Every feature value seen in training gets a coefficient, however
rare it is.
"""

import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.numbers import is_finite
from sheetmill.models.trees import ACCURACY, MODEL
from sheetmill.schemas import CATEGORIES
from sheetmill.storage.store import TableStore

log = logging.getLogger(__name__)

# Every spell whose id is divisible by this is held out for testing.
HOLDOUT_MODULUS = 5
AGE_BAND_YEARS = 5


def impute_wages(roster: DataFrame, output_path: str) -> DataFrame:
    """Save a wage model and its error metrics; return each spell's predicted and filled wage."""
    age_band = F.expr(f"floor(months_between(emp_start, dob) / {12 * AGE_BAND_YEARS})")
    features = {**{name: roster[name] for name in CATEGORIES}, "age_band": age_band}
    spells = roster.select(
        "spell_id",
        (roster["spell_id"] % HOLDOUT_MODULUS == 0).alias("held_out"),
        F.when((roster["wage"] > 0) & is_finite("wage"), roster["wage"]).alias("wage"),
        F.array(
            *[F.concat_ws("=", F.lit(name), v) for name, v in features.items()]
        ).alias("traits"),
    )
    train_df = spells.filter("wage IS NOT NULL AND NOT held_out")
    stats = train_df.selectExpr(
        "min(wage)", "approx_percentile(wage, 0.5)", "max(wage)"
    ).first()
    min_wage, median_wage, max_wage = stats

    if median_wage is None:
        predictions = spells.withColumn("predicted_wage", F.lit(None).cast("double"))
    else:
        model = _fit_pipeline(train_df)
        # Round off floating-point noise, which depends on the order in which tasks are summed.
        log_wage = F.least(F.round("prediction", 6), F.lit(math.log(max_wage)))
        wage = F.greatest(F.exp(log_wage), F.lit(min_wage))
        predictions = model.transform(spells).withColumn("predicted_wage", wage)
        with TableStore(roster.sparkSession, output_path).begin() as change:
            model.save(f"{change.replace_folder(MODEL)}/pipeline")
            change.replace(ACCURACY, _compute_error_metrics(predictions, median_wage))
            log.info("held-out wages: %s", change.read(ACCURACY).first().asDict())

    return predictions.selectExpr(
        "spell_id",
        "held_out",
        "wage IS NULL AS imputed",
        "predicted_wage",
        "coalesce(wage, predicted_wage) AS filled_wage",
    )


def _fit_pipeline(train_df: DataFrame) -> PipelineModel:
    stages = [
        CountVectorizer(inputCol="traits", outputCol="features", vocabSize=2**31 - 1),
        LinearRegression(labelCol="log_wage", regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(train_df.withColumn("log_wage", F.log("wage")))


def _compute_error_metrics(predictions: DataFrame, median_wage: float) -> DataFrame:
    """Compute the mean relative error on held-out wages for the model and a median baseline."""
    wage = predictions["wage"]
    return predictions.filter("held_out").agg(
        F.count(wage).alias("n_held_out"),
        F.avg(F.abs(predictions["predicted_wage"] - wage) / wage).alias("model_error"),
        F.avg(F.abs(median_wage - wage) / wage).alias("baseline_error"),
    )
