"""Incident severity classification from the incident type and root cause text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.compliance import SEVERITIES, severity_level, severity_name
from sitewarden.functions.text import words
from sitewarden.sources.workspace import materialize

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_HASH_FEATURES = 2**13


def predict_severities(incidents: DataFrame, cutoff: date) -> DataFrame:
    """Train a multinomial logistic regression on incidents before `cutoff` and score later ones.

    Incidents whose recorded severity is not one of the four known values are excluded.
    """
    type_term = F.concat(F.lit("type="), "incident_type")
    # Upper-casing first also normalises 'ß' and 'SS' to the same form.
    terms = F.array_append(F.array_distinct(words(F.upper("root_cause"))), type_term)
    labelled_df = incidents.where(F.col("severity").isin(*SEVERITIES)).withColumn(
        "terms", terms
    )
    is_before_cutoff = F.col("incident_date") < cutoff

    # Root causes are formulaic, so deduplicate the training examples. Weighting each by the square
    # root of its count keeps a heavily duplicated report from dominating the fit.
    label = severity_level().alias("label")
    weight = F.sqrt(F.count("*")).alias("weight")
    train_df = materialize(
        labelled_df.where(is_before_cutoff).groupBy("terms", label).agg(weight)
    )
    min_label, max_label = (
        train_df.agg(F.min("label"), F.max("label")).fillna(0).first()
    )
    test_df = labelled_df.where(~is_before_cutoff)
    if min_label == max_label:
        predictions = test_df.withColumn("prediction", F.lit(min_label))
    else:
        hasher = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        )
        classifier = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1e-3,
            standardization=False,
            tol=1e-4,
        )
        predictions = classifier.fit(hasher.transform(train_df)).transform(
            hasher.transform(test_df)
        )
    predicted_severity = severity_name(F.col("prediction")).alias("predicted_severity")
    return predictions.select("incident_id", "severity", predicted_severity)
