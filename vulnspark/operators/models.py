"""Learned estimates over the published table, with Spark ML.

Every model trains and scores on the executors (Spark ML pipelines over
DataFrames); features are hashed, so their size does not grow with the
number of distinct vendors, products or words.  Records are held out by
their natural-order position (every fifth), which is repeatable and spreads
across years and assigners.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (CountVectorizer, HashingTF, IndexToString, OneHotEncoder,
                                RegexTokenizer, StringIndexer, UnivariateFeatureSelector, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.ids import id_year, natural_key
from vulnspark.functions.lists import unpack, unpack_values
from vulnspark.operators.analytics import current_rows, score
from vulnspark.operators.ordering import with_position

HOLDOUT_EVERY = 5

# Hashed feature widths.
TOKEN_FEATURES = 1 << 14
TEXT_FEATURES = 1 << 14
# Records that must use a word before it counts as a feature.
LEAST_WORD_RECORDS = 5.0
# Words the weakness classifier reads.
TELLING_WORDS = 150


def with_holdout(records: DataFrame) -> DataFrame:
    """Add ``holdout``: true for every fifth record in natural ID order."""
    positioned = with_position(records, [natural_key(F.col("cve_id"))])
    return positioned.withColumn("holdout", F.col("position") % HOLDOUT_EVERY == 0).drop("position")


def _record_tokens() -> F.Column:
    """Weakness IDs and vendor and product names of a record, as tokens."""
    return F.concat(
        F.transform(unpack(F.col("cwe_ids_all")), lambda x: F.concat(F.lit("cwe="), x)),
        F.transform(unpack(F.col("vendors")), lambda x: F.concat(F.lit("vendor="), F.lower(x))),
        F.transform(unpack(F.col("products")), lambda x: F.concat(F.lit("product="), F.lower(x))))


def kev_likelihood(rows: DataFrame) -> DataFrame:
    """Probability that each record is known-exploited, from its other columns.

    Logistic regression on the score, CVSS version and source, the three SSVC
    values, the number of CPEs and the ID year, with the rare positive class
    weighted up.  Trained on the records that are not held out.
    """
    records = current_rows(rows).select(
        "cve_id",
        F.when(F.col("cisa_kev") == "1", 1.0).otherwise(0.0).alias("label"),
        F.coalesce(score(F.col("cvss_base_score")), F.lit(-1.0)).alias("score"),
        score(F.col("cvss_base_score")).isNull().cast("double").alias("unscored"),
        F.size(unpack_values(F.col("cpes"))).cast("double").alias("cpe_count"),
        F.coalesce(id_year(F.col("cve_id")), F.lit(0)).cast("double").alias("year"),
        *[F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("none")).alias(c) for c in
          ("cvss_version", "cvss_source", "ssvc_exploitation", "ssvc_automatable",
           "ssvc_technical_impact")])
    records = with_holdout(records)
    categorical = ["cvss_version", "cvss_source", "ssvc_exploitation", "ssvc_automatable",
                   "ssvc_technical_impact"]
    stages = [StringIndexer(inputCols=categorical, outputCols=[c + "_ix" for c in categorical],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[c + "_ix" for c in categorical],
                            outputCols=[c + "_vec" for c in categorical], handleInvalid="keep"),
              VectorAssembler(inputCols=["score", "unscored", "cpe_count", "year"]
                              + [c + "_vec" for c in categorical], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                 maxIter=100, regParam=0.05)]
    train = records.where(~F.col("holdout"))
    # Balance the rare positive class: each class carries half the total weight.
    share = train.agg(F.avg("label").alias("p")).first()["p"] or 0.5
    share = min(max(share, 1e-6), 1 - 1e-6)
    weighted = train.withColumn("weight", F.when(F.col("label") == 1.0, 0.5 / share)
                                .otherwise(0.5 / (1 - share)))
    model = Pipeline(stages=stages).fit(weighted)
    scored = model.transform(records)
    return scored.select("cve_id", vector_to_array("probability")[1].alias("probability"))


def _text_stages(input_col: str) -> list:
    """Words as 0/1 features; names that few records mention would only add noise."""
    return [RegexTokenizer(inputCol=input_col, outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                           toLowercase=True),
            CountVectorizer(inputCol="words", outputCol="text_vec", vocabSize=TEXT_FEATURES,
                            minDF=LEAST_WORD_RECORDS, binary=True)]


def cwe_classifier(rows: DataFrame) -> DataFrame:
    """A suggested weakness ID for every record with a description.

    Multinomial naive Bayes on the description words, trained on
    labelled records (first listed weakness) that are not held out.  It needs
    one pass over the training data, so it scales like an aggregation.
    """
    # Positions count every record, also those without a description.
    records = with_holdout(current_rows(rows).select(
        "cve_id", "description_en", F.get(unpack(F.col("cwe_ids_all")), 0).alias("cwe")))
    records = records.where(F.coalesce(F.col("description_en"), F.lit("")) != "")
    train = records.where(~F.col("holdout") & F.col("cwe").isNotNull())
    indexer = StringIndexer(inputCol="cwe", outputCol="label").fit(train)
    features = Pipeline(stages=_text_stages("description_en")).fit(train)
    train_vec = indexer.transform(features.transform(train))
    # Most words of a description name products; the ones that go with a weakness decide.
    telling = UnivariateFeatureSelector(featuresCol="text_vec", labelCol="label", outputCol="telling",
                                        selectionMode="numTopFeatures")
    telling = telling.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(TELLING_WORDS)
    telling = telling.fit(train_vec)
    model = NaiveBayes(featuresCol="telling", labelCol="label", modelType="multinomial",
                       smoothing=0.1).fit(telling.transform(train_vec))
    predicted = model.transform(telling.transform(features.transform(records)))
    labels = IndexToString(inputCol="prediction", outputCol="predicted_cwe", labels=indexer.labels)
    return labels.transform(predicted).select("cve_id", "predicted_cwe")


def score_imputation(rows: DataFrame) -> DataFrame:
    """A learned score for every record that has none.

    Linear regression on the words of the description plus hashed weakness,
    vendor and product tokens, trained on the scored records; predictions are
    clipped to the CVSS range 0–10.
    """
    records = current_rows(rows).select(
        "cve_id", score(F.col("cvss_base_score")).alias("label"),
        F.coalesce(F.col("description_en"), F.lit("")).alias("description_en"),
        _record_tokens().alias("tokens"))
    stages = _text_stages("description_en") + [
        HashingTF(inputCol="tokens", outputCol="token_vec", numFeatures=TOKEN_FEATURES),
        VectorAssembler(inputCols=["text_vec", "token_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.1)]
    model = Pipeline(stages=stages).fit(records.where(F.col("label").isNotNull()))
    predicted = model.transform(records.where(F.col("label").isNull()))
    return predicted.select("cve_id", F.least(F.greatest(F.col("prediction"), F.lit(0.0)),
                                              F.lit(10.0)).alias("predicted_score"))
