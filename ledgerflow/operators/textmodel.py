"""A text classifier that learns the category from FC descriptions.

Rows the rules label are the training data; the model then proposes a
category for descriptions no rule matches (for example wrong case, or
wording the rules do not know).  Texts are reduced to lower-case shapes
with digit runs masked, so ids and amounts do not matter and a text that
differs from a labelled one only in case gets the same features.  Words
and word pairs are hashed (no vocabulary on the driver) and a multinomial
logistic regression is trained with Spark ML on the distinct shapes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import digit_shape

FEATURE_BITS = 14


def text_shape(text: Column) -> Column:
    """Lower-case text with digit runs as '#' and spaces trimmed."""
    return F.lower(F.trim(digit_shape(text)))


def training_rows(labelled: DataFrame, text: str = "description",
                  label: str = "category") -> DataFrame:
    """Distinct (shape, label) pairs of rows that carry a label."""
    return (labelled.filter(F.col(text).isNotNull() & F.col(label).isNotNull())
            .select(text_shape(F.col(text)).alias("shape"), F.col(label).alias("label"))
            .distinct())


def build_pipeline(max_iter: int = 60, reg: float = 1e-4) -> Pipeline:
    tokens = RegexTokenizer(inputCol="shape", outputCol="words", pattern="[^a-z#]+",
                            gaps=True, toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    word_tf = HashingTF(inputCol="words", outputCol="word_tf", numFeatures=1 << FEATURE_BITS)
    pair_tf = HashingTF(inputCol="pairs", outputCol="pair_tf", numFeatures=1 << FEATURE_BITS)
    features = VectorAssembler(inputCols=["word_tf", "pair_tf"], outputCol="features")
    index = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label_index",
                               family="multinomial", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[tokens, pairs, word_tf, pair_tf, features, index, model])


def fit(training: DataFrame, max_iter: int = 60) -> PipelineModel:
    return build_pipeline(max_iter).fit(training)


def predict(model: PipelineModel, texts: DataFrame, text: str = "description") -> DataFrame:
    """``texts`` with ``predicted_category``, one of the training labels."""
    labels = model.stages[5].labels
    shaped = texts.withColumn("shape", text_shape(F.col(text)))
    scored = model.transform(shaped)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category",
                             labels=labels)
    return to_label.transform(scored).select(*texts.columns, "predicted_category")


def categorise_unlabelled(labelled: DataFrame, text: str = "description",
                          label: str = "category") -> DataFrame:
    """Train on the labelled rows and predict a category for each distinct
    non-NULL text that has no label."""
    model = fit(training_rows(labelled, text, label))
    todo = (labelled.filter(F.col(text).isNotNull() & F.col(label).isNull())
            .select(text).distinct())
    return predict(model, todo, text)
