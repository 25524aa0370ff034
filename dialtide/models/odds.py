"""Train, save and apply a binary classifier over categorical features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit

from dialtide.session import materialize

# Feature hashing keeps the model size independent of the data.
NUM_HASH_FEATURES = 1 << 14

# L2 penalty in units of examples; divided by the total example weight to get regParam.
REGULARIZATION_STRENGTH = 2.0


def categorical_features(**values: Column) -> Column:
    """Encode the values as an array of ``name=value`` strings, with null as its own category."""
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in values.items()
        )
    )


def fit_logistic_regression(
    examples: DataFrame, label_col: str, path: str
) -> PipelineModel:
    """Fit a model that predicts the 0/1 ``label_col`` from ``traits``, and save it to ``path``.

    Identical examples are merged into one weighted row before training. A pseudo-count of 0.5 is
    added for each label, so that fitting succeeds even on single-class or empty training data.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array().cast("array<string>").alias("traits"),
        col("id").alias(label_col),
        lit(0.5).alias("count"),
    )
    weighted = materialize(
        examples.groupBy("traits", label_col).count().unionByName(prior)
    )
    regression = LogisticRegression(
        labelCol=label_col,
        weightCol="count",
        regParam=REGULARIZATION_STRENGTH / weighted.agg(F.sum("count")).first()[0],
        standardization=False,
        probabilityCol="odds",
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(weighted)
    model.save(path)
    return model


def with_probability(df: DataFrame, model: PipelineModel | str) -> DataFrame:
    """Add the positive-class ``probability``, given a fitted model or the path to a saved one."""
    if isinstance(model, str):
        model = PipelineModel.load(model)
    probability = F.round(vector_to_array(col("odds"))[1], 6)
    return model.transform(df).select(*df.columns, probability.alias("probability"))
