"""Ship-type classification with ``pyspark.ml``: examples, a repeatable split, models.

Examples are five numeric hull features and a class label (ship type minus
one). Every model family is a stock ``pyspark.ml`` estimator; fitting runs as
distributed aggregations, and only model parameters reach the driver.

The train/test split is a hash of each row's own values and a seed, not
``randomSplit``: the same rows land in the same set whatever the
partitioning, and re-running gives the same sets.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["length_dm", "beam_dm", "depth_dm", "hull_type", "tonnage"]
LABELS = (1, 2, 3)
SPLIT_SEED = 1567
TEST_SHARE = 0.2
HASH_BUCKETS = 1_000_000
MAX_CATEGORIES = 2
TASK_ROWS = 100_000  # examples that a task of a training holds
PERCEPTRON_LAYERS = [5, 5, 10, 3]


# ------------------------------------------------------------------ examples
def example_reason() -> Column:
    """'bad_label', then 'missing_feature', else NULL."""
    label_ok = F.coalesce(F.col("shiptype").isin(*LABELS), F.lit(False))
    finite = F.lit(True)
    for c in FEATURES:
        v = F.col(c)
        finite = finite & F.coalesce(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), F.lit(False))
    return F.when(~label_ok, F.lit("bad_label")).when(~finite, F.lit("missing_feature"))


def ship_examples(records: DataFrame) -> DataFrame:
    """Every record with ``label``, ``features`` (array) and ``reason``; label and features NULL when rejected."""
    tagged = records.withColumn("reason", example_reason())
    ok = F.col("reason").isNull()
    return tagged.select(
        "*",
        F.when(ok, (F.col("shiptype") - 1).cast("double")).alias("label"),
        F.when(ok, F.array(*[F.col(c).cast("double") for c in FEATURES])).alias("features"),
    )


def usable(examples: DataFrame) -> DataFrame:
    """The examples fit for training: label, features as an ML vector, and the record columns."""
    return examples.filter(F.col("reason").isNull()).withColumn("vector", array_to_vector("features"))


def split_set(seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> Column:
    """'test' or 'train' from a hash of the row's own values and ``seed``."""
    cols = [F.col(c) for c in ["vessel_code", "vessel_name", *FEATURES, "home_port", "shiptype"]]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(HASH_BUCKETS))
    return F.when(bucket < int(test_share * HASH_BUCKETS), F.lit("test")).otherwise(F.lit("train"))


def split(examples: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    s = examples.withColumn("set", split_set(seed))
    return s.filter(F.col("set") == "train"), s.filter(F.col("set") == "test")


def spread(examples: DataFrame, rows: int = TASK_ROWS) -> DataFrame:
    """``examples`` dealt evenly over all cores, with at most about ``rows`` in a task; those of one task stay as they are.

    Every iteration of a training waits for its longest task, and a large file of few row groups fills few tasks.
    """
    tasks = math.ceil(examples.count() / rows)
    return examples if tasks <= 1 else examples.repartition(max(tasks, examples.sparkSession.sparkContext.defaultParallelism))


def fold_column(k: int = 5, seed: int = SPLIT_SEED) -> Column:
    """Fold number 0..k-1 of a row, a hash of its values like the split."""
    cols = [F.col(c) for c in ["vessel_code", "vessel_name", *FEATURES, "home_port", "shiptype"]]
    return F.pmod(F.xxhash64(F.lit(seed + 1), *cols), F.lit(k)).cast("int")


# ------------------------------------------------------------------ indexing
def label_frequencies(examples: DataFrame) -> DataFrame:
    """``label, rows, label_index``: index 0 for the most frequent label, ties by label ascending."""
    counts = examples.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct label (three here): ranking them in one task is trivial.
    from pyspark.sql.window import Window

    w = Window.orderBy(F.col("rows").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def feature_categories(examples: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Per feature: whether it has at most ``max_categories`` distinct values, and those values.

    Exact without collecting distinct values: for two categories, a feature
    qualifies when no value differs from both its least and greatest value.
    """
    if max_categories != 2:
        raise ValueError("only max_categories=2 is supported by the min/max test")
    arr = F.col("features")
    bounds = examples.agg(*[F.min(F.get(arr, i)).alias(f"lo{i}") for i in range(len(FEATURES))],
                          *[F.max(F.get(arr, i)).alias(f"hi{i}") for i in range(len(FEATURES))])
    with_bounds = examples.crossJoin(F.broadcast(bounds))
    others = with_bounds.agg(*[
        F.count(F.when((F.get(arr, i) != F.col(f"lo{i}")) & (F.get(arr, i) != F.col(f"hi{i}")), 1)).alias(f"o{i}")
        for i in range(len(FEATURES))]).crossJoin(bounds)
    rows = []
    for i, name in enumerate(FEATURES):
        lo, hi, o = F.col(f"lo{i}"), F.col(f"hi{i}"), F.col(f"o{i}")
        cat = (o == 0) & lo.isNotNull()
        values = F.when(cat, F.when(lo == hi, F.array(lo)).otherwise(F.array(lo, hi)))
        rows.append(F.struct(F.lit(i).alias("position"), F.lit(name).alias("feature"),
                             cat.alias("categorical"), values.alias("categories")))
    return others.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ------------------------------------------------------------------ models
def logistic_regression() -> LogisticRegression:
    """Multinomial, no intercept, no regularisation, at most 100 iterations."""
    return LogisticRegression(featuresCol="vector", labelCol="label", family="multinomial",
                              fitIntercept=False, regParam=0.0, maxIter=100)


def random_forest() -> RandomForestClassifier:
    """100 trees, automatic feature subsets, gini, depth 6, 32 bins."""
    return RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=100, maxDepth=6, maxBins=32,
                                  impurity="gini", featureSubsetStrategy="auto", seed=SPLIT_SEED)


def perceptron() -> MultilayerPerceptronClassifier:
    """Layers 5-5-10-3, block size 128, seed 1567, at most 1000 iterations."""
    return MultilayerPerceptronClassifier(featuresCol="vector", labelCol="label", layers=PERCEPTRON_LAYERS,
                                          blockSize=128, seed=SPLIT_SEED, maxIter=1000)


def one_vs_rest() -> OneVsRest:
    """One binary logistic model per class: intercept, at most 100 iterations, tolerance 1e-6."""
    base = LogisticRegression(maxIter=100, tol=1e-6, fitIntercept=True)
    return OneVsRest(classifier=base, featuresCol="vector", labelCol="label")


def decision_tree_pipeline(max_categories: int = MAX_CATEGORIES) -> Pipeline:
    """Label indexing, feature indexing, a gini tree (depth 5, 32 bins) and label decoding, as one unit."""
    labels = StringIndexer(inputCol="label", outputCol="indexed_label", stringOrderType="frequencyDesc")
    feats = VectorIndexer(inputCol="vector", outputCol="indexed_features", maxCategories=max_categories)
    tree = DecisionTreeClassifier(labelCol="indexed_label", featuresCol="indexed_features", impurity="gini",
                                  maxDepth=5, maxBins=32)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label_text")
    return Pipeline(stages=[labels, feats, tree, decode])


def fit_decision_tree(train: DataFrame, all_examples: DataFrame) -> PipelineModel:
    """Fit the tree pipeline; both indexers are fitted on all examples, the tree on ``train``."""
    pipe = decision_tree_pipeline()
    labels, feats, tree, decode = pipe.getStages()
    label_model = labels.fit(all_examples)
    feature_model = feats.fit(all_examples)
    indexed = feature_model.transform(label_model.transform(train))
    tree_model = tree.fit(indexed)
    decode.setLabels(label_model.labelsArray[0])
    return PipelineModel(stages=[label_model, feature_model, tree_model, decode])


def with_decoded(scored: DataFrame) -> DataFrame:
    """Add ``predicted_label`` (double) decoded from the tree pipeline's text label."""
    return scored.withColumn("predicted_label", F.col("predicted_label_text").cast("double"))


def cross_validator(folds: int = 5) -> CrossValidator:
    """Five folds over the forest with an empty grid, scored by accuracy; folds from a row hash."""
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="accuracy")
    return CrossValidator(estimator=random_forest(), estimatorParamMaps=ParamGridBuilder().build(),
                          evaluator=evaluator, numFolds=folds, foldCol="fold", seed=SPLIT_SEED)


# ------------------------------------------------------------------ evaluation
def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Share of rows whose prediction equals the label (NULL for no rows)."""
    row = predictions.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return None if row is None else row["a"]


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """``label, prediction, rows`` over the scored rows."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
