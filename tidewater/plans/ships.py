"""Jobs over labelled ship records (table ``ship_records``) and the saved ship-type model."""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ships as S
from tidewater.operators.histories import running_sums
from tidewater.session import cut_lineage, new_output_path, output_dir, read_table
from tidewater.sources.positions import content_version, path_exists

RECORDS = "ship_records"
RESULT_SCHEMA = "model string, train_rows long, test_rows long, accuracy double"


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORDS)


def examples(spark: SparkSession, folder: str) -> DataFrame:
    return S.ship_examples(records(spark, folder))


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    return S.usable(examples(spark, folder))


def _split(spark: SparkSession, folder: str):
    train, test = S.split(S.spread(_usable(spark, folder)))
    return train.cache(), test.cache()


def _folder_key(folder: str) -> str:
    return hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]


# ------------------------------------------------------------------ data prep
def ship_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as a labelled example or with the reason it cannot be one; rejects are quarantined."""
    ex = examples(spark, folder)
    ex.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(
        new_output_path(spark, "quarantine/ship_records"))
    return ex.select("vessel_code", "label", "features", "reason")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the repeatable 80/20 split."""
    s = _usable(spark, folder).withColumn("set", S.split_set())
    return s.groupBy("set").agg(F.count(F.lit(1)).alias("rows"))


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Label to class index by descending frequency over all examples."""
    return S.label_frequencies(_usable(spark, folder))


def feature_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Which features are categorical (two values or fewer), with their values."""
    return S.feature_categories(_usable(spark, folder))


# ------------------------------------------------------------------ models
def _result(spark: SparkSession, model: str, train: DataFrame, test: DataFrame, acc) -> DataFrame:
    return spark.createDataFrame([(model, train.count(), test.count(), acc)], RESULT_SCHEMA)


def _evaluate(spark: SparkSession, name: str, estimator, train: DataFrame, test: DataFrame) -> DataFrame:
    model = estimator.fit(train)
    return _result(spark, name, train, test, S.accuracy(model.transform(test)))


def ship_type_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _split(spark, folder)
    return _evaluate(spark, "logistic_regression", S.logistic_regression(), train, test)


def ship_type_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _split(spark, folder)
    return _evaluate(spark, "random_forest", S.random_forest(), train, test)


def ship_type_perceptron(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _split(spark, folder)
    return _evaluate(spark, "perceptron", S.perceptron(), train, test)


def ship_type_one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of the one-vs-rest model on the test rows, with its accuracy on every row."""
    train, test = _split(spark, folder)
    preds = S.one_vs_rest().fit(train).transform(test)
    cm = S.confusion_matrix(preds)
    acc = cm.agg((F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows"))) / F.sum("rows"))
                 .alias("accuracy"))
    return cm.crossJoin(F.broadcast(acc))


def _tree(spark: SparkSession, folder: str):
    usable = _usable(spark, folder)
    train, test = _split(spark, folder)
    return S.fit_decision_tree(train, usable), train, test


def ship_type_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, evaluate and save the tree pipeline; its description is written beside it."""
    model, train, test = _tree(spark, folder)
    path = save_model(spark, model, new_output_path(spark, "models/decision_tree"))
    describe_tree(spark, model, path)
    scored = S.with_decoded(model.transform(test))
    return _result(spark, "decision_tree", train, test, S.accuracy(scored, prediction="predicted_label"))


def save_model(spark: SparkSession, model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save ``model`` at ``path``; fails when something is there unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(os.path.join(path, "model"))
    return path


def describe_tree(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Write the readable tree beside the saved model."""
    text = model.stages[2].toDebugString
    spark.createDataFrame([(line,) for line in text.splitlines()], "value string").coalesce(1).write.mode(
        "errorifexists").text(os.path.join(path, "tree"))


def shared_model_path(spark: SparkSession, folder: str) -> str:
    """Where the scoring jobs find the tree model trained on the present records of ``folder``."""
    version = content_version(spark, os.path.join(folder, f"{RECORDS}.parquet"))
    return os.path.join(output_dir(spark), "models", "decision_tree_shared", version)


def scoring_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved tree model for ``folder``, trained and saved first if there is none yet."""
    path = shared_model_path(spark, folder)
    model_dir = os.path.join(path, "model")
    if not path_exists(spark, os.path.join(model_dir, "metadata")):
        model, _, _ = _tree(spark, folder)
        staging = new_output_path(spark, "models/staging")
        save_model(spark, model, staging)
        if not path_exists(spark, os.path.join(model_dir, "metadata")):
            PipelineModel.load(os.path.join(staging, "model")).write().save(model_dir)
    return PipelineModel.load(model_dir)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``prediction`` (class index) and ``predicted_label`` (decoded) for rows with ``vector``."""
    out = S.with_decoded(model.transform(rows))
    return out.drop("indexed_label", "indexed_features", "rawPrediction", "probability", "predicted_label_text")


def batch_ship_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every example scored by the saved model: index and decoded label beside the true label."""
    model = scoring_model(spark, folder)
    usable = _usable(spark, folder).select("vessel_code", "label", "vector")
    return score(model, usable).select("vessel_code", "label", "prediction", "predicted_label")


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save, load in a new session and count differing predictions on the test rows."""
    model, _, test = _tree(spark, folder)
    path = save_model(spark, model, new_output_path(spark, "models/round_trip"))
    rows_path = os.path.join(path, "test_rows")
    test.select("vector", F.monotonically_increasing_id().alias("_row")).write.mode("errorifexists").parquet(
        rows_path)
    before = score(model, spark.read.parquet(rows_path)).select("_row", F.col("predicted_label").alias("a"))
    other = spark.newSession()
    loaded = PipelineModel.read().session(other).load(os.path.join(path, "model"))
    after_path = os.path.join(path, "reloaded_predictions")
    score(loaded, other.read.parquet(rows_path)).select("_row", "predicted_label").write.mode(
        "errorifexists").parquet(after_path)
    after = spark.read.parquet(after_path).select("_row", F.col("predicted_label").alias("b"))
    joined = before.join(after, on="_row", how="full")
    return joined.agg(F.lit("decision_tree").alias("model"), F.count(F.lit(1)).alias("rows"),
                      F.count(F.when(~F.col("a").eqNullSafe(F.col("b")), 1)).alias("mismatches"))


def ship_type_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated forest; hold-out predictions beside labels. Mean fold accuracy is saved."""
    train, test = _split(spark, folder)
    cv = S.cross_validator().fit(train.withColumn("fold", S.fold_column()))
    spark.createDataFrame([(float(m),) for m in cv.avgMetrics], "mean_fold_accuracy double").write.mode(
        "errorifexists").parquet(new_output_path(spark, "models/cross_validation_metrics"))
    return cv.bestModel.transform(test).select("vessel_code", "label", "prediction")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of all five model families on one shared split."""
    train, test = _split(spark, folder)
    usable = _usable(spark, folder)
    n_test = test.count()
    rows = []
    for name, est in [("logistic_regression", S.logistic_regression()), ("random_forest", S.random_forest()),
                      ("perceptron", S.perceptron()), ("one_vs_rest", S.one_vs_rest())]:
        rows.append((name, n_test, S.accuracy(est.fit(train).transform(test))))
    tree = S.fit_decision_tree(train, usable)
    rows.append(("decision_tree", n_test,
                 S.accuracy(S.with_decoded(tree.transform(test)), prediction="predicted_label")))
    return spark.createDataFrame(rows, "model string, test_rows long, accuracy double")


# ------------------------------------------------------------------ live scoring
LINES = "feature_lines"


def score_text_lines(spark: SparkSession, folder: str, landing: str) -> DataFrame:
    """Score the text files in ``landing`` as a stream, with the model trained on the records of ``folder``.

    Progress is kept for each landing folder, so later runs score only what has landed since.
    """
    from tidewater.streaming.scoring import TextScoringStream

    stream = TextScoringStream(spark, os.path.join(output_dir(spark), "text_stream", _folder_key(landing)), scoring_model(spark, folder))
    stream.run(landing)
    return stream.predictions()


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's live lines have moved from the training examples, feature by feature.

    ``drift`` is the greatest difference between the shares of values at or below any value.
    """
    live = feature_line_parsing(spark, folder).filter("reason is null").select(
        F.date_format("received_at", "yyyy-MM").alias("month"), "features")
    return drift(_usable(spark, folder).select("features"), live)


def drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """``month, feature, training_rows, live_rows, training_mean, live_mean, drift`` of ``features`` by month.

    Repeated values are counted first. The running counts of all months stand side by side, a
    column each, so a training value is one row however many months there are.
    """
    values = F.posexplode("features").alias("at", "value")
    counts = cut_lineage(live.select("month", values).groupBy("month", "at", "value").agg(F.count("*").alias("n")).unionByName(
        training.select(F.lit(None).cast("string").alias("month"), values).groupBy("month", "at", "value").agg(F.count("*").alias("n"))))
    months = [m for m, in counts.select("month").distinct().filter("month is not null").sort("month").collect()]  # as many as the calendar has
    if not months:
        return counts.selectExpr("month", "'' as feature", "n as training_rows", "n as live_rows", "value as training_mean",
                                 "value as live_mean", "value as drift").limit(0)
    columns = ["training", *(f"live{i}" for i in range(len(months)))]
    of = [F.col("month").isNull(), *(F.col("month") == m for m in months)]
    side_by_side = counts.groupBy("at", "value").agg(*[F.coalesce(F.sum(F.when(o, F.col("n"))), F.lit(0)).alias(c) for o, c in zip(of, columns, strict=True)])
    totals = side_by_side.groupBy("at").agg(
        *[F.sum(c).alias(f"{c}_rows") for c in columns], *[F.sum(F.col(c) * F.col("value")).alias(f"{c}_sum") for c in columns])
    shares = running_sums(side_by_side, ["at"], "value", columns).join(F.broadcast(totals), "at")  # a row for each feature
    share = {c: F.col(c) / F.nullif(F.col(f"{c}_rows"), F.lit(0)) for c in columns}
    gaps = shares.groupBy("at").agg(*[F.max(F.abs(share[c] - share["training"])).alias(f"{c}_drift") for c in columns[1:]]).join(totals, "at")
    names = F.array(*map(F.lit, S.FEATURES))

    def mean(c: str) -> F.Column:
        return F.col(f"{c}_sum") / F.nullif(F.col(f"{c}_rows"), F.lit(0))

    rows = F.explode(F.array(*[F.struct(
        F.lit(m).alias("month"), F.col(f"{c}_rows").alias("live_rows"), mean(c).alias("live_mean"), F.col(f"{c}_drift").alias("drift"))
        for m, c in zip(months, columns[1:], strict=True)]))
    return gaps.select(F.get(names, F.col("at")).alias("feature"), F.col("training_rows"), mean("training").alias("training_mean"), rows.alias("r")).select(
        "r.month", "feature", "training_rows", "r.live_rows", "training_mean", "r.live_mean", "r.drift")


def feature_line_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature line with its five values, or the reason it cannot be scored."""
    from tidewater.streaming.scoring import parse_feature_lines

    lines = read_table(spark, folder, LINES).select("seq", "received_at", "line")
    return parse_feature_lines(lines).select("seq", "received_at", "features", "reason")


def _scoring_stream(spark: SparkSession, folder: str):
    from tidewater.streaming.scoring import ScoringStream

    root = os.path.join(output_dir(spark), "feature_stream", _folder_key(folder))
    stream = ScoringStream(spark, root, scoring_model(spark, folder))
    stream.run(os.path.join(folder, f"{LINES}.parquet"))
    return stream


def feature_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the feature lines as a stream with the saved model; returns every prediction made."""
    preds = _scoring_stream(spark, folder).predictions()
    return preds.select("seq", "features", "prediction", "predicted_label")


def stream_prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of streamed predictions by predicted type, late lines in their own hour."""
    from tidewater.streaming.scoring import hourly_counts

    return hourly_counts(_scoring_stream(spark, folder).predictions())



# The same rules as plain SQL statements (DuckDB dialect), used by the tests.
SHIP_EXAMPLES_SQL = r"""
WITH checked AS (
    SELECT *, CASE
        WHEN shiptype IS NULL OR shiptype NOT IN (1, 2, 3) THEN 'bad_label'
        WHEN NOT (coalesce(isfinite(length_dm), false) AND coalesce(isfinite(beam_dm), false)
                  AND coalesce(isfinite(depth_dm), false) AND coalesce(isfinite(hull_type), false)
                  AND coalesce(isfinite(tonnage), false)) THEN 'missing_feature' END AS reason
    FROM ship_records
)
SELECT vessel_code,
       CASE WHEN reason IS NULL THEN CAST(shiptype - 1 AS DOUBLE) END AS label,
       CASE WHEN reason IS NULL THEN [length_dm, beam_dm, depth_dm, hull_type, tonnage] END AS features,
       reason
FROM checked
"""

LABEL_INDEX_SQL = r"""
WITH examples AS (SELECT * FROM (""" + SHIP_EXAMPLES_SQL + r""") WHERE reason IS NULL),
counts AS (SELECT label, count(*) AS rows FROM examples GROUP BY 1)
SELECT label, rows, CAST(row_number() OVER (ORDER BY rows DESC, label) - 1 AS DOUBLE) AS label_index FROM counts
"""

FEATURE_CATEGORIES_SQL = r"""
WITH examples AS (SELECT * FROM (""" + SHIP_EXAMPLES_SQL + r""") WHERE reason IS NULL)
""" + " UNION ALL ".join(
    f"""SELECT {i} AS position, '{name}' AS feature, count(DISTINCT features[{i + 1}]) <= 2 AS categorical,
       CASE WHEN count(DISTINCT features[{i + 1}]) <= 2 THEN list_sort(list(DISTINCT features[{i + 1}])) END
           AS categories
FROM examples""" for i, name in enumerate(S.FEATURES))

FEATURE_LINE_PARSING_SQL = r"""
WITH split_lines AS (
    SELECT seq, received_at, line,
           regexp_split_to_array(rtrim(line, ' ' || chr(9)), '[ \t]+') AS f
    FROM feature_lines
), checked AS (
    SELECT *, CASE
        WHEN line IS NULL OR regexp_full_match(line, '[ \t]*') THEN 'blank'
        WHEN NOT list_bool_and(list_transform(f, lambda x: regexp_full_match(x,
             '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'bad_number'
        WHEN len(f) <> 5 THEN 'wrong_width' END AS reason
    FROM split_lines
)
SELECT seq, received_at,
       CASE WHEN reason IS NULL THEN list_transform(f, lambda x: CAST(x AS DOUBLE)) END AS features, reason
FROM checked
"""
