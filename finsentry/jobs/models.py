"""Card-fraud model jobs over ``cards`` and ``scoring_requests``.

The tuned model is trained once per cards table and kept under the session's
work folder (see ``finsentry.session.work_dir``), in a folder named after the
table's location, size and modification time; every job that needs the model
loads it from there.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finsentry.operators import drift, features, metrics, model, reasons, scoring, selection
from finsentry.plans import fraud
from finsentry.session import _hadoop_path, work_dir
from finsentry.sources.tables import read_table, table_path


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cards")


def model_dir_for(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on ``<data_dir>/cards.parquet`` is kept."""
    path = table_path(data_dir, "cards")
    fs, jpath = _hadoop_path(spark, path)
    qualified = fs.makeQualified(jpath)
    summary = fs.getContentSummary(qualified)
    status = fs.getFileStatus(qualified)
    text = f"{qualified.toString()}|{summary.getLength()}|{status.getModificationTime()}"
    return f"{work_dir(spark)}/models/{hashlib.sha1(text.encode()).hexdigest()[:20]}"


def trained_model(spark: SparkSession, data_dir: str) -> tuple[str, PipelineModel]:
    """The tuned model for this cards table, training it first when it is not stored yet."""
    target = model_dir_for(spark, data_dir)
    fraud.train_fraud_model(_cards(spark, data_dir), target)
    return target, fraud.load_model(target)


def _built_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, a fixed stand-in score (-V14) and the prediction score > 1.5, for cards with V14."""
    return (
        _cards(spark, data_dir)
        .filter(F.col("V14").isNotNull())
        .select(
            F.col("Class").cast("int").alias("label"),
            (-F.col("V14")).alias("score"),
            ((-F.col("V14")) > F.lit(1.5)).cast("int").alias("prediction"),
        )
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standardize(_cards(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.assemble_features(_cards(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.stratified_split(_cards(spark, data_dir)).select("row_id", "Class", "split")


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cv_folds(_cards(spark, data_dir)).select("row_id", "Class", "fold")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_built_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_built_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_built_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_recall_curve(_built_scores(spark, data_dir))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of a 100-tree, depth-12 forest (seed 42) fitted on the training cards."""
    split = fraud.split_cards(_cards(spark, data_dir))
    train = model.labelled(split.filter(F.col("split") == "train"))
    fitted = model.fit_forest(train)
    return model.feature_importances(fitted, spark)


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    target, _ = trained_model(spark, data_dir)
    return fraud.candidates(spark, target)


def fraud_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fitted = trained_model(spark, data_dir)
    return fraud.held_out_predictions(_cards(spark, data_dir), fitted)


def predict_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fitted = trained_model(spark, data_dir)
    rows = model.labelled(_cards(spark, data_dir))
    return model.score(fitted, rows).select("row_id", "prediction", "probability")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores from the model saved and reloaded in a new session, compared with those before saving.

    The best setting of the search is fitted once more, so that the first scores
    come from a model in memory that no file has been through.
    """
    target, _ = trained_model(spark, data_dir)
    best = fraud.candidates(spark, target).filter("best").first().asDict()
    split = fraud.split_cards(_cards(spark, data_dir))
    fitted = model.fit_forest(model.labelled(split.filter(F.col("split") == "train")), {k: best[k] for k in model.GRID})
    rows = fraud.test_rows(_cards(spark, data_dir))
    before = model.score(fitted, rows).select(
        "row_id", F.col("prediction").alias("_p0"), F.col("probability").alias("_q0")
    )
    path = f"{target}/roundtrip"
    fitted.write().overwrite().save(path)
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(path)
    after = model.score(reloaded, rows).select("row_id", "prediction", "probability")
    joined = after.join(before, "row_id")
    same = (F.col("prediction") == F.col("_p0")) & (F.col("probability") == F.col("_q0"))
    return joined.select("row_id", "prediction", "probability", F.coalesce(same, F.lit(False)).alias("same"))


def fraud_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    target, fitted = trained_model(spark, data_dir)
    predictions = fraud.held_out_predictions(_cards(spark, data_dir), fitted).cache()
    curve = metrics.precision_recall_curve(predictions, score="probability")
    curve.write.mode("overwrite").parquet(f"{target}/evaluation/precision_recall_curve")
    result = fraud.evaluation_metrics(predictions)
    predictions.unpersist()
    return result


def validate_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.validate_scoring_requests(read_table(spark, data_dir, "scoring_requests"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fitted = trained_model(spark, data_dir)
    return scoring.score_requests(fitted, read_table(spark, data_dir, "scoring_requests"))


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    target, fitted = trained_model(spark, data_dir)
    forest = reasons.read_forest(spark, f"{target}/model", fitted)
    return reasons.prediction_reasons(fitted, forest, read_table(spark, data_dir, "scoring_requests"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.feature_drift(_cards(spark, data_dir), read_table(spark, data_dir, "scoring_requests"))


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    train = features.stratified_split(_cards(spark, data_dir)).filter(F.col("split") == "train")
    return selection.select_features(train)


def auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auc_interval(_built_scores(spark, data_dir).filter(~F.isnan("score")))
