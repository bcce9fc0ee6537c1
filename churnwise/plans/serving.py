"""The model in service: retrained on fresh data, replaced only by a better one."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators import metrics
from churnwise.operators.boosting import XGBParams
from churnwise.plans.landing import merged_subscribers
from churnwise.plans.models import load_model, run_training, trained_model
from churnwise.plans.profiling import load_subscribers
from churnwise.session import new_work_dir, stored
from churnwise.sources.snapshots import current, publish

log = logging.getLogger("churnwise")


@dataclass
class Retraining:
    """What a retraining found, and where."""

    scores: DataFrame   # customerID, fresh, split, label, p_current, p_new
    decision: DataFrame  # one row: current_model, new_model, auc_current, auc_new, promoted


def category_codes(model: PipelineModel) -> dict[str, list[str]]:
    """The categorical inputs' values in the order of their codes."""
    indexer = model.stages[1].stages[1]
    return dict(zip(S.CATEGORICAL_INPUTS, indexer.labelsArray))


def recoded(inputs: Column, old: dict[str, list[str]], new: dict[str, list[str]]) -> Column:
    """Model inputs with the codes of ``old`` turned into those of ``new``, values unknown there
    into the code behind its last."""
    values = []
    for i, name in enumerate(S.MODEL_INPUTS):
        value = inputs[i]
        if name in old:
            codes = {text: code for code, text in enumerate(new[name])}
            translated = F.array(*[F.lit(float(codes.get(text, len(codes)))) for text in old[name]])
            value = F.element_at(translated, value.cast("int") + 1)
        values.append(value)
    return F.array(*values)


def decide(scores: DataFrame) -> Row:
    """``auc_current, auc_new, promoted`` from the validation rows of customers whom the current
    model never saw.  Without both classes among them, the current model stays."""
    unseen = scores.where("fresh and split = 'validation'")
    both = unseen.select("label", F.inline(F.array(
        F.struct(F.lit("current").alias("model"), F.col("p_current").alias("p")),
        F.struct(F.lit("new").alias("model"), F.col("p_new").alias("p")),
    )))
    auc = {row["model"]: row["auc"] for row in metrics.exact_auc(both, ["model"]).collect()}
    old, new = auc.get("current"), auc.get("new")
    return Row(auc_current=old, auc_new=new, promoted=old is not None and new is not None and new > old)


def retrain(spark: SparkSession, tables_dir: str, serving_dir: str, params: XGBParams | None = None) -> Retraining:
    """Trains a new model on the subscriber table with all landed rows merged in, and promotes it if
    it ranks unseen customers better than the model that ``serving_dir`` points to.  Where none
    is in service yet, the saved model of the subscriber table is put there first."""
    params = params or XGBParams()
    work = new_work_dir(spark, "retraining")
    served = current(spark, serving_dir)
    if served is None:
        served = trained_model(spark, tables_dir, params).model_path
        publish(spark, serving_dir, served)
    merged_path = f"{work}/merged"
    merged_subscribers(spark, tables_dir, f"{work}/quarantine").write.parquet(merged_path)
    run = run_training(spark, merged_path, f"{work}/new", params)

    old, new = load_model(served), load_model(run.model_path)
    known = load_subscribers(spark, tables_dir).select(S.KEY).distinct().withColumn("known", F.lit(True))
    rows = spark.read.parquet(run.inputs_path).join(known, S.KEY, "left").withColumn("fresh", F.col("known").isNull())
    scored = new.stages[-1].transform(rows).withColumnRenamed("p", "p_new")
    scored = old.stages[-1].transform(
        scored.withColumn("inputs", recoded(F.col("inputs"), category_codes(new), category_codes(old)))
    ).withColumnRenamed("p", "p_current")
    scores = stored(scored.select(S.KEY, "fresh", "split", "label", "p_current", "p_new"), "retraining-scores")

    verdict = decide(scores)
    log.info("retraining: AUC on unseen customers %s -> %s, promoted: %s", *verdict)
    decision = stored(spark.createDataFrame(
        [(served, run.model_path, *verdict)],
        "current_model string, new_model string, auc_current double, auc_new double, promoted boolean",
    ), "retraining-decision")
    if verdict.promoted:
        publish(spark, serving_dir, run.model_path)
    return Retraining(scores, decision)


def retrain_served_model(spark: SparkSession, tables_dir: str, serving_dir: str) -> Row:
    """Retrains and returns the decision."""
    return retrain(spark, tables_dir, serving_dir).decision.first()


def retrain_and_promote(spark: SparkSession, tables_dir: str, serving_dir: str | None = None) -> DataFrame:
    """Retrains on the refreshed customer table and returns both models' scores of every row, with
    ``p_served``, the probability under the model that is in service afterwards."""
    found = retrain(spark, tables_dir, serving_dir or new_work_dir(spark, "serving"))
    promoted = found.decision.select("promoted").scalar()
    return found.scores.withColumn("p_served", F.when(promoted, F.col("p_new")).otherwise(F.col("p_current")))
