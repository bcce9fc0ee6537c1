"""Model jobs: train the churn classifier, inspect its rounds, save, load
and score tables and request logs with it.

A trained model is recorded under the shared checkpoint folder by its input's
files and its settings.  Jobs of any session find it there; changed input or
other settings lead to a new model.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import asdict, dataclass, fields, replace

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import split_records
from churnwise.operators import boosting, input_drift, metrics
from churnwise.operators.boosting import BoostedTreesModel, HistogramBooster, XGBParams
from churnwise.operators.encoding import ChurnFeatures, fit_category_encoder
from churnwise.operators.reasons import with_reasons
from churnwise.operators.traffic import CSV_CONTENT, good_record, validate_requests
from churnwise.plans.profiling import featured_subscribers, load_subscribers
from churnwise.plans.training import prepare_training_set
from churnwise.session import models_root, new_work_dir, read_table
from churnwise.sources.csv_io import read_label_first

log = logging.getLogger("churnwise")


@dataclass
class TrainedChurnModel:
    """Where a training run put its artefacts."""

    model_path: str        # scoring PipelineModel: raw rows -> p
    scores_path: str       # customerID, split, label, p (parquet)
    raw_scores_path: str   # raw rows with p_saved, scored before the model was saved
    inputs_path: str       # customerID, split, label, inputs: what the model was given for every row
    train_path: str        # label-first files
    validation_path: str


def label_first_rows(spark: SparkSession, path: str) -> DataFrame:
    rows = read_label_first(spark, path)
    return rows.select("label", F.array(*S.MODEL_INPUTS).alias("features"))


def fit_folders(
    spark: SparkSession, train_path: str, validation_path: str, params: XGBParams, start: BoostedTreesModel | None = None
) -> BoostedTreesModel:
    """Fits the classifier to label-first training files, stopping on the error over the
    validation files.  With ``start``, a model of fewer rounds from the same files, it goes on from there."""
    model, _ = HistogramBooster(params).fit(
        label_first_rows(spark, train_path), label_first_rows(spark, validation_path), start
    )
    return model


def report(scores: DataFrame) -> None:
    """Logs AUC and error of both splits and the validation classification report."""
    for r in metrics.exact_auc(scores, ["split"], error_threshold=0.5).collect():
        log.info("%s: auc %s, error %s", r["split"], r["auc"], r["error"])
    for r in metrics.classification_report(scores.where("split = 'validation'"), []).collect():
        log.info("validation %s: precision %s recall %s f1 %s support %s",
                 r["row"], r["precision"], r["recall"], r["f1"], r["support"])


def train_from_folders(
    spark: SparkSession, train_path: str, validation_path: str, model_path: str, params: XGBParams | None = None
) -> DataFrame:
    """Trains from existing label-first folders, saves the model (encoded ``inputs`` -> ``p``)
    and returns ``split, label, p`` for every record of both."""
    model = fit_folders(spark, train_path, validation_path, params or XGBParams())
    PipelineModel(stages=[model]).write().save(model_path)
    rows = label_first_rows(spark, train_path).withColumn("split", F.lit("train")).unionByName(
        label_first_rows(spark, validation_path).withColumn("split", F.lit("validation"))
    )
    scores = model.transform(rows.withColumnRenamed("features", "inputs")).select("split", "label", "p")
    report(scores)
    return scores


def run_training(
    spark: SparkSession, subscribers_path: str, work_dir: str, params: XGBParams | None = None
) -> TrainedChurnModel:
    """The training job.

    1. feature job -> featured CSV; encode, split, write label-first files;
    2. read train and validation back from those files and fit with early stopping;
    3. score the raw rows with the model in memory, then save the raw-row pipeline;
    4. score both splits, report AUC, error and the validation classification report.
    """
    params = params or XGBParams()
    ts = prepare_training_set(spark, subscribers_path, work_dir, params.seed)
    model = fit_folders(spark, ts.train_path, ts.validation_path, params)
    run = TrainedChurnModel(
        f"{work_dir}/model", f"{work_dir}/scores", f"{work_dir}/raw-scores", f"{work_dir}/inputs",
        ts.train_path, ts.validation_path,
    )
    pipeline = PipelineModel(stages=[ChurnFeatures(), ts.encoder, model])
    raw = spark.read.parquet(subscribers_path).select(*S.RAW_SCHEMA.names)
    packed = raw.select("*", F.struct(*raw.columns).alias("raw"))
    pipeline.transform(packed).select("raw.*", F.col("p").alias("p_saved")).write.parquet(run.raw_scores_path)
    pipeline.write().save(run.model_path)
    ts.table.withColumnRenamed("features", "inputs").write.parquet(run.inputs_path)
    scored = model.transform(spark.read.parquet(run.inputs_path))
    scored.select(S.KEY, "split", "label", "p").write.parquet(run.scores_path)
    report(spark.read.parquet(run.scores_path))
    return run


def input_key(spark: SparkSession, path: str, settings: str) -> str:
    """Names a table's present files (path, size and time of change) and the settings."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = spark.read.parquet(path).select(file.alias("file")).distinct()
    total = files.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha256(f"{path} {total} {settings}".encode()).hexdigest()[:32]


def recorded(spark: SparkSession, key: str) -> dict | None:
    """What an earlier job of any session recorded under ``key``."""
    try:
        row = spark.read.parquet(f"{models_root(spark)}/{key}").orderBy(F.desc("at")).first()
    except AnalysisException:  # nothing there yet
        return None
    return row.asDict() if row else None


def record(spark: SparkSession, key: str, values: dict) -> None:
    spark.createDataFrame([values]).withColumn("at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        f"{models_root(spark)}/{key}"
    )


def trained_model(spark: SparkSession, tables_dir: str, params: XGBParams | None = None) -> TrainedChurnModel:
    """The saved model of the subscriber table as it is now; trains if there is none."""
    params = params or XGBParams()
    path = f"{tables_dir.rstrip('/')}/subscribers.parquet"
    key = input_key(spark, path, f"model {asdict(params)} {[f.name for f in fields(TrainedChurnModel)]}")
    found = recorded(spark, key)
    if found is None:
        run = run_training(spark, path, new_work_dir(spark, "churn-model"), params)
        record(spark, key, asdict(run))
        return run
    return TrainedChurnModel(**{f.name: found[f.name] for f in fields(TrainedChurnModel)})


def train_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the class-weighted boosted-tree churn model, or finds it saved, and
    returns its probability for every featured row of both splits."""
    return spark.read.parquet(trained_model(spark, tables_dir).scores_path)


def eval_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation ROC AUC and error after every boosting round of a training run that
    does not stop early."""
    params = XGBParams()
    key = input_key(spark, f"{tables_dir.rstrip('/')}/subscribers.parquet", f"history {asdict(params)}")
    found = recorded(spark, key)
    if found is None:
        run = trained_model(spark, tables_dir, params)
        full = fit_folders(
            spark, run.train_path, run.validation_path, replace(params, early_stopping_rounds=params.num_round),
            start=load_model(run.model_path).stages[-1],
        )
        rows = label_first_rows(spark, run.train_path).withColumn("split", F.lit("train")).unionByName(
            label_first_rows(spark, run.validation_path).withColumn("split", F.lit("validation"))
        )
        found = {"history": new_work_dir(spark, "eval-history")}
        boosting.eval_history(full, rows).write.parquet(found["history"])
        record(spark, key, found)
    return spark.read.parquet(found["history"])


def early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where training stops on validation error (patience 10), the best round and the number of
    trees kept."""
    history = eval_history(spark, tables_dir).where("split = 'validation'")
    return boosting.early_stopping(history, XGBParams().early_stopping_rounds)


def load_model(path: str) -> PipelineModel:
    """Loads a saved scoring pipeline (raw rows -> p)."""
    return PipelineModel.load(path)


def score_raw(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Raw 21-column rows (plus pass-through columns) -> the same rows with ``p``."""
    return model.transform(raw).drop("inputs")


def batch_score_subscribers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scores every raw subscriber row with the saved model and writes the scores table."""
    model = load_model(trained_model(spark, tables_dir).model_path)
    scored = score_raw(model, load_subscribers(spark, tables_dir)).select(
        S.KEY, "p",
        metrics.predicted("p").alias("predicted"),
        F.when(F.col("p") > 0.5, "HIGH").otherwise("LOW").alias("risk_band"),
    )
    out = output_dir or new_work_dir(spark, "batch-scores")
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores raw rows with the model loaded from storage, beside the probabilities
    that the model in memory gave them before it was saved."""
    run = trained_model(spark, tables_dir)
    loaded = score_raw(load_model(run.model_path), spark.read.parquet(run.raw_scores_path))
    return loaded.select(S.KEY, "p_saved", F.col("p").alias("p_loaded"))


def request_records(requests: DataFrame) -> DataFrame:
    """Every record of every request with its validity and parsed inputs."""
    recs = requests.select(
        "request_id", S.KEY, "content_type", F.posexplode(split_records("body")).alias("pos", "record")
    )
    valid = F.col("content_type").startswith(CSV_CONTENT) & good_record(F.col("record"))
    values = F.transform(
        F.split("record", ",", -1),
        lambda f: F.when(F.trim(f) == "nan", F.lit(None).cast("double")).otherwise(F.trim(f).try_cast("double")),
    )
    empty = F.array_repeat(F.lit(None).cast("double"), len(S.MODEL_INPUTS))
    return recs.select(
        "request_id", (F.col("pos") + 1).cast("int").alias("record_no"), S.KEY,
        valid.alias("valid"), F.when(valid, values).otherwise(empty).alias("inputs"),
    )


def score_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores each logged CSV record with the saved model's input stages;
    invalid records stay, with a NULL probability."""
    model = load_model(trained_model(spark, tables_dir).model_path)
    records = request_records(read_table(spark, tables_dir, "score_requests"))
    scored = model.stages[-1].transform(records)
    return scored.select(
        "request_id", "record_no", S.KEY, "valid", F.when(F.col("valid"), F.col("p")).alias("p")
    )


def churn_reasons(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How much every model input raises or lowers each subscriber's churn margin.  Uses the saved
    model (loaded from storage, never retrained here) and writes the contributions."""
    run = trained_model(spark, tables_dir)
    model = load_model(run.model_path)
    encoded = PipelineModel(stages=model.stages[:-1]).transform(load_subscribers(spark, tables_dir))
    train = spark.read.parquet(run.inputs_path).where("split = 'train'")
    explained = with_reasons(model.stages[-1], train, encoded.select(S.KEY, "inputs"), S.MODEL_INPUTS)
    out = output_dir or new_work_dir(spark, "churn-reasons")
    model.stages[-1].transform(explained).select(S.KEY, "p", "base", "contributions").write.parquet(out)
    return spark.read.parquet(out)


def live_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model input in live requests, week by week, against the training data."""
    requests = validate_requests(read_table(spark, tables_dir, "score_requests")).where("accepted")
    sent = requests.select("request_id", "sent_at")
    records = request_records(requests).where("valid").join(sent, "request_id").select("sent_at", "inputs")
    featured = featured_subscribers(spark, tables_dir)
    return input_drift.live_input_drift(records, fit_category_encoder(featured).transform(featured).select("inputs"))
