"""Regularised boosted-tree training and the hyperparameter search."""

from __future__ import annotations

import logging
import threading
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, MapType, StringType, StructField, StructType

from churnwise import schema as S
from churnwise.operators import metrics
from churnwise.operators.boosting import HistogramBooster, XGBParams
from churnwise.operators.encoding import ChurnFeatures, fit_category_encoder
from churnwise.plans import models
from churnwise.plans.evaluation import best_trial
from churnwise.plans.profiling import featured_subscribers
from churnwise.plans.training import encode_and_split, prepare_training_set
from churnwise.session import new_work_dir, stored

log = logging.getLogger("churnwise")

# The tuned ranges: (low, high, integer?).
SEARCH_SPACE = {
    "max_depth": (3, 10, True),
    "eta": (0.01, 0.3, False),
    "subsample": (0.5, 1.0, False),
    "colsample_bytree": (0.5, 1.0, False),
    "colsample_bylevel": (0.5, 1.0, False),
    "num_round": (50, 200, True),
    "lambda": (0.0, 10.0, False),
    "alpha": (0.0, 10.0, False),
    "min_child_weight": (0.5, 10.0, False),
    "gamma": (0.0, 5.0, False),
}


def draw_settings(n: int, seed: int = 42) -> list[dict[str, str]]:
    """n random settings from SEARCH_SPACE, repeatable for a seed."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        s = {}
        for name, (lo, hi, integer) in SEARCH_SPACE.items():
            s[name] = str(int(rng.integers(lo, hi + 1))) if integer else f"{rng.uniform(lo, hi):.6g}"
        out.append(s)
    return out


def _split(spark: SparkSession, tables_dir: str):
    featured = featured_subscribers(spark, tables_dir)
    encoder = fit_category_encoder(featured)
    return stored(encode_and_split(featured, encoder), "split"), encoder


def _rows(table: DataFrame, split: str) -> DataFrame:
    return table.where(F.col("split") == split).select("label", "features")


def train_regularized(spark: SparkSession, tables_dir: str, settings: dict[str, str] | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Fits the regularised booster on the train split (early stopping on
    validation error), saves the raw-row pipeline -- features, category codes,
    bin cut points and trees -- and scores every row."""
    table, encoder = _split(spark, tables_dir)
    params = XGBParams.from_map(settings or {})
    model, _ = HistogramBooster(params).fit(_rows(table, "train"), _rows(table, "validation"))
    out = output_dir or new_work_dir(spark, "regularized-model")
    PipelineModel(stages=[ChurnFeatures(), encoder, model]).write().save(out)
    scored = model.copy({model.featuresCol: "features"}).transform(table)
    return stored(scored.select(S.KEY, "split", "label", "p"), "scores")


TRIALS_SCHEMA = StructType([
    StructField("trial", IntegerType()),
    StructField("hyperparameters", MapType(StringType(), StringType())),
    StructField("validation_auc", DoubleType()),
    StructField("best", BooleanType()),
])


def tune_churn_model(spark: SparkSession, tables_dir: str, trials: int = 10, parallel: int = 3,
                     seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Random search: ``trials`` settings, at most ``parallel`` training at
    once (concurrent Spark jobs from driver threads), each scored by exact
    validation ROC AUC; the best trial's model is saved."""
    table, encoder = _split(spark, tables_dir)
    train, validation = _rows(table, "train"), _rows(table, "validation")
    settings = draw_settings(trials, seed)
    fitted = {}
    lock = threading.Lock()

    def run(i: int):
        # one scheduler pool per trial: under FAIR scheduling the trials share executors evenly
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"trial-{i + 1}")
        params = XGBParams.from_map(settings[i], seed=seed)
        model, _ = HistogramBooster(params).fit(train, validation)
        scored = model.copy({model.featuresCol: "features"}).transform(validation)
        auc = metrics.exact_auc(scored.select("label", "p"), []).first()["auc"]
        log.info("trial %d: validation auc %s", i + 1, auc)
        with lock:
            fitted[i] = model
        return auc

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        aucs = list(pool.map(run, range(trials)))
    ranked = sorted(range(trials), key=lambda i: (-(aucs[i] if aucs[i] is not None else -np.inf), i))
    best = ranked[0]
    out = output_dir or new_work_dir(spark, "tuned-model")
    PipelineModel(stages=[ChurnFeatures(), encoder, fitted[best]]).write().save(out)
    rows = [(i + 1, settings[i], aucs[i], i == best) for i in range(trials)]
    return spark.createDataFrame(rows, TRIALS_SCHEMA)


def train_from_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains from exported label-first folders with the hyperparameters of the best stored trial,
    and returns the probability of every record."""
    work = new_work_dir(spark, "from-folders")
    exported = prepare_training_set(spark, f"{tables_dir.rstrip('/')}/subscribers.parquet", work)
    best = best_trial(spark, tables_dir).first()
    known = {name for name in XGBParams().as_map()}
    settings = {k: v for k, v in (best["hyperparameters"] if best else {}).items() if k in known}
    return models.train_from_folders(
        spark, exported.train_path, exported.validation_path, f"{work}/model", XGBParams.from_map(settings)
    )
