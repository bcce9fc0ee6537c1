"""Command line for the main jobs, for ``spark-submit`` or ``python -m churnwise``.

    feature-job  --input PATH --output PATH | --publish PATH   [--input-format csv|parquet]
    train        --subscribers PATH | --train DIR --validation DIR   --work-dir PATH
                 [--max-depth N] [--eta X] ... one option per hyperparameter
    score        --model PATH | --serving PATH   --input PATH --output PATH [--input-format csv|parquet]
    retrain      --tables DIR --serving PATH
    tune         --tables DIR --output PATH [--trials N] [--parallel N]

Output folders must not exist yet: no job writes over an existing folder.  ``--publish`` names a
folder whose content each run replaces for its readers, ``--serving`` the one that keeps the model
in service.
The session comes from ``spark-submit`` (or a local default); jobs that keep
intermediate tables put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema as S


HYPERPARAMETERS = [
    "max_depth", "eta", "subsample", "colsample_bytree", "colsample_bylevel", "num_round", "lambda", "alpha",
    "min_child_weight", "gamma", "scale_pos_weight", "early_stopping_rounds",
]


def _raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    from churnwise.sources.csv_io import read_raw_csv

    return read_raw_csv(spark, path) if fmt == "csv" else spark.read.schema(S.RAW_SCHEMA).parquet(path)


def feature_job(spark: SparkSession, args) -> dict:
    from churnwise.plans.profiling import publish_featured, run_feature_job

    if args.publish:
        return publish_featured(spark, args.input, args.publish, input_format=args.input_format)
    return run_feature_job(spark, args.input, args.output, input_format=args.input_format)


def train(spark: SparkSession, args) -> dict:
    from churnwise.operators.boosting import XGBParams
    from churnwise.plans.models import run_training, train_from_folders

    given = {name: value for name in HYPERPARAMETERS if (value := getattr(args, name)) is not None}
    params = XGBParams.from_map(given)
    if args.subscribers:
        run = run_training(spark, args.subscribers, args.work_dir, params)
        return {"model": run.model_path, "scores": run.scores_path}
    model, scores = f"{args.work_dir}/model", f"{args.work_dir}/scores"
    train_from_folders(spark, args.train, args.validation, model, params).write.parquet(scores)
    return {"model": model, "scores": scores}


def score(spark: SparkSession, args) -> dict:
    from churnwise.operators import metrics
    from churnwise.plans.models import load_model, score_raw
    from churnwise.sources.snapshots import current

    model = args.model or current(spark, args.serving)
    if model is None:
        raise SystemExit(f"no model is in service in {args.serving}")
    scored = score_raw(load_model(model), _raw(spark, args.input, args.input_format)).select(
        S.KEY, "p", metrics.predicted("p").alias("predicted"),
        F.when(F.col("p") > 0.5, "HIGH").otherwise("LOW").alias("risk_band"),
    )
    scored.write.mode("errorifexists").parquet(args.output)
    return {"scores": args.output}


def retrain(spark: SparkSession, args) -> dict:
    from churnwise.plans.serving import retrain_served_model

    return retrain_served_model(spark, args.tables, args.serving).asDict()


def tune(spark: SparkSession, args) -> dict:
    from churnwise.plans.tuning import tune_churn_model

    trials = tune_churn_model(spark, args.tables, trials=args.trials, parallel=args.parallel,
                              output_dir=args.output)
    best = trials.where("best").first()
    return {"model": args.output, "best_trial": best["trial"], "validation_auc": best["validation_auc"]}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="churnwise", description="Subscriber-retention jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)
    f = sub.add_parser("feature-job", help="raw subscriber export -> featured CSV folder")
    f.add_argument("--input", required=True)
    place = f.add_mutually_exclusive_group(required=True)
    place.add_argument("--output")
    place.add_argument("--publish", help="folder whose content is replaced for its readers")
    f.add_argument("--input-format", choices=["csv", "parquet"], default="csv")
    f.set_defaults(run=feature_job)
    t = sub.add_parser("train", help="train, evaluate and save the churn model")
    source = t.add_mutually_exclusive_group(required=True)
    source.add_argument("--subscribers", help="raw subscriber table (Parquet)")
    source.add_argument("--train", help="folder of label-first training files; needs --validation")
    t.add_argument("--validation", help="folder of label-first validation files")
    t.add_argument("--work-dir", required=True)
    for name in HYPERPARAMETERS:
        t.add_argument(f"--{name.replace('_', '-')}", dest=name)
    t.set_defaults(run=train)
    s = sub.add_parser("score", help="score raw subscriber rows with a saved model")
    model = s.add_mutually_exclusive_group(required=True)
    model.add_argument("--model")
    model.add_argument("--serving", help="folder that keeps the model in service")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--input-format", choices=["csv", "parquet"], default="parquet")
    s.set_defaults(run=score)
    r = sub.add_parser("retrain", help="retrain on landed rows; serve the new model if it ranks new customers better")
    r.add_argument("--tables", required=True, help="folder holding subscribers.parquet and landing_lines.parquet")
    r.add_argument("--serving", required=True)
    r.set_defaults(run=retrain)
    u = sub.add_parser("tune", help="search hyperparameters, save the best model")
    u.add_argument("--tables", required=True, help="folder holding subscribers.parquet")
    u.add_argument("--output", required=True)
    u.add_argument("--trials", type=int, default=10)
    u.add_argument("--parallel", type=int, default=3)
    u.set_defaults(run=tune)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if getattr(args, "train", None) and not args.validation:
        parser().error("--train needs --validation")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"churnwise-{args.job}").getOrCreate()
    print(json.dumps(args.run(spark, args), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
