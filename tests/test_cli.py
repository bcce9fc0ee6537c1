import pytest
from pyspark.sql import functions as F

from churnwise.__main__ import main
from churnwise.plans import models


def test_feature_job_and_scoring_from_the_command_line(spark, odd, tmp_path, capsys):
    subscribers = f"{odd}/subscribers.parquet"
    featured = str(tmp_path / "featured")
    assert main(["feature-job", "--input", subscribers, "--input-format", "parquet", "--output", featured]) == 0
    rows = spark.read.csv(featured, header=True).count()
    assert rows == spark.read.parquet(subscribers).count()
    # an existing output folder is never written over
    with pytest.raises(Exception):
        main(["feature-job", "--input", subscribers, "--input-format", "parquet", "--output", featured])

    model = models.trained_model(spark, odd).model_path
    scores = str(tmp_path / "scores")
    assert main(["score", "--model", model, "--input", subscribers, "--output", scores]) == 0
    got = spark.read.parquet(scores)
    assert got.count() == rows
    assert got.where((F.col("predicted") == 1) != (F.col("p") > 0.5)).count() == 0
    capsys.readouterr()


def test_training_from_folders_with_given_settings(spark, odd, tmp_path, capsys):
    run = models.trained_model(spark, odd)
    folders = ["--train", run.train_path, "--validation", run.validation_path]
    settings = ["--num-round", "1", "--max-depth", "1", "--lambda", "2", "--subsample", "1"]
    assert main(["train", *folders, "--work-dir", str(tmp_path / "w"), *settings]) == 0
    scores = spark.read.parquet(str(tmp_path / "w" / "scores"))
    assert scores.select("p").distinct().count() == 2
    assert scores.count() == spark.read.parquet(run.scores_path).count()
    capsys.readouterr()
    with pytest.raises(SystemExit):
        main(["train", "--train", run.train_path, "--work-dir", str(tmp_path / "x")])
