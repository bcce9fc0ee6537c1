import pytest
from pyspark.sql import functions as F

from churnwise.operators import metrics
from churnwise.plans import models


@pytest.fixture(scope="module")
def trained(spark, odd):
    return models.trained_model(spark, odd)


def test_validation_auc_floor(spark, odd, trained):
    scores = models.train_churn_model(spark, odd)
    aucs = {r["split"]: r["auc"] for r in metrics.exact_auc(scores, ["split"]).collect()}
    assert aucs["validation"] >= 0.78
    assert scores.where((F.col("p") < 0) | (F.col("p") > 1) | F.col("p").isNull()).count() == 0


def test_history_has_two_rows_per_round_and_matches_the_stop(spark, odd, trained):
    history = models.eval_history(spark, odd)
    per_round = history.groupBy("round").count().collect()
    assert {r["count"] for r in per_round} == {2}
    stop = models.early_stopping(spark, odd).first()
    assert stop["trees"] == stop["stop_round"] + 1
    val = {r["round"]: r["error"] for r in history.where("split = 'validation'").collect()}
    assert stop["best_error"] == pytest.approx(min(v for k, v in val.items() if k <= stop["stop_round"]))
    # the model keeps trees = stop_round + 1 rounds; its scores are that round's
    scores = models.train_churn_model(spark, odd)
    final = {r["split"]: r for r in metrics.exact_auc(scores, ["split"], error_threshold=0.5).collect()}
    at_stop = {r["split"]: r for r in history.where(F.col("round") == stop["stop_round"]).collect()}
    for split in ("train", "validation"):
        assert final[split]["auc"] == pytest.approx(at_stop[split]["auc"], abs=1e-9)
        assert final[split]["error"] == pytest.approx(at_stop[split]["error"], abs=1e-9)


def test_saved_model_scores_exactly_as_before(spark, odd, trained):
    rt = models.model_roundtrip(spark, odd)
    assert rt.count() == spark.read.parquet(f"{odd}/subscribers.parquet").count()
    assert rt.where(~F.col("p_saved").eqNullSafe(F.col("p_loaded"))).count() == 0


def test_batch_scores_are_a_function_of_the_row(spark, odd, trained):
    scored = models.batch_score_subscribers(spark, odd)
    raw = spark.read.parquet(f"{odd}/subscribers.parquet")
    assert scored.count() == raw.count()
    assert scored.where((F.col("predicted") == 1) != (F.col("p") > 0.5)).count() == 0
    assert scored.where((F.col("risk_band") == "HIGH") != (F.col("p") > 0.5)).count() == 0
    # rows that are exact repeats of each other get one probability
    rescored = models.score_raw(models.load_model(trained.model_path), raw)
    spread = rescored.groupBy(*raw.columns).agg(F.countDistinct("p").alias("n"))
    assert spread.where("n > 1").count() == 0


def test_request_records_equal_text_equal_score(spark, odd, trained):
    out = models.score_request_log(spark, odd)
    reqs = spark.read.parquet(f"{odd}/score_requests.parquet")
    recs = models.request_records(reqs).select("request_id", "record_no", F.col("inputs").cast("string").alias("t"))
    joined = out.join(recs, ["request_id", "record_no"]).where("valid")
    assert joined.groupBy("t").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0
    assert out.where(~F.col("valid") & F.col("p").isNotNull()).count() == 0


def test_an_altered_model_does_not_pass_the_round_trip(spark, odd, trained, monkeypatch):
    model = models.load_model(trained.model_path)
    trees = model.stages[-1]
    trees.set(trees.trees, "[]")
    monkeypatch.setattr(models, "load_model", lambda path: model)
    assert models.model_roundtrip(spark, odd).where("p_saved <> p_loaded").count() > 0


def test_a_changed_table_is_not_served_an_old_model(spark, odd, tmp_path):
    path = str(tmp_path / "subscribers.parquet")
    rows = spark.read.parquet(f"{odd}/subscribers.parquet")
    rows.limit(10).write.parquet(path)
    before = models.input_key(spark, path, "")
    assert before == models.input_key(spark, path, "") != models.input_key(spark, path, "other settings")
    rows.limit(5).write.mode("append").parquet(path)
    assert models.input_key(spark, path, "") != before
