import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnwise.operators import metrics
from churnwise.plans import tuning
from churnwise.plans.profiling import load_subscribers


def test_settings_are_repeatable_and_in_range():
    a, b = tuning.draw_settings(10, seed=42), tuning.draw_settings(10, seed=42)
    assert a == b and a != tuning.draw_settings(10, seed=7)
    for s in a:
        assert set(s) == set(tuning.SEARCH_SPACE)
        for name, (lo, hi, integer) in tuning.SEARCH_SPACE.items():
            v = float(s[name])
            assert lo <= v <= hi
            if integer:
                assert v == int(v)


def test_regularized_model_floor_and_saved_pipeline(spark, odd, tmp_path):
    out = str(tmp_path / "model")
    scores = tuning.train_regularized(spark, odd, output_dir=out)
    raw = load_subscribers(spark, odd)
    assert scores.count() == raw.count()
    aucs = {r["split"]: r["auc"] for r in metrics.exact_auc(scores, ["split"]).collect()}
    assert aucs["validation"] >= 0.78
    # the saved pipeline takes raw rows and gives the same probabilities
    again = PipelineModel.load(out).transform(raw).select("p")
    got = sorted(r["p"] for r in scores.select("p").collect())
    want = sorted(r["p"] for r in again.collect())
    assert got == pytest.approx(want, abs=1e-12)


def test_search_marks_one_best_trial_and_saves_it(spark, odd, tmp_path):
    out = str(tmp_path / "best")
    trials = tuning.tune_churn_model(spark, odd, trials=4, parallel=2, output_dir=out)
    rows = sorted(trials.collect(), key=lambda r: r["trial"])
    assert [r["trial"] for r in rows] == [1, 2, 3, 4]
    assert sum(r["best"] for r in rows) == 1
    best = next(r for r in rows if r["best"])
    top = max(r["validation_auc"] for r in rows)
    assert best["validation_auc"] == top
    assert best["trial"] == min(r["trial"] for r in rows if r["validation_auc"] == top)
    assert [r["hyperparameters"] for r in rows] == tuning.draw_settings(4)
    scored = PipelineModel.load(out).transform(load_subscribers(spark, odd))
    assert scored.where((F.col("p") < 0) | (F.col("p") > 1) | F.col("p").isNull()).count() == 0
