"""Published versions and the model in service."""

import pytest
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators.boosting import XGBParams
from churnwise.plans import landing, models, profiling, serving
from churnwise.sources.csv_io import read_featured_csv
from churnwise.sources.snapshots import current, publish


def test_a_second_run_replaces_the_first_and_a_failed_one_changes_nothing(spark, odd, tmp_path):
    folder = str(tmp_path / "featured")
    assert current(spark, folder) is None
    raw = profiling.load_subscribers(spark, odd)
    for rows in (30, 20):
        path = str(tmp_path / f"in-{rows}")
        raw.limit(rows).write.parquet(path)
        profiling.publish_featured(spark, path, folder)
        assert read_featured_csv(spark, current(spark, folder)).count() == rows
    before = current(spark, folder)
    with pytest.raises(Exception):
        profiling.publish_featured(spark, str(tmp_path / "missing"), folder)
    assert current(spark, folder) == before
    landing.feature_job_from_landing(spark, odd, folder)
    assert read_featured_csv(spark, current(spark, folder)).count() > 20


def scores(spark, rows):
    return spark.createDataFrame(
        [("c", *row) for row in rows], "customerID string, fresh boolean, split string, label int, p_current double, p_new double"
    )


@pytest.mark.parametrize("rows,promoted", [
    ([(True, "validation", 1, 0.4, 0.9), (True, "validation", 0, 0.5, 0.1)], True),
    ([(True, "validation", 1, 0.9, 0.5), (True, "validation", 0, 0.5, 0.5)], False),
    ([(True, "validation", 1, 0.9, 0.8), (True, "validation", 0, 0.5, 0.1)], False),  # equally good
    ([(True, "validation", 1, 0.4, 0.9), (True, "train", 0, 0.5, 0.1), (False, "validation", 0, 0.5, 0.1)], False),
    ([], False),
], ids=["better", "worse", "equal", "one class only", "nobody new"])
def test_only_a_better_ranking_of_new_customers_promotes(spark, rows, promoted):
    assert serving.decide(scores(spark, rows)).promoted is promoted


def test_retraining_scores_every_merged_row_and_serves_the_better_model(spark, odd, tmp_path):
    folder, params = str(tmp_path / "serving"), XGBParams(max_depth=3, num_round=6)
    found = serving.retrain(spark, odd, folder, params)
    decision = found.decision.first()
    assert current(spark, folder) == (decision.new_model if decision.promoted else decision.current_model)
    merged = landing.merged_subscribers(spark, odd, str(tmp_path / "quarantine"))
    assert found.scores.count() == merged.count()
    # Scoring the raw rows with each saved model gives the same probabilities.
    for path, column in ((decision.current_model, "p_current"), (decision.new_model, "p_new")):
        raw = models.score_raw(models.load_model(path), merged).select(S.KEY, F.round("p", 12).alias("p"))
        ours = found.scores.select(S.KEY, F.round(column, 12).alias("p"))
        assert raw.exceptAll(ours).count() == ours.exceptAll(raw).count() == 0
    known = {r[0] for r in profiling.load_subscribers(spark, odd).select(S.KEY).collect()}
    assert all(r.fresh == (r.customerID not in known) for r in found.scores.collect())


def test_the_next_retraining_starts_from_the_served_model(spark, odd, tmp_path):
    folder, params = str(tmp_path / "serving"), XGBParams(max_depth=2, num_round=1)
    first = models.trained_model(spark, odd, params).model_path
    publish(spark, folder, first)
    assert serving.retrain(spark, odd, folder, params).decision.first().current_model == first
