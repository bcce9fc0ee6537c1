"""Places and running totals, against plain lists."""

import random

from pyspark.sql import functions as F

from churnwise.operators.ranking import numbered, with_total_before


def test_numbered_gives_every_row_its_place_in_order(spark):
    texts = [f"{random.Random(i).getrandbits(40):x}" for i in range(5000)] + ["", "ä", "Z", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    found = {r["text"]: r["place"] for r in numbered(rows, ["text"], "place").collect()}
    wanted = sorted(texts, key=lambda t: (t is not None, (t or "").encode()))
    assert found == {text: place for place, text in enumerate(wanted)}
    assert numbered(rows.limit(0), ["text"], "place").count() == 0


def test_totals_before_hold_for_close_and_for_far_places(spark):
    rng = random.Random(5)
    places = {None: 4} | {rng.choice([rng.randrange(9000), rng.randrange(-2**62, 2**62)]): rng.randrange(9)
                          for _ in range(3000)}
    data = [(group, place, value) for group in ("a", None) for place, value in places.items()]
    rows = spark.createDataFrame(data, "kind string, place long, n int")
    found = with_total_before(rows, ["kind"], "place", "n", "before")
    assert found.columns == ["kind", "place", "n", "before"]
    total, wanted = 0, {}
    for place in sorted(places, key=lambda p: (p is not None, p or 0)):
        wanted[place] = total
        total += places[place]
    for kind in ("a", None):
        got = found.where(F.col("kind").eqNullSafe(kind)).collect()
        assert {r["place"]: r["before"] for r in got} == wanted
