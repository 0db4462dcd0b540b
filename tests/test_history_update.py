"""Features kept current over a delivery of new history rows, against a complete rebuild."""

import os

import pytest
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.operators.history import history_features
from binscore.operators.scorecard import Scaling, Scorecard, save_scorecard, score_changes
from binscore.operators.woe import WoeFit
from binscore.plans.inputs import HISTORY_TABLES, application_table
from binscore.plans.scoring_jobs import store_history, take_in_delivery
from binscore.sources.tables import read_columns


@pytest.fixture(scope="module")
def card():
    """Points for many or few bureau credits and for late payments."""
    rows = [{"feature": f, "bin": b, "woe": 0.0} for f in ("BUREAU_COUNT", "INSTAL_COUNT") for b in ("0", "1", "Missing")]
    points = {"BUREAU_COUNT": {"0": 10.0, "1": -20.0, "Missing": 0.0}, "INSTAL_COUNT": {"0": 5.0, "1": 35.0, "Missing": 0.0}}
    return Scorecard(WoeFit({"BUREAU_COUNT": [2.0], "INSTAL_COUNT": [3.0]}, [], rows), list(points), Scaling(1.0, 600.0, 600.0), points)


def test_changes_name_the_first_feature_that_moved_most(spark, card):
    schema = "id int, BUREAU_COUNT double, INSTAL_COUNT double"
    before = spark.createDataFrame([(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 1.0, None), (4, 1.0, 1.0)], schema)
    after = spark.createDataFrame([(1, 1.0, 2.0), (2, 5.0, 9.0), (3, 1.0, 9.0), (4, 5.0, 2.0)], schema)
    got = {r.id: tuple(r)[1:] for r in score_changes(before, after, card, "id").collect()}
    assert got == {
        1: (615.0, 615.0, 0.0, None), 2: (615.0, 615.0, 0.0, "BUREAU_COUNT"), 3: (610.0, 645.0, 35.0, "INSTAL_COUNT"), 4: (615.0, 585.0, -30.0, "BUREAU_COUNT"),
    }


def test_updated_features_equal_a_rebuild(spark, data_root, card, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    tables = {n: read_columns(spark, data_dir, n, S.TABLE_TYPES[n]) for n in HISTORY_TABLES}
    late = {n: F.col("SK_ID_BUREAU" if n.startswith("bureau") else "SK_ID_PREV") % 10 == 0 for n in tables}
    earlier = {n: t.where(~late[n]) for n, t in tables.items()}
    delivery = {n: t.where(late[n]) for n, t in tables.items()}
    save_scorecard(card, spark, f"{tmp_path}/card")
    stored = store_history(spark, earlier, f"{tmp_path}/first")
    applicants = application_table(spark, data_dir, "test")
    current, rescored = take_in_delivery(spark, stored, earlier, delivery, applicants, f"{tmp_path}/card", f"{tmp_path}/second")

    def rounded(df):
        return {r[0]: tuple(r)[1:] for r in df.select(S.KEY, *[F.round(F.col(c).cast("double"), 6) for c in S.HISTORY_FEATURES]).collect()}

    got, want = rounded(spark.read.parquet(current)), rounded(history_features(*[tables[n] for n in HISTORY_TABLES]))
    assert got.keys() == want.keys()
    assert all(a == pytest.approx(want[k]) for k, a in got.items())
    assert rescored.count() == rescored.join(applicants, S.KEY, "left_semi").count() > 0

    nothing = {n: t.limit(0) for n, t in delivery.items()}
    again, none = take_in_delivery(spark, current, tables, nothing, applicants, f"{tmp_path}/card", f"{tmp_path}/third")
    assert again == current and none.count() == 0
