"""A stored scorecard scores like the one it was made from."""

import os
import tempfile

from binscore import schema as S
from binscore.operators.scorecard import load_scorecard, save_scorecard, score_rows
from binscore.plans import fixed_scorecard as FX
from binscore.plans import scoring_jobs as SJ
from binscore.plans.inputs import application_table


def test_loaded_scorecard_gives_the_same_scores(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="scorecard-")
    card = FX.fixed_model(spark, data_dir).card
    save_scorecard(card, spark, f"{folder}/card")
    loaded = load_scorecard(spark, f"{folder}/card")
    assert loaded.features == card.features and loaded.points == card.points and loaded.scaling == card.scaling

    applicants = application_table(spark, data_dir, "test")
    direct = applicants.select(S.KEY, card.score().alias("score"), card.raw_score().alias("raw_score"), card.reasons(3).alias("reasons"))
    want = sorted(direct.collect())
    assert want and sorted(score_rows(applicants, loaded, [S.KEY]).collect()) == want

    # The batch job uses the stored card, whatever the training table says.
    scores = SJ.score_applications_batch(spark, data_dir, f"{folder}/out", f"{folder}/card")
    assert sorted(scores.collect()) == want
    assert not os.path.exists(f"{folder}/out/scorecard")


def test_each_bin_is_looked_up_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    card = FX.fixed_model(spark, data_dir).card
    scored = score_rows(application_table(spark, data_dir, "test"), card, [S.KEY])
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("named_struct(points, ") == len(card.features)
