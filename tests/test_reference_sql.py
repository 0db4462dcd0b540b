"""Each job with a reference SQL file must give the same rows as that SQL run
in DuckDB over the same Parquet tables."""

import math
import os
from pathlib import Path

import duckdb
import pytest

from binscore.plans import application_jobs as AJ
from binscore.plans import binning_jobs as BJ
from binscore.plans import history_jobs as HJ
from binscore.plans import metric_jobs as MJ
from binscore.plans import model_jobs as XJ


SQL_DIR = Path(__file__).resolve().parent.parent / "binscore" / "plans"

JOBS = {
    "days_to_years": AJ.days_to_years,
    "sentinel_to_null": AJ.sentinel_to_null,
    "affordability_ratios": AJ.affordability_ratios,
    "ext_source_row_stats": AJ.ext_source_row_stats,
    "card_utilization": AJ.card_utilization,
    "payment_gaps": AJ.payment_gaps,
    "status_flags": AJ.status_flags,
    "class_balance": AJ.class_balance,
    "stratified_split": AJ.stratified_split,
    "application_features": AJ.application_features,
    "feature_summary": AJ.feature_summary,
    "bureau_balance_rollup": HJ.bureau_balance_rollup,
    "bureau_with_balance": HJ.bureau_with_balance,
    "bureau_rollup": HJ.bureau_rollup,
    "previous_application_rollup": HJ.previous_application_rollup,
    "pos_cash_rollup": HJ.pos_cash_rollup,
    "credit_card_rollup": HJ.credit_card_rollup,
    "installment_rollup": HJ.installment_rollup,
    "loan_arrears_at_application": HJ.loan_arrears_at_application,
    "history_features_build": HJ.history_features_build,
    "missing_share": HJ.missing_share,
    "history_tables_audit": HJ.history_tables_audit,
    "quantile_edges": BJ.quantile_edges,
    "numeric_bins": BJ.numeric_bins,
    "categorical_bins": BJ.categorical_bins,
    "woe_table": BJ.woe_table,
    "information_value": BJ.information_value,
    "iv_strength": BJ.iv_strength,
    "average_rank": MJ.average_rank,
    "auc": MJ.auc,
    "gini": MJ.gini,
    "ks": MJ.ks,
    "cumulative_good_bad": MJ.cumulative_good_bad,
    "segment_metrics": MJ.segment_metrics,
    "psi": MJ.psi,
    "impute_mode": XJ.impute_mode,
    "balanced_weights": XJ.balanced_weights,
}

TABLES = [
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem in JOBS)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, name, sf):
    data_dir = os.path.join(data_root, sf)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {sf} tables")
    got_df = JOBS[name](spark, data_dir)
    cols = got_df.columns
    got = [tuple(_norm(x) for x in r) for r in got_df.collect()]
    con = duck(data_dir)
    res = con.execute((SQL_DIR / f"{name}.sql").read_text())
    assert [d[0] for d in res.description] == cols
    want = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert _same(g, w), (g, w)
