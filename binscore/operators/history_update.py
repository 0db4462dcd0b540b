"""Stored history features brought up to date when new history rows arrive.

Only applicants who own a new row are rolled up again, from all of their rows; everybody
else's features are copied from the stored table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.operators.history import history_features

CREDIT = "SK_ID_BUREAU"


def new_rows_by_applicant(delivery: dict[str, DataFrame], bureau: DataFrame) -> DataFrame:
    """``SK_ID_CURR, n_new_rows``: the rows of ``delivery`` that each applicant owns.

    Repeated rows count. Rows of ``bureau_balance`` belong to the owner of their credit in
    ``bureau``, which holds earlier and new credits; without one they count for nobody.
    """
    counts = [d.groupBy(S.KEY).agg(F.count("*").alias("n")) for name, d in delivery.items() if name != "bureau_balance"]
    if "bureau_balance" in delivery:
        months = delivery["bureau_balance"].groupBy(CREDIT).agg(F.count("*").alias("n"))
        counts.append(months.join(bureau.select(CREDIT, S.KEY).distinct(), CREDIT).select(S.KEY, "n"))
    return reduce(DataFrame.unionByName, counts).where(F.col(S.KEY).isNotNull()).groupBy(S.KEY).agg(F.sum("n").alias("n_new_rows"))


def updated_features(stored: DataFrame, tables: dict[str, DataFrame], concerned: DataFrame) -> DataFrame:
    """``stored`` with the features of the ``concerned`` applicants built anew from ``tables``.

    ``tables`` holds all history rows, new ones included.
    """
    keys = concerned.select(S.KEY)
    own = {name: t.join(keys, S.KEY, "left_semi") for name, t in tables.items() if name != "bureau_balance"}
    own["bureau_balance"] = tables["bureau_balance"].join(own["bureau"].select(CREDIT), CREDIT, "left_semi")
    rebuilt = history_features(
        own["bureau"], own["bureau_balance"], own["previous_application"], own["pos_cash_balance"], own["credit_card_balance"], own["installments_payments"]
    )
    return stored.join(keys, S.KEY, "left_anti").unionByName(rebuilt)
