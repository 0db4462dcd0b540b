"""What was overdue on each loan on a given day, from its instalments and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOAN = ["SK_ID_PREV", "SK_ID_CURR"]
INSTALMENT = [*LOAN, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]

#: Smaller amounts come from adding up fractions and are no arrears.
ROUNDING = 0.0005


def loan_arrears(payments: DataFrame) -> DataFrame:
    """One row per loan: what was owed and paid by day 0, and for how long it has been overdue.

    Repeated rows count once. Rows that differ only in their payment are part payments of one
    instalment. Instalments due and payments made after day 0, and undated payments, don't
    count; null amounts are 0. Payments settle the loan's oldest instalments first, whatever
    row they stand in. ``days_past_due`` is 0 without arrears.

    Rows are added up by loan and due day before a loan's days come together, so that one
    with very many rows isn't gathered in a task.
    """
    known = (F.col("DAYS_ENTRY_PAYMENT") <= 0) & F.col("AMT_PAYMENT").isNotNull()
    owed = F.col("DAYS_INSTALMENT") <= 0
    instalments = (
        payments.select(*INSTALMENT, "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT")
        .distinct()
        .groupBy(*INSTALMENT)
        .agg(F.sum(F.when(known, F.col("AMT_PAYMENT")).otherwise(0.0)).alias("paid"))
    )
    days = instalments.groupBy(*LOAN, F.when(owed, F.col("DAYS_INSTALMENT")).alias("day")).agg(
        F.count_if(owed).alias("n"),
        F.sum(F.when(owed, F.coalesce("AMT_INSTALMENT", F.lit(0.0))).otherwise(0.0)).alias("due"),
        F.sum("paid").alias("paid"),
    )
    loan = Window.partitionBy(*LOAN)
    so_far = loan.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_days = days.withColumn("unpaid", F.sum("due").over(so_far) - F.sum("paid").over(loan))
    totals = open_days.groupBy(*LOAN).agg(
        F.sum("n").alias("n_due"),
        F.sum("due").alias("amount_due"),
        F.sum("paid").alias("amount_paid"),
        F.min(F.when(F.col("unpaid") > ROUNDING, F.col("day"))).alias("since"),
    )
    arrears = F.col("amount_due") - F.col("amount_paid")
    return totals.select(
        *LOAN,
        "n_due",
        "amount_due",
        "amount_paid",
        F.when(arrears > ROUNDING, arrears).otherwise(0.0).alias("arrears"),
        F.coalesce(-F.col("since"), F.lit(0.0)).alias("days_past_due"),
    )
