"""The WoE logistic model: split, bin, select, encode, standardise, fit twice.

Fitting touches the rows a fixed number of times whatever the number of
features: edges (two passes), bin counts (one), moments (one), class counts
(one) and about eight passes of both fits together over the persisted encoded table.
Everything returned to the driver is features x bins in size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions.columns import sigmoid
from binscore.operators import diagnostics as D
from binscore.operators.metrics import binary_metrics, psi_table
from binscore.operators.model import LinearModel, fit_penalties
from binscore.operators.newton import Fit, fit_side_by_side
from binscore.operators.preprocess import standardized_columns, weight_column
from binscore.operators.split import validation_flag, validation_thresholds
from binscore.operators.woe import WoeFit, fit_woe, select_features, woe_columns

SPLIT_COL = "is_validation"
WEIGHT_COL = "__weight"


def with_split(table: DataFrame, seed: int = 42, share: float = 0.2) -> DataFrame:
    th = validation_thresholds(table, seed, share)
    return table.withColumn(SPLIT_COL, validation_flag(th, seed))


@dataclass
class WoeModelRun:
    """Fitted state of one WoE model run, with the persisted encoded table."""

    fit: WoeFit
    kept: list[str]
    moments: dict[str, tuple[float, float]]
    weights: dict[int, float]
    n_train: int
    model_a: LinearModel | None = None
    model_b: LinearModel | None = None
    encoded: DataFrame | None = None
    persisted: list[DataFrame] = field(default_factory=list)

    def standardized(self) -> DataFrame:
        """key, TARGET, split flag, weight and standardised kept features."""
        return self.encoded.select(
            S.KEY,
            S.LABEL,
            SPLIT_COL,
            weight_column(self.weights).alias(WEIGHT_COL),
            *standardized_columns(self.moments, self.kept),
        )

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()
        self.persisted.clear()


def fit_encoding(
    table: DataFrame,
    numeric: list[str],
    categorical: list[str],
    threshold: float,
    seed: int = 42,
) -> WoeModelRun:
    """Split, fit WoE on training rows, keep IV >= threshold, encode all rows,
    learn standardisation moments and class weights on training rows."""
    split = with_split(table, seed).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(~F.col(SPLIT_COL))
    fit = fit_woe(train, numeric, categorical)
    kept = select_features(fit, threshold)
    encoded = split.select(S.KEY, S.LABEL, SPLIT_COL, *woe_columns(fit, kept)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    tr = encoded.where(~F.col(SPLIT_COL))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(S.LABEL).cast("long")).alias("bad")]
    for i, f in enumerate(kept):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}")]
    row = tr.agg(*aggs).collect()[0]
    n, bad = int(row["n"]), int(row["bad"] or 0)
    moments = {}
    for i, f in enumerate(kept):
        std = row[f"s{i}"]
        moments[f] = (float(row[f"m{i}"]), 1.0 if not std else float(std))
    weights = {}
    if bad > 0:
        weights[1] = n / (2.0 * bad)
    if n - bad > 0:
        weights[0] = n / (2.0 * (n - bad))
    split.unpersist()
    return WoeModelRun(fit, kept, moments, weights, n, encoded=encoded, persisted=[encoded])


def fit_models(run: WoeModelRun, l2_a: float = 1e-3, l2_b: float | None = 1.0) -> WoeModelRun:
    std = run.standardized().where(~F.col(SPLIT_COL)).persist(StorageLevel.MEMORY_AND_DISK)
    run.persisted.append(std)
    penalties = [l2_a] if l2_b is None else [l2_a, l2_b]
    run.model_a, run.model_b = [*fit_penalties(std, run.kept, penalties, S.LABEL, WEIGHT_COL, run.n_train), None][:2]
    return run


@dataclass
class Variant:
    """One of several models learnt from the same starting bins.

    ``refine`` may change the bins before features are selected; with ``at_most_zero``, no
    coefficient but the intercept may be positive.
    """

    refine: Callable[[WoeFit], WoeFit] | None = None
    at_most_zero: bool = False


def fit_variants(
    table: DataFrame,
    numeric: list[str],
    categorical: list[str],
    threshold: float,
    variants: Mapping[str, Variant],
    l2: float = 1e-3,
    seed: int = 42,
) -> tuple[dict[str, WoeModelRun], DataFrame]:
    """The model of :func:`fit_encoding` and :func:`fit_models` in several variants at once.

    The table is joined, split and binned once, and each pass of the solver serves all
    variants. The second result has label, split flag and the default probability
    ``p_<name>`` by each variant of every row; it is persisted.
    """
    split = with_split(table, seed).persist(StorageLevel.MEMORY_AND_DISK)
    start = fit_woe(split.where(~F.col(SPLIT_COL)), numeric, categorical)
    counted = [r for r in start.rows if r["feature"] == start.candidates[0]]
    n, bad = sum(r["n"] for r in counted), sum(r["bad"] or 0 for r in counted)
    weights = {cls: n / (2.0 * size) for cls, size in ((1, bad), (0, n - bad)) if size > 0}
    runs, problems, inputs = {}, {}, []
    for name, variant in variants.items():
        fit = start if variant.refine is None else variant.refine(start)
        kept = select_features(fit, threshold)
        runs[name] = WoeModelRun(fit, kept, {f: fit.moments(f) for f in kept}, weights, n)
        problems[name] = Fit(f"x_{name}", len(kept), l2, n, WEIGHT_COL, variant.at_most_zero)
        inputs.append(F.expr(fit.standardized_sql(kept)).alias(f"x_{name}"))
    encoded = split.select(S.LABEL, SPLIT_COL, weight_column(weights).alias(WEIGHT_COL), *inputs).persist(StorageLevel.MEMORY_AND_DISK)
    fit_side_by_side(encoded.where(~F.col(SPLIT_COL)), list(problems.values()), S.LABEL)
    for name, run in runs.items():
        solved = problems[name]
        run.model_a = LinearModel(run.kept, [float(w) for w in solved.coef], solved.intercept, solved.loss_history)
    scores = [sigmoid(F.expr(run.model_a.array_logit_sql(f"x_{name}"))).alias(f"p_{name}") for name, run in runs.items()]
    scored = materialized(encoded.select(S.LABEL, SPLIT_COL, *scores))
    encoded.unpersist()
    split.unpersist()
    return runs, scored


def validation_by_variant(scored: DataFrame, names: Sequence[str]) -> dict[str, dict]:
    """Validation AUC, Gini and KS of each variant, and the training-to-validation PSI of its probabilities."""
    val = scored.where(F.col(SPLIT_COL))
    entries = [F.struct(F.lit(name).alias("model"), F.col(f"p_{name}").alias("p")) for name in names]
    reached = binary_metrics(val.select(S.LABEL, F.inline(F.array(*entries))), "p", S.LABEL, ["model"]).collect()
    drift = psi_table(scored.where(~F.col(SPLIT_COL)), val, [f"p_{name}" for name in names]).collect()
    psi = {r["feature"]: r["psi"] for r in drift}
    return {r["model"]: {"val_auc": r["auc"], "val_gini": r["gini"], "val_ks": r["ks"], "psi_train_val": psi[f"p_{r['model']}"]} for r in reached}


def predictions(run: WoeModelRun) -> DataFrame:
    """key, TARGET, split flag, probabilities of model A (``p_a``) and B (``p_b``)."""
    std = run.standardized()
    cols = [S.KEY, S.LABEL, SPLIT_COL, run.model_a.probability().alias("p_a")]
    if run.model_b is not None:
        cols.append(run.model_b.probability().alias("p_b"))
    return std.select(*cols)


def materialized(df: DataFrame) -> DataFrame:
    """Persist ``df`` and compute it once, so that later plans read stored
    columns instead of re-deriving wide model expressions inside aggregates."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def validation_summary(run: WoeModelRun) -> dict:
    """Validation AUC, Gini, KS of model A; training-to-validation PSI of its
    probabilities; Pearson agreement of A and B on validation; coefficient gaps."""
    pred = materialized(predictions(run))
    run.persisted.append(pred)
    val = pred.where(F.col(SPLIT_COL))
    m = binary_metrics(val, "p_a", S.LABEL).collect()[0]
    psi = psi_table(pred.where(~F.col(SPLIT_COL)), val, ["p_a"]).collect()[0]["psi"]
    out = {
        "val_auc": m["auc"],
        "val_gini": m["gini"],
        "val_ks": m["ks"],
        "psi_train_val": psi,
    }
    if run.model_b is not None:
        out["prediction_correlation"] = val.agg(D.pearson("p_a", "p_b").alias("r")).collect()[0]["r"]
        cb = run.model_b.coef_map()
        gaps = [abs(w - cb[f]) for f, w in zip(run.model_a.features, run.model_a.coef)]
        out["coef_gap_max"] = max(gaps) if gaps else None
        out["coef_gap_mean"] = sum(gaps) / len(gaps) if gaps else None
    return out


def run_summary_frame(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.createDataFrame([tuple(values.get(n) for n in names)], schema)
