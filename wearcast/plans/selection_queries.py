"""Feature selection on the training rows: screening, medians, VIF, low variance, scaling,
model inputs and class-0 winsorization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.operators import selection as sel
from wearcast.operators.common import shared_folder
from wearcast.plans.prepared import LABEL, split_features

FEATURES = spec.feature_names(spec.DEFAULT_WINDOW)


@dataclass
class Selection:
    """Everything feature selection learns from the training rows."""

    screen: sel.Screen
    medians: dict
    screened: list
    stepwise: sel.StepwiseResult
    low_var: dict
    selected: list

    def scaler(self, train: DataFrame, features) -> dict:
        """Centre and scale of ``features`` on the training rows that the selection was made on."""
        return sel.fit_scaler(train, features, self.medians, self.screen.stats)

    def reason(self, c):
        if self.screen.constant(c):
            return "constant"
        if self.screen.sparse(c):
            return "sparse"
        if c in self.screened and c not in self.stepwise.kept:
            return "vif"
        if c in self.low_var and self.low_var[c][2]:
            return "low_variance"
        return None


def select_on(train: DataFrame, cols=FEATURES, vif_threshold: float = 5.0, max_null: float = 0.30,
              min_unique: float = 0.01, min_std: float = 1e-3, use_low_variance: bool = True) -> Selection:
    """Constant and sparse screen, median fill, stepwise VIF, then the low-variance screen,
    keeping the feature order."""
    screen = sel.screen_columns(train, cols, max_null)
    medians = sel.fit_medians(train, cols, screen.stats)
    screened = screen.kept(cols)
    cov = sel.covariance_matrix(train, screened, medians)
    step = sel.stepwise_vif(cov, screened, vif_threshold)
    low = sel.low_variance(train, step.kept, min_unique, min_std, stats=screen.stats) if step.kept else {}
    chosen = [c for c in step.kept if not (use_low_variance and low[c][2])]
    return Selection(screen, medians, screened, step, low, chosen)


def _train(spark, data_dir) -> DataFrame:
    return split_features(spark, data_dir).where(F.col("split") == "train")


def fitted_selection(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Selection]:
    train = _train(spark, data_dir)
    return train, select_on(train)


def constant_and_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(spark, data_dir)
    s, n_distinct = sel.screen_columns(train, FEATURES), sel.distinct_counts(train, FEATURES)
    rows = [(c, int(n_distinct[c]), s.null_share(c), s.constant(c), s.sparse(c),
             not s.constant(c) and not s.sparse(c)) for c in FEATURES]
    return spark.createDataFrame(rows, "feature string, n_distinct bigint, null_share double, constant boolean, "
                                       "sparse boolean, kept boolean")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(spark, data_dir)
    stats = sel.column_stats(train, FEATURES)
    med = sel.fit_medians(train, FEATURES, stats)
    nulls = {c: s["n_null"] for c, s in stats.items()}
    return spark.createDataFrame([(c, med[c], int(nulls[c])) for c in FEATURES],
                                 "feature string, median double, n_filled bigint")


def feature_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(spark, data_dir)
    screen = sel.screen_columns(train, FEATURES)
    kept = screen.kept(FEATURES)
    med = sel.fit_medians(train, kept, screen.stats)
    cov = sel.covariance_matrix(train, kept, med)
    vifs = sel.vif_from_covariance(cov, range(len(kept)))
    return spark.createDataFrame(list(zip(kept, [float(v) for v in vifs])), "feature string, vif double")


def stepwise_vif_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    _, s = fitted_selection(spark, data_dir)
    dropped = {f: (r, v) for f, r, v in s.stepwise.dropped}
    rows = []
    for c in s.screened:
        if c in dropped:
            rows.append((c, False, dropped[c][0], float(dropped[c][1]), None))
        else:
            rows.append((c, True, None, None, float(s.stepwise.final_vif[c])))
    return spark.createDataFrame(rows, "feature string, kept boolean, drop_round int, vif_when_dropped double, "
                                       "final_vif double")


def _low_variance_rows(spark, data_dir, approx_rsd=None):
    train, s = fitted_selection(spark, data_dir)
    low = s.low_var if approx_rsd is None else sel.low_variance(
        train, s.stepwise.kept, approx_rsd=approx_rsd, stats=s.screen.stats)
    return spark.createDataFrame([(c, float(v[0]), v[1], bool(v[2])) for c, v in low.items()],
                                 "feature string, distinct_share double, std double, low_variance boolean")


def low_variance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _low_variance_rows(spark, data_dir)


def approx_low_variance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _low_variance_rows(spark, data_dir, approx_rsd=0.02)


def write_csv(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    """A short report as one CSV file with a header."""
    spark.createDataFrame(rows, schema).coalesce(1).write.option("header", True).csv(path)


def write_selection(spark: SparkSession, s: Selection, out_dir: str) -> None:
    """The selected features, the final VIF of those that passed that step, and the ones it dropped."""
    write_csv(spark, [(f,) for f in s.selected], "selected_feature string", f"{out_dir}/selected_features")
    write_csv(spark, [(f, float(v)) for f, v in s.stepwise.final_vif.items()], "feature string, VIF double",
              f"{out_dir}/final_vif")
    write_csv(spark, [(f, float(v)) for f, _, v in s.stepwise.dropped], "feature string, VIF_when_dropped double",
              f"{out_dir}/dropped_by_vif")


def select_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every feature with its VIF, whether it was kept, and why not; the selection reports are also written.

    ``out_dir`` is by default a new folder below the checkpoint folder.
    """
    _, s = fitted_selection(spark, data_dir)
    write_selection(spark, s, out_dir or shared_folder(spark, "feature-selection"))
    rows, pos = [], 0
    for c in FEATURES:
        r = s.reason(c)
        if r is None:
            pos += 1
        rows.append((c, r is None, r, pos if r is None else None,
                     float(s.stepwise.final_vif[c]) if c in s.stepwise.kept else None))
    return spark.createDataFrame(rows, "feature string, kept boolean, reason string, position int, vif double")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, s = fitted_selection(spark, data_dir)
    scaler = s.scaler(train, s.selected)
    return spark.createDataFrame([(c, float(scaler[c][0]), float(scaler[c][1])) for c in s.selected],
                                 "feature string, center double, scale double")


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    train, s = fitted_selection(spark, data_dir)
    scaler = s.scaler(train, s.selected)
    rows = split_features(spark, data_dir)
    return rows.select("machineID", "datetime", "split", LABEL,
                       sel.standardized_array(s.selected, s.medians, scaler).alias("features"))


def _caps(spark, data_dir, approx=False):
    train, s = fitted_selection(spark, data_dir)
    caps = sel.class0_caps(train, s.selected, LABEL, 0.99, approx=approx)
    above, n = sel.capped_counts(train, s.selected, LABEL, caps)
    return s.selected, caps, above, n


def write_capped_rows(train: DataFrame, features, caps: dict, out_dir: str) -> None:
    """The training rows with the upper tail of class 0 capped, and the cap of each feature."""
    write_csv(train.sparkSession, [(f, caps[f]) for f in features], "feature string, cap double", f"{out_dir}/winsor_caps")
    sel.winsorize(train, features, LABEL, caps).write.parquet(f"{out_dir}/capped_training_rows")


def winsorize_class0(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cap of each selected feature and how many values it lowers; capped rows and caps are also written.

    ``out_dir`` is by default a new folder below the checkpoint folder.
    """
    cols, caps, above, _ = _caps(spark, data_dir)
    write_capped_rows(_train(spark, data_dir), cols, caps, out_dir or shared_folder(spark, "capped-rows"))
    return spark.createDataFrame([(c, caps[c], int(above[c])) for c in cols], "feature string, cap double, n_capped bigint")


def approx_winsor_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    cols, caps, above, _ = _caps(spark, data_dir, approx=True)
    return spark.createDataFrame([(c, caps[c], int(above[c])) for c in cols], "feature string, cap double, n_capped bigint")


def winsor_ks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cols, caps, above, n = _caps(spark, data_dir)
    rows = []
    for c in cols:
        stat = above[c] / n[c] if n[c] else 0.0
        rows.append((c, float(stat), float(sel.ks_pvalue(stat, n[c]))))
    return spark.createDataFrame(rows, "feature string, ks_stat double, p_value double")
