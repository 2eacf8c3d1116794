"""Credit-risk scoring of applicants: typed imputation, quantile bins, weight of
evidence and information value, feature selection, five classifiers, a tuned
SVM, stacking and their test metrics.

Status 1 is a bad applicant. Feature statistics run over all features at once
in long form; only feature names (schema-sized) reach the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import hash_uniform, strip_all
from quarry.operators import features as fe
from quarry.operators import models
from quarry.operators.aggregate import to_long, value_counts
from quarry.operators.arrays import empty_columns, value_counts_wide
from quarry.operators.binning import bin_bounds, bin_index, category_codes, one_hot
from quarry.operators.clean import dropna_columns, missing_columns
from quarry.operators.quantiles import quantile_edges
from quarry.operators.regression import group_regression
from quarry.operators.sampling import row_index, sample_replace
from quarry.operators.svm_grid import cross_validate
from quarry.session import run_dir
from quarry.sources import sinks
from quarry.sources.tables import read_table

ID, LABEL, ROW_NO = "custid", "status", "rec_no"
QUINTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
SPLIT_SEED = 2018
TEST_SHARE = 0.3
IV_TOP = 30
CORR_THRESHOLD = 0.7
IMPORTANCE_THRESHOLD = 0.04
# Registration channels with their own indicator column.
REG_CHANNELS = ["app", "web", "branch", "agent"]
# Candidate grid of the tuned SVM.
GRID_GAMMA = [0.001, 0.01, 0.1, 1.0]
GRID_C = [0.001, 0.01, 0.1, 1.0, 10.0]
# Kernel features and iterations of every candidate and of the refitted winner.
GRID_DIMENSIONS, GRID_ITERATIONS = 100, 15


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def feature_columns(df: DataFrame, kinds: tuple[str, ...] = ("int", "float", "string")) -> list[str]:
    k = fe.column_kinds(df)
    return [c for c in df.columns if c not in (ID, LABEL, ROW_NO) and k.get(c) in kinds]


_job: ContextVar[dict | None] = ContextVar("credit_job", default=None)


def one_job(run: Callable) -> Callable:
    """Let one call of ``run`` build each stage once; the next call starts from the input again."""

    @wraps(run)
    def job(*args, **kwargs):
        if _job.get() is not None:
            return run(*args, **kwargs)
        token = _job.set({})
        try:
            return run(*args, **kwargs)
        finally:
            _job.reset(token)

    return job


def _stages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Intermediate tables of the running job: the imputed applicants, each feature's bin edges, the
    binned values in long form and the WoE table. All but the long form are stored once."""
    built = _job.get()
    if built is None:
        built = {}
    if "imputed" in built:
        return built
    out = run_dir(spark, "credit_stages")
    raw = applicants(spark, data_dir)
    imp = sinks.write_and_read(fe.impute_by_type(raw, feature_columns(raw)), out + "/imputed")
    long = to_long(imp, [ID, LABEL], feature_columns(imp, ("int", "float")), "feature", "value")
    edges = sinks.write_and_read(quantile_edges(long, "value", QUINTILES, ["feature"]).drop("n"), out + "/edges")
    binned_values = long.join(F.broadcast(edges), "feature").withColumn("bin", bin_index("value", "edges", closed_ends=True))
    w = sinks.write_and_read(fe.woe_table(binned_values.where(F.col("bin").isNotNull()), LABEL), out + "/woe")
    built.update(imputed=imp, edges=edges, binned=binned_values, woe=w)
    return built


def imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir)["imputed"]


def binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir)["binned"]


def woe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir)["woe"]


# ---------------------------------------------------------------- schema and cleaning

def applicant_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind (int, float, string) and role (id, label, feature) of each column but the row number."""
    a = applicants(spark, data_dir).drop(ROW_NO)
    kinds = fe.column_kinds(a)
    rows = [(c, kinds[c], "id" if c == ID else "label" if c == LABEL else "feature") for c in a.columns]
    return spark.createDataFrame(rows, "column_name string, kind string, role string")


def applicant_null_rates(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Nulls and null rate of each feature, and whether the rate is strictly below ``threshold``."""
    a = applicants(spark, data_dir)
    feats = feature_columns(a)
    one = a.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in feats])
    long = one.unpivot(["__n"], feats, "feature", "nulls")
    return long.select("feature", "nulls", (F.col("nulls") / F.col("__n")).alias("null_rate")).withColumn(
        "kept", F.col("null_rate") < threshold
    )


@one_job
def impute_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floats filled with the column mean, integers with 0, strings with 'null'; written as a table."""
    return imputed(spark, data_dir)


@one_job
def bin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric feature in up to five quantile bins (right-closed, equal edges merged)."""
    lo, hi = bin_bounds("bin", "edges")
    return binned(spark, data_dir).select(ID, "feature", "value", "bin", lo.alias("lo"), hi.alias("hi"))


@one_job
def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence and IV contribution per feature bin."""
    return woe(spark, data_dir)


@one_job
def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.information_value(woe(spark, data_dir))


@one_job
def select_by_iv(spark: SparkSession, data_dir: str, top: int = IV_TOP) -> DataFrame:
    """The ``top`` features by information value (ties by name), ranked from 1."""
    return fe.rank_by_iv(fe.information_value(woe(spark, data_dir))).where(F.col("iv_rank") <= top)


@one_job
def drop_correlated(spark: SparkSession, data_dir: str, threshold: float = CORR_THRESHOLD) -> DataFrame:
    """Among the top-IV features, drop each one correlated at ``|r| >= threshold`` with an earlier one."""
    ranked = select_by_iv(spark, data_dir).select("feature", "iv_rank")
    return fe.drop_correlated(imputed(spark, data_dir), ranked, threshold)


def split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Seeded, unstratified split: an applicant is in test when its hashed draw is below the share."""
    a = applicants(spark, data_dir).select(ID)
    return a.select(ID, F.when(hash_uniform(seed, ID) < test_share, "test").otherwise("train").alias("split"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(spark, data_dir)


def corr_kept_features(spark: SparkSession, data_dir: str) -> list[str]:
    kept = drop_correlated(spark, data_dir).where("kept").orderBy("iv_rank")
    return [r.feature for r in kept.select("feature").collect()]


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed applicants with their split, cut at a written table so models read it once."""
    st = _stages(spark, data_dir)
    if "frame" not in st:
        path = run_dir(spark, "credit_model_frame") + "/frame"
        st["frame"] = sinks.write_and_read(imputed(spark, data_dir).join(split(spark, data_dir), ID), path)
    return st["frame"]


def forest_importances(frame: DataFrame, feats: list[str]) -> DataFrame:
    train = frame.where(F.col("split") == "train")
    imp = models.importances(models.forest(feats, LABEL, ID, train.count()).fit(train))
    return frame.sparkSession.createDataFrame(list(zip(feats, imp)), "feature string, importance double")


def selected_features(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> list[str]:
    """The full selection: top IV, correlation filter, then forest importance above 0.04; the most
    important feature if none is above it."""
    st = _stages(spark, data_dir)
    if "selected" not in st:
        frame = frame if frame is not None else model_frame(spark, data_dir)
        feats = corr_kept_features(spark, data_dir)
        imp = forest_importances(frame, feats)
        ranked = imp.orderBy(F.desc("importance"), "feature").collect()
        st["selected"] = [r.feature for r in ranked if r.importance > IMPORTANCE_THRESHOLD] or [ranked[0].feature]
    return list(st["selected"])


@one_job
def select_by_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest importance of each correlation-filtered feature, and whether it exceeds 0.04."""
    frame = model_frame(spark, data_dir)
    imp = forest_importances(frame, corr_kept_features(spark, data_dir))
    return imp.withColumn("selected", F.col("importance") > IMPORTANCE_THRESHOLD)


# ---------------------------------------------------------------- models

def _fit_test(spark: SparkSession, data_dir: str, make) -> DataFrame:
    frame = model_frame(spark, data_dir)
    feats = selected_features(spark, data_dir, frame)
    train = frame.where(F.col("split") == "train")
    test = frame.where(F.col("split") == "test")
    return models.fit_predict(make(feats, train), train, test, ID)


@one_job
def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_test(spark, data_dir, lambda f, tr: models.logistic(f, LABEL, tr.count()))


@one_job
def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_test(spark, data_dir, lambda f, tr: models.forest(f, LABEL, ID, tr.count()))


@one_job
def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_test(spark, data_dir, lambda f, tr: models.RbfSvm(f, LABEL))


@one_job
def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_test(spark, data_dir, lambda f, tr: models.tree(f, LABEL, ID, tr.count()))


@one_job
def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_test(spark, data_dir, lambda f, tr: models.boosted(f, LABEL))


def stack_predict(train: DataFrame, test: DataFrame, feats: list[str], bases: tuple | None = None) -> DataFrame:
    """Logistic regression over the boosted and forest models' in-sample predicted labels.

    ``bases`` are these two if they have been fitted to ``train`` already.
    """
    n_train = train.count()
    gbt, rf = bases or (models.boosted(feats, LABEL).fit(train), models.forest(feats, LABEL, ID, n_train).fit(train))

    def base(df: DataFrame) -> DataFrame:
        g = gbt.transform(df).select(ID, LABEL, F.col("prediction").alias("p_gbt"))
        r = rf.transform(df).select(ID, F.col("prediction").alias("p_rf"))
        return g.join(r, ID)

    meta = models.logistic(["p_gbt", "p_rf"], LABEL, n_train).fit(base(train))
    return meta.transform(base(test)).select(ID, F.col("prediction").cast("int").alias("prediction"))


@one_job
def stacking_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = model_frame(spark, data_dir)
    feats = selected_features(spark, data_dir, frame)
    return stack_predict(frame.where(F.col("split") == "train"), frame.where(F.col("split") == "test"), feats)


def stratified_folds(train: DataFrame, k: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Fold 0..k-1 dealt round-robin within each class in hashed order (stratified).

    Positions come from a distributed prefix count over (class, draw), so a large
    class is never numbered in one task.
    """
    drawn = train.withColumn("__u", hash_uniform(seed + 1, ID))
    numbered = row_index(drawn, [LABEL, "__u", ID], "__pos")
    starts = numbered.groupBy(LABEL).agg(F.min("__pos").alias("__start"))
    return numbered.join(starts, LABEL).withColumn(
        "fold", ((F.col("__pos") - F.col("__start")) % k).cast("int")
    ).drop("__u", "__pos", "__start")


def grid_scores(train: DataFrame, feats: list[str], k: int = 5) -> DataFrame:
    """Mean accuracy of every (gamma, C) candidate over ``k`` stratified folds; all are fitted in the same passes over the rows."""
    accuracy = cross_validate(stratified_folds(train, k), feats, LABEL, "fold", GRID_GAMMA, GRID_C, GRID_DIMENSIONS, GRID_ITERATIONS)
    best = max(accuracy, key=accuracy.get)  # the first of equally good ones
    return train.sparkSession.createDataFrame(
        [(*setting, a, setting == best) for setting, a in accuracy.items()], "gamma double, c double, mean_accuracy double, best boolean"
    )


@one_job
def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validation of the RBF SVM over the gamma x C grid; the best
    candidate is refitted on all train rows and scored on test rows (written)."""
    frame = model_frame(spark, data_dir)
    feats = selected_features(spark, data_dir, frame)
    train = frame.where(F.col("split") == "train")
    scores = grid_scores(train, feats)
    best = scores.where("best").first()
    refit = models.RbfSvm(feats, LABEL, c=best.c, gamma=best.gamma, dim=GRID_DIMENSIONS, max_iter=GRID_ITERATIONS).fit(train)
    pred = refit.transform(frame.where(F.col("split") == "test")).select(ID, F.col("prediction").cast("int").alias("prediction"))
    sinks.write_table(pred, run_dir(spark, "grid_search") + "/test_predictions")
    return scores


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the stand-in rule ``score_ext < 600`` against the bad label."""
    a = applicants(spark, data_dir)
    pred = a.select(LABEL, F.coalesce((F.col("score_ext") < 600).cast("int"), F.lit(0)).alias("prediction"))
    return models.binary_metrics(pred, LABEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points and area of ``n_queries_6m`` as a risk score."""
    return models.roc_curve(applicants(spark, data_dir), "n_queries_6m", LABEL)


def ensemble_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vote and majority of three stand-in binary rules."""
    a = applicants(spark, data_dir)
    p1 = F.coalesce((F.col("n_queries_6m") >= 6).cast("int"), F.lit(0))
    p2 = F.coalesce((F.col("util_rate") > 0.7).cast("int"), F.lit(0))
    p3 = F.coalesce((F.col("max_overdue_days") > 30).cast("int"), F.lit(0))
    votes = p1 + p2 + p3
    return a.select(ID, (votes / 3.0).alias("mean_vote"), (votes >= 2).cast("int").alias("majority"))


@one_job
def credit_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; writes the imputed table, WoE/IV table, selected features, split,
    per-model test predictions and the metrics table, and returns the metrics."""
    out = run_dir(spark, "credit_scoring_job")
    sinks.write_table(imputed(spark, data_dir), out + "/applicants_imputed")
    w = woe(spark, data_dir)
    sinks.write_table(w, out + "/woe_iv")
    frame = model_frame(spark, data_dir)
    sinks.write_table(frame.select(ID, "split"), out + "/split")
    feats = selected_features(spark, data_dir, frame)
    spark.createDataFrame([(f,) for f in feats], "feature string").write.parquet(out + "/selected_features")
    train = frame.where(F.col("split") == "train")
    test = frame.where(F.col("split") == "test")
    n_train = train.count()
    estimators = {
        "logistic": models.logistic(feats, LABEL, n_train),
        "forest": models.forest(feats, LABEL, ID, n_train),
        "svm": models.RbfSvm(feats, LABEL),
        "tree": models.tree(feats, LABEL, ID, n_train),
        "boosted": models.boosted(feats, LABEL),
    }
    fitted, metrics = {}, []
    labels = test.select(ID, LABEL)
    for name, estimator in estimators.items():
        path = f"{out}/predictions/{name}"
        fitted[name] = estimator.fit(train)
        sinks.write_table(models.predict(fitted[name], test, ID), path)
        metrics.append((name, spark.read.parquet(path)))
    scores = grid_scores(train, feats)
    best = scores.where("best").first()
    tuned = models.RbfSvm(feats, LABEL, c=best.c, gamma=best.gamma, dim=GRID_DIMENSIONS, max_iter=GRID_ITERATIONS)
    sinks.write_table(models.fit_predict(tuned, train, test, ID), f"{out}/predictions/svm_tuned")
    metrics.append(("svm_tuned", spark.read.parquet(f"{out}/predictions/svm_tuned")))
    sinks.write_table(stack_predict(train, test, feats, (fitted["boosted"], fitted["forest"])), f"{out}/predictions/stacking")
    metrics.append(("stacking", spark.read.parquet(f"{out}/predictions/stacking")))
    tables = [models.binary_metrics(p.join(labels, ID), LABEL).select(F.lit(n).alias("model"), "accuracy", "precision",
                                                                      "recall", "f1", "auc") for n, p in metrics]
    result = tables[0]
    for t in tables[1:]:
        result = result.unionByName(t)
    return sinks.write_and_read(result, out + "/metrics")


# ---------------------------------------------------------------- categorical and cleaning jobs

def applicant_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each string feature coded over its sorted dictionary of raw values; -1 for NULL."""
    a = applicants(spark, data_dir)
    long = to_long(a, [ID], feature_columns(a, ("string",)), "feature", "value", cast=None)
    return category_codes(long, "feature", "value").select(ID, "feature", "value", "code")


def applicant_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    a = applicants(spark, data_dir).select(ID, "reg_channel")
    return one_hot(a, "reg_channel", REG_CHANNELS).drop("reg_channel")


def forest_impute(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Missing monthly incomes predicted by a random-forest regression on the other numeric features."""
    from pyspark.ml.regression import RandomForestRegressor

    raw = applicants(spark, data_dir)
    numeric = feature_columns(raw, ("int", "float"))
    others = [c for c in numeric if c != "income_monthly"]
    filled = fe.impute_by_type(raw, others)
    pipe = Pipeline(stages=[models.assemble(others),
                            RandomForestRegressor(featuresCol="features", labelCol="income_monthly", numTrees=40,
                                                  maxDepth=8, seed=seed)])
    model = pipe.fit(filled.where(F.col("income_monthly").isNotNull()))
    scored = model.transform(filled)
    return scored.select(ID, F.coalesce("income_monthly", "prediction").alias("income_filled"),
                         F.col("income_monthly").isNull().alias("imputed"))


def feature_outlier_cap(spark: SparkSession, data_dir: str, bound: float = 3.0) -> DataFrame:
    a = applicants(spark, data_dir)
    v = F.col("rate_jump")
    capped = F.when(F.abs(v) > bound, F.signum(v) * bound).otherwise(v)
    return a.select(ID, capped.alias("rate_jump_capped"), F.coalesce(F.abs(v) > bound, F.lit(False)).alias("capped"))


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 11) -> DataFrame:
    """Exactly ``n`` applicants per status (all if fewer), the ones with the smallest hashed draw.

    ``row_number() <= n`` is planned as a window group limit, so each task keeps only
    its local first ``n`` per class before the shuffle.
    """
    a = applicants(spark, data_dir).select(ID, LABEL).withColumn("u", hash_uniform(seed, ID))
    w = Window.partitionBy(LABEL).orderBy("u", ID)
    return a.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n).select(ID, LABEL)


def parse_mixed_date(c: str):
    """A ``yyyy-MM-dd`` or ``yyyy/M/d`` text date; NULL when neither form or not a real date."""
    s = F.col(c)
    dash = F.when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(s, "yyyy-M-d"))
    slash = F.when(s.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"), F.try_to_date(s, "yyyy/M/d"))
    return F.coalesce(dash, slash)


def applicant_date_parse(spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2021, 1, 1)) -> DataFrame:
    a = applicants(spark, data_dir).select(ID, parse_mixed_date("first_trans_date").alias("first_day"))
    return a.withColumn("age_days", F.datediff(F.lit(as_of), "first_day"))


def city_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    a = applicants(spark, data_dir)
    return value_counts(a, F.lower(strip_all("city")), "city", "applicants", share="share")


def credit_limit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer type, the plane of the credit limit over income, debt ratio and card age."""
    regressors = {"income_monthly": "b_income", "debt_ratio": "b_debt", "card_age_years": "b_card_age"}
    fitted = group_regression(applicants(spark, data_dir), ["employer_type"], "credit_limit_total", list(regressors))
    return fitted.select("employer_type", "n", "intercept", *(F.col("slopes")[i].alias(b) for i, b in enumerate(regressors.values())))


def applicant_quality_gate(spark: SparkSession, data_dir: str, min_share: float = 0.9) -> DataFrame:
    """Applicants with values for at least ``min_share`` of the features pass; features nobody has don't count.

    Passing applicants are written with their features, the others with the names of those they lack.
    """
    everyone = applicants(spark, data_dir)
    features = dropna_columns(everyone.drop(ID, LABEL, ROW_NO)).columns
    missing = missing_columns(everyone, features) if features else F.array().cast("array<string>")
    judged = everyone.select(ID, LABEL, ROW_NO, *features, missing.alias("missing")).withColumn("n_missing", F.size("missing")).withColumn(
        "passed", len(features) - F.col("n_missing") >= F.lit(min_share * len(features) - 1e-9))
    out = run_dir(spark, "applicant_quality_gate")
    kept = sinks.write_and_read(judged.where("passed"), out + "/applicants")
    quarantined = sinks.write_and_read(judged.where("not passed").select(ID, "n_missing", "missing", "passed"), out + "/quarantine")
    return kept.select(ID, "n_missing", "missing", "passed").union(quarantined)


def bootstrap_sample(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 0) -> DataFrame:
    """``n`` applicants drawn with replacement, by default as many as there are."""
    return sample_replace(applicants(spark, data_dir).select(ID, LABEL), [ID, LABEL], n, seed).select("draw", ID, LABEL)


@one_job
def credit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant's points, summed over the features that the correlation filter keeps.

    The scorecard is written as a table: a line per feature and bin with its edges and points, the
    weight of evidence or 0 where that is infinite. It is as small as the schema, so every
    applicant is scored in one pass over the imputed table.
    """
    features = corr_kept_features(spark, data_dir)
    lo, hi = bin_bounds("bin", "edges")
    points = F.when(F.abs("woe") < float("inf"), F.col("woe")).otherwise(0.0)
    card = woe(spark, data_dir).where(F.col("feature").isin(features)).join(_stages(spark, data_dir)["edges"], "feature")
    card = sinks.write_and_read(card.select("feature", "bin", lo.alias("lower"), hi.alias("upper"), points.alias("points"), "edges"),
                                run_dir(spark, "credit_scorecard") + "/scorecard")
    lines: dict[str, dict[int, float]] = {}
    edges = {}
    for line in card.collect():
        lines.setdefault(line.feature, {})[line.bin] = line.points
        edges[line.feature] = line.edges
    score = F.lit(0.0)
    for feature, at_bin in lines.items():
        place = bin_index(F.col(feature).cast("double"), F.array(*map(F.lit, edges[feature])), closed_ends=True)
        score += F.coalesce(F.get(F.array(*(F.lit(at_bin.get(b, 0.0)) for b in range(max(at_bin) + 1))), place), F.lit(0.0))
    return imputed(spark, data_dir).select(ID, F.round(score, 4).alias("score"))


COUNT_FEATURES = ["n_cards", "n_loans", "n_loans_closed", "n_queries_1m", "n_queries_6m", "n_dependents", "n_addr_changes"]


def applicant_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many applicants have 0, 1, 2 and more of everything that is counted; a feature without any count is 0 throughout."""
    a = applicants(spark, data_dir)
    empty = empty_columns(a, COUNT_FEATURES)
    table = value_counts_wide(a, [c for c in COUNT_FEATURES if c not in empty])
    return table.select(F.col("value").cast("long").alias("value"),
                        *(F.lit(0).cast("long").alias(c) if c in empty else F.col(c) for c in COUNT_FEATURES))
