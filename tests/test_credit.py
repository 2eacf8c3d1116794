"""Credit jobs: statistics against SQL and brute force, models on held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from quarry.plans import credit, credit_sql
from tests.conftest import assert_same_rows, duck


def test_null_rates_match_sql(spark, sf001):
    got = {r.feature: (r.nulls, r.kept) for r in credit.applicant_null_rates(spark, sf001).collect()}
    con = duck(sf001, ["applicants"])
    n = con.execute("SELECT COUNT(*) FROM applicants").fetchone()[0]
    for f in ["sparse_score", "city", "tenure_months"]:
        nulls = con.execute(f"SELECT COUNT(*) FROM applicants WHERE {f} IS NULL").fetchone()[0]
        assert got[f] == (nulls, nulls / n < 0.5)


def test_woe_and_iv_brute_force(spark, sf001):
    imp = credit.imputed(spark, sf001).toPandas()
    woe = credit.woe_table(spark, sf001).toPandas()
    iv = {r.feature: r.iv for r in credit.information_value(spark, sf001).collect()}
    B = (imp.status == 1).sum()
    G = len(imp) - B
    for feat in ["income_monthly", "n_queries_6m", "hist_fail_rate"]:
        x = imp[feat].astype(float).to_numpy()
        edges = np.unique(np.quantile(x, [0, .2, .4, .6, .8, 1]))
        b = np.where(x == edges[0], 0, np.searchsorted(edges, x, side="left") - 1) if len(edges) > 1 else np.zeros(len(x), int)
        total = 0.0
        for k in np.unique(b):
            bad = ((b == k) & (imp.status == 1)).sum()
            good = ((b == k) & (imp.status != 1)).sum()
            w = math.inf if good == 0 else -math.inf if bad == 0 else round(math.log((bad / B) / (good / G)), 4)
            row = woe[(woe.feature == feat) & (woe.bin == k)].iloc[0]
            assert (row.bad_count, row.good_count) == (bad, good)
            assert row.woe == pytest.approx(w)
            total += (bad / B - good / G) * w
        assert iv[feat] == pytest.approx(total)


def test_selection_and_codes(spark, sf001):
    top = credit.select_by_iv(spark, sf001).toPandas()
    assert len(top) == 30 and sorted(top.iv_rank) == list(range(1, 31))
    kept = credit.drop_correlated(spark, sf001).toPandas()
    assert kept.sort_values("iv_rank").kept.iloc[0]
    codes = credit.applicant_category_codes(spark, sf001).toPandas()
    for f, g in codes.groupby("feature"):
        values = sorted(g.value.dropna().unique())
        assert (g.dropna().apply(lambda r: values.index(r.value) == r.code, axis=1)).all()
        assert (g[g.value.isna()].code == -1).all()
    oh = credit.applicant_one_hot(spark, sf001).toPandas()
    assert (oh.drop(columns="custid").sum(axis=1) == 1).all()


def test_split_is_seeded_and_near_share(spark, sf001):
    s = credit.train_test_split(spark, sf001).toPandas()
    n = len(s)
    share = (s.split == "test").mean()
    assert abs(share - 0.3) <= 3 * math.sqrt(0.21 / n)
    again = credit.train_test_split(spark, sf001).toPandas()
    assert s.sort_values("custid").split.tolist() == again.sort_values("custid").split.tolist()


# Held-out accuracy against the majority share, on the 400-applicant tables.
MODEL_JOBS = [credit.logistic_classifier, credit.tree_classifier, credit.forest_classifier,
              credit.boosted_classifier, credit.svm_classifier, credit.stacking_classifier]


@pytest.mark.parametrize("job", MODEL_JOBS, ids=[j.__name__ for j in MODEL_JOBS])
def test_model_beats_majority(spark, job):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    s = credit.train_test_split(spark, data_dir).toPandas()
    labels = credit.applicants(spark, data_dir).select("custid", "status").toPandas().set_index("custid")
    test_ids = sorted(s[s.split == "test"].custid)
    truth = labels.loc[test_ids, "status"]
    majority = max(truth.mean(), 1 - truth.mean())
    pred = job(spark, data_dir).toPandas().set_index("custid")
    assert sorted(pred.index) == test_ids
    acc = (pred.loc[truth.index, "prediction"] == truth).mean()
    assert acc >= majority - 1e-9, (acc, majority)


def test_metrics_and_roc(spark, sf001):
    con = duck(sf001, ["applicants"])
    tp, fp, tn, fn = con.execute("""
      SELECT COUNT(*) FILTER (WHERE status = 1 AND coalesce(score_ext < 600, false)),
             COUNT(*) FILTER (WHERE status <> 1 AND coalesce(score_ext < 600, false)),
             COUNT(*) FILTER (WHERE status <> 1 AND NOT coalesce(score_ext < 600, false)),
             COUNT(*) FILTER (WHERE status = 1 AND NOT coalesce(score_ext < 600, false)) FROM applicants""").fetchone()
    m = credit.classification_metrics(spark, sf001).first()
    assert m.accuracy == pytest.approx((tp + tn) / (tp + fp + tn + fn))
    assert m.auc == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2)
    roc = credit.roc_curve(spark, sf001).toPandas().sort_values(["fpr", "tpr"])
    area = np.trapezoid(roc.tpr, roc.fpr)
    assert roc.auc.iloc[0] == pytest.approx(area)
    a = credit.applicants(spark, sf001).toPandas().dropna(subset=["n_queries_6m"])
    pos, neg = a[a.status == 1].n_queries_6m.to_numpy(), a[a.status != 1].n_queries_6m.to_numpy()
    pairs = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert roc.auc.iloc[0] == pytest.approx(pairs)


def test_parsing_and_capping(spark, sf001):
    d = credit.applicant_date_parse(spark, sf001).toPandas()
    raw = credit.applicants(spark, sf001).select("custid", "first_trans_date").toPandas()
    j = d.merge(raw, on="custid")
    ok = j.first_trans_date.str.match(r"^\d{4}[-/]\d{1,2}[-/]\d{1,2}$", na=False)
    assert j[~ok].first_day.isna().all()
    cap = credit.feature_outlier_cap(spark, sf001).toPandas()
    assert (cap.rate_jump_capped.dropna().abs() <= 3).all()
    s = credit.stratified_sample(spark, sf001, n=20).toPandas()
    assert (s.groupby("status").size() <= 20).all()
    c = credit.city_value_counts(spark, sf001).toPandas()
    assert c.share.sum() == pytest.approx(1.0)


def test_simple_applicant_jobs_match_sql(spark, sf001, odd):
    from quarry.plans import credit_sql as S
    from tests.conftest import assert_same_rows

    cases = [(credit.classification_metrics, S.CLASSIFICATION_METRICS_SQL),
             (credit.ensemble_combine, S.ENSEMBLE_COMBINE_SQL),
             (credit.feature_outlier_cap, S.FEATURE_OUTLIER_CAP_SQL),
             (credit.applicant_one_hot, S.APPLICANT_ONE_HOT_SQL),
             (credit.city_value_counts, S.CITY_VALUE_COUNTS_SQL)]
    for data_dir in (sf001, odd):
        for job, sql in cases:
            assert_same_rows(job(spark, data_dir), duck(data_dir, ["applicants"]), sql)


def test_count_table_matches_sql(spark, odd):
    assert_same_rows(credit.applicant_count_table(spark, odd), duck(odd, ["applicants"]), credit_sql.APPLICANT_COUNT_TABLE_SQL)
