"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``evaluation``."""

from flowsieve.plans.common_sql import FAMILY_LIST, RECALL_BOUNDS, unpivot

_SCORED_PREDICTIONS = "(SELECT * FROM predictions WHERE isfinite(p_attack))"
_THRESHOLDED_PREDICTIONS = f"(SELECT *, p_attack >= tau AS flagged FROM {_SCORED_PREDICTIONS} JOIN model_runs USING (run_id))"
_TEST_PREDICTIONS = f"(SELECT * FROM {_THRESHOLDED_PREDICTIONS} WHERE fold = 'test')"
_SWEEP_PREDICTIONS = f"(SELECT *, k / 100 AS tau, p_attack >= k / 100 AS flagged FROM {_SCORED_PREDICTIONS}, range(5, 96) AS steps(k))"

_COUNTS_AND_RATES = """
    count(*) FILTER (flagged AND y_true = 1) AS tp, count(*) FILTER (flagged AND y_true = 0) AS fp,
    count(*) FILTER (NOT flagged AND y_true = 0) AS tn, count(*) FILTER (NOT flagged AND y_true = 1) AS fn,
    (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    fp / nullif(fp + tn, 0) AS fpr
"""

CONFUSION_MATRIX = f"""
SELECT run_id, fold, cell.y_true, cell.pred, outcome,
    count(*) FILTER (judged.y_true = cell.y_true AND flagged::INT = cell.pred) AS flows,
    avg((flagged::INT = cell.pred)::INT) FILTER (judged.y_true = cell.y_true) AS share_of_actual
FROM {_THRESHOLDED_PREDICTIONS} judged, (VALUES (0, 0, 'TN'), (0, 1, 'FP'), (1, 0, 'FN'), (1, 1, 'TP')) AS cell(y_true, pred, outcome)
GROUP BY run_id, fold, cell.y_true, cell.pred, outcome
"""

# ROC AUC is computed from the rank sum of the positive class (Mann-Whitney U).
BINARY_METRICS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, fold ORDER BY p_attack)
        + (count(*) OVER (PARTITION BY run_id, fold, p_attack) - 1) / 2 AS mean_rank
    FROM {_THRESHOLDED_PREDICTIONS}
)
SELECT run_id, fold, tau, {_COUNTS_AND_RATES}, fn / nullif(fn + tp, 0) AS fnr,
    (sum(mean_rank * y_true) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
FROM ranked GROUP BY run_id, fold, tau
"""

TEST_METRICS = f"(SELECT * FROM ({BINARY_METRICS}) JOIN model_runs USING (run_id, tau) WHERE fold = 'test')"

ROC_CURVE = f"""
SELECT DISTINCT run_id, p_attack AS threshold,
    (sum(y_true) OVER above)::BIGINT AS tp, (sum(1 - y_true) OVER above)::BIGINT AS fp,
    tp / nullif(sum(y_true) OVER run, 0) AS recall, fp / nullif(sum(1 - y_true) OVER run, 0) AS fpr,
    tp / (tp + fp) AS precision
FROM {_SCORED_PREDICTIONS} WHERE fold = 'test'
WINDOW run AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY p_attack DESC)
"""

THRESHOLD_SWEEP = f"""
SELECT run_id, tau, {_COUNTS_AND_RATES} FROM {_SWEEP_PREDICTIONS} WHERE fold = 'validation' GROUP BY run_id, tau
"""

SELECT_THRESHOLD = f"""
WITH candidates AS (SELECT * FROM ({THRESHOLD_SWEEP}) WHERE round(tau * 100) BETWEEN 30 AND 70), feasible AS (
    SELECT run_id, tau, 'max-recall s.t. FPR<5%' AS rule, accuracy, precision, recall, f1, fpr
    FROM candidates WHERE fpr < 0.05
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recall DESC, f1 DESC, tau) = 1
)
SELECT * FROM feasible
UNION ALL
SELECT run_id, tau, 'fallback: max-F1 (no tau met FPR<5%)', accuracy, precision, recall, f1, fpr
FROM candidates ANTI JOIN feasible USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, tau) = 1
"""

CALIBRATE_AND_EVALUATE = f"""
WITH settings AS (
    SELECT run_id, unnest(['default', 'calibrated']) AS setting, unnest([0.5, tau]) AS tau FROM ({SELECT_THRESHOLD})
), judged AS (
    SELECT run_id, setting, tau, {_COUNTS_AND_RATES}
    FROM (SELECT *, p_attack >= tau AS flagged FROM {_SCORED_PREDICTIONS} JOIN settings USING (run_id) WHERE fold = 'test')
    GROUP BY run_id, setting, tau
)
SELECT *, accuracy >= 0.95 AS accuracy_ok, recall >= 0.95 AS recall_ok, f1 >= 0.95 AS f1_ok,
    (fpr < 0.05) IS TRUE AS fpr_ok, accuracy_ok AND recall_ok AND f1_ok AND fpr_ok AS gates_met
FROM judged
"""

BEST_RECALL_UNDER_CAP = f"""
WITH swept AS ({THRESHOLD_SWEEP}), searches AS (
    SELECT DISTINCT run_id, search, lowest, highest
    FROM swept, (VALUES ('full', 5, 95), ('window', 30, 70)) AS spans(search, lowest, highest)
), best AS (
    SELECT searches.run_id, search, tau, recall, fpr, accuracy, f1
    FROM searches LEFT JOIN swept
        ON swept.run_id = searches.run_id AND round(tau * 100) BETWEEN lowest AND highest AND fpr < 0.05 AND tp + fn > 0
    QUALIFY row_number() OVER (PARTITION BY searches.run_id, search ORDER BY recall DESC, tau) = 1
)
SELECT *, row_number() OVER (PARTITION BY search ORDER BY recall DESC NULLS LAST, run_id)::INT AS place FROM best
"""

FAMILY_THRESHOLDS = f"""
WITH tried AS (
    SELECT run_id, attack_cat AS family, tau, count(*) AS support, avg(flagged::INT) AS recall,
        100 * sum(flagged::INT) >= 95 * count(*) AS enough
    FROM {_SWEEP_PREDICTIONS} WHERE fold = 'validation' AND attack_cat <> 'Normal' GROUP BY run_id, attack_cat, tau
), strictest AS (
    SELECT run_id, family, support, max(tau) FILTER (enough) AS tau, min(recall) FILTER (enough) AS recall
    FROM tried GROUP BY run_id, family, support
)
SELECT strictest.*, fpr, (fpr < 0.05) IS TRUE AS within_budget
FROM strictest LEFT JOIN ({THRESHOLD_SWEEP}) USING (run_id, tau)
"""

PREDICTION_CHECKS = f"""
WITH marked AS (
    SELECT run_id, test_row, attack_cat, y_true = 1 AS attack, isfinite(p_attack) AS scored,
        scored AND p_attack < tau AS missed, scored AND list_contains({FAMILY_LIST}, attack_cat) AS in_family
    FROM model_runs LEFT JOIN (SELECT * FROM predictions WHERE fold = 'test') USING (run_id)
), counted AS (
    SELECT run_id,
        [count(test_row), count(*) FILTER (scored AND attack), count(*) FILTER (missed AND attack), 9] AS wanted,
        [count(*) FILTER (scored), count(*) FILTER (in_family), count(*) FILTER (missed AND in_family),
            count(DISTINCT attack_cat) FILTER (in_family)] AS found
    FROM marked GROUP BY run_id
)
SELECT *, expected = actual AS passed FROM (
    SELECT run_id, unnest(['all_scored', 'supports_sum', 'misses_sum', 'families_present']) AS check_name,
        unnest(wanted) AS expected, unnest(found) AS actual
    FROM counted
)
"""

SECURITY_EVALUATION = f"""
WITH tested AS {_TEST_PREDICTIONS}, families AS (
    SELECT run_id, attack_cat AS family, count(flagged) AS support, count(*) FILTER (flagged) AS detected,
        support - detected AS missed, detected / nullif(support, 0) AS recall, avg(p_attack) AS mean_attack_proba
    FROM (SELECT run_id, unnest({FAMILY_LIST}) AS attack_cat FROM (SELECT DISTINCT run_id FROM tested))
        LEFT JOIN tested USING (run_id, attack_cat)
    GROUP BY run_id, attack_cat
)
SELECT run_id, family, support, detected, missed, recall, {RECALL_BOUNDS}, mean_attack_proba,
    recall < 0.95 AS below_target, missed / nullif(sum(missed) OVER (PARTITION BY run_id), 0) AS share_of_all_misses
FROM families
"""

OPERATIONAL_COST = f"""
WITH volumes AS (
    SELECT run_id, count(*) AS flows, 10000 * avg((flagged AND y_true = 0)::INT) AS false_alarms_per_10k,
        10000 * avg((NOT flagged AND y_true = 1)::INT) AS missed_per_10k,
        100 * avg(flagged::INT) FILTER (y_true = 0) AS normal_misclassified_pct
    FROM {_TEST_PREDICTIONS} GROUP BY run_id
), blind_spots AS (
    SELECT run_id,
        coalesce(list(family ORDER BY list_position({FAMILY_LIST}, family)) FILTER (below_target), [])
            AS families_below_target,
        first(family ORDER BY missed DESC, family) FILTER (missed > 0) AS worst_family,
        max(share_of_all_misses) AS worst_share
    FROM ({SECURITY_EVALUATION}) GROUP BY run_id
)
SELECT * FROM volumes JOIN blind_spots USING (run_id)
"""

MODEL_COMPARISON = f"""
WITH metrics AS {TEST_METRICS}
SELECT run.run_id, run.model_name, run.is_champion, run.tau, run.baseline_id, run.fp, run.fn,
    run.accuracy, run.precision, run.recall, run.f1, run.fpr, 1 - run.fpr AS specificity, run.roc_auc,
    100 * (run.recall - base.recall) AS recall_gain_pp, base.fn - run.fn AS attacks_recovered,
    run.fp - base.fp AS extra_false_alarms, (base.fn - run.fn) / nullif(base.fn, 0) AS fn_reduction
FROM metrics run LEFT JOIN metrics base ON base.run_id = run.baseline_id
"""

BASELINE_DISAGREEMENT = f"""
WITH tested AS {_TEST_PREDICTIONS}
SELECT run.run_id, run.attack_cat, run.baseline_id, count(*) AS pairs,
    count(*) FILTER (run.flagged AND base.flagged) AS both_flag,
    count(*) FILTER (run.flagged AND NOT base.flagged) AS only_run,
    count(*) FILTER (base.flagged AND NOT run.flagged) AS only_baseline,
    count(*) FILTER (NOT run.flagged AND NOT base.flagged) AS neither, only_run - only_baseline AS net_gain
FROM tested run JOIN tested base ON base.run_id = run.baseline_id AND base.test_row = run.test_row
GROUP BY run.run_id, run.attack_cat, run.baseline_id
"""

_RECONCILED_METRICS = (
    "tau",
    "tp",
    "fp",
    "tn",
    "fn",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "fpr",
    "roc_auc",
)

RECONCILE_RERUNS = f"""
WITH published AS (
    SELECT run_id, feature AS metric, value FROM {unpivot(TEST_METRICS, _RECONCILED_METRICS, "run_id")}
    UNION ALL
    SELECT run_id, 'recall[' || attack_cat || ']', avg(flagged::INT)
    FROM {_TEST_PREDICTIONS} WHERE attack_cat <> 'Normal' GROUP BY run_id, attack_cat
), repeated AS (
    SELECT run_id, metric, rerun_of, value FROM published JOIN model_runs USING (run_id) WHERE rerun_of IS NOT NULL
), saved AS (
    SELECT model_runs.run_id, metric, rerun_of, value AS saved_value
    FROM published JOIN model_runs ON published.run_id = rerun_of
)
SELECT run_id, metric, rerun_of, value, saved_value,
    (value IS NULL) <> (saved_value IS NULL) OR (abs(value - saved_value) > 0.000001) IS TRUE AS diverged
FROM repeated FULL JOIN saved USING (run_id, metric, rerun_of)
"""
