"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``dashboard``."""

from flowsieve.plans.common_sql import EVENTS
from flowsieve.plans.evaluation_sql import TEST_METRICS

TELEMETRY_SNAPSHOT = f"""
WITH speed AS (
    SELECT median(elapsed_s) AS seconds FROM scoring_calls
    WHERE batch_size = 10000 AND isfinite(elapsed_s) AND elapsed_s > 0 GROUP BY cores ORDER BY cores DESC LIMIT 1
)
SELECT run_id, model_name, tau, tp + fp + tn + fn AS total_flows, tp + fn AS test_attacks, fp + tn AS test_normal,
    tp, fp, tn, fn, accuracy, recall, f1, fpr, recall >= 0.95 AS recall_ok, (fpr < 0.05) IS TRUE AS fpr_ok,
    100 * speed.seconds AS latency_us, 10000 / speed.seconds AS flows_per_s
FROM {TEST_METRICS} LEFT JOIN speed ON true WHERE is_champion
"""

INSPECTOR_PRESETS = f"""
WITH presets(preset, truth) AS (VALUES
    ('Legitimate Web Traffic (HTTP)', 'Normal'), ('SYN Flood (DoS)', 'DoS'),
    ('Buffer Overflow (Exploit)', 'Exploits'), ('Port Scan (Reconnaissance)', 'Reconnaissance')
), eligible AS (
    SELECT *, if(truth = 'Normal', service = 'http', proto = 'tcp') AS preferred,
        NOT bool_or(preferred) OVER (PARTITION BY preset) AS fallback
    FROM {EVENTS} JOIN presets USING (truth) QUALIFY preferred OR fallback
)
SELECT preset, count(*) OVER (PARTITION BY preset) AS candidates, fallback, event_id, flow_id, truth, p_attack,
    proto || '/' || service || '/' || state AS signature
FROM eligible QUALIFY row_number() OVER (PARTITION BY preset ORDER BY p_attack, event_id) = candidates // 2 + 1
"""

ENRICH_EVENTS = f"""
SELECT event_id, if(alert, 'ATTACK', 'NORMAL') AS verdict, family, coalesce(severity, 'INFO') AS severity,
    if(alert, action, 'Flow Allowed') AS action, if(alert, p_attack, 1 - p_attack) AS confidence,
    CASE WHEN truth = 'Normal' THEN if(alert, 'FP', 'TN')
        WHEN truth <> 'Normal' THEN if(alert, 'TP', 'FN') END AS outcome,
    family = truth AS family_match
FROM (SELECT *, if(alert, family_guess, NULL) AS family FROM {EVENTS}) LEFT JOIN response_policy USING (family)
"""

ALERT_BREAKDOWN = f"""
WITH seen AS {EVENTS}, families AS (
    SELECT sensor_id, family, count(*) AS events,
        row_number() OVER (PARTITION BY sensor_id ORDER BY count(*) DESC, family) AS standing
    FROM (SELECT sensor_id, coalesce(family_guess, 'Unknown') AS family FROM seen WHERE alert)
    GROUP BY sensor_id, family
), places AS (
    SELECT sensor_id, 0 AS place, 'Normal' AS category, count(*) FILTER (NOT alert) AS events
    FROM seen GROUP BY sensor_id
    UNION ALL SELECT sensor_id, standing::INT, family, events FROM families WHERE standing <= 4
    UNION ALL SELECT sensor_id, 5, 'Other attacks', sum(events)::BIGINT
    FROM families WHERE standing > 4 GROUP BY sensor_id
)
SELECT *, events / sum(events) OVER (PARTITION BY sensor_id) AS share FROM places
"""

RUNNING_COUNTERS = f"""
SELECT event_id, ts, count(*) OVER so_far AS total, count(*) FILTER (alert) OVER so_far AS alerts,
    count(*) FILTER (NOT alert) OVER so_far AS allowed,
    count(*) FILTER (NOT alert AND truth <> 'Normal') OVER so_far AS missed,
    avg(latency_us) OVER so_far / 1000 AS mean_latency_ms
FROM {EVENTS} WINDOW so_far AS (ORDER BY ts, event_id)
"""

RECENT_SCORES = f"""
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, event_id DESC)::INT AS place,
    event_id, flow_id, ts, p_attack, tau, alert AS is_alert
FROM {EVENTS} QUALIFY place <= 60
"""

FAMILY_GUESS_REPORT = f"""
WITH used AS (SELECT truth, family_guess AS guess FROM {EVENTS} WHERE truth <> 'Normal' AND family_guess IS NOT NULL),
names AS (SELECT truth AS family FROM used UNION SELECT guess FROM used), counted AS (
    SELECT family, count(*) FILTER (truth = family) AS support, count(*) FILTER (guess = family) AS guessed,
        count(*) FILTER (truth = family AND guess = family) AS correct,
        coalesce(correct / nullif(support, 0), 0) AS recall, coalesce(correct / nullif(guessed, 0), 0) AS precision,
        2 * correct / (support + guessed) AS f1
    FROM names, used GROUP BY family
), mistakes AS (
    SELECT truth AS family, guess AS confused_with FROM used WHERE guess <> truth GROUP BY truth, guess
    QUALIFY row_number() OVER (PARTITION BY truth ORDER BY count(*) DESC, guess) = 1
)
SELECT *, sum(correct) OVER () / sum(support) OVER () AS accuracy, avg(f1) OVER () AS macro_f1
FROM counted LEFT JOIN mistakes USING (family)
"""
