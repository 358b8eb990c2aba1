"""DuckDB reference queries for the jobs in ``monitors``, giving their output after all input is processed."""

from flowsieve.plans.common_sql import EVENTS, RECALL_BOUNDS

STREAM_ALERT_LOG = f"""
WITH parts AS (
    SELECT event_id, alert, flow_id, tau, strftime(ts, '%Y-%m-%d %H:%M:%S.%g') AS stamp, 100 * p_attack AS pct,
        proto || '/' || service || '/' || state AS signature, coalesce(format('{{:,.2f}}', latency_us), '?') AS latency,
        coalesce(family_guess, '?') AS guess, coalesce(truth, '?') AS known,
        coalesce(severity, 'INFO') AS urgency, coalesce(action, '?') AS response,
        CASE WHEN family_guess = truth THEN 'match' WHEN family_guess <> truth THEN 'MISMATCH' ELSE '?' END
            AS agreement,
        CASE WHEN truth IS NULL THEN '?'
            WHEN truth = 'Normal' THEN if(alert, 'FP — FALSE ALARM', 'TN')
            ELSE if(alert, 'TP', 'FN — MISSED ATTACK') END AS detection
    FROM {EVENTS} LEFT JOIN response_policy ON family = family_guess
)
SELECT event_id, array_to_string(if(alert, [
    printf('[%s] [ALERT] [%s] Malicious Flow #%d Detected!  (%s)', stamp, urgency, flow_id, signature),
    printf('  ├─ Attack Category : %s   (stage-2 guess: %s; ground truth: %s)', guess, agreement, known),
    printf('  ├─ Detection       : %s', detection),
    printf('  ├─ Confidence Score: %.2f%%   (τ* = %.2f)', pct, tau),
    printf('  ├─ Latency         : %s microseconds', latency),
    printf('  └─ Action Taken    : %s', response)
], [
    printf('[%s] [INFO ] [ALLOW] Flow #%d classified benign  (%s)', stamp, flow_id, signature),
    printf('  └─ P(attack) %.2f%% · latency %s µs · ground truth: %s → %s', pct, latency, known, detection)
]), chr(10)) AS message
FROM parts
"""

STREAM_COUNTERS = f"""
SELECT sensor_id, count(*) AS total, count(*) FILTER (alert) AS alerts, count(*) FILTER (NOT alert) AS allowed,
    count(*) FILTER (NOT alert AND truth <> 'Normal') AS missed,
    count(*) FILTER (alert AND truth = 'Normal') AS false_alarms, avg(latency_us) / 1000 AS mean_latency_ms
FROM {EVENTS} GROUP BY sensor_id
"""

STREAM_DAILY_FAMILY_ALERTS = f"""
SELECT ts::DATE AS event_date, family, coalesce(min(severity), 'INFO') AS severity, count(*) AS alerts,
    avg(p_attack) AS mean_confidence
FROM (SELECT *, coalesce(family_guess, 'Unknown') AS family FROM {EVENTS} WHERE alert)
    LEFT JOIN response_policy USING (family)
GROUP BY event_date, family
"""

STREAM_FAMILY_RECALL = f"""
SELECT *, {RECALL_BOUNDS}, recall < 0.95 AS below_target FROM (
    SELECT truth AS family, count(*) AS support, count(*) FILTER (alert) AS detected, detected / support AS recall
    FROM {EVENTS} WHERE truth <> 'Normal' GROUP BY truth
)
"""

STREAM_LATEST_EVENTS = f"""
SELECT row_number() OVER (ORDER BY ts DESC, event_id DESC)::INT AS place, event_id, sensor_id, flow_id, ts, p_attack,
    truth, if(alert, 'ATTACK', 'NORMAL') AS verdict, place <= 60 AS on_chart
FROM {EVENTS} QUALIFY place <= 150
"""
