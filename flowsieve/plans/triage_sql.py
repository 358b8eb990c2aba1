"""DuckDB reference SQL for the triage label merge."""

from flowsieve.plans.common_sql import FLOWS, trim

CURRENT_DECISIONS = f"""
SELECT flow_id, note_id, decided_at, attack_cat, (attack_cat <> 'Normal')::INT AS label,
    count(*) OVER (PARTITION BY flow_id) AS decisions
FROM (SELECT DISTINCT note_id, flow_id, decided_at, {trim("attack_cat")} AS attack_cat FROM triage_notes)
WHERE attack_cat <> '' QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY decided_at DESC, note_id DESC) = 1
"""

MERGE_TRIAGE_LABELS = f"""
WITH decided AS ({CURRENT_DECISIONS})
SELECT id, sensor_id, source_set, coalesce(decided.attack_cat, own.attack_cat) AS attack_cat,
    (coalesce(decided.attack_cat, own.attack_cat) <> 'Normal')::INT AS label, note_id,
    if(decided.attack_cat <> own.attack_cat, 'updated', 'kept') AS outcome
FROM {FLOWS} own LEFT JOIN decided ON flow_id = id
UNION ALL
SELECT DISTINCT flow_id, sensor_id, 'training', attack_cat, label, note_id, 'inserted'
FROM flow_feed JOIN decided USING (flow_id) WHERE flow_id NOT IN (SELECT id FROM flows)
"""
