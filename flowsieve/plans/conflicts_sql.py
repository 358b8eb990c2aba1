"""DuckDB reference queries for the jobs in ``conflicts``."""

from flowsieve.plans.common_sql import NORMALIZED_FLOWS, FEATURE_COLUMNS

_FLOWS_WITH_GROUP_STATS = f"""(
    SELECT *, (2 * group_attacks >= group_size)::INT AS majority, group_attacks NOT IN (0, group_size) AS conflicting
    FROM (
        SELECT id, label, attack_cat, source_set, proto, service, state,
            count(*) OVER same AS group_size, (sum(label) OVER same)::BIGINT AS group_attacks,
            min(id) OVER same AS first_id, bool_or(source_set = 'training') OVER same AS trained
        FROM {NORMALIZED_FLOWS} WINDOW same AS (PARTITION BY {FEATURE_COLUMNS})
    )
)"""

MAJORITY_LABEL_PER_FLOW = f"""
SELECT id, label, group_size, group_attacks, first_id, id <> first_id AS is_repeat, majority,
    label <> majority AS is_minority
FROM {_FLOWS_WITH_GROUP_STATS}
"""

ERROR_CEILING_STUDY = f"""
SELECT count(*) AS flows, count(DISTINCT first_id) AS vectors,
    count(DISTINCT first_id) FILTER (conflicting) AS conflicting_groups,
    count(*) FILTER (conflicting) AS conflict_rows,
    count(*) FILTER (label < majority) AS irreducible_fp,
    count(*) FILTER (label > majority) AS irreducible_fn,
    count(*) FILTER (label <> majority) AS irreducible_errors,
    avg((label = majority)::INT) AS max_accuracy,
    avg(majority) FILTER (label = 0) AS min_fpr,
    avg(1 - majority) FILTER (label = 1) AS min_fnr
FROM {_FLOWS_WITH_GROUP_STATS}
"""

HOLDOUT_ERROR_CEILING = f"""
SELECT count(*) AS test_flows, count(*) FILTER (label <> majority) AS errors, avg((label = majority)::INT) AS accuracy,
    avg(majority) FILTER (label = 0) AS fpr, avg(majority) FILTER (label = 1) AS recall
FROM {_FLOWS_WITH_GROUP_STATS} WHERE source_set = 'testing'
"""

LARGEST_LABEL_CONFLICTS = f"""
SELECT row_number() OVER (ORDER BY group_size DESC, first_id)::INT AS place, first_id, group_size AS flows,
    group_attacks AS attacks, least(group_attacks, group_size - group_attacks) AS minority, proto, service, state
FROM {_FLOWS_WITH_GROUP_STATS} WHERE conflicting AND id = first_id QUALIFY place <= 8
"""

CONFLICT_FAMILIES = f"""
SELECT attack_cat, count(*) FILTER (conflicting) AS conflict_flows,
    count(DISTINCT first_id) FILTER (conflicting) AS conflict_vectors, avg(conflicting::INT) AS share_of_class
FROM {_FLOWS_WITH_GROUP_STATS} GROUP BY attack_cat HAVING bool_or(conflicting)
"""

TRAIN_TEST_OVERLAP = f"""
SELECT attack_cat, count(*) AS test_flows, count(*) FILTER (trained) AS seen_flows, avg(trained::INT) AS seen_share,
    sum(sum(trained::INT)) OVER () / sum(count(*)) OVER () AS overall_share
FROM {_FLOWS_WITH_GROUP_STATS} WHERE source_set = 'testing' GROUP BY attack_cat
"""
