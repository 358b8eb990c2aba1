"""DuckDB reference queries for the jobs in ``profiling`` that produce exact results."""

from flowsieve.plans.common_sql import (
    NORMALIZED_FLOWS,
    FLOWS,
    IS_HEAVY,
    FEATURE_COLUMNS,
    finite_or_null,
    unpivot,
)
from flowsieve.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES, VOLUME_FEATURES

_NULL_CELLS = f"coalesce(sum({' + '.join(f'({name} IS NULL)::INT' for name in FEATURES)}), 0)::BIGINT"
_INF_CELLS = f"coalesce(sum({' + '.join(f'(isinf({name}) IS TRUE)::INT' for name in NUMERIC_FEATURES)}), 0)::BIGINT"

PROFILE_FLOWS = f"""
WITH clean AS {NORMALIZED_FLOWS},
vectors AS (SELECT count(*) AS flows, count(DISTINCT label) AS labels FROM clean GROUP BY {FEATURE_COLUMNS}),
gaps AS (SELECT {_NULL_CELLS} AS missing, {_INF_CELLS} AS infinite FROM clean)
SELECT 'rows_total' AS metric, '' AS item, count(*) AS value FROM clean
UNION ALL SELECT 'null_cells', '', missing FROM gaps
UNION ALL SELECT 'inf_cells', '', infinite FROM gaps
UNION ALL SELECT 'integrity_passed', '', (missing = 0 AND infinite = 0)::BIGINT FROM gaps
UNION ALL SELECT 'duplicate_feature_rows', '', coalesce(sum(flows - 1), 0)::BIGINT FROM vectors
UNION ALL SELECT 'conflicting_groups', '', count(*) FROM vectors WHERE labels > 1
UNION ALL SELECT 'source_rows', source_set, count(*) FROM clean GROUP BY source_set
UNION ALL SELECT 'label_counts', label::VARCHAR, count(*) FROM clean GROUP BY label
UNION ALL SELECT 'attack_cat_counts', attack_cat, count(*) FROM clean GROUP BY attack_cat
{" ".join(f"UNION ALL SELECT 'n_unique', '{name}', count(DISTINCT {name}) FROM clean" for name in TEXT_FEATURES)}
"""

COLUMN_QUALITY = f"""
SELECT feature, if({IS_HEAVY}, 'heavy', 'plain') AS kind,
    count(*) FILTER (value IS NULL) AS null_cells,
    count(*) FILTER (NOT isfinite(value) AND NOT isinf(value)) AS nan_cells,
    count(*) FILTER (isinf(value)) AS inf_cells,
    count(*) FILTER ({finite_or_null("value")} < 0) AS negative_cells,
    count(DISTINCT {finite_or_null("value")}) AS distinct_values,
    distinct_values < 2 AS is_constant,
    min({finite_or_null("value")}) AS min_value,
    max({finite_or_null("value")}) AS max_value
FROM {unpivot("flows", NUMERIC_FEATURES, "id")} GROUP BY feature
UNION ALL
SELECT feature, 'text', count(*) - count(value), 0, 0, 0, count(DISTINCT value), count(DISTINCT value) < 2, NULL, NULL
FROM {unpivot(FLOWS, TEXT_FEATURES, "id")} GROUP BY feature
"""

SENSOR_INTEGRITY = f"""
WITH marked AS (
    SELECT *, id = min(id) OVER same AS original, min(label) OVER same < max(label) OVER same AS conflicting
    FROM {NORMALIZED_FLOWS} WINDOW same AS (PARTITION BY sensor_id, {FEATURE_COLUMNS})
)
SELECT sensor_id, count(*) AS flows, avg(label) AS attack_rate, {_NULL_CELLS} AS null_cells, {_INF_CELLS} AS inf_cells,
    count(*) FILTER (NOT original) AS duplicate_feature_rows,
    count(*) FILTER (original AND conflicting) AS conflicting_groups,
    median({finite_or_null("sbytes")}) AS median_sbytes
FROM marked GROUP BY sensor_id
"""

CLASS_DISTRIBUTION = f"""
WITH scoped AS (SELECT unnest(['all', source_set]) AS scope, label::VARCHAR AS label, attack_cat FROM {FLOWS})
SELECT scope, feature AS target, value, count(*) AS flows,
    count(*) / sum(count(*)) OVER (PARTITION BY scope, feature) AS share
FROM {unpivot("scoped", ("label", "attack_cat"), "scope")}
WHERE scope IN ('all', 'training', 'testing') GROUP BY scope, feature, value
"""

VOLUME_SKEW = f"""
WITH scales AS (
    SELECT feature, {finite_or_null("value")} AS x, CASE WHEN x IS NOT NULL THEN ln(1 + greatest(x, 0)) END AS y
    FROM {unpivot("flows", VOLUME_FEATURES, "id")}
), centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY feature) AS dx, y - avg(y) OVER (PARTITION BY feature) AS dy FROM scales
)
SELECT feature, count(x) AS n,
    CASE WHEN min(x) < max(x) THEN avg(dx ^ 3) / avg(dx ^ 2) ^ 1.5 END AS skew_raw,
    CASE WHEN min(y) < max(y) THEN avg(dy ^ 3) / avg(dy ^ 2) ^ 1.5 END AS skew_log,
    CASE WHEN max(x) > 0 THEN log10(max(x) / greatest(min(x) FILTER (x > 0), 1e-12)) END AS orders_of_magnitude
FROM centred GROUP BY feature
"""

TOP_PROTOCOLS_BY_CLASS = f"""
WITH protocols AS (
    SELECT proto, count(*) AS flows, count(*) FILTER (label = 0) AS normals, count(*) FILTER (label = 1) AS attacks,
        row_number() OVER (ORDER BY count(*) DESC, proto)::INT AS place
    FROM {FLOWS} WHERE proto IS NOT NULL GROUP BY proto
)
SELECT proto, place, flows,
    100 * normals / nullif(sum(normals) OVER (), 0) AS normal_pct,
    100 * attacks / nullif(sum(attacks) OVER (), 0) AS attack_pct,
    count(*) OVER () AS distinct_protocols,
    100 * sum(if(place > 10, flows, 0)) OVER () / sum(flows) OVER () AS tail_pct
FROM protocols QUALIFY place <= 10
"""

ATTACK_ONLY_PROTOCOLS = f"""
SELECT proto, count(*) AS flows, list_sort(list(DISTINCT attack_cat)) AS families, count(*) OVER () AS attack_only_count
FROM {FLOWS} WHERE proto IS NOT NULL GROUP BY proto HAVING min(label) = 1
"""

_COMPLETE_FLOWS = f"(SELECT * FROM flows WHERE {' AND '.join(f'isfinite({name})' for name in NUMERIC_FEATURES)})"

SPEARMAN_MATRIX = f"""
WITH ranks AS (
    SELECT id, feature,
        rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS r
    FROM {unpivot(_COMPLETE_FLOWS, (*NUMERIC_FEATURES, "label"), "id")}
    QUALIFY min(value) OVER (PARTITION BY feature) < max(value) OVER (PARTITION BY feature)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.r, b.r) AS rho, count(*) AS n
FROM ranks a JOIN ranks b ON a.id = b.id AND a.feature < b.feature GROUP BY a.feature, b.feature
"""

STRONGEST_CORRELATIONS = f"""
WITH matrix AS ({SPEARMAN_MATRIX}), lists AS (
    SELECT 'pair' AS kind, feature_a, feature_b, rho FROM matrix
    UNION ALL
    SELECT 'label', if(feature_a = 'label', feature_b, feature_a), 'label', rho
    FROM matrix WHERE 'label' IN (feature_a, feature_b)
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY round(abs(rho), 9) DESC, feature_a, feature_b)::INT AS place,
    feature_a, feature_b, rho
FROM lists QUALIFY place <= if(kind = 'pair', 10, 8)
"""
