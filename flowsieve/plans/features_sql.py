"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``features``."""

from flowsieve.plans.common_sql import (
    FEED,
    FLOWS,
    IS_HEAVY,
    MODEL_SCALE_VALUE,
    TRAINING,
    finite_or_null,
    list_literal,
    unpivot,
)
from flowsieve.schema import NUMERIC_FEATURES, SCALED_FEATURES, TEXT_FEATURES


def _quartiles(table: str) -> str:
    return f"""
    SELECT feature, {IS_HEAVY} AS logged, count(x) AS n, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS centre,
        quantile_cont(x, 0.75) AS q75, if(q75 = q25, 1, q75 - q25) AS spread
    FROM (SELECT feature, {MODEL_SCALE_VALUE} AS x FROM {unpivot(table, NUMERIC_FEATURES, "id")}) GROUP BY feature
    """


ROBUST_SCALE_STATS = _quartiles(TRAINING)

TRAINING_DEFAULTS = f"""
SELECT feature, sum(flows)::BIGINT AS n, first(value ORDER BY flows DESC, value) AS text_default,
    NULL::DOUBLE AS number_default
FROM (SELECT feature, value, count(value) AS flows FROM {unpivot(TRAINING, TEXT_FEATURES, "id")} GROUP BY ALL)
GROUP BY feature
UNION ALL
SELECT feature, count({finite_or_null("value")}), NULL, median({finite_or_null("value")})
FROM {unpivot(TRAINING, NUMERIC_FEATURES, "id")} GROUP BY feature
"""

VOCABULARY = f"""(
    SELECT feature, value, count(*) AS training_flows,
        (row_number() OVER (ORDER BY list_position({list_literal(TEXT_FEATURES)}, feature), value) - 1)::INT AS slot
    FROM {unpivot(TRAINING, TEXT_FEATURES, "id")} WHERE value IS NOT NULL GROUP BY feature, value
)"""

FEATURE_CATALOG = f"""
WITH vocabulary AS {VOCABULARY}
SELECT slot, 'cat__' || feature || '_' || value AS name, feature || ' = ' || value AS pretty, feature, training_flows
FROM vocabulary
UNION ALL
SELECT ((SELECT count(*) FROM vocabulary) + list_position({list_literal(SCALED_FEATURES)}, feature) - 1)::INT,
    if({IS_HEAVY}, 'log__', 'num__') || feature, feature || if({IS_HEAVY}, ' (log1p)', ''), feature, NULL
FROM (SELECT unnest({list_literal(SCALED_FEATURES)}) AS feature)
"""

FEATURE_MATRIX = f"""
WITH vocabulary AS {VOCABULARY}, encoded AS (
    SELECT id, coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot
    FROM {unpivot(FLOWS, TEXT_FEATURES, "id")} LEFT JOIN vocabulary USING (feature, value) GROUP BY id
), numbers AS (
    SELECT id,
        list(coalesce(({MODEL_SCALE_VALUE} - centre) / spread, 0) ORDER BY list_position({list_literal(SCALED_FEATURES)}, feature))
            AS scaled
    FROM {unpivot("flows", NUMERIC_FEATURES, "id")} LEFT JOIN ({ROBUST_SCALE_STATS}) USING (feature) GROUP BY id
)
SELECT id, hot, scaled, ((SELECT count(*) FROM vocabulary) + 39)::INT AS width FROM encoded JOIN numbers USING (id)
"""

UNSEEN_CATEGORIES = f"""
SELECT feature, value, count(*) AS flows
FROM {unpivot(FLOWS, TEXT_FEATURES, "source_set")} ANTI JOIN {VOCABULARY} USING (feature, value)
WHERE source_set = 'testing' AND value IS NOT NULL GROUP BY feature, value
"""

LEAKAGE_CHECK = f"""
SELECT *, bool_or(differs) OVER () AS any_differs FROM (
    SELECT feature, train.centre AS train_centre, train.spread AS train_spread,
        pooled.centre AS pooled_centre, pooled.spread AS pooled_spread,
        (abs(train.centre - pooled.centre) > 1e-8 + 1e-5 * abs(pooled.centre)
            OR abs(train.spread - pooled.spread) > 1e-8 + 1e-5 * abs(pooled.spread)) IS TRUE AS differs
    FROM ({_quartiles("flows")}) pooled LEFT JOIN ({ROBUST_SCALE_STATS}) train USING (feature) WHERE NOT pooled.logged
)
"""

_RATIO_INPUTS = ("sbytes", "dbytes", "spkts", "dpkts", "dur", "sttl", "dttl")

RATIO_FEATURES = f"""
SELECT id, ln(1 + sbytes) - ln(1 + dbytes) AS byte_ratio, ln(1 + spkts) - ln(1 + dpkts) AS pkt_ratio,
    dur / (spkts + dpkts + 1) AS dur_per_pkt, 1000 * sttl + dttl AS ttl_pair,
    ln(1 + (sbytes + dbytes) / (dur + 0.000001)) AS bytes_per_s
FROM (SELECT id, {", ".join(f"if({name} >= 0, {finite_or_null(name)}, NULL) AS {name}" for name in _RATIO_INPUTS)} FROM flows)
"""

CLASS_WEIGHTS = f"""
SELECT id, label, attack_cat,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS label_weight,
    count(family) OVER () / nullif(count(DISTINCT family) OVER () * count(family) OVER (PARTITION BY family), 0)
        AS family_weight
FROM (SELECT *, nullif(attack_cat, 'Normal') AS family FROM {TRAINING})
"""

FEED_FEATURE_DRIFT = f"""
WITH daily AS (
    SELECT ts::DATE AS event_date, feature, count({MODEL_SCALE_VALUE}) AS n, count(*) - n AS missing,
        median({MODEL_SCALE_VALUE}) AS feed_median
    FROM {unpivot(FEED, NUMERIC_FEATURES, "ts")} GROUP BY event_date, feature
)
SELECT daily.*, centre AS train_median, spread AS train_spread, (feed_median - centre) / spread AS shift
FROM daily LEFT JOIN ({ROBUST_SCALE_STATS}) USING (feature)
"""
