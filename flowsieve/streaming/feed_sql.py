"""DuckDB reference queries for the exact jobs in ``feed``, giving their output after all input is processed."""

from flowsieve.plans.common_sql import FEED, FEATURE_COLUMNS, unpivot
from flowsieve.plans.features_sql import VOCABULARY
from flowsieve.schema import TEXT_FEATURES

STREAM_LAND_FEED = f"SELECT flow_id, sensor_id, ts, exported_at, ts::DATE AS event_date, {FEATURE_COLUMNS}, truth FROM {FEED}"

STREAM_UNSEEN_CATEGORIES = f"""
SELECT feature, value, count(*) AS flows, count(DISTINCT sensor_id) AS sensors,
    min(ts) AS first_seen, max(ts) AS last_seen
FROM {unpivot(FEED, TEXT_FEATURES, "sensor_id, ts")} ANTI JOIN {VOCABULARY} USING (feature, value)
WHERE value IS NOT NULL GROUP BY feature, value
"""
