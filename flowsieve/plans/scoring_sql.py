"""DuckDB reference queries for the jobs in ``scoring`` that do not require a model."""

from flowsieve.plans.common_sql import (
    FLOWS,
    finite_or_null,
    list_literal,
    parse_number,
    trim,
)
from flowsieve.plans.features_sql import TRAINING_DEFAULTS
from flowsieve.schema import FEATURES, TEXT_FEATURES

_FIELDS = """[
    if(starts_with(field, '"'), replace(regexp_replace(field, '^"(([^"]|"")*)"', '\\1'), '""', '"'), field)
    FOR field IN regexp_extract_all(line || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1)
]"""

_UPLOADS_CTE = f"""
split AS (
    SELECT upload_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT upload_id, regexp_split_to_array(regexp_replace(csv_text, '^\\x{{feff}}', ''), '\\r?\\n') AS parts
        FROM uploads)
), lines AS (
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1 AS row_no, {_FIELDS} AS fields,
        len(string_split(line, '"')) % 2 = 0 AS open_quote
    FROM split WHERE {trim("line")} <> ''
), headers AS (
    SELECT upload_id, [{trim("replace(name, chr(65279), '')")} FOR name IN fields] AS header,
        len([name FOR name IN {list_literal(FEATURES)} IF NOT list_contains(header, name)]) AS lacking
    FROM lines WHERE row_no = 0
), shapes AS (
    SELECT upload_id, max(row_no) AS row_count, max(len(fields)) AS widest, bool_or(open_quote) AS open_quote
    FROM lines GROUP BY upload_id
), judged AS (
    SELECT upload_id, file_name, header, row_count, lacking, CASE
        WHEN header IS NULL OR open_quote OR widest > len(header) THEN 'unparseable'
        WHEN row_count = 0 THEN 'no_rows'
        WHEN row_count > 500000 THEN 'too_large'
        WHEN lacking = 42 THEN 'no_features'
        ELSE 'accepted' END AS status
    FROM uploads LEFT JOIN headers USING (upload_id) LEFT JOIN shapes USING (upload_id)
), accepted AS (
    SELECT upload_id, row_no, header, fields FROM lines JOIN judged USING (upload_id)
    WHERE status = 'accepted' AND row_no > 0
)"""

UPLOAD_ADMISSION = f"""
WITH {_UPLOADS_CTE}
SELECT upload_id, status, if(status = 'unparseable', NULL, row_count) AS data_rows,
    if(status = 'unparseable', NULL, lacking)::INT AS missing_features,
    regexp_replace(coalesce(nullif(file_name, ''), 'flows.csv'), '\\.[^.]*$', '') || '_enriched.csv' AS download_name
FROM judged
"""

UPLOAD_LABEL_CHECK = f"""
WITH {_UPLOADS_CTE}, targets AS (
    SELECT upload_id,
        CASE WHEN list_contains(header, 'label') THEN 'label'
            WHEN list_contains(header, 'attack_cat') THEN 'attack_cat' ELSE 'none' END AS label_source,
        {trim("coalesce(fields[list_position(header, label_source)], '')")} AS target
    FROM accepted
), labelled AS (
    SELECT *, CASE label_source WHEN 'label' THEN {parse_number("target")}
        WHEN 'attack_cat' THEN (target <> 'Normal')::INT END AS label
    FROM targets
)
SELECT upload_id, label_source, count(*) FILTER (label = 1) AS attacks, count(*) FILTER (label = 0) AS normals,
    count(*) - attacks - normals AS unlabelled, unlabelled = 0 AND attacks > 0 AND normals > 0 AS usable
FROM labelled GROUP BY upload_id, label_source
"""

_IMPUTED_CELLS = f"""(
    SELECT cells.* REPLACE (coalesce(word, text_default) AS word, coalesce(number, number_default) AS number)
    FROM cells LEFT JOIN ({TRAINING_DEFAULTS}) USING (feature)
)"""

_PIVOT_COLUMNS = ", ".join(
    f"max({'word' if name in TEXT_FEATURES else 'if(number < 0, 0, number)'}) FILTER (feature = '{name}') AS {name}"
    for name in FEATURES
)

ALIGN_UPLOAD_ROWS = f"""
WITH {_UPLOADS_CTE}, cells AS (
    SELECT upload_id, row_no, feature, {trim("nullif(fields[list_position(header, feature)], '')")} AS word,
        {parse_number("word")} AS number
    FROM (SELECT *, unnest({list_literal(FEATURES)}) AS feature FROM accepted)
)
SELECT upload_id, row_no, {_PIVOT_COLUMNS} FROM {_IMPUTED_CELLS} GROUP BY upload_id, row_no
"""

ALIGN_REQUESTS = f"""
WITH objects AS (
    SELECT request_id, preset_id, json_text FROM requests
    WHERE CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'OBJECT' END
), sent AS (
    SELECT request_id, key AS feature, type, {trim("value ->> '$'")} AS content FROM objects, json_each(json_text)
    QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY id DESC) = 1
), starts AS (
    SELECT request_id, id IS NOT NULL AS has_preset, unnest({list_literal(FEATURES)}) AS feature,
        unnest([{", ".join(name if name in TEXT_FEATURES else "NULL" for name in FEATURES)}]) AS preset_word,
        unnest([{", ".join("NULL" if name in TEXT_FEATURES else finite_or_null(name) for name in FEATURES)}]) AS preset_number
    FROM objects LEFT JOIN {FLOWS} ON id = preset_id
), cells AS (
    SELECT request_id, feature, type IS NULL AND NOT has_preset AS unnamed,
        CASE WHEN type IS NULL THEN preset_word WHEN type = 'VARCHAR' THEN content END AS word,
        if(type IS NULL, preset_number, {parse_number("content")}) AS number
    FROM starts LEFT JOIN sent USING (request_id, feature)
), wide AS (
    SELECT request_id, (count(*) FILTER (unnamed))::INT AS defaulted, {_PIVOT_COLUMNS} FROM {_IMPUTED_CELLS} GROUP BY request_id
)
SELECT request_id, if(defaulted IS NULL, 'rejected', 'ok') AS status, wide.* EXCLUDE (request_id)
FROM requests LEFT JOIN wide USING (request_id)
"""
