"""DuckDB reference queries for the jobs in ``ingest``."""

from flowsieve.plans.common_sql import list_literal, parse_number, trim
from flowsieve.schema import FEATURES, NUMERIC_FEATURES, TARGETS

_COLUMNS = ("id", *FEATURES, *TARGETS)

_LINES_CTE = f"""
split AS (
    SELECT *, {trim("line_text")} = '' AS blank,
        [{trim("field")} FOR field IN string_split(line_text, ',')] AS fields,
        [{trim("replace(field, chr(65279), '')")} FOR field IN string_split(line_text, ',')] AS names
    FROM capture_lines
), lines AS (
    SELECT line.*, head.names AS header
    FROM split line LEFT JOIN split head ON head.file_name = line.file_name AND head.line_no = 1
)"""

CAPTURE_FILE_AUDIT = f"""
WITH {_LINES_CTE}
SELECT file_name,
    bool_or(line_no = 1 AND contains(line_text, chr(65279))) AS has_bom,
    len(header)::INT AS header_fields,
    list_sort([name FOR name IN {list_literal(_COLUMNS)} IF NOT list_contains(header, name)]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN header IF NOT list_contains({list_literal(_COLUMNS)}, name)]))
        AS unknown_columns,
    count(*) FILTER (line_no > 1 AND blank) AS blank_lines,
    count(*) FILTER (line_no > 1 AND NOT blank) AS data_lines,
    count(*) FILTER (line_no > 1 AND NOT blank AND len(fields) <> len(header)) AS ragged_lines,
    count(*) FILTER (line_no > 1 AND NOT blank AND names = header) AS repeated_headers
FROM (SELECT * REPLACE (coalesce(header, ['']) AS header) FROM lines)
GROUP BY file_name, header
"""

_TYPES = {"id": "BIGINT", "label": "INT"} | dict.fromkeys(NUMERIC_FEATURES, "DOUBLE")

INGEST_CAPTURE_FILES = f"""
WITH {_LINES_CTE}, named AS (
    SELECT file_name, line_no, len(fields) = len(header) AS fits,
        {", ".join(f"nullif(fields[list_position(header, '{name}')], '') AS {name}" for name in _COLUMNS)}
    FROM lines WHERE line_no > 1 AND NOT blank
), judged AS (
    SELECT *, CASE
        WHEN fits IS NOT TRUE THEN 'field_count'
        WHEN regexp_full_match(id, '[0-9]{{1,18}}') IS NOT TRUE THEN 'bad_id'
        WHEN (label IN ('0', '1')) IS NOT TRUE OR attack_cat IS NULL THEN 'bad_target'
        WHEN {" OR ".join(f"({name} IS NOT NULL AND {parse_number(name)} IS NULL)" for name in NUMERIC_FEATURES)}
            THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM named
)
SELECT file_name, line_no, status,
    {", ".join(f"if(status = 'ok', {name}, NULL)::{_TYPES.get(name, 'VARCHAR')} AS {name}" for name in _COLUMNS)}
FROM judged
"""
