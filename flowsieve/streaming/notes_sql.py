"""DuckDB reference query for the job in ``notes``, giving its output after all input is processed."""

from flowsieve.plans.triage_sql import CURRENT_DECISIONS

STREAM_TRIAGE_UPSERT = CURRENT_DECISIONS
