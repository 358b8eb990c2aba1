"""Classification outcomes and analyst-facing log messages for scored flows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.metrics import is_flagged
from flowsieve.functions.text import format_timestamp_millis, fill_unknown, signature
from flowsieve.schema import NORMAL

# Message templates and outcome labels for the alert log.
ALERT_TEMPLATE = (
    "[%s] [ALERT] [%s] Malicious Flow #%s Detected!  (%s)\n"
    "  ├─ Attack Category : %s   (stage-2 guess: %s; ground truth: %s)\n"
    "  ├─ Detection       : %s\n"
    "  ├─ Confidence Score: %s%%   (τ* = %s)\n"
    "  ├─ Latency         : %s microseconds\n"
    "  └─ Action Taken    : %s"
)
ALLOW_TEMPLATE = (
    "[%s] [INFO ] [ALLOW] Flow #%s classified benign  (%s)\n"
    "  └─ P(attack) %s%% · latency %s µs · ground truth: %s → %s"
)
OUTCOME_LABELS = {
    "TP": "TP",
    "FP": "FP — FALSE ALARM",
    "TN": "TN",
    "FN": "FN — MISSED ATTACK",
}


def is_actual_attack() -> Column:
    """Return whether ``truth`` is an attack label, or null if the ground truth is unknown."""
    return F.col("truth") != NORMAL


def alert_family() -> Column:
    """Return the attack family used to count an alert, or 'Unknown' if the second stage made no prediction."""
    return F.coalesce("family_guess", F.lit("Unknown"))


def outcome(is_attack: Column, flagged: Column) -> Column:
    """Return 'TP', 'FP', 'TN' or 'FN', or null if the ground truth is unknown."""
    correctness_prefix = F.when(is_attack == flagged, "T").when(
        is_attack != flagged, "F"
    )
    return F.concat(correctness_prefix, F.when(flagged, "P").otherwise("N"))


def format_log_message() -> Column:
    """Format an enriched event as six lines for an alert or two for an allowed flow. Nulls print as '?'."""
    timestamp = format_timestamp_millis(F.col("ts"))
    flow_id, truth = F.col("flow_id"), F.col("truth")
    attack_pct = F.format_number(F.col("p_attack") * 100, 2)
    latency = F.format_number("latency_us", 2)
    outcome_label = F.create_map(
        *[F.lit(text) for pair in OUTCOME_LABELS.items() for text in pair]
    )[F.col("outcome")]
    match_label = F.when(F.col("family_match"), "match").when(
        ~F.col("family_match"), "MISMATCH"
    )

    def render(template: str, *lines: list[Column]) -> Column:
        return F.format_string(
            template,
            *[fill_unknown(value.cast("string")) for line in lines for value in line]
        )

    alert_message = render(
        ALERT_TEMPLATE,
        [timestamp, F.col("severity"), flow_id, signature()],
        [F.col("family"), match_label, truth],
        [outcome_label],
        [attack_pct, F.format_number("tau", 2)],
        [latency],
        [F.col("action")],
    )
    allow_message = render(
        ALLOW_TEMPLATE,
        [timestamp, flow_id, signature()],
        [attack_pct, latency, truth, outcome_label],
    )
    return F.when(is_flagged(), alert_message).otherwise(allow_message)
