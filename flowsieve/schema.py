"""Column names, feature groups and table schemas used by the library."""

SEED = 42

# The 42 flow features, in table column order.
FEATURES = tuple("""
    dur proto service state spkts dpkts sbytes dbytes rate sttl dttl sload dload sloss dloss sinpkt
    dinpkt sjit djit swin stcpb dtcpb dwin tcprtt synack ackdat smean dmean trans_depth
    response_body_len ct_srv_src ct_state_ttl ct_dst_ltm ct_src_dport_ltm ct_dst_sport_ltm
    ct_dst_src_ltm is_ftp_login ct_ftp_cmd ct_flw_http_mthd ct_src_ltm ct_srv_dst is_sm_ips_ports
    """.split())
TEXT_FEATURES = ("proto", "service", "state")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)

# Heavy-tailed features, which are log-transformed before scaling.
HEAVY_TAILED_FEATURES = (
    "sbytes",
    "dbytes",
    "sload",
    "dload",
    "dur",
    "sinpkt",
    "dinpkt",
    "sjit",
    "djit",
)
LINEAR_SCALE_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name not in HEAVY_TAILED_FEATURES
)
SCALED_FEATURES = HEAVY_TAILED_FEATURES + LINEAR_SCALE_FEATURES

# Features whose distributions are profiled in detail.
VOLUME_FEATURES = ("sbytes", "dbytes", "sload", "dur")

TARGETS = ("attack_cat", "label")

# The benign class and the nine attack families, in descending order of frequency.
NORMAL = "Normal"
FAMILIES = (
    "Generic",
    "Exploits",
    "Fuzzers",
    "DoS",
    "Reconnaissance",
    "Analysis",
    "Backdoor",
    "Shellcode",
    "Worms",
)

FEATURE_SCHEMA = ", ".join(
    f"{name} {'string' if name in TEXT_FEATURES else 'double'}" for name in FEATURES
)

TABLE_SCHEMAS = {
    "flows": f"id bigint, sensor_id bigint, source_set string, {FEATURE_SCHEMA}, attack_cat string, label int",
    "capture_lines": "file_name string, line_no bigint, line_text string",
    "uploads": "upload_id bigint, received_at timestamp_ntz, file_name string, csv_text string",
    "requests": "request_id bigint, received_at timestamp_ntz, preset_id bigint, json_text string",
    "flow_feed": (
        f"flow_id bigint, sensor_id bigint, ts timestamp_ntz, exported_at timestamp_ntz, {FEATURE_SCHEMA}, "
        "truth string"
    ),
    "triage_notes": (
        "note_id bigint, flow_id bigint, decided_at timestamp_ntz, filed_at timestamp_ntz, attack_cat string, "
        "remark string"
    ),
    "model_runs": (
        "run_id bigint, model_name string, tau double, is_champion boolean, baseline_id bigint, rerun_of bigint"
    ),
    "predictions": "test_row bigint, run_id bigint, fold string, y_true int, attack_cat string, p_attack double",
    "detector_events": (
        "event_id bigint, sensor_id bigint, flow_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, "
        "proto string, service string, state string, p_attack double, tau double, family_guess string, "
        "latency_us double, truth string"
    ),
    "scoring_calls": "call_id bigint, started_at timestamp_ntz, cores int, batch_size int, elapsed_s double",
    "response_policy": "family string, severity string, action string",
}
