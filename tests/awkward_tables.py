"""Small test tables covering edge cases. All data, including the corrupted files, is synthetic."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

from flowsieve.schema import FAMILIES, FEATURES, NUMERIC_FEATURES
from tests.support import features, make_flow

# This falls in the US daylight saving time gap, which must not affect timezone-naive timestamps.
START_TIME = datetime(2025, 3, 9, 2, 30)

# The last two values sort differently by code point than by UTF-16 code unit.
PROTOCOLS = [
    "tcp",
    "udp",
    "TCP",
    " tcp\u00a0",
    "\u3000udp\t",
    "",
    None,
    "a_b",
    "x" * 400,
    "\uff5e",
    "\U0001f600",
]
CLASSES = [
    "Normal",
    "Normal",
    " Normal",
    "DoS",
    "DoS\u2003",
    "Exploits",
    "normal",
    "Tunnelling",
]


def _generate_features(rng: random.Random) -> dict:
    def generate_number() -> float | None:
        if rng.random() < 0.01:
            return rng.choice([None, nan, inf, -inf])
        return rng.choice(
            [0.0, -0.0, -2.5, 1000 + rng.random() / 1e6, rng.lognormvariate(0, 4)]
        )

    text_features = {
        "proto": rng.choice(PROTOCOLS),
        "service": rng.choice(["-", "http", " http", None]),
    }
    return features(
        **{name: generate_number() for name in NUMERIC_FEATURES}, **text_features
    ) | {"is_sm_ips_ports": 0.0}


def _flows(rng: random.Random) -> list[dict]:
    vectors = [_generate_features(rng) for _ in range(110)]
    vectors += vectors[:20] + [features(proto="udp")] * 70
    vectors += [
        features(dur=None),
        features(dur=nan),
        features(rate=0.0),
        features(rate=-0.0, proto=" tcp"),
    ]
    vectors += [features(spkts=None, dpkts=5.0), features(spkts=5.0, dpkts=None)]
    flows = [
        make_flow(
            5_000_000_000 + i,
            rng.choice(CLASSES),
            sensor_id=rng.choice([1, 1, 2, 3]),
            source_set=rng.choice(["training", "training", "testing"]),
            **vector,
        )
        for i, vector in enumerate(vectors)
    ]
    return flows + [
        make_flow(
            1,
            "Worms",
            proto="only-attacks",
            source_set="testing",
            sensor_id=4,
            sbytes=None,
        ),
        make_flow(
            2, "Normal", proto="only-attacks ", source_set="testing", state="", label=1
        ),
        make_flow(3, "DoS", proto="rare", label=0, sttl=-4.0, dur=inf, service=None),
        make_flow(4, "DoS", proto="rarer"),
    ]


def _generate_capture_lines() -> list[dict]:
    columns = ["id", *FEATURES, "attack_cat", "label"]

    def make_line(column_order=columns, **overrides) -> str:
        values = {"id": 7, "attack_cat": "DoS", "label": 1} | features() | overrides
        return ",".join(str(values.get(name, "extra")) for name in column_order)

    numeric_strings = ["+3", ".5", "5.", "1.5E2", "-0", " 4\u00a0", ""]
    numeric_strings += ["7d", "inf", "NaN", "1e999", "0x1f", "\u0663", ".", "1e"]
    irregular_columns = ["note", *columns[:5], "dur", "note", "Label", *columns[-2:]]
    files = {
        "plain.csv": [
            "\ufeff" + ",".join(columns) + "\r",
            *[make_line(dur=text) + "\r" for text in numeric_strings],
            *[
                make_line(id=text)
                for text in ("", "-1", "1.0", "9" * 18, "9" * 19, "007", "\u0663")
            ],
            *[make_line(label=text) for text in ("", "2", "1.0", " 0 ")],
            *(
                make_line(attack_cat=" "),
                make_line(id="x", label="x", dur="x"),
                make_line(proto=""),
                make_line(),
                make_line(),
            ),
            *(
                "",
                " \t\u00a0",
                make_line() + ",",
                make_line()[:40],
                " , ".join(columns),
                "\ufeff" + ",".join(columns),
                "\ufeff",
            ),
        ],
        "reversed.csv": [
            " , ".join(reversed(columns)),
            make_line(columns[::-1], sbytes=9),
        ],
        "odd.csv": [
            ",".join(irregular_columns),
            make_line(irregular_columns),
            "a,1,2.5,tcp,-,FIN,oops,b,c,Normal,0",
        ],
        "no_label.csv": [",".join(columns[:-1]), make_line(columns[:-1])],
        "header_only.csv": [",".join(columns)],
        "blank_header.csv": ["", "1", make_line()],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    lines += [("headless.csv", 2, make_line()), ("headless.csv", 5, "x")]
    return [dict(zip(("file_name", "line_no", "line_text"), line)) for line in lines]


def _generate_uploads() -> list[dict]:
    files = [
        (
            "a.b.csv",
            '\ufeff proto ,"sbytes",label\r\ntcp,"1,500",1.0\r\n\r\n" udp ",-4,0\r\n"a ""b"", c", 1.5E2 ,+1\r\n',
        ),
        (
            None,
            "sbytes,sbytes,attack_cat\n1,2,Normal\n.5,x, Normal\u00a0\n7d\ninf,3,normal",
        ),
        (
            "",
            '\n \n\ufeffservice,state,label,attack_cat\n ,,2,DoS\n"",INT,,Normal\n,,-0\n',
        ),
        ("plain", "dur\n1\n1\n"),
        (".hidden", ""),
        ("blank.", "\ufeff \n\t\n"),
        ("header.csv", "dur,proto\n"),
        ("open.csv", 'dur,proto\n1,"tcp\n'),
        ("long.csv", "dur,proto\n1,tcp,\n"),
        ("foreign.csv", "foo,Dur\n1,2\n"),
        ("chunks.csv", "dur\n" + "".join(f"{i}\n\n" for i in range(1001))),
        ("ones.csv", "label,dur\n1,1\n1,2\n"),
        ("essay.csv", 'note,dur\n"' + 'a ""long"", text ' * 5000 + '",3\n'),
    ]
    return [
        {
            "upload_id": upload_id,
            "received_at": START_TIME,
            "file_name": name,
            "csv_text": text,
        }
        for upload_id, (name, text) in enumerate(files)
    ]


def _generate_requests() -> list[dict]:
    valid_payloads = [
        "{}",
        ' {"dur": 2, "dur": null, "proto": "a", "proto": " b\\u00a0"}\n',
        '{"proto": 6, "service": ["x"], "state": {"k": 1, "k": 2}, "sbytes": true, "dbytes": [1], "rate": 3}',
        '{"sbytes": " 1.5e2 ", "dbytes": "7d", "dur": -1, "rate": "inf", "sload": 1e999}',
        '{"sttl": 0.1234567890123456789}',
        '{"Proto": "udp", "client": {"sbytes": 1}, "state": "", "\\u0064ur": 12345678901234567890123}',
        json.dumps(features(sbytes=9.5)),
    ]
    invalid_payloads = [None, "", "null", "3", '"x"', "[{}]", '{"dur": 1', "{'dur': 1}"]
    invalid_payloads += ["{} x", "{}{}", "{},{}", '{},"a":1', "{}]"]
    requests = [
        (text, preset) for text in valid_payloads for preset in (None, 3, 999)
    ] + [(text, 3) for text in invalid_payloads]
    return [
        {
            "request_id": request_id,
            "received_at": START_TIME,
            "preset_id": preset,
            "json_text": text,
        }
        for request_id, (text, preset) in enumerate(requests)
    ]


def _generate_timestamp(rng: random.Random) -> datetime:
    midnight = datetime(2025, 3, 10)
    random_time = START_TIME + timedelta(microseconds=rng.randrange(3 * 86_400_000_000))
    return rng.choice(
        [
            START_TIME,
            START_TIME,
            midnight,
            midnight - timedelta(microseconds=1),
            random_time,
            random_time,
        ]
    )


def _generate_flow_feed(rng: random.Random) -> list[dict]:
    feed = [
        {
            "flow_id": flow_id,
            "sensor_id": flow_id % 3,
            "ts": _generate_timestamp(rng),
            "exported_at": START_TIME,
        }
        | _generate_features(rng)
        | {
            "truth": rng.choice([None, "Normal", "DoS"]),
            "state": rng.choice(["FIN", "NEW", " NEW", "tcp"]),
        }
        for flow_id in range(3, 60)
    ]
    feed.append(
        feed[0]
        | {"flow_id": 60, "ts": datetime(2024, 1, 1), "dur": None, "service": " "}
    )
    return feed + feed[:5] + [feed[7]] * 30


def _generate_triage_notes() -> list[dict]:
    decisions = [
        *(
            (1, 5, "DoS"),
            (1, 5, " Normal"),
            (1, 9, "\u00a0"),
            (1, 2, "Worms"),
            (2, 1, "Normal"),
            (3, 1, None),
        ),
        *(
            (4, 1, "DoS\t"),
            (10, 1, "Exploits"),
            (10, 0, "Normal"),
            (11, 1, ""),
            (12, 3, "Normal"),
            (777, 1, "DoS"),
        ),
    ]
    notes = [
        {
            "note_id": note_id,
            "flow_id": flow_id,
            "decided_at": START_TIME + timedelta(minutes=minute),
            "attack_cat": attack_cat,
        }
        | {"filed_at": START_TIME, "remark": "made up"}
        for note_id, (flow_id, minute, attack_cat) in enumerate(decisions)
    ]
    return notes + notes[:3] + notes[-1:]


def _generate_runs() -> list[dict]:
    runs = [
        (1, "tree", 0.5, False, None, None),
        (2, "forest", 0.57, True, 1, None),
        (3, "forest", 0.57, False, 1, 2),
        (4, "attacks only", 0.0, True, 2, 2),
        (5, "normals only", 1.0, False, 4, 404),
        (6, "never ran", 0.5, True, 404, 5),
        (7, "guesswork", 0.29, False, 6, 7),
    ]
    return [
        dict(
            zip(
                (
                    "run_id",
                    "model_name",
                    "tau",
                    "is_champion",
                    "baseline_id",
                    "rerun_of",
                ),
                run,
            )
        )
        for run in runs
    ]


def _generate_predictions(rng: random.Random) -> list[dict]:
    predictions = []
    for row_id in range(240):
        attack_cat = rng.choice(["Normal"] * 6 + [*FAMILIES[:5], "Tunnelling"])
        label = int(attack_cat != "Normal")
        accurate_score = min(1.0, max(0.0, round(rng.gauss(0.25 + label / 2, 0.15), 2)))
        edge_case_score = rng.choice(
            [0.0, 1.0, 0.57, 0.569999, 0.29, 0.5, 0.05, 0.95, None, nan]
        )
        scores = {
            1: round(accurate_score, 1),
            2: accurate_score,
            3: accurate_score,
            5 - label: accurate_score,
            7: edge_case_score,
            8: edge_case_score,
        }
        for run_id, score in scores.items():
            y_true = 1 - label if run_id == 7 and row_id % 10 == 0 else label
            fold = "test" if row_id % 2 == 0 else "validation"
            base_fields = {
                "test_row": row_id,
                "run_id": run_id,
                "fold": fold,
                "attack_cat": attack_cat,
            }
            predictions.append(base_fields | {"y_true": y_true, "p_attack": score})
    return predictions


def _generate_events(rng: random.Random) -> list[dict]:
    events = []
    for event_id in rng.sample(range(1000), 260):
        truth = rng.choice([None, "Normal", "Normal", "DoS", "Exploits", "Worms"])
        score = (
            0.1
            if truth == "Worms"
            else rng.choice([0.0, 0.42, 0.5, 0.12345, 0.00125, 1.0, rng.random()])
        )
        events.append(
            {
                "event_id": event_id,
                "sensor_id": rng.choice([1, 1, 1, 2]),
                "flow_id": event_id // 2,
                "truth": truth,
            }
            | {
                "ts": _generate_timestamp(rng),
                "logged_at": START_TIME,
                "p_attack": score,
                "tau": rng.choice([0.42, 0.5]),
            }
            | {
                "proto": "udp" if truth == "DoS" else rng.choice(["tcp", "100%s"]),
                "state": "FIN",
            }
            | {
                "service": rng.choice(["http", "-"]),
                "latency_us": rng.choice([None, 0.125, 2.675, 1234567.891]),
            }
            | {
                "family_guess": rng.choice(
                    [None, "Normal", "Tunnelling", *FAMILIES[:4]]
                )
            }
        )
    events.append(
        events[0]
        | {
            "event_id": 2000,
            "sensor_id": 3,
            "p_attack": 1.0,
            "ts": START_TIME,
            "latency_us": None,
        }
    )
    events.append(
        events[-1]
        | {
            "event_id": 2001,
            "sensor_id": 4,
            "p_attack": 0.0,
            "ts": datetime(2024, 1, 1),
        }
    )
    return events + events[:10] + [events[20]] * 130


def _generate_calls(rng: random.Random) -> list[dict]:
    calls = (
        [(1, 100, elapsed_ms / 1000) for elapsed_ms in range(1, 52)]
        + [(1, 1, 0.007)] * 3
        + [(16, 10_000, None)]
    )
    calls += [(cores, 10_000, rng.random()) for cores in (1, 8) for _ in range(6)]
    calls += [
        (1, 100, invalid_duration) for invalid_duration in (None, 0.0, -1.0, nan, inf)
    ]
    return [
        {
            "call_id": call_id,
            "started_at": START_TIME,
            "cores": cores,
            "batch_size": batch_size,
            "elapsed_s": seconds,
        }
        for call_id, (cores, batch_size, seconds) in enumerate(calls)
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "flows": _flows(rng),
        "capture_lines": _generate_capture_lines(),
        "uploads": _generate_uploads(),
        "requests": _generate_requests(),
        "flow_feed": _generate_flow_feed(rng),
        "triage_notes": _generate_triage_notes(),
        "model_runs": _generate_runs(),
        "predictions": _generate_predictions(rng),
        "detector_events": _generate_events(rng),
        "scoring_calls": _generate_calls(rng),
        "response_policy": [
            {"family": "DoS", "severity": "HIGH", "action": 'Block, then "page"'},
            {"family": "Exploits", "severity": "CRITICAL", "action": "Cut"},
        ],
    }
