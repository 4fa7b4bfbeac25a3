"""Generate synthetic input tables with edge cases and deliberately malformed rows."""

import itertools
import math
import random

from holdfast.models.trees import Node
from holdfast.schema import (
    EXPORT_SCHEMA,
    FEED_SCHEMA,
    INPUTS,
    SCORE_LOG_SCHEMA,
    SUBSCRIBER_COLUMNS,
    SUBSCRIBER_SCHEMA,
)
from tests.builders import (
    HOLDOUT_SCHEMA,
    at,
    make_customer,
    make_feed_record,
    make_leaf_node,
    make_score_log_record,
    write_parquet,
)

_METRICS = (
    "accuracy",
    "precision_score",
    "recall",
    "f1",
    "f1_macro",
    "roc_auc",
    "pr_auc",
    "log_loss",
)
_NODE_SCHEMA = """feature string, threshold double, category string, yes_child int, no_child int, leaf_value double,
    cover bigint"""
_SCHEMAS = {
    "subscribers": SUBSCRIBER_SCHEMA,
    "export_files": EXPORT_SCHEMA,
    "subscriber_feed": FEED_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "holdout_scores": HOLDOUT_SCHEMA,
    "lookup_requests": "request_id bigint, customer_id string, requested_at timestamp",
    "experiment_runs": f"""run_id bigint, experiment string, model_type string, run_status string, started_at timestamp,
        params string, metrics struct<{", ".join(f"{name} double" for name in _METRICS)}>,
        importances array<struct<method_name string, feature string, importance double>>""",
    "tuning_trials": """trial_id bigint, study_id bigint, trial_number int, model_type string, trial_state string,
        objective double, params string""",
    "risk_bands": """band_id bigint, scheme string, segment string, score_from double, score_to double, priority int,
        advice string""",
    "cost_plans": """plan_id bigint, plan_name string, churn_cost bigint, offer_cost bigint, success_pct int,
        budget bigint""",
    "stored_trees": f"tree_id bigint, nodes array<struct<{_NODE_SCHEMA}>>",
    "stored_weights": "term_id bigint, feature string, category string, weight double",
    "cancellations": "cancellation_id bigint, customer_id string, churned_at timestamp, recorded_at timestamp",
    "campaign_contacts": """contact_id bigint, customer_id string, offer string, contacted_at timestamp, is_control int,
        outcome string""",
}

_SCORES = (
    0.0,
    -0.0,
    0.1,
    0.2,
    0.3,
    0.35,
    0.5,
    0.5000001,
    0.7,
    0.8,
    0.9,
    1.0,
    1.01,
    -0.1,
    math.nan,
    math.inf,
    None,
)
_TEXTS = (
    "",
    " ",
    "yes",
    "Yes ",
    "nan",
    "(missing)",
    "\uff5e",
    "\U0001f600",
    'it\'s "x", \\y\r\n${z}',
    "\\N",
    None,
)
_VALID_NUMERIC_STRINGS = (" 310.40 ", "+96.", ".5", "1.2e3", "-1")
_INVALID_NUMERIC_STRINGS = (
    " ",
    "",
    "abc",
    "NaN",
    "Infinity",
    "1.5d",
    "1e999",
    "0x10",
    "7\n",
    "\u0663",
)


def _make_subscribers():
    overrides = [
        {"tenure": tenure}
        for tenure in (
            -3,
            -1,
            0,
            6,
            7,
            11,
            13,
            24,
            25,
            48,
            49,
            72,
            73,
            240,
            2**31 - 1,
            None,
        )
    ]
    overrides += [
        {"total_charges": total}
        for total in _VALID_NUMERIC_STRINGS + _INVALID_NUMERIC_STRINGS
    ]
    overrides += [
        {"monthly_charges": charge, "total_charges": None}
        for charge in (0.0, -5.0, 70.01, math.nan, math.inf)
    ]
    overrides += [
        dict.fromkeys(("gender", "contract", "payment_method", "churn"), text)
        for text in _TEXTS
    ]
    overrides += [
        dict.fromkeys(INPUTS),
        {"payment_method": "Wallet (AUTOMATIC)"},
        {"senior_citizen": 1},
    ]
    for i, (contract, support) in enumerate(
        itertools.product(("One year", "Two year"), ("Yes", "No") * 4)
    ):
        overrides.append(
            {
                "contract": contract,
                "tech_support": support,
                "monthly_charges": 20.0 + 7 * i,
            }
        )
    return [
        make_customer(f"c{n:02}", churn="No" if n % 3 else "Yes") | override
        for n, override in enumerate(overrides)
    ]


def _make_export_files():
    header = ",".join(SUBSCRIBER_COLUMNS)
    record = ",".join(map(str, make_customer("c00").values()))
    bodies = [
        None,
        "",
        "\ufeff",
        header,
        f"\n{record}\n",
        f"\ufeff{header}\r\n{record}\r\n\r\n{record}\r\n{record},extra\r\nshort,line",
        'tenure,"customer_id",tenure,,note\n+7,a,1,,\n 8 ," ",2,,"x,""y"""\n2147483648,"b""",3,,\n1.0,"",4,,\n',
        'customer_id,monthly_charges,gender\na,1e2,"open\nb,NaN,""\n,5,x\nc, 7.5 ,5\'10"\n" d",1e999,"a"",b"\n \n',
        "gender\nMale\n",
    ]
    return [
        (n, f"file_{n}.csv", at(n), (None, 0, 4)[n % 3], body)
        for n, body in enumerate(bodies)
    ]


def _make_experiment_runs(choice):
    values = (0.5, 0.5, 0.7, 0.0, -0.2, math.nan, math.inf, None)
    for run_id in range(30):
        metrics = {name: choice(values) for name in _METRICS}
        importances = [
            {
                "method_name": choice(("forest", "shapley", "Forest", None)),
                "feature": choice((*"abcdefghijklm", None)),
            }
            | {"importance": choice(values)}
            for _ in range(choice((0, 3, 120)))
        ]
        details = (
            choice(("{}", None)),
            choice((metrics, metrics, None)),
            choice(([*importances, None], importances, None)),
        )
        yield (
            run_id,
            choice(("x", "X", "")),
            choice(("forest", None)),
            "FAILED",
            at(choice((0, 1))),
            *details,
        )


def _make_records_by_table():
    choice = random.Random(1).choice
    subscribers = _make_subscribers()
    customer_ids = [row["customer_id"] for row in subscribers]
    id_pool = [*customer_ids, *["c00"] * 30, "unknown", "C01"]
    feed = [
        make_feed_record(n, choice([*id_pool, None]), choice((0, 1, 900)))
        | {name: choice(subscribers)[name] for name in INPUTS}
        for n in range(60)
    ]
    feed.append(make_feed_record(60, None, 0, contract="Never seen"))
    score_log = [
        make_score_log_record(
            n,
            choice([*id_pool, None]),
            choice(_SCORES),
            choice((0, 167, 168, 623, 624)),
            choice((0, 1, 2)),
            choice("ab"),
        )
        for n in range(400)
    ]
    holdout = [
        (
            choice(id_pool),
            choice("ab"),
            choice(("val", "test", "other")),
            choice((0, 0, 1, 1, -1, None)),
            choice(_SCORES),
        )
        for _ in range(400)
    ]
    holdout += [("c01", "constant", "val", label, 0.3) for label in (0, 1, 1)]
    holdout += [("c02", "stayers", split, 0, 0.05) for split in ("val", "test")] + [
        ("c03", "churners", "test", 1, 0.9)
    ]
    trial_values = (
        (0, 1, 2),
        ("forest",),
        ("COMPLETE", "COMPLETE", "FAIL"),
        (0.5, 0.6, math.nan, None),
        ("{}", None),
    )
    outcomes = ("stayed", "stayed", "left", "Left", None)
    contact_values = (
        ("gift", "Gift", "", None),
        (at(0), at(167), at(700)),
        (0, 0, 1, 1, -1, None),
        outcomes,
    )
    repeated_feature_tree = [
        Node("tenure", 12.0, None, 1, 2, None, 10),
        make_leaf_node(0.9, 4),
        Node("tenure", 49.0, None, 3, 4, None, 6),
        Node("contract", None, "Two year", 5, 6, None, 5),
        make_leaf_node(-2.0, 1),
        make_leaf_node(-1.0, 2),
        make_leaf_node(0.0, 3),
    ]
    stump = [
        Node("tech_support", None, "No", 2, 1, None, 10),
        make_leaf_node(0.0, 5),
        make_leaf_node(0.7, 5),
    ]
    trees = [repeated_feature_tree, stump, [make_leaf_node(0.0, 1)]]
    return {
        "subscribers": subscribers,
        "export_files": _make_export_files(),
        "subscriber_feed": feed + feed[::7],
        "score_log": score_log + score_log[::7],
        "holdout_scores": holdout + holdout[::7],
        "lookup_requests": [
            (n, choice([*id_pool, None, None]), at(0)) for n in range(150)
        ],
        "experiment_runs": list(_make_experiment_runs(choice)),
        "tuning_trials": [(n, n % 9, *map(choice, trial_values)) for n in range(40)],
        "risk_bands": [
            (4, "overlap", "Inner", 0.3, 0.8, 1, None),
            (1, "overlap", "All", 0.0, 1.0, 2, "It's ${fine}"),
            (2, "gaps", "Low", -1.0, 0.2, 2, ""),
            (3, "gaps", "Empty", 0.5, 0.5, 1, None),
            (5, "gaps", "Low", 1.0, 1.0, 1, None),
        ],
        "cost_plans": [
            (1, "free", 300, 0, 20, 0),
            (2, "open", 500, 100, 50, None),
            (3, "futile", 0, 5, 0, 10),
        ]
        + [(4 + n, "tight", 2000, 100, 100, 500 * n) for n in range(12)],
        "stored_trees": [
            (n, [node._asdict() for node in tree]) for n, tree in enumerate(trees)
        ],
        "stored_weights": [
            (1, "intercept", None, -1.0),
            (2, "total_charges", None, 0.001),
            (3, "total_charges", None, 0.002),
            (4, "contract", "", 0.5),
            (5, "contract", "Nobody's", 3.0),
        ],
        "cancellations": [
            (n, choice([*id_pool, None]), at(choice((0, 1, 168, 700))), at(900))
            for n in range(30)
        ]
        * 2,
        "campaign_contacts": [
            (n, choice([*id_pool, None]), *map(choice, contact_values))
            for n in range(300)
        ]
        * 2
        + [
            (300, "c01", "untried", at(0), 0, "left"),
            (301, "c01", "undecided", at(0), 1, None),
        ],
    }


def write_edge_case_tables(output_dir, *, empty=False):
    for table_name, records in _make_records_by_table().items():
        write_parquet(
            output_dir / f"{table_name}.parquet",
            [] if empty else records,
            _SCHEMAS[table_name],
        )
    return str(output_dir)
