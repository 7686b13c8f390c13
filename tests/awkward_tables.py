"""Small synthetic test tables with a high proportion of edge cases.

Ids span the full 64-bit range, sums overflow, and strings contain quotes, newlines and lookalike
values. Each table is skewed, with about a third of its rows on one hot key.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from docfill.rules import FIRST_TOPUP_LABEL
from docfill.schemas import SOURCE_TABLES, change_log_name

LOWEST, HIGHEST = -(2**63), 2**63 - 1

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    'a"b\\',
    "line\nbreak\r\n",
    "tab\t,comma",
    "支付😀",
    "\uffff",
    "É",
    "é",
    "nul\0\x1f",
    "x" * 400,
]
AMOUNTS = [
    *("+5", "005", "5", "-5", "0", "-0", "0" * 30 + "7", str(HIGHEST), str(LOWEST)),
    *(None, "", " 5", "5\n", "12.50", "12e2", "1,200", "５", "+", str(HIGHEST + 1)),
]
TIMES = [
    *(
        "2023-3-12 2:30:0",
        "2023-11-05 01:30:00.987",
        "2024-02-29 23:59:59Z",
        "1970-01-01 08:00:00",
    ),
    *("0001-01-01 00:00:00", "1582-10-10 12:00:00", "2023-1-1 1:1:1 +0000"),
    *(
        None,
        "",
        "0000-00-00",
        "0000-00-00 00:00:00",
        "0000-01-01 00:00:00",
        " 2023-01-01 00:00:00",
    ),
    *(
        "2023-02-29 10:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00:60",
        "2023-01-01 10:00:001",
    ),
    *("2023-01-01T10:00:00", "2023-01-01 10:00", "2023-01-01 00:00:00\n", "n/a"),
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "null",
        "[{}]",
        '"text"',
        "{}",
        ' {\n"status" : 2 }\r\n',
        '{"status":1',
    ),
    *(
        '{"status":1} x',
        '{"status":1}{"status":2}',
        '{"status":1,}',
        "{'status':1}",
        '{"a":NaN}',
    ),
    *('{"status":"1"}', '{"status":1.0}', '{"status":1e0}', '{"status":2147483648}'),
    *(
        '{"Status":1}',
        '{"status":01}',
        '{"status":-0}',
        '{"status":true}',
        '{"form":"a\tb"}',
    ),
    *(
        '{"status":"x","status":9}',
        '{"status":9,"status":null}',
        '{"st\\u0061tus":0,"":[1,{}]}',
    ),
    *(
        '{"userId":7}',
        '{"walletNo":7}',
        '{"walletNo":""}',
        '{"walletNo":"a\\"\\n\\u652f"}',
    ),
    *(
        '{"form":{"a":1,"a":2},"x":true}',
        '{"costCount":9223372036854775808}',
        '{"a":{"status":1}}',
    ),
]
SENT_TIMES = [None, datetime(1969, 12, 31, 23, 59, 59, 500), datetime(2024, 3, 10, 2)]
STORED_TIMES = [
    None,
    0,
    -1,
    LOWEST,
    HIGHEST,
    -62135625600001,
    -62135625600000,
    253402271999999,
]

_SOURCE_ZONE_EPOCH = datetime(1970, 1, 1, 8)
_BASE_TIMES = [
    datetime(2023, 12, 1) + timedelta(days=day) for day in (0, 1, 29, 30, 31, 60, 61)
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def pick(typical, edge_cases=(), hot=None):
        draw = rng.random()
        if hot is not None and draw < 1 / 3:
            return hot
        return (
            rng.choice(edge_cases) if edge_cases and draw > 0.8 else rng.choice(typical)
        )

    def generate_ids(count):
        dense_ids = [2**62 + offset for offset in range(count // 2)]
        sparse_ids = rng.sample(range(-1000, 1000), count - len(dense_ids) - 2)
        return rng.sample([LOWEST, HIGHEST, *dense_ids, *sparse_ids], count)

    payment_numbers = [f"P{n}" for n in range(260)]
    wallets = [f"W{n}" for n in range(60)]
    edge_case_wallets = [*EDGE_CASE_TEXTS, "w1", "W1 ", "W2\t", "whot  "]
    typical_amounts = ["100", "100", "100", "250", "30", "30", "99999"]
    typical_times = [str(timestamp) for timestamp in _BASE_TIMES]
    user_ids = generate_ids(90)
    user_id_strings = [str(user_id) for user_id in user_ids]

    accounts = [
        (user_id, pick(wallets, EDGE_CASE_TEXTS, hot="WHOT")) for user_id in user_ids
    ]
    lookup = [
        (
            doc_id,
            pick([doc_id], EDGE_CASE_TEXTS),
            pick([wallet, *rng.sample(wallets, 2)], edge_case_wallets),
        )
        for doc_id, wallet in [
            *((str(i), w) for i, w in accounts[20:]),
            ("W1", "W2"),
            ("", "007"),
        ]
    ]

    def make_ledger_row(row_id):
        if rng.random() < 0.12:
            return row_id, "PHOT", "WHOT", "100", typical_times[0], 2, 2, None, None
        return (
            row_id,
            pick(payment_numbers, EDGE_CASE_TEXTS, hot="PHOT"),
            pick(wallets, edge_case_wallets, hot="WHOT"),
            pick(typical_amounts, AMOUNTS),
            pick(typical_times, TIMES),
            pick([2], [None, 1, 2, 2]),
            pick([1, 1, 1, 1, 4], [None, 2, 1]),
            pick([FIRST_TOPUP_LABEL], [*EDGE_CASE_TEXTS, FIRST_TOPUP_LABEL + " "]),
            pick([0, 1, 2, 3, None]),
        )

    payments = [
        (
            row_id,
            pick(user_ids, [None, 5555, 6666], hot=user_ids[0]),
            pick(payment_numbers[150:], EDGE_CASE_TEXTS, hot="THOT"),
            pick(typical_amounts, AMOUNTS),
            pick(typical_times, [*TIMES, "9999-12-31 23:59:59"]),
            pick([4], [None, 1, 2]),
            pick([2], [None, 1, 2]),
        )
        for row_id in generate_ids(500)
    ]
    payments += [
        (2000 + n, user_id, None, "100", None, 4, 2)
        for n, user_id in enumerate([1, 1, None])
    ]

    def make_invoice_row(doc_id):
        millis = (pick(_BASE_TIMES) - _SOURCE_ZONE_EPOCH) // timedelta(milliseconds=1)
        if doc_id.startswith(("random", "auto")):
            shared_fields = pick([None, "7"], hot="1"), pick([100, None]), 1, 0
            return (
                doc_id,
                None,
                *shared_fields,
                pick([None, ""]),
                pick([0, 1, 2, None]),
                "pay_record",
                "1",
            )
        shifted_millis = [
            millis + offset for offset in (0, 999, -1, 26 * 3_600_000, -27 * 3_600_000)
        ]
        return (
            doc_id,
            pick(["A1", "A2", None, f"A-{doc_id}"], EDGE_CASE_TEXTS, hot="AHOT"),
            pick(user_id_strings, EDGE_CASE_TEXTS, hot=user_id_strings[0]),
            pick([100, 250], [None, 0, -5, HIGHEST, HIGHEST, LOWEST]),
            pick([1], [None, 2, 7]),
            pick(shifted_millis, STORED_TIMES),
            pick([doc_id], [*EDGE_CASE_TEXTS, "gone", "gone"], hot="PHOT"),
            pick([0, 0, 1, 2, 9], [None, 5]),
            pick(["pay_record", "wallet_account_record"], [None, "", "other"]),
            pick(["1"], [None, "2"]),
        )

    invoice_ids = [
        *payment_numbers[60:],
        *EDGE_CASE_TEXTS[1:],
        *(f"random{n}" for n in range(60)),
    ]
    invoice_ids.append("auto:pay_record:2000")

    def make_request(request_id):
        fields = {"status": pick([0, 0, 1, 2, 9]), "walletNo": pick(wallets[:2])}
        body = json.dumps(
            {**fields, **pick([{}], [{"costCount": LOWEST, "tradeNo": "支付"}])}
        )
        # These timestamps span the daylight saving gap in the test session's time zone.
        sent_at = datetime(2024, 3, 10, 1) + timedelta(
            microseconds=rng.randrange(10**10)
        )
        return (
            request_id,
            pick(
                ["invoice", "invoice", "wallet_user_id"],
                ["Invoice", "", "a/b=c", "索引" * 200],
            ),
            pick(
                [*payment_numbers[50:70], *user_id_strings[15:25]],
                EDGE_CASE_TEXTS,
                hot="P100",
            ),
            pick([body, body, rng.choice(EDGE_CASE_BODIES)], EDGE_CASE_BODIES),
            pick([sent_at], SENT_TIMES),
        )

    def generate_responses(request_id, sent_at):
        latencies_us = [0, 1, -1, 1500, 600_000_000, 600_000_001, 599_999_999, 10**10]
        for attempt in rng.sample(range(1, 9), pick([0, 1, 1, 2, 4])):
            responded_at = (sent_at or _BASE_TIMES[0]) + timedelta(
                microseconds=pick(latencies_us)
            )
            status = pick([200, 201, 429, 400], [None, 403, 500, 503])
            yield request_id, attempt, status, pick(EDGE_CASE_TEXTS), pick(
                [responded_at], [None]
            )

    requests = [make_request(request_id) for request_id in generate_ids(600)]
    responses = [
        row
        for request in requests
        for row in generate_responses(request[0], request[-1])
    ]
    tables = {
        "user_account": accounts,
        "wallet_account_record": [
            make_ledger_row(row_id) for row_id in generate_ids(1200)
        ],
        "pay_record": payments,
        "invoice": [make_invoice_row(doc_id) for doc_id in invoice_ids],
        "wallet_user_id": lookup,
        "index_request": [*requests[10:], *requests[10:40], *[requests[50]] * 200],
        "bulk_response": [*responses, *responses[:40], *[responses[50]] * 200],
    }

    def make_change_log(rows):
        """Generate inserts, updates and deletes from existing row values, with one hot key."""
        target_ids = [*(row[0] for row in rows), *range(3000, 3020)]
        changes = [
            (
                change_id,
                pick(["update", "update", "insert", "delete"]),
                pick(target_ids, hot=target_ids[0]),
                *rng.choice(rows)[1:],
                pick(SENT_TIMES),
            )
            for change_id in generate_ids(len(rows))
        ]
        return [*changes, *changes[:20]]

    return tables | {
        change_log_name(name): make_change_log(tables[name]) for name in SOURCE_TABLES
    }
