"""Small edge-case tables: hand-written cases, plus seeded random rows drawn from a small set of ids.

All ids, addresses and malformed records are synthetic test data.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from tests.support import timestamp_at, message, write_tables

EDGE_CASE_IDS = [
    "",
    " a",
    "A",
    "7",
    "null",
    "é",
    "é",
    "～",
    "\U0001f9f6",
    'q"\\',
    "a > b",
    "[x]",
    "x" * 210,
]

MALFORMED_MESSAGES = [
    None,
    b"",
    b'{"id":"V\xe9lm","parentIds":[]}',
    b'{"id":"\xed\xa0\x80","parentIds":[]}',
    b'{"id":"\xc0\xaf","parentIds":[]}',
    " ",
    "null",
    "17",
    '"ping"',
    '[{"id":"a","parentIds":[]}]',
    "{'id':'a','parentIds':[]}",
    '{"id":"a","parentIds":[],}',
    '{"id":"a","parentIds":[] /* note */}',
    '{"id":"a","parentIds":["b',
    '{"id":"a","parentIds":[]} x',
    '{"id":"a","parentIds":[]}]',
    '{"id":"a","parentIds":[]},{"end":1}]',
    '{"id":"a","parentIds":[]}{"id":"b"}',
    '{"id":"a","parentIds":[],"price":NaN}',
    '{"id":01,"parentIds":[]}',
    '{"id":"tab\there","parentIds":[]}',
    '﻿{"id":"a","parentIds":[]}',
    "{}",
    '{"ID":"a","parentIds":[]}',
    '{"id":"a","id":null,"parentIds":[]}',
    '{"inner":{"id":"a"},"parentIds":[]}',
]

EDGE_CASE_NODE_MESSAGES = [
    '{"id":7}',
    '{"id":"below7","parentId":"7","parent":{"a":[1,{"parent":"},"}]},"name":"é"}',
    '\n{\n\t"id" : "spaced" ,\n\t"parent" : 0 ,\n\t"parentId" : 7\n}\r\n',
    '{"parent":{"id":"payload","parentId":"x","name":"no node"},"id":"root with parent"}',
    '{"id":"kid","parentId":"root with parent","p\\u0061rent":1,"parent":2,"name":5}',
    '{"id":"first","id":"last","parentId":"x","parentId":"kid","name":"a","name":"b"}',
    '{"\\u0069d":"\\ud83e\\uddf6","parentId":"last","exact":1.10,"big":123456789012345678901234567890.5e300}',
    '{"id":{"k": [1, "s"]},"parentId":true}',
    '{"id":true,"parentId":null,"":"empty key","end":1,"note":"\\"parent\\": text"}',
    '{"id":1.5,"parentId":{"k":[1,"s"]},"inner":{"parent":1,"d":1,"d":2}}',
    '{"id":"no root","parentId":""}',
    '{"id":"self","parentId":"self"}',
    '{"id":"ring a","parentId":"ring b"}',
    '{"id":"ring b","parentId":"ring c"}',
    '{"id":"ring c","parentId":"ring a"}',
]

EDGE_CASE_PRODUCT_MESSAGES = [
    '{"id":"no list"}',
    '{"id":"inner list","inner":{"parentIds":[]}}',
    '{"id":"null list","parentIds":null}',
    '{"id":"empty list","parentIds":[]}',
    '{"id":"text list","parentIds":"[\\"7\\"]"}',
    '{"id":"object list","parentIds":{"main":"7"}}',
    '{"id":"overruled list","parentIds":["7"],"parentIds":3}',
    '{"id":8,"parentIds":[7,"7",null,true,1.5,{"k": [1,"s"]},[]],"parents":["old"]}',
    '{"parents":null,"parentIds":["kid","last","spaced","\\ud83e\\uddf6","ring a",""],"id":"8"} ',
]

EDGE_CASE_DOCS = [
    "",
    "not json",
    "[1]",
    "{}",
    " { } ",
    '{"name":"cut off"',
    '{"name":"two"} {}',
    '{"parent":1}',
    '{"parents":[1],"id":"other","parentId":"other"}',
    '{"name":"","taxCode":"","website":"","price":0}',
    '{"name":7,"taxCode":null,"active":"false","website":["w0"],"price":"12"}',
    '{\n"name":" line\\nbreak ",\r\n"active":false,"price":-1.5e1}',
    '{"inner":{"name":"x","active":false,"price":3},"active":0,"price":true}',
    '{"active":true,"active":false,"taxCode":"T1","taxCode":2}',
]

EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "user_id,network_name,user_ip,user_country,website,time_spent",
    "u,n,ip,US,w",
    'u,"n, East",ip,US,w,5',
    ",,,,,",
    ",,,,,0",
    ",,,US,,0",
    "u,US,ip,NZ,w,5",
    "u,n,ip,US,(w),5,extra,,",
    *(
        f"u,n,ip,US,w0,{time}"
        for time in ("", " 5", "5 ", "5\n", "5.0", "+", "--5", "٥", "1e3", "2147483648")
    ),
    *(
        f"u,n,ip,US,w0,{time}"
        for time in ("-2147483649", "9" * 30, "+5", "-0", "0" * 30 + "7", "-2147483648")
    ),
    *["v,n,ip,US,w1,2147483647"] * 3,
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    node_ids = [*EDGE_CASE_IDS, *(f"n{i}" for i in range(40))]
    return write_tables(
        data_dir,
        node_messages=_generate_topic_rows(
            rng,
            [
                *MALFORMED_MESSAGES,
                *EDGE_CASE_NODE_MESSAGES,
                *_generate_node_payloads(rng, node_ids),
            ],
        ),
        product_messages=_generate_topic_rows(
            rng,
            [
                *MALFORMED_MESSAGES,
                *EDGE_CASE_PRODUCT_MESSAGES,
                *_generate_product_payloads(rng, node_ids),
            ],
        ),
        stored_nodes=[
            (node_id, parent_id, _generate_doc(rng), timestamp_at(0))
            for node_id, parent_id in _generate_stored_parents(rng, node_ids).items()
        ],
        stored_products=[
            (
                product_id,
                _entries(rng, node_ids),
                _generate_doc(rng),
                timestamp_at(rng.randrange(100)),
            )
            for product_id in [*EDGE_CASE_IDS, *(f"p{i}" for i in range(70))]
        ],
        click_lines=_generate_click_log(rng),
    )


def _generate_topic_rows(rng: Random, payloads: list) -> list[tuple]:
    """Spread messages randomly over three days, with some late events. Sequence numbers may tie across topics."""
    seqs = rng.sample(range(-20, 400), len(payloads))
    delays = [0, 0, 0, 0, 0.25, 3600, 86400, 200000]
    return [
        message(seq, payload, seq // 2 * 1200 - rng.choice(delays))
        for seq, payload in zip(seqs, payloads, strict=True)
    ]


def _generate_node_payloads(rng: Random, node_ids: list[str]) -> list[dict]:
    parent_ids = [*node_ids, None, None, None, None, "never sent"]
    random_updates = [
        {
            "id": rng.choice(node_ids),
            "parentId": rng.choice(parent_ids),
            "name": f"v{n}",
        }
        for n in range(110)
    ]
    hot_key_updates = [
        {"id": "n0", "parentId": rng.choice([None, "n1", "n1", "n2"])}
        for _ in range(20)
    ]
    deep_chain = [
        {"id": f"deep{level}", "parentId": f"deep{level - 1}" if level else "n0"}
        for level in range(30)
    ]
    return [*random_updates, *hot_key_updates, *deep_chain]


def _generate_product_payloads(rng: Random, node_ids: list[str]) -> list[dict]:
    return [
        {
            "id": f"p{rng.choice([60, rng.randrange(55, 85)])}",
            "parentIds": _entries(rng, node_ids),
        }
        for _ in range(80)
    ]


def _entries(rng: Random, node_ids: list[str]) -> list[str | None] | None:
    misspelled_ids = [
        "N1",
        " n2 ",
        "n",
        "nn3",
        "n33x",
        "É",
        "x" * 211,
        "deap7",
        "nowhere near",
    ]
    candidate_ids = [
        *node_ids,
        *misspelled_ids,
        "n0",
        "n0",
        "n0",
        "deep3",
        "deep29",
        "ring0",
        "tail2",
        "lost1",
        None,
        None,
    ]
    length = rng.choice([None, 0, 1, 1, 1, 2, 3, 5, 30])
    return None if length is None else rng.choices(candidate_ids, k=length)


def _generate_stored_parents(rng: Random, node_ids: list[str]) -> dict[str, str | None]:
    sampled_ids = rng.sample(node_ids, len(node_ids) - 5)
    parents = {
        node_id: rng.choice([None, *sampled_ids[:i] * 3])
        for i, node_id in enumerate(sampled_ids)
    }
    parents |= {
        f"deep{level}": f"deep{level - 1}" if level else sampled_ids[3]
        for level in range(30)
    }
    parents |= {f"ring{i}": f"ring{(i + 7) % 30}" for i in range(30)}
    parents |= {f"tail{i}": f"tail{i - 1}" if i else "ring9" for i in range(8)}
    parents |= {f"lost{i}": f"lost{i - 1}" if i else "never stored" for i in range(7)}
    parents |= {
        "typo": "DEEP29x",
        "typo below typo": " typo",
        "typo closing a ring": "typo closing a rin",
    }
    return parents | {
        "self": "self",
        "below self": "self",
        "under empty": "",
        "misfiled": "N1",
    }


def _generate_doc(rng: Random) -> str:
    if rng.random() < 0.4:
        return rng.choice(EDGE_CASE_DOCS)
    fields = {
        "name": f"Name {rng.randrange(9)}",
        "taxCode": "T",
        "website": f"w{rng.randrange(9)}",
    }
    fields["price"] = rng.randrange(10000) / 100
    return json.dumps(
        {key: value for key, value in fields.items() if rng.random() < 0.6}
    )


def _generate_click_log(rng: Random) -> list[tuple]:
    """Generate clicks spanning midnight, at and near window and gap boundaries, with late and duplicate events."""

    def generate_line() -> str:
        user_index = rng.randrange(40)
        fields = (
            rng.choice(
                [
                    "monitor",
                    f"u{user_index}",
                    f"u{user_index}",
                    f"u{user_index}",
                    rng.choice(["", "U1", "～"]),
                ]
            ),
            rng.choice(["net", "Net", ""]),
            rng.choice(
                ["", f"192.0.2.{user_index + rng.randrange(2) * (user_index % 7 > 0)}"]
            ),
            rng.choice(["US", "US", "US", "US", "us", " US", ""]),
            rng.choice(
                [
                    "w0",
                    f"w{rng.randrange(8)}",
                    rng.choice(["", "W0", "～", "\U0001f9f6"]),
                ]
            ),
            str(rng.randrange(-5, 200)),
        )
        return ",".join(
            fields if fields[0].startswith("u") else (*fields[:2], "", *fields[3:])
        )

    raw_lines = [
        *EDGE_CASE_LINES,
        *(generate_line() for _ in range(600)),
        "last,n,,US,dead end,1",
    ]
    rng.shuffle(raw_lines)
    raw_lines[300:300] = ["burst,n,,US,w7,1"] * 12
    rows, elapsed_seconds = [], 0
    for i, raw_line in enumerate(raw_lines):
        in_burst = 300 <= i < 312
        elapsed_seconds += (
            0 if in_burst else rng.choices([0, 5, 10, 60, 300], [50, 30, 15, 4, 1])[0]
        )
        offset_seconds = (
            0
            if in_burst
            else rng.choices([0, 1e-6, -1e-6, -120, -700], [80, 5, 5, 5, 5])[0]
        )
        row = (
            3 * i,
            rng.choice(["a.log", "b.log"]),
            timestamp_at(elapsed_seconds + offset_seconds),
            raw_line,
        )
        rows += [row] * rng.choices([1, 2, 5], [90, 8, 2])[0]
    rng.shuffle(rows)
    return rows
