"""Small edge-case tables covering nulls, duplicates, ties, cycles, hot keys and malformed text.

All names, model replies, SQL statements and chat messages are synthetic.
"""

import random
import re
import zlib
from datetime import date
from decimal import Decimal

from tests.support import at

NAN, INFINITY = float("nan"), float("inf")
NO_BREAK = "\N{NO-BREAK SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"

BRANDS = [
    "Velmo",
    "Velmora",
    "Quistrand",
    "Orbek",
    "Tarnwick",
    "Straße",
    "Café",
    "7Hills",
]
INDUSTRIES = ["Freight", "Freight Lines", "Dairy and Bakery Holdings", "Optics", ""]
LEGAL_FORMS = ["LLC", "Inc.", "S.p.A.", "Co", ""]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "\t",
        "X",
        " x ",
        "PAY",
        "PAY PAY APP",
        "K.K.K",
        "12-34.5",
        "1.2.3-4.5",
    ),
    *(
        "1234567ABC",
        "123456ABCD",
        "Ромашка",
        "#B7 Velmo, Inc.",
        " 12 Orbek",
        "12 34 Orbek",
    ),
    *(
        "CAFÉPAY",
        "ORBEK_PAY",
        "\tOrbek Optics",
        f"{NO_BREAK}Orbek Optics{NO_BREAK}",
        "Vel",
    ),
    *(
        'O\'Brek "Q" [1] | 2',
        "Invalid",
        "No Clear Match",
        "Orbek 💸",
        "Tarnwick Optics " * 130,
    ),
]
BANDED_REPLIES = [
    *(None, "", "no idea", "MATCHED_NAME: {0}\nEXPLANATION: same brand\nmore"),
    *(
        "MATCHED_NAME: **[{0}]** \r\nEXPLANATION:  x ",
        "MATCHED_NAME:\nEXPLANATION: blank",
    ),
    *(
        "MATCHED_NAME: Invalid\nEXPLANATION: none",
        "MATCHED_NAME:\t invalid \nEXPLANATION:",
    ),
    *(f"EXPLANATION: a\x85b MATCHED_NAME: {{0}}{LINE_SEPARATOR}c", "matched_name: {0}"),
]
TAGGED_REPLIES = [
    *(
        None,
        "",
        "no idea",
        "[MATCH]: {0} | [REASON]: same brand \nmore",
        "[MATCH]: {0}\nmore",
    ),
    *(
        '[MATCH]: **"{0}\'s"** | [REASON]:\n next',
        "[MATCH]: unmatched | [REASON]: none",
    ),
    *(
        "[MATCH]: | [REASON]: blank",
        "[MATCH]:| [MATCH]: X",
        "[MATCH]: ?! | [REASON]: 42",
    ),
]
LOCATIONS = [None, "", "?", "Elm", " elm ", "Port Elm", "PORT-ELM", "Weißbach", "Port"]
CUSTOMER_TABLE = "spark_catalog.data_layer.customer_metrics"
TABLES = [
    CUSTOMER_TABLE,
    "hub.sales.invoices",
    "Hub.Sales.Fees",
    "hub.sales.fees_backup",
    "notes",
]
TABLE_PURPOSES = [
    None,
    "",
    "Customers by location.",
    "Invoices and fees.",
    "Invoices and fees.",
]
BUSINESS_RULES = [
    "CHURNED have status_code = 0. status_code=1 is ACTIVE. GONE: status_code =0. LOST x = 1",
    "OK VOID_ROWS VOID rows have stage=-1 or stage = 2. HUGE id = 1234567890. NEW a = 1b, c = 07",
    *(None, "", "Nothing is STATED. x = 1."),
]
QUESTIONS = [
    *(None, "", "?", "quit ", "Exit", "How many churned customers are in Port Elm?"),
    *(
        "HOW  MANY gone or active customers, in weißbach",
        "how many invoices are void",
        "fees",
    ),
]
TOOL_OUTPUTS = [
    *(
        None,
        "",
        "n\n4",
        "The query returned no results.",
        "```sql\nSELECT 1\n```",
        "exit",
    ),
    "SQL Execution Error: [TABLE_OR_VIEW_NOT_FOUND] customers",
]
STATEMENTS = [
    *(None, "", "```sql```", f"```sql\nSELECT * FROM {CUSTOMER_TABLE}\n```{NO_BREAK}"),
    "```SQL select 1 from `hub`.`sales`.`FEES` JOIN\nnotes join a..b```",
    *(
        "SELECT valid_from x FROM FROM hub.sales.guess",
        "``````sql`SELECT 1 FROM (SELECT 2)",
    ),
]


def generate_edge_case_tables(seed):
    """Generate rows for every table, sampling from small value pools to force collisions."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_legal_name():
        return " ".join(
            filter(None, [choice(BRANDS), choice(INDUSTRIES), choice(LEGAL_FORMS)])
        )

    def make_name_variant(name):
        typo_index = rng.randrange(len(name))
        return choice(
            [
                name,
                name.upper(),
                f"#A1 {name}",
                f"{name} PAYROLL",
                name[:typo_index] + name[typo_index + 1 :],
            ]
        )

    def make_timestamp():
        return at(
            days=choice([0, 30, 58, 59, 70]), seconds=choice([0, 0.000001, 86_399])
        )

    def add_duplicates(rows):
        return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    def make_change_feed(keys, make_values, count):
        def make_change(change_id):
            operation = choice(["insert", "update", "update", "delete"])
            return (
                change_id,
                make_timestamp(),
                operation,
                choice(keys),
                *(() if operation == "delete" else make_values()),
            )

        return add_duplicates([make_change(change_id) for change_id in range(count)])

    master_names = (
        [make_legal_name() for _ in range(40)]
        + EDGE_CASE_NAMES
        + ["Orbek Optics LLC"] * 30
    )
    rng.shuffle(master_names)
    entity_ids = list(range(len(master_names)))
    parent_overrides = {0: 1, 1: 2, 2: 0, 3: 2, 4: 4, 5: 999} | {
        n: n - 1 for n in range(6, 45)
    }
    name_variants = [
        make_name_variant(name) for name in master_names * 2 if name
    ] + EDGE_CASE_NAMES

    def make_entity(name):
        invalid_vectors = [None, [0.0] * 64, [1.0] * 63]
        invalid_vectors += [
            [invalid_value] + [1.0] * 63 for invalid_value in (None, NAN, INFINITY)
        ]
        return (
            name,
            choice([None, 7, choice(entity_ids)]),
            choice([fake_embedding(name)] * 20 + invalid_vectors),
        )

    def make_payments(count):
        amounts = [None, Decimal("-5.25"), Decimal("999999999999.99")]
        rows = [
            (
                choice([None, 1, *range(count // 2)]),
                choice(
                    [choice(name_variants), choice(name_variants), "ORBEK OPTICS LLC"]
                ),
                choice([None, "CCD"]),
                choice(amounts),
                choice([None, make_timestamp(), make_timestamp()]),
                make_timestamp(),
            )
            for _ in range(count)
        ]
        return add_duplicates(rows)

    def make_customer_profile():
        spend = choice([None, NAN, INFINITY, -3.5, 10.25])
        login_date = choice(
            [None, date(2025, 6, 1), date(2026, 1, 31), date(2026, 2, 28)]
        )
        return (
            choice(name_variants),
            choice(LOCATIONS),
            choice([None, 0, 0, 1, 1, 2, 9]),
            spend,
            login_date,
        )

    def make_reply(reply_id):
        if reply_id % 2:
            style = "banded"
            key = choice(normalized_keys)
            template = choice(BANDED_REPLIES)
        else:
            style = "tagged"
            key = choice(cleaned_keys)
            template = choice(TAGGED_REPLIES)
        return (
            reply_id,
            style,
            key,
            template and template.format(choice([key, make_legal_name()])),
            make_timestamp(),
        )

    def make_message(message_id):
        role = choice(["user", "assistant", "assistant", "tool"])
        call_ids = [None, "a", "b"]
        tool_calls = [
            (
                choice(call_ids),
                choice(["run_sql", "run_sql", "schema_search", None]),
                choice(STATEMENTS),
            )
            for _ in range(choice([0, 1, 3]))
        ]
        return (
            message_id,
            choice([0, choice(range(40))]),
            at(
                days=choice([1, 60]), seconds=choice([0, 1, 300, 300.000001, 301, 5000])
            ),
            role,
            choice(QUESTIONS if role == "user" else TOOL_OUTPUTS),
            (
                choice([None, tool_calls, [None, *tool_calls]])
                if role == "assistant"
                else None
            ),
            choice(call_ids),
        )

    distinct_names = sorted(set(filter(None, name_variants)))
    normalized_keys = [
        re.sub(r"(?a)[^\w\s]", "", name.upper()).strip(" ") for name in distinct_names
    ]
    cleaned_keys = [
        re.sub(r" Llc$", "", name.upper().title()) for name in distinct_names
    ]
    search_keys = sorted({*normalized_keys, *cleaned_keys, *BRANDS})
    descriptions = {
        " ".join(filter(None, parts))
        for parts in zip(TABLE_PURPOSES[::-1], BUSINESS_RULES)
    }
    descriptions = sorted(
        descriptions
        | {part.strip() for text in BUSINESS_RULES[:2] for part in text.split(".")}
    )
    entities = [
        (entity_id, *make_entity(name))
        for entity_id, name in zip(entity_ids, master_names)
    ]
    return {
        "ach_originations": make_payments(500),
        "ach_receipts": make_payments(200),
        "entity_master": [
            (n, name, parent_overrides.get(n, parent_id), vector)
            for n, name, parent_id, vector in entities
        ],
        "entity_changes": make_change_feed(
            [*entity_ids[::3], 999, 1000], lambda: make_entity(make_legal_name()), 60
        ),
        "name_vectors": add_duplicates(
            [(text, make_entity(text)[2]) for text in search_keys]
        ),
        "model_replies": add_duplicates(
            [make_reply(reply_id) for reply_id in range(600)]
        ),
        "match_reviews": [
            (
                n,
                choice(name_variants[::8]),
                choice([*entity_ids[:12], 999]),
                choice([None, True, False]),
                make_timestamp(),
            )
            for n in range(400)
        ],
        "customer_metrics": add_duplicates(
            [(customer_id, *make_customer_profile()) for customer_id in range(150)]
        ),
        "customer_changes": make_change_feed(
            [0] * 20 + list(range(120, 170)), make_customer_profile, 200
        ),
        "table_descriptions": add_duplicates(
            list(zip(TABLES, TABLE_PURPOSES[::-1], BUSINESS_RULES))
        ),
        "description_changes": make_change_feed(
            [*TABLES[1:], "é.b.c"],
            lambda: (choice(TABLE_PURPOSES), choice(BUSINESS_RULES)),
            9,
        ),
        "chat_messages": add_duplicates(
            [make_message(message_id) for message_id in range(600)]
        ),
        "question_vectors": add_duplicates(
            [(text, make_entity(text)[2]) for text in QUESTIONS[1:-1]]
        ),
        "description_vectors": [(text, fake_embedding(text)) for text in descriptions],
        "catalog_rows": add_duplicates(
            [
                (
                    n,
                    choice([*TABLES[:3], "a.b.c"]),
                    *(choice([None, -1, 0]) for _ in range(n % 3)),
                )
                for n in range(60)
            ]
            + [(60, "notes")]
        ),
    }


def fake_embedding(text):
    """Hash character trigrams into a 64-dimensional vector, so similar spellings get similar vectors."""
    vector = [0.0] * 64
    upper_text = (text or "").upper()
    for start in range(len(upper_text)):
        trigram_hash = zlib.crc32(upper_text[start : start + 3].encode())
        vector[trigram_hash % 64] += trigram_hash % 1009 / 500 - 1
    return vector
