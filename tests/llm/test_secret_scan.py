"""All credentials, names and addresses in this file are fake test data."""

import random
import re

from tallymill.llm.secret_scan import find_secrets
from tests.llm.conftest import EDGE_CASE_ROWS

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUP0123456789/madeUP0123456789+madeUP"
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def sure_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_match_reference_regex(documents):
    rng = random.Random(2)
    fragments = ["Token", "secret", "API_KEY", "paſsword"]
    fragments += [*"::==  \"'\n😀é", "abc", "0f" * 6, FAKE_ACCESS_KEY]
    rows = [
        *EDGE_CASE_ROWS,
        *[(8, "secret: token: abcdefg"), (9, "f" * 23), (None, FAKE_ACCESS_KEY[:-1])],
        *[(10, f"😀 {FAKE_ACCESS_KEY}")] * 2,
        (11, f"token={'ab' * 12} " * 3000),
        *[(100 + n, "".join(rng.choices(fragments, k=80))) for n in range(300)],
    ]
    actual = [
        (
            row.doc_id,
            [(span.kind, span.start, span.end) for span in row.spans if not span.weak],
        )
        for row in find_secrets(documents(rows)).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((row[0], sure_spans(row[1])) for row in rows), key=str
    )


def test_weak_matches_require_nearby_complementary_match_in_same_scope(documents):
    cases = {
        FAKE_SECRET_KEY: [],
        "user=kim at https://db.example": [],
        f"{FAKE_SECRET_KEY} pwd=made-up": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": ["access", "random"],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_KEY}": ["access", "random"],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_SECRET_KEY}{' ' * 160}{FAKE_ACCESS_KEY}": ["random", "access"],
        f"{FAKE_SECRET_KEY}{' ' * 161}{FAKE_ACCESS_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}\r\n \r\n{FAKE_SECRET_KEY}": ["access"],
        "[a]\nuser = kim\n[b]\npwd = made-up": [],
        "[a]\nhost = db.example\nuser = kim\npwd = made-up": [
            "endpoint",
            "account",
            "passphrase",
        ],
        "mysql://kim:made-up@db.example/shop": ["endpoint", "passphrase"],
        "see https://docs.example and token=made-up": ["endpoint", "assign"],
    }
    actual = find_secrets(documents(list(enumerate(cases)))).orderBy("doc_id").collect()
    assert {
        text: [span.kind for span in row.spans] for text, row in zip(cases, actual)
    } == cases
    assert actual[3].spans[1].asDict() == {
        "start": 21,
        "end": 61,
        "kind": "random",
        "weak": True,
    }
