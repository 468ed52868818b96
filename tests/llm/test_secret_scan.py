"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import random
import re

from tallyrisk.llm.secret_scan import find_secrets, redact_secrets, secrets_by_document
from tests.llm.support import documents
from tests.support import assert_same_rows

# Base secret kind -> (regex, capture group to length-check, minimum length).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
ACCESS_KEY = "AKIA" + "MADEUP12" * 2
VENDOR_TOKEN = "ghp_" + "madeUp12" * 3


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(0)
    parts = [*"  ::=='\"\n😀K", "Token", "ſecret", "API_key", "passwd"]
    parts += ["AKIA", "A1B2C3D4", "0a1b2c3d4e5f"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(400)]
    texts += [None, "", "token: token: abcdef", "token=abcde"]
    texts += ["é token=abcdef " * 20_000, "f" * 10**6]
    rows = [*enumerate(texts), (None, ACCESS_KEY), (1, ACCESS_KEY), (1, ACCESS_KEY)]

    docs_df = documents(spark, rows)
    results = secrets_by_document(docs_df, find_secrets(docs_df)).collect()
    actual = [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.secrets]) for row in results
    ]
    assert_same_rows(
        actual, [(doc_id, reference_spans(text or "")) for doc_id, text in rows]
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark, either_join):
    rows = [(n, f"{ACCESS_KEY} {VENDOR_TOKEN}", f"owner{n % 3}") for n in range(30)]
    rows += [(n, f"{VENDOR_TOKEN}9", "one owner") for n in range(30, 60)]
    rows += [(60, "password=changeme", None)]
    rows += [(61, "secret: k3hq9zt", "a"), (62, "token=k3hq9zt", "b")]
    secrets_df = find_secrets(documents(spark, rows))
    assert_same_rows(
        secrets_df.groupBy("kind", "status", "n_owners", "n_repositories").count(),
        [
            ("access", "copied", 3, 30, 30),
            ("vendor", "live", 1, 30, 30),
            ("assign", "placeholder", 0, 1, 1),
            ("assign", "live", 2, 2, 2),
        ],
    )


def test_redaction_masks_only_secrets(spark):
    dashes, encoded = "-" * 5, "bWFkZSB1cA"
    begin, end = (
        f"{dashes}{marker} PRIVATE KEY{dashes}" for marker in ("BEGIN", "END")
    )
    cases = {
        None: None,
        "": "",
        f'😀 token = "{"0f" * 20}xyz", {ACCESS_KEY}': '😀 token = "#", #',
        f"{ACCESS_KEY} and more": "# and more",
        "db://me:n0tre4l@host": "db://me:#@host",
        f"Bearer eyJ{encoded}.{encoded}.{encoded};": "Bearer #;",
        f"{begin}\n{encoded * 5}\n{end}": f"{begin}\n#{end}",
    }
    docs_df = documents(spark, [(None, text) for text in cases] * 2)
    redacted_df = redact_secrets(docs_df, find_secrets(docs_df), "#")
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df.select("text"), [(text,) for text in cases.values()] * 2
    )
