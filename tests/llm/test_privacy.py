"""Tests for redacting direct identifiers and quasi-identifiers. All names, addresses and numbers are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lintel.llm.identifiers import IDENTIFIER_PREFILTER_PATTERN, find_identifiers
from lintel.llm.privacy import PrivacyPolicy, find_personal_data
from tests.llm.corpus import to_multiset

FRAGMENTS = [
    *"a_@.- ()0",
    "+1",
    "255",
    "256",
    "1.2",
    "x@y.z",
    "4111111111111111",
    "555 0100 123",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_identifiers_match_reference_regexes(text):
    rules = REFERENCE_RULES.items()
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules
        for match in re.finditer(pattern, text)
    )
    expected = [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]
    assert list(find_identifiers(text)) == expected
    assert re.search(IDENTIFIER_PREFILTER_PATTERN, text) or not expected


def test_avoids_quadratic_time_on_long_character_runs():
    text = f"{'a' * 300_000} {'1' * 300_000}.1.1.1 {'@' * 300_000} a@b.c"
    assert list(find_identifiers(text)) == [("email", len(text) - 5, len(text))]


def test_generalises_or_redacts_quasi_identifiers(documents):
    topics = ["tea", "rain", "chess", "maps"]
    rows = [
        (n, f"Ask Zorblat of Eastwick, born 1987, on {topic}: jo@example.org")
        for n, topic in enumerate(topics)
    ]
    expected = [
        (n, f"Ask [removed] of county, born 198#, on {topic}: [email]")
        for n, topic in enumerate(topics)
    ]
    clean = [
        (n, f"ask one of westwick, born 1983, on {topics[n % 4]}")
        for n in range(10, 70)
    ]
    clean += [
        (70, None),
        (71, ""),
        (None, "no id"),
        (72, "version 1.2.3.400"),
        (73, "long " * 50_000),
    ]
    clean += [(n, "😀 has tea at noon") for n in range(90, 100)]
    # If an identifier occurs once, or only in duplicate texts, only words that are rare elsewhere are quasi-identifiers.
    for doc_id in (80, 80, 81, 82):
        rows.append((doc_id, "Quillon at 10.0.0.1"))
        expected.append((doc_id, "[removed] at [ip]"))
    rows += [(None, "😀 +1 (555) 010-0199, 4111 1111 1111 1111, has Gout")]
    expected += [(None, "😀 [phone], [card], has [protected]")]

    policy = PrivacyPolicy(
        protected=frozenset({"gout"}),
        broader={"eastwick": "county", "westwick": "county"},
    )
    actual = find_personal_data(documents(rows + clean), policy).collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(
        expected + clean
    )
    spans_by_text = {row.text: row.spans for row in actual}
    assert spans_by_text[expected[0][1]] == [
        ("term", 4, 11),
        ("term", 15, 23),
        ("term", 30, 34),
        ("email", 44, 58),
    ]
    assert spans_by_text[expected[-1][1]] == [
        ("phone", 2, 19),
        ("card", 21, 40),
        ("protected", 46, 50),
    ]


def test_redacts_name_regardless_of_distance_from_email(documents):
    def make_text(name, gap, email):
        return f"{name} {'tea ' * gap}{email}"

    clean = ["tea and rain"] * 200
    texts, expected = [], []
    # The first name never appears near its email address; the second does in only three of ten texts.
    for name, gaps in (
        ("Zorblat", [300, 400]),
        ("Quillon", [1, 2, 3, *range(500, 507)]),
    ):
        texts += [make_text(name, gap, f"{name[0]}@example.org") for gap in gaps]
        expected += [make_text("[removed]", gap, "[email]") for gap in gaps]
    # Occurrences inside the email address itself must not affect whether a name is redacted.
    texts += [
        make_text("Vexmoor" if gap < 2 else "rain", gap, "vexmoor@example.org")
        for gap in range(10)
    ]
    expected += [
        make_text("[removed]" if gap < 2 else "rain", gap, "[email]")
        for gap in range(10)
    ]

    actual = find_personal_data(documents(list(enumerate(texts + clean)))).collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(
        enumerate(expected + clean)
    )


def test_redacts_terms_linked_to_single_text_identifier_by_default(documents):
    clean = [(n, "ask at noon") for n in range(2, 50)]
    docs_df = documents(
        [
            (0, "ask Zorblat at jo@example.org"),
            *[(1, "Quillon at 10.0.0.1")] * 2,
            *clean,
        ]
    )

    def collect_redacted(policy):
        return to_multiset(
            (row.doc_id, row.text)
            for row in find_personal_data(docs_df, policy).collect()
            if row.spans
        )

    assert collect_redacted(PrivacyPolicy()) == to_multiset(
        [(0, "ask [removed] at [email]"), *[(1, "[removed] at [ip]")] * 2]
    )
    assert collect_redacted(PrivacyPolicy(min_texts=2)) == to_multiset(
        [(0, "ask Zorblat at [email]"), *[(1, "Quillon at [ip]")] * 2]
    )
