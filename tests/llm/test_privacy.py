"""Tests for PII detection and sanitisation. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm import identifiers, privacy, queries
from tests.llm.support import CONFLICTING_COLUMNS, create_df, sorted_rows, prose


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_mentions(text):
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def reference_spans(texts, policy):
    """Return the expected spans for each text, recomputing every probability from the full corpus."""

    def tokenize(text):
        return [(m[0].lower(), *m.span()) for m in re.finditer(r"\w+", text)]

    def find_cooccurrences(text):
        words, pairs = tokenize(text), set()
        for kind, start, end in reference_mentions(text):
            before = [w for w in words if w[2] <= start]
            after = [w for w in words if w[1] >= end]
            outside_window = (
                before[: -policy.window_words] + after[policy.window_words :]
            )
            pairs |= {
                ((kind, identifiers.normalize_identifier(kind, text[start:end])), w[0])
                for w in words
                if w not in outside_window
            }
        return pairs

    terms_by_text = {
        text: {term for word, _, _ in tokenize(text) for term in policy.terms(word)}
        for text in texts
    }
    pairs_by_text = {
        text: {
            (entity, term)
            for entity, word in find_cooccurrences(text)
            for term in policy.terms(word)
        }
        for text in texts
    }

    def is_disclosive(entity, term):
        joint_texts = [text for text in texts if (entity, term) in pairs_by_text[text]]
        p_entity = sum(
            any(other_entity == entity for other_entity, _ in pairs_by_text[text])
            for text in texts
        ) / len(texts)
        p_term = sum(term in terms_by_text[text] for text in texts) / len(texts)
        pmi = math.log2(len(joint_texts) / len(texts) / (p_entity * p_term))
        return len(
            set(joint_texts)
        ) >= policy.min_texts and pmi >= policy.max_disclosure * -math.log2(p_entity)

    def find_spans(text):
        context_spans = []
        pairs = find_cooccurrences(text)
        mentions = reference_mentions(text)
        for word, start, end in tokenize(text):
            terms = policy.terms(word)
            is_unsafe = [
                any(
                    is_disclosive(entity, term)
                    for entity, context_word in pairs
                    if context_word == word
                )
                for term in terms
            ]
            if is_unsafe[0] and not any(
                mention_start <= start and end <= mention_end
                for _, mention_start, mention_end in mentions
            ):
                safe_terms = [
                    term
                    for level, term in enumerate(terms)
                    if not any(is_unsafe[level:])
                ]
                context_spans.append(
                    ("generalised", start, end, safe_terms[0])
                    if safe_terms
                    else ("removed", start, end, "[REMOVED]")
                )
        return [(*span, f"[{span[0].upper()}]") for span in mentions] + sorted(
            context_spans
        )

    return [find_spans(text) for text in texts]


def collect_spans(docs_df, policy=privacy.PrivacyPolicy()):
    return sorted_rows(
        (doc_id, [*map(tuple, spans)])
        for doc_id, spans in privacy.find_personal_data(docs_df, policy).collect()
    )


TEXT_FRAGMENTS = [
    *"a@._+- (0é٣",
    "1.2.",
    "255",
    "256",
    "0000",
    "4111 1111 ",
    "1111",
    "x@y.z",
    "+1 555",
    "٣.٣",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_detectors_match_reference_patterns(text):
    assert [
        (kind, *span)
        for kind, detector in identifiers.PII_DETECTORS.items()
        for span in detector(text)
    ] == reference_mentions(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.1.1x", "a@", "+1", "+1 (", "1 ", "@a.", "0."]
)
def test_detectors_run_in_linear_time_on_adversarial_input(unit):
    start_time = time.process_time()
    for detector in identifiers.PII_DETECTORS.values():
        list(detector(unit * 500_000))
    assert time.process_time() - start_time < 5


def test_words_are_generalised_removed_or_kept_by_disclosure_risk(spark):
    disclosive_texts = [
        f"{prose(n, 3)} the Zzyzx of Kowalczyk: Jan.K@example.org, signed Zzyzx"
        for n in range(3)
    ]
    unique_text = "Quux wrote from 10.0.0.1"
    duplicate_texts = ["Frobnitz pays with 4111-1111-1111-1111"] * 5
    clean_texts = [f"the kowal of {prose(n, 20)} signed" for n in range(10, 60)]
    docs_df = create_df(
        spark,
        list(
            enumerate([*disclosive_texts, unique_text, *duplicate_texts, *clean_texts])
        ),
    )
    sanitised_df = privacy.sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns and set(
        sanitised_df.select(CONFLICTING_COLUMNS).distinct().first()
    ) == {"extra"}
    assert [row.text for row in sorted(sanitised_df.collect())] == [
        *(
            f"{prose(n, 3)} the [REMOVED] of kowa*: [EMAIL], signed [REMOVED]"
            for n in range(3)
        ),
        "Quux wrote from [IP]",
        *["Frobnitz pays with [CARD]"] * 5,
        *clean_texts,
    ]
    disclosures = {
        (row.entity, row.term): row.disclosure
        for row in privacy.compute_disclosures(docs_df).collect()
    }
    entity = privacy.entity_id("email", "jan.k@example.org")
    assert disclosures[entity, "zzyzx"] == 1
    assert disclosures[entity, "the"] == pytest.approx(
        math.log(59 / 53) / math.log(59 / 3)
    )


def test_masks_protected_words_and_generalises_to_safe_taxonomy_level(spark):
    taxonomy = {
        "zidovudine": "antiretroviral",
        "antiretroviral": "drug",
        "aspirin": "drug",
        "drug": "drug",
    }
    policy = privacy.PrivacyPolicy(
        protected_words=frozenset({"hiv"}), broader=taxonomy, min_texts=2
    )
    texts = [
        "HIV and zidovudine",
        "Zidovudine and hiv",
        *(f"aspirin and {n}" for n in range(20)),
    ]
    sanitised_rows = sorted(
        privacy.sanitise(create_df(spark, list(enumerate(texts))), policy).collect()
    )
    assert [row.text for row in sanitised_rows] == [
        "[LISTED] and drug",
        "drug and [LISTED]",
        *texts[2:],
    ]


def test_spans_match_reference_implementation(spread, monkeypatch):
    monkeypatch.setattr(privacy, "HELD_TERMS", 10)
    rng = random.Random(3)
    policy = privacy.PrivacyPolicy(max_disclosure=0.71, min_texts=2, window_words=3)
    common_words = prose(0, 150).split()
    entities = [
        "a.b@example.org",
        "A.B@EXAMPLE.ORG",
        "192.0.2.1",
        "+1 (202) 555-0100",
        "+12025550100",
        "é1@a.example",
    ]

    def generate_text(n):
        words = rng.choices(common_words, k=rng.randint(0, 25))
        for entity_index in rng.sample(range(len(entities)), n % 5 // 2 * (n % 2)):
            quasi_identifier = rng.choice(
                [
                    f"{common_words[entity_index]}İx{entity_index}",
                    f"{entity_index}9Straße",
                ]
            )
            words.insert(
                rng.randint(0, len(words)),
                f"{quasi_identifier} {entities[entity_index]}",
            )
        return " ".join(words)

    texts = [*map(generate_text, range(120))]
    texts += texts[:20]
    expected = reference_spans(texts, policy)
    assert {span[0] for spans in expected for span in spans} >= {
        "generalised",
        "removed",
    }
    assert collect_spans(
        create_df(spread, list(enumerate(texts))), policy
    ) == sorted_rows(enumerate(expected))


def test_handles_null_empty_duplicate_and_long_rows(spark):
    long_text = "🙂" + prose(1, 100_000) + " "
    ip_span = ("ip", 0, 7, "[IP]")
    rows = [
        (1, None),
        (2, ""),
        (None, "1.2.3.4"),
        (3, "1.2.3.4"),
        (3, "1.2.3.4"),
        (4, "-@-.-"),
        (5, long_text + "a@b.c"),
    ]
    trailing_span = ("email", len(long_text), len(long_text) + 5, "[EMAIL]")
    expected = [
        (1, []),
        (2, []),
        (None, [ip_span]),
        (3, [ip_span]),
        (3, [ip_span]),
        (4, [("email", 0, 5, "[EMAIL]")]),
        (5, [trailing_span]),
    ]
    assert collect_spans(create_df(spark, rows)) == sorted_rows(expected)
    assert (
        sorted_rows(
            privacy.sanitise(create_df(spark, rows[:2]))
            .select("doc_id", "text")
            .collect()
        )
        == rows[:2]
    )
    assert collect_spans(create_df(spark, [])) == []


def test_entity_present_in_every_text_adds_no_context_spans(spark):
    rows = [(n, f"write to help@example.org {n}") for n in range(5)]
    assert collect_spans(create_df(spark, rows)) == [
        (n, [("email", 9, 25, "[EMAIL]")]) for n in range(5)
    ]


def test_query_reports_reference_mentions_and_no_spans_for_clean_texts(spark, small):
    texts = dict(
        queries.table(spark, small, "documents").select("doc_id", "text").collect()
    )
    report = queries.personal_data_spans(spark, small).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        mentions = reference_mentions(texts[row.doc_id])
        base_spans = ",".join(":".join(map(str, span)) for span in mentions)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in mentions) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row.spans.startswith(base_spans) and bool(row.spans) == bool(base_spans)
