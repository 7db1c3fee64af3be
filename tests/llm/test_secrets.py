import hashlib
import json
import re
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm import queries, secrets
from shelfledger.llm.trigrams import (
    MATCH_ALL,
    TrigramIndex,
    build_trigram_query,
    find_required_run,
)
from tests.llm.support import create_df, sorted_rows, prose, ragged

# All credentials in this module are synthetic test data.
HEX = "0123456789abcdef" * 2
TEXTS = [
    *(
        None,
        "",
        "ab",
        "a password is nothing to assign",
        f'🙂é API_KEY\' = "{HEX}" and {HEX[1:]}',
    ),
    *(
        "token=1234567",
        "Token: 12345678",
        "token=secret = abcdefgh12",
        "ſecret=abcdefgh toKen=abcdefgh",
    ),
    *(
        "AKIA" + "X" * 11,
        "xAKIA" + "X" * 12,
        "akia" + "x" * 16,
        "pass",
        "word=abcdefghij",
    ),
    f"ghp_{'x' * 36} xoxb-{'0' * 12} sk_live_{'x' * 20} postgres://someone:made-up@example.org",
    f"-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}",
    f"{prose(1, 90_000)} passwd=at-the-very-end",
]


def full_scan(text, rules=secrets.RULES):
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def test_indexed_search_matches_full_scan(spark):
    rows = [*enumerate(TEXTS), (4, TEXTS[4]), (None, HEX)]
    actual = [
        (doc_id, [*map(tuple, spans)])
        for doc_id, spans in secrets.find_secrets(create_df(spark, rows)).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, full_scan(text)) for doc_id, text in rows
    )
    assert dict(actual)[4] == [("assign", 3, 47), ("hex", 15, 47)]
    assert {doc_id for doc_id, spans in actual if spans} == {4, 6, 10, 14, 15, 16, None}
    assert {span[0] for _, spans in actual for span in spans} == {
        rule.kind for rule in secrets.RULES
    }


def test_redaction_replaces_overlapping_spans_once(spark):
    docs_df = create_df(
        spark,
        [
            (1, f"é token={HEX}x, {HEX} 🙂"),
            (2, None),
            (3, ""),
            (4, "clean"),
            (None, HEX),
        ],
    )
    redacted_df = secrets.redact_secrets(docs_df, placeholder="#")
    assert redacted_df.dtypes == docs_df.dtypes
    assert dict(redacted_df.select("doc_id", "text").collect()) == {
        1: "é #, # 🙂",
        2: None,
        3: "",
        4: "clean",
        None: "#",
    }


def test_private_keys_are_fully_redacted(spark):
    begin_marker = "-----BEGIN RSA PRIVATE KEY-----\n"
    end_marker = "\n-----END RSA PRIVATE KEY-----"
    body = ("bWFk/SB1" * 8 + "\n") * 3 + "cA=="
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A\n\n"
    keys = [
        begin_marker + header + body + footer
        for header, footer in product(("", headers), ("", end_marker))
    ]
    texts = [f"key:\n{key}\nThe text goes on." for key in keys] + [
        json.dumps({"key": key, "n": 1}) for key in keys
    ]
    texts.append(f"{begin_marker}is how it starts")
    redacted_df = secrets.redact_secrets(
        create_df(spark, list(enumerate(texts))), placeholder="#"
    )
    expected = (
        ["key:\n#\nThe text goes on."] * 4
        + ['{"key": "#", "n": 1}'] * 4
        + ["#\nis how it starts"]
    )
    assert [row.text for row in sorted(redacted_df.collect())] == expected


def test_persisted_index_supports_new_rules(spark, tmp_path):
    secrets.build_index(
        create_df(spark, [(1, "pin 1234"), (2, "no pin")])
    ).write.parquet(f"{tmp_path}/index")
    result_df = secrets.search_index(
        spark.read.parquet(f"{tmp_path}/index"), [secrets.Rule("pin", r"pin \d{4}")]
    )
    assert sorted_rows(
        result_df.selectExpr("row.doc_id", "inline(spans)").collect()
    ) == [(1, "pin", 0, 8)]


def test_empty_input_returns_no_rows(spark):
    assert secrets.find_secrets(create_df(spark, [])).collect() == []


def test_trigram_query_contains_required_trigrams():
    assert build_trigram_query(r"AKIA[A-Z0-9]+") == ("and", {b"aki", b"kia"})
    assert build_trigram_query(r"abc.*(def|ghi)") == (
        "and",
        {b"abc", ("or", frozenset({b"def", b"ghi"}))},
    )
    assert build_trigram_query(r"ab_?c") == (
        "or",
        {b"abc", ("and", frozenset({b"ab_", b"b_c"}))},
    )
    assert (
        build_trigram_query(r"abc|x")
        == build_trigram_query(r"(abc)*")
        == build_trigram_query(r"[^a]bc")
        == MATCH_ALL
    )
    assert [
        rule.kind
        for rule in secrets.RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_posting_lists_filter_candidates():
    index = TrigramIndex.of(
        ragged([b"a TOKEN", b"tok", b"en", b"", b"ken oke tok", b"plain"])
    )
    assert index.search(build_trigram_query(secrets.RULES[0].pattern)).tolist() == [
        0,
        4,
    ]


SHORT_TEXTS = [
    "".join(letters) for length in range(7) for letters in product("aBé", repeat=length)
]
SHORT_INDEX = TrigramIndex.of(ragged([text.encode() for text in SHORT_TEXTS]))
REGEX_TEMPLATES = "{}{} (?:{}|{}) (?:{})?{} ({})+{} {}(?:{})* (?:{}){{2}}{} (?:{}){{1,2}}{} (?i:{}){} (?!{}){}".split()
patterns = st.recursive(
    st.sampled_from(
        ["a", "B", "b", "é", "aB", "aaB", "[aB]", "[^a]", "[A-C]", ".", r"\b", "^"]
    ),
    lambda children: st.builds(
        str.format, st.sampled_from(REGEX_TEMPLATES), children, children
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=400)
@given(patterns)
def test_trigram_filter_has_no_false_negatives(pattern):
    matching_ids = {
        text_id
        for text_id, text in enumerate(SHORT_TEXTS)
        if re.search(pattern, text, re.ASCII)
    }
    assert matching_ids <= set(
        SHORT_INDEX.search(build_trigram_query(pattern)).tolist()
    )


def test_query_matches_full_scan(spark, test_data):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for doc_id, text in (
        queries.table(spark, f"{test_data}/sf0.01", "documents")
        .select("doc_id", "text")
        .collect()
    ):
        base_spans = full_scan(text, secrets.BASE_RULES)
        counts = [
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
                format_spans(full_scan(text)),
            )
        )
    assert sorted_rows(
        queries.secret_spans(spark, f"{test_data}/sf0.01").collect()
    ) == sorted_rows(expected)


def test_rule_without_trigrams_scans_only_texts_with_required_run(monkeypatch):
    # The hexadecimal strings are synthetic test data.
    texts = ["plain words", "é" + "ab" * 16, "a" * 31, "1" * 31, None]
    scanned_texts = []
    [rule] = [rule for rule in secrets.RULES if rule.kind == "hex"]
    regex_spy = SimpleNamespace(
        finditer=lambda text: scanned_texts.append(text)
        or re.finditer(rule.pattern, text)
    )
    monkeypatch.setattr(
        secrets, "re", SimpleNamespace(ASCII=re.ASCII, compile=lambda *_: regex_spy)
    )
    segments = secrets._index_segments(
        [pa.record_batch({"text": texts, "row": [{"text": text} for text in texts]})]
    )
    [result_batch] = secrets._search_segments(
        segments,
        [rule],
        [build_trigram_query(rule.pattern)],
        [find_required_run(rule.pattern)],
        "x",
    )
    assert scanned_texts == [texts[1]]
    assert result_batch["redacted"].to_pylist() == [None, "éx", None, None, None]


@pytest.mark.parametrize(
    "pattern",
    [
        "(?i)[ab]{3}",
        "A{2,}b",
        "a{3}|b",
        "(a{3})?b",
        "(?:ab?){3}",
        "[^a]{3}",
        "[aé]{2}",
        "(?:a|){3}",
        "b*?",
    ],
)
def test_required_run_filter_has_no_false_negatives(pattern):
    required_run = find_required_run(pattern)
    for text in map("".join, product("aAbé ", repeat=4)):
        assert required_run.occurs_in(
            np.frombuffer(text.encode(), np.uint8)
        ) or not re.search(pattern, text, re.ASCII)
