"""Tests for PII detection.

Patterns are checked against plain regexes, and the tagger against brute force and held-out data.
"""

import random
import re
import subprocess
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from glyphmeans.llm import crf, jobs
from glyphmeans.llm.batches import broadcast_model
from glyphmeans.llm.personal_data import find_personal_data, redact, train_tagger
from tests.llm.made_up import EDGE_CASE_ROWS, make_dataframe, sort_rows, generate_text

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# All addresses, names and numbers in this file are synthetic test data.
PII_FORMATS = [
    ("phone", "(999) 999-9999"),
    ("phone", "999.999.9999"),
    ("email", "kim [at] example [dot] org"),
    ("name", "Dr. Ardel Monvik"),
    *(
        (None, non_pii)
        for non_pii in ("9999-99-99", "(999)", "9.99", "[sic]", "Sunday")
    ),
]


def generate_examples(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        kind, template = rng.choice(PII_FORMATS)
        value = re.sub("9", lambda _: rng.choice("0123456789"), template)
        prefix, suffix = (generate_text(rng, rng.randrange(8), 4) for _ in range(2))
        start = len(prefix) + 1
        yield f"{prefix} {value} {suffix}", (
            [(kind, start, start + len(value))] if kind else []
        )


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [
        (None, [("name", 0, 1)]),
        ("", None),
        ("x", [None, (None, 0, 1), ("name", 5, 9)]),
    ]
    return make_dataframe(
        spark,
        [*generate_examples(0, 800), *edge_cases],
        LABELLED_SCHEMA.replace("spans", "given"),
    ).selectExpr("text", "given AS spans")


@pytest.fixture(scope="module")
def tagger(labelled):
    return train_tagger(labelled)


def find_regex_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(number // 10 + number % 10 for number in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span(), True)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_regexes_regardless_of_tagger_output(spark, tagger):
    rng = random.Random(14)
    parts = [
        "a",
        "b.c",
        "@",
        "_",
        ".",
        ".",
        "1",
        "007",
        "256",
        "1.2",
        "4111 1111",
        "+",
        "-",
        " ",
        "(",
        "🙂",
    ]
    rows = [(i, "".join(rng.choices(parts, k=40))) for i in range(3000)]
    rows += [
        *EDGE_CASE_ROWS,
        (-9, f"{generate_text(rng, 30_000, 30_000)} 4111-1111-1111-1111"),
    ]
    actual = find_personal_data(make_dataframe(spark, rows), tagger).collect()
    pattern_spans = [
        (row.doc_id, [tuple(span) for span in row.spans if span.by_pattern])
        for row in actual
    ]
    assert {span[0] for _, spans in pattern_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert sort_rows(pattern_spans) == sort_rows(
        (doc_id, find_regex_spans(text)) for doc_id, text in rows
    )


def test_tagger_exact_match_accuracy_on_held_out_data(spark, tagger):
    held_out = list(generate_examples(1, 500))
    predictions_df = find_personal_data(
        make_dataframe(spark, [(i, row[0]) for i, row in enumerate(held_out)]), tagger
    )
    is_correct = [
        [span[:3] for span in row.spans] == held_out[row.doc_id][1]
        for row in predictions_df.collect()
    ]
    assert np.mean(is_correct) >= 0.99


def test_tagger_ignores_runs_of_unseen_word_shapes(tagger):
    texts = [
        f"{word} " * 40
        for word in ("unheardofwordshape", "Mixed.lek", "WORD!!", "文字", "|")
    ]
    assert list(tagger.spans(pa.array(texts))) == []


def test_viterbi_and_gradient_match_brute_force():
    texts = ["a 1 B .", "", "x", "7 - 7\nb c"]
    tagger = crf.fit_tagger(["a b"], [[("p", 0, 1), ("q", 2, 3)]], epochs=0)
    rng = np.random.default_rng(0)
    tagger.emission[:] = rng.normal(size=tagger.emission.shape) / 3
    tagger.transition[:] += rng.normal(size=tagger.transition.shape)
    tokens = crf._Tokens(pa.array(texts))
    text_order = np.argsort(tokens.order)
    scores = tagger._scores(tokens.features)[text_order]
    best_tags, marginals = [], []
    for emissions in np.split(scores, [4, 5, 8]):
        paths = np.array(list(product(range(5), repeat=len(emissions))))
        transitions = tagger.transition[np.pad(paths, ((0, 0), (1, 0)))[:, :-1], paths]
        path_weights = np.exp(
            (emissions[np.arange(len(emissions)), paths] + transitions).sum(axis=1)
        )
        best_tags += paths[path_weights.argmax()].tolist()
        marginals.append(
            np.tensordot(path_weights / path_weights.sum(), np.eye(5)[paths], 1)
        )
    tags = tagger._viterbi(tokens)
    assert tags[text_order].tolist() == best_tags
    emission_gradient, _ = crf._gradient(tagger, tokens, tags)
    assert emission_gradient[text_order] == pytest.approx(
        np.eye(5)[best_tags] - np.vstack(marginals), abs=1e-5
    )


def test_redacts_and_reports_personal_data(spark, labelled, tagger):
    docs_df = make_dataframe(
        spark,
        [
            (1, "🙂 ask kim@example.org or ring (555) 010-2233 from 192.0.2.7"),
            (2, None),
        ],
    )
    assert dict(redact(docs_df, tagger).collect()) == {
        1: "🙂 ask <EMAIL> or ring <PHONE> from <IP>",
        2: "",
    }
    report = (
        jobs.personal_data_report(docs_df, labelled)
        .drop("base_sha256")
        .orderBy("doc_id")
        .collect()
    )
    assert report == [
        (1, 1, 1, 0, 0, "email:6:21,phone:30:44,ip:50:59", 1),
        (2, 0, 0, 0, 0, "", 0),
    ]


def test_handles_empty_input_and_long_character_runs(spark):
    untrained_tagger = train_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    assert find_personal_data(make_dataframe(spark, []), untrained_tagger).count() == 0
    long_runs_df = make_dataframe(
        spark,
        [
            (1, "a" * 500_000 + "@"),
            (2, "1" * 500_000 + ".1.1"),
            (3, "9" * 5000 + ".1.1.1"),
        ],
    )
    assert [
        row.spans
        for row in find_personal_data(long_runs_df, untrained_tagger).collect()
    ] == [[], [], []]


def test_broadcast_tagger_unpickles_without_package_installed(spark, tagger):
    script = "import pickle, sys; sys.modules['glyphmeans'] = None; "
    script += "print(*pickle.load(open(sys.argv[1], 'rb')).kinds)"
    broadcast_tagger = broadcast_model(spark, tagger)
    result = subprocess.run(
        [sys.executable, "-c", script, broadcast_tagger._path], capture_output=True
    )
    assert result.stdout.split() == [b"email", b"name", b"phone"], result.stderr
