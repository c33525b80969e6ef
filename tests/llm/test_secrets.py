"""Secrets in texts. All credentials here are made up for the test."""

import math
import random
import re
import time
from collections import Counter

import pytest

from rigwatch.llm.secrets import find_secrets, known_secrets, mask_secrets, random_strings, window_entropy

KEY = "AKIA" + "Q7Z2" * 4  # made up
HEX = "0f3a9c" * 5  # made up
RANDOM = "gT7xQ2vLp9ZsK4mWc8RbN1yHd6Jf"  # made up
LETTERS = "gTkxQavLpeZsKmWcoRbNuyHdiJ"  # made up
SHORT = "h4Gz0PqL7tYw2VnX9cRb"  # made up


def test_incremental_entropy_equals_counting():
    text = "".join(random.Random(1).choices("abcdef0123", k=200)) + "c" * 50
    for i, bits in enumerate(window_entropy(text, 24)):
        counts = Counter(text[i : i + 24]).values()
        assert bits == pytest.approx(-sum(n / 24 * math.log2(n / 24) for n in counts))


def test_spans_and_masks(spark):
    texts = {
        "ñ PassWord = \"hunter22\" x": [("assign", 2, 22)],
        "token: short": [],
        "api_key:'" + HEX + "'": [("assign", 0, 39), ("hex", 9, 39)],
        f"see {KEY}, {KEY[:19]}": [("access", 4, 24)],
        f"a {RANDOM} b": [("entropy", 2, 30)],
        "id 123e4567-e89b-12d3-a456-426614174000 on 2024-01-01T00:00:00Z-2024-01-01": [],
        "thenationthereinwasthestation2024 src/main/resources/version/2024/notes": [],
        "ſecret=abcdefgh": [],
        f"{LETTERS} {SHORT}": [("entropy", 0, 26), ("entropy", 27, 47)],
        "getApplicationContextFactory https://files/public_html/index internationalizations": [],
        "word " * 30000: [],
    }
    rows = [(i, t, "an older column") for i, t in enumerate([None, "", *texts])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = {r.text: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert got == {None: [], "": [], **texts}
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    by_id = {r.doc_id: r.text for r in masked.collect()}
    assert by_id[0] is None and by_id[4] == "[secret]'" and by_id[6] == "a [secret] b" and by_id[12] == "word " * 30000


def test_masking_needs_one_python_worker_for_each_task(spark):
    docs = spark.createDataFrame([(1, f"a {RANDOM} b")], "doc_id long, text string")
    plan = mask_secrets(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_many_findings_in_one_text():
    text = " ".join(f"{HEX}{i:06x} {RANDOM}" for i in range(50_000))
    known = known_secrets(text)
    began = time.process_time()
    assert len(known) == len(random_strings(text, known, re.compile(r"(?!)"))) == 50_000
    assert time.process_time() - began < 30
