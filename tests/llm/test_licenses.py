"""License notices in texts."""

from rigwatch.llm.license_texts import TEXTS
from rigwatch.llm.licenses import NOTICES, find_licenses


def test_whole_changed_and_absent_notices(spark):
    rows = [(i, "ñandú é " * 5 + body + " more words", name) for i, (name, body) in enumerate(NOTICES.items())]
    rows += [
        (90, "x " * 20000 + "This work IS licensed under the\nGNU General Public License version 3, he said", "GPL-3.0"),
        (91, "This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        (92, "licensed under the bridge, released under the stars, all rights of passage", None),
        (93, None, None),
        (94, "", None),
        (None, NOTICES["MIT"] * 1, "MIT"),
    ]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert sorted((r.doc_id or -1, r.license) for r in found) == sorted((i or (0 if i == 0 else -1), n) if i != 0 else (-1, n) for i, _, n in rows if n)
    texts = {i: t for i, t, _ in rows}
    for r in found:
        if r.doc_id is not None and r.doc_id < 90:
            assert r.coverage == 1 and texts[r.doc_id][r.start : r.end] == NOTICES[r.license]


def test_two_notices_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, NOTICES["MIT"] + " " + NOTICES["proprietary"])], "doc_id long, text string")
    assert [(r.license, r.start, r.end) for r in find_licenses(docs).orderBy("start").collect()] == [("MIT", 0, 31), ("proprietary", 32, 52)]
    assert find_licenses(docs.limit(0)).count() == 0


def test_full_texts_and_commented_file_headers(spark):
    rows = []
    for name, texts in TEXTS.items():
        for text in texts:
            words = text.split()
            lines = [" ".join(words[i : i + 12]) for i in range(0, len(words), 12)]
            rows += [(len(rows), "some code " + text + " more code", name), (len(rows) + 1, "/*\n * " + "\n * ".join(lines) + "\n */", name)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(docs).collect()) == [(i, name) for i, _, name in rows]


def test_the_words_that_name_license_and_version_count(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 7.": [],
        "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
        "Licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "Released under the Foo License.": [],
        "Released under the ISC License.": ["ISC"],
    }
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[r.license for r in found if r.doc_id == i] for i in range(len(texts))] == list(texts.values())
