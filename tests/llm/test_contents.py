"""Benchmark passages, licences and personal data. All texts, numbers and secrets are made up for the tests."""

import pkgutil
import random
import re

from quarry.llm.contamination import contaminated, drop_contaminated
from quarry.llm.licenses import HEADERS, TEXTS, license_scan
from quarry.llm.pseudonyms import pseudonymise


def test_passages_are_found_where_they_are(spark):
    rnd = random.Random(8)
    word = lambda: f"w{rnd.randrange(10**6)}"
    items = [" ".join(word() for _ in range(n)) for n in (20, 45, 60)]
    filler = lambda n: " ".join(word() for _ in range(n))
    edited = items[2].split()
    edited[30] = "other"
    texts = [f"{filler(50)} {items[0].upper()}. {filler(9)}", items[1].replace(" ", ",\n"), f"{filler(300)} {' '.join(edited)}",
             " ".join(items[1].split()[:20]), filler(200), None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    benchmark = spark.createDataFrame([*enumerate(items), (7, items[0]), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contaminated(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2)}
    assert found[0, 0].start == 50 and found[0, 0].similarity == 1.0
    assert abs(found[2, 2].similarity - 51 / 61) < 1e-9 and found[2, 2].start == 300
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert contaminated(docs, benchmark.limit(0)).count() == contaminated(docs.limit(0), benchmark).count() == 0


def test_edited_items_with_a_shared_passage_are_found(spark):
    rnd = random.Random(3)
    passage = [f"w{rnd.randrange(10**6)}" for _ in range(55)]
    items = [" ".join(passage + [f"q{i}{k}" for k in range(5)]) for i in range(5)]
    edited = items[2].split()
    edited[25] = "other"
    docs = spark.createDataFrame([(1, "before it " + " ".join(edited))], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert 2 in {r.item_id for r in contaminated(docs, benchmark).collect()}


def test_short_and_unspaced_items_are_found_inside_texts(spark):
    docs = spark.createDataFrame([(1, "We ask: who wrote Hamlet? Nobody knows."), (2, "前面的文字。水在标准大气压下多少度沸腾？后面的文字"),
                                  (3, "who wrote it"), (4, "Who wrote Hamlet"), (5, "答案是什么呢")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "Who wrote Hamlet?"), (1, "水在标准大气压下多少度沸腾？"), (2, "什么")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.similarity) for r in contaminated(docs, benchmark).collect()}
    assert found == {(1, 0, 2, 1.0), (2, 1, 5, 1.0), (4, 0, 0, 1.0), (5, 2, 3, 1.0)}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {1, 3, 4, 5}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark, min_words=1).collect()} == {3}


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "text\nAll rights reserved."), ("a/b/y.py", None),
             ("a/c/COPYING.txt", "Licensed under the Apache License, Version 2.0."), ("a/c/d/z.py", "own text"), ("q/w.py", ""),
             (None, "Released under the MIT License")]
    rows = {r.path: (r.license, r.found_in) for r in license_scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows["a/b/x.py"] == ("LicenseRef-All-Rights-Reserved", "a/b/x.py")
    assert rows["a/b/y.py"] == ("MIT", "a") and rows["a/c/d/z.py"] == ("Apache-2.0", "a/c")
    assert rows["q/w.py"] == (None, None) and len(rows) == len(files)


def test_whole_licences_headers_titles_and_tags(spark):
    text = {name: pkgutil.get_data("quarry.llm", f"license_texts/{name}.txt").decode() for name in TEXTS}
    owner = "Copyright (c) 2020 Foo Inc. All rights reserved.\n"
    comment = lambda t: "".join(f" * {line}\n" for line in t.split("\n"))
    files = {f"{name}/LICENSE": (owner + t, name) for name, t in text.items()} | {
        "MIT/src/a.py": ("x = 1", "MIT"),
        "b.c": ("/*\n * Sorts numbers.\n" + comment(owner + text["BSD-3-Clause"]) + " */\nint x;", "BSD-3-Clause"),
        "c.c": (comment(owner + HEADERS["GPL-2.0-or-later"]) + "int x;", "GPL-2.0-or-later"),
        "d.js": (comment(HEADERS["MPL-2.0"]) + "let x;", "MPL-2.0"),
        "e.py": ("# SPDX-License-Identifier: MIT OR Apache-2.0\n" + owner, "MIT OR Apache-2.0"),
        "f.md": ("MIT License", "MIT"), "g.md": ("Mozilla Public License Version 2.0", "MPL-2.0"),
        "h.md": ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"), "i.py": (owner, "LicenseRef-All-Rights-Reserved"),
        "j.py": ("The driving license and the permission slip are on the table.", None),
    }
    rows = license_scan(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")).collect()
    assert {r.path: r.license for r in rows} == {p: name for p, (_, name) in files.items()}


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    cards = ["4111111111111111", "4012888888881881", "5555555555554444"]
    texts = [f"pay {c} now" for c in cards] + [f"again {cards[0]}", "bad 4111111111111112", "born 2001-02-28 not 2001-02-30",
             "at 10.2.3.4, 999.1.1.1", "+1 (555) 010-9999 x", "me@mail.example.com password=abc123", None, ""]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = [r for r in pseudonymise(docs, "key").orderBy("doc_id").collect()]
    new = [r.text.split()[1] for r in rows[:4]]
    assert new[0] == new[3] and len(set(new)) == 3 and not set(new) & set(cards)
    for number in new:
        digits = [int(d) for d in number]
        assert len(digits) == 16 and sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(digits)) % 10 == 0
    assert rows[4].text == texts[4] and rows[4].values_replaced == 0
    assert rows[5].text.endswith("not 2001-02-30") and "2001-02-28" not in rows[5].text
    assert rows[6].text.endswith("999.1.1.1") and "10.2.3.4" not in rows[6].text
    assert rows[7].text[:4] == "+1 (" and "010-9999" not in rows[7].text
    assert "me@" not in rows[8].text and "abc123" not in rows[8].text and rows[8].values_replaced == 2
    assert rows[9].text is None and rows[10].text == ""
    assert pseudonymise(docs, "other key").where("doc_id = 0").first().text != rows[0].text


def test_other_forms_of_dates_phones_and_accounts_are_replaced(spark):
    values = ["2001-02-28T09:30:00Z", "2001/02/28", "28-02-2001", "+44 20 7946 0958", "+33 6 12 34 56 78", "+49 30 901820", "5550109999",
              "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "GB82WEST12345698765432"]
    wrong = ["GB83 WEST 1234 5698 7654 32", "2001/02/30", "2001-02-28T29:30"]
    docs = spark.createDataFrame([(i, f"see {v} then") for i, v in enumerate(values + wrong)], "doc_id long, text string")
    new = [r.text[4:-5] for r in pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert new[len(values):] == wrong
    for old, other in zip(values, new):
        assert other != old and re.sub(r"\d", "0", other) == re.sub(r"\d", "0", old)
    assert new[0][:10].replace("-", "/") == new[1] == "/".join(reversed(new[2].split("-"))) and new[0][11:16] != "09:30"
    assert [n[:3] for n in new[3:6]] == ["+44", "+33", "+49"] and new[7].replace(" ", "") == new[9]
    for account in new[8:10]:
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
