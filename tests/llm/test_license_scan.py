"""Licence notices against a plain search of every block. All texts are made up for the tests."""

import random
import re

from paywatch.llm.license_scan import CONTAINMENT, NOTICES, PHRASES, find_notices

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places, exact = [], set()
    for label, phrase in PHRASES:
        phrase = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        places += at
        exact |= {label} if at else set()
    half = max(len(notice.split()) for _, notice in PHRASES + NOTICES)
    labels, score = set(exact), float(bool(exact))
    for start in range(-half, len(words), half):
        block = set(words[max(start, 0) : start + 2 * half])
        for label, notice in NOTICES:
            notice = set(notice.split())
            share = len(notice & block) / len(notice)
            if share >= CONTAINMENT:
                labels.add(label)
                score = max(score, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(exact)), ",".join(sorted(labels)), score)


def scanned(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, label string, known string")
    return sorted(map(tuple, find_notices(docs).collect()))


def test_equals_a_search_of_every_block(spark):
    rng = random.Random(4)
    notices = [text for _, text in PHRASES + NOTICES]
    common = sorted({word for text in notices for word in text.split()}) + ["lorem", "ipsum", "é"]
    texts = [None, "", "...", "mit", "Under the MIT License, under the mit license", "cc-by-nc " * 200, "x " * 70 + "Apache License, Version 2.0"]
    for _ in range(150):
        parts = [" ".join(rng.choices(common, k=rng.randrange(60))), rng.choice(notices), " ".join(rng.choices(common, k=rng.randrange(9)))]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", ", "]).join(parts))
    assert scanned(spark, texts) == [(i, *expected(text)) for i, text in enumerate(texts)]


def test_only_ascii_letters_are_lower_cased(spark):
    # A Kelvin sign would become k, and a dotted capital I an i with a dot.
    rows = scanned(spark, ["this worK is under the MİT license", "UNDER THE MIT LICENSE"])
    assert [row[2] for row in rows] == [0, 1]


def test_reworded_notices_get_their_own_label_only(spark):
    rows = scanned(spark, ["Distributed under version 3 of the GNU General Public License.", "Licensed under CC BY-SA 4.0.",
                           "released under the license of the house"])
    assert [row[6] for row in rows] == ["gpl", "cc-by-sa", ""] and [row[5] for row in rows] == ["", "", ""]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "cc by nc")] * 3 + [(None, "cc by nc")], "doc_id long, text string")
    assert [row.n_base for row in find_notices(docs).collect()] == [1] * 4
    assert find_notices(docs.filter("false")).count() == 0


def test_runs_without_python_workers(spark):
    plan = find_notices(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
