"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import gc
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from paywatch.llm import (
    byte_bpe, decontamination, fingerprints, html_text, language_id, line_templates, near_duplicates,
    queries, repeated_passages, revisits, toxicity,
)
from paywatch.llm.listed import listed, maybe_listed

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, text_key string"
WORDS = ["".join(random.Random(i).choices("abcdefghiklmnoprstu", k=3 + i % 6)) for i in range(900)]


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts):
    rows = [(i, t, "en", "s", len(t or ""), "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "a", "...", "é\n\n中🙂", "x" * 5000, "same same " * 300, "same same " * 300]


@pytest.fixture(scope="module")
def rank_file():
    return byte_bpe.read_rank_file(os.environ["TOKENIZER_DIR"])


def test_bpe_equals_the_public_encoder_and_decodes(spark, rank_file):
    codec = byte_bpe.ByteBPE(rank_file)
    public = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab é\n 12!'sß中🙂", k=rng.randrange(90))) for _ in range(200)]
    rows = byte_bpe.encode_documents(documents(spark, texts), rank_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == public.encode_ordinary(text) and row.decoded == text and row.n_tokens == len(row.token_ids)


def test_workers_keep_no_codec_when_other_work_comes(spark, rank_file):
    def codecs(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [sum(type(x).__name__ == "ByteBPE" for x in gc.get_objects())] * len(batch)})

    docs = documents(spark, ODD).repartition(8)
    assert byte_bpe.encode_documents(docs, rank_file).where("n_tokens > 0").count() == 7
    assert byte_bpe.digest_documents(docs, rank_file).where("n_tokens > 0").count() == 7
    assert {row.n for row in docs.select("doc_id").mapInPandas(codecs, "n long").collect()} == {0}


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1).split()
    texts = ODD + [prose(i) for i in range(10)] + [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 120, 9)]
    def multiset(text):
        words = re.findall(r"\w+", (text or "").lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()
    sets, group = [multiset(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            alike = (texts[i] or "") == (texts[j] or "") or (a and sum((a & sets[j]).values()) >= 0.8 * sum((a | sets[j]).values()))
            if alike and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = documents(spark, texts)
    found = {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert found == dict(enumerate(group))
    kept = near_duplicates.keep_one_of_each(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


def test_few_rows_are_moved_to_find_listed_ones(spark):
    rows = spark.range(20000).select(F.col("id").cast("string").alias("key"), "id")
    keys = rows.where("id % 10 = 3 OR id = 0").select("key")
    assert {r.id for r in listed(rows, keys, "key").collect()} == {0, *range(3, 20000, 10)}
    assert 2001 <= maybe_listed(rows, keys, "key").count() < 4000
    assert listed(rows, keys.limit(0), "key").isEmpty()


def test_separately_edited_copies_are_one_class_with_their_original(spark):
    def edited(words, seed):
        rng, out = random.Random(seed), list(words)
        for at in (rng.randrange(5, 55), rng.randrange(62, 114)):
            out[at] = f"edit{seed}at{at}"
        return " ".join(out)

    original, absent = prose(1).split(), prose(2).split()
    texts = [" ".join(original), *(edited(original, i) for i in range(1000)), *(edited(absent, i) for i in range(60))]
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert set(group[:1001]) == {0} and len(set(group[1001:])) > 10
    found = {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(documents(spark, texts)).collect()}
    assert found == dict(enumerate(group))


def test_signatures_estimate_weighted_similarity():
    words = [prose(i, 1) + str(i) for i in range(400)]
    a, b = " ".join(words[:300] * 2), " ".join(words[100:400] * 3)
    (ea, wa), (eb, wb) = near_duplicates.shingles(a), near_duplicates.shingles(b)
    left, right = Counter(dict(zip(ea.tolist(), wa.tolist()))), Counter(dict(zip(eb.tolist(), wb.tolist())))
    exact = sum((left & right).values()) / sum((left | right).values())
    agree = (near_duplicates.signature(ea, wa) == near_duplicates.signature(eb, wb)).mean()
    assert abs(agree - exact) < 0.15


@pytest.mark.parametrize("most", [repeated_passages.SORTED_TOGETHER, 300, 0])
def test_repeated_passages_equal_brute_force(spark, most):
    shared = prose(5, 90)
    texts = ODD + [prose(6) + shared, shared + prose(7), prose(8) + shared[:399], shared[1:401] + "é" + prose(9), prose(8)]
    data = [(t or "").encode() for t in texts]
    starts = Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents(spark, texts), most).collect()}
    for i, b in enumerate(data):
        gone = {k for s in range(len(b) - 399) if starts[b[s : s + 400]] > 1 for k in range(s, s + 400)}
        kept = bytes(x for k, x in enumerate(b) if k not in gone)
        assert (rows[i].n_removed, rows[i].kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest()), i
        assert rows[i].n_spans == sum(k - 1 not in gone for k in gone)


def test_stretches_of_many_texts_leave_a_worker_together():
    texts = [prose(i, 200).encode() for i in range(300)] + [b"short"]
    keys = [str(i).encode() for i in range(len(texts))]
    found = list(repeated_passages.find_stretches(iter([pa.RecordBatch.from_pydict({"text_key": keys, "text": texts})])))
    assert len(found) == 1 and set(found[0]["text_key"].to_pylist()) == set(keys[:300])
    listed = [[x | {"hot": False} for x in found[0].to_pylist() if x.pop("text_key") == key] for key in keys[290:]]
    rows = pa.RecordBatch.from_pydict({"text_key": keys[290:], "text": texts[290:], "listed": listed})
    cut = list(repeated_passages.cut_stretches(iter([rows.slice(1)])))
    assert len(cut) == 1 and cut[0].num_rows == sum(map(len, listed[1:]))
    for row in cut[0].to_pylist():
        text = texts[int(row["text_key"])]
        assert text[row["first"] :].startswith(row["stretch"]) and len(row["stretch"]) >= repeated_passages.PASSAGE


def test_suffixes_sorted_in_parts_give_the_same_repeats():
    shared = prose(5, 90).encode()
    stretches = [b"a" + shared, b"b" + shared + b"c", prose(6, 99).encode(), b"z" * 450]
    whole = repeated_passages.repeated_windows(stretches, [1, 1, 2, 1])
    parts = repeated_passages.repeated_windows(stretches, [1, 1, 2, 1], most=20)
    assert [x.tolist() for x in whole] == [x.tolist() for x in parts]
    assert whole[2].all() and whole[3].all() and not whole[0][0] and whole[0][1:].all()


def test_toxicity_on_held_out_documents(spark):
    rude = ["zounds", "knave", "blackguard"]
    texts = [prose(i, 60) + (f" {rude[i % 3]} {prose(-i, 5)} {rude[i % 2]}" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    judge = toxicity.fit_judge(docs, labels)
    rows = [r for r in toxicity.score_toxicity(docs, judge).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in rows) >= 0.95 * len(rows) > 50
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(documents(spark, ODD), judge).collect())
    assert toxicity.score_toxicity(docs, toxicity.fit_judge(docs, labels.limit(0))).where("predicted = 1").isEmpty()


def test_language_of_known_and_unseen_words(spark):
    rows = [(i, " ".join(random.Random(i).choices(["der", "und", "nicht", "haus"] if i % 2 else ["the", "and", "house", "not"], k=20)),
             "de" if i % 2 else "en", "s", 0, "", "") for i in range(60)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, SCHEMA))
    guesser = language_id.LanguageGuesser(model)
    assert guesser.guess("nichts und wieder nichts")[0] == "de" and guesser.guess("houses and then")[0] == "en"
    assert guesser.guess(None) == guesser.guess("12 ...") == ("und", 0.0)
    kept = language_id.keep_identified(documents(spark, [*ODD, "the house"]), model)
    assert max(r.doc_id for r in kept.collect()) == len(ODD) and None not in [r.text for r in kept.collect()]


def test_a_rare_language_is_learned_from_a_large_input(spark):
    rows = [(i, "haus und nicht der" if i % 1000 == 7 else "the house and not", "de" if i % 1000 == 7 else "en", "s", 0, "", "")
            for i in range(20_000)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, SCHEMA), most=20, least=20)
    assert model.languages == ["de", "en"] and language_id.LanguageGuesser(model).guess("und der")[0] == "de"


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    items = [prose(100 + i, 16 + 6 * i) for i in range(6)]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id long, text string")
    changed = items[5].split()
    changed[1] = "other"
    texts = ODD + [prose(1) + " " + items[0], items[3].upper() + ", " + prose(2), prose(3) + " " + " ".join(changed), prose(4)]
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, benchmark).collect()}
    n = len(ODD)
    assert set(found) == {(n, 0), (n + 1, 3), (n + 2, 5)}
    assert found[n, 0].similarity == 1 and found[n, 0].first_word == 120 and 0.8 <= found[n + 2, 5].similarity < 1
    assert {r.doc_id for r in decontamination.drop_leaking(docs, benchmark).collect()} == {*range(n), n + 3}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://www.a.org/x/", "2024-01-01 10:00:00", 200, {"etag": "p", "age": "0", "content-length": "3"}, "one"),
        (2, "https://a.org/x#top", "2024-01-02 10:00:00", 200, {"etag": "q"}, "two"),
        (3, "https://a.org/x?utm_source=f", "2024-01-02 10:30:00", 304, {"etag": "W/q", "age": "9", "content-length": "0"}, None),
        (4, "https://a.org/x", "2024-01-01 12:00:00", 304, {"etag": "p", "age": "7", "content-length": "0"}, None),
        (5, "https://a.org/x", "2024-01-09 12:00:00", 304, {"etag": "p"}, None),
        (6, "https://a.org/y", "2024-01-09 12:00:00", 304, {"etag": "p"}, None),
        (7, None, None, 304, None, None),
    ]
    schema = "capture_id long, url string, captured_at string, status int, headers map<string,string>, body string"
    captures = spark.createDataFrame(rows, schema).withColumn("captured_at", F.to_timestamp("captured_at"))
    found = {r.capture_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {i: (r.outcome, r.source, r.body) for i, r in found.items()} == {
        1: ("full", 1, "one"), 2: ("full", 2, "two"), 3: ("resolved", 2, "two"), 4: ("resolved", 1, "one"),
        5: ("mismatch", None, None), 6: ("missing", None, None), 7: ("missing", None, None),
    }
    assert found[4].headers == {"etag": "p", "age": "7", "content-length": "3"}


def test_recurring_lines_go_but_copies_keep_theirs(spark):
    notice = [f"Page {i} was printed for reader {i * 7} today" for i in range(30)]
    own = [prose(i, 30) + "\n" + prose(1000 + i, 30) for i in range(30)]
    copies = [prose(77, 30) + "\n" + prose(78, 30)] * 30
    docs = documents(spark, [f"{a}\n{b}" for a, b in zip(own, notice)] + copies + ODD + [notice[0]])
    rows = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert [rows[i] for i in range(30)] == own
    assert [rows[i] for i in range(30, 60 + len(ODD) + 1)] == [*copies, *ODD, notice[0]]


def test_notices_that_travel_together_go_and_copies_do_not_outvote_others(spark):
    notices = [f"Notice {word} holds for all our readers" for word in WORDS[:5]]
    own = ["\n".join(prose(3000 + 3 * i + k, 40) for k in range(3)) for i in range(40)]
    line, base = "Subscribe to the weekly letter of this house", prose(4000, 120).split()
    other = [prose(5000 + i, 60) for i in range(15)]
    copies = [" ".join([*base[:k], "changed", *base[k + 1 :]]) + "\n" + prose(4001, 60) for k in range(60)]
    wanted = own + other + copies
    texts = ["\n".join([x, *notices]) for x in own] + [f"{x}\n{line}" for x in other + copies]
    rows = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(wanted))] == wanted


def test_long_passages_need_few_origins_and_single_words_many(spark):
    passage, chapters = prose(6000, 50), [prose(6100 + k, 40) for k in range(3)]
    own = [prose(6200 + i, 60) + "\n\n" + prose(6300 + i, 30) for i in range(45)]
    versions = ["\n".join([*chapters, prose(6400 + i, 90)]) for i in range(2)]
    texts = [f"{x}\nContents" + (f"\n{passage}" if i < 2 else "\nSeldom" if i < 12 else "") for i, x in enumerate(own)] + versions
    rows = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == [x + ("\nSeldom" if 2 <= i < 12 else "") for i, x in enumerate(own)] + versions


def test_page_text_is_the_article(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies on this site and more text</div><article><header><h1>Tom &amp; Jo</h1></header>"
        f"<p>{prose(1)}</p><p>Short<br>one</p><aside>Side</aside><div class='comments'>{prose(2)}</div><p>End"
    )
    assert html_text.main_text(page) == f"Tom & Jo {prose(1)} Short one End"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<nav>menu</nav>")] == [""] * 4


def test_a_notice_of_two_paragraphs_goes_but_versions_of_a_text_keep_theirs(spark):
    notice = f"{prose(900, 30)}\n{prose(901, 30)}"
    unrelated = [f"{prose(i, 200)}\n{notice}" for i in range(9)]
    common = f"{prose(910, 60)}\n{prose(911, 60)}"
    versions = [f"{common}\n{prose(920 + i, 60)}" for i in range(2)]
    rows = line_templates.drop_recurring_lines(documents(spark, unrelated + versions)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate([prose(i, 200) for i in range(9)] + versions))


def test_numerals_are_no_letters():
    model = language_id.LanguageModel(["en"], {}, {}, np.zeros(1))
    guesser = language_id.LanguageGuesser(model)
    assert [guesser.guess(text)[0] for text in ("½", "²", "①", "Ⅷ", "7", None, "", "é")] == ["und"] * 7 + ["en"]


def test_parts_of_an_article_stay_whatever_their_names():
    article = (
        f'<article><p>{prose(1)}</p><section id="related-work"><h2>Related work</h2><p>{prose(2)}</p></section>'
        '<table class="market-share"><tr><td>Acme 40%</td></tr></table><pre>x = 1 <span class="hljs-comment"># one</span></pre>'
        '<div class="related-links"><a href="/a">More</a> <a href="/b">Other news</a></div>'
        '<div class="share">Send this</div><section class="comments-area"><p>First!</p></section><p>End</p></article>'
    )
    assert html_text.main_text(article) == f"{prose(1)} Related work {prose(2)} Acme 40% x = 1 # one End"


def test_short_paragraphs_in_their_own_division_stay(spark):
    html = f'<body><div><a href="/">Start</a></div><div><p>{prose(1)}</p></div><div><p>Short.</p></div><div><p>{prose(2)}</p></div></body>'
    pages = spark.createDataFrame([(1, "u", html, "own"), (1, "u", html, "own"), (2, None, None, "own")], "page_id long, url string, html string, text string")
    text = f"{prose(1)} Short. {prose(2)}"
    rows = sorted(map(tuple, html_text.extract_main_text(pages).collect()))
    assert rows == [(1, "u", text, len(text)), (1, "u", text, len(text)), (2, None, "", 0)]


def test_lines_are_parsed_as_spark_splits_them(spark):
    texts = ["a b  c\n\n \n\td 12 e f\r\n  é\u00a0x y ", "", "\t", "one", "x\x0by\x0cz \r", *filter(None, ODD)]
    contents = documents(spark, texts).select(line_templates._content_key(F.col("text")).alias("content"), "text")
    found = line_templates._parsed(contents).select("content", F.explode("lines").alias("x")).select("content", "x.at", "x.size")
    split = contents.select("content", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    split = split.select("content", "at", F.split(F.trim("line"), r"\s+").alias("tokens")).where("array_join(tokens, '') <> ''")
    assert sorted(found.collect()) == sorted(split.select("content", "at", F.size("tokens")).collect())


def test_only_texts_are_sent_to_python_to_tell_known_languages(spark, capsys):
    model = language_id.LanguageModel(["en"], {"the": 0}, {}, np.zeros(1), np.zeros((1, 1)))
    kept = language_id.keep_identified(documents(spark, ["the", None, "12"]), model)
    kept.explain()
    assert "MapInPandas" not in capsys.readouterr().out and [row.text for row in kept.collect()] == ["the"]


def test_the_table_of_word_characters_takes_little_memory():
    tracemalloc.start()
    near_duplicates._word_characters.__wrapped__()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 30_000_000


def test_words_are_hashed_as_the_pattern_finds_them():
    for text in ("é_a ½ ǅ中🙂 b\x1cc b", "", " ", "ÀB ab ba àb", "a" * 3000 + " a"):
        words, hashes = re.findall(r"\w+", text.lower()), near_duplicates._word_hashes(text).tolist()
        assert len(words) == len(hashes) and len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_fingerprints_of_edited_texts(spark):
    texts = [*ODD, *(prose(i, 400) for i in range(5))]
    rows = sorted(fingerprints.compare_with_edits(documents(spark, texts)).collect())
    for i, row in enumerate(rows):
        own, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        edited = own[: len(own) - len(own) // 4] + following[: len(own) // 4]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(own)
    assert rows[7].fingerprint == rows[8].fingerprint and rows[7].near_next == 1
    assert all(0.4 < row.near_edited < 0.8 and row.near_next < 0.1 for row in rows[len(ODD) : -1])


def test_sketches_tell_containment_and_unite(spark):
    parts = [prose(i, 1500) for i in range(4)]
    found = fingerprints.fingerprint_documents(documents(spark, [*parts, " ".join(parts), prose(9, 1500)]))
    sketches = {row.doc_id: row.sketch for row in found.collect()}
    rows = spark.createDataFrame([(sketches[i], sketches[j]) for i, j in ((0, 4), (4, 0), (5, 4))], "one array<int>, other array<int>")
    inside, back, foreign = (row[0] for row in rows.select(fingerprints.containment("one", "other")).collect())
    assert inside == 1 and 0.2 < back < 0.3 and foreign < 0.05
    united = fingerprints.united(found.filter("doc_id < 4").withColumn("part", F.lit(1)), "part").first().sketch
    # They differ where parts meet: a pair of words in the long text, a last word alone in the parts.
    assert len(set(united) ^ set(sketches[4])) <= 2 * 3


def test_successors_among_dense_and_scattered_ids(spark):
    rng = random.Random(8)
    ids = [*range(3000), *(rng.getrandbits(62) for _ in range(4000))]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    ranges = fingerprints._with_range(docs).groupBy("has_id", "id_range").count()
    assert ranges.agg(F.max("count")).first()[0] < fingerprints.ROWS_PER_RANGE
    edited = {row.doc_id: row.edited_sha256 for row in fingerprints.compare_with_edits(docs).collect()}
    in_order = sorted(ids)
    for one, following in zip(in_order, [*in_order[1:], in_order[0]], strict=True):
        own, other = f"text {one}", f"text {following}"
        assert edited[one] == hashlib.sha256((own[: len(own) - len(own) // 4] + other[: len(own) // 4]).encode()).hexdigest()


def test_empty_tables(spark, rank_file):
    none = documents(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        near_duplicates.find_near_duplicates(none), byte_bpe.digest_documents(none, rank_file),
        repeated_passages.remove_repeated_passages(none), fingerprints.compare_with_edits(none),
        line_templates.drop_recurring_lines(none), decontamination.find_leaks(none, benchmark),
        decontamination.find_leaks(documents(spark, ODD), benchmark),
        language_id.identify_languages(none, language_id.fit_language_model(none)),
    ):
        assert result.isEmpty()


def test_text_left_of_passages_belongs_to_its_digest(spark):
    rows = queries.repeated_passage_removal(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").collect()
    whole = [row for row in rows if "�" not in row.text]
    assert len(whole) > 0.9 * len(rows) and any(row.n_removed for row in whole)
    assert all(hashlib.sha256(row.text.encode()).hexdigest() == row.kept_sha256 for row in whole)
