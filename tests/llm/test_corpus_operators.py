"""Corpus operators against brute-force versions, on small texts made up for the test."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from biblioforge.llm import (decontamination, exact_dedup, jaccard_join, language, licenses, line_dedup, main_text, packing,
                             quality, suffix_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rng.choice(words) for _ in range(90)) for _ in range(8)]
    rows = [None, "", " ", "One", base[0], base[0].upper().replace("É", "é").replace("Ñ", "ñ"), base[1], base[1], "na " * 300]
    for b in base:
        changed = b.split()
        changed[rng.randrange(90)] = "other"
        rows += [" ".join(changed), " ".join(rng.choice(words) for _ in range(20)) + " " + b[100:420], b + "\n" + b]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in texts], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_equal_texts_are_found_exactly(docs, texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(lower(t), []).append(i)
    expected = {i: (max(groups[lower(t)]), len(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in texts}
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.equal_texts(docs).collect()} == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_repeated_strings_are_cut_also_across_shards(docs, texts, shard_bytes):
    length, seen = 40, {}
    raw = {i: (t or "").encode() for i, t in texts}
    for t in raw.values():
        for k in range(len(t) - length + 1):
            seen[t[k:k + length]] = seen.get(t[k:k + length], 0) + 1
    expected = {}
    for i, t in raw.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = True
        expected[i] = np.frombuffer(t, np.uint8)[~gone].tobytes()
    got = suffix_dedup.without_repeats(docs, length, shard_bytes).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == expected


def test_groups_of_alike_texts_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts:
        w = lower(t).split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(len(w) - 2, 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = jaccard_join.alike_groups(docs, k=3, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}


def test_a_part_in_most_texts_is_counted_before_it_moves(spark, capsys):
    rare = {i: 64 * (10 + i // 2) + 5 for i in range(40)}
    parts = spark.createDataFrame([(i, key) for i in rare for key in (64 + 5, 64 * (2 + i % 2) + 5, rare[i])], "doc_id long, key long")
    telling = jaccard_join.telling_parts(parts, 80)
    telling.explain()
    assert "Window" not in capsys.readouterr().out
    assert {r.doc_id: r.key for r in telling.collect()} == rare


def test_benchmark_passages_are_found_word_by_word(spark, docs, texts):
    passage = (texts[4][1]).split()
    items = [(1, " ".join(passage[5:30])), (2, "one"), (3, None), (4, " ".join(passage[70:84])), (5, "not in any text at all, certainly not in one")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = {}
    for i, t in texts:
        w, hit, found = word.findall(lower(t)), set(), set()
        for item, text in items:
            v = word.findall(lower(text))
            n = min(10, len(v))
            windows = {tuple(v[k:k + n]) for k in range(len(v) - n + 1)} if v else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(item)
        expected[i] = (len(w), len(hit), len(found))
    got = decontamination.contamination_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in got} == expected


def test_passages_of_lines_stay_once(spark):
    passage = "\n".join(f"line {i} of the passage" for i in range(12))
    rows = spark.createDataFrame([(1, "a\n" + passage), (2, "b\nc\n" + passage + "\nd"), (3, None), (4, "b")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(rows).collect()}
    assert (got[1], got[3], got[4]) == ("a\n" + passage, "", "b")
    assert got[2].startswith("b\nc") and len(got[2]) < len(passage) and got[2].endswith("d")


def test_repeated_passages_go_whole_however_short(spark):
    rng = random.Random(11)
    texts = {}
    for i in range(150):
        lines = []
        for _ in range(6):
            n, k = rng.choice([2, 3, 5, 30]), rng.randrange(12)
            lines += [f"own {i} {rng.random()}"] * rng.randrange(2) + [f"passage {n} {k} line {j}" if j % 4 != 2 else "" for j in range(n)]
        texts[i] = "\n".join(lines)
    texts |= {200: "la\nla", 201: "la\nla\nother", 202: "\n\n\n", 203: "\n\n\nlast", 204: "passage 2 0 line 1"}
    seen, expected = {}, {}
    for i, text in texts.items():
        lines, gone = text.split("\n"), set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            if "".join(pair).strip() and seen.setdefault(pair, (i, k)) not in ((i, k), (i, k - 1)):
                gone |= {k, k + 1}
        for k, line in enumerate(lines):
            if k - 1 in gone and not line and k not in gone:
                end = next((j for j in range(k, len(lines)) if lines[j] or j in gone), None)
                gone |= set(range(k, end)) if end in gone else set()
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_passages(rows).collect()} == expected
    assert expected[201] == "other" and sum(len(t) for t in expected.values()) < sum(len(t) for t in texts.values()) / 2


def test_packed_sequences_hold_every_token_once(docs, texts):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs, tokenizer, 128).collect()
    at = {}
    for r in rows:
        at.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in at.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 128
    from tokenizers import Tokenizer
    ids = Tokenizer.from_file(tokenizer)
    expected = {i: len(ids.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts}
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i, _ in texts} == expected
    assert len(at) <= sum(expected.values()) / 128 + 2


def test_main_text_leaves_out_menus_and_templates(spark):
    def page(n):
        return (f"<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body><nav>menu</nav><div>site line</div>"
                f"<p>Text&nbsp;<b>n</b>o {n} &amp; more<div class='comments'>reader</div></body>")
    pages = [(i, "http://a.example/x", page(i)) for i in range(12)] + [(50, None, None), (51, "x", "<article>A<p>b</article><footer>f")]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Text no {i} & more" for i in range(12)}, 50: "", 51: "A b"}


def test_main_text_beside_a_teaser_article_stays(spark):
    def page(n):
        return (f"<body><div>Daily site</div><div><h1>Story {n}</h1><p>Told at length, part {n}.</div>"
                f"<article>Read next: {n + 1}</article><main><div>All rights with the site</div></main></body>")
    pages = [(i, "http://a.example/x", page(i)) for i in range(12)] + [(50, "http://b.example/", page(50))]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Story {i} Told at length, part {i}. Read next: {i + 1}" for i in range(12)},
                   50: "Daily site Story 50 Told at length, part 50. Read next: 51 All rights with the site"}


def test_names_hide_only_what_they_name(spark):
    pages = ['<body class="single-post no-sidebar"><div><p>The whole story.</p>', '<div class="content has-header"><p>The whole story.</p></div>',
             '<p id="share-price">The whole</p><div class="site-header">Menu</div><p>story.</p>', '<main class="header"><p>The whole story.</p></main>',
             '<p>The whole story.</p><div id="comments"><article class="comment">Mine</article></div>', "<p>The whole story.</p><a title='unclosed"]
    rows = [(i, None, page) for i, page in enumerate(pages)]
    got = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["The whole story."] * len(pages)


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a ' \" ", "<b><i></u>", "<!-", "<p><script>"])
def test_broken_markup_is_read_once(part):
    begun = time.process_time()
    main_text.parse(part * ((1 << 20) // len(part)))
    assert time.process_time() - begun < 20


def test_templates_without_telling_names_go_by_counting(spark):
    pages = [(i, f"https://a.example/{i}", f"<div class=x1><p>Our shop is open.</p></div><div class=x2><p>Story number {i}.</p></div>"
                                           "<div class=x3>All rights <i>reserved</i>.</div>") for i in range(30)]
    schema = "page_id long, url string, html string"
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(pages, schema)).collect()}
    assert got == {i: f"Story number {i}." for i in range(30)}
    assert main_text.main_texts(spark.createDataFrame([], schema)).count() == 0


def test_licences_come_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."),
             ("a/y.py", None), ("z.py", "code"), ("a/b/own.py", "Licensed under CC BY-NC 4.0.\ncode")]
    got = {r.path: r.licence for r in licenses.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": "MIT", "a/b/c/x.py": "Apache-2.0", "a/b/LICENSE": "Apache-2.0", "a/y.py": "MIT", "z.py": None, "a/b/own.py": "CC-BY-NC-4.0"}


def test_learned_scores_hold_on_other_texts(spark):
    rng = random.Random(3)
    vocabulary = {"en": "the of and with house water thing".split(), "de": "der und nicht schon haus wasser ding".split(), "fr": "le des avec maison eau chose pour".split()}
    rows = []
    for i in range(240):
        lang = rng.choice(sorted(vocabulary))
        w = [rng.choice(vocabulary[lang]) for _ in range(rng.randint(20, 60))]
        rows.append((i, " ".join(w) + "." if i % 3 else " ".join(x + "###" for x in w), lang, None, None))
    docs = spark.createDataFrame([*rows, (900, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    scores = [r for r in quality.quality_scores(docs, labels).collect() if r.held_out and r.doc_id < 240]
    assert scores and np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in scores]) > 0.95
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.fit(docs.where("doc_id < 160"))).collect()}
    assert found[900] == "und" and np.mean([found[i] == rows[i][2] for i in range(160, 240)]) > 0.95


def test_given_licence_templates_are_found_whatever_their_words(spark):
    given = {"PD": ("Dedicated to the public domain",), "Own": ("Do as you please with these files and tell your friends",)}
    files = [("a.py", "code\n\nDedicated to the public domain\n\ncode"), ("b.py", "# do as you please with files, and tell friends"), ("c.py", "to the friends")]
    files += [(f"{i}.py", "the code of this and that") for i in range(20)]
    got = {r.path: r.licence for r in licenses.file_licences(spark.createDataFrame(files, "path string, text string"), given).collect()}
    assert {p: name for p, name in got.items() if name} == {"a.py": "PD", "b.py": "Own"}


@pytest.mark.parametrize("shared_id", [None, 7])
def test_verdicts_fall_on_one_text_of_an_id(spark, shared_id):
    rng = random.Random(3)
    good = [" ".join(rng.choice("the of and with house water thing".split()) for _ in range(40)) + "." for _ in range(60)]
    bad = [" ".join(rng.choice("house water thing".split()) + "###" for _ in range(40)) for _ in range(60)]
    labelled = [(100 + i, t, None, None, None) for i, t in enumerate(good + bad)]
    labels = spark.createDataFrame([(100 + i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    clean, copy = (shared_id, good[0] + " clean", None, None, None), (shared_id, good[1], None, None, None)

    def texts_left(rows):
        return [r.text for r in rows.where(F.col("doc_id").eqNullSafe(F.lit(shared_id))).collect()]

    docs = spark.createDataFrame([*labelled, clean, copy], SCHEMA)
    assert texts_left(exact_dedup.without_copies(docs)) == [clean[1]]
    assert texts_left(decontamination.clean_documents(docs, spark.createDataFrame([(1, good[1])], "item_id long, text string"))) == [clean[1]]
    docs = spark.createDataFrame([*labelled, clean, (shared_id, bad[1], None, None, None)], SCHEMA)
    assert texts_left(quality.good_documents(docs, labels)) == [clean[1]]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.equal_texts(docs).count() == 0
    assert jaccard_join.alike_groups(docs).count() == 0
    assert suffix_dedup.without_repeats(docs).count() == 0
    assert line_dedup.without_repeated_passages(docs).count() == 0
    assert quality.quality_scores(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    assert packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_stages_keep_columns_that_are_named_like_their_own(spark):
    rng = random.Random(9)
    own = [" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(40)) for _ in range(6)]
    rows = [(i, t, f"r{i}", "k", "s", 5) for i, t in enumerate([*own, own[0], own[1] + " end"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, key string, text_sha256 string, n_shingles int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, own[3])], "item_id long, text string")
    assert quality.good_documents(docs, labels).columns == docs.columns
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 6, 7}
    kept = jaccard_join.without_near_copies(kept)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 6}
    kept = decontamination.clean_documents(kept, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 4, 5, 6}
