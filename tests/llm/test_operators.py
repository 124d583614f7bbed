"""Training-data operators against brute force, exact round trips and held-out accuracy.

All texts, pages and contact details below are made up for the tests.
"""

import hashlib
import os
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fusewatch.llm import (archives, language, licences, mixing, neardup, order_minhash, personal, pieces,
                           quality, repeats)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(seed=5, n=60):
    draw = random.Random(seed)
    vocabulary = ["w%d" % i for i in range(400)] + ["Über", "señal", "漢字", "🙂"]
    out = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 160))) for _ in range(n)]
    for _ in range(n):
        words = draw.choice(out[:n]).split()
        for _ in range(draw.randint(0, 4)):
            if words:
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
        at = draw.randint(0, len(words))
        out.append(" ".join(words[:at] + draw.choice(out).split()[:draw.randint(0, 40)] + words[at:]))
    return out + [None, "", "  \n\t ", "one", "One", "one two three", "x " * 3000, "A\x0bb\x0cc d e f\n\ng"] + out[:6]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    rows = [(7 * i + 3, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("a clashing name")).repartition(5).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return sorted((r.doc_id, r.text) for r in docs.collect())


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_brute_force(docs, rows, percent):
    sets = {}
    for i, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and sets[b] and least[a] != least[b] and \
                        100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, percent).collect()}
    assert got == {i: (len(sets[i]), least[i], least[i] == i) for i in sets}
    assert len(set(least.values())) < len(least) - 8


def test_corpus_drops_near_duplicates_from_80_percent(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:94] + [f"x{i}" for i in range(10)]),
             " ".join(words[:90] + [f"y{i}" for i in range(14)])]  # 90 of 110 and 86 of 114 shingles shared
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, df, "").collect()) == [0, 2]


def test_hot_groups_are_compared_in_blocks(docs, monkeypatch):
    expected = sorted(map(tuple, neardup.near_duplicates(docs, 85).collect()))
    monkeypatch.setattr(neardup, "BLOCK", 2)
    assert sorted(map(tuple, neardup.near_duplicates(docs, 85).collect())) == expected


def test_repeated_passages_match_brute_force(docs, rows):
    first, expected = {}, {}
    for i, t in rows:
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for j in range(len(words) - 12):
            if first.setdefault(tuple(words[j:j + 13]), i) < i:
                gone[j:j + 13] = [True] * 13
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = {r.doc_id: tuple(r)[1:] for r in repeats.without_repeats(docs).collect()}
    assert got == expected and sum(e[1] for e in expected.values()) > 500


def test_quality_counts_match_brute_force(docs, rows):
    got = {r.doc_id: r for r in quality.judge(quality.measure(docs.drop("size"))).collect()}
    for i, t in rows:
        t = t or ""
        words, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        covered = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), t[:80]
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_repeats_are_counted_among_windows_of_equal_hash(docs, monkeypatch):
    counts = ["doc_id", "n_repeat_words"]
    expected = sorted(map(tuple, quality.measure(docs).select(counts).collect()))
    monkeypatch.setattr(quality, "POSITION_BITS", 60)
    assert sorted(map(tuple, quality.measure(docs).select(counts).collect())) == expected


def test_quality_fences_follow_each_source(spark):
    """Symbols are ordinary in one source and stand out in the other."""
    rows = [(i, "a", 400, 0, 0, 1, (300 if i % 2 else 0) + i % 5) for i in range(400)] + [(400, "a", 400, 0, 0, 1, 301)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, n_dup_lines long, n_repeat_words long,"
                                     " n_lines long, n_symbols long")
    df = df.withColumn("source", F.when(F.col("doc_id") % 2 == 1, "tables").otherwise("prose"))
    assert [r.doc_id for r in quality.judge(df).where("not kept").collect()] == [400]


def test_quality_fences_move_little_with_one_more_document(spark):
    def fence(n):
        rows = [("en", "small", 0.0 if i % 2 else 0.4) for i in range(n)] + [("en", "large", 0.0)] * 2000
        df = spark.createDataFrame(rows, "lang string, source string, symbol_rate double")
        df = df.withColumn("repeat_rate", F.lit(0.0)).withColumn("dup_line_rate", F.lit(0.0))
        return quality.thresholds(df).where("source = 'small'").first().symbol_rate_max
    few, more, many = fence(98), fence(100), fence(1000)
    assert abs(few - more) < 0.02 and few < many


def test_mixing_stage_keeps_columns_named_like_its_own(spark):
    rows = [(i, "two words", "s", "kept", i) for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string, row int")
    got = corpus_pipeline.mix_sources(spark, df, "")
    assert got.columns == df.columns and {(r.copies, r.row == r.doc_id) for r in got.collect()} == {("kept", True)}


def test_mixing_meets_targets_and_caps(spark):
    draw = random.Random(2)
    rows = [(i, None if i % 5 == 4 else f"s{i % 5}", draw.randint(0, 300) if i % 5 else draw.randint(0, 20))
            for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.copies(sizes).collect()
    assert got and sorted(got) == sorted(mixing.copies(sizes).collect())
    by = {}
    for r in got:
        assert 0 <= r.copies <= 3
        s = by.setdefault(r.source, [0, r.target, r.source_size])
        s[0] += r.copies * r["size"]
    total = sum(r[2] for r in rows)
    assert abs(sum(s[1] for s in by.values()) - total) < 1e-6 * total
    assert all(abs(taken - target) <= 0.01 * target + 300 and target <= 3 * size + 1e-6
               for taken, target, size in by.values())
    # s0 is small and capped; the others share the rest by weights 2, 3, 1 and 2 (NULL last).
    assert abs(by["s0"][1] - 3 * by["s0"][2]) < 1e-6 and abs(by["s1"][1] * 3 - by["s2"][1] * 2) < 1e-3
    assert mixing.copies(sizes.limit(0)).count() == 0


def test_order_minhash_follows_edits(spark):
    draw = random.Random(9)
    words = ["t%d" % i for i in range(5000)]
    base = draw.sample(words, 400)
    few = base[:]
    few[200:210] = draw.sample(words, 10)
    texts = [base, base, few, base[200:] + base[:200], draw.sample(words, 400), sorted(base)]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(8, ""), (9, "one")], "i int, t string")
    f = {r.i: r.f for r in order_minhash.with_fingerprint(df, F.col("t"), "f").collect()}
    pairs = spark.createDataFrame([(f[0], f[j]) for j in (1, 2, 3, 4, 5)] + [("", ""), ("", f[0])], "a string, b string")
    same, near, moved, other, shuffled, empty, one = (
        r[0] for r in pairs.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect())
    assert same == empty == 1 and one == 0 and near > moved > other == shuffled == 0 and near > 0.7
    assert f[8] == "" and f[9]


def test_next_rows_and_edited_texts(spark):
    rows = [(i * i, f"text {i} " * (i % 4)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in order_minhash.with_next(df, "doc_id", ["text"])
           .withColumn("e", order_minhash.edited(F.col("text"), F.col("next_text"))).collect()}
    for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1]):
        n = len(t) // 4
        assert got[i].next_text == after and got[i].e == t[:len(t) - n] + after[:n]
    assert order_minhash.with_next(df.limit(0), "doc_id", ["text"]).count() == 0


def test_tokens_equal_the_library(spark, docs):
    library = pieces._encoder(pieces._model(None)).library
    draw = random.Random(4)
    parts = ["a", "the", "in", " ", "  ", "▁", "\n", "\t", "é", "漢", "🙂", "\x00", "1", "er", "<s>", " " * 17, "aaaa"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)] + [" " * 500, "x" * 5000]
    encoder = pieces._encoder(pieces._model(None))
    assert [encoder.encode(t) for t in texts] == library.encode(texts, add_eos=True, num_threads=1)
    for r in pieces.decode(pieces.encode(docs)).collect():
        ids = library.encode(r.text or "", add_eos=True)
        assert r.ids == ids and r.decoded == library.decode(ids) and r["size"] == "a clashing name"


def test_words_are_searched_once(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 20)
    encoder, searched = pieces.Encoder(pieces._model(None)), []
    split = encoder.split
    monkeypatch.setattr(encoder, "split", lambda text: searched.append(text) or split(text))
    rare = [f"rare{i}" for i in range(60)]
    texts = ["tree tree, tree... hill hill, hill..."] + [f"{w} tree tree, hill hill..." for w in rare] + ["tree\nhill,\n\n, ,"]
    assert [encoder.encode(t) for t in texts] == encoder.library.encode(texts, add_eos=True, num_threads=1)
    # Words in constant use are never forgotten, and marks after them make no new words.
    for text in ("▁tree", "▁hill", *("▁" + w for w in rare)):
        assert searched.count(text) == 1
    assert not {"▁tree,", "▁tree...", "▁hill,", "▁hill..."} & set(searched)


def test_archives_round_trip(spark, scratch):
    pages = [(i, f"http://x/{i} a", ["", "<p>ü</p>\r\n\r\nWARC/1.1\r\n", None, "z" * 100_000, f"only {i}"][i % 5])
             for i in range(40)]
    path = os.path.join(scratch, "archives")
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, least_bytes=1)
    got = {r.page_id: r for r in archives.read_archives(spark, path).collect()}
    latest = {(h or ""): i for i, _, h in pages}
    for i, _, html in pages:
        html, r = html or "", got[i]
        revisit = html != "" and latest[html] != i
        assert (r.record_type, r.refers_to) == (("revisit", latest[html]) if revisit else ("response", None))
        assert bytes(r.payload) == (b"" if revisit else html.encode())
        import base64
        assert r.digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    assert len(got) == len(pages)


def test_personal_data_patterns_and_field(spark):
    texts = ["Mail a.b+c@mail.example.com, or +1 (017) 555-7713.", "Card 4111 1111 1111 1111 from 10.0.0.255.", None, "",
             "Call (017) 555-7713 today.", "In 2020 we sold 1200 units, version 3.2.", "999.1.1.1 and 4111111111111112"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r[0] for r in personal.mask(df).orderBy("doc_id").select("text").collect()]
    assert got == ["Mail [EMAIL], or [PHONE].", "Card [CARD] from [IP].", None, "", "Call [PHONE] today.", *texts[5:]]
    assert personal.pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_language_accuracy_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", "text")
    got = language.document_languages(spark, tables).join(known, "doc_id").where("held_out and lang is not null")
    right, n = got.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 100 and right / n > 0.97


def test_language_sample_reaches_past_a_common_opening(spark):
    rows = [(i, "opening " * 200 + f"later{i} " * 200, "en") for i in range(20)] + [(20, "a short text", "en")]
    taken = [t for t, _ in language.sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))]
    assert taken[20] == "a short text" and all(len(t.split()) <= language.SAMPLE_WORDS for t in taken)
    assert all(f"later{i}" in t for i, t in enumerate(taken[:20]))


def test_language_of_mixed_and_empty_texts(spark):
    model = language.train([("the house is big and the dog is old " * 20, "en"), ("das haus ist alt und der hund ist gross " * 20, "de")])
    df = spark.createDataFrame([(1, None), (2, "12 34 !"), (3, "the dog is old 7"), (4, "der hund ist alt"), (5, ""), (6, "½ ² ①")],
                               "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(df, model).collect()}
    assert got[1] == got[2] == got[5] == got[6] == ("und", 0.0) and got[3][0] == "en" and got[4][0] == "de"


def test_licences(spark):
    mit = licences.SENTENCES["MitGrant"][0] + ":\n\n" + licences.SENTENCES["MitNotice"][0] + "."
    texts = ["Some code. Released under the MIT License.", mit, "Licensed under CC BY-NC 4.0.", None, "",
             "This work is licensed under the GNU General Public License, version 3.\nAll rights reserved.",
             "The license was released under pressure."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r[0] for r in licences.scan(df).orderBy("doc_id").select("licences").collect()]
    assert got == [["MIT"], ["MIT"], ["CC-BY-NC-4.0"], [], [], ["GPL-3.0", "all-rights-reserved"], []]


def test_licence_sentences_are_told_apart_by_all_their_parts(spark):
    names = {"Gpl3Name": "GPL-3.0", "Gpl2Name": "GPL-2.0", "ApacheName": "Apache-2.0", "MitName": "MIT",
             "CcByNcName": "CC-BY-NC-4.0", "CcByName": "CC-BY-4.0", "CcBySaName": "CC-BY-SA-4.0",
             "GplGrant": "GPL-3.0", "Gpl2Grant": "GPL-2.0"}
    cases = [(f"// {s}\nint x;", [name]) for k, name in names.items() for s in licences.SENTENCES[k]]
    cases += [("SPDX-License-Identifier: none of these", []), ("This program is free software: enjoy", [])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")
    got = [r[0] for r in licences.scan(df).orderBy("doc_id").select("licences").collect()]
    assert got == [expected for _, expected in cases]


def test_more_licences_names_and_joint_tags(spark):
    names = {"Lgpl3": "LGPL-3.0", "Lgpl21": "LGPL-2.1", "Agpl": "AGPL-3.0", "Mpl": "MPL-2.0", "Isc": "ISC",
             "CcZero": "CC0-1.0", "Unlicense": "Unlicense", "Bsd3Name": "BSD-3-Clause", "Bsd2Name": "BSD-2-Clause"}
    cases = [("\n".join(f"# {x}" for x in textwrap.wrap(s.replace("{}", "the author of this"), 60)), [name])
             for k, listed in licences.SENTENCES.items() for start, name in names.items() if k.startswith(start)
             for s in listed]
    bsd = [licences.SENTENCES[k][0] for k in ("BsdGrant", "BsdSource", "BsdBinary", "BsdNames")]
    cases += [(". ".join(bsd).replace("{}", holder) + ".", ["BSD-3-Clause"])
              for holder in ("Example Inc.", "the University of Examples", "Müller & Söhne GmbH")]
    cases += [(". ".join(bsd[:3]) + ".", ["BSD-2-Clause"]),
              ("// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}", ["MIT", "Apache-2.0"]),
              ("/* SPDX-License-Identifier: (GPL-2.0-or-later WITH a-note OR MPL-2.0 OR ISC) */", ["GPL-2.0", "MPL-2.0", "ISC"]),
              ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble", ["GPL-3.0"]),
              ("Neither the name of the game nor the names of its players matter.", []), ("Take MIT or Apache-2.0", [])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")
    got = [sorted(r[0]) for r in licences.scan(df).orderBy("doc_id").select("licences").collect()]
    assert got == [sorted(expected) for _, expected in cases]


def test_wrapped_licence_texts(spark):
    def text(*names):
        return [licences.SENTENCES[k][0].replace("{}", "Example Widgets Inc.") + "." for k in names]

    full = {"MIT": text("MitGrant", "MitNotice"), "GPL-3.0": text("GplGrant", "GplNoWarranty"),
            "GPL-2.0": text("Gpl2Grant", "GplNoWarranty"), "Apache-2.0": text("ApacheName", "ApacheTerms", "ApacheBasis"),
            "BSD-3-Clause": 2 * text("BsdGrant", "BsdSource", "BsdBinary", "BsdNames")}
    cases = []
    for name, parts in full.items():
        for mark in ("", "# ", " * ", "// ", ";; ", "dnl ", "C     "):
            for feed in ("\n", "\r\n"):
                lines = [x for p in parts for x in [*textwrap.wrap(p, 70), ""]]
                cases.append((feed.join(mark + x for x in lines), [name]))
    cases += [("Released under the\n\nMIT License", []), ("Released under the. MIT License", []),
              ("import os\n# Released under the MIT License\nimport re", ["MIT"])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")
    got = [r[0] for r in licences.scan(df).orderBy("doc_id").select("licences").collect()]
    assert got == [expected for _, expected in cases]


def test_empty_tables(spark, docs):
    none = docs.drop("size").limit(0)
    for df in (neardup.near_duplicates(none, 85), repeats.without_repeats(none), pieces.encode(none), personal.mask(none),
               quality.judge(quality.measure(none)), licences.scan(none), language.identify(none, language.train([]))):
        assert df.count() == 0
