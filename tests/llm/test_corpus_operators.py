"""Corpus operators against brute-force versions, on small tables with odd rows.

All texts, names, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from tessera.llm import (byte_pairs, contamination, fertility, languages, licenses, near_duplicates, personal_data,
                         repeated_bytes, repeated_lines, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdefghijklmnoprstuv", k=DRAW.randint(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if draw.random() < 0.1 else "") for _ in range(n))


PASSAGE = prose(60, 1)
NEAR = prose(200, 2)
TEXTS = [
    None, "", " \n\t", "one", "Two Words", "a a a a a a", PASSAGE, prose(30, 3) + " " + PASSAGE + " " + prose(30, 4),
    NEAR, NEAR, NEAR + " tail", "new " + NEAR, "x" * 30_000, "é" * 2_000 + " ß 日本語 🙂", prose(5_000, 5),
    "Released under the MIT License. Apache License, Version 2.0; CC BY-NC 4.0",
    "Mail jo.doe@mail.example.com or 10.0.0.255, 300.1.1.1, +1 (555) 010-9999, 4111 1111 1111 1111, password=abcdef012345",
    *(prose(80, 100 + i) for i in range(20)),
]


@pytest.fixture(scope="module")
def rows():
    made = [(i, text, "en" if i % 2 else None, "made up", len(text or "")) for i, text in enumerate(TEXTS)]
    return made + [made[8], made[8], (None, "no id here", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))


@pytest.fixture(scope="module")
def data_dir(spark, docs, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(str(root / "documents.parquet"))
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "one")], "item_id long, text string").write.parquet(
        str(root / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(30)] + [(None, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(str(root / "labels.parquet"))
    return str(root)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_every_job_answers_each_row_and_takes_an_empty_table(spark, data_dir, docs, rows, tmp_path):
    jobs = [licenses.document_licenses, fertility.document_fertility, contamination.document_contamination,
            toxicity.document_toxicity, languages.document_languages, repeated_lines.document_repeated_lines,
            near_duplicates.document_near_duplicates, repeated_bytes.document_repeated_bytes, byte_pairs.token_digests,
            personal_data.document_personal_data]
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in jobs:
        assert Counter(r.doc_id for r in job(spark, data_dir).collect()) == Counter(r[0] for r in rows), job.__name__
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_byte_pairs_equal_merging_by_rank(docs, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks), ranks).collect():
        assert list(memoryview(bytes(row.token_ids)).cast("I")) == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_contamination_equals_a_scan(spark, docs):
    items = {"1": PASSAGE, "3": "one"}
    found = by_id(contamination.find_contamination(docs, spark.createDataFrame(list(items.items()), "item_id string, text string")))
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    for i, text in enumerate(TEXTS):
        mine, hit, names = words(text), set(), set()
        for name, item in items.items():
            item = words(item)
            for at in range(max(1, len(item) - 9)):
                window = item[at:at + 10]
                for start in range(len(mine) - len(window) + 1):
                    if mine[start:start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        names.add(name)
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(mine), len(hit), sorted(names))


def test_moved_words_are_proximity_matches(spark):
    words = PASSAGE.replace(".", "").split()
    moved = " ".join([*words[:5], "inserted", *words[5:10]])
    docs = spark.createDataFrame([(1, moved)], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(words[:10]))], "item_id long, text string")
    row = contamination.find_contamination(docs, items).first()
    assert row.n_hit == 0 and row.near_items == ["9"]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, size):
    found = by_id(near_duplicates.group_documents(docs, size))
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (found[i].n_shingles, found[i].component_id) for i in sets} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_link_through_rows_without_an_id(spark):
    words = prose(300, 9).replace(".", "").split()
    ends = [" ".join(words[at:at + 250]) for at in (0, 22, 44)]
    docs = spark.createDataFrame([(1, ends[0]), (None, ends[1]), (2, ends[2]), (3, prose(250, 10))], "doc_id long, text string")
    found = near_duplicates.group_documents(docs, 2).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, None: 1, 2: 1, 3: 3}


@pytest.mark.parametrize("chunk", [near_duplicates.CHUNK, 20])
def test_groups_stay_whole_when_most_members_miss_the_pivots(spark, monkeypatch, chunk):
    """Copies with many edits of their own: some are close to few others only."""
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    base = prose(300, 7).split()
    draw, rows = random.Random(8), []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(300), draw.choice([4, 14, 22])):
            words[at] = f"edit{i}n{at}"
        rows.append((i, " ".join(words)))
    found = by_id(near_duplicates.group_documents(spark.createDataFrame(rows, "doc_id long, text string"), 2))
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    group = list(range(150))
    for a in range(150):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [found[i].component_id for i in range(150)] == group


@pytest.mark.parametrize("common", [repeated_bytes.COMMON, 0])
def test_repeated_bytes_equal_a_scan(docs, monkeypatch, common):
    monkeypatch.setattr(repeated_bytes, "COMMON", common)
    monkeypatch.setattr(repeated_bytes, "BLOCK", 1 << 12)
    found = {}
    for row in repeated_bytes.remove_repeated_bytes(docs).collect():
        found.setdefault(row.doc_id, row)
    seen = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, string in enumerate(strings):
            if string in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (sum(gone), spans, kept), i


def test_only_stretches_that_agree_next_to_their_anchor_are_sorted():
    import numpy as np
    draw = random.Random(9)
    before, anchor, after = (draw.randbytes(n) for n in (34, 16, 34))
    other = bytes(255 - x for x in before + after)
    texts = [before + anchor + after, other[:34] + anchor + other[34:], other[:17] + before[17:] + anchor + other[34:],
             after + anchor + before, before[10:] + anchor + after[:20]]
    ends = list(itertools.accumulate(map(len, texts)))
    first = np.array([0] + ends[:-1])
    places = first + [34, 34, 34, 34, 24]
    hashes = repeated_bytes.stretch_hashes(np.frombuffer(b"".join(texts), np.uint8), places, first, np.array(ends))
    # The second and third have the bytes after the anchor in common, the fourth has nothing.
    assert repeated_bytes.may_share(hashes[1:]).tolist() == [True, True, True, False, True]


def test_suffix_order_equals_sorting():
    import numpy as np
    draw = np.random.default_rng(3)
    for size in [*range(1, 30), 500]:
        for letters in (1, 2, 6):
            text = draw.integers(1, letters + 1, size)
            assert list(repeated_bytes.suffix_order(text)) == sorted(range(size), key=lambda i: tuple(text[i:]))


def test_licenses(docs):
    found = by_id(licenses.find_licenses(docs))
    assert {n.label for n in found[15].notices} == {"mit", "apache-2", "cc-by-nc"}
    assert [n.first_word for n in found[15].notices if n.tier == 0] == [1, 5, 10]
    assert found[0].n_words == 0 and found[0].notices == []


def test_licence_in_british_spelling(spark):
    docs = spark.createDataFrame([(1, "Published under the Open Government Licence v3.0.")], "doc_id long, text string")
    assert [n.label for n in licenses.find_licenses(docs).first().notices] == ["open-government"]


def test_personal_data_is_found_and_masked(docs):
    masked = by_id(personal_data.mask_personal_data(docs))
    assert masked[16].text == "Mail <email> or <ip>, 300.1.1.1, <phone>, <card>, <secret>"
    assert masked[14].text == TEXTS[14] and masked[14].lang == "en" or masked[14].lang is None


def test_masking_keeps_no_copy_of_the_texts(docs, monkeypatch):
    used, path = [], personal_data.work_path
    monkeypatch.setattr(personal_data, "work_path", lambda spark, name: used.append(path(spark, name)) or used[-1])
    assert personal_data.mask_personal_data(docs).count() == docs.count()
    assert used and not any("text" in docs.sparkSession.read.parquet(folder).columns for folder in used)


def test_plain_quality_measures(docs, ranks):
    row = by_id(fertility.judge_texts(docs, ranks))
    assert (row[5].n_words, row[5].n_repeat_words, row[5].base_failed) == (6, 6, True)
    assert not row[0].kept
    letter = ("The committee met on Thursday morning to discuss the new library building. Several members asked how much the "
              "roof would cost and whether local builders could finish it before winter. After a long debate they agreed to "
              "invite three companies, compare their offers in March, and publish every document so that neighbours can "
              "comment. The chair thanked everyone for coming and closed the session shortly before noon.")
    assert fertility.judge_texts(docs.sparkSession.createDataFrame([(1, letter)], "doc_id long, text string"), ranks).first().kept


def test_bands_reject_what_the_plain_rules_accept(spark, ranks):
    draw = random.Random(3)
    noise = " ".join("".join(draw.choices("bcdfghjkqvwxzBCDFGHJKQVWXZ0123456789", k=12)) for _ in range(80))
    docs = spark.createDataFrame([(1, noise)], "doc_id long, text string")
    judged = fertility.judge_texts(docs, ranks).first()
    assert not judged.base_failed and not judged.kept and judged.chars_per_token < fertility.BANDS["latin"].min_chars_per_token
    wide = dict.fromkeys(fertility.SCRIPTS, fertility.Band(0, 100, 1, 0))
    assert fertility.judge_texts(docs, ranks, wide).first().kept


def test_plain_measures_equal_a_scan(docs, rows, ranks):
    def scan(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + step for i, window in enumerate(windows) if often[window] > 1 for step in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated))

    odd = ["a b c\na b c\n\n \n \na b c d", "# x | y\r\n# x | y\r\n", "no\u00a0break \u2028 line\x0b#", "é é é é 🙂 🙂"]
    made = [(row[0], row[1]) for row in rows] + [(100 + i, text) for i, text in enumerate(odd)]
    judged = fertility.judge_texts(docs.sparkSession.createDataFrame(made, "doc_id long, text string"), ranks).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged) == \
        Counter((doc_id, *scan(text)) for doc_id, text in made)


def test_reliabilities_of_labelers_are_recovered(spark):
    share, yes = 0.6, [(0.9, 0.2), (0.8, 0.3), (0.7, 0.1), (0.95, 0.5), (0.6, 0.25)]
    counts = []
    for votes in itertools.product((1, -1), repeat=len(yes)):
        true, false = (math.prod(p[side] if v > 0 else 1 - p[side] for v, p in zip(votes, yes)) for side in (0, 1))
        counts.append((list(votes), round(1e6 * (share * true + (1 - share) * false))))
    found_share, found = personal_data.reliabilities(
        spark.createDataFrame(counts, "votes array<int>, n long").coalesce(1), rounds=60)
    assert found_share == pytest.approx(share, abs=0.03)
    assert all(got == pytest.approx(want, abs=0.03) for got, want in zip(found, yes))


def test_the_trained_classifier_rejects_doubtful_spans(spark):
    real = [(i, f"Please pay to my bank account, IBAN DE{10 + i} 5001 0517 5407 3249 {10 + i}") for i in range(60)]
    doubtful = [(100 + i, f"part#ZQ{10 + i} ABCD EFGH IJKL MNOP{'' if i % 2 else ' QRST'} of the catalogue") for i in range(20)]
    docs = spark.createDataFrame(real + doubtful, "doc_id long, text string")
    proposed = by_id(personal_data.find_candidates(docs, ["doc_id"]))
    accepted = by_id(personal_data.find_personal_data(docs, ["doc_id"]))
    assert all(any(s.kind == "iban" for s in row.spans) for row in proposed.values())
    assert all(any(s.kind == "iban" for s in accepted[i].spans) == (i < 100) for i in accepted)


def test_repeated_lines_keep_the_first(docs):
    found = by_id(repeated_lines.remove_repeated_units(docs))
    assert found[6].removed == [] and found[8].removed == [] and len(found[7].removed) > 0
    assert sum(r.end - r.start for r in found[9].removed) > 0.8 * len(NEAR)


def test_repeated_lines_go_with_their_short_sentences(spark, tmp_path):
    line = "Oh no. The ferry left the harbour long before seven. Why? Nobody knows.\n"
    texts = [(1, line + "Read more\n"), (2, "New début here.\n" + line.upper() + "\nread more!\nOh no. It rains.\n"),
             (3, "Quite. The ferry left the harbour long before seven. Nobody knows."),
             (None, "Top\nleft"), (None, "Top\nright")]
    spark.createDataFrame(texts, DOCS.split(", lang")[0]).write.parquet(str(tmp_path / "documents.parquet"))
    found = repeated_lines.document_repeated_lines(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r.kept_text for r in found if r.doc_id}
    assert kept == {1: texts[0][1], 2: "New début here.\n\nOh no. It rains.\n", 3: "Quite. Nobody knows."}
    assert sorted(r.n_removed for r in found if r.doc_id is None) == [0, 1]
    assert [r.n_removed for r in found if r.doc_id == 2] == [2]


def test_toxicity_and_language_on_held_out_rows(spark):
    draw = random.Random(11)
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 5 == 0
        words = prose(60, 1000 + i).split()
        if toxic:
            words[draw.randrange(60)] = draw.choice(["blorkish", "blorking", "snarfel"])
        lang = ("aa", "bb")[i % 2]
        rows.append((i, " ".join(w + ("oq" if lang == "bb" else "") for w in words), lang))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    held = toxicity.score(docs, model).filter(toxicity.fold("doc_id", 4) == 2).collect()
    assert sum((r.score >= toxicity.THRESHOLD) == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    table = languages.fit(docs.filter(languages.fold("doc_id", 3) != 1))
    predicted = languages.predict(docs, *table).filter(languages.fold("doc_id", 3) == 1).collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in predicted)


def test_terms_that_are_toxic_only_together(spark):
    # No sum of two weights and a bias fits all four: neither or both mean toxic, one alone clean.
    mentions = ["", "blorkish", "snarfel", "blorkish snarfel"]
    kinds = [0] * 2 + [1] * 4 + [2] * 4 + [3] * 6
    rows = [(i, f"{prose(12, 5000 + i)} {mentions[kinds[i % 16]]}") for i in range(1600)]
    labels = [(i, int(kinds[i % 16] in (0, 3))) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    held = toxicity.score(docs, model).filter(toxicity.fold("doc_id", 4) == 2).collect()
    right = Counter(kinds[r.doc_id % 16] for r in held if (r.score >= 0.5) == bool(labels[r.doc_id][1]))
    total = Counter(kinds[r.doc_id % 16] for r in held)
    assert all(right[kind] >= 0.85 * total[kind] for kind in range(4)), (right, total)


def test_only_letters_have_a_language(spark):
    docs = spark.createDataFrame([(1, "plain words", "aa"), (2, "🙂🎉 𝟙𝟚", None), (3, "𐐀𐐁", None)],
                                 "doc_id long, text string, lang string")
    found = by_id(languages.predict(docs, *languages.fit(docs)))
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["aa", "und", "aa"]


def test_stages_decide_row_by_row(spark, data_dir):
    copy, blank = prose(90, 12), " "
    rows = [(1, "clean"), (1, PASSAGE), (None, PASSAGE), (None, "clean too"), (2, copy), (3, copy), (3, "other"),
            (None, copy), (4, blank), (4, blank), (5, blank)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda stage: Counter(tuple(r) for r in stage(spark, docs, data_dir).collect())
    assert left(corpus_pipeline.without_benchmarks) == Counter(r for r in rows if r[1] != PASSAGE)
    assert left(corpus_pipeline.without_near_duplicates) == Counter(
        [(1, "clean"), (1, PASSAGE), (None, "clean too"), (2, copy), (3, "other"), (4, blank), (5, blank)])


def test_stages_keep_columns_of_any_name(spark, data_dir):
    names = ["toxicity score", "row key", "kept", "decoded", "spans", "component_id", "bits"]
    rows = [(i, prose(40, 60 + i), *(f"{name} {i}" for name in names)) for i in range(6)] + [(9, prose(40, 60), *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
    left = {r.doc_id: r for r in docs.collect()}
    assert sorted(left) == list(range(6)) and all(left[i][name] == f"{name} {i}" for i in left for name in names)


def test_rows_are_split_by_keys_without_loss(spark):
    from tessera.llm.bitmaps import split_by_keys
    rows = spark.range(-5000, 5000).selectExpr("id", "id * 1234567891 AS `some key`").union(spark.sql("SELECT 1L, NULL"))
    may, surely_not = split_by_keys(rows, "some key", rows.filter("id % 10 = 0").select("some key"))
    may, surely_not = ({r.id for r in side.collect() if r["some key"] is not None} for side in (may, surely_not))
    assert {i for i in range(-5000, 5000) if i % 10 == 0} <= may and len(may) < 1100
    assert not may & surely_not and len(may | surely_not) == 10_000


def test_links_are_joined_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LINKS", 5)
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(0, 400) if i % 40] + [(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(150)]
    draw.shuffle(links)
    group = {x: x for link in links for x in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.join_groups(spark.createDataFrame(links, "a long, b long").repartition(20))
    assert dict(map(tuple, found.collect())) == {x: g for x, g in group.items() if x != g}


def test_many_notices_and_addresses_equal_a_plain_scan(spark):
    """One very long text each; all addresses are made up."""
    draw = random.Random(4)
    notices = ["under the MIT License, ", "Apache-License version 2; ", "CC-BY (NC) ", "of course "]
    licence = "".join(draw.choice(notices) for _ in range(100_000))
    log = "".join(f"from {draw.randrange(400)}.{draw.randrange(256)}.0.{draw.randrange(256)} ok\n" for _ in range(100_000))
    docs = spark.createDataFrame([(1, licence), (2, log)], "doc_id long, text string")
    words = " ".join(re.findall("[a-z0-9]+", licence.lower()))
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    expected, place = [], {0: 0}
    for number, m in enumerate(re.finditer(" ", words), 1):
        place[m.end()] = number
    for label, phrase in phrases.items():
        expected += [(place[m.start()], label) for m in re.finditer(phrase, words)]
    found = by_id(licenses.find_licenses(docs.filter("doc_id = 1")))[1].notices
    assert [(n.first_word, n.label) for n in found if n.tier == 0] == sorted(expected)
    valid = [(m.start(), m.end()) for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", log) if int(m[0].split(".")[0]) < 256]
    found = personal_data.find_personal_data(docs.filter("doc_id = 2"), ["doc_id"]).first().spans
    assert [(s.start, s.end) for s in found if s.kind == "ip"] == valid


def test_long_texts_have_the_language_of_their_parts(spark, monkeypatch):
    texts = [(1, prose(3000, 1), "aa"), (2, prose(3000, 2).replace("a", "ж").replace("e", "я€𐐀"), "bb")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    def run():
        names, table = languages.fit(docs)
        return names, table.tolist(), languages.predict(docs, names, table).orderBy("doc_id").collect()
    whole = run()
    monkeypatch.setattr(languages, "PIECE", 777)
    monkeypatch.setattr("tessera.llm.blocks.BLOCK_TEXTS", 1)
    pieces = run()
    assert pieces[:2] == whole[:2] and [r.lang_pred for r in whole[2]] == ["aa", "bb"]
    assert [r.score for r in pieces[2]] == pytest.approx([r.score for r in whole[2]])


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, data_dir):
    left = corpus_pipeline.run(spark, data_dir).collect()
    ids = Counter(r.doc_id for r in left)
    assert all(r.round_trip for r in left)
    assert ids[8] == 1 and not {7, 9, 10, 11} & set(ids) and {14, 15, 16, 20, 30} <= set(ids)
