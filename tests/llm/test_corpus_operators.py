"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from penscore.llm import (
    archive,
    digest_index,
    fingerprints,
    language,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    sampling,
    stages,
    toxicity,
)
from penscore.llm.components import connected_components
from penscore.llm.suffixes import common_prefixes, suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string, id long, digest string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeg") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Plain, copied, nearly copied, empty, null, blank, long and repetitive texts."""
    rng = random.Random(4)
    base = [words(rng, n) for n in (3, 40, 60, 90, 400, 1)]
    near = [base[3].replace(" ", " x ", k) for k in (1, 2, 3)]
    odd = [None, "", "   ", "\n\t", "é ß", "Z", "ab " * 700, words(rng, 6000)]
    shared = words(rng, 40)
    return [*base, *base[:3], *near, *odd, f"{words(rng, 9)} {shared} {words(rng, 9)}", f"{words(rng, 7)} {shared}"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns share names with columns that the operators use inside.
    rows = [(i * 7, t, "en", None if i % 5 == 0 else f"s{i % 3}", "r", i, "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_largest_id_and_later_batches_add_only_new_texts(spark, docs, texts, none, tmp_path):
    index = digest_index.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    found = {r["id"]: r for r in digest_index.deduplicate(docs, index).collect()}
    plain = [t or "" for t in texts]
    for i, t in enumerate(plain):
        same = [k * 7 for k, other in enumerate(plain) if other == t]
        assert (found[i * 7]["keep_id"], found[i * 7]["group_size"]) == (max(same), len(same))
    stored = index.rows().count()
    assert stored == len(set(plain))
    more = spark.createDataFrame([(1000, plain[1]), (1001, "new"), (1002, "new")], "doc_id long, text string")
    later = {r["id"]: r for r in digest_index.deduplicate(more, index).collect()}
    assert later[1000]["keep_id"] == found[7]["keep_id"] and not later[1000]["kept"]
    assert [later[k]["kept"] for k in (1001, 1002)] == [False, True] and index.rows().count() == stored + 1
    assert digest_index.deduplicate(none, index).count() == 0
    fresh = digest_index.DigestIndex(spark, str(tmp_path / "other"), buckets=4)
    rest = digest_index.unique_documents(docs.union(docs), fresh)
    assert rest.columns == docs.columns and rest.count() == stored


def shingles(text, width):
    w = WORD.findall((text or "").lower())
    return set(zip(*(w[k:] for k in range(width)))) if len(w) >= width else {tuple(w)} - {()}


def groups_of_near_copies(texts, width):
    """Least index reachable from each text over all pairs that are 80 % alike, and the set sizes."""
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(g, len(s)) for g, s in zip(group, sets)]


def test_near_copies_match_all_pairs(docs, texts, none):
    found = {r["id"]: r for r in near_duplicates.near_duplicates(docs, width=2).collect()}
    got = [(found[i * 7]["component_id"] // 7, found[i * 7]["n_shingles"]) for i in range(len(texts))]
    assert got == groups_of_near_copies(texts, 2)
    assert near_duplicates.near_duplicates(none, width=2).count() == 0


def edited(rng, text, most):
    """The text with up to ``most`` words replaced from a small pool."""
    out = text.split()
    for _ in range(rng.randint(0, most)):
        out[rng.randrange(len(out))] = rng.choice(("aa", "bb", "cc"))
    return " ".join(out)


@pytest.mark.parametrize("pairs_per_member", (0, 16))
def test_crowded_bands_lose_no_link(spark, monkeypatch, pairs_per_member):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_MEMBER", pairs_per_member)
    rng = random.Random(8)
    bases = [words(rng, 80), words(rng, 120)]
    many = [edited(rng, bases[i % 2], 9) for i in range(240)]
    rows = spark.createDataFrame(list(enumerate(many)), "doc_id long, text string")
    found = {r["id"]: r for r in near_duplicates.near_duplicates(rows).collect()}
    want = groups_of_near_copies(many, 5)
    assert [(found[i]["component_id"], found[i]["n_shingles"]) for i in range(len(many))] == want
    assert 20 < len({g for g, _ in want}) < 230


def test_bands_of_members_with_many_pairs_in_all_are_crowded(spark):
    # 20 members share 8 bands: 9.5 pairs for each in a band, 76 in all. Two others share one band.
    rows = [(band, i, i) for band in range(8) for i in range(20)] + [(8, 50, 50), (8, 51, 51), (9, 60, 60), (9, 61, 60)]
    placed = spark.createDataFrame(rows, "band long, id long, component long")
    found = dict(near_duplicates._open_bands(placed).collect())
    assert found == {**dict.fromkeys(range(8), True), 8: False}


def test_differences_of_linked_sets_meet_in_their_prefixes():
    rng = np.random.default_rng(3)
    pivot, met, sets = np.arange(100, dtype=np.uint64), 0, []
    for _ in range(120):  # runs of replaced members that overlap, and a few replaced at random
        own, at = pivot.copy(), rng.integers(0, 6)
        own[at : at + rng.integers(0, 25)] += np.uint64(100)
        own[rng.integers(0, 100, 3)] = rng.integers(200, 240, 3)
        sets.append(np.unique(own))

    def linked(a, b):
        return 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))

    prefixes = [near_duplicates.differences(s, pivot, 80) for s in sets]
    for x, (_, first, _, left) in zip(sets, prefixes):
        for y, (_, _, second, right) in zip(sets, prefixes):
            if linked(x, y) and not linked(y, pivot) and not np.array_equal(x, pivot):
                assert np.intersect1d(left[:first], right[:second]).size
                met += 1
    assert met > 200


def test_links_just_above_the_limit_are_found(spark):
    rng, rows = random.Random(12), []
    while len(rows) < 600:
        text = words(rng, 150)
        other = edited(rng, text, 5)
        a, b = shingles(text, 5), shingles(other, 5)
        if 0.8 <= len(a & b) / len(a | b) <= 0.85:
            rows += [(len(rows), text), (len(rows) + 1, other)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("kept").count() == 300


def test_register_estimate_is_close_to_the_similarity():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    a, b = near_duplicates.registers(pool[:1200]), near_duplicates.registers(pool[300:])
    counts = [np.array([x]) for x in ((a > b).sum(), (a < b).sum(), 1200, 1200)]
    assert abs(near_duplicates.similarity(*counts)[0] - 0.6) < 0.08


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 120)] + [(5, 5)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert set(found.values()) == {0, 100} and len(found) == 51


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>a</p>" * 30, None, "", "<p>a</p>" * 30, "é" * 5000, "<p>a</p>" * 30, "x\r\n\r\ny"]
    pages = spark.createDataFrame([(9 - i, f"http://e.example/{i} ü\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archive.write_archives(pages, str(tmp_path / "warc"))
    found = {r["page_id"]: r for r in archive.read_archives(spark, str(tmp_path / "warc")).collect()}
    plain = [(h or "").encode() for h in html]
    for i, payload in enumerate(plain):
        first, r = min(9 - k for k, p in enumerate(plain) if p == payload), found[9 - i]
        assert r["payload_bytes"] == len(payload) and r["payload_digest"] == archive.payload_digest(payload)
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == 9 - i else ("revisit", first))
        assert r["url"] == f"http://e.example/{i} ü\n" and r["payload"] == (payload if first == 9 - i else None)
    record = archive.build_record(1, None, b"abc", None, "2000-01-01T00:00:00Z")
    for damaged in (record.replace(b"abc", b"abd"), record[:-5] + record[-4:], b"x" + record):
        with pytest.raises(ValueError):
            archive.parse_record(damaged)
    archive.write_archives(pages.limit(0), str(tmp_path / "empty"))
    assert archive.read_archives(spark, str(tmp_path / "empty")).count() == 0


def test_fingerprints_shuffle_the_texts_once(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = fingerprints.compare_versions(spark.read.parquet(str(tmp_path / "docs")))
        assert found.collect()
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_fingerprints_count_differing_paragraphs(spark, docs, texts, none):
    plain = [t or "" for t in texts]
    found = {r["id"]: r for r in fingerprints.compare_versions(docs).collect()}
    for i, t in enumerate(plain):
        after, part = plain[i - 1], len(t) // 3
        assert found[i * 7]["edited"] == t[: len(t) - part] + after[:part]
        same = [found[k * 7]["fingerprint"] == found[i * 7]["fingerprint"] for k, other in enumerate(plain) if other == t]
        assert all(same)
    lines = [f"line {k}" for k in range(300)]
    pair = spark.createDataFrame([("\n".join(lines), "\n".join([*lines[:200], "other"]))], "a string, b string")
    a, b = (fingerprints.digests(F.col(c)) for c in "ab")
    near = pair.select(a.alias("a"), b.alias("b")).select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0]
    assert near == pytest.approx(200 / 301)
    assert fingerprints.compare_versions(none).count() == 0


def test_long_texts_on_one_line_are_compared_by_sentence(spark):
    text = " ".join(f"Sentence number {k} of {n}." for n in (1, 2) for k in range(60))
    rows = spark.createDataFrame([(1, text), (2, "Short. " * 9)], "doc_id long, text string")
    found = {r["id"]: r for r in fingerprints.compare_versions(rows).collect()}[1]
    own, edited = (set(t.replace(". ", ".\n").split("\n")) - {""} for t in (text, found["edited"]))
    assert len(text) > 2000 and found["near_edited"] == pytest.approx(len(own & edited) / len(own | edited))
    assert [int(found[c].split(":")[0]) for c in ("fingerprint", "edited_fingerprint")] == [len(own), len(edited)]


@pytest.mark.parametrize("shared, own, other", [(0, 0, 0), (5, 3, 2), (9, 40, 50), (20, 200, 150), (0, 900, 7), (50, 500, 500)])
def test_likeness_is_exact_in_every_table(spark, shared, own, other):
    a, b = ("\n".join([*map(str, range(shared)), *(f"{name} {k}" for k in range(n))]) for name, n in (("a", own), ("b", other)))
    pair = spark.createDataFrame([(a, b)], "a string, b string").select(*(fingerprints.digests(F.col(c)).alias(c) for c in "ab"))
    near = pair.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near"))
    assert near.first()["near"] == pytest.approx(shared / (shared + own + other) if shared + own + other else 1)
    # Places in a table are constants: worked out for every digest and cell, they cost most of the time.
    assert not re.search("sqrt|log2", near._jdf.queryExecution().optimizedPlan().toString(), re.IGNORECASE)


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = rng.integers(1, 2 + rng.integers(1, 4), rng.integers(1, 50)).astype(np.uint8)
        raw = text.tobytes()
        order = suffix_array(text, 60)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = [len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(order, order[1:])]
        assert common_prefixes(text, order, 60)[1:].tolist() == shared


@pytest.mark.parametrize("hot_segments", [200_000, 1])
def test_repeated_passages_match_a_scan(docs, texts, none, hot_segments):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(raw[k : k + 100])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[i * 7] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g))
    found = repeated_passages.remove_repeats(docs, hot_segments=hot_segments)
    assert {r["id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found.collect()} == expected
    assert repeated_passages.remove_repeats(none).count() == 0


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_packed_pieces_rebuild_every_document(docs, texts, none):
    from tokenizers import Tokenizer

    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    tokenizer, pieces, sequences = Tokenizer.from_file(path), {}, {}
    for r in packing.pack_documents(docs, path).collect():
        pieces.setdefault(r["id"], []).append((r["start"], np.frombuffer(r["token_ids"], "<u4").tolist()))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids = [k for _, part in sorted(pieces[i * 7]) for k in part]
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
        assert sum(n for _, n in parts) <= 2048
    assert packing.pack_documents(none, path).count() == 0


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_sequences_follow_the_order_of_stored_documents(spark, tmp_path):
    rng = random.Random(6)
    rows = [((k * 7919) % 3000, words(rng, rng.randint(50, 800))) for k in range(3000)]
    stored = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    stored.write.option("maxRecordsPerFile", 700).parquet(str(tmp_path / "docs"))
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    packed = packing.pack_documents(spark.read.parquet(str(tmp_path / "docs")), path, in_file_order=True).collect()
    rank = {id_: k for k, (id_, _) in enumerate(rows)}
    assert {r["id"] for r in packed} == set(rank)
    number = {s: k for k, s in enumerate(sorted({r["sequence_id"] for r in packed}))}
    places = np.array([(rank[r["id"]] / len(rank), number[r["sequence_id"]] / len(number)) for r in packed])
    assert np.abs(places[:, 0] - places[:, 1]).max() < 0.15


def test_best_fit_takes_the_tightest_window():
    tree = packing.CapacityTree(10)
    for window, capacity in enumerate((9, 4, 6)):
        tree.add(capacity, window)
    assert [tree.take(n) for n in (5, 5, 5, 4)] == [(6, 2), (9, 0), None, (4, 1)]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_added_tokens_and_long_blanks_are_encoded_as_the_tokenizer_file_says():
    from tokenizers import Tokenizer

    with open(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", encoding="utf-8") as file:
        vocabulary = file.read()
    encode, tokenizer = packing.encoder(vocabulary), Tokenizer.from_str(vocabulary)
    for text in ("one <|endoftext|> two<|endoftext|>", "a" + " " * 1_200_000 + "b", "plain  text\n"):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert 50256 in encode("one <|endoftext|> two")


def test_language_on_held_out_texts(spark, none):
    rng = random.Random(8)
    sounds = {"aa": "ba no mi ta ra", "bb": "schu ktz grö eff", "cc": "xi qué zhu ño"}
    def text(lang, n):
        return " ".join("".join(rng.choices(sounds[lang].split(), k=2)) for _ in range(n))

    rows = [(i, text(lang, rng.randint(5, 60)), lang) for i, lang in enumerate(list(sounds) * 40)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(i, text(lang, 12), lang) for i, lang in enumerate(list(sounds) * 10)]
    found = {r["id"]: r for r in language.identify(spark.createDataFrame([*tests, (99, None, None), (98, "12 !", None), (97, "", "aa")], "doc_id long, text string, lang string"), model).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in tests]) > 0.9
    assert [found[k]["lang_pred"] for k in (97, 98, 99)] == ["und"] * 3
    assert language.fit(none) is None and language.identify(none, None).count() == 0


def test_every_label_is_in_the_training_sample(spark):
    rows = spark.range(50_000).selectExpr("id", "if(id % 25000 = 7, 'rare', if(id % 2 = 0, 'a', 'b')) AS label")
    found = dict(sampling.sample_per_label(rows, "id", "label", 300).groupBy("label").count().collect())
    assert found["rare"] == 2 and all(200 < found[k] < 400 for k in "ab")


def test_quality_and_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(9)
    def text(bad, toxic):
        w = words(rng, 60).split()
        for k in range(0, 60, 12 if toxic else 100):
            w[k] = "zzvik" + w[k] if toxic else w[k]  # made-up insults share a stem
        return " ".join(x + "###" * (bad and rng.random() < 0.7) for x in w)

    rows = [(i, text(i % 3 == 0, i % 4 == 0), int(i % 3 > 0), int(i % 4 == 0)) for i in range(400)]
    every = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], "doc_id long, text string, quality int, toxic int")
    known = every.where("doc_id < 300")
    measured = quality.measures(every)
    found = dict(quality.score(measured, quality.fit(measured, known)).collect())
    assert np.mean([(found[i] >= 0.5) == good for i, _, good, _ in rows[300:]]) > 0.95 and 0 <= found[900] <= 1
    found = dict(toxicity.score(every, toxicity.fit(known, known)).collect())
    assert np.mean([(found[i] >= 0.5) == bad for i, _, _, bad in rows[300:]]) > 0.9 and found[900] == found[901]
    no_labels = every.where("false")
    assert toxicity.score(none, toxicity.fit(none, no_labels)).count() == 0
    assert quality.score(quality.measures(none), quality.fit(measured, no_labels)).count() == 0


def test_pipeline_stages_keep_document_columns(spark, texts):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["language", "exact duplicates", "near duplicates", "source mix", "packing"]
    left = corpus_pipeline.STAGES[0][1](spark, docs, "")
    lettered = sum(any(c.isalpha() for c in t or "") for t in texts)
    assert left.columns == docs.columns and left.count() == lettered
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.STAGES[0][1](spark, unlabelled, "")
    assert left.count() == left.where("lang is null").count() == lettered


def test_missing_languages_are_predicted(spark):
    rng = random.Random(2)

    def made_up(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40))

    rows = [(i, made_up("abcde" if i % 2 else "vwxyz"), None if i > 70 else "ab" if i % 2 else "vw", "s") for i in range(90)]
    left = stages.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "")
    assert {r.doc_id: r.lang for r in left.collect()} == {i: "ab" if i % 2 else "vw" for i in range(90)}


def test_near_copies_go_also_without_usable_ids(spark):
    rng = random.Random(6)
    text, other = words(rng, 200), words(rng, 50)
    rows = [(None, text, 1), (5, text + " end", 2), (5, other, 3), (None, None, 4), (7, "", 5)]
    left = stages.distinct_content(spark, spark.createDataFrame(rows, "doc_id long, text string, dropped long"), "")
    kept = {r.dropped for r in left.collect()}
    assert left.columns == ["doc_id", "text", "dropped"] and kept in ({1, 3, 4, 5}, {2, 3, 4, 5})


def test_digest_is_the_plain_sha256(spark):
    row = spark.createDataFrame([("é",)], "t string").select(F.hex(digest_index.text_digest(F.col("t")))).first()
    assert row[0].lower() == hashlib.sha256("é".encode()).hexdigest()
