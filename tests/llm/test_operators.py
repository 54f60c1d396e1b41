"""The corpus operators on small hand-made texts, against the tokenizers library,
brute force and exact round trips. All texts are made up for the tests."""

import hashlib
import io
import itertools
import math
import os
import random
import re
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metrogrid.llm import (bpe, components, contamination, fingerprints, languages, licenses, near_duplicates,
                           personal_data, quality, token_counts, warc)
from metrogrid.llm.queries import vocabulary

DOCS = "doc_id long, text string, lang string, source string, n_tokens string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "vi", "na") for b in ("ra", "ti", "mo", "len", "sk", "du", "po")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, and a column named like a result."""
    rows = [(1, None, None, None, "x"), (2, "", "en", "a", "x"), (3, " \n", "en", "a", "x"), (4, prose(1, 30), "en", "a", None),
            (4, prose(1, 30), "en", "a", None), (5, prose(1, 30), None, "b", "x"), (None, prose(2, 9), "fr", "b", "x"),
            (6, "12 !? 34", "fr", None, "x"), (7, prose(3, 20_000), "en", "a", "x"), (8, "w" * 50_000, "fr", "b", "x")]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = ["", " ", "it's  \n\n x\t", "<|endoftext|> a<|endoftext|>", "é́ Σ İ 12½ \x1c\x1d", "日本語 テスト 🙂🙂", "-" * 300, "a" * 90]


def test_bpe_equals_library_and_decodes(spark, odd):
    from tokenizers import Tokenizer
    source = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(source)
    chance = random.Random(5)
    parts = ["'s", " ", "\n", "the", "ing", "12", "é", "!", "ABC", "　", "<|endoftext|>"]
    texts = ODD_TEXTS + ["".join(chance.choices(parts, k=30)) for _ in range(300)]
    own = bpe.ByteBpe(source)
    encoded = [np.frombuffer(packed, np.int32).tolist() for packed in own.encode(texts)]
    assert encoded == [library.encode(text, add_special_tokens=False).ids for text in texts]
    table, lists = bpe.token_bytes(source), pa.array([None, *encoded, []], pa.list_(pa.int32()))
    assert bpe.decode(lists, table).to_pylist() == [None, *texts, ""]
    assert bpe.decode(lists[5:9], table).to_pylist() == texts[4:8]
    # Half a character, and ids that the vocabulary doesn't have.
    half = library.encode("é́", add_special_tokens=False).ids[:1] + [99_999, -5]
    assert bpe.decode(pa.array([encoded[2], half, [None]], pa.list_(pa.int32())), table).to_pylist() == [
        texts[2], library.decode(half[:1], skip_special_tokens=False), ""]
    back = bpe.detokenize(bpe.tokenize(odd, source), source)
    assert back.drop("token_ids").exceptAll(odd).count() == 0


def test_bpe_caches_stay_small(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_CACHE_BYTES", 20_000)
    monkeypatch.setattr(bpe, "MAX_CACHED_PAIRS", 500)
    monkeypatch.setattr(bpe, "GROUP_CHARS", 2_000)
    source = vocabulary("byte_bpe_50k.json")
    small, free = bpe.ByteBpe(source), bpe.ByteBpe(source)
    chance = random.Random(4)
    texts = ["".join(chance.choices("abcdeit  ", k=chance.choice([0, 40, 900, 5000]))) for _ in range(150)]
    parts = []
    for part in bpe.encode(small, pa.array([*texts, None])):
        parts += part.to_pylist()
        run = 2_000 * 200  # one more group may come on top
        assert sum(map(sys.getsizeof, itertools.chain(small._cache, small._cache.values()))) < 20_000 + run
        assert sum(map(sys.getsizeof, itertools.chain(small._older, small._older.values()))) < 20_000 + run
        assert len(small._apart) < 500 + 5_000
    assert small._older and parts == [*(np.frombuffer(x, np.int32).tolist() for x in free.encode(texts)), None]


def test_token_counts_equal_library_also_when_spliced(spark, odd):
    from tokenizers import Tokenizer
    source = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(source)
    texts = ODD_TEXTS + [prose(8, 400), "x" * 500 + " y"]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.TokenCounter(source).count(texts) == want
    assert token_counts.TokenCounter(source, chunk_chars=40, overlap_chars=4).count(texts) == want
    got = odd.select("doc_id", token_counts.token_count_column(spark, F.col("text"), source).alias("n")).collect()
    assert {r.n for r in got if r.doc_id in (1, 2, 3)} == {0}


def brute_groups(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    chance, texts = random.Random(size), {}
    for base in range(4):
        words = prose(100 + base, 120).split()
        for copy in range(14):
            edited = list(words)
            for at in chance.sample(range(len(edited)), chance.choice([0, 1, 2, 3, 5, 8])):
                edited[at] = f"new{chance.randrange(60)}"
            texts[base * 100 + copy] = " ".join(edited)
    texts |= {900: "one", 901: "ONE", 902: "", 903: "two words", 904: "two words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs, shingle_words=size, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_groups(texts, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_odd_and_empty_tables(spark, odd):
    rows = near_duplicates.near_duplicate_groups(odd).collect()
    assert len(rows) == 10
    assert {r.component_id for r in rows if r.doc_id in (4, 5)} == {4}
    assert near_duplicates.near_duplicate_groups(odd.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(101, 100)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_leaks_survive_replaced_words(spark, odd):
    items = spark.createDataFrame([(1, prose(50, 30)), (2, "too short"), (3, None), (4, prose(51, 30))], "item_id long, text string")
    changed = prose(50, 30).split()
    changed[4] = changed[13] = changed[22] = "other"
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(20, prose(60, 40) + " " + " ".join(changed).upper() + ". " + prose(61, 40)), (21, prose(62, 200))], "doc_id long, text string"))
    found = contamination.find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.share) for r in found] == [(20, 1, 40, 0.9)]


def test_no_accepted_replacement_hides_a_leak():
    """All ways to replace a fifth of an item's words leave a seed intact."""
    for n in range(contamination.SPAN, contamination.WINDOW + 1):
        replaced = n - math.ceil(n * contamination.MIN_SHARE - 1e-9)
        seeds = [{start + k for k in mask} for mask in contamination.MASKS for start in range(n - mask[-1])]
        for lost in map(set, itertools.combinations(range(n), replaced)):
            assert any(lost.isdisjoint(seed) for seed in seeds), (n, lost)


def brute_leaks(docs, items):
    """Items laid on documents at every offset."""
    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    found = {}
    for (doc, text), (item, item_text) in itertools.product(docs, items):
        words, wanted = split(text), split(item_text)
        if len(wanted) < contamination.SHORTEST:
            continue
        size = min(len(wanted), contamination.WINDOW)
        for at in range(-len(wanted), len(words)):
            same = [0 <= at + i < len(words) and words[at + i] == w for i, w in enumerate(wanted)]
            best = max(sum(same[i:i + size]) for i in range(len(same) - size + 1)) / size
            if best == 1 or (len(wanted) >= contamination.SPAN and best >= contamination.MIN_SHARE):
                found[doc, item] = max(found.get((doc, item), (0, 0)), (sum(same) / len(same), -at))
    return {pair: (-at, share) for pair, (share, at) in found.items()}


def test_leaks_equal_brute_force(spark):
    chance = random.Random(11)
    items = [(n, prose(100 + n, n)) for n in (1, 3, 4, 5, 7, 8, 10, 15, 20, 33)] + [(50, None), (51, "")]
    docs = [(900, None), (901, ""), (902, prose(102, 2))]
    for number in range(120):
        words = chance.choice(items[:10])[1].split()
        for at in chance.sample(range(len(words)), chance.randint(0, max(1, len(words) // 4))):
            words[at] = "other"
        words = words[chance.choice([0, 0, 3]):]
        docs.append((number, " ".join([prose(number, chance.randint(0, 9)), *words, prose(number, chance.randint(0, 9))])))
    found = contamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = brute_leaks(docs, items)
    assert {(r.doc_id, r.item_id): (r.first_word, pytest.approx(r.share)) for r in found} == expected
    assert len(found) == len(expected) > 60 and {item for _, item in expected} == {4, 5, 7, 8, 10, 15, 20, 33}


def test_archives_round_trip_over_tiny_splits(spark, scratch_dir):
    # A payload that itself holds gzip magic bytes must not start a record.
    pages = [(1, "http://a.example/\r\nX: y", "p" * 200), (2, None, "p" * 200), (3, "u", "short"), (4, "u", "short"),
             (5, "u", None), (None, "u", "q" * 150), (7, "u", "\x1f\x8b\x08" + prose(4, 3000))]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w")
    for split in (50, 1 << 20):
        got = {r.record_id: r for r in warc.read_archives(spark, files, split).collect()}
        assert len(got) == len(pages)
        assert got["urn:page:2"].record_type == "revisit" and got["urn:page:2"].refers_to == "urn:page:1"
        assert got["urn:page:2"].payload_bytes == 200
        assert got["urn:page:4"].record_type == "response" and got["urn:page:5"].payload_bytes == 0
        assert got["urn:page:7"].payload.decode() == pages[6][2]
        assert got["urn:page:2"].payload_digest == hashlib.sha256(b"p" * 200).hexdigest()


def test_archives_are_read_by_many_tasks(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", prose(i, 60)) for i in range(200)], "page_id long, url string, html string")
    files = warc.write_archives(pages.coalesce(1), f"{scratch_dir}/w")
    assert files.count() == 1 and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    tasks = warc.read_archives(spark, files, 2000).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) >= 4 and sum(t["count"] for t in tasks) == 200


def test_archive_ranges_own_each_record_once():
    # Made-up archive: payloads over several reads, and members that are no records.
    chance, packed, junk = random.Random(3), b"", zlib.compressobj(wbits=31)
    other = warc.MAGIC + chance.randbytes(40) + junk.compress(b"no record") + junk.flush()
    for i in range(60):
        payload = chance.randbytes(2_500_000 if i == 30 else chance.choice([0, 5, 9000]))
        packed += warc._record({"payload": payload, "refers_to": None, "url": "u", "page_id": i, "digest": "d"}, "2026")
        packed += other * (i % 7 == 0)
    source = io.BytesIO(packed)
    source.size = lambda: len(packed)
    for split in (7777, 1 << 20, len(packed)):
        found = [r[1] for start in range(0, len(packed), split) for r in warc.records_from(source, start, start + split)]
        assert found == [f"urn:page:{i}" for i in range(60)]


def test_personal_data_patterns_and_consistency(spark, odd):
    # Invented contact data.
    text = "Call +1 (503) 555-8963 or bob.7@mail.example.com, 10.0.0.1 not 300.1.1.1; card 4111 1111 1111 1111."
    spans, failed = personal_data.pattern_spans(text)
    assert [(text[a:b], personal_data.KINDS[k]) for a, b, k in spans] == [
        ("+1 (503) 555-8963", "phone"), ("bob.7@mail.example.com", "email"), ("10.0.0.1", "ip"), ("4111 1111 1111 1111", "card")]
    assert [text[a:b] for a, b in failed] == ["300.1.1.1"]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(100 + i, f"Call +1 (503) 555-{1000 + i} now") for i in range(50)] + [(99, text + " Again 555-8963 please")], "doc_id long, text string"))
    model = personal_data.learn(docs)
    redacted = {r[0]: r[1] for r in docs.select("doc_id", personal_data.redact_column(spark, F.col("text"), model)).collect()}
    assert redacted[99] == "Call <phone> or <email>, <ip> not 300.1.1.1; card <card>. Again <phone> please"
    assert redacted[1] is None and redacted[6] == "12 !? 34"


def brute_spans(text):
    """The same patterns tried at each place in turn, the checks after them."""
    out = []
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for number, (kind, pattern) in enumerate(kinds.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and all(p.strip("0") == "" or float(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn % 10 == 0 or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((*m.span(), number))
    return sorted(out, key=lambda s: (s[0], s[2]))


def test_personal_data_patterns_equal_brute_force():
    chance = random.Random(11)
    parts = ["1", "9", "0", "25", "4111 1111 1111 1111", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "10.0.0.1", "é"]
    for _ in range(4000):
        text = "".join(chance.choices(parts, k=chance.randrange(30)))
        assert personal_data.pattern_spans(text)[0] == brute_spans(text), text
    zeros = "0" * 9000 + "1.1.1.1 "
    assert personal_data.pattern_spans(zeros + "7" * 9000 + ".1.1.1")[0] == [(0, 9007, 1)]


def test_bare_numbers_are_found_whatever_else_a_text_has(spark):
    # Invented contact data.
    docs = spark.createDataFrame([(i, f"Call +1 (503) 555-{1000 + i} now, item 12-{i}") for i in range(60)] + [
        (100, "ask 555-8963"), (101, "ask 555-8963 at 10.0.0.1"), (102, "item 12-7 costs 1999")], "doc_id long, text string")
    model = personal_data.learn(docs)
    redacted = {r[0]: r[1] for r in docs.select("doc_id", personal_data.redact_column(spark, F.col("text"), model)).collect()}
    assert [redacted[i] for i in (100, 101, 102)] == ["ask <phone>", "ask <phone> at <ip>", "item 12-7 costs 1999"]


def test_names_of_addresses_are_personal_data(spark):
    # Invented contact data.
    text = "Ask Jane.Doe: mailto:jane.doe@example.com, support@example.com. " + "Then jane.doe, (jane.doe) " * 9 + "or support at example.com"
    docs = spark.createDataFrame([(i, f"our support {prose(i, 9)} a{i}@example.com") for i in range(50)] + [
        (99, text), (100, "jane.doe")], "doc_id long, text string")
    model = personal_data.learn(docs)
    redacted = {r[0]: r[1] for r in docs.select("doc_id", personal_data.redact_column(spark, F.col("text"), model)).collect()}
    assert redacted[99] == "Ask <email>: mailto:<email>, <email>. " + "Then <email>, (<email>) " * 9 + "or support at example.com"
    assert redacted[100] == "jane.doe"


def test_ordinary_words_are_counted_in_all_documents(spark):
    # Of 25,000 documents, 25 have each of the words common0 to common39; 24 have rarely0 to rarely39.
    docs = spark.range(25_000).selectExpr("id as doc_id", """concat_ws(' ', if(id < 1000, concat('common', id % 40), 'x'),
                                                                   if(id < 960, concat('rarely', id % 40), 'x')) as text""")
    assert personal_data.learn(docs.repartition(3)).ordinary == {f"common{n}" for n in range(40)}


def test_languages_held_out_and_mixed(spark, odd):
    make = lambda kinds, seed: " ".join(random.Random(seed).choices(kinds, k=60))
    kinds = {"aa": [w + "en" for w in WORDS], "bb": [w[::-1] + "o" for w in WORDS]}
    docs = spark.createDataFrame([(i, make(kinds[lang], i), lang) for i in range(60) for lang in kinds], "doc_id long, text string, lang string")
    model = languages.learn(docs)
    tests = [(lang, make(kinds[lang], 900 + i)) for i in range(20) for lang in kinds]
    shares, _ = model.mixtures([t for _, t in tests])
    assert [model.languages[i] for i in shares.argmax(axis=1)] == [lang for lang, _ in tests]
    _, both = model.mixtures([make(kinds["aa"], 1) + " " + make(kinds["bb"], 2)])
    assert both.all()
    found = {r[0]: r[1].lang for r in odd.select("doc_id", languages.language_column(spark, F.col("text"), model)).collect()}
    assert found[1] == found[2] == found[6] == "und" and found[7] in kinds
    assert languages.learn(docs.limit(0)).languages == []


def test_languages_are_learned_from_all_documents(spark):
    # Each trigram of the only text is counted once for each of the 12,000 documents.
    docs = spark.range(12_000).selectExpr("id as doc_id", "'abc' as text", "'aa' as lang")
    logs = languages.learn(docs.repartition(3)).logs[0, 1:]
    assert np.exp(logs.max() - logs.min()) == pytest.approx(12_000.1 / 0.1, rel=1e-3)


def test_documents_in_three_languages_are_kept(spark):
    kinds = {"aa": [w + "en" for w in WORDS], "bb": [w[::-1] + "o" for w in WORDS], "cc": [w.replace("a", "y") + "ux" for w in WORDS]}
    make = lambda lang, seed: " ".join(random.Random(seed).choices(kinds[lang], k=60))
    rows = [(i, make(lang, i), lang) for i in range(60) for lang in kinds]
    mixed = [(100, " ".join(make(lang, 900) for lang in kinds), None), (101, "12 !? 34", None), (102, None, None)]
    docs = spark.createDataFrame(rows + mixed, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.where("doc_id >= 100").collect()] == [100]


def test_fingerprints_and_edits(spark, odd):
    rows = fingerprints.compare_with_edits(odd).select("*", fingerprints.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near")).collect()
    by = {r.doc_id: r for r in rows}
    assert len(rows) == 9 and by[4].sketch == by[5].sketch
    long, after = prose(3, 20_000), "12 !? 34"
    assert by[7].edited_text == long[:len(long) - len(long) // 3] + after
    assert 0.5 < by[7].near < 0.8
    assert by[1].edited_text == ""


def true_shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + fingerprints.SHINGLE_WORDS]) for i in range(max(1, len(words) - fingerprints.SHINGLE_WORDS + 1))}


def test_likeness_and_containment_against_whole_sets(spark):
    """Exact for short texts, close for long ones, also between very unequal ones."""
    pairs = []
    for number, (n, kept) in enumerate(itertools.product((6, 20, 60, 150, 600, 3000), (0.1, 0.5, 0.9))):
        text = prose(number, n)
        start = " ".join(text.split()[:max(1, int(n * kept))])
        pairs += [(text, start + " " + prose(999 - number, n // 4)), (start, text)]
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "id long, a string, b string")
    both = fingerprints.with_sketch(fingerprints.with_sketch(rows, F.col("a"), "_a"), F.col("b"), "_b")
    found = both.select("a", "b", fingerprints.likeness(F.col("_a"), F.col("_b")).alias("likeness"),
                        fingerprints.containment(F.col("_a"), F.col("_b")).alias("containment")).collect()
    for row in found:
        a, b = true_shingles(row.a), true_shingles(row.b)
        allowed = 1e-9 if max(len(a), len(b)) < fingerprints.LEAST_KEPT else 0.2
        assert abs(row.likeness - len(a & b) / len(a | b)) <= allowed
        assert row.containment is None or abs(row.containment - len(a & b) / len(a)) <= allowed


def test_licences(spark, odd):
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(50, "x Licensed under the Apache License, Version 2.0. All rights reserved."), (51, "the apache license")], "doc_id long, text string"))
    found = docs.select("doc_id", licenses.license_column(spark, F.col("text"), licenses.word_rarity(docs)).alias("f")).collect()
    places = {r.doc_id: [(p.label, p.start) for p in r.f.places] for r in found}
    assert places[50] == [("apache-2.0", 1), ("reserved", 9)] and places[51] == places[1] == []


def test_licence_notices_with_words_left_out_or_added():
    index = licenses.LicenseIndex({})
    found = lambda text: [(label, a, b) for label, a, b, plain, _ in index.scan(text)[1] if not plain]
    assert found("It is licensed under the Apache License 2.0 now") == [("apache-2.0", 2, 9)]
    assert found("Released under the terms of the MIT License. " * 2) == [("mit", 0, 8), ("mit", 8, 16)]
    assert found("Permission to use, copy, modify, and distribute this software for any purpose with or without fee") == [("isc", 0, 16)]
    assert found("apache version license the under licensed") == found("apache " * 50) == []


GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
    Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""


@pytest.mark.parametrize("text, labels", [
    (GNU_HEADER.format("", "3"), {"gpl-3.0"}), (GNU_HEADER.format("", "2"), {"gpl-2.0"}),
    (GNU_HEADER.format("Lesser ", "2.1"), {"lgpl-2.1"}), (GNU_HEADER.format("Affero ", "3"), {"agpl-3.0"}),
    ("Text is available under the Creative Commons Attribution-ShareAlike License 4.0; additional terms may apply.", {"cc-by-sa-4.0"}),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", {"cc-by-sa-3.0"}),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"cc-by-4.0"}),
    ("Available under the Creative Commons Attribution-ShareAlike License.", {"cc-by-sa"}),
    ("Licensed under CC BY-NC-SA 4.0.", {"cc-by-nc-sa-4.0"}), ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
    ("The data are released under CC0.", {"cc0-1.0"}), ("Licensed under the GPLv2 or later", {"gpl-2.0"}),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
     "which is available at", {"epl-2.0"}),
    ("The contents of this file are subject to the Mozilla Public License Version 1.1", {"mpl-1.1"}),
    ("Licensed under the GNU Lesser General Public License", {"lgpl"}),
    ("Licensed under the Apache License, Version 1.1", {"apache-1.1"}),
    ("The general public needs a license, version 3 of the creative work is in common use", set())])
def test_usual_licence_notices(text, labels):
    found = licenses.LicenseIndex({}).scan(text)[1]
    assert {label for label, _, _, plain, _ in found if not plain} == labels


def test_quality_finds_marked_words(spark, odd):
    texts = [(i, prose(i, 40) + (" vile" if i % 4 == 0 else ""), "s", "en") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 4 == 0)) for i in range(150)], "doc_id long, quality int, toxic int")
    models = quality.learn(docs, labels)
    scores = {r.doc_id: r.toxic for r in quality.score(docs, models, F.col("source"), F.col("lang")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(150, 200))
    assert quality.score(odd, models, F.col("source"), F.col("lang")).count() == 10


def test_sites_count_by_their_other_documents(spark):
    """A document alone on its site keeps its own score, few neighbours move it a little, many a lot."""
    sites = {"bad": (300, 0.9), "few": (3, 0.9), "good": (300, 0.05), "mixed": (300, 0.3)}
    rows = [(f"{site} {i}", site, "p", score, 0.0) for site, (n, score) in sites.items() for i in range(n)]
    rows += [(f"{site} own", site, "p", 0.5, 0.0) for site in (*sites, "alone")]
    scored = spark.createDataFrame(rows, "id string, _host string, _path string, poor_text double, toxic_text double")
    poor = {r.id: r.poor for r in quality.with_sites(scored, "id").collect()}
    assert len(poor) == len(rows)
    assert poor["alone own"] == pytest.approx(0.5)
    assert poor["good own"] < poor["mixed own"] < 0.5 < poor["few own"] < poor["bad own"] - 0.02


def test_sites_improve_unsure_scores(spark):
    """Sites differ in their share of poor documents; the text tells little about each."""
    chance, rows, poor = random.Random(3), [], {}
    for site in range(60):
        share = chance.betavariate(0.6, 0.9)
        for number in range(chance.choice([1, 2, 5, 60])):
            key = site * 1000 + number
            poor[key] = chance.random() < share
            evidence = chance.gauss(0.8 if poor[key] else -0.8, 1.2)
            rows.append((key, str(site), "", 1 / (1 + math.exp(-evidence)), 0.0))
    scored = spark.createDataFrame(rows, "id long, _host string, _path string, poor_text double, toxic_text double")
    found = quality.with_sites(scored, "id").collect()
    loss = lambda name: -sum(math.log(r[name] if poor[r.id] else 1 - r[name]) for r in found) / len(found)
    assert loss("poor") < loss("poor_text") - 0.01
