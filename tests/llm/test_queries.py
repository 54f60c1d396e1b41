"""The operators as they are applied to whole tables, against plain versions of the
same rules; the same on empty tables; and the stages of the corpus pipeline. All
added texts are made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metrogrid.llm import bpe, queries
from test_operators import brute_spans

TABLES = ["documents", "pages", "benchmark", "labels", "embeddings"]
ALL = [queries.bpe_round_trip, queries.near_duplicate_documents, queries.document_quality, queries.benchmark_leaks,
       queries.document_token_counts, queries.document_languages, queries.page_archives, queries.document_personal_data,
       queries.document_fingerprints, queries.document_licenses, queries.nearest_vectors]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_queries(spark, folder, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(queries.vocabulary("byte_bpe_50k.json"))
    found = by_id(queries.bpe_round_trip(spark, folder))
    for doc, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert found[doc][1:4] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    library = Tokenizer.from_str(queries.vocabulary("word_bpe_49k.json"))
    sizes = {doc: len(library.encode(text, add_special_tokens=False).ids) for doc, text in texts.items()}
    assert {doc: tuple(r) for doc, r in by_id(queries.document_token_counts(spark, folder)).items()} == {
        doc: (doc, len(text.encode()), sizes[doc], sizes[doc] > 2048) for doc, text in texts.items()}


def test_page_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    original = lambda page, html: None if len(html) < 100 or first[html] == page else first[html]
    assert {page: tuple(r)[1:5] for page, r in by_id(queries.page_archives(spark, folder), "page_id").items()} == {
        page: (len(html), hashlib.sha256(html).hexdigest(), "response" if original(page, html) is None else "revisit", original(page, html))
        for page, html in pages.items()}


def test_personal_data(spark, folder, texts):
    kinds = ["email", "ip", "card", "phone"]
    found = by_id(queries.document_personal_data(spark, folder))
    for doc, text in texts.items():
        spans = [f"{kinds[kind]}:{start}:{end}" for start, end, kind in brute_spans(text)]
        assert [found[doc][f"n_{k}"] for k in kinds] == [sum(s.startswith(k) for s in spans) for k in kinds]
        assert found[doc].base_sha256 == digest(",".join(spans)) and set(spans) <= set(found[doc].spans.split(","))


def test_fingerprints(spark, folder, texts):
    found, order = by_id(queries.document_fingerprints(spark, folder)), sorted(texts, reverse=True)
    for doc, after in zip(order, order[1:] + order[:1]):
        text, take = texts[doc], len(texts[doc]) // 3
        assert (found[doc].n_chars, found[doc].edited_sha256) == (len(text), digest(text[:len(text) - take] + texts[after][:take]))
        assert found[doc].near_next == 1 or found[doc].fingerprint != found[after].fingerprint


def test_licenses(spark, folder, texts):
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    found = by_id(queries.document_licenses(spark, folder))
    for doc, text in texts.items():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for i in range(len(words)) for label, p in phrases.items() if words[i:i + len(p)] == p]
        starts = [i for i, _ in places]
        assert tuple(found[doc])[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                          ",".join(sorted({label for _, label in places})))


def test_all_queries_on_empty_tables(spark, folder, scratch_dir):
    for table in TABLES:
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{scratch_dir}/{table}.parquet")
    for query in ALL:
        assert query(spark, scratch_dir).collect() == [], query.__name__
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []


def test_pipeline_stages(spark, folder):
    """Added documents meet the stage that is meant for them, and a clean one passes all."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = sorted({w for r in docs.where("lang = 'en'").collect() for w in re.findall(r"\b[a-z]{3,}\b", r.text or "")})
    prose = lambda seed: " ".join(random.Random(seed).choices(known, k=150))
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=len)
    clean, copied, leaked, personal, unknown, copy = range(10**6, 10**6 + 6)
    added = {clean: prose(1), copied: prose(2), copy: prose(2) + " again", leaked: f"{prose(3)} {item} {prose(4)}",
             personal: f"{prose(5)} made.up@example.org {prose(6)}", unknown: "12 34 !?"}
    docs = docs.unionByName(spark.createDataFrame(
        [(doc, text, "en", "made-up", len(text)) for doc, text in added.items()], docs.schema)).checkpoint()
    columns, gone = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder).checkpoint()
        left = by_id(docs.where(F.col("doc_id") >= 10**6))
        gone.append(set(added) - set(left))
        assert docs.columns == columns
    assert gone == [{unknown}, {unknown, copy}, {unknown, copy, leaked}, {unknown, copy, leaked}]
    assert left[clean].text == added[clean] and "made.up@" not in left[personal].text
    assert all(r.n_chars == len(r.text) for r in left.values())
    tokens = corpus_pipeline.STAGES[4][1](spark, docs, folder)
    assert tokens.count() == docs.count() and "text" not in tokens.columns
    back = bpe.detokenize(tokens.where(F.col("doc_id") >= 10**6), queries.vocabulary("byte_bpe_50k.json"))
    assert {r.doc_id: r.text for r in back.collect()} == {doc: r.text for doc, r in left.items()}
