"""The text operators against brute-force versions on small tables, odd rows included.

All texts, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from finsentry.llm import exact_dedup, jaccard_join, packing, pii, quality_rules, secrets, web_archive
from finsentry.llm.fuse_filter import build_filter, may_contain
from finsentry.llm.language import identify_language, learn_dictionaries
from finsentry.llm.packing import plan_slots
from finsentry.llm.quality_model import score_quality
from finsentry.llm.sentencepiece_codec import WordEncoder, encode_and_restore
from finsentry.llm.slices import in_slices
from finsentry.session import BATCH_BYTES, BATCH_KEY

SCHEMA = "doc_id long, text string, lang string, kept string, prefix string, n int"
ODD = [None, "", " \n\t", "a", "a", "A b", "é 漢字 𐍈 naïve", "x" * 3000, "one two three four five six " * 60, "  two  spaces \n here "]


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(("the", "of", "and", f"w{draw.randrange(4000)}", f"v{draw.randrange(4000)}")) for _ in range(words))


def _texts() -> list[str | None]:
    texts = list(ODD)
    for k in range(6):
        words = _prose(k, 120).split()
        texts += [" ".join(words), "  ".join(words), " ".join(words).upper()]
        for place in (10, 40, 70, 100):
            texts.append(" ".join([*words[:place], f"edit{place}", *words[place + 1 :]]))
            texts.append(" ".join([*words[: place // 2], "cut", *words[place // 2 + 1 : place], f"edit{place}", *words[place + 1 :]]))
    return texts


def _table(spark, texts):
    """Documents with columns whose names the operators use inside; the ids are not in text order."""
    rows = [((k * 37) % 1009, t, "en", "x", "y", 3) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return _table(spark, _texts()).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return _table(spark, [])


def test_fuse_filter_has_no_false_negative():
    for n in (0, 1, 2, 3, 50, 20_000):
        keys = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
        fuse = build_filter(keys)
        assert may_contain(fuse, keys).all()
        others = np.random.default_rng(n + 1).integers(0, 1 << 63, 20_000, dtype=np.uint64)
        assert may_contain(fuse, others).mean() < 0.01


def test_exact_dedup(docs, texts, empty):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    expected = {}
    for plain, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        expected |= {i: (keep, len(ids), i == keep, hashlib.sha256(plain.encode()).hexdigest()) for i in ids}
    got = {r[0]: tuple(r[1:]) for r in exact_dedup.deduplicate(docs).collect()}
    assert got == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, e in expected.items() if e[2]}
    assert exact_dedup.deduplicate(empty).count() == 0


def test_near_duplicate_components(docs, texts, empty):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r[0]: tuple(r[1:]) for r in jaccard_join.near_duplicate_components(docs).collect()}
    assert got == {i: (len(sets[i]), root(i)) for i in sets}
    assert len({c for _, c in got.values()}) < len(got) - 20
    assert jaccard_join.near_duplicate_components(empty).count() == 0


def test_half_similar_texts_link_exactly_where_brute_force_does(spark):
    """Texts that share a varying part of one another, around the limit of 80%, with a crowded and a roomy count table."""
    common = _prose(99, 300).split()
    rows = []
    for k in range(60):
        start, length = (k * 7) % 150, 60 + k % 40
        own = _prose(1000 + k, k % 23).split()
        rows.append((k, " ".join(common[start : start + length] + own)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {k: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} for k, w in ((k, t.lower().split()) for k, t in rows)}
    component = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert 5 < len(links) < 1000 and len(set(component.values())) > 10
    for bits in (18, None):
        found = jaccard_join.near_duplicate_components(table, table_bits=bits)
        assert {r["doc_id"]: r["component_id"] for r in found.collect()} == component


def test_quality_rule_counts(docs, texts, empty):
    for row in quality_rules.judge_documents(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(row)[1:6] == counts
        assert row["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.judge_documents(empty).count() == 0


def test_token_ids_of_texts_that_hold_the_end_marker():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.TokenBytes(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    mark = "<|endoftext|>"
    for text in (mark, f"a{mark}b", f"one {mark} two", f"one  {mark}  two\n", f"{mark}{mark} x", f"one {mark[:-1]} two", f" {mark}", f"a \n{mark} \n b"):
        assert np.frombuffer(encoder.of(text), dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_tasks_take_few_rows_at_a_time(spark):
    rows = pa.record_batch([pa.array(range(1201))], names=["doc_id"])
    short = list(in_slices([rows, rows.slice(0, 0), rows.slice(0, 3)]))
    assert [len(b) for b in short] == [500, 500, 201, 3]
    assert [k for b in short[:3] for k in b.column(0).to_pylist()] == list(range(1201))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    many = spark.range(0, 1201, 1, 1).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    sizes = many.transform(packing.tokenize_pieces, ranks).select("doc_id").mapInArrow(
        lambda batches: (pa.record_batch([pa.array([len(b)])], names=["n"]) for b in batches), "n long"
    )
    assert sum(r["n"] for r in sizes.collect()) == 1201


def test_a_text_is_encoded_in_one_call(monkeypatch):
    encoder = packing.TokenBytes(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    calls = []
    for name in ("encode", "encode_ordinary", "encode_to_numpy"):
        encode = getattr(encoder._encoding, name)
        monkeypatch.setattr(encoder._encoding, name, lambda text, encode=encode, **given: calls.append(text) or encode(text, **given))
    text = " ".join(f"word{k}" for k in range(100))
    encoder.of(text)
    assert calls == [text]


def test_long_texts_reach_python_in_short_batches(spark):
    spark.conf.unset(BATCH_KEY)
    jaccard_join.near_duplicate_components(spark.sql("SELECT 1 AS doc_id, 'a b' AS text"))
    long = spark.range(0, 20, 1, 1).selectExpr("repeat('x', 1000000) AS text")
    sizes = long.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.nbytes])], names=["n"]) for b in batches), "n long")
    found = [r["n"] for r in sizes.collect()]
    assert sum(found) > 20_000_000 and max(found) < BATCH_BYTES + 1_100_000


def test_packing(docs, texts, empty):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 128).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    covered, sequences = {}, {}
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(part, dtype="<u4").tobytes())
        assert r["piece"] == 0 or r["length"] == 128
        covered.setdefault(r["doc_id"], []).extend(range(r["start"], r["start"] + r["length"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert all(sorted(covered[i]) == list(range(len(ids[i]))) for i in ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert packing.pack_documents(empty, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_pipeline_ends_with_the_tokens_of_every_text(spark, docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for r in sorted(corpus_pipeline.packing(spark, docs, "").collect(), key=lambda r: r["start"]):
        found.setdefault(r["doc_id"], []).extend(r["ids"])
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}


def test_plan_covers_every_rank():
    histogram = {7: 10, 5: 3, 4: 1001, 3: 17, 1: 2}
    slots = plan_slots(histogram, 10)
    for length, number in histogram.items():
        ranks = [k for s in slots if s[0] == length for k in range(s[1], s[2])]
        assert ranks == list(range(number))


def _listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def test_personal_data(spark, empty):
    texts = [
        None, "", "mail a.b@c.example.com, x@y, @z.com 1.2.3.4 or 999.1.1.1 or 4111111111111111 or +1 (826) 555-4081",
        "+1 (826) 555-4081 190.137.223.20 here", "4111111111111111 4111111111111111", "1" * 5000, "a" * 5000 + "@", "no data",
    ]
    found = {r["doc_id"]: r for r in pii.find_personal_data(_table(spark, texts)).collect()}
    rows = [found[(k * 37) % 1009] for k in range(len(texts))]
    assert tuple(rows[2])[1:5] == (1, 1, 1, 1)
    base = rows[2]["spans"]
    assert base.startswith("email:5:22") and hashlib.sha256(base.encode()).hexdigest() == rows[2]["base_sha256"]
    assert rows[3]["spans"] == "phone:0:17,ip:18:32"
    assert rows[4]["spans"] == "card:0:16,card:17:33" and rows[4]["n_card"] == 0
    assert all(rows[k]["spans"] == "" for k in (0, 1, 5, 6, 7))
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(_table(spark, texts)).collect()}
    assert masked[(3 * 37) % 1009] == "<phone> <ip> here" and masked[0] is None
    assert pii.find_personal_data(empty).count() == 0


def test_numbers_that_run_together():
    weights, card = np.array(pii.train()), "4111111111111111"
    cases = {
        "+18265554081 - 20240105": "phone:0:12", "+18265554081  20240105": "phone:0:12", f"{card}-123": "card:0:16",
        f"{card}-{card}": "card:0:16,card:17:33", "256.1.2.3.4": "ip:4:11", "1234567812345678-12": "",
    }
    for text, spans in cases.items():
        assert pii.pattern_spans(text) == []
        assert ",".join(map(str, pii.model_spans(text, [], weights))) == spans


def test_secrets(spark, empty):
    key = "AKIA" + "Z9" * 8
    texts = [None, "", f'PassWord = "hunter22" {key} é token:abc', "ab" * 12 + " " + "ab" * 11, 'secret="token:abcdefgh', "api_key=abcdef123 apikey:zzzzzz", "x" * 5000]
    rules = (
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    found = {r["doc_id"]: r for r in secrets.find_secrets(_table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        spans = [
            (m.start(), rank, kind, m.end())
            for rank, (kind, pattern, group, least) in enumerate(rules)
            for m in re.finditer(pattern, text or "")
            if len(m.group(group)) >= least
        ]
        row = found[(k * 37) % 1009]
        assert row["spans"] == _listed(spans)
        assert row["base_sha256"] == hashlib.sha256(_listed(spans).encode()).hexdigest()
    assert secrets.find_secrets(empty).count() == 0


def test_web_archive_round_trip(spark):
    long, short = "é" * 60, "short"
    rows = [(5, "http://a\r\nX: 1", long), (3, None, long), (9, "u", short), (8, "u", short), (4, "u", None), (7, "v", "\r\n\r\n" + long)]
    path = tempfile.mkdtemp(prefix="archive-") + "/new"
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in web_archive.read_archive(spark, path).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert bytes(got[page]["payload"]) == data and got[page]["payload_bytes"] == len(data)
        assert got[page]["payload_digest"] == hashlib.sha256(data).hexdigest()
    assert {p: (r["record_type"], r["refers_to"]) for p, r in got.items() if r["record_type"] == "revisit"} == {5: ("revisit", 3)}
    assert bytes(got[7]["record"]).split(b"\r\n\r\n", 1)[1] == ("\r\n\r\n" + long + "\r\n\r\n").encode()


def test_sentencepiece_equals_the_library(docs, texts, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in encode_and_restore(docs, model).collect():
        text = texts[row["doc_id"]]
        assert row["ids"] == (None if text is None else library.encode(text))
        assert text is None or row["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert encode_and_restore(empty, model).count() == 0


def test_sentencepiece_tries_few_pieces_per_character():
    looked_at = []

    class Word(str):
        def __getitem__(self, part):
            looked_at.append(part)
            return super().__getitem__(part)

    words = {Word("▁" + word) for word in _prose(1, 400).split()} | {Word("▁incomprehensibilities"), Word("▁" + "0123456789abcdef" * 4)}
    WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).learn(words)
    assert len(looked_at) < 2 * sum(map(len, words))


def test_language_samples_reach_past_a_common_opening(spark):
    texts = ["Licensed to everyone. " * 20 + "bonjour tout le monde " * 60 for _ in range(20)]
    assert b"bonjour" in learn_dictionaries(_table(spark, texts))["en"]


def test_models_on_held_out_rows(spark, sf001, docs, empty):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = score_quality(table, labels).filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.95
    found = identify_language(table).filter("held_out").join(table.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found]) > 0.95
    assert score_quality(docs, labels.limit(0)).filter("score = 0.5").count() == docs.count()
    assert identify_language(docs).filter("lang_pred = 'und'").count() >= 3
    assert score_quality(empty, labels).count() == identify_language(empty).count() == 0
