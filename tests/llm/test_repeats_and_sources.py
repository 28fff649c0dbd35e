"""Repeated passages, source distances and periodic runs against brute force.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from finsentry.llm import periodic_runs, suffix_dedup
from finsentry.llm.shingles import word_hashes
from finsentry.llm.source_divergence import audit_sources, term_frequencies

ODD = [None, "", " \n\t", "a", "x" * 500, "xy" * 100, "one two " * 60, "é 漢字 𐍈 naïve " * 9]
SCHEMA = "core long, doc_id long, text string, lang string, source string, first string, term string"


def _table(spark, rows):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(1, k, t, lang, source, "x", "y") for k, (t, lang, source) in enumerate(rows)], SCHEMA)


def _pieces(seed, n, alphabet="abé"):
    draw = random.Random(seed)
    pool = "".join(draw.choice(alphabet) for _ in range(2000))
    texts = []
    for _ in range(n):
        text = ""
        for _ in range(draw.randint(0, 5)):
            at = draw.randrange(1900)
            text += pool[at : at + draw.randint(1, 80)] + "".join(draw.choice("abcdefgh") for _ in range(draw.randint(0, 30)))
        texts.append(text)
    return texts


def _kept(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = {p for k in range(len(d) - length + 1) if seen[d[k : k + length]] > 1 for p in range(k, k + length)}
        out.append(bytes(b for p, b in enumerate(d) if p not in gone))
    return out


def test_repeated_passages_are_removed_as_by_brute_force(spark):
    texts = ODD + _pieces(3, 150) + ["a copy of a whole text, long enough to count"] * 3
    found = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(_table(spark, [(t, "en", "s") for t in texts]), 24).collect()}
    for k, (text, kept) in enumerate(zip(texts, _kept(texts, 24), strict=True)):
        assert bytes(found[k]["kept"]) == kept
        assert found[k]["n_bytes"] - sum(s["end"] - s["start"] for s in found[k]["spans"]) == len(kept)
    assert suffix_dedup.remove_repeats(_table(spark, [])).count() == 0


def test_queue_gives_the_same_matches_from_disk():
    draw = np.random.default_rng(4)
    behind = draw.integers(97, 99, (400, 12), dtype=np.uint8)
    behind = behind[np.lexsort(behind.T[::-1])]
    differ = behind[1:] != behind[:-1]
    shared = np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), 12))
    left = draw.integers(97, 99, (400, 8), dtype=np.uint8)
    least, most = np.zeros(400, dtype=np.int64), np.full(400, 7)

    def matches(memory):
        blocks = suffix_dedup.induced_matches(shared, left, least, most, 12, memory)
        return {(k, d) for which, near, far in blocks for k, a, b in zip(which.tolist(), near.tolist(), far.tolist()) for d in range(a, b + 1)}

    strings = [[bytes(left[k, :d][::-1]) + bytes(behind[k, : 12 - d]) for d in range(8)] for k in range(400)]
    seen = [Counter(s[d] for s in strings) for d in range(8)]
    expected = {(k, d) for k in range(400) for d in range(8) if seen[d][strings[k][d]] > 1}
    assert matches(1) == matches(10**9) == expected and 0 < len(expected) < 3200


def _audit(rows):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        text, lang, source = (v or "" for v in row)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang, found in documents.items():
        kept = [t for t in found if found[t] >= 10]

        def shares(count):
            n = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // n for t in kept}

        sources = {s: shares(c) for (key, s), c in counts.items() if key == lang}
        usual = shares(sum((c for (key, _), c in counts.items() if key == lang), Counter()))
        for s, p in sources.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o.encode()) for o, q in sources.items() if o != s]
            marks = [(-((p[t] - usual[t]) ** 2 // (p[t] + usual[t])), t.encode()) for t in kept if counts[lang, s][t] and p[t] > usual[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(marks)[:10])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)}
    return out


def test_source_distances_equal_brute_force(spark):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in "abcdé漢" for b in "XYzÄ"]
    rows = [(t, None, None) for t in ODD] + [
        (" ".join(draw.choice(words[: 6 + 3 * (k % 7)]) + draw.choice((" ", ",", "1")) for _ in range(draw.randint(0, 30))), draw.choice(("en", "fr")), f"s{k % 7}")
        for k in range(240)
    ] + [("rare", "de", "only")]
    table = _table(spark, rows)
    assert {tuple(r) for r in audit_sources(table).collect()} == _audit(rows)
    whole, spilled = ({(r["lang"], r["term"], *sorted(zip(r["sources"], r["counts"]))) for r in term_frequencies(table.na.fill(""), 3, size).collect()} for size in (10**6, 1))
    assert whole == spilled and whole
    assert audit_sources(_table(spark, [])).count() == 0


def _runs(words):
    out = set()
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            length = at - start + q
            stretch = words[start : start + length]
            if length >= max(24, 3 * q) and not any(stretch[r:] == stretch[:-r] for r in range(1, q)):
                out.add((start, length, q))
            at = max(at, start + 1)
    return sorted(out, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force_on_many_texts():
    draw = random.Random(1)
    texts = []
    for _ in range(250):
        words = []
        for _ in range(draw.randint(0, 5)):
            base = [f"w{draw.randrange(draw.choice((1, 2, 3, 5)))}" for _ in range(draw.randint(1, 12))]
            words += (base * draw.randint(1, 12))[: draw.randint(1, 90)] + [f"v{draw.randrange(50)}" for _ in range(draw.randint(0, 4))]
        texts.append(words)
    found = periodic_runs.runs_of([word_hashes(" ".join(w), lower=False) for w in texts])
    assert found == [_runs(w) for w in texts] and sum(map(len, found)) > 100


@pytest.mark.parametrize("text, runs, collapsed", [(None, [], ""), (" \n", [], ""), ("a  b\n" * 12, [(0, 24, 2)], "a b"), ("A a " * 11 + "A", [], "A a " * 11 + "A")])
def test_run_rows(spark, text, runs, collapsed):
    row = periodic_runs.find_runs(_table(spark, [(text, "en", "s")])).first()
    assert ([tuple(r) for r in row["runs"]], row["collapsed"]) == (runs, collapsed)
