"""Statistics, personal data and word scores against plain Python versions."""

from __future__ import annotations

import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import arrow_text, lattice_lm, personal_data

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), len(lines), len(set(words))]


def test_statistics_match_plain_python(texts):
    made = [t for _, t in texts] + ["a b\n\na b\n a b", "x x x x x", "\n\n", "<a> | #b\n<a> | #b\n"]
    got = arrow_text.statistics(pa.array(made, pa.string()))
    for i, text in enumerate(made):
        assert [int(got[k][i]) for k in arrow_text.STATISTICS[:7]] == plain_statistics(text)


def plain_spans(text):
    digits = lambda s: re.sub(r"[^0-9]", "", s)

    def luhn(d):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(d))]
        return sum(x // 10 + x % 10 for x in doubled) % 10 == 0

    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_base_spans_match_plain_patterns():
    rng, found = random.Random(3), 0
    for _ in range(30_000):
        text = "".join(rng.choices("a1.@+- 0(9)b.@", k=rng.randint(1, 30)))
        assert personal_data.find_spans(text)[0] == plain_spans(text), text
        found += len(plain_spans(text))
    assert found > 500


def test_context_and_checksums_decide_the_other_kinds():
    # Made-up numbers; the account is the usual example of the standard.
    kinds = lambda text: [s[0] for s in personal_data.find_spans(text)[1]]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 today") == ["iban"]
    assert kinds("pay to GB83 WEST 1234 5698 7654 32 today") == []
    assert kinds("call me: 555-010-4567") == ["local_phone"]
    assert kinds("part 555-010-4567") == []
    text = "mail a.b@c.example or 10.0.0.1."
    assert personal_data.redacted(text, personal_data.find_spans(text)[1]) == "mail [EMAIL] or [IP]."


def test_spans_that_context_confirms_never_overlap_others():
    rng = random.Random(11)
    # Made-up numbers and names.
    parts = ["phone ", "ssn ", "token=", "555-010-4567", "123-45-6789", "+1 555 010 4567", "10.0.0.1", "a@b.cd", "abcdefghijklmnop1234", " ", "-", ".", "4111 1111 1111 1111", "konto GB82 WEST 1234 5698 7654 32"]
    met = 0
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(2, 16)))
        base, spans = personal_data.find_spans(text)
        more, chosen = [s for s in spans if s not in base], list(base)
        for rule in personal_data.CONTEXT_RULES:
            for m in rule.pattern.finditer(text):
                near = text[max(0, m.start() - personal_data.NEAR_CHARS) : m.end() + personal_data.NEAR_CHARS]
                score = (rule.score if rule.valid(m[0]) else 0) + (personal_data.CONTEXT_SCORE if rule.context.search(near) else 0)
                free = all(m.end() <= s or e <= m.start() for _, s, e in chosen)
                chosen += [(rule.kind, *m.span())] * (score >= personal_data.THRESHOLD and free)
        assert sorted(chosen[len(base) :]) == sorted(more)
        met += len(more)
    assert met > 500


def test_a_long_text_of_phone_numbers_takes_linear_time():
    began = time.monotonic()
    base, spans = personal_data.find_spans("phone 555-010-4567, +1 555 010 4567; " * 27_000)
    assert len(base) == 27_000 and len(spans) == 54_000 and time.monotonic() - began < 15


def test_personal_data_of_odd_rows(docs, texts):
    rows = personal_data.personal_data(docs).collect()
    assert len(rows) == len(texts) and all(r.spans == "" and r.n_email == 0 for r in rows)
    assert personal_data.personal_data(docs.limit(0)).count() == 0
    assert personal_data.without_personal_data(docs).where("text is null").count() == 1


@pytest.fixture(scope="module")
def vocabulary():
    pieces = ["▁", "▁ka", "n", "ra", "▁mo", "ran", "se", "l", "sel", "an"]
    known = {bytes([b]): 0.001 for b in range(256)} | {p.encode(): 0.05 for p in pieces}
    total = sum(known.values())
    return [(p, math.log(x / total)) for p, x in known.items()]


def plain_probability(word, vocabulary):
    p, longest = dict(vocabulary), max(len(piece) for piece, _ in vocabulary)
    ways = [0.0]
    for j in range(1, len(word) + 1):
        into = [ways[i] + p[word[i:j]] for i in range(max(0, j - longest), j) if word[i:j] in p]
        ways.append(max(into) + math.log(sum(math.exp(x - max(into)) for x in into)))
    return ways[-1]


def test_lattice_sums_all_segmentations(vocabulary):
    lattice = lattice_lm.Lattice([p for p, _ in vocabulary], np.array([s for _, s in vocabulary]))
    words = [("▁" + w).encode() for w in ("kan", "karan", "mosel", "", "ñandú", "q" * 40)]
    assert np.allclose(lattice.log_probability(words), [plain_probability(w, vocabulary) for w in words])
    uses = lattice.expected_pieces(words, np.full(len(words), 2.0))
    assert np.isclose(sum(u * len(p) for u, (p, _) in zip(uses, vocabulary)), 2 * sum(map(len, words)))


@pytest.mark.parametrize("stretch", [7, 64, 1 << 16])
def test_long_words_are_summed_whole(vocabulary, monkeypatch, stretch):
    monkeypatch.setattr(lattice_lm, "STRETCH_BYTES", stretch)
    lattice = lattice_lm.Lattice([p for p, _ in vocabulary], np.array([s for _, s in vocabulary]))
    words = [("▁" + w).encode() for w in ("kanmosel" * 38, "日本語karan" * 625, "ra", "moselkan" * 1250)]
    assert np.allclose(lattice.log_probability(words), [plain_probability(w, vocabulary) for w in words])
    uses = lattice.expected_pieces(words, np.full(len(words), 2.0))
    assert np.isclose(sum(u * len(p) for u, (p, _) in zip(uses, vocabulary)), 2 * sum(map(len, words)))


def test_text_scores_match_plain_counts(docs, texts, vocabulary):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    held_out = lambda d: d is not None and zlib.crc32(str(d).encode()) % 10 == 0
    tokens = [(d, [*WORD.findall(lower(t)), None]) for d, t in texts]
    counts = Counter(w for d, words in tokens if not held_out(d) for w in words)
    n, v = sum(counts.values()), len(counts)
    want = sorted(
        (d or -1, held_out(d), len(w), sum(counts[x] > 0 for x in w), n, round(sum(math.log10((counts[x] + 0.1) / (n + 0.1 * (v + 1))) for x in w), 6))
        for d, w in tokens
    )
    rows = lattice_lm.score_texts(docs, vocabulary).collect()
    assert sorted((r.doc_id or -1, *r[1:5], round(r.base_score, 6)) for r in rows) == want
    assert all(r.score < 0 for r in rows)
    assert lattice_lm.score_texts(docs.limit(0), vocabulary).count() == 0
