"""Vector search, log repair and collocations against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from urbanpulse.llm import collocations
from urbanpulse.llm.collocations import rank_collocations
from urbanpulse.llm.conversation_repair import cheapest_repairs, repair_conversations
from urbanpulse.llm.metric_search import top_products

VECTORS = "vec_id long, vector array<long>, rank string"


@pytest.mark.parametrize("shard, page, spread", [(1 << 15, 256, 9), (40, 8, 60), (25, 4, 2)])
def test_top_products(spark, shard, page, spread):
    rnd = random.Random(shard)
    centers = [[rnd.randint(-60, 60) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rnd.randint(-spread, spread) for c in rnd.choice(centers)], "x") for i in range(400)]
    rows += [(400 + i, [7, 7, 7, 7, 7, 7], "x") for i in range(90)]  # many copies of one vector
    rows += [(1000, None, None), (None, [1, 2], "x"), (1020, [5, None], "x"), (1040, [5], "x"), (1060, [], "x"), rows[20]]
    found = top_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, 5, shard, page)
    vectors = {i: v for i, v, _ in rows if i is not None and v is not None and None not in v}
    want = {}
    for q in (i for i in vectors if i % 20 == 0):
        best = heapq.nsmallest(5, ((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q))
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()} == want


def test_top_products_of_few_and_large(spark):
    frame = lambda rows: spark.createDataFrame(rows, VECTORS)
    assert top_products(frame([]), F.col("vec_id") == 0).count() == 0
    big = 1_500_000_019
    rows = top_products(frame([(0, [big, 1], ""), (1, [big, 2], ""), (2, [big, 3], "")]), F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in rows] == [(2, big * big + 3), (1, big * big + 2)]


def repaired(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cheapest repair by trying all edits in order of (cost, edits)."""
    seen, faults = set(), []
    for role, text in rows:
        faults.append("gone" if not re.search(r"[^\x20\x09-\x0D]", text) or (role, text) in seen else "" if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "cut")
        seen.add((role, text))
    waiting, known = [(0, "", 0, ())], set()
    while True:
        cost, edits, at, out = heapq.heappop(waiting)
        roles = "".join((r or "-")[0] for r, _ in out)
        if at > len(rows):
            return cost, edits, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        if (at, roles[-1:]) in known:
            continue
        known.add((at, roles[-1:]))
        fits = lambda role: re.fullmatch("s?(ua)*u?", roles + (role or "-")[0])
        new = [(cost + 3, edits + "I", at, (*out, (r, ""))) for r in ("user", "assistant") if fits(r)]
        if at == len(rows):
            new += [(cost, edits, at + 1, out)] if re.fullmatch("(s?(ua)+)?", roles) else []
        else:
            new.append((cost + 4, edits + "D", at + 1, out))
            role, text = rows[at]
            if faults[at] != "gone":
                cost += 3 if faults[at] == "cut" else 0
                new += [(cost + 3, edits + "R", at + 1, (*out, (r, text))) for r in ("user", "assistant") if fits(r)]
                new += [(cost, edits + "K", at + 1, (*out, rows[at]))] if fits(role) else []
        for n in new:
            heapq.heappush(waiting, n)


def test_repairs(spark):
    rnd, rows = random.Random(3), []
    for conv in range(60):
        for turn in range(rnd.randint(1, 5)):
            rows.append((conv, rnd.choice([turn, turn, turn + 3]), rnd.choice(["user", "assistant", "system", "tool", ""]), rnd.choice(["Hi.", "Yes!  ", "cut", " \t", "", "a\n"]), 1))
    rows += [(60, None, None, None, 1), (60, 4, "user", "No.", None), (None, 1, "user", "So?", 1), (None, 2, "assistant", "Ja.", 1), (61, 1, "user", "A.", 1), (61, 1, "user", "A.", 1)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(3)).collect()}
    logs = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        logs[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert found.keys() == logs.keys()
    for conv, log in logs.items():
        log.sort()
        got, plain = found[conv], [(role, text) for _, _, role, text in log]
        assert (got.cost, got.audit, got.repaired_sha256) == repaired(plain), plain
        turns = {t for known, t, _, _ in log if known}
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert got.illegal == sum((a[0][:1] or "-") + (b[0][:1] or "-") not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
        blank = [not t.strip(" \t\n\x0b\x0c\r") for _, t in plain]
        again = [row in plain[:i] and not blank[i] for i, row in enumerate(plain)]
        assert (got.blank, got.duplicate) == (sum(blank), sum(again))
        assert got.truncated == sum(not b and not a and t.rstrip(" \t\n\x0b\x0c\r")[-1] not in ".!?" for b, a, (_, t) in zip(blank, again, plain))
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_shared_pairs_do_not_change_repairs():
    rnd = random.Random(5)
    block = [rnd.choice("AEIMBDHLP") for _ in range(40)]
    logs = ["".join(rnd.choice("AEIMBDHLP") for _ in range(rnd.randint(1, 30))) for _ in range(80)] + ["".join(block * 9), "EI" * 3000, "E" * 5001, "A"]
    assert cheapest_repairs(logs, 3) == cheapest_repairs(logs, 1 << 40)


def phrases(docs, least, kept):
    counts, sizes = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least or len(phrase) == 2 and any(len(p) == 3 and phrase in (p[:2], p[1:]) and c >= least and 100 * c >= 50 * a for p, c in f.items()):
                continue
            score, k = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:kept], 1)]
    return set(out)


@pytest.mark.parametrize("kept, frontier", [(2000, 1 << 20), (12, 1 << 20), (12, 10), (3, 25)])
def test_collocations(spark, kept, frontier):
    rnd = random.Random(11)
    words = ["New", "york", "city", "of", "the", "é", "z&", "A"]
    docs = [(rnd.choice(["en", "fr", None]), "".join(rnd.choices(words, [4, 4, 4, 9, 9, 1, 1, 2])[0] + rnd.choice([" ", " ", " \t", "  ", ". ", "\n"]) for _ in range(rnd.randint(0, 60)))) for _ in range(60)]
    docs += [("en", "New York City"), ("en", None), ("de", ""), ("en", " new york city," * 12), ("sv", "en ensam mening")]
    found = rank_collocations(spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").repartition(3), 5, kept, frontier)
    assert {tuple(r) for r in found.collect()} == phrases(docs, 5, kept)


def test_only_pairs_that_could_take_a_place_are_grown(spark, monkeypatch):
    # Made-up text: one strong pair, and common words of which no pair comes near it.
    rnd, grown = random.Random(3), []
    docs = [("en", " ".join(rnd.choices("abcdefgh", k=30)) + ". new york. new york") for _ in range(60)]
    triples = collocations._triples
    monkeypatch.setattr(collocations, "_triples", lambda docs, chosen, least: grown.extend((r.x, r.y) for r in chosen.collect()) or triples(docs, chosen, least))
    found = rank_collocations(spark.createDataFrame(docs, "lang string, text string"), 5, 1)
    assert {tuple(r) for r in found.collect()} == phrases(docs, 5, 1)
    assert grown == [("new", "york")]


def test_pairs_that_lose_their_places_let_others_in(spark):
    # Made-up text: "b c" and "c d" go to longer phrases, so weaker pairs move up and are grown later.
    docs = [("en", "a b c d. " * 20 + "p q. " * 15 + "p r. " * 9 + "q s t. " * 7 + "b x. " * 6)]
    for kept in range(1, 9):
        found = rank_collocations(spark.createDataFrame(docs, "lang string, text string"), 5, kept)
        assert {tuple(r) for r in found.collect()} == phrases(docs, 5, kept)
