"""Corpus operators against brute force on small made-up rows, odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nextword.llm import packing, token_counts
from nextword.llm.conversations import link_quotations
from nextword.llm.cutting_stock import cutting_patterns
from nextword.llm.decontamination import find_contamination
from nextword.llm.language_model import good_turing, score_texts, word_stream
from nextword.llm.line_duplicates import remove_repeated_lines
from nextword.llm.near_duplicates import fingerprint, near_duplicate_groups, near_fingerprints
from nextword.llm.packing import pack_documents
from nextword.llm.quality import judge_quality
from nextword.llm.repeated_passages import LENGTH, filed_strings, first_holders, remove_repeated_passages
from nextword.llm.suffix_arrays import STOP, suffix_array
from nextword.llm.token_counts import TokenCounter, count_tokens
from nextword.llm.toxicity import score_toxicity, train_weights
from nextword.session import shared_root

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string, row string"
SPACES = " \t\n\x0b\f\r"


def _prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghé", k=chance.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, white space, special strings, and clashing column names."""
    shared = "\n".join(_prose(900 + i, 12) for i in range(12))
    texts = [_prose(i, 40 + 7 * i) for i in range(12)]
    texts += [texts[3], texts[3] + " end", f"{texts[4]}\n{shared}\nlast", f"{shared}\n{texts[5]}", shared, shared]
    texts += [None, "", " \t\n ", "One", "one two  three \n\n four ", "a<|endoftext|>b  <|endoftext|> c", "It's 12½   x́Σ 漢字 \x1c y"]
    texts += ["At " * 300, _prose(77, 9000)]
    made = [(i, text, None if i % 5 == 0 else "en", "s", None, "x", "y") for i, text in enumerate(texts)]
    return [*made, made[3], (None, texts[3], "en", None, 1, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return {name: open(os.path.join(folder, f"{name}.json"), encoding="utf-8").read() for name in ("byte_bpe_50k", "word_bpe_49k")}


def test_every_operator_takes_an_empty_table(spark, docs, vocabularies):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    results = [
        count_tokens(none, vocabularies["byte_bpe_50k"]), pack_documents(none, vocabularies["word_bpe_49k"]),
        judge_quality(none), near_duplicate_groups(none), remove_repeated_lines(none), remove_repeated_passages(none),
        find_contamination(none, items), score_texts(none), score_toxicity(none, *train_weights(none, labels)),
        link_quotations(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_token_counts_equal_the_library(docs, rows, vocabularies):
    library = Tokenizer.from_str(vocabularies["byte_bpe_50k"])
    want = sorted((r[0] is None, r[0] or 0, len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    got = count_tokens(docs, vocabularies["byte_bpe_50k"]).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def test_token_counts_equal_the_library_on_random_texts(vocabularies):
    library, counter = Tokenizer.from_str(vocabularies["byte_bpe_50k"]), TokenCounter(vocabularies["byte_bpe_50k"])
    chance = random.Random(5)
    for _ in range(400):
        text = "".join(chance.choices(["a", "the", "Zé", " ", "  ", "\n", "'s", "!", "12", " ", "ß", "<|endoftext|>", "\t", "🙂"], k=chance.randint(0, 25)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_memory_is_bounded_for_texts_without_spaces(vocabularies, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED", 50)
    monkeypatch.setattr(packing, "_REMEMBERED", 500)
    counter, tokenizer = TokenCounter(vocabularies["byte_bpe_50k"]), packing.WordTokenizer(vocabularies["word_bpe_49k"])
    for seed in range(40):
        text = _prose(seed, 40).replace(" ", "-")
        assert counter.count(text) > 0 and tokenizer.ids(text)
        tokenizer.ids(_prose(seed, 20))
    assert len(counter.pieces) <= 50
    assert max(map(len, [*tokenizer.known, *tokenizer.old])) <= 64 and sum(map(len, [*tokenizer.known, *tokenizer.old])) < 1500


def test_packing_places_every_token_once(docs, rows, vocabularies):
    library = Tokenizer.from_str(vocabularies["word_bpe_49k"])
    pieces = pack_documents(docs, vocabularies["word_bpe_49k"]).collect()
    ids = {(r[0], r[1]): np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows}
    want = Counter()
    for row in rows:
        own = ids[row[0], row[1]]
        want.update((row[0], s, len(own[s : s + 2048]), zlib.crc32(own[s : s + 2048].tobytes()), len(own)) for s in range(0, len(own), 2048))
    assert Counter((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces) == want
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 2048


def test_cutting_patterns_hold_exactly_the_demand():
    chance = random.Random(1)
    demand = {length: chance.randint(1, 400) for length in chance.sample(range(1, 33), 20)}
    patterns, held = cutting_patterns(demand, 64), Counter()
    for pattern, bins in patterns:
        assert sum(length * times for length, times in pattern.items()) <= 64
        held.update({length: times * bins for length, times in pattern.items()})
    assert held == Counter(demand)
    assert sum(bins for _, bins in patterns) <= 1.02 * sum(k * v for k, v in demand.items()) / 64 + 2
    assert cutting_patterns({}, 64) == []


def test_near_fingerprints_finds_every_pair_within_four_bits(spark):
    chance = random.Random(3)
    found = {chance.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for value in list(found):
        for bits in range(1, 7):
            changed = value
            for bit in chance.sample(range(64), bits):
                changed ^= 1 << bit
            found.add(changed)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in found)
    got = {tuple(r) for r in near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")).collect()}
    apart = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    assert got == {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if apart(a, b) <= 4}


def test_near_duplicate_groups_equal_brute_force(docs, rows):
    prints = [fingerprint(r[1] or "") & ((1 << 64) - 1) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min(r[0] for r, x in zip(rows, group) if x == g and r[0] is not None) for g in set(group)}
    want = Counter((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(tuple(r) for r in near_duplicate_groups(docs).collect()) == want


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    words = _prose(4, 30).split()
    hashes = spark.createDataFrame([(" ".join(words[i : i + 4]),) for i in range(27)], "s string").select(F.xxhash64("s"))
    values = [r[0] & ((1 << 64) - 1) for r in hashes.collect()]
    want = sum(1 << bit for bit in range(64) if 2 * sum(v >> bit & 1 for v in values) > len(values))
    assert fingerprint("\t".join(words).upper().replace("É", "é")) & ((1 << 64) - 1) == want


def test_repeated_passages_equal_brute_force(docs, rows):
    texts = {r[0]: (r[1] or "").encode() for r in rows if r[0] is not None}
    seen, want = set(), {}
    for doc_id, data in sorted(texts.items()):
        own = [data[i : i + LENGTH] for i in range(len(data) - LENGTH + 1)]
        gone = bytearray(len(data))
        for i, piece in enumerate(own):
            if piece in seen:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        seen.update(own)
        kept = bytes(x for x, y in zip(data, gone) if not y)
        want[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    for row in remove_repeated_passages(docs, shard_bytes=3000).collect():
        expected = want[row.doc_id] if row.doc_id is not None else (row.n_bytes, 0, 0, hashlib.sha256(row.kept).hexdigest())
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == expected


def test_strings_of_several_texts_are_filed_by_their_bytes_alone(monkeypatch):
    monkeypatch.setattr("nextword.llm.repeated_passages.HASHED_AT_ONCE", 97)
    texts = [_prose(i % 4, 30).encode()[i:] for i in range(9)] + [b"", b"short", b"x" * LENGTH]
    sizes = np.array([len(text) for text in texts])
    firsts = np.cumsum(sizes + 1) - sizes - 1
    data = b"".join(text + bytes([STOP]) for text in texts)
    filed, places = {}, []
    for key, start, end, text in zip(*filed_strings(np.frombuffer(data, np.uint8), firsts, sizes)):
        for place in range(start, end):
            assert filed.setdefault(data[place : place + LENGTH], key) == key
            places.append((text, place - firsts[text]))
    assert sorted(places) == [(i, at) for i, text in enumerate(texts) for at in range(len(text) - LENGTH + 1)]


def test_repeated_passages_keep_less_on_disk_than_the_texts_take(spark):
    made = spark.createDataFrame([(i, _prose(i // 2, 3000)) for i in range(60)], "doc_id bigint, text string").cache()
    size = sum(row.n_bytes for row in remove_repeated_passages(made).select("n_bytes").collect())
    folders = os.path.join(shared_root(spark).removeprefix("file:"), "jobs")
    newest = max((os.path.join(folders, x) for x in os.listdir(folders) if x.startswith("repeated-passages")), key=os.path.getmtime)
    assert 0 < sum(os.path.getsize(os.path.join(top, x)) for top, _, names in os.walk(newest) for x in names) < size


def test_suffix_array_and_blocks_merged_by_search(monkeypatch):
    data = np.frombuffer(b"".join(_prose(i % 3, 30).encode() + bytes([STOP]) for i in range(5)), np.uint8)
    order, rank = suffix_array(data)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:].tobytes())
    assert (order[rank] == np.arange(len(data))).all()
    strings = [_prose(i % 4, 25).encode()[i : i + 90] for i in range(16)]
    holders = np.arange(16)[::-1].copy()
    monkeypatch.setattr("nextword.llm.repeated_passages.BLOCK_BYTES", 300)
    for string, found in zip(strings, first_holders(strings, holders)):
        pieces = [string[i : i + LENGTH] for i in range(len(string) - LENGTH + 1)]
        assert found.tolist() == [min(h for s, h in zip(strings, holders) if piece in s) for piece in pieces]


def test_contamination_equals_brute_force(spark, docs, rows):
    items = [(i, " ".join(_prose(i, 60).upper().split()[5:30])) for i in range(6)] + [(10, "one"), (11, "at at at"), (12, None), (13, "?!")]
    words = lambda text: re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item))
    want = Counter()
    for row in rows:
        own, hit, met = words(row[1]), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(own) - length + 1):
                if found := windows.get(tuple(own[i : i + length])):
                    hit.update(range(i, i + length))
                    met |= found
        want[row[0], len(own), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest(), bool(hit)] += 1
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert Counter(tuple(r) for r in find_contamination(docs, benchmark).collect()) == want


def test_repeated_lines_stay_in_their_first_place_only(docs, rows):
    texts = {r[0]: r[1] for r in rows}
    short = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert set(short) == set(texts)
    passage = texts[16].split("\n")
    assert short[14].text == texts[14] and short[14].component_id == "x"
    assert short[15].n_removed_lines >= len(passage) // 2 and short[15].text.endswith(texts[5])
    assert short[17].n_removed_lines >= short[15].n_removed_lines
    assert short[18].text is None and short[26].text == texts[26]
    unchanged = [i for i in range(14) if short[i].n_removed_lines == 0 and short[i].text == texts[i]]
    assert len(unchanged) == 14


def test_short_passages_shared_by_other_texts_are_removed_whole(spark):
    # Made-up texts: each passage of 2 to 5 lines stands between lines that no other text holds.
    own = lambda i: _prose(3000 + i, 9)
    passages = [[_prose(2000 + 10 * n + i, 9) for i in range(n % 4 + 2)] for n in range(24)]
    made = [(n, "\n".join([own(n), *lines, own(100 + n)])) for n, lines in enumerate(passages)]
    made += [(50 + n, "\n".join([own(200 + n), "", *lines, own(300 + n)])) for n, lines in enumerate(passages)]
    alone = f"{own(400)}\n{passages[3][0]}\n{own(401)}\n{passages[3][2]}"
    gap = [own(500), "", own(501), " \t", own(502)]
    made += [(90, alone), (91, "\n".join(gap)), (92, "\n".join([*gap, own(503)])), (93, "x\nx\nx\nx"), (94, passages[0][0]), (95, f"{own(1)}\n{own(2)}"), (95, f"{own(2)}\n{own(1)}")]
    got = {(r.doc_id, r.text, r.n_removed_lines) for r in remove_repeated_lines(spark.createDataFrame(made, "doc_id bigint, text string")).collect()}
    want = {(i, text, 0) for i, text in made if i < 50 or i in (90, 91, 94, 95)}
    want |= {(50 + n, f"{own(200 + n)}\n\n{own(300 + n)}", len(lines)) for n, lines in enumerate(passages)}
    assert got == want | {(92, own(503), 3), (93, "x\nx", 2)}


def test_quality_counts_equal_brute_force(docs, rows):
    want = Counter()
    for row in rows:
        text = row[1] or ""
        words = [w for w in re.split(f"[{SPACES}]+", text) if w]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        want[row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed] += 1
    got = judge_quality(docs).collect()
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(tuple(r[n] for n in names) for r in got) == want
    assert not any(r.kept and r.base_failed for r in got)


def test_texts_without_common_words_are_rejected_and_prose_is_kept(spark):
    # Made-up prose, one word in four a common one, and made-up menus of the same words with none or few.
    def text(seed, words, share):
        chance, rare = random.Random(seed), _prose(seed, words).split()
        return " ".join(chance.choice("the of and to in is that for".split()) if chance.random() < share else f"{w}x" for w in rare)

    made = [(i, text(i, 60 + 10 * i, 0.25), "en") for i in range(60)]
    made += [(100 + i, text(100 + i, 60 + 40 * i, 0), "en") for i in range(5)]
    made += [(200, " | ".join(text(200, 150, 0.02).split()), "en"), (201, text(201, 20, 0), "en"), (202, text(202, 300, 0), "xx"), (203, text(203, 300, 0), None)]
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(made, "doc_id bigint, text string, lang string")).collect() if r.kept}
    assert kept == {*range(60), 201, 202, 203}


def test_language_model_contexts_sum_to_one(spark):
    # Chances of one word after another, known from texts of up to two words up to a factor for each word, which
    # leaves the matrix its greatest eigenvalue: 1 if and only if every context's chances sum to 1.
    letters = "a b c d e f g".split()
    texts = [" ".join(random.Random(i).choices(letters, [30, 20, 9, 5, 3, 2, 1], k=25)) for i in range(40)]
    taught = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 10][:40]
    asked = [i for i in range(5000) if zlib.crc32(str(i).encode()) % 10 == 0]
    words = ["", *letters, "unknown"]
    pairs = {i: (x, y) for i, (x, y) in zip(asked, ((x, y) for x in words for y in words))}
    rows = [*zip(taught, texts), *((i, f"{x} {y}") for i, (x, y) in pairs.items())]
    scores = {pairs[r.doc_id]: 10**r.score for r in score_texts(spark.createDataFrame(rows, "doc_id int, text string")).collect() if r.held_out}
    chances = np.array([[scores[x, y] / (scores[x, ""] if x else 1) for y in words] for x in words])
    chances[1:, 0] = 1
    assert math.isclose(max(abs(np.linalg.eigvals(chances))), 1.0, abs_tol=1e-9)


def _katz_scores(taught, asked):
    """Katz scores of lists of words, straight from the definition; every list starts and ends with None."""
    pairs = Counter(p for text in taught for p in zip(text, text[1:]))
    words = Counter(w for text in taught for w in text[1:])

    def kept(counts):
        factors = good_turing(Counter(counts.values()))
        return {x: n * factors[n - 1] if n <= len(factors) else n for x, n in counts.items()}

    word_kept, pair_kept = kept(words), kept(pairs)
    room = sum(words.values()) + (sum(word_kept.values()) >= sum(words.values()))
    alone = {w: n / room for w, n in word_kept.items()}
    unknown = 1 - sum(alone.values())

    def chance(before, word):
        after = {w: n for (b, w), n in pair_kept.items() if b == before}
        if not after:
            return alone.get(word, unknown)
        seen = sum(pairs[before, w] for w in after)
        seen += sum(after.values()) >= seen
        if word in after:
            return after[word] / seen
        return (1 - sum(after.values()) / seen) / (1 - sum(alone[w] for w in after)) * alone.get(word, unknown)

    return [sum(math.log10(chance(*p)) for p in zip(text, text[1:])) for text in asked]


@pytest.mark.parametrize("batch_bytes", [700, 12_000_000])
def test_language_model_scores_equal_brute_force(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr("nextword.llm.language_model.BATCH_BYTES", batch_bytes)
    chance = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(chance.choices(vocabulary, [1 / (1 + k) for k in range(60)], k=chance.randint(0, 40))) for i in range(150)}
    split = {i: [None, *text.split(), None] for i, text in texts.items()}
    expected = _katz_scores([split[i] for i in texts if zlib.crc32(str(i).encode()) % 10], split.values())
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame([*texts.items()], "doc_id int, text string").repartition(3)).collect()}
    assert len(got) == len(texts)
    assert all(math.isclose(got[i], score, rel_tol=1e-9) for i, score in zip(texts, expected))


def test_words_are_split_at_ascii_white_space_alone():
    texts = ["", " \t\n\x0b\f\r ", "ÀB  c\x1cd\x85e\u2003f\n", "x" * 3_000_000, "x " * 500_000]
    stream, sizes = word_stream(pa.array(texts))
    expected = [[xxhash.xxh64_intdigest(w) | 1 for w in text.encode().lower().split()] + [1] for text in texts]
    assert sizes.tolist() == [len(x) for x in expected] and stream.tolist() == sum(expected, [])


def test_language_model_base_scores_equal_brute_force(docs, rows):
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    kept = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0
    counts = Counter(w for r in rows if not kept(r[0]) for w in tokens(r[1]))
    total = sum(counts.values())
    got = score_texts(docs).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for row in got:
        own = tokens(texts[row.doc_id])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (kept(row.doc_id), len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score <= 0


def test_toxicity_is_learned_from_labels(spark):
    made = [(i, _prose(i, 30) + (" you idiotic clown" if i % 4 == 0 else " you kind person")) for i in range(400)]
    docs = spark.createDataFrame([*made, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r for r in score_toxicity(docs, *train_weights(docs, labels)).collect()}
    assert sum(scores[i].predicted == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert all(0 <= r.score <= 1 for r in scores.values()) and scores[900].score == scores[901].score


def test_quotes_link_replies_and_are_dropped(spark):
    # A made-up conversation: turns 1 and 3 answer turn 0, turn 2 answers turn 1 with its quote.
    made = [
        (1, 0, "user", "Where is\nthe key?"), (1, 1, "other", "> Where  is the KEY?\nUnder the mat."),
        (1, 2, "user", ">> Where is\n>> the key?\n> Under the mat.\nThanks"), (1, 3, "third", "> Where is\n> the key?\nNo idea."),
        (1, 4, "user", "New subject"), (1, 5, "user", "> never said\nHm"), (2, 0, "user", None), (None, 1, "user", "lost"),
    ]
    rows = link_quotations(spark.createDataFrame(made, "conv_id bigint, turn int, role string, text string")).collect()
    got = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.text, r.n_quoted_lines) for r in rows}
    assert got[1, 1] == (0, 0, "Under the mat.", 1) and got[1, 2] == (1, 0, "Thanks", 3) and got[1, 3] == (0, 0, "No idea.", 2)
    assert got[1, 4] == (None, 4, "New subject", 0) and got[1, 5] == (None, 5, "Hm", 1)
    assert [r.turn for r in sorted((r for r in rows if r.conv_id == 1), key=lambda r: r.position)] == [0, 1, 2, 3, 4, 5]
    assert got[2, 0] == (None, 0, "", 0) and len(rows) == len(made)


def test_parts_of_several_messages_are_linked(spark):
    # An invented exchange: whole, partial, several and interleaved quotes, and one whose lines were broken anew.
    said = ["First point here.\nSecond point there.\nThanks", "A longer answer\nthat goes on.", "Thanks"]
    made = [(7, i, "user", text) for i, text in enumerate(said)] + [
        (7, 3, "user", "> second  POINT there.\nYes."), (7, 4, "user", "> Second point there.\nIndeed.\n> A longer answer that\n> goes on.\nNo."),
        (7, 5, "user", "> Thanks\n> A longer answer\nWelcome."), (7, 6, "user", "> > A longer answer\n> never said\nHm."), (8, 3, "user", "> Thanks\nWrong room."),
    ]
    got = {(r.conv_id, r.turn): r for r in link_quotations(spark.createDataFrame(made, "conv_id bigint, turn int, role string, text string")).collect()}
    assert (got[7, 3].reply_to, got[7, 3].text) == (0, "Yes.")
    assert (got[7, 4].reply_to, got[7, 4].quoted_turns, got[7, 4].text) == (1, [0, 1], "Indeed.\nNo.")
    assert (got[7, 5].reply_to, got[7, 5].quoted_turns) == (1, [0, 1])
    assert (got[7, 6].reply_to, got[7, 6].thread) == (1, 1)
    assert (got[8, 3].reply_to, got[8, 3].thread) == (None, 3)
