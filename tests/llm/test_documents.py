"""Operators on texts, against brute force on small made-up rows with odd cases."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest

from shopspark.llm import hashing, language, line_windows, mixture, near_documents, packing, substrings

SCHEMA = "doc_id long, text string, lang string, source string, root string, place int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented word salads: near copies, shared passages, copies and odd texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=80)) for _ in range(6)]
    texts: list[str | None] = list(base)
    for text in base * 3:
        tokens = text.split(" ")
        for _ in range(rng.randint(0, 4)):
            tokens[rng.randrange(len(tokens))] = rng.choice(words)
        texts.append(" ".join(tokens))
    passage = "\n".join(" ".join(rng.choices(words, k=9)) for _ in range(4))
    texts += [f"{rng.choice(words)}\n{passage}\n{rng.choice(words)}" for _ in range(3)]
    texts += [None, "", " \t\n ", "one two", "One TWO", "ÀB àb", "x" * 300, "x" * 300, "long " * 30000, base[0],
              "<|endoftext|>", "in<|endoftext|><|endoftext|> it", "퟿ 漢字 🙂"]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    out = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "clash", 1) for i, t in enumerate(texts)]
    return [*out, (None, texts[1], None, None, None, None), out[2], out[2]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lowered)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(nodes, links) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(documents, rows, percent):
    sets = {doc: shingles(text) for doc, text, *_ in rows if doc is not None}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = components(sets, links)
    expected = {(d, len(s), root[d], root[d] == d) for d, s in sets.items()}
    got = near_documents.near_duplicates(documents, percent, budget=500).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got if r.doc_id is not None} == expected
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_sketches_fill_every_coordinate_and_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1200, dtype=np.uint64)
    sets = [pool[:1000], pool[200:], pool[:1]]
    found = near_documents.sketches(np.concatenate(sets), np.array([len(s) for s in sets]), 512)
    assert (found != near_documents.EMPTY).all()
    assert abs((found[0] == found[1]).mean() - 800 / 1200) < 0.08


def test_word_hashes_do_not_depend_on_chunks(monkeypatch):
    texts = [b"aa bb\tcc", b"", b"  ", b"cc aa " * 50, b"z" * 500 + b" aa"]
    whole = hashing.word_hashes(texts)
    monkeypatch.setattr(hashing, "CHUNK", 64)
    parts = hashing.word_hashes(texts)
    assert whole[1].tolist() == parts[1].tolist() == [3, 0, 0, 100, 2]
    assert (whole[0] == parts[0]).all() and whole[0][0] == whole[0][-1]


def cut_serially(rows, size):
    seen: dict[bytes, int] = {}
    for doc, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            seen.setdefault(data[i:i + size], doc)
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if doc is not None and seen[data[i:i + size]] < doc:
                gone[i:i + size] = b"\1" * size
        yield doc, len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g), len(re.findall(b"\1+", gone))


@pytest.mark.parametrize("chunk", [hashing.CHUNK, 100])
def test_repeated_strings_match_a_serial_scan(documents, rows, chunk, monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK", chunk)
    got = substrings.remove_repeated_strings(documents, 50).collect()
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept), len(r.spans)) for r in got), key=str) == \
        sorted(cut_serially(rows, 50), key=str)


def test_repeated_lines_lose_every_later_window(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\n c \nd\ny"), (3, "a\nb"), (4, "b\nc\nd"), (5, None), (6, ""),
            (7, "p\nq\nr\np\nq\nr"), (None, "a\nb\nc"), (1, "a\nb\nc\nd")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, place int")
    got = line_windows.remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "place", "lines_removed"]
    assert sorted(((r.doc_id, r.text, r.lines_removed) for r in got.collect()), key=str) == sorted([
        (1, "a\nb\nc\nd", 0), (1, "a\nb\nc\nd", 0), (2, "x\n\ny", 3), (3, "a\nb", 0), (4, "", 3), (5, None, 0),
        (6, "", 0), (7, "p\nq\nr", 3), (None, "", 3)], key=str)


def cut_lines_serially(texts: list[str]) -> list[str]:
    """Passages of three lines that came before are cut, line by line and document by document."""
    seen: set[tuple] = set()
    out = []
    for text in texts:
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        windows = [tuple(lines[i].strip() for i in full[at:at + 3]) for at in range(len(full) - 2)]
        here, gone, again, first = set(), set(), set(), set()
        for at, window in enumerate(windows):
            cover = set(full[at:at + 3])
            if window in seen:
                gone |= cover
            elif window in here:
                again |= cover
            else:
                first |= cover
            here.add(window)
        # A first occurrence protects its lines only if the passage comes again somewhere.
        repeated = {w for w in here if w not in seen and (windows.count(w) > 1 or any(w in windows_of(t) for t in texts if t is not text))}
        first = {i for at, w in enumerate(windows) if w in repeated and windows.index(w) == at for i in full[at:at + 3]}
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone | (again - first)))
        seen |= here
    return out


def windows_of(text: str) -> set[tuple]:
    full = [line.strip() for line in text.split("\n") if line.strip()]
    return {tuple(full[at:at + 3]) for at in range(len(full) - 2)}


def test_repeated_lines_match_a_serial_scan(spark):
    rng = random.Random(12)
    texts = ["}\n}\n}\n}\nend", "a\nb\na\nb\na\nb\na"] + [
        "\n".join(rng.choices(["}", "x", " x", "", "y", f"own {i}"], [4, 3, 1, 1, 1, 1], k=rng.randint(0, 14))) for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert [r.text for r in line_windows.remove_repeated_lines(docs).orderBy("doc_id").collect()] == cut_lines_serially(texts)
    assert cut_lines_serially(texts[:1]) == ["}\n}\n}\nend"]


def test_packing_gives_back_every_token(documents, rows):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(documents, size=256).collect()
    texts = {doc: text for doc, text, *_ in rows}
    for doc, text in texts.items():
        own = sorted({(p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc})
        ids = np.frombuffer(b"".join(data for _, data in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    by_sequence: dict[int, list] = {}
    for piece in pieces:
        by_sequence.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for held in by_sequence.values():
        ends = list(itertools.accumulate(length for _, length in sorted(held)))
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(2)
    lengths = sorted((rng.randint(1, 64) for _ in range(400)), reverse=True)
    places, offsets, used = packing.best_fit(lengths, 64)
    free: list[int] = []
    for length, place, offset in zip(lengths, places, offsets, strict=True):
        fitting = [f for f in free if f >= length]
        if place == len(free):
            assert not fitting
            free.append(64)
        assert free[place] == 64 - offset and (not fitting or free[place] == min(fitting))
        free[place] -= length
    assert used == len(free)


def test_mixture_meets_targets_and_limits(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), None if s == 4 else "bacd"[s]) for i, s in
            enumerate(rng.choices(range(5), [40, 30, 20, 1, 2], k=900))] + [(900, None, "a"), (901, " \t", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mix_sources(docs).collect()
    again = mixture.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str) and len(got) == len(rows)
    sizes, weights = {}, {"a": 1, "b": 2, "c": 3, "d": 1, "e": 2, None: 3}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    total, left = sum(sizes.values()), dict(weights)
    targets = {}
    while True:  # fill sources, hand the excess on, until none is above its limit
        share = (total - sum(targets.values())) / sum(left.values())
        full = [s for s in left if share * left[s] > 3 * sizes[s]]
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        left = {s: w for s, w in left.items() if s not in full}
    targets |= {s: share * w for s, w in left.items()}
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(abs(r.target - target) < 1e-6 and 0 <= r.taken <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 0.01 * target + 5


def test_small_sources_of_a_large_table_meet_their_targets(spark):
    sizes = {"large": 2000, "single": 1, "small": 70}
    rows = [(i, "w " * 300, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mix_sources(docs, blocks=125).groupBy("source", "target").agg({"taken": "sum"}).collect()
    assert {r.source: r.target for r in got if r.source != "large"} == {"single": 900, "small": 63_000}
    assert len(got) == 3 and all(abs(r["sum(taken)"] - r.target) <= 0.005 * r.target for r in got)


def test_quotas_follow_highest_quotients(spark):
    sizes = spark.createDataFrame([("a", 530), ("b", 240), ("c", 230)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 53.0), ("b", 24.0), ("c", 23.0)], "source string, weight double")
    got = {r.source: r.quota for r in mixture.source_quotas(sizes, weights, 3, 7).collect()}
    seats = dict.fromkeys("abc", 0)
    claims = {"a": 53, "b": 24, "c": 23}
    for _ in range(7):
        seats[max(claims, key=lambda s: claims[s] / (2 * seats[s] + 1))] += 1
    assert got == seats


def test_few_seats_are_ranked_for_many_sources(spark):
    rng = random.Random(6)
    shares = [rng.paretovariate(0.7) for _ in range(400)]
    shares = [s / sum(shares) for s in shares]
    for blocks in (30, 1000, 1_000_000):
        rows = [(i, s, len(shares), float(blocks)) for i, s in enumerate(shares)]
        table = spark.createDataFrame(rows, "source long, share double, sources long, all_blocks double")
        seats = mixture.close_seats(table).collect()
        assert len(seats) <= 3 * len(shares) + 2
        margin = len(shares)
        quotients = sorted(((s / (2 * k + 1), i) for i, s in enumerate(shares)
                            for k in range(max(0, int(s * blocks) + margin))), reverse=True)[:blocks]
        won = [0] * len(shares)
        for _, i in quotients:
            won[i] += 1
        ranked = sorted(seats, key=lambda r: -r.share / (2 * r.seat + 1))[:int(seats[0].open)]
        got = {r.source: r.sure for r in seats}
        for r in ranked:
            got[r.source] += 1
        assert [got[i] for i in range(len(shares))] == won


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    salads = {"aa": "the and of ing tion er", "bb": "ñar ción los que ado mente"}  # invented languages
    rows = [(i, " ".join(rng.choices(salads[l].split(), k=12)), l) for i, l in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows + [(200, None, "aa"), (201, "", "bb"), (202, "12 ½ !", "aa")], "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 60"))
    got = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == l and 0.5 <= got[i].score <= 1 for i, _, l in rows)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (200, 201, 202))


def test_repeated_texts_are_learned_once(spark):
    rows = [("abc abd", "aa"), ("bcd", "aa"), ("xyz", "bb")]  # invented languages
    once = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    often = language.learn_languages(spark.createDataFrame(rows + rows[:1] * 50, "text string, lang string"))
    assert once.languages == often.languages and np.array_equal(once.log_shares, often.log_shares)


def test_held_out_accuracy_on_stored_documents(spark, medium):
    found = language.identify_stored_documents(spark, medium).where("held_out AND lang_pred <> 'und'")
    real = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    rows = found.join(real, "doc_id").where("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0


def test_empty_tables_give_empty_results(nothing):
    model = language.learn_languages(nothing)
    for result in (near_documents.near_duplicates(nothing), substrings.remove_repeated_strings(nothing),
                   line_windows.remove_repeated_lines(nothing), packing.pack_documents(nothing),
                   mixture.mix_sources(nothing), mixture.mixed_documents(nothing), language.identify_languages(nothing, model)):
        assert result.count() == 0
