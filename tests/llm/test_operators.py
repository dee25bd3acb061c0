"""The text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rangeforge.llm import (
    embedding_dedup,
    line_dedup,
    line_quality,
    packing,
    personal_data,
    phrase_index,
    repeated_passages,
    section_tokens,
    simhash,
    word_model,
)
from rangeforge.llm.components import connected_components
from rangeforge.llm.suffix_order import repeated_starts

SCHEMA = "doc_id long, text string, keep_bitmap string, n long, candidates int"


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, copies, shared lines, null, empty, blank and long ones."""
    rng = random.Random(5)
    words = ["Sun", "moon", "ÉTÉ", "rain", "x1", "tree,", "a", "sky-blue", "no.", "2", "wind", "Mär"]

    def line():
        return " ".join(rng.choices(words, k=rng.randint(1, 25)))

    shared = [line() for _ in range(6)]
    found = {i: "\n".join(rng.choice([line(), rng.choice(shared)]) for _ in range(rng.randint(1, 12))) for i in range(40)}
    found |= {40: None, 41: "", 42: " \n\t\n", 43: found[3], 44: found[3] + " end", 45: "word " * 4000, 46: "\n", 47: "z" * 9000}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns share their names with columns that the operators make themselves.
    return spark.createDataFrame([(i, t, "x", 7, 1) for i, t in texts.items()], SCHEMA).repartition(5)


def test_repeated_lines_stay_only_in_their_first_document(docs, texts):
    def key(line):
        return re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line).translate({c: c + 32 for c in range(65, 91)})

    holders = collections.defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    bitmaps = line_dedup.keep_bitmaps(docs)
    rows = docs.select("doc_id", "text").join(bitmaps, "doc_id", "left").select("doc_id", line_dedup.kept_lines("text", "keep_bitmap").alias("kept")).collect()
    for r in rows:
        text = texts[r["doc_id"]]
        expected = None if text is None else "\n".join(x for x in text.split("\n") if len(key(x)) < 10 or min(holders[key(x)]) == r["doc_id"])
        assert r["kept"] == expected


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        size = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + size]), 42) for k in range(len(words) - size + 1)] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    rows = simhash.near_duplicate_groups(simhash.fingerprints(docs)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows} == {i: (prints[i], group[i]) for i in prints}


def test_benchmark_windows_match_a_scan(spark, docs, texts):
    def words(t):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())

    items = {1: texts[5], 2: " ".join((texts[9] or "").split()[:12]), 3: "Moon rain", 4: "", 5: None, 6: "never seen words"}
    windows = collections.defaultdict(set)
    for item, t in items.items():
        w = words(t)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[k : k + size])].add(item)
    report = phrase_index.overlap_report(phrase_index.find_passages(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")))
    for r in report.collect():
        w, hit, found = words(texts[r["doc_id"]]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    found |= windows[tuple(w[k : k + size])]
                    hit |= set(range(k, k + size))
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(map(str, found)))


def test_packing_is_gapless_and_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    encode = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path)).collect()
    found = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows}
    expected = {}
    for i, t in texts.items():
        ids = np.array([*encode.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 2048)):
            expected[i, piece] = (at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes()))
    assert found == expected
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_uses_every_piece_and_no_more_than_best_fit(seed):
    rng = random.Random(seed)
    lengths = collections.Counter(rng.choices(range(1, 200), k=120))
    plan = packing.plan(dict(lengths), 200)
    used = collections.Counter()
    for repeat, filling in plan:
        assert sum(n * times for n, times in filling) <= 200
        for n, times in filling:
            used[n] += repeat * times
    assert used == lengths
    assert sum(r for r, _ in plan) <= sum(r for r, _ in packing.best_fit(dict(lengths), 200))


def test_repeated_passages_match_a_scan(docs, texts):
    length = 256
    seen = collections.Counter()
    for t in texts.values():
        data = (t or "").encode()
        seen.update(data[k : k + length] for k in range(len(data) - length + 1))
    runs = {r["doc_id"]: r["runs"] for r in repeated_passages.repeated_spans(docs, length).collect()}
    for i, t in texts.items():
        data = (t or "").encode()
        covered = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if seen[data[k : k + length]] > 1:
                covered[k : k + length] = True
        kept, _ = repeated_passages.remove_spans(data, [tuple(r) for r in runs.get(i, [])], length)
        assert kept == np.frombuffer(data, np.uint8)[~covered].tobytes()


def test_one_phrase_in_many_contexts_is_no_repeated_passage(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_SEGMENTS", 4)
    rng = random.Random(8)

    def letters(n):
        return "".join(rng.choices("abcdefghij ", k=n))

    # The phrase with the smallest hash is the anchor of the passages around it.
    phrase = min((letters(128) for _ in range(3000)), key=lambda p: repeated_passages._rolling(p.encode(), 128)[0])
    rows = [(i, letters(200) + phrase + letters(200)) for i in range(30)]
    rows += [(30, rows[0][1][50:450] + letters(90))]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = repeated_passages.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), 256).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    covered = {r["doc_id"]: (min(s for s, _ in r["runs"]), max(s + n + 255 for s, n in r["runs"])) for r in found}
    assert covered == {0: (50, 450), 30: (0, 400)}


def test_suffix_sorting_finds_every_repeated_string():
    rng = random.Random(1)
    for _ in range(100):
        bodies = [bytes(rng.choices(b"ab\0", k=rng.randint(8, 60))) for _ in range(5)]
        count = collections.Counter(x[i : i + 8] for x in bodies for i in range(len(x) - 7))
        expected = {(j, i) for j, x in enumerate(bodies) for i in range(len(x) - 7) if count[x[i : i + 8]] > 1}
        assert {(j, s + k) for j, s, n in zip(*(a.tolist() for a in repeated_starts(bodies, 8)), strict=True) for k in range(n)} == expected


def test_section_tokens_add_up_and_follow_offsets(docs, texts):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = collections.defaultdict(dict)
    for r in section_tokens.count_by_section(docs, tokenizer("byte_bpe_50k.tiktoken")).collect():
        found[r["doc_id"]][r["section"]] = r["n_tokens"]
    for i, t in texts.items():
        expected = [0] * ((t or "").count("\n") + 1)
        for start, _ in encode.encode(t or "", add_special_tokens=False).offsets:
            expected[(t or "")[:start].count("\n")] += 1
        assert [found[i][k] for k in range(len(expected))] == expected


def test_personal_data_patterns_and_added_spans():
    # All numbers and addresses are made up.
    text = "mail a.b@x.org_c@y.net or 10.0.0.1 and 300.1.1.1, card 4111 1111 1111 1111, +1 (212) 555-0163, or call (212) 555-0147 now"
    (base, added), (none, nothing) = personal_data.find_spans([text, ""], personal_data.train())
    assert sorted((k, text[a:b]) for k, a, b in base) == [("card", "4111 1111 1111 1111"), ("email", "_c@y.net"), ("email", "a.b@x.org"), ("ip", "10.0.0.1"), ("phone", "+1 (212) 555-0163")]
    assert [text[a:b] for _, a, b in added] == ["(212) 555-0147"]
    assert none == nothing == []


@pytest.mark.parametrize("between", [" ", "\n", ", "])
def test_personal_data_in_lists_is_found_one_by_one(between):
    # All numbers are made up.
    lists = {
        "phone": [["2125550123", "2125550124"], ["646-555-0131", "646-555-0132", "646-555-0133"], ["555-0141", "555-0142"]],
        "card": [["4242424242424242", "4000056655665556"], ["4242 4242 4242 4242", "4000 0566 5566 5556"]],
    }
    model = personal_data.train()
    for kind, groups in lists.items():
        for numbers in groups:
            text = "we have " + between.join(numbers) + " for the team"
            base, added = personal_data.find_spans([text], model)[0]
            assert [(k, text[a:b]) for k, a, b in sorted(base + added, key=lambda s: s[1])] == [(kind, n) for n in numbers]


def test_line_model_tells_held_out_documents_apart():
    rng = random.Random(3)

    def text(good):
        line = " ".join("".join(rng.choices("aeiourstn", k=rng.randint(2, 9))) for _ in range(12))
        return "\n".join([line if good else line.upper().replace(" ", "!! ")] * 3).encode()

    labels = np.array([i % 2 for i in range(200)])
    model = line_quality.fit([text(x) for x in labels], labels)
    assert (line_quality.document_scores(model, [text(x) for x in labels]).round() == labels).all()
    assert 0 <= line_quality.document_scores(model, [b""])[0] <= 1


def test_language_model_is_normalised_and_scores_every_row(docs, texts):
    counts = word_model.count_words(docs)
    words = word_model.vocabulary(counts)
    model = word_model.train(docs, words)
    kinds = np.arange(word_model.CLASSES)
    total = np.exp(model.log_probabilities(kinds, np.full_like(kinds, 3), np.full_like(kinds, 1)).astype(float)).sum()
    assert abs(total - 1) < 1e-3
    rows = {r["doc_id"]: r for r in word_model.score(docs, counts, words, model).collect()}
    count = collections.Counter(w for t in texts.values() for w in [*(t or "").encode().lower().split(), b"\n"])
    size = sum(count.values()) + len(count) + 1
    for i, t in texts.items():
        tokens = [*(t or "").encode().lower().split(), b"\n"]
        assert rows[i]["n_tokens"] == rows[i]["n_known"] == len(tokens)
        assert rows[i]["base_score"] == pytest.approx(sum(np.log10((count[w] + 1) / size) for w in tokens))


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 300)] + rng.normal(0, 0.12, (300, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 1), (304, rows[1][1], None)]
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v), k) for i, v, k in rows if i < 301]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in usable])
    label = np.array([k for _, _, k in usable])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert [found[i]["n_links"] for i, _, _ in usable] == (linked.sum(axis=1) - 1).tolist()
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i in range(301, 305))


def test_embedding_links_between_tight_families_are_found(spark):
    rng = np.random.default_rng(4)
    # Each family has more near-copies than a vector has neighbours; the families are linked too.
    families = np.eye(8)[:6] * 0.25 + np.eye(8)[7]
    vectors = np.repeat(families, 90, axis=0) + rng.normal(0, 0.001, (540, 8))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(539, 0)}


def test_recall_is_measured_where_links_are_rare(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 32))
    vectors[1] = vectors[0] + 0.01
    nodes = spark.createDataFrame([(0, v.tolist(), i, 1) for i, v in enumerate(vectors)], "label int, embedding array<double>, node long, copies long")
    counts = spark.createDataFrame([(0, 1)], "node long, links long")
    assert embedding_dedup.recall(nodes, counts, 0.93) == 0.5


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(70, 71), (5, None), (8, 8)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in [*range(61), 70, 71]} == {**dict.fromkeys(range(61), 0), 70: 70, 71: 70}


def test_empty_tables_give_empty_results(spark, docs):
    empty = docs.where(F.lit(False))
    items = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.keep_bitmaps(empty).count() == 0
    assert simhash.near_duplicate_groups(simhash.fingerprints(empty)).count() == 0
    assert phrase_index.find_passages(empty, items).count() == 0
    assert repeated_passages.repeated_spans(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert packing.pack(packing.token_pieces(empty, tokenizer("word_bpe_49k.json"))).count() == 0
    assert section_tokens.count_by_section(empty, tokenizer("byte_bpe_50k.tiktoken")).count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert line_quality.score(docs, line_quality.train(docs, labels)).where("score = 0.5").count() == docs.count()
    counts = word_model.count_words(empty)
    words = word_model.vocabulary(counts)
    assert word_model.score(docs, counts, words, word_model.train(empty, words)).count() == docs.count()
