"""Operators with exact results, against brute-force versions on small rows."""

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtrail.llm import fingerprints, jaccard, packing, pieces, repeats, suffixes, tokencounts, tokenfiles
from airtrail.llm.decontamination import find_contamination
from airtrail.llm.jaccard import possible, similar_groups, sketch
from airtrail.llm.repeats import remove_repeats
from airtrail.llm.stored import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts_equal_the_tokenizer(docs, texts, no_docs):
    library, found = tokenizer(pieces.WORD_LEVEL), by_id(tokencounts.count_tokens(docs, limit=50))
    for i, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(found[i])[1:] == (len((text or "").encode()), n, n > 50)
    assert tokencounts.count_tokens(no_docs).count() == 0


@pytest.mark.parametrize("name", [pieces.WORD_LEVEL, pieces.BYTE_LEVEL])
def test_texts_of_any_script_are_counted_by_their_pre_tokens(name, monkeypatch):
    texts = [
        "“Curly” – it’s 12½ × 3 ÷ 4…", "Привет, мир! Привет!", "世界 世界、こんにちは", "İstanbul ĲSSEL e\u0301\u200d👩\u200d👩",
        "a<|endoftext|>b <|endoftext|><|endo", "\u00a0\u2003x \u3000", "नमस्ते दुनिया", "\x00\x1f …\r\n\t é",
    ]
    library, table = tokenizer(name), pieces.PieceTable(pieces.tokenizer_path(name))
    wanted = [len(library.encode(text, add_special_tokens=False).ids) for text in texts]
    assert [table.any_text_count(text) for text in texts] == wanted
    build = table.encode
    monkeypatch.setattr(table, "encode", lambda words, single=False: build(words, single) if single else pytest.fail("built a text's ids"))
    assert table.text_counts(pa.array(texts)).tolist() == wanted


def test_token_files_give_back_every_document(docs, texts, no_docs, spark, scratch):
    library, found, start = tokenizer(pieces.BYTE_LEVEL), by_id(tokenfiles.round_trip(docs)), 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert tuple(found[i])[1:] == (start, len(ids), checksum(ids))
        start += len(ids)
    assert tokenfiles.round_trip(no_docs).count() == 0
    tokenfiles.write_token_files(docs, f"{scratch}/files")
    shard = next(r.asDict() for r in spark.read.parquet(f"{scratch}/files").collect() if 507 in np.frombuffer(r["doc_ids"], "<i8"))
    assert tokenfiles.read_document(shard, 507).tolist() == [*library.encode(texts[507]).ids, 0]


def test_pair_grammar_shortens_and_expands_to_the_same_ids():
    ids = np.array([5, 6, 7, 5, 6, 7, 8] * 200 + [9] * 50, np.uint32)
    base, rules, symbols, before = tokenfiles.compress(ids, np.array([0, 700, 700, len(ids)]), least_uses=4)
    assert len(rules) and len(symbols) < len(ids) / 3
    assert tokenfiles.expand(symbols, base, rules).tolist() == ids.tolist()
    assert tokenfiles.expand(symbols[: before[1]], base, rules).tolist() == ids[:700].tolist()
    assert tokenfiles.rule_lengths(base, rules).tolist() == [len(tokenfiles.expand(np.array([base + r]), base, rules)) for r in range(len(rules))]


def test_pairs_are_replaced_until_none_saves_more_than_its_rule():
    rng = np.random.default_rng(3)
    phrases = [rng.integers(0, 40000, 30) for _ in range(50)]
    texts = [np.concatenate([phrases[k] for k in rng.integers(0, 50, 9)] + [[0]]) for _ in range(60)] + [np.full(900, 7)]
    ids, before = np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    base, rules, symbols, starts = tokenfiles.compress(ids.astype(np.uint32), before)
    for k, text in enumerate(texts):
        assert tokenfiles.expand(symbols[starts[k] : starts[k + 1]], base, rules).tolist() == text.tolist()
    inner = np.setdiff1d(np.arange(len(symbols) - 1), starts[1:] - 1)
    pairs = [(a, b) for a, b in zip(symbols[inner].tolist(), symbols[inner + 1].tolist()) if a != b]
    assert 2 * max(Counter(pairs).values()) <= tokenfiles.RULE_BYTES


def test_packing_places_every_token_once(docs, texts, no_docs):
    library, sequences, seen = tokenizer(pieces.BYTE_LEVEL), {}, {}
    for row in packing.pack_documents(docs, capacity=64).collect():
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert row["ids_crc32"] == checksum(ids[row["start"] : row["start"] + row["length"]])
        assert row["piece"] == 0 or row["length"] == 64
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        seen[row["doc_id"]] = seen.get(row["doc_id"], 0) + row["length"]
    assert seen == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_documents(no_docs).count() == 0


def test_two_pieces_replace_a_short_one_that_leaves_a_gap():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = [1, 1, 2]
    assert sum(n for n, _ in packing.plan_sequences(counts, 10)) == 2
    assert packing.plan_sequences(counts, 10)[0] == (1, [6, 2, 2])


def test_fingerprints_follow_shared_text(docs, texts, no_docs):
    found, order = by_id(fingerprints.fingerprint_documents(docs, blocks=5)), sorted(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        text, row = texts[i] or "", found[i]
        quarter = len(text) // 4
        changed = text[: len(text) - quarter] + (texts[following] or "")[:quarter]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert 0 <= row["near_next"] <= 1 and (changed != text or row["near_edited"] == 1)
    assert len({found[i]["fingerprint"] for i in range(200, 204)}) == 1 and found[200]["near_next"] == 1
    assert found[200]["near_edited"] > 0.6 and found[501]["fingerprint"] == found[500]["fingerprint"] == ""
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


def test_fingerprints_of_large_ids_use_the_next_document(spark):
    ids = [s * (1 << 62) + 7 * k for s in (-1, 1) for k in range(60)] + [(1 << 63) - 1 - k for k in range(5)]
    text = {i: f"{k} " * 20 for k, i in enumerate(sorted(ids))}
    rows = spark.createDataFrame(list(text.items()), "doc_id long, text string").repartition(3)
    found, order = by_id(fingerprints.fingerprint_documents(rows, blocks=9)), sorted(ids)
    assert sorted(found) == order
    for i, following in zip(order, order[1:] + order[:1]):
        changed = fingerprints.edited(text[i], text[following])
        assert found[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_equal_all_pairs(docs, texts, no_docs, words, percent):
    sets = {}
    for i, text in texts.items():
        split = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER))
        runs = [tuple(split[k : k + words]) for k in range(len(split) - words + 1)]
        sets[i] = set(runs or ([tuple(split)] if split else []))
    root = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = by_id(similar_groups(docs, words, percent))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (len(sets[i]), root[i]) for i in texts}
    assert similar_groups(no_docs, words, percent).count() == 0


@pytest.mark.parametrize("words, percent", [(5, 80), (3, 90), (1, 60)])
def test_similar_sets_share_an_index_entry(words, percent):
    rng = np.random.default_rng(3)
    names = lambda n: rng.integers(0, 1 << 64, n, np.uint64)
    entries = lambda names: set(jaccard.index_entries(np.sort(names), words, percent).tolist())
    for size in np.repeat([9, 20, 47, 100, 333], 60).tolist():
        differ = jaccard.most_differing(2 * size, percent) // 2
        both = names(size - differ)
        assert entries(np.concatenate([both, names(differ)])) & entries(np.concatenate([both, names(differ)]))
        more = size * 100 // percent - size
        both = names(size)
        assert entries(both) & entries(np.concatenate([both, names(more)]))


def test_sets_without_a_common_shingle_share_no_index_entry():
    names = np.sort(np.random.default_rng(3).integers(0, 1 << 64, (1000, 100), np.uint64), axis=1)
    entries = Counter(entry for own in names for entry in jaccard.index_entries(own, 5, 80).tolist())
    assert max(entries.values()) < 10


@pytest.mark.parametrize("cell", [jaccard.CELL, 30])
def test_near_copies_that_hardly_link_are_compared_as_a_crowd(spark, monkeypatch, cell):
    # Made-up copies of one text, of which few pairs are similar enough.
    monkeypatch.setattr(jaccard, "CELL", cell)
    random = np.random.default_rng(7)
    base = [f"w{k}" for k in range(150)]
    copies = {}
    for i in range(160):
        words = list(base)
        for k in random.choice(150, random.integers(1, 6), replace=False):
            words[k] = f"new{random.integers(0, 4)}x{k}"
        copies[i + 1] = words
    sets = {i: {tuple(w[k : k + 3]) for k in range(148)} for i, w in copies.items()}
    root = {i: i for i in copies}
    for a, b in combinations(copies, 2):
        if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in copies.items()], "doc_id long, text string")
    assert {i: r["component_id"] for i, r in by_id(similar_groups(rows, 3, 90)).items()} == root
    assert 20 < len(set(root.values())) < 160

    index = jaccard.summarized(rows, 3).select("doc_id", "n_shingles", "sketch")
    members = rows.select(F.lit(1).cast("long").alias("entry"), "doc_id", F.col("doc_id").alias("component"))
    blocks = -(-160 // cell)  # each document is compared in one cell for each block
    assert jaccard.possible_links(members, index, 90).count() < 160 * blocks * (jaccard.CROWD + 4)


def test_sketches_rule_out_no_similar_sets():
    random = np.random.default_rng(5)
    sets = [np.zeros(0, np.uint64)]
    for size in (1, 2, 3, 4, 5, 8, 9, 16, 17, 33, 64, 65, 130, 257, 1025):
        whole = np.unique(random.integers(0, 1 << 64, size, np.uint64))
        for changed in (0, 1, size // 20, size // 9, size // 5, size // 2):
            new = random.integers(0, 1 << 64, random.integers(0, changed + 1), np.uint64)
            sets.append(np.unique(np.concatenate([whole[changed:], new])))
    a, b = np.triu_indices(len(sets), 1)
    sizes = np.array([len(x) for x in sets])
    common = np.array([len(np.intersect1d(sets[i], sets[j])) for i, j in zip(a, b)])
    for percent in (30, 80, 90):
        kept = possible(pa.array([sketch(x) for x in sets], pa.binary()), sizes, a, b, percent)
        similar = (common > 0) & (100 * common >= percent * (sizes[a] + sizes[b] - common))
        assert similar.any() and not (similar & ~kept).any()
    assert kept.mean() < 0.2


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(40)] + [(90, 95), (95, 91), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {95: 90, 91: 90}


def test_suffix_arrays_equal_sorted_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(300):
        data = rng.integers(0, rng.integers(1, 5), rng.integers(1, 70)).astype(np.uint8)
        assert suffixes.suffix_array(data, 80).tolist() == sorted(range(len(data)), key=lambda i: data[i:].tobytes())


@pytest.mark.parametrize("common", [repeats.COMMON, 1])
def test_repeated_passages_go_from_later_documents(docs, texts, no_docs, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 4000 if common == 1 else repeats.BUCKET_BYTES)
    found, earlier = by_id(remove_repeats(docs)), set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, window in enumerate(windows) if window in earlier for j in range(50)}
        earlier.update(windows)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        assert tuple(found[i])[1:] == (kept, len(data), len(gone), sum(k - 1 not in gone for k in gone))
    assert remove_repeats(no_docs).count() == 0


def test_different_passages_have_different_grams():
    data = np.random.default_rng(4).integers(0, 256, 1 << 21).astype(np.uint8)
    _, _, grams = repeats.snippets(data, np.array([0, len(data)]), 50)
    assert len(grams) > 100_000 and len(np.unique(grams)) == len(grams)


def test_a_common_line_in_different_surroundings_is_spread_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 50)
    line = "The same twenty bytes"
    rows = [(i, f"{i * 7919:030d}{line}{i * 104729:030d}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    open_ = docs.select("doc_id", F.lit(5).cast("long").alias("from"), F.lit(80).cast("long").alias("to"), F.lit(7).cast("long").alias("gram"))
    sizes = {}
    for row in repeats.deal_open(docs, open_, 16, 50).collect():
        sizes[row["bucket"]] = sizes.get(row["bucket"], 0) + sum(len(v) for v in row if isinstance(v, (bytes, bytearray)))
    assert len(sizes) == 16 and max(sizes.values()) < sum(sizes.values()) / 4


def test_contamination_equals_a_search_for_every_window(spark, docs, texts, no_docs):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    items = {1: texts[400], 2: texts[400], 10: "a B", 11: None, 12: "", 13: texts[3], 14: "ab ab ab ab ab ab", 15: "日本語"}
    windows = {}
    for item, text in items.items():
        words = words_of(text)
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(item))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = by_id(find_contamination(docs, benchmark))
    for i, text in texts.items():
        words, hit, held = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    held |= own
        assert tuple(found[i])[1:] == (len(words), len(hit), sorted(held), bool(hit) and 20 * len(hit) >= len(words))
    assert find_contamination(no_docs, benchmark).count() == 0
    assert not any(r["n_hit"] for r in find_contamination(docs, benchmark.limit(0)).collect())
