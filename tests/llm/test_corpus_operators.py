"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import (
    components, decontaminate, jobs, language, packing, passages, quality, sharding, simhash, suffixes, token_files, tokens, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, bits long"


def made_up_rows(seed: int = 3) -> list[tuple]:
    """Invented texts: shared passages, copies, near copies, odd white space, null, empty, long and repeated ones."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    shared = [prose(30), prose(13), prose(60)]
    texts = [None, "", "  \n\t ", "one", "one two", "a b \x1c c", "x" * 3000, prose(6000), "again " * 500, "# $ % !! 12 34"]
    for i in range(60):
        texts.append(prose(r.randint(5, 80)) + r.choice([" ", "\n", "  "]) + r.choice(shared) + " " + prose(r.randint(0, 40)))
    texts += [texts[20]] * 4 + [texts[21] + " more", texts[7]]
    ids = r.sample(range(1000), len(texts))
    return [(i, t, None, r.choice(["a", "b", None]), None, "clash", None) for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def definition():
    return jobs.tokenizer()


def true_ids(texts: list[str | None]) -> list[np.ndarray]:
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [np.array(x.ids + [2], "<u4") for x in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def without_repeats(texts: dict[int, list | bytes], window: int) -> dict[int, tuple]:
    first: dict = {}
    keep = bytes if isinstance(next(iter(texts.values())), bytes) else tuple
    for key in sorted(texts):
        for i in range(len(texts[key]) - window + 1):
            first.setdefault(keep(texts[key][i: i + window]), key)
    out = {}
    for key, units in texts.items():
        gone = np.zeros(len(units), bool)
        for i in range(len(units) - window + 1):
            if first[keep(units[i: i + window])] < key:
                gone[i: i + window] = True
        out[key] = ([u for u, g in zip(units, gone, strict=True) if not g], int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()))
    return out


@pytest.mark.parametrize("frequent", [2, passages.FREQUENT])
def test_repeated_words_equal_brute_force(docs, rows, frequent, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    want = without_repeats({r[0]: WORD.findall(r[1] or "") for r in rows}, 13)
    got = passages.remove_repeats(docs, passages.words(13), carry=("kept",), group_bytes=20_000).collect()
    assert {r.doc_id: (bytes(r.kept).decode().split(" ") if r.kept else [], r.n_removed, r.n_spans) for r in got} == want
    assert {r.carried.kept for r in got} == {"clash"}


def test_repeated_bytes_equal_brute_force(docs, rows):
    want = without_repeats({r[0]: (r[1] or "").encode() for r in rows}, 50)
    got = passages.remove_repeats(docs, suffixes.text_bytes(50), group_bytes=20_000).collect()
    assert {r.doc_id: (list(bytes(r.kept)), r.n_removed, r.n_spans) for r in got} == want


@pytest.mark.parametrize("window", [1, 5, 50])
def test_merging_sorts_a_few_times_only(window, monkeypatch):
    r = random.Random(4)
    text = bytes(r.choices(range(256), k=400))  # made up
    strings = [text[at: at + window + 20] for at in r.choices(range(300), k=40)]
    monkeypatch.setattr(suffixes, "SHARD_BYTES", 300)
    first: dict[bytes, int] = {}
    for doc, string in enumerate(strings):
        for at in range(21):
            first.setdefault(string[at: at + window], doc)
    got = suffixes.earliest_by_merging(strings, np.arange(40), window)
    assert [x.tolist() for x in got] == [[first[s[at: at + window]] for at in range(21)] for s in strings]
    shards, sorts = [suffixes.transform(strings[:20], window), suffixes.transform(strings[20:], window)], []
    for name in ("sort", "argsort"):
        monkeypatch.setattr(np, name, lambda *a, f=getattr(np, name), **b: sorts.append(1) or f(*a, **b))
    suffixes.merge(shards, window)
    assert len(sorts) <= 12  # not one for every two symbols of the window


def test_near_duplicates_equal_brute_force(docs, rows):
    def fingerprint(text: str | None) -> int:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    root = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.bits % 2**64, r.component) for r in got} == {k: (prints[k], root[k]) for k in prints}


def test_long_runs_link_like_short_ones(monkeypatch):
    r = np.random.default_rng(1)
    prints = np.unique(np.uint64(5) ^ (np.uint64(1) << r.integers(0, 64, 300, np.uint64)) ^ (np.uint64(1) << r.integers(0, 64, 300, np.uint64)))
    keys, pivots = np.zeros(len(prints), np.int64), r.integers(0, 2**64, 16, np.uint64)
    short = simhash._roots(len(prints), *simhash.close_pairs(keys, prints, pivots, 2))
    monkeypatch.setattr(simhash, "_LONG_RUN", 10)
    assert np.array_equal(short, simhash._roots(len(prints), *simhash.close_pairs(keys, prints, pivots, 2)))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)], "node long, near long")
    assert {tuple(r) for r in components.components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (60, 50)}


def test_encoder_equals_whole_texts(definition):
    r = random.Random(5)
    signs = ["a", "B", "é", "1", "²", " ", " ", "\n", ".", ",", "'s", "\t", "中", "\x1c", "\r", "*", "_"]
    texts = ["".join(r.choice(signs) for _ in range(r.randint(0, 14))) for _ in range(5000)]
    assert tokens.encoder(definition, 2).encode(texts) == [x.tobytes() for x in true_ids(texts)]


def test_new_words_of_letters_go_to_the_merges_directly(definition, monkeypatch):
    r = random.Random(6)
    text = "so " + " ".join("".join(r.choices("abcdeéß", k=9)) + r.choice(["", ".", ",***", ".\nSo"]) for _ in range(2000))  # made up
    encoder, split = tokens.Encoder(definition, 2), []
    monkeypatch.setattr(encoder, "_encode", lambda parts, f=encoder._encode: split.extend(parts) or f(parts))
    assert encoder.encode([text]) == [x.tobytes() for x in true_ids([text])]
    assert sorted(split) == ["\n", ",***", ".", "so"]


def test_words_are_known_apart_from_marks_and_lines(definition):
    texts = ["see one, two. one\ntwo, one; (two) 12, one\r\ntwo", None, "one", "one  two"]  # made up
    encoder = tokens.Encoder(definition, 2)
    assert encoder.encode(texts) == [x.tobytes() for x in true_ids(texts)]
    assert {word for word in encoder if word.strip("(),.;\n") in ("one", "two")} == {"one", "two", "(two)"}


def test_encoder_takes_columns_and_forgets_old_words(definition):
    texts = [f"so word{i % 7} {'abcdefgh'[i % 8:]} é{i}, ab" for i in range(60)]  # made up
    encoder = tokens.Encoder(definition, 2, known_words=10)
    got = [ids for i in range(0, 60, 6) for ids in encoder.encode(pa.array(texts)[i: i + 6])]
    assert got == [x.tobytes() for x in true_ids(texts)]
    assert len(encoder) + len(encoder.older) < 60


def test_token_files_round_trip(spark, docs, rows, definition, tmp_path):
    token_files.write_token_files(docs, definition, 2, str(tmp_path / "ids"))
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    ordered = sorted(rows, key=lambda r: r[0])
    ids = true_ids([r[1] for r in ordered])
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert got == {r[0]: (s, x.tobytes()) for r, s, x in zip(ordered, starts, ids, strict=False)}


def test_code_lengths_are_bounded_and_complete():
    lengths = token_files.code_lengths(np.array([0, *(2**i for i in range(40))]))
    assert lengths[0] == 0 and lengths.max() <= token_files.LONGEST_CODE
    assert sum(2.0 ** -n for n in lengths[1:]) == 1


def test_packing_covers_every_id_once(docs, rows, definition):
    got = packing.pack(docs, definition, capacity=256, together=50).collect()
    ids, pieces, bins = dict(zip([r[0] for r in rows], true_ids([r[1] for r in rows]), strict=True)), defaultdict(list), defaultdict(list)
    for r in got:
        assert bytes(r.ids) == ids[r.doc_id][r.start: r.start + r.length].tobytes()
        pieces[r.doc_id].append((r.start, r.length))
        bins[r.sequence_id].append((r.offset, r.length))
    for found, size in [(pieces[k], len(x)) for k, x in ids.items()] + [(b, None) for b in bins.values()]:
        found.sort()
        assert [a for a, _ in found] == np.cumsum([0, *(n for _, n in found)])[:-1].tolist()
        assert sum(n for _, n in found) == size if size else sum(n for _, n in found) <= 256


def test_packed_pieces_are_sent_in_small_batches():
    pieces = [(doc, 0, 0, 1 + doc % 90, bytes(4 + 4 * (doc % 90))) for doc in range(5000)]
    batches = list(packing._placed(iter(pieces), 100, 3000, 7, "doc_id"))
    assert max(len(b) for b in batches) <= 1000
    assert sorted(x for b in batches for x in b["doc_id"].to_pylist()) == list(range(5000))


def test_documents_of_like_length_in_a_row_fill_sequences(spark, definition):
    texts = [" a" * 59] * 300 + [" a" * 39] * 300  # 60 and 40 tokens with the end
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = packing.pack(docs, definition, capacity=100, together=50)
    assert got.agg(F.sum("length")).first()[0] == 30_000
    assert got.select("sequence_id").distinct().count() <= 315  # 300 if none had room; 450 if packed in table order


def test_trades_empty_a_sequence():
    lengths, place = np.array([6, 3, 5, 4, 2]), np.array([0, 0, 1, 1, 2])  # 9 + 9 + 2 of 10: two sequences are enough
    better = packing.trade(lengths, place, 10)
    assert len(set(better)) == 2 and np.bincount(better, lengths).max() <= 10


def test_quality_measures_equal_brute_force(docs, rows):
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for key, text, *_ in rows:
        words, seen = WORD.findall(text or ""), Counter()
        triples = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
        seen.update(triples)
        repeated = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[key].n_words, got[key].word_chars, got[key].n_symbols, got[key].n_dup_lines, got[key].n_repeat_words) == (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert got[key].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_documents_of_failing_hosts_go(spark):
    rows = spark.createDataFrame([(h, i % 10 < bad) for h, bad in (("x", 9), ("y", 1), ("z", 0)) for i in range(200)] + [(None, True)], "host string, failed boolean")
    assert [r.host for r in quality.failing_hosts(rows, "host", "failed").collect()] == ["x"]


def test_urls(spark):
    urls = ["https://A.example.NET/en/1", "http://example.com/de/x?q=/", "ftp://b.net/", "http://b.net?x", "no scheme", None, "http://notnet/", "http://x.org/fr/a#b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, bad boolean")
    got = url_filter.judge_urls(pages, labels, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["example.net/en/", "example.com/de/", "net/", None, None, None, None, "org/fr/"]
    assert (got[0].host, got[0].path, got[3].path, got[4].host) == ("a.example.net", "/en/1", "", "")


def test_mined_rules_block_what_they_should(spark):
    pages = spark.createDataFrame([(i, f"http://{'pills' if i % 4 == 0 else 'news'}.com/{'buy' if i % 8 < 4 else 'read'}/{i}") for i in range(400)], "page_id long, url string")
    labels = pages.select("page_id", (F.col("page_id") % 4 == 0).alias("bad")).where("page_id < 300")
    got = url_filter.judge_urls(pages, labels, [], []).collect()
    assert all((r.verdict == "block") == (r.page_id % 4 == 0) for r in got)


@pytest.mark.parametrize("others_bad", [0, 60])
def test_rules_of_rare_hosts_and_of_mostly_bad_pages(spark, others_bad):
    """Host ``pills`` has 40 of 8000 pages; ``shop`` is bad under ``/buy`` only, and ``/buy`` under ``shop`` only."""
    kinds = {0: "pills.com/a", 1: "shop.com/buy", 2: "shop.com/read", 3: "news.com/buy"}
    url = lambda i: f"http://{kinds[i % 200] if i % 200 in kinds else f'h{i % 7}.com/x'}/{i}"
    bad = lambda i: i % 200 < 2 or (i % 200 > 3 and i // 200 % 100 * 2.5 < others_bad)
    pages = spark.createDataFrame([(i, url(i)) for i in range(8000)], "page_id long, url string")
    labels = spark.createDataFrame([(i, bad(i)) for i in range(8000)], "page_id long, bad boolean")
    got = url_filter.judge_urls(pages, labels, [], []).where("verdict = 'block'").collect()
    assert {r.page_id for r in got} == {i for i in range(8000) if i % 200 < 2}


def test_shards(docs, rows):
    got = sharding.shard_records(docs, 5).collect()
    slots = defaultdict(list)
    for r in got:
        text = (dict((x[0], x[1]) for x in rows)[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 8, zlib.crc32(text)) and r.grown_shard in (r.shard, 5)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_heavier_shards_get_more(spark):
    counts = Counter(r[0] for r in spark.range(20_000).select(sharding.shard_of(F.col("id"), [1.0, 3.0, 0.0])).collect())
    assert set(counts) == {0, 1} and 2.7 < counts[1] / counts[0] < 3.3


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    samples = language.learn(docs.where(~jobs.held_out()))
    got = docs.where(jobs.held_out() & F.col("text").isNotNull()).select("lang", language.identify(F.col("text"), samples)["lang"].alias("found")).collect()
    assert sum(r.lang == r.found for r in got) > 0.97 * len(got)
    assert language.Languages(samples).predict("12 !") == language.Languages(samples).predict(None) == ("und", 0.0)


def test_languages_are_learnt_from_whole_texts(spark):
    texts = [("de", "licence " * 100 + "wort " * 100 + "ende " * 100), ("en", "licence " * 100 + "word " * 200)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    assert dict(language.learn(docs)) == {"de": " licence wort ende ", "en": " licence word "}


def test_benchmark_items_are_found(spark):
    r = random.Random(9)
    words = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    prose = lambda n: [r.choice(words) for _ in range(n)]
    items = [prose(r.randint(15, 50)) for _ in range(40)]
    texts = [prose(r.randint(0, 300)) for _ in range(300)]
    planted = {(i, i % 40) for i in range(0, 300, 5)}
    for doc, item in planted:
        inside = [w for k, w in enumerate(items[item]) if doc % 2 or k % 9 != 4]  # every other one is a loose copy
        texts[doc][len(texts[doc]) // 2: len(texts[doc]) // 2] = inside
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    got = decontaminate.find_items(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == planted
    assert decontaminate.find_items(docs, benchmark.limit(0)).count() == 0


def made_up_words(seed: int):
    """A source of invented prose, as lists of words."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    return lambda n: [r.choice(words) for _ in range(n)]


def found_items(spark, texts: list[list[str]], items: list[list[str]]) -> set[tuple[int, int]]:
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, benchmark).collect()}


def test_items_with_many_copies_are_found(spark):
    prose = made_up_words(4)
    items, common = [prose(20) for _ in range(5)], ["of", "the", "and", "to", "in", "is"]
    items.append(["to", "the", "of", "is", "and", "in", "the"])  # nothing but common words
    texts = [[w for x in prose(60) for w in (x, common[(i + len(x) + ord(x[0])) % 6])] for i in range(300)]
    planted = {(i, 0) for i in range(0, 300, 3)} | {(7, 1), (8, 5)}
    for doc, item in planted:
        texts[doc][50:50] = items[item]
    assert found_items(spark, texts, items) == planted


def test_long_items_are_found(spark):
    prose = made_up_words(6)
    items, texts = [prose(400), prose(150), prose(20)], [prose(500) for _ in range(60)]
    texts[3][40:40] = items[0]
    texts[4][90:90] = [w for k, w in enumerate(items[0]) if k % 5 != 4 or k > 393]  # a loose copy
    texts[5][10:10] = items[1]
    assert found_items(spark, texts, items) == {(3, 0), (4, 0), (5, 1)}


def test_items_in_a_text_of_several_megabytes_are_found(spark):
    prose = made_up_words(9)
    items, long = [prose(50) for _ in range(300)], prose(400_000)
    cuts = [0, decontaminate._WORDS - 25, 2 * decontaminate._WORDS - 8, 3 * decontaminate._WORDS, len(long) - 50]
    for i, at in enumerate(cuts):
        loose = items[i] if i % 2 else [w for k, w in enumerate(items[i]) if k % 4 != 3] + prose(12)
        long[at: at + len(loose)] = loose
    texts = [long, prose(300), [], [*prose(40), *items[9], *prose(9)]]
    assert found_items(spark, texts, items) == {(0, i) for i in range(len(cuts))} | {(3, 9)}


def test_shared_words_are_counted_like_by_hand():
    r = np.random.default_rng(3)
    telling, parts = np.append(r.random(40) < 0.7, False), [r.integers(0, 40, 9) for _ in range(12)]
    term = np.flatnonzero(telling)[r.integers(0, telling.sum(), 200)]
    half = np.sort(r.integers(0, 15, 200))
    before = np.where(np.arange(15) % 4 > 0, np.arange(15) - 1, -1)
    got = decontaminate.Holders(parts, telling).shared(term, half, before)
    want = Counter()
    for t, h in zip(term.tolist(), half.tolist(), strict=True):
        for p in [h, before[h]] if before[h] >= 0 else [h]:
            want.update((int(p), i) for i, part in enumerate(parts) if t in part)
    assert {(int(p), int(i)): int(n) for p, i, n in zip(*got, strict=True)} == dict(want)


def test_items_are_found_without_their_ending(spark):
    prose = made_up_words(8)
    items, texts = [prose(40), prose(30)], [prose(200) for _ in range(60)]
    texts[3][40:40] = items[0][:34]
    texts[4][90:90] = [*items[1][:22], *prose(8)]
    assert found_items(spark, texts, items) == {(3, 0), (4, 1)}


def test_empty_tables(spark, docs, definition, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    results = [passages.remove_repeats(none, passages.words()), simhash.near_duplicates(none), packing.pack(none, definition),
               quality.judge_documents(none), sharding.shard_records(none, 3)]
    token_files.write_token_files(none, definition, 2, str(tmp_path / "none"))
    assert [x.count() for x in [*results, token_files.read_token_files(spark, str(tmp_path / "none"))]] == [0] * 6


def test_pipeline_stages_keep_clean_documents(spark, tmp_path, rows, docs):
    item = " ".join(f"benchmark{chr(97 + i)}" for i in range(20))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = spark.createDataFrame([(5000, f"{rows[11][1]} {item} {rows[13][1]}", *rows[11][2:])], SCHEMA)
    current = docs.union(leak).withColumn("lang", F.lit("xx"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, current = current, corpus_pipeline.written(stage(spark, current, str(tmp_path)), "stage")
        assert current.columns == docs.columns and 40 < current.count() <= before.count()
    assert 5000 not in {r.doc_id for r in current.collect()}
    assert corpus_pipeline.STAGES[-1][1](spark, current, str(tmp_path)).count() >= current.count()


def test_equal_hosts_are_not_blocked_and_a_bad_one_is(spark):
    r = random.Random(2)
    for rate, hosts, size in ((0.4, 1500, 3), (0.6, 20, 200), (0.1, 300, 20)):
        rows = [(f"h{h}", r.random() < rate) for h in range(hosts) for _ in range(size)]
        same = spark.createDataFrame(rows, "host string, failed boolean")
        assert quality.failing_hosts(same, "host", "failed").count() <= hosts // 100
        worse = spark.createDataFrame(rows + [("bad", i % 50 > 0) for i in range(400)], "host string, failed boolean")
        assert [x.host for x in quality.failing_hosts(worse, "host", "failed").collect()].count("bad") == 1


def test_a_url_pattern_of_many_words_gives_few_rules(spark):
    words = [f"/word{i}" for i in range(30)]
    bad = [([".shop", *words, f"/page{i}"], True) for i in range(40)]
    good = [([".shop", *(w for k, w in enumerate(words) if k != i % 30), f"/other{i}"], False) for i in range(600)]
    rules = [set(x.tokens) for x in url_filter.mine_rules(spark.createDataFrame(bad + good, "tokens array<string>, bad boolean")).collect()]
    assert 1 <= len(rules) <= 5 and all(set(words) <= rule for rule in rules)


def test_number_signs_are_no_letters(spark):
    labelled = spark.createDataFrame([(1, "some words here", "en")], "doc_id long, text string, lang string")
    texts = spark.createDataFrame([("½ ²",), ("½ a",), ("12 _",), (None,), ("",)], "text string")
    found = texts.select(language.identify(F.col("text"), language.learn(labelled)).alias("found")).select("found.lang")
    assert [x.lang for x in found.collect()] == ["und", "en", "und", "und", "und"]


def test_pipeline_keeps_unlabelled_documents_and_unrelated_rows_with_one_id(spark, tmp_path):
    prose = made_up_words(12)
    texts, item = [" ".join(prose(120)) for _ in range(6)], " ".join(prose(30))
    rows = [(5, texts[0]), (5, texts[1]), (3, texts[0] + " more"), (7, texts[2]), (7, texts[2]), (8, f"{texts[3]} {item}"), (8, texts[4]), (9, "12 ½"), (9, None), (10, texts[5])]
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    current = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = corpus_pipeline.written(stage(spark, current, str(tmp_path)), "stage")
    assert sorted((r.doc_id, r.text) for r in current.collect()) == sorted([(3, texts[0] + " more"), (5, texts[1]), (7, texts[2]), (8, texts[4]), (10, texts[5])])
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_suffixes_of_plain_text_take_the_fast_sort(monkeypatch):
    r = random.Random(8)
    strings = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz ,.", k=60)).encode() for _ in range(250)]  # made up
    slow = []
    monkeypatch.setattr(np, "argsort", lambda values, f=np.argsort, **options: slow.append(len(values)) or f(values, **options))
    order = suffixes.transform(strings, 50)[2]
    assert not slow
    joined = b"\0".join(strings) + b"\0"
    found = [joined[i: i + 50].split(b"\0")[0] for i in order.tolist()]
    assert found == sorted(found)
