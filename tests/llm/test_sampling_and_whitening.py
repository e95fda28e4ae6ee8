"""Resampling, whitening and mixing against plain statements of their rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from test_corpus_operators import SCHEMA, made_up_rows

from tidewater.llm import jobs, mixing, resampling, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANK_PARTED = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    return made_up_rows() + [(5000, "Don't STOP-me at Ünder_scores, 42nd ½² ÀB日本 x\x00y\x7fz " * 9, None, "c", None, "clash", None),
                             (5001, "1 2 3", None, "", None, None, None)]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    """A folder with made-up ``documents``, ``benchmark`` and ``embeddings``."""
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(0, rows[12][1]), (1, None), (2, "Don't stop, " * 5)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def drawn_by_hand(rows: list[tuple], items: list[str | None], order: int, buckets: int, percent: int, least: int) -> dict:
    def features(text: str | None) -> list[int]:
        words = WORD.findall(lowered(text))
        return [zlib.crc32(" ".join(words[i: i + n]).encode()) % buckets for n in range(1, order + 1) for i in range(len(words) - n + 1)]

    corpus, target = Counter(b for r in rows for b in features(r[1])), Counter(b for t in items for b in features(t))
    S, T, out = sum(corpus.values()), sum(target.values()), {}
    for r in rows:
        found = features(r[1])
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * (S + buckets) / ((corpus[b] + 1) * (T + buckets)))) for b in found)
        h = int(hashlib.sha256(f"2024:{r[0]}".encode()).hexdigest()[:8], 16)
        out[r[0]] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((-out[r[0]][2], r[0]) for r in rows if len(WORD.findall(lowered(r[1]))) >= least)
    for rank, (_, key) in enumerate(long[: percent * len(long) // 100], 1):
        out[key][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_resampling_job_equals_the_rule(spark, tables, rows):
    got = jobs.target_like_documents(spark, tables)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {t for _, t in got.dtypes} == {"bigint"}
    items = [rows[12][1], None, "Don't stop, " * 5]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == drawn_by_hand(rows, items, 1, 10_000, 10, 20)


def test_resampling_by_word_pairs_in_few_buckets(spark, rows, monkeypatch):
    monkeypatch.setattr(resampling, "_PART", 50)
    docs, target = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(rows[15][1],)], "text string")
    got = resampling.resample(docs, target, percent=50, order=2, buckets=200, least_words=30)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == drawn_by_hand(rows, [rows[15][1]], 2, 200, 50, 30)


def test_resampling_of_empty_tables_and_repeated_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    twice = resampling.resample(docs.union(docs), docs.limit(0), percent=100, least_words=0).collect()
    assert len(twice) == 2 * len(rows) and sorted(r["rank"] for r in twice) == list(range(1, 2 * len(rows) + 1))


def whitened_by_hand(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, falling eigenvalues and eigenvectors of the distinct rows, by the singular values of the centred matrix."""
    distinct = np.unique(np.floor(64 * vectors).astype(np.int64) + 1_000_000, axis=0)
    centred = distinct - distinct.mean(0)
    _, singular, directions = np.linalg.svd(centred, full_matrices=False)
    return distinct, singular**2 / len(distinct), directions


def test_whitening_equals_a_direct_decomposition(spark, tmp_path):
    r = np.random.default_rng(5)
    scale = 4.0 ** -np.arange(20) * 3e6  # directions of very different variance
    vectors = (r.normal(size=(400, 20)) * scale @ np.linalg.qr(r.normal(size=(20, 20)))[0]).astype(np.float32)
    vectors[::3] = vectors[0]  # a third of the rows are copies
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] * 20), (904, []), (905, [1.0]), (906, [1e30] * 20)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    spark.createDataFrame([(*x, "clash") for x in rows], "vec_id long, embedding array<float>, n string").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, str(tmp_path))
    assert found.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
                            ("explained", "double"), ("identity_error", "double")]
    got = found.toPandas()
    distinct, variance, directions = whitened_by_hand(vectors.astype(float))
    n, sums = len(distinct), [int(s) for s in distinct.sum(0)]
    assert set(got["n"]) == {n} and sorted(got["vec_id"].unique()) == list(range(400)) and got["identity_error"].max() < 1e-6
    for component, rows_ in got.groupby("component"):
        want = (np.floor(64 * vectors.astype(float)) + 1_000_000 - distinct.mean(0)) @ directions[component - 1] / np.sqrt(variance[component - 1])
        have = rows_.sort_values("vec_id")["whitened"].to_numpy()
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-5, component
        assert math.isclose(rows_["explained"].iloc[0], variance[component - 1] / variance.sum(), rel_tol=1e-6)
    exact = {i: sum((n * int(x) - s) ** 2 for x, s in zip(np.floor(64 * v.astype(float)) + 1_000_000, sums, strict=True)) for i, v in enumerate(vectors)}
    assert all((d if d < 2**63 else None) == (None if math.isnan(h) else int(h)) for d, h in
               ((exact[r.vec_id], r.deviation) for r in got.itertuples()) if d < 2**53 or d >= 2**63)


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    # The third dimension is the sum of the others and the fourth never changes, so two components remain.
    r = np.random.default_rng(0).integers(-50, 50, (200, 2)).astype(float)
    rows = [(i, [a, b, a + b, 7.0]) for i, (a, b) in enumerate(r.tolist())]
    got = whitening.whiten(spark.createDataFrame(rows, schema)).toPandas()
    assert set(got["component"]) == {1, 2} and got["identity_error"].max() < 1e-9


def test_targets_share_the_excess():
    assert mixing.targets([100, 100, 100], [1, 1, 1], 3) == [100, 100, 100]
    assert mixing.targets([10, 100, 0, 190], [5, 2, 1, 1], 3) == [30, 180, 0, 90]
    assert mixing.targets([], [], 3) == [] and mixing.targets([0, 0], [5, 2], 3) == [0, 0]


def test_places_are_permuted():
    for size in (1, 2, 3, 4, 5, 16, 17, 1000):
        orders = [mixing.permuted(np.arange(size), np.full(size, size), np.full(size, k)) for k in range(5)]
        assert all(sorted(x) == list(range(size)) for x in orders)
        assert size < 16 or len({tuple(x) for x in orders}) == 5


def test_draws_use_up_the_quotas():
    quotas = np.array([1000, 3, 0, 400])
    counts = mixing.draw_counts(quotas, 8, 1)
    assert (counts.sum(0) == quotas).all() and np.ptp(counts.sum(1)) <= 1 and len({*counts[:, 0]}) > 1
    assert (mixing.draw_counts(quotas, 8, 1) == counts).all()


def test_mix_fills_its_slots_and_meets_its_targets(spark, tables, rows):
    mixed = mixing.mix(spark.read.parquet(f"{tables}/documents.parquet"), block=8, shards=5)
    sizes = {r[0]: len(BLANK_PARTED.findall(r[1] or "")) for r in rows}
    slots, taken = defaultdict(list), Counter()
    for r in mixed.passages.collect():
        slots[r.shard, r.slot].append(r)
        taken[r.doc_id] += r.length
        assert 0 <= r.start and 0 < r.length and r.start + r.length <= sizes[r.doc_id]
    short = 0
    for found in slots.values():
        found.sort(key=lambda r: r.begin)
        assert len({r.source_no for r in found}) == 1
        assert all(a.begin + a.start + a.length == b.begin + b.start for a, b in zip(found, found[1:], strict=False))
        short += sum(r.length for r in found) < 8
    assert short <= 3 * 5  # only a source's last block may be shorter
    for shard in range(5):
        places = sorted(slot for s, slot in slots if s == shard)
        assert places == list(range(len(places)))
    of = defaultdict(list)
    for r in rows:
        of[r[3]].append(r[0])
    names = sorted(of, key=lambda s: (s is None, s or ""))
    wanted = mixing.targets([sum(sizes[i] for i in of[s]) for s in names], [5, 2, 1, 5, 2][: len(names)], 3)
    for name, target in zip(names, wanted, strict=True):
        assert abs(sum(taken[i] for i in of[name]) - target) <= 8 + 3 * 8
    assert all(taken[i] <= 3 * sizes[i] for i in sizes)


def test_mix_job_returns_every_document_and_repeats_itself(spark, tables, rows):
    first, again = (sorted(tuple(r) for r in jobs.source_mix(spark, tables).collect()) for _ in range(2))
    assert first == again and [r[0] for r in first] == sorted(r[0] for r in rows)
    assert {r[0]: r[1] for r in first} == {r[0]: len(BLANK_PARTED.findall(r[1] or "")) for r in rows}
    assert jobs.source_mix(spark, tables).dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("source_size", "bigint"), ("target", "double"), ("taken", "bigint")]
    empty = mixing.taken_words(mixing.mix(spark.createDataFrame([], SCHEMA)))
    assert empty.count() == 0
