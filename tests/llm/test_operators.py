"""The training-data operators against plain versions of what they compute, on rows made up for these tests."""

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import context_mixing, line_dedup, mixing, neighbours, packing, quality_rules, sharding, simhash, site_quality, token_files
from feedlens.llm.components import component_roots
from feedlens.llm.token_ids import TextEncoder, read_tokenizer

# "score" and "_u" are columns of the operators' own in places.
SCHEMA = "doc_id long, text string, lang string, source string, score string, _u int"


def _texts():
    chance = random.Random(3)
    words = ["".join(chance.choices("aeinorst", k=chance.randint(2, 7))) for _ in range(300)]
    texts = ["\n".join(" ".join(chance.choices(words, k=chance.randint(4, 30))) for _ in range(chance.randint(1, 6))) for _ in range(60)]
    texts += [texts[0]] * 12 + [texts[1] + " extra", texts[1], "A common line\n" + texts[2], None, "", " \n ", "x", "é É  a\tb\x0bc", "word " * 6000]
    return texts + [f"own {i} line\n  a Common LINE " for i in range(11)]


@pytest.fixture(scope="module")
def made():
    return [(i, t, [None, "en", "de"][i % 3], "hot" if i % 3 else None, "clash", i) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, made):
    return spark.createDataFrame(made, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(("name", "splits_on"), [("byte_bpe_50k.json", "leading space"), ("word_bpe_49k.json", "white space")])
def test_pieces_give_the_ids_of_whole_texts(made, name, splits_on):
    import pyarrow as pa

    encoder = TextEncoder(read_tokenizer(_tokenizer(name)), splits_on)
    texts = [t for _, t, *_ in made] + ["a \n b", " a  b ", "don't", "<|endoftext|> x", "e ́", "a\x00 b", "日本 12 3"]
    ids, bounds = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(docs, made, nothing):
    text = read_tokenizer(_tokenizer("byte_bpe_50k.json"))
    encoder = TextEncoder(text, "leading space").tokenizer
    table = token_files.token_table(docs, text, "leading space", 0)
    assert {r["doc_id"]: r["ids"] for r in table.collect()} == {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in made}
    rows = token_files.token_digests(table).orderBy("doc_id").collect()
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows[:-1])]).tolist()
    counts = token_files.token_counts(table)
    assert {tuple(r) for r in counts.collect()} == {(r["doc_id"], r["start"], r["n_tokens"]) for r in rows}
    read = re.findall(r"ReadSchema: (\S+)", counts._jdf.queryExecution().executedPlan().toString())
    assert read and not any("ids" in columns for columns in read)
    assert token_files.token_digests(token_files.token_table(nothing, text, "leading space", 0)).count() == 0


def test_exchange_empties_bins():
    chance = np.random.default_rng(0)
    for _ in range(20):
        lengths = chance.integers(1, 60, 80)
        loose = [[i] for i in range(80)]
        bins = packing.exchange(loose, lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(80)) and max(lengths[b].sum() for b in bins) <= 100
        assert len(bins) <= -(-lengths.sum() // 100) + 1
        again = packing.exchange(bins, lengths, 100)
        assert sorted(lengths[b].sum() for b in again) == sorted(lengths[b].sum() for b in bins)


def test_packing_holds_every_piece_once(docs, nothing):
    packed = packing.pack_documents(docs.union(docs.limit(3))).toPandas().sort_values(["sequence_id", "offset"])
    before = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
    assert (before == packed["offset"]).all() and packed.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE_TOKENS
    assert packed["sequence_id"].nunique() <= packed["length"].sum() // packing.SEQUENCE_TOKENS + 2
    assert set(packed["doc_id"]) == {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert packing.pack_documents(nothing).count() == 0


def _keys(text):
    return [line.encode().strip().lower() for line in (text or "").split("\n")]


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_go(docs, made, nothing, keep_first):
    # Equal texts of different documents count as several documents.
    seen = collections.Counter(k for _, t, *_ in made for k in set(_keys(t)) if k)
    result = {r["doc_id"]: r["text"] for r in line_dedup.remove_common_lines(docs, keep_first=keep_first).collect()}
    left = collections.Counter(k for t in result.values() for k in _keys(t) if k)
    for i, t, *_ in made:
        own = [line for line, k in zip((t or "").split("\n"), _keys(t)) if seen[k] < 10]
        if keep_first:
            assert all(line in (result[i] or "").split("\n") for line in own)
        else:
            assert (result[i] or "") == "\n".join(own)
    assert all(left[k] == (1 if keep_first else 0) for k, n in seen.items() if n >= 10)
    assert line_dedup.remove_common_lines(nothing).count() == 0


def test_extra_columns_may_have_any_name(spark, docs):
    named = docs.select("doc_id", "text", "lang", "source", *[F.lit(i).alias(c) for i, c in enumerate(("_doc", "_keep", "_accepted", "doc", "keep", "row", "c0", "a.b"))])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    for kept in (line_dedup.remove_common_lines(named), site_quality.accepted_documents(named, labels)):
        assert kept.columns == named.columns and {tuple(r)[4:] for r in kept.collect()} == {tuple(range(8))}


def test_large_groups_are_compared_one_after_another():
    import pyarrow as pa

    groups = np.repeat([-5, 1, 2, 3, 9], [700, 1, 650, 30, 900])
    for size, steps in ((1, 3), (64, 3), (650, 3), (5000, 2)):
        batches = [pa.RecordBatch.from_arrays([pa.array(groups[i : i + size])], ["group"]) for i in range(0, len(groups), size)]
        tables = [t.column("group").to_pylist() for t in simhash.whole_groups(iter(batches), 600)]
        assert [g for t in tables for g in t] == groups.tolist()
        assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
        assert len(tables) >= steps and max(map(len, tables)) <= 600 + size + 900
    assert not list(simhash.whole_groups(iter([]), 600))


def test_simhash_links_against_brute_force(docs, made, nothing):
    rows = simhash.near_duplicates(docs).toPandas()
    assert rows.set_index("doc_id")["fp"].to_dict()[made[-1][0]] % 2**64 == simhash.fingerprint(made[-1][1])
    fp = rows["fp"].to_numpy().view(np.uint64)
    near = np.bitwise_count(fp[:, None] ^ fp[None]) <= simhash.RADIUS
    label = rows["doc_id"].to_numpy()
    for _ in range(len(label)):
        label = np.where(near, label[None], 10**9).min(1)
    assert (label == rows["component_id"]).all()
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("tile", [7, 20_000])
def test_near_links_of_a_crowded_key(spark, tile):
    chance = np.random.default_rng(1)
    fps = {int(1 << int(a) | 1 << int(b)) for a, b in chance.integers(0, 60, (80, 2))} | {(1 << 62) + 5}
    links = simhash.near_links(spark.createDataFrame([(f,) for f in fps], "fp long"), tile=tile)
    roots = {r["node"]: r["root"] for r in component_roots(links).collect()}
    label = {f: f for f in fps}
    for _ in fps:
        label = {f: min(label[g] for g in fps if (f ^ g).bit_count() <= 3) for f in fps}
    assert {f: roots.get(f, f) for f in fps} == label


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(201, 200), (200, 201), (7, 7)], "a long, b long")
    assert {r["node"]: r["root"] for r in component_roots(links).collect()} == {i: 0 for i in range(1, 101)} | {201: 200}


def test_shards_keep_equal_texts_together(docs, made, nothing):
    rows = sharding.shard_documents(docs, shards=4).toPandas()
    assert len(rows) == len(made) and rows.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.shard_documents(nothing).count() == 0


def test_smallest_capacity(spark):
    chance = random.Random(5)
    for shards in (1, 3, 7):
        sizes = [chance.randint(1, 50) for _ in range(30)]

        def needed(capacity, sizes=sizes):
            n, fill = 1, 0
            for s in sizes:
                n, fill = (n, fill + s) if fill + s <= capacity else (n + 1, s)
            return n

        best = next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shards)
        row = spark.createDataFrame([(sizes,)], "sizes array<long>")
        assert row.select(sharding.smallest_capacity(F.col("sizes"), shards)).first()[0] == best


def test_poisson_copies_meet_the_weights(spark, docs, nothing):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("ab").alias("text"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.replicate(many, mixing.repetition_rates(many, weights))
    n = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["a"] / 10_000 - 1) < 0.05 and abs(n["b"] / 10_000 - 1) < 0.05
    counts = collections.Counter(r["count"] for r in mixed.where("source = 'a'").groupBy("doc_id").count().collect())
    for k in (1, 2, 3):
        assert abs(counts[k] / 5000 - math.exp(-2) * 2**k / math.factorial(k)) < 0.03
    assert mixing.mix_documents(nothing).count() == 0
    assert set(mixing.mix_documents(docs).columns) == {*docs.columns, "copy"}


def test_small_sources_are_repeated_as_often_as_their_weight_needs(spark):
    rows = [(i, "word", "large") for i in range(19_000)] + [(i, "word", "small") for i in range(19_000, 19_100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("large", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mixing.replicate(docs, mixing.repetition_rates(docs, weights))
    copies = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert copies["large"] == pytest.approx(9550, rel=0.05) and copies["small"] == pytest.approx(9550, rel=0.05)


def test_documents_without_a_number_keep_their_expected_copies(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "one") for i in range(4000)], "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs)
    assert mixed.count() == pytest.approx(4000, rel=0.1)
    assert mixed.select("text").distinct().count() == pytest.approx(4000 * (1 - math.exp(-1)), rel=0.1)


def _statistics(text):
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = collections.Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
    return len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_statistics_and_outliers(spark, docs, made, nothing):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    assert {i: tuple(rows[i][n] for n in names) for i in rows} == {i: _statistics(t) for i, t, *_ in made}
    chance = random.Random(1)
    clean = [" ".join("".join(chance.choices("abcdefgh", k=chance.randint(3, 7))) for _ in range(200)) for _ in range(80)]
    spoilt = [" ".join(w + "###" for w in t.split()) for t in clean[:8]]
    both = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(clean + spoilt)], "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_rules.judge_documents(both).where("kept").collect()}
    assert kept == set(range(80))
    assert quality_rules.judge_documents(nothing).count() == 0


def test_neighbours_against_brute_force(spark):
    vectors = np.random.default_rng(2).standard_normal((1500, 16)).round(2)
    vectors[100:400] = vectors[0]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas()
    assert len(found) == 75 * 20
    hits = 0
    for q, rows in found.groupby("query_id"):
        score = (vectors * vectors[q]).sum(1)
        true = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:20]
        hits += len(set(true) & set(rows["vec_id"]))
        assert np.allclose(rows.sort_values("rank")["score"], score[rows.sort_values("rank")["vec_id"]])
    assert hits >= 0.9 * 75 * 20
    assert neighbours.nearest_vectors(table.where("false"), table.where("false")).count() == 0


@pytest.mark.parametrize(("rows", "copies"), [(10, 1), (500, 16)])
def test_small_tables_give_all_neighbours(spark, rows, copies):
    vectors = np.random.default_rng(5).standard_normal((rows, 16))
    vectors[:copies] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.where("vec_id = 0"))
    assert found.count() == min(20, rows - 1)


def test_text_scores_learn_from_training_texts(spark, nothing):
    chance = random.Random(4)
    words = ["".join(chance.choices("aeinorst", k=chance.randint(2, 6))) for _ in range(200)]
    texts = [" ".join(chance.choices(words, k=60)) + "." for _ in range(300)] + [None, "", "zzzz qqqq", "long" * 5000]
    table = spark.createDataFrame([(i, t, "en", i % 5 == 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, held_out boolean")
    scored = context_mixing.score_texts(table).toPandas().set_index("doc_id")
    seen = collections.Counter(w for i, t in enumerate(texts) if i % 5 for w in [*(t or "").split(), ""])
    total, distinct = sum(seen.values()), len(seen)
    for i in (0, 5, 300, 301):
        tokens = [*(texts[i] or "").split(), ""]
        assert scored.loc[i, "base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in tokens))
        assert scored.loc[i, "n_tokens"] == len(tokens) and scored.loc[i, "train_tokens"] == total
    held = scored[scored["held_out"]]
    assert np.isfinite(scored["score"]).all() and (held["score"] < 0).all() and held["bits_per_byte"].mean() < 2.5
    shuffled = spark.createDataFrame([(0, "".join(chance.sample(texts[0], len(texts[0]))), "en", True)], table.schema)
    mixed_up = context_mixing.score_texts(table.where("doc_id > 0").union(shuffled)).where("doc_id = 0").first()
    assert mixed_up["bits_per_byte"] > scored.loc[0, "bits_per_byte"] + 0.5
    assert context_mixing.score_texts(nothing.withColumn("held_out", F.lit(False))).count() == 0


def test_probabilities_of_all_next_bytes_add_up_to_one():
    import pyarrow as pa

    words = pa.array([b"stone", b"store", b"a", "größe".encode()], pa.binary())
    count = np.array([5.0, 3.0, 90.0, 1.0])
    model = context_mixing.Model(np.zeros((context_mixing._STARTS[-1], 2), np.float32), np.full((context_mixing.GATES, context_mixing.CONTEXTS), 0.4), np.zeros((context_mixing.GATES, context_mixing.LEVELS, 2)))
    at = context_mixing.later_bytes(words, count)
    context_mixing.count_bits(model.counters, at)
    context_mixing.learn(model, at, *np.zeros((2, context_mixing.GATES, context_mixing.CONTEXTS)))
    n = len(at.byte)
    for i in range(n):
        every = context_mixing.Positions(np.repeat(at.contexts[:, i : i + 1], 256, 1), np.arange(256), np.zeros(256), np.arange(256))
        assert (10 ** context_mixing.log10_probability(model, every, 256)).sum() == pytest.approx(1)
    expected = context_mixing.expected_or_not(words, count, count / 2)
    assert expected.byte.tolist() == [128] * 4 + [0] * 4
    both = context_mixing.log10_probability(model, context_mixing.Positions(expected.contexts, expected.byte, expected.count, np.arange(8), 1), 8)
    assert (10**both).reshape(2, 4).sum(0) == pytest.approx(1)


def test_text_scores_tell_the_order_of_words(spark):
    chance = random.Random(6)
    words = ["".join(chance.choices("aeinorst", k=5)) for _ in range(100)]
    starts = [chance.randrange(100) for _ in range(400)]
    texts = [" ".join(words[(a + i) % 100] for i in range(40)) for a in starts]  # each word has its own successor
    shuffled = [" ".join(chance.sample(t.split(), 40)) for t in texts[:20]]
    rows = [(i, t, "en", i < 20 or i >= 400) for i, t in enumerate(texts + shuffled)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean")
    scored = context_mixing.score_texts(table).toPandas().set_index("doc_id")["bits_per_byte"]
    assert (scored[400:].to_numpy() > scored[:20].to_numpy() + 0.3).all()


def test_classifier_on_held_out_documents(spark, nothing):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    judged = site_quality.classify(documents, labels.where("doc_id % 3 > 0")).join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = F.col("accepted") == ((F.col("quality") == 1) & (F.col("toxic") == 0))
    assert judged.select(F.avg(right.cast("double"))).first()[0] > 0.97
    assert site_quality.classify(nothing, labels).count() == 0
    assert site_quality.classify(documents.limit(5), labels.where("false")).where("accepted").count() == 5


def test_classifier_by_host_and_path(spark):
    rows = [(i, "fine words here" if i % 2 else "poor stuff there", f"host{i % 2}", f"/{i % 3}", i % 2, 0) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, quality int, toxic int")
    judged = site_quality.classify(table.drop("quality", "toxic"), table.select("doc_id", "quality", "toxic"), levels=("host", "path"))
    shares = judged.groupBy(F.col("doc_id") % 2).agg(F.avg("site_share")).collect()
    assert dict(map(tuple, shares))[1] > 0.5 > dict(map(tuple, shares))[0]
