"""Corpus operators on small tables with odd rows, against brute force."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskbars.llm import exact_dedup, examples, language, mixing, neighbours, quality, secret_scan, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    words = ["alpha", "Beta", "gamma", "delta", "épsilon", "zeta"]
    texts = [" ".join(words[(i * j) % 6] for j in range(1, i % 17 + 4)) for i in range(60)]
    texts[7:11] = [None, "", " \n", "12 34"]
    texts[20], texts[21] = "word " * 30_000, texts[22].upper().replace("É", "é")
    rows = [(i, t, "en" if i % 5 else None, ["a", "b", None][i % 3], 1, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[7]], SCHEMA).repartition(5)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_groups(docs, empty):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[lowered(r.text)].append(r.doc_id)
    expected = Counter((i, max(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    found = exact_dedup.exact_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(lowered(r.text) for r in left.collect()) == sorted(groups)
    assert exact_dedup.exact_groups(empty).count() == 0


def test_one_text_over_many_partitions(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "Same").otherwise(F.col("id").cast("string")).alias("text"))
    same = [r for r in exact_dedup.exact_groups(rows).collect() if r.doc_id % 3]
    assert {(r.keep_id, r.group_size) for r in same} == {(3998, 2666)}
    assert [r.doc_id for r in same if r.kept] == [3998]


def test_near_duplicates(docs, empty):
    codes = {r.doc_id: simhash.fingerprint(r.text, 4) % 2**64 for r in docs.collect()}
    component = {i: i for i in codes}
    for _ in codes:
        component = {i: min(component[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 4) for i in codes}
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{c:016x}", component[i]) for i, c in codes.items()}
    assert simhash.near_duplicates(empty).count() == 0


def test_large_buckets_lose_no_link(spark):
    codes = spark.createDataFrame([(i * 3,) for i in range(300)], "code long")
    whole, cut = ({(r.a, r.b) for r in simhash.near_links(codes, 2, chunk=c).collect()} for c in (1000, 40))

    def parts(links):
        root = {i * 3: i * 3 for i in range(300)}
        for _ in range(20):
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert parts(whole) == parts(cut)


def test_differences_anywhere_are_linked(spark):
    rng = np.random.default_rng(9)
    codes = [int(c) for c in rng.integers(-2**63, 2**63, 200)]
    near = [c ^ sum(1 << int(b) for b in rng.choice(63, 4, replace=False)) for c in codes]
    far = [c ^ sum(1 << int(b) for b in rng.choice(63, 5, replace=False)) for c in codes]
    links = simhash.near_links(spark.createDataFrame([(c,) for c in codes + near + far], "code long"), 4).collect()
    every = codes + near + far
    expected = {frozenset((a, b)) for i, a in enumerate(every) for b in every[:i] if ((a ^ b) % 2**64).bit_count() <= 4}
    assert {frozenset((r.a, r.b)) for r in links} == expected


def test_shards_hold_the_mixture(spark, docs, empty):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 2, "hot").when(F.col("id") % 10 > 0, "b").alias("source"))
    found = sharding.assign_shards(rows, 7).collect()
    slots, mixture = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        mixture[r.shard, r.source] += 1
    assert sorted(map(len, slots.values())) == [142] + [143] * 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(n - {"hot": 100, "b": 200 / 7, None: 100 / 7}[source]) <= 2 for (_, source), n in mixture.items())
    assert set(found) == set(sharding.assign_shards(rows.repartition(3), 7).collect())
    assert sharding.assign_shards(docs, 3).count() == docs.count()
    assert sharding.assign_shards(empty, 3).count() == 0


def test_mix_takes_each_target(docs, empty):
    unique = docs.dropDuplicates(["doc_id"])
    placed, slices = mixing.draw_slices(unique, block_words=16)
    target = {r.source_no: r.target for r in placed.collect()}
    taken = slices.groupBy("source_no").agg(F.sum("words").alias("n")).collect()
    assert {r.source_no: r.n for r in taken} == {s: round(t) for s, t in target.items()}
    mixed = mixing.mix(unique, block_words=16)
    assert mixed.columns == docs.columns
    words = sum(len(r.text.encode().split()) for r in mixed.collect())
    assert words == sum(map(round, target.values()))
    assert mixing.mix(empty).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(-3, 4, (200, 6)).astype(float)
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(200, None), (201, [0.0] * 6), (202, [None] + [1.0] * 5), (203, [float("nan")] * 6), (204, [1.0])]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = neighbours.nearest(vectors, F.col("id") % 20 == 0, k=5, recall=1.0).collect()
    for q in range(0, 200, 20):
        if x[q].any():
            score = x @ x[q]
            order = [i for i in np.lexsort((np.arange(200), -score)) if i != q and x[i].any()][:5]
            assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == [(i, score[i]) for i in order]
    assert neighbours.nearest(vectors.filter("id < 0"), F.lit(True)).count() == 0


def test_outliers_have_all_their_neighbours(spark):
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(8, 6)) * 50
    x = np.concatenate([centres[np.arange(800) % 8] + rng.normal(size=(800, 6)), rng.normal(size=(6, 6)) * 2000])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = neighbours.nearest(vectors, F.col("id") >= 790, k=20, recall=0.5).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {i: 20 for i in range(790, 806)}


def test_scores_separate_labels(spark, empty):
    # Made-up words stand for abuse.
    bad = [(i, f"plain text number{i} with " + ("vilewort grimslug" if i % 3 == 0 else "good will"), i % 3 == 0) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in bad] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(b), int(not b)) for i, _, b in bad] + [(901, None, None)], "doc_id long, toxic int, quality int")
    index = toxicity.fit(examples.labelled_examples(docs, labels, "toxic"))
    scores = {r.doc_id: r.found for r in docs.select("doc_id", toxicity.score("text", index).alias("found")).collect()}
    assert all((scores[i].score >= 0.7) == b for i, _, b in bad) and scores[900].score < 0.5 and scores[3].evidence[0].toxic == 1
    model = quality.fit(examples.labelled_examples(docs, labels, "quality"))
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.score("text", model)).collect())
    nothing = examples.labelled_examples(empty, labels, "toxic")
    assert docs.select(toxicity.score("text", toxicity.fit(nothing)).alias("s")).filter("s.score = 0.5").count() == 302
    assert docs.select(quality.score("text", quality.fit(nothing.withColumnRenamed("toxic", "quality"))).alias("s")).filter("s = 0.5").count() == 302


def test_whole_texts_are_compared_when_toxic_labels_are_rare(spark):
    # Made-up words stand for abuse; only three of 300 examples have them.
    rows = [(i, f"plain text number{i} with good will", 0) for i in range(297)]
    rows += [(i, "vilewort grimslug", 1) for i in range(297, 300)]
    index = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    filler = " ".join(a + b + "q" for a in "abcdefgh" for b in "klmnoprs")
    (short, near), (_, far), (clean, others) = index.score(["vilewort", f"vilewort {filler}", "good will"])
    assert [e["doc_id"] for e in near] == [297, 298, 299] and others[0]["toxic"] == 0
    assert short > clean and far[0]["cosine"] < 0.8 * near[0]["cosine"]


def test_odd_texts_pass_through(docs, empty):
    profiles = language.fit_profiles(docs)
    found = {r.doc_id: r.found.lang_pred for r in docs.select("doc_id", language.identify("text", profiles).alias("found")).collect()}
    assert [found[i] for i in (7, 8, 9, 10, 11)] == ["und"] * 4 + ["en"]
    assert docs.select(secret_scan.scan("text").alias("s")).filter("size(s) = 0").count() == docs.count()


def test_corpus_without_language_labels_is_kept(spark, docs):
    kept = corpus_pipeline.identify_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60)) - {7, 8, 9, 10}


def test_pipeline(spark, docs, empty, scratch):
    for name, table in (("full", docs.drop("score", "shard")), ("empty", empty.drop("score", "shard"))):
        table.write.parquet(f"{scratch}/{name}/documents.parquet")
        rows = corpus_pipeline.run(spark, f"{scratch}/{name}")
        assert (rows.filter("size(ids) > 0").count() > 0) == (name == "full")


def test_mix_keeps_columns_of_any_name_and_broadcasts_no_slots(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 90).alias("text"), F.lit("a").alias("source"),
                                   F.lit(1).alias("id"), F.lit("x").alias("parts"), F.lit("y").alias("row"), F.lit("z").alias("part"))
    mixed = mixing.mix(rows, block_words=16)
    assert mixed.columns == rows.columns and {tuple(r)[2:] for r in mixed.collect()} == {("a", 1, "x", "y", "z")}
    plan = mixing.draw_slices(rows, block_words=16)[1]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") == 1 and "SortMergeJoin" in plan


def test_pipeline_hands_texts_to_python_in_small_batches(spark):
    session = spark.newSession()
    docs = session.range(0, 5_000, 1, 1).selectExpr("id AS doc_id", "concat('document ', id) AS text", "'en' AS lang", "'a' AS source", "1 AS n_chars")
    assert corpus_pipeline.drop_exact_copies(session, docs, "").count() == 5_000
    sizes = docs.mapInPandas(lambda batches: (batch[["doc_id"]].count().to_frame("n") for batch in batches), "n long")
    assert sizes.agg(F.max("n"), F.sum("n")).first() == (corpus_pipeline.TEXTS_AT_ONCE, 5_000)
