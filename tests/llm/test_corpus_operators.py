"""Each corpus operator on small made-up tables, against a brute-force version or a round trip."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folioscope.llm import (bpe, context_tree, decontaminate, jaccard, jobs, language, line_dedup, secrets, sharding,
                            url_filter, vectors)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string"
WORDS = {"en": "the river runs past old mills and quiet towns where people often stop to talk about weather".split(),
         "de": "der fluss geht unter alten bruecken durch und viele leute bleiben gern stehen um zu reden".split()}


def made_up_rows():
    """Invented texts with copies, odd rows and a column that has an operator's own name."""
    rng = random.Random(5)
    rows = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        lines = [" ".join(rng.choices(WORDS[lang], k=12)) for _ in range(4)]
        rows.append((i, "\n".join(["Subscribe to our letter", *lines]), lang, f"site{i % 7}", 0, "x"))
    rows += [(200, rows[3][1], "de", "site1", 0, None), (201, rows[4][1] + " end", "en", "site2", 0, None)]
    rows += [(300, None, "en", "site1", 0, None), (301, "", None, None, 0, None), (302, "12 34", "en", "site1", 0, None),
             (None, "one word", "en", None, None, None), (5, rows[5][1], "de", "site5", 0, None), (303, "Ünï 漢字 <|endoftext|> x", None, "s", 1, "")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_all_pairs(docs, no_docs):
    sets = []
    for doc_id, text, *_ in made_up_rows():
        w = (text or "").encode().lower().split()
        sets.append((doc_id, {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()))
    group = {i: i for i in range(len(sets))}
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = {k: group[j] if g == group[i] else g for k, g in group.items()}
    least = {g: min((sets[k][0] for k in group if group[k] == g and sets[k][0] is not None), default=None) for g in group.values()}
    want = sorted(((d, len(s), least[group[i]]) for i, (d, s) in enumerate(sets)), key=str)
    assert sorted((tuple(r) for r in jaccard.near_duplicates(docs).collect()), key=str) == want
    assert jaccard.near_duplicates(no_docs).count() == 0


def test_links_between_components_of_a_common_shingle_are_found(spark):
    # 40 texts that share most shingles in a chain, so that the first and last are unlike.
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[i * 3: i * 3 + 60])) for i in range(40)]
    assert {r["component_id"] for r in jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}


def test_edited_copies_of_one_text_are_compared_with_the_original_and_not_in_all_pairs(spark, monkeypatch):
    # Made-up texts: an original, copies with one or three words changed, and unlike texts that share a passage.
    words, compared = [f"w{i}" for i in range(100)], []
    rows = [(0, " ".join(words))]
    for i in range(1, 601):
        edits = {(i * 7 + 30 * k) % 90 + 5: f"new{i}_{k}" for k in range(1 if i <= 400 else 3)}
        rows.append((i, " ".join(edits.get(k, w) for k, w in enumerate(words))))
    rows += [(i, " ".join([*words[:30], *(f"own{i}_{k}" for k in range(60))])) for i in range(1000, 1600)]
    plain = jaccard.similar
    monkeypatch.setattr(jaccard, "similar", lambda pairs, ranked: compared.append(pairs.count()) or plain(pairs, ranked))
    found = {r["doc_id"]: r["component_id"] for r in jaccard.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # One edit leaves 91 of 101 shingles in common, three leave 81 of 111, which is too few.
    assert [i for i, _ in rows if found[i] != (0 if i <= 400 else i)] == []
    assert sum(compared) <= 2 * len(rows)


def test_boilerplate_goes_but_for_one_document(docs, no_docs):
    rows = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(docs).collect()}
    assert "Subscribe" in rows[0]["text"] and rows[0]["dropped_lines"] == 0
    assert all("Subscribe" not in rows[i]["text"] and rows[i]["dropped_lines"] == 1 for i in range(1, 120))
    assert rows[1]["text"] == made_up_rows()[1][1].split("\n", 1)[1] and rows[300]["text"] is None
    assert len(line_dedup.drop_boilerplate(docs).collect()) == len(made_up_rows())
    assert line_dedup.drop_boilerplate(no_docs).count() == 0


def test_notices_of_several_lines_are_boilerplate_but_copied_texts_are_not(spark):
    notice, article = "All rights reserved\nNo part may be copied\nAsk the owner", "A long story\nwith its own\nlines"
    rows = [(i, f"page {i}\n\n{notice}\n\nend {i}", f"site{i}") for i in range(6)]
    rows += [(10 + i, article, f"site{i}") for i in range(9)]
    found = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    texts = {r["doc_id"]: r["text"] for r in found}
    assert texts[0] == rows[0][1] and all(texts[i] == f"page {i}\n\n\nend {i}" for i in range(1, 6))
    assert all(texts[10 + i] == article for i in range(9))


def test_language_of_held_out_texts(docs, no_docs):
    learned = language.fit_languages(docs.filter("doc_id % 3 = 0"))
    found = {r["doc_id"]: r for r in language.identify(docs, learned).collect()}
    assert all(found[i]["lang_pred"] == ("en", "de")[i % 2] for i in range(120))
    assert all(found[i]["lang_pred"] == "und" for i in (300, 301, 302))
    assert {r["lang_pred"] for r in language.identify(docs, language.fit_languages(no_docs)).collect()} == {"und"}


def test_tokens_match_the_tokenizers_library(docs, no_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = jobs.vocabulary_path()
    encoded = bpe.encode_documents(docs, path)
    rows = bpe.decode_documents(encoded, path).collect()
    known = tokenizers.Tokenizer.from_file(path)
    texts = sorted((str(r[0]), r[1] or "") for r in made_up_rows())
    want = sorted((i, t, tuple(known.encode(t, add_special_tokens=False).ids)) for i, t in texts)
    assert sorted((str(r["doc_id"]), r["decoded"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == want
    automaton = bpe.Automaton(bpe.Vocabulary(path))
    rng = random.Random(2)
    for _ in range(2000):
        word = "".join(rng.choices("aeinorst'hl é0", k=rng.randint(1, 14)))
        pieces = [p for w in bpe.regex.findall(bpe.WORDS, word) for p in automaton.encode(w.encode())]
        assert pieces == known.encode(word, add_special_tokens=False).ids
    assert bpe.encode_documents(no_docs, path).count() == 0


def test_benchmark_passages_are_found_with_edits(spark, docs):
    rng = random.Random(1)
    item = " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(40))
    edited = item[:60] + "#" + item[61:130] + item[131:]
    rows = [(1, "Before it. " + item.upper() + " after"), (2, "x " * 500 + edited), (3, item[:30]), (4, None), (5, item[100:230])]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_passages(texts, benchmark).collect()}
    assert found == {(1, 7), (2, 7), (5, 7)}
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(texts, benchmark).collect()} == {3, 4}
    assert decontaminate.find_passages(docs, benchmark).count() == 0
    assert decontaminate.find_passages(texts, benchmark.limit(0)).count() == 0


def test_benchmark_excerpts_are_found_wherever_they_begin(spark):
    rng = random.Random(8)
    item = "".join(rng.choices("abcdefghilmnorstu", k=430))
    rows = [(i, f"{'xyz' * i} {item[i: i + 100]} {'zyx' * 40}") for i in range(331)]
    rows += [(1000 + i, f"{item[i: i + 40]}#{item[i + 41: i + 70]}{item[i + 71: i + 100]}") for i in range(331)]
    rows += [(2000 + i, item[i: i + 90]) for i in range(331)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_passages(texts, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert set(found) == {*range(331), *range(1000, 1331)}
    assert all(found[i]["edits"] == 0 and abs(found[i]["start"] - 3 * i - 1) < 20 for i in range(331))


def test_benchmark_code_is_found_whatever_its_blanks(spark):
    code = "def area(shape):\n    if shape.round:\n        return 3.14 * shape.r ** 2\n    sides = shape.sides\n    return sides[0] * sides[1]\n"
    wide = code.replace(" ", "\u00a0 \u3000").replace("\n", "\r\n\r\n")
    rows = [(1, code), (2, "é \n" * 9 + wide), (3, code.replace("    ", "\t")), (4, " ".join(code.split())), (5, "    \n" * 90)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    for text in (code, wide):
        benchmark = spark.createDataFrame([(7, text)], "item_id long, text string")
        found = {r["doc_id"]: r for r in decontaminate.find_passages(texts, benchmark).collect()}
        assert set(found) == {1, 2, 3, 4} and all(r["edits"] == 0 for r in found.values())
        assert abs(found[2]["start"] - len(("é \n" * 9).encode())) < 20


def test_context_tree_is_a_distribution_and_beats_single_words(docs, no_docs):
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 300, dtype=np.uint64))
    context = keys[:1] & ~np.uint64(255)
    every = context + np.arange(256, dtype=np.uint64)
    chances = context_tree.context_tree(keys, np.arange(1.0, len(keys) + 1), every)
    assert np.isclose((10.0 ** chances).sum(), 1)

    held_out = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 10 == 0, F.lit(False)))
    rows = context_tree.score_documents(held_out).collect()
    counts = {}
    for doc_id, text, *_ in made_up_rows():
        if doc_id is None or doc_id % 10:
            for word in [*(text or "").encode().lower().split(), b""]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    texts = {r[0]: r[1] for r in made_up_rows()}
    for row in rows:
        words = [*(texts[row["doc_id"]] or "").encode().lower().split(), b""]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert row["train_tokens"] == total and row["n_tokens"] == len(words)
        assert row["n_known"] == sum(w in counts for w in words) and np.isclose(row["base_score"], base)
    assert context_tree.score_documents(held_out.limit(0)).count() == 0


def test_context_tree_mixes_all_context_lengths_over_running_text(spark):
    # One bit after contexts that training never saw is predicted by the estimates without context.
    line = np.frombuffer(b"abab\n", np.uint8)
    keys, counts = np.unique(context_tree.gram_keys(line)[0], return_counts=True)
    unseen = context_tree.gram_keys(np.frombuffer(b"zza\n", np.uint8))[0][2:3]
    after_end = context_tree.gram_keys(np.frombuffer(b"a\n", np.uint8))[0][:1]
    known, rare = (10 ** context_tree.context_tree(keys, counts.astype(float), k)[0] for k in (after_end, unseen))
    assert 1 / 256 < rare < known

    words = [WORDS["en"][i % 17] for i in range(51)]
    mixed = random.Random(2).sample(words, len(words))
    rows = [(i, " ".join(words), False) for i in range(20)] + [(100, "  ".join(words).upper(), True), (101, " ".join(mixed), True)]
    found = context_tree.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).toPandas()
    found = found.set_index("doc_id")
    assert np.isclose(found.base_score[100], found.base_score[101]) and found.score[100] > found.score[101] + 5
    assert np.isclose(found.score[100], found.score[0])
    sizes = len(" ".join(words)) + 1
    assert np.allclose(found.bits_per_byte, -found.score * np.log2(10) / sizes)


def test_url_rules_match_a_plain_scan(spark):
    rules = [*url_filter.EXAMPLE_RULES, url_filter.Rule("allow", "a.example.org", "/es/x/")]
    urls = [f"{s}{h}{p}" for s in ("http://", "") for h in ("a.Example.org", "example.org", "xorg", "b.com", "")
            for p in ("", "/", "/es", "/es/", "/es/x/y?q#f", "/en/1", "/en/12/3", "/de/?a", "/fr/", "#top")] + [None]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    for row in url_filter.judge_urls(pages, rules).collect():
        host, path = url_filter.split_url(urls[row["page_id"]])
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)
        assert (row["rule"], row["verdict"]) == ((best.host + best.path, best.verdict) if best else (None, "allow"))


def test_resharding_moves_little_and_fills_shards_evenly(spark):
    rows = [(i % 50, 100 + i % 7, 0 if i % 3 else i % 5) for i in range(4000)]
    placed = sharding.reshard(spark.createDataFrame(rows, "doc_id long, size long, old int"), "old", "size", 4).toPandas()
    sums = placed.groupby("shard")["size"].sum()
    assert len(placed) == 4000 and sums.max() - sums.min() < 250
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    before = placed.groupby("old")["size"].sum()
    surplus = sum(max(0, n - (sums.sum() / 4 if k < 4 else 0)) for k, n in before.items())
    assert placed[placed.old != placed.shard]["size"].sum() <= surplus + 1000


def test_documents_come_back_from_the_shards_that_were_written(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = jobs.document_shards(spark, str(tmp_path))
    assert placed.inputFiles() and all("/shard=" in path for path in placed.inputFiles())
    rows = placed.toPandas()
    sizes = sorted(len((r[1] or "").encode()) + 1 for r in made_up_rows())
    assert sorted(rows["size"]) == sizes
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])


def test_unchanged_shards_are_not_written(spark, tmp_path):
    placed = spark.createDataFrame([(1, 0, 0, 0), (2, 1, 2, 0), (3, 2, 1, 0)], "doc_id long, old int, shard int, slot long")
    now = sharding.rewritten(placed, "old", str(tmp_path / "shards"), 3)
    assert sorted(now.collect()) == sorted(placed.collect())
    assert sorted(p.name for p in (tmp_path / "shards").glob("shard=*")) == ["shard=1", "shard=2"]


def test_cheapest_flow_reroutes():
    cost = np.array([[1.0, 2.0], [1.0, 9.0]])
    assert (cost * sharding.cheapest_flow([5, 5], [5, 5], cost)).sum() == 15


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 8)).round(3)
    points[300:800] = points[300]  # many equal vectors
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(2000, None), (2100, [0.0] * 8), (2200, [float("nan")] * 8), (2300, [1.0]), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.nearest(frame, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for i in range(0, 1500, 100):
        far = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        far[i] = np.inf
        own = found[found.query_id == i].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, far[own.vec_id])
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(1500), far))[:10]))
    assert hits >= 135 and set(found.query_id) == set(range(0, 1500, 100))
    assert vectors.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_are_found_among_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_SIZE", 25)
    points = np.random.default_rng(6).normal(size=(20_000, 48))
    frame = spark.createDataFrame(pa.table({"vec_id": range(len(points)), "embedding": [*points]}))
    found = vectors.nearest(frame, F.col("vec_id") % 100 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = 0
    for i in range(0, len(points), 100):
        far = ((points - points[i]) ** 2).sum(axis=1)
        far[i] = np.inf
        hits += len(found[i] & set(np.argsort(far)[:10]))
    assert hits >= 0.9 * 10 * len(found)


def test_secrets_are_told_from_long_words(spark):
    # The tokens are random digits made up for this test.
    rng = random.Random(9)
    rows, secret = [], set()
    for i in range(200):
        value = "".join(rng.choices("0123456789abcdef", k=40))
        word = "".join(rng.choices(WORDS["en"], k=5))
        if i % 2:
            secret.add(i)
        rows.append((i, f'{word} and token = "{value}" here' if i % 2 else f"the {word} runs past {word}"))
    found = secrets.scan(spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found if r["is_secret"]} == secret
