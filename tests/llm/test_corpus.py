"""Corpus operators against brute-force versions and exact round trips; all texts here are made up."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import (decontaminate, examples, language, markov, neardup, pieces, pii, quality, queries, stored,
                            topk, toxicity, warc, words)
from fleetpulse.llm.components import components

ODD = [None, "", " ", "\n\n", "é", "a" * 50_000, "the same words again", "the same words again"]


def frame(spark, texts, extra="score DOUBLE"):
    """Documents with odd rows and a column that clashes with results."""
    return spark.createDataFrame([(n, t, 9.0) for n, t in enumerate(texts)], f"doc_id BIGINT, text STRING, {extra}")


def prose(rng, size, pool=400):
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(size))


def test_windows_stay_within_texts():
    found, at = words.windows(words.find_words(pa.array(["a b c", None, "a b", "a b c d"])), 3)
    assert at.tolist() == [0, 5, 6] and found[0] == found[1] != found[2]


def test_long_words_hash_by_their_bytes():
    long = "x" * (3 * words.HASH_BYTES)
    hashes = words.find_words(pa.array([long, long + "y", f"a {long}"])).hashes
    assert hashes[0] == hashes[3] != hashes[1]


def test_toxicity_finds_the_sentence(spark):
    rng = random.Random(1)
    clean = [f"{prose(rng, 12)}. {prose(rng, 9)}." for _ in range(300)]
    toxic = [f"{prose(rng, 12)}. {prose(rng, 4)} nastyword {prose(rng, 4)}. {prose(rng, 5)}." for _ in range(100)]
    model = toxicity.fit(pa.array(clean + toxic), np.array([0] * 300 + [1] * 100))
    text = "w1 w2 w3. é w4 nastyword w5. w6 w7."
    rows = toxicity.score(frame(spark, [*ODD, text, clean[0]]), model).orderBy("doc_id").collect()
    assert [r.score for r in rows[:2]] == [0, 0] and rows[6].score == rows[7].score < 0.5 < rows[8].score
    assert ["nastyword" in text[s.start:s.end] for s in rows[8].offending] == [True] and not rows[9].offending


def test_quality_separates_classes_and_takes_one_class(spark):
    rng = random.Random(2)
    good, bad = [prose(rng, 40) for _ in range(200)], [" | ".join(prose(rng, 30).split()) for _ in range(100)]
    model = quality.fit(pa.array(good + bad), np.array([1] * 200 + [0] * 100))
    rows = quality.score(frame(spark, [*ODD, prose(rng, 30), " | ".join(prose(rng, 30).split())]), model)
    scores = [r.score for r in rows.orderBy("doc_id").collect()]
    assert scores[0] == pytest.approx(2 / 3) and scores[8] > 0.8 > 0.2 > scores[9]
    assert quality.fit(pa.array(["a"]), np.array([1])).scores(pa.array(["b"]))[0] > 0.99


def test_language_by_nearest_centroid(spark):
    english, german = ["the cat and the dog"] * 5 + ["where is the other one"] * 5, ["der hund und die katze"] * 10
    model = language.fit(pa.array(english + german), ["en"] * 10 + ["de"] * 10)
    rows = language.predict(frame(spark, [*ODD, "the dog is the one", "die katze und der hund", "zzqx 12"]), model)
    rows = rows.orderBy("doc_id").collect()
    assert [r.nearest for r in rows[8:10]] == ["en", "de"] and rows[0].rejected and rows[10].rejected


def test_every_label_keeps_an_example(spark):
    rows = spark.range(6000).select("id", (F.col("id") % 1500).cast("string").alias("lang"))
    assert examples.thin(rows, "id", "lang", 1, per_label=True).select("lang").distinct().count() == 1500


def test_language_training_texts_are_bounded(spark, scratch, monkeypatch):
    long = "the cat and the dog " * 5000
    docs = spark.createDataFrame([(n, long, "en") for n in range(20)], "doc_id BIGINT, text STRING, lang STRING")
    docs.write.parquet(f"{scratch}/documents.parquet")
    seen, fit = [], language.fit
    monkeypatch.setattr(language, "fit", lambda texts, names: seen.extend(texts.to_pylist()) or fit(texts, names))
    assert {r.lang_pred for r in queries.document_language(spark, scratch).collect()} == {"en"}
    assert {len(t) for t in seen} == {examples.SAMPLE_CHARS}


def test_decontamination_hits(spark, monkeypatch):
    rng = random.Random(3)
    item = prose(rng, 20, 10 ** 6)
    inside = " ".join(item.split()[2:16]).upper()
    docs = frame(spark, [*ODD, f"x {inside}, y", prose(rng, 30), "short item!", prose(rng, 500) + " " + item])
    items = spark.createDataFrame([(1, item), (2, "Short, item"), (3, None), (4, ""), (5, item)], "item_id INT, text STRING")
    for size in (1 << 24, 60):  # one broadcast, then several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        rows = decontaminate.find(docs, items).orderBy("doc_id").collect()
        assert [len(r.hit_words) for r in rows] == [0] * 8 + [14, 0, 2, 20]
        assert rows[8]["items"] == ["1", "5"] and rows[10]["items"] == ["2"]
        assert {r.doc_id for r in decontaminate.remove_documents(docs, items).collect()} == {*range(8), 9, 11}
    monkeypatch.undo()
    assert decontaminate.remove_spans(docs, items).filter("doc_id = 8").first().text == "x , y"


def test_items_without_an_id_count(spark):
    items = spark.createDataFrame([(None, "made up passage"), (1, "another one")], "item_id INT, text STRING")
    rows = decontaminate.find(frame(spark, ["a made up passage", "another one"]), items).orderBy("doc_id").collect()
    assert [(r.hit_words, r["items"]) for r in rows] == [([1, 2, 3], []), ([0, 1], ["1"])]


def test_personal_data_patterns_and_repeats(spark):
    text = "é mail a.b@c.org, 10.0.0.256 10.0.0.1 call +1 (555) 010-9999 card 4111 1111 1111 1111 no 4111 1111 1111 1112"
    found = [(pii.KINDS[k], text[a:b]) for k, a, b in pii.pattern_spans(text)]
    assert found == [("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]
    model = pii.fit([f"pay 4111111111111111 now {k}" for k in range(200)])
    rows = pii.mask(frame(spark, [*ODD, text, "pay 4111111111111112 now 3"]), model).orderBy("doc_id").collect()
    assert [r.text for r in rows[:8]] == ODD and "<email>" in rows[8].text
    assert rows[9].text == "pay <card> now 3"  # a typing error that the check digit gives away


def test_addresses_with_very_many_zeros():
    text = "0" * 5000 + ".1.01.255 and 1" + "0" * 5000 + ".1.1.1"
    assert [s for s in pii.pattern_spans(text) if s[0] == 1] == [(1, 0, 5009)]


def test_long_tokens_differ_by_their_ends():
    start = "abcdefghijklmnopqrstuvwxyz"
    address, other, name = (pii._shape(start + end, 0) for end in ("12@example,org", "34567@sample,com", "1-77-x"))
    assert address == other != name


def test_repeated_tokens_get_one_label():
    model = pii.Model(unary=np.zeros((pii.SHAPES, pii.LABELS)), skip=3.0)
    graph = pii.Field()
    graph.add(0, "id 77 and then 77")
    model.unary[graph.features[0][1], 3] = 4
    model.unary[graph.features[1][1], 0] = 0.5
    assert model.marginals(graph).argmax(axis=1).tolist() == [3, 3]


def test_pieces_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec, library, rng = pieces.Codec.load(path), sentencepiece.SentencePieceProcessor(model_file=path), random.Random(4)
    texts = ["".join(rng.choice("  abcdeinrtosh\n\t.,0123éñ漢字😀\x00") for _ in range(rng.randrange(60))) for _ in range(500)]
    rows = pieces.encode_and_check(frame(spark, [*ODD, *texts]), codec).orderBy("doc_id").collect()
    assert [r.pieces for r in rows] == [library.encode(t or "") for t in [*ODD, *texts]]
    assert all(r.restored for r in rows)
    decoded = pieces.decode(spark.createDataFrame([(r.doc_id, r.pieces) for r in rows], "doc_id BIGINT, pieces ARRAY<INT>"), codec)
    assert [r.text for r in decoded.orderBy("doc_id").collect()] == [t or "" for t in [*ODD, *texts]]


def test_text_without_spaces_is_cut_into_short_units():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec, library, rng = pieces.Codec.load(path), sentencepiece.SentencePieceProcessor(model_file=path), random.Random(13)
    known = [p for p in codec.ids if p and all("\u4e00" <= c <= "\u9fff" for c in p)]
    text = "".join(rng.choice(known) if rng.random() < 0.8 else chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(20_000))
    assert codec.encode([text])[0].tolist() == library.encode(text)
    assert len(known) > 100 and max(map(len, codec.known)) < 60


def test_additive_scores_take_the_best_path():
    names = [f"<0x{b:02X}>" for b in range(256)] + ["▁", "a", "b", "ab", "▁a"]
    codec = pieces.Codec(names, [0.0] * 256 + [-1.5, -1.0, -1.0, -1.8, -2.6], [], list(range(256)), True)
    assert [names[k] for k in codec.encode(["ab"])[0]] == ["▁", "ab"]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 1, (60, 8)).round(1).tolist()
    vectors[3], vectors[4], vectors[5], vectors[6] = None, [float("nan")] * 8, [], vectors[7]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = topk.top_k(rows, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    whole = {k: np.floor(256 * np.array(v)) for k, v in enumerate(vectors) if v and k != 4}
    expected = []
    for q in range(0, 60, 10):
        ranked = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(ranked, 1)]
    assert [tuple(r) for r in found] == expected
    assert topk.top_k(rows.limit(0), F.lit(True)).count() == 0


def test_top_k_of_large_components(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0 ** 25]), (2, [2.0 ** 26]), (3, [2.0 ** 40])], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = topk.top_k(rows, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(3, 2 ** 56), (2, 2 ** 42), (1, 2 ** 41)]
    with pytest.raises(ValueError, match="64 bits"):
        topk.search_blocks(np.array([0]), np.array([[2.0 ** 40]]), [(np.array([1]), np.array([[2.0 ** 40]]), *[np.array([2.0 ** 40])] * 2)], 1)


def test_markov_chain_equals_enumeration():
    rng = np.random.default_rng(6)
    share = rng.dirichlet(np.ones(8193))
    chain = markov.Chain.initial(share)
    kinds, first = rng.integers(0, 50, 200), np.array([0, 1, 130, 200])
    chunks = markov.Chunks(kinds, first)
    _, logs = chunks.forward(chain, *chunks.products(chain))
    for k in range(3):
        state, total = chain.start, 0.0
        for kind in kinds[first[k]:first[k + 1]]:
            state = (state @ chain.move) * chain.ratio[kind]
            total, state = total + np.log(state.sum()), state / state.sum()
        assert logs[k] == pytest.approx(total, rel=1e-9)
    counts = chunks.expected(chain)
    cut = len(share) * markov.STATES
    assert counts[:cut].sum() == pytest.approx(200, rel=1e-4) and counts[cut + markov.STATES ** 2:].sum() == pytest.approx(3, rel=1e-4)


def test_word_probabilities_of_each_state_sum_to_one():
    rng = np.random.default_rng(11)
    times = np.array([50, 7, 1, 1, 1])
    seen = rng.dirichlet(np.ones(markov.STATES), len(times)) * times[:, None]
    rest = np.vstack([np.ones((markov.STATES + 1, markov.STATES)), seen.sum(axis=0)])
    model = markov.Model.from_counts(seen, times, rest, times.sum())
    smoothed = np.array([*(times + 1), 1]) / (times.sum() + len(times) + 1)  # the last is any unseen word, with ratio one
    assert smoothed @ np.vstack([model.chain.ratio, np.ones(markov.STATES)]) == pytest.approx(np.ones(markov.STATES))


def test_blocks_of_sums_add_up():
    rng = np.random.default_rng(5)
    parts = [rng.random((9 * markov.BLOCK + 9, markov.STATES)) * (rng.random((9 * markov.BLOCK + 9, 1)) < 0.3) for _ in range(3)]
    added = markov._add([markov._packed(part) for part in parts], len(parts[0]))
    assert np.allclose(added, sum(parts), rtol=1e-6)
    assert not markov._packed(np.zeros((5, markov.STATES))).num_rows


def test_tasks_pack_their_sums_in_parts_of_bounded_size():
    sums = np.random.default_rng(5).random((2 * markov.PART * markov.BLOCK + 9, markov.STATES))
    parts = list(markov._in_parts(sums))
    assert [part.num_rows for part in parts] == [markov.PART, markov.PART, 1]
    assert np.allclose(markov._add(parts, len(sums)), sums, rtol=1e-6)


def test_word_classes_travel_as_bytes():
    kinds = np.array([3, -1, 70_000, 5], np.int32)
    packed = markov._as_bytes(kinds, np.array([1, 0, 3]))
    assert [len(value) for value in packed.to_pylist()] == [4, 0, 12]
    items, first = markov._unpacked(pa.concat_arrays([packed, pa.nulls(1, pa.binary())])[1:], kinds.dtype)
    assert items.tolist() == [-1, 70_000, 5] and first.tolist() == [0, 0, 3, 3]


def test_long_rows_reach_python_in_small_batches(spark):
    rows = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("a"), 10_000).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with stored.small_batches(spark):
        sizes = [r.size for r in rows.mapInArrow(
            lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], names=["size"]) for b in batches), "size BIGINT").collect()]
    assert sum(sizes) >= 3000 * 10_000 and max(sizes) < 1.1 * stored.BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_sums_of_rare_words_travel_in_few_blocks():
    rng = np.random.default_rng(5)
    parts = [np.unique(rng.integers(0, 1 << 64, 5000, dtype=np.uint64) >> np.uint64(50) << np.uint64(50)) for _ in range(3)]
    sums = [rng.random((len(words), markov.STATES)) for words in parts]
    packed = [markov._by_range(*part) for part in zip(parts, sums)]
    assert max(batch.num_rows for batch in packed) <= 1 << markov.RANGE_BITS
    got, = markov._by_word(packed)
    words, where = np.unique(np.concatenate(parts), return_inverse=True)
    expected = np.zeros((len(words), markov.STATES))
    np.add.at(expected, where, np.concatenate(sums))
    assert (got.column("word").to_numpy().view(np.uint64) == words).all()
    assert np.stack([got.column(f"s{k}").to_numpy() for k in range(markov.STATES)], axis=1) == pytest.approx(expected, rel=1e-5)
    assert not markov._by_range(parts[0][:0], sums[0][:0]).num_rows


def test_base_score_joins_rare_words(spark):
    docs = frame(spark, [*ODD[:5], "a a b", "a c unseen"]).withColumn("train", F.col("doc_id") < 6)
    rows = markov.score(docs, F.col("train"), room=1, rounds=1).orderBy("doc_id").collect()
    counts, total, kinds = {"a": 2, "end": 6}, 10, 4  # é, a, b and the end
    last = rows[6]
    assert (last.n_tokens, last.n_known, last.train_tokens) == (4, 2, total)
    assert last.base_score == pytest.approx(np.log10([3, 1, 1, 7]).sum() - 4 * np.log10(total + kinds + 1))


def test_rare_words_have_ratios_of_their_own(spark):
    rng = random.Random(9)
    common = [f"w{n}" for n in range(8200)]  # each more frequent than any word of the two topics
    topics = [[f"{topic}{n}" for n in range(60)] for topic in "xy"]
    texts = [" ".join(rng.sample(common, len(common))) for _ in range(25)]
    texts += [" ".join(rng.choices(topics[n % 2], k=40)) for n in range(50)]
    pure, mixed = " ".join(topics[0][:40]), " ".join(a + " " + b for a, b in zip(topics[0][:20], topics[1]))
    docs = frame(spark, [pure, mixed, *texts, *ODD[:5]])
    whole, joined = (markov.score(docs, F.col("doc_id") > 1, room=room).orderBy("doc_id").collect()
                     for room in (markov.BROADCAST, 20))
    gains = [r.score - r.base_score for r in whole[:2]]
    assert gains[0] > gains[1] + 1
    for a, b in zip(whole, joined):
        assert a[:4] == b[:4] and (a.base_score, a.score) == pytest.approx((b.base_score, b.score), rel=1e-3)


def test_near_duplicates(spark):
    rng = random.Random(7)
    base = prose(rng, 200, 10 ** 6).split()
    near = [*base[:100], "changed", *base[101:]]
    far = base[:100] + prose(rng, 100, 10 ** 6).split()
    docs = frame(spark, [*ODD, " ".join(base), " ".join(near), " ".join(base), " ".join(far)])
    rows = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
    assert [rows[k].component_id for k in range(12)] == [0, 1, 2, 3, 4, 5, 6, 6, 8, 8, 8, 11]
    assert {k for k, r in rows.items() if not r.kept} == {7, 9, 10}


def test_short_excerpts_do_not_pair_all_pages_of_a_template(spark):
    # 60 pages share 85 of their 100 shingles, which links none; two excerpts lie wholly in the shared part.
    members = [(0, k, 100, 85, []) for k in range(60)] + [(0, k, 80, 80, []) for k in (60, 61)]
    cells = spark.createDataFrame(members, "cell BIGINT, id BIGINT, n INT, inside BIGINT, "
                                           "extra ARRAY<STRUCT<times: BIGINT, shingle: BIGINT>>")
    nearest, groups = spark.createDataFrame([(0, 60)], "cell BIGINT, a BIGINT"), spark.createDataFrame([], "id BIGINT, component BIGINT")
    pairs = {frozenset((r.a, r.b)) for r in neardup._between(cells, nearest, groups, 80).collect()}
    assert pairs == {frozenset((a, b)) for a in (60, 61) for b in range(62) if a != b}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(10)
    base, texts = prose(rng, 120, 10 ** 6).split(), []
    for _ in range(90):
        start = rng.randrange(12)
        words = base[start:start + rng.randrange(80, 121)]
        for at in rng.sample(range(len(words)), rng.randrange(5)):
            words[at] = f"new{rng.randrange(6)}"
        texts.append(" ".join(words))
    sets = [set(neardup.shingle_sets(pa.array([t]), 4)[0].tolist()) for t in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            lowest[a] = min(lowest[b] for b, other in enumerate(sets) if len(one & other) * 100 >= len(one | other) * 80)
    found = neardup.near_duplicates(frame(spark, texts), size=4).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == lowest and 1 < len(set(lowest)) < 80


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (80, 80)], "a BIGINT, b BIGINT")
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(41)} | {(80, 80), (90, 80)}


def test_archives_round_trip(spark):
    pages = [(3, "http://www.b.org/x", "same"), (1, "http://b.org/x", "same"), (2, "https://a.org/", None),
             (4, None, "WARC/1.1\r\n\r\n\r\né"), (None, "odd\r\nurl", "same")]
    found = warc.archive_and_index(spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")).collect()
    assert [r.url_key or "" for r in found] == ["", "odd url", "org,a)/", "org,b)/x", "org,b)/x"]
    by_id = {r.id: r for r in found}
    assert (by_id[3].record_type, by_id[3].refers_to, by_id[3].payload_bytes) == ("revisit", 1, 4)
    assert by_id[1].record_type == by_id[None].record_type == "response" and by_id[4].payload_bytes == 16


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(8)
    for count in range(8):
        runs = [sorted((str(rng.randrange(50)), "t", k, "", "", 0, 0, "", "a", n) for n in range(rng.randrange(9)))
                for k in range(count)]
        runs = [sorted(run, key=warc._order) for run in runs]
        assert list(warc.merge(runs)) == sorted((x for run in runs for x in run), key=warc._order)
