"""The text operators against plain readings of their rules, on small made-up texts and on the odd-rows tables."""

from __future__ import annotations

import collections
import math
import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cadence.llm import blocks, chat_format, katz, suffix_dedup, url_filter
from cadence.llm.cotraining import score_quality
from cadence.llm.decontaminate import align, find_benchmark_passages
from cadence.llm.jaccard_join import link_near_copies
from cadence.llm.kd_shards import kd_shards
from cadence.llm.merge_dropout import MODEL_FILE, Codec, decode_ids, encode_texts
from cadence.llm.repetition import measure, repetition_rules
from cadence.llm.suffix_dedup import HOT, remove_repeated_strings, shared_pieces
from cadence.llm.suffixes import repeated
from cadence.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, n_words string"
WORD = re.compile("[^\x20\x09-\x0d]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(FOLD))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, a repeated row, nulls, a long text, and ties."""
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}é" for i in range(400)]
    base = " ".join(rng.choice(vocabulary, 120))
    edited = base.replace("w1", "W1", 3).rsplit(" ", 4)[0] + " new end here now"
    long = " ".join(rng.choice(vocabulary, 30_000))
    found = [None, "", " \n", "one", "One", "one two three", base, base, edited, "x" * 300, "x" * 300, long, base[:200] + "\n" + base[300:600]]
    return [*found, *(" ".join(rng.choice(vocabulary, 80)) for _ in range(10))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or ""), "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id " * 20, None, None, None, None, None)], SCHEMA)


def test_near_copies_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    got = link_near_copies(docs).collect()
    assert len(got) == len(texts) + 2
    assert {r[0]: (r[1], r[2]) for r in got if r[0] is not None} == {i: (len(s), part[i]) for i, s in enumerate(sets)}
    assert [r[2] for r in got if r[0] is None] == [None]


@pytest.mark.parametrize("hot", [1, 2, HOT])
def test_repeated_strings_match_a_scan(docs, texts, hot):
    first, want = {}, {}
    for d, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], d) < d:
                gone[i : i + 50] = b"\x01" * 50
        want[d] = (len(data), sum(gone), len(re.findall(b"\x01+", gone)), bytes(c for c, g in zip(data, gone) if not g))
    got = remove_repeated_strings(docs, hot=hot).select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert len(got) == len(texts) + 2
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in got if r[0] is not None} == want


def test_a_line_of_all_texts_is_spread_over_buckets(spark):
    """Texts made up for the test: one short line in all of them, with other text around it."""
    around = F.sha2(F.col("id").cast("string"), 256)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(around, F.lit(" all rights reserved by us "), around).alias("text"))
    dealt, bits = blocks.deal(docs, "doc_id", "text")
    size = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in ("pieces", "keys", "low", "high"))
    sizes = [r["size"] for r in shared_pieces(dealt, bits, 50).groupBy("bucket").agg(F.sum(size).alias("size")).collect()]
    assert len(sizes) == 1 << bits and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_repeated_finds_every_place():
    text = np.frombuffer(b"abcabcab\xffbcabc\xffaaaa\xff", np.uint8)
    at, first = repeated(text, 3)
    strings = [text[i : i + 3].tobytes() for i in at]
    places = collections.Counter(b for i in range(len(text) - 2) if b"\xff" not in (b := text[i : i + 3].tobytes()))
    assert collections.Counter(strings) == {s: n for s, n in places.items() if n > 1}
    assert first.sum() == len(set(strings))


def test_repeated_finds_strings_of_every_length():
    rng = np.random.default_rng(5)
    for length in range(1, 60):
        text = np.append(np.tile(rng.choice(np.array([0, 65, 66, 255], np.uint8), 60, p=[0.2, 0.4, 0.38, 0.02]), 3), np.uint8(255))
        places = collections.Counter(b for i in range(len(text) - length + 1) if b"\xff" not in (b := text[i : i + length].tobytes()))
        at, first = repeated(text, length)
        assert collections.Counter(text[i : i + length].tobytes() for i in at) == {s: n for s, n in places.items() if n > 1}
        assert first.sum() == sum(n > 1 for n in places.values())


def test_a_bucket_is_searched_in_small_parts(spark, monkeypatch):
    """Texts made up for the test: pairs of equal ones, which meet in 64 buckets."""
    words = F.concat_ws(" ", *[F.sha2(F.concat_ws("-", F.col("id") % 3000, F.lit(k)), 256) for k in range(8)])
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), words.alias("text"))
    dealt, bits = blocks.deal(docs, "doc_id", "text")
    bucket = shared_pieces(dealt, bits, 50).where("bucket = 0 and pieces is not null").toArrow()
    sizes = []
    monkeypatch.setattr(suffix_dedup, "repeated", lambda text, length: sizes.append(len(text)) or repeated(text, length))
    suffix_dedup._smallest_owners(bucket, 50)
    assert len(sizes) > 8 and max(sizes) < sum(sizes) / 4


def test_repetition_measures(spark):
    rows = [(1, "a b c a b c\nq r\nq r\n"), (2, None), (3, ""), (4, "é #& <x>"), (5, "a b\n\na b")]
    got = {r["document"]["doc_id"]: r for r in repetition_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pick = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    assert [got[1][c] for c in pick] == [10, 10, 0, 3, 1, 6] and got[1]["repetitive"]
    assert [got[2][c] for c in pick] == [got[3][c] for c in pick] == [0] * 6 and not got[2]["repetitive"]
    assert [got[4][c] for c in pick] == [3, 6, 4, 1, 0, 0]
    assert got[5]["n_dup_lines"] == 1


def test_repetition_counts_match_a_plain_reading():
    """Random short texts of few words, with line feeds anywhere."""
    rng = np.random.default_rng(9)
    texts = ["".join(rng.choice(["a", "b", " ", "\n", "\r", "é "], rng.integers(0, 30))) for _ in range(3000)]
    got = measure(pa.array([*texts, None]), [])
    for i, text in enumerate([*texts, ""]):
        found = [w for w in WORD.findall(text)]
        lines = [line for line in text.split("\n") if WORD.search(line)]
        grams = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
        inside = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)}
        want = len(found), len(lines), len(lines) - len(set(lines)), len(inside), sum(map(len, found))
        assert tuple(int(got[c][i]) for c in ("n_words", "n_lines", "n_dup_lines", "n_repeat_words", "word_chars")) == want, repr(text)


def test_model_probabilities_match_a_plain_reading(docs, texts):
    model = katz.train(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))
    rows = [[*words(t), None] for t in texts]
    count = collections.Counter(w for r in rows for w in r)
    pairs = collections.Counter(p for r in rows for p in zip([None, *r], r))
    total = sum(count.values()) + 0.5 * (len(count) + 1)

    def share(n):
        return n * (model.discounts[n] if n <= katz.LARGE else 1)

    after = collections.defaultdict(list)
    for (v, w), n in pairs.items():
        after[v].append((w, n))

    def chance(v, w):
        lower = (count[w] + 0.5) / total
        if v not in after:
            return lower
        if pairs[v, w]:
            return share(pairs[v, w]) / (count[v] + 1)
        left = 1 - sum(share(n) for _, n in after[v]) / (count[v] + 1)
        return left / (1 - sum((count[x] + 0.5) / total for x, _ in after[v])) * lower

    # All successors of a word, one unknown word among them, sum to one.
    assert math.isclose(sum(chance(None, w) for w in count) + chance(None, "unknown"), 1)
    new = ["never seen w1é w2é", "", *[t for t in texts if t][:6]]
    got = katz.score(docs.sparkSession.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).collect()
    for r in got:
        row = [*words(new[r["document"]["doc_id"]]), None]
        assert math.isclose(r["score"], sum(math.log10(chance(v, w)) for v, w in zip([None, *row], row)), rel_tol=1e-9)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 0.5) / total) for w in row), rel_tol=1e-9)
        assert r["n_tokens"] == len(row) and r["n_known"] == sum(count[w] > 0 for w in row)


def test_scores_are_the_same_in_several_rounds(docs, monkeypatch):
    model = katz.train(docs)
    once = sorted(map(tuple, katz.score(docs, model).collect()), key=str)
    monkeypatch.setattr(blocks, "LEAST_BLOCKS", 8)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1 << 12)
    several = sorted(map(tuple, katz.score(docs, model).collect()), key=str)
    assert [r[:3] for r in several] == [r[:3] for r in once] and len(once) == docs.count()
    assert np.allclose([r[3:] for r in several], [r[3:] for r in once], rtol=1e-12)


def test_stored_tables_leave_no_shuffled_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    table = blocks.stored(spark.range(1000, numPartitions=50).repartition(3, "id"), "numbers")
    for _ in range(50):
        if disk.getAllFiles().size() <= before:
            break
        time.sleep(0.2)
    assert disk.getAllFiles().size() <= before and table.count() == 1000


def test_encoding_is_lossless_and_seeded(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    codec, plain = Codec(open(path, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in ["two  spaces \n\x00 漢字", "▁ mark ▁", "<s> </s> <0x41>", *filter(None, texts)]:
        assert codec.decode(codec.encode(text)) == text
        assert "▁" in text or codec.encode(text) == plain.encode(text)
    first, again, other = (encode_texts(docs, dropout=0.3, seed=s) for s in (1, 1, 2))
    ids = [sorted((r["doc_id"] is None, r["doc_id"], r["token_ids"]) for r in e.where("doc_id > 5").collect()) for e in (first, again, other)]
    assert ids[0] == ids[1] != ids[2]
    assert first.where("not lossless").isEmpty() and first.where("token_ids is null").count() == 1
    back = {r["doc_id"]: r["text"] for r in decode_ids(first).where("doc_id is not null").collect()}
    assert back == dict(enumerate(texts))


def cut_plainly(word, scores, skip):
    """Merge the best pair again and again; a skipped pair stays apart until one of its sides changes."""
    pieces, apart = list(word), [False] * len(word)
    while True:
        pairs = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])) if a + b in scores and not apart[i]]
        if not pairs:
            return pieces
        i = min(pairs)[1]
        if skip():
            apart[i] = True
            continue
        pieces[i : i + 2], apart[i : i + 2] = [pieces[i] + pieces[i + 1]], [False]
        if i:
            apart[i - 1] = False


def test_dropout_is_the_same_for_words_merged_together_and_alone():
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb").read()
    codec, vocabulary = Codec(model, 0.3, 5), sentencepiece.SentencePieceProcessor(model_proto=model)
    scores, pieces = {piece: vocabulary.get_score(i) for piece, i in codec.ids.items()}, list(codec.ids)
    rng = np.random.default_rng(8)
    words = ["▁" + "".join(rng.choice(list("etaoinshrdé漢"), rng.integers(1, 60))) for _ in range(300)]
    keys = rng.integers(0, 2**64, len(words), dtype=np.uint64)
    table = np.full((64, len(words)), -1)
    for k, word in enumerate(words):
        table[: len(word), k] = codec._symbol_of[[ord(c) for c in word.replace("▁", " ")]]
    together = codec._merge_all(table, keys)[0]
    for k, word in enumerate(words):
        skips = iter(codec._skipped(keys[k], np.arange(200)).tolist())
        found = together[:, k][together[:, k] >= 0].tolist()
        assert found == codec._merge_long(table[: len(word), k], keys[k]).tolist()
        assert [pieces[p] if p < len(pieces) else chr(p - len(pieces)) for p in found] == cut_plainly(word, scores, lambda: next(skips))


def test_each_occurrence_of_a_word_has_its_own_dropout():
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb").read()
    text = " ".join(["information"] * 3000)
    codec, plain, plain_model = Codec(model, 0.1, 1), Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, start, cuts = codec.encode(text, 7), 0, collections.Counter()
    for k in range(1, len(ids) + 1):
        if k == len(ids) or codec.strings[ids[k]].startswith(b" "):
            cuts[tuple(ids[start:k])] += 1
            start = k
    assert cuts.total() == 3000 and len(cuts) > 4
    # As often whole as with independent random skips.
    rng, whole = np.random.default_rng(4), tuple(plain.encode("information"))
    scores = {piece: plain_model.get_score(i) for piece, i in plain.ids.items()}
    random = collections.Counter(tuple(plain.ids[p] for p in cut_plainly("▁information", scores, lambda: rng.random() < 0.1)) for _ in range(3000))
    assert abs(cuts[whole] - random[whole]) < 200
    assert all(abs(cuts[cut] - n) < 150 for cut, n in random.most_common(6)[1:])
    assert codec.encode(text, 7) == ids == Codec(model, 0.1, 1).encode(text, 7) != codec.encode(text, 8)
    # What is kept between texts doesn't change the pieces.
    assert codec.encode(text[:600], 7) == Codec(model, 0.1, 1).encode(text[:600], 7)
    # With all merges skipped, single characters are left.
    assert Codec(model, 1.0).encode("a new word") == [plain.ids[c] for c in "▁a▁new▁word"]


def test_chats_of_all_layouts_read_back(spark):
    """Chat records made up for the test; some quote control strings."""
    records = [
        (1, 0, '{"prompt": "hi <s> \\\\ [INST] <|end|>", "response": null}'),
        (1, 1, '{"messages": [{"role": "human", "content": "a"}, {"role": "gpt", "content": "b</s>\\\\"}]}'),
        (2, 0, '{"unknown": 1}'),
        (3, None, '{"instruction": "i", "output": 5}'),
    ]
    rows = spark.createDataFrame(records, "id long, k int, json string").withColumn("record", F.parse_json("json"))
    chats = chat_format.format_chats(rows, "id", "record", "k")
    chats = chats.withColumn("turns", chat_format.read_chat(F.col("formatted")))
    chats = chats.withColumn("learned", chat_format.learned_texts(F.col("formatted"), F.col("loss_runs")))
    got = {r["id"]: r for r in chats.collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "hi <s> \\ [INST] <|end|>"), ("assistant", ""), ("user", "a"), ("assistant", "b</s>\\")]
    assert got[1]["learned"] == ["", "b</s>\\"] and got[3]["learned"] == ["5"]
    assert (got[2]["n_turns"], got[2]["n_unknown"], got[2]["formatted"]) == (0, 1, "")
    assert "</s>" not in got[1]["formatted"] and sum(r["chars"] for r in got[1]["loss_runs"]) == len(got[1]["formatted"])


def test_url_rules_and_trees(spark):
    """URLs made up for the test."""
    bad = [f"http://win-{i}-cash-{i * 7}.example.org/a{i}" for i in range(40)]
    good = [f"http://news.example.com/story/{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    labelled = spark.createDataFrame([(u, 1) for u in bad] + [(u, 0) for u in good] + [(None, 1), (good[0], None)], "url string, bad int")
    urls = [None, "no scheme", "HTTP://A.Example.com/en/x?q", "http://example.com/enx", "http://win-77-cash-539.example.org/a77", "http://news.example.com/story/zz"]
    pages = spark.createDataFrame(list(enumerate([*urls, urls[2]])), "page_id long, url string")
    rules = spark.createDataFrame([("example.com/en/", "block"), ("a.example.com/", "allow")], "rule string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, labelled, rules).collect()}
    assert got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == got[6] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[3][2] is None and got[4][3] == "block" and got[5][3] == "allow"
    alone = judge_urls(pages, labelled.where("bad = 1"), rules)
    assert {r["verdict"] for r in alone.where("rule is null").collect()} == {"allow"}


def test_suffixes_are_counted_over_all_labelled_urls(spark, monkeypatch):
    """URLs made up for the test."""
    rows = [(f"http://site{i}.example.{'org' if i % 2 else 'com'}/", i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "url string, bad int")
    pages, rules = labelled.select(F.lit(1).alias("page_id"), "url").limit(1), spark.createDataFrame([], "rule string, verdict string")
    seen, features = [], url_filter.lexical_features
    monkeypatch.setattr(url_filter, "lexical_features", lambda urls, suffixes: seen.append((urls, suffixes)) or features(urls, suffixes))
    judge_urls(pages, labelled, rules, training_rows=100)
    learned, suffixes = seen[0]
    assert learned.count() < 200
    assert {r["suffix"]: r["suffix_count"] for r in suffixes.collect()} == {"com": 200, "org": 200}


def test_edited_passages_are_found(spark):
    """Passages made up for the test."""
    item = " ".join(f"term{i}" for i in range(30))
    edited = item.replace("term7 ", "other ").replace("term19 ", "")
    rows = [(1, f"before it {item.upper()} after"), (2, "x " * 50 + edited), (3, "term1 term2 term3 only"), (4, None), (5, item), (5, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, "too short"), (12, None)], "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"], round(r["score"], 3)) for r in find_benchmark_passages(docs, items).collect())
    assert [g[:2] for g in got] == [(1, 10), (2, 10), (5, 10), (5, 10)]
    assert got[0][2] == got[2][2] == 1.0 and 0.8 < got[1][2] < 1
    assert find_benchmark_passages(docs, items.limit(0)).isEmpty()


@pytest.mark.parametrize("every", [4, 5, 6])
def test_passages_with_regular_edits_are_found(spark, every):
    """Passages made up for the test: every few words, one is changed, or one is put in."""
    item = [f"term{i}" for i in range(30)]
    changed = [f"other{i}" if i % every == every - 1 else w for i, w in enumerate(item)]
    longer = [x for i, w in enumerate(item) for x in ([w, f"more{i}"] if i % every == every - 1 else [w])]
    rows = [(1, " ".join(["x"] * 40 + changed)), (2, " ".join(longer + ["x"] * 40)), (3, " ".join(item))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(item))], "item_id long, text string")
    got = {r["doc_id"]: r["score"] for r in find_benchmark_passages(docs, items).collect()}
    assert got == {i: align(np.array(item), np.array(t.split()))[0] / 30 for i, t in rows}


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(3)
    for _ in range(40):
        a, b = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 15))
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                step = table[i - 1, j - 1] + (1 if a[i - 1] == b[j - 1] else -0.5)
                table[i, j] = max(0, step, table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
        assert align(a, b)[0] == table.max()


def test_shards_are_even_and_whole(docs):
    placed = kd_shards(docs, F.lit(10), {"lang": F.col("lang"), "n": F.col("n_chars")}, 5, F.col("doc_id")).collect()
    by_shard = collections.defaultdict(list)
    for r in placed:
        by_shard[r["shard"]].append(r["slot"])
    assert len(placed) == docs.count() and sorted(by_shard) == list(range(5))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 2


def test_quality_on_held_out_labels(spark):
    """Documents made up for the test: the bad ones hold one of a few words."""
    rng = np.random.default_rng(9)
    rows = []
    for i in range(900):
        bad = i % 3 == 0
        text = [f"w{k}" for k in rng.integers(0, 300, 40)] + (["awful"] if bad else [])
        rows.append((i, " ".join(text), "en", int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good int")
    labels = docs.where("doc_id < 500").select("doc_id", "good")
    scored = score_quality(docs.drop("good"), labels, ["lang"]).join(docs.select("doc_id", "good"), "doc_id").where("doc_id >= 500")
    assert scored.where("kept = (good = 1)").count() >= 0.95 * scored.count()
    assert score_quality(docs, labels.limit(0), ["lang"]).where("kept and score is null").count() == 900


def test_views_learn_from_unlabelled_documents_of_the_whole_table(spark):
    """Documents made up for the test: 'awful' is never labelled, but always stands beside a bad source or word."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        bad = i % 2 == 0
        text = [f"w{k}" for k in rng.integers(0, 300, 30)] + (["awful"] if bad and i >= 300 else [])
        rows.append((i, " ".join(text), "spam" if bad and i < 2900 else "news" if i < 2900 else "new"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = docs.where("doc_id < 300").select("doc_id", F.expr("doc_id % 2").alias("good"))
    scored = score_quality(docs, labels, ["source"]).where("doc_id >= 2900")
    # Only the metadata view can tell the labelled ones apart; it teaches the text view what 'awful' means.
    assert scored.where("(text_logit > 0) = (doc_id % 2 = 1)").count() >= 95


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert link_near_copies(none).isEmpty() and remove_repeated_strings(none).isEmpty() and repetition_rules(none).isEmpty()
    assert encode_texts(none).isEmpty() and katz.score(none, katz.train(none)).isEmpty()
    assert kd_shards(none, F.lit(1), {"n": F.col("n_chars")}, 4, F.col("doc_id")).isEmpty()
    assert score_quality(none, none.select("doc_id", F.lit(1).alias("good")), ["lang"]).isEmpty()
    assert katz.score(docs, katz.train(none)).count() == docs.count()
