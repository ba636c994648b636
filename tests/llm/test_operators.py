"""Corpus operators against brute force, on small made-up rows with nulls, copies and odd texts."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payflow.llm import cover_tree, decontaminate, jaccard_join, language_id, license_scan, packing, secret_scan, suffix_dedup, text_cnn, toxicity, url_filter
from payflow.llm.common import mix, utf8
from payflow.llm.components import components
from payflow.llm.induced_sort import sort_suffixes

DOCUMENTS = "doc_id long, text string, score int, node string"  # the last two clash with names used inside
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def made_up_texts():
    rng = random.Random(3)
    words = ["alpha", "beta", "gamma", "Délta", "eps", "zeta", "eta", "theta", "日本", "kappa"]
    base = [" ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(60)) for _ in range(12)]
    near = [t.replace(t.split()[k], "changed", 1) for k, t in enumerate(base[:6])]
    return [*base, *near, base[0], base[0], "", None, "one", "one two", " \n ", "Mit  License", base[3][:120] + " tail", "x" * 300, "ab" * 200]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 1, "n") for i, t in enumerate(made_up_texts())], DOCUMENTS)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def grouped(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_suffix_order():
    rng = random.Random(1)
    for alphabet in ("a", "ab", "abcd "):
        text = "".join(rng.choice(alphabet) for _ in range(400)).encode()
        for in_memory in (10**6, 0):  # the second keeps all queues on disk
            order = sort_suffixes(np.frombuffer(text, np.uint8), 50, in_memory)
            assert sorted(order.tolist()) == list(range(len(text)))
            assert [text[i : i + 50] for i in order] == sorted(text[i : i + 50] for i in range(len(text)))


@pytest.mark.parametrize("most_bytes", [64_000_000, 3000, 0])  # no shard, some and all are too large for a task
def test_repeated_passages(documents, no_documents, most_bytes):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(documents, chunk_bytes=1500, shard_bytes=3000, most_bytes=most_bytes).collect()}
    seen = set()
    for i, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone), i
    assert suffix_dedup.remove_repeats(no_documents).count() == 0


def test_similar_groups(documents, no_documents):
    sets = []
    for text in made_up_texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    links = [(i, j) for j in range(len(sets)) for i in range(j) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    root = grouped(range(len(sets)), links)
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(documents).collect()}
    assert got == {(i, len(s), root[i]) for i, s in enumerate(sets)}
    assert jaccard_join.similar_groups(no_documents).count() == 0


def test_few_pairs_of_dissimilar_variants_are_compared(spark, monkeypatch):
    compared = []
    similar = jaccard_join._similar
    monkeypatch.setattr(jaccard_join, "_similar", lambda pairs, *more: compared.append(pairs.count()) or similar(pairs, *more))
    # made up: any two of 64 texts differ in one to six of six passages, too much to be similar
    texts = [" ".join(f"word{part}x{choice >> part & 1}x{k}" for part in range(6) for k in range(10)) for choice in range(64)]
    rows = [*enumerate(texts), (64, texts[0] + " end")]
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i % 64 for i in range(65)}
    assert sum(compared) <= 5 * len(rows)


def test_sketches_tell_long_sets_apart():
    sets = [np.sort(mix(np.arange(first, first + 900, dtype=np.uint64))) for first in (1, 151)]
    differing = sum(((x.as_py() ^ y.as_py()) % 2**64).bit_count() for x, y in jaccard_join._sketches(sets))
    common = (1800 - differing) // 2
    assert 750 <= common < 85 * 1800 / 185  # no fewer than they share, too few for similar sets


def test_benchmark_passages(spark, documents, no_documents):
    texts = made_up_texts()
    items = [("a", " ".join(texts[2].split()[5:30])), ("b", "one two"), ("c", None), ("d", " ".join(texts[3].split()[:12]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        w = WORD.findall(lower(text))
        for k in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    for r in [*decontaminate.mark(documents, benchmark).collect(), *decontaminate.mark(documents, benchmark, part_words=12).collect()]:
        w, hit, found = WORD.findall(lower(r.text)), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        assert (r.contamination.n_words, r.contamination.n_hit, r.contamination["items"]) == (len(w), len(hit), sorted(found))
    cleaned = decontaminate.remove(documents, benchmark)
    assert cleaned.columns == documents.columns and not cleaned.where("text = 'one two'").count()
    assert decontaminate.mark(no_documents, benchmark.limit(0)).count() == 0


def test_benchmark_of_many_characters(spark, documents):
    passage = " ".join(made_up_texts()[2].split()[5:30])
    benchmark = spark.range(60).selectExpr("id as item_id", f"concat(repeat(concat('filler', id, ' '), 110000), '{passage}') as text")
    found = {r.doc_id: r.contamination["items"] for r in decontaminate.mark(documents, benchmark).collect()}
    assert found[2] == sorted(map(str, range(60))) and found[3] == []


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 8))
    vectors = [(base[i % 40] + rng.normal(scale=0.05, size=8) * (i >= 40)).astype(np.float32).tolist() for i in range(160)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, None, 0), (202, [0.0] * 8, 0), (203, vectors[0], None), (204, [float("nan")] * 8, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = [r for r in rows if r[0] <= 200]
    unit = np.array([r[1] for r in usable], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = [(usable[i][0], usable[j][0]) for i, j in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.98, 1))) if usable[i][2] == usable[j][2]]
    root = grouped([r[0] for r in rows], close)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in cover_tree.near_duplicates(table, block=30).collect()}
    assert got == {i: (sum(i in link for link in close), root[i], root[i] == i) for i in root}


def test_vectors_beyond_32_bits(spark):
    rows = [(0, [1e200, 0.0], 0), (1, [2e200, 1e190], 0), (2, [1e-200, 1e-200], 0), (3, [2e-200, 2.01e-200], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: r.component_id for r in cover_tree.near_duplicates(table).collect()} == {0: 0, 1: 0, 2: 2, 3: 2}


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (60, 60)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40, 60: 60}


def test_packing(documents, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rows = Tokenizer.from_file(path), packing.pack(documents, path, capacity=64).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for i, text in enumerate(made_up_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = [pieces[i, k] for k in range(-(-len(ids) // 64))]
        assert sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(no_documents, path).count() == 0


def test_full_sequences_close_no_other():
    bins = packing.Bins(capacity=10, most_open=1, first_id=0)
    assert [bins.place(n) for n in (6, 10, 4)] == [(0, 0), (1, 0), (0, 6)]


def test_secrets(spark):
    # made-up credentials
    texts = ['a token = "abcdef123" b', "PASSWD:xy", "password: hunter22 AKIA" + "A1" * 9, "0123456789abcdef01234567", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = secret_scan.train(secret_scan.pattern_findings(table))
    clean = {r.doc_id: r.text for r in secret_scan.mask(table, model).collect()}
    assert clean == {0: 'a [secret]" b', 1: "PASSWD:xy", 2: "[secret] [secret]", 3: "[secret]", 4: None, 5: ""}


def test_secret_network_learns_from_every_finding(spark):
    # made-up keys and long words
    key, word = F.sha2(F.concat(F.lit("k"), "id"), 256), F.translate(F.sha2(F.concat(F.lit("w"), "id"), 256), "0123456789abcdef", "aeioulnrstaeioul")
    texts = spark.range(9000).select(F.concat(F.lit("token = "), F.substring(key, 1, 32), F.lit(" of "), F.substring(word, 1, 32)).alias("text"))
    findings = secret_scan.pattern_findings(texts)
    assert {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()} == {0: 9000, 1: 9000}
    model = secret_scan.train(findings)
    assert model.precision > 0.9
    assert model.spans("see " + "Ab3dE6" * 5) and not model.spans("see " + "aeroline" * 4)


def test_driver_gets_one_network_from_all_partitions(spark, monkeypatch):
    rows = spark.range(80).selectExpr("id % 2 as label").repartition(8).checkpoint()
    received, frame = [], type(rows)
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: received.append(collect(df)) or received[-1])

    def read(batch):
        labels = batch.column(0).to_numpy()
        return [np.array([1 + label, 3]) for label in labels], labels

    network = text_cnn.fit_partitions(rows, read, (40, 40), 4, (1,), rounds=2, least_steps=60)
    assert [len(r) for r in received if "state" in r[0]] == [1, 1]
    low, high = network.logits(np.array([1, 3, 2, 3]), np.array([0, 2, 4]), network.tables())
    assert low < 0 < high


def test_secret_network_learns():
    rng = random.Random(2)
    key, word = "abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789", "aeioulnrst"
    # made-up keys against long words
    findings = [("see " + "".join(rng.choice((word, key)[k % 3 == 0]) for _ in range(24)), 4, 28, int(k % 3 == 0)) for k in range(400)]
    model = secret_scan.train(findings)
    spans = [bool([s for s in model.spans(f[0]) if s[1] == 3]) == bool(f[3]) for f in findings]
    assert np.mean(spans) > 0.9
    path = "".join(rng.choice(word) for _ in range(60))
    hidden, plain = model.logits([secret_scan.symbols(t, 0, len(t)) for t in (path + findings[0][0][4:] + path, path + path)])
    assert hidden > plain


def test_secret_threshold_keeps_recall():
    rng = random.Random(4)
    # made-up keys, of which half are labelled as harmless
    findings = [("".join(rng.choice("abcdefghABCDEFGH01234567") for _ in range(24)), 0, 24, rng.randrange(2)) for _ in range(400)]
    model = secret_scan.train(findings)
    held = findings[::4]
    found = model.logits([secret_scan.symbols(*f[:3]) for f in held]) >= model.threshold
    assert found[[f[3] == 1 for f in held]].mean() >= 0.95 and 0.3 < model.precision < 0.8


def test_licences(spark):
    texts = ["The MIT License. mit license", "GNU General Public License, version 3", "general license", None, "", "--mit license"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in license_scan.scan(table).collect()}
    assert got == {0: (5, 2, 1, 3, "mit"), 1: (6, 1, 1, 1, "gpl,gpl-3.0"), 2: (2, 0, None, None, ""), 3: (0, 0, None, None, ""),
                   4: (0, 0, None, None, ""), 5: (2, 1, 0, 0, "mit")}


def test_urls(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("shop.com", "/en/", "block"), url_filter.Rule("bad.org", "", "block", named=False)]
    urls = ["http://A.Shop.com/en/x?q", "http://shop.com/de", "http://bad.org", "http://notshop.com/en/", "shop.com/en/", None, "x://shop.com"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(table, rules).collect()}
    assert got == {0: ("shop.com/en/", "block"), 1: ("com/", "allow"), 2: (None, "block"), 3: ("com/", "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_compared_texts_are_smaller_than_their_sets(spark):
    text = " ".join(random.Random(3).choices("river stone garden window bread music paper winter".split(), k=600))
    packed = jaccard_join._compared_texts(spark.createDataFrame([(1, text), (2, None)], "id long, text string"), 4).collect()
    (shingles,) = jaccard_join.shingle_sets(*utf8(pa.array([text])), 4)
    assert len(packed) == 2 and max(len(r.packed) for r in packed) < shingles.nbytes / 4


def test_toxicity_model_builds_tables_only_to_score():
    symbols = 2**toxicity.SYMBOL_BITS + 1
    model = toxicity.ToxicityModel(text_cnn.constant(symbols, (1, 2, 3), True), np.ones((len(toxicity.FUNCTION_WORDS) + 1, 2)))
    assert not {"tables", "languages"} & vars(model).keys()
    assert model.scores(pa.array(["a text", None])).min() > 0.5


def test_toxicity_tells_words_with_one_stem_apart():
    # made-up texts
    texts = [f"{a} {b}" for a in ("they", "we", "you") for b in ("worthless", "worth")] * 20
    sequences, labels = toxicity._sequences(pa.array(texts)), np.array([t.endswith("less") for t in texts], np.int64)
    network = text_cnn.fit(sequences, labels, 2**toxicity.SYMBOL_BITS + 1, (1, 2, 3))
    model = toxicity.ToxicityModel(network, np.tile([1.0, 0.0], (len(toxicity.FUNCTION_WORDS) + 1, 1)))
    toxic, clean = model.scores(pa.array(["it is worthless", "it is worth"]))
    assert toxic > 0.5 > clean


def test_scores_do_not_depend_on_the_batch():
    rng = np.random.default_rng(8)
    texts = [rng.integers(1, 50, n) for n in (3, 1, 0, 7, 2, 40, 1)]
    network = text_cnn.fit(texts * 10, np.array([0, 1, 0, 1, 0, 1, 1] * 10), 50, (1, 2, 3), least_steps=20)

    def logits(chosen):
        return network.logits(np.concatenate(chosen).astype(np.int64), np.cumsum([0, *map(len, chosen)]), network.tables()).tolist()

    alone = [logits([t])[0] for t in texts]
    assert logits(texts) == alone and logits(texts[::-1]) == alone[::-1]


def test_language_of_unknown_scripts():
    known = ["the cat and the dog are in the house", "der Hund und die Katze sind in dem Haus"]
    codes, owner, _ = language_id.ngram_codes(known)
    profiles = language_id.LanguageProfiles({name: list(dict.fromkeys(codes[owner == i].tolist())) for i, name in enumerate(("en", "de"))})
    names, scores = profiles.predict(["the dog", "und der Hund", "ภาษาไทย", "123", ""])
    assert names[:2] == ["en", "de"] and names[3:] == ["und", "und"]
    assert min(scores[:2]) > 0 and scores[2:].tolist() == [0, 0, 0]


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = documents.where("doc_id % 3 = 0")
    profiles = language_id.learn_profiles(documents.where("doc_id % 3 != 0"))
    named = held.withColumn("found", language_id.identifier(spark, profiles)("text"))
    assert named.where("found.lang_pred = lang").count() > 0.95 * held.count()
    score = toxicity.scorer(spark, toxicity.train(documents, labels.where("doc_id % 3 != 0")))
    rows = held.join(labels, "doc_id").select("toxic", score("text").alias("s")).collect()
    toxic, clean = ([r.s for r in rows if r.toxic == k] for k in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.7
