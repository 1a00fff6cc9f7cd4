"""Corpus operators against plain Python versions on small rows.

All texts are made up for the tests: random words, copies with a few words
changed, passages pasted into several texts, and odd rows (null, empty, blank,
very long and repeated ones)."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimforge.llm import (byte_bpe, decontaminate, jaccard_join, language_id, license_scan, packed_ids, quality_model,
                            quality_rules, substring_dedup, token_counts)
from claimforge.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, ids string, n_words string, component string"


def corpus(seed=3):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéöß中", k=rng.randint(1, 6))) for _ in range(400)]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    passage, texts = prose(70), []
    for i in range(40):
        words = prose(rng.randint(0, 160))
        if i % 4 == 0:
            cut = rng.randint(0, len(words))
            words = words[:cut] + passage[rng.randint(0, 15):] + words[cut:]
        texts.append(" ".join(words))
        if i % 5 == 0:
            changed = list(words)
            for _ in range(rng.randint(0, 4)):
                if changed:
                    changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts += [" ".join(changed), " \n".join(words)]
    return texts + [None, "", " \t\n", "one", "One two", "one two", "\x00 \x1c a\x85b", "x " * 30_000, "long" * 30_000,
                    "Under the MIT License.", "<|endoftext|> and   spaces  ",
                    "Don't stop.. it's A.B. x<|endoftext|>y <|ENDOFTEXT|>", "क़ क़क़. İstanbul ΣΑΣ. Ⅷ ª 12.5, ABC123! </w> a</w>", texts[0]]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(corpus()))


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "a" if i % 2 else None, "x", "y", "z") for i, t in rows],
                                 SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def found(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_byte_bpe_equals_the_library_and_round_trips(documents, nothing, rows):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(ranks))})
    out = found(byte_bpe.round_trip(documents, ranks))
    apart = found(byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks))
    for i, text in rows:
        assert out[i]["ids"] == library.encode_ordinary(text or "")
        assert bytes(out[i]["decoded"]) == bytes(apart[i]["decoded"]) == (text or "").encode()
    assert byte_bpe.round_trip_digests(nothing, ranks).count() == 0


def test_packed_ids_hold_every_document_in_order(documents, nothing, rows):
    text = tokenizer_file("word_bpe_49k.json").decode()
    library, out, place = Tokenizer.from_str(text), found(packed_ids.write_and_read(documents, text, 2)), 0
    for i, own in rows:
        ids = [*library.encode(own or "", add_special_tokens=False).ids, 2]
        assert (out[i]["start"], out[i]["n_tokens"]) == (place, len(ids))
        assert out[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        place += len(ids)
    assert packed_ids.write_and_read(nothing, text, 2).count() == 0


def test_only_different_words_are_taken_one_by_one():
    text = tokenizer_file("word_bpe_49k.json").decode()
    words, parts = [f"made{'up' * (i % 50)}, " for i in range(300_000)], packed_ids._encoder(text)
    own = pa.array(["".join(words)])
    packed_ids.text_ids(own[:0], parts)
    tracemalloc.start()
    ids, = packed_ids.text_ids(own, parts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == np.array(Tokenizer.from_str(text).encode("".join(words), add_special_tokens=False).ids, "<i4").tobytes()
    assert most < len(ids) + 30 * len(words)  # a Python string for every word takes over 50 bytes


def test_signs_after_letters_that_become_marks():
    text = tokenizer_file("word_bpe_49k.json").decode()
    library, words = Tokenizer.from_str(text), ["İ.", "aİ!", "\u0958.", "x\ufb4c,", "É.", "ß***", "a\u0301.", "ABC's.", "\u00a0a.\u2003b"]
    found_ids = packed_ids.text_ids(pa.array([*words, " ".join(words), None]), packed_ids._encoder(text))
    for own, ids in zip([*words, " ".join(words), ""], found_ids, strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(own, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_unpacking_any_range(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype="u8").astype("u4")
    packed = packed_ids.pack(ids, bits)
    assert len(packed) == (len(ids) * bits + 7) // 8
    for start, count in [(0, 1001), (0, 0), (13, 1), (500, 501)]:
        assert (packed_ids.unpack(packed, bits, start, count) == ids[start:start + count]).all()


def test_token_counts_whatever_the_chunks(documents, nothing, rows):
    text = tokenizer_file("byte_bpe_50k.json").decode()
    library, transducer = Tokenizer.from_str(text), token_counts.compiled(text)
    out = found(token_counts.count_tokens(documents, text))
    for i, own in rows:
        expected = len(library.encode(own or "", add_special_tokens=False).ids)
        assert out[i]["n_tokens"] == expected and out[i]["n_bytes"] == len((own or "").encode())
        assert out[i]["over_limit"] == (expected > 512)
        if own and len(own) < 2000:
            assert {transducer.count(own, size) for size in (1, 7, 100)} == {expected}
    assert token_counts.count_tokens(nothing, text).count() == 0


def test_quality_model_separates_held_out_rows(spark, nothing):
    rng = random.Random(5)
    clean = [" ".join(rng.choices(["a", "the", "of", "tree", "runs", "home"], k=40)) for _ in range(150)]
    junk = [" ".join(w + "###" for w in t.split()) for t in clean[:60]]
    texts = [*clean, *junk, None, "", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(210)], "doc_id long, quality int")
    out = found(quality_model.held_out_scores(docs, labels))
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in out.items())
    assert all(0 <= r["score"] <= 1 for r in out.values()) and len(out) == len(texts)
    assert all(out[i]["predicted"] == int(i < 150) for i in range(210) if out[i]["held_out"])
    no_labels = quality_model.fit(nothing, labels)
    assert quality_model.score(nothing, no_labels).count() == 0


def test_language_spans_and_undetermined_texts(spark, nothing):
    rng = random.Random(6)
    words = {"xa": ["kolo", "mira", "tolo", "rimo"], "xb": ["schur", "plenz", "grach", "stup"], "xc": ["дом", "река"]}

    def text(lang, n=40):
        return " ".join(rng.choices(words[lang], k=n))

    langs = [list(words)[i % 3] for i in range(90)]
    docs = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    out = found(language_id.held_out_predictions(docs))
    assert all(out[i]["lang_pred"] == lang for i, lang in enumerate(langs))
    model = language_id.fit(docs)
    mixed, *empty = language_id.label([f"{text('xa', 30)} {text('xb', 20)}", None, "", "123 ..."], model)
    assert [(s["lang"], s["n_words"]) for s in mixed[2]] == [("xa", 30), ("xb", 20)] and mixed[0] == "xa"
    assert [e[:2] for e in empty] == [("und", 0.0)] * 3
    assert language_id.held_out_predictions(nothing).count() == 0


def test_best_path_equals_trying_all_paths():
    from itertools import product
    rng = np.random.default_rng(8)
    for _ in range(50):
        scores = rng.normal(0, 4, (6, 3))

        def value(path):
            return sum(scores[i, p] for i, p in enumerate(path)) - 5 * sum(a != b for a, b in zip(path, path[1:]))

        assert value(language_id.best_path(scores, 5)) == pytest.approx(max(map(value, product(range(3), repeat=6))))


def test_licence_places(documents, nothing, spark):
    texts = ["Released under the MIT License. under the mit license", "see Apache License, Version 2.0", "CC BY-NC 4.0",
             "under the GNU General Public License, version 3.", "mit license", None, "", "under the mit"]
    extra = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = found(license_scan.scan(extra))
    assert [out[i]["labels"] for i in range(8)] == ["mit", "apache-2", "cc-by-nc", "gpl-3", "", "", "", ""]
    assert (out[0]["n_base"], out[0]["first_word"], out[0]["last_word"], out[0]["n_words"]) == (2, 1, 5, 9)
    assert out[3]["n_base"] == 0 and out[3]["first_word"] is None and out[5]["n_words"] == 0
    assert sum(r["n_base"] for r in license_scan.scan(documents).collect()) == 1
    assert license_scan.scan(nothing).count() == 0


def test_words_for_licences(spark):
    texts = ["  --Under THE\tmit\x00license 2.0!", "...", " ", "", None, "a", "a ", "\x7f\u0130stanbul \u212aelvin\u00a0\u4e2d\U0001f600x [y]_Z`\u00c9T\u00c9"]
    words = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", license_scan.words_of("text").alias("words"))
    assert {r["doc_id"]: r["words"] for r in words.collect()} == {
        i: ["".join(chr(ord(c) | 32) if "A" <= c <= "Z" else c for c in w) for w in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", t or "")]
        for i, t in enumerate(texts)}
    # splitting gives the same words in less time
    assert "regexp_extract_all" not in words._jdf.queryExecution().toString()


def test_quality_measures(documents, nothing, rows):
    out = found(quality_rules.apply_rules(documents))
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = {w for w in set(seen) if seen.count(w) > 1} if len(words) < 2000 else set(seen)
        covered = {k + j for k, w in enumerate(seen) if w in often for j in range(3)}
        if "long" * 9 not in (text or ""):
            assert out[i]["n_repeat_words"] == len(covered)
        assert (out[i]["n_words"], out[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert out[i]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (out[i]["base_failed"] and out[i]["kept"])
    assert quality_rules.apply_rules(nothing).count() == 0


def test_groups_judge_the_same_text_by_their_own_measure(spark):
    rng = random.Random(4)

    def text(share):
        return " ".join("".join(rng.choices("abcdefg") + rng.choices("hij#", [1, 1, 1, 3 * share / (1 - share)], k=4)) for _ in range(80))

    # made-up sources: formulas are full of symbols, letters have none
    rows = [(i, "en", "formulas", text(rng.uniform(0.1, 0.3))) for i in range(300)]
    rows += [(i, "en", "letters", text(0)) for i in range(300, 600)]
    same = text(0.25)
    rows += [(600, "en", "formulas", same), (601, "en", "letters", same), (602, "en", "letters", text(0) + " # # #"), (603, None, None, same)]
    out = found(quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")))
    assert all(out[i]["kept"] for i in range(600))
    assert [out[i]["kept"] for i in (600, 601, 602)] == [True, False, True]
    assert not any(out[i]["base_failed"] for i in (600, 601, 602, 603))


def test_benchmark_items_in_documents(spark, documents, nothing, rows):
    rng, texts = random.Random(9), [t or "" for _, t in rows]
    items = [(k, " ".join(texts[k].replace("a", "A").split()[5:5 + rng.randint(3, 40)])) for k in range(20)] + [(90, None), (91, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def shingles(text):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    expected = {(i, k) for i, t in rows for k, item in items
                if (own := shingles(item)) and len(own & shingles(t)) >= 0.8 * len(own)}
    out = decontaminate.find(documents, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in out.collect()} == expected and expected
    left = decontaminate.without_items(documents, benchmark)
    assert left.columns == documents.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, _ in rows} - {i for i, _ in expected}
    assert decontaminate.find(nothing, benchmark).count() == decontaminate.find(documents, nothing.select(
        F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_repeated_passages_are_removed(documents, nothing, rows):
    out = found(substring_dedup.remove_duplicates(documents).withColumn("digest", substring_dedup.kept_words_digest("text")))
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if first.get(w, i) < i for j in range(50)}
        for w in windows:
            first.setdefault(w, i)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert (out[i]["n_words"], out[i]["n_removed"]) == (len(words), len(gone))
        assert out[i]["digest"] == hashlib.sha256(kept).hexdigest()
        assert gone or out[i]["text"] == text
    assert substring_dedup.remove_duplicates(nothing).count() == 0


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80)])
@pytest.mark.parametrize("group, block", [(32, 256), (2, 3)])
def test_near_duplicates(documents, nothing, rows, monkeypatch, group, block, length, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "WIDE_BLOCK", block)
    monkeypatch.setattr(jaccard_join, "GROUP", group)
    out, sets = found(jaccard_join.near_duplicates(documents, length, percent)), {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if all(smallest[k] == k for k in set(smallest.values())):
            break
    assert {i: r["component_id"] for i, r in out.items()} == smallest
    assert all(out[i]["n_shingles"] == len(s) for i, s in sets.items())
    assert jaccard_join.near_duplicates(nothing, length, percent).count() == 0


def test_very_long_sets_link_at_exactly_the_limit():
    shared, one, two = (np.arange(n, dtype="u8") + np.uint64(k << 40) for k, n in ((1, 700_009), (2, 61_765), (3, 61_766)))
    sets = [np.concatenate([shared, own]) for own in (one, two)]
    assert jaccard_join.forest(np.array([5, 6]), sets, 85) == [(5, 6)]
    assert jaccard_join.forest(np.array([5, 6]), [sets[0], np.concatenate([sets[1], two[:1] + np.uint64(1 << 50)])], 85) == []


def test_only_sets_that_may_be_similar_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP", 4)
    compare, compared = jaccard_join.verified, []

    def verified(members, *rest):
        compared.append(members.count())
        return compare(members, *rest)

    monkeypatch.setattr(jaccard_join, "verified", verified)
    # Made-up texts: any two share 111 of 149 shingles, enough for one neighbourhood; the last two differ in one word.
    shared = " ".join(f"w{k}" for k in range(114))
    texts = [" ".join([shared, *(f"own{i}x{k}" for k in range(19))]) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[-1] + " end"])), "doc_id long, text string")
    out = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs, 4, 85).collect()}
    assert out == {**{i: i for i in range(60)}, 60: 59}
    assert compared == [2]


@pytest.mark.parametrize("percent", [50, 66, 67, 80, 85, 95])
def test_similar_sets_share_prefix_hashes(percent):
    rng = np.random.default_rng(percent)
    bands = rng.integers(0, 3, jaccard_join.COUNTERS).astype("u1")
    for shared in [*range(1, 60), 400]:
        most = shared * (100 - percent) // percent  # shingles in which similar sets can differ
        for own in {0, 1, most // 2, most} if most else ():
            for _ in range(20):
                values = np.unique(rng.integers(0, 1 << 63, shared + most).astype("u8"))
                rng.shuffle(values)
                one, two = (np.sort(np.concatenate([values[:shared], v])) for v in np.split(values[shared:], [own]))
                assert len(np.intersect1d(*(jaccard_join.prefix(s, bands, percent) for s in (one, two))))


def test_a_common_phrase_makes_no_neighbourhood(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP", 4)
    texts = [" ".join(["this page was printed", *(f"own{i}x{k}" for k in range(96))]) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    equally_frequent = np.zeros(jaccard_join.COUNTERS, "u1")
    assert jaccard_join.neighbours(jaccard_join.prefix_rows(docs, equally_frequent, 4, 85), 85).count() == 0


def test_parities_never_part_similar_sets():
    rng = np.random.default_rng(5)
    for size in (1, 7, 63, 64, 65, 130, 1030, 70_000):
        whole = rng.integers(0, 1 << 63, size).astype("u8")
        sets = [whole, whole[:-(-85 * size // 100)], rng.integers(0, 1 << 63, size).astype("u8")]
        links = jaccard_join.possible(np.arange(3), np.array([len(s) for s in sets]), [jaccard_join.parities(s) for s in sets], 85)
        assert (0, 1) in links and (size < 10 or len(links) == 1)


def test_pipeline_drops_copies_with_a_few_changed_words(spark):
    import corpus_pipeline
    words = [f"w{i}" for i in range(96)]
    # The texts share 82 of 102 five-word shingles (80.4 %), but 85 of 101 four-word ones (84.2 %).
    changed = [*words[:30], "new", *words[31:70], "other", *words[71:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "another text")], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_pipeline_decides_rows_of_one_id_by_their_texts(spark):
    import corpus_pipeline
    one, two = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [(1, one), (1, two), (1, two), (2, one + " end"), (3, two), (4, ""), (4, "c"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(1, one), (1, two), (4, ""), (4, "c"), (None, one)]))


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        after = stage(spark, docs, base).cache()
        assert 0 < after.count() <= docs.count()
        assert i == len(corpus_pipeline.STAGES) - 1 or after.columns == docs.columns
        docs = after
    assert docs.filter("not lossless").count() == 0


def test_pipeline_on_odd_and_empty_tables(spark, tmp_path):
    import corpus_pipeline
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(6)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [f"{texts[0]} {passage}", texts[0] + " " + passage, f"{texts[1]} {passage} {texts[2]}", texts[3], None, "", f"{texts[4]} {texts[5]}"]
    schema = "doc_id long, text string, lang string, source string, n_words string, score string, digest string, component string"
    for rows in [(i, t, None, "a", f"n{i}", "s", "d", "c") for i, t in enumerate(texts)], []:
        base = f"{tmp_path}/{len(rows)}"
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
        spark.createDataFrame([(1, texts[4] if rows else None), (2, " ".join(texts[6].split()[10:30]))], "item_id long, text string").write.parquet(
            f"{base}/benchmark.parquet")
        docs = spark.read.parquet(f"{base}/documents.parquet")
        passages = found(corpus_pipeline.drop_repeated_passages(spark, docs, base).filter("doc_id != 1"))
        if rows:
            assert passages[2]["n_words"] == "n2" and passages[2]["text"].split() == texts[2].replace(passage, "").split()
        out = found(corpus_pipeline.run(spark, base))
        assert set(out) == ({0, 2, 3, 4, 5} if rows else set())
        assert all(r["lossless"] for r in out.values()) and (not rows or out[4]["n_tokens"] == out[5]["n_tokens"] == 0)
