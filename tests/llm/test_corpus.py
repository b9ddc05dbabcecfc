"""Text operators against plain Python versions, on small made-up texts."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fareplane.llm import (
    fingerprints, language, licenses, mixing, near_duplicates, ngram_model, packing, quality_model, quality_rules, tokens,
)
from fareplane.llm.words import mix

SCHEMA = "doc_id long, text string, lang string, source string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    """Invented texts: near copies, repeats, nulls, empty and very long ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeghilmnorst", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(40):
        text = rng.choices(words, k=rng.randint(1, 90))
        rows.append((i * 3, " ".join(text), "en", f"s{i % 3}", "x"))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = "Changed"
            rows.append((i * 3 + 1, "\n".join([" ".join(text), "All rights reserved."]), "de", None, None))
    rows += [(500, None, None, "s0", None), (501, "", "en", "s1", None), (502, " \n", None, "s1", None), (503, "<|endoftext|> é 日本", "en", "s2", None)]
    rows += [(504, " ".join(rng.choices(words, k=9000)), "en", "s2", None), (None, "no id here", "en", "s0", None), rows[0], rows[0]]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_token_counts_equal_whole_text_encoding(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(file)
    want = Counter((r[0], len(whole.encode(r[1] or "", add_special_tokens=False).ids)) for r in made_up_rows())
    assert Counter((r.doc_id, r.n_tokens) for r in tokens.token_counts(docs, file).collect()) == want


def test_packed_pieces_cover_every_token_once_within_limits(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs.dropDuplicates(["doc_id"]), file, max_tokens=256, max_segments=5, max_loss_tokens=200).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces, total in ((sorted(p), p[0][2]) for p in by_doc.values()):
        assert [s for s, _, _ in pieces] == [sum(n for _, n, _ in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n, _ in pieces) == total
    for pieces in map(sorted, by_sequence.values()):
        size = sum(n for _, n in pieces)
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert size <= 200 and len(pieces) <= 5 and (size == 256 or size & (size - 1) == 0)


def test_packed_pieces_hold_the_token_ids_of_their_texts(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, unique = Tokenizer.from_file(file), docs.dropDuplicates(["doc_id"]).localCheckpoint()
    found = {}
    for r in packing.pack(unique, file, max_tokens=256).orderBy("start").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {r.doc_id: [*whole.encode(r.text or "", add_special_tokens=False).ids, 2] for r in unique.collect()}


def test_joined_words_have_the_ids_of_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, known = Tokenizer.from_file(file), tokens.WordIds(file)
    monkeypatch.setattr(tokens, "WORDS", 12)
    for texts in (["", None], ["a 0 b", " don't\u00a0I'LL  10 "], ["a\x7f \x7f b", "<|endoftext|> e\u0301 \u0301", "a b"], ["c d e f g h i", "b a"]):
        want = [whole.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in known.texts(pa.array(texts, pa.string()))] == want


def test_held_words_take_little_memory():
    file, n = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 20_000
    known, text = tokens.WordIds(file), pa.array([" ".join(f"w{i}" for i in range(n))])
    tracemalloc.start()
    unused = pa.total_allocated_bytes()
    known.texts(text)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - unused
    tracemalloc.stop()
    assert len(known.bounds) == n + 1
    assert held < 80 * n


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for doc_id, text, *_ in made_up_rows():
        w = WORD.findall(lowered(text))
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets if i is not None}
    for _ in range(len(root)):
        for a in root:
            for b in root:
                x, y = sets[a], sets[b]
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    for r in near_duplicates.near_duplicates(docs).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root.get(r.doc_id))


def test_every_link_between_near_copies_is_counted(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 5)
    rng = random.Random(7)
    first = [f"w{rng.randrange(900)}" for _ in range(80)]
    texts = [list(first) for _ in range(30)] + [rng.sample(first, 40) for _ in range(3)]
    for i, text in enumerate(texts[:30]):
        for _ in range(i % 4):
            text[rng.randrange(80)] = f"x{i}"
    texts = [" ".join(t) for t in [*texts, texts[1], ["short", "text"], []]]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.split()) else set() for t in texts]
    want = {i: sum(bool(a) and 100 * len(a & b) >= 75 * len(a | b) for b in sets) - bool(a) for i, a in enumerate(sets)}
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.n_links for r in found.collect()} == want
    assert len(set(want.values())) > 4


def test_classes_that_share_many_signatures_meet_once(spark):
    def buckets(signs):
        """What two classes make of common signatures."""
        blobs = (np.diff(np.repeat(np.array(signs, np.uint64), 2), prepend=np.uint64(0)), np.tile(np.arange(2, dtype=np.uint32), len(signs)), np.array([5, 9]))
        row = {"part": 0, "n": 2 * len(signs), "m": 2} | {name: pa.compress(x.tobytes(), "zstd", asbytes=True) for name, x in zip(("signs", "at", "classes"), blobs, strict=True)}
        return near_duplicates._meetings(pa.Table.from_pylist([row])).to_pylist()

    assert buckets([3, 8]) == buckets([11])
    apart = spark.createDataFrame([(bucket, c, c) for bucket in range(20) for c in (1, 2, 3)] + [(30, 3, 3), (30, 4, 4)], "bucket long, class long, root long")
    known = spark.createDataFrame([(c, 10, [0] * 16, None) for c in (1, 2, 3, 4)], "class long, n long, parity array<long>, wide array<long>")
    met = near_duplicates._meeting_pairs(apart, known)
    assert sorted(map(tuple, met.collect())) == [(1, 2), (1, 3), (2, 3), (3, 4)]


def test_texts_that_share_an_id_stay_or_go_on_their_own(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (2, a + " more"), (2, b), (3, c), (3, c), (3, c + " more"), (4, b + " more"), (5, None), (5, "")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or "-")[0]) for r in kept) == [(1, "a"), (2, "b"), (3, "c"), (5, "-")]


def test_mix_meets_targets_and_repeats_no_row_over_three_times(docs):
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)


def test_targets_share_what_a_small_source_cannot_take(spark, tmp_path):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 10)], "source string, source_size long")
    targets = mixing.source_targets(sizes, str(tmp_path), (1, 2, 3), 3)
    assert {r.source: r.target for r in targets.collect()} == {"a": 30.0, "b": 60.0, None: 30.0}


def test_targets_are_shared_out_without_python_workers(spark, tmp_path):
    sizes = spark.createDataFrame([("a", 10), (None, 10)], "source string, source_size long")
    assert "ExistingRDD" not in mixing.source_targets(sizes, str(tmp_path))._jdf.queryExecution().toString()


def plain_mix(rows, weights=(1, 2, 3), most=3):
    """Words taken per row of (doc_id, source, size, hash), by sorting each source."""
    sizes, own = Counter(), {}
    for row in rows:
        sizes[row[1]] += row[2]
        own.setdefault(row[1], []).append(row)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        open_weight = sum(weight[s] for s in order if s not in full)
        share = (sum(sizes.values()) - sum(most * sizes[s] for s in full)) / open_weight
        more = {s for s in order if share * weight[s] > most * sizes[s]}
        if more == full:
            break
        full = more
    taken = {}
    for source in order:
        target = min(share * weight[source], most * sizes[source])
        rounds = int(target // sizes[source]) if sizes[source] else 0
        left = target - rounds * sizes[source]
        for doc_id, _, size, _ in sorted(own[source], key=lambda r: r[3]):
            once_more = left > 0 and 2 * left >= size
            taken[doc_id] = size * (rounds + once_more)
            left = left - size if left >= size else 0
    return taken


def test_mix_equals_a_sorted_one_with_more_sources_than_a_driver_should_list(spark):
    docs = spark.range(120_000).selectExpr(
        "id doc_id", "if(id % 3 = 0, 'hot', if(id = 7, null, concat('site', id))) source", "repeat('w ', int(id % 11)) text"
    )
    sized = docs.select("doc_id", "source", mixing.word_count(), mixing.mix_hash())
    want = plain_mix([tuple(r) for r in sized.collect()])
    got = {r.doc_id: r.taken for r in mixing.mix_report(docs).collect()}
    assert got == want


def test_rules_count_as_plain_python_does(docs):
    trusted = docs.where("doc_id < 60").select("doc_id")
    found = {r.doc_id: r for r in quality_rules.judge(docs, trusted).collect()}
    for doc_id, text, *_ in made_up_rows():
        w = WORD.findall(text or "")
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))


def test_license_phrases_and_statements(spark):
    texts = ["x All rights reserved. all RIGHTS reserved", "Licensed under the Apache License, Version 2.0", "released under no license", None]
    rows = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.labels) for r in rows] == [(2, 1, 4, "reserved"), (0, None, None, "apache-2.0"), (0, None, None, ""), (0, None, None, "")]


def test_license_statements_with_a_word_more_or_less_and_whole_texts(spark):
    assert set(licenses.TEMPLATES.values()) == {"apache-2.0", "bsd", "cc-by-nc", "gpl", "mit", "mpl"}
    whole = next(t for t, label in licenses.TEMPLATES.items() if label == "mpl" and len(t) > 5000)
    texts = {
        "See here: licensed under the Apache License 2.0": [("apache-2.0", 2, 8)],
        "Released under the terms of the MIT License": [("mit", 0, 7)],
        "Licensed under the Apache License, Version 1.0": [],
        "Licensed under the GNU Lesser General Public License": [],
        "a b c " + whole.replace("contributor", "giver"): [("mpl", 3, None)],
    }
    rows = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for r, want in zip(rows, texts.values(), strict=True):
        found = [(b.label, b.first_word, b.last_word) for b in r.blocks if b.share >= 0.8]
        if want and want[0][2] is None:
            assert any(label == "mpl" and last - first > 1000 for label, first, last in found)
        else:
            assert found == want


def test_equal_texts_share_fingerprints_and_next_text_follows_ids(docs):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in fingerprints.compare_edits(unique).collect()}
    texts = {r.doc_id: r.text or "" for r in unique.collect()}
    order = sorted(texts)
    assert sorted(rows) == order
    for at, doc_id in enumerate(order):
        text, follower = texts[doc_id], texts[order[(at + 1) % len(order)]]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + follower[:cut]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[504].near_edited > 0.5 > rows[504].near_next


def test_anchors_equal_a_plain_search_of_every_piece(docs):
    hashed = lambda piece: int(mix(np.frombuffer(piece, "<u8").astype(np.uint64))[0])
    texts = {r.doc_id: (r.text or "").encode() for r in docs.where("doc_id is not null").collect()}
    for r in fingerprints.anchor_rows(docs.where("doc_id is not null")).collect():
        text, want = texts[r.doc_id][:3000], []
        for i in range(len(text) - 15):
            inner = [hashed(text[i + k : i + k + 8]) for k in range(9)]
            if min(inner) in (inner[0], inner[-1]):
                want.append(i)
        found = [p for p in r.positions if p <= len(text) - 16]
        assert found == want if want else len(r.positions) <= 1


def test_likeness_follows_common_text_in_the_same_order():
    rng = random.Random(5)
    parts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(300)) for _ in range(6)]
    text = " ".join(parts[:4])
    others = [text, "Inserted. " + text, " ".join([*parts[:3], parts[4]]), " ".join([*parts[2:4], *parts[:2]]), parts[5], ""]
    same, shifted, edited, turned, foreign, empty = (fingerprints.likeness(*fingerprints.fingerprints(pa.array([text, t]))) for t in others)
    assert same == 1 and shifted > 0.95 and 0.6 < edited < 0.9
    assert 0.3 < turned < 0.75 and foreign < 0.05 and empty == 0


def test_nothing_learned_scores_nothing(docs):
    rows = ngram_model.score_texts(docs, docs.where("false")).collect()
    assert len(rows) == docs.count() and {(r.train_tokens, r.base_score, r.score) for r in rows} == {(0, 0.0, 0.0)}


def test_no_row_with_a_large_id_is_lost(spark):
    ids = [(1 << 62) + 7 * i + 1 for i in range(200)] + [5 - (1 << 63), (1 << 63) - 1]
    rows = spark.createDataFrame([(i, f"text number {i} of some length") for i in ids], "doc_id long, text string")
    assert sorted(r.doc_id for r in fingerprints.compare_edits(rows).collect()) == sorted(ids)
    spread = spark.range(300).selectExpr("id * 30000000000000001 doc_id", "concat('text number ', id, ' of some length') text")
    assert fingerprints.compare_edits(spread).count() == 300


def test_model_score_beats_word_counts(docs):
    rows = ngram_model.score_texts(docs, docs).where("n_tokens > 20").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert all(r.n_known == r.n_tokens for r in rows)


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(9)
    say = {"en": ["the", "and", "with", "house", "water", "this"], "de": ["und", "der", "nicht", "schule", "über", "ein"]}
    rows = [(i, " ".join(rng.choices(say[lang], k=40)) + (" ###" * 30 if i % 5 == 0 else ""), lang, i % 5 != 0) for i in range(240) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    from pyspark.sql import functions as F

    found = language.identify(docs, F.col("doc_id") < 160).join(docs, "doc_id").where("doc_id >= 160")
    assert found.where("lang_pred = lang").count() >= 76
    model = quality_model.learn(docs, docs.where("doc_id < 160").selectExpr("doc_id", "int(good) quality"))
    scored = quality_model.classify(docs.withColumn("score", F.lit("clashes")), model).where("doc_id >= 160")
    assert scored.where("predicted = int(good)").count() == 80


def test_every_operator_takes_empty_tables(nothing):
    from pyspark.sql import functions as F

    folder = os.environ["TOKENIZER_DIR"]
    assert tokens.token_counts(nothing, f"{folder}/byte_bpe_50k.json").count() == 0
    assert packing.pack(nothing, f"{folder}/word_bpe_49k.json").count() == 0
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert mixing.mix_report(nothing).count() == 0
    assert quality_rules.judge(nothing, nothing.select("doc_id")).count() == 0
    assert licenses.license_scan(nothing).count() == 0
    assert fingerprints.compare_edits(nothing).count() == 0
    assert ngram_model.score_texts(nothing, nothing).count() == 0
    assert language.identify(nothing, F.lit(True)).count() == 0
    assert quality_model.classify(nothing, quality_model.learn(nothing, nothing.selectExpr("doc_id", "1 quality"))).count() == 0
