"""Corpus operators on small made-up rows, against plain Python versions of each rule."""

import hashlib
import os
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketweave.functions import components
from marketweave.llm import (
    bpe,
    chat_format,
    decontaminate,
    jaccard_join,
    language_id,
    line_chunks,
    line_rules,
    quality_model,
    resharding,
    substring_dedup,
)
from marketweave.llm.queries import tokenizer_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key long, _id long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def passage(seed, n, sep=" "):
    """Made-up words that depend on the seed."""
    return sep.join(hashlib.md5(f"{seed}/{i}".encode()).hexdigest()[:2 + i % 5] for i in range(n))


def odd_texts():
    shared = passage("shared", 70)
    base = passage("base", 120).split(" ")
    texts = [None, "", " \n\t ", "one", "One two", "one  two", shared, shared + " tail", passage("x", 30) + " " + shared,
             " ".join(base), " ".join(base), " ".join(base[:60] + ["edit"] + base[61:]), " ".join(["edit", *base[1:118]]),
             "same " * 200, "same " * 130, "Übung macht den Meister " * 20, passage("long", 6000) + " " + shared,
             passage("lines", 60, "\n"), passage("new", 9, "\n") + "\n" + passage("lines", 60, "\n"), "\n\n", "ab\n\ncd\nef\n"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"host{i % 2}" if i % 5 else None, i, "clash", i, i) for i, t in enumerate(odd_texts())]
    rows += [rows[9], (None, odd_texts()[9], None, None, None, None, None, None), (40, odd_texts()[9].upper(), "en", "host1", 0, "", 0, 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def expected_passages(rows, size):
    split = [(i, WORDS.findall(t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - size + 1):
            if i is not None:
                key = tuple(words[at:at + size])
                first[key] = min(i, first.get(key, i))
    out = []
    for i, words in split:
        gone = {at + k for at in range(len(words) - size + 1) for k in range(size)
                if i is not None and first[tuple(words[at:at + size])] < i}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


@pytest.mark.parametrize("task_words", [100, 250_000])
def test_repeated_passages_go(docs, task_words):
    found = substring_dedup.remove_repeated_passages(docs, task_words=task_words).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected_passages(rows_of(docs), 50), key=str)


def expected_groups(rows):
    sets = []
    for i, text in rows:
        words = WORDS.findall(lower(text or ""))
        sets.append((i, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    group = {i: i for i, _ in sets if i is not None}
    for _ in sets:
        for (a, x), (b, y) in combinations([s for s in sets if s[0] is not None], 2):
            if x and 100 * len(x & y) >= 80 * len(x | y):
                group[a] = group[b] = min(group[a], group[b])
    return [(i, len(s), group.get(i)) for i, s in sets]


@pytest.mark.parametrize("task_shingles", [50, 4_000_000])
def test_similar_documents_share_a_group(docs, task_shingles):
    found = jaccard_join.similar_groups(docs, task_shingles=task_shingles).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected_groups(rows_of(docs)), key=str)


@pytest.mark.parametrize("task_shingles", [50, 4_000_000])
def test_every_link_between_different_sets(docs, task_shingles):
    first, sets = {}, {}
    for i, text in sorted((r for r in rows_of(docs) if r[0] is not None), key=lambda r: r[0]):
        words = WORDS.findall(lower(text or ""))
        shingles = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else None
        if shingles and shingles not in first:
            first[shingles], sets[i] = i, shingles
    want = {(a, b) for a, b in combinations(sorted(sets), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert want and sorted(map(tuple, jaccard_join.similar_pairs(docs, task_shingles=task_shingles).collect())) == sorted(want)


def test_one_document_of_a_group_stays(docs):
    kept = {r.doc_id for r in jaccard_join.keep_one_of_each_group(docs).collect()}
    assert kept == {i for i, _, group in expected_groups(rows_of(docs)) if i == group}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(5, 5), (200, 201), (201, 200)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 120)} | {201: 200}


def test_tokens_equal_the_tokenizers_library(spark, docs):
    texts = odd_texts() + ["a  <|endoftext|> b", "x" * 3000, "don't I'LL", "　\x1c\x85 é😀", "12345 +-*/ \n\n  z"]
    table = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    library = Tokenizer.from_file(tokenizer_path().removeprefix("file://"))
    for r in bpe.decode(bpe.encode(table, tokenizer_path()), tokenizer_path()).collect():
        assert list(r.token_ids) == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.decoded == (texts[r.doc_id] or "")


def test_contamination_counts(spark, docs):
    item_word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, passage("shared", 30)), (2, "ONE, two!"), (3, None), (4, "..."), (5, passage("shared", 30)), (12, passage("base", 10)), (6, "same same same")]
    windows = {}
    for item, text in items:
        words = item_word.findall(lower(text or ""))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at:at + 10]), set()).add(item)
    expected = []
    for i, text in rows_of(docs):
        words, hit, ids = item_word.findall(lower(text or "")), set(), set()
        for window, of in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= of
        expected.append((i, len(words), len(hit), len(ids), sha(",".join(sorted(map(str, ids)))), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination_report(docs, benchmark).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert decontaminate.drop_contaminated(docs, benchmark).count() == sum(not e[-1] for e in expected)
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_chat_turns_read_back(spark):
    # Made-up turns whose texts spell the format's own marks.
    turns = [(1, 0, "system", None), (1, 1, "user", "a<|more|>\\"), (1, 2, "user", "<\\|end|>"), (1, 3, "assistant", "é<"), (1, 4, "assistant", "|x\\<|"),
             (2, 0, "assistant", ""), (None, 3, None, "x"), (2, 0, "assistant", ""), (3, 1, "b<|says|>", "<|turn|>user<|says|>y<|end|>\n")]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn int, role string, text string, formatted string").repartition(3)
    formatted = chat_format.format_conversations(table)
    got = {r[0]: (r[1], r[2]) for r in formatted.select(
        "conv_id", chat_format.read_turns(F.col("formatted")), chat_format.read_learned(F.col("formatted"), F.col("loss_spans"))).collect()}
    for conv in {t[0] for t in turns}:
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in got[conv][0]] == own
        assert got[conv][1] == "".join(t for r, t in own if r == "assistant")
    assert next(r.formatted for r in formatted.collect() if r.conv_id == 1).count("<|turn|>") == 3


def chunks_of(lines):
    """(first, end) of each chunk, by the rolling hashes that Spark gives; ``lines`` are (hash, rolled with the next)."""
    rolled = [r for _, r in lines]
    cuts = [at for at in range(2, len(lines) - 1) if rolled[at - 1] < rolled[at - 2] and rolled[at - 1] < rolled[at]]
    return list(zip([0, *cuts], [*cuts, len(lines)])) if len(lines) > 1 else []


def expected_lines(spark, rows):
    """Each document's text that stays, by a plain walk over all chunks in order."""
    solid = {i: [k for k, line in enumerate(t.split("\n")) if WORDS.search(line)] for i, t in rows}
    pairs = [(i, n, t.split("\n")[k], t.split("\n")[solid[i][n + 1]] if n + 1 < len(solid[i]) else None)
             for i, t in rows for n, k in enumerate(solid[i])]
    hashed = {}
    rolled = F.xxhash64(F.xxhash64("a"), F.when(F.col("b").isNotNull(), F.xxhash64("b")))
    for r in spark.createDataFrame(pairs, "i long, n int, a string, b string").select("i", "n", rolled.alias("r")).orderBy("i", "n").collect():
        hashed.setdefault(r.i, []).append((None, r.r))
    seen, out = {}, {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        words = [lines[k] for k in solid[i]]
        chunks, gone = chunks_of(hashed.get(i, [])), set()
        for n, (a, b) in enumerate(chunks):
            before = words[chunks[max(n - 2, 0)][0]:a][::-1]
            after = words[b:chunks[min(n + 2, len(chunks) - 1)][1]]
            if tuple(words[a:b]) not in seen:
                seen[tuple(words[a:b])] = before, after
                continue
            old = seen[tuple(words[a:b])]
            alike = [next((k for k, (x, y) in enumerate(zip(own, other)) if x != y), min(len(own), len(other)))
                     for own, other in zip((before, after), old)]
            gone.update(range(a - alike[0], b + alike[1]))
        drop = set()
        for a in sorted(gone):
            if a - 1 not in gone:
                b = next(k for k in range(a, len(words) + 1) if k + 1 not in gone)
                if sum(len(WORDS.findall(w)) for w in words[a:b + 1]) >= line_chunks.SHORTEST:
                    drop.update(range(solid[i][a], solid[i][b] + 1))
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in drop)
    return out


def test_repeated_line_passages_go(spark):
    shared = [passage(f"shared{i}", 8 + i % 4) for i in range(40)]
    braces = "if (a) {\n  b();\n}\n}\n}"
    rows = [(0, "\n".join(shared))]
    rows += [(i, "\n".join([passage(f"before{i}", 9), *shared[i:i + 12], "", " \r", passage(f"after{i}", 9)])) for i in range(1, 28)]
    rows += [(50 + i, f"{passage(f'code{i}', 5)}\n{braces}") for i in range(4)]
    rows += [(60, "\n".join(shared[5:25] + shared[5:25])), (61, "e e\n" * 60), (62, "e e\n" * 60), (63, shared[3]), (64, "")]
    found = line_chunks.mark_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    kept = {r.doc_id: r.text for r in found.select("row.doc_id", "text").collect()}
    assert kept == expected_lines(spark, rows)
    assert all(kept[i] == text for i, text in rows if 50 <= i < 60)
    assert sum(kept[i].startswith(f"{passage(f'before{i}', 9)}\n\n") for i in range(1, 28)) > 20


def test_unchanged_texts_and_columns_pass_through(spark, docs):
    marked = line_chunks.mark_repeated_chunks(docs).select(F.col("row.text").alias("old"), "text", "n_removed").collect()
    assert all(r.text == (r.old or "") for r in marked if not r.n_removed)
    named = docs.withColumn("a.b", F.lit(7)).withColumn("_hash", F.lit(8)).withColumn("gone", F.lit(9))
    fresh = line_chunks.drop_repeated_chunks(named)
    assert fresh.columns == named.columns and {tuple(r) for r in fresh.select("`a.b`", "_hash", "gone").collect()} == {(7, 8, 9)}


def test_exact_copies_leave_no_rest(spark):
    texts = [passage(f"copied{i}", 55 + 3 * i, "\n") for i in range(12)]
    docs = spark.createDataFrame([(100 * copy + i, text) for copy in range(3) for i, text in enumerate(texts)], "doc_id long, text string")
    fresh = line_chunks.drop_repeated_chunks(docs)
    assert {r.doc_id: r.text for r in fresh.collect()} == dict(enumerate(texts))
    assert {r.doc_id for r in jaccard_join.keep_one_of_each_group(fresh).collect()} == set(range(12))


def test_shards_are_even_and_few_bytes_move(spark, docs):
    table = docs.select("doc_id", "text").where("coalesce(length(text), 0) < 5000").unionByName(spark.range(100, 3000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text")))
    found = resharding.shard_table(table, 8, 6).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == table.count() and len(sizes) == 8 and sizes.max() - sizes.min() < 200
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard").slot)
    assert found.loc[found.shard != found.old_shard, "size"].sum() < 0.3 * found["size"].sum()


def test_transfers_cost_least():
    assert resharding.cheapest_transfers([9, 3, 0], [4, 4, 4]) == {(0, 0): 4, (0, 1): 1, (0, 2): 4, (1, 1): 3}


def test_only_affected_shards_are_written(spark, tmp_path):
    table = spark.range(600).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assigned = resharding.assign_shards(table, 4, F.pmod(F.xxhash64("text"), F.lit(3)), 3)
    resharding.write_affected_shards(assigned, f"{tmp_path}/out")
    written = spark.read.parquet(f"{tmp_path}/out")
    assert written.exceptAll(assigned.select("doc_id", "text", F.col("_shard").alias("shard"))).count() == 0
    assert written.where("shard = 3").count() > 100


def test_line_rule_counts(docs):
    def expected(text):
        text = text or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else set()
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed
    found = line_rules.document_rules(docs).collect()
    assert sorted((r[0], *r[1:7]) for r in found if r[0] is not None) == sorted((i, *expected(t)) for i, t in rows_of(docs) if i is not None)


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    notice = passage("notice", 60)
    rows = [(i, f"{passage(i, 80)}\n{notice}", "a") for i in range(40)] + [(100 + i, f"{notice}\n{passage(i, 5)}", "a") for i in range(3)]
    docs = spark.createDataFrame(rows + [(200, notice, "b")], "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_rules.drop_common_lines(docs).collect()}
    assert kept == {i: passage(i, 80) for i in range(40)} | {200: notice}


def test_what_common_lines_leave_is_judged_again(spark):
    """Made-up pages: apart from a shared notice, some have too few words and some repeat themselves."""
    notice = passage("notice", 60)
    rests = [passage(i, 80) for i in range(20)] + [passage(i, 40) for i in range(20, 30)] + [
        " ".join([passage(i, 30), *[f"again {i} and"] * 15]) for i in range(30, 40)]
    docs = spark.createDataFrame([(i, f"{rest}\n{notice}", "a") for i, rest in enumerate(rests)], "doc_id long, text string, source string")
    found = {r.row.doc_id: r for r in line_rules.apply_line_rules(docs, ["doc_id"]).collect()}
    assert {i: r.text for i, r in found.items()} == dict(enumerate(rests))
    assert not any(r.base_failed for r in found.values())
    assert {i for i, r in found.items() if r.kept} == set(range(20))


def test_language_on_documents_kept_out_of_learning(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    found = language_id.document_languages(docs).where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_language_of_odd_texts(docs, none):
    profiles = language_id.learn_profiles(docs)
    found = {r.text: r.lang_pred for r in language_id.predict_language(docs, profiles).collect()}
    assert found[None] == found[""] == found["\n\n"] == "und" and found["one"] == "en"
    assert {r.lang_pred for r in language_id.predict_language(docs, language_id.learn_profiles(none)).collect()} == {"und"}
    assert language_id.drop_unknown_languages(docs).columns == docs.columns


def test_texts_in_languages_not_learned_are_rejected(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    out = language_id.held_out("doc_id", 4, 2)
    # Made-up documents in languages without labels: Italian, Polish, Finnish, and Chinese with one English word.
    foreign = ["La mattina dopo il mercato era pieno di gente che comprava pane, frutta e formaggio, mentre i bambini giocavano vicino alla fontana "
               "della piazza e il vecchio orologio batteva le dieci.",
               "Rano na rynku było pełno ludzi, którzy kupowali chleb, owoce i ser, a dzieci bawiły się przy fontannie, kiedy stary zegar wybił dziesiątą.",
               "Aamulla tori oli täynnä ihmisiä, jotka ostivat leipää, hedelmiä ja juustoa, kun lapset leikkivät suihkulähteen vieressä.",
               "早上市场里挤满了买面包水果和奶酪的人孩子们在喷泉旁边玩耍老钟敲了十下 the"]
    table = spark.createDataFrame([(-i, text) for i, text in enumerate(foreign, 1)], "doc_id long, text string")
    known = docs.where(out & F.col("text").rlike(r"\p{L}")).select("doc_id", "text")
    kept = {r.doc_id for r in language_id.drop_unknown_languages(known.unionByName(table), docs.where(~out)).collect()}
    assert not [i for i in kept if i < 0]
    assert len(kept) >= 0.99 * known.count()


def test_quality_on_documents_kept_out_of_learning(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    found = quality_model.document_quality(docs, labels).where("held_out").join(labels, "doc_id")
    assert found.where("quality = predicted").count() >= 0.97 * found.count()


def test_quality_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality_model.document_quality(docs, labels).collect()} == {0.5}


def test_empty_tables(none, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for found in (substring_dedup.passage_report(none), jaccard_join.similar_groups(none), line_chunks.chunk_report(none),
                  resharding.shard_table(none), line_rules.document_rules(none), language_id.document_languages(none),
                  quality_model.document_quality(none, labels), decontaminate.contamination_report(none, benchmark),
                  bpe.token_digests(none, tokenizer_path()), chat_format.conversation_digests(turns)):
        assert found.count() == 0


def test_queries_take_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    n = docs.count()
    for found in (substring_dedup.passage_report(docs), jaccard_join.similar_groups(docs), line_chunks.chunk_report(docs), resharding.shard_table(docs)):
        assert found.count() == n


@pytest.mark.parametrize("size, rare, needed", [(1, 1, 1), (100, 100, 21), (1000, 1000, 32), (1000, 100, 201)])
def test_signatures_needed(size, rare, needed):
    assert jaccard_join.signature_count(size, rare) == needed
