"""The text operators against brute force, exact round trips and held-out labels, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from texts import prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm import decontamination, language_id, ngram_join, packing, quality_classifier, quality_rules, token_counts, token_files, web_archive
from riskframe.llm.tables import folded, tokenizer_file

ODD = [(1, prose(1, 120)), (2, None), (3, ""), (4, " \n\t "), (5, "one"), (6, prose(1, 120)), (6, prose(1, 120)), (7, "É  x<|endoftext|>'s 12  \n\n b"), (None, prose(9, 60)), (8, prose(8, 9000))]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def checks(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_quality_statistics_match_brute_force(documents):
    rows = [*ODD, (20, "a b c\na b c\na b c d"), (21, "x # <|>\n\nx # <|>")]
    want = []
    for doc_id, text in rows:
        w = words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) for j in range(3) if windows[tuple(w[k : k + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if words(line)]
        want.append((doc_id or -1, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)))
    got = quality_rules.quality_rules(documents(rows)).na.fill(-1, ["doc_id"]).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept) for r in got)


def test_quality_rules_reject_only_the_outliers(documents):
    rows = [(k, prose(k, 80 + k % 50)) for k in range(300)]
    rows += [(1000 + k, " ".join(f"{w}%%%$$$" for w in prose(k, 80).split())) for k in range(10)]
    kept = {r.doc_id for r in quality_rules.quality_rules(documents(rows)).where("kept").collect()}
    assert kept == set(range(300))
    assert quality_rules.quality_rules(documents(rows, None, None)).where("kept").count() == 300


def test_small_sources_are_measured_against_all_documents(documents):
    junk = [" ".join(f"{w}%%%$$$" for w in prose(k, 80).split()) for k in range(6)]
    good = [(k, prose(k, 80 + k % 50)) for k in range(300)]
    docs = documents(good, "de", "large").unionAll(documents([(1000 + k, t) for k, t in enumerate(junk[:5])], "de", "small"))
    docs = docs.unionAll(documents([(2000, junk[5])], "fr", "single")).unionAll(documents([(3000, prose(7000, 90))], None, None))
    assert {r.doc_id for r in quality_rules.quality_rules(docs).where("kept").collect()} == {*range(300), 3000}


def test_short_texts_do_not_make_a_source_large(documents):
    junk = [(1000 + k, " ".join(f"{w}%%%$$$" for w in prose(k, 80).split())) for k in range(5)]
    docs = documents([(k, prose(k, 80 + k % 50)) for k in range(300)], "de", "large")
    docs = docs.unionAll(documents([*junk, *((2000 + k, prose(k, 9)) for k in range(250))], "de", "small"))
    assert {r.doc_id for r in quality_rules.quality_rules(docs).where("kept").collect()} == {*range(300)}


def brute_groups(rows, size: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None) for r in root}
    return sorted((rows[k][0] or -1, len(sets[k]), least[root[k]] or -1) for k in range(len(rows)))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(documents, size, percent):
    rows = list(ODD)
    for k in range(60):  # near copies around the threshold, some of which link only through others
        w = prose(50, 150).split()
        for j in range(k % 9):
            w[(k * 17 + j * 31) % 150] = f"new{k}x{j}"
        rows.append((100 + k, " ".join(w)))
    got = ngram_join.similar_groups(documents(rows), size, percent).na.fill(-1).collect()
    assert sorted(map(tuple, got)) == brute_groups(rows, size, percent)


def test_one_document_of_a_group_stays(documents):
    kept = ngram_join.one_per_group(documents(ODD))
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 2, 3, 4, 5, 7, 8]
    assert kept.columns == documents(ODD).columns


def test_folding_leaves_only_letters_of_uneven_length(spark):
    letters = [chr(c) for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000]
    rows = spark.createDataFrame([(c, f"\u00c4{c}\u0416") for c in letters], "letter string, text string")
    wrong = rows.where((F.octet_length(folded(F.col("text"))) != F.octet_length("text")) | ~folded(F.col("text")).cast("string").rlike("(?s)^\u00e4.+\u0436$"))
    assert wrong.count() == 0
    text = "\u0130\u0130 \u00c7AY \u1e9e \u00dcST\u0130"
    assert spark.range(1).select(folded(F.lit(text)).cast("string")).first()[0] == "\u0130\u0130 \u00e7ay \u1e9e \u00fcst\u0130"


def test_benchmark_items_are_found_whole_or_nearly(spark, documents):
    items = spark.createDataFrame([(1, prose(901, 20)), (2, prose(902, 55)), (3, None), (4, "too short"), (2, prose(902, 55))], "item_id long, text string")
    near = prose(902, 55).split()
    near[20] = "other"
    rows = [*ODD, (50, f"{prose(50, 200)} {prose(901, 20).upper()} {prose(51, 9)}"), (51, " ".join(near)), (52, prose(902, 20))]
    found = decontamination.benchmark_matches(documents(rows), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(50, 1), (51, 2)}
    exact = next(r for r in found if r.doc_id == 50)
    assert rows[-3][1].encode()[exact.start_byte : exact.end_byte].decode() == prose(901, 20).upper() and exact.similarity == 1


def test_texts_shorter_than_an_item_can_quote_it(spark, documents):
    item = prose(903, 50).split()
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = [(1, " ".join(item[:-1])), (2, " ".join(item[4:])), (3, " ".join(item[:30])), (4, " ".join(item[:3] + item[4:]))]
    found = {r.doc_id: r for r in decontamination.benchmark_matches(documents(rows), items).collect()}
    assert set(found) == {1, 2, 4} and found[1].similarity == pytest.approx(45 / 46)
    assert (found[1].start_byte, found[1].end_byte) == (0, len(rows[0][1]))


def test_similarity_does_not_depend_on_item_blocks(spark, documents, monkeypatch):
    common = prose(904, 20)
    items = spark.createDataFrame([(k, f"{common} {prose(905 + k, 20)}") for k in range(7)], "item_id long, text string")
    near = [f"{common} {prose(905 + k, 20)}".split() for k in range(7)]
    docs = documents([(k, " ".join([*w[:38], "other", "end"])) for k, w in enumerate(near)])
    find = lambda: sorted(map(tuple, decontamination.benchmark_matches(docs, items).collect()))
    whole = find()
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    assert len(whole) == 7 and find() == whole


def test_short_items_are_found_as_exact_word_runs(spark, documents):
    items = [(1, "to be or not"), (2, "Yes"), (3, " \n"), (4, "yes"), (5, "be to"), (6, "x x")]
    rows = [(1, "He said: To  be\nor NOT to be yes"), (2, "to be or nothing"), (3, "yes x x x"), (4, "yes, x y x"), (5, ""), (6, None), (7, "be to")]
    found = decontamination.benchmark_matches(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    text = {k: (v or "").lower().split() for k, v in rows}
    want = {(d, i) for d, w in text.items() for i, item in items for n in [len(item.split())] if n and item.lower().split() in [w[k : k + n] for k in range(len(w) - n + 1)]}
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    whole = next(r for r in found if (r.doc_id, r.item_id) == (1, 1))
    assert rows[0][1][whole.start_byte : whole.end_byte] == "To  be\nor NOT" and whole.similarity == 1


def test_packing_places_every_token_once(documents):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = documents(ODD).unionAll(documents([(60 + k, prose(k, 400)) for k in range(9)], "de", None))
    pieces = packing.pack(docs, path, size=256).collect()
    texts = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    for r in pieces:
        assert r.doc_tokens == len(texts[r.doc_id]) and r.ids_crc32 == checks(texts[r.doc_id][r.start : r.start + r.length])
    assert sum(r.length for r in pieces) == sum(len(texts[r.doc_id]) for r in docs.collect())
    ends = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert all(ends[k] == 256 for k in range(max(ends))) and max(ends.values()) <= 256


def test_every_source_has_its_share_of_every_sequence(documents):
    path, count = tokenizer_file("word_bpe_49k.json"), 100
    rows = [(k, prose(k, 60)) for k in range(3 * count)]
    docs = documents(rows).withColumn("source", F.when(F.col("doc_id") % count > 0, F.format_string("s%d", F.col("doc_id") % count)))
    weights = {f"s{k}": 1.0 + (k > 50) for k in range(1, 90)}
    for asked in (None, weights):
        pieces = packing.pack(docs, path, size=1000, weights=asked).toPandas()
        total = pieces.groupby("source", dropna=False)["length"].sum()
        assert len(total) == count and total.sum() == pieces.drop_duplicates("doc_id")["doc_tokens"].sum()
        share = total if asked is None else total.index.map(lambda s: weights.get(s, 0.0)).to_series(total.index)
        named = share > 0
        first = pieces[pieces["sequence_id"] == 0].groupby("source", dropna=False)["length"].sum().reindex(total.index)
        part = share[named] / share[named].sum() * first[named].sum()
        assert first[named].sum() > 800 and ((first[named] - part).abs() < 2).all()


def test_schedule_keeps_the_target_mixture():
    schedule = packing.Schedule([50_000, 20_000, 3_000], [2, 1, 1], 100)
    served = Counter()
    for queue, total in enumerate([50_000, 20_000, 3_000]):
        for _, length, sequence, _ in schedule.pieces(queue, 0, total):
            served[sequence, queue] += length
    assert all(abs(served[k, q] - want) <= 1 for k in range(119) for q, want in enumerate([50, 25, 25]))
    assert all(abs(served[k, 0] - 200 / 3) <= 1 for k in range(130, 300))


def test_token_counts_equal_the_library(documents):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = token_counts.token_counts(documents(ODD), path, 500)
    want = [(i or -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in ODD]
    assert sorted(tuple(r) for r in got.na.fill(-1).collect()) == sorted((*w, w[2] > 500) for w in want)


def test_long_texts_are_counted_in_chunks(monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_BYTES", 11)
    counter = token_counts.transducer(tokenizer_file("word_bpe_49k.json"))
    for text in [prose(4, 200), "x" * 60, " a  b ", "été " * 20, "it's<|endoftext|>fine " * 5]:
        assert counter.count(text.encode()) == len(counter.library.encode(text, add_special_tokens=False).ids)


def test_token_files_round_trip(spark, documents, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(documents(ODD).repartition(5), str(tmp_path / "tokens"), path)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text) in zip(got, sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(row) == (doc_id, start, len(ids), checks(ids))
        start += len(ids)


def test_variable_length_values_round_trip():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], list(range(1000))):
        assert token_files.unpack_values(*token_files.pack_values(np.array(values, np.uint32)), len(values)).tolist() == values


def test_archives_round_trip(spark, tmp_path):
    long, rows = "<p>\r\n\r\nWARC/1.1\r\n</p>é" * 60, []
    rows = [(1, "http://a.example/x", long), (2, "https://www.a.example/x#top", long), (3, "http://b.example/", None), (4, None, "short"), (5, "http://b.example/?q", "short"), (1 << 62, "http://c.example/", "x")]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    got = web_archive.capture_histories(web_archive.index_runs(spark, str(tmp_path / "warc"))).collect()
    want = {i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i == 1 else "response", 2 if i == 1 else None) for i, _, h in rows}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
    assert [r.page_id for r in got] == [4, 1, 2, 3, 5, 1 << 62]


def test_runs_merge_in_order():
    runs = [[1, 4, 9], [], [2, 2, 3], [0], [5, 6, 7, 8]]
    assert list(web_archive.merge_runs([iter(r) for r in runs], lambda x: x)) == sorted(sum(runs, []))
    assert list(web_archive.merge_runs([], lambda x: x)) == []


def test_language_uses_text_then_markup_then_site(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    text = {r.lang: r.text for r in docs.groupBy("lang").agg(F.max_by("text", "n_chars").alias("text")).collect()}
    rows = [(k, f"http://w{k}.site.example/", f'<html lang="en"><p>{text["de"][:900]}</p>') for k in range(5)]
    rows += [(100 + k, f"http://{lang}.example/{k}", f'<html lang="{lang}"><p>{text[lang][:900]}</p>') for lang in text for k in range(20)]
    rows += [(900, "http://fr.example/z", '<html lang="fr">'), (901, "http://fr.example/y", None), (902, None, None)]
    got = {r.page_id: r.language for r in language_id.identify(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()}
    assert [got[k] for k in range(5)] == ["de"] * 5 and got[900] == got[901] == "fr" and got[902] in text


def test_languages_are_learned_in_blocks(spark, monkeypatch):
    count = 201
    # Made up for the test: each language writes with letters of its own.
    text = lambda k: " ".join(chr(0x4E00 + 40 * k + j % 40) * 3 for j in range(60))
    docs = spark.createDataFrame([(f"l{k:03d}", text(k)) for k in range(count)], "lang string, text string")
    pages = spark.createDataFrame([(k, f"http://h{k}.example/", f"<p>{text(k)}</p>") for k in range(count)], "page_id long, url string, html string")
    assert {r.page_id: r.language for r in language_id.identify(pages, docs).collect()} == {k: f"l{k:03d}" for k in range(count)}
    few = docs.where("lang < 'l005'")
    find = lambda: sorted((r.page_id, r.language, round(r.probability, 9)) for r in language_id.identify(pages, few).collect())
    whole = find()
    monkeypatch.setattr(language_id, "LANGUAGES_AT_ONCE", 2)
    assert find() == whole


def test_classifier_on_held_out_labels(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    scored = quality_classifier.classify(read("documents"), read("labels"))
    judged = scored.where("held_out").join(read("labels"), "doc_id").select((F.col("predicted") == F.col("quality")).cast("int").alias("right")).agg(F.avg("right"), F.count("*")).first()
    assert judged[0] > 0.95 and judged[1] > 50


def test_classifier_scores_odd_texts(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_classifier.classify(documents(ODD), none).collect()} == {0.5}
    labels = spark.createDataFrame([(1, 1), (5, 0), (None, 1), (8, None)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in quality_classifier.classify(documents(ODD), labels).collect())


def test_tokenizer_folder_is_an_argument():
    assert tokenizer_file("a.json", "/models") == os.path.join("/models", "a.json")
