"""Every corpus operator against a brute-force version, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seismine.llm import decontamination, exact_dedup, jaccard_join, line_dedup, packing, quality, sharding, substring_dedup, token_shards, url_filter
from seismine.llm.components import connected_components
from seismine.llm.tokens import Encoder, read_vocabulary

#: Columns whose names the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, block int, kept string, shard int, _text string"


def made_up_texts() -> list[tuple]:
    """Invented documents: prose, exact and near copies, shared passages, odd white space, empty and null texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, long_one = prose(25), prose(3000)
    texts = [prose(rng.randint(1, 120)) for _ in range(40)]
    texts += [texts[3], texts[3].replace(" ", "\t \n", 2), texts[5] + " tail", f"{prose(30)} {passage} {prose(9)}", f"{passage}\n{prose(12)}", long_one, long_one + " end"]
    texts += ["\n".join([prose(4), "a b", "c d", "e f", prose(3)]), "\n".join(["a b", "c d", "e f", prose(3), "a b", "c d", "e f"]), "a b\nc d\ne f"]
    texts += ["", None, " ", "\n\n\n\n", "UPPER case Words", "upper CASE words", " lead  and   trail \n ", "x", "x", None]
    return [(i, t) for i, t in enumerate(texts)]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "hot", 0, 1, "k", 2, "t") for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and whole rows that repeat."""
    rows = [(None, "a b c"), (None, None), (1, "a b c"), (1, "a b c"), (2, None), (2, None)]
    return spark.createDataFrame([(i, t, None, None, None, None, None, None, None) for i, t in rows], SCHEMA)


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def words(text: str | None) -> list[str]:
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def covered(n: int, starts: list[int], width: int) -> set[int]:
    return {i for s in starts for i in range(s, s + width) if i < n}


def test_url_rules(spark):
    urls = [
        "https://A.Example.com/en/x?q=/fr/", "http://www.example.com/en/", "http://example.com", "http://badexample.com/en/", "x://host.NET/fr/y#z",
        "http://net/es/", "no scheme", None, "", "http://a.net/de/", "http://a.net/de/", "://com/", "http://co\nm/en/",
    ]
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls)], "page_id bigint, url string, host string, rule string")
    rules = spark.createDataFrame(url_filter.CRAWL_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    for i, url in enumerate(urls):
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = lower(host)
        fits = [(len(h + p), h + p, v) for h, p, v in url_filter.CRAWL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert got[i] == (host, path, rule, verdict), url
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.limit(0), unlisted="none").collect()} == {"none"}


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_repeated_passages(docs, block_bytes):
    window, first, split = 20, {}, {i: words(t) for i, t in TEXTS}
    for i, w in split.items():
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    for r in substring_dedup.drop_repeated_passages(docs, window=window, block_bytes=block_bytes).collect():
        w = split[r["doc_id"]]
        gone = covered(len(w), [k for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < r["doc_id"]], window)
        assert (r["n_words"], r["n_removed"], r["kept"]) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
        assert {k for lo, hi in r["removed"] for k in range(lo, hi)} == gone


def test_repeated_lines(docs):
    first, split = {}, {i: [] if t is None else t.split("\n") for i, t in TEXTS}
    runs = {i: [(k, n) for n in (1, 2, 3) for k in range(len(lines) - n + 1)] for i, lines in split.items()}
    for i, lines in split.items():
        for k, n in sorted(runs[i]):
            first.setdefault(tuple(lines[k : k + n]), (i, k))
    got = line_dedup.drop_repeated_runs(docs).collect()
    assert len(got) == len(TEXTS) and sum(r["n_removed"] for r in got) > 0
    for r in got:
        lines, gone = split[r["doc_id"]], set()
        for k, n in runs[r["doc_id"]]:
            run = lines[k : k + n]
            if first[tuple(run)] < (r["doc_id"], k) and (n in (3, len(lines)) or len(words(" ".join(run))) >= 5):
                gone |= set(range(k, k + n))
        text = "\n".join(x for k, x in enumerate(lines) if k not in gone) if TEXTS[r["doc_id"]][1] is not None else None
        assert (r["n_lines"], r["n_removed"], r["text"]) == (len(lines), len(gone), text)


def test_short_runs_of_lines_count_by_their_words_or_as_whole_documents(spark):
    # Invented lines.
    texts = [
        "one two three four five\nYes.\na b\nc d e\n以上版权所有", "new\none two three four five\nYes.\nend", "start\na b\nc d e\nstop",
        "Yes.", "a b\nmore", "以上版权所有\nlast", "alone\nhere", "alone\nhere", "a b\nc d\n\ne", "z\na b\nc d\n\ny",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_runs(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [texts[0], "new\nend", "start\nstop", "", "a b\nmore", "last", "alone\nhere", "", texts[8], "z\ny"]


@pytest.mark.parametrize("window", [2, 4])
def test_long_runs_are_found_wherever_they_lie(spark, window):
    # Invented lines, so few that runs overlap, repeat within a document and continue differently.
    rng = random.Random(window)
    split = {i: rng.choices("abcd", k=rng.randint(1, 25)) for i in range(60)}
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in split.items()], "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_runs(docs, window=window, min_words=99).collect()}
    seen = set()
    for i, lines in split.items():
        gone = set()
        for k in range(len(lines)):
            for n in {window, len(lines)} if k == 0 else {window}:
                run = tuple(lines[k : k + n])
                if len(run) == n and run in seen:
                    gone |= set(range(k, k + n))
            # Shorter runs only repeat whole documents.
            seen |= {tuple(lines[k : k + n]) for n in range(1, window + 1) if k + n <= len(lines)}
        assert got[i] == "\n".join(x for k, x in enumerate(lines) if k not in gone), i


def test_phrases_are_found_whole_and_nearby(spark, docs):
    some = [(7, " ".join(words(TEXTS[i][1])[2:14])) for i in (3, 45)] + [(None, "C D"), (9, ""), (10, None), (11, "no such words anywhere")]
    items = spark.createDataFrame(some, "item_id bigint, text string")
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    got = {r["id"]: r for r in decontamination.search_index(decontamination.build_index(docs), items).collect()}
    assert len(got) == len(TEXTS)
    for i, text in TEXTS:
        w, hits, names = find(text), set(), set()
        for item, phrase in some:
            p = find(phrase)
            n = min(10, len(p))
            for at in range(len(p) - n + 1 if n else 0):
                starts = [k for k in range(len(w) - n + 1) if w[k : k + n] == p[at : at + n]]
                hits |= covered(len(w), starts, n)
                names |= {str(item) if item is not None else ""} if starts else set()
        assert (got[i]["n_words"], got[i]["hits"], got[i]["items"]) == (len(w), sorted(hits), sorted(names))
    near = spark.createDataFrame([(1, "one two three four")], "doc_id bigint, text string")
    item = spark.createDataFrame([(1, "one three two")], "item_id bigint, text string")
    index = decontamination.build_index(near)
    assert decontamination.search_index(index, item).first()["items"] == []
    assert decontamination.search_index(index, item, slop=1).first()["items"] == ["1"]


def test_short_items_remove_only_documents_that_they_mostly_fill(spark):
    long_item = "a b c d e f g h i j k"
    texts = ["the cat sat on the mat", "The, the mat", "red fish", "one red fish two blue ones", f"so {long_item[2:]} it is and so on and on and on and on", long_item[:17]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    folder = tempfile.mkdtemp(prefix="items-")
    items = [(1, "the"), (2, "red fish"), (3, long_item), (4, "cat"), (5, "sat"), (6, "on")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(r["doc_id"] for r in decontamination.drop_leaks(spark, docs, folder).collect()) == [0, 3, 5]


def test_ids_equal_those_of_the_published_tokenizer():
    from tokenizers import Tokenizer

    published = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = [t for _, t in TEXTS if t] + ["".join(rng.choices(["a", "B", " ", "  ", "\n", "\t", "\u00a0", "é", "7", "'s", "!", "日"], k=30)) for _ in range(400)]
    # Invented texts that hold the special token's name, whole and cut short.
    texts += ["a b<|endoftext|> c", "<|endoftext|>", "a <|endoftext|><|endoftext|>\n b  ", "x<|endoftext|>'s <|endoftext| > <|endoftext", "it<|endoftext|>  \n  <|endoftext|> 7"]
    encoder = Encoder(read_vocabulary())
    for _ in range(2):
        assert [np.frombuffer(b, "<u2").tolist() for b in encoder.encode(texts)] == [published.encode(t, add_special_tokens=False).ids for t in texts]


def test_fills_are_the_closest_and_packing_loses_nothing(docs):
    rng = random.Random(5)
    for _ in range(60):
        lengths = Counter(rng.choices(range(1, 40), k=rng.randint(1, 7)))
        sums = {0}
        rest = lengths - Counter([max(lengths)])
        for n in rest.elements():
            sums |= {s + n for s in sums}
        best = max(max(lengths) + s for s in sums if max(lengths) + s <= 45)
        used = packing.closest_fill(lengths, 45)
        assert sum(n * k for n, k in used.items()) == best and not used - lengths
    pieces, places = defaultdict(list), defaultdict(list)
    encoder = Encoder(read_vocabulary())
    ids = {i: encoder.encode([t])[0] + b"\x01\x00" for i, t in TEXTS}
    for r in packing.pack_documents(docs, capacity=64).collect():
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        own = np.frombuffer(ids[r["doc_id"]], "<u2")[r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(own.astype("<u4").tobytes())
    for runs in [*pieces.values(), *places.values()]:
        runs.sort()
        assert [s for s, _ in runs] == [sum(n for _, n in runs[:k]) for k in range(len(runs))]
    assert {i: sum(n for _, n in runs) for i, runs in pieces.items()} == {i: len(b) // 2 for i, b in ids.items()}
    assert all(sum(n for _, n in runs) in (1, 2, 4, 8, 16, 32, 64) for runs in places.values())


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = quality.document_quality(spark, folder).collect()
    held = [r["predicted"] == labels[r["doc_id"]] for r in scored if r["held_out"] and r["doc_id"] in labels]
    assert len(held) > 50 and sum(held) / len(held) > 0.95
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for r in scored)


def test_token_shards_read_back_in_training_order(spark, docs):
    for size in (1, 2, 5, 1000, 4097):
        assert sorted(token_shards.permute(np.arange(size), size, "k").tolist()) == list(range(size))
    folder = tempfile.mkdtemp(prefix="shards-") + "/out"
    token_shards.write_shards(docs, folder, length=32, shards=4)
    rows = {r["slot"]: r for r in token_shards.read_shards(spark, folder, length=32).collect()}
    assert sorted(rows) == list(range(len(rows)))
    encoder = Encoder(read_vocabulary())
    ids = {i: np.frombuffer(encoder.encode([t])[0] + b"\x01\x00", "<u2").tolist() for i, t in TEXTS}
    # Every record, in the order of the files, must hold the parts of documents that the index names.
    pieces = defaultdict(list)
    for r in sorted(spark.read.parquet(f"{folder}/index").collect()):
        pieces[r["slot"]].append(r)
    files = sorted(os.path.join(folder, "shards", f) for f in os.listdir(f"{folder}/shards") if f.startswith("part-"))
    records = np.concatenate([np.fromfile(f, token_shards.record_layout(32)) for f in files])
    assert len(files) == 4 and len(records) == len(rows)
    found = defaultdict(list)
    for slot, record in enumerate(records):
        own = [x for r in pieces[slot] for x in ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]]
        assert record["ids"].tolist() == own + [0] * (32 - len(own)) and record["tokens"] == len(own) == rows[slot]["tokens"]
        assert [r["offset"] for r in pieces[slot]] == [sum(q["length"] for q in pieces[slot][:k]) for k in range(len(pieces[slot]))]
        for r in pieces[slot]:
            found[r["doc_id"]].append((r["start"], r["length"]))
    assert {i: sum(n for _, n in parts) for i, parts in found.items()} == {i: len(x) for i, x in ids.items()}
    # The order is that of the key, over exactly the sequences there are.
    numbered = {tuple(map(tuple, r["pieces"])): r["number"] for r in token_shards.cut_sequences(docs, length=32).collect()}
    order = token_shards.permute(np.arange(len(rows)), len(rows), "epoch-0")
    assert all(order[numbered[tuple((r["doc_id"], r["start"], r["length"]) for r in own)]] == slot for slot, own in pieces.items())


def test_shards_are_near_equal_and_numbered_without_gaps(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("hot").alias("source"), F.lit(None).cast("string").alias("lang"), (F.col("id") % 90 + 8).alias("size"))
    total = rows.agg(F.sum("size")).first()[0]
    placed = sharding.number_rows(sharding.kd_shards(rows, total / 7), "shard", "doc_id", slice_rows=500).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) < 0.02 * total / 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies(docs):
    groups = defaultdict(list)
    same = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in TEXTS}
    for i, t in same.items():
        groups[t].append(i)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {i: (min(groups[t]), len(groups[t]), i == min(groups[t])) for i, t in same.items()}


def test_copies_go_by_text_where_ids_are_reused(spark):
    rows = [(1, "a b"), (2, "a  b"), (2, "only here"), (3, "c d"), (3, "c\td"), (None, "a b"), (None, "e")]
    left = exact_dedup.drop_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert Counter((r["doc_id"], " ".join(words(r["text"]))) for r in left) == Counter([(1, "a b"), (2, "only here"), (3, "c d"), (None, "e")])


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert roots == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 130), 100)


@pytest.mark.parametrize(("n", "percent", "tree_size"), [(3, 90, 1 << 20), (2, 60, 300)])
def test_near_duplicates(docs, n, percent, tree_size):
    split = {i: words(lower(t or "")) for i, t in TEXTS}
    sets = {i: {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set() for i, w in split.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = jaccard_join.near_duplicates(docs, n=n, percent=percent, tree_size=tree_size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_odd_rows_and_empty_tables(spark, docs, odd):
    labels = spark.createDataFrame([(1, 1), (3, None)], "doc_id bigint, quality int")
    items = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    sized = lambda d: d.select("doc_id", "source", "lang", F.lit(9).alias("size"))
    for rows, n in ((odd, 6), (docs.limit(0), 0)):
        results = [
            substring_dedup.drop_repeated_passages(rows, window=2), line_dedup.drop_repeated_runs(rows, window=1),
            decontamination.search_index(decontamination.build_index(rows), items), quality.score_quality(rows, labels),
            packing.pack_documents(rows).where("start = 0"), sharding.kd_shards(sized(rows), 20), exact_dedup.exact_duplicates(rows), jaccard_join.near_duplicates(rows),
        ]
        assert [r.count() for r in results] == [n] * len(results)
        for _, stage in corpus_pipeline.STAGES[1:3]:
            assert stage(spark, rows, "").columns == rows.columns


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    kept = {r[0] for r in packed.select("doc_id").distinct().collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    digests = [hashlib.sha256(" ".join(words(texts[i])).encode()).digest() for i in kept]
    assert len(set(digests)) == len(digests) and len(kept) > 0.6 * len(texts)


def test_ids_stay_exact_beside_a_null(spark):
    ids = [(1 << 60) + 1, (1 << 60) + 3, None, 4]
    rows = spark.createDataFrame([(i, f"{k} b c d e f g") for k, i in enumerate(ids)], "doc_id bigint, text string").coalesce(1)
    labels = spark.createDataFrame([(4, 1)], "doc_id bigint, quality int")
    for result in (substring_dedup.drop_repeated_passages(rows, window=2), quality.score_quality(rows, labels), jaccard_join.near_duplicates(rows)):
        assert Counter(r["doc_id"] for r in result.collect()) == Counter(ids)


def test_phrases_never_reach_into_the_next_document(spark):
    docs = spark.createDataFrame([(1, "one two z"), (2, "three four")], "doc_id bigint, text string").coalesce(1)
    item = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    found = decontamination.search_index(decontamination.build_index(docs), item, slop=1).collect()
    assert {r["id"]: r["items"] for r in found} == {1: [], 2: []}


def test_other_texts_under_a_reused_id_stay(spark):
    words_of = lambda seed, n: " ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=n))
    first, other, leak = words_of(1, 80), words_of(2, 80), words_of(3, 40)
    # Id 2 and the null id each hold a near copy of the first text, or a leak, and a text of their own.
    rows = [(1, first), (2, f"{first} x"), (2, other), (3, leak), (3, words_of(4, 50)), (None, f"{first} y"), (None, words_of(5, 60))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = Counter(map(tuple, jaccard_join.drop_near_duplicates(spark, docs, "").collect()))
    assert left == Counter([rows[0], rows[2], rows[3], rows[4], rows[6]])
    folder = tempfile.mkdtemp(prefix="items-")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = Counter(map(tuple, decontamination.drop_leaks(spark, docs, folder).collect()))
    assert left == Counter(rows) - Counter([rows[3]])


def test_unrelated_small_sets_join_quickly():
    rng = random.Random(9)
    sets = sorted(sorted(rng.getrandbits(63) for _ in range(8)) for _ in range(16_000))
    near = sorted({*sets[5][:-1], 1 << 62})
    sets = sorted([*sets, near])
    began = time.process_time()
    first = jaccard_join.join_sets(sets, 70)
    assert time.process_time() - began < 20
    assert sum(i != k for i, k in enumerate(first)) == 1
