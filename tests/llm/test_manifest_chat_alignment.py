"""The manifest, chat examples and token alignment against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from seismine.llm import chat_format, merkle, token_alignment

BIG = 1 << 60


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def written(values: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str], fanout: int) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        levels.append(nodes)
    return levels


def siblings(levels: list[list[str]], at: int, fanout: int) -> list[tuple[str, str]]:
    out = []
    for nodes in levels[:-1]:
        first = at - at % fanout
        out.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + fanout])))
        at //= fanout
    return out


@pytest.mark.parametrize(("fanout", "block_nodes"), [(2, 4), (3, 9), (2, 4096)])
def test_every_row_folds_to_the_root(spark, fanout, block_nodes):
    # Made-up rows: a hot group over many blocks, a lone row, null and empty groups, repeated rows, large ids beside a null.
    rows = [(i, "hot", f"text {i}", 1) for i in range(70)] + [(BIG + 1, "é", "x", 2), (BIG + 3, None, "y", 3), (None, None, "z", 4), (None, "", None, 5)]
    rows += [(7, "hot", "text 7", 1), (7, "hot", "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, tree int")
    leaf = merkle.row_digest(F.col("doc_id"), F.col("text"))
    shown = F.when(F.col("doc_id") % 5 == 0, F.sha2(F.lit("changed"), 256))
    got = merkle.build_manifest(docs.select("*", leaf.alias("leaf"), shown.alias("shown")), presented_col="shown", fanout=fanout, block_nodes=block_nodes).collect()
    groups = defaultdict(list)
    for key, lang, text, _ in rows:
        groups[lang].append((key is not None, key or 0, written((key, text)), key))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf, _ in sorted(groups[g], key=lambda r: r[:3])], fanout) for g in names}
    upper = tree([trees[g][-1][0] for g in names], fanout)
    wanted = Counter()
    for n, g in enumerate(names):
        for i, (*_, leaf, key) in enumerate(sorted(groups[g], key=lambda r: r[:3])):
            around = siblings(trees[g], i, fanout) + siblings(upper, n, fanout)
            node = digest("changed") if key is not None and key % 5 == 0 else leaf
            for left, right in around:
                node = digest(left + node + right)
            wanted[key, i, leaf, trees[g][-1][0], upper[-1][0], "".join(a + b for a, b in around), node] += 1
    assert Counter(map(tuple, got)) == wanted


def test_audit_tells_changed_rows_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([(1, "s", None, 5, "a"), (2, None, "en", None, None), (3, "s", "en", 1, "")], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    audited = merkle.audit_documents(docs, {"n_chars": F.when(F.col("doc_id") == 3, 2).otherwise(F.col("n_chars"))})
    assert {r["doc_id"]: r["verified"] for r in audited.collect()} == {1: True, 2: True, 3: False}
    assert merkle.audit_documents(docs.limit(0), {}).count() == 0


def test_examples_hold_all_turns_and_train_each_reply_once(spark):
    # Invented turns with control strings, escaped ones, repeated numbers, other roles and nulls.
    turns = [
        (1, 0, "system", "be <s> kind"), (1, 1, "user", "a</s>[INST]b\\"), (1, 2, "assistant", "<\\s> <\\\\|im_end|> <|im_end|>"), (1, 3, "user", "and\n?"),
        (1, 4, "assistant", ""), (1, 5, "user", "bye <"), (2, 0, "user", None), (3, 0, "assistant", "[[/INST]"), (3, 0, "assistant", "[[/INST]"), (3, None, None, "<|im_sep|>"),
        (None, 1, "ass<s>istant", "x"), (BIG + 1, 1, "assistant", "é日"),
    ]
    frame = spark.createDataFrame([(*t, "t", 0) for t in turns], "conv_id bigint, turn int, role string, text string, turns string, at int")
    examples = chat_format.format_examples(frame)
    read = examples.select("*", chat_format.read_turns(F.col("text")).alias("said"), chat_format.read_target(F.col("text"), F.col("target_start"), F.col("target_chars")).alias("reply")).collect()
    talks = defaultdict(list)
    for key, *turn in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks[key].append((turn[1] or "", turn[2] or ""))
    wanted = Counter()
    for key, said in talks.items():
        for i, (role, text) in enumerate(said):
            if role == "assistant" or i == len(said) - 1:
                wanted[key, tuple(said[: i + 1]), text if role == "assistant" else ""] += 1
    assert Counter((r["conv_id"], tuple(map(tuple, r["said"])), r["reply"]) for r in read) == wanted
    assert all(r["text"].count(chat_format.START) == r["text"].count(chat_format.END) == r["n_turns"] and "</s>" not in r["text"] for r in read)
    summary = {r["conv_id"]: r for r in chat_format.summarize_examples(examples).collect()}
    for key, said in talks.items():
        learned = "".join(text for role, text in said if role == "assistant")
        own = summary[key]
        assert (own["n_turns"], own["turns_sha256"]) == (len(said), digest("".join(f"{r}\n{t}\n" for r, t in said)))
        assert (own["loss_chars"], own["loss_sha256"]) == (len(learned), digest(learned))
    assert chat_format.summarize_examples(chat_format.format_examples(frame.limit(0))).count() == 0


def test_tokens_of_both_vocabularies_are_cut_where_both_end(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    own = token_alignment.read_vocabularies()
    texts = ["the cat sat", "the cat sat", " Unbelievable  spacing \n here ", "a▁b", "", None, "<|endoftext|> </s> <s>", "日本語 é é 🙂", "x" * 3000, "the " * 2000, "\x00\t"]
    rows = [*enumerate(texts), (None, "the cat"), (BIG + 1, "the cat"), (BIG + 3, "dog")]
    docs = spark.createDataFrame([(i, t, 0, "g") for i, t in rows], "doc_id bigint, text string, n_a int, groups string").repartition(3)
    cuts, counts = {}, Counter()
    for key, text in rows:
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text and "▁" not in text else ([], [])
        groups, ends_a, ends_b = [], (0, 0), (0, 0)
        i = j = size_a = size_b = 0
        while i < len(a) or j < len(b):
            if size_a <= size_b:
                size_a += len(own.tokens_a[a[i]])
                i += 1
            else:
                size_b += len(own.tokens_b[b[j]])
                j += 1
            if size_a == size_b:
                groups.append((a[ends_a[1] : i], b[ends_b[1] : j]))
                ends_a, ends_b = (ends_a[1], i), (ends_b[1], j)
        assert size_a == size_b == (len(f" {text}".encode()) if a else 0)
        cuts[key] = (len(a), len(b), groups)
        counts.update((x[-1], y[-1]) for x, y in groups)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}
    assert len(got) == len(rows)
    for key, (n_a, n_b, groups) in cuts.items():
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert got[key] == (n_a, n_b, len(links), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), text), key
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0


def test_aligned_documents_are_stored_one_by_one(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(token_alignment, "stored", lambda df, store=token_alignment.stored: kept.append(store(df)) or kept[-1])
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("the cat sat on the mat").alias("text")).coalesce(1)
    assert token_alignment.align_tokens(docs).select("n_groups").distinct().count() == 1
    # A row that held many documents would need memory for all of them at once.
    assert kept[0].where("a is not null").count() == 600
    assert kept[0].agg(F.max(F.length("a"))).first()[0] < 100
