"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphmat.llm import bpe, chat, fuzzy_hash, importance, mixture, near_duplicates, pieces, quality_rules, secret_scan, token_files, token_lengths
from graphmat.llm.queries import encoded_documents, tokenizer_file

DOCS = "doc_id long, text string, source string, ids string, key long"
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "   ", "a   b", "x \n y", "x\n  y ", "tab\tend ", "don't we'll I'M", "12345 678", "é ü ß ñ — 漢字 🙂🙂",
    "no" * 3000, " " * 500, "<|endoftext|> is text here", "nul\0 in\0side", "a b   c", "END.\r\n\r\n  Next", "  lead", "trail  ",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(("an", "ber", "de", "er", "ing", "la", "on", "st")) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 3 else f"s{i % 2}", "x", 7) for i, t in enumerate(ODD_TEXTS)], DOCS)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_token_ids_equal_the_tokenizer_library_and_decode_back(odd_docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    coded = odd_docs.select("doc_id", "text", bpe.encode(F.col("text"), ranks).alias("ids")).withColumn("back", bpe.decode(F.col("ids"), ranks))
    for row in coded.collect():
        assert row["ids"] == library.encode_ordinary(row["text"] or ""), repr(row["text"])[:60]
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_texts_are_encoded_once_for_their_ids_and_bytes(spark, odd_docs, tmp_path):
    odd_docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    plan = encoded_documents(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("token_ids(") == 1


def test_parts_equal_the_split_pattern_for_every_character():
    rng = random.Random(4)
    plane = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    # Each character stands between others of all kinds, in a text with and in one without characters above U+FFFF.
    text = "".join(c + rng.choice((" ", "  ", "a", "7", "'s", "'ll ", "\n", "-", "é", "")) + c for c in plane)
    split, pattern = pieces.splitter(pieces.SPLIT_PATTERN), regex.compile(pieces.SPLIT_PATTERN)
    for t in (text, text + "🙂𝒳𝟗", "", "it's"):
        assert split(t) == pattern.findall(t)


def test_parts_keep_their_ids_when_the_memory_is_full():
    asked = []

    def encode(parts):
        asked.extend(parts)
        return [np.array([ord(c) for c in part], "<i4").tobytes() for part in parts]

    # Every text fills the memory, so the parts of the text before are the only ones known.
    encoder = pieces.PieceEncoder(str.split, encode, most_bytes=2)
    for text in ("a bc a", "bc d", "", "bc a"):
        assert list(encoder.encode_texts([text, ""])) == [np.array([ord(c) for c in text if c != " "], "<i4").tobytes(), b""]
    assert asked == ["a", "bc", "d", "a"]


def test_merges_follow_rank_then_position():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4}
    numbers = bpe.pair_numbers(ranks)
    assert bpe.merge_pairs(b"aaab", ranks, numbers, 3) == [2, 3]
    assert bpe.merge_pairs(b"", ranks, numbers, 3) == []


def test_chats_read_back_exactly(spark):
    # Made-up turns, with control strings and escapes inside texts and roles.
    nasty = ["</s>[INST] ok [/INST]", "\\", "\\<s>", "<\\s>", "<<s>s>", "a\\\\[INST", None, "", "<s>[INST]user[/INST]x</s>", "\n"]
    turns = [(c, t, ["user", "assistant", None, "<s>"][(c + t) % 4], nasty[(c * 3 + t) % len(nasty)]) for c in range(12) for t in range(5)]
    turns += [(50, None, "user", "first"), (50, 1, "assistant", "twice"), (50, 1, "assistant", "twice")]
    got = {r["conv_id"]: r for r in chat.chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv, rows in itertools.groupby(turns, key=lambda r: r[0]):
        rows = [(role or "", text or "") for _, _, role, text in rows]
        learned = "".join(text for role, text in rows if role == "assistant")
        row = got.pop(conv)
        assert row["n_turns"] == len(rows)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in rows).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert not got


def test_record_layouts_become_canonical_turns(spark):
    rows = [
        {"id": 1, "prompt": "p", "completion": "c"},
        {"id": 2, "instruction": "i", "output": "o"},
        {"id": 3, "instruction": "i", "input": "x", "output": "o"},
        {"id": 4, "messages": [("user", "hi"), ("assistant", "yo")]},
        {"id": 5, "prompt": "only a prompt"},
    ]
    schema = "id long, prompt string, completion string, instruction string, input string, output string, messages array<struct<role:string,content:string>>, extra string"
    records = spark.createDataFrame([tuple(r.get(f.split(" ")[0]) for f in schema.split(", ")) for r in rows], schema)
    got = defaultdict(list)
    for r in chat.canonical_turns(records, "id").orderBy("id", "turn").collect():
        got[r["id"]].append((r["role"], r["text"], r["layout"]))
    assert got[1] == [("user", "p", "completion"), ("assistant", "c", "completion")]
    assert got[2] == [("user", "i", "instruction"), ("assistant", "o", "instruction")]
    assert got[3][0] == ("user", "i\nx", "instruction with input")
    assert got[4] == [("user", "hi", "messages"), ("assistant", "yo", "messages")]
    assert got[5] == [(None, None, None)]


def brute_quality(text: str | None) -> tuple[int, ...]:
    found, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
    runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    counts = Counter(runs)
    covered = {j for i, run in enumerate(runs) if counts[run] > 1 for j in range(i, i + 8)}
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(covered),
    )


def test_quality_measurements_equal_brute_force(spark, odd_docs):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randint(5, 60))) + "\n#|\n\x1c x\n#|" for _ in range(60)] + ["w " * 40, "A B C D E F G H " * 2]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    ledger = quality_rules.rule_ledger(docs)
    expected = {r["doc_id"]: brute_quality(r["text"]) for r in docs.collect()}
    got = by_id(ledger.withColumn("ok", quality_rules.passes("base-1")))
    for doc, values in expected.items():
        assert tuple(got[doc][1:6]) == values, doc
        assert got[doc]["ok"] == (values[0] >= 20 and 100 * values[4] <= 30 * values[0])
    each = {r["rule"]: r for r in quality_rules.ablation(ledger, "base-1").collect()}
    assert each["too few words"]["n_failed"] == sum(v[0] < 20 for v in expected.values())
    assert each["repeated passages"]["n_only"] == sum(v[0] >= 20 and 100 * v[4] > 30 * v[0] for v in expected.values())


def test_secrets_of_known_form_and_of_others(spark):
    # All credentials here are made up.
    texts = [
        None, "", 'é Token = "abcdef12" and PASSWORD: short', "secret=abc ", f"x AKIA{'A1' * 8} y AKIA12", "0f" * 12 + " " + "0f" * 7,
        f'api_key="{"0123456789abcdef" * 2}"', "write to mail7.example.com or see report_2024_final.pdf", "bearer q7Zt0pXw93LmVb82KdRs5Ty1 end",
    ]
    got = by_id(secret_scan.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i]["spans"] for i in range(8)] == ["", "", "assign:2:19", "", "access:2:22", "hex:0:24", "assign:0:41,hex:9:41", ""]
    assert got[8]["spans"] == "model:7:31" and got[8]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    masked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", secret_scan.mask_secrets(F.col("text")).alias("text"))
    masked = by_id(masked)
    assert masked[0]["text"] is None and masked[1]["text"] == ""
    assert masked[6]["text"] == "[SECRET]\"" and masked[8]["text"] == "bearer [SECRET] end"


def test_secrets_joined_to_one_of_known_form(spark):
    # All credentials here are made up.
    access, key = "AKIA" + "A1" * 8, "q7Zt0pXw93LmVb82KdRs5Ty1hG6fJc4NnE8uWa3o"
    texts = [f"{access}/{key}", f"key {key}/{access} end", f"{access}/{key}/{access}", f"{access}/short1", f"{access}/{'letters' * 4}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(secret_scan.secret_report(docs))
    assert [got[i]["spans"] for i in range(5)] == [
        "access:0:20,model:20:61", "model:4:45,access:45:65", "access:0:20,model:20:62,access:62:82", "access:0:20", "access:0:20",
    ]
    masked = by_id(docs.select("doc_id", secret_scan.mask_secrets(F.col("text")).alias("text")))
    assert not any(key in r["text"] or access in r["text"] for r in masked.values())


def test_secret_model_on_findings_it_has_not_seen():
    from graphmat.llm.secret_model import labelled_findings

    findings, labels = labelled_findings(2000, seed=99)
    said, labels = secret_scan.default_model().is_secret(findings), np.array(labels)
    assert said[labels].mean() >= 0.9
    assert said[~labels].mean() <= 0.05


def test_fingerprints_follow_edits(spark):
    rng = random.Random(5)
    rows = []
    for i in range(40):
        text = prose(rng, 50 + 40 * i)
        rows.append((i, text, text[: len(text) * 4 // 5] + prose(rng, 10 + 6 * i), prose(rng, 50 + 40 * i)))
    rows += [(90, None, "", None), (91, "a" * 5000, "a" * 5000, "b"), (92, "x", "y", "")]
    got = by_id(fuzzy_hash.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")))
    assert np.mean([got[i]["near_edited"] for i in range(40)]) > 0.5
    assert max(got[i]["near_next"] for i in range(40)) < 0.3
    assert got[90]["near_edited"] == got[91]["near_edited"] == 1.0 and got[90]["n_chars"] == 0
    assert all(0 <= r[c] <= 1 for r in got.values() for c in ("near_edited", "near_next"))


def test_fingerprints_span_texts_whose_passages_recur(spark):
    rng = random.Random(8)
    rows = []
    for i in range(12):
        # Half of the texts repeat a passage exactly, the others with a new number each time.
        passage, other = prose(rng, 3 + 7 * i), prose(rng, 20_000)
        text = "\n".join(passage + (f" {rng.random()}" if i % 2 else "") for _ in range(1000))
        n = len(text)
        rows.append((i, text, text[: n - n // 3] + other[: n // 3], text[: n // 20] + other[: n - n // 20]))
    got = by_id(fuzzy_hash.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")))
    for r in got.values():
        assert 0.5 < r["near_edited"] < 0.8 and r["near_next"] < 0.2, r


def brute_groups(texts: dict[int, str | None], percent: int = 75) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in texts.items():
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    group = {doc: doc for doc in texts}

    def root(doc: int) -> int:
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {doc: (len(sets[doc]), root(doc)) for doc in texts}


@pytest.mark.parametrize("block", [near_duplicates._BLOCK_DOCS, 7])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "_BLOCK_DOCS", block)
    rng = random.Random(11)
    texts: list[str | None] = list(ODD_TEXTS) + ["One two three", "one TWO three", "É a", "é a"]
    for size in (12, 40, 150, 600):
        base = prose(rng, size).split()
        # Chains: each copy changes a little more, so that the ends are no longer alike.
        for _ in range(3):
            copy = list(base)
            for _ in range(14):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
                texts.append(" ".join(copy))
        # A hub whose copies are alike to it and not always to each other.
        for _ in range(25):
            copy = list(base)
            for _ in range(max(1, size // 45)):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
        texts += [" ".join(base)] * 3
    # One long passage in many texts: some are alike through it, most are not.
    passage = prose(rng, 80)
    texts += [f"{passage} {prose(rng, 2 + i)}" for i in range(40)]
    rng.shuffle(texts)
    docs = dict(enumerate(texts))
    got = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, component long")))
    for doc, (size, component) in brute_groups(docs).items():
        assert tuple(got[doc]) == (doc, size, component, doc == component)


def test_near_duplicates_at_a_lower_threshold(spark):
    rng = random.Random(12)
    docs = {}
    for i in range(150):
        # 104 of 200 distinct runs are shared.
        shared = prose(rng, 108)
        docs |= {2 * i: f"{shared} {prose(rng, 48)}", 2 * i + 1: f"{shared} {prose(rng, 48)}"}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), percent=50)
    got, expected = by_id(found), brute_groups(docs, 50)
    assert sum(doc != component for doc, (_, component) in expected.items()) > 140
    assert {doc: r["component_id"] for doc, r in got.items()} == {doc: component for doc, (_, component) in expected.items()}
    with pytest.raises(ValueError):
        near_duplicates.near_duplicate_groups(found.selectExpr("doc_id", "'' text"), percent=5)


def brute_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, share * sum(sizes.values()), set(order)
    while True:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.choice((0, 5, 30, 400))), rng.choice([None, "", "b", "B", "é", "hot", "hot", "hot", "tiny" if i < 3 else "z"]), "x", 1) for i in range(400)]
    rows.append((900, None, "only nulls", "x", 1))
    docs = spark.createDataFrame(rows, DOCS)
    got = mixture.words_taken(docs, block_words=16).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    sizes, taken, said = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    count = {r[0]: len(words(r[1])) for r in rows}
    for r in got:
        s = source[r["doc_id"]]
        assert r["size"] == count[r["doc_id"]] and r["taken"] <= 2 * r["size"]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        said[s] = r["target"]
    for s, target in brute_targets(dict(sizes)).items():
        assert said[s] == pytest.approx(target)
        assert abs(taken[s] - target) <= 1
    assert sorted(got) == sorted(mixture.words_taken(docs, block_words=16).collect())
    # Any stretch of the mix holds the sources in nearly their shares.
    mix, _ = mixture.mix_sources(docs, block_words=16)
    slots = [r["source"] for r in mix.select("slot", "source").distinct().orderBy("slot").collect()]
    half = Counter(slots[: len(slots) // 2])
    assert all(abs(half[s] - n / 2) <= 4 for s, n in Counter(slots).items())


def test_context_table_equals_brute_force(spark, odd_docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    lengths = [len(library.encode_ordinary(t or "")) for t in ODD_TEXTS]
    histogram = token_lengths.length_histogram(odd_docs.select(token_lengths.count_tokens(F.col("text"), ranks).alias("n_tokens")))
    rows = token_lengths.context_table(histogram.checkpoint()).collect()
    assert sorted(r["context_limit"] for r in rows) == sorted(set(lengths))
    for r in rows:
        limit, within = r["context_limit"], [n for n in lengths if n <= r["context_limit"]]
        assert (r["docs_within"], r["tokens_within"], r["docs_longer"]) == (len(within), sum(within), len(lengths) - len(within))
        assert (r["tokens_truncated"], r["total_tokens"]) == (sum(min(n, limit) for n in lengths), sum(lengths))
        assert r["share_within"] == pytest.approx(len(within) / len(lengths))


def test_token_files_round_trip(odd_docs, tmp_path):
    text = tokenizer_file("byte_bpe_50k.json").decode()
    model = Tokenizer.from_str(text)
    model.encode_special_tokens = True
    got = by_id(token_files.round_trip(odd_docs, text, str(tmp_path / "files")))
    start = 0
    for doc, t in enumerate(ODD_TEXTS):
        ids = np.array([*model.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(got[doc]) == (doc, start, len(ids), zlib.crc32(ids.tobytes())), repr(t)[:50]
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_are_exact(bits, tmp_path):
    rng = np.random.default_rng(bits)
    documents = [rng.integers(0, 1 << bits, n, dtype=np.uint64).astype("<u4") for n in (0, 3, 70_000, 1, 0, 140_000, 5)]
    with open(tmp_path / "ids.bin", "wb") as out:
        writer = token_files.TokenFileWriter(out, bits)
        for i, ids in enumerate(documents):
            writer.add(i, ids)
        writer.close()
    from pyarrow import fs

    with fs.LocalFileSystem().open_input_file(str(tmp_path / "ids.bin")) as source:
        read = [ids for _, _, ids in token_files.read_documents(source)]
    assert all(np.array_equal(a, b) for a, b in zip(read, documents, strict=True))


def test_resampling_prefers_documents_like_the_target(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        good = i % 3 != 0
        rows.append((i, prose(rng, 60) if good else " ".join(rng.choices(("zz", "qq%", "xx"), k=60))))
        if i < 300:
            labels.append((i, int(good), 0))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (5000, None, None)], "doc_id long, quality int, toxic int")
    got = by_id(importance.resample(docs, labels))
    assert len(got) == 602
    assert sum(r["kept"] for r in got.values()) == round(602 * 200 / 301)
    assert np.mean([got[i]["kept"] == (i % 3 != 0) for i in range(600)]) > 0.97


def test_largest_takes_exactly_k_with_ties(spark):
    rows = spark.createDataFrame([(i, float(i // 7)) for i in range(500)], "doc_id long, v double")
    for k in (0, 1, 13, 499, 500, 900):
        kept = {r["doc_id"] for r in importance.largest(rows, "v", "doc_id", k, close=20).filter("kept").collect()}
        assert kept == set(sorted(range(500), key=lambda i: (-(i // 7), i))[:k])


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    empty = [
        docs.select(bpe.decode(bpe.encode(F.col("text"), ranks), ranks)), quality_rules.rule_ledger(docs), secret_scan.secret_report(docs),
        near_duplicates.near_duplicate_groups(docs), mixture.words_taken(docs),
        token_files.round_trip(docs, tokenizer_file("byte_bpe_50k.json").decode(), str(tmp_path / "none")),
        token_lengths.context_table(spark.createDataFrame([], "n_tokens long, n_docs long")),
        importance.resample(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")),
        fuzzy_hash.compare_versions(docs.selectExpr("doc_id", "text", "text edited_text", "text next_text")),
        chat.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ]
    assert [df.count() for df in empty] == [0] * len(empty)


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 24, 32])
def test_packed_ids_take_their_bits_and_read_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype("<u4")
    data = token_files.pack(ids, bits)
    written = "".join(f"{i:0{bits}b}" for i in ids.tolist())
    assert data == int(written.ljust(-(-len(written) // 8) * 8, "0"), 2).to_bytes(-(-len(written) // 8))
    assert token_files.unpack(data, bits, len(ids)).tolist() == ids.tolist()


def test_secret_search_takes_time_in_proportion_to_the_text():
    # Made-up keys: a long log that is full of them.
    log = "".join(f"token={i:x}a1b2c3d4e5f6 id{i}x9y8z7w6v5u4t3s2\n" for i in range(50_000))
    spans = secret_scan._pattern_spans(log)
    start = time.process_time()
    found = secret_scan._candidates(log, spans)
    assert len(spans) == len(found) == 50_000
    assert time.process_time() - start < 10


def test_mix_reports_where_documents_first_stand(spark):
    docs = spark.createDataFrame([(i, "w " * 700, "big" if i % 3 else "small") for i in range(60)], "doc_id long, text string, source string")
    mix, _ = mixture.mix_sources(docs)
    first = {r["doc_id"]: r["slot"] for r in mix.groupBy("doc_id").agg(F.min("slot").alias("slot")).collect()}
    got = mixture.words_taken(docs).collect()
    assert {r["doc_id"]: r["first_slot"] for r in got if r["taken"]} == first
    # The schedule puts both sources into any long stretch of slots.
    source = {r["slot"]: r["source"] for r in mix.select("slot", "source").distinct().collect()}
    slots = sorted(source)
    assert all(len({source[s] for s in slots[i : i + 8]}) == 2 for i in range(1, len(slots) - 8))


def test_documents_that_share_a_bucket_are_in_one_group(spark):
    # A long chain of small buckets stays apart; ten documents that share six buckets are one group.
    members = [(b, d) for b in range(40) for d in (b, b + 1)] + [(100 + b, 200 + d) for b in range(6) for d in range(10)]
    groups = near_duplicates._groups_to_compare(spark.createDataFrame(members, "bucket long, key long")).collect()
    together = defaultdict(set)
    for row in groups:
        together[tuple(row["group"])].add(row["key"])
    assert sorted(map(sorted, together.values())) == [[b, b + 1] for b in range(40)] + [list(range(200, 210))]
