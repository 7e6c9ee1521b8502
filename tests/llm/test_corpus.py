"""Corpus operators against direct computations on small invented texts, odd rows included."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tunelink.llm import near_duplicates, tokens
from tunelink.llm.decontamination import find_benchmark_passages
from tunelink.llm.fingerprints import POINTS, add_fingerprint, likeness
from tunelink.llm.mixing import mix_sources, mixed_documents, word_count
from tunelink.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from tunelink.llm.personal_data import find_personal_data
from tunelink.llm.quality import judge_documents
from tunelink.llm.repeated_passages import WINDOW, remove_repeated_passages
from tunelink.llm.sharding import shard_documents
from tunelink.llm.tokens import PieceEncoder, tokenize_documents
from tunelink.llm.url_rules import judge_urls
from tunelink.llm.words import released

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keys string, size string"


def _texts() -> list[str | None]:
    """Random words, with copies, near copies, shared passages and odd texts."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=60))
    texts += [f"{' '.join(draw.choices(words, k=draw.randint(0, 40)))}\n{passage} {draw.choice(words)}" for _ in range(15)]
    base = draw.choices(words, k=200)
    for _ in range(40):
        copy = list(base)
        for _ in range(draw.randint(0, 8)):
            copy[draw.randrange(200)] = draw.choice(words)
        texts.append(" ".join(copy))
    return [*texts, texts[3], texts[3], texts[4].upper(), None, "", "   ", "one", "one", " two  words ", "x" * 5000, "ñ 😀 " * 40]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "k", "z") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicate_groups_equal_all_pairs(docs, rows, empty):
    sets = {r[0]: _shingles(r[1]) for r in rows}
    group = {i: i for i in sets}

    def top(i):
        return i if group[i] == i else top(group[i])

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, 85).collect()}
    assert found == {i: (len(sets[i]), top(i), top(i) == i) for i in sets}
    assert near_duplicate_groups(empty).count() == 0


def test_one_of_each_group_and_of_repeated_rows_stays(docs, rows):
    kept = without_near_duplicates(docs.union(docs.where("doc_id = 0")))
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) < len(rows) and 0 in ids


def test_repeated_passages_equal_window_search(docs, rows, empty):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first = {}
    for i, own in words.items():
        for k in range(len(own) - WINDOW + 1):
            first.setdefault(tuple(own[k:k + WINDOW]), i)
    expected = {}
    for i, own in words.items():
        gone = {p for k in range(len(own) - WINDOW + 1) if first[tuple(own[k:k + WINDOW])] < i for p in range(k, k + WINDOW)}
        expected[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs).collect()} == expected
    assert any(0 < removed < n for n, removed, _ in expected.values())
    odd = docs.union(docs.limit(5)).union(docs.selectExpr("null", "text", "lang", "source", "n_chars", "keys", "size"))
    assert remove_repeated_passages(odd).count() == 2 * len(rows) + 5
    assert remove_repeated_passages(empty).count() == 0


def test_token_files_give_back_the_ids(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["", " ", " a", "a ", "a  b\n c \n\n d\t", "<|endoftext|> x <|endoftext|>", "x  y　z  ", "it's  'll we'll 12 34", "\n"]
    with open(path, encoding="utf-8") as source:
        encoder = PieceEncoder(source.read())
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(odd)] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    start, expected = 0, []
    for r in rows:
        ids = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]
        expected.append((r[0], start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, tokenize_documents(docs, path).collect())) == expected
    assert tokenize_documents(empty, path).count() == 0


def test_words_are_encoded_once_whatever_follows_them():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as source:
        encoder = PieceEncoder(source.read())
    text = "a melody, melody. melody!\nmelody's melody12 melody\n\nmelody melody's\tend mélodie, mélodie"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode([text])] == [expected]
    assert sorted(p for p in encoder.pieces if p.startswith((" melody", " mélodie"))) == [" melody", " mélodie"]


def test_mix_reaches_targets_and_limits(docs, rows, empty):
    sized = docs.withColumn("size", word_count(F.col("text")))
    mixed = mix_sources(sized).toPandas()
    assert dict(zip(mixed.doc_id, mixed["size"])) == {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    assert (mixed.taken <= 3 * mixed["size"]).all()
    by = mixed.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert abs(by.target.sum() - mixed["size"].sum()) < 1e-6 and (by.target <= 3 * by["size"] + 1e-6).all()
    assert ((by.taken - by.target).abs() <= 32).all()
    texts = mixed_documents(docs)
    assert texts.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in texts.collect()) == mixed.taken.sum()
    assert mixed_documents(empty).count() == 0


def test_shards_are_even_and_gapless(docs, rows, empty):
    found = shard_documents(docs, 4).toPandas()
    assert len(found) == len(rows)
    assert dict(zip(found.doc_id, found.text_crc32)) == {r[0]: zlib.crc32((r[1] or "").encode()) for r in rows}
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    assert all(sorted(group.slot) == list(range(len(group))) for _, group in found.groupby("shard"))
    assert shard_documents(empty, 4).count() == 0


def _order_minhash(text):
    """The fingerprint by its definition, each function ranking all k-mers anew."""
    def mixed(*values):
        seed = 42
        for x in values:
            seed = xxhash.xxh64_intdigest(x.encode() if isinstance(x, str) else (x % 2**64).to_bytes(8, "little"), seed)
        return seed - (seed >> 63 << 64)

    def upper(x):  # the bits that are kept of a hash, as a signed number
        return (x % 2**33) - (x >> 32 & 1) * 2**33

    words = [mixed(w) for w in re.split("[ ]|(?<=.)(?=[\u3040-\u30ff\u4e00-\u9fff])", text or "")]
    seen, kmers = Counter(), []
    for place in range(len(words)):
        kmer = upper(mixed(*words[place: place + 3]))
        kmers.append((upper(mixed(kmer, seen[kmer])) if seen[kmer] else kmer, place))
        seen[kmer] += 1
    prints = []
    for point in POINTS:
        first = sorted(kmers, key=lambda k: ((k[0] << 31) + k[1] - point) % 2**64)
        pair = sorted([first[0], first[1 % len(first)]], key=lambda k: k[1])
        prints.append(mixed(*(k[0] for k in pair)) % 2**32)
    return prints


def test_fingerprints_equal_their_definition(spark, rows):
    texts = [r[1] for r in rows if len(r[1] or "") < 4000] + ["私は学生です 私は学生です", "a a a a a", "ab " * 300]
    frame = spark.createDataFrame([(t, "kept") for t in texts], "text string, _kmer string")
    assert [(r["print"], r["_kmer"]) for r in add_fingerprint(frame, "text", "print").collect()] == [(_order_minhash(t), "kept") for t in texts]


def test_fingerprints_change_little_at_any_length(spark):
    words = " ".join(f"w{i}" for i in range(400))
    pairs = [(words[:n], words[: n - 1] + "-") for n in (120, 199, 200, 201, 202, 1500)] + [(words[:200], words[:201])]
    prints = add_fingerprint(add_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "print_a"), "b", "print_b")
    assert prints.agg(F.min(likeness("print_a", "print_b"))).first()[0] > 0.6


def test_fingerprints_of_texts_that_share_only_a_repeated_word(spark):
    draw = random.Random(3)

    def text(word):
        return " ".join([*("".join(draw.choices("abcdef", k=6)) for _ in range(100)), *[word] * 42])

    pairs = spark.createDataFrame([(text(f"again{i}"), text(f"again{i}")) for i in range(300)], "a string, b string")
    prints = add_fingerprint(add_fingerprint(pairs, "a", "print_a"), "b", "print_b")
    assert prints.agg(F.max(likeness("print_a", "print_b"))).first()[0] < 0.5


def test_personal_data_in_fixed_formats_and_by_context(spark, empty):
    # All addresses and numbers here are made up for the test.
    texts = ["write a@b.example.c.d@e.example now", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111-1111 1111", "4111 1111-1111 1112",
             "call +1 (234) 567-8901) or +12 3", None, "", "7 " * 3000, "1" * 20000]
    texts += [f"please write to user{i}@mail.example thanks" for i in range(12)] + ["please write to someone(at)mail12345 thanks"]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0].base_spans == "email:6:21" and found[1].base_spans == "ip:0:7,ip:8:15"
    assert found[2].base_spans == "card:0:19" and found[3].base_spans == "" and found[4].base_spans == "phone:5:22"
    assert found[5].base_spans == found[6].base_spans == ""
    assert found[21].n_email == 0 and found[21].spans == "email:16:36"
    assert find_personal_data(empty).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                   ("net", "/e", "block")], "host string, path string, verdict string")
    cases = {"http://example.com/en/1?x=/": ("example.com/en/", "block"), "https://WWW.Example.com/en/": ("www.example.com/en/", "allow"),
             "http://a.b.com": (None, "allow"), "http://a.b.com/": ("com/", "allow"), "http://x.net/es/1#a": ("net/e", "block"),
             "http://xnet/es": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)] * 2, "page_id long, url string, host string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(cases) and all((r.rule, r.verdict) == cases[r.url] for r in found)
    assert {(r.host, r.path) for r in found if r.url in (None, "", "no address")} == {("", "")}
    assert judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0


def test_benchmark_passages(spark, docs, rows, empty):
    draw = random.Random(1)
    items = [" ".join("".join(draw.choices("klmnop", k=5)) for _ in range(n)) for n in (12, 30, 50, 3)]
    planted = [(1000 + i, f"{rows[i][1]} {item.upper()}\n{rows[i + 9][1]}") for i, item in enumerate(items)]
    planted.append((2000, items[2].replace(items[2].split()[1], "changed")))
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = find_benchmark_passages(docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string")), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1000, 0), (1001, 1), (1002, 2), (2000, 2)}
    assert find_benchmark_passages(empty, benchmark).count() == 0


def test_long_benchmark_item_with_inserted_words(spark):
    draw = random.Random(2)
    item = ["".join(draw.choices("klmnop", k=6)) for _ in range(200)]
    passage = [w for i, word in enumerate(item) for w in ([f"new{i}", word] if i in (40, 80, 120, 160) else [word])]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(["before", *passage, "after"]))], "doc_id long, text string")
    assert [r.item_id for r in find_benchmark_passages(docs, benchmark).collect()] == [1]


def test_benchmark_items_that_lack_their_first_words(spark):
    draw = random.Random(4)
    items = [["".join(draw.choices("klmnop", k=7)) for _ in range(59)] for _ in range(300)]
    before = [["".join(draw.choices("abcdef", k=7)) for _ in range(9)] for _ in items]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(b + x[6:])) for i, (b, x) in enumerate(zip(before, items))], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, benchmark).collect()} == {(i, i) for i in range(300)}


def test_quality_on_held_out_documents(spark, data_root, docs, empty):
    stored, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_documents(stored, labels.where("doc_id % 4 <> 0")).select("doc_id", "kept")
    shares = judged.join(labels.where("doc_id % 4 = 0"), "doc_id").groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = {(q, t): share for q, t, share in shares}
    assert kept[1, 0] > 0.98 and kept[0, 0] < 0.1 and kept[1, 1] < 0.1
    foreign = judged.join(labels.where("doc_id % 4 = 0 and toxic = 1"), "doc_id").join(stored.where("lang <> 'en'").select("doc_id"), "doc_id")
    assert foreign.where("kept").count() < 0.2 * foreign.count()
    assert judge_documents(docs, labels.limit(0)).where("kept").count() == docs.count()
    assert judge_documents(empty, labels).count() == 0


def test_parities_never_differ_in_more_cells_than_the_sets_differ_in_shingles():
    draw = np.random.default_rng(5)
    common = draw.integers(0, 1 << 63, 900, dtype=np.uint64)
    sets = [np.unique(np.concatenate((common[: draw.integers(1, 900)], draw.integers(0, 1 << 63, draw.integers(0, 60), dtype=np.uint64))))
            for _ in range(40)]
    odd = near_duplicates._parities(sets).reshape(len(sets), -1)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            cells = sum(int(x).bit_count() for x in (odd[i] ^ odd[j]).view(np.uint64))
            assert cells <= len(np.setxor1d(a, b))


def test_mix_of_a_tiny_corpus_and_clashing_columns(spark):
    rows = [(1, "a b c d", "x", 10, "w", 0.5, 3, "u"), (2, "e f g h", "y", 20, "v", 1.5, 4, "t"), (2, "e f g h", "y", 20, "v", 1.5, 4, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, words string, target double, block int, upto string")
    mixed = mixed_documents(docs, weights=(1, 1))
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert {(r.doc_id, *r[2:]) for r in found} == {(r[0], *r[2:]) for r in rows}
    assert sum(len(r.text.split()) for r in found if r.source == "x") == sum(len(r.text.split()) for r in found if r.source == "y") == 6
    taken = mix_sources(docs.withColumn("size", F.lit(4).cast("long")), weights=(1, 1)).select("words", "block", "upto", "target", "taken").collect()
    assert {(r.words, r.block, r.upto, r.target) for r in taken} == {("w", 3, "u", 6.0), ("v", 4, "t", 6.0)} and sum(r.taken for r in taken) == 12


def test_quality_keeps_clashing_columns(spark):
    rows = [(i, ("good words here " if i % 2 else "bad junk there ") * 5, "s", "en", i, "h", -i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shift int, host string, good int")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    found = judge_documents(docs, labels).select(*docs.columns, "kept").collect()
    assert sorted(tuple(r)[:-1] for r in found) == rows and all(r.kept == (r.doc_id % 2 == 1) for r in found)


def test_quality_sends_each_text_to_one_python_worker(spark):
    # Made-up texts: ten good ones, and ten that share two words no other text has.
    docs = spark.createDataFrame([(i, f"plain words {i}" + " foul fouler" * (i % 2), "s", "en") for i in range(20)],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(20)], "doc_id long, quality int, toxic int")
    kept = judge_documents(docs, labels).where("kept").select("doc_id", "text")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {row.doc_id for row in kept.collect()} == set(range(0, 20, 2))


def _resident_mb() -> float:
    with open("/proc/self/statm", encoding="ascii") as sizes:
        return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_batch_leaves_no_freed_memory_in_its_worker():
    batches = released(iter([pa.record_batch({"x": [1]})]))
    next(batches)
    taken = [b"x" * (2000 + i % 2) for i in range(100_000)]
    last = taken[-1]  # what lives on above freed memory keeps the C library from returning it by itself
    before = _resident_mb()
    del taken
    assert next(batches, None) is None
    freed = before - _resident_mb()
    assert len(last) == 2001 and freed > 150


def test_few_encoded_pieces_are_remembered_between_tasks(monkeypatch, tmp_path):
    class Task:
        get = classmethod(lambda cls: cls)
        partitionId = taskAttemptId = staticmethod(lambda: 0)

    monkeypatch.setattr(tokens, "TaskContext", Task)
    monkeypatch.setattr(tokens, "KEPT_PIECES", 10)
    monkeypatch.setattr(tokens, "_encoders", {})
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as source:
        tokenizer = source.read()
    batch = pa.record_batch({"doc_id": [1], "text": [" ".join(f"word{i}" for i in range(100))]})
    counts = [[n for out in tokens._write_partition(iter([batch]), str(tmp_path / name), tokenizer, 0) for n in out["n_tokens"].to_pylist()]
              for name in ("first", "second")]
    assert counts[0] == counts[1] and counts[0][0] > 100
    assert [len(encoder.pieces) for encoder in tokens._encoders.values()] == [10]
