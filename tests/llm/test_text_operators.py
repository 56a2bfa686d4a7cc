"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import collections
import glob
import hashlib
import os
import random
import re
import tempfile
import time
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from roadfeed.llm import bpe, chat, digest_index, jaccard, licenses, packing, passages, quality, repeats, tables, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORDS.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, copies, near copies, shared passages, one very long text, repeated rows."""
    draw = random.Random(7)
    names = [f"w{i}" for i in range(800)] + ["the", "of", "Über", "naïve", "日本"]
    some = lambda n: [draw.choice(names) for _ in range(n)]
    base, passage = some(160), some(60)
    rows = ["", None, " \n\t ", "one", "one two", "One two", "a<|endoftext|>b  c", " ".join(some(9000)), "x" * 3000]
    rows += [" ".join(base), "  ".join(base), "\n".join(base)]
    for changes in range(40):
        near = list(base)
        for _ in range(changes % 9):
            near[draw.randrange(160)] = draw.choice(names)
        rows.append(" ".join(near))
    rows += [" ".join(some(30) + passage[: 45 + k] + some(30)) for k in range(15)]
    rows += ["x" * 700 + "\0y", "\0" * 120, "z" + "\0" * 90]
    return [(i * 7 % 101, text) for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    made = [(i, text, "en", "made-up", len(text or ""), "clash", 1) for i, text in texts]
    return spark.createDataFrame(made, SCHEMA).repartition(3).cache()


def test_quality_counts(docs, texts):
    found = {r["doc_id"]: r["quality"] for r in quality.judge(docs).collect()}
    for i, text in texts:
        all_words = words(text)
        windows = list(zip(all_words, all_words[1:], all_words[2:]))
        often = collections.Counter(windows)
        covered = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        expected = (len(all_words), sum(map(len, all_words)), len(lines) - len(set(lines)), len(covered))
        q = found[i]
        assert (q["n_words"], q["word_chars"], q["n_dup_lines"], q["n_repeat_words"]) == expected


def test_exact_copies_and_second_batch(docs, texts):
    index = digest_index.new_index(docs)
    kept = digest_index.without_copies(docs.unionByName(docs), index, "first")
    assert kept.columns == docs.columns
    groups = collections.defaultdict(list)
    for i, text in texts:
        groups["".join(words(text))].append((-len(text or ""), i))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(group)[1] for group in groups.values())
    assert digest_index.without_copies(docs, index, "second").count() == 0


@pytest.mark.parametrize(("n", "similarity"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_near_duplicates(docs, texts, n, similarity):
    def grams(text):
        all_words = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(all_words[k : k + n]) for k in range(max(1, len(all_words) - n + 1))} if all_words else set()

    sets = {i: grams(text) for i, text in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if both and both >= similarity * either and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = jaccard.near_duplicates(docs, n, similarity).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("unit", ["words", "bytes", "bytes of frequent grams"])
def test_repeated_passages(docs, texts, unit):
    cut = lambda text: words(text) if unit == "words" else list((text or "").encode())
    if unit == "words":
        without = passages.without_repeated_passages(docs)
    else:
        without = repeats.without_repeats(docs, crowded=20_000 if unit == "bytes" else 3)
    found = {r["row"]["doc_id"]: r["cut"] for r in without.collect()}
    seen = set()
    for i, text in sorted(texts, key=lambda x: x[0]):
        parts = cut(text)
        windows = [tuple(parts[k : k + 50]) for k in range(len(parts) - 49)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        rest = [part for k, part in enumerate(parts) if k not in gone]
        spans = sum(k - 1 not in gone for k in gone)
        size = "n_words" if unit == "words" else "n_bytes"
        assert (found[i][size], found[i]["n_removed"], found[i]["n_spans"]) == (len(parts), len(gone), spans)
        assert (words(found[i]["text"]) if unit == "words" else list(found[i]["text"] or b"")) == rest


def test_maximal_repeats_of_a_suffix_array():
    text = b"xabcyabcxabc-bc"
    data = np.frombuffer(text, np.uint8)
    order, common = repeats.suffix_array(data, np.arange(len(text)), np.full(len(text), len(text)))
    assert [text[k:] for k in order] == sorted(text[k:] for k in range(len(text)))
    left = [int(text[k - 1]) if k else -1 for k in order]
    groups = {text[order[a] :][:n].decode(): sorted(order[a:b].tolist()) for n, a, b in repeats.repeat_groups(common.tolist(), left, 2)}
    assert groups == {"xabc": [0, 8], "abc": [1, 5, 9], "bc": [2, 6, 10, 13]}


def test_word_tokens_equal_the_library(docs, texts):
    definition = bpe.vocabulary_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_str(definition)
    encoded = docs.select("doc_id", bpe.encode(definition)("text").alias("ids"))
    found = {r["doc_id"]: r for r in encoded.withColumn("text", bpe.decode(definition)("ids")).collect()}
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids
        assert found[i]["text"] == library.decode(ids, skip_special_tokens=False)


def test_packed_pieces(docs, texts):
    definition = bpe.vocabulary_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_str(definition)
    rows = packing.packed(packing.token_pieces(docs, definition)).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], np.uint32).tobytes()
        assert b"".join(part for _, _, part in sorted(pieces[i])) == ids
        assert all(len(part) == 4096 for number, _, part in pieces[i] if number)
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 1024) + 1


def test_byte_tokens_of_mixed_white_space_equal_the_library():
    definition = bpe.vocabulary_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_str(definition)
    draw = random.Random(3)
    rows = ["a \tfoo", "\tfoo a", "foo \tfoo \tfoo", "", " ", "\t"]
    rows += ["".join(draw.choices(["a", "foo", "'s", "1", " ", " ", "\t", "\n", "\u00a0", "<|endoftext|>"], k=draw.randrange(1, 9))) for _ in range(3000)]
    rows += [f"a{letter}b 1{letter}2 {letter} .{letter}. {letter}{letter}  {letter}" for letter in map(chr, (*range(0xD800), *range(0xE000, 0x20000)))]
    rows += [" " * 300_000, "a" * 300_000, " \n" * 200_000 + "x"]
    encoding = packing.byte_encoding(definition)
    for text in rows:
        assert encoding.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids, text[:100]


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's marks.
    turns = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>x<\\|y<\\\\|<"), (1, 1, "assistant", "|é🎉<|"), (1, 1, "assistant", "|é🎉<|"),
        (2, None, None, None), (2, 3, "as\nsi\\n\\stant", "\n\n"), (None, 0, "assistant", "q<"), (3, 0, "assistant", None),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.formatted(frame).withColumn("said", chat.read_back(F.col("formatted"))).collect()
    for r in found:
        own = [(role or "", text or "") for i, _, role, text in turns if i == r["conv_id"]]
        assert [tuple(turn) for turn in r["said"]] == own
        learnt = [r["formatted"][start : start + length].replace("<\\|", "<|") for start, length in r["learnt"]]
        assert learnt == [text for role, text in own if role == "assistant"]
    assert len(found) == 4 and chat.formatted(frame.limit(0)).count() == 0


def test_license_phrases_and_notices(spark):
    rows = [
        (1, "x\nReleased under the\nMIT License. Under the MIT license"), (2, None), (3, "CC BY-NC; apache license version 20"),
        (4, "This is licensed under GNU General Public License, version 3"), (5, "of the license to the public in a version"),
    ]
    found = {r["doc_id"]: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sorted(tuple(p) for p in found[1]["places"]) == [(2, "mit"), (6, "mit")]
    assert [tuple(p) for p in found[3]["places"]] == [(0, "cc-by-nc")]
    assert found[4]["notices"] == ["gpl-3"] and found[4]["containment"] > 0.8
    assert (found[2]["n_words"], found[2]["containment"], found[5]["notices"]) == (0, 0.0, [])


def test_license_blocks_with_few_later_words_are_dropped(spark):
    notice = licenses.Template("made-up", "a b c d e")
    rows, rare = licenses.prefixes((notice, licenses.Template("other", "x a")), {word: rank for rank, word in enumerate("abcdex")})
    keys = spark.range(1).select(F.inline(rows)).where("label = 'made-up'")
    blocks = {"all": "e d c b a", "enough": "q b c d e", "too few": "a b q", "only before": "a b c q"}
    passes = [licenses.can_hold(F.split(F.lit(text), " "), F.col("later"), F.col("needed")).alias(name) for name, text in blocks.items()]
    found = {r["key"]: [r[name] for name in blocks] for r in keys.select("key", *passes).collect()}
    assert found == {"a": [True, True, False, False], "b": [True, True, False, False]} and rare == {"a", "b"}


def test_toxicity_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    chain = toxicity.train(docs, labels.where("doc_id % 3 != 0"), ["quality", "toxic"])
    likely = toxicity.probabilities(chain)("text")[1] >= toxicity.REJECTED_FROM
    held_out = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").select("toxic", likely.alias("found"))
    n = {(r["toxic"], r["found"]): r["count"] for r in held_out.groupBy("toxic", "found").count().collect()}
    assert n[1, True] / (n[1, True] + n.get((1, False), 0)) > 0.8
    assert n.get((0, True), 0) / n[0, False] < 0.01


def test_pipeline_stages_keep_columns_and_take_empty_tables(spark, data_root, docs):
    tables = os.path.join(data_root, "sf0.001")
    for start in (docs, docs.limit(0)):
        rows = start
        for name, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, tables)
            assert name == "packing" or rows.columns == docs.columns
        assert (rows.count() > 0) == (start is docs)


def test_pipeline_drops_near_copies_with_few_changed_words(spark):
    # Made-up words; two changes of 100 leave 86 of 106 runs of 5 words in common, and 92 of 104 runs of 3.
    base = [f"w{i}" for i in range(100)]
    near = [f"x{i}" if i in (30, 60) else word for i, word in enumerate(base)]
    far = [f"y{i}" if i in (20, 40, 60) else word for i, word in enumerate(base)]
    rows = [(i, " ".join(text), "en", "made-up", 0, "clash", 1) for i, text in enumerate((base, near, far))]
    kept = corpus_pipeline.remove_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_copies_of_one_text_meet_at_that_text(spark, monkeypatch):
    # Made-up words. Each copy has other words changed; few are similar to each other, most to the text itself.
    draw = random.Random(5)
    base = [f"w{i}" for i in range(300)]
    rows = [(0, " ".join(base))]
    for i in range(1, 121):
        changed = set(draw.sample(range(300), 4 + i % 9))
        rows.append((i, " ".join(f"x{i}-{k}" if k in changed else word for k, word in enumerate(base))))
    written = {}
    monkeypatch.setattr(jaccard, "saved", lambda rows, name: written.setdefault(name, tables.saved(rows, name)))
    jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, Fraction(9, 10))
    # Were they compared at every copy, their differences would grow with the square of their number.
    assert written["differences"].count() < 200 * len(rows)


def test_digest_is_of_the_text_without_white_space(spark):
    found = spark.range(1).select(digest_index.text_digest(F.lit(" a\tb\n"))).first()[0]
    assert found == hashlib.sha256(b"ab").hexdigest()


def test_long_license_texts_are_found_by_their_share(spark):
    # Made-up license texts of hundreds of words, whole, cut and among other words.
    draw = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    texts = {name: " ".join(draw.sample(words, 800)) for name in ("first", "second")}
    notices = tuple(licenses.Template(name, text) for name, text in texts.items())
    share = lambda name, part: " ".join(texts[name].split()[: int(800 * part)])
    rows = [(1, "x " * 700 + texts["first"]), (2, share("second", 0.85)), (3, share("first", 0.7)), (4, " ".join(draw.choices(words, k=900))), (5, None)]
    rows += [(1, "x " * 700 + texts["first"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((row["doc_id"], row["notices"]) for row in licenses.scan(docs, (), notices).collect())
    assert found == [(1, ["first"]), (1, ["first"]), (2, ["second"]), (3, []), (4, []), (5, [])]
    assert licenses.scan(docs.limit(0), (), notices).count() == 0


def test_a_reused_batch_name_keeps_no_copies(spark):
    rows = [(i, text) for i, text in enumerate(["a", "b", "a b", "a"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = digest_index.new_index(docs)
    decided = lambda some: sorted((row["doc_id"], row["keep_id"], row["kept"]) for row in index.add(some, "same").collect())
    first = decided(docs)
    assert first == [(0, 0, True), (1, 1, True), (2, 2, True), (3, 0, False)]
    assert decided(docs) == first
    assert decided(spark.createDataFrame([(9, "b"), (10, "c")], docs.schema)) == [(9, 1, False), (10, 10, True)]


def test_word_tokens_of_latin_letters_and_marks_equal_the_library():
    definition = bpe.vocabulary_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_str(definition)
    letters = [chr(code) for code in range(0x20, 0x370)] + ["Å", "日", ",", ".", " "]
    draw = random.Random(1)
    rows = ["".join(draw.choices(letters, k=draw.randrange(1, 30))) for _ in range(3000)]
    rows += [part for letter in letters for part in (letter, f"{letter}.", f"a{letter}b, x{letter}.. {letter},")]
    found = bpe.encoder(definition).encode(pa.array(rows)).to_pylist()
    assert found == [library.encode(row, add_special_tokens=False).ids for row in rows]


def test_western_words_are_cut_for_a_whole_column(monkeypatch):
    definition = bpe.vocabulary_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_str(definition)
    letters = [chr(code) for code in (*range(0x80), *range(0xC0, 0x100)) if chr(code) not in "'<\u00d7\u00f7"]
    draw = random.Random(2)
    rows = ["".join(draw.choices(letters + list("  \n"), k=draw.randrange(40))) for _ in range(5000)]
    rows += ["", None, "É", "é1$$ 22", "a" * 300 + " b", "x\0 x \0x \0"]

    def refuse(*_):
        raise AssertionError("cut by the library, chunk by chunk")

    monkeypatch.setattr(bpe.TextEncoder, "words", refuse)
    found = bpe.encoder(definition).encode(pa.array(rows)).to_pylist()
    assert found == [library.encode(row or "", add_special_tokens=False).ids for row in rows]


def test_word_tokens_of_apostrophes_special_tokens_and_other_scripts_equal_the_library():
    definition = bpe.vocabulary_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_str(definition)
    some = ["a", "É", "'s", "'", "'LL", "1", "$", "<", "<|endoftext|>", "<|ENDOFTEXT|>", "\u0301", "\u00d7", "\u00a0", "\x1c", "ж", "日本", "İ", "Σ", " ", " ", "\n"]
    draw = random.Random(4)
    rows = ["".join(draw.choices(some, k=draw.randrange(12))) for _ in range(5000)] + ["ж" * 200]
    found = bpe.encoder(definition).encode(pa.array(rows)).to_pylist()
    assert found == [library.encode(row, add_special_tokens=False).ids for row in rows]


def test_saved_rows_leave_no_shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    files = lambda: set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))
    before = files()
    rows = tables.saved(spark.range(1000).repartition(4, "id"), "numbers")
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before
    assert rows.count() == 1000
