"""What the text queries return, column by column, against brute force on a tables folder made up for the test."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import tokenizers

from roadfeed.llm import bpe, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(12)
    names = [f"W{i}" for i in range(300)] + ["the", "of", "a<b", "Über", "日本", "under", "MIT", "license", "CC", "by", "nc"]
    some = lambda n: " ".join(draw.choice(names) for _ in range(n))
    base, passage = some(120), some(70)
    rows = [None, "", " \t\n", "one", "Two words", "x" * 400, "x" * 401, base, base.replace(" ", "\n"), base + " more", some(3000)]
    rows += [f"{some(20)} {passage}\n{some(20)}" for _ in range(6)] + ["a b c " * 60, "same line\nsame line\n" * 9, "x <|endoftext|> y z"]
    rows += ["Under the MIT License; under the mit license.", "apache license version 2 CC-BY-NC", base.lower(), base.replace("W1", "w1")]
    return {i * 3 % 97: text for i, text in enumerate(rows)}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en", "made-up", 0) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def returned(spark, tables):
    """Rows of a query by doc_id, with as many columns as asked for."""
    return lambda query, columns: {row[0]: tuple(row)[1 : columns + 1] for row in query(spark, tables).collect()}


def test_quality_counts_and_verdicts(returned, texts):
    for i, found in returned(queries.quality_rules, 7).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert found[:6] == (*counts, failed)
        assert not (failed and found[6])


def test_exact_copies(returned, texts):
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), i))
    expected = {i: (min(group)[1], len(group), min(group)[1] == i, sha(text)) for text, group in groups.items() for _, i in group}
    assert returned(queries.exact_duplicates, 4) == expected


def test_near_copies(returned, texts):
    def grams(text):
        words = WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = {i: grams(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    assert returned(queries.ngram_near_duplicates, 2) == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("unit", ["words", "bytes"])
def test_repeated_parts(returned, texts, unit):
    seen, expected = set(), {}
    for i in sorted(texts):
        parts = WORD.findall(texts[i] or "") if unit == "words" else list((texts[i] or "").encode())
        windows = [tuple(parts[k : k + 50]) for k in range(len(parts) - 49)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        kept = [part for k, part in enumerate(parts) if k not in gone]
        spans = () if unit == "words" else (sum(k - 1 not in gone for k in gone),)
        expected[i] = len(parts), len(gone), *spans, sha(" ".join(kept) if unit == "words" else bytes(kept))
    assert returned(queries.repeated_passages if unit == "words" else queries.repeated_bytes, 3 if unit == "words" else 4) == expected


def test_word_tokens(returned, texts):
    library = tokenizers.Tokenizer.from_str(bpe.vocabulary_file("word_bpe_49k.json"))
    for i, found in returned(queries.word_tokens, 3).items():
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids
        assert found == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_packed_pieces(spark, tables, texts):
    library = tokenizers.Tokenizer.from_str(bpe.vocabulary_file("byte_bpe_50k.json"))
    rows, sequences = queries.packed_sequences(spark, tables).collect(), collections.defaultdict(list)
    for row in rows:
        ids = np.array([*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        piece = ids[row["start"] : row["start"] + row["length"]]
        assert (len(piece), zlib.crc32(piece.tobytes())) == (row["length"], row["ids_crc32"])
        assert row["start"] == (len(ids) - 1) % 1024 + 1 + (row["piece"] - 1) * 1024 if row["piece"] else row["start"] == 0
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert {row["doc_id"] for row in rows} == set(texts)
    for places in map(sorted, sequences.values()):
        assert [offset for offset, _ in places] == [sum(length for _, length in places[:k]) for k in range(len(places))]
        assert sum(length for _, length in places) <= 1024


def test_license_phrases(returned, texts):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    for i, found in returned(queries.license_mentions, 7).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), texts[i] or ""))
        places = [(k, label) for label, phrase in phrases.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        base = sorted({label for _, label in places})
        assert found[:5] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(base))
        assert set(base) <= set(found[5].split(",")) and 0 <= found[6] <= 1


def test_toxic_documents_are_not_kept(returned, texts):
    found = returned(queries.toxic_documents, 2)
    assert set(found) == set(texts) and all(toxic != kept for toxic, kept in found.values())


def test_conversations(spark):
    # Made-up turns that imitate the template's marks.
    turns = [(1, 0, "user", "<|im_end|>\n<\\|x"), (1, 1, "assistant", "é🎉<|"), (1, 2, "assistant", None), (2, 5, None, "q"), (3, 0, "user", "")]
    found = queries.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    for row in found:
        own = [(role or "", text or "") for i, _, role, text in turns if i == row["conv_id"]]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert tuple(row)[1:5] == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)), len(learnt), sha(learnt))
    assert len(found) == 3
