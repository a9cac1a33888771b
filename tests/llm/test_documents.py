"""Document operators against plain versions of what they promise.  All texts are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kpistar.llm import line_dedup, near_documents, packing, quality, tokens

SCHEMA = "doc_id long, text string, lang string, source string, quality int"


def _words(r, n):
    return [("%x" % r.randrange(1 << 24)) for _ in range(n)]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 7) for i, t in enumerate(texts)], SCHEMA)


def _near_copies():
    r = random.Random(3)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c", "a b c"]
    for _ in range(12):
        base = _words(r, 80)
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, 6, 20):
            copy = list(base)
            for _ in range(edits):
                copy[r.randrange(80)] = "new%d" % r.randrange(1000)
            texts.append(" ".join(copy).upper() if edits == 0 else " ".join(copy))
    return texts


def _components(texts, size, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    return [(i, len(s), low[i], low[i] == i) for i, s in enumerate(sets)]


@pytest.mark.parametrize("limits", [{}, {"bucket_limit": 2, "work_limit": 4000}])
def test_near_duplicates_equal_all_pairs(spark, limits):
    texts = _near_copies()
    found = near_documents.near_duplicates(_documents(spark, texts), shingle_words=3, similarity_percent=85, **limits)
    assert sorted(map(tuple, found.collect())) == _components(texts, 3, 85)


def test_an_unlucky_estimate_keeps_a_link(spark):
    one = np.arange(1, near_documents.BUCKETS + 1, dtype=np.uint16)
    other = one + np.where(np.arange(near_documents.BUCKETS) < 90, 0, 1000).astype(np.uint16)  # 70% agree
    rows = [(k, x.tobytes(), near_documents.band_keys(x[None]).view(np.int64)[0].tolist()) for k, x in enumerate((one, other))]
    edges = near_documents._candidates(spark.createDataFrame(rows, "id long, sketch binary, bands array<long>"), 10, 85)
    assert {tuple(x) for x in edges.collect()} == {(1, 0)}


def test_near_duplicates_of_nothing(spark):
    assert near_documents.near_duplicates(_documents(spark, ["x"]).limit(0)).collect() == []


def test_repeated_lines_go_and_first_ones_stay(spark):
    r = random.Random(5)
    line = _words(r, 60)
    near = " ".join([*line[:30], "changed", *line[31:]])
    other = " ".join(_words(r, 60))
    texts = [None, "", "short\n\n\nshort\nshort one", " ".join(line) + "\nkept a b\n" + other, near + "\n" + other + "\nown words of this text only", " ".join(line)]
    rows = {x.doc_id: (x.text, x.n_removed) for x in line_dedup.remove_repeated_lines(_documents(spark, texts)).collect()}
    assert rows == {0: (None, 0), 1: ("", 0), 2: ("short\n\n\nshort one", 1), 3: (texts[3], 0), 4: ("own words of this text only", 2), 5: ("", 1)}


def test_short_lines_match_by_their_words(spark):
    texts = ["a b\nc d e f", "a  b\nb a\n \nc d e f \na b c", "c d e f"]
    rows = {x.doc_id: (x.text, x.n_removed) for x in line_dedup.remove_repeated_lines(_documents(spark, texts)).collect()}
    assert rows == {0: (texts[0], 0), 1: ("b a\n \na b c", 2), 2: ("", 1)}


def test_a_copy_goes_with_its_fragments(spark):
    r = random.Random(6)
    line = " ".join(_words(r, 30))
    verses = "\n".join(" ".join(_words(r, 3)) for _ in range(9))
    texts = [f"{line}\nthe end", f"{line}\nfragment", f"{line}\n\n\n", f"{verses}\nthe end", f"{line}\none two three four five", "", None]
    docs = _documents(spark, texts).withColumn("n_chars", F.lit(0).cast("long"))
    rows = {x.doc_id: (x.text, x.n_chars) for x in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert rows == {0: (texts[0], len(texts[0])), 3: (verses, len(verses)), 4: ("one two three four five", 23), 5: ("", 0), 6: (None, None)}


def test_measures_and_verdicts(spark):
    r = random.Random(7)
    clean = [" ".join(_words(r, 60)) for _ in range(30)]
    noisy = " ".join(w + "$$$" for w in _words(r, 60))
    block = "a b c d e f"
    texts = [*clean, noisy, None, "few words", f"{block} x\n{block} x\n \n", "ß é#|"]
    rows = [x for x in quality.judge(_documents(spark, texts)).orderBy("doc_id").collect()]
    assert [x.quality.kept for x in rows] == [True] * 30 + [False] * 5
    assert not rows[30].quality.base_failed and rows[31].quality.n_words == 0
    assert rows[33].quality.asDict() == {"n_words": 14, "word_chars": 14, "n_symbols": 0, "n_stuttered": 0, "n_dup_lines": 1,
                                         "n_repeat_words": 14, "base_failed": True, "kept": False}
    assert (rows[34].quality.word_chars, rows[34].quality.n_symbols) == (4, 2)


def _odd_texts():
    r = random.Random(1)
    texts = ["", None, " ", "don't 'tis we'll 's 'S\n's ''s", "a  b \n\n c", "é" * 700, "ab" * 900, " " * 700 + "x", "12 345a6 ½", "\U0001f468‍\U0001f469", "<|endoftext|>"]
    return texts + ["".join(r.choice("'''  stmdrevl\n\té1., Zß日本") for _ in range(r.randrange(1, 40))) for _ in range(400)]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, vocabularies):
    import base64

    import tiktoken

    path = f"{vocabularies}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts, file = _odd_texts(), tokens.VocabularyFile(spark, path)
    coded = _documents(spark, texts).select("doc_id", tokens.encode(file, F.col("text")).alias("ids"))
    for row in coded.withColumn("data", tokens.decode(file, F.col("ids"))).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.data) == text.encode()


def test_packing_places_every_token_once(spark, vocabularies):
    import tokenizers

    path = f"{vocabularies}/byte_bpe_50k.json"
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = _odd_texts()
    rows = packing.pack(_documents(spark, texts), tokens.VocabularyFile(spark, path), size=64, keep_tokens=True).collect()
    found, sequences = {}, {}
    for x in sorted(rows, key=lambda x: (x.doc_id, x.start)):
        assert x.start == len(found.setdefault(x.doc_id, []))
        found[x.doc_id] += x.tokens
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert packing.pack(_documents(spark, texts).limit(0), tokens.VocabularyFile(spark, path)).count() == 0


def test_patterns_hold_what_is_asked():
    r = np.random.default_rng(2)
    sizes = np.arange(3, 65)
    demand = r.integers(0, 500, len(sizes))
    plan = packing.plan_patterns(sizes, demand, 64)
    assert (sum(p * n for p, n in plan) == demand).all() and all(p @ sizes <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) * 64 < 1.1 * (sizes @ demand) + 64


def test_a_small_source_leans_on_its_language(spark):
    r = random.Random(11)

    def texts(n, letters):
        return [" ".join("".join(r.choice("abcdefgh") for _ in range(letters)) for _ in range(20)) for _ in range(n)]

    def kept(n):
        """Whether a text of long words stays in a source that holds ``n`` texts of even longer ones."""
        rows = [(t, "big") for t in texts(3000, 4)] + [(t, "small") for t in texts(n, 14)] + [(texts(1, 9)[0], "small")]
        documents = spark.createDataFrame([(i, t, "en", s, 7) for i, (t, s) in enumerate(rows)], SCHEMA)
        limits = {x.source: x.limits["word_length"] for x in quality.thresholds(documents).collect()}
        verdicts = {x.doc_id: x.quality.kept for x in quality.judge(documents).collect()}
        return limits["small"].low, limits["small"].high, verdicts[len(rows) - 1]

    low, high, verdict = zip(*[kept(n) for n in (1, 199, 200, 700)])
    assert list(low) == sorted(low) and list(high) == sorted(high)      # the limits move with the source's size
    assert abs(high[2] - high[1]) < 0.1 and abs(low[2] - low[1]) < 0.1  # and never jump
    assert verdict == (False, True, True, False)  # far above the language's words, and far below the source's own


def _without_repeated_lines(texts):
    """Every line is compared with all earlier ones."""
    earlier, out = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            w = re.findall(r"[^\x20\x09-\x0D]+", line)
            own = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or {tuple(w)}
            if not w or not any(line == other or 10 * len(own & s) >= 8 * len(own | s) for other, s in earlier):
                kept.append(line)
            if w:
                earlier.append((line, own))
        out.append(text and "\n".join(kept))
    return out


def test_removed_lines_equal_those_of_all_pairs(spark):
    r = random.Random(8)
    bases, texts = [_words(r, r.randrange(3, 90)) for _ in range(25)], [None, ""]
    for _ in range(120):
        lines = []
        for base in r.choices(bases, k=r.randrange(1, 6)):
            line = list(base)
            for _ in range(r.choice((0, 0, 1, 1, 2, 4))):
                line[r.randrange(len(line))] = "new%d" % r.randrange(50)
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    texts.append("\n".join(f"{i} " + " ".join(_words(r, 5)) for i in range(8300)))
    found = line_dedup.remove_repeated_lines(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [x.text for x in found[:-1]] == _without_repeated_lines(texts[:-1])
    assert (found[-1].text, found[-1].n_removed) == (texts[-1], 0)
