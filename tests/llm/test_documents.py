"""Corpus operators against brute force, round trips and held-out labels, on small and odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import classify, decontaminate, exact_dedup, jobs, language, near_dedup, personal_data, segmentation, token_count
from shelfcast.llm.lattice import SPACE, vocabulary
from shelfcast.llm.tables import tokenizer_file

# Made-up texts: nulls, empty and blank texts, repeated rows and ids, copies with other spacing, long runs.
WORDS = "the quick brown fox jumps over a lazy dog while seven green birds watch from old trees".split()
LONG = " ".join(random.Random(1).choices(WORDS, k=30_000))
NEAR = " ".join(random.Random(2).choices(WORDS, k=200))
ODD = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one two"),
    (5, "One\t two"),
    (5, "One\t two"),
    (6, LONG),
    (7, LONG + " end"),
    (8, "x" * 100_000),
    (None, "no id here at all, none"),
    (9, NEAR),
    (10, NEAR + " more words at the end"),
    (11, NEAR.upper()),
    (12, "mail a@b.c_d@e.f or +1 (212) 555-0134, 1.2.3.4.5.6.7.8 and 300.1.1.1, 4111 1111 1111 1111"),
    (13, "\U0001f600 ß \x00 ▁ á  b"),
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = spark.createDataFrame(ODD, "doc_id long, text string")
    # Columns whose names the operators use themselves.
    return rows.select("*", *[F.lit(i).alias(c) for i, c in enumerate(("row", "id", "component", "kept", "score", "base", "label", "lang"))])


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def rows_of(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def test_exact_duplicates(spark, odd, documents):
    for docs in (odd, documents, odd.limit(0)):
        rows = [(i, hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()) for i, t in rows_of(docs)]
        groups = collections.defaultdict(list)
        for i, digest in rows:
            groups[digest].append(i)
        expected = [(i, min((x for x in groups[d] if x is not None), default=None), len(groups[d]), d) for i, d in rows]
        got = exact_dedup.exact_duplicates(docs).collect()
        assert sorted(map(str, expected)) == sorted(str((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"])) for r in got)
        assert sum(r["kept"] for r in got) == len(groups)
        left = exact_dedup.without_exact_duplicates(docs)
        assert left.columns == docs.columns and left.count() == len(groups)


def test_near_duplicates(spark, odd, documents):
    # A made-up group of near copies of one text, each with its own change, beside texts that share a passage.
    draw = random.Random(3)
    base, passage = draw.choices(WORDS + [f"w{i}" for i in range(200)], k=120), draw.choices(WORDS, k=30)
    near = [(100 + i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(60)]
    shared = [(200 + i, " ".join([*passage, *(f"u{draw.randrange(10**6)}" for _ in range(25))])) for i in range(40)]
    for docs in (odd, documents, spark.createDataFrame(near + shared, "doc_id long, text string"), odd.limit(0)):
        sets = collections.defaultdict(list)
        for i, text in rows_of(docs):
            words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets[i].append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
        ids = [i for i in sets if i is not None]
        component = {i: i for i in ids}
        for a in ids:
            for b in ids:
                if a < b and any(x and 100 * len(x & y) >= 75 * len(x | y) for x in sets[a] for y in sets[b]):
                    old, new = sorted((component[a], component[b]), reverse=True)
                    component = {i: new if c == old else c for i, c in component.items()}
        expected = {(i, len(s), component.get(i)) for i, found in sets.items() for s in found}
        assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == expected
        left = near_dedup.without_near_duplicates(docs)
        assert left.columns == docs.columns
        assert {r["doc_id"] for r in left.collect()} == {*component.values(), *(i for i in sets if i is None)}


def base_spans(text):
    found = []
    for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
            fits = {"email": True, "ip": all(int(p) < 256 for p in match[0].split(".")) if kind == "ip" else 0}
            fits |= {"card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if fits[kind]:
                found.append((kind, *match.span()))
    return found


def test_personal_data(odd, documents):
    for docs in (odd, documents, odd.limit(0)):
        got = personal_data.find_personal_data(docs).collect()
        expected = [str((i, base_spans(t or ""))) for i, t in rows_of(docs)]
        assert sorted(expected) == sorted(str((r["doc_id"], [tuple(s) for s in r["base"]])) for r in got)
        assert all(set(r["base"]) <= set(r["spans"]) for r in got)


def test_labelers_that_agree_are_trusted():
    votes = {(1, 1, 1): 80, (0, 0, 0): 100, (1, 1, 0): 30, (0, 0, 1): 40, (1, 0, -1): 2}
    found = personal_data.labeler_posteriors(votes)
    assert found[1, 1, 1] > 0.9 > 0.1 > found[0, 0, 0] and found[1, 1, 0] > 0.5 > found[0, 0, 1]


def test_benchmark_passages(spark, odd):
    draw = random.Random(5)
    items = [(i, " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(30)).capitalize()) for i in range(20)]
    edited = [list(t) for _, t in items]
    for letters in edited:
        for _ in range(len(letters) // 20):
            letters[draw.randrange(len(letters))] = draw.choice("abcxyz")
    held = [(i, f"{NEAR[:500]} {t.upper()} {NEAR[:99]}") for i, t in items] + [(100 + i, f"{NEAR} {''.join(t)}") for i, t in enumerate(edited)]
    docs = spark.createDataFrame([*held, (500, "tiny text"), (501, f"{NEAR} {items[0][1][:60]}")], "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    benchmark = spark.createDataFrame([*items, (90, "tiny text"), (91, None), (92, "")], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.find_benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {(i, i) for i in range(20)} | {(100 + i, i) for i in range(20)} | {(500, 90)}
    assert all(found[i, i] == 0 for i in range(20))
    assert decontaminate.without_benchmark_passages(docs, benchmark.limit(0)).count() == docs.count()


def edit_distance_to_part(item, window):
    """Fewest edits from the item to any part of the window, cell by cell."""
    row = [0] * (len(window) + 1)
    for i, char in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(window, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (char != other)))
    return min(row)


@pytest.mark.parametrize("alphabet", ["etaoinshrdlu", "éтаинсрü", "的一是不了人我在有他"])
@pytest.mark.parametrize("shortest,longest", [(10, 19), (20, 49), (50, 79), (80, 120), (121, 300)])
def test_passages_with_a_tenth_of_their_characters_edited(alphabet, shortest, longest):
    draw = random.Random(shortest)
    gap = "" if "的" in alphabet else " "
    prose = gap.join("".join(draw.choices(alphabet, k=draw.randint(2, 9))) for _ in range(8000))
    items, texts = [], []
    for i in range(60):
        start = 400 * (i % 60)
        items.append((i, decontaminate.plain(prose[start : start + draw.randint(shortest, longest)])))
        letters = list(items[i][1])
        for at in sorted(draw.sample(range(len(letters)), len(letters) // 10), reverse=True):
            letters[at : at + draw.randint(0, 1)] = draw.choices(alphabet, k=draw.randint(0, 1))
        texts.append(f"{prose[-300:-200]} {''.join(letters)} {prose[-100:]}")
    index = decontaminate.PassageIndex(items)
    found = [index.passages(text) for text in texts]
    held = [i for i, (_, item) in enumerate(items) if edit_distance_to_part(item, decontaminate.plain(texts[i])) <= len(item) // 10]
    assert len(held) == 60
    assert sum(i in found[i] for i in held) >= 0.95 * len(held)
    for text, edits in zip(texts[:9], found):
        assert all(count == edit_distance_to_part(items[i][1], decontaminate.plain(text)) for i, count in edits.items() if len(items[i][1]) > 9)


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"])), st.text(alphabet=f"ab {SPACE}\n\r\té"))
def test_sampled_pieces_decode_to_the_text(text, spaced):
    words = vocabulary(tokenizer_file(jobs.PIECES))
    sampler = segmentation.Sampler(words, temperature=2.0)
    for t in (text, spaced):
        assert segmentation.decode(sampler.encode(t, "1"), words) == t


def test_segmentations_are_drawn_from_their_distribution(odd):
    words = vocabulary(tokenizer_file(jobs.PIECES))
    sampler, text = segmentation.Sampler(words, temperature=3.0), "andes"
    weights = {}

    def walk(rest, ids, weight):
        if not rest:
            weights[ids] = weight
        for end in range(1, len(rest) + 1):
            if rest[:end] in words.ids:
                piece = words.ids[rest[:end]]
                walk(rest[end:], (*ids, piece), weight * sampler.prob[piece])

    walk(SPACE + text, (), 1.0)
    drawn = collections.Counter(tuple(sampler.encode(text, str(i))) for i in range(20_000))
    assert set(drawn) <= set(weights)
    total = sum(weights.values())
    assert all(abs(drawn[k] / 20_000 - w / total) < 0.02 for k, w in weights.items())
    path = tokenizer_file(jobs.PIECES)
    first, again = (sorted(map(str, segmentation.sample_pieces(d, path).collect())) for d in (odd, odd.repartition(3)))
    assert first == again and segmentation.sample_pieces(odd, path).where("NOT lossless").count() == 0


def test_token_counts_equal_the_library(odd, documents):
    from tokenizers import Tokenizer

    path = tokenizer_file(jobs.WORD_PIECES)
    library = Tokenizer.from_file(path)
    special = "a <|endoftext|> b<|endoftext|>"
    assert token_count.TokenCounter(path, True).count([special]) == [len(library.encode(special, add_special_tokens=False).ids)]
    for docs in (odd, documents.limit(60)):
        expected = sorted(str((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))) for i, t in rows_of(docs))
        for words_apart in (True, False):
            assert expected == sorted(str(tuple(r)) for r in token_count.count_tokens(docs, path, words_apart).collect())
    for text in (LONG[:20_000], "x" * 5000, NEAR * 9):
        assert token_count.count_in_chunks(library, text, 700, 10) == len(library.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("filler", [" ", "\n", "=", "-"])
@pytest.mark.parametrize(("start", "end", "size"), [(16_001, 33_001, 70_000), (32_767, 70_001, 140_001), (301, 100_001, 150_000)])
def test_huge_texts_with_long_runs_are_counted_to_their_end(filler, start, end, size):
    from tokenizers import Tokenizer

    path = tokenizer_file(jobs.WORD_PIECES)
    text = (LONG[:start] + filler * (end - start) + LONG[start:])[:size]
    expected = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    assert token_count.TokenCounter(path, True).count([text]) == [expected]


def test_language_of_held_out_documents(spark, odd):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = jobs.document_language(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = jobs.language_model(spark, folder)
    by_id = {r["doc_id"]: r for r in language.identify_language(odd, model).collect()}
    assert [by_id[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and by_id[1]["score"] == 0
    assert model.predict(["And the, that was of THE erthing with", "123 456", "der die und von keit"])[0] == ["en", "und", "de"]
    assert language.with_known_language(odd, model).columns == odd.columns
    empty = language.train_language_model(odd.limit(0).withColumn("lang", F.lit("en")), tokenizer_file(jobs.PIECES))
    assert {r["lang_pred"] for r in language.identify_language(odd, empty).collect()} == {"und"}


def test_quality_and_toxicity_follow_their_labels(spark, odd):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    quality = jobs.document_quality(spark, folder).join(labels, "doc_id").where("held_out")
    assert quality.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    # One document in eight is toxic, so this needs the larger folder's labels.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    chain = classify.train_toxicity(docs.where(~held_out), labels)
    toxic = classify.score_toxicity(docs.where(held_out), chain).join(labels.withColumnRenamed("toxic", "known"), "doc_id")
    assert toxic.agg(F.avg((F.col("is_toxic").cast("int") == F.col("known")).cast("int"))).first()[0] > 0.93
    scored = classify.score_toxicity(odd, chain).collect()
    assert len(scored) == len(ODD) and all(0 <= r["toxic"] <= 1 for r in scored)
    nothing = classify.train_quality(odd, labels.limit(0))
    assert {r["score"] for r in classify.score_quality(odd, nothing).collect()} == {0.5}
