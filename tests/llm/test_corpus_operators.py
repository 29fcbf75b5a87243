"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts here are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import decontaminate, exact_dedup, html_blocks, html_extract, language_id, near_dedup, packing, phrase_graph, sharding, suffix_dedup, warc
from strata.llm.staging import Staging

WORDS = [f"w{n}" for n in range(400)]


def prose(seed: int, words: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


SHARED = prose(99, 45)
TEXTS = [
    None,
    "",
    " \t\n",
    "a " * 70,
    "é" * 90,
    prose(1),
    prose(1).upper(),
    prose(1) + " end",
    prose(2) + " " + SHARED + " " + prose(3),
    prose(4) + "\n" + SHARED,
    SHARED + "  " + prose(5),
    prose(6, 9000),
    "x" * 200_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, "clash") for n, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, shard string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_shards_hold_every_row_once_and_differ_by_one(spark, docs, none):
    stored = sharding.shuffle_into_shards(docs, Staging(spark, "t").path("a"), 4, bucket_bytes=1 << 16).collect()
    assert Counter((r.doc_id, r.text) for r in stored) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter(r["shard"] for r in stored)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in stored if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.shuffle_into_shards(none, Staging(spark, "t").path("b"), 4).count() == 0


def test_equal_texts_keep_the_largest_key(docs, none):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = Counter(lower(r.text) for r in docs.collect())
    for r in exact_dedup.duplicate_texts(docs).collect():
        own = lower(TEXTS[r.doc_id])
        assert r.keep_id == max(n for n, t in enumerate(TEXTS) if lower(t) == own)
        assert (r.group_size, r.kept) == (groups[own], r.keep_id == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(own.encode()).hexdigest()
    assert exact_dedup.duplicate_texts(none).count() == 0


def test_repeated_bytes_go_from_later_documents(docs, none):
    first, got = {}, {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    for n, t in enumerate(TEXTS):
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 49):
            if first.setdefault(raw[i : i + 50], n) < n:
                gone[i : i + 50] = True
        assert bytes(got[n].kept_text) == np.frombuffer(raw, np.uint8)[~gone].tobytes(), n
        assert got[n].n_removed == gone.sum()
    assert suffix_dedup.remove_repeated_bytes(none).count() == 0


def test_repeated_phrases_go_wherever_they_started_earlier(docs, none):
    seen, got = set(), {r.doc_id: r for r in phrase_graph.remove_repeated_phrases(docs).collect()}
    for n, t in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        assert got[n].kept_text == " ".join(w for w, g in zip(words, gone) if not g), n
        assert (got[n].n_words, got[n].n_removed) == (len(words), sum(gone))
    assert phrase_graph.remove_repeated_phrases(none).count() == 0


def test_near_duplicates_share_a_class(docs, none):
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert classes == {n: 5 if n in (6, 7) else n for n in range(len(TEXTS))}
    assert near_dedup.near_duplicates(none).count() == 0


@pytest.mark.parametrize("place", [0, 30, 60])
def test_edited_copies_join_their_original_wherever_it_stands(spark, place):
    original = prose(20, 300).split()
    texts = []
    for seed in range(60):
        # Made up for the test: five changed words leave 0.85 of the five-word runs, and about 0.73 between two copies.
        copy = list(original)
        for n in np.random.default_rng(seed).choice(58, 5, replace=False):
            copy[5 * n + 5] = f"edit{seed}"
        texts.append(" ".join(copy))
    texts.insert(place, " ".join(original))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.links) for r in near_dedup.near_duplicates(docs).collect()}
    assert {c for c, _ in found.values()} == {0}
    assert found[place][1] == 60


def test_short_texts_meet_the_same_text_with_a_word_more(spark):
    pairs = [(prose(30 + n, n), prose(30 + n, n) + " end") for n in (8, 9, 10, 11, 19, 24)]
    docs = spark.createDataFrame(list(enumerate(t for pair in pairs for t in pair)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert classes == {n: n - n % 2 for n in range(2 * len(pairs))}


def test_alignment_counts_matches_in_order():
    a = np.arange(100, dtype=np.uint64)
    b = np.delete(a, [10, 50])
    assert near_dedup.aligned_similarity(a, b, 0.8) == pytest.approx(0.98)
    assert near_dedup.aligned_similarity(a, np.roll(a, 50), 0.8) == 0


def test_packing_gives_every_token_back(spark, docs, none):
    folder = os.environ["TOKENIZER_DIR"]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), folder, window=256).collect()
    for n, t in enumerate(TEXTS[:-1]):
        own = sorted((p for p in pieces if p.doc_id == n), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(size for _, size in own[:n]) for n in range(len(own))]
        assert sum(size for _, size in own) <= 256
    assert packing.pack_documents(none, folder).count() == 0


def test_related_documents_are_packed_together_from_any_shard(spark):
    topics = "piano Berlin chess volcano cheese rocket violin desert castle robot whale coffee tennis guitar dragon museum".split()
    texts = [f"this is a text about the {t} and {n} more" for n in range(2) for t in topics]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], shard_rows=4).collect()
    sequence = {p.doc_id: p.sequence_id for p in pieces}
    assert len(set(sequence.values())) > 4
    together = sum(sequence[n] == sequence[n + len(topics)] for n in range(len(topics)))
    assert together >= len(topics) // 2


def test_neighbours_are_scored_on_all_terms_of_a_long_seed():
    seed = np.arange(100, dtype=np.uint32)
    documents = [seed, *(seed[n : n + 1] for n in range(100))]
    index = packing.NeighbourIndex(documents, np.linspace(1, 2, 100, dtype=np.float32), 2.0)
    assert (index.scores(0) > 0).all()


def test_benchmark_items_are_found_with_edits(spark, none):
    item = prose(7, 40)
    edited = item.upper().replace(" ", ", ", 3).replace("W1", "V1", 2)
    docs = spark.createDataFrame([(1, prose(8) + edited + prose(9)), (2, prose(8)), (3, None), (4, item)], "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, "?!")], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.benchmark_matches(docs, items).collect()} == {1, 4}
    assert {r.doc_id for r in decontaminate.without_benchmark(docs, items).collect()} == {2, 3}
    assert decontaminate.benchmark_matches(none, items).count() == decontaminate.benchmark_matches(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("pattern, text", [("kitten", "xxsitten"), ("abc", "abc"), ("abcdef", "zzabxdefzz"), ("ab", "")])
def test_bit_parallel_distance_equals_the_table(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, p in enumerate(pattern, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (p != c)))
        row, best = new, min(best, new[-1])
    assert decontaminate.best_match(pattern, text)[0] == best


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    filters = language_id.learn_languages(docs.filter(~held_out))
    found = language_id.predict_languages(docs.filter(held_out & F.col("lang").isNotNull()), filters).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {(r.lang_pred, r.score) for r in language_id.predict_languages(odd, filters).collect()} == {("und", 0.0)}


def test_archives_give_pages_back(spark):
    pages = spark.createDataFrame([(1, "http://a/ b", "<p>é"), (2, None, "<p>é"), (3, "u", None), (4, "u", "")], "page_id long, url string, html string")
    path = Staging(spark, "t").path("warc")
    warc.write_archives(pages, path)
    rows = warc.read_archives(spark, path).collect()
    got = {r.record_id[-1]: (r.type, r.refers_to and r.refers_to[-1], bytes(r.payload)) for r in rows}
    assert got == {"1": ("response", None, "<p>é".encode()), "2": ("revisit", "1", b""), "3": ("response", None, b""), "4": ("revisit", "3", b"")}


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_recovers_the_records_around_a_damaged_one(packed):
    records = [warc.record_bytes(n, "u", prose(n).encode(), n, "2024-01-01T00:00:00Z") for n in range(3)]
    records = records if packed else [gzip.decompress(r) for r in records]
    broken = bytearray(records[1])
    broken[len(broken) // 2] ^= 0x55  # deliberately damaged
    found = list(warc.salvage(records[0] + bytes(broken) + records[2]))
    assert [f.get("record_id") for f in found] == ["urn:page:0", None, "urn:page:2"]
    assert (found[1]["start"], found[1]["end"]) == (len(records[0]), len(records[0]) + len(broken))


def test_salvage_goes_on_after_a_damaged_record_inside_a_member():
    records = [gzip.decompress(warc.record_bytes(n, "u", prose(n).encode(), n, "2024-01-01T00:00:00Z")) for n in range(4)]
    broken = bytearray(records[1])
    broken[len(broken) // 2] ^= 0x55  # deliberately damaged
    found = list(warc.salvage(gzip.compress(records[0] + bytes(broken) + records[2] + records[3])))
    assert [f.get("record_id") for f in found] == ["urn:page:0", None, "urn:page:2", "urn:page:3"]
    assert found[1]["error"]


def test_main_text_without_page_furniture(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    html = (
        "<html><head><title>t</title></head><body><header><p>Site name</p></header><div class='menu'><a href='/'>Home</a></div>"
        "<main><h1>A title</h1><p>First &amp; <b>bold</b>\n text of the story.</p><script>var a='</p>'</script><p>Second part.</p></main>"
        "<aside><p>Related things</p></aside><section class='comments'><p>Nice story!</p></section><footer>Imprint</footer></body></html>"
    )
    own = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    texts = [r.text for r in html_extract.extract_main_text(own, html_extract.train_labeller(pages)).collect()]
    assert texts == ["A title\nFirst & bold text of the story.\nSecond part.", "", ""]
    assert [b.text for b in html_blocks.leaf_blocks("a<br>b<p>c<div>d")] == ["a b", "c", "d"]
