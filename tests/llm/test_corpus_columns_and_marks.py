"""Extra columns, marks and damage that the corpus operators meet. All texts here are made up for the tests."""

from __future__ import annotations

import os

import pytest

from strata.llm import decontaminate, exact_dedup, jobs, language_id, near_dedup, packing


@pytest.fixture(scope="module")
def docs(spark):
    names = ["_hit", "_HIT_", "_kept_id", "_dropped", "_best"]
    rows = [(1, "a party by the sea", *names), (2, "modern art by the sea", *names), (3, "Modern art by the sea", *names), (4, None, *names)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))


def test_columns_named_like_the_operators_own_stay(spark, docs):
    items = spark.createDataFrame([(1, "art")], "item_id long, text string")
    filters = language_id.LanguageFilters.build({})
    results = {
        (1, 4): decontaminate.without_benchmark(docs, items),
        (1, 3, 4): exact_dedup.drop_duplicate_texts(docs),
        (1, 2, 4): near_dedup.drop_near_duplicates(docs),
        (1, 2, 3, 4): language_id.predict_languages(docs, filters).drop("lang_pred", "score"),
    }
    for keys, result in results.items():
        assert result.columns == docs.columns
        assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in docs.collect() if r["doc_id"] in keys)


def test_items_are_found_at_the_places_of_their_words():
    matcher = decontaminate.ItemMatcher([(1, "art"), (2, "the quick brown fox jumps over")], 0.06)
    assert list(matcher.matches("party smart arts")) == []
    assert list(matcher.matches("art")) == [(1, 0, 0, 0)]
    assert sorted(matcher.matches("so the quick brawn fox jumps over art")) == [(1, 0, 7, 7), (2, 1, 1, 6)]


def test_end_marks_in_texts_have_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in ("<|endoftext|>", "one <|endoftext|> two", "a<|endoftext|><|endoftext|>\n\n b", "<|endoftext|", ""):
        assert packing.token_ids(text, folder).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_gaps_in_archives_are_logged(spark, caplog):
    found = spark.createDataFrame([("a.warc", 5, 90, "bad digest"), ("a.warc", 90, 95, None)], "file string, start long, end long, error string")
    assert jobs.log_gaps(found) == 1
    assert "a.warc: no record in bytes 5 to 90: bad digest" in caplog.text
