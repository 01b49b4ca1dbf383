"""Encoding against the tokenizers library, section counts, and token shards read back."""

import cProfile
import pstats

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from icucohort.llm.bpe import encode_documents, encoder
from icucohort.llm.token_counts import attributed, section_tokens
from icucohort.llm.token_shards import permuted, write_token_shards

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def own(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        return encoder(file.read())


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'sa.é1²"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_any_text_has_the_ids_of_the_library(library, own, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert ids(own.encode(text)) == expected
    assert own.decode(own.encode(text)) == library.decode(expected, skip_special_tokens=False)


def test_new_words_are_merged_side_by_side(library, own, monkeypatch):
    """Only very long words go alone; ids are the library's for all lengths, also after a fresh start."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice([*"abcdeéñ東"], n)) for n in [*range(1, 40), 66, 199, 200, 201, 500]]
    texts = [" ".join(rng.choice(words, 30)) for _ in range(20)] + [None, "", *words]
    monkeypatch.setattr(own, "remembered", 10**12)
    assert [ids(x) for x in own.encode_all(texts)] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(own, "_merged_alone", None)
    assert ids(own.encode("qzxvab wqzkab")) == library.encode("qzxvab wqzkab", add_special_tokens=False).ids


def test_many_different_words_take_few_python_calls(library, own):
    """Cutting, looking up and merging words are array operations, not calls for each word."""
    rng = np.random.default_rng(8)
    texts = [" ".join("".join(w) for w in rng.choice([*"abcdefghé"], (500, 9))) for _ in range(10)]
    profile = cProfile.Profile()
    coded = profile.runcall(own.encode_all, texts)
    assert [ids(x) for x in coded] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert pstats.Stats(profile).total_calls < 5000


def test_words_end_with_their_text(library, own):
    """Texts of one batch don't run into each other, at spaces and short forms least of all."""
    texts = ["a '", "s", "'", "ll b", "x  ", " y", "'l", "l", "''s", "'really", "it's's", " 've", "\n'd", "  ", "\n", "🙂 ", "'m"]
    assert [ids(x) for x in own.encode_all(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_documents_round_trip(odd_docs, library, tokenizer_path):
    rows = {r["doc_id"]: r for r in encode_documents(odd_docs, tokenizer_path, decode=True).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert ids(rows[i]["token_ids"]) == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["decoded_text"] == (text or "")
    assert encode_documents(odd_docs.limit(0), tokenizer_path).count() == 0


def test_crossing_tokens_go_to_the_larger_part():
    # Tokens cover 0-3, 3-7, 7-9 and 9-10; sections begin at 0, 4 and 8.
    tokens, crossing = attributed(np.array([3, 4, 2, 1]), np.array([0, 4, 8, 10]))
    assert tokens.tolist() == [1, 2, 1] and crossing.tolist() == [0, 2, 0]


def test_section_counts_add_up_to_the_document(odd_docs, library, tokenizer_path):
    rows = section_tokens(odd_docs, tokenizer_path).groupBy("doc_id").sum("n_tokens", "n_bytes").collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == {
        i: (len(library.encode(t or "", add_special_tokens=False).ids), len((t or "").encode())) for i, t in enumerate(ODD_TEXTS)}


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000])
def test_every_number_gets_a_slot_of_its_own(count):
    first, second = (permuted(np.arange(count), count, key) for key in (1, 2))
    assert sorted(first) == list(range(count))
    assert count < 17 or first.tolist() != second.tolist()


def test_shards_hold_all_tokens_and_can_be_read_from_any_slot(spark, odd_docs, library, tokenizer_path):
    shards = write_token_shards(odd_docs, tokenizer_path, key=5, length=16, per_shard=7)
    rows = shards.read(spark).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(shards.sequences))
    assert all(r["byte_offset"] == r["slot"] % 7 * 33 for r in rows)
    end = library.token_to_id("<|endoftext|>")
    got = np.concatenate([np.frombuffer(r["tokens"], "<u2") for r in rows])
    wanted = [i for t in ODD_TEXTS if t for i in library.encode(t, add_special_tokens=False).ids]
    assert sorted(got[got != end]) == sorted(i for i in wanted if i != end)
    part = shards.read(spark, 5, 9).orderBy("slot").collect()
    assert part == rows[5:9]
    assert write_token_shards(odd_docs.limit(0), tokenizer_path).read(spark).count() == 0


def test_lines_of_documents_without_an_id(spark, odd_docs, tokenizer_path):
    """Rows without an id are kept, and all tokens of a text are counted once."""
    rows = odd_docs.selectExpr("cast(null as long) as doc_id", "text").where("text is not null")
    lines = section_tokens(rows, tokenizer_path).collect()
    assert all(r["doc_id"] is None for r in lines)
    known = section_tokens(odd_docs.where("text is not null"), tokenizer_path).collect()
    assert sorted(tuple(r)[1:] for r in lines) == sorted(tuple(r)[1:] for r in known)
