"""Tests for incremental token counts against a full re-encoding of each text."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mastline.llm import encoding
from mastline.llm.encoding import PieceEncoder, read_tokenizer
from mastline.llm.token_counts import EDITS_TYPE, apply_edits, count_tokens, with_edits
from mastline.sources.storage import create_literal_df, write_and_reload
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text

FRAGMENTS = [*"ab  '.,<|1\n\t\r\xa0\x85\x1fÉ\N{COMBINING ACUTE ACCENT}\N{EM SPACE}漢"]
FRAGMENTS += ["'s", "'ll", "the", "<|endoftext|>"]
EDIT_SCHEMA = "doc_id bigint, start bigint, length bigint, replacement string"


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request) -> str:
    return read_tokenizer(request.param)


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    reference = Tokenizer.from_str(tokenizer)
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


def make_fuzz_text(rng: random.Random, fragment_limit: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))


def test_piecewise_encoding_matches_full_encoding_across_cache_evictions(
    tokenizer, ids_of, monkeypatch
):
    monkeypatch.setattr(encoding, "_REMEMBERED_PIECES", 3000)
    rng = random.Random(1)
    encoder = PieceEncoder(tokenizer)
    for texts in (
        [],
        [None],
        EDGE_CASE_TEXTS,
        *([make_fuzz_text(rng, 30) for _ in range(1000)] for _ in range(8)),
    ):
        ids, offsets = encoder.encode(pa.array(["cut off", *texts], pa.string())[1:])
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(ids_of, texts))


def test_rejects_tokenizer_incompatible_with_piecewise_encoding(tmp_path):
    prefix_space_tokenizer = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    prefix_space_tokenizer.pre_tokenizer.add_prefix_space = True
    prefix_space_tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="piece by piece"):
        read_tokenizer("prefixing.json", str(tmp_path))


def test_counts_tokens_for_every_row(docs, rows, tokenizer, ids_of):
    counts_df = count_tokens(docs, tokenizer)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(row[0], len(ids_of(row[1]))) for row in rows],
    )


def test_counts_remain_exact_after_successive_edits(spark, tokenizer, ids_of):
    rng = random.Random(2)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        make_fuzz_text(rng, 150) for _ in range(400)
    ]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), tokenizer, leaf_pieces=2
    )
    for _ in range(4):
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(
                rng.sample(
                    range(len(text) + 2),
                    min(2 * rng.randrange(5), (len(text) + 2) // 2 * 2),
                )
            )
            for start, end in reversed(list(zip(offsets[::2], offsets[1::2]))):
                length = rng.choice([0, end - 1 - start])
                replacement = make_fuzz_text(rng, rng.choice([1, 3, 90]))
                edits.append((doc_id, start, length, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start]
                    + replacement
                    + texts[doc_id][start + length :]
                )
        edited_df = apply_edits(
            with_edits(counts_df, create_literal_df(spark, edits, EDIT_SCHEMA)),
            tokenizer,
            leaf_pieces=2,
        )
        counts_df = write_and_reload(edited_df, "counted")
        expected = [
            (doc_id, text, len(ids_of(text))) for doc_id, text in enumerate(texts)
        ]
        assert_same_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_small_edit_reencodes_few_chars_and_updates_one_tree_path(spark, tokenizer):
    counts_df = write_and_reload(
        count_tokens(
            documents(spark, [(1, make_random_text(random.Random(3), 50_000))]),
            tokenizer,
        ),
        "counted",
    )
    edits_df = create_literal_df(
        spark, [(1, 200_000, 3, " three new words ")], EDIT_SCHEMA
    )
    before = counts_df.first()
    after = apply_edits(with_edits(counts_df, edits_df), tokenizer).first()
    assert after.encoded_chars < 500 < len(before.text) == before.encoded_chars
    assert after.tokens_added == after.n_tokens - before.n_tokens
    assert (
        0
        < sum(
            old != new
            for old, new in zip(before.char_sums, after.char_sums, strict=True)
        )
        <= 26
    )


def test_invalid_edits_are_clamped_or_ignored(spark, tokenizer, ids_of):
    cases = {
        "one two three": None,
        "<one two three>": [(99, 5, ">"), (-4, 2, "<")],
        "one AB": [(4, 5, "A"), (6, 99, "B")],
        "one zatwo three": [(4, None, "z"), (4, -2, "a"), None, (None, 3, "x")],
        "": [(0, 13, None)],
    }
    edits_df = create_literal_df(
        spark, enumerate(cases.values()), f"doc_id bigint, edits {EDITS_TYPE}"
    )
    counts_df = count_tokens(
        documents(spark, [(i, "one two three") for i in range(len(cases))]), tokenizer
    )
    edited_df = apply_edits(counts_df.join(edits_df, "doc_id"), tokenizer)
    assert_same_rows(
        edited_df.select("text", "n_tokens"),
        [(text, len(ids_of(text))) for text in cases],
    )
