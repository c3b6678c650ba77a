from __future__ import annotations

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, batched, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crosstally.llm import byte_tokenizers, queries
from crosstally.llm.alignment import OUTPUTS, LinkStatistics, align_tokens
from crosstally.llm.byte_tokenizers import JointEncoder, load_byte_tokenizer
from crosstally.llm.encoders import read_ranks
from crosstally.llm.vocabularies import get_tokenizer_path
from tests.llm.corpora import make_random_texts, table, with_conflicting_columns

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *"   \t\n\r\0\x1c\x85\xa0\u2029\u3000é日😀ﬁ.1",
    "'s",
    "word",
    "tion",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a ",
    "a▁b",
    "▁",
    "word word",
    "word word",
    *make_random_texts(TEXT_FRAGMENTS, 400, 25),
]


@cache
def libraries() -> tuple:
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path(A))
    tokenizer_a.encode_special_tokens = True
    bytes_by_id = {
        token_id: token
        for token, token_id in read_ranks(
            get_tokenizer_path("byte_bpe_50k.tiktoken")
        ).items()
    }
    return (
        tokenizer_a,
        bytes_by_id,
        SentencePieceProcessor(model_file=get_tokenizer_path(B)),
    )


def reference_alignment(text: str | None) -> dict:
    """Encode the full text with each tokenizer's native library and compute alignment links byte by byte."""
    tokenizer_a, bytes_by_id, tokenizer_b = libraries()
    a_ids, b_ids = tokenizer_a.encode(
        f" {text}", add_special_tokens=False
    ).ids, tokenizer_b.encode(text or "")
    pieces = [
        (tokenizer_b.is_byte(token_id), tokenizer_b.id_to_piece(token_id))
        for token_id in b_ids
    ]
    a_tokens = [bytes_by_id[token_id] for token_id in a_ids]
    b_tokens = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if not b"".join(a_tokens) == b"".join(b_tokens) == f" {text}".encode():
        a_ids = b_ids = a_tokens = b_tokens = []
    a_ends, b_ends = (
        [*accumulate(map(len, tokens))] for tokens in (a_tokens, b_tokens)
    )
    byte_to_token_maps = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (a_tokens, b_tokens)
    )
    links = [
        (i, j, a_ends[i] == b_ends[j]) for i, j in sorted(set(zip(*byte_to_token_maps)))
    ]
    boundaries = [
        (0, 0),
        *((i + 1, j + 1) for i, j, is_boundary in links if is_boundary),
    ]
    groups = [(a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise(boundaries)]
    serialized_groups = ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )
    counts = {
        "n_a": len(a_tokens),
        "n_b": len(b_tokens),
        "n_groups": len(groups),
        "n_links": len(links),
    }
    return {
        **counts,
        "a_ids": a_ids,
        "b_ids": b_ids,
        "links": links,
        "groups": serialized_groups,
    }


def score_alignments(alignments: list[dict]) -> tuple[Counter, list[tuple[int, int]]]:
    pairs_per_doc = [
        [
            (alignment["a_ids"][i], alignment["b_ids"][j])
            for i, j, _ in alignment["links"]
        ]
        for alignment in alignments
    ]
    counts = Counter(pair for pairs in pairs_per_doc for pair in pairs)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    return counts, [
        (
            sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in pairs_per_doc
    ]


def run_alignment(docs_df, outputs):
    return align_tokens(docs_df, get_tokenizer_path(A), get_tokenizer_path(B), outputs)


def test_aligns_edge_cases_and_long_texts_with_and_without_spaces(spark):
    long_texts = [
        "".join(make_random_texts(fragments, 200, 1000))
        for fragments in (TEXT_FRAGMENTS, [*"日本語のテキスト。"])
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts, f"x{' ' * 5000}y"]),
        (None, "no id"),
        (4, "a "),
    ]
    outputs = [name for name in OUTPUTS if name != "id_pairs"]
    actual = (
        run_alignment(
            with_conflicting_columns(table(spark, rows), "links", "n_a"), outputs
        )
        .toArrow()
        .to_pylist()
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        row["links"] = [tuple(link.values()) for link in row["links"]]
        assert {name: row[name] for name in outputs} == reference_alignment(
            row["text"]
        ) and row["a.b"] == "theirs"


@pytest.mark.parametrize("name", [A, "byte_bpe_50k.tiktoken"])
def test_byte_level_tokens_match_reference_across_unicode_range(name, monkeypatch):
    monkeypatch.setattr(byte_tokenizers, "REMEMBERED", 1000)
    encoder = JointEncoder([load_byte_tokenizer(get_tokenizer_path(name))])
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, 0x110000, 97),
    ]
    for batch in batched(code_points, 2000):
        text = " ".join(
            f"{chr(code_point)}'s  {chr(code_point)} the" for code_point in batch
        )
        ((ids, _),) = encoder.encode(pa.array([text]))
        assert ids.tolist() == libraries()[0].encode(f" {text}").ids


@pytest.mark.parametrize("broadcast_pairs", [10**6, 100])
def test_pair_counts_and_scores_are_independent_of_broadcast_size(
    spark, broadcast_pairs
):
    docs_df = with_conflicting_columns(
        table(spark, list(enumerate(EDGE_CASE_TEXTS))), "n_best", "links"
    )
    statistics = LinkStatistics(run_alignment(docs_df, ["id_pairs"]))
    counts, expected = score_alignments(
        [reference_alignment(text) for text in EDGE_CASE_TEXTS]
    )
    assert {
        (row.a_id, row.b_id): row.links for row in statistics.pairs.collect()
    } == counts and len(counts) > 100
    actual = sorted(statistics.documents(broadcast_pairs).collect())
    assert [(row.n_best, row.count_sum) for row in actual] == expected
    assert {(row.links, row.row, row["a.b"]) for row in actual} == {("theirs",) * 3}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, rows):
    statistics = LinkStatistics(
        run_alignment(table(spark, rows), ["id_pairs", "groups"])
    )
    assert statistics.pairs.collect() == []
    assert sorted(statistics.documents().collect()) == [
        (*row, "", 0, 0) for row in rows
    ]


def test_rejects_unsupported_tokenizer_and_unknown_outputs(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_byte_tokenizer(get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="unknown outputs"):
        run_alignment(table(spark, []), ["spans"])


def test_token_alignment_query_matches_reference(spark, data_root):
    docs = (
        pq.read_table(f"{data_root}/sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    alignments = [reference_alignment(text) for text in docs["text"]]
    assert sorted(queries.token_alignment(spark, f"{data_root}/sf0.001").collect()) == [
        (
            doc_id,
            *[*alignment.values()][:4],
            *scores,
            alignment["groups"]
            and hashlib.sha256(alignment["groups"].encode()).hexdigest(),
        )
        for doc_id, alignment, scores in zip(
            docs["doc_id"], alignments, score_alignments(alignments)[1]
        )
    ]
