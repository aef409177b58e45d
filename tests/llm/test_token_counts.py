import numpy as np
import pytest

from footfall.llm.token_counts import count_tokens
from tests.support import collect_sorted_rows

END_TOKEN_ID = 258


def reference_token_scan(tokens: list[int]) -> list[tuple]:
    doc_rows, start = [], 0
    for pos, token in enumerate(tokens):
        if token == END_TOKEN_ID or pos == len(tokens) - 1:
            doc_rows.append(
                (len(doc_rows), start, pos - start + (token != END_TOKEN_ID))
            )
            start = pos + 1
    return doc_rows


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 10_000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    tokens_by_file = {
        "random.bin": np.random.default_rng(0)
        .choice([END_TOKEN_ID, 1, 2, 3, 4, 5], 300)
        .tolist(),
        "long one%20.bin": [9] * 500 + [END_TOKEN_ID],
        "unfinished.bin": [END_TOKEN_ID, END_TOKEN_ID, 1, END_TOKEN_ID, 2, 3],
        "equal.bin": [1, 2, END_TOKEN_ID] * 7,
        # A read misaligned by one byte would find a false separator across these two tokens.
        "misaligned.bin": [0x0200, 0x0001],
        "empty.bin": [],
    }
    for name, tokens in tokens_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, token_type).tobytes() + b"\2" * bool(tokens)
        )
    actual = collect_sorted_rows(
        count_tokens(spark, str(tmp_path), END_TOKEN_ID, token_type, block_tokens)
    )
    assert actual == sorted(
        (f"file:{tmp_path}/{name}", *doc_row)
        for name, tokens in tokens_by_file.items()
        for doc_row in reference_token_scan(tokens)
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert collect_sorted_rows(count_tokens(spark, str(tmp_path), END_TOKEN_ID)) == []
