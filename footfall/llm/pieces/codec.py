"""Encode documents as SentencePiece ids using a max-plus parallel scan, and decode them.

Large documents are split into chunks at fixed offsets, even mid-word. Each chunk's transfer matrix
can be computed in any task. Combining a document's matrices determines where the best path crosses
each boundary, after which the chunks are encoded independently. A document that fits in one chunk
has no boundaries to resolve, so it is encoded in its input partition without a shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    lengths_to_offsets,
    flatten,
    split_ranges_by_size,
    split_batches,
    unflatten,
)
from footfall.llm.corpus import select_document_texts
from footfall.llm.pieces.lattice import Lattice
from footfall.llm.pieces.transfer import (
    Chunk,
    find_best_states,
    compute_transfer_matrices,
)
from footfall.llm.pieces.vocabulary import SPACE_MARK, Vocabulary
from footfall.storage.workspace import materialize

# Words are deduplicated within batches of this many bytes, so each is encoded once per batch.
_DEDUP_BATCH_BYTES = 8 << 20
# Approximate number of bytes to build the lattice for at a time.
_LATTICE_BATCH_BYTES = 1 << 17
_UNKNOWN_TEXT = " ⁇ "

_CHUNK_SCHEMA = (
    "doc_id bigint, checksum bigint, number bigint, text string, start int, end int"
)

Decoder = Callable[[pa.ListArray], pa.Array]


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 1 << 15,
    decode: bool = False,
) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, `token_ids` and text `checksum` (`xxhash64`).

    The ids match SentencePiece's output for the full text, regardless of `chunk_chars`. Ties in a
    unigram model are broken arbitrarily. No BOS or EOS token is added. If `decode` is set, the ids
    are also decoded into a `decoded` column, which can be validated against the checksum.

    Null text is treated as empty and yields no tokens. Document ids are deduplicated by
    `deduplicate_by_id`. Other columns are ignored, and empty input returns no rows.
    """
    max_piece_len = max(map(len, vocabulary.pieces))
    if chunk_chars < 2 * max_piece_len:
        raise ValueError(
            f"A chunk must have room for two pieces of {max_piece_len} characters"
        )
    model = documents.sparkSession.sparkContext.broadcast(
        {"vocabulary": vars(vocabulary)}
    )
    normalized_text = F.concat(
        F.lit(" "), F.replace("text", F.lit(SPACE_MARK), F.lit(" "))
    )
    input_cols = (
        "doc_id",
        F.xxhash64("text").alias("checksum"),
        F.when(F.col("text") == "", "").otherwise(normalized_text).alias("text"),
    )
    texts = select_document_texts(documents)
    is_large = F.octet_length("text") >= chunk_chars
    decoder = _build_decoder(vocabulary) if decode else None
    encoded_small = _encode_texts(
        texts.filter(~is_large).select(*input_cols), model, decoder
    )

    chunks = _split_into_chunks(
        texts.filter(is_large).select(*input_cols), chunk_chars, max_piece_len
    )
    chunks = materialize(chunks, "chunks").repartition("doc_id", "number")
    start = F.col("start") - F.col("lead")
    end = F.col("end") - F.col("next_lead")
    aligned_text = F.substring(
        "text", start + 1, F.coalesce(end, F.length("text")) - start
    )
    resolved = chunks.join(
        _resolve_chunk_boundaries(chunks, model), ["doc_id", "number"]
    )
    encoded_chunks = _encode_texts(
        resolved.select("doc_id", "checksum", "number", aligned_text.alias("text")),
        model,
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("number", "token_ids")))[
        "token_ids"
    ]
    encoded_large = encoded_chunks.groupBy("doc_id", "checksum").agg(
        F.flatten(ordered_ids).alias("token_ids")
    )
    decoded_cols = {"decoded": decoded("token_ids", vocabulary)} if decode else {}

    encoded = encoded_small.unionByName(encoded_large.withColumns(decoded_cols))
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "checksum", *decoded_cols)


def decoded(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    The round trip is lossless, except that SentencePiece treats U+2581 as a space. Control tokens
    are dropped, null and unknown ids decode to `⁇`, and invalid UTF-8 decodes to U+FFFD.
    """
    decoder = _build_decoder(vocabulary)

    @F.arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return decode_pieces(token_ids)


def _build_decoder(vocabulary: Vocabulary) -> Decoder:
    piece_bytes = [piece.encode() for piece in vocabulary.pieces]
    piece_bytes[vocabulary.unknown_id] = _UNKNOWN_TEXT.encode()
    for byte, piece_id in enumerate(vocabulary.byte_ids):
        piece_bytes[piece_id] = bytes([byte])
    lookup = pa.array(piece_bytes, pa.binary())
    unknown_id = vocabulary.unknown_id

    def decode_slice(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = flatten(
            lookup.take(np.where((ids >= 0) & (ids < len(lookup)), ids, unknown_id))
        )
        raw_texts = unflatten(
            data, offsets[lengths_to_offsets(_list_lengths(id_lists))]
        ).to_pylist()
        texts = [text.removeprefix(b" ").decode(errors="replace") for text in raw_texts]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())

    def decode(id_lists: pa.ListArray) -> pa.Array:
        row_ranges = split_ranges_by_size(_list_lengths(id_lists), _LATTICE_BATCH_BYTES)
        return pa.concat_arrays(
            [decode_slice(id_lists[start:end]) for start, end in row_ranges]
        )

    return decode


def _get_lattice(model: Broadcast) -> Lattice:
    """Return the model's lattice, cached per worker so that its pair cache is reused too."""
    if "lattice" not in model.value:
        model.value["lattice"] = Lattice(Vocabulary(**model.value["vocabulary"]))
    return model.value["lattice"]


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for row, text in enumerate(batch["text"].to_pylist()):
                chunks = []
                for start in range(0, len(text), chunk_chars):
                    left_overlap = min(start, overlap)
                    end = start + chunk_chars
                    relative_end = (
                        left_overlap + chunk_chars if end < len(text) else None
                    )
                    chunks.append(
                        Chunk(
                            text[start - left_overlap : end + overlap],
                            left_overlap,
                            relative_end,
                        )
                    )
                chunk_texts, starts, ends = zip(*chunks)
                columns = {
                    "doc_id": pa.repeat(batch["doc_id"][row], len(chunk_texts)),
                    "checksum": pa.repeat(batch["checksum"][row], len(chunk_texts)),
                    "number": np.arange(len(chunk_texts)),
                    "text": pa.array(chunk_texts, pa.string()),
                    "start": pa.array(starts, pa.int32()),
                    "end": pa.array(ends, pa.int32()),
                }
                yield pa.record_batch(columns)

    return texts.mapInArrow(split_texts, _CHUNK_SCHEMA)


def _resolve_chunk_boundaries(chunks: DataFrame, model: Broadcast) -> DataFrame:
    """Find how far before a chunk's start (`lead`) and end (`next_lead`) the best pieces begin."""

    def compute_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _LATTICE_BATCH_BYTES):
            batch_chunks = [
                Chunk(**row) for row in batch.select(Chunk._fields).to_pylist()
            ]
            leads, matrices = zip(
                *compute_transfer_matrices(_get_lattice(model), batch_chunks)
            )
            columns = {
                "leads": list(leads),
                "scores": [matrix.ravel() for matrix in matrices],
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "number": batch["number"], **columns}
            )

    def resolve_document(document: pa.Table) -> pa.Table:
        document = document.sort_by("number")
        leads = document["leads"].to_pylist()
        scores = document["scores"].to_numpy()
        states = find_best_states(
            [flat.reshape(len(rows), -1) for flat, rows in zip(scores, leads)]
        )
        best_leads = pa.array(
            [*(lead[state] for lead, state in zip(leads, states)), 0], pa.int32()
        )
        keys = document.select(["doc_id", "number"])
        return keys.append_column("lead", best_leads[:-1]).append_column(
            "next_lead", best_leads[1:]
        )

    key_schema = "doc_id bigint, number bigint"
    matrices = chunks.mapInArrow(
        compute_matrices, f"{key_schema}, leads array<bigint>, scores array<double>"
    )
    return matrices.groupBy("doc_id").applyInArrow(
        resolve_document, f"{key_schema}, lead int, next_lead int"
    )


def _encode_texts(
    texts: DataFrame, model: Broadcast, decoder: Decoder | None = None
) -> DataFrame:
    """Replace `text` with its best-path `token_ids`, adding `decoded` if a decoder is given."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _DEDUP_BATCH_BYTES):
            token_ids = _find_best_paths(_get_lattice(model), batch["text"])
            encoded = batch.drop_columns("text").append_column("token_ids", token_ids)
            yield (
                encoded.append_column("decoded", decoder(token_ids))
                if decoder
                else encoded
            )

    schema = texts.drop("text").schema.toDDL() + ", token_ids array<int>"
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded string" if decoder else schema
    )


def _find_best_paths(lattice: Lattice, texts: pa.Array) -> pa.ListArray:
    """Return token ids per text. Pieces never span words, so each distinct word is encoded once."""
    data, text_offsets = flatten(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = unflatten(data, word_offsets).dictionary_encode()

    paths = [pa.array([], pa.list_(pa.int32()))]
    distinct_words = pa.record_batch({"text": words.dictionary.cast(pa.string())})
    for batch in split_batches([distinct_words], _LATTICE_BATCH_BYTES):
        ids, id_offsets = lattice.encode(batch["text"].to_pylist())
        paths.append(pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids))
    ids_by_word = pa.concat_arrays(paths).take(words.indices)
    offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets))
    return pa.ListArray.from_arrays(offsets, ids_by_word.values)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
