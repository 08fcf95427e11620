"""Check encoding and decoding against the `sentencepiece` library."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from sitewarden.llm import queries
from sitewarden.llm.sentence_pieces import SentencePieceTokenizer
from sitewarden.llm.tables import SENTENCE_PIECE_FILE, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, stored, collect_column
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCE_PIECE_FILE)
    )


@pytest.fixture(scope="module")
def pieces(spark):
    return SentencePieceTokenizer(spark, resolve_tokenizer_path(SENTENCE_PIECE_FILE))


def write_model_file(path, entries):
    """Write a synthetic unigram model protobuf from (piece, score, piece_type) entries."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    path.write_bytes(
        b"".join(
            encode_field(
                1,
                encode_field(1, piece.encode())
                + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
            )
            for piece, score, piece_type in [("<unk>", 0, 2), *entries]
        )
    )
    return str(path)


def test_encode_matches_library_on_sample_documents(spark, sample, library):
    rows = stored(sample, "documents", "doc_id", "text")
    encoded = [(doc_id, library.encode(text)) for doc_id, text in rows]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert collect_sorted_rows(queries.encode_documents(spark, sample)) == expected


def test_encode_matches_library_on_edge_cases_runs_and_concatenated_pieces(
    documents, pieces, library
):
    rng = random.Random(0)
    vocab = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    concatenated = ["".join(rng.choices(vocab, k=8)) for _ in range(3000)]
    ties = [
        "".join(rng.choices(" a.-=\n", [9, 3, 3, 3, 3, 1], k=40)) for _ in range(1000)
    ]
    runs = [char * length for char in " a=" for length in (*range(1, 40), 9001)]
    texts = [*EDGE_CASE_TEXTS, "<s> <0x41> <unk> ▁", *concatenated, *ties, *runs]
    expected = library.encode([text or "" for text in texts])
    assert collect_column(documents(texts), pieces.encode("text")) == expected


def test_decode_matches_library_on_arbitrary_ids(spark, pieces, library):
    rng = random.Random(1)
    candidate_ids = [0, 1, 2, 259, 264, 28705, 28706, *range(100, 259, 7)]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(2000)]
    rows = [*enumerate(id_lists), (2000, None), (2001, [None, -1, 32_000])]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    expected = [*map(library.decode, id_lists), "", library.decode([0] * 3)]
    assert collect_column(df, pieces.decode("ids")) == expected


def test_edge_case_rows_round_trip(odd_documents, pieces):
    decoded_df = odd_documents.select("text", pieces.decode(pieces.encode("text")))
    assert [
        (text or "") == decoded for text, decoded in collect_sorted_rows(decoded_df)
    ] == [True] * 11
    assert decoded_df.limit(0).isEmpty()


def test_unigram_model_selects_most_likely_segmentation(spark, documents, tmp_path):
    rng = random.Random(2)
    vocab = {"".join(rng.choices("abc▁", k=rng.randint(1, 5))) for _ in range(200)}
    path = write_model_file(
        tmp_path / "model", [(piece, -rng.uniform(2, 9), 1) for piece in sorted(vocab)]
    )
    texts = ["".join(rng.choices("abc é", [5, 5, 5, 2, 1], k=20)) for _ in range(500)]
    library = SentencePieceProcessor(model_file=path)
    actual = collect_column(
        documents(texts), SentencePieceTokenizer(spark, path).encode("text")
    )
    # Compare sorted IDs, since permutations of the same pieces have the same score.
    assert list(map(sorted, actual)) == list(map(sorted, library.encode(texts)))
    assert library.decode(actual) == library.decode(library.encode(texts))


def test_rejects_user_defined_pieces(spark, tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        SentencePieceTokenizer(
            spark, write_model_file(tmp_path / "model", [("a", -1, 1), ("<x>", 0, 4)])
        )
