import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sitewarden.llm import queries
from sitewarden.llm.byte_bpe import WordTokenizer
from sitewarden.llm.hilbert import hilbert_keys
from sitewarden.llm.packing import pack_documents
from sitewarden.llm.tables import BYTE_BPE_FILE, resolve_tokenizer_path
from sitewarden.llm.word_memory import WordIdCache
from tests.llm.corpus import EDGE_CASE_TEXTS, stored
from tests.support import collect_sorted_rows


def reference_token_ids(texts, tokenizer_file=BYTE_BPE_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def collect_packed_sequences(documents_df, sequence_length):
    return sorted(
        pack_documents(
            documents_df, resolve_tokenizer_path(BYTE_BPE_FILE), sequence_length
        ).collect()
    )


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    parts = [
        *"   \n\n\t\r\x1c\x85\xa0\u2003\u2028\u3000é'sa1.東🧯",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    texts = texts + EDGE_CASE_TEXTS[1:]
    tokenizer = WordTokenizer(resolve_tokenizer_path(name))
    for batch in (texts[:2000], texts, [""], []):
        actual = tokenizer.encode(pa.array(batch, pa.string()))
        assert actual.to_pylist() == reference_token_ids(batch, name)


def test_batched_bpe_merges_match_reference_tokenizer():
    rng = random.Random(1)
    parts = [*"aaaeeelnostZéßøжиΩאب", "the", "ing", "tion", "aaaa"]
    prefixes = ["", " ", " ", "\n", "\n\n", "\n\n\n", " \n"]
    suffixes = ["", "", "...", *".,;:!?'"]
    words = [
        "".join(
            [rng.choice(prefixes), *rng.choices(parts, k=i % 24), rng.choice(suffixes)]
        )
        for i in range(12_000)
    ]
    code_point_texts = [
        f" th{chr(code_point)}e.\n{chr(code_point)}," for code_point in range(0x900)
    ]
    texts = [*words, "".join(words), *code_point_texts]
    actual = WordTokenizer(resolve_tokenizer_path(BYTE_BPE_FILE)).encode(
        pa.array(texts)
    )
    assert actual.to_pylist() == reference_token_ids(texts)


def test_plain_text_added_token_is_not_split(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    text = "a dry standpipe. Or two"
    tokenizer.add_tokens(["standpipe."])
    tokenizer.save(path := str(tmp_path / "extended.json"))
    assert WordTokenizer(path).encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


@pytest.mark.parametrize(
    ("most_bytes", "slot_bits", "forgets"),
    [(2**20, 22, False), (2**20, 1, True), (0, 22, True)],
)
def test_cache_overflow_or_collision_only_causes_reencoding(
    most_bytes, slot_bits, forgets
):
    words = [
        b"",
        b"a",
        b"a\0",
        b"a",
        b"eight by",
        b"nine byte",
        b"the same ends, the same ends",
    ]
    cache = WordIdCache(most_bytes, slot_bits)
    encode_calls = []

    def encode_as_bytes(uncached_words):
        encode_calls.append(uncached_words.to_pylist())
        return pa.array(map(list, encode_calls[-1]), pa.list_(pa.int32()))

    for batch in (words, words[::-1], [b"the same ENDS, the same ends"], []):
        actual = cache.ids_of(pa.array(batch, pa.large_binary()), encode_as_bytes)
        assert actual.to_pylist() == [list(word) for word in batch]
    assert (len(encode_calls[0]), bool(encode_calls[1])) == (5, forgets)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1)) == {1}


def test_each_sample_token_is_packed_exactly_once(spark, sample, many_partitions):
    doc_ids, texts = zip(*stored(sample, "documents", "doc_id", "text"), strict=True)
    ids_by_doc = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids)
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) == 1024
    assert sum(length < 1024 for length in sequence_lengths.values()) <= 8


def test_packs_all_edge_case_rows(odd_documents):
    rows = collect_sorted_rows(odd_documents, "doc_id", "text")
    expected = zip(rows, reference_token_ids(text for _, text in rows), strict=True)
    unpacked = []
    for sequence in collect_packed_sequences(odd_documents, 100):
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        for piece in sequence.pieces:
            unpacked += [[piece.doc_id]] * (piece.start == 0)
            unpacked[-1] += ids[piece.offset : piece.offset + piece.length]
    assert Counter(map(tuple, unpacked)) == Counter(
        (row[0], *ids, 0) for row, ids in expected
    )
    assert collect_packed_sequences(odd_documents.limit(0), 100) == []


@pytest.mark.parametrize(("rows", "stored_ids"), [(3, 16), (4, 4), (16, 16)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    documents, rows, stored_ids
):
    [sequence] = collect_packed_sequences(documents([None] * rows), 16)
    assert (sequence.n_tokens, len(sequence.ids)) == (rows, 4 * stored_ids)


def test_documents_on_same_topic_are_packed_together(documents):
    rng = random.Random(0)
    topics = [[str(rng.randrange(500)) for _ in range(25)] for _ in range(10)]
    texts = [" ".join(rng.choices(topics[i % 10], k=150)) for i in range(300)]
    pieces = [
        piece
        for sequence in collect_packed_sequences(documents(texts), 1024)
        for piece in sequence.pieces
    ]
    topic_order = [piece.doc_id % 10 for piece in pieces if piece.start == 0]
    assert np.mean(np.diff(topic_order) == 0) > 0.7
