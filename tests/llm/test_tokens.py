import json
import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm.batches import PieceCache
from holdfast.llm.merge_transducer import MergeTransducer
from holdfast.llm.pair_grammar import Grammar, compress
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from holdfast.llm.tokenization import Encoder, byte_merges, read_tokenizer
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows

_EDGE_CASE_CHARS = [*"'slta1!.,<é中😀 \n\t\0\x1c\x85\xa0\u2003\u3000\u0301²"]
_EDGE_CASE_CHARS += ["'ll", "'re", "'S", "  ", "the", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    texts = [
        "".join(rng.choices(_EDGE_CASE_CHARS, k=rng.randint(1, 14)))
        for _ in range(3_000)
    ]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(200)) for _ in range(50)
    ]
    texts += [
        "a" * 30_001,
        "=" * 5_000 + " " * 3_000 + "x",
        "".join(rng.choices("aeinst", k=20_000)),
    ]
    shuffled = [*enumerate(texts), *make_edge_case_rows(rng)]
    rng.shuffle(shuffled)
    return shuffled


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_match_reference_tokenizer(spark, library, rows):
    expected = [
        (doc_id, len((text or "").encode()), len(encode_token_ids(library, text)))
        for doc_id, text in rows
    ]
    assert to_multiset(count_tokens(documents(spark, rows)).collect()) == to_multiset(
        expected
    )
    assert count_tokens(documents(spark, [])).isEmpty()


def test_transducer_counts_tokens_in_concatenated_words_across_cache_evictions(library):
    rng = random.Random(11)
    transducer = MergeTransducer(
        byte_merges(json.loads(read_tokenizer())), max_transitions=20_000
    )
    words = sorted(
        token for token in library.get_vocab() if token.isascii() and token.isalpha()
    )
    for piece in words + ["".join(rng.sample(words, 3)) for _ in range(3_000)]:
        assert transducer.count(piece.encode()) == len(
            library.model.tokenize(piece)
        ), piece


def test_non_byte_level_tokenizer_supports_encoding_but_not_counting(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello,  World. Again", ""]
    ids, lengths = Encoder(read_tokenizer(path), end_id=7)(pa.array(texts))
    assert (
        ids.tolist() == [*encode_token_ids(Tokenizer.from_file(path), texts[0]), 7, 7]
        and lengths[1] == 1
    )
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), path)


def test_piece_cache_computes_each_piece_once_until_full():
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces.to_pylist())
        or pc.binary_length(pieces),
        max_bytes=25,
    )
    batches = [[b"aa", b"b", b"aa"], [b"b", b"cccc"], [b"aa"]]
    assert [cache(pa.array(batch)).to_pylist() for batch in batches] == [
        [2, 1, 2],
        [1, 4],
        [2],
    ]
    assert cache_misses == [b"aa", b"b", b"cccc", b"aa"]


def test_lookup_does_not_copy_piece_cache():
    cache = PieceCache(pc.binary_length)
    cache(pa.array([b"%d" % i for i in range(200_000)]))
    pool = pa.default_memory_pool()
    allocated_before = pool.total_bytes_allocated()
    assert cache(pa.array([b"17", b"unseen"])).to_pylist() == [2, 6]
    assert pool.total_bytes_allocated() - allocated_before < 100_000


def test_piece_cache_handles_hash_collisions():
    cache = PieceCache(pc.binary_reverse)
    colliding_pieces = [b"x" * 10 + bytes([byte]) + b"x" * 40 for byte in range(50)]
    for batch in (
        colliding_pieces[:20],
        [b"", b"\0", b"\0\0"],
        colliding_pieces[::-1],
        [],
        [b"\0", *colliding_pieces[10:30], b""],
    ):
        assert cache(pa.array(batch, pa.binary())).to_pylist() == [
            piece[::-1] for piece in batch
        ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 7, 70_000]), min_size=1),
    st.integers(1, 60),
    st.data(),
)
def test_grammar_round_trips_any_range(pattern, repeats, data):
    ids = pattern * repeats
    grammar = Grammar.from_bytes(**compress(np.array(ids)).to_bytes())
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("alphabet", [1_000, 70_000])
def test_compresses_repeated_sequences(alphabet):
    ids = np.tile(np.random.default_rng(0).permutation(alphabet), 8)
    grammar = Grammar.from_bytes(**compress(ids).to_bytes())
    assert len(grammar.sequence) < len(ids) / 100
    assert (
        grammar.lengths[alphabet:] == grammar.lengths[grammar.rules].sum(axis=1)
    ).all()
    assert (grammar.extract(0, len(ids)) == ids).all()


def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, many_ranges, tmp_path, library, rows
):
    token_dir = write_token_files(
        documents(spark, rows), str(tmp_path), end_id=2, shard_bytes=10_000
    )
    actual = sorted(
        read_token_files(spark, token_dir).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, *encode_token_ids(library, text), 2) for doc_id, text in rows]
    assert to_multiset((row.doc_id, *row.ids) for row in actual) == to_multiset(
        expected
    )
    assert [row.doc_id for row in actual] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None, None]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    stream = [token for row in actual for token in row.ids]
    for start, stop in [
        (0, 1),
        (777, 40_000),
        (len(stream) - 5, len(stream) + 5),
        (9, 9),
    ]:
        parts = sorted(read_token_range(spark, token_dir, start, stop).collect())
        assert [token for part in parts for token in part.ids] == stream[start:stop]


def test_writing_empty_corpus_preserves_previous_version(spark, tmp_path):
    first_dir = write_token_files(
        documents(spark, [(1, None)]), str(tmp_path), end_id=258
    )
    second_dir = write_token_files(documents(spark, []), str(tmp_path), end_id=258)
    assert read_token_files(spark, first_dir, packed=True).collect() == [
        (1, 0, 1, b"\x02\x01\x00\x00")
    ]
    assert read_token_files(spark, second_dir).isEmpty()


def test_read_coalesces_small_files(spark, many_ranges, tmp_path):
    conf_overrides = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        token_dir = write_token_files(
            documents(spark, [(n, "word") for n in range(60)]), str(tmp_path), end_id=2
        )
        tokens_df = read_token_files(spark, token_dir)
        assert (
            tokens_df.count() == 60
            and tokens_df.rdd.getNumPartitions()
            <= spark.sparkContext.defaultParallelism
        )
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
