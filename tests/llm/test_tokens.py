"""Encoding, counting and packing against the tokenizers library."""

import json
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.llm import bpe, packing, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPEC = bpe.read_spec(FILE)
LIBRARY = Tokenizer.from_file(FILE)

TEXTS = [
    "It's a test of the tokenizer, isn't it?",
    "",
    None,
    "   leading   and trailing   ",
    "x²³¹¼ ٣٤ Ⅷ ½ 　 _under_score_ naïve 東京 😀😀\x1c\x85\xa0",
    "<|endoftext|>between<|endoftext|><|endoftext|>",
    "a" * 5000 + "-" * 700 + " " * 300 + "\n" * 50,
    "word " * 3000,
    "word " * 3000,
]

pieces = st.one_of(
    st.text(max_size=12),
    st.sampled_from([" ", "\n", "'s", "'ll", "<|endoftext|>", "the", " and", "ing", "\t\t", "１２", "ß", "é"]),
)


def ids_by_library(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(pieces, max_size=12).map("".join))
def test_encoders_agree_with_library(text):
    expected = ids_by_library(text)
    tokenizer = bpe.load(SPEC)
    assert tokenizer.encode(text).tolist() == expected
    assert bpe.ids_of(bpe.compiled(SPEC), text).tolist() == expected
    assert bpe.load_bytes(SPEC).decode(np.array(expected, dtype=np.int64)) == LIBRARY.decode(expected, skip_special_tokens=False)


MODEL = json.loads(SPEC)["model"]
RANKS = {tuple(pair): rank for rank, pair in enumerate(MODEL["merges"])}


def merged(symbols):
    """Merge the pair of lowest rank, leftmost first, until none is left."""
    parts = list(symbols)
    while pairs := [(RANKS[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in RANKS]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_every_token_merges_to_itself():
    """Longest matching relies on it: a token that merging never makes could not be used."""
    assert all(merged(name) == [name] for name in list(MODEL["vocab"])[::25])


def test_neighbours_fit_as_merging_says():
    tokenizer = bpe.load(SPEC)
    names = {token: name for name, token in MODEL["vocab"].items()}
    rng = np.random.default_rng(3)
    for left, right in rng.integers(0, 3000, size=(4000, 2)).tolist():
        joined = [names[left], names[right]]
        assert tokenizer.fit(left, right) == (merged("".join(joined)) == joined), joined


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")


def test_columns(docs):
    encoded = docs.withColumn("ids", bpe.encode_column("text", SPEC)).withColumn("back", bpe.decode_column("ids", SPEC))
    for row in encoded.collect():
        assert row.ids == ids_by_library(row.text)
        assert row.back == (row.text or "")


def test_context_totals_match_direct_sums(docs):
    counted = token_counts.add_token_counts(docs, SPEC)
    lengths = [len(ids_by_library(t)) for t in TEXTS]
    assert sorted(r.n_tokens for r in counted.collect()) == sorted(lengths)
    rows = token_counts.context_totals(token_counts.length_histogram(counted)).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for row in rows:
        limit = row.context_limit
        assert row.documents == Counter(lengths)[limit]
        assert row.documents_within == sum(n <= limit for n in lengths)
        assert row.documents_cut == sum(n > limit for n in lengths)
        assert row.quantile == pytest.approx(row.documents_within / len(lengths))
        assert row.tokens_kept == sum(min(n, limit) for n in lengths)
        assert row.tokens_total == sum(lengths)


def test_counts_of_nothing(docs):
    counted = token_counts.add_token_counts(docs.limit(0), SPEC)
    assert token_counts.context_totals(token_counts.length_histogram(counted)).count() == 0


def check_packing(rows, texts, length, end_id):
    expected = {i: [*ids_by_library(t), *([] if end_id is None else [end_id])] for i, t in texts.items()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, dtype="<u4")
        assert row.doc_tokens == len(expected[row.doc_id]) and 0 < len(ids) <= length
        by_doc[row.doc_id].append((row.start, ids.tolist()))
        by_sequence[row.sequence_id].append((row.offset, len(ids)))
    for doc, ids in expected.items():
        assert [t for _, part in sorted(by_doc[doc], key=lambda p: p[0]) for t in part] == ids
        assert [s for s, _ in sorted(by_doc[doc], key=lambda p: p[0])] == np.cumsum([0, *[len(p) for _, p in sorted(by_doc[doc], key=lambda p: p[0])]])[:-1].tolist()
    used = []
    for parts in by_sequence.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
        used.append(at)
    return used


@pytest.mark.parametrize("length, open_sequences, slack", [(64, 4, 0), (64, 1, 5), (2048, 64, 16)])
def test_packing_keeps_every_token_once(docs, length, open_sequences, slack):
    rows = packing.pack(docs, SPEC, length, end_id=1, open_sequences=open_sequences, slack=slack).collect()
    check_packing(rows, dict(enumerate(TEXTS)), length, 1)


def test_packing_leaves_little_padding(spark):
    texts = {i: "several words here " * (1 + i * 37 % 211) for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").coalesce(1)
    used = check_packing(packing.pack(docs, SPEC, 512).collect(), texts, 512, None)
    assert sum(used) / (512 * len(used)) > 0.97


def test_packing_ignores_other_columns_and_takes_no_rows(docs):
    assert packing.pack(docs.limit(0), SPEC).count() == 0
    odd = docs.withColumn("ids", F.lit("x")).withColumn("sequence_id", F.lit(1))
    assert packing.pack(odd, SPEC, end_id=1).select("doc_id").distinct().count() == len(TEXTS)


def test_checksum_covers_little_endian_ids(docs):
    row = packing.pack(docs.filter("doc_id = 0"), SPEC, end_id=1).withColumn("crc", F.crc32("ids")).first()
    assert row.crc == zlib.crc32(np.array([*ids_by_library(TEXTS[0]), 1], dtype="<u4").tobytes())


def test_a_very_long_word(spark):
    letters = np.random.default_rng(4).integers(97, 123, 400_000).astype(np.uint8).tobytes().decode()
    for word in (letters, "a" * 400_000):
        docs = spark.createDataFrame([(1, word)], "doc_id bigint, text string")
        row = docs.select(bpe.round_trip_column("text", SPEC).alias("coded")).select("coded.*").first()
        assert row.ids == ids_by_library(word) and row.decoded == word
