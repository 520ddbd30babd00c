import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, greatest, lit

from dockcast.llm import frames
from dockcast.llm.arrays import split_batches
from dockcast.llm.repeats import (
    Occurrences,
    pack_first_shuffle,
    from_varints,
    lane_count,
    pack,
    pack_second_shuffle,
    to_varints,
    unpack_occurrences,
)
from dockcast.llm.words import TokenizedTexts
from tests.compare import to_sorted_tuples
from tests.llm.corpus import sliding_windows, tokenize_words

TEXTS = st.lists(st.none() | st.text("ab \n\x00\u00a0é", max_size=40), max_size=6)
INTEGERS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_are_equal_iff_windows_are_equal(texts, size):
    words = TokenizedTexts(pa.array(["cut off", *texts], pa.string())[1:])
    assert words.strings().to_pylist() == [
        word for text in texts for word in tokenize_words(text)
    ]
    windows = [
        window
        for text in texts
        for window in sliding_windows(tokenize_words(text), size)
    ]
    hashes = words.rabin_karp(words.windows(size)[0], size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(INTEGERS))
def test_varints_round_trip(values):
    assert from_varints(to_varints(np.array(values, np.int64))[0]).tolist() == values


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2**63 - 1),
            INTEGERS,
            st.integers(0, 2**40),
            st.integers(0, 3),
        )
    )
)
def test_packed_occurrences_round_trip(occurrences):
    fingerprints, owners, positions, buckets = (
        np.array(occurrences, np.int64).reshape(-1, 4).T
    )
    packets = pack(
        Occurrences(fingerprints.astype(np.uint64), owners, positions), buckets
    )
    assert len(packets) == len(set(buckets))
    unpacked = zip(
        *[
            column.tolist()
            for column in unpack_occurrences(pa.Table.from_batches([packets]))
        ]
    )
    assert sorted(unpacked) == sorted(occurrence[:3] for occurrence in occurrences)


def test_two_stage_shuffle_packs_densely_and_routes_correctly_with_millions_of_buckets():
    # One batch of text, with the bucket count of a corpus of about 100 TB.
    n_occurrences, n_buckets = 700_000, 17_000_000
    fingerprints = np.random.default_rng(0).integers(0, 2**64, n_occurrences, np.uint64)
    occurrences = Occurrences(fingerprints, *np.divmod(np.arange(n_occurrences), 500))
    buckets = fingerprints % np.uint64(n_buckets)
    n_lanes = lane_count(n_buckets)
    packets = pack_first_shuffle(occurrences, buckets, n_lanes)
    assert len(packets) < n_occurrences / 100 and packets.nbytes < 13 * n_occurrences
    assert (
        pack_first_shuffle(
            Occurrences(*(column[::-1] for column in occurrences)),
            buckets[::-1],
            n_lanes,
        )["bucket"]
        == packets["bucket"]
    )

    repacked = pa.Table.from_batches(
        [pack_second_shuffle(pa.Table.from_batches([packets[7:8]]), n_lanes)]
    )
    actual = zip(
        *unpack_occurrences(repacked),
        np.repeat(repacked["bucket"].to_numpy(), repacked["n_marks"].to_numpy()),
    )
    assert sorted(actual) == sorted(
        zip(*(column[buckets // n_lanes == 7] for column in (*occurrences, buckets)))
    )


def test_split_batches_bounds_size_and_preserves_rows():
    texts = ["x" * size for size in (300, 0, 5000, 300, 300, 300, 300, 1)]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], "text", 1000)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1])) < 1000 for batch in batches)


def test_salted_join_matches_unsalted_join_on_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 10)
    df = spark.range(300).withColumn("key", greatest(col("id") - 200, lit(0)))
    key_counts_df = (
        df.filter("key < 50").groupBy("key").agg(count("*").alias("n_members"))
    )
    joined_df = frames.salted_join(df, key_counts_df, ["key"], col("id"), "left")
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        df.join(key_counts_df, "key", "left")
    )
