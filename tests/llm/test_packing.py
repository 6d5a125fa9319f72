"""Tests that sequence packing preserves all tokens, minimises padding and co-locates BM25 neighbours."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    get_tokenizer_path,
    unpack_token_ids,
)
from tillhouse.llm.bm25 import (
    DOCUMENT_KEY_COLUMNS,
    ShardIndex,
    find_top_k_neighbours,
    build_index,
    get_document_weights,
    with_document_keys,
)
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.queries import load_packing_vocabulary
from tillhouse.session import default_settings


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_packing_vocabulary(spark)


def collect_term_weights(docs) -> pa.Array:
    weighted_df = with_document_keys(docs).join(
        get_document_weights(build_index(docs)), DOCUMENT_KEY_COLUMNS
    )
    return pa.array(
        [
            weights
            for _, weights in sorted(weighted_df.select("doc_id", "weights").collect())
        ],
        pa.binary(),
    )


def test_shard_scores_match_reference_bm25_with_global_statistics(spark):
    texts = [prose(seed, 20 + seed) for seed in range(90)] + [""]
    weights = collect_term_weights(documents(spark, enumerate(texts)).repartition(3))
    bags = [Counter(text.replace(".", " ").split()) for text in texts]
    doc_freqs = Counter(term for bag in bags for term in bag)
    mean_length = sum(bag.total() for bag in bags) / len(bags)

    def bm25_weight(term: str, bag: Counter) -> float:
        idf = math.log(
            1 + (len(bags) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / mean_length))
        )

    scores = ShardIndex(
        pa.array([text.upper() for text in texts[30:]]), weights[30:]
    ).scores(0)
    assert scores[1:] == pytest.approx(
        [sum(bm25_weight(term, bag) for term in bags[30]) for bag in bags[31:]],
        rel=1e-5,
    )


def test_rare_term_keeps_its_weight_in_large_vocabulary(spark):
    texts = [
        " ".join([f"pair{n // 2}", *(f"w{n}x{i}" for i in range(10_000))])
        for n in range(40)
    ]
    index = ShardIndex(
        pa.array(texts),
        collect_term_weights(documents(spark, enumerate(texts)).repartition(3)),
    )
    assert [index.scores(n)[n ^ 1] for n in range(40)] == pytest.approx(
        [math.log(1 + 38.5 / 2.5)] * 40
    )


def test_packs_every_token_exactly_once_without_gaps(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 20_000),
        *(prose(seed, seed) for seed in range(120)),
    ]
    rows = [*enumerate(texts), (50, texts[50]), (None, "no id")]
    docs = documents(spark, rows)
    packed_df = pack_documents(docs, vocabulary, window=100, shard_bytes=40_000)
    assert get_executed_plan(packed_df).count(" Exchange ") == 1
    chunks = packed_df.collect()

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(by_document[chunk.doc_id, chunk.copy])
            and 4 * chunk.length == len(chunk.ids) > 0
        )
        by_document[chunk.doc_id, chunk.copy] += unpack_token_ids(chunk.ids)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k"))
    expected = {
        (doc_id, 0): [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }
    assert by_document == expected | {(50, 1): expected[50, 0]}

    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == len(by_sequence[chunk.sequence_id])
        assert chunk.doc_tokens == len(expected[chunk.doc_id, 0])
        by_sequence[chunk.sequence_id] += unpack_token_ids(chunk.ids)
    partial_per_shard = Counter(
        sequence_id >> 32 for sequence_id, ids in by_sequence.items() if len(ids) != 100
    )
    assert (
        max(map(len, by_sequence.values())) == 100
        and set(partial_per_shard.values()) == {1}
        and len(partial_per_shard) > 2
    )

    padded = {
        key: ids + [9] * (100 - len(ids)) * (len(ids).bit_count() > 1)
        for key, ids in by_sequence.items()
    }
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df, 100, 9).collect()
    } == padded
    assert set(
        pack_documents(docs.repartition(7), vocabulary, 100, 40_000).collect()
    ) == set(chunks)


def test_final_job_shuffles_once_with_auto_broadcast_disabled(spark, vocabulary):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(n % 50, prose(n % 60)) for n in range(320)]
    packed_df = pack_documents(documents(session, rows), vocabulary, shard_bytes=40_000)
    assert get_executed_plan(packed_df).count(" Exchange ") == 1
    assert sorted(
        chunk.doc_id for chunk in packed_df.collect() if chunk.start == 0
    ) == sorted(n for n, _ in rows)


def test_weights_are_independent_of_term_range_size(spark, monkeypatch):
    docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *map(prose, range(40))])
    ).repartition(5)
    single_range_weights = collect_term_weights(docs)
    monkeypatch.setattr("tillhouse.llm.bm25._TERMS_PER_RANGE", 7)
    assert collect_term_weights(docs) == single_range_weights


def test_fills_window_with_documents_on_seed_topic(spark, vocabulary):
    docs = documents(
        spark, [(n, prose(n, 40, topic="abcdefgh"[n % 8])) for n in range(400)]
    )
    chunks = pack_documents(docs, vocabulary, window=512).collect()
    seeds = {chunk.sequence_id: chunk.doc_id for chunk in chunks if chunk.offset == 0}
    on_topic = [
        chunk.doc_id % 8 == seeds[chunk.sequence_id] % 8
        for chunk in chunks
        if chunk.offset
    ]
    assert sum(on_topic) > 0.85 * len(on_topic)


def test_duplicate_texts_do_not_skew_shards(spark, vocabulary):
    docs = documents(
        spark, [(n, [prose(0, 20), None, prose(n, 20)][n % 3]) for n in range(3000)]
    )
    first_chunks = (
        pack_documents(docs, vocabulary, shard_bytes=50_000)
        .filter("start = 0")
        .collect()
    )
    assert (
        len(first_chunks) == 3000
        and max(Counter(chunk.sequence_id >> 32 for chunk in first_chunks).values())
        < 500
    )


def test_null_ids_on_same_topic_do_not_skew_shards(spark, vocabulary):
    docs = documents(spark, [(None, f"weather report{n}") for n in range(3000)])
    first_chunks = (
        pack_documents(docs, vocabulary, shard_bytes=50_000)
        .filter("start = 0")
        .collect()
    )
    assert (
        len(first_chunks) == 3000
        and max(Counter(chunk.sequence_id >> 32 for chunk in first_chunks).values())
        < 500
    )
    assert {chunk.copy for chunk in first_chunks} == {0}


def test_packs_all_duplicate_rows_even_when_they_exceed_shard_size(spark, vocabulary):
    chunks = pack_documents(
        documents(spark, [(7, "again")] * 3000), vocabulary, shard_bytes=50_000
    ).collect()
    assert sorted(chunk.copy for chunk in chunks) == list(range(3000))
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == 3000
    assert len({chunk.sequence_id for chunk in chunks}) == math.ceil(2 * 3000 / 1024)


def test_colocates_documents_on_same_rare_topic_with_many_shards(spark, vocabulary):
    docs = documents(
        spark, [(n, prose(n, 20) + f" topic{n % 200}" * 6) for n in range(600)]
    )
    first_chunks = (
        pack_documents(docs, vocabulary, shard_bytes=20_000)
        .filter("start = 0")
        .collect()
    )
    topic_shards = {
        (chunk.doc_id % 200, chunk.sequence_id >> 32) for chunk in first_chunks
    }
    assert len(topic_shards) == 200 and len({shard for _, shard in topic_shards}) > 15


def test_sharded_top_k_neighbours_match_brute_force(spark):
    texts = [prose(seed, 20 + seed % 50) for seed in range(200)]
    docs = documents(spark, enumerate(texts)).repartition(8)
    index = build_index(docs)
    keys = dict(with_document_keys(docs).select("doc_id", "key").collect())
    bags = {
        keys[n]: Counter(text.replace(".", " ").split()) for n, text in enumerate(texts)
    }
    doc_freqs = Counter(term for bag in bags.values() for term in bag)
    mean_length = sum(bag.total() for bag in bags.values()) / len(bags)

    def bm25_score(query: Counter, bag: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() / mean_length)
        return sum(
            math.log(201 / (doc_freqs[t] + 0.5)) * bag[t] * 2.2 / (bag[t] + length_norm)
            for t in query
            if t in bag
        )

    actual_scores = defaultdict(list)
    for edge in find_top_k_neighbours(index, 10).orderBy("rank").collect():
        assert edge.score == pytest.approx(
            bm25_score(bags[edge.key], bags[edge.neighbour]), rel=1e-5
        )
        actual_scores[edge.key].append(edge.score)
    assert index.count() >= 8
    for key, query in bags.items():
        expected_scores = sorted(
            (
                bm25_score(query, bag)
                for other_key, bag in bags.items()
                if other_key != key
            ),
            reverse=True,
        )
        assert actual_scores[key] == pytest.approx(expected_scores[:10], rel=1e-5)


def test_neighbours_are_independent_of_block_size(spark, monkeypatch):
    rows = [*enumerate(EDGE_CASE_TEXTS), *((n % 90, prose(n % 30)) for n in range(120))]
    index = build_index(documents(spark, rows).repartition(12))
    single_block_neighbours = sorted(find_top_k_neighbours(index, 10).collect())
    monkeypatch.setattr("tillhouse.llm.bm25._BLOCK_BYTES", 100_000)
    assert (
        sorted(find_top_k_neighbours(index, 10).collect()) == single_block_neighbours
        and len(single_block_neighbours) == 900
    )


def test_sends_seeds_per_shard_and_pairs_each_shard_with_each_block_once(
    spark, monkeypatch
):
    index = build_index(
        documents(spark, enumerate(map(prose, range(120)))).repartition(12)
    )
    captured_dfs = []
    map_in_arrow = type(index).mapInArrow

    def spy_map_in_arrow(df, *args):
        captured_dfs.append(df)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(index), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr("tillhouse.llm.bm25._BLOCK_BYTES", 250_000)
    find_top_k_neighbours(index, 10)
    pairs = (
        captured_dfs[0]
        .selectExpr("block", "seeds.keys AS seeds", "others.keys AS others")
        .collect()
    )
    shards = sorted(shard.keys for shard in index.collect())
    assert {str(pair.seeds) for pair in pairs if pair.seeds} == set(map(str, shards))
    block_shard_pairs = sorted(
        (pair.block, pair.others) for pair in pairs if pair.others
    )
    blocks = sorted({pair.block for pair in pairs})
    assert len(blocks) > 1 and block_shard_pairs == [
        (block, shard) for block in blocks for shard in shards
    ]


def test_index_is_written_with_one_shard_per_row_group(spark):
    text_expr = "array_join(transform(sequence(1, 500), n -> string(pmod(hash(id, n), 200000))), ' ') AS text"
    docs = spark.range(0, 10 * 1024, numPartitions=1).selectExpr(
        "id AS doc_id", text_expr
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    ):
        footers = [pq.read_metadata(path) for path in build_index(docs).inputFiles()]
    assert [
        footer.row_group(n).num_rows
        for footer in footers
        for n in range(footer.num_row_groups)
    ] == [1] * 10


def test_duplicate_rows_are_indexed_once_but_counted_in_weights(spark):
    rows = [(0, "red fox"), (1, "red hen"), (0, "red fox"), (0, "red fox")]
    index = build_index(documents(spark, rows).coalesce(1))
    assert sorted(index.first().copies) == [1, 3]
    red_idf = math.log(5 / 4.5)
    fox_idf = math.log(5 / 3.5)
    weights = sorted(
        sorted(memoryview(row.weights).cast("f"))
        for row in get_document_weights(index).collect()
    )
    assert weights == [
        pytest.approx([0, red_idf], rel=1e-5),
        pytest.approx([red_idf, fox_idf], rel=1e-5),
    ]


def test_colocates_nearest_neighbours_with_different_top_weighted_terms(
    spark, vocabulary
):
    texts = [
        " ".join([*(f"pair{n // 2}x{i}" for i in range(20)), *[f"loud{n % 100}"] * 6])
        for n in range(200)
    ]
    first_chunks_df = pack_documents(
        documents(spark, enumerate(texts)), vocabulary, shard_bytes=5_000
    ).filter("start = 0")
    pair_shards = {
        (chunk.doc_id // 2, chunk.sequence_id >> 32)
        for chunk in first_chunks_df.collect()
    }
    assert len(pair_shards) == 100 and len({shard for _, shard in pair_shards}) > 15


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()
