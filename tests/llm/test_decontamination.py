"""Test the q-gram filter and banded alignment against brute-force alignment of every window with every text."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import decontamination, passage_index
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.passage_index import MatchRule, PassageIndex
from tallyhouse.llm.queries import contamination_report
from tallyhouse.operators.frames import constant_table
from tests.comparing import sort_rows, get_physical_plan, rows_of
from tests.llm.made_up import (
    documents,
    edited,
    levenshtein,
    edge_case_documents,
    random_text,
)


def make_benchmark_df(spark, items):
    return constant_table(spark, items, "item_id bigint, text string")


def covered(spans):
    return {
        (row, passage_idx, pos)
        for row, passage_idx, start, stop, *_ in spans
        for pos in range(start, stop)
    }


@pytest.mark.parametrize("seed", range(6))
def test_filter_and_alignment_have_no_false_negatives_or_positives(seed, monkeypatch):
    if seed % 2:
        monkeypatch.setattr(passage_index, "STRETCH", 150)
        monkeypatch.setattr(passage_index, "_HITS_AT_ONCE", 20)
    rng = Random(seed)
    rule = MatchRule(window=24, stride=5, error_rate=0.17, q=3 + seed % 3)
    passages = [
        "".join(rng.choices("abc", k=length))
        for length in (1, 2, 4, 7, 10, 17, 24, 25, 41)
    ] + ["a" * 30]
    texts = ["", "a" * 200]
    for _ in range(60):
        prefix, suffix = (
            "".join(rng.choices("abc", k=rng.choice([0, 0, 20]))) for _ in range(2)
        )
        texts.append(
            prefix
            + edited(rng, rng.choice(passages), rng.randint(0, 7), "abc")
            + suffix
        )
    expected = {
        (row, passage_idx, start, stop): edits
        for row, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        for start, stop in rule.windows(len(passage))
        if (edits := levenshtein(passage[start:stop], text, anywhere=True))
        <= rule.budget(stop - start)
    }

    index = PassageIndex(passages, rule)
    alignments = [hit for hits in index.matched_windows(texts) for hit in zip(*hits)]
    alignments.sort(key=lambda hit: hit[2], reverse=True)

    assert {
        (row, index.window_text(window)): edits for row, window, edits in alignments
    } == {
        (row, passages[passage_idx][start:stop]): edits
        for (row, passage_idx, start, stop), edits in expected.items()
    }
    assert covered(index.copies(texts)) == covered(expected)
    assert max(expected.values()) == rule.budget(rule.window)


def test_finds_excerpt_with_max_edits_at_any_offset():
    item = random_text(Random(3), 40)
    # Synthetic data: every 64-character excerpt, each with six corrupted characters.
    excerpts = [item[start : start + 64] for start in range(len(item) - 63)]
    texts = [
        "".join("#" if pos % 10 == 7 else char for pos, char in enumerate(text))
        for text in excerpts
    ]

    matches = {
        tuple(match) for match in PassageIndex([item], MatchRule()).copies(texts)
    }

    assert matches == {(start, 0, start, start + 64, 6) for start in range(len(texts))}


def test_alignment_count_scales_linearly_on_repetitive_input():
    def count_alignments(scale):
        index = PassageIndex(["0 " * 500 * scale], MatchRule())
        texts = ["0 " * 5000 * scale]
        assert index.copies(texts).tolist() == [[0, 0, 0, 1000 * scale, 0]]
        return sum(len(windows) for _, windows, _ in index.matched_windows(texts))

    assert count_alignments(2) < 2.1 * count_alignments(1) < 5000


def test_hash_collisions_do_not_merge_windows(monkeypatch):
    monkeypatch.setattr(passage_index, "_WINDOW_MULTIPLIER", 0)

    assert PassageIndex(["one", "two", "one"], MatchRule()).copies(["a two", "one"])[
        :, :2
    ].tolist() == [
        [0, 1],
        [1, 0],
        [1, 2],
    ]


def test_report_matches_brute_force_for_any_item_length(spark, tmp_path):
    rng, rule = Random(6), MatchRule()
    items = [
        "".join(rng.choices("abcdefgh漢字語文", k=length)) for length in range(1, 71)
    ]
    items += [
        "what is 17 times 23?",
        "十七乘以二十三是多少?",
        "".join(rng.choices("mnopq", k=192)),
    ]
    texts = [
        f"{'.' * rng.randrange(3)}{edited(rng, item, rng.randrange(8))}"
        for item in items[:70]
    ]
    texts += [*items[70:72], f"{items[72][:64]} ... {items[72][-64:]}", "", "..."]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark_df(spark, list(enumerate(items))).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    def find_matches(text):
        for item_id, item in enumerate(items):
            windows = rule.windows(len(item)).tolist() if set(item) & set(text) else []
            distances = [
                (levenshtein(item[start:stop], text, anywhere=True), start, stop)
                for start, stop in windows
            ]
            if hits := [
                entry
                for entry in distances
                if entry[0] <= rule.budget(entry[2] - entry[1])
            ]:
                yield min(hits)[0], -len(
                    {pos for _, start, stop in hits for pos in range(start, stop)}
                ), item_id

    def build_expected_row(doc_id, matches):
        edits, neg_chars, item_id = min(matches, default=(None, None, None))
        return (
            doc_id,
            bool(matches),
            len(matches),
            item_id,
            edits,
            neg_chars and -neg_chars,
        )

    report = rows_of(contamination_report(spark, str(tmp_path)))

    assert report == [
        build_expected_row(doc_id, list(find_matches(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert [row[3:] for row in report[70:72]] == [
        (70, 0, 20),
        (71, 0, 11),
    ] and 128 <= report[72][5] < 150


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_chars": 500}, {"block_chars": 500, "blocks_per_pass": 2}],
    ids=["one block", "one pass", "several passes"],
)
def test_detects_leaks_and_keeps_clean_documents(spark, sizes):
    rng = Random(2)
    short_item = random_text(rng, 8)
    medium_item = random_text(rng, 40)
    long_item = random_text(rng, 150)
    items = [
        (1, short_item),
        (2, medium_item),
        (2, medium_item),
        (None, long_item),
        (4, None),
        (5, " "),
        (6, "Yes?"),
    ]
    leaks = {
        1: (f"{random_text(rng, 20)} {short_item} {random_text(rng, 20)}", 1),
        2: (medium_item.upper().replace(" ", "\n  "), 2),
        3: (random_text(rng, 9) + edited(rng, medium_item, 15), 2),
        4: (f"{random_text(rng, 100_000)} {long_item[470:542]}", None),
        6: ("oh, yes?", 6),
        7: (long_item, None),
    }
    clean_rows = [
        *edge_case_documents(),
        (5, f"{medium_item[:45]} {random_text(rng, 20)} {medium_item[-45:]}"),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *((doc_id, text) for doc_id, (text, _) in leaks.items()),
            (1, leaks[1][0]),
        ],
    )
    benchmark_df = make_benchmark_df(spark, items)

    results = find_contamination(docs_df, benchmark_df, **sizes).collect()
    decontaminated_df = drop_contaminated(docs_df, benchmark_df, **sizes)

    best_matches = sort_rows(
        (row.doc_id, row.matches[0].item_id) for row in results if row.contaminated
    )
    assert best_matches == [
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, None),
        (6, 6),
        (7, None),
    ]
    assert {row.doc_id: row.matches for row in results if row.doc_id in (2, 7)} == {
        2: [(0, 2, 0, len(medium_item), len(medium_item))],
        7: [(0, None, 0, len(long_item), len(long_item))],
    }
    assert decontaminated_df.columns == docs_df.columns and rows_of(
        decontaminated_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_driver_fetches_only_normalized_blocks_one_at_a_time(spark, monkeypatch):
    rng = Random(4)
    texts = [random_text(rng, 20) for _ in range(12)]
    benchmark_df = make_benchmark_df(
        spark, [(i, text.upper().replace(" ", " " * 9)) for i, text in enumerate(texts)]
    )
    docs_df = documents(spark, enumerate(texts))
    fetched_blocks = []

    def spy_on(fetch):
        def fetch_and_record(df):
            rows = list(fetch(df))
            fetched_blocks.append(
                [value for row in rows for value in row if isinstance(value, str)]
            )
            return rows

        return fetch_and_record

    with monkeypatch.context() as patch:
        for name in ("collect", "toLocalIterator"):
            patch.setattr(type(docs_df), name, spy_on(getattr(type(docs_df), name)))
        result_df = find_contamination(docs_df, benchmark_df, block_chars=1000)

    assert sorted(text for block in fetched_blocks for text in block) == sorted(texts)
    assert max(len("".join(block)) for block in fetched_blocks) < 1000 + max(
        map(len, texts)
    )
    assert sorted(
        (row.doc_id, *match) for row in result_df.collect() for match in row.matches
    ) == [(i, 0, i, 0, len(text), len(text)) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("blocks_per_pass", "passes"), [(decontamination.BLOCKS_PER_PASS, 1), (4, 3)]
)
def test_blocks_share_passes_without_materializing_document_text(
    spark, configure, monkeypatch, blocks_per_pass, passes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(8)
    stored_dfs = []
    original_store = decontamination.store
    items = [(i, random_text(rng, 30)[:135] + ".") for i in range(10)]
    # Clean texts are sampled from the benchmark's words, so most of their q-grams occur in the benchmark.
    words = " ".join(text for _, text in items).split()
    texts = [
        items[i // 30][1] if i % 30 == 0 else " ".join(rng.sample(words, 50))
        for i in range(300)
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, items)

    def store_spy(df):
        stored_dfs.append(df)
        return original_store(df)

    monkeypatch.setattr(decontamination, "store", store_spy)
    result_df = find_contamination(
        docs_df, benchmark_df, block_chars=199, blocks_per_pass=blocks_per_pass
    )

    assert (
        sum("search(" in get_physical_plan(df) for df in [*stored_dfs, result_df])
        == passes
    )
    assert not any({"doc_id", "text"} <= set(df.columns) for df in stored_dfs)
    assert passes > 1 or get_physical_plan(result_df).count(
        "Exchange"
    ) == get_physical_plan(docs_df).count("Exchange")
    assert rows_of(result_df, "doc_id", "matches.item_id") == [
        (i, [] if i % 30 else [i // 30]) for i in range(300)
    ]


def test_text_buffer_is_bounded_even_for_empty_texts(monkeypatch):
    monkeypatch.setattr(decontamination, "_HELD_BYTES", 1000)
    batches = [["a" * 300]] * 4 + [["b" * 5000]] + [[""] * 10] * 3

    buffers = [
        texts.to_pylist()
        for texts in decontamination._buffer_texts(map(pa.array, batches))
    ]

    assert list(map(len, buffers)) == [3, 2, 20, 10] and sum(buffers, []) == sum(
        batches, []
    )


def test_single_block_is_searched_once_without_shuffle(spark):
    docs_df = constant_table(spark, [(1, "text")], "doc_id bigint, text string")

    plan = get_physical_plan(
        drop_contaminated(docs_df, make_benchmark_df(spark, [(1, "x" * 50)]))
    )

    assert "Exchange" not in plan and plan.count("search(") == 1


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "x" * 50)])
        ).collect()
        == []
    )
    assert rows_of(
        find_contamination(
            documents(spark, [(1, "x" * 50)]), make_benchmark_df(spark, [])
        )
    ) == [(1, False, [])]
