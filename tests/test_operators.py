"""Tests comparing the generic operators with brute-force results on the code paths for large and skewed tables."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import constant_table
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.joins import (
    anti_join,
    as_of_lookup,
    lookup,
    key_pruning_filter,
    in_batch_key_range,
)
from tallyhouse.operators.numbering import (
    with_running_total,
    lower_medians,
    number_rows_by_group,
    number_rows,
    top_n_rows,
)
from tallyhouse.operators.ranges import RangePartitioner
from tallyhouse.operators.sketches import find_heavy_hitters
from tallyhouse.operators.skew import HotKeys
from tallyhouse.operators.winners import (
    first_per_key,
    flag_first_row,
    propagate_first_values,
)
from tests.comparing import (
    sort_rows,
    max_partition_fraction,
    get_physical_plan,
    rows_of,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark, configure):
    """Return 30,000 rows, using 16 shuffle partitions: a third have key 7, a third null, and the rest unique keys."""
    configure({"spark.sql.shuffle.partitions": "16"})
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 2 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_without_partition_skew(spark, skewed, how):
    lookup_df = spark.range(20_000).selectExpr(
        "CAST(id div 2 AS int) AS key", "id AS partner"
    )

    salted_df = lookup(skewed, lookup_df, ["key"], how)
    plain_df = skewed.join(lookup_df, "key", how)

    assert rows_of(salted_df) == rows_of(plain_df)
    assert max_partition_fraction(salted_df) < 0.2 < max_partition_fraction(plain_df)


def test_lookup_broadcasts_only_within_threshold(spark, configure, skewed):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})

    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(skewed, spark.range(100).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup(skewed, spark.range(1000).toDF("key"), ["key"])
    )


def test_large_table_is_prefiltered_by_semi_join_before_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    large_df = spark.range(50_000).selectExpr("nullif(id, 0) AS key", "id AS partner")
    small_df = constant_table(spark, [(5,), (-1,), (None,)], "key bigint")

    joined = lookup(small_df, large_df, ["key"])
    unmatched = anti_join(small_df, large_df, ["key"])

    assert "LeftSemi, BuildRight" in get_physical_plan(
        joined
    ) and "LeftSemi, BuildRight" in get_physical_plan(unmatched)
    assert rows_of(joined) == [(None, None), (-1, None), (5, 5)] and rows_of(
        unmatched
    ) == [(-1,)]


def test_in_batch_key_range_keeps_only_null_and_in_range_keys(spark):
    stored_df = spark.range(10).selectExpr("nullif(id, 0) AS id")

    assert rows_of(
        stored_df.filter(in_batch_key_range("id", spark.range(6, 9, 2)))
    ) == [(None,), (6,), (7,), (8,)]
    assert rows_of(stored_df.filter(in_batch_key_range("id", spark.range(0)))) == [
        (None,)
    ]


def test_uniformly_distributed_keys_are_not_salted(skewed):
    assert not HotKeys.of(skewed, ["id"])
    assert not HotKeys.of(skewed.limit(0), ["key"])


def test_propagate_first_values_spreads_hot_key_across_partitions(skewed):
    result = propagate_first_values(
        skewed.dropna().withColumn("first_id", F.col("id")),
        ["key"],
        [-F.col("id")],
        ["first_id"],
    )

    assert rows_of(result, "id", "first_id") == [
        (n, n if n % 3 else 29_997) for n in range(30_000) if n % 3 != 1
    ]
    assert max_partition_fraction(result) < 0.2


def test_flag_first_row_flags_one_row_per_key_including_hot_and_null_keys(skewed):
    df = skewed.union(skewed.filter("id < 3")).withColumn(
        "value", F.expr("nullif(id % 2, 0)")
    )

    flagged_df = flag_first_row(df, ["key"], ["id"], ["value"])

    assert rows_of(flagged_df.filter("is_first"), "id") == [
        (n,) for n in range(30_000) if n < 2 or n % 3 == 2
    ]
    assert rows_of(flagged_df.filter("differs"), "id") == [
        (n,) for n in range(30_000) if n % 3 == 1 - n % 2
    ]
    assert max_partition_fraction(flagged_df) < 0.2


def test_first_per_key_keeps_first_row_values_including_nulls(spark):
    df = constant_table(
        spark,
        [(1, 2, "late"), (1, 1, None), (None, 5, "x")],
        "key int, place int, city string",
    )

    result = first_per_key(df, ["key"], ["place"], ["city"], rows=F.count("*"))

    assert rows_of(result) == [(None, "x", 1), (1, None, 2)]


def test_anti_join_is_null_safe(spark):
    source_df, target_df = (
        constant_table(spark, keys, "key int")
        for keys in ([(1,), (2,), (None,)], [(1,), (None,)])
    )

    assert rows_of(anti_join(source_df, target_df, ["key"])) == [(2,)]


@pytest.mark.parametrize("tasks", ["1", "3", "11"])
def test_row_numbers_are_consecutive_and_ordered_for_any_partition_count(
    spark, configure, tasks
):
    configure({"spark.sql.shuffle.partitions": tasks})
    df = (
        spark.range(5000)
        .selectExpr("IF(id = 17, NULL, CAST(id AS string)) AS key")
        .repartition(5)
    )

    numbered = number_rows(
        df, ["key"], "number", after=100, skip=F.isnull("key"), count="rows"
    )

    sorted_keys = sorted(str(number) for number in range(5000) if number != 17)
    assert rows_of(numbered) == [
        (None, None, 5000),
        *((key, n, 5000) for n, key in enumerate(sorted_keys, start=101)),
    ]


@pytest.mark.parametrize("tasks", ["1", "7"])
def test_number_rows_by_group_starts_each_group_at_one(spark, configure, tasks):
    configure({"spark.sql.shuffle.partitions": tasks})
    sizes = [3, 0, 2000, 1, 500, 0]
    rows = [(group, -i) for group, size in enumerate(sizes) for i in range(size)]

    numbered = number_rows_by_group(
        constant_table(spark, rows, "kind int, key int"),
        "kind",
        len(sizes),
        ["key"],
        "number",
    )

    assert list(map(rows_of, numbered)) == [
        [(n - size, n) for n in range(1, size + 1)] for size in sizes
    ]


def test_running_totals_accumulate_across_partitions(spark):
    amounts = [
        Decimal(cents).scaleb(-2)
        for cents in Random(1).choices(range(-500, 10**12), k=700)
    ]
    df = constant_table(
        spark, list(enumerate(amounts)), "place int, amount decimal(15,2)"
    )

    totals = with_running_total(df, [F.desc("place")], "amount")

    expected = [
        (n, total, sum(amounts))
        for n, total in enumerate(accumulate(reversed(amounts)), start=1)
    ]
    assert rows_of(totals, "position", "running_total", "grand_total") == expected


def test_lower_medians_handles_groups_spanning_partitions(spark):
    rng = Random(2)
    groups = {
        key: rng.choices(range(-300, 300), k=size)
        for key, size in enumerate([1, 2, 2000, 3, 10])
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]

    medians = lower_medians(
        constant_table(spark, rows, "key int, value int"), ["key"], "value"
    )

    assert rows_of(medians) == [
        (key, median_low(values)) for key, values in groups.items()
    ]


def test_top_n_rows_breaks_ties_by_secondary_sort_keys(spark):
    df = constant_table(
        spark, [("b", 2), ("c", 9), ("a", 2), ("d", 1)], "name string, score int"
    )

    assert rows_of(top_n_rows(df, [-F.col("score"), "name"], 2)) == [
        (1, "c", 9),
        (2, "a", 2),
    ]


def test_as_of_lookup_returns_latest_version_including_nulls(spark):
    rng = Random(4)
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(30)]
    versions = [
        (key, day, rng.choice(["A", "B", None]))
        for key in range(4)
        for day in rng.sample(days, key * 6)
    ]
    rows = [
        (n, rng.choice([3, 3, 3, 0, 1, 2, 9, None]), rng.choice([*days, None]))
        for n in range(600)
    ]

    result = as_of_lookup(
        constant_table(spark, rows, "id int, key int, day date"),
        constant_table(spark, versions, "key int, since date, name string"),
        ["key"],
        "day",
        "since",
    )

    def get_version_as_of(key, day):
        candidates = [
            (since, name)
            for version_key, since, name in versions
            if version_key == key and day and since <= day
        ]
        return max(candidates, default=(None, None))

    assert rows_of(result, "id", "since", "name") == [
        (row_id, *get_version_as_of(key, day)) for row_id, key, day in rows
    ]


def test_connected_components_handles_long_chain_large_star_and_cycle(spark):
    chain = Random(6).sample(range(-40, 40), 80)
    star = [(5000, leaf) for leaf in range(1000, 1500)]
    edges = [*zip(chain, chain[1:]), *star, (90, 91), (91, 92), (92, 90), (7000, 7000)]

    roots = connected_components(
        constant_table(spark, edges + edges[:9], "one bigint, other bigint")
    )

    components = [range(-40, 40), [*range(1000, 1500), 5000], range(90, 93)]
    assert rows_of(roots) == sort_rows(
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    )


def test_frequent_itemsets_finds_all_sizes_with_one_oversized_basket(spark):
    rng = Random(7)
    items = [f"item {number}" for number in range(12)]
    baskets = [set(rng.sample(items, rng.randrange(1, 5))) for _ in range(80)] + [
        set(items[:6])
    ] * 3
    baskets.append({*items, *(f"rare {number}" for number in range(500))})
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    result = frequent_itemsets(
        constant_table(spark, rows, "basket int, item string"), least=4
    )

    subsets = (
        subset for size in range(2, 13) for subset in combinations(sorted(items), size)
    )
    support_counts = (
        (list(subset), sum(basket.issuperset(subset) for basket in baskets))
        for subset in subsets
    )
    assert rows_of(result) == sort_rows(
        entry for entry in support_counts if entry[1] >= 4
    )


def test_heavy_hitters_are_exact_at_threshold_boundary(spark):
    keys = [1] * 3000 + [2] * 100 + [3] * 99 + list(range(10, 6811))

    result = find_heavy_hitters(
        constant_table(spark, [(key,) for key in keys], "key int"),
        ["key"],
        Fraction(1, 100),
    )

    assert rows_of(result) == [
        (key, count, 10_000) for key, count in Counter(keys).items() if count >= 100
    ]


@pytest.mark.parametrize("count", [1, 2, 7, 64, 20_000])
def test_range_partitioner_matches_binary_search(spark, count):
    partitioner = RangePartitioner(
        ("high", "low"), tuple((start // 3 * 2, start % 3) for start in range(count))
    )
    df = spark.range(-9, 5 * count).selectExpr(
        "id DIV 5 AS high", "INT(pmod(id, 5)) - 1 AS low"
    )

    rows = df.select("*", partitioner.number()).collect()

    assert all(
        range_id == max(bisect_right(partitioner.starts, (high, low)) - 1, 0)
        for high, low, range_id in rows
    )


def test_row_numbers_match_with_and_without_range_partitioner(spark):
    df = spark.range(5000).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id % 50, 1)) AS key", "id"
    )
    partitioner = RangePartitioner.of(df, 8)
    options = {"after": 10, "skip": F.col("id") % 7 == 0, "count": "rows"}

    numbered = number_rows(df, ["key", "id"], "number", ranges=partitioner, **options)

    assert (
        len(partitioner) == 8
        and max_partition_fraction(partitioner.partition(df)) < 0.2
    )
    assert rows_of(numbered) == rows_of(
        number_rows(df, ["key", "id"], "number", **options)
    )
    assert (
        len(RangePartitioner.of(df, 8, min_rows=2000)) == 2
        and len(RangePartitioner.of(df.limit(0), 8)) == 1
    )


def test_key_pruning_filter_keeps_batch_keys_and_skips_gaps(spark):
    ids = spark.range(-5, 1000)
    batch = ids.filter("id IN (-5, 3, 500, 998, 999)")

    assert rows_of(ids.filter(key_pruning_filter(batch, "id"))) == [
        (key,) for key in (*range(-5, 4), 500, 998, 999)
    ]
    assert ids.filter(key_pruning_filter(batch.limit(0), "id")).isEmpty()
