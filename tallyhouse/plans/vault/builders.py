"""Build hubs, links and satellites from typed sales records with a ``load_date`` column."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import (
    country_name,
    normalized_country,
    normalized_currency,
)
from tallyhouse.functions.dates import date_key, date_parts
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import anti_join, lookup, in_batch_key_range
from tallyhouse.operators.numbering import number_rows_by_group, number_rows
from tallyhouse.operators.skew import HotKeys, repartition_by_key
from tallyhouse.operators.winners import first_row_flags, first_per_key, flag_first_row
from tallyhouse.plans.intake.lines import LINE_KEY, has_line_key
from tallyhouse.plans.vault.model import (
    CUSTOMER,
    DATE,
    INCREMENTAL_HUBS,
    HUBS,
    LINKS,
    LOAD_DAY,
    ORDER_LINE,
    PRODUCT_CATEGORY,
    SALES,
    SALES_ORG_COUNTRY,
    SATELLITE_VARIANTS,
    UNKNOWN_ID,
    Hub,
    Link,
)
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.sources.scratch import materialize, materialize_and_collect_distinct

Transform = Callable[[DataFrame], DataFrame]

_HUB_RESOLUTION_GROUPS = (
    (CUSTOMER,),
    (ORDER_LINE,),
    (DATE,),
    PRODUCT_CATEGORY.hubs,
    SALES_ORG_COUNTRY.hubs,
)


def with_business_keys(records: DataFrame) -> DataFrame:
    """Add the derived business keys and attributes. An incomplete order line key is set to null in both columns."""
    derived_cols = {
        "country_code": normalized_country("country"),
        "currency": normalized_currency("currency"),
        "date_id": date_key("order_date"),
        **date_parts("order_date"),
        **{key_col: F.when(has_line_key(), F.col(key_col)) for key_col in LINE_KEY},
    }
    return records.withColumns(derived_cols).withColumn(
        "country_name", country_name("country_code")
    )


def is_key_missing(hub: Hub) -> Column:
    """Return a predicate that is true when the hub's business key is null."""
    return F.isnull(hub.key[0])


def format_business_key(hub: Hub) -> Column:
    """Format the business key as a string, joining composite keys with ``-``. A missing key yields null."""
    key_string = (
        F.format_string(hub.key_format, *hub.key)
        if hub.key_format
        else F.concat_ws("-", *hub.key)
    )
    return F.when(~is_key_missing(hub), key_string)


def prune_stored_hub(hub: Hub, stored_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Prune the order line hub to the batch's order number range. Other hubs are returned unchanged.

    This filters out old orders, which make up most of the largest hub.
    """
    return (
        stored_df.filter(in_batch_key_range("order_number", keyed_df))
        if hub is ORDER_LINE
        else stored_df
    )


def build_new_hub_rows(
    hub: Hub,
    keyed_df: DataFrame,
    stored_df: DataFrame | None = None,
    *,
    by_arrival: bool = False,
) -> DataFrame:
    """Return the business keys not yet in the stored hub, each with a new surrogate id and its first load date.

    Ids continue without gaps from the maximum stored id, in key order. With ``by_arrival``, keys are sorted by load
    date first, so merging several deliveries at once assigns the same ids as merging them sequentially.
    """
    keys_df = keyed_df.groupBy(*hub.key).agg(F.min("load_date").alias("load_date"))
    max_id = 0
    if stored_df is not None:
        keys_df = anti_join(
            keys_df, prune_stored_hub(hub, stored_df, keyed_df), hub.key
        )
        max_id = max(stored_df.agg(F.max(hub.id)).first()[0] or 0, 0)
    order_by = (
        ["load_date", format_business_key(hub)]
        if by_arrival
        else [format_business_key(hub)]
    )
    numbered_df = number_rows(
        keys_df, order_by, hub.id, after=max_id, skip=is_key_missing(hub)
    )
    return numbered_df.select(
        F.coalesce(hub.id, F.lit(UNKNOWN_ID)).alias(hub.id), "load_date", *hub.key
    )


def build_hubs(
    keyed_df: DataFrame,
    hubs: Sequence[Hub] = HUBS,
    stored_dfs: Mapping[str, DataFrame] | None = None,
) -> dict[Hub, DataFrame]:
    """Build the new rows of each hub, using one job for order lines and a concurrent job for all master-data hubs."""
    stored_dfs, master_hubs = stored_dfs or {}, [
        hub for hub in hubs if hub is not ORDER_LINE
    ]
    jobs = (
        [lambda: _build_new_master_hub_rows(master_hubs, keyed_df, stored_dfs)]
        if master_hubs
        else []
    )
    if ORDER_LINE in hubs:
        jobs.append(
            lambda: {
                ORDER_LINE: build_new_hub_rows(
                    ORDER_LINE, keyed_df, stored_dfs.get(ORDER_LINE.table.name)
                )
            }
        )
    hub_dfs = ChainMap(*run_concurrently(keyed_df.sparkSession, *jobs))
    return {hub: hub_dfs[hub] for hub in hubs}


def _build_new_master_hub_rows(
    hubs: list[Hub], keyed_df: DataFrame, stored_dfs: Mapping[str, DataFrame]
) -> dict[Hub, DataFrame]:
    """Compute :func:`build_new_hub_rows` for several hubs with single-column keys, using one scan and one sort."""

    def build_key_struct(hub: Hub) -> Column:
        return F.struct(
            F.lit(hubs.index(hub)).alias("hub"),
            F.col(hub.key[0]).cast("string").alias("key"),
        )

    def cast_key(hub: Hub) -> Column:
        return F.col("key").try_cast(hub.key_fields[0].type)

    keys_df = keyed_df.select(
        F.inline(F.array(*map(build_key_struct, hubs))), "load_date"
    )
    keys_df, max_ids = (
        keys_df.groupBy("hub", "key").agg(F.min("load_date").alias("load_date")),
        {},
    )
    if stored_hubs := [hub for hub in hubs if hub.table.name in stored_dfs]:
        df = union_all(
            stored_dfs[hub.table.name]
            .select(build_key_struct(hub), hub.id)
            .toDF("entry", "id")
            for hub in stored_hubs
        )
        keys_df = anti_join(keys_df, df.select("entry.*"), ["hub", "key"])
        max_ids = dict(
            df.groupBy("entry.hub").agg(F.greatest(F.max("id"), F.lit(0))).collect()
        )
    padded_keys = (
        F.when(
            F.col("hub") == hubs.index(hub),
            F.format_string(hub.key_format, cast_key(hub)),
        )
        for hub in hubs
        if hub.key_format
    )
    numbered_dfs = number_rows_by_group(
        keys_df,
        "hub",
        len(hubs),
        [F.isnull("key"), F.coalesce(*padded_keys, "key")],
        "number",
    )
    return {
        hub: df.select(
            F.when(F.isnull("key"), UNKNOWN_ID)
            .otherwise(F.col("number") + max_ids.get(hub_index, 0))
            .alias(hub.id),
            "load_date",
            cast_key(hub).alias(hub.key[0]),
        )
        for hub_index, (hub, df) in enumerate(zip(hubs, numbered_dfs))
    }


def resolve_hub_ids(
    df: DataFrame, hub_dfs: Mapping[Hub, DataFrame], skew_from: DataFrame | None = None
) -> DataFrame:
    """Replace each hub's business key with its surrogate id."""
    resolved_df = df
    for hub, hub_df in hub_dfs.items():
        ids_df = hub_df.select(*hub.key, hub.id)
        resolved_df = _finalize_hub_id(
            hub,
            lookup(
                resolved_df,
                ids_df,
                hub.key,
                skew_from=df if skew_from is None else skew_from,
            ),
        )
    return resolved_df


def _finalize_hub_id(hub: Hub, joined_df: DataFrame) -> DataFrame:
    return joined_df.withColumn(
        hub.id, F.when(is_key_missing(hub), UNKNOWN_ID).otherwise(F.col(hub.id))
    ).drop(*hub.key)


def _resolve_with_skew_handling(
    df: DataFrame,
    hub: Hub,
    hub_df: DataFrame,
    hot_keys: HotKeys,
    transform: Transform,
    hot_transform: Transform,
) -> DataFrame:
    """Apply ``transform`` per business key and replace the key with its surrogate id, in a single shuffle.

    Rows with hot keys are not repartitioned by key. They use ``hot_transform`` and a salted join instead.
    """
    ids_df = hub_df.select(*hub.key, hub.id)
    # Cast the join key up front, because an implicit widening cast in the join would trigger another shuffle.
    df = df.withColumns(
        {name: F.col(name).cast(ids_df.schema[name].dataType) for name in hub.key}
    )
    non_skewed_df = df.filter(~hot_keys.holds_row()) if hot_keys else df
    joined_dfs = [
        transform(
            repartition_by_key(non_skewed_df, hub.key, hot_keys.counted_rows)
        ).join(ids_df, hub.key, "left")
    ]
    if hot_keys:
        joined_dfs.append(
            hot_keys.join(
                hot_transform(df.filter(hot_keys.holds_row())),
                ids_df.filter(hot_keys.holds_row()),
                "left",
            )
        )
    return _finalize_hub_id(hub, union_all(joined_dfs))


def resolve_distinct(
    keyed_df: DataFrame, hub_dfs: Mapping[Hub, DataFrame], *columns: str
) -> DataFrame:
    """Return the distinct combinations of hub ids and ``columns``, deduplicating before the id lookups."""
    key_cols = [column for hub in hub_dfs for column in hub.key]
    return resolve_hub_ids(
        keyed_df.select(*key_cols, *columns).distinct(), hub_dfs, skew_from=keyed_df
    )


def resolve_records(
    keyed_df: DataFrame, hub_dfs: Mapping[Hub, DataFrame], order_by: Sequence[str]
) -> tuple[dict[Hub, DataFrame], set[int]]:
    """Return a scratch table of records with ids and attributes for each hub, plus the load dates as epoch days.

    Each incremental hub gets its own table, so its shuffle excludes other hubs' attributes. The remaining hubs share
    a table if they are linked. Except for order lines, duplicates are aggregated into one row with a ``records`` count.
    """

    def materialize_group(group: tuple[Hub, ...]) -> tuple[DataFrame, set[int]]:
        if group[0] in INCREMENTAL_HUBS:
            df = _resolve_and_flag_records(keyed_df, group[0], hub_dfs, order_by)
        else:
            df = _resolve_variant_counts(
                keyed_df, {hub: hub_dfs[hub] for hub in group}, order_by
            )
        return materialize_and_collect_distinct(df, F.expr(LOAD_DAY))

    groups = [
        selected
        for group in _HUB_RESOLUTION_GROUPS
        if (selected := tuple(hub for hub in group if hub in hub_dfs))
    ]
    results = map_concurrently(keyed_df.sparkSession, materialize_group, groups)
    return {hub: df for group, (df, _) in results.items() for hub in group}, results[
        groups[0]
    ][1]


def _aggregate_attribute_variants(
    keyed_df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Group by delivery and ``columns``, returning each group's ``records`` count and first row position."""
    *delivery_cols, position_col = order_by
    grouped = keyed_df.groupBy(*dict.fromkeys(["load_date", *delivery_cols, *columns]))
    return grouped.agg(
        F.min(position_col).alias(position_col), F.count("*").alias("records")
    )


def _resolve_variant_counts(
    keyed_df: DataFrame, hub_dfs: Mapping[Hub, DataFrame], order_by: Sequence[str]
) -> DataFrame:
    """Return each delivery's attribute variants with their hub ids, ``records`` count and first row position."""
    columns = [name for hub in hub_dfs for name in (*hub.key, *hub.attributes)]
    return resolve_hub_ids(
        _aggregate_attribute_variants(keyed_df, columns, order_by),
        hub_dfs,
        skew_from=keyed_df,
    )


def _resolve_and_flag_records(
    keyed_df: DataFrame,
    hub: Hub,
    hub_dfs: Mapping[Hub, DataFrame],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the records with an incremental hub's id and attributes, plus the columns needed to build its links.

    Flags the first record per key and load, and any records that differ from it, so the satellite and its variants
    can be derived by filtering. Any other incremental hub keeps its business key, as a lookup would add a shuffle.
    """
    linked_hubs = {
        other for link in LINKS if _get_source_hub(link) is hub for other in link.hubs
    }
    other_hubs = [
        other for other in hub_dfs if other in linked_hubs and other is not hub
    ]
    columns = [
        *(name for key_hub in (hub, *other_hubs) for name in key_hub.key),
        *hub.attributes,
    ]
    if hub is CUSTOMER:
        # Customer data repeats on every order line. Pre-aggregating it also reduces skew from high-volume customers.
        records = materialize(
            _aggregate_attribute_variants(keyed_df, columns, order_by)
        )
    else:
        records = keyed_df.select(*dict.fromkeys(["load_date", *order_by, *columns]))
    resolved_df = resolve_hub_ids(
        records,
        {
            other: hub_dfs[other]
            for other in other_hubs
            if other not in INCREMENTAL_HUBS
        },
    )
    version_key = [*hub.key, "load_date"]
    return _resolve_with_skew_handling(
        resolved_df,
        hub,
        hub_dfs[hub],
        HotKeys.of(records, hub.key),
        lambda partitioned_df: partitioned_df.withColumns(
            first_row_flags(version_key, order_by, hub.attributes)
        ),
        # Flagging hot keys takes up to four passes, so materialize their rows to avoid rescanning the other keys.
        lambda skewed_df: flag_first_row(
            materialize(skewed_df), version_key, order_by, hub.attributes
        ),
    )


def _get_source_hub(link: Link) -> Hub:
    """Return the hub whose resolved records are used to build the link."""
    return next(hub for hub in (ORDER_LINE, CUSTOMER, *link.hubs) if hub in link.hubs)


def build_link_rows(
    link: Link, resolved_dfs: Mapping[Hub, DataFrame], hub_dfs: Mapping[Hub, DataFrame]
) -> DataFrame:
    """Return the distinct combinations of a link's hub ids, each with its first load date."""
    records = resolved_dfs[_get_source_hub(link)]
    columns = [
        CUSTOMER.key[0] if link is SALES and hub is CUSTOMER else hub.id
        for hub in link.hubs
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*columns).agg(F.min("load_date").alias("load_date"))

    if link is not SALES:
        return deduplicate(records)
    sales_df = _resolve_with_skew_handling(
        records,
        CUSTOMER,
        hub_dfs[CUSTOMER],
        HotKeys.of(records, CUSTOMER.key),
        deduplicate,
        deduplicate,
    )
    return sales_df.select(*link.ids, "load_date")


def satellite_rows(
    hub: Hub, resolved_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return one satellite row per hub id and load date, using the attributes of the first record."""
    if hub.derived:
        return resolved_df.select(*hub.satellite.columns).distinct()
    if hub in INCREMENTAL_HUBS:
        return resolved_df.filter("is_first").select(*hub.satellite.columns)
    return first_per_key(resolved_df, hub.satellite.key, order_by, hub.attributes)


def find_discarded_variants(
    hub: Hub, resolved_df: DataFrame, satellite_df: DataFrame
) -> DataFrame:
    """Return the attribute variants that differ from the satellite row with the same key and load date.

    For an incremental hub, ``satellite_df`` only needs to contain the versions stored before these records.
    """
    key_cols = list(hub.satellite.key)
    attributes = F.struct(
        *(
            F.col(field.name).cast(field.type).alias(field.name)
            for field in hub.attribute_fields
        )
    )
    stored_df = satellite_df.select(*key_cols, attributes.alias("held"))
    if hub in INCREMENTAL_HUBS:
        record_count = (
            F.col("records") if hub is CUSTOMER else F.lit(1).alias("records")
        )
        joined_df = lookup(
            resolved_df.select(
                *key_cols, *hub.attributes, "differs", "row_num", record_count
            ),
            stored_df,
            key_cols,
        )
        conflicts_df = joined_df.filter(
            F.coalesce(attributes != F.col("held"), "differs")
        )
        discarded_df = conflicts_df.groupBy(*hub.satellite.columns).agg(
            F.sum("records").alias("count")
        )
    else:
        incoming_df = resolved_df.groupBy(*hub.satellite.columns).agg(
            F.sum("records").alias("count")
        )
        discarded_df = incoming_df.join(stored_df, key_cols).filter(
            attributes != F.col("held")
        )
    variants_df = discarded_df.select(
        F.lit(hub.satellite.name), "load_date", hub.id, F.to_json(attributes), "count"
    )
    return variants_df.toDF(*SATELLITE_VARIANTS.columns)


def build_vault(
    records: DataFrame, order_by: Sequence[str], hubs: Sequence[Hub] = HUBS
) -> dict[str, DataFrame]:
    """Build a new vault's tables for the given hubs and return them by table name, without publishing them.

    The sales link is materialized in a scratch table because its consumers read it more than once.
    """
    keyed_df = with_business_keys(records)
    hub_dfs = build_hubs(keyed_df, hubs)
    resolved_dfs, _ = resolve_records(keyed_df, hub_dfs, order_by)
    link_dfs = {
        link: build_link_rows(link, resolved_dfs, hub_dfs)
        for link in LINKS
        if set(link.hubs) <= set(hubs)
    }
    return (
        {hub.table.name: df for hub, df in hub_dfs.items()}
        | {
            link.table.name: materialize(df) if link is SALES else df
            for link, df in link_dfs.items()
        }
        | {
            hub.satellite.name: satellite_rows(hub, resolved_dfs[hub], order_by)
            for hub in hubs
        }
    )
