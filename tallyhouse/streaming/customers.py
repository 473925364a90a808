"""Stream typed records into the Data Vault customer hub and satellite."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.merge import upsert
from tallyhouse.operators.winners import first_per_key
from tallyhouse.plans.vault.builders import build_new_hub_rows, resolve_hub_ids
from tallyhouse.plans.vault.model import CUSTOMER
from tallyhouse.sources.layer import LayerTransaction
from tallyhouse.sources.schema import Field, Model
from tallyhouse.sources.scratch import materialize
from tallyhouse.streaming.feed import StreamingPipeline

SOURCE_SYSTEM = "order_lines"

HUB = CUSTOMER.table
# Store row_num with each version, because a record with a lower row_num from the same delivery may arrive later.
SATELLITE = replace(
    CUSTOMER.satellite,
    fields=(*CUSTOMER.satellite.fields, Field("row_num", "bigint")),
    partition="unix_date(load_date)",
)
LIVE_CUSTOMERS = Model("live_customers", (HUB, SATELLITE))


def load_batch(draft: LayerTransaction, records: DataFrame) -> None:
    """Assign the next surrogate keys to new customers, then upsert the batch's versions into the satellite."""
    versions = materialize(
        first_per_key(
            records, [*CUSTOMER.key, "load_date"], ["row_num"], SATELLITE.attributes
        )
    )
    new_hub_rows = build_new_hub_rows(CUSTOMER, versions, draft[HUB.name])
    draft.append(
        {HUB.name: new_hub_rows.withColumn("source_system", F.lit(SOURCE_SYSTEM))}
    )
    upsert(
        draft,
        SATELLITE.name,
        resolve_hub_ids(versions, {CUSTOMER: draft[HUB.name]}),
        _deduplicate_versions,
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, SATELLITE.key, ["row_num"], SATELLITE.attributes)


PIPELINE = StreamingPipeline("order_lines", LIVE_CUSTOMERS, load_batch)
