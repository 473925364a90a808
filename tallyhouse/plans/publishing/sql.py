"""DuckDB SQL for the published layers' control totals, computed directly from the input rows."""

from __future__ import annotations

from tallyhouse.plans.publishing.other_site import MODELS
from tallyhouse.sources.schema import Table


def _build_totals_query(layer: str, table: Table) -> str:
    column_structs = ", ".join(
        f"""{{'name': '{name}', 'position': {position}, 'data_type': lower(typeof(any_value("{name}"))),
              'non_null': count("{name}"), 'total': sum(TRY_CAST("{name}"::VARCHAR AS DECIMAL(28, 6)))}}"""
        for position, name in enumerate(table.columns, start=1)
    )
    return f"""
    SELECT run, '{layer}' AS layer, '{table.name}' AS table_name, count(row_id) AS row_count,
           unnest([{column_structs}], recursive := true)
    FROM (VALUES (1), (2)) AS runs(run)
    LEFT JOIN (FROM stored_{layer} WHERE table_name = '{table.name}') ON run = 2 OR row_id % 2 = 0
    GROUP BY run"""


LAYER_SQL_TABLES = f"""
SELECT run, layer, table_name,
       CASE WHEN name = 'line_key' THEN 'orderitem'
            WHEN name = 'calendar_date' OR (table_name = 'hubdate' AND name = 'date_id') THEN 'date'
            ELSE replace(name, '_', '') END AS column_name,
       position, replace(replace(data_type, 'varchar', 'string'), 'integer', 'int') AS data_type, row_count, non_null,
       if(regexp_matches(data_type, 'int|decimal'), total, NULL) AS value_sum
FROM ({" UNION ALL ".join(_build_totals_query(model.name, table) for model in MODELS for table in model.tables)})
"""
