"""Declarations of the keyed tables in the session catalog.

The tables are external Parquet tables at locations of the caller's choosing, so the
jobs' path-based writers and SQL users see the same data.  What the price store keeps, its cursor
included, is merged when it is read; `streaming.price_store.declare_views` offers it to SQL users.
"""

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tickstream.schemas import DAILY_STATS, PRICES, VOLATILITY

# name -> (schema, partition column added for storage, key columns)
TABLES = {
    "prices": (PRICES, ("date", "DATE"), ["key", "timestamp"]),
    "daily_stats": (DAILY_STATS, ("day", "DATE"), ["key", "win_date_start"]),
    "stats_snapshot": (DAILY_STATS, None, ["key"]),
    "volatility": (VOLATILITY, ("day", "DATE"), ["window_start", "window_end"]),
}


def _ddl_type(t: T.DataType) -> str:
    return t.simpleString().upper()


def create_table_sql(name: str, location: str, database: str = None) -> str:
    """CREATE TABLE IF NOT EXISTS statement of one keyed table."""
    schema, part, _keys = TABLES[name]
    cols = [f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields]
    if part:
        cols.append(f"`{part[0]}` {part[1]}")
    qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
    parts = f" PARTITIONED BY (`{part[0]}`)" if part else ""
    return (
        f"CREATE TABLE IF NOT EXISTS {qualified} ({', '.join(cols)}) USING parquet{parts} "
        f"LOCATION '{location}'"
    )


def declare_tables(spark: SparkSession, base: str, database: str = None) -> list:
    """Declare every keyed table under `base`/<name>; returns the table names."""
    for name in TABLES:
        spark.sql(create_table_sql(name, f"{base.rstrip('/')}/{name}", database))
    return list(TABLES)

