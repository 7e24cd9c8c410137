import math
from pathlib import Path

import duckdb

from paywatch import plans

PLANS_DIR = Path(plans.__file__).resolve().parent
TABLES = ["payment_transactions", "gateway_reports", "order_sites", "recurring_orders", "published_reports"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_file(name: str, **params) -> str:
    text = (PLANS_DIR / f"{name}.sql").read_text()
    for k, v in params.items():
        text = text.replace("{" + k + "}", str(v))
    return text


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(spark_df):
    return [tuple(norm(x) for x in r) for r in spark_df.collect()]


def rows_of_duck(rel):
    return [tuple(norm(x) for x in r) for r in rel.fetchall()]


def tables_from_pandas(spark, **frames):
    """Spark DataFrames conformed to the declared schemas from small lists of
    dict rows."""
    from paywatch.sources.tables import TABLE_SCHEMAS, conform

    out = {}
    for name, rows in frames.items():
        schema = TABLE_SCHEMAS[name]
        full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
        out[name] = conform(spark.createDataFrame(full, schema), schema)
    return out
