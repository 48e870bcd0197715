"""Table shapes and integrity: idempotent schema conformance and a constraint audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom import schemas

# Current engager shape and the defaults of columns a legacy table lacks.
ENGAGER_COLUMNS = (
    ("id", "bigint"),
    ("scrape_id", "bigint"),
    ("linkedin_url", "string"),
    ("name", "string"),
    ("headline", "string"),
    ("engagement_type", "string"),
    ("post_url", "string"),
    ("pushed_to_hubspot", "boolean"),
)
ENGAGER_DEFAULTS = {"pushed_to_hubspot": False}


def _columns(ddl: str) -> list[tuple[str, str]]:
    out = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip().lower()))
    return out


def conform(df: DataFrame, columns, defaults: dict | None = None) -> DataFrame:
    """Select exactly ``columns``: present ones cast, absent ones added with a default (else NULL).

    Extra columns are dropped and existing values (NULLs included) are kept, so a second application
    changes nothing.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for name, typ in columns:
        if name in present:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(defaults.get(name)).cast(typ).alias(name))
    return df.select(*cols)


def conform_engagers(df: DataFrame) -> DataFrame:
    """An engager table (legacy or current) in the current 8-column shape."""
    return conform(df, ENGAGER_COLUMNS, ENGAGER_DEFAULTS)


def conform_posts(df: DataFrame) -> DataFrame:
    """A posts table in its current 28-column shape (absent labels added as NULL)."""
    return conform(df, _columns(schemas.POSTS))


def _text(c):
    return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))


def _pk(df: DataFrame, table: str, col: str = "id") -> DataFrame:
    counted = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    bad = counted.filter(F.col(col).isNull() | (F.col("rows") >= 2))
    return bad.select(F.lit(table).alias("table_name"), F.lit("pk_id").alias("rule"), _text(col).alias("key_text"), "rows")


def _unique(df: DataFrame, table: str, rule: str, cols: list[str]) -> DataFrame:
    full = df.filter(F.lit(True) if not cols else F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    counted = full.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2)
    key = F.concat_ws("\t", *[F.col(c) for c in cols])
    return counted.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key.alias("key_text"), "rows")


def _fk(df: DataFrame, col: str, target: DataFrame, target_col: str, table: str, rule: str) -> DataFrame:
    """Referencing values absent from the target, with the rows holding each.

    Rows are counted per value first (map-side), so a value held by very many rows is one small
    row before any join; the left join plus NULL test keeps the join above that aggregate.
    """
    counted = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    keys = target.select(F.col(target_col).alias(col), F.lit(True).alias("_known")).filter(F.col(col).isNotNull())
    orphans = counted.join(keys.dropDuplicates([col]), col, "left").filter(F.col("_known").isNull())
    return orphans.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).cast("string").alias("key_text"), "rows"
    )


def audit_constraints(posts: DataFrame, scrapes: DataFrame, engagers: DataFrame) -> DataFrame:
    """Every primary-key, unique-key and foreign-key violation of the stored tables."""
    parts = [
        _pk(posts, "posts"),
        _unique(posts, "posts", "unique_post_url", ["post_url"]),
        _pk(scrapes, "scrapes"),
        _fk(scrapes, "post_url", posts, "post_url", "scrapes", "fk_post_url"),
        _pk(engagers, "engagers"),
        _unique(engagers, "engagers", "unique_url_post", ["linkedin_url", "post_url"]),
        _fk(engagers, "scrape_id", scrapes, "id", "engagers", "fk_scrape_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
