"""Small source tables made of the given fields; all others are NULL."""

from cartsentry.sources.schemas import SOURCE_SCHEMAS


def source(spark, table, rows):
    cols = SOURCE_SCHEMAS[table]
    full = [{c: r.get(c) for c, _ in cols} for r in rows]
    schema = ", ".join(f"{c} {t}" for c, t in cols)
    return spark.createDataFrame([tuple(r[c] for c, _ in cols) for r in full], schema)
