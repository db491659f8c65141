import math
import os

import duckdb

TABLES = ["movie_ratings", "movie_catalog", "baskets", "mail_messages", "labeled_points"]


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "timestamp"):
        return v.timestamp()
    return v


def rows_of(df):
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], sorted((tuple(norm(v) for v in r) for r in res.fetchall()), key=repr)
