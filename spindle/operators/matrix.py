"""Matrices as tables: entry tables ``i, j, v`` and vector tables ``id, features``.

Products of a sparse table with another matrix go through that matrix in tiles of
some columns, which every task gets; decompositions of a tall ``n x d`` table reduce it to the ``d x d`` Gram or
covariance matrix in one distributed aggregate and solve only that on the driver.
Wide sparse tables are decomposed without that matrix, by passes that multiply it
with a few vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.vectors import vsum
from spindle.operators.prep import WIDTH
from spindle.operators.stats import covariance


def to_entries(df: DataFrame, key: str = "point_id", col: str = "features") -> DataFrame:
    """Non-zero elements as ``i, j, v`` (NaN is kept, being non-zero)."""
    return (
        df.select(F.col(key).alias("i"), F.posexplode(col).alias("j", "v"))
        .filter(F.col("v") != 0)
        .select("i", F.col("j").cast("int").alias("j"), "v")
    )


def to_vectors(entries: DataFrame, widths: DataFrame, key: str = "point_id") -> DataFrame:
    """Rebuild dense vectors from entries; ``widths`` gives each row's length (absent = 0)."""
    grouped = entries.groupBy("i").agg(F.map_from_entries(F.collect_list(F.struct("j", "v"))).alias("m"))
    joined = widths.select(F.col(key).alias("i"), "width").join(grouped, "i", "left")
    dense = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda j: F.coalesce(F.element_at(F.col("m"), j), F.lit(0.0)),
    )
    return joined.select(
        F.col("i").alias(key),
        F.when(F.col("width") > 0, dense).otherwise(F.array().cast("array<double>")).alias("features"),
    )


def transpose(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def gram(entries: DataFrame) -> DataFrame:
    """``A^T A`` of an entry table: each row's entries meet once and give all of the row's products."""
    row = entries.groupBy("i").agg(F.collect_list(F.struct("j", "v")).alias("cells"))
    one = row.select("cells", F.explode("cells").alias("a")).select("a", F.explode("cells").alias("b"))
    return one.groupBy(F.col("a.j").alias("r"), F.col("b.j").alias("c")).agg(F.sum(F.col("a.v") * F.col("b.v")).alias("value"))


def column_reduce(df: DataFrame, width: int = WIDTH, key: str = "point_id", col: str = "features") -> DataFrame:
    """Per feature: sum, maximum and the key of the row holding it (smallest key on ties)."""
    cells = []
    for j in range(width):
        x = F.col(col)[j]
        cells.append(
            F.struct(
                F.lit(j).alias("feature"),
                F.sum(x).alias("col_sum"),
                F.max(x).alias("col_max"),
                F.max_by(F.col(key), F.struct(x, -F.col(key))).alias("argmax"),
            )
        )
    out = df.agg(F.array(*cells).alias("c")).select(F.explode("c").alias("c")).select("c.*")
    total = F.sum("col_sum").over(__window_all())
    return out.withColumn("total", total)


def __window_all():
    from pyspark.sql.window import Window

    # The per-feature table has one row per column; an unkeyed window over it is tiny.
    return Window.partitionBy()


def row_reduce(col: str = "features") -> dict:
    """Row total, row maximum and the 0-based position of its first occurrence."""
    f = F.col(col)
    mx = F.array_max(f)
    return {
        "row_sum": F.aggregate(f, F.lit(0.0), lambda s, v: s + v),
        "row_max": mx,
        "argmax": (F.array_position(f, mx) - 1).cast("int"),
    }


def project(col: str, matrix: np.ndarray, width: int, names: list[str]) -> list:
    """Columns of ``x · M`` for a small constant ``width x m`` matrix."""
    return [
        vsum([F.col(col)[i] * F.lit(float(matrix[i, k])) for i in range(width)]).alias(name)
        for k, name in enumerate(names)
    ]


def orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry is positive."""
    out = vectors.copy()
    for k in range(out.shape[1]):
        idx = int(np.argmax(np.abs(out[:, k])))
        if out[idx, k] < 0:
            out[:, k] = -out[:, k]
    return out


def pca(df: DataFrame, width: int = WIDTH, col: str = "features") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues (descending), unit eigenvectors and means of the sample covariance; all but the means are NaN below two rows."""
    _, mean, cov = covariance(df, width, col)
    if np.isnan(cov).all():
        return np.full(width, np.nan), np.full((width, width), np.nan), mean
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    return vals[order], orient(vecs[:, order]), mean


def svd(df: DataFrame, k: int, width: int = WIDTH, col: str = "features", rcond: float = 1e-9):
    """Top-k singular values and right vectors of the uncentred matrix.

    Each partition is reduced to the triangle of its QR factorisation, and triangles are stacked and
    reduced again, which keeps full precision where ``A^T A`` would lose half of the digits.
    """

    def triangle(x: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"r": list(np.linalg.qr(x, mode="r"))})

    def reduce_rows(batches):
        kept = np.zeros((0, width))
        for batch in batches:
            if len(batch):
                kept = np.linalg.qr(np.vstack([kept, *batch[col]]), mode="r")
        if len(kept):
            yield pd.DataFrame({"r": list(kept)})

    triangles = df.select(col).mapInPandas(reduce_rows, "r array<double>").withColumn("g", F.spark_partition_id() % 64)
    rows = triangles.groupBy("g").applyInPandas(lambda x: triangle(np.vstack(x["r"].to_list())), "r array<double>").collect()
    _, s, vt = np.linalg.svd(np.vstack([np.zeros((width, width)), *[r["r"] for r in rows]]), full_matrices=False)
    v = orient(vt.T)
    keep = [i for i in range(min(k, width)) if s[0] > 0 and s[i] >= rcond * s[0]]
    return s[keep], v[:, keep]


#: Columns of the random start of a sparse decomposition beyond those asked for, and the most passes.
_EXTRA, _MOST_PASSES = 11, 60
#: A component is found once it fails its equation by no more than this share of its squared value.
_TOLERANCE = 1e-3
#: Entries multiplied at once, and columns whose sums are added up together.
_ENTRIES, _COLUMN_BLOCK = 1 << 17, 1 << 10


@dataclass
class SparseSvd:
    """Singular values (descending) and right vectors; row ``c`` of ``vectors`` belongs to ``columns[c]``."""

    values: np.ndarray
    vectors: np.ndarray
    columns: np.ndarray


def row_slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of a sparse matrix in pieces of bounded size: the rows, and each entry's row, column and value."""
    for batch in batches:
        sizes = batch["cols"].map(len).to_numpy()
        piece = (np.cumsum(sizes) - sizes) // _ENTRIES
        for _, at in pd.Series(np.arange(len(batch))).groupby(piece):
            rows = batch.iloc[at]
            yield rows, np.repeat(np.arange(len(rows)), sizes[at]), np.concatenate([*rows["cols"]]), np.concatenate([*rows["vals"]])


def sparse_product(row: np.ndarray, col: np.ndarray, val: np.ndarray, n_rows: int, factor: np.ndarray) -> np.ndarray:
    """A sparse matrix, given by the row, column and value of its entries, times a dense one."""
    # Column by column, and stored so, which keeps the reads close together.
    return np.stack([np.bincount(row, val * factor[:, c][col], n_rows) for c in range(factor.shape[1])]).T


def gram_product(rows: DataFrame, factor: np.ndarray) -> np.ndarray:
    """``A^T A x`` for a dense ``x`` with as many rows as ``A`` has columns, in one pass over the rows of ``A``.

    A row is multiplied where it lies.  Each task adds up its share of every column, so a column that
    most rows fill is no task's burden, and the shares are summed by blocks of columns.
    """
    held = rows.sparkSession.sparkContext.broadcast(np.asfortranarray(factor))

    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        x = held.value
        total = np.zeros_like(x)
        for piece, row, col, val in row_slices(batches):
            y = sparse_product(row, col, val, len(piece), x)
            total += sparse_product(col, row, val, len(x), y)
        for block in range(0, len(total), _COLUMN_BLOCK):
            yield pd.DataFrame({"block": [block], "sums": [total[block : block + _COLUMN_BLOCK].tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch["block"], batch["sums"], strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(data)
        yield pd.DataFrame({"block": list(sums), "sums": [x.tobytes() for x in sums.values()]})

    schema = "block int, sums binary"
    out = np.zeros_like(factor)
    for part in rows.select("cols", "vals").mapInPandas(share, schema).repartition("block").mapInPandas(add, schema).collect():
        found = np.frombuffer(part.sums).reshape(-1, factor.shape[1])
        out[part.block : part.block + len(found)] = found
    return out


def product_lengths(rows: DataFrame, factor: np.ndarray) -> np.ndarray:
    """The length of each column of ``A x``; unlike the roots of ``x^T A^T A x``, exact down to rounding errors."""
    held = rows.sparkSession.sparkContext.broadcast(np.asfortranarray(factor))

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(held.value.shape[1])
        for piece, row, col, val in row_slices(batches):
            total += (sparse_product(row, col, val, len(piece), held.value) ** 2).sum(axis=0)
        yield pd.DataFrame({"c": np.arange(len(total)), "square": total})

    found = rows.select("cols", "vals").mapInPandas(squares, "c int, square double").groupBy("c").agg(F.sum("square").alias("square"))
    return np.sqrt([r.square for r in found.orderBy("c").collect()])


def sparse_rows(entries: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """One row ``i, cols, vals`` per row of the matrix, with columns renumbered from 0, and their names ``j`` in order.

    The names of all columns must fit in memory; there may be any number of rows.
    """
    names = np.array([r.j for r in entries.select("j").distinct().orderBy("j").collect()])
    number = entries.sparkSession.createDataFrame(pd.DataFrame({"j": names, "col": np.arange(len(names), dtype=np.int32)}), f"j {entries.schema['j'].dataType.simpleString()}, col int")
    cells = entries.join(F.broadcast(number), "j").groupBy("i").agg(F.collect_list(F.struct("col", "v")).alias("cells"))
    return cells.select("i", F.col("cells.col").alias("cols"), F.col("cells.v").cast("array<double>").alias("vals")), names


def sparse_svd(rows: DataFrame, columns: np.ndarray, k: int, rcond: float = 1e-9, seed: int = 7) -> SparseSvd:
    """The ``k`` largest singular values of a tall sparse matrix and their right vectors, by block Lanczos steps.

    ``rows`` and ``columns`` come from ``sparse_rows``; store the rows first, as every step reads them.
    Each step multiplies the newest directions by ``A^T A`` and looks for the best vectors among all
    directions so far, until all ``k`` satisfy their equation.  The driver holds a dense table of the
    columns by the directions, which are 16 a step for ``k`` = 5.  Entries must be finite.
    """
    n = len(columns)
    width = min(n, k + _EXTRA)
    if not n:
        return SparseSvd(np.zeros(0), np.zeros((0, 0)), columns)
    new = np.linalg.qr(np.random.default_rng(seed).standard_normal((n, width)))[0]
    basis, image = np.zeros((n, 0)), np.zeros((n, 0))
    for _ in range(_MOST_PASSES):
        product = gram_product(rows, new)
        basis, image = np.hstack([basis, new]), np.hstack([image, product])
        small = basis.T @ image
        squares, mix = np.linalg.eigh((small + small.T) / 2)
        squares, mix = squares[::-1][:k], mix[:, ::-1][:, :k]
        miss = np.linalg.norm(image @ mix - basis @ mix * squares, axis=0)
        if (miss <= _TOLERANCE * np.maximum(squares, rcond**2 * squares[0])).all():
            break
        # Twice, as one projection leaves rounding errors along the old directions.
        for _ in range(2):
            product = product - basis @ (basis.T @ product)
        left, size, _ = np.linalg.svd(product, full_matrices=False)
        new = left[:, size > 1e-10 * max(squares[0], 1e-300)][:, : n - basis.shape[1]]
        if not new.shape[1]:
            break
    vectors = basis @ mix
    values = product_lengths(rows, vectors)
    keep = values > rcond * values[0]
    return SparseSvd(values[keep], orient(vectors[:, keep]), columns)


def left_factor(rows: DataFrame, found: SparseSvd) -> DataFrame:
    """``i, component, u``: each row's entry in every left singular vector."""
    held = rows.sparkSession.sparkContext.broadcast(found.vectors / found.values)
    k = len(found.values)

    def multiply_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece, row, col, val in row_slices(batches):
            u = sparse_product(row, col, val, len(piece), held.value)
            yield pd.DataFrame({"i": np.repeat(piece["i"].to_numpy(), k), "component": np.tile(np.arange(1, k + 1), len(piece)), "u": u.ravel()})

    schema = f"i {rows.schema['i'].dataType.simpleString()}, component int, u double"
    return rows.mapInPandas(multiply_rows, schema) if k else rows.sparkSession.createDataFrame([], schema)


def cosine_tiles(rows: DataFrame, columns: np.ndarray, tile: int) -> Iterator[tuple[int, np.ndarray]]:
    """The cosines of all columns with each other, ``tile`` columns at a time, with the first one's number.

    ``rows`` and ``columns`` come from ``sparse_rows``.  The driver holds one tile at a time.
    """
    squares = rows.select(F.explode(F.arrays_zip("cols", "vals")).alias("c")).groupBy("c.cols").agg(F.sum(F.col("c.vals") ** 2)).collect()
    length = np.ones(len(columns))
    for col, square in squares:
        length[col] = np.sqrt(square) or 1.0
    for start in range(0, len(columns), tile):
        own = np.arange(start, min(start + tile, len(columns)))
        factor = np.zeros((len(columns), len(own)))
        factor[own, own - start] = 1 / length[own]
        yield start, np.asfortranarray(gram_product(rows, factor) / length[:, None])
