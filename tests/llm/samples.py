"""Synthetic documents and vectors for the tests."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ra te su ne po di fa gu be".split()
DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [float("nan")] * 16,
    [float("inf")] * 16,
    [1.0, 2.0],
]


def random_text(num_words: int, seed: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_df(spark, rows, schema=DOCS_SCHEMA):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def with_clashing_columns(table, *names):
    """Add columns whose names collide with those an operator uses, plus one whose name requires quoting."""
    return table.withColumns({name: F.lit("extra") for name in (*names, "odd.name")})


def read_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def filter_valid_vectors(rows, size=16):
    """Return the row indices and float64 values of the finite, nonzero vectors of length `size`."""
    vectors = {
        i: np.array(row[1], np.float32)
        for i, row in enumerate(rows)
        if row[1] and len(row[1]) == size
    }
    vectors = {
        i: vector
        for i, vector in vectors.items()
        if np.isfinite(vector).all() and vector.any()
    }
    return list(vectors), np.array(list(vectors.values()), float)


def connected_component_ids(ids, adjacency):
    """Label each ID with the minimum ID in its connected component, given an adjacency matrix."""
    labels = np.array(ids)
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels
