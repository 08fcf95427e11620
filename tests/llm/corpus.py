"""Small test corpora. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Grüße aus Köln\u00a0 und 東京 🧯\x00\n\n\nÉTÉ  été",
    "\ufeff<|endoftext|> it's \u2003 \n <|endoftext|>'s",
    " ".join(f"word{number % 997}" for number in range(30_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key ids score fingerprint identity row copy first digest part content segment".split()


def make_df(spark, **columns):
    """Build a three-partition DataFrame from the given columns plus `CONFLICTING_COLUMNS`."""
    num_rows = len(next(iter(columns.values())))
    extra_columns = {name: pa.repeat("extra", num_rows) for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def make_documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return make_df(
        spark, doc_id=pa.array(ids, pa.int64()), text=pa.array(texts, pa.string())
    )


def stored(data_dir, table, *columns):
    """Read the given columns of a Parquet table as tuples, sorted by the first column."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted((tuple(row.values()) for row in rows), key=lambda row: row[0])


def collect_column(df, column):
    """Collect a column's values, ordered by `doc_id`."""
    return [row[1] for row in sorted(df.select("doc_id", column).collect())]
