"""CSV reading and dashboard exports.

Exports are UTF-8 CSV with a header, written by every task in parallel. Line
tables are compressed with gzip, since their text repeats much, and no file has
more than ``LINES_PER_FILE`` lines: a file with quoted line breaks is read by
one task. A job run writes into a fresh folder
``run=<UTC time>-<id>`` under its output folder and never deletes anything:
the newest run is the current output (``latest_run``), which replaces the
earlier ones for readers. Spark's CSV writer needs
``escape='"'`` to write doubled quotes as spreadsheet tools expect, and an
explicit timestamp format for TIMESTAMP_NTZ columns.

``read_transactions_csv`` reads a raw invoice CSV export (Latin-1 by
default) with every field as text, binds columns by header name and types
them; texts such as ``NA`` become null in every column, customer ids may be
written as floats (``17850.0``), and unreadable values fail the load.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.partner_feed import parse_customer_id, parse_invoice_ts, parse_quantity

# Export headers, in the spelling the dashboard workbook expects.
VALUE_HEADERS = {
    "invoice_no": "InvoiceNo", "stock_code": "StockCode", "description": "Description", "quantity": "Quantity",
    "invoice_ts": "InvoiceDate", "unit_price": "UnitPrice", "customer_id": "CustomerID", "country": "Country",
    "received_at": "ReceivedAt", "sales": "Sales", "recency": "Recency", "frequency": "Frequency",
    "monetary": "Monetary", "customer_ltv": "Customer_LTV", "avg_order_value": "Average_Order_Value",
    "is_churned": "Is_Churned", "segment": "Segment",
}
SCORING_HEADERS = {
    **{k: v for k, v in VALUE_HEADERS.items() if k not in ("customer_ltv", "avg_order_value", "is_churned", "segment")},
    "r_score": "R_Score", "f_score": "F_Score", "m_score": "M_Score", "value_tier": "Is_Top_20", "status": "Status",
}

# Raw export headers and the column each one binds to.
RAW_HEADER_COLUMNS = {
    "InvoiceNo": "invoice_no", "StockCode": "stock_code", "Description": "description", "Quantity": "quantity",
    "InvoiceDate": "invoice_date", "UnitPrice": "unit_price", "CustomerID": "customer_id", "Country": "country",
}

NEEDED_HEADERS = ["InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"]

# Texts that stand for a missing value in any column.
MISSING = [
    "", "NA", "N/A", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
FRACTION_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

LINES_PER_FILE = 250_000


def _renamed(df: DataFrame, headers: dict[str, str] | None) -> DataFrame:
    if not headers:
        return df
    return df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])


def _write_csv(df: DataFrame, path: str, headers: dict[str, str] | None, compression: str = "none") -> None:
    (
        _renamed(df, headers).write.mode("errorifexists")
        .option("header", True)
        .option("compression", compression)
        .option("maxRecordsPerFile", LINES_PER_FILE)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT + "XXX")
        .csv(path)
    )


def new_run_folder(out_dir: str) -> str:
    """A fresh folder for one run's outputs; names sort by time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{out_dir.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, out_dir: str, last: str = "lines") -> str | None:
    """The newest complete run folder under ``out_dir`` (the current output), or None.

    A run is complete once ``last``, the table it writes last, is.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return None
    done = lambda run: fs.exists(jvm.org.apache.hadoop.fs.Path(run, f"{last}/_SUCCESS"))
    runs = sorted(st.getPath().getName() for st in fs.listStatus(base) if st.getPath().getName().startswith("run=") and done(st.getPath()))
    return f"{out_dir.rstrip('/')}/{runs[-1]}" if runs else None


def export_customers(cust: DataFrame, path: str, headers: dict[str, str] | None = None) -> None:
    """Write the customer table as CSV with a header into a new folder (fails if it exists)."""
    _write_csv(cust, path, headers)


def export_transactions(tx: DataFrame, path: str, headers: dict[str, str] | None = None) -> None:
    """Write labelled lines as gzip-compressed CSV with a header into a new folder (fails if it exists)."""
    _write_csv(tx, path, headers, compression="gzip")


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """An exported table, typed and named by ``schema`` again.

    Quoted line breaks belong to their field. Nulls are written as nothing and
    empty texts as two quotes; a null marker that is not itself empty keeps
    them apart.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "\u0000")
        .option("escape", '"')
        .option("multiLine", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT + "XXX")
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", multiline: bool = False) -> DataFrame:
    """Every field as text, quotes unescaped. ``multiline`` allows quoted line breaks but stops file splitting."""
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .csv(path)
    )


def _readers() -> dict[str, Callable[[Column], Column]]:
    whole = lambda pattern, kind: lambda c: F.when(c.rlike(pattern), c.try_cast(kind))
    return {
        "quantity": parse_quantity,
        "invoice_date": lambda c: F.coalesce(whole(FRACTION_DATE, "timestamp_ntz")(c), parse_invoice_ts(c)),
        "unit_price": lambda c: whole(NUMBER, "double")(F.trim(c)),
        "customer_id": parse_customer_id,
    }


def read_transactions_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                          multiline: bool = False) -> DataFrame:
    """Read a raw invoice CSV export into the typed line schema, binding columns by header.

    The texts in ``MISSING`` are null in every column. Columns not in the
    known header list pass through as text. A missing needed column is an
    error at once. A date, number or customer id that cannot be read fails the
    load, whichever columns are used (``sources.partner_feed`` sets such rows
    aside instead).
    """
    text = read_csv_text(spark, path, encoding, multiline)
    if absent := [h for h in NEEDED_HEADERS if h not in text.columns]:
        raise ValueError(f"{path}: no column {', '.join(absent)}")
    quoted = lambda c: F.col("`" + c.replace("`", "``") + "`")
    named = text.select(*[F.when(~quoted(c).isin(MISSING), quoted(c)).alias(RAW_HEADER_COLUMNS.get(c, c)) for c in text.columns])
    readers = _readers()
    for name, read in readers.items():
        refused = F.col(name).isNotNull() & read(F.col(name)).isNull()
        error = F.raise_error(F.concat(F.lit(f"unreadable {name}: "), F.col(name))).cast("boolean")
        named = named.where(F.when(refused, error).otherwise(F.lit(True)))  # a filter stays when columns are pruned
    return named.select(*[
        readers[c](F.col(c)).alias("invoice_ts" if c == "invoice_date" else c) if c in readers else quoted(c) for c in named.columns
    ])
