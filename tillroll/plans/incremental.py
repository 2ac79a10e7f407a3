"""Keeping the value job's customer table current as daily batches arrive.

Lines arrive in batches, one per UTC calendar date of ``received_at``.
Each merge folds pending batches into a stored customer table keyed by
``customer_id`` and then refreshes recency, churn flag and segment of every
customer, because the snapshot and the top-20% threshold are global.

State lives in one folder:

* ``pairs/batch=<date>``: the (customer, invoice) pairs first seen in that
  batch, so a re-sent line of an old invoice does not raise the frequency;
  later merges read only the folders of earlier batches;
* ``customers/v=<date>``: the whole labelled customer table after the merge
  that ended with that batch;
* ``commits/batch=<date>``: a marker written last. A merge is committed once
  its marker exists.

Every write overwrites a folder named by the batch date. A merge that fails
half way leaves no marker, and the restart redoes it, replacing its partial
output. A committed batch is never read again. By default each merge takes
one batch, as a daily job would. A backfill may merge up to
``batches_per_merge`` pending batches at once; each merge is still atomic and
leaves labels correct for everything committed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import utc_date, whole_days, plus_days
from tillroll.operators import cleaning, labels, rfm
from tillroll.plans.jobs import VALUE_CUSTOMER_COLUMNS
from tillroll.session import materialize, scratch_path
from tillroll.sources.tables import read_invoice_lines

log = logging.getLogger(__name__)

TOTALS = ["customer_id", "last_ts", "frequency", "monetary", "lines"]
PAIRS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("batch", T.DateType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("lines", T.LongType()),
])


class CustomerTableRefresh:
    """Merge daily batches of raw lines into a stored, labelled customer table."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self._committed: list[dt.date] | None = None

    # ------------------------------------------------------------ state

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def committed(self) -> list[dt.date]:
        """Dates of committed batches, in order (read from the markers once, then kept up to date)."""
        if self._committed is None:
            if not self._exists(f"{self.state}/commits"):
                self._committed = []
            else:
                rows = self.spark.read.parquet(f"{self.state}/commits").select("day").distinct().orderBy("day").collect()
                self._committed = [r["day"] for r in rows]
        return list(self._committed)

    def current(self) -> DataFrame:
        """The labelled customer table as of the last committed batch."""
        done = self.committed()
        if not done:
            return self._label(self.spark.createDataFrame([], TOTALS_SCHEMA))
        return self.spark.read.parquet(f"{self.state}/customers/v={done[-1].isoformat()}").select(*VALUE_CUSTOMER_COLUMNS)

    def _totals(self, upto: dt.date | None) -> DataFrame:
        if upto is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.parquet(f"{self.state}/customers/v={upto.isoformat()}").select(*TOTALS)

    def _earlier_pairs(self, before: dt.date) -> DataFrame | None:
        if not self._exists(f"{self.state}/pairs"):
            return None
        pairs = self.spark.read.schema(PAIRS_SCHEMA).parquet(f"{self.state}/pairs")
        return pairs.where(F.col("batch") < F.lit(before)).select("customer_id", "invoice_no")

    # ------------------------------------------------------------ merge

    @staticmethod
    def _label(totals: DataFrame) -> DataFrame:
        """Recency against the global snapshot, lifetime value, order value, churn flag, segment."""
        snap = totals.agg(plus_days(F.max("last_ts"), 1)).scalar()
        cust = totals.withColumn("recency", whole_days(snap, F.col("last_ts")))
        cust = rfm.with_churn_flag(rfm.with_avg_order_value(rfm.with_lifetime_value(cust)))
        return labels.with_segment(cust)

    def merge(self, raw: DataFrame, dates: list[dt.date]) -> None:
        """Fold the batches of ``dates`` (consecutive pending dates) into the table and commit them."""
        done = self.committed()
        last = done[-1] if done else None
        first, final = dates[0], dates[-1]
        # a range on received_at reaches the Parquet scan; the UTC date test then selects exactly
        lo = F.lit(dt.datetime.combine(first, dt.time()) - dt.timedelta(days=1))
        hi = F.lit(dt.datetime.combine(final, dt.time()) + dt.timedelta(days=2))
        in_range = raw.where((F.col("received_at") >= lo) & (F.col("received_at") < hi))
        batch = cleaning.clean_lenient(in_range.where(utc_date("received_at").between(F.lit(first), F.lit(final))))
        batch = batch.withColumn("batch", utc_date("received_at"))

        # pairs first seen in these batches; earlier batches' pairs are read by partition
        pairs = batch.groupBy("customer_id", "invoice_no").agg(F.min("batch").alias("batch"))
        earlier = self._earlier_pairs(first)
        if earlier is not None:
            pairs = pairs.join(earlier, ["customer_id", "invoice_no"], "left_anti")
        # one partitioned write; dynamic overwrite replaces only these batches' folders
        pairs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
            f"{self.state}/pairs"
        )
        new_pairs = self.spark.read.schema(PAIRS_SCHEMA).parquet(f"{self.state}/pairs").where(
            F.col("batch").between(F.lit(first), F.lit(final))
        )

        delta = batch.groupBy("customer_id").agg(
            F.max("invoice_ts").alias("last_ts"),
            F.coalesce(F.sum("sales"), F.lit(0.0)).alias("monetary"),
            F.count(F.lit(1)).alias("lines"),
        ).join(new_pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency")), "customer_id", "left")
        prev = self._totals(last)
        merged = prev.alias("p").join(delta.alias("d"), "customer_id", "full_outer").select(
            "customer_id",
            F.greatest(F.col("p.last_ts"), F.col("d.last_ts")).alias("last_ts"),
            (F.coalesce(F.col("p.frequency"), F.lit(0)) + F.coalesce(F.col("d.frequency"), F.lit(0))).alias("frequency"),
            (F.coalesce(F.col("p.monetary"), F.lit(0.0)) + F.coalesce(F.col("d.monetary"), F.lit(0.0))).alias("monetary"),
            (F.coalesce(F.col("p.lines"), F.lit(0)) + F.coalesce(F.col("d.lines"), F.lit(0))).alias("lines"),
        )
        # the snapshot, the threshold and the write all read the merged totals: compute them once
        merged = materialize(merged)
        out = f"{self.state}/customers/v={final.isoformat()}"
        self._label(merged).select(*TOTALS, *[c for c in VALUE_CUSTOMER_COLUMNS if c not in TOTALS]).write.mode(
            "overwrite"
        ).parquet(out)
        # the marker is written last: only now are these batches committed
        self.spark.createDataFrame([(d,) for d in dates], "day date").write.mode("overwrite").parquet(
            f"{self.state}/commits/batch={final.isoformat()}"
        )
        self._committed = sorted(set(self.committed()) | set(dates))
        log.info("committed batches %s .. %s", first, final)

    def run(self, raw: DataFrame, batches_per_merge: int = 1, max_merges: int | None = None,
            today: dt.date | None = None) -> int:
        """Merge every pending batch of ``raw`` in date order; returns the number of merges done.

        A date is a batch once it has ended. Lines of ``today`` (by default
        the current UTC date) stay pending until then, since more can arrive.

        ``max_merges`` stops early (as a crash or a scheduled stop would);
        the next run resumes after the last committed batch.
        """
        dates = [r["d"] for r in raw.select(utc_date("received_at").alias("d")).distinct().orderBy("d").collect()]
        done, today = set(self.committed()), today or dt.datetime.now(dt.timezone.utc).date()
        pending = [d for d in dates if d not in done and d < today]
        if done and pending and pending[0] < max(done):
            raise ValueError(f"lines received on {pending[0]} turned up after {max(done)} was committed")
        merges = 0
        for i in range(0, len(pending), batches_per_merge):
            if max_merges is not None and merges >= max_merges:
                break
            self.merge(raw, pending[i:i + batches_per_merge])
            merges += 1
        return merges


# A backfill of a year merges a month of pending daily batches at a time.
BACKFILL_BATCHES_PER_MERGE = 31


def incremental_customer_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring a stored customer table up to date with every daily batch of the line table."""
    refresher = CustomerTableRefresh(spark, state_dir or scratch_path(spark, "customer-refresh"))
    refresher.run(read_invoice_lines(spark, tables_dir), batches_per_merge=BACKFILL_BATCHES_PER_MERGE)
    return refresher.current()
