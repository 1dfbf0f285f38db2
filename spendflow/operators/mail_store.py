"""The mail master kept between runs: alert transactions, and bank mail that yielded none.

Every run writes its new rows to a folder of its own and then adds itself to the
list of finished runs.  Readers see rows of finished runs only, so a run that
breaks off can be repeated, and no stored row is ever written again.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.operators import mail as MO
from spendflow.operators.ledger import HISTORICAL, NEW, TXN_KEY, Rules

ROWS = ("account_id bigint, date date, merchant_clean string, amount decimal(18,2), category string, "
        "uid string, landed_at timestamp, run string")
RUNS = "run string, number bigint"
QUARANTINE = "uid string, landed_at timestamp, account_id bigint, reason string, body string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; no rows before it is first written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _last_run(spark: SparkSession, path: str) -> int:
    return _stored(spark, f"{path}/runs", RUNS).agg(F.max("number")).first()[0] or 0


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """All stored transactions; ``source`` is 'new' for those that the last run added."""
    runs = _stored(spark, f"{path}/runs", RUNS)
    source = F.when(F.col("number") == _last_run(spark, path), NEW).otherwise(HISTORICAL)
    return _stored(spark, f"{path}/rows", ROWS).join(runs, "run").withColumn("source", source).drop("run", "number")


def update_master(mail: DataFrame, rules: Rules, path: str) -> DataFrame:
    """Add the transactions of ``mail`` that the master at ``path`` lacks, and return the master.

    A stored transaction wins over later mail about it; within a run the first
    mail wins.  Mail without any transaction leaves the master as it is.  Bank
    mail that yields no transaction is kept once in ``quarantine``.  Runs on one
    master must follow each other.
    """
    spark = mail.sparkSession
    bank = MO.bank_mail(mail).checkpoint(eager=True)
    quarantined = _stored(spark, f"{path}/quarantine", QUARANTINE).select(*MO.MESSAGE_KEY)
    (MO.unmatched(bank).join(quarantined, list(MO.MESSAGE_KEY), "left_anti")
     .write.mode("append").parquet(f"{path}/quarantine"))

    incoming = MO.keep_first(MO.categorised(MO.matched(bank), rules)).checkpoint(eager=True)
    if not incoming.isEmpty():
        run, number = uuid.uuid4().hex, _last_run(spark, path) + 1
        known = read_master(spark, path).select(*[F.col(c).alias(f"known_{c}") for c in TXN_KEY])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in TXN_KEY])
        incoming.join(known, same, "left_anti").write.parquet(f"{path}/rows/run={run}")
        spark.createDataFrame([(run, number)], RUNS).coalesce(1).write.mode("append").parquet(f"{path}/runs")
    return read_master(spark, path)
