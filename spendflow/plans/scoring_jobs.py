"""Alert ingest, ledger merge and the daily scoring increment, with the reports read off it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spendflow.operators import anomalies as A
from spendflow.operators import evaluation as EV
from spendflow.operators import features as FE
from spendflow.operators import late_files as LF
from spendflow.operators import mail as MO
from spendflow.operators import merge as MG
from spendflow.operators import reports as RP
from spendflow.operators.ingest import with_parsed
from spendflow.operators.ledger import NEW, TXN_KEY, with_category, with_clean_merchant
from spendflow.plans import inputs
from spendflow.plans.ledger_jobs import write_ledger
from spendflow.sources.sinks import job_dir, overwrite_table, write_table
from spendflow.sources.tables import read_table

SCORED_COLUMNS = [
    "account_id", "line_id", "uid", "date", "merchant_clean", "amount", "category", "source", "month",
    *[c for c in FE.FEATURE_COLUMNS if c != "month"], *A.FLAG_COLUMNS,
]
MASTER_COLUMNS = ["account_id", "date", "merchant_clean", "amount", "category", "uid"]


def mail(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "alert_messages")


def html_to_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return MO.html_bodies(mail(spark, base_dir))


def alert_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return MO.extract_alerts(mail(spark, base_dir))


def unmatched_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return MO.unmatched_alerts(mail(spark, base_dir))


def master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mail master with the landing time of each kept message."""
    return MO.mail_master(mail(spark, base_dir), inputs.rules(spark, base_dir))


def alert_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert mail to the mail master (first copy per key); unmatched mail to a quarantine."""
    out_dir = out_dir or job_dir(spark, "alert_ingest")
    bank = MO.bank_mail(mail(spark, base_dir)).checkpoint(eager=True)
    write_table(MO.keep_first(MO.categorised(MO.matched(bank), inputs.rules(spark, base_dir))), f"{out_dir}/mail_master")
    write_table(MO.unmatched(bank), f"{out_dir}/mail_quarantine")
    return spark.read.parquet(f"{out_dir}/mail_master").select(*MASTER_COLUMNS)


def merged(spark: SparkSession, base_dir: str) -> DataFrame:
    return MG.merge_ledger(inputs.ledger(spark, base_dir), master(spark, base_dir), inputs.size(spark, base_dir))


def ledger_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statement ledger plus alert transactions, incoming copy winning; replaces the ledger table.

    The stored ledger is read, merged and written back to the same path; the
    merge result is checkpointed first so the job never reads files it deletes.
    """
    ledger_path = f"{out_dir or job_dir(spark, 'ledger_merge')}/ledger"
    write_ledger(inputs.ledger(spark, base_dir), ledger_path)
    history = spark.read.parquet(ledger_path)
    m = overwrite_table(MG.merge_ledger(history, master(spark, base_dir), inputs.size(spark, base_dir)), ledger_path)
    return m.select(*MG.MERGED_COLUMNS)


def statement_alert_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert and statement copies of one purchase that the exact transaction key keeps apart."""
    return MG.statement_alert_pairs(inputs.ledger(spark, base_dir), master(spark, base_dir))


def score(merged_rows: DataFrame, budgets: dict, **kw) -> DataFrame:
    """Arrival-order features and default flags on merged ledger rows."""
    feats = FE.create_features(merged_rows, budgets, order="arrival", **kw)
    return A.detect_anomalies(feats)


def scored(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """The scored ledger with its hidden helper columns (used by the reports)."""
    return score(merged(spark, base_dir), inputs.budgets(spark, base_dir), **kw)


def daily_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge new alert rows into the ledger, re-score, flag; with ``out_dir`` publish every output.

    Writes the merged ledger, the scored ledger, the run's counts, new anomalies, the
    threshold sweep and the monthly anomaly counts.  Nothing is written when no row is incoming.
    """
    out_dir = out_dir or job_dir(spark, "daily_scoring")
    budgets = inputs.budgets(spark, base_dir)
    history, size = inputs.ledger(spark, base_dir), inputs.size(spark, base_dir)
    incoming = master(spark, base_dir).checkpoint(eager=True)
    if incoming.isEmpty():
        return score(MG.merge_ledger(history, None, size), budgets).select(*SCORED_COLUMNS)
    m = overwrite_table(MG.merge_ledger(history, incoming, size), f"{out_dir}/ledger")
    s = score(m, budgets, materialize=False).checkpoint(eager=True)
    counts = RP.write_counted(s.select(*SCORED_COLUMNS), lambda rows: write_table(rows, f"{out_dir}/scored"))
    write_table(counts, f"{out_dir}/run_counts")
    write_table(RP.new_anomalies(s), f"{out_dir}/new_anomalies")
    write_table(EV.threshold_sweep(s), f"{out_dir}/threshold_sweep")
    write_table(RP.monthly_anomaly_counts(s), f"{out_dir}/monthly_anomaly_counts")
    return spark.read.parquet(f"{out_dir}/scored")


def new_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.new_anomalies(scored(spark, base_dir))


def run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.run_counts(scored(spark, base_dir))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.threshold_sweep(scored(spark, base_dir))


def sweep_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.rank_settings(threshold_sweep(spark, base_dir))


def detector_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = FE.create_features(inputs.ledger(spark, base_dir), inputs.budgets(spark, base_dir), order="arrival")
    flagged = A.detect_anomalies(feats)
    return EV.evaluate_per_account(flagged, read_table(spark, base_dir, "anomaly_reviews"))


def monthly_anomaly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.monthly_anomaly_counts(scored(spark, base_dir))


def cycle_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.cycle_spend(merged(spark, base_dir))


def flagged_cycle_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.flagged_cycle_spend(scored(spark, base_dir))


def anomaly_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.anomaly_messages(scored(spark, base_dir))


LOG_KEY = [*TXN_KEY, "category"]
LOG_COLUMNS = [*LOG_KEY, "spike_anomaly", "budget_anomaly", "other_anomaly"]


def anomaly_log(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Append this run's new flagged rows to the anomaly log, latest copy per key and category.

    The stored log at ``log_path`` (a fresh folder by default, i.e. an empty log)
    is read if present, merged and replaced.
    """
    log_path = log_path or f"{job_dir(spark, 'anomaly_log')}/anomaly_log"
    s = scored(spark, base_dir)
    new = s.filter(F.col("any_anomaly") & (F.col("source") == NEW)).select(*LOG_COLUMNS, "landed_at", "uid")
    try:
        log = spark.read.parquet(log_path)
    except AnalysisException:
        log = None
    out = overwrite_table(MG.update_log(log, new, LOG_KEY), log_path)
    return out.select(*LOG_COLUMNS)


def late_statement_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statement files that landed late, and how many scored transactions they change.

    The changed transactions are written to ``changed_transactions`` under ``out_dir``, with old and new values.
    """
    out_dir = out_dir or job_dir(spark, "late_statement_files")
    dated = with_parsed(inputs.lines(spark, base_dir)).filter(F.col("_date").isNotNull()).withColumn("date", F.col("_date"))
    lines = with_category(with_clean_merchant(dated), inputs.rules(spark, base_dir)).withColumn("month", F.trunc("date", "MM"))
    landings = LF.file_landings(lines).checkpoint(eager=True)
    transactions = LF.first_landings(lines, landings, master(spark, base_dir)).checkpoint(eager=True)
    effects = LF.late_effects(landings, transactions, inputs.budgets(spark, base_dir)).checkpoint(eager=True)
    write_table(LF.changed_transactions(effects, transactions), f"{out_dir}/changed_transactions")
    return LF.late_file_report(effects)
