"""Every query run over the stored tables of one folder.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns the query's result as a DataFrame.  Parameters are the
defaults below, taken from the sample runs the price jobs are known by.
Queries that write (sinks, reports, ingest) put their files in a fresh folder
below the cluster's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as A
from ..operators import approx as X
from ..operators import bars as B
from ..operators import price_history as H
from ..operators import quality as Q
from ..operators import ranking as R
from ..operators import words as Wd
from ..runtime import new_work_dir
from ..sinks import reports as SR
from ..sinks import staging as SS
from ..sinks import text as ST
from ..sources import tables as T
from ..functions.records import cast_fields as _cast_fields
from ..functions.records import split_fields as _split_fields
from . import ingest as I
from . import reports as P
from . import requests as RQ

# The sample interval query: average low from 1995-01-01 to 2000-01-01.
START, END, OP, FIELD = "1/1/1995", "1/1/2000", "avg", "low"
CASE_SENSITIVE = False
TOP_WORDS_K = 100
TOP_K_PER_YEAR = 10
HEAVY_HITTER_SHARE = 0.001
SAMPLE_FRACTION, SAMPLE_SEED = 0.1, 42
REPORT_SHARDS = 4
INCREMENTAL_BATCHES = 4


def _bars(spark, folder):
    return T.daily_bars(spark, folder)


def _words_inputs(spark, folder):
    return T.corpus_lines(spark, folder), Wd.normalize_stop_list(T.stop_words(spark, folder))


# --- price projections, filters and aggregates -------------------------------

def interval_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return A.interval_aggregate(_bars(spark, folder), START, END, OP, FIELD)


def interval_aggregate_all_combos(spark: SparkSession, folder: str) -> DataFrame:
    return A.interval_aggregate_all_combos(_bars(spark, folder), START, END)


def interval_stats_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return A.interval_stats_by_ticker(_bars(spark, folder), START, END)


def project_price_field(spark: SparkSession, folder: str) -> DataFrame:
    return B.project_price_field(_bars(spark, folder), "close")


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return B.filter_date_range(_bars(spark, folder), START, END)


def unpivot_high_low(spark: SparkSession, folder: str) -> DataFrame:
    return B.unpivot_high_low(_bars(spark, folder))


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    return B.extract_year(_bars(spark, folder))


def agg_avg_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return A.agg_avg_by_ticker(_bars(spark, folder))


def agg_min_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return A.agg_min_by_ticker(_bars(spark, folder))


def agg_max_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return A.agg_max_by_ticker(_bars(spark, folder))


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Average close over the whole span, ordered by ticker."""
    return R.sort_by_key(A.agg_avg_by_ticker(_bars(spark, folder)), "ticker")


def agg_yearly_range(spark: SparkSession, folder: str) -> DataFrame:
    return A.agg_yearly_range(_bars(spark, folder))


def ticker_lifetime_range(spark: SparkSession, folder: str) -> DataFrame:
    return A.ticker_lifetime_range(_bars(spark, folder))


def yearly_range_with_days(spark: SparkSession, folder: str) -> DataFrame:
    return A.yearly_range_with_days(_bars(spark, folder))


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_bars(_bars(spark, folder))


# --- rankings ----------------------------------------------------------------

def top1_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.top1_per_year(A.agg_yearly_range(_bars(spark, folder)))


def yearly_top_fluctuation(spark: SparkSession, folder: str) -> DataFrame:
    return R.yearly_top_fluctuation(_bars(spark, folder))


def yearly_top_fluctuation_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    return R.yearly_top_fluctuation_adjusted(_bars(spark, folder))


def yearly_top_k_fluctuation(spark: SparkSession, folder: str) -> DataFrame:
    return R.yearly_top_k_fluctuation(_bars(spark, folder), TOP_K_PER_YEAR)


def monthly_top_fluctuation(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_top_fluctuation(_bars(spark, folder))


def yearly_widest_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.yearly_widest_day(_bars(spark, folder))


def yearly_winner_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return R.yearly_winner_streaks(R.yearly_top_fluctuation(_bars(spark, folder)))


def format_report_line(spark: SparkSession, folder: str) -> DataFrame:
    return SR.format_report_line(R.yearly_top_fluctuation(_bars(spark, folder)))


# --- prices over time ----------------------------------------------------------

def rebuild_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    return H.rebuild_adjusted_prices(_bars(spark, folder))


def largest_price_fall(spark: SparkSession, folder: str) -> DataFrame:
    return H.largest_price_fall(_bars(spark, folder))


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    return H.market_index(_bars(spark, folder))


def moving_average_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return H.moving_average_backtest(_bars(spark, folder))


# --- data quality --------------------------------------------------------------

def dedupe_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.dedupe_daily_bars(_bars(spark, folder))


def upsert_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The bars merged into a stored current-bar table in four arrival batches,
    applied newest first to show the order does not matter.  The stored table
    is partitioned by year, which suits tables of this size."""
    from . import incremental as INC
    from . import upsert as U

    bars = _bars(spark, folder)
    state = new_work_dir(spark, "upsert_daily_bars")
    cuts = INC.batch_cuts(bars, INCREMENTAL_BATCHES)
    return U.upsert_in_batches(spark, bars, state, cuts, order=list(range(len(cuts), -1, -1)), period="year")


def bar_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.bar_quality_summary(_bars(spark, folder))


def duplicate_bar_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_bar_keys(_bars(spark, folder))


def ticker_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return Q.ticker_year_coverage(_bars(spark, folder))


def split_events(spark: SparkSession, folder: str) -> DataFrame:
    return Q.split_events(_bars(spark, folder))


def ticker_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.ticker_spelling_variants(_bars(spark, folder))


def ticker_trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return H.ticker_trading_gaps(_bars(spark, folder))


def reconcile_landed_prices(spark: SparkSession, folder: str) -> DataFrame:
    from .reconcile import reconcile_landed_prices as reconcile

    return reconcile(T.price_lines(spark, folder), _bars(spark, folder))


def flag_malformed_prices(spark: SparkSession, folder: str) -> DataFrame:
    return Q.flag_malformed_prices(T.price_lines(spark, folder))


def price_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.price_file_audit(T.price_lines(spark, folder))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _split_fields(T.price_lines(spark, folder))


def cast_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _cast_fields(_split_fields(T.price_lines(spark, folder)))


# --- approximate answers ---------------------------------------------------------

def approx_distinct_tickers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_tickers_by_year(_bars(spark, folder))


def approx_close_quantiles_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_close_quantiles_by_ticker(_bars(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    lines, stop = _words_inputs(spark, folder)
    return X.approx_top_words(lines, stop, CASE_SENSITIVE, HEAVY_HITTER_SHARE)


def approx_distinct_words_by_file(spark: SparkSession, folder: str) -> DataFrame:
    lines, stop = _words_inputs(spark, folder)
    return X.approx_distinct_words_by_file(lines, stop, CASE_SENSITIVE)


def sample_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return X.sample_daily_bars(_bars(spark, folder), SAMPLE_FRACTION, SAMPLE_SEED)


# --- words -----------------------------------------------------------------------

def normalize_stop_list(spark: SparkSession, folder: str) -> DataFrame:
    return Wd.normalize_stop_list(T.stop_words(spark, folder))


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    return Wd.tokenize_words(T.corpus_lines(spark, folder))


def filter_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    lines, stop = _words_inputs(spark, folder)
    return Wd.filter_stop_words(Wd.tokenize_words(lines), stop)


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    return Wd.strip_punctuation(Wd.tokenize_words(T.corpus_lines(spark, folder)))


def fold_case(spark: SparkSession, folder: str) -> DataFrame:
    return Wd.fold_case(Wd.strip_punctuation(Wd.tokenize_words(T.corpus_lines(spark, folder))), CASE_SENSITIVE)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    lines, stop = _words_inputs(spark, folder)
    return Wd.word_count(lines, stop, CASE_SENSITIVE)


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    lines, stop = _words_inputs(spark, folder)
    return Wd.word_count_by_file(lines, stop, CASE_SENSITIVE)


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    lines, stop = _words_inputs(spark, folder)
    return Wd.top_words(lines, stop, CASE_SENSITIVE, TOP_WORDS_K)


def vocabulary_summary(spark: SparkSession, folder: str) -> DataFrame:
    lines, stop = _words_inputs(spark, folder)
    return Wd.vocabulary_summary(lines, stop, CASE_SENSITIVE)


def word_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    lines, stop = _words_inputs(spark, folder)
    return Wd.word_case_variants(lines, stop)


def stop_word_share_by_file(spark: SparkSession, folder: str) -> DataFrame:
    lines, stop = _words_inputs(spark, folder)
    return Wd.stop_word_share_by_file(lines, stop)


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of all words, stored and read back."""
    from . import word_index as WI

    lines, stop = _words_inputs(spark, folder)
    out = new_work_dir(spark, "word_index")
    WI.write_word_index(WI.word_index(lines, stop, CASE_SENSITIVE), out)
    return WI.read_word_index(spark, out)


# --- writers and staged tables ------------------------------------------------------

def sink_key_value_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum high per ticker written as ``ticker<TAB>value`` lines, read back."""
    out = new_work_dir(spark, "sink_key_value_tsv")
    ST.sink_key_value_tsv(A.agg_max_by_ticker(_bars(spark, folder)), out)
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


def sink_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "sink_yearly_report")
    SR.sink_yearly_report(R.yearly_top_fluctuation(_bars(spark, folder)), out)
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


def sink_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum low per ticker, then maximum close written over it; read back."""
    bars = _bars(spark, folder)
    out = new_work_dir(spark, "sink_overwrite")
    ST.sink_overwrite(A.agg_min_by_ticker(bars, "low"), out, overwrite=False)
    ST.sink_overwrite(A.agg_max_by_ticker(bars, "close"), out, overwrite=True)
    return spark.read.parquet(out)


def sink_sharded(spark: SparkSession, folder: str) -> DataFrame:
    lines, stop = _words_inputs(spark, folder)
    out = new_work_dir(spark, "sink_sharded")
    ST.sink_sharded(Wd.word_count(lines, stop, CASE_SENSITIVE), "word", "count", REPORT_SHARDS, out)
    return P.read_word_counts(spark, out)


def stage_yearly_ranges(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "stage_yearly_ranges")
    SS.stage_yearly_ranges(A.agg_yearly_range(_bars(spark, folder)), out)
    return SS.load_yearly_ranges(spark, out)


# --- end-to-end jobs ------------------------------------------------------------------

def interval_aggregate_report(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "interval_aggregate_report")
    P.interval_aggregate_report(
        T.price_lines(spark, folder), START, END, OP, FIELD,
        output_path=f"{work}/report", quarantine_path=f"{work}/quarantine",
    )
    back = ST.read_key_value_tsv(spark, f"{work}/report", key="ticker", value="value")
    return back.select("ticker", F.col("value").cast("double").alias("value"))


def yearly_fluctuation_report(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "yearly_fluctuation_report")
    P.yearly_fluctuation_report(
        T.price_lines(spark, folder), stage_path=f"{work}/ranges",
        output_path=f"{work}/report", quarantine_path=f"{work}/quarantine",
    )
    return R.top1_per_year(SS.load_yearly_ranges(spark, f"{work}/ranges"))


def word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    lines, stop = _words_inputs(spark, folder)
    out = new_work_dir(spark, "word_count_report")
    P.word_count_report(lines, stop, CASE_SENSITIVE, REPORT_SHARDS, out)
    return P.read_word_counts(spark, out).select("word", "count")


def ingest_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    table = new_work_dir(spark, "ingest_price_lines")
    lines = T.price_lines(spark, folder)
    I.ingest_price_lines(spark, lines, table)
    I.ingest_price_lines(spark, lines, table)  # a rerun adds nothing
    bars, _ = I.read_ingested(spark, table)
    return bars


def batch_interval_requests(spark: SparkSession, folder: str) -> DataFrame:
    requests = T.job_requests(spark, folder)
    out = new_work_dir(spark, "batch_interval_requests")
    RQ.refused_requests(requests).write.parquet(f"{out}/refused")
    return RQ.batch_interval_requests(requests, _bars(spark, folder))


# --- streaming: each table is read as a stream, processed to the end, and the
# --- published result is read back -------------------------------------------------

LATENESS_DAYS = 7


def _stream(spark, folder, name, schema):
    from ..streaming.common import stream_parquet

    return stream_parquet(spark, T.table_path(folder, name), schema)


def stream_interval_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    from ..schema import DAILY_BARS_SCHEMA
    from ..streaming import bars as S

    work = new_work_dir(spark, "stream_interval_aggregate")
    S.stream_interval_aggregate(
        _stream(spark, folder, "daily_bars", DAILY_BARS_SCHEMA), START, END, OP, FIELD,
        f"{work}/out", f"{work}/checkpoint",
    )
    return S.read_interval_aggregate(spark, f"{work}/out")


def stream_yearly_ranges(spark: SparkSession, folder: str) -> DataFrame:
    from ..schema import DAILY_BARS_SCHEMA
    from ..streaming import bars as S

    work = new_work_dir(spark, "stream_yearly_ranges")
    S.stream_yearly_ranges(_stream(spark, folder, "daily_bars", DAILY_BARS_SCHEMA), f"{work}/out", f"{work}/checkpoint")
    return S.read_yearly_ranges(spark, f"{work}/out")


def stream_yearly_winners(spark: SparkSession, folder: str) -> DataFrame:
    from ..schema import DAILY_BARS_SCHEMA
    from ..streaming import bars as S

    work = new_work_dir(spark, "stream_yearly_winners")
    S.stream_yearly_winners(
        _stream(spark, folder, "daily_bars", DAILY_BARS_SCHEMA), f"{work}/out", f"{work}/ranges", f"{work}/checkpoint"
    )
    return S.read_yearly_winners(spark, f"{work}/out")


def stream_upsert_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    from ..schema import DAILY_BARS_SCHEMA
    from ..streaming import bars as S

    work = new_work_dir(spark, "stream_upsert_daily_bars")
    S.stream_upsert_daily_bars(_stream(spark, folder, "daily_bars", DAILY_BARS_SCHEMA), f"{work}/out", f"{work}/checkpoint")
    return S.read_upserted_bars(spark, f"{work}/out")


def stream_weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    from ..schema import DAILY_BARS_SCHEMA
    from ..streaming import bars as S

    work = new_work_dir(spark, "stream_weekly_volume")
    S.stream_weekly_volume(
        _stream(spark, folder, "daily_bars", DAILY_BARS_SCHEMA), LATENESS_DAYS,
        f"{work}/weekly", f"{work}/late", f"{work}/checkpoint",
    )
    return S.read_weekly_volume(spark, f"{work}/weekly")


def stream_late_bars(spark: SparkSession, folder: str) -> DataFrame:
    from ..schema import DAILY_BARS_SCHEMA
    from ..streaming import bars as S

    work = new_work_dir(spark, "stream_late_bars")
    S.stream_weekly_volume(
        _stream(spark, folder, "daily_bars", DAILY_BARS_SCHEMA), LATENESS_DAYS,
        f"{work}/weekly", f"{work}/late", f"{work}/checkpoint",
    )
    return S.read_late_bars(spark, f"{work}/late")


def stream_ingest_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    from ..schema import PRICE_LINES_SCHEMA
    from ..streaming import lines as S

    work = new_work_dir(spark, "stream_ingest_price_lines")
    S.stream_ingest_price_lines(_stream(spark, folder, "price_lines", PRICE_LINES_SCHEMA), f"{work}/table", f"{work}/checkpoint")
    bars, _ = S.read_stream_ingest(spark, f"{work}/table")
    return bars


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    from ..schema import CORPUS_LINES_SCHEMA
    from ..streaming import lines as S

    work = new_work_dir(spark, "stream_word_count")
    stop = Wd.normalize_stop_list(T.stop_words(spark, folder))
    S.stream_word_count(
        _stream(spark, folder, "corpus_lines", CORPUS_LINES_SCHEMA), stop, CASE_SENSITIVE,
        f"{work}/out", f"{work}/checkpoint",
    )
    return S.read_word_count(spark, f"{work}/out")



def incremental_yearly_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges maintained over four arrival-ordered batches of the bars."""
    from . import incremental as INC

    bars = _bars(spark, folder)
    state = new_work_dir(spark, "incremental_yearly_ranges")
    return INC.incremental_yearly_ranges(spark, bars, state, INC.batch_cuts(bars, INCREMENTAL_BATCHES))


# --- analytics ---------------------------------------------------------------------------

def co_moving_ticker_groups(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.correlation import co_moving_ticker_groups as groups

    return groups(_bars(spark, folder))


def ticker_return_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.models import ticker_return_clusters as clusters

    return clusters(_bars(spark, folder))


def next_day_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.models import next_day_direction_model as model

    return model(_bars(spark, folder))


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.models import bar_anomaly_scores as scores

    return scores(_bars(spark, folder))


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed lines the ingest sets aside, with the reason of each."""
    table = new_work_dir(spark, "ingest_quarantine")
    I.ingest_price_lines(spark, T.price_lines(spark, folder), table)
    _, bad = I.read_ingested(spark, table)
    return bad


def request_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every interval request: run or refused (with why), tickers answered, bars used."""
    return RQ.request_audit(T.job_requests(spark, folder), _bars(spark, folder))
