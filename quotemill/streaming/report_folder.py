"""Write ranked reports to text files and print their top rows to the console."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import folder_stamp
from quotemill.operators.analyses import Analysis
from quotemill.operators.ranking import RANK_ORDER
from quotemill.operators.windows import WINDOW, WINDOW_SCHEMA
from quotemill.session import setting
from quotemill.storage import cached, make_folder

LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class ReportFolder:
    """A report sink with one subfolder per analysis and window.

    Each subfolder name includes the window end, as in ``report=sma_2024-03-12_13-45-00``. It holds
    a single JSON Lines file with one record per symbol, in rank order.
    """

    def __init__(
        self, spark: SparkSession, path: str, analyses: Sequence[Analysis]
    ) -> None:
        self._spark = spark
        self._path = path
        self._analyses = analyses
        self._values = {
            name: analysis.value_type
            for analysis in analyses
            for name in analysis.values()
        }
        make_folder(spark, path)

    def publish(self, report_rows: DataFrame) -> None:
        """Rank, save and print ``build_report_rows`` output, overwriting those windows' reports.

        Each file has a single writer, so a report is ranked by the task that writes it. That task
        gets one row per symbol regardless of the input bar count, and spills to disk if needed.
        """
        rank_window = Window.partitionBy("window_end", "analysis").orderBy(*RANK_ORDER)
        report_name = F.concat_ws(
            "_", "analysis", folder_stamp(F.col("window_end"))
        ).alias("report")
        fields = ["rank", "symbol", *self._values, "analysis"]
        json_line = F.to_json(
            F.struct(*fields, *[F.col(n).cast("string").alias(n) for n in WINDOW])
        )
        with_rank = report_rows.withColumn("rank", F.row_number().over(rank_window))
        with cached(with_rank.select(report_name, *fields, *WINDOW)) as ranked:
            (
                ranked.sortWithinPartitions("report", "rank")
                .select("report", json_line)
                .write.partitionBy("report")
                .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
                .mode("overwrite")
                .text(self._path)
            )
            self._show(ranked)

    def read(self) -> DataFrame:
        value_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._values.items()
        )
        schema = (
            f"analysis string, {WINDOW_SCHEMA}, symbol string, {value_schema}, rank int"
        )
        # Cap listing parallelism, or Spark would launch a task for each of the many small folders.
        with setting(
            self._spark,
            LISTING_PARALLELISM_SETTING,
            self._spark.sparkContext.defaultParallelism,
        ):
            reports = self._spark.read.json(
                self._path, schema, recursiveFileLookup=True
            )
        return reports.filter(
            F.col("analysis").isin([analysis.label for analysis in self._analyses])
        )

    def _show(self, ranked: DataFrame) -> None:
        """Print one line per report with all values for its top ``shown_rows`` symbols."""
        titles = {analysis.label: analysis.title for analysis in self._analyses}
        row_limit = F.coalesce(
            *[analysis.in_own_rows(analysis.shown_rows) for analysis in self._analyses]
        )
        text = F.coalesce(
            *[
                analysis.in_own_rows(_format_report_entry(analysis))
                for analysis in self._analyses
            ]
        )
        entry = F.struct("rank", text.alias("text"))
        lines = (
            ranked.filter(F.col("rank") <= row_limit)
            .groupBy("window_end", "analysis")
            .agg(F.array_join(F.sort_array(F.collect_list(entry))["text"], ", "))
            .orderBy("window_end", "analysis")
        )
        for window_end, label, line in lines.toLocalIterator():
            print(
                f"{window_end:%Y-%m-%d %H:%M:%S} UTC  {titles[label]}: {line}",
                flush=True,
            )


def _format_report_entry(analysis: Analysis) -> Column:
    """Format a symbol and its values, labeling the values if there are several."""
    parts = []
    for name in analysis.values():
        number = F.regexp_replace(
            F.col(name).cast("decimal(38,4)").cast("string"), r"\.0000$", ""
        )
        label = f"{name}=" if len(analysis.values()) > 1 else ""
        parts.append(F.concat(F.lit(label), F.coalesce(number, F.lit("n/a"))))
    return F.concat_ws(" ", "symbol", *parts)
