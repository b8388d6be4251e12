"""Loading of the standard input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.documents import read_optional_documents
from ..sources.tables import read_baseline, read_feed_table, read_report_feed, read_table


class Inputs:
    """Lazily read tables of one folder; every property is a plain Parquet scan.

    Scans are cheap to declare, and Catalyst prunes their columns and pushes
    filters into them per job, so nothing here is cached.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        """Any table of the folder by name."""
        return read_table(self.spark, self.tables_dir, name)

    @property
    def feed(self) -> DataFrame:
        """The raw report feed, columns bound by name, text columns as text."""
        return read_feed_table(self.spark, self.tables_dir)

    @property
    def dimension(self) -> DataFrame:
        """Jurisdictions: state, code."""
        return self.table("jurisdictions").select("state", "code")

    @property
    def aliases(self) -> DataFrame:
        """Alias rules: alias, canonical."""
        return self.table("jurisdiction_aliases").select("alias", "canonical")

    @property
    def baseline(self) -> DataFrame:
        """Prior-year totals: state, base_cases."""
        return self.table("baseline_counts").select("state", "base_cases")

    @property
    def history(self) -> DataFrame:
        """Older yearly totals."""
        return self.table("annual_history")

    @property
    def summary_docs(self) -> DataFrame:
        """Landed summary documents."""
        return self.table("summary_docs").select("doc_id", "fetched_at", "source", "http_status", "payload")

    @property
    def curve_docs(self) -> DataFrame:
        """Landed curve documents (re-landed files repeat their row)."""
        return self.table("curve_docs").select("doc_id", "fetched_at", "source", "http_status", "payload")


def landed_documents(spark: SparkSession, folder: str, source: str, pattern: str = "*.json") -> DataFrame:
    """Landed files as document rows: every file that landed counts as fetched (status 200)."""
    docs = read_optional_documents(spark, folder, pattern)
    return docs.select("doc_id", "fetched_at", F.lit(source).alias("source"), F.lit(200).alias("http_status"),
                       "payload")


class FileInputs(Inputs):
    """Inputs as publishers deliver them; only the two jurisdiction tables come from a tables folder.

    ``feed_csv`` is a CSV file or folder with a header, ``baseline_tsv`` has a
    name and a count per line, and the two document folders hold JSON files.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, feed_csv: str, baseline_tsv: str, summary_folder: str,
                 curve_folder: str, source: str = "national"):
        super().__init__(spark, tables_dir)
        self.feed_csv, self.baseline_tsv = feed_csv, baseline_tsv
        self.summary_folder, self.curve_folder, self.source = summary_folder, curve_folder, source

    @property
    def feed(self) -> DataFrame:
        return read_report_feed(self.spark, self.feed_csv, "csv")

    @property
    def baseline(self) -> DataFrame:
        return read_baseline(self.spark, self.baseline_tsv)

    @property
    def summary_docs(self) -> DataFrame:
        return landed_documents(self.spark, self.summary_folder, self.source)

    @property
    def curve_docs(self) -> DataFrame:
        return landed_documents(self.spark, self.curve_folder, self.source)
