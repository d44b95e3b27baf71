"""Input readers and output path helpers for the named queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from boughline.catalog import records
from boughline.catalog.forest import resolve_forest
from boughline.clicks.parse import DEFAULT_COUNTRY, parse_clicks
from boughline.scratch import materialize, new_scratch_path, scratch_scope
from boughline.sources.tables import read_table, table_path
from boughline.sources.topics import NODES, PRODUCTS, read_topic


class InputTables:
    """Raw and parsed views of the five input tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir

    def node_messages(self) -> DataFrame:
        """Read the raw node topic."""
        return read_topic(
            self._spark, table_path(self._data_dir, "node_messages"), NODES
        )

    def product_messages(self) -> DataFrame:
        """Read the raw product topic."""
        return read_topic(
            self._spark, table_path(self._data_dir, "product_messages"), PRODUCTS
        )

    def messages(self) -> DataFrame:
        """Return the union of both raw topics."""
        return self.node_messages().unionByName(self.product_messages())

    def node_records(self) -> DataFrame:
        """Return the valid node messages as parsed records."""
        return records.node_records(records.decode_messages(self.node_messages()))

    def node_links(self) -> DataFrame:
        """Return the valid node records without their payload, eagerly materialized for repeated reads."""
        return materialize(
            self.node_records().select("seq", "sent_at", "node_id", "parent_id")
        )

    def product_records(self) -> DataFrame:
        """Return the valid product messages as parsed records."""
        return records.product_records(records.decode_messages(self.product_messages()))

    def stored_nodes(self) -> DataFrame:
        """Read the initial node snapshot, which predates the topics."""
        return read_table(self._spark, self._data_dir, "stored_nodes")

    def stored_products(self) -> DataFrame:
        """Read the initial product snapshot, which predates the topics."""
        return read_table(self._spark, self._data_dir, "stored_products")

    def forest(self) -> DataFrame:
        """Eagerly resolve the stored nodes and return those with a path to a root."""
        return resolve_forest(self.stored_nodes())

    def click_lines(self) -> DataFrame:
        """Read the raw click log."""
        return read_table(self._spark, self._data_dir, "click_lines")

    def clicks(self) -> DataFrame:
        """Return the valid clicks from all countries."""
        return parse_clicks(self.click_lines())

    def us_clicks(self) -> DataFrame:
        """Return the valid clicks whose country is exactly ``US``."""
        return parse_clicks(self.click_lines(), DEFAULT_COUNTRY)


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new path under the shared checkpoint directory."""
    return output or new_scratch_path(spark, "output")


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a named output subdirectory. Runs overwrite these subdirectories, never the caller's directory itself."""
    return f"{output_folder(spark, output)}/{name}"


@contextmanager
def writing(spark: SparkSession, output: str | None, name: str) -> Iterator[str]:
    """Yield the :func:`output_path` to write to, and clean up the block's scratch tables on exit."""
    path = output_path(spark, output, name)
    with scratch_scope(spark):
        yield path


def job_folders(spark: SparkSession, output: str | None) -> tuple[str, str]:
    """Return the output directory and a new checkpoint directory for one replay of a streaming job."""
    return output_folder(spark, output), new_scratch_path(spark, "checkpoint")
