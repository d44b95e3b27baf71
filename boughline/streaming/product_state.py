"""Streaming jobs that consume only the product topic. Batches may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from boughline.catalog.forest import lineage, resolve_forest
from boughline.catalog.merges import (
    get_latest_parent_sets,
    get_latest_products,
    filter_newer_rows,
)
from boughline.catalog.placements import key_by_parent_id
from boughline.catalog.records import (
    decode_messages,
    explode_distinct_parents,
    distinct_parent_ids,
    explode_product_links,
    product_records,
)
from boughline.operators.relational import anti_join, skew_safe_join, union_all
from boughline.scratch import materialize
from boughline.sources.batch_tables import CompactingLog, MergeTable, SummaryTable
from boughline.sources.tables import STORED_PRODUCT_SCHEMA
from boughline.streaming.job import MicroBatchJob, StreamJob


class ProductUpsertJob(MicroBatchJob):
    """Upserts each product's latest record by seq into ``output/products``, seeded from ``stored_products``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        stored_products: DataFrame,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._stored_products = stored_products
        schema = f"{STORED_PRODUCT_SCHEMA}, last_seq bigint"
        self._products = MergeTable(spark, f"{output}/products", schema, ["product_id"])

    def prepare(self) -> None:
        if not self._products.is_seeded():
            self._products.seed(
                self._stored_products.selectExpr("*", "bigint(NULL) AS last_seq")
            )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            get_latest_products(product_records(decode_messages(batch)))
        )
        stored = self._products.read(batch_id, matching=incoming.select("product_id"))
        self._products.merge(
            filter_newer_rows(incoming, stored, "product_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self._products.read()


class ParentCountJob(MicroBatchJob):
    """Maintains the number of current and former products per parent id in ``output/counts``."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        current_schema = "product_id string, parents array<string>, last_seq bigint"
        self._current = MergeTable(
            spark, self.state_path("current"), current_schema, ["product_id"]
        )
        pair_schema = "product_id string, parent_id string"
        self._ever_listed = CompactingLog(
            spark, self.state_path("ever_listed"), pair_schema, key="product_id"
        )
        self._counts = SummaryTable(
            spark,
            f"{output}/counts",
            "parent_id string, products bigint, former_products bigint",
            ["parent_id"],
            products="sum(products)",
            former_products="sum(former_products)",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = materialize(product_records(decode_messages(batch)).drop("doc"))
        product_ids = records.select("product_id")
        pairs = (
            explode_distinct_parents(records)
            .select("product_id", "parent_id")
            .distinct()
        )
        new_pairs = self._ever_listed.append(
            anti_join(pairs, self._ever_listed.read(batch_id, product_ids)), batch_id
        )
        stored = self._current.read(batch_id, product_ids)
        updates = materialize(
            filter_newer_rows(get_latest_parent_sets(records), stored, "product_id")
        )
        self._current.merge(updates, batch_id)

        # A new pair starts out as former, so every later addition or removal just moves it between the two counts.
        parent_sets = updates.select(
            "parents", distinct_parent_ids("stored.parents").alias("earlier")
        )
        deltas = union_all(
            df.toDF("parent_id", "products", "former_products")
            for df in (
                new_pairs.selectExpr("parent_id", "0", "1"),
                parent_sets.selectExpr(
                    "explode(array_except(parents, earlier))", "1", "-1"
                ),
                parent_sets.selectExpr(
                    "explode(array_except(earlier, parents))", "-1", "1"
                ),
            )
        )
        self._counts.add(deltas, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class StaticEnrichJob(StreamJob):
    """Enriches each product link with its ancestry in a static forest and appends it to ``output/links``.

    The forest is resolved once per run. The rest is a stateless stream-static join, so links are never
    buffered or corrected.
    """

    _SCHEMA = "product_seq bigint, pos int, product_id string, parent_id string, root_id string, depth int, lineage string"

    def __init__(
        self, spark: SparkSession, output: str, checkpoint: str, stored_nodes: DataFrame
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._stored_nodes = stored_nodes

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        forest = (
            key_by_parent_id(resolve_forest(self._stored_nodes))
            .withColumn("lineage", lineage())
            .drop("path")
        )
        links = explode_product_links(
            product_records(decode_messages(stream)).drop("doc", "sent_at")
        )
        enriched = skew_safe_join(links, forest, "parent_id", "left")
        return enriched.writeStream.format("parquet").option(
            "path", f"{self.output}/links"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.output}/links")
