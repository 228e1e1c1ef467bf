"""Multi-pass document processing, where each pass receives the results of earlier corpus-wide steps."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.texts import (
    BLOCK_BYTES,
    TextBlock,
    map_blocks,
    columns_except,
    with_block_columns,
)


@dataclass(frozen=True)
class DocumentPasses:
    """Documents partitioned by ``doc_id``, with one array column per set of findings joined so far.

    Every pass reads the same columns from the same exchange, so Spark shuffles the texts once and
    only shuffles findings after that. Passes see an empty text for rows with a null id.
    """

    rows: DataFrame
    findings: tuple[str, ...] = ()

    @classmethod
    def over(cls, docs: DataFrame) -> "DocumentPasses":
        partition_key = F.coalesce(
            F.col("doc_id").cast("long"), F.xxhash64("text")
        ).alias("address")
        passthrough = F.struct(
            "doc_id", *columns_except(docs, ["doc_id", "text"])
        ).alias("carried")
        return cls(
            docs.select(partition_key, "text", passthrough).repartition("address")
        )

    def told(self, findings: DataFrame) -> "DocumentPasses":
        """Group ``(doc_id, finding)`` rows by document and join them as a new array column."""
        column_name = f"findings_{len(self.findings)}"
        doc_findings = findings.select(
            F.col("doc_id").alias("address"), "finding"
        ).repartition("address")
        doc_findings = doc_findings.groupBy("address").agg(
            F.collect_list("finding").alias(column_name)
        )
        return DocumentPasses(
            self.rows.join(doc_findings.hint("merge"), "address", "left"),
            (*self.findings, column_name),
        )

    def emit(
        self,
        function: Callable[..., Sequence],
        schema: str,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Apply ``function(block, doc_ids, *findings)`` to each block and return the rows it produces."""
        finding_columns = self.findings

        def apply(block: TextBlock, batch: pa.RecordBatch) -> Sequence:
            return function(
                block,
                batch["address"].to_numpy(),
                *(batch[name] for name in finding_columns),
            )

        masked_text = F.when(F.col("carried.doc_id").isNotNull(), F.col("text"))
        return map_blocks(
            self.rows.withColumn("text", masked_text), apply, schema, block_bytes
        )

    def finish(
        self,
        function: Callable[..., Sequence],
        schema: str,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return the documents with the columns added by ``function(block, has_id, *findings)``."""

        def apply(
            block: TextBlock, passthrough: pa.StructArray, *findings: pa.ListArray
        ) -> Sequence:
            return function(block, passthrough.field(0).is_valid(), *findings)

        result = with_block_columns(
            self.rows, apply, schema, ["text", "carried", *self.findings], block_bytes
        )
        added_columns = [
            name for name in result.columns if name not in self.rows.columns
        ]
        passthrough_columns = [
            name
            for name in result.schema["carried"].dataType.names
            if name.lower() not in added_columns
        ]
        return result.select(
            *(F.col("carried")[name].alias(name) for name in passthrough_columns),
            "text",
            *added_columns,
        )
