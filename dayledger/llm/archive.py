"""A content-addressed store for WARC records.

An archive consists of two Parquet tables. ``payloads`` stores deduplicated payloads, keyed by their
SHA-256 digest (``address``). ``heads`` stores each record's raw header bytes and payload address.
Joining them reconstructs the records byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.errors import DayledgerError
from dayledger.execution import create_summary_df
from dayledger.llm import warc
from dayledger.llm.frames import KeySalter, freeing_shuffles, join_lookup, store
from dayledger.operators.joins import shuffled
from dayledger.session import get_parallelism
from dayledger.storage.folder import Folder

# Records per salt bucket. A shared payload is replicated once per bucket, up to the parallelism.
RECORDS_PER_LANE = 200

_TABLES = {
    "payloads": "address binary, payload binary",
    "heads": "address binary, head binary, revisit boolean",
}


@dataclass(frozen=True)
class Archive:
    """An archive folder on any Spark-compatible file system. Concurrent writers are not supported.

    Records follow the schema described in ``warc``; extra columns are ignored. Null payloads are
    stored as empty bytes, and duplicate records are preserved. A new archive is empty.
    """

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        path = f"{self.location}/{name}"
        if not Folder(self.spark, path).exists():
            return create_summary_df(self.spark, [], _TABLES[name])
        return self.spark.read.schema(_TABLES[name]).parquet(path)

    def _append(self, name: str, rows: DataFrame) -> None:
        with freeing_shuffles(self.spark):
            rows.write.parquet(
                f"{self.location}/{name}", mode="append", compression="zstd"
            )

    def _add_payloads(self, records: DataFrame) -> DataFrame:
        """Append payloads not yet in the archive, and return the records' rows for ``heads``."""
        payload = F.coalesce("payload", F.lit(b""))
        address = F.unhex(F.sha2(payload, 256)).alias("address")
        hashed_records = records.select(
            address, "head", payload.alias("payload"), "revisit"
        )
        existing_addresses = shuffled(self.table("payloads").select("address"))
        distinct_payloads = hashed_records.select("address", "payload").distinct()
        self._append(
            "payloads",
            distinct_payloads.join(existing_addresses, "address", "left_anti"),
        )
        if self.table("payloads").groupBy("address").count().where("count > 1").count():
            raise DayledgerError(f"Two payloads share an address in {self.location}")
        return hashed_records.drop("payload")

    def add(self, records: DataFrame) -> None:
        """Append the records, storing only payloads that are not yet in the archive.

        Payloads are deduplicated by content, and the load fails if two share an address. They
        are written before the headers, so a failed load leaves no orphaned headers.
        """
        self._append("heads", self._add_payloads(records))

    def add_files(self, path: str) -> None:
        """Load WARC files and resolve revisit records to their original payloads.

        Each revisit is matched by declared digest to records in these files or already archived.
        If there is no match, or the matches have different payloads, its payload stays empty.
        """
        headers = self._add_payloads(
            store(warc.read_files(self.spark, path), "warc-records").rows
        )
        headers = store(headers, "warc-heads").rows
        originals = (
            headers.unionByName(self.table("heads"))
            .where("NOT revisit")
            .groupBy(warc.declared_digest().alias("digest"))
            .agg(F.min("address").alias("original"), F.max("address").alias("rival"))
            .where("original = rival")
        )
        revisits = headers.where("revisit").withColumn("digest", warc.declared_digest())
        resolved = join_lookup(
            revisits, store(originals.drop("rival"), "originals"), ["digest"], "head"
        )
        resolved = resolved.selectExpr(
            "coalesce(original, address) AS address", "head", "revisit"
        )
        self._append("heads", headers.where("NOT revisit").unionByName(resolved))

    def records(self) -> DataFrame:
        """Return all records. Reading a payload raises if it is missing or fails its checksum."""
        headers = self.table("heads")
        ref_counts = headers.groupBy("address").count()
        salter = KeySalter(
            ref_counts, "address", RECORDS_PER_LANE, most=get_parallelism(self.spark)
        )
        verified = self.table("payloads").where("unhex(sha2(payload, 256)) = address")
        joined = salter.deal(headers, "head").join(
            shuffled(salter.copy(verified)), ["address", "lane"], "left"
        )
        error_message = F.concat(
            F.lit("Missing or damaged payload "), F.lower(F.hex("address"))
        )
        payload = F.coalesce("payload", F.raise_error(error_message))
        return joined.select("head", payload.alias("payload"), "revisit")
